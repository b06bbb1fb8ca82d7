"""Session settings and the shared folder jobs write their tables to.

Jobs that write tables (ingestion, batch merges, streaming sinks and
checkpoints) place them under the cluster's shared checkpoint folder, read
from the session (``spark.checkpoint.dir``), unless the caller passes an
explicit output path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a log, about, that one task sorts or groups.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """Parts to deal ``rows`` into, so that a task's memory stays the same however many there are."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Shuffles of queries that run inside get more parts where a table is large.

    The session's own number of parts is fixed, so that each would grow with the
    table. Spark still joins small parts, but only up to a modest size.
    """
    conf = rows.sparkSession.conf
    parts, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {key: conf.get(key) for key in (parts, size)}
    conf.set(parts, str(max(int(before[parts]), tasks_for(rows))))
    conf.set(size, "16m")
    try:
        yield
    finally:
        for key, value in before.items():
            conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads the SparkContext's checkpoint directory, then ``spark.checkpoint.dir``.
    Where neither is set, as in a session on one machine, a new local folder
    becomes the checkpoint directory; a cluster has to name a shared one.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        # The context appends a per-application folder; use its parent so
        # every table of a job shares one root.
        return sc_dir.rsplit("/", 1)[0]
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or f"file://{tempfile.mkdtemp(prefix='checkpoints-')}"
    spark.conf.set("spark.checkpoint.dir", conf_dir)
    spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder."""
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable with the session's folder."""
    checkpoint_root(spark)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/storelift/{job}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, table: str) -> str:
    """The folder of ``job`` for one Parquet table; the same while files are added, so a job that runs again resumes.

    A table that was written anew has another oldest file, and so a new folder.
    """
    oldest = F.min(F.struct("_metadata.file_modification_time", "_metadata.file_name", "_metadata.file_size")).cast("string")
    state = f"{table} {spark.read.parquet(table).agg(oldest).first()[0]}"
    return f"{checkpoint_root(spark)}/storelift/{job}-{uuid.uuid5(uuid.NAMESPACE_URL, state).hex[:12]}"
