"""Where operators put intermediate tables and files: the folder every machine of the cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to delete a query's shuffle files as soon as it ends.
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`; only where it is unset, a new folder on this machine."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = f"file://{tempfile.mkdtemp(prefix='checkpoints-')}"
        spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the shared folder and read from there, so lost executors cost no recomputation.

    Nothing needs the shuffle files behind them any more, so they don't stay on disk while an operator goes on.
    """
    spark = df.sparkSession
    shared_folder(spark)
    before = spark.conf.get(_TIDY, "false")
    spark.conf.set(_TIDY, "true")
    try:
        # The setting holds for data frames made from now on.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(_TIDY, before)


def spread(files: DataFrame, *columns: str) -> DataFrame:
    """Rows that each stand for a file or a part of one, about one to a task.

    The rows themselves are tiny, so without a number of partitions they would end up in one.
    """
    return files.repartition(min(max(files.count(), 1), 100_000), *columns)
