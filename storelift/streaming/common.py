"""Streaming building blocks: file sources and micro-batches that write parts.

Each micro-batch is aggregated on its own and written as one part of a table
under its epoch id. A batch that is replayed after a restart replaces its part,
so nothing is applied twice, and no state outlives a batch: rows count however
late they are. Readers combine the parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storelift.sources.action_log import quarantined_rows
from storelift.sources.parts import LevelledTable, PartTable

RAW_LOG_SCHEMA = "uId string, storeId string, action string, eventTime string, receivedAt timestamp_ntz"
PICKS_SCHEMA = (
    "run_id bigint, procedure string, cutoff_hour bigint, picked_store string, decided_at timestamp_ntz"
)


def file_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the Parquet files of a folder (or one named file) as they land.

    Spark lists the path itself, so it may lie in any file system.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet"):
        if _is_file(spark, path):
            return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path that ends in ``.parquet`` is one file, as its file system says; no list of files is made."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(hadoop).isFile()


def run_to_end(source: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass everything available now to ``write`` in micro-batches and wait until it is consumed.

    The checkpoint folder records progress, so running again resumes after
    the last finished micro-batch.
    """
    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def aggregate_log_stream(
    spark: SparkSession, source: str, out_dir: str, aggregate: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame], files_per_batch: int = 1000, failing_only: bool = False,
) -> DataFrame:
    """Aggregate each micro-batch of raw log rows by itself; returns the combined results of all of them.

    Failing rows go to ``{out_dir}/quarantine`` from the same micro-batch. With
    ``failing_only``, ``aggregate`` gets just these, read from there, so that the
    micro-batch is gone through once.
    """
    partial, failing = LevelledTable(spark, f"{out_dir}/partial", combine), PartTable(spark, f"{out_dir}/quarantine")

    def write(batch: DataFrame, epoch: int) -> None:
        if failing_only:
            failing.replace(str(epoch), quarantined_rows(batch))
            partial.replace(str(epoch), aggregate(failing.part(str(epoch))))
            return
        batch = batch.persist()
        partial.replace(str(epoch), aggregate(batch))
        failing.replace(str(epoch), quarantined_rows(batch))
        batch.unpersist()

    run_to_end(file_stream(spark, source, RAW_LOG_SCHEMA, files_per_batch), write, f"{out_dir}/_checkpoint")
    rows = partial.merge()
    if rows is None:
        raise ValueError(f"no file has arrived in {source}")
    return combine(rows)
