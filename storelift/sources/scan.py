"""Reading the large input tables with enough scan parallelism.

A Parquet scan splits a file only at row-group boundaries, so a log delivered
as a handful of files with one row group each is read, and parsed row by row,
by one task per file however many cores the session has. When a table has
fewer files than the session's default parallelism, its rows are spread
round-robin over that many partitions before any per-row work. A large log
stored as many files keeps its scan splits as they are and pays no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread_small_input(df: DataFrame) -> DataFrame:
    """``df`` as is, or round-robin spread when it comes from too few files."""
    target = df.sparkSession.sparkContext.defaultParallelism
    # Planned splits are known without a job. Only when they are few is the
    # file list fetched, so a table of millions of files is never listed
    # into the Python driver here.
    if _planned_splits(df) >= target or len(df.inputFiles()) >= target:
        return df
    # Round-robin keeps hot users and repeated rows evenly split; Spark sorts
    # each input partition first, so a retried task gets the same rows.
    return df.repartition(target)


def _planned_splits(df: DataFrame) -> int:
    """Partitions of the planned scan, or 0 where the RDD view is unavailable
    (Spark Connect), in which case the file count decides."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return 0


def read_large_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table whose rows go through per-row parsing."""
    return spread_small_input(spark.read.parquet(path))
