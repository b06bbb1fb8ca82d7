"""Streaming counts of the rows that fail ingestion, by hour of receipt and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.functions.time import truncate_to_hour
from storelift.streaming.common import aggregate_log_stream


def stream_quarantine_report(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Failing rows per (received hour, reason) over everything that has arrived.

    ``batch_counts`` gives the same rows per micro-batch. A micro-batch that is
    repeated after a stop replaces its counts, so each counts once.
    """

    def count(failing: DataFrame) -> DataFrame:
        hour = truncate_to_hour("receivedAt").alias("received_hour")
        return failing.groupBy(hour, "reason").agg(F.count(F.lit(1)).alias("n_rows"))

    def add(counts: DataFrame) -> DataFrame:
        return counts.groupBy("received_hour", "reason").agg(F.sum("n_rows").alias("n_rows"))

    return aggregate_log_stream(spark, source, out_dir, count, add, failing_only=True)


def batch_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Failing rows per micro-batch and reason, from the folder that ``stream_quarantine_report`` writes to."""
    counts = spark.read.parquet(f"{out_dir}/partial")
    return counts.groupBy(F.regexp_replace("load", "^id-", "").cast("bigint").alias("batch"), "reason").agg(
        F.sum("n_rows").alias("n_rows")
    )


# Reference SQL (DuckDB dialect) over the raw ``action_log``.
STREAM_QUARANTINE_REPORT_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_matches(substring(eventTime, 1, 22),
                '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?([Z+-].*)?$')
              THEN try_cast(replace(regexp_extract(substring(eventTime, 1, 22),
                '^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?)', 1), 'T', ' ') AS TIMESTAMP)
         END AS ts
  FROM action_log
), r AS (
  SELECT date_trunc('hour', receivedAt) AS received_hour,
    CASE WHEN uId IS NULL THEN 'null_user' WHEN storeId IS NULL THEN 'null_store' WHEN action IS NULL THEN 'null_action'
         WHEN eventTime IS NULL THEN 'null_time' WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM t
)
SELECT received_hour, reason, CAST(count(*) AS BIGINT) AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""
