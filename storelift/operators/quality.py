"""Data-quality reports on the raw and clean action log.

These watch what the collector delivers: rows that fail ingestion, late
deliveries, exact duplicate deliveries and rows tagged with a store outside
the live split. All are single-pass grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from storelift import spec
from storelift.functions.time import seconds_between
from storelift.sources.action_log import canonical_action, classify, clean_variant

LATE_AFTER_SECONDS = 3600


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Failing rows per first reason, plus passing rows whose action became 'other'."""
    tagged = classify(raw).select(
        F.coalesce(
            F.col("reason"),
            F.when(canonical_action("action") == spec.OTHER_ACTION, F.lit("other_action")),
        ).alias("reason")
    )
    return tagged.filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def late_rows_report(log: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows, late rows (delay over ``late_after`` seconds) and maximum delay per received date."""
    delay = seconds_between("event_time", "received_at")
    return log.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > late_after).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def _copies(rows: DataFrame, columns: list[str]) -> GroupedData:
    """Rows grouped by all their columns.

    Nearly every row is a group of its own, so combining rows before the shuffle
    would only fill memory with as many groups as a task reads rows. They are dealt
    out first, over all shuffle partitions however small the rows are.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.select(*columns).repartition(parts, *columns).groupBy(*columns)


def duplicate_rows_report(raw: DataFrame) -> DataFrame:
    """Sets of exactly equal raw rows (nulls equal) with extra copies, per raw action."""
    groups = _copies(raw, spec.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    dup = groups.filter(F.col("_copies") > 1)
    return dup.groupBy("action").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("n_extra"),
    )


def dedupe_action_log(log: DataFrame) -> DataFrame:
    """Clean rows with exact copies collapsed, and how many copies there were."""
    cols = ["user_id", "variant", "action", "event_time", "seq", "received_at"]
    return _copies(log, cols).agg(F.count(F.lit(1)).alias("n_copies"))


def unmatched_store_rows(raw: DataFrame, variants: DataFrame) -> DataFrame:
    """Clean rows whose store is not a live split variant, per raw store value.

    The variant dictionary is a fixed handful of stores, so it is broadcast.
    """
    passing = classify(raw).filter(F.col("reason").isNull()).select(
        F.col("storeId").alias("raw_store_id"),
        clean_variant("storeId").alias("variant"),
        "uId",
    )
    dictionary = variants.select(clean_variant("storeId").alias("variant"), "in_split")
    live = dictionary.filter("in_split").select("variant").distinct()
    known = dictionary.select("variant").distinct().select("variant", F.lit(True).alias("known"))
    unmatched = passing.join(F.broadcast(live), "variant", "left_anti")
    per_store = unmatched.groupBy("raw_store_id", "variant").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("uId").alias("n_users"),
    )
    return per_store.join(F.broadcast(known), "variant", "left").select(
        "raw_store_id", "variant",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "n_rows", "n_users",
    )


# Reference SQL (DuckDB dialect) over the raw ``action_log`` and ``clean``.
LATE_ROWS_REPORT_SQL = r"""
SELECT CAST(received_at AS DATE) AS received_date, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count_if(epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS BIGINT) AS n_late,
  max((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS max_delay_seconds
FROM clean GROUP BY ALL
"""

DUPLICATE_ROWS_REPORT_SQL = r"""
WITH g AS (SELECT action, count(*) AS c FROM action_log GROUP BY uId, storeId, action, eventTime, receivedAt)
SELECT action, CAST(count(*) AS BIGINT) AS n_groups, CAST(sum(c - 1) AS BIGINT) AS n_extra
FROM g WHERE c > 1 GROUP BY action
"""

DEDUPE_ACTION_LOG_SQL = r"""
SELECT user_id, variant, action, event_time, seq, received_at, CAST(count(*) AS BIGINT) AS n_copies
FROM clean GROUP BY ALL
"""
