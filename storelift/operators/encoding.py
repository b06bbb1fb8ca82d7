"""Dense integer codes for ids, in sorted order, without a single-task sort.

A global ``dense_rank`` window runs in one task. Instead the distinct values
are range-partitioned and sorted, each partition numbers its rows locally,
and a per-partition offset (the row count of all earlier partitions, from a
table with one row per partition) turns local numbers into global codes. The
sorted table is checkpointed first, so the numbering and the offsets come
from the same materialised partitions even if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift.session import ensure_checkpoint_dir


def dense_codes(values: DataFrame, column: str, code: str = "code") -> DataFrame:
    """Each distinct value of ``column`` with its 0-based rank in ascending order.

    Strings compare by their UTF-8 bytes.
    """
    ensure_checkpoint_dir(values.sparkSession)
    ordered = (
        values.select(column).distinct().orderBy(column)
        .select(column, F.spark_partition_id().alias("_p"),
                F.monotonically_increasing_id().alias("_m"))
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id is (partition << 33) + position in partition.
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), 33)
    sizes = ordered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so an unpartitioned window is fine.
    offsets = sizes.select(
        "_p",
        (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
        .alias("_off"),
    )
    return ordered.join(F.broadcast(offsets), "_p").select(
        column, (F.col("_off") + local).cast("bigint").alias(code)
    )


def encode_user_ids(log: DataFrame) -> DataFrame:
    """Dense integer codes for user ids in byte order."""
    return dense_codes(log, "user_id")


def encode_store_ids(log: DataFrame) -> DataFrame:
    """Short string codes '0', '1', ... for variants in sorted order."""
    return dense_codes(log, "variant").select("variant", F.col("code").cast("string").alias("code"))


# Reference SQL (DuckDB dialect) over a ``clean`` relation.
ENCODE_USER_IDS_SQL = r"""
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS code
FROM (SELECT DISTINCT user_id FROM clean)
"""

ENCODE_STORE_IDS_SQL = r"""
SELECT variant, CAST(row_number() OVER (ORDER BY variant) - 1 AS VARCHAR) AS code
FROM (SELECT DISTINCT variant FROM clean)
"""


def one_hot_actions(log: DataFrame) -> DataFrame:
    """Every clean row with one 0/1 column per known action ('other' rows all 0)."""
    from storelift import spec

    return log.select(
        "user_id", "variant", "action", "event_time",
        *[(F.col("action") == a).cast("bigint").alias(a) for a in spec.KNOWN_ACTIONS],
    )


ONE_HOT_ACTIONS_SQL = r"""
SELECT user_id, variant, action, event_time,
  CAST(action = 'serverInit' AS BIGINT) AS serverInit, CAST(action = 'viewAppPage' AS BIGINT) AS viewAppPage,
  CAST(action = 'appRedirect' AS BIGINT) AS appRedirect, CAST(action = 'appPageScroll' AS BIGINT) AS appPageScroll,
  CAST(action = 'galleryScroll' AS BIGINT) AS galleryScroll, CAST(action = 'rmd' AS BIGINT) AS rmd,
  CAST(action = 'openReviews' AS BIGINT) AS openReviews
FROM clean
"""
