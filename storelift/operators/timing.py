"""Time between a user's consecutive events, and medians of it per action.

The gap after a row is the time to the same user's next row in
(event_time, seq, action, variant) order. One user, such as a crawler, can hold
a large share of the log, so rows are not grouped by user: the whole log is sorted
by user and time into parts of about equal size, whoever the rows belong to. A larger
log has more parts, not larger ones. Each part then only needs the first row of the
part after it.

Medians are exact: gaps are counted per (group, value) first, which is
bounded by the number of distinct gap values rather than by the row count,
and the middle ranks are located with a running sum over those counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift import spec
from storelift.functions.time import ntz_micros
from storelift.session import ensure_checkpoint_dir, tasks_for

GAP_COLUMNS = ("user_id", "variant", "action", "event_time", "seq", "gap_ms")

_STEP_SCHEMA = (
    "user_id string, variant string, action string, event_time timestamp_ntz, seq bigint, "
    "gap_us bigint, next_action string, first_of int, last_of int"
)


def _steps(rows: pa.Table, following: pa.Table, first_of: int | None, last_of: int | None) -> pa.Table:
    """Rows with the gap to the row after each; ``first_of`` and ``last_of`` mark the ends of a part."""
    n = rows.num_rows
    if following.num_rows:
        same = pc.equal(rows["user_id"], following["user_id"])
        gap = pc.subtract(following["event_time"].cast(pa.int64()), rows["event_time"].cast(pa.int64()))
        # Rows of another user give a null place, and so nulls.
        place = pc.if_else(same, pa.array(np.arange(n)), pa.scalar(None, pa.int64()))
        gap, action = gap.take(place), following["action"].take(place)
    else:
        gap, action = pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())
    columns = {
        "gap_us": gap,
        "next_action": action,
        "first_of": pa.array([first_of] + [None] * (n - 1), pa.int32()),
        "last_of": pa.array([None] * (n - 1) + [last_of], pa.int32()),
    }
    for name, values in columns.items():
        rows = rows.append_column(name, values)
    return rows


def _sorted_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gaps within one sorted part; its last row is held back until it is known to be the last."""
    part = TaskContext.get().partitionId()
    held, first_of = None, part
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        n = rows.num_rows - 1
        if n > 0:
            yield from _steps(rows.slice(0, n), rows.slice(1), first_of, None).to_batches()
            first_of = None
        if n >= 0:
            held = rows.slice(n).to_batches()[0]
    if held is not None:
        last = pa.Table.from_batches([held])
        yield from _steps(last, last.slice(1), first_of, part).to_batches()


def next_events(log: DataFrame) -> DataFrame:
    """Every row with the gap to the same user's next row and that row's action (both NULL after the last).

    The sorted rows are written once to the checkpoint folder, so that the parts
    and their first rows come from the same sort whatever is recomputed.
    """
    ensure_checkpoint_dir(log.sparkSession)
    rows = log.select("user_id", "variant", "action", "event_time", "seq")
    keys = ["user_id", *spec.ORDER_COLUMNS]
    parts = rows.repartitionByRange(tasks_for(rows), *keys).sortWithinPartitions(*keys)
    steps = parts.mapInArrow(_sorted_steps, _STEP_SCHEMA).checkpoint()

    # One row per part, so a whole-table window and a broadcast are small.
    heads = steps.filter(F.col("first_of").isNotNull()).select(
        F.lag("first_of").over(Window.orderBy("first_of")).alias("last_of"),
        "user_id",
        F.col("event_time").alias("_head_time"),
        F.col("action").alias("_head_action"),
    )
    joined = steps.join(F.broadcast(heads), ["last_of", "user_id"], "left")
    over_border = ntz_micros("_head_time") - ntz_micros("event_time")
    gap = F.coalesce("gap_us", F.when(F.col("_head_time").isNotNull(), over_border))
    return joined.select(
        "user_id", "variant", "action", "event_time", "seq",
        F.floor(gap / 1000).cast("bigint").alias("gap_ms"),
        F.coalesce("next_action", "_head_action").alias("next_action"),
    )


def time_to_next_event(log: DataFrame) -> DataFrame:
    """Every row with the milliseconds to the same user's next row (NULL if last)."""
    return next_events(log).select(*GAP_COLUMNS)


def consecutive_events(gaps: DataFrame) -> DataFrame:
    """Rows followed by another row of the same user (each user's last dropped)."""
    return gaps.filter(F.col("gap_ms").isNotNull())


def exact_median(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group, with the group's row count.

    Works on (group, value) counts, so memory and the final sort scale with
    the number of distinct values, not rows. Even counts average the two
    middle values.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    run = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        "*",
        F.sum("_c").over(run).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*by)).alias("_total"),
    )
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    middle = ranked.filter((F.col("_cum") >= lo) & (F.col("_cum") - F.col("_c") < hi))
    return middle.groupBy(*by).agg(
        F.first("_total").alias("n_rows"),
        ((F.min(value) + F.max(value)) / 2.0).alias("median"),
    )


def median_action_time(consecutive: DataFrame) -> DataFrame:
    """Median seconds from each action to the same user's next event."""
    med = exact_median(consecutive, ["action"], "gap_ms")
    return med.select("action", (F.col("median") / 1000.0).alias("median_seconds"))


def median_action_time_by_variant(consecutive: DataFrame) -> DataFrame:
    """As ``median_action_time``, split by the variant on the row itself."""
    med = exact_median(consecutive, ["variant", "action"], "gap_ms")
    return med.select("variant", "action", "n_rows", (F.col("median") / 1000.0).alias("median_seconds"))


def approx_median_action_time(consecutive: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median seconds per action (rank error about 1/accuracy)."""
    return consecutive.groupBy("action").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.percentile_approx("gap_ms", 0.5, accuracy) / 1000.0).alias("median_seconds"),
    )


# Reference SQL (DuckDB dialect) over a ``clean`` relation.
TIME_TO_NEXT_EVENT_SQL = r"""
SELECT user_id, variant, action, event_time, seq,
  CAST(epoch_ms(lead(event_time) OVER w) - epoch_ms(event_time) AS BIGINT) AS gap_ms
FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq, action, variant)
"""

CONSECUTIVE_EVENTS_SQL = r"""
SELECT * FROM gaps WHERE gap_ms IS NOT NULL
"""

MEDIAN_ACTION_TIME_SQL = r"""
SELECT action, quantile_cont(gap_ms, 0.5) / 1000.0 AS median_seconds
FROM gaps WHERE gap_ms IS NOT NULL GROUP BY action
"""

MEDIAN_ACTION_TIME_BY_VARIANT_SQL = r"""
SELECT variant, action, CAST(count(*) AS BIGINT) AS n_rows, quantile_cont(gap_ms, 0.5) / 1000.0 AS median_seconds
FROM gaps WHERE gap_ms IS NOT NULL GROUP BY ALL
"""
