"""Incremental loading of the action log in ranges of arrival time.

All pending ranges are loaded in one pass over their rows. Each range's output is one part of its table
and is replaced when the range is loaded again. The newest loaded range may
still have been open, so the next run always loads it again; earlier ranges are
closed, because rows are ranged by the time the collector received them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.functions.time import ntz_micros
from storelift.operators.profiles import finalize_profiles, merge_states, user_state
from storelift.sources.action_log import clean_log, quarantined_rows
from storelift.sources.parts import LevelledTable, PartTable

DEFAULT_BATCH_HOURS = 24

UPSERT_PROFILE_COLUMNS = (
    "user_id", "variant", "start_time", "n_entry", "n_view", "n_conversion",
    "active_actions", "validity_score", "behaviour",
)


def batch_starts(raw: DataFrame, hours: int = DEFAULT_BATCH_HOURS) -> list[dt.datetime]:
    """Start of every non-empty receivedAt range of ``hours`` hours, in order.

    One value per batch reaches the driver (days of data, not rows).
    """
    width = hours * 3600
    secs = F.floor(ntz_micros("receivedAt") / 1_000_000)
    starts = raw.select((F.floor(secs / width) * width).alias("_s")).distinct().orderBy("_s")
    epoch = dt.datetime(1970, 1, 1)
    return [epoch + dt.timedelta(seconds=int(r[0])) for r in starts.collect()]


def _batch_id(start: dt.datetime) -> str:
    return start.strftime("%Y%m%dT%H%M%S")


def _pending(raw: DataFrame, table: PartTable, hours: int, most: int | None, reload: tuple[str, ...]) -> list[dt.datetime]:
    """Ranges that were not loaded yet, may still have been open, or are named in ``reload``."""
    closed = set(table.loads()[:-1]) - set(reload)
    return [start for start in batch_starts(raw, hours) if _batch_id(start) not in closed][:most]


def _rows_of(raw: DataFrame, pending: list[dt.datetime]) -> DataFrame:
    """The raw rows from the first pending range on; this filter reaches the Parquet scan."""
    return raw.filter(F.col("receivedAt") >= F.lit(str(pending[0])).cast("timestamp_ntz"))


def _with_load(rows: DataFrame, received: str, pending: list[dt.datetime], hours: int) -> DataFrame:
    """Rows of pending ranges with the name of their load."""
    width = hours * 3600
    epoch = dt.datetime(1970, 1, 1)
    names = [(int((start - epoch).total_seconds()), _batch_id(start)) for start in pending]
    loads = rows.sparkSession.createDataFrame(names, "_start long, load string")
    start = (F.floor(ntz_micros(received) / 1_000_000 / width) * width).alias("_start")
    # One row per pending range.
    return rows.select("*", start).join(F.broadcast(loads), "_start").drop("_start")


def merge_action_batches(raw: DataFrame, table_path: str, hours: int = DEFAULT_BATCH_HOURS,
                         max_batches: int | None = None, reload: tuple[str, ...] = ()) -> DataFrame:
    """Load pending ranges into the typed log table; returns the clean log loaded so far.

    Failing rows go to ``{table_path}/quarantine``. ``max_batches`` stops after
    that many loads (a planned stop); ``reload`` names ranges to load again.
    """
    clean = PartTable(raw.sparkSession, f"{table_path}/clean")
    failing = PartTable(raw.sparkSession, f"{table_path}/quarantine")
    pending = _pending(raw, clean, hours, max_batches, reload)
    if pending:
        rows = _rows_of(raw, pending)
        failing.replace_each(_with_load(quarantined_rows(rows), "receivedAt", pending, hours))
        clean.replace_each(_with_load(clean_log(rows), "received_at", pending, hours))
    loaded = clean.rows()
    return clean_log(raw).limit(0) if loaded is None else loaded


def upsert_user_profiles(raw: DataFrame, table_path: str, hours: int = DEFAULT_BATCH_HOURS,
                         max_batches: int | None = None) -> DataFrame:
    """Merge pending ranges into the profile states; returns the current profiles.

    Each load leaves one row per (user, variant) it saw, so it costs its own
    rows; the states of all loads add up on read, older ones merged in levels.
    """
    states = LevelledTable(raw.sparkSession, f"{table_path}/state", merge_states)
    pending = _pending(raw, states, hours, max_batches, ())
    if pending:
        log = _with_load(clean_log(_rows_of(raw, pending)), "received_at", pending, hours)
        states.replace_each(user_state(log, "load"))
    states.merge()
    loaded = states.rows()
    state = user_state(clean_log(raw)).limit(0) if loaded is None else merge_states(loaded)
    return finalize_profiles(state).select(*UPSERT_PROFILE_COLUMNS)
