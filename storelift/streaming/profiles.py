"""Streaming user profiles, arrivals and variant conversions.

Each micro-batch leaves one row per (user, variant) it saw: action counts, the
first row's key and the start time. These partial states add up on read, so a
late row updates its user's counts, start time, first variant, validity and
behaviour however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.operators.conversion import conversion_rates
from storelift.operators.profiles import finalize_profiles, merge_states, user_state
from storelift.sources.action_log import clean_log
from storelift.streaming.common import aggregate_log_stream

STREAM_PROFILE_COLUMNS = (
    "user_id", "variant", "start_time", "n_entry", "n_view", "n_conversion",
    "active_actions", "validity_score", "behaviour",
)


def _profiles(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    states = aggregate_log_stream(spark, source, out_dir, lambda raw: user_state(clean_log(raw)), merge_states)
    return finalize_profiles(states)


def stream_user_profiles(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    return _profiles(spark, source, out_dir).select(*STREAM_PROFILE_COLUMNS)


def stream_hourly_arrivals(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """New users per start date and hour; a late earlier row moves its user."""
    return _profiles(spark, source, out_dir).groupBy("start_date", "start_hour").agg(
        F.count(F.lit(1)).alias("n_users")
    )


def stream_variant_conversions(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Conversion rates per variant, reflecting validity changes caused by late rows."""
    return conversion_rates(_profiles(spark, source, out_dir))
