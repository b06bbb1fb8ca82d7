"""Streaming approximate distinct visitors per event hour and variant.

Each micro-batch leaves exact row counts and a mergeable sketch of user ids per
(variant, event hour); sketches of all batches are united on read. There is no
watermark, so neither late rows nor clients with a wrong clock lose anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.functions.time import truncate_to_hour
from storelift.sources.action_log import clean_log
from storelift.streaming.common import aggregate_log_stream

#: Logarithm of the sketch's size; 14 gives a relative standard error under 1 %.
SKETCH_SIZE = 14


def stream_hourly_unique_visitors(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    def sketch(raw: DataFrame) -> DataFrame:
        return clean_log(raw).groupBy("variant", truncate_to_hour("event_time").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users")
        )

    def unite(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("variant", "hour_start").agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("users").alias("users"))

    return aggregate_log_stream(spark, source, out_dir, sketch, unite).select(
        "variant", "hour_start", "n_rows", F.hll_sketch_estimate("users").alias("approx_users")
    )
