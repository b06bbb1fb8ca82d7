"""The whole log-to-statistics job for one test log.

Reads the raw log once into a written clean table, builds the user profiles
once into a written table, and derives every statistic from those two
tables: segment statistics and evidence, the conversion prior, hourly
arrival rates and action durations. Writing the two shared tables cuts the
lineage, so each output reuses them instead of re-running the scan and the
per-user aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storelift.operators import conversion, profiles, segments, timing, traffic
from storelift.session import shuffles_sized_for
from storelift.sources.action_log import ingest_action_log
from storelift.sources.event_csv import read_raw_event_log

OUTPUTS = (
    "user_profiles", "segment_statistics", "conversion_prior", "arrival_rates",
    "median_action_time", "segment_evidence",
)


@dataclass
class AnalysisResult:
    out_dir: str
    segments: DataFrame

    def output(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/{name}")


def analyze_csv_log(spark: SparkSession, path: str, out_dir: str) -> AnalysisResult:
    """The same statistics straight from a CSV log without times of receipt.

    Columns are found by the names in the header; the run fails if one of the
    four is missing. Failing rows stay in the written log with their raw values
    and a reason (see ``read_quarantine_table``).
    """
    return analyze_test(read_raw_event_log(spark, path), out_dir)


def analyze_test(raw: DataFrame, out_dir: str) -> AnalysisResult:
    """Write the named statistics of one test log under ``out_dir``."""
    spark = raw.sparkSession
    out_dir = out_dir.rstrip("/")
    log = ingest_action_log(raw, f"{out_dir}/action_log")
    with shuffles_sized_for(log):
        _write_statistics(log, out_dir)
    return AnalysisResult(out_dir, spark.read.parquet(f"{out_dir}/segment_evidence"))


def _write_statistics(log: DataFrame, out_dir: str) -> None:
    spark = log.sparkSession
    profiles.user_profiles(log).write.mode("overwrite").parquet(f"{out_dir}/user_profiles")
    prof = spark.read.parquet(f"{out_dir}/user_profiles")
    valid = profiles.valid_users(prof)

    outputs = {
        "segment_statistics": segments.segment_statistics(valid),
        "conversion_prior": conversion.conversion_prior(prof),
        "arrival_rates": traffic.arrival_rates(valid),
        "median_action_time": timing.median_action_time(
            timing.consecutive_events(timing.time_to_next_event(log))
        ),
        "segment_evidence": segments.segment_evidence(valid),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
