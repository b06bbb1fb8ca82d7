"""Ready-to-run jobs: each takes a session and the folder holding the tables.

The folder holds one Parquet table per name: ``action_log`` (raw collector
rows), ``store_variants`` (variant dictionary), ``sim_runs``, ``sim_log`` and
``procedure_picks`` (simulator runs and test-procedure decisions). Every job
reads what it needs from there and returns a lazy DataFrame; jobs that also
write tables place them under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelift.operators import conversion, profiles, segments, timing, traffic
from storelift.sources.action_log import load_clean_log, read_action_log
from storelift.sources.scan import read_large_table
from storelift.session import ensure_checkpoint_dir, has_checkpoint_dir


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean typed action log."""
    return load_clean_log(spark, table_path(base_dir, "action_log"))


def raw_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_action_log(spark, table_path(base_dir, "action_log"))


def store_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "store_variants"))


class Tables:
    """Derived tables of one log, built lazily and shared within a job."""

    def __init__(self, spark: SparkSession, base_dir: str, reuse_profiles: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.reuse_profiles = reuse_profiles
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def log(self) -> DataFrame:
        return self._get("log", lambda: clean(self.spark, self.base_dir))

    @property
    def profiles(self) -> DataFrame:
        """One row per user. Jobs that read the profiles several times (for
        example a prior or a date range as scalar subqueries next to the main
        aggregate) set ``reuse_profiles``: the profiles are then written once
        to the shared checkpoint folder and every reader scans that copy
        instead of aggregating the raw log again. The copy also cuts the
        lineage, so a lost executor does not send later stages back to the
        raw scan. Without a checkpoint folder the profiles stay a lazy plan:
        the result is the same, only re-planned per reader."""
        def build():
            built = profiles.user_profiles(self.log)
            if self.reuse_profiles and has_checkpoint_dir(self.spark):
                ensure_checkpoint_dir(self.spark)
                built = built.checkpoint()
            return built
        return self._get("profiles", build)

    @property
    def valid(self) -> DataFrame:
        return self._get("valid", lambda: profiles.valid_users(self.profiles))

    @property
    def prior(self) -> DataFrame:
        return self._get("prior", lambda: conversion.conversion_prior(self.profiles))

    @property
    def evidence(self) -> DataFrame:
        return self._get("evidence", lambda: segments.segment_evidence(self.valid))

    @property
    def posterior(self) -> DataFrame:
        return self._get("posterior", lambda: conversion.segment_posterior(self.evidence, self.prior))

    @property
    def shares(self) -> DataFrame:
        return self._get("shares", lambda: segments.behaviour_shares(segments.segment_frequencies(self.valid)))

    @property
    def rates(self) -> DataFrame:
        return self._get("rates", lambda: conversion.conversion_rates(self.profiles))

    @property
    def bounds(self) -> DataFrame:
        return self._get("bounds", lambda: traffic.experiment_bounds(self.valid))

    @property
    def trimmed(self) -> DataFrame:
        return self._get("trimmed", lambda: traffic.trim_boundary_dates(self.valid, self.bounds))

    @property
    def arrival(self) -> DataFrame:
        return self._get("arrival", lambda: traffic.arrival_rates(self.valid))

    @property
    def steps(self) -> DataFrame:
        """Every row with the same user's next action."""
        return self._get("steps", lambda: timing.next_events(self.log))

    @property
    def gaps(self) -> DataFrame:
        return self._get("gaps", lambda: self.steps.select(*timing.GAP_COLUMNS))

    @property
    def consecutive(self) -> DataFrame:
        return self._get("consecutive", lambda: timing.consecutive_events(self.gaps))


# Profiles and validity ------------------------------------------------------

def user_profiles(spark, base_dir):
    return Tables(spark, base_dir).profiles


def valid_users(spark, base_dir):
    return Tables(spark, base_dir).valid.select(
        "user_id", "variant", "start_time", "weekend", "n_view", "n_conversion",
        "active_actions", "behaviour",
    )


def exposed_users(spark, base_dir):
    return profiles.exposed_users(Tables(spark, base_dir).profiles).select(
        "user_id", "variant", "weekend", "n_conversion", "behaviour"
    )


def invalid_user_reasons(spark, base_dir):
    return profiles.invalid_user_reasons(Tables(spark, base_dir).profiles)


def action_counts(spark, base_dir):
    return profiles.action_counts(clean(spark, base_dir))


def first_touch_variant(spark, base_dir):
    return profiles.first_touch_variant(clean(spark, base_dir))


def variant_switchers(spark, base_dir):
    return profiles.variant_switchers(clean(spark, base_dir))


def first_event_time(spark, base_dir):
    return profiles.first_event_time(clean(spark, base_dir))


def top_users_by_events(spark, base_dir):
    return profiles.top_users_by_events(clean(spark, base_dir))


# Segments -------------------------------------------------------------------

def segment_frequencies(spark, base_dir):
    return segments.segment_frequencies(Tables(spark, base_dir).valid)


def segment_evidence(spark, base_dir):
    return Tables(spark, base_dir).evidence


def segment_statistics(spark, base_dir):
    return segments.segment_statistics(Tables(spark, base_dir).valid)


def behaviour_shares(spark, base_dir):
    return Tables(spark, base_dir).shares


def repeat_distribution(spark, base_dir):
    return segments.repeat_distribution(Tables(spark, base_dir).valid)


def decode_signature(spark, base_dir):
    return segments.decode_signature(Tables(spark, base_dir).valid)


# Conversion -----------------------------------------------------------------

def conversion_prior(spark, base_dir):
    return Tables(spark, base_dir).prior


def segment_posterior(spark, base_dir):
    return Tables(spark, base_dir, reuse_profiles=True).posterior


def segment_posterior_by_cutoff(spark, base_dir):
    t = Tables(spark, base_dir, reuse_profiles=True)
    return conversion.segment_posterior_by_cutoff(t.valid, t.evidence, t.bounds, t.prior)


def segment_posterior_per_person(spark, base_dir):
    return conversion.segment_posterior_per_person(Tables(spark, base_dir, reuse_profiles=True).profiles)


def conversion_model_backtest(spark, base_dir):
    return conversion.conversion_model_backtest(Tables(spark, base_dir).profiles)


def score_users(spark, base_dir):
    t = Tables(spark, base_dir, reuse_profiles=True)
    return conversion.score_users(t.profiles, t.posterior, t.prior)


def expected_conversion(spark, base_dir):
    t = Tables(spark, base_dir, reuse_profiles=True)
    return conversion.expected_conversion(t.shares, t.posterior)


def conversion_rates(spark, base_dir):
    return Tables(spark, base_dir).rates


def weekend_lift(spark, base_dir):
    return conversion.weekend_lift(Tables(spark, base_dir).profiles)


def best_variant(spark, base_dir):
    return conversion.best_variant(Tables(spark, base_dir).rates)


def funnel_by_variant(spark, base_dir):
    return conversion.funnel_by_variant(Tables(spark, base_dir).profiles)


def labelled_conversion_rates(spark, base_dir):
    return conversion.labelled_conversion_rates(
        Tables(spark, base_dir).rates, store_variants(spark, base_dir)
    )


def segment_conversion_report(spark, base_dir):
    t = Tables(spark, base_dir, reuse_profiles=True)
    return conversion.segment_conversion_report(t.evidence, t.posterior)


def expected_vs_actual_conversion(spark, base_dir):
    t = Tables(spark, base_dir, reuse_profiles=True)
    return conversion.expected_vs_actual_conversion(
        conversion.expected_conversion(t.shares, t.posterior), t.profiles
    )


def download_drivers(spark, base_dir):
    from storelift.operators.drivers import download_drivers as run
    return run(Tables(spark, base_dir).profiles)


# Traffic --------------------------------------------------------------------

def experiment_bounds(spark, base_dir):
    return Tables(spark, base_dir).bounds


def trim_boundary_dates(spark, base_dir):
    return Tables(spark, base_dir, reuse_profiles=True).trimmed.select("user_id", "start_date", "start_hour", "weekend")


def hourly_traffic(spark, base_dir):
    return traffic.hourly_traffic(Tables(spark, base_dir, reuse_profiles=True).trimmed)


def observed_days(spark, base_dir):
    return traffic.observed_days(Tables(spark, base_dir, reuse_profiles=True).trimmed)


def arrival_rates(spark, base_dir):
    return Tables(spark, base_dir).arrival


def expected_traffic(spark, base_dir):
    return traffic.expected_traffic(Tables(spark, base_dir).arrival)


def actual_vs_expected_traffic(spark, base_dir):
    t = Tables(spark, base_dir, reuse_profiles=True)
    return traffic.actual_vs_expected_traffic(t.valid, t.arrival)


def traffic_report(spark, base_dir):
    return traffic.traffic_report(Tables(spark, base_dir).valid)


def traffic_report_by_grain(spark, base_dir):
    return traffic.traffic_report_by_grain(Tables(spark, base_dir).valid)


def observed_experiment_clock(spark, base_dir):
    t = Tables(spark, base_dir)
    return traffic.observed_experiment_clock(t.log, t.bounds)


def daily_variant_traffic(spark, base_dir):
    return traffic.daily_variant_traffic(Tables(spark, base_dir).profiles)


def approx_unique_visitors(spark, base_dir):
    return traffic.approx_unique_visitors(clean(spark, base_dir))


# Timing ---------------------------------------------------------------------

def time_to_next_event(spark, base_dir):
    return Tables(spark, base_dir).gaps


def consecutive_events(spark, base_dir):
    return Tables(spark, base_dir).consecutive


def median_action_time(spark, base_dir):
    return timing.median_action_time(Tables(spark, base_dir).consecutive)


def median_action_time_by_variant(spark, base_dir):
    return timing.median_action_time_by_variant(Tables(spark, base_dir).consecutive)


def approx_median_action_time(spark, base_dir):
    return timing.approx_median_action_time(Tables(spark, base_dir).consecutive)


def paths_to_download(spark, base_dir):
    from storelift.operators.paths import paths_to_download as run
    t = Tables(spark, base_dir)
    return run(t.steps, t.valid)


# Data quality ---------------------------------------------------------------

def quarantine_report(spark, base_dir):
    from storelift.operators.quality import quarantine_report as report
    return report(raw_log(spark, base_dir))


def late_rows_report(spark, base_dir):
    from storelift.operators.quality import late_rows_report as report
    return report(clean(spark, base_dir))


def duplicate_rows_report(spark, base_dir):
    from storelift.operators.quality import duplicate_rows_report as report
    return report(raw_log(spark, base_dir))


def dedupe_action_log(spark, base_dir):
    from storelift.operators.quality import dedupe_action_log as dedupe
    return dedupe(clean(spark, base_dir))


def unmatched_store_rows(spark, base_dir):
    from storelift.operators.quality import unmatched_store_rows as report
    return report(raw_log(spark, base_dir), store_variants(spark, base_dir))


# Encoding -------------------------------------------------------------------

def encode_user_ids(spark, base_dir):
    from storelift.operators.encoding import encode_user_ids as encode
    return encode(clean(spark, base_dir))


def encode_store_ids(spark, base_dir):
    from storelift.operators.encoding import encode_store_ids as encode
    return encode(clean(spark, base_dir))


# Decisions ------------------------------------------------------------------

def winner_by_cutoff(spark, base_dir):
    from storelift.operators.decisions import winner_by_cutoff as run
    t = Tables(spark, base_dir, reuse_profiles=True)
    return run(t.profiles, t.rates, t.bounds)


def prob_best_by_cutoff(spark, base_dir):
    from storelift.operators.decisions import prob_best_by_cutoff as run
    t = Tables(spark, base_dir, reuse_profiles=True)
    return run(t.profiles, t.rates, t.bounds, t.prior)


def posterior_prob_best(spark, base_dir):
    from storelift.operators.decisions import posterior_prob_best as run
    t = Tables(spark, base_dir, reuse_profiles=True)
    return run(t.rates, t.prior)


def variant_credible_intervals(spark, base_dir):
    from storelift.operators.decisions import variant_credible_intervals as run
    t = Tables(spark, base_dir, reuse_profiles=True)
    return run(t.rates, t.prior)


def bootstrap_winner_share(spark, base_dir):
    from storelift.operators.decisions import bootstrap_winner_share as run
    return run(Tables(spark, base_dir).profiles)


def results_as_received(spark, base_dir):
    from storelift.operators.received import results_as_received as run
    t = Tables(spark, base_dir)
    return run(t.log, t.valid)


def split_balance_check(spark, base_dir):
    from storelift.operators.decisions import split_balance_check as run
    return run(Tables(spark, base_dir).profiles, store_variants(spark, base_dir))


def assign_variants(spark, base_dir):
    """Users of the log split across the live variants of the dictionary."""
    from pyspark.sql import functions as F

    from storelift.operators.decisions import assign_variants as run
    live = store_variants(spark, base_dir).filter("in_split").select(F.col("storeId").alias("variant"))
    return run(Tables(spark, base_dir).profiles.select("user_id"), live, seed=0)


# Simulated runs -------------------------------------------------------------

class SimTables:
    """Derived tables of the simulator outputs, built lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        from storelift.operators import simulated
        from storelift.sources import picks, sim_log

        self.spark = spark
        self.runs = spark.read.parquet(table_path(base_dir, "sim_runs"))
        raw = read_large_table(spark, table_path(base_dir, "sim_log"))
        self.sim = sim_log.ingest_sim_log(raw, self.runs)
        self.profiles = simulated.sim_user_profiles(self.sim)
        self.summary = simulated.sim_run_summary(self.profiles)
        self.winners = simulated.sim_run_winner(self.summary)
        self.picks = picks.latest_procedure_picks(spark.read.parquet(table_path(base_dir, "procedure_picks")))


def ingest_sim_log(spark, base_dir):
    """Write the deduplicated simulated log as a table and return it."""
    from storelift.session import new_output_dir
    from storelift.sources.sim_log import write_sim_log
    return write_sim_log(SimTables(spark, base_dir).sim, new_output_dir(spark, "ingest_sim_log"))


def experiment_clock(spark, base_dir):
    from storelift.operators.simulated import experiment_clock as run
    s = SimTables(spark, base_dir)
    return run(s.sim, s.runs)


def sim_run_summary(spark, base_dir):
    return SimTables(spark, base_dir).summary


def sim_run_winner(spark, base_dir):
    return SimTables(spark, base_dir).winners


def sim_run_validity(spark, base_dir):
    from storelift.operators.simulated import sim_run_validity as run
    return run(SimTables(spark, base_dir).profiles)


def stopped_runs_report(spark, base_dir):
    from storelift.operators.simulated import stopped_runs_report as run
    s = SimTables(spark, base_dir)
    return run(s.sim, s.runs)


def sim_cutoff_rates(spark, base_dir):
    from storelift.operators.simulated import sim_cutoff_rates as run
    s = SimTables(spark, base_dir)
    return run(s.sim, s.runs)


def sim_winner_share(spark, base_dir):
    from storelift.operators.simulated import sim_winner_share as run
    return run(SimTables(spark, base_dir).winners)


def latest_procedure_picks(spark, base_dir):
    """Latest decision per key, upserted into a decisions table under the checkpoint folder."""
    from storelift.session import job_dir
    from storelift.sources.picks import DecisionsTable
    table = DecisionsTable(spark, job_dir(spark, "latest_procedure_picks", table_path(base_dir, "procedure_picks")))
    table.load(spark.read.parquet(table_path(base_dir, "procedure_picks")), load_id="all")
    return table.current()


def procedure_agreement(spark, base_dir):
    from storelift.operators.procedures import procedure_agreement as run
    s = SimTables(spark, base_dir)
    return run(s.picks, s.winners)


def earliest_reliable_cutoff(spark, base_dir):
    from storelift.operators.procedures import earliest_reliable_cutoff, procedure_agreement
    s = SimTables(spark, base_dir)
    return earliest_reliable_cutoff(procedure_agreement(s.picks, s.winners))


def sim_vs_observed_rates(spark, base_dir):
    from storelift.operators.simulated import sim_vs_observed_rates as run
    s = SimTables(spark, base_dir)
    return run(s.profiles, s.runs, Tables(spark, base_dir).arrival)


def real_vs_simulated_timeline(spark, base_dir):
    from storelift.operators.simulated import real_vs_simulated_timeline as run
    s = SimTables(spark, base_dir)
    t = Tables(spark, base_dir, reuse_profiles=True)
    return run(t.valid, t.bounds, s.profiles, s.runs)


def sim_vs_observed_flow(spark, base_dir):
    from storelift.operators.simulated import sim_vs_observed_flow as run
    s = SimTables(spark, base_dir)
    t = Tables(spark, base_dir)
    return run(t.steps, t.valid, s.sim, s.profiles)


def procedure_scorecard(spark, base_dir):
    from storelift.operators.procedures import procedure_scorecard as run
    s = SimTables(spark, base_dir)
    return run(s.picks, s.winners, s.profiles, s.runs)


def replay_ztest_on_runs(spark, base_dir):
    """Write the z-test's picks and their agreement per cutoff; returns the picks."""
    from storelift.plans.evaluate import replay_ztest_on_runs as run
    from storelift.session import new_output_dir
    s = SimTables(spark, base_dir)
    return run(s.sim, s.runs, new_output_dir(spark, "replay_ztest_on_runs"))


def replay_bandit_on_runs(spark, base_dir):
    """Write each run's replay and how often the bandit finds the winner; returns the replays."""
    from storelift.plans.evaluate import replay_bandit_on_runs as run
    from storelift.session import new_output_dir
    return run(SimTables(spark, base_dir).sim, new_output_dir(spark, "replay_bandit_on_runs"))


def sim_vs_observed_behaviour_mix(spark, base_dir):
    from storelift.operators.encoding import encode_store_ids
    from storelift.operators.simulated import sim_vs_observed_behaviour_mix as run
    s = SimTables(spark, base_dir)
    t = Tables(spark, base_dir)
    return run(s.profiles, s.runs, t.shares, encode_store_ids(t.log))


def sim_behaviour_repeats(spark, base_dir):
    from storelift.operators.simulated import sim_behaviour_repeats as run
    s = SimTables(spark, base_dir)
    return run(s.profiles, segments.repeat_distribution(Tables(spark, base_dir).valid))


# Jobs that write tables -----------------------------------------------------

def ingest_action_log(spark, base_dir):
    """Write the clean log and quarantine under the checkpoint folder; return the clean log."""
    from storelift.session import new_output_dir
    from storelift.sources.action_log import ingest_action_log as ingest
    return ingest(raw_log(spark, base_dir), new_output_dir(spark, "ingest_action_log"))


def write_event_log(spark, base_dir):
    from storelift.session import new_output_dir
    from storelift.sources.event_csv import write_event_log as write
    return write(clean(spark, base_dir), new_output_dir(spark, "write_event_log"))


def analyze_test(spark, base_dir):
    from storelift.plans.analyze import analyze_test as run
    from storelift.session import new_output_dir
    return run(raw_log(spark, base_dir), new_output_dir(spark, "analyze_test")).segments


def evaluate_procedures(spark, base_dir):
    from storelift.plans.evaluate import evaluate_procedures as run
    from storelift.session import new_output_dir
    return run(
        read_large_table(spark, table_path(base_dir, "sim_log")),
        spark.read.parquet(table_path(base_dir, "sim_runs")),
        spark.read.parquet(table_path(base_dir, "procedure_picks")),
        new_output_dir(spark, "evaluate_procedures"),
    )


def merge_action_batches(spark, base_dir):
    from storelift.plans.batches import merge_action_batches as run
    from storelift.session import job_dir
    return run(raw_log(spark, base_dir), job_dir(spark, "merge_action_batches", table_path(base_dir, "action_log")))


def upsert_user_profiles(spark, base_dir):
    from storelift.plans.batches import upsert_user_profiles as run
    from storelift.session import job_dir
    return run(raw_log(spark, base_dir), job_dir(spark, "upsert_user_profiles", table_path(base_dir, "action_log")))


# Streams --------------------------------------------------------------------

def stream_user_profiles(spark, base_dir):
    from storelift.session import job_dir
    from storelift.streaming.profiles import stream_user_profiles as run
    return run(spark, table_path(base_dir, "action_log"), job_dir(spark, "stream_user_profiles", table_path(base_dir, "action_log")))


def stream_hourly_arrivals(spark, base_dir):
    from storelift.session import job_dir
    from storelift.streaming.profiles import stream_hourly_arrivals as run
    return run(spark, table_path(base_dir, "action_log"), job_dir(spark, "stream_hourly_arrivals", table_path(base_dir, "action_log")))


def stream_variant_conversions(spark, base_dir):
    from storelift.session import job_dir
    from storelift.streaming.profiles import stream_variant_conversions as run
    return run(spark, table_path(base_dir, "action_log"), job_dir(spark, "stream_variant_conversions", table_path(base_dir, "action_log")))


def stream_hourly_unique_visitors(spark, base_dir):
    from storelift.session import job_dir
    from storelift.streaming.visitors import stream_hourly_unique_visitors as run
    return run(spark, table_path(base_dir, "action_log"), job_dir(spark, "stream_hourly_unique_visitors", table_path(base_dir, "action_log")))


def stream_quarantine_report(spark, base_dir):
    from storelift.session import job_dir
    from storelift.streaming.quality import stream_quarantine_report as run
    return run(spark, table_path(base_dir, "action_log"), job_dir(spark, "stream_quarantine_report", table_path(base_dir, "action_log")))


def stream_latest_procedure_picks(spark, base_dir):
    from storelift.session import job_dir
    from storelift.streaming.decisions import stream_latest_procedure_picks as run
    return run(spark, table_path(base_dir, "procedure_picks"),
               job_dir(spark, "stream_latest_procedure_picks", table_path(base_dir, "procedure_picks")))


def parse_event_time(spark, base_dir):
    from storelift.sources.action_log import parse_event_time_texts
    return parse_event_time_texts(raw_log(spark, base_dir))


def one_hot_actions(spark, base_dir):
    from storelift.operators.encoding import one_hot_actions as run
    return run(clean(spark, base_dir))
