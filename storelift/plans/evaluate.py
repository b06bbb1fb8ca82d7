"""The whole evaluation job for test procedures on simulated runs.

From the simulator logs and the procedures' decisions it writes: the
deduplicated simulated log, each run's winner, the latest decision per key
(upserted into a decisions table), the agreement per procedure and cutoff,
the earliest reliable cutoff per procedure, and the stopped runs to re-run.
Rewritten run logs count once, stopped runs are left out of agreement, and
only the latest decision per key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from storelift.operators import bandit, procedures, simulated
from storelift.sources.picks import DecisionsTable
from storelift.sources.sim_log import ingest_sim_log, write_sim_log


def replay_ztest_on_runs(sim: DataFrame, sim_runs: DataFrame, out_dir: str, z_min: float = 1.96) -> DataFrame:
    """Replay a z-test on every simulated run; returns its pick at each cutoff.

    Its agreement with the full runs is written to ``{out_dir}/agreement``.
    """
    winners = simulated.sim_run_winner(simulated.sim_run_summary(simulated.sim_user_profiles(sim)))
    rates = simulated.sim_cutoff_rates(sim, sim_runs)
    procedures.replay_ztest(rates, winners, z_min).write.mode("overwrite").parquet(f"{out_dir}/picks")
    picks = sim.sparkSession.read.parquet(f"{out_dir}/picks")
    procedures.replayed_agreement(picks, winners).write.mode("overwrite").parquet(f"{out_dir}/agreement")
    return picks


def replay_bandit_on_runs(sim: DataFrame, out_dir: str) -> DataFrame:
    """Replay every finished simulated run under a bandit; returns one row per run.

    How often it finds the full run's winner is written to ``{out_dir}/agreement``.
    """
    profiles = simulated.sim_user_profiles(sim)
    winners = simulated.sim_run_winner(simulated.sim_run_summary(profiles))
    bandit.replay_bandit(profiles, winners).write.mode("overwrite").parquet(f"{out_dir}/runs")
    runs = sim.sparkSession.read.parquet(f"{out_dir}/runs")
    bandit.bandit_agreement(runs).write.mode("overwrite").parquet(f"{out_dir}/agreement")
    return runs


def evaluate_procedures(sim_log: DataFrame, sim_runs: DataFrame, picks: DataFrame, out_dir: str,
                        threshold: float = procedures.DEFAULT_THRESHOLD) -> DataFrame:
    """Write the evaluation outputs under ``out_dir``; returns the agreement table."""
    spark = sim_log.sparkSession
    out_dir = out_dir.rstrip("/")
    sim = write_sim_log(ingest_sim_log(sim_log, sim_runs), f"{out_dir}/ingest_sim_log")

    winners = simulated.sim_run_winner(simulated.sim_run_summary(simulated.sim_user_profiles(sim)))
    winners.write.mode("overwrite").parquet(f"{out_dir}/sim_run_winner")
    winners = spark.read.parquet(f"{out_dir}/sim_run_winner")

    decisions = DecisionsTable(spark, f"{out_dir}/latest_procedure_picks")
    decisions.load(picks, load_id="all")

    agreement = procedures.procedure_agreement(decisions.current(), winners)
    agreement.write.mode("overwrite").parquet(f"{out_dir}/procedure_agreement")
    agreement = spark.read.parquet(f"{out_dir}/procedure_agreement")

    procedures.earliest_reliable_cutoff(agreement, threshold).write.mode("overwrite").parquet(
        f"{out_dir}/earliest_reliable_cutoff"
    )
    simulated.stopped_runs_report(sim, sim_runs).write.mode("overwrite").parquet(
        f"{out_dir}/stopped_runs"
    )
    return agreement
