"""Reference SQL (DuckDB dialect) for checking the Spark jobs.

Each job whose result SQL can state exactly has its SQL beside its code (the
``*_SQL`` constants). This module chains the shared derived tables as common
table expressions over the raw tables (``action_log``, ``store_variants``,
...) so every statement runs on its own against those tables.
"""

from __future__ import annotations

from storelift.operators import conversion as C
from storelift.operators import decisions as DC
from storelift.operators import encoding as E
from storelift.operators import procedures as PR
from storelift.operators import simulated as SIM
from storelift.operators import paths as PA
from storelift.operators import profiles as P
from storelift.operators import quality as Q
from storelift.operators import received as RC
from storelift.operators import segments as S
from storelift.operators import timing as T
from storelift.operators import traffic as R
from storelift.sources import action_log as L
from storelift.sources import picks as PK
from storelift.sources import sim_log as SL
from storelift.streaming import quality as SQ

# Derived tables in dependency order: name -> SQL over earlier names.
_VIEWS = (
    ("clean", L.CLEAN_LOG_SQL),
    ("profiles", P.USER_PROFILES_SQL),
    ("valid", "SELECT * FROM profiles WHERE validity_score = 1"),
    ("prior", C.CONVERSION_PRIOR_SQL),
    ("evidence", S.SEGMENT_EVIDENCE_SQL),
    ("posterior", C.SEGMENT_POSTERIOR_SQL),
    ("rates", C.CONVERSION_RATES_SQL),
    ("expected", C.EXPECTED_CONVERSION_SQL),
    ("trimmed", R.TRIM_BOUNDARY_DATES_SQL),
    ("arrival", R.ARRIVAL_RATES_SQL),
    ("expected_traffic", R.EXPECTED_TRAFFIC_SQL),
    ("gaps", T.TIME_TO_NEXT_EVENT_SQL),
    ("sim", SL.INGEST_SIM_LOG_SQL),
    ("sim_profiles", SIM.SIM_USER_PROFILES_SQL),
    ("sim_summary", SIM.SIM_RUN_SUMMARY_SQL),
    ("sim_winners", SIM.SIM_RUN_WINNER_SQL),
    ("latest_picks", PK.LATEST_PROCEDURE_PICKS_SQL),
    ("cutoff_rates", SIM.SIM_CUTOFF_RATES_SQL),
    ("agreement", PR.PROCEDURE_AGREEMENT_SQL),
)

_PREFIX = "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in _VIEWS) + "\n"


def statement(body: str) -> str:
    """A complete statement: the shared derived tables, then ``body``.

    A body with its own WITH clause joins the shared list of tables.
    """
    text = body.strip()
    if text[:5].upper() == "WITH ":
        return _PREFIX.rstrip() + ",\n" + text[5:]
    return _PREFIX + text


def view(name: str) -> str:
    return statement(f"SELECT * FROM {name}")


def reference_sql() -> dict[str, str]:
    """Job name -> reference statement over the raw tables."""
    return {
        "user_profiles": view("profiles"),
        "valid_users": statement(
            "SELECT user_id, variant, start_time, weekend, n_view, n_conversion, active_actions, behaviour "
            "FROM valid"
        ),
        "exposed_users": statement(
            "SELECT user_id, variant, weekend, n_conversion, behaviour FROM valid WHERE n_view = 1"
        ),
        "invalid_user_reasons": statement(P.INVALID_USER_REASONS_SQL),
        "action_counts": statement(P.ACTION_COUNTS_SQL),
        "first_touch_variant": statement(P.FIRST_TOUCH_VARIANT_SQL),
        "variant_switchers": statement(P.VARIANT_SWITCHERS_SQL),
        "first_event_time": statement(P.FIRST_EVENT_TIME_SQL),
        "top_users_by_events": statement(P.TOP_USERS_BY_EVENTS_SQL),
        "segment_frequencies": statement(S.SEGMENT_FREQUENCIES_SQL),
        "segment_evidence": view("evidence"),
        "segment_statistics": statement(S.SEGMENT_STATISTICS_SQL),
        "behaviour_shares": statement(S.BEHAVIOUR_SHARES_SQL),
        "repeat_distribution": statement(S.REPEAT_DISTRIBUTION_SQL),
        "decode_signature": statement(S.DECODE_SIGNATURE_SQL),
        "conversion_prior": view("prior"),
        "segment_posterior": view("posterior"),
        "score_users": statement(C.SCORE_USERS_SQL),
        "expected_conversion": view("expected"),
        "conversion_rates": view("rates"),
        "weekend_lift": statement(C.WEEKEND_LIFT_SQL),
        "best_variant": statement(C.BEST_VARIANT_SQL),
        "funnel_by_variant": statement(C.FUNNEL_BY_VARIANT_SQL),
        "labelled_conversion_rates": statement(C.LABELLED_CONVERSION_RATES_SQL),
        "segment_conversion_report": statement(C.SEGMENT_CONVERSION_REPORT_SQL),
        "expected_vs_actual_conversion": statement(C.EXPECTED_VS_ACTUAL_CONVERSION_SQL),
        "experiment_bounds": statement(R.EXPERIMENT_BOUNDS_SQL),
        "trim_boundary_dates": view("trimmed"),
        "hourly_traffic": statement(R.HOURLY_TRAFFIC_SQL),
        "observed_days": statement(R.OBSERVED_DAYS_SQL),
        "arrival_rates": view("arrival"),
        "expected_traffic": view("expected_traffic"),
        "actual_vs_expected_traffic": statement(R.ACTUAL_VS_EXPECTED_TRAFFIC_SQL),
        "traffic_report": statement(R.TRAFFIC_REPORT_SQL),
        "daily_variant_traffic": statement(R.DAILY_VARIANT_TRAFFIC_SQL),
        "time_to_next_event": view("gaps"),
        "consecutive_events": statement(T.CONSECUTIVE_EVENTS_SQL),
        "median_action_time": statement(T.MEDIAN_ACTION_TIME_SQL),
        "median_action_time_by_variant": statement(T.MEDIAN_ACTION_TIME_BY_VARIANT_SQL),
        "quarantine_report": L.QUARANTINE_REPORT_SQL,
        "late_rows_report": statement(Q.LATE_ROWS_REPORT_SQL),
        "duplicate_rows_report": Q.DUPLICATE_ROWS_REPORT_SQL,
        "dedupe_action_log": statement(Q.DEDUPE_ACTION_LOG_SQL),
        "encode_user_ids": statement(E.ENCODE_USER_IDS_SQL),
        "encode_store_ids": statement(E.ENCODE_STORE_IDS_SQL),
        "ingest_sim_log": view("sim"),
        "experiment_clock": statement(SIM.EXPERIMENT_CLOCK_SQL),
        "sim_run_summary": view("sim_summary"),
        "sim_run_winner": view("sim_winners"),
        "sim_run_validity": statement(SIM.SIM_RUN_VALIDITY_SQL),
        "stopped_runs_report": statement(SIM.STOPPED_RUNS_REPORT_SQL),
        "sim_winner_share": statement(SIM.SIM_WINNER_SHARE_SQL),
        "sim_cutoff_rates": view("cutoff_rates"),
        "real_vs_simulated_timeline": statement(SIM.REAL_VS_SIMULATED_TIMELINE_SQL),
        "sim_vs_observed_flow": statement(SIM.SIM_VS_OBSERVED_FLOW_SQL),
        "procedure_scorecard": statement(PR.PROCEDURE_SCORECARD_SQL),
        "replay_ztest_on_runs": statement(PR.REPLAY_ZTEST_SQL),
        "traffic_report_by_grain": statement(R.TRAFFIC_REPORT_BY_GRAIN_SQL),
        "observed_experiment_clock": statement(R.OBSERVED_EXPERIMENT_CLOCK_SQL),
        "segment_posterior_by_cutoff": statement(C.SEGMENT_POSTERIOR_BY_CUTOFF_SQL),
        "segment_posterior_per_person": statement(C.SEGMENT_POSTERIOR_PER_PERSON_SQL),
        "conversion_model_backtest": statement(C.CONVERSION_MODEL_BACKTEST_SQL),
        "paths_to_download": statement(PA.PATHS_TO_DOWNLOAD_SQL),
        "results_as_received": statement(RC.RESULTS_AS_RECEIVED_SQL),
        "stream_quarantine_report": SQ.STREAM_QUARANTINE_REPORT_SQL,
        "latest_procedure_picks": view("latest_picks"),
        "procedure_agreement": view("agreement"),
        "earliest_reliable_cutoff": statement(PR.EARLIEST_RELIABLE_CUTOFF_SQL),
        "analyze_test": view("evidence"),
        "parse_event_time": L.PARSE_EVENT_TIME_SQL,
        "unmatched_store_rows": L.UNMATCHED_STORE_ROWS_SQL,
        "one_hot_actions": statement(E.ONE_HOT_ACTIONS_SQL),
        "winner_by_cutoff": statement(DC.WINNER_BY_CUTOFF_SQL),
        "evaluate_procedures": view("agreement"),
        "merge_action_batches": view("clean"),
        "ingest_action_log": view("clean"),
        "upsert_user_profiles": statement(
            "SELECT user_id, variant, start_time, n_entry, n_view, n_conversion, active_actions, "
            "validity_score, behaviour FROM profiles"
        ),
        "stream_user_profiles": statement(
            "SELECT user_id, variant, start_time, n_entry, n_view, n_conversion, active_actions, "
            "validity_score, behaviour FROM profiles"
        ),
        "stream_hourly_arrivals": statement(
            "SELECT start_date, start_hour, CAST(count(*) AS BIGINT) AS n_users FROM profiles GROUP BY ALL"
        ),
        "stream_variant_conversions": view("rates"),
        "stream_latest_procedure_picks": statement(
            "SELECT run_id, procedure, cutoff_hour, picked_store, decided_at FROM latest_picks"
        ),
    }
