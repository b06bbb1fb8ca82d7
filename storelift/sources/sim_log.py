"""Simulator output: run table and the actions each run logged.

A simulator run writes one row per simulated action with the visitor's
number within the run, an encoded store ("0", "1", "2") and the event time
in hours since midnight of the simulated test's first day. A restarted run
may have written its whole log twice; rows equal in (run_id, rowIndex) are
copies and are kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIM_COLUMNS = ("run_id", "row_index", "user_no", "variant", "action", "event_hours", "finished")


def run_status(sim_runs: DataFrame) -> DataFrame:
    """Per run: whether it finished (a non-null finished_at)."""
    return sim_runs.select("run_id", F.col("finished_at").isNotNull().alias("finished"))


def ingest_sim_log(sim_log: DataFrame, sim_runs: DataFrame) -> DataFrame:
    """One row per (run_id, rowIndex), tagged with the run's completion.

    finished is NULL for rows of a run missing from the run table.
    """
    distinct = sim_log.dropDuplicates(["run_id", "rowIndex"]).select(
        "run_id",
        F.col("rowIndex").alias("row_index"),
        F.col("uId").alias("user_no"),
        F.col("storeId").alias("variant"),
        "action",
        F.col("eventTime").alias("event_hours"),
    )
    return distinct.join(run_status(sim_runs), "run_id", "left").select(*SIM_COLUMNS)


def write_sim_log(sim: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated simulated log as Parquet and read it back."""
    sim.write.mode("overwrite").parquet(path)
    return sim.sparkSession.read.parquet(path)


# Reference SQL (DuckDB dialect) over raw ``sim_log`` and ``sim_runs``.
INGEST_SIM_LOG_SQL = r"""
SELECT l.run_id, l.rowIndex AS row_index, l.uId AS user_no, l.storeId AS variant, l.action,
       l.eventTime AS event_hours,
       CASE WHEN r.run_id IS NULL THEN NULL ELSE r.finished_at IS NOT NULL END AS finished
FROM (SELECT DISTINCT * FROM sim_log) l LEFT JOIN sim_runs r USING (run_id)
"""
