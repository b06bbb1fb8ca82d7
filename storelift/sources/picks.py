"""Decisions of test procedures on simulated runs.

A procedure (fixed-horizon z-test, Beta probability-of-best, sequential
ratio) looks at the first ``cutoff_hour`` hours of a run and picks a store,
or none yet. A key (run, procedure, cutoff) can be decided again later; the
latest decision counts, ties going to the smaller pick with no-pick first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelift.sources.parts import LevelledTable

PICK_KEY = ["run_id", "procedure", "cutoff_hour"]
PICK_COLUMNS = ["run_id", "procedure", "cutoff_hour", "picked_store", "decided_at"]


def _latest_order():
    return [F.col("decided_at").desc(), F.col("picked_store").asc_nulls_first()]


def latest_procedure_picks(picks: DataFrame) -> DataFrame:
    """The current decision per key and how many versions the key had.

    Keys have a handful of versions each, so the window partitions by key
    stay tiny however many runs there are.
    """
    w = Window.partitionBy(*PICK_KEY)
    ranked = picks.select(
        *PICK_COLUMNS,
        F.row_number().over(w.orderBy(*_latest_order())).alias("_rn"),
        F.count(F.lit(1)).over(w).alias("n_versions"),
    )
    return ranked.filter(F.col("_rn") == 1).select(*PICK_COLUMNS, "n_versions")


def merge_decisions(decisions: DataFrame) -> DataFrame:
    """One row per key from several loads' latest decisions: the latest of all, with the version counts added up."""
    w = Window.partitionBy(*PICK_KEY)
    ranked = decisions.select(
        "*",
        F.row_number().over(w.orderBy(*_latest_order())).alias("_rn"),
        F.sum("n_versions").over(w).alias("_versions"),
    )
    return ranked.filter(F.col("_rn") == 1).select(*PICK_COLUMNS, F.col("_versions").alias("n_versions"))


class DecisionsTable(LevelledTable):
    """A decisions table kept current by loads of new picks; a load that runs again replaces its own rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, merge_decisions)

    def load(self, picks: DataFrame, load_id: str) -> None:
        self.replace(load_id, latest_procedure_picks(picks))

    def current(self) -> DataFrame:
        decisions = self.rows()
        if decisions is None:
            raise ValueError(f"no decision was loaded under {self.path}")
        return merge_decisions(decisions)


# Reference SQL (DuckDB dialect) over the raw ``procedure_picks``.
LATEST_PROCEDURE_PICKS_SQL = r"""
SELECT run_id, procedure, cutoff_hour, picked_store, decided_at, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, procedure, cutoff_hour
                               ORDER BY decided_at DESC, picked_store ASC NULLS FIRST) AS rn,
         CAST(count(*) OVER (PARTITION BY run_id, procedure, cutoff_hour) AS BIGINT) AS n_versions
  FROM procedure_picks) WHERE rn = 1
"""
