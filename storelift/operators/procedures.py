"""How well test procedures pick the winner of a full simulated run.

Agreement is measured on finished runs with a winner: for each procedure and
cutoff, the share of runs where the procedure's latest pick equals the store
that won the whole run. A procedure can stop at the earliest cutoff from
which its agreement stays at or above a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.9


def procedure_agreement(latest_picks: DataFrame, winners: DataFrame) -> DataFrame:
    """Per (procedure, cutoff): runs, decided picks, agreeing picks and rates."""
    done = winners.filter(F.col("finished") & F.col("winner").isNotNull()).select("run_id", "winner")
    joined = latest_picks.join(done, "run_id")
    agg = joined.groupBy("procedure", "cutoff_hour").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count("picked_store").alias("n_decided"),
        F.count_if(F.col("picked_store") == F.col("winner")).alias("n_agree"),
    )
    return agg.select(
        "*",
        (F.col("n_agree") / F.col("n_runs")).alias("agreement"),
        F.try_divide(F.col("n_agree").cast("double"), F.col("n_decided")).alias("decided_agreement"),
    )


def earliest_reliable_cutoff(agreement: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per procedure: smallest cutoff whose agreement, and every later one's, meets the threshold."""
    later = Window.partitionBy("procedure").orderBy(F.col("cutoff_hour").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    marked = agreement.select(
        "procedure", "cutoff_hour", "agreement",
        (F.min("agreement").over(later) >= threshold).alias("_holds"),
    )
    first = F.min(F.when(F.col("_holds"), F.struct("cutoff_hour", "agreement")))
    return marked.groupBy("procedure").agg(first.alias("_c")).select(
        "procedure",
        F.col("_c.cutoff_hour").alias("cutoff_hour"),
        F.col("_c.agreement").alias("agreement_at_cutoff"),
    )


def procedure_scorecard(latest_picks: DataFrame, winners: DataFrame, users: DataFrame, sim_runs: DataFrame) -> DataFrame:
    """Per procedure: how often its first decision is right, and how many paid visitors it takes until then.

    ``users`` are the simulated users with their first row's time. Users are
    counted per run and hour; those counts and the procedures' stops then form one
    line of time per run, on which a running sum gives the users before each stop.
    """
    done = winners.filter(F.col("finished") & F.col("winner").isNotNull()).select("run_id", "winner")
    first = F.min(F.when(F.col("picked_store").isNotNull(), F.struct("cutoff_hour", "picked_store")))
    stops = latest_picks.join(done, "run_id").groupBy("run_id", "procedure", "winner").agg(first.alias("_stop")).select(
        "run_id", "procedure",
        F.col("_stop.cutoff_hour").alias("_at"),
        (F.col("_stop.picked_store") == F.col("winner")).alias("_right"),
        F.lit(0).cast("bigint").alias("_n"),
    )
    # Stops are whole hours: a user started before one if their hour ends by then.
    elapsed = F.col("first_hours") - F.col("start_hour")
    arrivals = users.join(sim_runs.select("run_id", "start_hour"), "run_id").groupBy(
        "run_id", (F.floor(elapsed) + 1).cast("bigint").alias("_at")
    ).agg(F.count(F.lit(1)).alias("_n"))
    line = stops.unionByName(arrivals, allowMissingColumns=True)
    run = Window.partitionBy("run_id")
    until = run.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = line.select(
        "procedure", "_at", "_right", F.sum("_n").over(until).alias("_users"), F.sum("_n").over(run).alias("_all")
    ).filter(F.col("procedure").isNotNull())
    stopped = F.col("_at").isNotNull()
    agg = counted.groupBy("procedure").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count("_at").alias("n_stopped"),
        F.count_if("_right").alias("n_correct"),
        F.avg("_at").alias("mean_stop_hour"),
        F.avg(F.when(stopped, F.col("_users"))).alias("mean_users"),
        F.avg(F.when(stopped, F.col("_all"))).alias("mean_users_full"),
    )
    return agg.select(
        "procedure", "n_runs", "n_stopped", "n_correct", (F.col("n_correct") / F.col("n_runs")).alias("accuracy"),
        "mean_stop_hour", "mean_users", "mean_users_full",
    )


#: Name under which the replayed z-test appears among other procedures.
REPLAYED_ZTEST = "replayed_ztest"


def replay_ztest(cutoff_rates: DataFrame, winners: DataFrame, z_min: float = 1.96) -> DataFrame:
    """The pick of a two-sided z-test between the two best variants of each run, at every cutoff.

    The test needs a pooled rate strictly between 0 and 1; without one, or
    without a second variant, there is no z and no pick.
    """
    rated = F.when(
        F.col("conversion_rate").isNotNull(),
        F.struct((-F.col("conversion_rate")).alias("_worst"), "variant", F.col("n_conversions").alias("c"), F.col("n_exposed").alias("n")),
    )
    # A run has a handful of variants.
    tests = cutoff_rates.groupBy("run_id", "cutoff_hour").agg(F.array_sort(F.collect_list(rated)).alias("_v")).select(
        "run_id", "cutoff_hour", F.get("_v", F.lit(0)).alias("a"), F.get("_v", F.lit(1)).alias("b")
    )
    pooled = (F.col("a.c") + F.col("b.c")) / (F.col("a.n") + F.col("b.n"))
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("a.n") + 1 / F.col("b.n")))
    z = F.when((pooled > 0) & (pooled < 1), F.try_divide(F.col("a.c") / F.col("a.n") - F.col("b.c") / F.col("b.n"), spread))
    picks = tests.select(
        "run_id", "cutoff_hour", F.col("a.variant").alias("leader"), F.col("b.variant").alias("runner_up"), z.alias("z")
    ).select("*", F.when(F.col("z") >= z_min, F.col("leader")).alias("pick"))
    known = winners.filter("finished").select("run_id", "winner")
    return picks.join(known, "run_id", "left").select(
        "run_id", "cutoff_hour", "leader", "runner_up", "z", "pick", (F.col("pick") == F.col("winner")).alias("agrees")
    )


def replayed_agreement(replayed: DataFrame, winners: DataFrame) -> DataFrame:
    """How often the replayed test agrees with the full run, per cutoff."""
    picks = replayed.select("run_id", "cutoff_hour", F.lit(REPLAYED_ZTEST).alias("procedure"), F.col("pick").alias("picked_store"))
    return procedure_agreement(picks, winners)


# Reference SQL (DuckDB dialect) over ``latest_picks`` and ``sim_winners``.
PROCEDURE_SCORECARD_SQL = r"""
WITH done AS (SELECT run_id, winner FROM sim_winners WHERE finished AND winner IS NOT NULL),
s AS (SELECT run_id, procedure, winner, min(CASE WHEN picked_store IS NOT NULL THEN cutoff_hour END) AS stop
      FROM latest_picks JOIN done USING (run_id) GROUP BY ALL),
u AS (SELECT p.run_id, p.first_hours - r.start_hour AS elapsed FROM sim_profiles p JOIN sim_runs r USING (run_id)),
c AS (SELECT s.*, (SELECT any_value(picked_store) FROM latest_picks l WHERE l.run_id = s.run_id AND l.procedure = s.procedure
                   AND l.cutoff_hour = s.stop) = winner AS correct,
        (SELECT count(*) FROM u WHERE u.run_id = s.run_id AND u.elapsed < s.stop) AS n,
        (SELECT count(*) FROM u WHERE u.run_id = s.run_id) AS n_all FROM s)
SELECT procedure, CAST(count(*) AS BIGINT) AS n_runs, CAST(count(stop) AS BIGINT) AS n_stopped,
  CAST(count_if(coalesce(correct, false)) AS BIGINT) AS n_correct, count_if(coalesce(correct, false)) / count(*) AS accuracy,
  avg(stop) AS mean_stop_hour, avg(CASE WHEN stop IS NOT NULL THEN n END) AS mean_users,
  avg(CASE WHEN stop IS NOT NULL THEN n_all END) AS mean_users_full
FROM c GROUP BY procedure
"""

REPLAY_ZTEST_SQL = r"""
WITH k AS (SELECT *, row_number() OVER (PARTITION BY run_id, cutoff_hour ORDER BY conversion_rate DESC NULLS LAST, variant) AS r
           FROM cutoff_rates),
a AS (SELECT run_id, cutoff_hour,
        max(CASE WHEN r = 1 AND conversion_rate IS NOT NULL THEN variant END) AS leader,
        max(CASE WHEN r = 2 AND conversion_rate IS NOT NULL THEN variant END) AS runner_up,
        max(CASE WHEN r = 1 THEN n_conversions END) AS c1, max(CASE WHEN r = 1 THEN n_exposed END) AS n1,
        max(CASE WHEN r = 2 THEN n_conversions END) AS c2, max(CASE WHEN r = 2 THEN n_exposed END) AS n2
      FROM k GROUP BY ALL),
p AS (SELECT *, CASE WHEN runner_up IS NOT NULL THEN (c1 + c2) / (n1 + n2) END AS p FROM a),
z AS (SELECT run_id, cutoff_hour, leader, runner_up,
        CASE WHEN p > 0 AND p < 1 THEN (c1 / n1 - c2 / n2) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) END AS z FROM p)
SELECT z.*, CASE WHEN z >= 1.96 THEN leader END AS pick,
  CASE WHEN z >= 1.96 AND finished THEN leader = winner END AS agrees
FROM z LEFT JOIN sim_winners USING (run_id)
"""

PROCEDURE_AGREEMENT_SQL = r"""
WITH j AS (SELECT p.*, w.winner FROM latest_picks p
           JOIN (SELECT * FROM sim_winners WHERE finished AND winner IS NOT NULL) w USING (run_id))
SELECT procedure, cutoff_hour, CAST(count(*) AS BIGINT) AS n_runs, CAST(count(picked_store) AS BIGINT) AS n_decided,
  CAST(count_if(coalesce(picked_store = winner, false)) AS BIGINT) AS n_agree, count_if(coalesce(picked_store = winner, false)) / count(*) AS agreement,
  CASE WHEN count(picked_store) > 0 THEN count_if(coalesce(picked_store = winner, false)) / count(picked_store) END
    AS decided_agreement
FROM j GROUP BY ALL
"""

EARLIEST_RELIABLE_CUTOFF_SQL = r"""
WITH a AS (SELECT *, min(agreement) OVER (PARTITION BY procedure ORDER BY cutoff_hour DESC) >= 0.9 AS holds
           FROM agreement)
SELECT procedure, min(CASE WHEN holds THEN cutoff_hour END) AS cutoff_hour,
  arg_min(CASE WHEN holds THEN agreement END, CASE WHEN holds THEN cutoff_hour END) AS agreement_at_cutoff
FROM a GROUP BY procedure
"""
