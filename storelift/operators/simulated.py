"""Simulated test runs: clocks, per-run summaries, winners and cutoffs.

Simulated visitors are profiled by the same rules as observed ones, with
(run_id, user_no) as the user and rows ordered by (event_hours, row_index).
Grouping keys always include run_id, so each run's work spreads across tasks
by hash and no run's rows need to meet in one task except in small,
already-aggregated tables (per user, per run and store).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelift import spec
from storelift.functions.signature import behaviour_signature
from storelift.operators.profiles import validity_score

USER = ["run_id", "user_no"]


def experiment_clock(sim: DataFrame, sim_runs: DataFrame) -> DataFrame:
    """Test day, hour, weekday, weekend and elapsed hours of each simulated row."""
    runs = sim_runs.select("run_id", "start_day", "start_hour")
    joined = sim.join(runs, "run_id", "left")
    day = F.floor(F.col("event_hours") / 24).cast("bigint")
    weekday = F.pmod(F.col("start_day") + day, F.lit(7)).cast("bigint")
    return joined.select(
        "run_id", "row_index",
        day.alias("day"),
        F.pmod(F.floor("event_hours"), F.lit(24)).cast("bigint").alias("hour"),
        weekday.alias("weekday"),
        (weekday >= 5).alias("weekend"),
        (F.col("event_hours") - F.col("start_hour")).alias("elapsed_hours"),
    )


def _count_columns(action: Column) -> list[Column]:
    return [F.count_if(action == a).alias(spec.COUNT_COLUMNS[a]) for a in spec.KNOWN_ACTIONS]


def _profile_columns() -> list[Column]:
    active = sum((F.col(spec.COUNT_COLUMNS[a]) for a in spec.DEFAULT_SPEC.active), F.lit(0).cast("bigint"))
    return [
        active.alias("active_actions"),
        validity_score(F.col("n_entry"), active, F.col("n_view")).alias("validity_score"),
        behaviour_signature().alias("behaviour"),
    ]


def sim_user_profiles(sim: DataFrame) -> DataFrame:
    """One profile per simulated user: first row, counts, validity, signature.

    Also flags users whose rows carry more than one store (min != max store,
    which needs no distinct count) and keeps the first row's action.
    """
    first = F.min(F.struct("event_hours", "row_index", "variant", "action"))
    agg = sim.groupBy(*USER).agg(
        *_count_columns(F.col("action")),
        first.alias("_first"),
        (F.min("variant") != F.max("variant")).alias("multi_store"),
        F.first("finished", ignorenulls=True).alias("finished"),
    )
    return agg.select(
        *USER,
        F.col("_first.variant").alias("variant"),
        F.col("_first.event_hours").alias("first_hours"),
        F.col("_first.row_index").alias("first_row"),
        F.col("_first.action").alias("first_action"),
        "multi_store", "finished",
        *[F.col(c) for c in spec.COUNT_COLUMNS.values()],
    ).select("*", *_profile_columns())


def _rate(df: DataFrame) -> Column:
    return F.try_divide(F.col("n_conversions").cast("double"), F.col("n_exposed"))


def sim_run_summary(profiles: DataFrame) -> DataFrame:
    """Valid users, exposed users, conversions and rate per (run, store)."""
    valid = profiles.filter(F.col("validity_score") == 1)
    agg = valid.groupBy("run_id", "variant").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("n_view") == 1).alias("n_exposed"),
        F.sum("n_conversion").cast("bigint").alias("n_conversions"),
        F.first("finished", ignorenulls=True).alias("finished"),
    )
    return agg.select("run_id", "variant", "n_users", "n_exposed", "n_conversions",
                      _rate(agg).alias("conversion_rate"), "finished")


def sim_run_winner(summary: DataFrame) -> DataFrame:
    """Per run: top store by rate (NULLs last, ties to the smaller store) and margin."""
    w = Window.partitionBy("run_id").orderBy(F.col("conversion_rate").desc_nulls_last(), F.col("variant"))
    ranked = summary.select("*", F.row_number().over(w).alias("_rank"))
    return ranked.groupBy("run_id").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("variant"))).alias("winner"),
        F.max(F.when(F.col("_rank") == 1, F.col("conversion_rate"))).alias("winner_rate"),
        F.max(F.when(F.col("_rank") == 2, F.col("conversion_rate"))).alias("_second"),
        F.first("finished", ignorenulls=True).alias("finished"),
    ).select(
        "run_id", "winner", "winner_rate",
        (F.col("winner_rate") - F.col("_second")).alias("margin"), "finished",
    )


def sim_run_validity(profiles: DataFrame) -> DataFrame:
    """Per run: users, invalid users, multi-store users, users not starting with an entry."""
    return profiles.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("validity_score") != 1).alias("n_invalid"),
        F.count_if("multi_store").alias("n_multi_store"),
        F.count_if(F.col("first_action") != spec.ENTRY).alias("n_bad_first"),
    )


def stopped_runs_report(sim: DataFrame, sim_runs: DataFrame) -> DataFrame:
    """How far each unfinished run's log got, against its planned end."""
    stopped = sim_runs.filter(F.col("finished_at").isNull()).select(
        "run_id", "start_hour", "duration_in_days"
    )
    per_run = sim.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("event_hours").alias("last_hours")
    )
    joined = stopped.join(per_run, "run_id", "left")
    span = F.col("duration_in_days") * 24
    return joined.select(
        "run_id",
        F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint")).alias("n_rows"),
        "last_hours",
        (F.col("start_hour") + span).alias("planned_end_hours"),
        ((F.col("last_hours") - F.col("start_hour")) / span).alias("completed_share"),
    )


def sim_winner_share(winners: DataFrame) -> DataFrame:
    """How often each store wins across finished runs, and its mean winning margin."""
    done = winners.filter(F.col("finished") & F.col("winner").isNotNull())
    total = done.agg(F.count(F.lit(1))).scalar()
    per = done.groupBy(F.col("winner").alias("variant")).agg(
        F.count(F.lit(1)).alias("n_wins"), F.avg("margin").alias("mean_margin")
    )
    return per.select("variant", "n_wins", (F.col("n_wins") / total).alias("share"), "mean_margin")


def sim_cutoff_rates(sim: DataFrame, sim_runs: DataFrame) -> DataFrame:
    """Users and conversions per (run, cutoff, store) over each run's first hours.

    A user's profile only changes at the cutoffs where new rows of theirs
    enter the partial log, so the job aggregates rows by (user, first cutoff
    that includes them), keeps a running profile per user over those few
    cutoffs, and turns each change into +/- contributions that a running sum
    per (run, store) spreads over the cutoff grid. Work is proportional to
    rows plus output, not rows times cutoffs.
    """
    runs = sim_runs.select(
        "run_id", "start_hour",
        (F.floor("duration_in_days") * 24).cast("bigint").alias("_last_cut"),
    )
    rows = sim.join(runs, "run_id", "inner").select(
        *USER, "variant", "action", "event_hours", "row_index", "_last_cut",
        (F.col("event_hours") - F.col("start_hour")).alias("_elapsed"),
    )
    cut = F.greatest(F.lit(24), ((F.floor(F.col("_elapsed") / 24) + 1) * 24)).cast("bigint")
    rows = rows.select("*", cut.alias("_cut")).filter(F.col("_cut") <= F.col("_last_cut"))

    per_cut = rows.groupBy(*USER, "_cut").agg(
        *_count_columns(F.col("action")),
        F.min(F.struct("event_hours", "row_index", "variant")).alias("_first"),
        F.first("_last_cut").alias("_last_cut"),
    )
    w = Window.partitionBy(*USER).orderBy("_cut")
    running = per_cut.select(
        *USER, "_cut", "_last_cut",
        F.min("_first").over(w.rowsBetween(Window.unboundedPreceding, 0)).variant.alias("variant"),
        F.lead("_cut").over(w).alias("_next_cut"),
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
          for c in spec.COUNT_COLUMNS.values()],
    ).select("*", *_profile_columns())
    valid = (F.col("validity_score") == 1).cast("bigint")
    exposed = ((F.col("validity_score") == 1) & (F.col("n_view") == 1)).cast("bigint")
    conv = F.when(F.col("validity_score") == 1, F.col("n_conversion")).otherwise(0).cast("bigint")
    state = running.select("run_id", "variant", "_cut", "_next_cut", "_last_cut",
                           valid.alias("_u"), exposed.alias("_e"), conv.alias("_c"))
    plus = state.select("run_id", "variant", "_cut", "_u", "_e", "_c")
    minus = state.filter(F.col("_next_cut").isNotNull()).select(
        "run_id", "variant", F.col("_next_cut").alias("_cut"),
        (-F.col("_u")).alias("_u"), (-F.col("_e")).alias("_e"), (-F.col("_c")).alias("_c"),
    )
    deltas = plus.unionByName(minus).groupBy("run_id", "variant", "_cut").agg(
        F.sum("_u").alias("_u"), F.sum("_e").alias("_e"), F.sum("_c").alias("_c")
    )
    # Dense grid: every cutoff of the run for every store seen in it.
    grid = (
        deltas.select("run_id", "variant").distinct()
        .join(runs.select("run_id", "_last_cut"), "run_id")
        .select("run_id", "variant",
                F.explode(F.sequence(F.lit(24).cast("bigint"), F.col("_last_cut"), F.lit(24).cast("bigint")))
                .alias("_cut"))
    )
    filled = grid.join(deltas, ["run_id", "variant", "_cut"], "left").na.fill(0, ["_u", "_e", "_c"])
    run_w = Window.partitionBy("run_id", "variant").orderBy("_cut").rowsBetween(Window.unboundedPreceding, 0)
    totals = filled.select(
        "run_id", F.col("_cut").alias("cutoff_hour"), "variant",
        F.sum("_u").over(run_w).cast("bigint").alias("n_users"),
        F.sum("_e").over(run_w).cast("bigint").alias("n_exposed"),
        F.sum("_c").over(run_w).cast("bigint").alias("n_conversions"),
    ).filter(F.col("n_users") > 0)
    return totals.select("*", _rate(totals).alias("conversion_rate"))


def first_row_calendar(profiles: DataFrame, sim_runs: DataFrame) -> DataFrame:
    """Day, hour and weekend flag of each simulated user's first row."""
    runs = sim_runs.select("run_id", "start_day")
    joined = profiles.join(runs, "run_id", "left")
    day = F.floor(F.col("first_hours") / 24).cast("bigint")
    weekday = F.pmod(F.col("start_day") + day, F.lit(7))
    return joined.select(
        "*", day.alias("day"),
        F.pmod(F.floor("first_hours"), F.lit(24)).cast("bigint").alias("hour"),
        (weekday >= 5).alias("weekend"),
    )


def sim_arrival_rates(profiles: DataFrame, sim_runs: DataFrame) -> DataFrame:
    """Valid users of finished runs per (weekend, hour) over distinct (run, day) pairs."""
    placed = first_row_calendar(
        profiles.filter((F.col("validity_score") == 1) & F.col("finished")), sim_runs
    ).filter(F.col("weekend").isNotNull())
    counts = placed.groupBy("weekend", "hour").agg(F.count(F.lit(1)).alias("_n"))
    days = placed.groupBy("weekend").agg(F.count_distinct("run_id", "day").alias("_days"))
    return counts.join(days, "weekend").select(
        "weekend", "hour", (F.col("_n") / F.col("_days")).alias("sim_rate")
    )


def sim_vs_observed_rates(profiles: DataFrame, sim_runs: DataFrame, observed: DataFrame) -> DataFrame:
    """Simulated against observed hourly arrival rates per (weekend, hour)."""
    sim = sim_arrival_rates(profiles, sim_runs)
    obs = observed.select("weekend", "hour", F.col("rate").alias("observed_rate"))
    joined = sim.join(obs, ["weekend", "hour"], "full_outer")
    ratio = F.when(F.col("observed_rate") != 0, F.col("sim_rate") / F.col("observed_rate"))
    return joined.select("weekend", "hour", "sim_rate", "observed_rate", ratio.alias("ratio"))


def real_vs_simulated_timeline(valid: DataFrame, bounds: DataFrame, profiles: DataFrame, sim_runs: DataFrame) -> DataFrame:
    """Observed users and conversions per hour of the test, next to the mean of comparable simulated runs.

    A run is comparable if it finished and started on the weekday of the
    observed test's first date. Runs differ in start and length: each adds one
    where its hours begin and takes it away where they end, and a running sum
    over the hours gives the number of runs that cover each.
    """
    first = bounds.select("first_date").scalar()
    observed = valid.select(
        (F.datediff("start_date", first).cast("bigint") * 24 + F.col("start_hour")).alias("test_hour"), "n_conversion"
    ).groupBy("test_hour").agg(
        F.count(F.lit(1)).alias("_users"), F.sum("n_conversion").cast("bigint").alias("_conversions")
    )
    span = F.col("start_hour") + 24 * F.col("duration_in_days")
    runs = sim_runs.filter(F.col("finished_at").isNotNull() & (F.col("start_day") == F.weekday(first))).select(
        "run_id", F.col("start_hour").cast("bigint").alias("_from"), F.ceil(span).cast("bigint").alias("_to")
    ).filter(F.col("_from") < F.col("_to"))
    simulated = profiles.filter(F.col("validity_score") == 1).select(
        "run_id", F.floor("first_hours").cast("bigint").alias("test_hour"), "n_conversion"
    ).join(runs, "run_id").filter((F.col("test_hour") >= F.col("_from")) & (F.col("test_hour") < F.col("_to")))
    simulated = simulated.groupBy("test_hour").agg(
        F.count(F.lit(1)).alias("_sim_users"), F.sum("n_conversion").alias("_sim_conversions")
    )
    changes = runs.select(F.explode(F.array(
        F.struct(F.col("_from").alias("test_hour"), F.lit(1).alias("_change")),
        F.struct(F.col("_to").alias("test_hour"), F.lit(-1).alias("_change")),
    )).alias("c")).select("c.*").groupBy("test_hour").agg(F.sum("_change").alias("_change"))
    every_hour = changes.agg(F.min("test_hour").alias("_a"), F.max("test_hour").alias("_b")).filter(
        F.col("_a").isNotNull()
    ).select(F.explode(F.sequence("_a", "_b")).alias("test_hour"))
    # One row per hour of the longest run.
    so_far = Window.orderBy("test_hour").rowsBetween(Window.unboundedPreceding, 0)
    covered = every_hour.join(changes, "test_hour", "left").select(
        "test_hour", F.sum(F.coalesce("_change", F.lit(0))).over(so_far).alias("_runs")
    ).filter(F.col("_runs") > 0)
    joined = observed.join(covered, "test_hour", "full_outer").join(simulated, "test_hour", "left")
    n_runs = F.coalesce("_runs", F.lit(0)).cast("bigint")

    def mean(total: str) -> Column:
        return F.try_divide(F.coalesce(total, F.lit(0)).cast("double"), n_runs)

    return joined.select(
        "test_hour",
        F.coalesce("_users", F.lit(0)).cast("bigint").alias("actual_users"),
        F.coalesce("_conversions", F.lit(0)).cast("bigint").alias("actual_conversions"),
        n_runs.alias("n_runs"),
        mean("_sim_users").alias("sim_users"),
        mean("_sim_conversions").alias("sim_conversions"),
    )


#: What follows a visitor's last action.
END = "end"


def sim_vs_observed_flow(steps: DataFrame, valid: DataFrame, sim: DataFrame, profiles: DataFrame) -> DataFrame:
    """What visitors do next after each action, as counts and shares, observed and simulated.

    ``steps`` are all observed rows with the action that follows. A simulated
    visitor has few rows, so those are ordered within each visitor.
    """
    observed = steps.join(valid.select("user_id"), "user_id", "left_semi").select("action", "next_action")
    w = Window.partitionBy(*USER).orderBy("event_hours", "row_index")
    kept = profiles.filter((F.col("validity_score") == 1) & F.col("finished")).select(*USER)
    simulated = sim.join(kept, USER, "left_semi").select("action", F.lead("action").over(w).alias("next_action"))

    def shares(rows: DataFrame, side: str) -> DataFrame:
        counts = rows.groupBy("action", F.coalesce("next_action", F.lit(END)).alias("next_action")).agg(
            F.count(F.lit(1)).alias(f"{side}_steps")
        )
        total = F.sum(f"{side}_steps").over(Window.partitionBy("action"))
        return counts.select("*", (F.col(f"{side}_steps") / total).alias(f"{side}_share"))

    joined = shares(observed, "observed").join(shares(simulated, "sim"), ["action", "next_action"], "full_outer")
    return joined.na.fill(0).select("action", "next_action", "observed_steps", "sim_steps", "observed_share", "sim_share")


def sim_behaviour_shares(profiles: DataFrame, sim_runs: DataFrame) -> DataFrame:
    """Behaviour shares of valid users of finished runs per (store, weekend)."""
    placed = first_row_calendar(
        profiles.filter((F.col("validity_score") == 1) & F.col("finished")), sim_runs
    )
    counts = placed.groupBy(F.col("variant").alias("store"), "weekend", "behaviour").agg(
        F.count(F.lit(1)).alias("_n")
    )
    total = F.sum("_n").over(Window.partitionBy("store", "weekend"))
    return counts.select("store", "weekend", "behaviour", (F.col("_n") / total).alias("sim_share"))


def sim_vs_observed_behaviour_mix(profiles: DataFrame, sim_runs: DataFrame,
                                  observed_shares: DataFrame, store_codes: DataFrame) -> DataFrame:
    """Simulated against observed behaviour shares per (store code, weekend, behaviour)."""
    sim = sim_behaviour_shares(profiles, sim_runs)
    obs = observed_shares.join(store_codes, "variant").select(
        F.col("code").alias("store"), "weekend", "behaviour", F.col("share").alias("observed_share")
    )
    joined = sim.join(obs, ["store", "weekend", "behaviour"], "full_outer")
    s = F.coalesce(F.col("sim_share"), F.lit(0.0))
    o = F.coalesce(F.col("observed_share"), F.lit(0.0))
    return joined.select("store", "weekend", "behaviour", s.alias("sim_share"), o.alias("observed_share"),
                         (s - o).alias("difference"))


def sim_behaviour_repeats(profiles: DataFrame, observed_repeats: DataFrame) -> DataFrame:
    """Repeat-count shares of engagement actions, simulated next to observed."""
    valid = profiles.filter((F.col("validity_score") == 1) & F.col("finished"))
    long = valid.select(
        F.explode(F.array(*[F.struct(F.lit(a).alias("action"), F.col(spec.COUNT_COLUMNS[a]).alias("n"))
                            for a in spec.SIGNATURE_ACTIONS])).alias("r")
    ).select("r.action", "r.n").filter(F.col("n") > 0)
    counts = long.groupBy("action", "n").agg(F.count(F.lit(1)).alias("_n"))
    sim = counts.select("action", "n", (F.col("_n") / F.sum("_n").over(Window.partitionBy("action"))).alias("sim_share"))
    obs = observed_repeats.select("action", "n", F.col("share").alias("observed_share"))
    joined = sim.join(obs, ["action", "n"], "full_outer")
    return joined.select("action", "n", F.coalesce("sim_share", F.lit(0.0)).alias("sim_share"),
                         F.coalesce("observed_share", F.lit(0.0)).alias("observed_share"))


# Reference SQL (DuckDB dialect) over ``sim`` (the deduplicated simulated log)
# and the raw ``sim_runs``.
SIM_USER_PROFILES_SQL = r"""
WITH f AS (
  SELECT run_id, user_no, variant, event_hours AS first_hours, action AS first_action FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, user_no ORDER BY event_hours, row_index) AS rn FROM sim)
  WHERE rn = 1
), c AS (
  SELECT run_id, user_no, min(variant) <> max(variant) AS multi_store, any_value(finished) AS finished,
    count_if(action = 'serverInit') AS n_entry, count_if(action = 'viewAppPage') AS n_view,
    count_if(action = 'appRedirect') AS n_conversion, count_if(action = 'appPageScroll') AS n_page_scroll,
    count_if(action = 'galleryScroll') AS n_gallery_scroll, count_if(action = 'rmd') AS n_rmd,
    count_if(action = 'openReviews') AS n_reviews
  FROM sim GROUP BY run_id, user_no
), p AS (
  SELECT *, n_conversion + n_page_scroll + n_gallery_scroll + n_reviews + n_rmd AS active_actions
  FROM f JOIN c USING (run_id, user_no)
)
SELECT *, CASE WHEN n_entry <> 1 THEN 0 WHEN active_actions = 0 THEN 1 ELSE n_view END AS validity_score,
  (CASE WHEN n_page_scroll > 0 THEN '1' ELSE '0' END) || (CASE WHEN n_gallery_scroll > 0 THEN '1' ELSE '0' END)
  || (CASE WHEN n_reviews > 0 THEN '1' ELSE '0' END) || (CASE WHEN n_rmd > 0 THEN '1' ELSE '0' END)
  || (CASE WHEN n_view > 0 THEN '1' ELSE '0' END) AS behaviour
FROM p
"""

# Brute force: every run is compared with every hour.
REAL_VS_SIMULATED_TIMELINE_SQL = r"""
WITH f AS (SELECT min(start_date) AS d FROM valid),
o AS (SELECT CAST(date_diff('day', d, start_date) * 24 + start_hour AS BIGINT) AS h, count(*) AS n, sum(n_conversion) AS c
      FROM valid, f GROUP BY ALL),
r AS (SELECT run_id, start_hour AS a, start_hour + 24 * duration_in_days AS b FROM sim_runs, f
      WHERE finished_at IS NOT NULL AND start_day = isodow(d) - 1),
hours AS (SELECT unnest(range(0, (SELECT CAST(ceil(max(b)) AS BIGINT) FROM r))) AS h),
cover AS (SELECT h, run_id FROM hours JOIN r ON a <= h AND h < b),
s AS (SELECT c.h, count(DISTINCT c.run_id) AS runs, count(p.user_no) AS n, coalesce(sum(p.n_conversion), 0) AS k
      FROM cover c LEFT JOIN (SELECT * FROM sim_profiles WHERE validity_score = 1) p
      ON p.run_id = c.run_id AND floor(p.first_hours) = c.h GROUP BY c.h)
SELECT coalesce(o.h, s.h) AS test_hour, CAST(coalesce(o.n, 0) AS BIGINT) AS actual_users,
  CAST(coalesce(o.c, 0) AS BIGINT) AS actual_conversions, CAST(coalesce(s.runs, 0) AS BIGINT) AS n_runs,
  s.n / s.runs AS sim_users, CAST(s.k AS DOUBLE) / s.runs AS sim_conversions
FROM o FULL JOIN s ON o.h = s.h
"""

SIM_VS_OBSERVED_FLOW_SQL = r"""
WITH a AS (SELECT action, coalesce(lead(action) OVER (PARTITION BY user_id ORDER BY event_time, seq, action, variant), 'end')
             AS next_action FROM clean WHERE user_id IN (SELECT user_id FROM valid)),
b AS (SELECT action, coalesce(lead(action) OVER (PARTITION BY run_id, user_no ORDER BY event_hours, row_index), 'end')
        AS next_action FROM sim JOIN (SELECT run_id, user_no FROM sim_profiles WHERE validity_score = 1 AND finished) p
        USING (run_id, user_no)),
o AS (SELECT action, next_action, count(*) AS n FROM a GROUP BY ALL),
s AS (SELECT action, next_action, count(*) AS n FROM b GROUP BY ALL),
j AS (SELECT action, next_action, CAST(coalesce(o.n, 0) AS BIGINT) AS observed_steps, CAST(coalesce(s.n, 0) AS BIGINT) AS sim_steps
      FROM o FULL JOIN s USING (action, next_action))
SELECT *, coalesce(observed_steps / nullif(sum(observed_steps) OVER w, 0), 0) AS observed_share,
  coalesce(sim_steps / nullif(sum(sim_steps) OVER w, 0), 0) AS sim_share
FROM j WINDOW w AS (PARTITION BY action)
"""

SIM_RUN_SUMMARY_SQL = r"""
SELECT run_id, variant, CAST(count(*) AS BIGINT) AS n_users, CAST(count_if(n_view = 1) AS BIGINT) AS n_exposed,
  CAST(sum(n_conversion) AS BIGINT) AS n_conversions,
  CASE WHEN count_if(n_view = 1) > 0 THEN sum(n_conversion) / count_if(n_view = 1) END AS conversion_rate,
  any_value(finished) AS finished
FROM sim_profiles WHERE validity_score = 1 GROUP BY run_id, variant
"""

SIM_RUN_WINNER_SQL = r"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY conversion_rate DESC NULLS LAST, variant) AS k
           FROM sim_summary)
SELECT run_id, max(CASE WHEN k = 1 THEN variant END) AS winner,
  max(CASE WHEN k = 1 THEN conversion_rate END) AS winner_rate,
  max(CASE WHEN k = 1 THEN conversion_rate END) - max(CASE WHEN k = 2 THEN conversion_rate END) AS margin,
  any_value(finished) AS finished
FROM r GROUP BY run_id
"""

SIM_RUN_VALIDITY_SQL = r"""
SELECT run_id, CAST(count(*) AS BIGINT) AS n_users, CAST(count_if(validity_score <> 1) AS BIGINT) AS n_invalid,
  CAST(count_if(multi_store) AS BIGINT) AS n_multi_store,
  CAST(count_if(first_action <> 'serverInit') AS BIGINT) AS n_bad_first
FROM sim_profiles GROUP BY run_id
"""

EXPERIMENT_CLOCK_SQL = r"""
SELECT s.run_id, s.row_index, CAST(floor(s.event_hours / 24) AS BIGINT) AS day,
  CAST(floor(s.event_hours) % 24 AS BIGINT) AS hour,
  CAST((r.start_day + floor(s.event_hours / 24)) % 7 AS BIGINT) AS weekday,
  (r.start_day + floor(s.event_hours / 24)) % 7 >= 5 AS weekend,
  s.event_hours - r.start_hour AS elapsed_hours
FROM sim s LEFT JOIN sim_runs r USING (run_id)
"""

STOPPED_RUNS_REPORT_SQL = r"""
SELECT r.run_id, CAST(coalesce(a.n, 0) AS BIGINT) AS n_rows, a.last_hours,
  r.start_hour + 24 * r.duration_in_days AS planned_end_hours,
  (a.last_hours - r.start_hour) / (24 * r.duration_in_days) AS completed_share
FROM sim_runs r LEFT JOIN (SELECT run_id, count(*) AS n, max(event_hours) AS last_hours FROM sim GROUP BY run_id) a
USING (run_id) WHERE r.finished_at IS NULL
"""

SIM_WINNER_SHARE_SQL = r"""
WITH d AS (SELECT * FROM sim_winners WHERE finished AND winner IS NOT NULL)
SELECT winner AS variant, CAST(count(*) AS BIGINT) AS n_wins, count(*) / (SELECT count(*) FROM d) AS share,
       avg(margin) AS mean_margin
FROM d GROUP BY winner
"""

# Brute force: every row is repeated for each cutoff that contains it.
SIM_CUTOFF_RATES_SQL = r"""
WITH cuts AS (
  SELECT run_id, start_hour, unnest(range(24, CAST(floor(duration_in_days) * 24 AS BIGINT) + 1, 24)) AS cutoff_hour
  FROM sim_runs
), part AS (
  SELECT s.*, c.cutoff_hour FROM sim s JOIN cuts c USING (run_id) WHERE s.event_hours - c.start_hour < c.cutoff_hour
), f AS (
  SELECT run_id, cutoff_hour, user_no, variant FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, cutoff_hour, user_no ORDER BY event_hours, row_index) AS rn
    FROM part) WHERE rn = 1
), u AS (
  SELECT run_id, cutoff_hour, user_no, count_if(action = 'serverInit') AS n_entry,
    count_if(action = 'viewAppPage') AS n_view, count_if(action = 'appRedirect') AS n_conversion,
    count_if(action IN ('appRedirect', 'appPageScroll', 'galleryScroll', 'rmd', 'openReviews')) AS active
  FROM part GROUP BY ALL
), v AS (
  SELECT f.variant, u.* FROM u JOIN f USING (run_id, cutoff_hour, user_no)
  WHERE n_entry = 1 AND (active = 0 OR n_view = 1)
)
SELECT run_id, CAST(cutoff_hour AS BIGINT) AS cutoff_hour, variant, CAST(count(*) AS BIGINT) AS n_users,
  CAST(count_if(n_view = 1) AS BIGINT) AS n_exposed, CAST(sum(n_conversion) AS BIGINT) AS n_conversions,
  CASE WHEN count_if(n_view = 1) > 0 THEN sum(n_conversion) / count_if(n_view = 1) END AS conversion_rate
FROM v GROUP BY ALL
"""
