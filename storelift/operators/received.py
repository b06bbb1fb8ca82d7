"""What a live report showed at the end of each day, next to the final figures.

Rows reach the collector late, so a report made during the test rests on fewer
rows, and may count users under another variant or as valid who later are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelift import spec
from storelift.operators.conversion import rank_variants
from storelift.operators.profiles import STATE_COUNT_COLUMNS, state_aggregates, validity_score

_FIGURES = ("users", "exposed", "conversions")


def _changes_by_day(log: DataFrame) -> DataFrame:
    """Changes to each variant's valid users, exposed users and conversions on the day that rows arrive.

    A user's profile only changes on days when rows of theirs arrive. The new
    profile's figures are added on that day and taken away on the day of the next change.
    """
    daily = log.groupBy("user_id", "variant", F.to_date("received_at").alias("date")).agg(*state_aggregates())
    per_day = daily.groupBy("user_id", "date").agg(
        *[F.sum(c).alias(c) for c in STATE_COUNT_COLUMNS], F.min(F.struct("first_key", "variant")).alias("_first")
    )
    w = Window.partitionBy("user_id").orderBy("date")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    profile = per_day.select(
        "date",
        F.lead("date").over(w).alias("_next"),
        F.min("_first").over(so_far)["variant"].alias("variant"),
        *[F.sum(c).over(so_far).alias(c) for c in STATE_COUNT_COLUMNS],
    )
    active = sum((F.col(spec.COUNT_COLUMNS[a]) for a in spec.DEFAULT_SPEC.active), F.lit(0).cast("bigint"))
    valid = profile.filter(validity_score(F.col("n_entry"), active, F.col("n_view")) == 1)

    def entry(date: str, sign: int) -> Column:
        exposed = F.when(F.col("n_view") == 1, sign).otherwise(0)
        return F.struct(
            F.col(date).alias("date"), F.lit(sign).alias("users"), exposed.alias("exposed"), (F.col("n_conversion") * sign).alias("conversions")
        )

    return valid.select("variant", F.explode(F.array(entry("date", 1), entry("_next", -1))).alias("e")).select(
        "variant", "e.*"
    ).filter(F.col("date").isNotNull())


def results_as_received(log: DataFrame, valid: DataFrame) -> DataFrame:
    """Conversion per date and variant from the rows received by then, and from the whole log.

    The final figures of a date count the valid users who started up to it. Both
    sides are sums of changes per (date, variant), added up over the calendar.
    """
    days = log.agg(F.to_date(F.min("received_at")).alias("_a"), F.to_date(F.max("received_at")).alias("_b"))
    known = _changes_by_day(log).groupBy("variant", "date").agg(*[F.sum(c).alias(f"known_{c}") for c in _FIGURES])
    # Users who started before the first delivery count from that date on.
    start = F.greatest(F.col("start_date"), days.select("_a").scalar())
    final = valid.groupBy("variant", start.alias("date")).agg(
        F.count(F.lit(1)).alias("final_users"),
        F.count_if(F.col("n_view") == 1).alias("final_exposed"),
        F.sum("n_conversion").alias("final_conversions"),
    )
    changes = known.join(final, ["variant", "date"], "full_outer")
    # The calendar and the variants are short lists.
    calendar = days.filter(F.col("_a").isNotNull()).select(F.explode(F.sequence("_a", "_b")).alias("date"))
    grid = calendar.join(F.broadcast(changes.select("variant").distinct()))
    so_far = Window.partitionBy("variant").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    figures = [f"{side}_{c}" for side in ("known", "final") for c in _FIGURES]
    totals = grid.join(changes, ["variant", "date"], "left").select(
        "date", "variant", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("bigint").alias(c) for c in figures]
    ).filter((F.col("known_users") > 0) | (F.col("final_users") > 0))
    rated = totals.select(
        "*",
        F.try_divide(F.col("known_conversions").cast("double"), "known_exposed").alias("known_rate"),
        F.try_divide(F.col("final_conversions").cast("double"), "final_exposed").alias("final_rate"),
    )
    return rated.select(
        "date", "variant", "known_exposed", "known_conversions", "known_rate",
        "final_exposed", "final_conversions", "final_rate",
        (rank_variants(rated, ["date"], "known_rate") == 1).alias("known_leader"),
        (rank_variants(rated, ["date"], "final_rate") == 1).alias("final_leader"),
    )


# Reference SQL (DuckDB dialect) over ``clean`` and ``valid``: every day's profiles are built anew.
RESULTS_AS_RECEIVED_SQL = r"""
WITH days AS (SELECT CAST(d AS DATE) AS date FROM (SELECT CAST(min(received_at) AS DATE) AS a, CAST(max(received_at) AS DATE) AS b FROM clean),
              range(a, b + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
part AS (SELECT d.date, c.* FROM days d JOIN clean c ON c.received_at < d.date + INTERVAL 1 DAY),
f AS (SELECT date, user_id, variant FROM part
      QUALIFY row_number() OVER (PARTITION BY date, user_id ORDER BY event_time, seq, action, variant) = 1),
u AS (SELECT date, user_id, count_if(action = 'serverInit') AS e, count_if(action = 'viewAppPage') AS v,
        count_if(action = 'appRedirect') AS c,
        count_if(action IN ('appRedirect', 'appPageScroll', 'galleryScroll', 'rmd', 'openReviews')) AS a FROM part GROUP BY ALL),
k AS (SELECT date, variant, count_if(v = 1) AS known_exposed, sum(c) AS known_conversions
      FROM u JOIN f USING (date, user_id) WHERE e = 1 AND (a = 0 OR v = 1) GROUP BY ALL),
g AS (SELECT date, variant, count_if(n_view = 1) AS final_exposed, sum(n_conversion) AS final_conversions
      FROM days JOIN valid ON start_date <= date GROUP BY ALL),
j AS (SELECT date, variant, CAST(coalesce(known_exposed, 0) AS BIGINT) AS known_exposed,
        CAST(coalesce(known_conversions, 0) AS BIGINT) AS known_conversions,
        known_conversions / nullif(known_exposed, 0) AS known_rate, CAST(coalesce(final_exposed, 0) AS BIGINT) AS final_exposed,
        CAST(coalesce(final_conversions, 0) AS BIGINT) AS final_conversions,
        final_conversions / nullif(final_exposed, 0) AS final_rate
      FROM k FULL JOIN g USING (date, variant))
SELECT *, row_number() OVER (PARTITION BY date ORDER BY known_rate DESC NULLS LAST, variant) = 1 AS known_leader,
  row_number() OVER (PARTITION BY date ORDER BY final_rate DESC NULLS LAST, variant) = 1 AS final_leader
FROM j
"""
