"""Conversion: prior, segment posteriors, user scores and variant rates.

Conversion is a count of install clicks, so a user who clicks twice counts
twice; rates can exceed 1 and segment evidence ``b`` can be negative. The
Beta prior has strength 100 and is centred on the conversion rate of exposed
users. Prior values reach other tables as scalar subqueries (one row, one
value), never as joins that could grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelift import spec
from storelift.operators.profiles import exposed_users, valid_users
from storelift.operators.segments import SEGMENT_KEYS

#: Segments up to which their table is sent to every task, about 10 MB.
MOST_BROADCAST_SEGMENTS = 100_000


def round_half_even_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded to an integer, halves to the even neighbour.

    Exact integer arithmetic (bigint), so 12.5 gives 12 and 13.5 gives 14
    without floating-point drift. ``den`` must be positive.
    """
    q = F.floor(num / den).cast("bigint")
    rem2 = (num - q * den) * 2
    bump = F.when(rem2 > den, 1).when(rem2 < den, 0).otherwise(F.pmod(q, F.lit(2)))
    return (q + bump).cast("bigint")


def conversion_prior(profiles: DataFrame, strength: int = spec.DEFAULT_SPEC.prior_strength) -> DataFrame:
    """One row: prior_a = round_half_even(strength * mean conversions of exposed users)."""
    agg = exposed_users(profiles).agg(
        F.sum("n_conversion").cast("bigint").alias("_conv"),
        F.count(F.lit(1)).alias("n_exposed"),
    )
    a = F.when(
        F.col("n_exposed") > 0,
        round_half_even_ratio(F.col("_conv") * strength, F.col("n_exposed")),
    )
    return agg.select(
        a.alias("prior_a"),
        (F.lit(strength).cast("bigint") - a).alias("prior_b"),
        "n_exposed",
    )


def beta_moments(alpha: Column, beta: Column) -> tuple[Column, Column]:
    """Mean and variance of Beta(alpha, beta); NULL unless both are positive."""
    ok = (alpha > 0) & (beta > 0)
    a = alpha.cast("double")
    b = beta.cast("double")
    s = a + b
    mean = F.when(ok, a / s)
    var = F.when(ok, a * b / (s * s * (s + 1)))
    return mean, var


def segment_posterior(evidence: DataFrame, prior: DataFrame) -> DataFrame:
    """Beta posterior per segment: prior plus evidence, with mean and variance."""
    pa = prior.select("prior_a").scalar()
    pb = prior.select("prior_b").scalar()
    post = evidence.select(
        *SEGMENT_KEYS,
        (pa + F.col("evidence_a")).cast("bigint").alias("alpha"),
        (pb + F.col("evidence_b")).cast("bigint").alias("beta"),
    )
    mean, var = beta_moments(F.col("alpha"), F.col("beta"))
    return post.select("*", mean.alias("mean"), var.alias("variance"))


def segment_posterior_by_cutoff(valid: DataFrame, evidence: DataFrame, bounds: DataFrame, prior: DataFrame) -> DataFrame:
    """The posterior of every segment on every date of the test, from the users started up to then.

    Users are counted per segment and start date; the rest works on that table,
    which has at most one row for each segment and date.
    """
    first, last = bounds.select("first_date").scalar(), bounds.select("last_date").scalar()
    pa, pb = prior.select("prior_a").scalar(), prior.select("prior_b").scalar()
    daily = valid.groupBy(*SEGMENT_KEYS, F.col("start_date").alias("date")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("n_conversion").alias("_c")
    )
    grid = evidence.select(*SEGMENT_KEYS, F.explode(F.sequence(first, last)).alias("date"))
    so_far = Window.partitionBy(*SEGMENT_KEYS).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    counts = grid.join(daily, [*SEGMENT_KEYS, "date"], "left").select(
        "date", *SEGMENT_KEYS,
        F.coalesce(F.sum("_n").over(so_far), F.lit(0)).cast("bigint").alias("cum_users"),
        F.coalesce(F.sum("_c").over(so_far), F.lit(0)).cast("bigint").alias("cum_conversions"),
    )
    params = counts.select(
        "*",
        (pa + F.col("cum_conversions")).cast("bigint").alias("alpha"),
        (pb + F.col("cum_users") - F.col("cum_conversions")).cast("bigint").alias("beta"),
    )
    mean, variance = beta_moments(F.col("alpha"), F.col("beta"))
    return params.select("*", mean.alias("mean"), variance.alias("variance"))


def count_people(profiles: DataFrame) -> DataFrame:
    """The profiles with at most one conversion each, so that rates count people and not clicks."""
    return profiles.withColumn("n_conversion", F.least("n_conversion", F.lit(1).cast("bigint")))


def segment_posterior_per_person(profiles: DataFrame) -> DataFrame:
    """Per segment: how many people downloaded, and the posterior of their share."""
    people = count_people(profiles)
    prior = conversion_prior(people)
    pa, pb = prior.select("prior_a").scalar(), prior.select("prior_b").scalar()
    counts = valid_users(people).groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n_conversion").cast("bigint").alias("n_converted")
    )
    params = counts.select(
        "*",
        (F.col("n_users") - F.col("n_converted")).alias("n_not_converted"),
        (pa + F.col("n_converted")).cast("bigint").alias("alpha"),
        (pb + F.col("n_users") - F.col("n_converted")).cast("bigint").alias("beta"),
    )
    mean, _ = beta_moments(F.col("alpha"), F.col("beta"))
    return params.select("*", mean.alias("mean"))


def conversion_model_backtest(profiles: DataFrame, strength: int = spec.DEFAULT_SPEC.prior_strength) -> DataFrame:
    """Per start date: downloads that the segment model expected from earlier days alone, and its squared error.

    A later user never changes an earlier row. ``base_brier`` is the error of
    giving everyone the prior's rate. Users of one segment and day share a
    prediction, so everything after the first aggregate works on those groups.
    """
    people = valid_users(count_people(profiles))
    groups = people.groupBy("start_date", *SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("n_conversion").alias("_c"),
        F.count_if(F.col("n_view") == 1).alias("_exposed"),
        F.sum(F.when(F.col("n_view") == 1, F.col("n_conversion")).otherwise(0)).alias("_exposed_c"),
    )
    # One row per date, so a window over the whole table is small.
    earlier = Window.orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    days = groups.groupBy("start_date").agg(F.sum("_exposed").alias("_e"), F.sum("_exposed_c").alias("_ec")).select(
        "start_date", F.sum("_e").over(earlier).alias("_e"), F.sum("_ec").over(earlier).alias("_ec")
    ).filter(F.col("_e") > 0)
    priors = days.select("start_date", round_half_even_ratio(F.col("_ec") * strength, F.col("_e")).alias("_prior"))
    before = Window.partitionBy(*SEGMENT_KEYS).orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    known = groups.select(
        "*",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_known_n"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_known_c"),
    ).join(priors, "start_date")
    left_at_once = F.col("behaviour") == "00000"
    predicted = known.select(
        "start_date", "_n", "_c",
        F.when(left_at_once, 0.0).otherwise((F.col("_prior") + F.col("_known_c")) / (strength + F.col("_known_n"))).alias("_p"),
        F.when(left_at_once, 0.0).otherwise(F.col("_prior") / strength).alias("_base"),
    )

    def brier(p: str) -> Column:
        missed = F.col("_c") * (1 - F.col(p)) ** 2 + (F.col("_n") - F.col("_c")) * F.col(p) ** 2
        return F.sum(missed) / F.sum("_n")

    return predicted.groupBy("start_date").agg(
        F.sum("_n").cast("bigint").alias("n_users"),
        F.sum("_c").cast("bigint").alias("n_converted"),
        F.sum(F.col("_p") * F.col("_n")).alias("expected_converted"),
        brier("_p").alias("brier"),
        brier("_base").alias("base_brier"),
    )


def score_users(profiles: DataFrame, posterior: DataFrame, prior: DataFrame) -> DataFrame:
    """Each user's segment conversion probability.

    '00000' scores 0; a segment without valid users gets prior_a / 100. The
    posterior table has at most 17 rows per (variant, day type), so it is
    broadcast unless there are very many variants; the users are not shuffled.
    """
    pa = prior.select("prior_a").scalar()
    seg = posterior.select(*SEGMENT_KEYS, F.col("mean").alias("_mean"), F.lit(True).alias("_seen"))
    if seg.count() <= MOST_BROADCAST_SEGMENTS:
        seg = F.broadcast(seg)
    joined = profiles.select("user_id", *SEGMENT_KEYS).join(seg, SEGMENT_KEYS, "left")
    seen = F.coalesce(F.col("_seen"), F.lit(False))
    p = (
        F.when(F.col("behaviour") == "00000", F.lit(0.0))
        .when(seen, F.col("_mean"))
        .otherwise(pa.cast("double") / 100.0)
    )
    return joined.select("user_id", "variant", "weekend", "behaviour", seen.alias("segment_seen"), p.alias("p"))


def expected_conversion(shares: DataFrame, posterior: DataFrame) -> DataFrame:
    """Per (variant, weekend): sum of behaviour share times segment probability."""
    joined = shares.join(posterior.select(*SEGMENT_KEYS, "mean"), SEGMENT_KEYS, "left")
    p = F.when(F.col("behaviour") == "00000", F.lit(0.0)).otherwise(F.col("mean"))
    return joined.groupBy("variant", "weekend").agg(
        F.when(F.count_if(p.isNull()) > 0, F.lit(None).cast("double"))
        .otherwise(F.sum(F.col("share") * p))
        .alias("expected_rate")
    )


def rate_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("n_view") == 1).alias("n_exposed"),
        F.sum("n_conversion").cast("bigint").alias("n_conversions"),
    ]


def with_rate(df: DataFrame) -> DataFrame:
    return df.select("*", F.try_divide(F.col("n_conversions").cast("double"), F.col("n_exposed")).alias("conversion_rate"))


def conversion_rates(profiles: DataFrame, by: tuple[str, ...] = ("variant",)) -> DataFrame:
    """Valid users, exposed users, conversions and conversions per exposed user."""
    return with_rate(valid_users(profiles).groupBy(*by).agg(*rate_aggregates()))


def weekend_lift(profiles: DataFrame) -> DataFrame:
    """Weekday and weekend conversion rates per variant and the weekend lift."""
    valid = valid_users(profiles)
    agg = valid.groupBy("variant").agg(
        F.count_if(~F.col("weekend") & (F.col("n_view") == 1)).alias("_wd_exp"),
        F.sum(F.when(~F.col("weekend"), F.col("n_conversion")).otherwise(0)).alias("_wd_conv"),
        F.count_if(F.col("weekend") & (F.col("n_view") == 1)).alias("_we_exp"),
        F.sum(F.when(F.col("weekend"), F.col("n_conversion")).otherwise(0)).alias("_we_conv"),
    )
    wd = F.try_divide(F.col("_wd_conv").cast("double"), F.col("_wd_exp"))
    we = F.try_divide(F.col("_we_conv").cast("double"), F.col("_we_exp"))
    return agg.select(
        "variant",
        wd.alias("weekday_rate"),
        we.alias("weekend_rate"),
        (F.try_divide(we, wd) - 1).alias("lift"),
    )


def rank_variants(rates: DataFrame, by: list[str] | None = None, rate_col: str = "conversion_rate") -> Column:
    """Rank 1 = highest rate; NULL rates last; ties to the smallest variant."""
    w = Window.orderBy(F.col(rate_col).desc_nulls_last(), F.col("variant").asc())
    if by:
        w = Window.partitionBy(*by).orderBy(F.col(rate_col).desc_nulls_last(), F.col("variant").asc())
    return F.row_number().over(w)


def best_variant(rates: DataFrame) -> DataFrame:
    """The variant with the highest conversion rate (one row, none if empty)."""
    return (
        rates.orderBy(F.col("conversion_rate").desc_nulls_last(), F.col("variant").asc())
        .limit(1)
        .select("variant", "conversion_rate")
    )


def funnel_by_variant(profiles: DataFrame) -> DataFrame:
    """Users per variant at each step: all, valid, exposed, engaged, converting."""
    valid = F.col("validity_score") == 1
    engaged = (
        (F.col("n_page_scroll") > 0) | (F.col("n_gallery_scroll") > 0)
        | (F.col("n_rmd") > 0) | (F.col("n_reviews") > 0)
    )
    return profiles.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(valid & (F.col("n_view") == 1)).alias("n_exposed"),
        F.count_if(valid & engaged).alias("n_engaged"),
        F.count_if(valid & (F.col("n_conversion") >= 1)).alias("n_converters"),
        F.sum(F.when(valid, F.col("n_conversion")).otherwise(0)).cast("bigint").alias("n_conversions"),
    )


def labelled_conversion_rates(rates: DataFrame, variants: DataFrame) -> DataFrame:
    """Conversion rates with variant labels, known variants without users included."""
    from storelift.sources.action_log import clean_variant

    dictionary = variants.select(
        clean_variant("storeId").alias("variant"), "label", "in_split"
    )
    joined = dictionary.join(rates, "variant", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "variant", "label", "in_split",
        F.coalesce("n_users", zero).alias("n_users"),
        F.coalesce("n_exposed", zero).alias("n_exposed"),
        F.coalesce("n_conversions", zero).alias("n_conversions"),
        "conversion_rate",
    )


def segment_conversion_report(evidence: DataFrame, posterior: DataFrame) -> DataFrame:
    """Raw segment conversion rate next to the smoothed posterior mean."""
    joined = evidence.join(posterior.select(*SEGMENT_KEYS, "mean"), SEGMENT_KEYS, "left")
    raw = F.try_divide(F.col("evidence_a").cast("double"), F.col("n_users"))
    return joined.select(
        *SEGMENT_KEYS, "n_users", raw.alias("raw_rate"),
        F.col("mean").alias("posterior_mean"), (F.col("mean") - raw).alias("shrink"),
    )


def expected_vs_actual_conversion(expected: DataFrame, profiles: DataFrame) -> DataFrame:
    """Model-implied conversion rate next to the observed rate of valid users."""
    actual = valid_users(profiles).groupBy("variant", "weekend").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n_conversion").alias("_conv"),
    )
    joined = expected.join(actual, ["variant", "weekend"], "left")
    rate = F.try_divide(F.col("_conv").cast("double"), F.col("n_users"))
    return joined.select(
        "variant", "weekend", F.coalesce("n_users", F.lit(0).cast("bigint")).alias("n_users"),
        "expected_rate", rate.alias("actual_rate"), (F.col("expected_rate") - rate).alias("difference"),
    )


# Reference SQL (DuckDB dialect) over ``profiles`` and ``valid`` relations.
CONVERSION_PRIOR_SQL = r"""
WITH e AS (SELECT CAST(count(*) AS BIGINT) AS n, sum(n_conversion) AS c FROM valid WHERE n_view = 1)
SELECT CAST(CASE WHEN n > 0 THEN round_even(100.0 * c / n, 0) END AS BIGINT) AS prior_a,
       CAST(CASE WHEN n > 0 THEN 100 - round_even(100.0 * c / n, 0) END AS BIGINT) AS prior_b,
       n AS n_exposed
FROM e
"""

SEGMENT_POSTERIOR_SQL = r"""
WITH e AS (SELECT variant, weekend, behaviour, count(*) AS n, sum(n_conversion) AS a FROM valid GROUP BY ALL),
p AS (SELECT prior_a, prior_b FROM prior),
s AS (SELECT variant, weekend, behaviour, CAST(prior_a + a AS BIGINT) AS alpha,
             CAST(prior_b + n - a AS BIGINT) AS beta FROM e, p)
SELECT *, CASE WHEN alpha > 0 AND beta > 0 THEN alpha / (alpha + beta) END AS mean,
       CASE WHEN alpha > 0 AND beta > 0 THEN alpha * beta / ((alpha + beta) ^ 2 * (alpha + beta + 1)) END
         AS variance
FROM s
"""

SCORE_USERS_SQL = r"""
SELECT u.user_id, u.variant, u.weekend, u.behaviour, s.variant IS NOT NULL AS segment_seen,
  CASE WHEN u.behaviour = '00000' THEN 0.0 WHEN s.variant IS NOT NULL THEN s.mean
       ELSE (SELECT prior_a FROM prior) / 100.0 END AS p
FROM profiles u LEFT JOIN posterior s USING (variant, weekend, behaviour)
"""

EXPECTED_CONVERSION_SQL = r"""
WITH f AS (SELECT variant, weekend, behaviour, count(*) AS n FROM valid GROUP BY ALL),
sh AS (SELECT *, n / sum(n) OVER (PARTITION BY variant, weekend) AS share FROM f),
j AS (SELECT sh.*, CASE WHEN sh.behaviour = '00000' THEN 0.0 ELSE s.mean END AS p
      FROM sh LEFT JOIN posterior s USING (variant, weekend, behaviour))
SELECT variant, weekend, CASE WHEN count_if(p IS NULL) > 0 THEN NULL ELSE sum(share * p) END AS expected_rate
FROM j GROUP BY ALL
"""

CONVERSION_RATES_SQL = r"""
SELECT variant, CAST(count(*) AS BIGINT) AS n_users, CAST(count_if(n_view = 1) AS BIGINT) AS n_exposed,
       CAST(sum(n_conversion) AS BIGINT) AS n_conversions,
       CASE WHEN count_if(n_view = 1) > 0 THEN sum(n_conversion) / count_if(n_view = 1) END AS conversion_rate
FROM valid GROUP BY variant
"""

WEEKEND_LIFT_SQL = r"""
WITH a AS (
  SELECT variant,
    CASE WHEN count_if(NOT weekend AND n_view = 1) > 0
      THEN sum(CASE WHEN NOT weekend THEN n_conversion ELSE 0 END) / count_if(NOT weekend AND n_view = 1) END AS wd,
    CASE WHEN count_if(weekend AND n_view = 1) > 0
      THEN sum(CASE WHEN weekend THEN n_conversion ELSE 0 END) / count_if(weekend AND n_view = 1) END AS we
  FROM valid GROUP BY variant
)
SELECT variant, wd AS weekday_rate, we AS weekend_rate, CASE WHEN wd <> 0 THEN we / wd - 1 END AS lift FROM a
"""

BEST_VARIANT_SQL = r"""
SELECT variant, conversion_rate FROM rates ORDER BY conversion_rate DESC NULLS LAST, variant LIMIT 1
"""

FUNNEL_BY_VARIANT_SQL = r"""
SELECT variant, CAST(count(*) AS BIGINT) AS n_users,
  CAST(count_if(validity_score = 1) AS BIGINT) AS n_valid,
  CAST(count_if(validity_score = 1 AND n_view = 1) AS BIGINT) AS n_exposed,
  CAST(count_if(validity_score = 1 AND (n_page_scroll > 0 OR n_gallery_scroll > 0 OR n_rmd > 0
       OR n_reviews > 0)) AS BIGINT) AS n_engaged,
  CAST(count_if(validity_score = 1 AND n_conversion >= 1) AS BIGINT) AS n_converters,
  CAST(sum(CASE WHEN validity_score = 1 THEN n_conversion ELSE 0 END) AS BIGINT) AS n_conversions
FROM profiles GROUP BY variant
"""

LABELLED_CONVERSION_RATES_SQL = r"""
SELECT coalesce(lower(trim(d.storeId)), r.variant) AS variant, d.label, d.in_split,
       coalesce(r.n_users, 0) AS n_users, coalesce(r.n_exposed, 0) AS n_exposed,
       coalesce(r.n_conversions, 0) AS n_conversions, r.conversion_rate
FROM store_variants d FULL OUTER JOIN rates r ON lower(trim(d.storeId)) = r.variant
"""

SEGMENT_CONVERSION_REPORT_SQL = r"""
SELECT variant, weekend, behaviour, n_users, evidence_a / n_users AS raw_rate, mean AS posterior_mean,
       mean - evidence_a / n_users AS shrink
FROM evidence JOIN posterior USING (variant, weekend, behaviour)
"""

EXPECTED_VS_ACTUAL_CONVERSION_SQL = r"""
WITH act AS (SELECT variant, weekend, CAST(count(*) AS BIGINT) AS n_users,
                    sum(n_conversion) / count(*) AS actual_rate FROM valid GROUP BY ALL)
SELECT e.variant, e.weekend, coalesce(a.n_users, 0) AS n_users, e.expected_rate, a.actual_rate,
       e.expected_rate - a.actual_rate AS difference
FROM expected e LEFT JOIN act a USING (variant, weekend)
"""

SEGMENT_POSTERIOR_BY_CUTOFF_SQL = r"""
WITH b AS (SELECT min(start_date) AS f, max(start_date) AS l FROM valid),
grid AS (SELECT CAST(d AS DATE) AS date, e.variant, e.weekend, e.behaviour
         FROM b, evidence e, range(b.f, b.l + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
c AS (
  SELECT g.date, g.variant, g.weekend, g.behaviour, CAST(count(v.user_id) AS BIGINT) AS cum_users,
    CAST(coalesce(sum(v.n_conversion), 0) AS BIGINT) AS cum_conversions
  FROM grid g LEFT JOIN valid v ON v.variant = g.variant AND v.weekend = g.weekend AND v.behaviour = g.behaviour
    AND v.start_date <= g.date
  GROUP BY ALL
), p AS (SELECT c.*, prior_a + cum_conversions AS alpha, prior_b + cum_users - cum_conversions AS beta FROM c, prior)
SELECT *, CASE WHEN alpha > 0 AND beta > 0 THEN alpha / (alpha + beta) END AS mean,
  CASE WHEN alpha > 0 AND beta > 0
       THEN CAST(alpha AS DOUBLE) * beta / (CAST(alpha + beta AS DOUBLE) * (alpha + beta) * (alpha + beta + 1)) END AS variance
FROM p
"""

SEGMENT_POSTERIOR_PER_PERSON_SQL = r"""
WITH m AS (SELECT CAST(round_even(100.0 * count_if(n_conversion >= 1) / count(*), 0) AS BIGINT) AS a FROM valid WHERE n_view = 1),
s AS (SELECT variant, weekend, behaviour, CAST(count(*) AS BIGINT) AS n_users,
        CAST(count_if(n_conversion >= 1) AS BIGINT) AS n_converted, CAST(count_if(n_conversion = 0) AS BIGINT) AS n_not_converted
      FROM valid GROUP BY ALL),
p AS (SELECT s.*, a + n_converted AS alpha, 100 - a + n_not_converted AS beta FROM s, m)
SELECT *, CASE WHEN alpha > 0 AND beta > 0 THEN alpha / (alpha + beta) END AS mean FROM p
"""

# Brute force: every user is compared with all users who started earlier.
CONVERSION_MODEL_BACKTEST_SQL = r"""
WITH d AS (SELECT DISTINCT start_date FROM valid),
pr AS (
  SELECT d.start_date, round_even(100.0 * count_if(v.n_conversion >= 1) / count(*), 0) AS a
  FROM d JOIN valid v ON v.start_date < d.start_date AND v.n_view = 1 GROUP BY ALL
), u AS (
  SELECT v.user_id, v.start_date, v.behaviour, v.n_conversion >= 1 AS y, pr.a, count(e.user_id) AS n,
    count_if(coalesce(e.n_conversion >= 1, false)) AS c
  FROM valid v JOIN pr USING (start_date) LEFT JOIN valid e ON e.start_date < v.start_date AND e.variant = v.variant
    AND e.weekend = v.weekend AND e.behaviour = v.behaviour
  GROUP BY ALL
), p AS (
  SELECT *, CASE WHEN behaviour = '00000' THEN 0 ELSE (a + c) / (100 + n) END AS p,
    CASE WHEN behaviour = '00000' THEN 0 ELSE a / 100 END AS base FROM u
)
SELECT start_date, CAST(count(*) AS BIGINT) AS n_users, CAST(count_if(y) AS BIGINT) AS n_converted,
  sum(p) AS expected_converted, avg((p - CAST(y AS INT)) ** 2) AS brier, avg((base - CAST(y AS INT)) ** 2) AS base_brier
FROM p GROUP BY start_date
"""
