"""Which variant wins, how sure we are, and how the lead evolved.

Counting work (cumulative rates per date, resampling inputs, split counts)
is done with Spark aggregates and windows. Only the Beta integrals, Beta
quantiles, chi-square tails and multinomial draws run in Python, inside
pandas functions over tables with one row per variant (per date or per
replicate), which Spark spreads across tasks by group.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from storelift.functions import distributions as D
from storelift.operators.conversion import best_variant
from storelift.operators.profiles import exposed_users, valid_users

DEFAULT_REPLICATES = 5000


def _posterior_params(df: DataFrame, prior: DataFrame, conv: str, exposed: str) -> list[Column]:
    pa = prior.select("prior_a").scalar()
    pb = prior.select("prior_b").scalar()
    return [
        (pa + F.col(conv)).cast("bigint").alias("alpha"),
        (pb + F.col(exposed) - F.col(conv)).cast("bigint").alias("beta"),
    ]


def _prob_best_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    ok = (pdf["alpha"] > 0) & (pdf["beta"] > 0) & pdf["alpha"].notna() & pdf["beta"].notna()
    probs = pd.Series([None] * len(pdf), index=pdf.index, dtype="object")
    if ok.any():
        vals = D.prob_best(pdf.loc[ok, "alpha"].astype(float).tolist(), pdf.loc[ok, "beta"].astype(float).tolist())
        probs.loc[ok] = vals
    out = pdf.copy()
    out["prob_best"] = probs.astype("float64")
    return out


def posterior_prob_best(rates: DataFrame, prior: DataFrame) -> DataFrame:
    """Probability each variant has the highest true rate under independent Beta posteriors."""
    params = rates.select("variant", *_posterior_params(rates, prior, "n_conversions", "n_exposed"))
    return params.groupBy(F.lit(0).alias("_g")).applyInPandas(
        lambda pdf: _prob_best_frame(pdf)[["variant", "alpha", "beta", "prob_best"]],
        "variant string, alpha bigint, beta bigint, prob_best double",
    )


@F.pandas_udf(DoubleType())
def _beta_quantile_udf(q: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for qi, ai, bi in zip(q, a, b):
        ok = pd.notna(ai) and pd.notna(bi) and ai > 0 and bi > 0
        out.append(D.beta_quantile(float(qi), float(ai), float(bi)) if ok else None)
    return pd.Series(out, dtype="float64")


def variant_credible_intervals(rates: DataFrame, prior: DataFrame, level: float = 0.95) -> DataFrame:
    """Posterior mean and central credible interval of each variant's rate."""
    params = rates.select("variant", *_posterior_params(rates, prior, "n_conversions", "n_exposed"))
    ok = (F.col("alpha") > 0) & (F.col("beta") > 0)
    tail = (1 - level) / 2
    return params.select(
        "variant", "alpha", "beta",
        F.when(ok, F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean"),
        F.when(ok, _beta_quantile_udf(F.lit(tail), "alpha", "beta")).alias("lower"),
        F.when(ok, _beta_quantile_udf(F.lit(1 - tail), "alpha", "beta")).alias("upper"),
    )


def cumulative_by_date(profiles: DataFrame, rates: DataFrame, bounds: DataFrame) -> DataFrame:
    """Exposed users and conversions per variant up to each date of the test.

    The (date, variant) grid is generated from the variant list and the
    test's date range, then filled by a running sum per variant.
    """
    first = bounds.select("first_date").scalar()
    last = bounds.select("last_date").scalar()
    daily = valid_users(profiles).groupBy(F.col("start_date").alias("date"), "variant").agg(
        F.count_if(F.col("n_view") == 1).alias("_e"),
        F.sum("n_conversion").alias("_c"),
    )
    grid = rates.select("variant", F.explode(F.sequence(first, last)).alias("date"))
    filled = grid.join(daily, ["date", "variant"], "left").na.fill(0, ["_e", "_c"])
    run = Window.partitionBy("variant").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "date", "variant",
        F.sum("_e").over(run).cast("bigint").alias("cum_exposed"),
        F.sum("_c").over(run).cast("bigint").alias("cum_conversions"),
    )


def winner_by_cutoff(profiles: DataFrame, rates: DataFrame, bounds: DataFrame) -> DataFrame:
    """Cumulative rate per (date, variant), the leader per date, and whether it is the final winner."""
    cum = cumulative_by_date(profiles, rates, bounds)
    rate = F.try_divide(F.col("cum_conversions").cast("double"), F.col("cum_exposed"))
    with_rate = cum.select("*", rate.alias("cum_rate"))
    by_date = Window.partitionBy("date")
    ranked = with_rate.select(
        "*",
        (F.row_number().over(by_date.orderBy(F.col("cum_rate").desc_nulls_last(), F.col("variant"))) == 1)
        .alias("is_leader"),
    )
    leader = F.max(F.when(F.col("is_leader"), F.col("variant"))).over(by_date)
    final = best_variant(rates).select("variant").scalar()
    return ranked.select(
        "date", "variant", "cum_exposed", "cum_conversions", "cum_rate", "is_leader",
        F.coalesce(leader == final, F.lit(False)).alias("leader_is_final"),
    )


def prob_best_by_cutoff(profiles: DataFrame, rates: DataFrame, bounds: DataFrame, prior: DataFrame) -> DataFrame:
    """Posterior probability each variant is best, given the users started up to each date."""
    cum = cumulative_by_date(profiles, rates, bounds)
    params = cum.select("date", "variant", *_posterior_params(cum, prior, "cum_conversions", "cum_exposed"))
    return params.groupBy("date").applyInPandas(
        lambda pdf: _prob_best_frame(pdf)[["date", "variant", "alpha", "beta", "prob_best"]],
        "date date, variant string, alpha bigint, beta bigint, prob_best double",
    )


def _variant_seed(variant: str) -> int:
    return zlib.crc32(variant.encode("utf-8"))


def _draw_sums(batches, seed: int):
    for pdf in batches:
        sums = []
        for rep, variant, n, values, counts in zip(
            pdf["replicate"], pdf["variant"], pdf["n"], pdf["values"], pdf["counts"]
        ):
            rng = np.random.default_rng([seed, int(rep), _variant_seed(variant)])
            counts = np.asarray(counts, dtype=np.int64)
            draws = rng.multinomial(int(n), counts / counts.sum())
            sums.append(int(np.dot(draws, np.asarray(values, dtype=np.int64))))
        yield pd.DataFrame({"replicate": pdf["replicate"], "variant": pdf["variant"],
                            "n": pdf["n"], "total": sums})


def bootstrap_winner_share(profiles: DataFrame, replicates: int = DEFAULT_REPLICATES, seed: int = 0) -> DataFrame:
    """Share of resamples in which each variant has the top conversion rate.

    Each replicate redraws every variant's exposed users with replacement,
    as many as it has. Only the conversion-count distribution matters, so
    users are first reduced to (variant, count, users); a replicate is then
    one multinomial draw per variant over those few counts. Draws are seeded
    by (seed, replicate, variant), so results do not depend on partitioning.
    """
    exposed = exposed_users(profiles)
    hist = exposed.groupBy("variant", "n_conversion").agg(F.count(F.lit(1)).alias("_m"))
    per_variant = hist.groupBy("variant").agg(
        F.sum("_m").alias("n"),
        F.array_sort(F.collect_list(F.struct("n_conversion", "_m"))).alias("_h"),
    ).select("variant", "n", F.col("_h.n_conversion").alias("values"), F.col("_h._m").alias("counts"))
    reps = per_variant.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate")
    ).repartition("replicate")
    sums = reps.mapInPandas(
        lambda it: _draw_sums(it, seed), "replicate int, variant string, n bigint, total bigint"
    )
    rate = F.col("total") / F.col("n")
    w = Window.partitionBy("replicate").orderBy(rate.desc(), F.col("variant"))
    wins = sums.select("variant", (F.row_number().over(w) == 1).alias("_win")).groupBy("variant").agg(
        F.count_if("_win").alias("_wins")
    )
    return wins.select("variant", (F.col("_wins") / F.lit(float(replicates))).alias("share"))


@F.pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(
        [None if pd.isna(xi) else D.chi2_sf(float(xi), int(di)) for xi, di in zip(x, df)], dtype="float64"
    )


def split_balance_check(profiles: DataFrame, variants: DataFrame) -> DataFrame:
    """Chi-square test that the live variants received equal shares of users."""
    live = variants.filter("in_split").select(F.col("storeId").alias("variant")).distinct()
    counts = profiles.groupBy("variant").agg(F.count(F.lit(1)).alias("_n"))
    joined = live.join(counts, "variant", "left").select(
        "variant", F.coalesce("_n", F.lit(0).cast("bigint")).alias("n_users")
    )
    # One row per live variant (a handful), so whole-table windows are tiny.
    everything = Window.partitionBy()
    total = F.sum("n_users").over(everything)
    k = F.count(F.lit(1)).over(everything)
    with_expected = joined.select("*", (total / k).alias("expected"), total.alias("_total"), k.alias("_k"))
    contrib = F.try_divide((F.col("n_users") - F.col("expected")) ** 2, "expected")
    chi = F.when(F.col("_total") > 0, F.sum(contrib).over(everything))
    staged = with_expected.select(
        "variant", "n_users", "expected",
        F.when(F.col("_total") > 0, F.col("n_users") / F.col("_total")).alias("share"),
        chi.alias("chi_square"), "_k",
    )
    return staged.select(
        "variant", "n_users", "expected", "share", "chi_square",
        F.when(F.col("chi_square").isNotNull(), _chi2_sf_udf("chi_square", F.col("_k") - 1)).alias("p_value"),
    )


def assign_variants(users: DataFrame, variants: DataFrame, seed: int = 0) -> DataFrame:
    """Split users uniformly and reproducibly across the listed variants.

    A user's bucket is a 64-bit hash of (seed, user_id) modulo the number of
    variants, so the same seed gives the same split on any partitioning.
    The variant list is numbered by a window over its few rows and joined by
    bucket number.
    """
    numbered = variants.select(
        F.col("variant").alias("assigned_variant"),
        (F.row_number().over(Window.orderBy("variant")) - 1).cast("bigint").alias("_bucket"),
    )
    k = variants.agg(F.count(F.lit(1))).scalar()
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id")), k).cast("bigint")
    return users.select("user_id", bucket.alias("_bucket")).join(
        F.broadcast(numbered), "_bucket"
    ).select("user_id", "assigned_variant")


# Reference SQL (DuckDB dialect) over ``valid``, ``rates`` and ``profiles``.
WINNER_BY_CUTOFF_SQL = r"""
WITH b AS (SELECT min(start_date) AS f, max(start_date) AS l FROM valid),
grid AS (SELECT CAST(d AS DATE) AS date, r.variant FROM b, rates r, range(b.f, b.l + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
daily AS (SELECT start_date AS date, variant, count_if(n_view = 1) AS e, sum(n_conversion) AS c FROM valid GROUP BY ALL),
cum AS (
  SELECT g.date, g.variant,
    CAST(sum(coalesce(d.e, 0)) OVER w AS BIGINT) AS cum_exposed,
    CAST(sum(coalesce(d.c, 0)) OVER w AS BIGINT) AS cum_conversions
  FROM grid g LEFT JOIN daily d USING (date, variant)
  WINDOW w AS (PARTITION BY g.variant ORDER BY g.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), rated AS (
  SELECT *, CASE WHEN cum_exposed > 0 THEN cum_conversions / cum_exposed END AS cum_rate FROM cum
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY cum_rate DESC NULLS LAST, variant) = 1 AS is_leader
  FROM rated
), best AS (SELECT variant FROM rates ORDER BY conversion_rate DESC NULLS LAST, variant LIMIT 1)
SELECT date, variant, cum_exposed, cum_conversions, cum_rate, is_leader,
  coalesce(max(CASE WHEN is_leader THEN variant END) OVER (PARTITION BY date) = (SELECT variant FROM best), false)
    AS leader_is_final
FROM ranked
"""
