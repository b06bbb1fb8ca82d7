"""Segments of valid users: (variant, weekend, behaviour).

A valid user has one of 17 signatures (``00000`` or one ending in ``1``), so
segment tables are small whatever the log size. Every function here is a
grouped aggregate over the valid-user profiles, which Spark runs with
partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift import spec
from storelift.functions.signature import signature_actions, signature_exposed

SEGMENT_KEYS = list(spec.SEGMENT_KEYS)

# Numeric profile columns described per segment.
DESCRIBED_METRICS = (
    "n_entry", "n_view", "n_conversion", "n_page_scroll", "n_gallery_scroll", "n_rmd",
    "n_reviews", "start_day", "start_hour", "active_actions", "validity_score",
)


def segment_frequencies(valid: DataFrame) -> DataFrame:
    """Valid users per observed segment."""
    return valid.groupBy(*SEGMENT_KEYS).agg(F.count(F.lit(1)).alias("n_users"))


def segment_evidence(valid: DataFrame) -> DataFrame:
    """Per segment: users, conversions (a count) and users minus conversions."""
    agg = valid.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n_conversion").cast("bigint").alias("evidence_a"),
    )
    return agg.select("*", (F.col("n_users") - F.col("evidence_a")).alias("evidence_b"))


def segment_statistics(valid: DataFrame, metrics: tuple[str, ...] = DESCRIBED_METRICS) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per segment and metric.

    Quartiles interpolate linearly between order statistics (``percentile``).
    The described columns are small counts, hours and weekdays, so users are
    first counted per distinct value. That leaves a few entries per group
    however many users a segment has, and everything after it works on those.
    """
    long = valid.select(
        *SEGMENT_KEYS,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
        ).alias("m"),
    ).select(*SEGMENT_KEYS, "m.metric", "m.value")
    group = [*SEGMENT_KEYS, "metric"]
    counts = long.groupBy(*group, "value").agg(F.count("value").alias("_c"))
    whole = Window.partitionBy(*group)
    mean = F.try_divide(F.sum(F.col("value") * F.col("_c")).over(whole), F.sum("_c").over(whole))
    stats = counts.withColumn("mean", mean).groupBy(*group, "mean").agg(
        F.sum("_c").alias("n"),
        F.sum(F.col("_c") * (F.col("value") - F.col("mean")) ** 2).alias("_squares"),
        F.min("value").alias("min"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_c")).alias("_q"),
        F.max("value").alias("max"),
    )
    return stats.select(
        *group, "n", "mean", F.sqrt(F.try_divide("_squares", F.col("n") - 1)).alias("std"), "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def normalize_frequencies(df: DataFrame, count_col: str, by: list[str], out: str = "share") -> DataFrame:
    """Share of each row's count in its group total (group given by ``by``)."""
    total = F.sum(count_col).over(Window.partitionBy(*by))
    return df.select("*", F.try_divide(F.col(count_col).cast("double"), total).alias(out))


def behaviour_shares(freqs: DataFrame) -> DataFrame:
    """Share of each behaviour among valid users of the same variant and day type."""
    return normalize_frequencies(freqs, "n_users", ["variant", "weekend"]).select(
        *SEGMENT_KEYS, "n_users", "share"
    )


def repeat_distribution(valid: DataFrame) -> DataFrame:
    """Valid users per (engagement action, repeat count >= 1) and its share."""
    long = valid.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("action"), F.col(spec.COUNT_COLUMNS[a]).alias("n"))
                      for a in spec.SIGNATURE_ACTIONS])
        ).alias("r")
    ).select("r.action", "r.n").filter(F.col("n") > 0)
    counts = long.groupBy("action", "n").agg(F.count(F.lit(1)).alias("n_users"))
    return normalize_frequencies(counts, "n_users", ["action"])


def decode_signature(valid: DataFrame) -> DataFrame:
    """Engagement actions each observed signature stands for."""
    sigs = valid.select("behaviour").distinct()
    actions = signature_actions("behaviour")
    return sigs.select(
        "behaviour",
        actions.alias("actions"),
        F.size(actions).cast("bigint").alias("n_actions"),
        signature_exposed("behaviour").alias("exposed"),
    )


# Reference SQL (DuckDB dialect) over a ``valid`` relation of valid profiles.
SEGMENT_FREQUENCIES_SQL = r"""
SELECT variant, weekend, behaviour, CAST(count(*) AS BIGINT) AS n_users FROM valid GROUP BY ALL
"""

SEGMENT_EVIDENCE_SQL = r"""
SELECT variant, weekend, behaviour, CAST(count(*) AS BIGINT) AS n_users,
       CAST(sum(n_conversion) AS BIGINT) AS evidence_a,
       CAST(count(*) - sum(n_conversion) AS BIGINT) AS evidence_b
FROM valid GROUP BY ALL
"""

SEGMENT_STATISTICS_SQL = r"""
WITH long AS (
  UNPIVOT (SELECT variant, weekend, behaviour,
                  CAST(n_entry AS DOUBLE) AS n_entry, CAST(n_view AS DOUBLE) AS n_view,
                  CAST(n_conversion AS DOUBLE) AS n_conversion, CAST(n_page_scroll AS DOUBLE) AS n_page_scroll,
                  CAST(n_gallery_scroll AS DOUBLE) AS n_gallery_scroll, CAST(n_rmd AS DOUBLE) AS n_rmd,
                  CAST(n_reviews AS DOUBLE) AS n_reviews, CAST(start_day AS DOUBLE) AS start_day,
                  CAST(start_hour AS DOUBLE) AS start_hour, CAST(active_actions AS DOUBLE) AS active_actions,
                  CAST(validity_score AS DOUBLE) AS validity_score FROM valid)
  ON COLUMNS(* EXCLUDE (variant, weekend, behaviour)) INTO NAME metric VALUE value
)
SELECT variant, weekend, behaviour, metric, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY ALL
"""

BEHAVIOUR_SHARES_SQL = r"""
WITH f AS (SELECT variant, weekend, behaviour, CAST(count(*) AS BIGINT) AS n_users FROM valid GROUP BY ALL)
SELECT *, n_users / sum(n_users) OVER (PARTITION BY variant, weekend) AS share FROM f
"""

REPEAT_DISTRIBUTION_SQL = r"""
WITH long AS (
  SELECT 'appPageScroll' AS action, n_page_scroll AS n FROM valid
  UNION ALL SELECT 'galleryScroll', n_gallery_scroll FROM valid
  UNION ALL SELECT 'openReviews', n_reviews FROM valid
  UNION ALL SELECT 'rmd', n_rmd FROM valid
), c AS (SELECT action, n, CAST(count(*) AS BIGINT) AS n_users FROM long WHERE n > 0 GROUP BY ALL)
SELECT *, n_users / sum(n_users) OVER (PARTITION BY action) AS share FROM c
"""

DECODE_SIGNATURE_SQL = r"""
WITH s AS (SELECT DISTINCT behaviour FROM valid), a AS (
  SELECT behaviour, list_filter([
    CASE WHEN behaviour[1] = '1' THEN 'appPageScroll' END,
    CASE WHEN behaviour[2] = '1' THEN 'galleryScroll' END,
    CASE WHEN behaviour[3] = '1' THEN 'openReviews' END,
    CASE WHEN behaviour[4] = '1' THEN 'rmd' END], lambda x: x IS NOT NULL) AS actions FROM s
)
SELECT behaviour, actions, CAST(len(actions) AS BIGINT) AS n_actions, behaviour[5] = '1' AS exposed FROM a
"""
