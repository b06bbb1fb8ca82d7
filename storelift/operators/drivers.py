"""Which actions, day type and page variant go with a download when the others are held equal."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelift import spec
from storelift.operators.profiles import exposed_users
from storelift.session import ensure_checkpoint_dir

BASE = "base"
WEEKEND = "weekend"
VARIANT = "variant "


def download_drivers(profiles: DataFrame) -> DataFrame:
    """Odds ratio of each feature in a logistic model of who downloads, among exposed users.

    The smallest variant is the one that others are compared with. Half the sum
    of squared coefficients is added to the loss, so a feature that all or none
    of the users have, or that settles the outcome, keeps a finite odds ratio. There are
    no rows where all users downloaded or none did.

    Users alike in all features count as one weighted sample, so the model is
    fitted on at most 32 rows per variant, however many users there are.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    features = F.array_compact(F.array(
        F.lit(BASE),
        F.when(F.col("weekend"), F.lit(WEEKEND)),
        *[F.when(F.col(spec.COUNT_COLUMNS[a]) > 0, F.lit(a)) for a in spec.SIGNATURE_ACTIONS],
        F.concat(F.lit(VARIANT), F.col("variant")),
    ))
    alike = exposed_users(profiles).groupBy(features.alias("features")).agg(
        F.count(F.lit(1)).alias("n_users"), F.count_if(F.col("n_conversion") >= 1).alias("n_converted")
    ).checkpoint()
    having = {
        r["feature"]: (r["n_users"], r["n_converted"])
        for r in alike.select(F.explode("features").alias("feature"), "n_users", "n_converted")
        .groupBy("feature").agg(F.sum("n_users").alias("n_users"), F.sum("n_converted").alias("n_converted")).collect()
    }
    n_users, n_converted = having.get(BASE, (0, 0))
    rows = []
    if 0 < n_converted < n_users:
        names = [WEEKEND, *spec.SIGNATURE_ACTIONS, *sorted(f for f in having if f.startswith(VARIANT))[1:]]
        has = F.transform(F.array(*map(F.lit, names)), lambda name: F.array_contains("features", name).cast("double"))
        samples = alike.select(array_to_vector(has).alias("x"), F.inline(F.array(
            F.struct(F.lit(1.0).alias("y"), F.col("n_converted").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("y"), (F.col("n_users") - F.col("n_converted")).cast("double").alias("weight")),
        ))).filter("weight > 0")
        # The fitted loss is a mean over users, so the penalty is divided by their number too.
        model = LogisticRegression(
            featuresCol="x", labelCol="y", weightCol="weight", regParam=1 / n_users, standardization=False, tol=1e-13, maxIter=1000
        ).fit(samples)
        coefficients = {BASE: model.intercept} | dict(zip(names, model.coefficients.toArray().tolist(), strict=True))
        rows = [(name, *having.get(name, (0, 0)), math.exp(b)) for name, b in coefficients.items()]
    return profiles.sparkSession.createDataFrame(rows, "feature string, n_users bigint, n_converted bigint, odds_ratio double")
