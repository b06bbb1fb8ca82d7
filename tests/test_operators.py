"""Skew handling, encodings, decisions and plan shapes."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelift import jobs
from storelift.functions import distributions as D
from storelift.functions.time import fraction_micros, ntz_micros
from storelift.operators import decisions, encoding, profiles, timing
from storelift.sources.action_log import clean_log


@pytest.fixture(scope="module")
def odd_log(spark, data_dir):
    path = f"{data_dir}/odd/action_log.parquet"
    if not os.path.exists(path):
        pytest.skip("no odd tables")
    return clean_log(spark.read.parquet(path))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_gaps_cross_the_borders_of_parts(spark, odd_log):
    """One user holds most rows, so that sorted parts begin and end inside that user's rows."""
    hot = odd_log.withColumn("user_id", F.when(F.crc32("user_id") % 10 > 0, "crawler").otherwise(F.col("user_id")))
    w = Window.partitionBy("user_id").orderBy("event_time", "seq", "action", "variant")
    gap = (ntz_micros(F.lead("event_time").over(w)) - ntz_micros("event_time")) / 1000
    plain = hot.select("user_id", "variant", "action", "event_time", "seq", gap.cast("bigint"), F.lead("action").over(w))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _sorted(timing.next_events(hot)) == _sorted(plain)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert timing.next_events(hot.limit(0)).collect() == []


def test_results_ignore_partitioning_and_time_zone(spark, odd_log):
    base = _sorted(profiles.user_profiles(odd_log))
    again = _sorted(profiles.user_profiles(odd_log.repartition(13)))
    assert base == again
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        zoned = _sorted(profiles.user_profiles(odd_log))
        gaps_zoned = _sorted(timing.time_to_next_event(odd_log))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert zoned == base
    assert gaps_zoned == _sorted(timing.time_to_next_event(odd_log))


def test_dense_codes_are_dense_and_sorted(odd_log):
    codes = encoding.encode_user_ids(odd_log.repartition(5)).collect()
    by_code = sorted(codes, key=lambda r: r.code)
    assert [r.code for r in by_code] == list(range(len(codes)))
    ids = [r.user_id.encode() for r in by_code]
    assert ids == sorted(ids)


def test_distribution_helpers():
    assert D.chi2_sf(2.0, 2) == pytest.approx(math.exp(-1.0))
    assert D.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-6)
    assert D.chi2_sf(7.814727903251178, 3) == pytest.approx(0.05, abs=1e-6)
    assert D.beta_quantile(0.025, 1, 1) == pytest.approx(0.025, abs=1e-4)
    rng = np.random.default_rng(1)
    draws = rng.beta(61, 41, 400_000)
    assert D.beta_quantile(0.975, 61, 41) == pytest.approx(np.quantile(draws, 0.975), abs=2e-3)
    a, b = [45, 50, 40], [60, 55, 66]
    sims = np.stack([rng.beta(x, y, 400_000) for x, y in zip(a, b)])
    mc = np.bincount(sims.argmax(axis=0), minlength=3) / sims.shape[1]
    assert D.prob_best(a, b) == pytest.approx(mc.tolist(), abs=5e-3)


@pytest.mark.parametrize("users", [100, 10**7, 10**11])
def test_win_probabilities_next_to_a_small_variant(users):
    a, b = [0.1 * users, 0.1 * users + (0.09 * users) ** 0.5, 10], [0.9 * users, 0.9 * users, 90]
    draws = np.random.default_rng(2).beta(a, b, (400_000, 3))
    assert D.prob_best(a, b) == pytest.approx((np.bincount(draws.argmax(axis=1), minlength=3) / 400_000).tolist(), abs=5e-3)


def test_fractions_of_a_second_in_any_form(spark):
    texts = {"": 0, ".6": 600_000, ".693": 693_000, ".693   ": 693_000, ".693+00:00": 693_000, ".693581Z": 693_581, ".6935819": 693_581}
    rows = spark.createDataFrame([(f"2025-09-05 08:00:15{t}", n) for t, n in texts.items()], "t string, n long")
    assert all(got == n for got, n in rows.select(fraction_micros("t"), "n").collect())


def test_bootstrap_matches_direct_resampling(spark, golden_log):
    prof = profiles.user_profiles(golden_log)
    share = {r.variant: r.share for r in decisions.bootstrap_winner_share(prof, 2000, seed=3).collect()}
    again = {r.variant: r.share for r in decisions.bootstrap_winner_share(prof, 2000, seed=3).collect()}
    assert share == again
    assert sum(share.values()) == pytest.approx(1.0)
    # Direct resampling of the exposed users' conversion counts.
    exposed = {"va": [1, 0, 0], "vb": [0], "vc": [2]}
    rng = np.random.default_rng(11)
    wins = {v: 0 for v in exposed}
    n = 20000
    for _ in range(n):
        rates = {v: rng.choice(c, len(c)).mean() for v, c in exposed.items()}
        best = sorted(rates.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        wins[best] += 1
    for v in exposed:
        assert share[v] == pytest.approx(wins[v] / n, abs=0.03)


def test_assign_variants_reproducible_and_even(spark, odd_log):
    users = profiles.user_profiles(odd_log).select("user_id")
    arms = spark.createDataFrame([("a",), ("b",), ("c",)], "variant string")
    first = _sorted(decisions.assign_variants(users, arms, seed=5))
    second = _sorted(decisions.assign_variants(users.repartition(7), arms, seed=5))
    assert first == second
    counts = {}
    for _, v in first:
        counts[v] = counts.get(v, 0) + 1
    assert min(counts.values()) / max(counts.values()) > 0.9


def test_core_plans_stay_in_the_jvm(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for name in ("user_profiles", "segment_evidence", "time_to_next_event", "arrival_rates"):
        plan = getattr(jobs, name)(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan, name
    plan = jobs.user_profiles(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan
    assert "IsNotNull(eventTime)" in plan
