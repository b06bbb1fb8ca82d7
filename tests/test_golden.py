"""Golden values of the hand-built log, worked out by hand from the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelift.operators import conversion, profiles, segments, timing, traffic


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def prof(golden_log):
    return profiles.user_profiles(golden_log)


def test_profiles(prof):
    p = rows_by(prof, "user_id")
    expected = {
        "u01": ("va", 3, 23, 1, 1, "00001"), "u02": ("vb", 4, 9, 0, 1, "00000"),
        "u03": ("va", 4, 9, 3, 1, "10101"), "u04": ("vc", 5, 10, 3, 1, "01001"),
        "u05": ("vb", 6, 10, 0, 1, "00001"), "u06": ("vb", 6, 11, 1, 2, "00011"),
        "u07": ("vc", 0, 8, 0, 0, "00000"), "u08": ("va", 0, 8, 2, 0, "01000"),
        "u09": ("vc", 0, 12, 0, 0, "00001"), "u10": ("vb", 0, 14, 2, 1, "10011"),
        "u11": ("va", 1, 7, 0, 1, "00001"),
    }
    assert set(p) == set(expected)
    for user, (variant, day, hour, active, score, sig) in expected.items():
        got = p[user]
        assert (got["variant"], got["start_day"], got["start_hour"], got["active_actions"],
                got["validity_score"], got["behaviour"]) == (variant, day, hour, active, score, sig), user
    assert p["u04"]["weekend"] and not p["u01"]["weekend"]
    assert p["u01"]["start_date"] == dt.date(2024, 1, 4)


def test_prior_and_segments(prof):
    prior = conversion.conversion_prior(prof).collect()[0]
    assert (prior.prior_a, prior.prior_b, prior.n_exposed) == (60, 40, 5)
    valid = profiles.valid_users(prof)
    ev = segments.segment_evidence(valid)
    post = conversion.segment_posterior(ev, conversion.conversion_prior(prof))
    shares = segments.behaviour_shares(segments.segment_frequencies(valid))
    got = {(r.variant, r.weekend, r.behaviour): r for r in ev.join(post, ["variant", "weekend", "behaviour"])
           .join(shares, ["variant", "weekend", "behaviour"]).collect()}
    expected = {
        ("va", False, "00001"): (2, 1, 1, 0.666667, 0.598039),
        ("va", False, "10101"): (1, 0, 1, 0.333333, 0.594059),
        ("vb", False, "00000"): (1, 0, 1, 0.5, 0.594059),
        ("vb", False, "10011"): (1, 0, 1, 0.5, 0.594059),
        ("vb", True, "00001"): (1, 0, 1, 1.0, 0.594059),
        ("vc", True, "01001"): (1, 2, -1, 1.0, 0.613861),
    }
    assert set(got) == set(expected)
    for k, (n, a, b, share, mean) in expected.items():
        r = got[k]
        assert (r.n_users, r.evidence_a, r.evidence_b) == (n, a, b)
        assert r.share == pytest.approx(share, abs=1e-6)
        assert r.mean == pytest.approx(mean, abs=1e-6)
    exp = conversion.expected_conversion(shares, post)
    rates = {(r.variant, r.weekend): r.expected_rate for r in exp.collect()}
    assert rates[("va", False)] == pytest.approx(0.596713, abs=1e-6)
    assert rates[("vb", False)] == pytest.approx(0.297030, abs=1e-6)
    assert rates[("vb", True)] == pytest.approx(0.594059, abs=1e-6)
    assert rates[("vc", True)] == pytest.approx(0.613861, abs=1e-6)


def test_statistics_quartiles(prof):
    stats = segments.segment_statistics(profiles.valid_users(prof))
    row = stats.filter("variant = 'va' and not weekend and behaviour = '00001' and metric = 'n_conversion'").collect()[0]
    assert row.std == pytest.approx(0.707107, abs=1e-6)
    assert row.p25 == pytest.approx(0.25)
    single = stats.filter("behaviour = '10101' and metric = 'n_conversion'").collect()[0]
    assert single.std is None


def test_statistics_group_counted_values(spark, capsys):
    # Made-up profiles: one value many times over, one missing, and a segment without any.
    rows = [("va", False, "1", 3)] * 5 + [("va", False, "1", 8), ("va", False, "1", None), ("vb", True, None, None)]
    valid = spark.createDataFrame(rows, "variant string, weekend boolean, behaviour string, n long")
    stats = segments.segment_statistics(valid, ("n",))
    got = {r.variant: tuple(r)[4:] for r in stats.collect()}
    assert got["va"] == pytest.approx((6, 23 / 6, 5 / 6**0.5, 3, 3, 3, 3, 8))
    assert got["vb"] == (0, *[None] * 7)
    stats.explain()
    # Read upwards from the scan: users are only counted below the first shuffle.
    assert "percentile" not in capsys.readouterr().out.split("Exchange")[-1]


def test_traffic(prof):
    valid = profiles.valid_users(prof)
    b = traffic.experiment_bounds(valid).collect()[0]
    assert (b.first_date, b.last_date) == (dt.date(2024, 1, 4), dt.date(2024, 1, 9))
    days = {r.weekend: r.n_days for r in traffic.observed_days(traffic.trim_boundary_dates(valid, traffic.experiment_bounds(valid))).collect()}
    assert days == {False: 2, True: 2}
    rates = {(r.weekend, r.hour): r.rate for r in traffic.arrival_rates(valid).collect()}
    assert rates == {(False, 9): 1.0, (False, 14): 0.5, (True, 10): 1.0}
    exp = traffic.expected_traffic(traffic.arrival_rates(valid), dt.datetime(2024, 1, 5, 8), 343)
    assert exp.count() == 343
    assert exp.agg(F.sum("expected_users")).collect()[0][0] == pytest.approx(20.5)


def test_action_durations(golden_log):
    gaps = timing.time_to_next_event(golden_log)
    first_u03 = gaps.filter("user_id = 'u03' and action = 'serverInit'").collect()[0]
    assert first_u03.gap_ms == 1000
    med = {r.action: r.median_seconds for r in timing.median_action_time(timing.consecutive_events(gaps)).collect()}
    assert med == {"serverInit": 2.0, "viewAppPage": 4.0, "appPageScroll": 5.0,
                   "galleryScroll": 2.5, "appRedirect": 1.0}


def test_rates_and_best(prof):
    rates = {r.variant: r.conversion_rate for r in conversion.conversion_rates(prof).collect()}
    assert rates["va"] == pytest.approx(1 / 3)
    assert rates["vb"] == 0.0 and rates["vc"] == 2.0
    best = conversion.best_variant(conversion.conversion_rates(prof)).collect()
    assert [(r.variant, r.conversion_rate) for r in best] == [("vc", 2.0)]


def test_repeat_distribution(prof):
    rep = segments.repeat_distribution(profiles.valid_users(prof)).filter("action = 'appPageScroll'")
    assert sorted((r.n, r.n_users) for r in rep.collect()) == [(1, 1), (2, 1)]
