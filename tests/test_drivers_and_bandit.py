"""The download model and the bandit replay against plain versions on the test tables."""

import math
import os

import numpy as np
import pytest

from storelift import jobs
from storelift.operators import drivers, profiles
from storelift.sources.action_log import clean_log

FEATURES = ["weekend", "appPageScroll", "galleryScroll", "openReviews", "rmd"]
COLUMNS = ["n_page_scroll", "n_gallery_scroll", "n_reviews", "n_rmd"]


def _by_newton(users):
    """Odds ratios of the same model, one row per user."""
    variants = sorted({u["variant"] for u in users})[1:]
    names = ["base", *FEATURES, *(f"variant {v}" for v in variants)]
    x = np.array([[1, u["weekend"], *(u[c] > 0 for c in COLUMNS), *(u["variant"] == v for v in variants)] for u in users], float)
    y = np.array([u["n_conversion"] > 0 for u in users], float)
    penalty, b = np.diag([0.0] + [1.0] * (len(names) - 1)), np.zeros(len(names))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ b)
    return {name: (int(x[:, k].sum()), int(x[:, k] @ y), math.exp(b[k])) for k, name in enumerate(names)}


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    if not os.path.isdir(f"{data_dir}/{request.param}"):
        pytest.skip(f"no {request.param} tables")
    return f"{data_dir}/{request.param}"


def test_download_drivers_minimise_the_loss(spark, base):
    expected = _by_newton(profiles.exposed_users(jobs.Tables(spark, base).profiles).collect())
    got = {r["feature"]: tuple(r)[1:] for r in jobs.download_drivers(spark, base).collect()}
    assert got.keys() == expected.keys()
    for name, (n_users, n_converted, odds) in expected.items():
        assert got[name][:2] == (n_users, n_converted)
        assert got[name][2] == pytest.approx(odds, rel=1e-4)


def test_no_drivers_without_two_outcomes(spark, golden_raw):
    users = profiles.user_profiles(clean_log(golden_raw))
    assert drivers.download_drivers(users.filter("n_conversion = 0")).collect() == []
    assert drivers.download_drivers(users.limit(0)).collect() == []
    one_variant = drivers.download_drivers(users.filter("variant = 'va'")).collect()
    assert [r["feature"] for r in one_variant] == ["base", *FEATURES]


def _replayed(users):
    """(n_users, n_kept, n_rewards, pick) of one run's (store, reward) in order."""
    stores = sorted({store for store, _ in users})
    k, r = {s: 0 for s in stores}, {s: 0 for s in stores}
    for store, reward in users:
        new = [s for s in stores if not k[s]]
        total = sum(k.values())
        bound = {s: r[s] / k[s] + math.sqrt(2 * math.log(total) / k[s]) for s in stores if k[s]}
        named = new[0] if new else min(stores, key=lambda s: (-bound[s], s))
        if store == named:
            k[store] += 1
            r[store] += reward
    return len(users), sum(k.values()), sum(r.values()), min(stores, key=lambda s: (-k[s], s))


def test_bandit_replay_follows_each_run(spark, base):
    tables = jobs.SimTables(spark, base)
    runs = {}
    for u in tables.profiles.filter("finished").orderBy("run_id", "first_hours", "first_row").collect():
        runs.setdefault(u["run_id"], []).append((u["variant"], int(u["validity_score"] == 1 and u["n_conversion"] > 0)))
    winners = {r["run_id"]: r["winner"] for r in tables.winners.collect()}
    got = jobs.replay_bandit_on_runs(spark, base).collect()
    assert {r["run_id"] for r in got} == runs.keys() and len(got) == len(runs)
    for row in got:
        users = runs[row["run_id"]]
        assert (row["n_users"], row["n_kept"], row["n_rewards"], row["pick"]) == _replayed(users)
        assert row["kept_rate"] == row["n_rewards"] / row["n_kept"]
        assert row["equal_rate"] == sum(reward for _, reward in users) / len(users)
        winner = winners.get(row["run_id"])
        assert row["agrees"] == (None if winner is None else row["pick"] == winner)
