"""Every job with reference SQL returns the same rows as DuckDB running it."""

import decimal
import math
import os

import duckdb
import pytest

from storelift import jobs
from storelift.reference import reference_sql

TABLES = ("action_log", "store_variants", "sim_log", "sim_runs", "procedure_picks")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    rows = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(base):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.mark.parametrize("name", sorted(n for n in reference_sql() if hasattr(jobs, n)))
def test_job_matches_reference(spark, base, name):
    expected = _duck(base).execute(reference_sql()[name]).fetchall()
    got = getattr(jobs, name)(spark, base).collect()
    assert _sorted(got) == _sorted(expected)
