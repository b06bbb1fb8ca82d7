"""Batch loading, profile upserts and streams end equal to the one-shot jobs."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from storelift.operators.profiles import user_profiles
from storelift.plans.analyze import OUTPUTS, analyze_csv_log, analyze_test
from storelift.plans.batches import merge_action_batches, upsert_user_profiles
from storelift.session import job_dir
from storelift.sources.action_log import clean_log, read_quarantine_table
from storelift.sources.event_csv import read_raw_event_log, write_event_log
from storelift.sources.parts import LevelledTable, PartTable
from storelift.streaming.decisions import stream_latest_procedure_picks
from storelift.streaming.profiles import stream_user_profiles, stream_variant_conversions
from storelift.streaming.quality import batch_counts, stream_quarantine_report
from storelift.streaming.visitors import stream_hourly_unique_visitors
from storelift.operators.conversion import conversion_rates
from storelift.operators.decisions import split_balance_check

from conftest import GOLDEN_ROWS, raw_frame

COLS = ["user_id", "variant", "start_time", "n_entry", "n_view", "n_conversion",
        "active_actions", "validity_score", "behaviour"]


def _rows(df, cols=None):
    if cols:
        df = df.select(*cols)
    return sorted(tuple(r) for r in df.collect())


def _late_raw(spark):
    # Made-up deliveries: golden rows arrive a second after the event, except
    # u05's entry, which arrives two days late and sits in a later batch.
    rows = []
    for u, s, a, t in GOLDEN_ROWS:
        received = dt.datetime.fromisoformat(t[:19]) + dt.timedelta(seconds=1)
        if (u, a) == ("u05", "serverInit"):
            received += dt.timedelta(days=2)
        rows.append((u, s, a, t, received))
    rows.append(("u12", "vA", "serverInit", "not a time", dt.datetime(2024, 1, 6, 12)))
    return raw_frame(spark, rows)


def test_merge_batches_resume_and_reload(spark):
    raw = _late_raw(spark)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    merge_action_batches(raw, path, max_batches=2)
    merge_action_batches(raw, path, max_batches=1, reload=("20240105T000000",))
    final = merge_action_batches(raw, path)
    assert _rows(final) == _rows(clean_log(raw))


def test_upsert_profiles_with_late_rows(spark):
    raw = _late_raw(spark)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upsert_user_profiles(raw, path, max_batches=2)
    final = upsert_user_profiles(raw, path)
    expected = user_profiles(clean_log(raw))
    assert _rows(final, COLS) == _rows(expected, COLS)
    # The late entry made u05 valid only once it arrived.
    assert final.filter("user_id = 'u05'").first().validity_score == 1


def _land_batches(spark, raw, folder):
    """Write the raw rows as one Parquet file per receivedAt day, oldest first."""
    days = sorted({r.receivedAt.date() for r in raw.select("receivedAt").collect()})
    for i, day in enumerate(days):
        part = raw.filter(raw.receivedAt.cast("date") == day).coalesce(1)
        part.write.mode("overwrite").parquet(f"{folder}/landing-{i:03d}")
    return [f"{folder}/landing-{i:03d}" for i in range(len(days))]


def test_stream_profiles_late_rows_and_restart(spark):
    raw = _late_raw(spark)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{work}/source"
    staged = _land_batches(spark, raw, f"{work}/staged")
    # Files land one by one; the stream is restarted from its checkpoint in between.
    for i, folder in enumerate(staged):
        spark.read.parquet(folder).write.mode("append").parquet(source)
        if i in (1, len(staged) - 1):
            got = stream_user_profiles(spark, source, f"{work}/out")
    expected = user_profiles(clean_log(raw))
    assert _rows(got, COLS) == _rows(expected, COLS)
    rates = stream_variant_conversions(spark, source, f"{work}/out")
    assert _rows(rates) == _rows(conversion_rates(expected))


def test_stream_latest_picks_keeps_latest(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "run_id bigint, procedure string, cutoff_hour bigint, picked_store string, decided_at timestamp_ntz"
    t0 = dt.datetime(2025, 10, 2, 17, 0)
    first = [(1, "beta_prob_best", 24, None, t0), (1, "beta_prob_best", 48, "1", t0)]
    later = [(1, "beta_prob_best", 24, "2", t0 + dt.timedelta(hours=5)),
             (1, "beta_prob_best", 48, "0", t0 - dt.timedelta(hours=1))]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(f"{work}/src")
    stream_latest_procedure_picks(spark, f"{work}/src", f"{work}/out")
    spark.createDataFrame(later, schema).coalesce(1).write.mode("append").parquet(f"{work}/src")
    got = stream_latest_procedure_picks(spark, f"{work}/src", f"{work}/out")
    picks = {r.cutoff_hour: r.picked_store for r in got.collect()}
    assert picks == {24: "2", 48: "1"}


def test_event_log_csv_global_order(spark, golden_log):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    written = write_event_log(golden_log.repartition(4), path)
    assert written.columns == ["uId", "storeId", "action", "eventTime"]
    import glob
    lines = []
    for f in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(f) as fh:
            rows = fh.read().splitlines()
        assert rows and rows[0] == "uId,storeId,action,eventTime"
        lines.extend(rows[1:])
    assert len(lines) == golden_log.count()
    times = [ln.split(",")[3] for ln in lines]
    assert times == sorted(times)
    assert "2024-01-05 09:30:00.12" in times


def test_day_loaded_at_noon_and_at_night(spark):
    raw = _late_raw(spark)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    morning = raw.filter("receivedAt < timestamp_ntz'2024-01-05 09:30:00'")
    assert 0 < morning.count() < raw.count()
    merge_action_batches(morning, f"{path}/log")
    upsert_user_profiles(morning, f"{path}/profiles")
    assert _rows(merge_action_batches(raw, f"{path}/log")) == _rows(clean_log(raw))
    assert _rows(upsert_user_profiles(raw, f"{path}/profiles"), COLS) == _rows(user_profiles(clean_log(raw)), COLS)
    failing = spark.read.parquet(f"{path}/log/quarantine").collect()
    assert [(r.uId, r.eventTime) for r in failing] == [("u12", "not a time")]


def test_visitor_with_fast_clock_drops_nothing(spark):
    # Made-up rows: one client clock runs months ahead; a punctual row arrives in a later file.
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"file://{work}/log.parquet"
    raw_frame(spark, [("a", "vA", "serverInit", "2024-12-01 10:00:00.00")]).write.parquet(source)
    stream_hourly_unique_visitors(spark, source, f"{work}/out")
    later = [("b", "vA", "serverInit", "2024-01-05 10:10:00.00"), ("c", "vA", "serverInit", "2024-01-05 10:20:00.00"),
             ("c", "vA", "rmd", "2024-01-05 10:21:00.00"), (None, "vA", "rmd", "2024-01-05 10:21:00.00")]
    raw_frame(spark, later).write.mode("append").parquet(source)
    got = stream_hourly_unique_visitors(spark, source, f"{work}/out")
    assert _rows(got) == [("va", dt.datetime(2024, 1, 5, 10), 3, 2), ("va", dt.datetime(2024, 12, 1, 10), 1, 1)]
    assert spark.read.parquet(f"{work}/out/quarantine").count() == 1


def test_failing_rows_are_counted_from_the_quarantine(spark, monkeypatch):
    # Made-up collector rows: a failing one delivered twice, missing values, a good one; then a file without failing rows.
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read, replace = [], PartTable.replace
    monkeypatch.setattr(PartTable, "replace", lambda self, load, rows: (
        read.extend(rows.inputFiles() or [""] if self.path.endswith("/partial") else []), replace(self, load, rows)))
    received = dt.datetime(2024, 1, 5, 10, 30)
    good = ("u", "vA", "rmd", "2024-01-05 10:00:00.00", received)
    first = [("u", "vA", "rmd", "soon", received)] * 2 + [("u", None, None, None, received), (None, "vA", "rmd", "soon", None), good]
    for rows in (first, [good]):
        raw_frame(spark, rows, partitions=1).write.mode("append").parquet(f"{work}/source")
        got = stream_quarantine_report(spark, f"{work}/source", f"{work}/out").collect()
        hour = dt.datetime(2024, 1, 5, 10)
        assert {tuple(r) for r in got} == {(hour, "bad_time", 2), (hour, "null_store", 1), (None, "null_user", 1)}
    assert _rows(batch_counts(spark, f"{work}/out")) == [(0, "bad_time", 2), (0, "null_store", 1), (0, "null_user", 1)]
    assert spark.read.parquet(f"{work}/out/quarantine").count() == 4
    assert len(read) == 2 and all("/quarantine/" in file for file in read)


def test_csv_log_with_other_columns_and_order(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    raw = raw_frame(spark, [*GOLDEN_ROWS, (' "u", 1\n ', "vA", "serverInit", "2024-01-05 10:00:00.00")])
    shuffled = raw.selectExpr("1 as `_c0`", "action", "eventTime", "storeId", "uId")
    shuffled.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    got = user_profiles(clean_log(read_raw_event_log(spark, path)))
    assert _rows(got) == _rows(user_profiles(clean_log(raw)))


def test_event_log_keeps_outer_spaces(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    log = clean_log(raw_frame(spark, [(" u ", "vA", "serverInit", "2024-01-05 10:00:00.00")]))
    assert [r.uId for r in write_event_log(log, path).collect()] == [" u "]


def test_split_balance_without_users(spark):
    variants = spark.createDataFrame([("va", True), ("vb", True), ("old", False)], "storeId string, in_split boolean")
    profiles = user_profiles(clean_log(raw_frame(spark, GOLDEN_ROWS))).limit(0)
    got = split_balance_check(profiles, variants).orderBy("variant").collect()
    assert [(r.variant, r.n_users, r.share, r.chi_square, r.p_value) for r in got] == [
        ("va", 0, None, None, None), ("vb", 0, None, None, None)]


def test_parts_merge_in_levels(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"

    def add(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    table, stopped = LevelledTable(spark, path, add), LevelledTable(spark, path, add)
    table.FAN = stopped.FAN = 2
    assert table.rows() is None
    for load in range(11):
        table.replace(str(load), spark.createDataFrame([(load % 2, 1), (9, load)], "k int, n long").coalesce(1))
        # The newest load may be written again.
        table.replace(str(load), spark.createDataFrame([(load % 2, 1), (9, 1)], "k int, n long").coalesce(1))
        if load == 6:
            stopped.combine = lambda rows: rows.select(F.raise_error(F.lit("stopped")))
            with pytest.raises(Exception, match="stopped"):
                stopped.merge()
        if load != 5:
            assert _rows(add(table.merge())) == _rows(add(table.rows()))
        assert _rows(add(table.rows())) == [r for r in [(0, load // 2 + 1), (1, (load + 1) // 2), (9, load + 1)] if r[1]]
    assert len(table._paths(table.loads(), table._merged())) == 3  # 8 + 2 + the newest


def test_stream_lists_its_parts_once(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw_frame(spark, GOLDEN_ROWS).write.parquet(f"{work}/source")
    listed, loads = [], PartTable.loads
    monkeypatch.setattr(PartTable, "loads", lambda self: listed.append(self.path) or loads(self))
    assert stream_variant_conversions(spark, f"{work}/source", f"{work}/out").count() == 3
    assert listed == [f"{work}/out/partial"]


def test_rewritten_table_is_loaded_anew(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log.parquet"
    raw_frame(spark, GOLDEN_ROWS[:9]).write.parquet(path)
    first = job_dir(spark, "job", path)
    raw_frame(spark, GOLDEN_ROWS[9:]).write.mode("append").parquet(path)
    assert job_dir(spark, "job", path) == first
    raw_frame(spark, GOLDEN_ROWS[9:]).write.mode("overwrite").parquet(path)
    assert job_dir(spark, "job", path) != first


def test_written_times_ignore_daylight_saving(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    log = clean_log(raw_frame(spark, [("u", "vA", "serverInit", "2024-03-10 02:30:05.07")]))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.eventTime for r in write_event_log(log, path).collect()] == ["2024-03-10 02:30:05.07"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_csv_analysis_equals_that_of_the_log(spark):
    """Made-up values with quotes, commas, line breaks, backslashes, outer spaces and empty text."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    odd = [' "u", 1\r\n é', "back\\slash\\", "", "'", '"', " "]
    extra = [(u, "vA", "serverInit", "2024-01-05 10:00:00.00") for u in odd] + [(None, "vB", "rmd", "2024-01-05 10:00:00.00"), ("u", "", "rmd", "soon")]
    raw = raw_frame(spark, [*GOLDEN_ROWS, *extra])
    columns = raw.selectExpr("1 as index", "action", "eventTime", "storeId", "uId")
    columns.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{path}/csv")
    result = analyze_csv_log(spark, f"{path}/csv", f"{path}/out")
    expected = analyze_test(raw, f"{path}/expected")
    for name in OUTPUTS:
        assert sorted(map(str, result.output(spark, name).collect())) == sorted(map(str, expected.output(spark, name).collect())), name
    failing = read_quarantine_table(spark, f"{path}/out/action_log").collect()
    assert sorted((r.uId or "null", r.storeId, r.reason) for r in failing) == [("null", "vB", "null_user"), ("u", "", "bad_time")]
    columns.drop("storeId").write.option("header", True).csv(f"{path}/short")
    with pytest.raises(ValueError, match="storeId"):
        analyze_csv_log(spark, f"{path}/short", f"{path}/none")
