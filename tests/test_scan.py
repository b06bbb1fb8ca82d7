"""Scan spreading: few-file inputs are split across the session's cores, whole."""

import tempfile

from pyspark.sql import functions as F

from storelift import session
from storelift.operators import profiles, timing
from storelift.operators.quality import dedupe_action_log, duplicate_rows_report
from storelift.plans.analyze import analyze_test
from storelift.sources.action_log import clean_log, ingest_action_log, quarantined_rows, read_action_log, read_quarantine_table
from storelift.sources.event_csv import read_event_log
from storelift.sources.scan import read_large_table, spread_small_input


def _write_one_file(spark, rows, schema):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t.parquet"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return path


def test_single_file_is_spread_and_keeps_every_row(spark):
    # A hot user holding most rows, repeated rows and a few singletons.
    rows = [("hot", i % 7) for i in range(3000)] + [("dup", 1)] * 500 + [(f"u{i}", i) for i in range(50)]
    path = _write_one_file(spark, rows, "user string, v int")
    df = read_large_table(spark, path)
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    got = df.groupBy("user", "v").count().orderBy("user", "v").collect()
    want = spark.createDataFrame(rows, "user string, v int").groupBy("user", "v").count().orderBy("user", "v").collect()
    assert got == want
    # Round-robin: the hot user does not end up in a single partition.
    per_part = df.filter(F.col("user") == "hot").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_part) > 1


def test_many_files_keep_their_splits(spark):
    rows = [(f"u{i}", i) for i in range(200)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t.parquet"
    n_files = spark.sparkContext.defaultParallelism + 2
    spark.createDataFrame(rows, "user string, v int").repartition(n_files).write.parquet(path)
    df = spark.read.parquet(path)
    assert spread_small_input(df) is df


def test_clean_log_drops_unparsed_times_once(spark):
    # Made-up collector rows: one good, one with an unparseable time, one null user.
    rows = [
        ("u1", "A", "serverInit", "2025-09-05 10:00:00.12", None),
        ("u1", "A", "viewAppPage", "not a time", None),
        (None, "A", "rmd", "2025-09-05 10:00:01.00", None),
        ("u2", " B ", "RMD", "2025-09-05T10:00:02Z", None),
    ]
    schema = "uId string, storeId string, action string, eventTime string, receivedAt timestamp_ntz"
    path = _write_one_file(spark, rows, schema)
    got = clean_log(read_action_log(spark, path)).orderBy("user_id").collect()
    assert [(r.user_id, r.variant, r.action) for r in got] == [("u1", "a", "serverInit"), ("u2", "b", "rmd")]
    assert got[0].seq == 120000


def test_failing_rows_are_found_without_a_filter_that_parses(spark, capsys):
    # Made-up collector rows: each reason, one row delivered twice, and two good rows.
    rows = [
        (None, None, None, None, None), ("u", None, None, "soon", None), ("u", "a", None, "soon", None), ("u", "a", "rmd", None, None),
        ("u", "a", "rmd", "2025-02-30 10:00:00.12", None), ("u", "a", "rmd", "", None), ("u", "a", "rmd", "", None),
        ("u", "a", "rmd", "2025-09-05 10:00:00.12", None), ("", "", "", "2025-09-05T10:00:02Z", None),
    ]
    raw = spark.createDataFrame(rows, "uId string, storeId string, action string, eventTime string, receivedAt timestamp_ntz")
    reasons = ["null_user", "null_store", "null_action", "null_time", "bad_time", "bad_time", "bad_time"]
    failing = quarantined_rows(raw)
    assert [tuple(r) for r in failing.collect()] == [(*row, reason) for row, reason in zip(rows, reasons)]
    failing.explain()
    assert "Filter" not in capsys.readouterr().out


def test_ingestion_does_not_sort_rows(spark):
    # Made-up collector rows: good and failing ones by turns.
    times = ["2025-09-05 10:00:00.12", "not a time"] * 20
    schema = "uId string, storeId string, action string, eventTime string, receivedAt timestamp_ntz"
    raw = spark.createDataFrame([(f"u{i}", "a", "rmd", t, None) for i, t in enumerate(times)], schema)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    assert ingest_action_log(raw.coalesce(1), path).count() == 20
    assert {r.reason for r in read_quarantine_table(spark, path).collect()} == {"bad_time"}
    # One task writes both kinds to one file, in the order they came.
    assert len(spark.read.parquet(path).inputFiles()) == 1


def test_analysis_writes_its_log_unsorted(spark):
    # Made-up collector rows: good and failing ones by turns.
    times = ["2025-09-05 10:00:00.12", "not a time"] * 20
    schema = "uId string, storeId string, action string, eventTime string, receivedAt timestamp_ntz"
    raw = spark.createDataFrame([(f"u{i}", "a", "serverInit", t, None) for i, t in enumerate(times)], schema)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/analysis"
    assert sum(r.n_users for r in analyze_test(raw.coalesce(1), out).segments.collect()) == 20
    assert len(spark.read.parquet(f"{out}/action_log").inputFiles()) == 1


def test_larger_logs_have_more_parts_not_larger_ones(spark, monkeypatch):
    # Made-up clicks of 50 visitors.
    times = [f"2025-09-05 10:{i // 60:02d}:{i % 60:02d}" for i in range(1000)]
    schema = "uId string, storeId string, action string, eventTime string, receivedAt timestamp_ntz"
    raw = spark.createDataFrame([(f"u{i % 50}", "a", "rmd", t, None) for i, t in enumerate(times)], schema)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    steps = timing.next_events(clean_log(raw))
    parts = [r["count"] for r in steps.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 1000 and max(parts) < 50
    assert steps.where("gap_ms = 50000").count() == 950

    key, seen = "spark.sql.shuffle.partitions", []
    before, user_profiles = spark.conf.get(key), profiles.user_profiles
    monkeypatch.setattr(profiles, "user_profiles", lambda log: seen.append(spark.conf.get(key)) or user_profiles(log))
    analyze_test(raw, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/analysis")
    assert (seen, spark.conf.get(key)) == (["100"], before)


def test_copies_are_dealt_out_before_they_are_grouped(spark, capsys):
    # Made-up collector rows: one delivered three times, the others once.
    rows = [("u1", "a", "rmd", "2025-09-05 10:00:00.12", None)] * 3
    rows += [(f"u{i}", "a", "rmd", "2025-09-05 10:00:00.12", None) for i in range(2, 50)]
    raw = spark.createDataFrame(rows, "uId string, storeId string, action string, eventTime string, receivedAt timestamp_ntz")
    assert [tuple(r) for r in duplicate_rows_report(raw).collect()] == [("rmd", 1, 2)]
    duplicate_rows_report(raw).explain()
    # Read upwards from the scan: no grouping below the first shuffle.
    assert "HashAggregate" not in capsys.readouterr().out.split("Exchange")[-1]


def test_deduplication_deals_rows_out_before_it_groups_them(spark, capsys):
    # Made-up collector rows: one delivered three times, the others once.
    rows = [("u1", "a", "rmd", "2025-09-05 10:00:00.12", None)] * 3
    rows += [(f"u{i}", "a", "rmd", "2025-09-05 10:00:00.12", None) for i in range(2, 50)]
    raw = spark.createDataFrame(rows, "uId string, storeId string, action string, eventTime string, receivedAt timestamp_ntz")
    copies = dedupe_action_log(clean_log(raw))
    assert sorted(r.n_copies for r in copies.collect()) == [1] * 48 + [3]
    copies.explain()
    # Read upwards from the scan: no grouping below the only shuffle.
    assert "HashAggregate" not in capsys.readouterr().out.split("Exchange")[-1]


def test_csv_log_is_split_unless_values_hold_line_breaks(spark):
    # Made-up collector rows.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [f'u{i},"a ""b"", c",rmd,2025-09-05 10:00:00.{i % 100:02d}' for i in range(300_000)]
    kinds = {"plain": ("\n", []), "windows": ("\r\n", []), "broken": ("\n", ['u,"one\ntwo",rmd,x']), "return": ("\n", ['u,"one\rtwo",rmd,x'])}
    for kind, (end, more) in kinds.items():
        with open(f"{folder}/{kind}.csv", "w", newline="") as file:
            file.write(end.join(["uId,storeId,action,eventTime", *rows, *more, ""]))
        log = read_event_log(spark, f"{folder}/{kind}.csv")
        assert (log.rdd.getNumPartitions() > 1) == (not more)
        assert log.count() == len(rows) + len(more)
        assert log.where('storeId = \'a "b", c\' and length(eventTime) = 22').count() == len(rows)
        assert [r.storeId for r in log.where("uId = 'u'").collect()] == [line.split('"')[1] for line in more]
