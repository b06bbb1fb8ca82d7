import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("storelift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        conf_dir = session.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(
            prefix="run-", dir="/tmp"
        )
        session.conf.set("spark.checkpoint.dir", conf_dir)
        session.sparkContext.setCheckpointDir(conf_dir)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


# A hand-built 33-row click log of 11 visitors, Thursday 2024-01-04 to
# Tuesday 2024-01-09; the rows are made up for the tests. Each visitor tests
# one rule: crossing midnight, leaving before the page, the 10101 signature,
# converting twice, two views while inactive or active, two entries, activity
# without a view, no entry, a change of variant, and the last boundary date.
GOLDEN_ROWS = [
    ("u01", "vA", "serverInit", "2024-01-04 23:59:59.000"),
    ("u01", "vA", "viewAppPage", "2024-01-05 00:00:01.000"),
    ("u01", "vA", "appRedirect", "2024-01-05 00:00:05.000"),
    ("u02", "vB", "serverInit", "2024-01-05 09:00:00.000"),
    ("u03", "vA", "serverInit", "2024-01-05 09:30:00.129"),
    ("u03", "vA", "viewAppPage", "2024-01-05 09:30:01.121"),
    ("u03", "vA", "appPageScroll", "2024-01-05 09:30:04.120"),
    ("u03", "vA", "appPageScroll", "2024-01-05 09:30:06.120"),
    ("u03", "vA", "openReviews", "2024-01-05 09:30:11.120"),
    ("u04", "vC", "serverInit", "2024-01-06 10:00:00.000"),
    ("u04", "vC", "viewAppPage", "2024-01-06 10:00:03.000"),
    ("u04", "vC", "galleryScroll", "2024-01-06 10:00:05.000"),
    ("u04", "vC", "appRedirect", "2024-01-06 10:00:09.000"),
    ("u04", "vC", "appRedirect", "2024-01-06 10:00:10.000"),
    ("u05", "vB", "serverInit", "2024-01-07 10:15:00.000"),
    ("u05", "vB", "viewAppPage", "2024-01-07 10:15:02.000"),
    ("u05", "vB", "viewAppPage", "2024-01-07 10:15:08.000"),
    ("u06", "vB", "serverInit", "2024-01-07 11:00:00.000"),
    ("u06", "vB", "viewAppPage", "2024-01-07 11:00:01.000"),
    ("u06", "vB", "viewAppPage", "2024-01-07 11:00:08.000"),
    ("u06", "vB", "rmd", "2024-01-07 11:00:16.000"),
    ("u07", "vC", "serverInit", "2024-01-08 08:00:00.000"),
    ("u07", "vC", "serverInit", "2024-01-08 08:00:30.000"),
    ("u08", "vA", "serverInit", "2024-01-08 08:10:00.000"),
    ("u08", "vA", "galleryScroll", "2024-01-08 08:10:04.000"),
    ("u08", "vA", "galleryScroll", "2024-01-08 08:10:05.000"),
    ("u09", "vC", "viewAppPage", "2024-01-08 12:00:00.000"),
    ("u10", "vB", "serverInit", "2024-01-08 14:00:00.000"),
    ("u10", "vC", "viewAppPage", "2024-01-08 14:00:02.000"),
    ("u10", "vC", "appPageScroll", "2024-01-08 14:00:04.000"),
    ("u10", "vC", "rmd", "2024-01-08 14:00:10.000"),
    ("u11", "vA", "serverInit", "2024-01-09 07:00:00.000"),
    ("u11", "vA", "viewAppPage", "2024-01-09 07:00:01.000"),
]

RAW_SCHEMA = "uId string, storeId string, action string, eventTime string, receivedAt timestamp_ntz"


def raw_frame(spark, rows, partitions=3, seed=7):
    """Raw collector rows, shuffled; receivedAt defaults to a second after the event."""
    full = []
    for r in rows:
        if len(r) == 5:
            full.append(r)
            continue
        u, s, a, t = r
        try:
            received = dt.datetime.fromisoformat(t[:19]) + dt.timedelta(seconds=1)
        except (TypeError, ValueError):
            received = dt.datetime(2024, 1, 1)
        full.append((u, s, a, t, received))
    random.Random(seed).shuffle(full)
    return spark.createDataFrame(full, RAW_SCHEMA).repartition(partitions)


@pytest.fixture(scope="session")
def golden_raw(spark):
    return raw_frame(spark, GOLDEN_ROWS)


@pytest.fixture(scope="session")
def golden_log(golden_raw):
    from storelift.sources.action_log import clean_log

    return clean_log(golden_raw)
