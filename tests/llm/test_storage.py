"""Intermediate tables: the rows stay, the shuffle files behind them don't."""

import glob
import os
import time

from pyspark.sql import functions as F

from storelift.llm.storage import saved


def _shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", "/tmp")
    return set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))


def test_saved_rows_leave_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, files = spark.conf.get(setting), _shuffle_files(spark)
    counts = saved(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count())
    deadline = time.time() + 10
    while _shuffle_files(spark) - files and time.time() < deadline:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - files
    assert spark.conf.get(setting) == before
    assert [tuple(r) for r in counts.orderBy("k").collect()] == [(k, 100) for k in range(100)]
