"""Four-column CSV event logs (uId, storeId, action, eventTime).

The writer sorts globally by (event_time, seq, action, variant): Spark
range-partitions the rows on that key and sorts each partition, and part
files are numbered in partition order, so reading the files in name order
gives the whole log in event-time order without funnelling it through one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift import spec

EVENT_COLUMNS = ("uId", "storeId", "action", "eventTime")


def event_time_text(ts: str) -> Column:
    """A zone-less time as ``yyyy-MM-dd HH:mm:ss.SS``, from its own fields.

    ``date_format`` would read it in the session's time zone, which lacks an hour
    where daylight saving begins.
    """
    fraction = F.floor(F.date_part(F.lit("SECOND"), ts) * 100).cast("int")
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%02d", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        (fraction / 100).cast("int"), fraction % 100,
    )


def event_log_rows(log: DataFrame) -> DataFrame:
    """The four output columns, in global event-time order."""
    ordered = log.orderBy(*[F.col(c).asc() for c in spec.ORDER_COLUMNS])
    return ordered.select(
        F.col("user_id").alias("uId"),
        F.col("variant").alias("storeId"),
        "action",
        event_time_text("event_time").alias("eventTime"),
    )


#: Values keep their outer spaces, quotes and line breaks; a quote inside a value is doubled.
_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: Lines of a written file at most, since one task reads a whole file if values hold line breaks.
LINES_PER_FILE = 1_000_000


def write_event_log(log: DataFrame, path: str) -> DataFrame:
    """Write the log as CSV part files with a header; returns the written rows."""
    event_log_rows(log).write.mode("overwrite").options(**_FORMAT, maxRecordsPerFile=LINES_PER_FILE).csv(path)
    return read_event_log(log.sparkSession, path)


def _lines_are_rows(spark: SparkSession, path: str) -> bool:
    """Whether no value of a CSV log holds a line break, so that its files can be split at any line."""
    line = F.col("value")
    ends = F.endswith(line, F.lit("\r"))
    # A row that goes on in the next line leaves a quote open.
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"')))
    broken = (quotes % 2 == 1) | F.contains(F.substring(line, F.lit(1), F.length(line) - 1), F.lit("\r"))
    found = spark.read.text(path, lineSep="\n").agg(F.count_if(broken), F.count_if(ends), F.count("*")).first()
    return found[0] == 0 and found[1] in (0, found[2])


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The four columns of a CSV event log, found by the names in its header; other columns are ignored."""
    whole_files = not _lines_are_rows(spark, path)
    # An empty field is null and a quoted one is empty text; Spark only tells them apart if null has a text of its own.
    table = spark.read.options(**_FORMAT, multiLine=whole_files, nullValue="\0").csv(path)
    missing = [c for c in EVENT_COLUMNS if c not in table.columns]
    if missing:
        raise ValueError(f"the event log lacks the columns {', '.join(missing)}")
    return table.select(*EVENT_COLUMNS)


def read_raw_event_log(spark: SparkSession, path: str) -> DataFrame:
    """A CSV event log as raw collector rows, ready for the analysis; the time of receipt is unknown."""
    return read_event_log(spark, path).withColumn("receivedAt", F.lit(None).cast("timestamp_ntz"))
