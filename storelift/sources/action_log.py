"""Raw action log: validation, typing and quarantine.

The collector delivers text columns ``uId, storeId, action, eventTime`` and a
``receivedAt`` timestamp. Ingestion types each row into the clean log
(``user_id, variant, action, event_time, seq, received_at``) or sends it to
quarantine with the first failing reason. Both are narrow, per-row
projections of one scan, so they split across any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift import spec
from storelift.functions.time import fraction_micros, parse_event_time
from storelift.sources.scan import read_large_table

# Quarantine reasons, in the order they are checked.
QUARANTINE_REASONS = ("null_user", "null_store", "null_action", "null_time", "bad_time")


def read_action_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw log (Parquet) and check that the required columns exist."""
    raw = read_large_table(spark, path)
    require_columns(raw)
    return raw


def require_columns(raw: DataFrame) -> None:
    missing = [c for c in spec.RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"action log is missing required columns: {missing}")


def canonical_action(action: Column | str) -> Column:
    """Trimmed action matched to the vocabulary ignoring case, else 'other'.

    Rows already spelled exactly (nearly all) are matched directly; only the
    rest pay for trimming and case folding, which is costly per row.
    """
    action = F.col(action) if isinstance(action, str) else action
    key = F.lower(F.trim(action))
    folded = F.lit(spec.OTHER_ACTION)
    for name in reversed(spec.KNOWN_ACTIONS):
        folded = F.when(key == name.lower(), F.lit(name)).otherwise(folded)
    return F.when(action.isin(*spec.KNOWN_ACTIONS), action).otherwise(folded)


def clean_variant(store: Column | str) -> Column:
    """Variant id as compared everywhere: trimmed and lower-cased."""
    store = F.col(store) if isinstance(store, str) else store
    return F.lower(F.trim(store))


def failure_reason(raw_time_parsed: Column) -> Column:
    """First failing check of a raw row, or NULL when the row passes."""
    return (
        F.when(F.col("uId").isNull(), "null_user")
        .when(F.col("storeId").isNull(), "null_store")
        .when(F.col("action").isNull(), "null_action")
        .when(F.col("eventTime").isNull(), "null_time")
        .when(raw_time_parsed.isNull(), "bad_time")
    )


def classify(raw: DataFrame) -> DataFrame:
    """Every raw row with its typed columns and its failure reason (or NULL)."""
    require_columns(raw)
    parsed = raw.select(
        "uId",
        "storeId",
        "action",
        "eventTime",
        "receivedAt",
        parse_event_time("eventTime").alias("_event_time"),
    )
    return parsed.select(
        "*",
        failure_reason(F.col("_event_time")).alias("reason"),
    )


def clean_log(raw: DataFrame) -> DataFrame:
    """Rows that pass validation, typed. Exact duplicates stay, once per copy.

    The null checks come first so they reach the Parquet scan as pushed
    filters. The time text is parsed once: a plain filter on the parsed time
    would be pushed below the projection (and below any repartition of the
    scan) and parse every text a second time, so rows whose text does not
    parse are dropped by exploding a zero-or-one element array instead.
    """
    require_columns(raw)
    present = (
        F.col("uId").isNotNull() & F.col("storeId").isNotNull()
        & F.col("action").isNotNull() & F.col("eventTime").isNotNull()
    )
    parsed = raw.filter(present).select("*", parse_event_time("eventTime").alias("_parsed"))
    kept = parsed.select(
        "*", F.explode(F.when(F.col("_parsed").isNotNull(), F.array("_parsed"))).alias("_event_time")
    )
    return kept.select(
        F.col("uId").alias("user_id"),
        clean_variant("storeId").alias("variant"),
        canonical_action("action").alias("action"),
        F.col("_event_time").alias("event_time"),
        fraction_micros("eventTime").alias("seq"),
        F.col("receivedAt").alias("received_at"),
    )


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Failing rows with their raw values and the first failing reason.

    As in ``clean_log``, the time text is parsed once and the other rows are
    dropped by exploding an array: a filter on the reason would hold the whole
    parse, and Spark shares repeated parts of an expression only in projections.
    """
    reason = failure_reason(F.col("_event_time"))
    return classify(raw).select(
        "uId", "storeId", "action", "eventTime", "receivedAt",
        F.explode(F.when(reason.isNotNull(), F.array(reason))).alias("reason"),
    )


def load_clean_log(spark: SparkSession, path: str) -> DataFrame:
    """Clean typed log straight from a raw Parquet path."""
    return clean_log(read_action_log(spark, path))


def ingest_action_log(raw: DataFrame, table_path: str) -> DataFrame:
    """Write the clean log and the quarantine in one pass over the raw log.

    Each raw row is parsed once and written once into ``table_path``: clean rows
    carry the typed columns, quarantined rows their raw values and reason (see
    ``read_clean_table`` and ``read_quarantine_table``). Both share the files, as
    a folder for each would make every task sort its rows first, which takes
    memory for all of them. Returns the clean table as written.
    """
    bad = F.col("reason").isNotNull()
    staged = classify(raw).select(
        *typed_or_null(),
        F.when(bad, F.col("uId")).alias("raw_uId"),
        F.when(bad, F.col("storeId")).alias("raw_storeId"),
        F.when(bad, F.col("action")).alias("raw_action"),
        F.when(bad, F.col("eventTime")).alias("raw_eventTime"),
        F.when(bad, F.col("receivedAt")).alias("raw_receivedAt"),
        "reason",
    )
    staged.write.mode("overwrite").parquet(table_path)
    return read_clean_table(raw.sparkSession, table_path)


def typed_or_null() -> list[Column]:
    """Typed clean-log columns of a classified row, NULL when the row failed."""
    ok = F.col("reason").isNull()
    return [
        F.when(ok, F.col("uId")).alias("user_id"),
        F.when(ok, clean_variant("storeId")).alias("variant"),
        F.when(ok, canonical_action("action")).alias("action"),
        F.when(ok, F.col("_event_time")).alias("event_time"),
        F.when(ok, fraction_micros("eventTime")).alias("seq"),
        F.when(ok, F.col("receivedAt")).alias("received_at"),
    ]


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean typed log of a table written by ``ingest_action_log``."""
    return (
        spark.read.parquet(table_path)
        .filter(F.col("reason").isNull())
        .select("user_id", "variant", "action", "event_time", "seq", "received_at")
    )


def read_quarantine_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Quarantined raw rows and reasons of a table written by ``ingest_action_log``."""
    return (
        spark.read.parquet(table_path)
        .filter(F.col("reason").isNotNull())
        .select(
            F.col("raw_uId").alias("uId"),
            F.col("raw_storeId").alias("storeId"),
            F.col("raw_action").alias("action"),
            F.col("raw_eventTime").alias("eventTime"),
            F.col("raw_receivedAt").alias("receivedAt"),
            "reason",
        )
    )


# Reference SQL (DuckDB dialect) for the clean log over a raw ``action_log``
# relation; tests compare ``clean_log`` with it.
CLEAN_LOG_SQL = r"""
SELECT user_id, variant, action, event_time, seq, received_at FROM (
  SELECT uId AS user_id,
         lower(trim(storeId)) AS variant,
         CASE lower(trim(action))
           WHEN 'serverinit' THEN 'serverInit' WHEN 'viewapppage' THEN 'viewAppPage'
           WHEN 'appredirect' THEN 'appRedirect' WHEN 'apppagescroll' THEN 'appPageScroll'
           WHEN 'galleryscroll' THEN 'galleryScroll' WHEN 'rmd' THEN 'rmd'
           WHEN 'openreviews' THEN 'openReviews' ELSE 'other' END AS action,
         CASE WHEN regexp_matches(substring(eventTime, 1, 22),
                '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?([Z+-].*)?$')
              THEN try_cast(replace(regexp_extract(substring(eventTime, 1, 22),
                '^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?)', 1), 'T', ' ') AS TIMESTAMP)
         END AS event_time,
         CASE WHEN regexp_extract(eventTime, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.(\d+)', 1) = ''
              THEN 0
              ELSE CAST(rpad(substring(regexp_extract(eventTime,
                '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT)
         END AS seq,
         receivedAt AS received_at,
         uId IS NOT NULL AND storeId IS NOT NULL AND action IS NOT NULL
           AND eventTime IS NOT NULL AS present
  FROM action_log
) WHERE present AND event_time IS NOT NULL
"""

# Reference SQL: failing rows per first reason, plus passing 'other' actions.
QUARANTINE_REPORT_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_matches(substring(eventTime, 1, 22),
                '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?([Z+-].*)?$')
              THEN try_cast(replace(regexp_extract(substring(eventTime, 1, 22),
                '^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?)', 1), 'T', ' ') AS TIMESTAMP)
         END AS ts
  FROM action_log
), r AS (
  SELECT CASE WHEN uId IS NULL THEN 'null_user' WHEN storeId IS NULL THEN 'null_store'
              WHEN action IS NULL THEN 'null_action' WHEN eventTime IS NULL THEN 'null_time'
              WHEN ts IS NULL THEN 'bad_time'
              WHEN lower(trim(action)) NOT IN ('serverinit','viewapppage','appredirect',
                   'apppagescroll','galleryscroll','rmd','openreviews') THEN 'other_action'
         END AS reason
  FROM t
)
SELECT reason, CAST(count(*) AS BIGINT) AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY reason
"""


def parse_event_time_texts(raw: DataFrame) -> DataFrame:
    """Each distinct non-null raw time text with its parsed time and calendar parts."""
    from storelift.functions.time import hour_of_day, is_weekend, weekday

    texts = raw.select(F.col("eventTime").alias("event_time_text")).filter(
        F.col("event_time_text").isNotNull()
    ).distinct()
    parsed = texts.select("event_time_text", parse_event_time("event_time_text").alias("event_time"))
    ok = F.col("event_time").isNotNull()
    return parsed.select(
        "event_time_text", "event_time",
        F.when(ok, fraction_micros("event_time_text")).alias("seq"),
        F.to_date("event_time").alias("event_date"),
        weekday("event_time").alias("weekday"),
        is_weekend(weekday("event_time")).alias("weekend"),
        hour_of_day("event_time").alias("hour"),
    )


PARSE_EVENT_TIME_SQL = r"""
WITH t AS (SELECT DISTINCT eventTime AS event_time_text FROM action_log WHERE eventTime IS NOT NULL),
p AS (
  SELECT event_time_text,
    CASE WHEN regexp_matches(substring(event_time_text, 1, 22),
           '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?([Z+-].*)?$')
         THEN try_cast(replace(regexp_extract(substring(event_time_text, 1, 22),
           '^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?)', 1), 'T', ' ') AS TIMESTAMP) END AS event_time
  FROM t
)
SELECT event_time_text, event_time,
  CASE WHEN event_time IS NULL THEN NULL
       WHEN regexp_extract(event_time_text, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.(\d+)', 1) = '' THEN 0
       ELSE CAST(rpad(substring(regexp_extract(event_time_text,
         '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) END AS seq,
  CAST(event_time AS DATE) AS event_date, CAST(isodow(event_time) - 1 AS BIGINT) AS weekday,
  isodow(event_time) - 1 >= 5 AS weekend, CAST(hour(event_time) AS BIGINT) AS hour
FROM p
"""

UNMATCHED_STORE_ROWS_SQL = r"""
WITH passing AS (
  SELECT storeId AS raw_store_id, lower(trim(storeId)) AS variant, uId FROM action_log
  WHERE uId IS NOT NULL AND storeId IS NOT NULL AND action IS NOT NULL AND eventTime IS NOT NULL
    AND regexp_matches(substring(eventTime, 1, 22),
          '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?([Z+-].*)?$')
    AND try_cast(replace(regexp_extract(substring(eventTime, 1, 22),
          '^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?)', 1), 'T', ' ') AS TIMESTAMP) IS NOT NULL
), live AS (SELECT DISTINCT lower(trim(storeId)) AS variant FROM store_variants WHERE in_split),
known AS (SELECT DISTINCT lower(trim(storeId)) AS variant FROM store_variants)
SELECT raw_store_id, variant, variant IN (SELECT variant FROM known) AS known,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT uId) AS BIGINT) AS n_users
FROM passing WHERE variant NOT IN (SELECT variant FROM live) GROUP BY raw_store_id, variant
"""
