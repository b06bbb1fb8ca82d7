"""User profiles: one row per user from the clean log.

All per-user facts come from a single ``groupBy('user_id')`` whose partial
aggregation runs map-side, so a crawler id holding a large share of the rows
is collapsed inside each input task before the shuffle and never lands on a
reducer as raw rows. The aggregate buffer (counts, first row, start time) is
mergeable, which is what the incremental and streaming variants reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from storelift import spec
from storelift.functions.signature import behaviour_signature
from storelift.functions.time import calendar_columns, ntz_micros

PROFILE_COLUMNS = (
    "user_id", "variant", "start_time", "start_date", "start_day", "start_hour", "weekend",
    "n_entry", "n_view", "n_conversion", "n_page_scroll", "n_gallery_scroll", "n_rmd",
    "n_reviews", "active_actions", "validity_score", "behaviour",
)

STATE_COUNT_COLUMNS = tuple(spec.COUNT_COLUMNS[a] for a in spec.KNOWN_ACTIONS)


def first_row_key() -> Column:
    """Struct whose minimum is a user's first row by (time, seq, action, variant)."""
    return F.struct(*[F.col(c) for c in spec.ORDER_COLUMNS])


# Actions in ascending string order; a row's position here breaks time ties.
_ACTION_ORDER = tuple(sorted((*spec.KNOWN_ACTIONS, spec.OTHER_ACTION)))


def order_key() -> Column:
    """(event_time, seq, action) packed into one ``decimal(38,0)``.

    The decimal is a fixed-width aggregation buffer, so ``min`` of it runs in a
    hash aggregate over the raw log, where a ``min`` over a struct holding
    strings would force a sort of every input partition. seq is a fraction of
    a second in microseconds (0 to 999,999); the variant, the last tie-breaker,
    is settled after rows are reduced to one per (user, variant).
    """
    micros = ntz_micros("event_time").cast("decimal(38,0)")
    rank = F.lit(len(_ACTION_ORDER)).cast("bigint")
    for i, name in reversed(list(enumerate(_ACTION_ORDER))):
        rank = F.when(F.col("action") == name, F.lit(i).cast("bigint")).otherwise(rank)
    tail = F.coalesce(F.col("seq"), F.lit(0).cast("bigint")) * 10 + rank
    return (micros * F.lit(10**7).cast("decimal(38,0)") + tail.cast("decimal(38,0)")).cast(
        "decimal(38,0)"
    )


def state_aggregates() -> list[Column]:
    """Mergeable aggregates of raw rows per (user, variant)."""
    return [
        *[F.count_if(F.col("action") == a).alias(spec.COUNT_COLUMNS[a]) for a in spec.KNOWN_ACTIONS],
        F.count(F.lit(1)).alias("n_rows"),
        F.min(order_key()).alias("first_key"),
        F.min("event_time").alias("start_time"),
    ]


def merge_aggregates() -> list[Column]:
    """Aggregates that combine partial states of the same (user, variant)."""
    return [
        *[F.sum(c).alias(c) for c in STATE_COUNT_COLUMNS],
        F.sum("n_rows").alias("n_rows"),
        F.min("first_key").alias("first_key"),
        F.min("start_time").alias("start_time"),
    ]


def user_state(log: DataFrame, *by: str) -> DataFrame:
    """Per (user, variant), and per value of the columns ``by``: action counts, row count, first-row key, start time.

    Grouping by (user, variant) keeps the variant a key rather than an
    aggregate buffer, so the pass over the raw log is a hash aggregate with
    map-side combining.
    """
    return log.groupBy(*by, "user_id", "variant").agg(*state_aggregates())


def merge_states(states: DataFrame) -> DataFrame:
    """Combine several partial states of the same (user, variant)."""
    return states.groupBy("user_id", "variant").agg(*merge_aggregates())


def per_user(state: DataFrame) -> DataFrame:
    """One row per user from (user, variant) states: totals and first variant."""
    return state.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in STATE_COUNT_COLUMNS],
        F.sum("n_rows").alias("n_rows"),
        F.min("start_time").alias("start_time"),
        F.min(F.struct("first_key", "variant")).variant.alias("variant"),
        F.count(F.lit(1)).alias("n_variants"),
    )


def validity_score(n_entry: Column, active: Column, n_view: Column) -> Column:
    """0 unless exactly one entry; then 1 if inactive, else the view count."""
    return (
        F.when(n_entry != 1, F.lit(0).cast("bigint"))
        .when(active == 0, F.lit(1).cast("bigint"))
        .otherwise(n_view)
    )


def finalize_profiles(state: DataFrame) -> DataFrame:
    """Profile columns from (user, variant) states."""
    active = sum(
        (F.col(spec.COUNT_COLUMNS[a]) for a in spec.DEFAULT_SPEC.active), F.lit(0).cast("bigint")
    )
    start = F.col("start_time")
    return per_user(state).select(
        "user_id",
        "variant",
        start.alias("start_time"),
        *calendar_columns(start),
        *[F.col(c) for c in STATE_COUNT_COLUMNS],
        active.alias("active_actions"),
    ).select(
        "*",
        validity_score(F.col("n_entry"), F.col("active_actions"), F.col("n_view")).alias(
            "validity_score"
        ),
        behaviour_signature().alias("behaviour"),
    ).select(*PROFILE_COLUMNS)


def user_profiles(log: DataFrame) -> DataFrame:
    """One profile per user: first variant, start calendar, counts, validity, signature."""
    return finalize_profiles(user_state(log))


def valid_users(profiles: DataFrame) -> DataFrame:
    """Users with validity score exactly 1."""
    return profiles.filter(F.col("validity_score") == 1)


def exposed_users(profiles: DataFrame) -> DataFrame:
    """Valid users who saw the page exactly once."""
    return valid_users(profiles).filter(F.col("n_view") == 1)


def validity_reason() -> Column:
    """Why a profile is kept or rejected, first applicable reason."""
    return (
        F.when(F.col("n_entry") == 0, "no_entry")
        .when(F.col("n_entry") > 1, "repeat_entry")
        .when((F.col("active_actions") > 0) & (F.col("n_view") == 0), "active_no_view")
        .when((F.col("active_actions") > 0) & (F.col("n_view") > 1), "active_repeat_view")
        .otherwise("valid")
    )


def invalid_user_reasons(profiles: DataFrame) -> DataFrame:
    """Users per (variant, reason) and their share of the variant's users."""
    counts = profiles.groupBy("variant", validity_reason().alias("reason")).agg(
        F.count(F.lit(1)).alias("n_users")
    )
    total = F.sum("n_users").over(Window.partitionBy("variant"))
    return counts.select("variant", "reason", "n_users", (F.col("n_users") / total).alias("share"))


def action_counts(log: DataFrame) -> DataFrame:
    """User-by-action count matrix, zero-filled; 'other' rows get no column."""
    return log.groupBy("user_id").agg(
        *[F.count_if(F.col("action") == a).alias(a) for a in spec.KNOWN_ACTIONS]
    )


def first_touch_variant(log: DataFrame) -> DataFrame:
    """Each user's first event time, first variant and number of variants.

    Distinct variants are counted with a two-level aggregate (user and
    variant first), which keeps a hot user's rows from reaching one task.
    """
    return per_user(user_state(log)).select("user_id", "start_time", "variant", "n_variants")


def variant_switchers(log: DataFrame) -> DataFrame:
    """Users seen under several variants, credited to the first one.

    Rows are first reduced to one per (user, variant); the first variant is
    then spread over a user's few variant rows with a window, and the final
    per-user aggregate reuses the window's partitioning (no extra shuffle).
    """
    state = user_state(log)
    first = F.min(F.struct("first_key", "variant")).over(Window.partitionBy("user_id")).variant
    tagged = state.select("user_id", "variant", "n_rows", first.alias("first_variant"))
    return (
        tagged.groupBy("user_id", "first_variant")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(F.col("variant") != F.col("first_variant"), F.col("n_rows")).otherwise(0))
            .alias("n_other_rows"),
        )
        .filter(F.col("n_variants") >= 2)
        .select("user_id", "first_variant", "n_variants", "n_rows", "n_other_rows")
    )


def first_event_time(log: DataFrame) -> DataFrame:
    """Each user's earliest event time with its calendar parts."""
    start = log.groupBy("user_id").agg(F.min("event_time").alias("start_time"))
    return start.select("user_id", "start_time", *calendar_columns("start_time"))


def top_users_by_events(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most clean rows (ties by user id bytes).

    Counting is one partial aggregate; the ranking keeps a bounded top-k per
    task (``orderBy().limit()`` plans as a TakeOrderedAndProject), so no
    unbounded data reaches one task.
    """
    per_variant = log.groupBy("user_id", "variant").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("action") == spec.ENTRY).alias("n_entry"),
    )
    per_user = per_variant.groupBy("user_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n_entry").alias("n_entry"),
    )
    total = log.agg(F.count(F.lit(1))).scalar()
    top = per_user.orderBy(F.col("n_rows").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("user_id").asc()))
        .cast("bigint").alias("rank"),
        "user_id", "n_rows", "n_variants", "n_entry",
    )
    return ranked.select(
        "rank", "user_id", "n_rows", "n_variants", "n_entry",
        (F.col("n_rows") / total).alias("share"),
    )


# Reference SQL (DuckDB dialect) over a ``clean`` relation with the clean-log
# columns; tests compare the operators above with these.
USER_PROFILES_SQL = r"""
WITH ranked AS (
  SELECT user_id, variant, event_time,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq, action, variant) AS rn
  FROM clean
), firsts AS (
  SELECT user_id, variant, event_time AS start_time FROM ranked WHERE rn = 1
), counts AS (
  SELECT user_id,
    CAST(count_if(action = 'serverInit') AS BIGINT) AS n_entry,
    CAST(count_if(action = 'viewAppPage') AS BIGINT) AS n_view,
    CAST(count_if(action = 'appRedirect') AS BIGINT) AS n_conversion,
    CAST(count_if(action = 'appPageScroll') AS BIGINT) AS n_page_scroll,
    CAST(count_if(action = 'galleryScroll') AS BIGINT) AS n_gallery_scroll,
    CAST(count_if(action = 'rmd') AS BIGINT) AS n_rmd,
    CAST(count_if(action = 'openReviews') AS BIGINT) AS n_reviews
  FROM clean GROUP BY user_id
), p AS (
  SELECT f.user_id, f.variant, f.start_time, CAST(f.start_time AS DATE) AS start_date,
         CAST(isodow(f.start_time) - 1 AS BIGINT) AS start_day,
         CAST(hour(f.start_time) AS BIGINT) AS start_hour,
         isodow(f.start_time) - 1 >= 5 AS weekend,
         c.n_entry, c.n_view, c.n_conversion, c.n_page_scroll, c.n_gallery_scroll, c.n_rmd, c.n_reviews,
         c.n_conversion + c.n_page_scroll + c.n_gallery_scroll + c.n_reviews + c.n_rmd AS active_actions
  FROM firsts f JOIN counts c USING (user_id)
)
SELECT *,
  CAST(CASE WHEN n_entry <> 1 THEN 0 WHEN active_actions = 0 THEN 1 ELSE n_view END AS BIGINT)
    AS validity_score,
  (CASE WHEN n_page_scroll > 0 THEN '1' ELSE '0' END) || (CASE WHEN n_gallery_scroll > 0 THEN '1' ELSE '0' END)
  || (CASE WHEN n_reviews > 0 THEN '1' ELSE '0' END) || (CASE WHEN n_rmd > 0 THEN '1' ELSE '0' END)
  || (CASE WHEN n_view > 0 THEN '1' ELSE '0' END) AS behaviour
FROM p
"""

INVALID_USER_REASONS_SQL = r"""
WITH r AS (
  SELECT variant, CASE WHEN n_entry = 0 THEN 'no_entry' WHEN n_entry > 1 THEN 'repeat_entry'
    WHEN active_actions > 0 AND n_view = 0 THEN 'active_no_view'
    WHEN active_actions > 0 AND n_view > 1 THEN 'active_repeat_view' ELSE 'valid' END AS reason
  FROM profiles
), c AS (SELECT variant, reason, CAST(count(*) AS BIGINT) AS n_users FROM r GROUP BY ALL)
SELECT variant, reason, n_users, n_users / sum(n_users) OVER (PARTITION BY variant) AS share FROM c
"""

ACTION_COUNTS_SQL = r"""
SELECT user_id,
  CAST(count_if(action = 'serverInit') AS BIGINT) AS serverInit,
  CAST(count_if(action = 'viewAppPage') AS BIGINT) AS viewAppPage,
  CAST(count_if(action = 'appRedirect') AS BIGINT) AS appRedirect,
  CAST(count_if(action = 'appPageScroll') AS BIGINT) AS appPageScroll,
  CAST(count_if(action = 'galleryScroll') AS BIGINT) AS galleryScroll,
  CAST(count_if(action = 'rmd') AS BIGINT) AS rmd,
  CAST(count_if(action = 'openReviews') AS BIGINT) AS openReviews
FROM clean GROUP BY user_id
"""

FIRST_TOUCH_VARIANT_SQL = r"""
SELECT p.user_id, p.start_time, p.variant, CAST(v.n AS BIGINT) AS n_variants
FROM profiles p JOIN (SELECT user_id, count(DISTINCT variant) AS n FROM clean GROUP BY user_id) v
USING (user_id)
"""

VARIANT_SWITCHERS_SQL = r"""
SELECT p.user_id, p.variant AS first_variant, CAST(count(DISTINCT c.variant) AS BIGINT) AS n_variants,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(c.variant <> p.variant) AS BIGINT) AS n_other_rows
FROM clean c JOIN profiles p USING (user_id)
GROUP BY p.user_id, p.variant HAVING count(DISTINCT c.variant) >= 2
"""

FIRST_EVENT_TIME_SQL = r"""
SELECT user_id, start_time, start_date, start_day, start_hour, weekend FROM profiles
"""

TOP_USERS_BY_EVENTS_SQL = r"""
WITH u AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT variant) AS BIGINT) AS n_variants,
         CAST(count_if(action = 'serverInit') AS BIGINT) AS n_entry
  FROM clean GROUP BY user_id
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, user_id) AS BIGINT) AS rank, *,
         n_rows / (SELECT count(*) FROM clean) AS share FROM u
)
SELECT rank, user_id, n_rows, n_variants, n_entry, share FROM r WHERE rank <= 20
"""
