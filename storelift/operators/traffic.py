"""Traffic: test boundaries, hourly arrival rates and forecast calendars.

Arrival rates divide the valid users starting in each (day type, hour) by the
number of interior dates that had a valid user, leaving out the test's first
and last date (partial days). Expected traffic joins those rates onto an
hourly calendar; the rate table has at most 48 rows, so it is broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelift.functions.time import hour_of_day, is_weekend, ntz_micros, truncate_to_hour, weekday

DEFAULT_WINDOW_START = dt.datetime(2025, 9, 5, 8, 0, 0)
DEFAULT_WINDOW_HOURS = 343


def experiment_bounds(valid: DataFrame) -> DataFrame:
    """First and last start date of valid users and the number of start dates."""
    return valid.agg(
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
        F.count_distinct("start_date").alias("n_dates"),
    )


def trim_boundary_dates(valid: DataFrame, bounds: DataFrame) -> DataFrame:
    """Valid users who did not start on the first or the last date."""
    first = bounds.select("first_date").scalar()
    last = bounds.select("last_date").scalar()
    return valid.filter((F.col("start_date") != first) & (F.col("start_date") != last))


def hourly_traffic(trimmed: DataFrame) -> DataFrame:
    return trimmed.groupBy("weekend", "start_hour").agg(F.count(F.lit(1)).alias("n_users"))


def observed_days(trimmed: DataFrame) -> DataFrame:
    return trimmed.groupBy("weekend").agg(F.count_distinct("start_date").alias("n_days"))


def arrival_rates(valid: DataFrame) -> DataFrame:
    """Mean valid users per hour of day, for weekdays and for weekends.

    Empty when the valid users span two dates or fewer (dropping the first
    and the last date then leaves nothing). One partial-combining aggregate
    turns the users into (date, hour) cells, at most 24 per calendar date;
    the first and last dates and the days per day type are taken over those
    cells, so the users are read once and no scalar subquery re-plans them.
    """
    cells = valid.groupBy("start_date", "weekend", "start_hour").agg(
        F.count(F.lit(1)).alias("n_users")
    )
    # The cell table grows with the calendar, not with the users.
    span = Window.partitionBy()
    interior = cells.select(
        "*",
        F.min("start_date").over(span).alias("first_date"),
        F.max("start_date").over(span).alias("last_date"),
    ).filter((F.col("start_date") != F.col("first_date")) & (F.col("start_date") != F.col("last_date")))
    day_type = Window.partitionBy("weekend")
    with_days = interior.select(
        "*", F.size(F.collect_set("start_date").over(day_type)).alias("n_days")
    )
    return with_days.groupBy("weekend", "start_hour", "n_days").agg(
        F.sum("n_users").alias("n_users")
    ).select(
        "weekend",
        F.col("start_hour").alias("hour"),
        (F.col("n_users") / F.col("n_days")).alias("rate"),
    )


def hourly_calendar(spark: SparkSession, start: dt.datetime = DEFAULT_WINDOW_START,
                    hours: int = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """One row per calendar hour of a window, with day type and hour of day."""
    base = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    cal = spark.range(hours).select(F.timestamp_add("HOUR", F.col("id"), base).alias("hour_start"))
    return cal.select("hour_start", is_weekend(weekday("hour_start")).alias("weekend"),
                      hour_of_day("hour_start").alias("hour"))


def expected_traffic(rates: DataFrame, start: dt.datetime = DEFAULT_WINDOW_START,
                     hours: int = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Expected arriving valid users per hour of the window; a missing rate is 0."""
    cal = hourly_calendar(rates.sparkSession, start, hours)
    # At most 48 rate rows (day type x hour): a proven broadcast bound.
    joined = cal.join(F.broadcast(rates), ["weekend", "hour"], "left")
    return joined.select(
        "hour_start", "weekend", "hour",
        F.coalesce(F.col("rate"), F.lit(0.0)).alias("expected_users"),
    )


def actual_vs_expected_traffic(valid: DataFrame, rates: DataFrame,
                               start: dt.datetime = DEFAULT_WINDOW_START,
                               hours: int = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Valid users starting in each window hour next to the expected number."""
    expected = expected_traffic(rates, start, hours)
    actual = valid.groupBy(truncate_to_hour("start_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("actual_users")
    )
    joined = expected.join(actual, "hour_start", "left")
    n = F.coalesce(F.col("actual_users"), F.lit(0).cast("bigint"))
    return joined.select(
        "hour_start", n.alias("actual_users"), "expected_users",
        (n - F.col("expected_users")).alias("difference"),
    )


def traffic_report(valid: DataFrame) -> DataFrame:
    """Valid users and conversions per start date and hour."""
    return valid.groupBy("start_date", "start_hour").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n_conversion").cast("bigint").alias("n_conversions"),
    )


#: Columns that tell the periods of each grain apart.
GRAINS = {"date": ["start_date"], "hour": ["start_hour"], "date_hour": ["start_date", "start_hour"], "all": []}


def traffic_report_by_grain(valid: DataFrame, grains: Sequence[str] = tuple(GRAINS)) -> DataFrame:
    """Valid users and conversions per period of each wanted grain, from one pass over the users.

    'hour' pools all dates; the columns that a grain does not use are NULL.
    """
    unknown = set(grains) - set(GRAINS)
    if unknown or not grains:
        raise ValueError(f"grains must be some of {', '.join(GRAINS)}, not {', '.join(sorted(unknown)) or 'none'}")
    # Users meet in (date, hour) cells first, so only cells are repeated for each grain.
    cells = traffic_report(valid)
    sets = [[F.col(c) for c in GRAINS[g]] for g in dict.fromkeys(grains)]
    pooled_date, pooled_hour = F.grouping("start_date") == 1, F.grouping("start_hour") == 1
    grain = F.when(pooled_date & pooled_hour, "all").when(pooled_date, "hour").when(pooled_hour, "date").otherwise("date_hour")
    totals = cells.groupingSets(sets, "start_date", "start_hour").agg(
        grain.alias("grain"),
        F.sum("n_users").cast("bigint").alias("n_users"),
        F.sum("n_conversions").cast("bigint").alias("n_conversions"),
    )
    return totals.filter(F.col("n_users") > 0).select("grain", "start_date", "start_hour", "n_users", "n_conversions")


def observed_experiment_clock(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every clean row in hours since 00:00 of the test's first date, so that tests of different dates line up."""
    first = bounds.select("first_date").scalar()
    whole_days = F.datediff(F.to_date("event_time"), first).cast("bigint")
    in_day = ntz_micros("event_time") - ntz_micros(F.to_date("event_time").cast("timestamp_ntz"))
    day = weekday("event_time")
    return log.select(
        "user_id", "variant", "action", "event_time", "seq",
        ((whole_days * 86_400_000_000 + in_day) / 3_600_000_000).alias("event_hours"),
        whole_days.alias("day"),
        hour_of_day("event_time").alias("hour"),
        day.alias("weekday"),
        is_weekend(day).alias("weekend"),
    )


def daily_variant_traffic(profiles: DataFrame) -> DataFrame:
    """All users, valid users and the valid share per start date and variant."""
    agg = profiles.groupBy("start_date", "variant").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("validity_score") == 1).alias("n_valid"),
    )
    return agg.select("*", (F.col("n_valid") / F.col("n_users")).alias("valid_share"))


def approx_unique_visitors(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct users per (variant, event date).

    HyperLogLog++ sketches merge map-side, so each task ships one small
    sketch per group instead of user ids.
    """
    return log.groupBy("variant", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


# Reference SQL (DuckDB dialect) over ``valid`` and ``profiles`` relations.
EXPERIMENT_BOUNDS_SQL = r"""
SELECT min(start_date) AS first_date, max(start_date) AS last_date,
       CAST(count(DISTINCT start_date) AS BIGINT) AS n_dates FROM valid
"""

TRIM_BOUNDARY_DATES_SQL = r"""
SELECT user_id, start_date, start_hour, weekend FROM valid
WHERE start_date <> (SELECT min(start_date) FROM valid) AND start_date <> (SELECT max(start_date) FROM valid)
"""

HOURLY_TRAFFIC_SQL = r"""
SELECT weekend, start_hour, CAST(count(*) AS BIGINT) AS n_users FROM trimmed GROUP BY ALL
"""

OBSERVED_DAYS_SQL = r"""
SELECT weekend, CAST(count(DISTINCT start_date) AS BIGINT) AS n_days FROM trimmed GROUP BY ALL
"""

ARRIVAL_RATES_SQL = r"""
WITH h AS (SELECT weekend, start_hour, count(*) AS n FROM trimmed GROUP BY ALL),
d AS (SELECT weekend, count(DISTINCT start_date) AS days FROM trimmed GROUP BY ALL)
SELECT h.weekend, h.start_hour AS hour, h.n / d.days AS rate FROM h JOIN d USING (weekend)
WHERE (SELECT count(DISTINCT start_date) FROM valid) > 2
"""

EXPECTED_TRAFFIC_SQL = r"""
WITH cal AS (
  SELECT CAST(TIMESTAMP '2025-09-05 08:00:00' + INTERVAL (i) HOUR AS TIMESTAMP) AS hour_start
  FROM range(343) t(i)
), c AS (SELECT hour_start, isodow(hour_start) - 1 >= 5 AS weekend, CAST(hour(hour_start) AS BIGINT) AS hour FROM cal)
SELECT c.hour_start, c.weekend, c.hour, coalesce(r.rate, 0.0) AS expected_users
FROM c LEFT JOIN arrival r USING (weekend, hour)
"""

ACTUAL_VS_EXPECTED_TRAFFIC_SQL = r"""
WITH a AS (SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS n FROM valid GROUP BY ALL)
SELECT e.hour_start, CAST(coalesce(a.n, 0) AS BIGINT) AS actual_users, e.expected_users,
       coalesce(a.n, 0) - e.expected_users AS difference
FROM expected_traffic e LEFT JOIN a USING (hour_start)
"""

TRAFFIC_REPORT_SQL = r"""
SELECT start_date, start_hour, CAST(count(*) AS BIGINT) AS n_users,
       CAST(sum(n_conversion) AS BIGINT) AS n_conversions FROM valid GROUP BY ALL
"""

TRAFFIC_REPORT_BY_GRAIN_SQL = r"""
SELECT 'date' AS grain, start_date, CAST(NULL AS BIGINT) AS start_hour, CAST(count(*) AS BIGINT) AS n_users,
       CAST(sum(n_conversion) AS BIGINT) AS n_conversions FROM valid GROUP BY start_date
UNION ALL SELECT 'hour', NULL, start_hour, count(*), sum(n_conversion) FROM valid GROUP BY start_hour
UNION ALL SELECT 'date_hour', start_date, start_hour, count(*), sum(n_conversion) FROM valid GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, count(*), sum(n_conversion) FROM valid HAVING count(*) > 0
"""

OBSERVED_EXPERIMENT_CLOCK_SQL = r"""
WITH o AS (SELECT CAST(min(start_date) AS TIMESTAMP) AS t0 FROM valid)
SELECT user_id, variant, action, event_time, seq, (epoch_us(event_time) - epoch_us(t0)) / 3600000000.0 AS event_hours,
  CAST(floor((epoch_us(event_time) - epoch_us(t0)) / 86400000000.0) AS BIGINT) AS day,
  CAST(hour(event_time) AS BIGINT) AS hour, CAST(isodow(event_time) - 1 AS BIGINT) AS weekday,
  isodow(event_time) >= 6 AS weekend
FROM clean, o
"""

DAILY_VARIANT_TRAFFIC_SQL = r"""
SELECT start_date, variant, CAST(count(*) AS BIGINT) AS n_users,
       CAST(count_if(validity_score = 1) AS BIGINT) AS n_valid,
       count_if(validity_score = 1) / count(*) AS valid_share
FROM profiles GROUP BY ALL
"""
