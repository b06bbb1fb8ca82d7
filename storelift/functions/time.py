"""Column expressions for event times: parsing raw text and calendar parts.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date and time at the start of the text: date, 'T' or space, clock time,
# then an optional fraction of a second.
_DATETIME_HEAD = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?"

# The 22-character cut keeps the date, the clock time and at most two
# fraction digits; anything after that must be a zone suffix (ignored).
_CUT_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?([Z+-].*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digit(c: Column) -> Column:
    return (c >= "0") & (c <= "9")


def _parse_cut_strict(cut: Column) -> Column:
    head = F.regexp_extract(cut, r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,2})?)", 1)
    return F.when(cut.rlike(_CUT_SHAPE), F.translate(head, "T", " ").try_cast("timestamp_ntz"))


def parse_event_time(text: Column | str) -> Column:
    """Zone-less timestamp from the first 22 characters of a raw time text.

    The cut keeps hundredths of a second. 'T' between date and time reads as a
    space, a zone suffix is ignored (not applied), and any text that does not
    form a valid calendar date and clock time gives NULL.

    The common layout ``yyyy-MM-dd HH:mm:ss.ff`` is recognised by fixed
    character positions and parsed by Spark's built-in cast; only texts of
    another shape go through the regular-expression check.
    """
    text = _col(text)
    cut = F.substring(text, 1, 22)

    def ch(i: int) -> Column:
        return F.substring(cut, i, 1)

    common = (
        (F.length(cut) == 22) & _digit(ch(1)) & (ch(5) == "-") & (ch(8) == "-")
        & ch(11).isin(" ", "T") & (ch(14) == ":") & (ch(17) == ":") & (ch(20) == ".")
        & _digit(ch(21)) & _digit(ch(22))
    )
    fast = F.when(common, cut.try_cast("timestamp_ntz"))
    return F.coalesce(fast, F.when(~common, _parse_cut_strict(cut)))


def fraction_micros(text: Column | str) -> Column:
    """The full fraction of a second in the raw text, in microseconds.

    Digits beyond the sixth are dropped; a text without a fraction gives 0.
    Meant as a tie-breaker that keeps the order the uncut text had.
    """
    text = _col(text)
    six = F.substring(text, 21, 6)
    whole = (F.substring(text, 20, 1) == ".") & (F.translate(six, "0123456789", "") == "") & (F.length(six) == 6)
    digits = F.regexp_extract(text, _DATETIME_HEAD, 3)
    other = F.when(digits == "", F.lit(0).cast("bigint")).otherwise(
        F.rpad(F.substring(digits, 2, 6), 6, "0").cast("bigint")
    )
    # Three digits are the usual form; they end the text or are followed by a zone.
    three = F.substring(text, 21, 3)
    short = (F.length(text) == 23) & (F.substring(text, 20, 1) == ".") & (F.translate(three, "0123456789", "") == "")
    return F.when(short, three.cast("bigint") * 1000).when(whole, six.cast("bigint")).otherwise(other)


def weekday(ts: Column | str) -> Column:
    """Day of the week with Monday = 0, as a bigint."""
    return F.weekday(_col(ts)).cast("bigint")


def is_weekend(day: Column | str) -> Column:
    """Saturday and Sunday (weekday 5 and 6)."""
    return _col(day) >= 5


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts)).cast("bigint")


def calendar_columns(ts: Column | str, prefix: str = "start") -> list[Column]:
    """Date, weekday (Monday 0), hour and weekend flag of a timestamp."""
    ts = _col(ts)
    day = weekday(ts)
    return [
        F.to_date(ts).alias(f"{prefix}_date"),
        day.alias(f"{prefix}_day"),
        hour_of_day(ts).alias(f"{prefix}_hour"),
        is_weekend(day).alias("weekend"),
    ]


def truncate_to_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the whole hour, kept zone-less."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, microsecond precision."""
    return (ntz_micros(end) - ntz_micros(start)).cast("double") / 1e6


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp.

    Built from calendar fields so the result never depends on the session
    time zone (a cast to a zoned timestamp would shift times that fall in a
    daylight-saving gap).
    """
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = F.hour(ts).cast("bigint") * 3600 + F.minute(ts).cast("bigint") * 60
    frac = (F.date_part(F.lit("SECOND"), ts) * 1000000).cast("bigint")
    return days * 86_400_000_000 + clock * 1_000_000 + frac
