"""Duration arithmetic and the two report styles for elapsed time.

Durations are whole seconds (LongType). Spark's TIME type is a time of day, so
it cannot hold the multi-day spans the reports show.

Styles:

* ``days``:  ``HH:MM:SS`` below one day, else ``1 day, HH:MM:SS`` or
  ``N days, HH:MM:SS`` with HH the hours past whole days.
* ``hours``: total hours (at least two digits), then ``:MM:SS``, e.g. ``553:34:36``.

A negative duration is written as ``-`` followed by the form of its magnitude;
NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_S = 86400


def second_of_day(ts: Column | str) -> Column:
    """Seconds since midnight of a wall-clock timestamp."""
    t = _c(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative if ``end`` is earlier).

    Computed from calendar days and seconds of the day, so wall-clock
    (TIMESTAMP_NTZ) values give the same answer in every session time zone;
    casting them to zoned timestamps would shift spans that cross a
    daylight-saving change.
    """
    s, e = _c(start), _c(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * F.lit(DAY_S) + (second_of_day(e) - second_of_day(s)).cast("long")


def hours_open(seconds: Column) -> Column:
    """Fractional hours, unrounded."""
    return seconds.cast("double") / F.lit(3600.0)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _sign(seconds: Column) -> Column:
    return F.when(seconds < 0, F.lit("-")).otherwise(F.lit(""))


def format_days(seconds: Column | str) -> Column:
    """Render seconds in the ``N days, HH:MM:SS`` style."""
    s = _c(seconds)
    a = F.abs(s)
    rest = a % DAY_S
    days = F.floor(a / DAY_S).cast("long")
    hms = F.format_string(
        "%02d:%02d:%02d",
        F.floor(rest / 3600).cast("long"),
        F.floor(rest / 60).cast("long") % 60,
        rest % 60,
    )
    body = (
        F.when(days == 0, hms)
        .when(days == 1, F.concat(F.lit("1 day, "), hms))
        .otherwise(F.concat(days.cast("string"), F.lit(" days, "), hms))
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(F.concat(_sign(s), body))


def format_hours(seconds: Column | str) -> Column:
    """Render seconds in the total-hours ``HHH:MM:SS`` style."""
    s = _c(seconds)
    a = F.abs(s)
    body = F.format_string(
        "%02d:%02d:%02d",
        F.floor(a / 3600).cast("long"),
        F.floor(a / 60).cast("long") % 60,
        a % 60,
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(F.concat(_sign(s), body))


def days_style_sql(x: str) -> str:
    """SQL (DuckDB dialect) rendering seconds ``x`` in the ``N days, HH:MM:SS`` style."""
    a = f"abs({x})"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || "
        f"(CASE WHEN {a} // 86400 = 0 THEN '' WHEN {a} // 86400 = 1 THEN '1 day, ' "
        f"ELSE CAST({a} // 86400 AS VARCHAR) || ' days, ' END) || "
        f"printf('%02d:%02d:%02d', ({a} % 86400) // 3600, ({a} % 3600) // 60, {a} % 60) END"
    )


def hours_style_sql(x: str) -> str:
    """SQL (DuckDB dialect) rendering seconds ``x`` in the total-hours style."""
    a = f"abs({x})"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || "
        f"printf('%02d:%02d:%02d', {a} // 3600, ({a} % 3600) // 60, {a} % 60) END"
    )
