"""Calendar arithmetic as column expressions.

Weekdays follow Spark's ``dayofweek``: Sunday is 1 and Saturday 7. Week of
year is Sunday-based, 0-53: ``(day_of_year + 7 - weekday) div 7``.

Everything here reads the calendar fields of dates and wall-clock
(TIMESTAMP_NTZ) values directly. ``date_format`` is avoided: it passes values
through the session time zone, which moves times that fall in a
daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)

# English day names, Sunday first (the order of ``dayofweek``).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def day_name(d: Column | str, short: bool = False) -> Column:
    """English weekday name of a date (``Fri`` with ``short``)."""
    name = F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(_c(d)))
    return F.left(name, F.lit(3)) if short else name


def month_name(d: Column | str, short: bool = False) -> Column:
    """English month name of a date (``Jan`` with ``short``)."""
    name = F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_c(d)))
    return F.left(name, F.lit(3)) if short else name


def wall_clock_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a wall-clock timestamp, read from its own fields."""
    t = _c(ts)
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)
    )


def date_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of a date or wall-clock timestamp."""
    t = _c(ts)
    return F.format_string("%04d-%02d-%02d", F.year(t), F.month(t), F.dayofmonth(t))


def sunday_week(d: Column | str) -> Column:
    """Sunday-based week of the year, 0-53 (days before the first Sunday are week 0)."""
    d = _c(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7)


def ordinal_suffix(n: Column) -> Column:
    """English ordinal suffix: st, nd, rd, th; 11-13 take th."""
    return (
        F.when((n % 100).between(11, 13), F.lit("th"))
        .when(n % 10 == 1, F.lit("st"))
        .when(n % 10 == 2, F.lit("nd"))
        .when(n % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def is_leap_year(year: Column) -> Column:
    return ((year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0)))


def epoch_seconds(d: Column | str) -> Column:
    """Seconds from 1970-01-01 to the date at UTC midnight (no 2038 limit)."""
    return F.unix_date(_c(d)).cast("long") * F.lit(86400)


def weekday_from_start(d: Column | str) -> Column:
    """Which occurrence of its weekday the date is, counting from the month's start (1 = first)."""
    return F.floor((F.dayofmonth(_c(d)) - 1) / 7) + 1


def weekday_from_end(d: Column | str) -> Column:
    """Which occurrence of its weekday the date is, counting from the month's end (1 = last)."""
    d = _c(d)
    return F.floor((F.dayofmonth(F.last_day(d)) - F.dayofmonth(d)) / 7) + 1


def nth_weekday(year: Column, month: int, weekday: int, n: int) -> Column:
    """The n-th given weekday of a month (n >= 1)."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    offset = (F.lit(weekday) - F.dayofweek(first) + 7) % 7
    return F.date_add(first, (offset + 7 * (n - 1)).cast("int"))


def last_weekday(year: Column, month: int, weekday: int) -> Column:
    """The last given weekday of a month."""
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    offset = (F.dayofweek(last) - F.lit(weekday) + 7) % 7
    return F.date_sub(last, offset.cast("int"))


def nth_weekday_after(year: Column, month: int, day: int, weekday: int, n: int) -> Column:
    """The n-th given weekday strictly after a fixed day of the month."""
    start = F.make_date(year, F.lit(month), F.lit(day))
    step = (F.lit(weekday) - F.dayofweek(start) + 7) % 7
    step = F.when(step == 0, F.lit(7)).otherwise(step)
    return F.date_add(start, (step + 7 * (n - 1)).cast("int"))


def fixed_day_if_weekday(year: Column, month: int, day: int, weekday: int) -> Column:
    """A fixed date, or NULL when it does not fall on the given weekday."""
    d = F.make_date(year, F.lit(month), F.lit(day))
    return F.when(F.dayofweek(d) == weekday, d)


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday (the anonymous Meeus/Jones/Butcher computus)."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = (h + l_ - 7 * m + 114) % 31 + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))
