"""Date and holiday dimensions.

The date dimension has one row per day between inclusive bounds, by default
the first and last calendar dates on which tickets opened. The bounds are one
aggregate row; days are generated with ``spark.range`` so generation is split
across tasks, and every attribute is a column expression of the date.

Holidays are rules, computed for every year the bounds touch and then clipped
to the bounds. Two rule sets are shipped: ``US_STANDARD`` (the calendar as
observed) and ``AS_WRITTEN`` (the predicates of an earlier build, kept so old
outputs can be reproduced). The holiday table has at most one row per rule
and year; facts are tagged by applying the rules to their own dates.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import (
    MONDAY,
    SUNDAY,
    THURSDAY,
    WEDNESDAY,
    day_name,
    easter_sunday,
    epoch_seconds,
    fixed_day_if_weekday,
    is_leap_year,
    last_weekday,
    month_name,
    nth_weekday,
    nth_weekday_after,
    ordinal_suffix,
    sunday_week,
    weekday_from_end,
    weekday_from_start,
)
from ..sources.storage import output_path, publish_view, rebuild_table
from ..sources.tables import Tables


@dataclass(frozen=True)
class Rule:
    """One holiday rule: ``date`` maps a year column to the holiday's date (or NULL)."""

    name: str
    date: object  # callable: (year Column, dates already computed by name) -> Column


def _fixed(m: int, d: int):
    return lambda y, _: F.make_date(y, F.lit(m), F.lit(d))


def _nth(m: int, wd: int, n: int):
    return lambda y, _: nth_weekday(y, m, wd, n)


def _last(m: int, wd: int):
    return lambda y, _: last_weekday(y, m, wd)


def _easter(offset: int):
    return lambda y, _: F.date_add(easter_sunday(y), offset)


def _after(other: str, days: int):
    return lambda y, known: F.date_add(known[other], days)


def _nth_after(m: int, d: int, wd: int, n: int):
    return lambda y, _: nth_weekday_after(y, m, d, wd, n)


def _fixed_if(m: int, d: int, wd: int):
    return lambda y, _: fixed_day_if_weekday(y, m, d, wd)


# US holidays as observed.
US_STANDARD: list[Rule] = [
    Rule("New Year's Day", _fixed(1, 1)),
    Rule("Martin Luther King, Jr. Day", _nth(1, MONDAY, 3)),
    Rule("President's Day", _nth(2, MONDAY, 3)),
    Rule("Mardi Gras", _easter(-47)),
    Rule("Good Friday", _easter(-2)),
    Rule("Easter Sunday", _easter(0)),
    Rule("Mother's Day", _nth(5, SUNDAY, 2)),
    Rule("Memorial Day", _last(5, MONDAY)),
    Rule("Father's Day", _nth(6, SUNDAY, 3)),
    Rule("Independence Day", _fixed(7, 4)),
    Rule("Labor Day", _nth(9, MONDAY, 1)),
    Rule("Columbus Day", _nth(10, MONDAY, 2)),
    Rule("Veteran's Day", _fixed(11, 11)),
    Rule("Thanksgiving Day", _nth(11, THURSDAY, 4)),
    Rule("Black Friday", _after("Thanksgiving Day", 1)),
    Rule("Christmas Eve Day", _fixed(12, 24)),
    Rule("Christmas Day", _fixed(12, 25)),
    Rule("New Year's Eve Day", _fixed(12, 31)),
]

# The same holidays under the predicates of the earlier build: four Monday
# holidays test the day of the month, Thanksgiving fires only on a Wednesday
# 24 November, and Mother's and Father's Day count Sundays strictly after the 1st.
_AS_WRITTEN_CHANGES = {
    "Martin Luther King, Jr. Day": _fixed_if(1, 3, MONDAY),
    "President's Day": _fixed_if(2, 3, MONDAY),
    "Labor Day": _fixed_if(9, 1, MONDAY),
    "Columbus Day": _fixed_if(10, 2, MONDAY),
    "Thanksgiving Day": _fixed_if(11, 24, WEDNESDAY),
    "Mother's Day": _nth_after(5, 1, SUNDAY, 2),
    "Father's Day": _nth_after(6, 1, SUNDAY, 3),
}
AS_WRITTEN: list[Rule] = [Rule(r.name, _AS_WRITTEN_CHANGES.get(r.name, r.date)) for r in US_STANDARD]

DATE_COLUMNS = [
    "dateID",
    "date",
    "month_weekday_int",
    "day_str",
    "week_weekday_int",
    "week",
    "month_int",
    "month_str",
    "month_firstOf",
    "quarter",
    "year",
    "year_day_int",
    "is_leap_year",
    "date_str_abr",
    "date_str_full",
    "unix_ts",
]


def ticket_date_bounds(spark: SparkSession, source_dir: str) -> tuple[_dt.date | None, _dt.date | None]:
    """Earliest and latest calendar dates of ticket openings (one aggregate row)."""
    t = Tables(spark, source_dir).tickets
    row = t.agg(F.min(F.to_date("opendatetime")).alias("lo"), F.max(F.to_date("opendatetime")).alias("hi")).first()
    return row["lo"], row["hi"]


def _bounds(spark, source_dir, lo, hi):
    if lo is None or hi is None:
        dlo, dhi = ticket_date_bounds(spark, source_dir)
        lo = dlo if lo is None else lo
        hi = dhi if hi is None else hi
    return lo, hi


def date_spine_between(spark: SparkSession, lo: _dt.date | None, hi: _dt.date | None) -> DataFrame:
    """One row per day from lo to hi inclusive; reversed or missing bounds give no rows."""
    n = 0 if lo is None or hi is None else (hi - lo).days + 1
    return spark.range(0, max(n, 0)).select(
        F.date_add(F.lit(lo if lo is not None else _dt.date(1970, 1, 1)), F.col("id").cast("int")).alias("date"),
        (F.col("id") + 1).alias("dateID"),
    )


def date_dimension(spark: SparkSession, lo: _dt.date | None, hi: _dt.date | None) -> DataFrame:
    """The sixteen calendar attributes for every day between the bounds."""
    d = F.col("date")
    dom = F.dayofmonth(d)
    day_ord = F.concat(dom.cast("string"), ordinal_suffix(dom))
    return date_spine_between(spark, lo, hi).select(
        F.col("dateID").cast("long").alias("dateID"),
        d.alias("date"),
        dom.cast("tinyint").alias("month_weekday_int"),
        day_name(d).alias("day_str"),
        F.dayofweek(d).cast("tinyint").alias("week_weekday_int"),
        sunday_week(d).cast("tinyint").alias("week"),
        F.month(d).cast("tinyint").alias("month_int"),
        month_name(d).alias("month_str"),
        F.trunc(d, "month").alias("month_firstOf"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        F.dayofyear(d).cast("smallint").alias("year_day_int"),
        is_leap_year(F.year(d)).cast("tinyint").alias("is_leap_year"),
        F.concat_ws(" ", day_name(d, short=True), day_ord, month_name(d, short=True), F.year(d).cast("string")).alias(
            "date_str_abr"
        ),
        F.concat_ws(" ", day_name(d), day_ord, month_name(d), F.year(d).cast("string")).alias(
            "date_str_full"
        ),
        epoch_seconds(d).alias("unix_ts"),
    )


def holidays_for_years(years: DataFrame, rules: list[Rule] = US_STANDARD, year_col: str = "y") -> DataFrame:
    """(date, holiday) of every rule in every year of ``years``; rules that do not fire give no row."""
    y = F.col(year_col).cast("int")
    known: dict[str, Column] = {}
    items = []
    for rule in rules:
        col = rule.date(y, known)
        known[rule.name] = col
        items.append(F.struct(col.alias("date"), F.lit(rule.name).alias("holiday")))
    return years.select(F.inline(F.array(*items))).where(F.col("date").isNotNull())


def holidays_between(
    spark: SparkSession, lo: _dt.date | None, hi: _dt.date | None, rules: list[Rule] = US_STANDARD
) -> DataFrame:
    """(holidayID, date, holiday) for every rule and year the bounds touch, clipped to the bounds.

    holidayID numbers the rows by date, then name. The table holds at most
    ``len(rules)`` rows per year, so the final numbering window is small.
    """
    if lo is None or hi is None or hi < lo:
        return spark.createDataFrame([], "holidayID bigint, date date, holiday string")
    years = spark.range(lo.year, hi.year + 1).select(F.col("id").alias("y"))
    cand = holidays_for_years(years, rules).where(F.col("date").between(F.lit(lo), F.lit(hi)))
    w = Window.orderBy("date", "holiday")
    return cand.select(F.row_number().over(w).cast("long").alias("holidayID"), "date", "holiday")


def tag_holidays(facts: DataFrame, date_col: str, rules: list[Rule] = US_STANDARD) -> DataFrame:
    """``facts`` with the name of the holiday on ``date_col`` (NULL on other days).

    The rules are applied to the year of each date, with no join and no second
    pass over the facts. A date on which two holidays fall gives a row for each.
    """
    day, known, names = F.col(date_col), {}, []
    for rule in rules:
        known[rule.name] = rule.date(F.year(day), known)
        names.append(F.when(day == known[rule.name], F.lit(rule.name)))
    return facts.select("*", F.explode_outer(F.array_compact(F.array(*names))).alias("holiday"))


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day between the earliest and latest ticket opening dates."""
    lo, hi = ticket_date_bounds(spark, source_dir)
    return date_spine_between(spark, lo, hi).select("date")


def build_date_dimension(
    spark: SparkSession,
    source_dir: str,
    lo: _dt.date | None = None,
    hi: _dt.date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build and write the date dimension (replacing earlier contents) and return it."""
    lo, hi = _bounds(spark, source_dir, lo, hi)
    return rebuild_table(date_dimension(spark, lo, hi), output_path(spark, "date_dimension", out_dir, source=source_dir))


def build_holiday_dimension(
    spark: SparkSession,
    source_dir: str,
    lo: _dt.date | None = None,
    hi: _dt.date | None = None,
    out_dir: str | None = None,
    rules: list[Rule] = US_STANDARD,
    table: str = "holiday_dimension",
) -> DataFrame:
    """Build and write the holiday table for the bounds; every date must exist in the written date table."""
    lo, hi = _bounds(spark, source_dir, lo, hi)
    holidays = holidays_between(spark, lo, hi, rules)
    dates = build_date_dimension(spark, source_dir, lo, hi, out_dir).select("date")
    checked = holidays.join(dates.withColumn("_in_dates", F.lit(True)), "date", "left").select(
        "holidayID",
        F.when(F.col("_in_dates"), F.col("date"))
        .otherwise(F.raise_error(F.lit("holiday date missing from the date dimension")).cast("date"))
        .alias("date"),
        "holiday",
    )
    return rebuild_table(checked, output_path(spark, table, out_dir, source=source_dir))


def build_holiday_dimension_as_written(
    spark: SparkSession, source_dir: str, lo: _dt.date | None = None, hi: _dt.date | None = None
) -> DataFrame:
    """The holiday table under the earlier build's rule predicates."""
    lo, hi = _bounds(spark, source_dir, lo, hi)
    return holidays_between(spark, lo, hi, AS_WRITTEN)


def calendar_with_holidays(
    spark: SparkSession,
    source_dir: str,
    lo: _dt.date | None = None,
    hi: _dt.date | None = None,
    view_name: str = "calendar_with_holidays",
) -> DataFrame:
    """Every calendar day with a 0/1 holiday flag and the holiday's name, published as a view."""
    lo, hi = _bounds(spark, source_dir, lo, hi)
    days = date_dimension(spark, lo, hi)
    h = holidays_between(spark, lo, hi).select("date", "holiday").withColumn("_hit", F.lit(1))
    tagged = days.join(h, "date", "left").select(
        *DATE_COLUMNS,
        F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("isHoliday"),
        "holiday",
    )
    return publish_view(tagged, view_name)


def movable_feasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Easter, Good Friday and Mardi Gras of every year in which a ticket opened."""
    t = Tables(spark, source_dir).tickets
    years = t.select(F.year("opendatetime").alias("year")).distinct()
    e = easter_sunday(F.col("year"))
    return years.select(
        F.col("year").cast("int").alias("year"),
        e.alias("easter"),
        F.date_add(e, -2).alias("good_friday"),
        F.date_add(e, -47).alias("mardi_gras"),
    )


def weekday_ordinals(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each day of the ticket range: its weekday and its occurrence in the month from both ends."""
    lo, hi = ticket_date_bounds(spark, source_dir)
    d = F.col("date")
    return date_spine_between(spark, lo, hi).select(
        d,
        F.dayofweek(d).cast("tinyint").alias("weekday"),
        weekday_from_start(d).cast("tinyint").alias("from_start"),
        weekday_from_end(d).cast("tinyint").alias("from_end"),
    )


def tickets_on_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ticket with the holiday on its opening date, if any."""
    t = Tables(spark, source_dir).tickets.select("ticketnum", F.to_date("opendatetime").alias("open_date"))
    return tag_holidays(t, "open_date").select(
        "ticketnum",
        "open_date",
        F.col("holiday").isNotNull().cast("int").alias("is_holiday"),
        "holiday",
    )


def rep_daily_comment_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments written per rep per day, with the day's holiday name.

    Comments are reduced to one row per comment number, counted per (rep, day)
    with map-side partial counts, and only then tagged with holidays.
    """
    t = Tables(spark, source_dir)
    c = t.ticket_comments.select("commentnum", "ticketrepnum", "commentdatetime").dropDuplicates(["commentnum"])
    rows = c.join(t.ticket_assignments.select("ticketrepnum", "repid"), "ticketrepnum").where(
        F.col("repid").isNotNull() & F.col("commentdatetime").isNotNull()
    )
    per_day = rows.groupBy("repid", F.to_date("commentdatetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_comments")
    )
    return tag_holidays(per_day, "day").select("repid", "day", "n_comments", "holiday")


def rep_open_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open tickets held by each rep at the end of each day, with the day's holiday name.

    An assignment holds its ticket from its time until the ticket's next
    assignment (later time, then higher number) or the ticket's closing,
    whichever is first. A ticket counts for a rep on day D when, at D
    23:59:59, the ticket has opened and is not closed and the rep's assignment
    holds it. Tickets never closed count through the last day on which any
    ticket opened or closed. Assignments without a rep count under NULL.

    The next assignment comes from a window over one ticket's assignments (a
    handful per ticket). Each holding period adds one on its first day and
    takes one off after its last. These changes are summed per rep and day,
    and a running sum over that small table gives the days' counts.
    """
    t = Tables(spark, source_dir)
    tickets = t.tickets.select("ticketnum", "opendatetime", "closedatetime")
    horizon = tickets.agg(
        F.greatest(F.max("opendatetime"), F.max("closedatetime")).alias("h")
    ).first()["h"]
    a = t.ticket_assignments.select("ticketrepnum", "ticketnum", "repid", "assigntime")
    w = Window.partitionBy("ticketnum").orderBy("assigntime", "ticketrepnum")
    held = a.withColumn("_next", F.lead("assigntime").over(w)).join(tickets, "ticketnum")
    start = F.greatest(F.col("assigntime"), F.col("opendatetime"))
    stop = F.least(F.col("_next"), F.col("closedatetime"))
    last_day = F.coalesce(
        F.to_date(stop - F.expr("INTERVAL 86400 SECONDS")),
        F.lit(horizon.date() if horizon is not None else None),
    )
    first_day = F.to_date(start)
    begins = F.struct(first_day.alias("day"), F.lit(1).alias("n"))
    ends = F.struct(F.date_add(last_day, 1).alias("day"), F.lit(-1).alias("n"))
    changes = held.where(last_day >= first_day).select("repid", F.inline(F.array(begins, ends)))
    changes = changes.groupBy("repid", "day").agg(F.sum("n").alias("n"))
    by_rep = Window.partitionBy("repid").orderBy("day")
    spans = changes.select("repid", "day", F.sum("n").over(by_rep).alias("n_open"), F.lead("day").over(by_rep).alias("_until"))
    per_day = spans.where("n_open > 0").select(
        "repid", F.explode(F.sequence("day", F.date_sub("_until", 1))).alias("day"), "n_open"
    )
    return tag_holidays(per_day, "day").select("repid", "day", "n_open", "holiday")


# Reference SQL (DuckDB dialect) over the tables registered as views by name.
# DuckDB numbers weekdays from Sunday = 0, so 1 is added to match Spark's Sunday = 1.

_BOUNDS_SQL = "b AS (SELECT CAST(min(opendatetime) AS DATE) AS lo, CAST(max(opendatetime) AS DATE) AS hi FROM tickets)"
_DAYS_SQL = (
    "d AS (SELECT CAST(g AS DATE) AS date, CAST(date_diff('day', b.lo, CAST(g AS DATE)) + 1 AS BIGINT) AS dateID "
    "FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) s(g))"
)

DATE_SPINE_SQL = f"WITH {_BOUNDS_SQL}, {_DAYS_SQL} SELECT date FROM d"

WEEKDAY_ORDINALS_SQL = f"""WITH {_BOUNDS_SQL}, {_DAYS_SQL}
SELECT date, CAST(dayofweek(date) + 1 AS TINYINT) AS weekday,
       CAST((day(date) - 1) // 7 + 1 AS TINYINT) AS from_start,
       CAST((day(last_day(date)) - day(date)) // 7 + 1 AS TINYINT) AS from_end
FROM d"""

_SUFFIX_SQL = (
    "CASE WHEN day(date) % 100 BETWEEN 11 AND 13 THEN 'th' WHEN day(date) % 10 = 1 THEN 'st' "
    "WHEN day(date) % 10 = 2 THEN 'nd' WHEN day(date) % 10 = 3 THEN 'rd' ELSE 'th' END"
)

_DIMENSION_SELECT_SQL = f"""
SELECT dateID, date, CAST(day(date) AS TINYINT) AS month_weekday_int, dayname(date) AS day_str,
       CAST(dayofweek(date) + 1 AS TINYINT) AS week_weekday_int,
       CAST((dayofyear(date) + 7 - (dayofweek(date) + 1)) // 7 AS TINYINT) AS week,
       CAST(month(date) AS TINYINT) AS month_int, monthname(date) AS month_str,
       CAST(date_trunc('month', date) AS DATE) AS month_firstOf, CAST(quarter(date) AS TINYINT) AS quarter,
       CAST(year(date) AS SMALLINT) AS year, CAST(dayofyear(date) AS SMALLINT) AS year_day_int,
       CAST(CASE WHEN (year(date) % 4 = 0 AND year(date) % 100 <> 0) OR year(date) % 400 = 0 THEN 1 ELSE 0 END AS TINYINT)
         AS is_leap_year,
       strftime(date, '%a') || ' ' || CAST(day(date) AS VARCHAR) || {_SUFFIX_SQL} || ' ' || strftime(date, '%b') || ' '
         || CAST(year(date) AS VARCHAR) AS date_str_abr,
       dayname(date) || ' ' || CAST(day(date) AS VARCHAR) || {_SUFFIX_SQL} || ' ' || monthname(date) || ' '
         || CAST(year(date) AS VARCHAR) AS date_str_full,
       CAST(date_diff('second', TIMESTAMP '1970-01-01 00:00:00', CAST(date AS TIMESTAMP)) AS BIGINT) AS unix_ts
FROM d"""

BUILD_DATE_DIMENSION_SQL = f"WITH {_BOUNDS_SQL}, {_DAYS_SQL} {_DIMENSION_SELECT_SQL}"


def _easter_sql(y: str) -> str:
    a, b, c = f"({y} % 19)", f"({y} // 100)", f"({y} % 100)"
    d, e = f"({b} // 4)", f"({b} % 4)"
    f = f"(({b} + 8) // 25)"
    g = f"(({b} - {f} + 1) // 3)"
    h = f"((19 * {a} + {b} - {d} - {g} + 15) % 30)"
    i, k = f"({c} // 4)", f"({c} % 4)"
    l_ = f"((32 + 2 * {e} + 2 * {i} - {h} - {k}) % 7)"
    m = f"(({a} + 11 * {h} + 22 * {l_}) // 451)"
    return f"make_date({y}, CAST(({h} + {l_} - 7 * {m} + 114) // 31 AS INTEGER), CAST(({h} + {l_} - 7 * {m} + 114) % 31 + 1 AS INTEGER))"


def _nth_sql(m: int, wd: int, n: int) -> str:
    first = f"make_date(y, {m}, 1)"
    return f"CAST({first} + CAST((({wd} - (dayofweek({first}) + 1) + 7) % 7) + {7 * (n - 1)} AS INTEGER) AS DATE)"


def _last_sql(m: int, wd: int) -> str:
    last = f"last_day(make_date(y, {m}, 1))"
    return f"CAST({last} - CAST(((dayofweek({last}) + 1 - {wd} + 7) % 7) AS INTEGER) AS DATE)"


def _after_sql(m: int, day: int, wd: int, n: int) -> str:
    start = f"make_date(y, {m}, {day})"
    step = f"(CASE WHEN (({wd} - (dayofweek({start}) + 1) + 7) % 7) = 0 THEN 7 ELSE (({wd} - (dayofweek({start}) + 1) + 7) % 7) END)"
    return f"CAST({start} + CAST({step} + {7 * (n - 1)} AS INTEGER) AS DATE)"


def _if_sql(m: int, day: int, wd: int) -> str:
    return f"CASE WHEN dayofweek(make_date(y, {m}, {day})) + 1 = {wd} THEN make_date(y, {m}, {day}) END"


_EASTER = _easter_sql("y")
_STANDARD_DATES_SQL = {
    "New Year's Day": "make_date(y, 1, 1)",
    "Martin Luther King, Jr. Day": _nth_sql(1, MONDAY, 3),
    "President's Day": _nth_sql(2, MONDAY, 3),
    "Mardi Gras": f"CAST({_EASTER} - 47 AS DATE)",
    "Good Friday": f"CAST({_EASTER} - 2 AS DATE)",
    "Easter Sunday": _EASTER,
    "Mother's Day": _nth_sql(5, SUNDAY, 2),
    "Memorial Day": _last_sql(5, MONDAY),
    "Father's Day": _nth_sql(6, SUNDAY, 3),
    "Independence Day": "make_date(y, 7, 4)",
    "Labor Day": _nth_sql(9, MONDAY, 1),
    "Columbus Day": _nth_sql(10, MONDAY, 2),
    "Veteran's Day": "make_date(y, 11, 11)",
    "Thanksgiving Day": _nth_sql(11, THURSDAY, 4),
    "Black Friday": f"CAST({_nth_sql(11, THURSDAY, 4)} + 1 AS DATE)",
    "Christmas Eve Day": "make_date(y, 12, 24)",
    "Christmas Day": "make_date(y, 12, 25)",
    "New Year's Eve Day": "make_date(y, 12, 31)",
}
_AS_WRITTEN_DATES_SQL = dict(
    _STANDARD_DATES_SQL,
    **{
        "Martin Luther King, Jr. Day": _if_sql(1, 3, MONDAY),
        "President's Day": _if_sql(2, 3, MONDAY),
        "Labor Day": _if_sql(9, 1, MONDAY),
        "Columbus Day": _if_sql(10, 2, MONDAY),
        "Thanksgiving Day": _if_sql(11, 24, WEDNESDAY),
        "Black Friday": f"CAST(({_if_sql(11, 24, WEDNESDAY)}) + 1 AS DATE)",
        "Mother's Day": _after_sql(5, 1, SUNDAY, 2),
        "Father's Day": _after_sql(6, 1, SUNDAY, 3),
    },
)


def _holiday_rows_sql(dates: dict[str, str], bounds: str) -> str:
    names = " UNION ALL ".join(
        f"SELECT y, {expr} AS date, '{name.replace(chr(39), chr(39) * 2)}' AS holiday FROM yrs" for name, expr in dates.items()
    )
    return f"""WITH b AS ({bounds}),
yrs AS (SELECT CAST(g AS INTEGER) AS y FROM b, generate_series(year(b.lo), year(b.hi)) s(g)),
c AS ({names})
SELECT CAST(row_number() OVER (ORDER BY date, holiday) AS BIGINT) AS holidayID, date, holiday
FROM c, b WHERE date IS NOT NULL AND date BETWEEN b.lo AND b.hi"""


_TICKET_BOUNDS_SQL = "SELECT CAST(min(opendatetime) AS DATE) AS lo, CAST(max(opendatetime) AS DATE) AS hi FROM tickets"
_WHOLE_YEAR_BOUNDS_SQL = (
    "SELECT make_date(year(min(opendatetime)), 1, 1) AS lo, make_date(year(max(opendatetime)), 12, 31) AS hi FROM tickets"
)

BUILD_HOLIDAY_DIMENSION_SQL = _holiday_rows_sql(_STANDARD_DATES_SQL, _TICKET_BOUNDS_SQL)
BUILD_HOLIDAY_DIMENSION_AS_WRITTEN_SQL = _holiday_rows_sql(_AS_WRITTEN_DATES_SQL, _TICKET_BOUNDS_SQL)

CALENDAR_WITH_HOLIDAYS_SQL = f"""WITH {_BOUNDS_SQL}, {_DAYS_SQL},
dim AS ({_DIMENSION_SELECT_SQL}),
h AS ({BUILD_HOLIDAY_DIMENSION_SQL})
SELECT dim.*, CAST(CASE WHEN h.holiday IS NULL THEN 0 ELSE 1 END AS INTEGER) AS isHoliday, h.holiday
FROM dim LEFT JOIN h ON h.date = dim.date"""

MOVABLE_FEASTS_SQL = f"""
WITH yrs AS (SELECT DISTINCT CAST(year(opendatetime) AS INTEGER) AS y FROM tickets)
SELECT y AS year, {_EASTER} AS easter, CAST({_EASTER} - 2 AS DATE) AS good_friday,
       CAST({_EASTER} - 47 AS DATE) AS mardi_gras
FROM yrs"""

TICKETS_ON_HOLIDAYS_SQL = f"""
WITH h AS ({_holiday_rows_sql(_STANDARD_DATES_SQL, _WHOLE_YEAR_BOUNDS_SQL)})
SELECT t.ticketnum, CAST(t.opendatetime AS DATE) AS open_date,
       CAST(CASE WHEN h.holiday IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday, h.holiday
FROM tickets t LEFT JOIN h ON h.date = CAST(t.opendatetime AS DATE)"""

_COMMENT_BOUNDS_SQL = (
    "SELECT make_date(year(min(commentdatetime)), 1, 1) AS lo, make_date(year(max(commentdatetime)), 12, 31) AS hi "
    "FROM ticket_comments c JOIN ticket_assignments a USING (ticketrepnum) "
    "WHERE a.repid IS NOT NULL AND c.commentdatetime IS NOT NULL"
)

REP_DAILY_COMMENT_WORKLOAD_SQL = f"""
WITH h AS ({_holiday_rows_sql(_STANDARD_DATES_SQL, _COMMENT_BOUNDS_SQL)}),
c AS (SELECT DISTINCT ON (commentnum) commentnum, ticketrepnum, commentdatetime FROM ticket_comments),
w AS (SELECT a.repid, CAST(c.commentdatetime AS DATE) AS day, count(*) AS n_comments
      FROM c JOIN ticket_assignments a USING (ticketrepnum)
      WHERE a.repid IS NOT NULL AND c.commentdatetime IS NOT NULL GROUP BY 1, 2)
SELECT w.repid, w.day, w.n_comments, h.holiday FROM w LEFT JOIN h ON h.date = w.day"""

REP_OPEN_BACKLOG_BY_DAY_SQL = f"""
WITH hz AS (SELECT greatest(max(opendatetime), max(closedatetime)) AS h FROM tickets),
a AS (SELECT ticketrepnum, ticketnum, repid, assigntime,
             lead(assigntime) OVER (PARTITION BY ticketnum ORDER BY assigntime, ticketrepnum) AS nxt
      FROM ticket_assignments),
held AS (SELECT a.repid, greatest(a.assigntime, t.opendatetime) AS st, least(a.nxt, t.closedatetime) AS sp
         FROM a JOIN tickets t USING (ticketnum)),
span AS (SELECT repid, CAST(st AS DATE) AS d0,
                coalesce(CAST(sp - INTERVAL 86400 SECOND AS DATE), CAST((SELECT h FROM hz) AS DATE)) AS d1 FROM held),
days AS (SELECT repid, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
         FROM span WHERE d1 >= d0),
c AS (SELECT repid, day, count(*) AS n_open FROM days GROUP BY repid, day)
SELECT c.repid, c.day, c.n_open, hh.holiday FROM c LEFT JOIN (
  SELECT date, holiday FROM ({_holiday_rows_sql(_STANDARD_DATES_SQL, "SELECT make_date(year(min(day)), 1, 1) AS lo, make_date(year(max(day)), 12, 31) AS hi FROM days")})
) hh ON hh.date = c.day"""
