"""Calendar dimensions over fixed bounds, checked against independent calendar facts."""

import datetime as dt

from dateutil.easter import easter
from pyspark.sql import functions as F

from ticketlens.functions.dates import easter_sunday
from ticketlens.plans.calendar import AS_WRITTEN, date_dimension, holidays_between

LO, HI = dt.date(2021, 1, 1), dt.date(2022, 12, 31)

US_2021_2022 = {
    "New Year's Day": ["2021-01-01", "2022-01-01"],
    "Martin Luther King, Jr. Day": ["2021-01-18", "2022-01-17"],
    "President's Day": ["2021-02-15", "2022-02-21"],
    "Mardi Gras": ["2021-02-16", "2022-03-01"],
    "Good Friday": ["2021-04-02", "2022-04-15"],
    "Easter Sunday": ["2021-04-04", "2022-04-17"],
    "Mother's Day": ["2021-05-09", "2022-05-08"],
    "Memorial Day": ["2021-05-31", "2022-05-30"],
    "Father's Day": ["2021-06-20", "2022-06-19"],
    "Independence Day": ["2021-07-04", "2022-07-04"],
    "Labor Day": ["2021-09-06", "2022-09-05"],
    "Columbus Day": ["2021-10-11", "2022-10-10"],
    "Veteran's Day": ["2021-11-11", "2022-11-11"],
    "Thanksgiving Day": ["2021-11-25", "2022-11-24"],
    "Black Friday": ["2021-11-26", "2022-11-25"],
    "Christmas Eve Day": ["2021-12-24", "2022-12-24"],
    "Christmas Day": ["2021-12-25", "2022-12-25"],
    "New Year's Eve Day": ["2021-12-31", "2022-12-31"],
}


def _by_name(rows):
    out = {}
    for r in rows:
        out.setdefault(r.holiday, []).append(r.date.isoformat())
    return {k: sorted(v) for k, v in out.items()}


def test_date_dimension_first_row_and_size(spark):
    d = date_dimension(spark, LO, HI)
    assert d.count() == 730
    first = d.where("dateID = 1").first()
    assert tuple(first) == (
        1, dt.date(2021, 1, 1), 1, "Friday", 6, 0, 1, "January", dt.date(2021, 1, 1), 1, 2021, 1, 0,
        "Fri 1st Jan 2021", "Friday 1st January 2021", 1609459200,
    )
    suffixes = {r.month_weekday_int: r.date_str_abr.split(" ")[1] for r in d.where("month_int = 1 AND year = 2021").collect()}
    assert suffixes[2] == "2nd" and suffixes[3] == "3rd" and suffixes[11] == "11th" and suffixes[22] == "22nd"


def test_reversed_bounds_give_no_rows(spark):
    assert date_dimension(spark, HI, LO).count() == 0
    assert holidays_between(spark, HI, LO).count() == 0


def test_week_matches_sunday_based_week_of_year(spark):
    d = date_dimension(spark, dt.date(1970, 1, 1), dt.date(2038, 1, 19)).select("date", "week").collect()
    assert all(r.week == int(r.date.strftime("%U")) for r in d)


def test_us_standard_holidays(spark):
    h = holidays_between(spark, LO, HI).collect()
    assert len(h) == 36
    assert _by_name(h) == US_2021_2022
    assert [r.holidayID for r in sorted(h, key=lambda r: (r.date, r.holiday))] == list(range(1, 37))


def test_as_written_holidays(spark):
    got = _by_name(holidays_between(spark, LO, HI, AS_WRITTEN).collect())
    assert sum(len(v) for v in got.values()) == 27
    assert "President's Day" not in got and "Labor Day" not in got and "Columbus Day" not in got
    assert got["Martin Luther King, Jr. Day"] == ["2022-01-03"]
    assert got["Mother's Day"] == ["2021-05-09", "2022-05-15"]
    assert got["Thanksgiving Day"] == ["2021-11-24"] and got["Black Friday"] == ["2021-11-25"]


def test_easter_matches_an_independent_computus(spark):
    years = spark.range(1583, 3001).select(F.col("id").cast("int").alias("y"))
    got = {r.y: r.e for r in years.select("y", easter_sunday(F.col("y")).alias("e")).collect()}
    assert all(got[y] == easter(y) for y in range(1583, 3001))
