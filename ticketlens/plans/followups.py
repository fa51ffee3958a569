"""How tickets and recalls went on: hand-overs between reps, working time, repeat contacts, recall progress."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.durations import DAY_S, format_hours, second_of_day, seconds_between
from ..sources.tables import Tables
from .calendar import date_spine_between, holidays_between
from .reports import sla_limit_seconds


def rep_reassignment_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ticket and rep, how long the rep held the ticket and how often the ticket changed reps.

    Assignments at or after the closing are ignored. Each holds the ticket until the next one, the
    last until the closing; in an unclosed ticket it still runs and adds no time. Assignments
    without a rep count as one unknown rep.
    """
    t = Tables(spark, source_dir)
    closings = t.tickets.select("ticketnum", "closedatetime")
    held = t.ticket_assignments.select("ticketnum", "ticketrepnum", "repid", "assigntime").join(closings, "ticketnum")
    held = held.where(F.col("closedatetime").isNull() | (F.col("assigntime") < F.col("closedatetime")))
    order = Window.partitionBy("ticketnum").orderBy("assigntime", "ticketrepnum")
    end = F.coalesce(F.lead("assigntime").over(order), "closedatetime")
    changed = (F.row_number().over(order) > 1) & ~F.col("repid").eqNullSafe(F.lag("repid").over(order))
    holds = held.select("ticketnum", "repid", "assigntime", end.alias("end"), changed.cast("long").alias("changed"))
    per_rep = holds.groupBy("ticketnum", "repid").agg(
        F.sum("changed").alias("changes"),
        F.coalesce(F.sum(seconds_between("assigntime", "end")), F.lit(0)).cast("long").alias("held_s"),
        F.max(F.col("end").isNull()).alias("holds_now"),
    )
    n_changes = F.sum("changes").over(Window.partitionBy("ticketnum"))
    return per_rep.select("ticketnum", "repid", n_changes.alias("n_changes"), "held_s", format_hours("held_s").alias("held"), "holds_now")


def ticket_working_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds of working days that each ticket has been open, and whether they exceed the priority's SLA hours.

    Working days are Mondays to Fridays that are no holidays, midnight to midnight. Unclosed tickets
    count up to the latest opening or closing in the table. A small calendar holds the working days
    before each date, so a ticket needs two lookups, however long it was open.
    """
    tickets = Tables(spark, source_dir).tickets.select("ticketnum", "priority", "opendatetime", "closedatetime")
    times = tickets.agg(
        F.least(F.min("opendatetime"), F.min("closedatetime")).alias("lo"), F.greatest(F.max("opendatetime"), F.max("closedatetime")).alias("hi")
    ).first()
    lo, hi = (times.lo, times.hi) if times.lo else (_dt.date(1970, 1, 1),) * 2
    lo, hi = _dt.date(lo.year, 1, 1), _dt.date(hi.year, 12, 31)
    holidays = holidays_between(spark, lo, hi).select("date").distinct().withColumn("off", F.lit(True))
    days = date_spine_between(spark, lo, hi).select("date").join(holidays, "date", "left")
    days = days.select("date", (F.weekday("date").between(0, 4) & F.col("off").isNull()).cast("long").alias("works"))
    before = F.sum("works").over(Window.orderBy("date")) - F.col("works")
    days = days.select("date", "works", before.alias("before"))

    def side(name: str) -> DataFrame:
        return days.select(F.col("date").alias(f"{name}_date"), F.struct("works", "before").alias(name))

    def worked(name: str, ts: str):
        return F.col(name)["before"] * DAY_S + F.col(name)["works"] * second_of_day(ts)

    spans = tickets.withColumn("end", F.coalesce("closedatetime", F.lit(times.hi).cast("timestamp_ntz")))
    spans = spans.withColumns({"a_date": F.to_date("opendatetime"), "b_date": F.to_date("end")})
    spans = spans.join(side("a"), "a_date", "left").join(side("b"), "b_date", "left")
    working = F.when(F.col("end") >= F.col("opendatetime"), worked("b", "end") - worked("a", "opendatetime")).cast("long")
    return spans.withColumn("working_s", working).select(
        "ticketnum", "priority", F.col("closedatetime").isNull().alias("is_open"), "working_s",
        (F.col("working_s") > sla_limit_seconds(F.col("priority"))).alias("breached"),
    )


def product_repeat_contacts(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Per product, the share of closed tickets after which the customer opened another on it within ``days``.

    Openings and closings of a customer's tickets on a product stand in one order, latest first, so
    the next opening after a closing is the last one seen before it: one sort and no pairs.
    """
    t = Tables(spark, source_dir)
    tickets = t.tickets.select("ticketnum", "custnum", "opendatetime", "closedatetime")
    rows = t.ticket_products.select("ticketnum", "prodcode").distinct().join(tickets, "ticketnum")
    group = Window.partitionBy("prodcode", "custnum")
    opened = F.struct(F.col("opendatetime").alias("ts"), "ticketnum")
    # the opening after this one serves where a ticket's own opening follows its closing
    after = F.lag(opened).over(group.orderBy(F.desc("opendatetime"), F.desc("ticketnum")))
    rows = rows.select("*", F.struct(opened.alias("first"), after.alias("second")).alias("opening"))
    events = rows.select(
        "prodcode", "custnum", "ticketnum",
        F.inline(F.array(
            F.struct(F.col("opendatetime").alias("ts"), F.lit(1).alias("opens"), F.col("opening")),
            F.struct(F.col("closedatetime").alias("ts"), F.lit(0).alias("opens"), F.lit(None).alias("opening")),
        )),
    ).where(F.col("ts").isNotNull())
    # closings stand before openings of the same time, which therefore don't follow them
    latest_first = group.orderBy(F.desc("ts"), "opens", F.desc("ticketnum")).rowsBetween(Window.unboundedPreceding, 0)
    closed = events.withColumn("next", F.last("opening", ignorenulls=True).over(latest_first)).where("opens = 0")
    own = F.col("next.first.ticketnum") == F.col("ticketnum")
    follow = F.when(own, F.col("next.second.ts")).otherwise(F.col("next.first.ts"))
    # tickets without a customer have none in common
    soon = F.coalesce(F.col("custnum").isNotNull() & (follow <= F.col("ts") + F.make_dt_interval(F.lit(days))), F.lit(False))
    return closed.groupBy("prodcode").agg(F.count("*").alias("n_closed"), F.count_if(soon).alias("n_repeat")).withColumn(
        "repeat_share", F.col("n_repeat") / F.col("n_closed")
    )


def manufacturer_recall_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each manufacturer's recalls had come at every report date, over all campaigns reported by then.

    Each snapshot counts as the change from its campaign's last one. Changes are summed per date
    before the running sum, which so orders one row per manufacturer and date.
    """
    r = Tables(spark, source_dir).recall_campaigns
    r = r.select("manufacturer", "campaign", "report_date", "net_affected", "net_remaining").dropDuplicates(["manufacturer", "campaign", "report_date"])
    by_campaign = Window.partitionBy("manufacturer", "campaign").orderBy("report_date")
    sums = ["n_campaigns", "net_affected", "net_remaining"]
    changes = r.withColumn("n_campaigns", F.lit(1)).select(
        "manufacturer", "report_date", *[(F.col(c) - F.lag(c, 1, 0).over(by_campaign)).cast("long").alias(c) for c in sums]
    )
    per_date = changes.groupBy("manufacturer", "report_date").agg(*[F.sum(c).alias(c) for c in sums])
    so_far = Window.partitionBy("manufacturer").orderBy("report_date")
    total = per_date.select("manufacturer", "report_date", *[F.sum(c).over(so_far).alias(c) for c in sums])
    done = F.lit(100.0) * (F.col("net_affected") - F.col("net_remaining")) / F.col("net_affected")
    return total.withColumn("completion_rate", F.when(F.col("net_affected") != 0, done))


def recall_status_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when to when each recall campaign held each grade, to look up its status on any day.

    Successive reports of one grade form a period, which ends when the next one begins; the last is
    still running. Grades are compared in upper case; a missing one is a grade of its own.
    """
    r = Tables(spark, source_dir).recall_campaigns.select("campaign", "report_date", F.upper(F.trim("cat_code")).alias("grade"))
    r = r.dropDuplicates(["campaign", "report_date"])
    in_order = Window.partitionBy("campaign").orderBy("report_date")
    begins = (F.row_number().over(in_order) == 1) | ~F.col("grade").eqNullSafe(F.lag("grade").over(in_order))
    numbered = r.withColumn("begins", begins).withColumn("period", F.count_if("begins").over(in_order))
    periods = numbered.groupBy("campaign", "period", "grade").agg(F.min("report_date").alias("valid_from"), F.count("*").alias("n_reports"))
    until = F.lead("valid_from").over(Window.partitionBy("campaign").orderBy("period"))
    return periods.select("campaign", "grade", "valid_from", until.alias("valid_to"), "n_reports")


# Reference SQL (DuckDB dialect) over the tables registered as views by name.

REP_REASSIGNMENT_CHAINS_SQL = """
WITH a AS (
  SELECT ticketnum, repid, assigntime, coalesce(lead(assigntime) OVER w, closedatetime) AS stop,
         row_number() OVER w > 1 AND repid IS DISTINCT FROM lag(repid) OVER w AS changed
  FROM ticket_assignments JOIN tickets USING (ticketnum) WHERE closedatetime IS NULL OR assigntime < closedatetime
  WINDOW w AS (PARTITION BY ticketnum ORDER BY assigntime, ticketrepnum)),
g AS (SELECT ticketnum, repid, count(*) FILTER (WHERE changed) AS n, bool_or(stop IS NULL) AS holds_now,
             CAST(coalesce(sum(date_diff('second', assigntime, stop)), 0) AS BIGINT) AS held_s FROM a GROUP BY ALL)
SELECT ticketnum, repid, CAST(sum(n) OVER (PARTITION BY ticketnum) AS BIGINT) AS n_changes, held_s,
       printf('%02d:%02d:%02d', held_s // 3600, held_s // 60 % 60, held_s % 60) AS held, holds_now FROM g"""

PRODUCT_REPEAT_CONTACTS_SQL = """
WITH r AS (SELECT DISTINCT prodcode, ticketnum, custnum, opendatetime, closedatetime FROM ticket_products JOIN tickets USING (ticketnum)),
f AS (SELECT prodcode, EXISTS (FROM r o WHERE o.prodcode = c.prodcode AND o.custnum = c.custnum AND o.ticketnum <> c.ticketnum
        AND o.opendatetime > c.closedatetime AND o.opendatetime <= c.closedatetime + INTERVAL 7 DAY) AS again
      FROM r c WHERE closedatetime IS NOT NULL)
SELECT prodcode, count(*) AS n_closed, count(*) FILTER (WHERE again) AS n_repeat, n_repeat / n_closed AS repeat_share FROM f GROUP BY prodcode"""

MANUFACTURER_RECALL_PROGRESS_SQL = """
WITH r AS (SELECT DISTINCT manufacturer, campaign, report_date, net_affected, net_remaining FROM recall_campaigns),
d AS (SELECT DISTINCT manufacturer, report_date FROM r),
s AS (SELECT d.manufacturer, d.report_date, campaign, arg_max(net_affected, r.report_date) AS a, arg_max(net_remaining, r.report_date) AS m
      FROM d JOIN r ON r.manufacturer = d.manufacturer AND r.report_date <= d.report_date GROUP BY ALL)
SELECT manufacturer, report_date, count(*) AS n_campaigns, CAST(sum(a) AS BIGINT) AS net_affected, CAST(sum(m) AS BIGINT) AS net_remaining,
       CASE WHEN sum(a) <> 0 THEN 100.0::DOUBLE * (sum(a) - sum(m)) / sum(a) END AS completion_rate FROM s GROUP BY ALL"""

RECALL_STATUS_PERIODS_SQL = """
WITH r AS (SELECT DISTINCT campaign, report_date, upper(trim(cat_code)) AS grade FROM recall_campaigns),
p AS (SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY report_date)
              - row_number() OVER (PARTITION BY campaign, grade ORDER BY report_date) AS island FROM r),
g AS (SELECT campaign, grade, min(report_date) AS valid_from, count(*) AS n_reports FROM p GROUP BY campaign, grade, island)
SELECT campaign, grade, valid_from, lead(valid_from) OVER (PARTITION BY campaign ORDER BY valid_from) AS valid_to, n_reports FROM g"""
