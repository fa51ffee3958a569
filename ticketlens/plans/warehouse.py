"""The service desk's fact table, ready for reporting beside its date table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.durations import seconds_between
from ..operators.maintenance import check_foreign_key
from ..sources.storage import output_path, rebuild_table
from ..sources.tables import Tables
from .calendar import date_dimension
from .reports import sla_limit_seconds


def comments_per_assignment(comments: DataFrame) -> DataFrame:
    """(ticketrepnum, n_comments, first_comment); comments delivered again count once."""
    once = comments.groupBy("ticketrepnum", "commentnum").agg(F.min("commentdatetime").alias("ts"))
    return once.groupBy("ticketrepnum").agg(F.count("*").alias("n_comments"), F.min("ts").alias("first_comment"))


def ticket_facts(tickets: DataFrame, assignments: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per ticket: its dates, hand-overs, comments, first response and SLA outcome.

    Comments are counted per assignment and assignments per rep before they meet their ticket, so a
    ticket with very many of either reaches the join as one row.
    """
    held = assignments.select("ticketnum", "ticketrepnum", "repid").join(comments_per_assignment(comments), "ticketrepnum", "left")
    per_rep = held.groupBy("ticketnum", "repid").agg(
        F.count("*").alias("n_assignments"), F.sum("n_comments").alias("n_comments"), F.min("first_comment").alias("first_comment")
    )
    work = per_rep.groupBy("ticketnum").agg(
        F.sum("n_assignments").alias("n_assignments"),
        F.count("repid").alias("n_reps"),
        F.sum("n_comments").alias("n_comments"),
        F.min("first_comment").alias("first_comment"),
    )
    facts = tickets.select("ticketnum", "custnum", "priority", "opendatetime", "closedatetime").join(work, "ticketnum", "left")
    open_s = seconds_between("opendatetime", "closedatetime")
    return facts.select(
        "ticketnum",
        "custnum",
        F.upper(F.trim("priority")).alias("priority"),
        F.to_date("opendatetime").alias("opened_on"),
        F.to_date("closedatetime").alias("closed_on"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_assignments", "n_reps", "n_comments")],
        seconds_between("opendatetime", "first_comment").alias("first_comment_s"),
        open_s.alias("open_s"),
        F.coalesce(open_s > sla_limit_seconds(F.col("priority")), F.lit(False)).alias("sla_breached"),
    )


def build_ticket_fact(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ticket fact table and a date table covering all openings and closings.

    The facts are first written beside the old table. Only when each of their date keys is found in the
    written date table do they replace it.
    """
    t = Tables(spark, source_dir)
    opened, closed = F.to_date("opendatetime"), F.to_date("closedatetime")
    lo, hi = t.tickets.agg(F.least(F.min(opened), F.min(closed)), F.greatest(F.max(opened), F.max(closed))).first()
    dates = rebuild_table(date_dimension(spark, lo, hi), output_path(spark, "ticket_fact_dates", out_dir, source=source_dir))

    facts = ticket_facts(t.tickets, t.ticket_assignments, t.ticket_comments)
    keys = {name: (F.date_diff(F.col(day), F.lit(lo)) + 1).cast("long") for name, day in (("open_date_id", "opened_on"), ("close_date_id", "closed_on"))}
    facts = facts.select("ticketnum", "custnum", "priority", *[k.alias(n) for n, k in keys.items()], *facts.columns[5:])
    staged = rebuild_table(facts, output_path(spark, "ticket_fact_staged", out_dir, source=source_dir))
    for key in keys:
        if not check_foreign_key(staged, dates, key, "dateID").isEmpty():
            raise ValueError(f"{key} missing from the date table; the fact table was not replaced")
    return rebuild_table(staged, output_path(spark, "ticket_fact", out_dir, source=source_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views by name.

BUILD_TICKET_FACT_SQL = """
WITH lo AS (SELECT least(min(opendatetime), min(closedatetime))::DATE AS d FROM tickets),
c AS (SELECT ticketnum, count(DISTINCT commentnum) AS n, min(commentdatetime) AS first_ts
      FROM ticket_assignments JOIN ticket_comments USING (ticketrepnum) GROUP BY ticketnum),
a AS (SELECT ticketnum, count(*) AS n, count(DISTINCT repid) AS reps FROM ticket_assignments GROUP BY ticketnum)
SELECT t.ticketnum, custnum, upper(trim(priority)) AS priority,
  opendatetime::DATE - lo.d + 1 AS open_date_id, closedatetime::DATE - lo.d + 1 AS close_date_id,
  coalesce(a.n, 0) AS n_assignments, coalesce(reps, 0) AS n_reps, coalesce(c.n, 0) AS n_comments,
  date_diff('second', opendatetime, first_ts) AS first_comment_s, date_diff('second', opendatetime, closedatetime) AS open_s,
  coalesce(date_diff('second', opendatetime, closedatetime) >
    3600 * CASE upper(trim(priority)) WHEN 'HIGH' THEN 8 WHEN 'MED' THEN 24 WHEN 'LOW' THEN 48 END, false) AS sla_breached
FROM tickets t CROSS JOIN lo LEFT JOIN a USING (ticketnum) LEFT JOIN c USING (ticketnum)"""
