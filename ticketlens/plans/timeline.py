"""Ticket activity timelines.

A ticket's history is spread over three tables: the ticket (opened, closed),
its assignments to reps, and the comments written under each assignment. The
timeline turns them into labelled milestone events, ranks the events of each
ticket by time (equal times share a rank) and reports, for every event, the
time since the previous distinct step and the time since opening.

One job covers every ticket. Ranking goes through the skew-safe
``distinct_ranks`` operator, so a standing ticket with a large share of all
comments is ranked in many small pieces rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.durations import days_style_sql, format_days, format_hours, hours_style_sql, seconds_between
from ..functions.text import short_text
from ..operators.ranking import ranked_rows, time_bucket
from ..operators.spread import PIECE, partitions_for, spread_join
from ..sources.storage import output_path, rebuild_table
from ..sources.tables import Tables

PLACEHOLDER_REP = "<rep>"
# Width of the time buckets used to rank one ticket's events in pieces: with
# whole-second times a piece holds at most 3,600 distinct times.
EVENT_BUCKET_SECONDS = 3600

TIMELINE_COLUMNS = [
    "ticketnum",
    "rnk",
    "event",
    "label",
    "ts",
    "elapsed_s",
    "elapsed",
    "elapsed_total_s",
    "elapsed_total",
]


def milestone_events(
    tickets: DataFrame,
    assignments: DataFrame,
    comments: DataFrame,
    opener: Column | None = None,
    assignee: Column | None = None,
    closer: Column | None = None,
    texts: bool = True,
) -> DataFrame:
    """Labelled events (ticketnum, event, label, ts, opendatetime, busy) of commented tickets.

    Tickets join assignments (ticketnum) and comments (ticketrepnum) inner, so
    only commented assignments and tickets having one take part. Each kind of
    event is built from its own source - opened and closed from the ticket,
    assigned from the commented assignment, comment from the comment - so no
    comment row is multiplied into four events. Events can still repeat
    (equal comments, assignments at one time); callers keep rows equal in
    (ticketnum, event, label, ts) once. ``busy`` is true for tickets with more
    than PIECE comments, and else NULL.

    The rep shown in labels defaults to a literal placeholder. ``opener`` and
    ``closer`` may be columns of ``tickets`` and ``assignee`` a column of
    ``assignments`` (a comment's rep is its assignment's rep).

    Without ``texts``, the labels of comments have short_text in their place: for
    results that count events and show no labels.
    """
    rep = F.lit(PLACEHOLDER_REP)
    t_cols = ["ticketnum", "opendatetime", "closedatetime"]
    t = tickets.select(
        *t_cols,
        (rep if opener is None else opener).alias("_opener"),
        (rep if closer is None else closer).alias("_closer"),
    )
    a = assignments.select("ticketrepnum", "ticketnum", "assigntime", (rep if assignee is None else assignee).alias("_rep"))
    text = F.col("commenttext") if texts else short_text("commenttext")
    c = comments.select("ticketrepnum", text.alias("commenttext"), "commentdatetime")
    tag = F.concat(F.lit("Ticket["), F.col("ticketnum").cast("string"), F.lit("] "))

    # assignments learn their ticket's opening first, so that comments move once
    # counted first: an assignment with very many comments then is one row a task
    a = a.join(t.select("ticketnum", "opendatetime"), "ticketnum")
    commented = a.join(c.groupBy("ticketrepnum").agg(F.count("*").alias("_n")), "ticketrepnum")
    # at most one such ticket for PIECE comments
    busy = commented.groupBy("ticketnum").agg(F.sum("_n").alias("_n")).where(F.col("_n") > PIECE)
    busy = F.broadcast(busy.select("ticketnum", F.lit(True).alias("busy")))
    live = t.join(commented.select("ticketnum"), "ticketnum", "left_semi")

    def shape(df: DataFrame, kind: str, label: Column, ts: str) -> DataFrame:
        return df.select("ticketnum", F.lit(kind).alias("event"), label.alias("label"), F.col(ts).alias("ts"), "opendatetime")

    return (
        shape(live, "opened", F.concat(tag, F.lit("Opened By: "), F.col("_opener")), "opendatetime")
        .unionByName(
            shape(
                commented,
                "assigned",
                F.concat(tag, F.lit("Assigned To: "), F.col("_rep")),
                "assigntime",
            )
        )
        .unionByName(
            shape(
                spread_join(c, a, "ticketrepnum"),
                "comment",
                F.concat(F.col("_rep"), F.lit(": "), F.col("commenttext")),
                "commentdatetime",
            )
        )
        .unionByName(
            shape(live.withColumnRenamed("closedatetime", "_closed"), "closed",
                  F.concat(tag, F.lit("Closed By: "), F.col("_closer")), "_closed")
        )
        .join(busy, "ticketnum", "left")
    )


def timeline_from_events(events: DataFrame, style: str = "days", partitions: int | None = None) -> DataFrame:
    """Deduplicate raw events, rank them per ticket and add elapsed times in seconds and as text.

    Deduplication and ranking share one partitioning by ticket, and for busy tickets by time bucket.
    ``style`` is that of the texts: ``days`` counts whole days apart, ``hours`` gives total hours.
    """
    spelled = {"days": format_days, "hours": format_hours}[style]
    bucket = F.when(F.col("busy"), time_bucket("ts", EVENT_BUCKET_SECONDS)).otherwise(F.lit(0).cast("long"))
    ranked = ranked_rows(events, ["ticketnum"], "ts", bucket, distinct=True, partitions=partitions)
    elapsed = seconds_between(F.col("_prev"), F.col("ts"))
    total = F.when(F.col("event") == "opened", F.lit(None).cast("long")).otherwise(
        seconds_between(F.col("opendatetime"), F.col("ts"))
    )
    return ranked.select(
        "ticketnum",
        F.col("_dense").cast("int").alias("rnk"),
        "event",
        "label",
        "ts",
        elapsed.alias("elapsed_s"),
        total.alias("elapsed_total_s"),
    ).select(
        *TIMELINE_COLUMNS[:6],
        spelled("elapsed_s").alias("elapsed"),
        "elapsed_total_s",
        spelled("elapsed_total_s").alias("elapsed_total"),
    )


def activity_timeline(tickets: DataFrame, assignments: DataFrame, comments: DataFrame, style: str = "days", texts: bool = True) -> DataFrame:
    """The timeline of every ticket that has a commented assignment; ``style`` as in timeline_from_events, ``texts`` as in milestone_events."""
    return timeline_from_events(milestone_events(tickets, assignments, comments, texts=texts), style, partitions_for(comments))


def ticket_activity_timeline(spark: SparkSession, source_dir: str, out_dir: str | None = None, style: str = "days") -> DataFrame:
    """Every ticket's activity timeline, written as a table (replaced on rerun) and returned."""
    t = Tables(spark, source_dir)
    result = activity_timeline(t.tickets, t.ticket_assignments, t.ticket_comments, style)
    return rebuild_table(result, output_path(spark, "ticket_activity_timeline", out_dir, source=source_dir))


def ticket_timeline_for_ticket(spark: SparkSession, source_dir: str, ticketnum: int = 2, style: str = "days") -> DataFrame:
    """One ticket's timeline, sorted by rank then label; ``style`` as in timeline_from_events.

    The ticket number filters the tickets and assignments scans (pushed into
    Parquet). The least and greatest of the ticket's assignment ids bound the
    comment scan, so Parquet statistics can skip row groups, however many
    assignments the ticket has. Comments are only reached through the ticket's
    own assignments, so no other ticket's rows influence the answer.
    """
    t = Tables(spark, source_dir)
    tickets = t.tickets.where(F.col("ticketnum") == F.lit(ticketnum))
    assignments = t.ticket_assignments.where(F.col("ticketnum") == F.lit(ticketnum))
    least, greatest = assignments.agg(F.min("ticketrepnum"), F.max("ticketrepnum")).first()
    comments = t.ticket_comments.where(F.col("ticketrepnum").between(F.lit(least), F.lit(greatest)))
    return activity_timeline(tickets, assignments, comments, style).orderBy("rnk", "label")


def ticket_milestone_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct labelled milestone events of all tickets, before ranking."""
    t = Tables(spark, source_dir)
    return (
        milestone_events(t.tickets, t.ticket_assignments, t.ticket_comments)
        .select("ticketnum", "event", "label", "ts")
        .distinct()
    )


def ticket_timeline_with_rep_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timeline whose labels name real reps instead of the placeholder.

    The ticket's first assignment (earliest time, then lowest number) is taken
    as the rep who opened it and its last assignment as the rep who closed it;
    assignment and comment rows name the assignment's own rep. A rep is shown
    as first and last name, or by id when the rep table lacks it, or as
    ``<unassigned>`` when the assignment has no rep.
    """
    t = Tables(spark, source_dir)
    reps = t.support_reps.select(
        "repid", F.concat_ws(" ", F.col("repfname"), F.col("replname")).alias("_repname")
    )
    a = t.ticket_assignments.join(reps, "repid", "left").withColumn(
        "_rep", F.coalesce(F.col("_repname"), F.col("repid"), F.lit("<unassigned>"))
    )
    ends = a.groupBy("ticketnum").agg(
        F.min(F.struct("assigntime", "ticketrepnum", "_rep"))["_rep"].alias("_opener"),
        F.max(F.struct("assigntime", "ticketrepnum", "_rep"))["_rep"].alias("_closer"),
    )
    tickets = t.tickets.join(ends, "ticketnum")
    events = milestone_events(
        tickets,
        a,
        t.ticket_comments,
        opener=F.col("_opener"),
        assignee=F.col("_rep"),
        closer=F.col("_closer"),
    )
    return timeline_from_events(events, partitions=partitions_for(t.ticket_comments))


def format_ticket_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each ticket stayed open, in seconds and in both report styles."""
    t = Tables(spark, source_dir).tickets
    s = seconds_between("opendatetime", "closedatetime")
    return t.select("ticketnum", s.alias("open_s")).select(
        "ticketnum", "open_s", format_days("open_s").alias("open_days"), format_hours("open_s").alias("open_hours")
    )


def _comment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    a = t.ticket_assignments.select("ticketrepnum", "ticketnum")
    c = t.ticket_comments.where(F.col("commentdatetime").isNotNull()).select("commentnum", "ticketrepnum", "commentdatetime")
    return spread_join(c, a, "ticketrepnum").select("commentnum", "ticketnum", "commentdatetime")


def comment_gap_to_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds since the previous distinct comment time on the same ticket (NULL for the first)."""
    c = _comment_times(spark, source_dir)
    bucket = time_bucket("commentdatetime", EVENT_BUCKET_SECONDS)
    r = ranked_rows(c, ["ticketnum"], "commentdatetime", bucket, distinct=True)
    return r.select(
        "commentnum",
        "ticketnum",
        "commentdatetime",
        seconds_between(F.col("_prev"), F.col("commentdatetime")).alias("gap_s"),
    )


def comment_gap_to_next(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds until the next distinct comment time on the same ticket (NULL for the last)."""
    c = _comment_times(spark, source_dir)
    bucket = time_bucket("commentdatetime", EVENT_BUCKET_SECONDS)
    r = ranked_rows(c, ["ticketnum"], "commentdatetime", bucket, distinct=True)
    return r.select(
        "commentnum",
        "ticketnum",
        "commentdatetime",
        seconds_between(F.col("commentdatetime"), F.col("_next")).alias("gap_s"),
    )


def ticket_step_dense_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free rank of each assignment's time within its ticket, latest first.

    Ranked in (ticket, day) pieces like the timeline, so a ticket with very
    many assignments is still split over tasks; the newest-first rank is the
    ticket's distinct-time count minus the ascending rank, plus one.
    """
    a = Tables(spark, source_dir).ticket_assignments.select("ticketrepnum", "ticketnum", "assigntime")
    r = ranked_rows(a, ["ticketnum"], "assigntime", time_bucket("assigntime", EVENT_BUCKET_SECONDS))
    return r.select(
        "ticketrepnum",
        "ticketnum",
        "assigntime",
        (F.col("_total") - F.col("_dense") + 1).cast("int").alias("rnk"),
    )


def product_comment_timeline_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per known product and linked ticket: timeline events, time to first comment, time open.

    The timeline is summarised per ticket first, so the product links join a
    one-row-per-ticket table rather than every event. No labels are shown, so
    long comments need not move with their texts.
    """
    t = Tables(spark, source_dir)
    tl = activity_timeline(t.tickets, t.ticket_assignments, t.ticket_comments, texts=False)
    per_ticket = tl.groupBy("ticketnum").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min(F.when(F.col("event") == "comment", F.col("elapsed_total_s"))).alias("first_comment_s"),
        F.max(F.when(F.col("event") == "closed", F.col("elapsed_total_s"))).alias("closed_s"),
    )
    links = (
        t.ticket_products.select("prodcode", "ticketnum")
        .distinct()
        .join(t.products.select("prodcode").distinct(), "prodcode", "left_semi")
    )
    return links.join(per_ticket, "ticketnum").select(
        "prodcode",
        "ticketnum",
        F.col("n_events").cast("long").alias("n_events"),
        "first_comment_s",
        "closed_s",
    )


# Reference SQL (DuckDB dialect) over the tables registered as views by name.

_HISTORY_SQL = """
h AS (
  SELECT t.ticketnum, t.opendatetime, t.closedatetime, a.assigntime, c.commenttext, c.commentdatetime
  FROM ticket_comments c JOIN ticket_assignments a USING (ticketrepnum) JOIN tickets t USING (ticketnum)
),
e AS (
  SELECT DISTINCT ticketnum, event, label, ts, opendatetime FROM (
    SELECT ticketnum, 'opened' AS event, 'Ticket[' || CAST(ticketnum AS VARCHAR) || '] Opened By: <rep>' AS label,
           opendatetime AS ts, opendatetime FROM h
    UNION ALL SELECT ticketnum, 'assigned', 'Ticket[' || CAST(ticketnum AS VARCHAR) || '] Assigned To: <rep>',
           assigntime, opendatetime FROM h
    UNION ALL SELECT ticketnum, 'comment', '<rep>: ' || commenttext, commentdatetime, opendatetime FROM h
    UNION ALL SELECT ticketnum, 'closed', 'Ticket[' || CAST(ticketnum AS VARCHAR) || '] Closed By: <rep>',
           closedatetime, opendatetime FROM h
  ) x
)"""

TICKET_MILESTONE_EVENTS_SQL = "WITH " + _HISTORY_SQL + "\nSELECT ticketnum, event, label, ts FROM e"

TICKET_ACTIVITY_TIMELINE_SQL = (
    "WITH "
    + _HISTORY_SQL
    + """,
r AS (SELECT *, dense_rank() OVER (PARTITION BY ticketnum ORDER BY ts ASC NULLS FIRST) AS rnk FROM e),
p AS (SELECT *, max(ts) OVER (PARTITION BY ticketnum ORDER BY rnk RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS prev_ts
      FROM r),
d AS (
  SELECT ticketnum, CAST(rnk AS INTEGER) AS rnk, event, label, ts,
         date_diff('second', prev_ts, ts) AS elapsed_s,
         CASE WHEN event = 'opened' THEN NULL ELSE date_diff('second', opendatetime, ts) END AS elapsed_total_s
  FROM p
)
SELECT ticketnum, rnk, event, label, ts, elapsed_s, """
    + days_style_sql("elapsed_s")
    + """ AS elapsed, elapsed_total_s, """
    + days_style_sql("elapsed_total_s")
    + """ AS elapsed_total FROM d"""
)

TICKET_TIMELINE_FOR_TICKET_SQL = (
    "SELECT * FROM (" + TICKET_ACTIVITY_TIMELINE_SQL + ") q WHERE ticketnum = 2 ORDER BY rnk, label"
)

FORMAT_TICKET_DURATIONS_SQL = (
    "SELECT ticketnum, open_s, "
    + days_style_sql("open_s")
    + " AS open_days, "
    + hours_style_sql("open_s")
    + " AS open_hours FROM (SELECT ticketnum, date_diff('second', opendatetime, closedatetime) AS open_s FROM tickets) t"
)

_COMMENT_TIMES_SQL = """
c AS (
  SELECT DISTINCT c.commentnum, a.ticketnum, c.commentdatetime, c.commenttext, c.ticketrepnum
  FROM ticket_comments c JOIN ticket_assignments a USING (ticketrepnum)
  WHERE c.commentdatetime IS NOT NULL
)"""

COMMENT_GAP_TO_PREVIOUS_SQL = (
    "WITH "
    + _COMMENT_TIMES_SQL
    + """
SELECT c.commentnum, c.ticketnum, c.commentdatetime,
       date_diff('second', (SELECT max(c2.commentdatetime) FROM c c2
                            WHERE c2.ticketnum = c.ticketnum AND c2.commentdatetime < c.commentdatetime),
                 c.commentdatetime) AS gap_s
FROM c"""
)

COMMENT_GAP_TO_NEXT_SQL = (
    "WITH "
    + _COMMENT_TIMES_SQL
    + """
SELECT c.commentnum, c.ticketnum, c.commentdatetime,
       date_diff('second', c.commentdatetime,
                 (SELECT min(c2.commentdatetime) FROM c c2
                  WHERE c2.ticketnum = c.ticketnum AND c2.commentdatetime > c.commentdatetime)) AS gap_s
FROM c"""
)

TICKET_STEP_DENSE_RANK_SQL = """
SELECT ticketrepnum, ticketnum, assigntime,
       CAST(dense_rank() OVER (PARTITION BY ticketnum ORDER BY assigntime DESC) AS INTEGER) AS rnk
FROM ticket_assignments"""

PRODUCT_COMMENT_TIMELINE_REPORT_SQL = (
    "WITH tl AS ("
    + TICKET_ACTIVITY_TIMELINE_SQL
    + """),
per AS (
  SELECT ticketnum, count(*) AS n_events,
         min(CASE WHEN event = 'comment' THEN elapsed_total_s END) AS first_comment_s,
         max(CASE WHEN event = 'closed' THEN elapsed_total_s END) AS closed_s
  FROM tl GROUP BY ticketnum
),
links AS (SELECT DISTINCT prodcode, ticketnum FROM ticket_products WHERE prodcode IN (SELECT prodcode FROM products))
SELECT l.prodcode, l.ticketnum, p.n_events, p.first_comment_s, p.closed_s FROM links l JOIN per p USING (ticketnum)"""
)
