"""Who held a ticket when it was commented on, and when its comments came in bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.durations import seconds_between
from ..operators.asof import state_at
from ..operators.ranking import ranked_rows, time_bucket
from ..operators.spread import PIECE, partitions_for
from ..sources.tables import Tables

# Width of the time pieces in which a ticket's comments are ordered.
HOUR = 3600


def dated_comments(t: Tables) -> DataFrame:
    """Comments with a time and an assignment, once each, with their assignment's ticket, rep and time."""
    comments = t.ticket_comments.select("commentnum", "ticketrepnum", "commentdatetime").where("commentdatetime IS NOT NULL")
    return comments.dropDuplicates(["commentnum"]).join(t.ticket_assignments, "ticketrepnum")


def rep_holding_at_comment(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every comment, who wrote it and who held the ticket then, to find comments written after a hand-over.

    The last assignment not later than the comment holds the ticket. ``after_handover`` marks comments
    whose ticket had meanwhile gone from their own assignment to another rep; unknown reps count as one.
    """
    t = Tables(spark, source_dir)
    comments = dated_comments(t).withColumn("ts", F.col("commentdatetime"))
    holds = t.ticket_assignments.where("ticketnum IS NOT NULL AND assigntime IS NOT NULL").withColumn("ts", F.col("assigntime"))
    found = state_at(comments, holds, "ticketnum", "ts", ["ticketrepnum"], "hold", HOUR)
    later = F.struct("hold.assigntime", "hold.ticketrepnum") > F.struct("assigntime", "ticketrepnum")
    gone = F.col("hold").isNotNull() & later & ~F.col("hold.repid").eqNullSafe(F.col("repid"))
    return found.select(
        "commentnum", "ticketnum", "commentdatetime", F.col("repid").alias("written_by"), F.col("hold.repid").alias("held_by"), gone.alias("after_handover")
    )


def busy_tickets(t: Tables) -> DataFrame:
    """Tickets with more than PIECE comments, ``busy`` being true; at most one for PIECE comments, so their list is small."""
    counts = t.ticket_comments.groupBy("ticketrepnum").agg(F.count("*").alias("_n"))
    per_ticket = t.ticket_assignments.join(counts, "ticketrepnum").groupBy("ticketnum").agg(F.sum("_n").alias("_n"))
    return per_ticket.where(F.col("_n") > PIECE).select("ticketnum", F.lit(True).alias("busy"))


def comment_storms(spark: SparkSession, source_dir: str, pause_s: int = 1800, least: int = 3) -> DataFrame:
    """Bursts of ``least`` comments or more on a ticket, with no pause above ``pause_s``, to find incidents that heated up.

    A time opens a burst if the ticket's time before it is too far back; every other time belongs to the
    last burst opened before it. Comments move to their ticket once. Only busy tickets are cut into pieces
    of time; the bursts of all others are whole where they are found, so those too small go no further.
    """
    t = Tables(spark, source_dir)
    dated = dated_comments(t).where("ticketnum IS NOT NULL").select("ticketnum", F.col("commentdatetime").alias("ts"), "repid")
    dated = dated.join(F.broadcast(busy_tickets(t)), "ticketnum", "left")
    dated = dated.withColumn("piece", F.when(F.col("busy"), time_bucket("ts", HOUR)).otherwise(F.lit(0).cast("long")))
    ranked = ranked_rows(dated, ["ticketnum"], "ts", "piece", partitions=partitions_for(t.ticket_comments))
    opens = F.col("_prev").isNull() | (seconds_between("_prev", "ts") > pause_s)
    bursts = state_at(ranked, F.when(opens, F.col("ts")), "ticketnum", "ts", [], "started", piece="piece")
    here = F.count("*").over(Window.partitionBy("ticketnum", "piece", "started"))
    bursts = bursts.withColumn("_here", here).where(F.col("busy") | (F.col("_here") >= least))
    per_rep = bursts.groupBy("ticketnum", "started", "repid").agg(F.max("ts").alias("ended"), F.count("*").alias("n"))
    whole = per_rep.groupBy("ticketnum", "started").agg(
        F.max("ended").alias("ended"), F.sum("n").alias("n_comments"), F.count("repid").alias("n_reps")
    )
    return whole.where(F.col("n_comments") >= least).select(
        "ticketnum", "started", "ended", seconds_between("started", "ended").alias("duration_s"), "n_comments", "n_reps"
    )


# Reference SQL (DuckDB dialect) over the tables registered as views by name.

_DATED_SQL = """
c AS (SELECT DISTINCT commentnum, ticketrepnum, commentdatetime AS ts FROM ticket_comments WHERE commentdatetime IS NOT NULL),
o AS (SELECT * FROM c JOIN ticket_assignments USING (ticketrepnum))"""

REP_HOLDING_AT_COMMENT_SQL = f"""
WITH {_DATED_SQL},
h AS (SELECT o.*, h.repid AS held_by, h.ticketrepnum AS held_num, h.assigntime AS held_at
      FROM o LEFT JOIN ticket_assignments h ON h.ticketnum = o.ticketnum AND h.assigntime <= o.ts
      QUALIFY row_number() OVER (PARTITION BY commentnum ORDER BY h.assigntime DESC NULLS LAST, h.ticketrepnum DESC) = 1)
SELECT commentnum, ticketnum, ts AS commentdatetime, repid AS written_by, held_by,
  held_num IS NOT NULL AND (held_at > assigntime OR held_at = assigntime AND held_num > ticketrepnum)
    AND held_by IS DISTINCT FROM repid AS after_handover FROM h"""

COMMENT_STORMS_SQL = f"""
WITH {_DATED_SQL},
s AS (SELECT *, coalesce(date_diff('second', lag(ts) OVER w, ts) > 1800, true) AS opens FROM o WINDOW w AS (PARTITION BY ticketnum ORDER BY ts)),
b AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ticketnum ORDER BY ts, opens DESC ROWS UNBOUNDED PRECEDING) AS burst FROM s)
SELECT ticketnum, min(ts) AS started, max(ts) AS ended, date_diff('second', min(ts), max(ts)) AS duration_s,
  count(*) AS n_comments, count(DISTINCT repid) AS n_reps FROM b GROUP BY ticketnum, burst HAVING count(*) >= 3"""
