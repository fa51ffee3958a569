"""The recorded ticket timeline, rebuilt from one ticket, four assignments and five comments."""

import datetime as dt

from pyspark.sql import functions as F

from ticketlens.functions.durations import format_hours
from ticketlens.operators import spread
from ticketlens.plans import timeline
from ticketlens.plans.timeline import activity_timeline, milestone_events
from ticketlens.sources.tables import SCHEMAS


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def frames(spark, tickets, assignments, comments):
    return (
        spark.createDataFrame(tickets, SCHEMAS["tickets"]),
        spark.createDataFrame(assignments, SCHEMAS["ticket_assignments"]),
        spark.createDataFrame(comments, SCHEMAS["ticket_comments"]),
    )


def golden_input(spark):
    tickets = [(2, 7, "C", "HIGH", "d", "r", ts("2015-04-16 16:16:59"), ts("2015-05-12 11:49:22"))]
    assignments = [
        (21, 2, "REP00001", ts("2015-04-16 16:16:59")),
        (22, 2, "REP00002", ts("2015-04-18 13:15:10")),
        (23, 2, "REP00003", ts("2015-04-18 16:16:22")),
        (24, 2, "REP00004", ts("2015-04-19 09:07:38")),
    ]
    comments = [
        (1, 21, "first look", ts("2015-04-17 08:09:21")),
        (2, 21, "asked for logs", ts("2015-04-18 13:06:42")),
        (3, 22, "escalated", ts("2015-04-18 13:23:09")),
        (4, 23, "patched", ts("2015-04-18 16:55:09")),
        (5, 24, "confirmed fixed", ts("2015-05-12 10:42:14")),
    ]
    return frames(spark, tickets, assignments, comments)


EXPECTED = [
    (1, "opened", "2015-04-16 16:16:59", None, None, None),
    (1, "assigned", "2015-04-16 16:16:59", None, None, "00:00:00"),
    (2, "comment", "2015-04-17 08:09:21", "15:52:22", "15:52:22", "15:52:22"),
    (3, "comment", "2015-04-18 13:06:42", "1 day, 04:57:21", "28:57:21", "1 day, 20:49:43"),
    (4, "assigned", "2015-04-18 13:15:10", "00:08:28", "00:08:28", "1 day, 20:58:11"),
    (5, "comment", "2015-04-18 13:23:09", "00:07:59", "00:07:59", "1 day, 21:06:10"),
    (6, "assigned", "2015-04-18 16:16:22", "02:53:13", "02:53:13", "1 day, 23:59:23"),
    (7, "comment", "2015-04-18 16:55:09", "00:38:47", "00:38:47", "2 days, 00:38:10"),
    (8, "assigned", "2015-04-19 09:07:38", "16:12:29", "16:12:29", "2 days, 16:50:39"),
    (9, "comment", "2015-05-12 10:42:14", "23 days, 01:34:36", "553:34:36", "25 days, 18:25:15"),
    (10, "closed", "2015-05-12 11:49:22", "01:07:08", "01:07:08", "25 days, 19:32:23"),
]


def test_recorded_timeline(spark):
    tl = activity_timeline(*golden_input(spark)).withColumn("elapsed_hours", format_hours("elapsed_s"))
    rows = tl.orderBy("rnk", "event").collect()
    got = sorted(
        (r.rnk, r.event, r.ts.strftime("%Y-%m-%d %H:%M:%S"), r.elapsed, r.elapsed_hours, r.elapsed_total) for r in rows
    )
    assert got == sorted(EXPECTED)
    labels = {r.event: r.label for r in rows}
    assert labels["opened"] == "Ticket[2] Opened By: <rep>"
    assert labels["closed"] == "Ticket[2] Closed By: <rep>"
    assert {r.label for r in rows if r.event == "comment"} >= {"<rep>: first look", "<rep>: confirmed fixed"}


def test_unclosed_ticket_tie_and_day_boundaries(spark):
    t0 = ts("2020-01-01 00:00:00")
    tickets = [(5, 1, "O", "LOW", None, None, t0, None), (6, 1, "C", "LOW", None, None, t0, t0)]
    assignments = [(51, 5, "R", t0), (52, 5, "R", t0 + dt.timedelta(seconds=86399)), (61, 6, "R", t0), (62, 6, "R", t0)]
    comments = [
        (1, 51, "a", t0 + dt.timedelta(seconds=86399)),
        (2, 51, "b", t0 + dt.timedelta(seconds=86399)),
        (3, 51, "c", t0 + dt.timedelta(seconds=86399 + 86400)),
        (4, 51, "d", t0 + dt.timedelta(days=40, seconds=86399)),
        (5, 51, None, None),
        (6, 51, "d", t0 + dt.timedelta(days=40, seconds=86399)),
    ]
    tl = activity_timeline(*frames(spark, tickets, assignments, comments)).where("ticketnum = 5")
    rows = {(r.rnk, r.event, r.label): r for r in tl.collect()}
    closed = [r for r in rows.values() if r.event == "closed"]
    assert len(closed) == 1 and closed[0].ts is None and closed[0].rnk == 1 and closed[0].elapsed_s is None
    # Assignment 52 has no comment, so only the opening-second assignment appears.
    assert sorted(r.ts for r in rows.values() if r.event == "assigned") == [t0]
    # Two comments tied at 86,399 s share a rank and an elapsed time.
    tied = [r for r in rows.values() if r.ts == t0 + dt.timedelta(seconds=86399)]
    assert len({r.rnk for r in tied}) == 1 and {r.elapsed for r in tied} == {"23:59:59"}
    later = [r for r in rows.values() if r.label == "<rep>: c"][0]
    assert later.elapsed == "1 day, 00:00:00" and later.elapsed_total == "1 day, 23:59:59"
    last = [r for r in rows.values() if r.label == "<rep>: d"]
    assert len(last) == 1 and last[0].elapsed == "39 days, 00:00:00"
    # A comment without text or time keeps a NULL label and time; it ties with the NULL closing rank.
    assert any(r.label is None and r.ts is None and r.rnk == 1 for r in rows.values())


def test_negative_and_null_durations(spark):
    from ticketlens.functions.durations import format_days

    df = spark.createDataFrame([(-90061,), (86400,), (86399,), (None,)], "s long")
    got = {r.s: (r.d, r.h) for r in df.select("s", format_days("s").alias("d"), format_hours("s").alias("h")).collect()}
    assert got[-90061] == ("-1 day, 01:01:01", "-25:01:01")
    assert got[86400] == ("1 day, 00:00:00", "24:00:00")
    assert got[86399] == ("23:59:59", "23:59:59")
    assert got[None] == (None, None)


def test_one_ticket_does_not_depend_on_others(spark):
    t, a, c = golden_input(spark)
    other_t = spark.createDataFrame(
        [(3, 7, "O", "LOW", None, None, ts("2015-04-16 16:16:59"), None)], SCHEMAS["tickets"]
    )
    alone = activity_timeline(t, a, c).collect()
    with_other = activity_timeline(t.unionByName(other_t), a, c).where(F.col("ticketnum") == 2).collect()
    assert sorted(map(tuple, alone)) == sorted(map(tuple, with_other))


def test_spans_do_not_depend_on_the_session_time_zone(spark):
    # A ticket open across the spring daylight-saving change in New York.
    tickets = [(9, 1, "C", "LOW", None, None, ts("2021-03-13 12:00:00"), ts("2021-03-15 12:00:00"))]
    assignments = [(91, 9, "R", ts("2021-03-13 12:00:00"))]
    comments = [(1, 91, "x", ts("2021-03-14 12:00:00"))]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        tl = activity_timeline(*frames(spark, tickets, assignments, comments))
        got = {r.event: r.elapsed_total_s for r in tl.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {"opened": None, "assigned": 0, "comment": 86400, "closed": 172800}


def _days_text(s):
    if s is None:
        return None
    a = abs(s)
    d, r = divmod(a, 86400)
    hms = f"{r // 3600:02d}:{r // 60 % 60:02d}:{r % 60:02d}"
    body = hms if d == 0 else (f"1 day, {hms}" if d == 1 else f"{d} days, {hms}")
    return ("-" if s < 0 else "") + body


def _hours_text(s):
    if s is None:
        return None
    a = abs(s)
    return ("-" if s < 0 else "") + f"{a // 3600:02d}:{a // 60 % 60:02d}:{a % 60:02d}"


def test_duration_formats_match_a_plain_implementation(spark):
    import random

    from ticketlens.functions.durations import format_days

    rnd = random.Random(11)
    values = [0, 1, 59, 60, 3599, 3600, 86399, 86400, 86401, 172799, 172800, -1, -86400, 10**9, -(10**9), None]
    values += [rnd.randint(-(10**8), 10**8) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "s long")
    got = df.select("s", format_days("s").alias("d"), format_hours("s").alias("h")).collect()
    assert all(r.d == _days_text(r.s) and r.h == _hours_text(r.s) for r in got)


def test_a_frequent_assignment_goes_to_several_tasks(spark, monkeypatch):
    # made-up tickets: nearly all comments belong to one assignment
    monkeypatch.setattr(spread, "PIECE", 50)
    for key, value in (("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.coalescePartitions.enabled", "false")):
        spark.conf.set(key, value)
    try:
        day = F.lit("2024-01-01").cast("timestamp_ntz")
        tickets = spark.range(3).select(F.col("id").alias("ticketnum"), day.alias("opendatetime"), day.alias("closedatetime"))
        assignments = spark.range(3).select(F.col("id").alias("ticketrepnum"), F.col("id").alias("ticketnum"), day.alias("assigntime"))
        comments = spark.range(1000).select((F.col("id") % 500 == 0).cast("long").alias("ticketrepnum"), F.col("id").cast("string").alias("commenttext"), day.alias("commentdatetime"))
        found = milestone_events(tickets, assignments, comments).where("event = 'comment'").select("ticketnum", "label", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.ticketnum, r.label) for r in found) == sorted((int(i % 500 == 0), f"<rep>: {i}") for i in range(1000))
    assert len({r.task for r in found if r.ticketnum == 0}) > 3


def _busy_and_quiet(spark):
    """Made-up tickets with an event every half hour or so; ticket 0 has most comments."""
    day = F.lit("2024-01-01").cast("timestamp_ntz")
    tickets = spark.range(4).select(F.col("id").alias("ticketnum"), day.alias("opendatetime"), F.lit(None).cast("timestamp_ntz").alias("closedatetime"))
    assignments = spark.range(4).select(F.col("id").alias("ticketrepnum"), F.col("id").alias("ticketnum"), day.alias("assigntime"))
    when = F.expr("TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(0, 0, int(id DIV 2) * 31)")
    comments = spark.range(1000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 4).otherwise(0).alias("ticketrepnum"), F.col("id").cast("string").alias("commenttext"), when.alias("commentdatetime"))
    return tickets, assignments, comments


def _tasks_of_tickets(spark, frames):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = timeline.activity_timeline(*frames).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = {}
    for r in rows:
        tasks.setdefault(r.ticketnum, set()).add(r.task)
    return rows, tasks


def test_only_busy_tickets_are_ranked_in_pieces(spark, monkeypatch):
    frames = _busy_and_quiet(spark)
    whole, tasks = _tasks_of_tickets(spark, frames)
    assert all(len(t) == 1 for t in tasks.values())
    monkeypatch.setattr(timeline, "PIECE", 500)
    pieces, tasks = _tasks_of_tickets(spark, frames)
    assert len(tasks.pop(0)) > 3 and all(len(t) == 1 for t in tasks.values())
    assert sorted(map(str, (r[:-1] for r in pieces))) == sorted(map(str, (r[:-1] for r in whole)))
    steps = sorted({(r.rnk, r.ts, r.elapsed_s) for r in whole if r.ticketnum == 0 and r.ts is not None})
    assert [s[2] for s in steps[1:]] == [(b[1] - a[1]).total_seconds() for a, b in zip(steps, steps[1:])]


def test_tasks_of_a_timeline_grow_in_number_with_the_comments(spark, monkeypatch):
    monkeypatch.setattr(spread, "PIECE", 20)
    monkeypatch.setattr(timeline, "PIECE", 20)
    _, tasks = _tasks_of_tickets(spark, _busy_and_quiet(spark))
    assert len(set().union(*tasks.values())) > int(spark.conf.get("spark.sql.shuffle.partitions"))
