"""Values that the tables allow but rarely hold. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ticketlens.functions import crypto, text
from ticketlens.plans import comment_store, comments, pairs, searches, timeline
from ticketlens.sources.tables import SCHEMAS


def write(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def column(spark, value, expression):
    return spark.createDataFrame([(value,)], "v string").select(expression(F.col("v"))).first()[0]


def test_uuid_text_of_null_is_null(spark):
    assert column(spark, None, lambda v: crypto.uuid_text(crypto.uuid_binary(v))) is None
    plain = "0123456789abcdef0123456789abcdef"
    assert column(spark, plain, lambda v: crypto.uuid_text(crypto.uuid_binary(v))) == "01234567-89ab-cdef-0123-456789abcdef"


@pytest.mark.parametrize("value, clock", [("3:24 P.M.", "3:24 PM"), ("3:24 PM\n", None), ("6:46", None), (None, None)])
def test_clock_text_ends_with_its_marker(spark, value, clock):
    assert column(spark, value, text.normalize_clock) == clock


def test_dollar_is_the_true_end(spark, out_dir):
    opened = dt.datetime(2024, 1, 1)
    rows = [(i, 1, "O", "HIGH", d, None, opened, None) for i, d in enumerate(["reset password", "reset password\n", "cost: 5$", None])]
    write(spark, out_dir, "tickets", rows)
    found = lambda regex, **o: sorted(r.ticketnum for r in searches.ticket_regex_search(spark, out_dir, regex, **o).collect())
    assert found("password$") == [0]
    assert found("password$", negate=True) == [1, 2]
    assert found(r"5\$") == found("5[$]$") == [2]


def test_merge_keeps_rows_without_success_markers(spark, out_dir):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        batch = lambda a, b, t: spark.createDataFrame([(i, 1, t, None) for i in range(a, b)], SCHEMAS["ticket_comments"])
        path = os.path.join(out_dir, "comments")
        merged = comment_store.upsert_comment_batches(spark, [batch(0, 50, "old"), batch(40, 90, "new"), batch(40, 90, "new")], path)
        assert sorted((r.commentnum, r.commenttext) for r in merged.collect()) == [(i, "old" if i < 40 else "new") for i in range(90)]
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_backslash_in_a_domain_is_text(spark, out_dir):
    domains = ["a\\b.org", "a\\b.org", "x.org", "_.org", None]
    write(spark, out_dir, "customers", [(i, "Name", None, d and f"me@{d}", None, None) for i, d in enumerate(domains)])
    assert sorted(r.a_custnum for r in pairs.adjacent_domain_pairs(spark, out_dir).collect()) == [0, 2]


@pytest.mark.parametrize("busy", [100_000, 3])
def test_bursts_of_busy_and_quiet_tickets(spark, out_dir, monkeypatch, busy):
    """Bursts over the hour, ties, unknown reps, comments without a time or an assignment, and repeated comments."""
    monkeypatch.setattr(comments, "PIECE", busy)
    at = lambda minutes: None if minutes is None else dt.datetime(2024, 1, 1, 9) + dt.timedelta(minutes=minutes)
    write(spark, out_dir, "ticket_assignments", [(1, 1, "a", at(0)), (2, 1, None, at(0)), (3, 2, "b", at(0)), (4, None, "c", at(0))])
    written = [(1, 50), (2, 55), (1, 70), (1, 100), (2, 131), (1, 131), (1, 131), (1, 161), (3, 10), (3, 10), (3, 40), (3, 71), (1, None), (4, 5), (4, 5), (4, 5), (9, 5)]
    rows = [(i, rep, None, at(minutes)) for i, (rep, minutes) in enumerate(written)]
    write(spark, out_dir, "ticket_comments", rows + rows[:9])
    found = lambda **o: sorted(tuple(r) for r in comments.comment_storms(spark, out_dir, **o).collect())
    first, second, third = (1, at(50), at(100), 3000, 4, 1), (1, at(131), at(161), 1800, 4, 1), (2, at(10), at(40), 1800, 3, 1)
    assert found() == [first, second, third]
    assert found(least=1) == [first, second, third, (2, at(71), at(71), 0, 1, 1)]
    assert found(least=5) == []


def test_short_text_tells_texts_apart(spark):
    long = ["x" * 44, "x" * 43 + "y", "é" * 22, "x" * 10_000]
    digests = [column(spark, v, text.short_text) for v in long]
    assert {len(d) for d in digests} == {44} and len({*digests}) == 4
    assert [column(spark, v, text.short_text) for v in ("x" * 43, "", None)] == ["x" * 43, "", None]
    assert column(spark, digests[0], text.short_text) not in digests


def test_product_report_counts_different_comments(spark, out_dir):
    """Copies count once, over all assignments of a ticket; long texts that end differently and comments without a text or time count too."""
    at = lambda hour: None if hour is None else dt.datetime(2024, 1, 1, hour)
    write(spark, out_dir, "products", [("P", "Product")])
    write(spark, out_dir, "ticket_products", [(1, "P"), (1, "P"), (2, "P"), (2, "Q"), (3, "P")])
    write(spark, out_dir, "tickets", [(i, 1, "C", "HIGH", None, None, at(1), at(9)) for i in (1, 2, 3)])
    write(spark, out_dir, "ticket_assignments", [(1, 1, "a", at(2)), (2, 1, "b", at(3)), (3, 2, "a", at(2)), (4, None, "a", at(2))])
    long = "the printer on the second floor is out of paper again "
    written = [(1, long + "1", 5), (1, long + "2", 5), (1, long + "2", 5), (2, long + "2", 5), (2, long + "2", 6), (1, None, 4), (1, None, 4), (2, "short", None), (3, "short", None), (4, long, 5)]
    write(spark, out_dir, "ticket_comments", [(i, rep, said, at(hour)) for i, (rep, said, hour) in enumerate(written)])
    found = sorted(tuple(r) for r in timeline.product_comment_timeline_report(spark, out_dir).collect())
    assert found == [("P", 1, 9, 10800, 28800), ("P", 2, 4, None, 28800)]
