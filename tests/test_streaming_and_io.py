"""Streaming jobs resumed across stops, comment merges, CSV loading and report export."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketlens.plans.comment_store import COMMENT_COLUMNS, merge_by_key, read_store, upsert_comment_batches
from ticketlens.plans.complaints import sanitize
from ticketlens.plans.timeline import activity_timeline
from ticketlens.sources.files import load_csv, write_csv
from ticketlens.sources.tables import SCHEMAS, read_table
from ticketlens.streaming import hourly_comment_count_stream, sanitize_complaint_stream, timeline_stream


def _split(df, parts):
    """Write ``df`` as ``parts`` files, each a separate arrival, and return their paths in order."""
    staged = os.path.join(tempfile.mkdtemp(prefix="run-"), "staged")
    df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).write.partitionBy("_part").parquet(staged)
    paths = []
    for i in range(parts):
        d = os.path.join(staged, f"_part={i}")
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                paths.append(os.path.join(d, name))
    return paths


def _arrive(paths, folder):
    for p in paths:
        os.link(p, os.path.join(folder, f"{len(os.listdir(folder)):05d}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_complaint_stream_drops_exact_redeliveries(spark, sf, out_dir):
    raw = read_table(spark, sf, "complaints_import")
    files = _split(raw.unionByName(raw.limit(20)), 3)
    landing = tempfile.mkdtemp(prefix="run-")
    _arrive(files[:1], landing)
    sanitize_complaint_stream(spark, landing, out_dir=out_dir)
    _arrive(files[1:], landing)
    got = sanitize_complaint_stream(spark, landing, out_dir=out_dir)
    assert _rows(got) == _rows(sanitize(raw.distinct()))


def test_hourly_counts_with_late_and_repeated_comments(spark, sf, out_dir):
    comments = read_table(spark, sf, "ticket_comments")
    files = _split(comments.unionByName(comments.limit(30)), 4)
    landing = tempfile.mkdtemp(prefix="run-")
    for f in files:
        _arrive([f], landing)
        got = hourly_comment_count_stream(spark, landing, out_dir=out_dir)
    want = (
        comments.dropDuplicates(["commentnum"])
        .where("commentdatetime IS NOT NULL")
        .groupBy(F.date_trunc("hour", "commentdatetime").cast("timestamp_ntz").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_comments"))
    )
    assert _rows(got) == _rows(want)


def test_timeline_stream_matches_batch_timeline(spark, data_root, out_dir):
    src = os.path.join(data_root, "sf0.001")
    t, a, c = (read_table(spark, src, n) for n in ("tickets", "ticket_assignments", "ticket_comments"))
    files = _split(c, 3)
    landing = tempfile.mkdtemp(prefix="run-")
    _arrive(files[:2], landing)
    timeline_stream(spark, landing, t, a, out_dir=out_dir)
    _arrive(files[2:], landing)
    got = timeline_stream(spark, landing, t, a, out_dir=out_dir)
    assert _rows(got) == _rows(activity_timeline(t, a, c))


def test_comment_merges_are_idempotent(spark, sf):
    c = read_table(spark, sf, "ticket_comments")
    batches = [c.where(F.col("commentnum") % 3 == i) for i in range(3)]
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "comments")
    got = upsert_comment_batches(spark, batches + [batches[1], batches[0]], target)
    assert _rows(got) == _rows(c.dropDuplicates(["commentnum"]).select(*COMMENT_COLUMNS))


def test_a_merge_moves_no_rows(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    batch = spark.range(0, 90, 1, 3).select((F.col("id") % 60).alias("k"), F.lit("x").alias("v"))
    merge_by_key(spark, target, batch, "k")
    written = os.listdir(os.path.join(target, "generation=0", "version=0"))
    assert len([f for f in written if f.startswith("part-")]) == 3  # one for each part of the batch
    assert sorted(r.k for r in read_store(spark, target, ["k", "v"], "k").collect()) == list(range(60))


def test_csv_load_round_trip_and_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [("1", "C:", ""), ("2", "name, with comma", "1"), ("3", 'say "hi"', "1"), ("4", "Ünïcode", "2"), ("5", " padded ", "2"), ("6", "", None)]
    df = spark.createDataFrame(rows, SCHEMAS["file_nodes"])
    write_csv(df, os.path.join(folder, "ok"))
    text = "".join(open(os.path.join(folder, "ok", f), encoding="utf-8", newline="").read()
                   for f in sorted(os.listdir(os.path.join(folder, "ok"))) if f.endswith(".csv"))
    assert "\r\n" in text and text.startswith("filedirid,filedirname,parentdir")
    loaded = load_csv(spark, os.path.join(folder, "ok"), SCHEMAS["file_nodes"])
    assert sorted(map(tuple, loaded.collect()), key=lambda r: r[0]) == rows
    bad = os.path.join(folder, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "x.csv"), "w", newline="") as fh:
        fh.write("filedirid,filedirname,parentdir\r\n1,C:,\r\n2,too,many,fields\r\n")
    with pytest.raises(Exception):
        load_csv(spark, bad, SCHEMAS["file_nodes"]).collect()
