"""Generic operators against brute-force versions on small generated inputs with odd rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ticketlens.operators.aggregates import ordered_concat, top_k_dense
from ticketlens.operators.hierarchy import expand_paths, full_paths
from ticketlens.operators.maintenance import (
    constraint_violations,
    evolve_schema,
    not_in,
    update_from_join,
    update_from_lookup,
)
from ticketlens.operators.ranking import distinct_ranks, prefix_bucket, ranked_rows, row_numbers, time_bucket
from ticketlens.operators.spread import spread_join

T0 = dt.datetime(2020, 1, 1)


def _events(spark, seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)
        t = None if rnd.random() < 0.03 else T0 + dt.timedelta(seconds=rnd.randint(0, 86400 * 30) // 60 * 60)
        rows.append((i, g, t))
    rows += rows[:50]
    return spark.createDataFrame(rows, "id long, g long, ts timestamp_ntz")


def _brute(df):
    w = Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_first())
    d = Window.partitionBy("g").orderBy("_d")
    return (
        df.withColumn("_d", F.dense_rank().over(w))
        .withColumn("_r", F.rank().over(w))
        .withColumn("_p", F.max("ts").over(d.rangeBetween(-1, -1)))
        .withColumn("_q", F.min("ts").over(d.rangeBetween(1, 1)))
        .select("id", "g", "ts", "_d", "_r", "_p", "_q")
    )


@pytest.mark.parametrize("width", [3600, 86400 * 7])
def test_ranked_rows_equal_plain_window(spark, width):
    df = _events(spark)
    got = ranked_rows(df, ["g"], "ts", time_bucket("ts", width)).select(
        "id", "g", "ts", "_dense", "_rank", "_prev", "_next"
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, _brute(df).collect()), key=str)


def test_rows_without_a_group_are_not_ranked(spark):
    df = spark.createDataFrame([(1, 5), (None, 5), (1, None), (None, None)], "g int, v int")
    got = ranked_rows(df, ["g"], "v", F.lit(0)).select("g", "v", "_dense", "_total").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 5, 2, 2), (1, None, 1, 2)]


def test_ranks_that_nobody_reads_are_not_joined(spark):
    ranked = ranked_rows(_events(spark), ["g"], "ts", time_bucket("ts", 3600), distinct=True)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan(ranked) and "Join" not in plan(ranked.select("id", "g", "ts"))


def test_distinct_ranks_equal_plain_window(spark):
    df = _events(spark)
    got = distinct_ranks(df, ["g"], ["ts"], time_bucket("ts", 3600)).select(
        "g", "ts", "_dense", "_rank", F.col("_prev")["ts"], F.col("_next")["ts"]
    )
    want = _brute(df).select("g", "ts", "_d", "_r", "_p", "_q").distinct()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_global_ranks_without_groups(spark):
    df = _events(spark)
    got = ranked_rows(df, [], "ts", time_bucket("ts", 3600)).select("id", "_rank", "_dense").collect()
    w = Window.orderBy(F.col("ts").asc_nulls_first())
    want = df.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_row_numbers_are_consecutive_with_repeated_keys(spark):
    rows = [("2020-01-01 10:00:00", 5)] * 7 + [("2019-12-31 23:59:59", 9), (None, 1), ("2020-01-01 10:00:00", 4)]
    df = spark.createDataFrame(rows, "t string, k long")
    got = row_numbers(df, ["t", "k"], prefix_bucket("t", 13), "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, len(rows) + 1))
    assert [(r.t, r.k) for r in got][:3] == [(None, 1), ("2019-12-31 23:59:59", 9), ("2020-01-01 10:00:00", 4)]


def test_ordered_concat_equals_sorted_join(spark):
    df = _events(spark).withColumn("v", F.concat(F.lit("e"), F.col("id").cast("string")))
    got = {
        r.g: r._text
        for r in ordered_concat(
            df, ["g"], F.col("v"), [F.col("ts"), F.col("id")], time_bucket("ts", 86400), ", ", descending=True
        ).collect()
    }
    rows = df.collect()
    for g in got:
        mine = [r for r in rows if r.g == g]
        mine.sort(key=lambda r: (r.ts is not None, r.ts or T0, r.id), reverse=True)
        assert got[g] == ", ".join(r.v for r in mine)


def test_top_k_dense_keeps_ties(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 4), (1, 3), (1, 2), (2, 1)], "g long, v long")
    got = sorted(tuple(r) for r in top_k_dense(df, ["g"], F.col("v").desc(), 3).collect())
    assert got == [(1, 3, 3), (1, 4, 2), (1, 5, 1), (1, 5, 1), (2, 1, 1)]


def test_expand_paths_small_tree_with_odd_nodes(spark):
    nodes = spark.createDataFrame(
        [
            ("1", "C:", None), ("2", "src", "1"), ("3", "a.c", "2"), ("4", "tmp", "1"), ("5", "b.log", "4"),
            ("6", "orphan.txt", "99"), ("7", "x", "8"), ("8", "y", "7"), ("9", "Ärger ü", "2"), ("10", "D:", ""),
        ],
        "filedirid string, filedirname string, parentdir string",
    )
    exp = expand_paths(nodes)
    paths = {(r.node_id, r.level): (r.ancestor_id, r.path, r.is_full) for r in exp.paths.collect()}
    assert paths[("3", 1)] == ("3", "a.c", False)
    assert paths[("3", 2)] == ("2", "src/a.c", False)
    assert paths[("3", 3)] == ("1", "C:/src/a.c", True)
    assert paths[("9", 3)] == ("1", "C:/src/Ärger ü", True)
    assert paths[("6", 1)] == ("6", "orphan.txt", False) and ("6", 2) not in paths
    assert paths[("7", 2)] == ("8", "y/x", False) and ("7", 3) not in paths
    assert not any(k[0] in ("1", "10") for k in paths)
    assert {r.node_id for r in exp.cycles.collect()} == {"7", "8"}
    full = {r.node_id: r.path for r in full_paths(exp).collect()}
    assert full == {"1": "C:", "10": "D:", "2": "C:/src", "3": "C:/src/a.c", "4": "C:/tmp", "5": "C:/tmp/b.log", "9": "C:/src/Ärger ü"}


def test_updates_and_not_in(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k long, v string")
    source = spark.createDataFrame([(1, "A"), (3, None), (4, "D")], "k long, v string")
    joined = sorted(tuple(r) for r in update_from_join(target, source, ["k"], {"v": "v"}).collect())
    assert joined == [(1, "A"), (2, "b"), (3, None)]
    looked = sorted(tuple(r) for r in update_from_lookup(target, source, ["k"], "v").collect())
    assert looked == [(1, "A"), (2, None), (3, None)]
    # a repeated key that no target row uses is no fault
    unused = source.unionAll(spark.createDataFrame([(4, "E")], source.schema))
    assert sorted(tuple(r) for r in update_from_lookup(target, unused, ["k"], "v").collect()) == looked
    assert sorted(tuple(r) for r in update_from_join(target, unused, ["k"], {"v": "v"}).collect()) == joined
    for update in (lambda s: update_from_lookup(target, s, ["k"], "v"), lambda s: update_from_join(target, s, ["k"], {"v": "v"})):
        with pytest.raises(Exception, match="several rows"):
            update(source.unionAll(source)).collect()
    doubled = source.unionByName(spark.createDataFrame([(1, "again")], "k long, v string"))
    with pytest.raises(Exception):
        update_from_lookup(target, doubled, ["k"], "v").collect()
    others = spark.createDataFrame([(1,), (None,)], "x long")
    assert not_in(target, "k", others, "x").count() == 0
    assert sorted(r.k for r in not_in(target, "k", others, "x", null_aware=False).collect()) == [2, 3]


def test_constraint_violations(spark):
    df = spark.createDataFrame(
        [("1", "ok"), ("1", "dup"), (None, "n"), ("3", None), ("4", "x" * 26), (None, "m")], "id string, name string"
    )
    got = sorted(
        (r.rule, r.id, r.name)
        for r in constraint_violations(df, "id", ["id", "name"], {"name": 25}, ["id", "name"]).collect()
    )
    assert got == sorted(
        [
            ("duplicate_id", "1", "ok"), ("duplicate_id", "1", "dup"), ("null_id", None, "n"),
            ("null_id", None, "m"), ("null_name", "3", None), ("name_too_long", "4", "x" * 26),
        ]
    )


def test_evolve_schema(spark):
    df = spark.createDataFrame([("a@x", 1)], "email string, n int")
    out = evolve_schema(df, add={"reppsk": "string"}, retype={"email": "binary", "n": "bigint"})
    assert out.dtypes == [("email", "binary"), ("n", "bigint"), ("reppsk", "string")]
    assert tuple(out.first()) == (bytearray(b"a@x"), 1, None)
    with pytest.raises(ValueError):
        evolve_schema(df, add={"n": "int"})


def test_ordered_concat_distinct_values(spark):
    rows = [(1, "b", 3), (1, "a", 2), (1, "b", 1), (1, None, 0), (2, "z", 5), (2, "z", 6)]
    df = spark.createDataFrame(rows, "g long, v string, o long")
    got = {
        r.g: (r._text, r._count)
        for r in ordered_concat(df, ["g"], F.col("v"), [F.col("o")], F.floor(F.col("o") / 2), ", ", distinct=True).collect()
    }
    assert got == {1: ("b, a", 2), 2: ("z", 1)}
    desc = {
        r.g: r._text
        for r in ordered_concat(
            df, ["g"], F.col("v"), [F.col("o")], F.floor(F.col("o") / 2), ", ", descending=True, distinct=True
        ).collect()
    }
    assert desc == {1: "b, a", 2: "z"}


def test_not_in_with_a_correlating_inequality(spark):
    reps = spark.createDataFrame([("A", 5), ("B", 1), ("C", 9)], "id string, level long")
    seen = spark.createDataFrame([("A", 3), ("B", 4), ("C", 12)], "rid string, level long")
    got = not_in(reps, "id", seen, "rid", residual=F.col("_o_level") < F.col("level"), other_cols=["level"])
    assert sorted(r.id for r in got.collect()) == ["B", "C"]


def test_copies_meet_their_lookup_row_once(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (2, "a"), (None, "a"), (3, "b")], "k long, v string")
    lookup = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z")], "k long, w string")
    found = [tuple(r) for r in spread_join(rows, lookup, "k").select("k", "v", "w").collect()]
    assert sorted(found, key=str) == [(1, "a", "x"), (1, None, "x"), (2, "a", "y"), (2, "a", "z")]
