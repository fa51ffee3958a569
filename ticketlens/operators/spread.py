"""Joins in which a few keys have a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that stay together.
PIECE = 100_000


def partitions_for(rows: DataFrame) -> int | None:
    """Partitions that keep about PIECE of ``rows`` in a task, or None for tables small enough for any number.

    Adaptive execution joins partitions by their compressed size, so tasks over many short rows would
    sort far more than they read; and a fixed number of partitions grows with the table.
    """
    n = rows.count()
    if n <= 10 * PIECE:
        return None
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // PIECE + 1)


def without_copies(rows: DataFrame, by: list[str], partitions: int | None = None) -> DataFrame:
    """``rows`` partitioned by ``by``, each different row once.

    Copies are found by sorting, which needs no tables of all rows in memory, and the order serves
    later windows and joins over ``by`` and the columns that follow it.
    """
    dealt = rows.repartition(partitions, *by) if partitions else rows.repartition(*by)
    same = Window.partitionBy(*by, *(c for c in rows.columns if c not in by)).orderBy(by[0])
    return dealt.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")


def spread_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join of the different ``rows`` to ``lookup``, in which a frequent key's rows go to several tasks.

    Keys with more than PIECE rows are cut into pieces by the rows' hash, and their lookup rows are
    repeated for every piece. There is at most one such key for PIECE rows, so their list is small.
    Copies of a row share a piece and go on as one.
    """
    often = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > PIECE)
    often = F.broadcast(often.select(key, F.floor(F.col("_n") / PIECE + 1).alias("_pieces")))
    pieces = F.coalesce("_pieces", F.lit(1))
    left = rows.join(often, key, "left").select(*rows.columns, F.pmod(F.xxhash64(*rows.columns), pieces).alias("_b"))
    right = lookup.join(often, key, "left").select(*lookup.columns, F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("_b"))
    return without_copies(left, [key, "_b"], partitions_for(rows)).join(right, [key, "_b"]).drop("_b")
