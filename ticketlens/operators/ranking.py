"""Skew-safe ranking over ordered values.

A plain ``Window.partitionBy(group).orderBy(ts)`` sends every row of a group to
one task, and a window with no partition sends the whole table to one task.
Both break when one group (a standing triage ticket, a hot customer) holds a
large share of the rows. Both operators here cut each group's value range
into *buckets* with an expression that is monotone in the value (a time
bucket or a string prefix), rank inside ``(group, bucket)`` - many small
window partitions even for a hot group - and turn bucket-local positions into
group-wide ranks with running offsets from a small per-bucket table.

``ranked_rows`` ranks the rows in place: they are shuffled once, by
``(group, bucket)``, and only the per-bucket table moves afterwards.

``distinct_ranks`` first collapses rows to distinct values with counts, so a
single value repeated many times costs one row; callers join the ranks back.
In detail:

1. Collapse rows to distinct ``(group, value)`` keys with a count (partial
   aggregation on the map side, so repeated values never travel twice).
2. Cut each group's value range into *buckets* with an expression that is
   monotone in the value (a time bucket or a string prefix). Keys are ranked
   inside ``(group, bucket)`` - many small window partitions even for a hot
   group.
3. Per ``(group, bucket)``, a small statistics table (distinct count, row
   count, first and last value) gets running offsets with a window over the
   buckets of each group; joined back, the offsets turn bucket-local positions
   into group-wide ranks, and the neighbouring bucket's edge values give the
   previous and next distinct value across bucket borders.

The result has one row per distinct key; callers join it back to their rows
on ``(group, value)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.durations import seconds_between
from .spread import without_copies

_MIN_LONG = -(2**63)
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def time_bucket(ts: Column | str, seconds: int = 86400) -> Column:
    """Monotone bucket of a wall-clock timestamp: whole ``seconds``-wide steps since 1970; NULL first."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = seconds_between(F.expr(_EPOCH_NTZ), c.cast("timestamp_ntz"))
    return F.coalesce(F.floor(secs / F.lit(seconds)).cast("long"), F.lit(_MIN_LONG).cast("long"))


def prefix_bucket(text: Column | str, length: int = 4) -> Column:
    """Monotone bucket of a string in binary order: its first ``length`` characters; NULL first."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.left(c, F.lit(length)), F.lit(""))


def _window(by: list[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def distinct_ranks(df: DataFrame, by: list[str], order: list[str], bucket: Column) -> DataFrame:
    """Rank the distinct ``order`` values within each ``by`` group, ascending with NULLs first.

    ``bucket`` must be an expression over the ``order`` columns that never
    decreases as the values increase and is never NULL (see ``time_bucket`` and
    ``prefix_bucket``). ``by`` columns must not be NULL.

    Returns one row per distinct ``(by, order)`` with:

    * ``_n``: rows of ``df`` holding that key;
    * ``_dense``: 1 + distinct values strictly earlier in the group;
    * ``_rank``: 1 + rows strictly earlier in the group;
    * ``_total``: distinct values in the group;
    * ``_prev`` / ``_next``: struct of the previous / next distinct ``order`` values, or NULL.
    """
    okey = F.struct(*[F.col(c) for c in order])
    keys = df.groupBy(*by, *order).agg(F.count(F.lit(1)).alias("_n")).withColumn("_b", bucket)

    wb = Window.partitionBy(*by, "_b").orderBy(*order)
    local = keys.select(
        *by,
        *order,
        "_b",
        "_n",
        F.row_number().over(wb).alias("_i"),
        F.coalesce(
            F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.lag(okey).over(wb).alias("_p"),
        F.lead(okey).over(wb).alias("_q"),
    )

    stats = keys.groupBy(*by, "_b").agg(
        F.count(F.lit(1)).alias("_d"),
        F.sum("_n").alias("_rows"),
        F.min(okey).alias("_first"),
        F.max(okey).alias("_last"),
    )
    ws = _window(by).orderBy("_b")
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        *by,
        "_b",
        F.coalesce(F.sum("_d").over(earlier), F.lit(0)).alias("_d_off"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_r_off"),
        F.lag("_last").over(ws).alias("_prev_edge"),
        F.lead("_first").over(ws).alias("_next_edge"),
        F.sum("_d").over(_window(by)).alias("_total"),
    )

    joined = local.join(stats, [*by, "_b"])
    return joined.select(
        *by,
        *order,
        "_n",
        (F.col("_i") + F.col("_d_off")).cast("long").alias("_dense"),
        (F.col("_before") + F.col("_r_off") + 1).cast("long").alias("_rank"),
        F.col("_total").cast("long").alias("_total"),
        F.coalesce("_p", "_prev_edge").alias("_prev"),
        F.coalesce("_q", "_next_edge").alias("_next"),
    )


def ranked_rows(df: DataFrame, by: list[str], order: str, bucket: Column | str, distinct: bool = False, partitions: int | None = None) -> DataFrame:
    """``df`` with ranks of its ``order`` value within each ``by`` group (ascending, NULLs first).

    Rows are hash-partitioned once by ``(by, bucket)`` - ``bucket`` being a
    monotone, never-NULL function of ``order`` - and ranked there with window
    functions; a small per-bucket table supplies the offsets and the edge
    values of neighbouring buckets. A hot group spreads over its buckets, and
    the rows travel through a single shuffle. Equal ``order`` values share a
    bucket, so this suits data where one exact value holds a bounded number of
    rows; ``distinct_ranks`` collapses repeated values first instead.

    With ``distinct`` the rows are deduplicated first, where they are ranked;
    the per-bucket table is aggregated from the same repartitioned rows, so
    both branches read one exchange. Rows that may be delivered very many times
    are better made distinct before, as ``spread_join`` does. ``partitions`` is
    their number for this step (see ``partitions_for``).

    A group of few rows needs no pieces: with a constant bucket it is one row of
    the per-bucket table, which otherwise may have nearly as many rows as ``df``.
    Where ``bucket`` names a column of ``df``, the result is still partitioned by
    ``(by, bucket)``, so that later steps over both need no shuffle.

    Adds ``_dense`` (1 + distinct values strictly earlier), ``_rank`` (1 + rows
    strictly earlier), ``_total`` (distinct values in the group) and ``_prev`` /
    ``_next`` (previous / next distinct value, or NULL). Rows with a NULL in ``by``
    are left out.
    """
    cols = df.columns
    piece = [*by, bucket if isinstance(bucket, str) else "_b"]
    data = df if isinstance(bucket, str) else df.withColumn("_b", bucket)
    for c in by:
        data = data.where(F.col(c).isNotNull())
    # Finding copies needs all columns, so both branches below read the same exchange.
    if distinct:
        data = without_copies(data.select(*piece, order, *(c for c in cols if c not in (*piece, order))), piece, partitions)
    else:
        data = data.repartition(partitions, *piece) if partitions else data.repartition(*piece)
    o = F.col(order)
    wb = Window.partitionBy(*piece).orderBy(o)
    local = data.withColumn("_ld", F.dense_rank().over(wb)).withColumn("_lr", F.rank().over(wb))
    # Values ascend, so the previous distinct one is the greatest that a later value
    # has followed so far; this needs no other order of the rows. The next one comes
    # from a bounded frame over the dense rank, which stays linear in the partition size.
    before = F.lag(o).over(wb)
    local = local.withColumn("_lp", F.when(before != o, before))
    local = local.withColumn("_lp", F.max("_lp").over(wb.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    wd = Window.partitionBy(*piece).orderBy("_ld")
    local = local.withColumn("_ln", F.min(o).over(wd.rangeBetween(1, 1)))

    # Per-bucket statistics: distinct values (NULL counts as one), rows, and the
    # edge values of each bucket.
    per_value = data.groupBy(*piece, order).agg(F.count(F.lit(1)).alias("_c"))
    stats = per_value.groupBy(*piece).agg(
        F.count(F.lit(1)).alias("_d"),
        F.sum("_c").alias("_rows"),
        F.min(o).alias("_first"),
        F.max(o).alias("_last"),
    )
    ws = _window(by).orderBy(piece[-1])
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        *piece,
        "_d",
        F.coalesce(F.sum("_d").over(earlier), F.lit(0)).alias("_d_off"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_r_off"),
        F.lag("_last").over(ws).alias("_prev_edge"),
        F.lead("_first").over(ws).alias("_next_edge"),
        F.sum("_d").over(_window(by)).alias("_total"),
    )
    # Every row has its piece there; a left join is left out where no ranks are asked for.
    joined = local.join(stats, piece, "left")
    return joined.select(
        *cols,
        (F.col("_ld") + F.col("_d_off")).cast("long").alias("_dense"),
        (F.col("_lr") + F.col("_r_off")).cast("long").alias("_rank"),
        F.col("_total").cast("long").alias("_total"),
        F.when(F.col("_ld") == 1, F.col("_prev_edge")).otherwise(F.col("_lp")).alias("_prev"),
        F.when(F.col("_ld") == F.col("_d"), F.col("_next_edge")).otherwise(F.col("_ln")).alias("_next"),
    )


def attach_ranks(
    df: DataFrame, by: list[str], order: list[str], bucket: Column, keep: list[str] | None = None
) -> DataFrame:
    """``df`` with the ``distinct_ranks`` columns of its own key attached to every row.

    ``keep`` limits which rank columns are attached (default: all).
    """
    ranks = distinct_ranks(df, by, order, bucket)
    cols = keep or ["_n", "_dense", "_rank", "_total", "_prev", "_next"]
    r = ranks.select(*[F.col(c).alias(f"_r{c}") if c in by + order else F.col(c) for c in by + order], *cols)
    renamed = {c: f"_r{c}" for c in by + order}
    cond = None
    for c in by:
        t = df[c] == r[renamed[c]]
        cond = t if cond is None else cond & t
    for c in order:
        t = df[c].eqNullSafe(r[renamed[c]])
        cond = t if cond is None else cond & t
    return df.join(r, cond).drop(*renamed.values())


def dense_rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rnk") -> DataFrame:
    """Gap-free rank inside small groups with a plain window.

    For groups whose size the data model bounds (a ticket's handful of
    assignments); unbounded groups go through ``distinct_ranks``.
    """
    return df.withColumn(name, F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order)))


def row_numbers(df: DataFrame, order: list[str], bucket: Column, name: str = "row_id") -> DataFrame:
    """Consecutive numbers 1..N in ``order``; rows equal in every ``order`` column
    take their numbers in any order among themselves.

    Equal keys are counted once and expanded back with ``sequence``, so a
    heavily repeated key never lands in one window partition.
    """
    ranks = distinct_ranks(df.select(*order), [], order, bucket)
    numbered = ranks.select(
        *order,
        F.explode(F.sequence(F.col("_rank"), F.col("_rank") + F.col("_n") - 1)).alias(name),
    )
    return numbered
