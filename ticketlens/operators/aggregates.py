"""Ordered string aggregation and top-k per group.

``ordered_concat`` joins a group's values into one ordered string without
collecting a large group into one buffer: values are first sorted and joined
per ``(group, bucket)`` - buckets being a monotone function of the order key -
and the bucket strings are then joined in bucket order. The sort work spreads
over many tasks even for a hot group; only the final, already-ordered pieces
meet in the group's task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_concat(
    df: DataFrame,
    keys: list[str],
    value: Column,
    order: list[Column],
    bucket: Column,
    sep: str,
    descending: bool = False,
    text_name: str = "_text",
    count_name: str = "_count",
    distinct: bool = False,
) -> DataFrame:
    """One row per ``keys`` group: its non-NULL ``value``s joined by ``sep`` in ``order``.

    ``bucket`` must never decrease as ``order`` increases. Ascending order
    puts NULL order values first; descending puts them last. Returns the keys,
    ``text_name`` and ``count_name`` (number of values joined).

    With ``distinct`` each value is listed once, in the order of its first
    (ascending) or last (descending) occurrence; repeated rows are removed
    with map-side partial aggregation before any list is built.
    """
    if distinct:
        pick = F.min if not descending else F.max
        kept = F.struct(*[o.alias(f"_d{i}") for i, o in enumerate(order)], bucket.alias("_db"))
        df = df.where(value.isNotNull()).groupBy(*keys, value.alias("_dv")).agg(pick(kept).alias("_do"))
        value = F.col("_dv")
        order = [F.col("_do")[f"_d{i}"] for i in range(len(order))]
        bucket = F.col("_do")["_db"]
    item = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], value.alias("_v"))
    part = (
        df.where(value.isNotNull())
        .groupBy(*keys, bucket.alias("_bk"))
        .agg(
            F.array_join(
                F.transform(F.sort_array(F.collect_list(item), asc=not descending), lambda x: x["_v"]),
                sep,
            ).alias("_part"),
            F.count(F.lit(1)).alias("_cnt"),
        )
    )
    piece = F.struct(F.col("_bk"), F.col("_part"))
    return part.groupBy(*keys).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(piece), asc=not descending), lambda x: x["_part"]),
            sep,
        ).alias(text_name),
        F.sum("_cnt").cast("long").alias(count_name),
    )


def top_k_dense(df: DataFrame, keys: list[str], order: Column, k: int, name: str = "rnk") -> DataFrame:
    """Rows at each group's ``k`` first distinct ``order`` values, with their dense rank.

    The literal ``rnk <= k`` filter lets Spark plan a partial window group
    limit before the shuffle, so each task forwards at most the rows at its own
    top ``k`` values per group and a hot group does not travel whole.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= F.lit(k))
