"""Keyed updates and constraint audits.

Parquet tables are immutable, so an "update" returns a new DataFrame that the
caller writes to a new location. Two update rules are offered:

* ``update_from_join``: matched rows take the source's values, unmatched rows
  keep their own (an UPDATE ... JOIN).
* ``update_from_lookup``: matched rows take the source's value, unmatched rows
  become NULL (an UPDATE with a correlated scalar subquery).

Both fail when a target row matches several source rows. A match marker,
not ``coalesce``, decides, so a matched NULL is copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_per_key(source: DataFrame, on: list[str], values: dict[str, str]) -> DataFrame:
    """Source reduced to one row per key: ``values`` under their new names, and ``_matches``, the rows of the key."""
    return source.groupBy(*on).agg(
        F.count(F.lit(1)).alias("_matches"), *[F.first(F.col(c), ignorenulls=False).alias(new) for c, new in values.items()]
    )


def _single(value: Column, on: list[str], what: str) -> Column:
    """``value``, but a failure in a target row that several source rows match."""
    message = F.concat(F.lit(f"{what}: key matches several rows: "), F.to_json(F.struct(*on)))
    return F.when(F.col("_matches") > 1, F.raise_error(message)).otherwise(value)


def update_from_join(
    target: DataFrame, source: DataFrame, on: list[str], assignments: dict[str, str]
) -> DataFrame:
    """Copy ``source`` columns into ``target`` columns for matching rows; others keep theirs.

    ``assignments`` maps target column to source column.
    """
    src_cols = list(dict.fromkeys(assignments.values()))
    joined = target.join(_one_per_key(source, on, {c: f"_src_{c}" for c in src_cols}), on, "left")
    out = [
        _single(F.when(F.col("_matches") == 1, F.col(f"_src_{assignments[c]}")).otherwise(F.col(c)), on, "update_from_join").alias(c)
        if c in assignments
        else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def update_from_lookup(
    target: DataFrame, source: DataFrame, on: list[str], column: str, source_column: str | None = None
) -> DataFrame:
    """Set ``column`` from the matching source row; unmatched rows get NULL."""
    sc = source_column or column
    joined = target.join(_one_per_key(source, on, {sc: "_src_val"}), on, "left")
    value = _single(F.col("_src_val"), on, "update_from_lookup").alias(column)
    out = [value if c == column else F.col(c) for c in target.columns]
    if column not in target.columns:
        out.append(value)
    return joined.select(*out)


def evolve_schema(
    df: DataFrame, add: dict[str, str] | None = None, retype: dict[str, str] | None = None
) -> DataFrame:
    """Add nullable columns (NULL in every row) and change column types, keeping column order.

    ``add`` and ``retype`` map column names to Spark SQL type names, e.g.
    ``{"reppsk": "string"}`` or ``{"contactemail": "binary"}``; text becomes
    its UTF-8 bytes when retyped to binary. Write the result to a new location:
    Parquet tables accept added columns but not a string-to-binary change.
    """
    retype = retype or {}
    out = df.select(*[F.col(c).cast(retype[c]).alias(c) if c in retype else F.col(c) for c in df.columns])
    for name, dtype in (add or {}).items():
        if name in out.columns:
            raise ValueError(f"column {name!r} already exists")
        out = out.withColumn(name, F.lit(None).cast(dtype))
    return out


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (repeated child rows repeat)."""
    keys = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.where(F.col(child_col).isNotNull()).join(keys, F.col(child_col) == F.col("_pk"), "left_anti")


def not_in(
    df: DataFrame,
    col: str,
    other: DataFrame,
    other_col: str,
    null_aware: bool = True,
    residual: Column | None = None,
    other_cols: list[str] | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals no value of ``other_col``.

    With ``null_aware`` the SQL ``NOT IN`` rule holds: one NULL among the other
    values empties the result. The NULL test is a bounded probe (it stops at
    the first NULL), and the anti join runs against the other side's distinct
    values, so no side is broadcast unchecked.

    ``residual`` correlates the subquery: a row is excluded only by other-side
    rows that also satisfy it (an equi-join key plus, say, an inequality).
    It may use ``df``'s columns and the other side's ``other_cols``, which are
    kept under the names ``_o_<name>``.
    """
    keep = [F.col(c).alias(f"_o_{c}") for c in (other_cols or [])]
    values = other.select(F.col(other_col).alias("_v"), *keep)
    if null_aware and not values.where(F.col("_v").isNull()).limit(1).isEmpty():
        return df.limit(0)
    distinct_values = values.where(F.col("_v").isNotNull()).distinct()
    cond = F.col(col) == F.col("_v")
    if residual is not None:
        cond = cond & residual
    return df.where(F.col(col).isNotNull()).join(distinct_values, cond, "left_anti")


def constraint_violations(
    df: DataFrame,
    key: str,
    not_null: list[str],
    max_len: dict[str, int],
    report_cols: list[str],
) -> DataFrame:
    """One row per (row, broken rule): duplicate key, NULL column, over-long text.

    ``rule`` is ``duplicate_id`` for every row whose non-NULL key occurs more
    than once, ``null_<col>`` for NULLs and ``<col>_too_long`` for texts longer
    than the limit in characters. Key counts come from an aggregate joined
    back, so a heavily repeated key is counted with map-side partial sums.
    """
    dup_keys = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_c"))
        .where("_c > 1")
        .select(F.col(key).alias("_dk"))
    )
    dups = df.join(dup_keys, F.col(key) == F.col("_dk"), "left_semi").select(
        F.lit("duplicate_id").alias("rule"), *report_cols
    )
    checks = []
    for c in not_null:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"null_{c}")))
    for c, n in max_len.items():
        checks.append(F.when(F.char_length(F.col(c)) > n, F.lit(f"{c}_too_long")))
    others = (
        df.select(F.explode(F.array(*checks)).alias("rule"), *report_cols).where(F.col("rule").isNotNull())
        if checks
        else None
    )
    return dups if others is None else dups.unionByName(others)


def with_match_marker(df: DataFrame, lookup: DataFrame, on: list[str], flag: str = "matched") -> DataFrame:
    """Left join keeping every row, with a 0/1 flag for rows that found a lookup row."""
    marked = lookup.withColumn("_hit", F.lit(1))
    return df.join(marked, on, "left").withColumn(flag, F.coalesce(F.col("_hit"), F.lit(0))).drop("_hit")


def first_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a global top-n: per-task top-n, then a merge)."""
    return df.orderBy(*order).limit(n)
