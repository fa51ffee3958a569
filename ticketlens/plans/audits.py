"""Key audits, existence checks and normalising the flat product import.

Spark's Parquet tables enforce no keys, so key, NULL and length rules and
foreign keys are checked by jobs that report the offending rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.maintenance import check_foreign_key, constraint_violations, not_in
from ..sources.storage import append_rows, output_path, rebuild_table
from ..sources.tables import Tables

# Longest file or directory name the tree's declared schema allows, in characters.
MAX_NAME_CHARS = 25


def audit_file_node_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """File tree rows breaking the unique id, non-NULL id and name, and name length rules."""
    nodes = Tables(spark, source_dir).file_nodes
    v = constraint_violations(
        nodes,
        key="filedirid",
        not_null=["filedirid", "filedirname"],
        max_len={"filedirname": MAX_NAME_CHARS},
        report_cols=["filedirid", "filedirname"],
    )
    rename = F.when(F.col("rule") == "null_filedirid", F.lit("null_id")).when(
        F.col("rule") == "null_filedirname", F.lit("null_name")
    ).when(F.col("rule") == "filedirname_too_long", F.lit("name_too_long")).otherwise(F.col("rule"))
    return v.select(rename.alias("rule"), "filedirid", "filedirname")


# Foreign keys of the ticket tables: (child table, column, parent table, column).
TICKET_FOREIGN_KEYS = [
    ("ticket_comments", "ticketrepnum", "ticket_assignments", "ticketrepnum"),
    ("ticket_assignments", "ticketnum", "tickets", "ticketnum"),
    ("ticket_products", "ticketnum", "tickets", "ticketnum"),
    ("ticket_products", "prodcode", "products", "prodcode"),
    ("tickets", "custnum", "customers", "custnum"),
]


def orphan_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row, for every ticket-table foreign key."""
    t = Tables(spark, source_dir)
    out = None
    for child, ccol, parent, pcol in TICKET_FOREIGN_KEYS:
        c = getattr(t, child)
        first = c.columns[0]
        rows = check_foreign_key(c, getattr(t, parent), ccol, pcol).select(
            F.lit(f"{child}.{ccol}").alias("check"),
            F.col(first).cast("string").alias("child_key"),
            F.col(ccol).cast("string").alias("missing_value"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def tickets_with_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets with at least one comment under any of their assignments (semi joins, no repeats)."""
    t = Tables(spark, source_dir)
    commented = t.ticket_assignments.select("ticketrepnum", "ticketnum").join(
        t.ticket_comments.select("ticketrepnum").distinct(), "ticketrepnum", "left_semi"
    )
    return t.tickets.select("ticketnum", "custnum").join(commented.select("ticketnum"), "ticketnum", "left_semi")


def reps_never_assigned(spark: SparkSession, source_dir: str, null_aware: bool = True) -> DataFrame:
    """Reps with no assignment; with ``null_aware`` any NULL assignment rep empties the result (SQL NOT IN)."""
    t = Tables(spark, source_dir)
    reps = t.support_reps.select("repid", "repfname", "replname")
    return not_in(reps, "repid", t.ticket_assignments, "repid", null_aware=null_aware)


def resolve_products(product_import: DataFrame, products: DataFrame) -> DataFrame:
    """Import rows with the product codes whose names match (trimmed, case ignored).

    Unknown names drop out; a name shared by two codes yields a row for each.
    """
    names = products.select("prodcode", F.lower(F.trim(F.col("prodname"))).alias("_name"))
    return product_import.join(names, F.lower(F.trim(F.col("prodname"))) == F.col("_name")).drop("_name")


def normalize_product_patches(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The patch rows of the import with their product codes, appended to the patch table."""
    t = Tables(spark, source_dir)
    patches = resolve_products(t.product_import, t.products).where(F.col("patchnum") != F.lit("")).select(
        "prodcode", "patchnum", "patchfile"
    )
    path = output_path(spark, "product_patches", out_dir, source=source_dir)
    staged = rebuild_table(patches, output_path(spark, "product_patches_batch", out_dir, source=source_dir))
    append_rows(staged, path)
    return staged


def normalize_product_sources(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct source files per product code, with the number of sources per code.

    Writes the product data table and a report of codes with more than one
    source file (a key violation).
    """
    t = Tables(spark, source_dir)
    pairs = resolve_products(t.product_import, t.products).select("prodcode", "sourcefile").distinct()
    n = pairs.groupBy("prodcode").agg(F.count(F.lit(1)).alias("n_sources"))
    result = rebuild_table(
        pairs.join(n, "prodcode").select("prodcode", "sourcefile", "n_sources"),
        output_path(spark, "product_sources", out_dir, source=source_dir),
    )
    rebuild_table(result.where(F.col("n_sources") > 1), output_path(spark, "product_sources_key_violations", out_dir, source=source_dir))
    return result


# Reference SQL (DuckDB dialect) over the tables registered as views by name.

AUDIT_FILE_NODE_CONSTRAINTS_SQL = f"""
SELECT 'duplicate_id' AS rule, filedirid, filedirname FROM file_nodes
WHERE filedirid IN (SELECT filedirid FROM file_nodes WHERE filedirid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'null_id', filedirid, filedirname FROM file_nodes WHERE filedirid IS NULL
UNION ALL SELECT 'null_name', filedirid, filedirname FROM file_nodes WHERE filedirname IS NULL
UNION ALL SELECT 'name_too_long', filedirid, filedirname FROM file_nodes WHERE length(filedirname) > {MAX_NAME_CHARS}"""

ORPHAN_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{ccol}' AS \"check\", CAST(c.{first} AS VARCHAR) AS child_key, CAST(c.{ccol} AS VARCHAR) AS missing_value "
    f"FROM {child} c WHERE c.{ccol} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})"
    for (child, ccol, parent, pcol), first in zip(
        TICKET_FOREIGN_KEYS, ["commentnum", "ticketrepnum", "ticketnum", "ticketnum", "ticketnum"]
    )
)

TICKETS_WITH_COMMENTS_SQL = """
SELECT ticketnum, custnum FROM tickets t WHERE EXISTS (
  SELECT 1 FROM ticket_assignments a JOIN ticket_comments c USING (ticketrepnum) WHERE a.ticketnum = t.ticketnum)"""

REPS_NEVER_ASSIGNED_SQL = """
SELECT repid, repfname, replname FROM support_reps WHERE repid NOT IN (SELECT repid FROM ticket_assignments)"""

_RESOLVED_SQL = """
r AS (SELECT p.prodcode, i.* FROM product_import i JOIN products p ON lower(trim(i.prodname)) = lower(trim(p.prodname)))"""

NORMALIZE_PRODUCT_PATCHES_SQL = "WITH " + _RESOLVED_SQL + " SELECT prodcode, patchnum, patchfile FROM r WHERE patchnum <> ''"

NORMALIZE_PRODUCT_SOURCES_SQL = (
    "WITH "
    + _RESOLVED_SQL
    + """, d AS (SELECT DISTINCT prodcode, sourcefile FROM r)
SELECT prodcode, sourcefile, count(*) OVER (PARTITION BY prodcode) AS n_sources FROM d"""
)
