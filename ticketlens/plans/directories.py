"""Reconciling the file tree with the product import's file references.

The tree is an adjacency list (id, name, parent id); a root has an empty or
NULL parent. ``expand_paths`` climbs it level by level; a node's *full path*
is the climb that reached a root, names joined by '/'; a root's is its name. The product import
names source and patch files by path; their directories are the *known*
directories. The jobs compare the two lists with joins on exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import DRIVE_ROOT_PATTERN, dir_of
from ..operators.hierarchy import Expansion, expand_paths, full_paths
from ..sources.storage import cut_lineage, output_path, rebuild_table
from ..sources.tables import SCHEMAS, Tables
from ..sources.files import load_csv


def expand_tree(nodes: DataFrame) -> Expansion:
    return expand_paths(nodes, "filedirid", "filedirname", "parentdir")


def rooted_dir_list(expansion: Expansion) -> DataFrame:
    """Distinct directories of full paths that start with a drive letter and colon."""
    below_roots = full_paths(expansion).where("depth > 1")
    return (
        below_roots.where(F.col("path").rlike(DRIVE_ROOT_PATTERN))
        .select(dir_of(F.col("path")).alias("dir_path"))
        .where(F.col("dir_path").isNotNull())
        .distinct()
    )


def source_dirs(product_import: DataFrame) -> DataFrame:
    return product_import.select(dir_of(F.col("sourcefile")).alias("dir_path")).where(F.col("dir_path").isNotNull())


def patch_dirs(product_import: DataFrame) -> DataFrame:
    return (
        product_import.where(F.col("patchfile") != F.lit(""))
        .select(dir_of(F.col("patchfile")).alias("dir_path"))
        .where(F.col("dir_path").isNotNull())
    )


def known_dir_list(product_import: DataFrame) -> DataFrame:
    """Distinct directories of source files and of non-empty patch files."""
    return source_dirs(product_import).unionByName(patch_dirs(product_import)).distinct()


def expand_file_paths(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every (node, level) of every climb toward the root, with the partial path.

    Nodes caught in a cycle are written to the ``file_tree_cycles`` table.
    """
    exp = expand_tree(Tables(spark, source_dir).file_nodes)
    rebuild_table(exp.cycles, output_path(spark, "file_tree_cycles", out_dir, source=source_dir))
    return exp.paths.select("node_id", F.col("level").cast("int").alias("level"), "ancestor_id", "path")


def rooted_dirs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct parent directories of all complete (drive-rooted) paths."""
    return rooted_dir_list(expand_tree(Tables(spark, source_dir).file_nodes))


def parent_dirs_of_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct directories of the product import's source files."""
    return source_dirs(Tables(spark, source_dir).product_import).distinct()


def referenced_dirs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct source-file directories, then distinct patch-file directories, duplicates across lists kept."""
    pi = Tables(spark, source_dir).product_import
    return (
        source_dirs(pi)
        .distinct()
        .withColumn("source", F.lit("source"))
        .unionByName(patch_dirs(pi).distinct().withColumn("source", F.lit("patch")))
    )


def unreferenced_dirs(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rooted directories in which no source or patch file sits directly; written sorted by path.

    The tree is loaded with empty parents read as roots.
    """
    t = Tables(spark, source_dir)
    nodes = t.file_nodes.withColumn(
        "parentdir", F.when(F.col("parentdir") == F.lit(""), F.lit(None)).otherwise(F.col("parentdir"))
    )
    rooted = rooted_dir_list(expand_tree(nodes))
    result = rooted.join(known_dir_list(t.product_import), "dir_path", "left_anti").orderBy("dir_path")
    return rebuild_table(result, output_path(spark, "unreferenced_dirs", out_dir, source=source_dir)).orderBy("dir_path")


def merged_dirs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rooted directories plus known directories that are no node's full path."""
    t = Tables(spark, source_dir)
    exp = expand_tree(t.file_nodes)
    paths = full_paths(exp).select(F.col("path").alias("dir_path"))
    missing = known_dir_list(t.product_import).join(paths, "dir_path", "left_anti")
    return rooted_dir_list(exp).unionByName(missing).distinct()


def deepest_dirs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct directories of the full paths at the greatest depth."""
    fp = full_paths(expand_tree(Tables(spark, source_dir).file_nodes))
    deepest = fp.agg(F.max("depth").alias("d")).first()["d"]
    if deepest is None:
        return fp.select(F.col("path").alias("dir_path")).limit(0)
    return fp.where(F.col("depth") == F.lit(deepest)).select(dir_of(F.col("path")).alias("dir_path")).distinct()


def known_dirs_right_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every known directory with the tree node whose full path equals it, or NULL."""
    t = Tables(spark, source_dir)
    paths = full_paths(expand_tree(t.file_nodes)).select(F.col("path").alias("dir_path"), "node_id")
    return paths.join(known_dir_list(t.product_import), "dir_path", "right").select("dir_path", "node_id")


def with_ancestors(path: Column) -> Column:
    """A path and every path it lies beneath, shortest first."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def unused_subtrees(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest directories beneath which no source or patch file of the import sits, with the nodes beneath them.

    A file's directory marks itself and all directories above it as used. What is left is closed
    downward, so a directory is among the highest if none above it is left too.
    """
    t = Tables(spark, source_dir)
    exp = expand_tree(t.file_nodes)
    used = known_dir_list(t.product_import).select(F.explode(with_ancestors(F.col("dir_path"))).alias("dir_path"))
    roots = exp.full.where("depth = 1").select(F.col("path").alias("dir_path"))
    unused = cut_lineage(rooted_dir_list(exp).join(used.unionByName(roots).distinct(), "dir_path", "left_anti"))

    above = unused.select("dir_path", F.explode(with_ancestors(F.col("dir_path"))).alias("above")).where("above != dir_path")
    inner = above.join(unused.select(F.col("dir_path").alias("above")), "above", "left_semi").select("dir_path").distinct()
    highest = unused.join(inner, "dir_path", "left_anti")

    beneath = exp.full.where("depth > 1").groupBy(dir_of("path").alias("path")).agg(F.count("*").alias("n"))
    beneath = beneath.select(F.explode(with_ancestors(F.col("path"))).alias("dir_path"), "n")
    return highest.join(beneath, "dir_path").groupBy("dir_path").agg(F.sum("n").alias("n_nodes"))


def load_file_tree(
    spark: SparkSession, csv_path: str, out_dir: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Load the file tree from CRLF comma-separated text with a header into the staging table.

    Read under the declared all-text schema with no inference; a line with the
    wrong number of fields fails the load. Empty parents load as NULL. The
    staging table is replaced on every load. ``multi_line`` allows line breaks
    in names, at the price of one task per file.
    """
    df = load_csv(spark, csv_path, SCHEMAS["file_nodes"], multi_line=multi_line)
    df = df.withColumn("parentdir", F.nullif(F.col("parentdir"), F.lit("")))
    return rebuild_table(df, output_path(spark, "file_tree_staging", out_dir, source=csv_path))


# Reference SQL (DuckDB dialect) over the tables registered as views by name.

_CLIMB_SQL = """WITH RECURSIVE n AS (SELECT filedirid AS id, filedirname AS name, parentdir AS parent FROM file_nodes),
climb(node_id, level, ancestor_id, path, nxt, visited) AS (
  SELECT id, 1, id, name, parent, [id] FROM n WHERE parent IS NOT NULL AND parent <> '' AND id IS NOT NULL
  UNION ALL
  SELECT c.node_id, c.level + 1, p.id, p.name || '/' || c.path, p.parent, list_append(c.visited, p.id)
  FROM climb c JOIN n p ON p.id = c.nxt
  WHERE c.nxt IS NOT NULL AND c.nxt <> '' AND NOT list_contains(c.visited, p.id)
),
full_paths AS (SELECT node_id, path, level FROM climb WHERE nxt IS NULL OR nxt = ''
  UNION ALL SELECT id, name, 1 FROM n WHERE id IS NOT NULL AND (parent IS NULL OR parent = ''))"""


def _dir_sql(p: str) -> str:
    return f"CASE WHEN strpos({p}, '/') > 0 THEN regexp_replace({p}, '/[^/]*$', '') ELSE {p} END"


_KNOWN_SQL = f"""known AS (
  SELECT {_dir_sql('sourcefile')} AS dir_path FROM product_import
  UNION SELECT {_dir_sql('patchfile')} FROM product_import WHERE patchfile <> ''
)"""
_ROOTED_SQL = f"rooted AS (SELECT DISTINCT {_dir_sql('path')} AS dir_path FROM full_paths WHERE level > 1 AND regexp_matches(path, '^[A-Z]:'))"

EXPAND_FILE_PATHS_SQL = _CLIMB_SQL + "\nSELECT node_id, CAST(level AS INTEGER) AS level, ancestor_id, path FROM climb"
ROOTED_DIRS_SQL = _CLIMB_SQL + ",\n" + _ROOTED_SQL + "\nSELECT dir_path FROM rooted"
PARENT_DIRS_OF_SOURCES_SQL = f"SELECT DISTINCT {_dir_sql('sourcefile')} AS dir_path FROM product_import"
REFERENCED_DIRS_SQL = f"""
SELECT DISTINCT {_dir_sql('sourcefile')} AS dir_path, 'source' AS source FROM product_import
UNION ALL
SELECT DISTINCT {_dir_sql('patchfile')}, 'patch' FROM product_import WHERE patchfile <> ''"""
UNREFERENCED_DIRS_SQL = (
    _CLIMB_SQL + ",\n" + _ROOTED_SQL + ",\n" + _KNOWN_SQL
    + "\nSELECT dir_path FROM rooted WHERE dir_path NOT IN (SELECT dir_path FROM known WHERE dir_path IS NOT NULL)"
)
MERGED_DIRS_SQL = (
    _CLIMB_SQL + ",\n" + _ROOTED_SQL + ",\n" + _KNOWN_SQL
    + "\nSELECT dir_path FROM rooted UNION SELECT dir_path FROM known WHERE dir_path IS NOT NULL "
    "AND dir_path NOT IN (SELECT path FROM full_paths)"
)
DEEPEST_DIRS_SQL = (
    _CLIMB_SQL
    + f"\nSELECT DISTINCT {_dir_sql('path')} AS dir_path FROM full_paths WHERE level = (SELECT max(level) FROM full_paths)"
)
KNOWN_DIRS_RIGHT_JOIN_SQL = (
    _CLIMB_SQL + ",\n" + _KNOWN_SQL
    + "\nSELECT k.dir_path, f.node_id FROM full_paths f RIGHT JOIN known k ON f.path = k.dir_path"
)
UNUSED_SUBTREES_SQL = (
    _CLIMB_SQL + ",\n" + _ROOTED_SQL + ",\n" + _KNOWN_SQL
    + """,
unused AS (SELECT dir_path FROM rooted r WHERE dir_path NOT IN (SELECT path FROM full_paths WHERE level = 1)
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.dir_path = r.dir_path OR starts_with(k.dir_path, r.dir_path || '/'))),
highest AS (SELECT dir_path FROM unused u WHERE NOT EXISTS (SELECT 1 FROM unused v WHERE starts_with(u.dir_path, v.dir_path || '/')))
SELECT dir_path, count(*) AS n_nodes FROM highest JOIN full_paths ON starts_with(path, dir_path || '/') GROUP BY dir_path"""
)
