"""A clean comment table kept by merging incoming batches on the comment number.

A merge only appends its batch as it came, as a version of its own, so no row moves and it costs what the
batch costs, whatever the size of the table. Reading takes one row of each key, from the newest version that has it. Once the appended
versions outweigh the rows they were appended to, these newest rows are written as the start of
a new generation; a table that doubles before each such step is rewritten rarely. Merging a batch again
leaves the table's rows as they were. Earlier generations stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import list_folders, size_of

COMMENT_COLUMNS = ["commentnum", "ticketrepnum", "commenttext", "commentdatetime"]


def _numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers of all finished parts ``name=N`` of a table, ascending."""
    parts = [p for p in list_folders(spark, path) if p.startswith(f"{name}=")]
    return sorted(int(p.split("=")[1]) for p in parts)


def _versions(spark: SparkSession, path: str) -> tuple[str, list[int]]:
    """The newest generation whose first version is complete, and its versions."""
    for generation in reversed(_numbers(spark, path, "generation")):
        folder = f"{path}/generation={generation}"
        versions = [v for v in _numbers(spark, folder, "version") if "_SUCCESS" in list_folders(spark, f"{folder}/version={v}", files=True)]
        if versions[:1] == [0]:
            return folder, versions
    return f"{path}/generation=0", []


def _append(rows: DataFrame, folder: str, version: int) -> None:
    rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{folder}/version={version}")


def merge_by_key(spark: SparkSession, target_path: str, batch: DataFrame, key: str) -> None:
    """Upsert ``batch`` into the table at ``target_path`` by ``key`` (new keys inserted, known keys replaced)."""
    folder, versions = _versions(spark, target_path)
    _append(batch, folder, versions[-1] + 1 if versions else 0)
    if versions and sum(size_of(spark, f"{folder}/version={v}") for v in versions[1:]) > size_of(spark, f"{folder}/version=0"):
        generation = int(folder.rsplit("=", 1)[1]) + 1
        _append(read_store(spark, target_path, batch.columns, key), f"{target_path}/generation={generation}", 0)


def read_store(spark: SparkSession, target_path: str, cols: list[str] = COMMENT_COLUMNS, key: str = "commentnum") -> DataFrame:
    """The table's rows, one for each key, from the newest version that has it."""
    folder, versions = _versions(spark, target_path)
    rows = spark.read.option("basePath", folder).parquet(*[f"{folder}/version={v}" for v in versions])
    newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct("version", *cols)).alias("_row"))
    return newest.select(*[F.col(f"_row.{c}") for c in cols])


def upsert_comment_batches(spark: SparkSession, batches: list[DataFrame], target_path: str) -> DataFrame:
    """Merge each batch of comment rows into the clean comment table, in order, and return it."""
    for b in batches:
        merge_by_key(spark, target_path, b.select(*COMMENT_COLUMNS), "commentnum")
    return read_store(spark, target_path)
