"""Where jobs write, and the writers they use.

Jobs that must leave a table behind (the date dimension, the sanitised
complaints, repaired credentials, ...) write Parquet under a *table root*.
The root is, in order of preference:

1. the ``out_dir`` argument of the job;
2. the session setting ``ticketlens.table.dir``;
3. ``<checkpoint dir>/tables`` - the shared folder the cluster names in
   ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).

On a cluster a job never invents a machine-local folder: with none of the
three set it raises, because a local path would silently lose data. Only a
single-machine (``local`` master) session falls back to a fresh folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_DIR_KEY = "ticketlens.table.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder.

    Taken from the session when set (``SparkContext.setCheckpointDir`` or
    ``spark.checkpoint.dir``). A single-machine session (``local`` master) with
    none gets a fresh folder of its own; a cluster session with none has no
    checkpoint folder, and jobs that need one fail rather than write locally.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf and sc.master.startswith("local"):
        conf = tempfile.mkdtemp(prefix="run-")
    if conf:
        sc.setCheckpointDir(conf)
        return sc._jsc.sc().getCheckpointDir().get()
    return None


def table_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Resolve the folder under which jobs write their tables."""
    if out_dir:
        return out_dir
    conf = spark.conf.get(TABLE_DIR_KEY, None)
    if conf:
        return conf
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/tables"
    raise RuntimeError(
        "no output folder: pass out_dir, set the session option "
        f"{TABLE_DIR_KEY!r}, or set spark.checkpoint.dir to a shared folder"
    )


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds anything besides the leftovers of a write that did not finish."""
    fs, folder = _file_system(spark, path)
    return fs.exists(folder) and any(f.getPath().getName() != "_temporary" for f in fs.listStatus(folder))


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def list_folders(spark: SparkSession, path: str, files: bool = False) -> list[str]:
    """Names of the folders in a folder, or with ``files`` of its files; none if it doesn't exist."""
    fs, folder = _file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(folder) if f.isFile() == files] if fs.exists(folder) else []


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes in a folder."""
    fs, folder = _file_system(spark, path)
    return fs.getContentSummary(folder).getLength()


def output_path(spark: SparkSession, name: str, out_dir: str | None = None, source: str | None = None) -> str:
    """Location of table ``name`` under the table root.

    With ``source`` (the input folder a job read) the table gets a folder of
    its own per source: rerunning on the same input replaces it, while a run
    on other input never overwrites a table another caller may still read.
    """
    if source is not None:
        name = f"{name}-{hashlib.sha1(source.encode('utf-8')).hexdigest()[:12]}"
    return os.path.join(table_root(spark, out_dir), name)


def rebuild_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` replacing earlier contents, and return the written table.

    Reading the result back cuts the lineage, so later stages and retries start
    from stored files instead of recomputing the job. ``df`` must not read from
    ``path`` itself; jobs that rewrite their own input write a new path.
    """
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str, schema_of: DataFrame | None = None) -> None:
    """Append rows to a table, aligning columns by name and casting to its schema."""
    if schema_of is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of.schema.fields])
    df.write.mode("append").parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query as a temporary view, replacing any earlier definition."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def clone_table(df: DataFrame, path: str) -> DataFrame:
    """Copy a table's schema and rows to a working location."""
    return rebuild_table(df, path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the reliable checkpoint folder and continue from the stored copy.

    The frame is persisted first, so the checkpoint writes the computed rows
    instead of running the plan a second time; the cache is released once the
    stored copy exists. Later stages and retries start from the stored files.
    """
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist(blocking=False)
    return stored


def fresh_name(prefix: str) -> str:
    """A unique folder name for a scratch table of this run."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
