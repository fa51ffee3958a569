"""Text-file loading and report export.

``load_csv`` bulk-loads comma-separated CRLF text under a declared schema and
fails on malformed lines instead of guessing. ``export_csv`` writes a report
as ';'-separated, fully quoted CRLF text in a folder stamped with the run time.
Both are plain Spark CSV reads and writes, split across executors.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# What the reader puts in place of a field without text or quotes; no text file holds this character.
_MISSING = "\u0000"


# How an exported report writes NULL. A text that looks like it gets one more backslash in front.
NULL_MARK = r"\N"


def load_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text into ``schema``; a line with the wrong field count fails the job.

    Fields with the separator, quotes or line breaks are quoted, inner quotes
    doubled. An empty field without quotes loads as NULL, a quoted one as empty
    text. Lines may end in CR LF or LF; the reader's line splitting removes
    both. Files are read in splits. ``multi_line`` allows line breaks inside
    quotes but reads each file in one task.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("nullValue", _MISSING)
        .option("enforceSchema", True)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, sep: str = ",", quote_all: bool = False) -> None:
    """Write comma-separated CRLF text with a header line."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("quoteAll", quote_all)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\r\n")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def stamped_name(prefix: str, run_time: _dt.datetime) -> str:
    """Report name: prefix followed by ``_yyyy_MM_dd_HH_mm_ss`` of the run time."""
    return f"{prefix}_{run_time.strftime('%Y_%m_%d_%H_%M_%S')}"


def export_csv(df: DataFrame, folder: str, prefix: str, run_time: _dt.datetime) -> str:
    """Export a report: one header line, ';' separators, every field quoted, CRLF, UTF-8.

    NULL is written as ``NULL_MARK``, so that it differs from an empty text.
    The header is the first part file, so the parts joined in order are one report.
    The output lands in ``folder/<prefix>_yyyy_MM_dd_HH_mm_ss``. An earlier
    export with the same stamp is never overwritten: the write fails instead.
    Returns the folder written.
    """
    target = os.path.join(folder, stamped_name(prefix, run_time))
    header = df.sparkSession.range(0, 1, 1, 1).select(*[F.lit(c).alias(c) for c in df.columns])
    texts = {c: F.col(c).cast("string") for c in df.columns}
    marked = {c: F.when(t.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), t)).otherwise(F.coalesce(t, F.lit(NULL_MARK))) for c, t in texts.items()}
    (
        header.unionAll(df.select(*[t.alias(c) for c, t in marked.items()]))
        .write.mode("errorifexists")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("sep", ";")
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("lineSep", "\r\n")
        .option("encoding", "UTF-8")
        .csv(target)
    )
    return target


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported report back under its schema, without its header line; line breaks in texts come back as LF."""
    texts = (
        spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema]))
        .option("header", False)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _MISSING)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    is_header = F.lit(True)
    for f in schema:
        is_header = is_header & F.col(f.name).eqNullSafe(F.lit(f.name))
    own = {f.name: F.when(F.col(f.name).rlike(r"^\\{2,}N\z"), F.expr(f"substr(`{f.name}`, 2)")).otherwise(F.nullif(F.col(f.name), F.lit(NULL_MARK))) for f in schema}
    return texts.where(~is_header).select(*[own[f.name].cast(f.dataType).alias(f.name) for f in schema])
