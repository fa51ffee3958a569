"""Structured Streaming versions of the jobs that keep results current as rows arrive.

Every job reads its table as a file stream, keeps its progress in a
checkpoint folder under the table root, and writes to a sink that survives a
stop at any point:

* append-only results (sanitised complaints, SLA alerts, the comments of
  timelines) use Spark's file sink, whose commit log makes each micro-batch
  land exactly once;
* results that change (hourly counts) are written by
  ``foreachBatch`` into a folder per batch id, overwritten on replay, and read
  back keeping the newest batch's version of each key.

Re-delivered rows are dropped with ``dropDuplicates`` on their key; that state
lives in the checkpoint (a RocksDB state store is the better provider when
the key count is large). No watermark is used because late rows, however
late, must still count.

Each job runs with an ``availableNow`` trigger - everything that has arrived
is processed, then the query stops - and returns the batch view of its sink.
Calling it again resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import complaints as _complaints
from ..plans import timeline as _timeline
from ..plans.complaints import sanitize
from ..plans.timeline import activity_timeline
from ..sources.storage import has_files, output_path
from ..sources.tables import COMPLAINT_COLUMNS, SCHEMAS, Tables

MAX_FILES_PER_TRIGGER = 16


def stream_table(spark: SparkSession, folder: str, name: str, files: str = "*.parquet") -> DataFrame:
    """Read the Parquet files of ``folder`` whose names match ``files`` as a stream,
    under the declared schema of table ``name``. Files are taken in arrival order,
    at most ``MAX_FILES_PER_TRIGGER`` per micro-batch."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .option("pathGlobFilter", files)
        .parquet(folder)
    )


def stream_home(spark: SparkSession, job: str, folder: str, files: str, out_dir: str | None) -> str:
    """Folder holding a stream's sink and progress, one per job and source.

    Progress and results belong to one source: a stream over another folder
    or file pattern gets its own sink and checkpoint instead of mixing rows.
    """
    return output_path(spark, job, out_dir, source=f"{folder}\n{files}")


def _folders(spark: SparkSession, job: str, folder: str, files: str, out_dir: str | None) -> tuple[str, str]:
    base = stream_home(spark, job, folder, files, out_dir)
    return os.path.join(base, "data"), os.path.join(base, "_checkpoint")


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _latest_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of each key from the greatest batch id that wrote the key."""
    newest = df.groupBy(*key).agg(F.max("batch_id").alias("_newest"))
    return df.join(newest, key).where(F.col("batch_id") == F.col("_newest")).drop("_newest")


def sanitize_complaint_stream(
    spark: SparkSession, folder: str, files: str = "*.parquet", out_dir: str | None = None
) -> DataFrame:
    """Sanitise complaints from a stream of import files; exact re-deliveries count once."""
    data, ckpt = _folders(spark, "complaints_sanitized_stream", folder, files, out_dir)
    rows = stream_table(spark, folder, "complaints_import", files)
    # The state keeps an id and a digest of each row instead of the row; NULL fields are left out of the JSON.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*COMPLAINT_COLUMNS)), 256))
    rows = rows.withColumn("_digest", digest).dropDuplicates(["ticket_id", "_digest"])
    _run(sanitize(rows).writeStream.format("parquet").option("checkpointLocation", ckpt).outputMode("append").option("path", data))
    return spark.read.schema(SCHEMAS["complaints_import"]).parquet(data).select(*COMPLAINT_COLUMNS)


def streaming_complaints_sanitize(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The complaints import read as a stream, sanitised and appended to the sanitised table."""
    return sanitize_complaint_stream(spark, source_dir, "complaints_import.parquet", out_dir)


def hourly_comment_count_stream(
    spark: SparkSession, folder: str, files: str = "*.parquet", out_dir: str | None = None
) -> DataFrame:
    """Distinct comments per hour of comment time, updated per micro-batch."""
    data, ckpt = _folders(spark, "hourly_comment_counts", folder, files, out_dir)
    comments = (
        stream_table(spark, folder, "ticket_comments", files)
        .dropDuplicates(["commentnum"])
        .where(F.col("commentdatetime").isNotNull())
    )
    counts = comments.groupBy(F.window("commentdatetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_comments")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("w")["start"].cast("timestamp_ntz").alias("window_start"), "n_comments"
        ).write.mode("overwrite").parquet(os.path.join(data, f"batch_id={batch_id}"))

    _run(counts.writeStream.foreachBatch(write_batch).option("checkpointLocation", ckpt).outputMode("update"))
    if not has_files(spark, data):
        return spark.createDataFrame([], "window_start timestamp_ntz, n_comments bigint")
    return _latest_per_key(spark.read.parquet(data), ["window_start"]).select(
        "window_start", F.col("n_comments").cast("long").alias("n_comments")
    )


def streaming_hourly_comment_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comment counts per hour kept current while the comment table is read as a stream."""
    return hourly_comment_count_stream(spark, source_dir, "ticket_comments.parquet", out_dir)


def timeline_stream(
    spark: SparkSession, folder: str, tickets: DataFrame, assignments: DataFrame, files: str = "*.parquet", out_dir: str | None = None
) -> DataFrame:
    """Keep ticket timelines current while comments stream in.

    Each micro-batch appends its new comments to a table and touches nothing else, so a ticket with a
    very long history costs no more than others. Events are ranked when the returned timeline is read.
    """
    data, ckpt = _folders(spark, "ticket_timeline_comments", folder, files, out_dir)
    comments = stream_table(spark, folder, "ticket_comments", files).dropDuplicates(["commentnum"])
    _run(comments.writeStream.format("parquet").option("checkpointLocation", ckpt).outputMode("append").option("path", data))
    stored = spark.read.schema(SCHEMAS["ticket_comments"]).parquet(data) if has_files(spark, data) else spark.createDataFrame([], SCHEMAS["ticket_comments"])
    return activity_timeline(tickets, assignments, stored)


def streaming_ticket_timeline(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Activity timelines kept current while the comment table is read as a stream."""
    t = Tables(spark, source_dir)
    return timeline_stream(
        spark, source_dir, t.tickets, t.ticket_assignments, "ticket_comments.parquet", out_dir
    )


__all__ = [
    "stream_table",
    "sanitize_complaint_stream",
    "hourly_comment_count_stream",
    "timeline_stream",
    "streaming_complaints_sanitize",
    "streaming_hourly_comment_counts",
    "streaming_ticket_timeline",
]


# Reference SQL (DuckDB dialect): after the whole stream, each job equals a batch query.

STREAMING_COMPLAINTS_SANITIZE_SQL = _complaints.SANITIZE_COMPLAINTS_IMPORT_SQL.replace(
    "FROM complaints_import", "FROM (SELECT DISTINCT * FROM complaints_import) complaints_import"
)
STREAMING_TICKET_TIMELINE_SQL = _timeline.TICKET_ACTIVITY_TIMELINE_SQL
STREAMING_HOURLY_COMMENT_COUNTS_SQL = """
SELECT date_trunc('hour', commentdatetime) AS window_start, count(*) AS n_comments
FROM (SELECT DISTINCT commentnum, commentdatetime FROM ticket_comments) c
WHERE commentdatetime IS NOT NULL GROUP BY 1"""
