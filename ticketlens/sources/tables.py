"""Declared schemas of the service-desk tables and a reader that enforces them.

Every table is read under its declared schema, never inferred, so a job sees
the same types whatever produced the files. Parquet column pruning and filter
pushdown still apply: callers select only what they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(("prodcode", _S), ("prodname", _S)),
    "support_reps": _schema(("repid", _S), ("repfname", _S), ("replname", _S), ("pskslt", _S)),
    "rep_credentials": _schema(("repid", _S), ("reppw", _S)),
    "product_import": _schema(
        ("prodname", _S), ("sourcefile", _S), ("patchnum", _S), ("patchfile", _S)
    ),
    "customers": _schema(
        ("custnum", _L),
        ("custname", _S),
        ("companycontact", _S),
        ("contactemail", _S),
        ("contactphone", _S),
        ("confirmationnum", _S),
    ),
    "tickets": _schema(
        ("ticketnum", _L),
        ("custnum", _L),
        ("statuscode", _S),
        ("priority", _S),
        ("description", _S),
        ("resolution", _S),
        ("opendatetime", _TS),
        ("closedatetime", _TS),
    ),
    "ticket_products": _schema(("ticketnum", _L), ("prodcode", _S)),
    "ticket_assignments": _schema(
        ("ticketrepnum", _L), ("ticketnum", _L), ("repid", _S), ("assigntime", _TS)
    ),
    "ticket_comments": _schema(
        ("commentnum", _L), ("ticketrepnum", _L), ("commenttext", _S), ("commentdatetime", _TS)
    ),
    "complaints_import": _schema(
        ("ticket_id", _L),
        *[
            (c, _S)
            for c in (
                "ticket_created",
                "date_created",
                "date_of_issue",
                "time_of_issue",
                "form",
                "method",
                "issue",
                "caller_id_number",
                "type_of_call_or_message",
                "advertiser_business_number",
                "city",
                "state",
                "zip",
                "location",
            )
        ],
    ),
    "file_nodes": _schema(("filedirid", _S), ("filedirname", _S), ("parentdir", _S)),
    "recall_campaigns": _schema(
        ("campaign", _S),
        ("report_date", T.DateType()),
        ("manufacturer", _S),
        ("cat_code", _S),
        ("net_affected", _L),
        ("net_remaining", _L),
        ("completion_rate", T.DoubleType()),
    ),
}

COMPLAINT_COLUMNS: list[str] = [f.name for f in SCHEMAS["complaints_import"].fields]


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-file-per-table Parquet data."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a declared table from ``source_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).tickets``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
