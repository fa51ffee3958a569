"""The service-desk jobs.

Each job is a function ``job(spark, source_dir, **options) -> DataFrame`` that
reads the tables it needs from ``source_dir`` (one Parquet file per table)
under their declared schemas. Jobs that must leave a table behind write it
under the table root (see ``ticketlens.sources.storage``) and return the
written table.
"""

from . import (
    audits, calendar, comment_store, comments, complaints, directories, followups, pairs, protection, searches, timeline, usage, warehouse,
)

__all__ = [
    "audits",
    "calendar",
    "comment_store",
    "comments",
    "complaints",
    "directories",
    "followups",
    "pairs",
    "protection",
    "searches",
    "timeline",
    "usage",
    "warehouse",
]
