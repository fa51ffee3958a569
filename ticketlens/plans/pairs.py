"""Neighbour pairs: consecutive numbers, consecutive ranks, consecutive customers.

Every pairing is an equi-join on a shifted key (n and n + 1) plus the "same
customer" column, so no pair is found by a cross product or a window over the
whole table. Global ranks come from the skew-safe ranking operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import domain_part
from ..operators.ranking import ranked_rows, time_bucket
from ..sources.tables import Tables

PAIR_COLUMNS = ["a_ticketnum", "a_custnum", "b_ticketnum", "b_custnum"]
RANK_BUCKET_SECONDS = 3600


def _side(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def shifted_pairs(df: DataFrame, key: str, same: list[str], extra: list[str] | None = None) -> DataFrame:
    """Rows a, b with b.key = a.key + 1 and equal ``same`` columns, as a_*/b_* columns."""
    cols = [key, *same, *(extra or [])]
    a = _side(df, "a_", cols)
    b = _side(df, "b_", cols)
    cond = [(F.col(f"a_{key}") + 1) == F.col(f"b_{key}")] + [F.col(f"a_{c}") == F.col(f"b_{c}") for c in same]
    return a.join(b, cond)


def adjacent_ticket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets numbered n and n+1 that belong to the same customer."""
    t = Tables(spark, source_dir).tickets.select("ticketnum", "custnum")
    return shifted_pairs(t, "ticketnum", ["custnum"]).select(*PAIR_COLUMNS)


def _ranked_pairs(spark: SparkSession, source_dir: str, rank_col: str) -> DataFrame:
    t = Tables(spark, source_dir).tickets.select("ticketnum", "custnum", "opendatetime")
    r = ranked_rows(t, [], "opendatetime", time_bucket("opendatetime", RANK_BUCKET_SECONDS))
    pairs = shifted_pairs(r.select("ticketnum", "custnum", F.col(rank_col).alias("_k")), "_k", ["custnum"], ["ticketnum"])
    return pairs.select("a_ticketnum", "a_custnum", "b_ticketnum", "b_custnum")


def adjacent_rank_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same-customer tickets whose global opening ranks (with gaps) are n and n+1."""
    return _ranked_pairs(spark, source_dir, "_rank")


def adjacent_dense_rank_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same-customer tickets whose opening times are consecutive distinct times of the table."""
    return _ranked_pairs(spark, source_dir, "_dense")


def adjacent_domain_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutively numbered customers whose email domains match, b's domain acting as a pattern."""
    c = Tables(spark, source_dir).customers.select(
        "custnum", "contactemail", domain_part(F.col("contactemail")).alias("_dom")
    )
    pairs = shifted_pairs(c, "custnum", [], ["contactemail", "_dom"])
    pattern = F.replace(F.col("b__dom"), F.lit("\\"), F.lit("\\\\"))  # only % and _ are wildcards
    return pairs.where(F.ilike(F.col("a__dom"), pattern)).select(
        "a_custnum", "a_contactemail", "b_custnum", "b_contactemail"
    )


# Reference SQL (DuckDB dialect) over the tables registered as views by name.

ADJACENT_TICKET_PAIRS_SQL = """
SELECT a.ticketnum AS a_ticketnum, a.custnum AS a_custnum, b.ticketnum AS b_ticketnum, b.custnum AS b_custnum
FROM tickets a JOIN tickets b ON b.ticketnum = a.ticketnum + 1 AND b.custnum = a.custnum"""

_RANKED_PAIRS_SQL = """
WITH r AS (SELECT ticketnum, custnum, {fn}() OVER (ORDER BY opendatetime) AS k FROM tickets)
SELECT a.ticketnum AS a_ticketnum, a.custnum AS a_custnum, b.ticketnum AS b_ticketnum, b.custnum AS b_custnum
FROM r a JOIN r b ON b.k = a.k + 1 AND b.custnum = a.custnum"""

ADJACENT_RANK_PAIRS_SQL = _RANKED_PAIRS_SQL.format(fn="rank")
ADJACENT_DENSE_RANK_PAIRS_SQL = _RANKED_PAIRS_SQL.format(fn="dense_rank")

ADJACENT_DOMAIN_PAIRS_SQL = """
WITH d AS (SELECT custnum, contactemail,
                  CASE WHEN contactemail IS NULL THEN NULL
                       WHEN strpos(contactemail, '@') > 0 THEN substr(contactemail, strpos(contactemail, '@'))
                       ELSE '' END AS dom
           FROM customers)
SELECT a.custnum AS a_custnum, a.contactemail AS a_contactemail, b.custnum AS b_custnum, b.contactemail AS b_contactemail
FROM d a JOIN d b ON b.custnum = a.custnum + 1
WHERE a.dom ILIKE b.dom ESCAPE '\\'"""
