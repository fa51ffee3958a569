"""Which products are used by the same customers, answered for any period from monthly summaries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import output_path, rebuild_table
from ..sources.tables import Tables

# A sketch holds up to 2**14 customers exactly; beyond that, counts are off by about 1%.
SKETCH_BITS = 14
# Products are compared in blocks, so that pairs spread over up to BLOCKS**2 tasks.
BLOCKS = 8


def monthly_customers(t: Tables) -> DataFrame:
    """(prodcode, month, customers): a sketch of the customers who opened a ticket on a catalog product in a month."""
    links = t.ticket_products.join(t.products.select("prodcode").distinct(), "prodcode", "left_semi")
    tickets = t.tickets.select("ticketnum", "custnum", F.trunc("opendatetime", "month").alias("month"))
    used = links.join(tickets, "ticketnum").where("custnum IS NOT NULL")
    return used.groupBy("prodcode", "month").agg(F.theta_sketch_agg("custnum", SKETCH_BITS).alias("customers"))


def shared_customers(summary: DataFrame, first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """(prodcode_a, prodcode_b, n_shared, n_either) of every two products with customers from month ``first`` to ``last``.

    Works on the monthly summaries alone. A customer of several months counts once.
    """
    if first is not None:
        summary = summary.where(F.col("month") >= F.trunc(F.lit(first), "month"))
    if last is not None:
        summary = summary.where(F.col("month") <= F.lit(last))
    products = summary.groupBy("prodcode").agg(F.theta_union_agg("customers", SKETCH_BITS).alias("customers"))
    block, blocks = F.pmod(F.hash("prodcode"), F.lit(BLOCKS)), F.sequence(F.lit(0), F.lit(BLOCKS - 1))
    a = products.select(F.col("prodcode").alias("prodcode_a"), F.col("customers").alias("a"), block.alias("i"), F.explode(blocks).alias("j"))
    b = products.select(F.col("prodcode").alias("prodcode_b"), F.col("customers").alias("b"), F.explode(blocks).alias("i"), block.alias("j"))
    pairs = a.join(b, ["i", "j"]).where("prodcode_a < prodcode_b")
    return pairs.select(
        "prodcode_a",
        "prodcode_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("n_shared"),
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS)).alias("n_either"),
    )


def product_customer_overlap(
    spark: SparkSession, source_dir: str, first: _dt.date | None = None, last: _dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """How many customers any two products share from month ``first`` to ``last`` (default: all), to see which are used together.

    Writes the monthly customer summary of each product; shared_customers answers other periods from it.
    """
    path = output_path(spark, "product_customers_by_month", out_dir, source=source_dir)
    return shared_customers(rebuild_table(monthly_customers(Tables(spark, source_dir)), path), first, last)


# Reference SQL (DuckDB dialect) over the tables registered as views by name.

PRODUCT_CUSTOMER_OVERLAP_SQL = """
WITH u AS (SELECT DISTINCT prodcode, custnum FROM ticket_products JOIN tickets USING (ticketnum) WHERE prodcode IN (SELECT prodcode FROM products)),
n AS (SELECT prodcode, count(*) AS n FROM u GROUP BY prodcode),
s AS (SELECT a.prodcode AS a, b.prodcode AS b, count(*) AS n FROM u a JOIN u b USING (custnum) GROUP BY ALL)
SELECT a.prodcode AS prodcode_a, b.prodcode AS prodcode_b, coalesce(s.n, 0) AS n_shared, a.n + b.n - coalesce(s.n, 0) AS n_either
FROM n a JOIN n b ON a.prodcode < b.prodcode LEFT JOIN s ON s.a = a.prodcode AND s.b = b.prodcode"""
