"""Searches and filters over tickets, customers, reps, complaints and comments.

Text searches ignore letter case: wildcard patterns use ``ilike`` (``%`` any
run, ``_`` one character, with a chosen escape character) and regular
expressions run with the case-insensitive, Unicode-aware flags. All of them
are single-scan filters that Spark evaluates inside whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import anchored, domain_part
from ..operators.maintenance import update_from_lookup
from ..sources.tables import Tables

# Complaint ids looked up by default.
DEFAULT_COMPLAINT_IDS = [10002, 10005, 10007, 10011, 10013, 10016, 10019, 10023]

# Comment patterns searched per product code by default (NULL matches any text).
DEFAULT_PRODUCT_PATTERNS: dict[str, str | None] = {
    "P104329": "%login%",
    "P129359": "%printer%",
    "P130656": None,
    "P005939": "%timeout%",
}

CUSTOMER_COLUMNS = ["custnum", "custname", "companycontact", "contactemail", "contactphone", "confirmationnum"]


def customer_like_search(spark: SparkSession, source_dir: str, pattern: str = r"%\_%", escape: str = "\\") -> DataFrame:
    """Customers whose email matches a wildcard pattern (case ignored, chosen escape character)."""
    c = Tables(spark, source_dir).customers
    return c.where(F.ilike(F.col("contactemail"), F.lit(pattern), F.lit(escape))).select(
        "custnum", "custname", "contactemail"
    )


def contact_name_filter(spark: SparkSession, source_dir: str, pattern: str = "A%") -> DataFrame:
    """Customers whose contact name - or customer name when the contact is NULL - matches a pattern."""
    c = Tables(spark, source_dir).customers
    return c.where(F.ilike(F.coalesce(F.col("companycontact"), F.col("custname")), F.lit(pattern))).select(
        *CUSTOMER_COLUMNS
    )


def customer_email_domain_filter(spark: SparkSession, source_dir: str, domain: str = "mail.example") -> DataFrame:
    """Customers whose email, from its first '@' on, ends with '@' and the domain (case ignored)."""
    c = Tables(spark, source_dir).customers
    part = F.lower(domain_part(F.col("contactemail")))
    return c.where(F.endswith(part, F.lit("@" + domain.lower()))).select("custnum", "contactemail")


def customer_modulo_sample(spark: SparkSession, source_dir: str, n: int = 5, r: int = 1) -> DataFrame:
    """Customers whose number modulo n equals r (the remainder takes the dividend's sign)."""
    if n == 0:
        raise ValueError("n must not be zero")
    c = Tables(spark, source_dir).customers
    return c.where(F.col("custnum") % F.lit(n) == F.lit(r)).select(*CUSTOMER_COLUMNS)


def ticket_regex_search(
    spark: SparkSession, source_dir: str, regex: str = "password|account", negate: bool = False
) -> DataFrame:
    """Tickets whose description matches (or, negated, fails) a regular expression.

    Case is ignored and the text is treated as Unicode; ``^`` and ``$`` anchor
    at the whole value. NULL descriptions are returned in neither mode.
    """
    t = Tables(spark, source_dir).tickets
    hit = F.col("description").rlike("(?iu)" + anchored(regex))
    return t.where(F.col("description").isNotNull() & (~hit if negate else hit)).select("ticketnum", "description")


def rep_name_regex_search(spark: SparkSession, source_dir: str, regex: str = "To[bn]y") -> DataFrame:
    """Support reps whose first name matches a regular expression anywhere, case ignored."""
    r = Tables(spark, source_dir).support_reps
    return r.where(F.col("repfname").rlike("(?iu)" + anchored(regex))).select("repid", "repfname", "replname")


def complaints_by_id(spark: SparkSession, source_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Complaint import rows with the given ids (repeats kept), key columns under friendly names."""
    ids = DEFAULT_COMPLAINT_IDS if ids is None else ids
    c = Tables(spark, source_dir).complaints_import
    return c.where(F.col("ticket_id").isin(ids)).select(
        F.col("ticket_id").alias("id"), F.col("time_of_issue").alias("issue_time"), F.col("location").alias("place")
    )


def product_comment_pattern_search(
    spark: SparkSession, source_dir: str, patterns: dict[str, str | None] | None = None
) -> DataFrame:
    """Comments on tickets of listed products that match the pattern chosen for the product.

    The pattern table comes from the caller; a NULL pattern
    matches any non-NULL comment text.
    """
    patterns = DEFAULT_PRODUCT_PATTERNS if patterns is None else patterns
    t = Tables(spark, source_dir)
    pat = spark.createDataFrame(list(patterns.items()), "prodcode string, _pattern string")
    links = t.ticket_products.select("ticketnum", "prodcode").join(pat, "prodcode")
    rows = links.join(t.ticket_assignments.select("ticketnum", "ticketrepnum"), "ticketnum").join(
        t.ticket_comments.select("ticketrepnum", "commenttext"), "ticketrepnum"
    )
    text = F.col("commenttext")
    match = F.when(F.col("_pattern").isNull(), text.isNotNull()).otherwise(F.ilike(text, F.col("_pattern")))
    return rows.where(match).select("ticketnum", "prodcode", "commenttext")


def ticket_customer_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticket with its customer's name; NULL when unmatched, an error on a double match."""
    t = Tables(spark, source_dir)
    tickets = t.tickets.select("ticketnum", "custnum")
    return update_from_lookup(tickets, t.customers.select("custnum", "custname"), ["custnum"], "custname")


# Reference SQL (DuckDB dialect) over the tables registered as views by name.

CUSTOMER_LIKE_SEARCH_SQL = r"""
SELECT custnum, custname, contactemail FROM customers WHERE contactemail ILIKE '%\_%' ESCAPE '\'"""

CONTACT_NAME_FILTER_SQL = """
SELECT custnum, custname, companycontact, contactemail, contactphone, confirmationnum
FROM customers WHERE coalesce(companycontact, custname) ILIKE 'A%'"""

CUSTOMER_EMAIL_DOMAIN_FILTER_SQL = """
SELECT custnum, contactemail FROM customers
WHERE contactemail IS NOT NULL
  AND ends_with(lower(CASE WHEN strpos(contactemail, '@') > 0 THEN substr(contactemail, strpos(contactemail, '@')) ELSE '' END),
                '@mail.example')"""

CUSTOMER_MODULO_SAMPLE_SQL = """
SELECT custnum, custname, companycontact, contactemail, contactphone, confirmationnum
FROM customers WHERE custnum % 5 = 1"""

TICKET_REGEX_SEARCH_SQL = """
SELECT ticketnum, description FROM tickets
WHERE description IS NOT NULL AND regexp_matches(description, '(?i)password|account')"""

REP_NAME_REGEX_SEARCH_SQL = """
SELECT repid, repfname, replname FROM support_reps WHERE regexp_matches(repfname, '(?i)To[bn]y')"""

COMPLAINTS_BY_ID_SQL = (
    "SELECT ticket_id AS id, time_of_issue AS issue_time, location AS place FROM complaints_import WHERE ticket_id IN ("
    + ", ".join(str(i) for i in DEFAULT_COMPLAINT_IDS)
    + ")"
)

PRODUCT_COMMENT_PATTERN_SEARCH_SQL = (
    "WITH pat(prodcode, pattern) AS (VALUES "
    + ", ".join(
        f"('{code}', {('NULL' if p is None else repr(p))})" for code, p in DEFAULT_PRODUCT_PATTERNS.items()
    )
    + """)
SELECT tp.ticketnum, tp.prodcode, c.commenttext
FROM ticket_products tp JOIN pat USING (prodcode)
JOIN ticket_assignments a ON a.ticketnum = tp.ticketnum
JOIN ticket_comments c ON c.ticketrepnum = a.ticketrepnum
WHERE CASE WHEN pat.pattern IS NULL THEN c.commenttext IS NOT NULL ELSE c.commenttext ILIKE pat.pattern END"""
)

TICKET_CUSTOMER_LOOKUP_SQL = """
SELECT t.ticketnum, t.custnum, (SELECT c.custname FROM customers c WHERE c.custnum = t.custnum) AS custname
FROM tickets t"""
