"""Cleansing the raw consumer-complaints import.

The import is all text, and missing values arrive as 'None', '' or blanks.
Cleansing is one narrow projection - no shuffle - that nulls those sentinels,
normalises the free-text time of issue to 'h:mm AM/PM' and flattens line
breaks in locations. Audits and lookups over the same import live here too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import (
    CLOCK_PREFIX_PATTERN,
    CLOCK_SUFFIX_PATTERN,
    CLOCK_TIME_PATTERN,
    STATE_ZIP_COORDS_PATTERN,
    collapse_spaces,
    flatten_line_breaks,
    is_sentinel,
    normalize_clock,
    nullify,
)
from ..operators.components import connected_components
from ..operators.maintenance import update_from_join
from ..operators.ranking import prefix_bucket, row_numbers
from ..sources.storage import cut_lineage, output_path, rebuild_table
from ..sources.tables import COMPLAINT_COLUMNS, Tables

# Columns whose sentinel values ('None', '', blanks) mean "missing".
OPTIONAL_COLUMNS = [
    "date_of_issue",
    "time_of_issue",
    "method",
    "issue",
    "caller_id_number",
    "type_of_call_or_message",
    "advertiser_business_number",
    "city",
    "state",
    "zip",
    "location",
]


def nullify_sentinels(df: DataFrame, cols: list[str] = OPTIONAL_COLUMNS) -> DataFrame:
    """Sentinel values become NULL in ``cols``; everything else passes unchanged."""
    return df.withColumns({c: nullify(F.col(c)) for c in cols})


def sanitize(df: DataFrame) -> DataFrame:
    """The whole cleanse: sentinels to NULL, time of issue normalised, location flattened."""
    cleaned = {c: nullify(F.col(c)) for c in OPTIONAL_COLUMNS}
    cleaned["time_of_issue"] = normalize_clock(F.col("time_of_issue"))
    cleaned["location"] = F.regexp_replace(nullify(F.col("location")), r"\r?\n", " ")
    return df.select(*[cleaned.get(c, F.col(c)).alias(c) for c in COMPLAINT_COLUMNS])


def sanitize_complaints_import(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse the import (read under its all-text schema) and write the sanitised table."""
    raw = Tables(spark, source_dir).complaints_import
    return rebuild_table(sanitize(raw), output_path(spark, "complaints_sanitized", out_dir, source=source_dir))


def nullify_complaint_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    """All fifteen import columns with sentinels in the optional text columns turned into NULL."""
    return nullify_sentinels(Tables(spark, source_dir).complaints_import).select(*COMPLAINT_COLUMNS)


def normalize_clock_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw time of issue beside its normalised 'h:mm AM/PM' form (NULL when not a clock time)."""
    c = Tables(spark, source_dir).complaints_import
    return c.select("ticket_id", F.col("time_of_issue").alias("raw"), normalize_clock("time_of_issue").alias("time_of_issue"))


def extract_clock_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading h:mm and the trailing AM/PM marker of each time of issue, as written."""
    c = Tables(spark, source_dir).complaints_import
    t = F.col("time_of_issue")
    return c.select(
        "ticket_id",
        "time_of_issue",
        F.regexp_substr(t, F.lit(CLOCK_PREFIX_PATTERN)).alias("clock"),
        F.regexp_substr(t, F.lit(CLOCK_SUFFIX_PATTERN)).alias("marker"),
    )


def clean_complaint_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations and times with line breaks turned into spaces and runs of spaces collapsed."""
    c = Tables(spark, source_dir).complaints_import
    return c.select(
        "ticket_id",
        collapse_spaces(flatten_line_breaks("location")).alias("location"),
        collapse_spaces(flatten_line_breaks("time_of_issue")).alias("time_of_issue"),
    )


# Formats audited per column: (format name, column, pattern).
AUDITED_FORMATS = [
    ("clock_time", "time_of_issue", CLOCK_TIME_PATTERN),
    ("state_zip_coords", "location", STATE_ZIP_COORDS_PATTERN),
]


def audit_formats(df: DataFrame, formats=AUDITED_FORMATS) -> DataFrame:
    """One row per (row, failed format) among non-sentinel values, in a single scan."""
    fails = [
        F.when(
            F.col(col).isNotNull() & ~is_sentinel(F.col(col)) & ~F.col(col).rlike(pattern),
            F.struct(F.lit(name).alias("format"), F.col(col).alias("value")),
        )
        for name, col, pattern in formats
    ]
    return (
        df.select("ticket_id", F.explode(F.array(*fails)).alias("f"))
        .where(F.col("f").isNotNull())
        .select(F.col("f")["format"].alias("format"), "ticket_id", F.col("f")["value"].alias("value"))
    )


def audit_complaint_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complaint rows whose time of issue or location fails its expected format."""
    return audit_formats(Tables(spark, source_dir).complaints_import)


def complaint_conflicts(df: DataFrame) -> DataFrame:
    """Distinct import rows, each marked 'ok' (its id has one distinct row) or 'conflict'.

    Deduplication hashes whole rows, so an id delivered very many times is
    still spread over tasks; the per-id count combines partially on the map
    side and is joined back (adaptive execution splits a skewed id).
    """
    distinct_rows = df.dropDuplicates(COMPLAINT_COLUMNS)
    n = distinct_rows.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.join(n, "ticket_id").select(
        *COMPLAINT_COLUMNS,
        F.when(F.col("_n") == 1, F.lit("ok")).otherwise(F.lit("conflict")).alias("status"),
    )


def dedupe_complaints(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per re-delivered complaint, conflicting deliveries set aside in a quarantine table."""
    merged = rebuild_table(
        complaint_conflicts(Tables(spark, source_dir).complaints_import), output_path(spark, "complaints_deduped", out_dir, source=source_dir)
    )
    rebuild_table(merged.where(F.col("status") == "conflict"), output_path(spark, "complaints_quarantine", out_dir, source=source_dir))
    return merged


def assign_complaint_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive surrogate numbers for every import row, in creation-text then id order."""
    c = Tables(spark, source_dir).complaints_import.select("ticket_created", "ticket_id")
    numbered = row_numbers(c, ["ticket_created", "ticket_id"], prefix_bucket("ticket_created", 13), "row_id")
    return numbered.select(F.col("row_id").cast("long").alias("row_id"), "ticket_id", "ticket_created")


def complete_addresses(cleaned: DataFrame) -> DataFrame:
    """Sanitised complaints with missing states, zips and cities filled in where the data leave no doubt.

    A missing state or zip comes from the row's own location. A missing city comes from the rows with
    the same state and zip, if all cities there agree. Values already present never change.
    """
    located = F.col("location").rlike(STATE_ZIP_COORDS_PATTERN)
    placed = cleaned.withColumns({
        "state": F.coalesce("state", F.when(located, F.left("location", F.lit(2)))),
        "zip": F.coalesce("zip", F.when(located, F.substring("location", 4, 5))),
    })
    cities = placed.where("state IS NOT NULL AND zip IS NOT NULL AND city IS NOT NULL")
    cities = cities.groupBy("state", "zip").agg(F.min("city").alias("_city"), F.max("city").alias("_last"))
    # Only rows that lack a city meet the lookup, so neither full rows nor NULL keys pile up in one task.
    lacking = F.col("city").isNull() & F.col("state").isNotNull() & F.col("zip").isNotNull()
    filled = placed.where(lacking).join(cities.where("_city = _last"), ["state", "zip"], "left").withColumn("city", F.col("_city"))
    return placed.where(~lacking).select(*COMPLAINT_COLUMNS).unionByName(filled.select(*COMPLAINT_COLUMNS))


def complete_complaint_addresses(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sanitised complaints with their addresses completed, see complete_addresses."""
    completed = complete_addresses(sanitize(Tables(spark, source_dir).complaints_import))
    return rebuild_table(completed, output_path(spark, "complaints_completed", out_dir, source=source_dir))


def complaint_number_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone numbers that complaints tie together, directly or through others, to reveal campaigns behind changing numbers.

    A complaint links its caller ID with the business number it advertises. Each number comes with the least
    number of its group, the size of the group and the complaints that name any of its numbers.
    """
    c = Tables(spark, source_dir).complaints_import
    rows = c.select("ticket_id", nullify("caller_id_number").alias("a"), nullify("advertiser_business_number").alias("b")).distinct()
    groups = connected_components(rows.select("a", "b"))
    numbers = rows.select(F.explode(F.array("a", "b")).alias("number")).where("number IS NOT NULL").distinct()
    numbers = numbers.join(groups, F.col("number") == F.col("node"), "left")
    numbers = cut_lineage(numbers.select("number", F.coalesce("component", "number").alias("group_number")))
    named = rows.select("ticket_id", F.coalesce("a", "b").alias("number")).join(numbers, "number")  # both numbers are of one group
    complaints = named.select("group_number", "ticket_id").distinct().groupBy("group_number").agg(F.count("ticket_id").alias("n_complaints"))
    sizes = numbers.groupBy("group_number").agg(F.count("*").alias("n_numbers"))
    return numbers.join(sizes, "group_number").join(complaints, "group_number").select("number", "group_number", "n_numbers", "n_complaints")


# How the issue of a corrected delivery ends.
CORRECTION_MARK = " (corrected)"


def apply_complaint_corrections(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the import with corrected issues copied into the complaints they correct.

    Complaints without a correction keep their issue, as do those whose corrections disagree; these
    corrections are set aside in a quarantine table. A correction without an original stands for itself.
    """
    rows = Tables(spark, source_dir).complaints_import.distinct()
    corrects = F.coalesce(F.endswith("issue", F.lit(CORRECTION_MARK)), F.lit(False))
    originals, corrections = rows.where(~corrects), rows.where(corrects)
    issues = corrections.groupBy("ticket_id").agg(F.min("issue").alias("issue"), F.max("issue").alias("_last"))
    agreed = issues.where("issue = _last").select("ticket_id", "issue")
    corrected = update_from_join(originals, agreed, ["ticket_id"], {"issue": "issue"})
    alone = corrections.join(originals.select("ticket_id"), "ticket_id", "left_anti").select(*COMPLAINT_COLUMNS)
    disputed = corrections.join(issues.where("issue <> _last").select("ticket_id"), "ticket_id", "left_semi").select(*COMPLAINT_COLUMNS)
    rebuild_table(disputed, output_path(spark, "complaint_corrections_disputed", out_dir, source=source_dir))
    return rebuild_table(corrected.unionByName(alone).distinct(), output_path(spark, "complaints_corrected", out_dir, source=source_dir))


def complaint_volume_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct complaints per month of creation, state and issue, with all subtotals.

    ``all_months``, ``all_states`` and ``all_issues`` tell a row that sums over a column from one where the value is missing.
    """
    c = sanitize(Tables(spark, source_dir).complaints_import)
    day = F.when(F.col("date_created").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("date_created").try_cast("date"))
    c = c.select("ticket_id", F.trunc(day, "month").alias("month"), "state", "issue").distinct()
    totals = c.cube("month", "state", "issue").agg(
        *[(F.grouping(col) == 1).alias(name) for col, name in (("month", "all_months"), ("state", "all_states"), ("issue", "all_issues"))],
        F.count_distinct("ticket_id").alias("n_complaints"),
    )
    return totals


# Reference SQL (DuckDB dialect) over the tables registered as views by name.


def _nullify_sql(c: str) -> str:
    return f"CASE WHEN lower({c}) = 'none' OR regexp_matches({c}, '^\\s*$') THEN NULL ELSE {c} END"


def _clock_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{CLOCK_TIME_PATTERN}') THEN "
        f"regexp_replace(regexp_replace({c}, '(?i) *[ap][.,]?m[.,]?$', ''), ' +', ' ', 'g') || ' ' || "
        f"upper(regexp_extract({c}, '(?i)([ap])[.,]?m[.,]?$', 1)) || 'M' END"
    )


def _select_sql(overrides: dict[str, str]) -> str:
    return ", ".join(f"{overrides.get(c, c)} AS {c}" for c in COMPLAINT_COLUMNS)


NULLIFY_COMPLAINT_SENTINELS_SQL = (
    "SELECT " + _select_sql({c: _nullify_sql(c) for c in OPTIONAL_COLUMNS}) + " FROM complaints_import"
)

SANITIZE_COMPLAINTS_IMPORT_SQL = (
    "SELECT "
    + _select_sql(
        {
            **{c: _nullify_sql(c) for c in OPTIONAL_COLUMNS},
            "time_of_issue": _clock_sql("time_of_issue"),
            "location": f"regexp_replace({_nullify_sql('location')}, '\\r?\\n', ' ', 'g')",
        }
    )
    + " FROM complaints_import"
)

NORMALIZE_CLOCK_TEXT_SQL = (
    "SELECT ticket_id, time_of_issue AS raw, " + _clock_sql("time_of_issue") + " AS time_of_issue FROM complaints_import"
)

EXTRACT_CLOCK_PARTS_SQL = f"""
SELECT ticket_id, time_of_issue,
  CASE WHEN regexp_matches(time_of_issue, '{CLOCK_PREFIX_PATTERN}') THEN regexp_extract(time_of_issue, '{CLOCK_PREFIX_PATTERN}') END AS clock,
  CASE WHEN regexp_matches(time_of_issue, '{CLOCK_SUFFIX_PATTERN}') THEN regexp_extract(time_of_issue, '{CLOCK_SUFFIX_PATTERN}') END AS marker
FROM complaints_import"""

CLEAN_COMPLAINT_WHITESPACE_SQL = """
SELECT ticket_id,
  regexp_replace(regexp_replace(location, '\\r\\n|\\n|\\r', ' ', 'g'), ' {2,}', ' ', 'g') AS location,
  regexp_replace(regexp_replace(time_of_issue, '\\r\\n|\\n|\\r', ' ', 'g'), ' {2,}', ' ', 'g') AS time_of_issue
FROM complaints_import"""

AUDIT_COMPLAINT_FORMATS_SQL = f"""
SELECT 'clock_time' AS format, ticket_id, time_of_issue AS value FROM complaints_import
WHERE {_nullify_sql('time_of_issue')} IS NOT NULL AND NOT regexp_matches(time_of_issue, '{CLOCK_TIME_PATTERN}')
UNION ALL
SELECT 'state_zip_coords', ticket_id, location FROM complaints_import
WHERE {_nullify_sql('location')} IS NOT NULL AND NOT regexp_matches(location, '{STATE_ZIP_COORDS_PATTERN}')"""

DEDUPE_COMPLAINTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM complaints_import),
n AS (SELECT ticket_id, count(*) AS n FROM d GROUP BY ticket_id)
SELECT d.*, CASE WHEN n.n = 1 THEN 'ok' ELSE 'conflict' END AS status FROM d JOIN n USING (ticket_id)"""

ASSIGN_COMPLAINT_IDS_SQL = """
SELECT row_number() OVER (ORDER BY ticket_created, ticket_id) AS row_id, ticket_id, ticket_created FROM complaints_import"""

COMPLETE_COMPLAINT_ADDRESSES_SQL = f"""
WITH s AS ({SANITIZE_COMPLAINTS_IMPORT_SQL}),
p AS (SELECT * REPLACE (coalesce(state, CASE WHEN ok THEN location[1:2] END) AS state, coalesce(zip, CASE WHEN ok THEN location[4:8] END) AS zip)
      FROM (SELECT *, coalesce(regexp_matches(location, '{STATE_ZIP_COORDS_PATTERN}'), false) AS ok FROM s)),
c AS (SELECT state, zip, min(city) AS only_city FROM p WHERE city IS NOT NULL GROUP BY state, zip HAVING count(DISTINCT city) = 1)
SELECT {", ".join("coalesce(p.city, c.only_city) AS city" if c == "city" else "p." + c for c in COMPLAINT_COLUMNS)}
FROM p LEFT JOIN c ON p.state = c.state AND p.zip = c.zip"""

APPLY_COMPLAINT_CORRECTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM complaints_import), c AS (SELECT * FROM d WHERE ends_with(issue, '{CORRECTION_MARK}')),
o AS (SELECT * FROM d WHERE NOT ends_with(issue, '{CORRECTION_MARK}')),
a AS (SELECT ticket_id, min(issue) AS new_issue FROM c GROUP BY ticket_id HAVING count(DISTINCT issue) = 1)
SELECT o.* REPLACE (coalesce(new_issue, issue) AS issue) FROM o LEFT JOIN a USING (ticket_id)
UNION SELECT * FROM c WHERE ticket_id NOT IN (SELECT ticket_id FROM o)"""

COMPLAINT_VOLUME_CUBE_SQL = f"""
WITH s AS ({SANITIZE_COMPLAINTS_IMPORT_SQL}),
m AS (SELECT ticket_id, state, issue, date_trunc('month', CASE WHEN regexp_matches(date_created, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
        THEN TRY_CAST(date_created AS DATE) END)::DATE AS month FROM s)
SELECT month, state, issue, grouping(month) = 1 AS all_months, grouping(state) = 1 AS all_states, grouping(issue) = 1 AS all_issues,
  count(DISTINCT ticket_id) AS n_complaints FROM m GROUP BY CUBE (month, state, issue)"""
