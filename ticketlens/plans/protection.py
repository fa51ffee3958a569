"""Protecting contact data and rep credentials.

* Customer contacts are encrypted column by column, each row keyed by another
  of its own columns (email under the confirmation number, phone under the
  customer name). The default scheme is AES-GCM; ``legacy_ecb`` reproduces
  ciphertext already stored by older systems (AES-128-ECB with an XOR-folded key).
* Rep credentials are repaired to full rep ids, salted and hashed.

Keys kept beside the data and single-round SHA-1 are weak; they are provided
because existing tables use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.crypto import decrypt, encrypt, random_salt, salted_hash, token, uuid_binary, uuid_text
from ..functions.text import short_rep_id
from ..operators.maintenance import evolve_schema
from ..sources.storage import append_rows, clone_table, cut_lineage, has_files, output_path, rebuild_table
from ..sources.tables import Tables

# Short ids that do not follow the first-plus-last-four rule.
SHORT_ID_OVERRIDES = {"DEVTEAM1": "DEV01"}

# Contact columns and the column holding each one's key.
CONTACT_KEYS = {"contactemail": "confirmationnum", "contactphone": "custname"}

DEFAULT_CANDIDATE = "B3Qgc!Ke"


def encrypt_columns(df: DataFrame, keys_by_col: dict[str, str], scheme: str = "gcm") -> DataFrame:
    """Replace each column with its ciphertext under the row's key column (binary)."""
    return df.withColumns({c: encrypt(F.col(c), F.col(k), scheme) for c, k in keys_by_col.items()})


def decrypt_columns(df: DataFrame, keys_by_col: dict[str, str], scheme: str = "gcm") -> DataFrame:
    """Recover each column as text; failures and invalid UTF-8 give NULL."""
    return df.withColumns({c: decrypt(F.col(c), F.col(k), scheme) for c, k in keys_by_col.items()})


def encrypt_customer_contacts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, scheme: str = "gcm"
) -> DataFrame:
    """Copy customers to a working table, retype the contacts to binary and write them encrypted.

    The encrypted rows then replace the working copy, so no plain contacts stay behind.
    """
    customers = Tables(spark, source_dir).customers
    work_path = output_path(spark, "customers_work", out_dir, source=source_dir)
    work = clone_table(customers, work_path)
    retyped = evolve_schema(work, retype={c: "binary" for c in CONTACT_KEYS})
    enc = retyped.withColumns(
        {c: encrypt(F.col(c).cast("string"), F.col(k), scheme) for c, k in CONTACT_KEYS.items()}
    )
    written = rebuild_table(enc, output_path(spark, "customers_encrypted", out_dir, source=source_dir))
    clone_table(written, work_path)
    return written


def decrypt_customer_contacts_from(encrypted: DataFrame, scheme: str = "gcm") -> DataFrame:
    """Email and phone recovered as text from an encrypted customer table."""
    return decrypt_columns(encrypted, CONTACT_KEYS, scheme).select(
        "custnum", "custname", "contactemail", "contactphone"
    )


def rotate_contact_keys_of(encrypted: DataFrame, path: str, digits: int = 10) -> DataFrame:
    """Give every customer of an encrypted table a new confirmation number, with the email encrypted under it.

    An email that its old number does not open keeps both. New numbers and ciphertext are written together,
    beside the old ones; only when every email is found to say the same under both does the new table
    replace the one at ``path``. No plain contacts are written.
    """
    key, email = F.col("confirmationnum"), F.col("contactemail")
    drawn = cut_lineage(encrypted.withColumn("_new", random_number(digits)))
    text = decrypt(email, key)
    stays = email.isNotNull() & text.isNull()
    staged = drawn.select(
        "*",
        F.when(stays, key).otherwise(F.col("_new")).alias("_key"),
        F.when(stays, email).otherwise(encrypt(text, F.col("_new"))).alias("_email"),
    )
    staged = rebuild_table(staged, f"{path}_staged")
    if not staged.where(~decrypt(F.col("_email"), F.col("_key")).eqNullSafe(text) | (F.col("_email").isNull() != email.isNull())).isEmpty():
        raise ValueError("an email differs under its new number; the old table was kept")
    new = {"confirmationnum": F.col("_key").alias("confirmationnum"), "contactemail": F.col("_email").alias("contactemail")}
    return rebuild_table(staged.select(*[new.get(c, F.col(c)) for c in encrypted.columns]), path)


def encrypt_contacts_legacy_compatible(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails encrypted byte-compatibly with ciphertext stored by older systems (AES-128-ECB, XOR-folded key)."""
    c = Tables(spark, source_dir).customers
    return c.select("custnum", encrypt(F.col("contactemail"), F.col("confirmationnum"), "legacy_ecb").alias("contactemail_enc"))


def rep_crosswalk(reps: DataFrame, overrides: dict[str, str] = SHORT_ID_OVERRIDES) -> DataFrame:
    """Every rep id with its short id and the number of reps sharing that short id."""
    short = short_rep_id(F.col("repid"))
    for full, alias in overrides.items():
        short = F.when(F.col("repid") == F.lit(full), F.lit(alias)).otherwise(short)
    x = reps.select("repid", short.alias("short_id"))
    n = x.groupBy("short_id").agg(F.count(F.lit(1)).alias("n_sharing"))
    return x.join(n, "short_id").select("repid", "short_id", "n_sharing")


def abbreviate_rep_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crosswalk from full rep id to short id, with the collision count."""
    return rep_crosswalk(Tables(spark, source_dir).support_reps)


def repair_rep_ids(credentials: DataFrame, reps: DataFrame) -> DataFrame:
    """Credentials with full rep ids: full ids stay, short ids map to their rep, others are kept.

    A short id in use that belongs to two reps fails the job.
    """
    full = reps.select(F.col("repid").alias("_full")).distinct()
    xwalk = rep_crosswalk(reps).select(F.col("short_id").alias("_short"), F.col("repid").alias("_to"), "n_sharing")
    c = credentials.withColumn("_id", F.rtrim(F.col("repid")))
    c = c.join(full, F.col("_id") == F.col("_full"), "left").join(
        xwalk, (F.col("_full").isNull()) & (F.col("_id") == F.col("_short")), "left"
    )
    to = F.when(
        F.col("n_sharing") > 1, F.raise_error(F.concat(F.lit("ambiguous short rep id: "), F.col("_id")))
    ).otherwise(F.col("_to"))
    return c.select(
        F.coalesce(F.col("_full"), to, F.col("_id")).alias("repid"),
        "reppw",
        (F.col("_full").isNotNull() | F.col("_to").isNotNull()).alias("matched"),
    )


def repair_credential_rep_ids(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace short rep ids in the credential export with full ids; write the repaired table."""
    t = Tables(spark, source_dir)
    repaired = repair_rep_ids(t.rep_credentials, t.support_reps)
    return rebuild_table(repaired, output_path(spark, "rep_credentials_repaired", out_dir, source=source_dir))


def hashed_credentials(credentials: DataFrame, reps: DataFrame, algo: str = "sha1") -> DataFrame:
    """Repaired credentials with ``reppsk``: the hash of the secret followed by the rep's salt."""
    return repair_rep_ids(credentials, reps).join(reps.select("repid", "pskslt"), "repid", "left").select(
        "repid", "reppw", salted_hash(F.col("reppw"), F.col("pskslt"), algo).alias("reppsk")
    )


def hash_rep_credentials(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the salted SHA-1 ``reppsk`` column to the credential table and write it."""
    t = Tables(spark, source_dir)
    return rebuild_table(
        hashed_credentials(t.rep_credentials, t.support_reps), output_path(spark, "rep_credentials_hashed", out_dir, source=source_dir)
    )


def verify_rep_secret(spark: SparkSession, source_dir: str, candidate: str = DEFAULT_CANDIDATE) -> DataFrame:
    """Reps whose stored salted hash equals the hash of the candidate secret and their salt."""
    t = Tables(spark, source_dir)
    reps = t.support_reps
    stored = hashed_credentials(t.rep_credentials, reps)
    names = reps.select("repid", "repfname", "replname", "pskslt")
    return (
        stored.join(names, "repid")
        .where(F.col("reppsk") == salted_hash(F.lit(candidate), F.col("pskslt")))
        .select("repid", "repfname", "replname")
    )


def fill_once(df: DataFrame, key: str, column: str, value: Column, path: str) -> DataFrame:
    """Write ``df`` to ``path`` with ``value`` where ``column`` is NULL, and return the written table.

    Each value is drawn once per ``key`` and stays as it was first drawn. Draws are kept in a table beside
    ``path`` that only grows, so a run that fails loses none of them.
    """
    spark, store = df.sparkSession, f"{path}_drawn"
    lacking = df.where(F.col(column).isNull() & F.col(key).isNotNull()).select(key).distinct()
    if has_files(spark, store):
        lacking = lacking.join(spark.read.parquet(store), key, "left_anti")
    append_rows(lacking.withColumn(column, value), store)
    drawn = spark.read.parquet(store).select(key, F.col(column).alias("_drawn"))
    filled = df.join(drawn, key, "left").withColumn(column, F.coalesce(column, "_drawn"))
    return rebuild_table(filled.select(*df.columns), path)


def salt_support_reps(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every rep lacking a salt a random 32-hex-digit one; stored salts are kept.

    The salted table is written before it is returned, so every later hash
    reads the same salts; a rerun changes none of them.
    """
    reps = Tables(spark, source_dir).support_reps.select("repid", "repfname", "replname", "pskslt")
    path = output_path(spark, "support_reps_salted", out_dir, source=source_dir)
    return fill_once(reps, "repid", "pskslt", random_salt(), path).select("repid", "pskslt")


def random_number(digits: int) -> Column:
    """A random whole number below ``10**digits`` in decimal, drawn for each row."""
    return F.floor(F.rand() * F.lit(float(10**digits))).cast("decimal(38,0)").cast("string")


def assign_confirmation_numbers(
    spark: SparkSession, source_dir: str, kind: str = "number", digits: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Give every customer lacking a confirmation number one, so that contact encryption loses no email.

    ``number`` draws a random whole number below ``10**digits``, ``key`` writes the customer number
    in upper-case hexadecimal. Stored numbers stay, and so do those drawn by an earlier run.
    """
    if kind not in ("number", "key"):
        raise ValueError(f"unknown kind {kind!r}")
    value = random_number(digits) if kind == "number" else F.hex(F.col("custnum").cast("long"))
    path = output_path(spark, f"customers_numbered_{kind}_{digits}", out_dir, source=source_dir)
    return fill_once(Tables(spark, source_dir).customers, "custnum", "confirmationnum", value, path)


def assign_tokens(df: DataFrame, key: str, col: str, kind: str = "salt", seed: str | None = None) -> DataFrame:
    """Set ``col`` of every row to a token (see ``functions.crypto.token``): a random or seeded
    32-hex-digit salt, a number of up to 10 or 14 digits, or the hex of the key.

    Random tokens change on every evaluation; write the result before anything
    uses the tokens, as ``salt_support_reps`` does.
    """
    return df.withColumn(col, token(kind, F.col(key), seed))


def compact_uuid_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rep salts as 16 bytes and as dashed UUID text."""
    reps = Tables(spark, source_dir).support_reps
    b = uuid_binary(F.col("pskslt"))
    return reps.select("repid", b.alias("salt_bin"), uuid_text(b).alias("salt_uuid"))


# Reference SQL (DuckDB dialect) over the tables registered as views by name.

_SHORT_SQL = "CASE WHEN repid = 'DEVTEAM1' THEN 'DEV01' ELSE left(repid, 1) || right(repid, 4) END"

ABBREVIATE_REP_IDS_SQL = f"""
SELECT repid, short_id, count(*) OVER (PARTITION BY short_id) AS n_sharing
FROM (SELECT repid, {_SHORT_SQL} AS short_id FROM support_reps) x"""

COMPACT_UUID_KEYS_SQL = """
SELECT repid, unhex(pskslt) AS salt_bin,
  CASE WHEN pskslt IS NOT NULL THEN lower(substr(pskslt, 1, 8) || '-' || substr(pskslt, 9, 4) || '-' || substr(pskslt, 13, 4)
       || '-' || substr(pskslt, 17, 4) || '-' || substr(pskslt, 21, 12)) END AS salt_uuid
FROM support_reps"""

_REPAIRED_SQL = f"""
x AS (SELECT repid AS full_id, {_SHORT_SQL} AS short_id FROM support_reps),
c AS (SELECT rtrim(repid) AS id, reppw FROM rep_credentials),
r AS (
  SELECT CASE WHEN id IN (SELECT full_id FROM x) THEN id
              WHEN id IN (SELECT short_id FROM x) THEN (SELECT min(full_id) FROM x WHERE x.short_id = c.id)
              ELSE id END AS repid,
         reppw,
         (id IN (SELECT full_id FROM x) OR id IN (SELECT short_id FROM x)) AS matched
  FROM c
)"""

REPAIR_CREDENTIAL_REP_IDS_SQL = "WITH " + _REPAIRED_SQL + " SELECT repid, reppw, matched FROM r"

HASH_REP_CREDENTIALS_SQL = (
    "WITH "
    + _REPAIRED_SQL
    + " SELECT r.repid, r.reppw, sha1(r.reppw || s.pskslt) AS reppsk FROM r LEFT JOIN support_reps s ON s.repid = r.repid"
)

VERIFY_REP_SECRET_SQL = (
    "WITH "
    + _REPAIRED_SQL
    + """
SELECT s.repid, s.repfname, s.replname FROM r JOIN support_reps s ON s.repid = r.repid
WHERE sha1(r.reppw || s.pskslt) = sha1('"""
    + DEFAULT_CANDIDATE
    + "' || s.pskslt)"
)
