"""Quality rules: repetition measures of each text, and lines that too many documents of a host share.

Lines of boilerplate say nothing about a page, however often they are repeated over a site. Each
line is normalised (lower case, digits as 0, white space as one space) and hashed; per host the
distinct documents that hold it are counted. Lines above the limit are removed, and a document
left with too little of its own text is rejected. All of it is DataFrame work: a hot host or line
is summed on the map side, so no key's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read, spaced_words, stored

SYMBOLS = "[#*$%&|<>]"
#: A line of so many words hardly occurs in different documents by chance.
LONG_LINE = 5


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` to every row.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` counts
    words inside three-word windows that the text holds twice or more. A NULL text has no words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumns({"_words": spaced_words(F.col(text)), "_lines": lines})
    w = F.col("_words")
    window = lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
    df = df.withColumns(
        {
            "n_words": F.size(w).cast("long"),
            "word_chars": F.length(F.array_join(w, "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), window),
        }
    )
    h = F.col("_hashes")  # most texts repeat no window, and need no sorting
    placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    df = df.withColumn("_windows", F.when(F.size(F.array_distinct(h)) < F.size(h), placed))
    s = F.col("_windows")
    same = lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
    df = df.withColumn("_again", F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"])))
    a = F.col("_again")
    # a window covers three words, less those that the next repeated window covers too
    covered = F.aggregate(
        F.transform(a, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(a, i + 1) - x, F.lit(3)))), F.lit(0).cast("long"), lambda t, x: t + x
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_words", "_lines", "_hashes", "_windows", "_again")


def line_key(line):
    """Hash of a line as it is compared between documents."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d", "0"), r"[\x20\x09-\x0D]+", " ")))


def quality_rules(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    line_documents: int = 20,
    line_share: float = 0.02,
    long_line_documents: int = 100,
    min_left: float = 0.3,
    texts: bool = False,
) -> DataFrame:
    """Measures and verdict of every row, with all its columns but the text.

    A document fails the base rule with fewer than ``min_words`` words or more than
    ``max_repeat_share`` of them in repeated windows. A line is boilerplate of its host if more than
    ``line_documents`` of the host's documents and more than ``line_share`` of them hold it. Short lines
    coincide by chance, the more often the larger the host; those of ``LONG_LINE`` words or more don't,
    and are boilerplate in more than ``long_line_documents`` documents, however large the host is. A document is ``depleted`` if less than ``min_left`` of its words stand in other lines. Documents
    without a host form one host. Rows with equal ids are separate documents. With ``texts``, the text
    stays among the columns, without its boilerplate lines.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_boilerplate_words,
    base_failed, kept``.
    """
    own = {"_row": F.monotonically_increasing_id(), "_host": F.xxhash64(F.coalesce(F.col(host).cast("string"), F.lit("\0")))}
    measured = stored(
        text_measures(docs.withColumns(own), text).withColumn(
            "_keys", F.transform(F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(line_key(x).alias("k"), F.size(spaced_words(x)).alias("n")))
        ).drop(*([] if texts else [text])),
        "measured",
    )
    rows = measured.select("_row", "_host", F.inline(F.array_distinct("_keys"))).withColumnRenamed("k", "_k")
    size = measured.groupBy("_host").agg(F.count("*").alias("_docs"))
    many = (F.col("_in") > line_share * F.col("_docs")) | ((F.col("n") >= LONG_LINE) & (F.col("_in") > long_line_documents))
    common = (
        rows.groupBy("_host", "_k", "n").agg(F.count("*").alias("_in")).where(F.col("_in") > line_documents)
        .join(size, "_host").where(many).select("_host", "_k")
    )
    removed = (
        measured.select("_row", "_host", F.inline("_keys")).withColumnRenamed("k", "_k").join(common, ["_host", "_k"], "left_semi")
        .groupBy("_row").agg(F.sum("n").cast("long").alias("_removed"), *([F.collect_set("_k").alias("_common")] if texts else []))
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    gone = F.coalesce(F.col("_removed"), F.lit(0).cast("long"))
    ruled = measured.drop("_keys").join(removed, "_row", "left")
    if texts:
        own_lines = F.filter(F.split(F.col(text), "\n"), lambda x: ~F.array_contains("_common", line_key(x)))
        ruled = ruled.withColumn(text, F.when(F.col("_common").isNull(), F.col(text)).otherwise(F.array_join(own_lines, "\n"))).drop("_common")
    return (
        ruled.withColumns({"n_boilerplate_words": gone, "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - gone >= min_left * F.col("n_words")))
        .drop("_row", "_host", "_removed")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and quality verdict of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words", "base_failed", "kept"
    )
