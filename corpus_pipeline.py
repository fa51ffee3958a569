"""From raw documents to token shards of a training mix, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame: all but the last the rows that
go on, with the columns of ``documents``. Each stage's result is written and read again before the
next, so a lost executor costs at most one stage. Decisions are made by row: documents that share an id,
or have none, are judged each by its own text. Columns that no operator uses pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read, stored
from ticketlens.llm.decontamination import benchmark_matches, is_contaminated
from ticketlens.llm.mixing import mix_sources
from ticketlens.llm.near_duplicates import near_duplicates
from ticketlens.llm.quality import quality_rules
from ticketlens.llm.tokens import tokenized


def apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and all others in a struct ``own``, where their names clash with nothing."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*(others or [F.lit(True).alias("none")])).alias("own"))


def together(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """Rows of ``apart`` with the columns of ``docs`` again; ``n_chars`` is that of the text."""
    columns = {c: F.col(c) if c in used else F.col("own").getField(c) for c in docs.columns}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[value.alias(c) for c, value in columns.items()])


def by_row(docs: DataFrame) -> DataFrame:
    """Texts under keys of their own (``doc_id, text``), so that rows with equal or no ids are told apart.

    The keys are the same each time the same files are read.
    """
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), "text")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key of ``by_row`` is not in ``keys`` (``doc_id``, written)."""
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"))
    return rows.join(keys, F.col("key") == F.col("doc_id"), "left_anti").select("own.*")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are too short, too repetitive or mostly boilerplate of their source.

    The others lose their boilerplate lines; ``n_chars`` is brought up to date.
    """
    return together(quality_rules(apart(docs, "text", "source"), texts=True).where("kept"), docs, "text", "source")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every class of near duplicates, the first one read."""
    copies = near_duplicates(by_row(docs)).where("doc_id != class_id").select("doc_id")
    return without(docs, stored(copies, "copies"))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    found = benchmark_matches(by_row(docs), read(spark, folder, "benchmark"))
    return without(docs, stored(found.where(is_contaminated()).select("doc_id"), "contaminated"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts of the training mix: sources repeated or cut to their target weights."""
    rows = apart(docs, "doc_id", "source", "text").withColumn("key", F.monotonically_increasing_id())
    return together(mix_sources(rows, "key"), docs, "doc_id", "source", "text")


def token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as compressed token ids; returns what the shards hold of each text."""
    return tokenized(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", unseen_benchmarks),
    ("source mix", mixed),
    ("token shards", token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder; returns the last one's result."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
