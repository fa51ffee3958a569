"""Mix sources to target weights by giving out equal blocks of words.

Seats of a parliament and blocks of a training mix pose the same question: whole numbers in
proportion to given weights. Every source is dealt into shards of similar size by a hash of the
document, and every shard is cut into blocks of equally many words. The Sainte-Lague method - the
next seat goes to whoever has the highest quotient of votes over 2 x seats + 1 - gives each
source its number of blocks, and each of its shards a share of them. A shard's documents are in a
seeded random order, and one run of neighbouring blocks is taken from a seeded start on, past the end
to the beginning; when all are, a second round begins. So only documents at the ends of a run are cut.

Texts are read once, to count words. All else works on a slim table of sizes; no group is larger
than a shard, however large its source.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ticketlens.llm.common import read, stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """``source, source_size, target`` for the rows ``source, source_size``.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share ``total`` times all
    words. A target stops at ``most`` times its source's size; what is over goes to the others by
    weight until no target is above its limit. The table has a row per source.

    With targets ``rate x weight`` up to each limit, the sources that reach it are those with the
    smallest limit per weight. So one running sum in that order finds the rate.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(names) - 1) % len(weights) + 1)
    df = sizes.withColumn("w", turn.cast("double")).withColumn("limit", most * F.col("source_size"))
    full = Window.orderBy(F.col("limit") / F.col("w"), F.col("source").asc_nulls_last())
    before, every = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = total * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight = F.sum("w").over(every) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
    df = df.withColumn("rate", left / weight)
    rate = F.max(F.when(F.col("rate") * F.col("w") <= F.col("limit"), F.col("rate"))).over(every)
    return df.select("source", "source_size", F.least("limit", F.coalesce(rate * F.col("w"), F.col("limit"))).alias("target"))


def apportion(parties: DataFrame, name: str, votes: str, seats: str, within: str) -> DataFrame:
    """Sainte-Lague seats of the parties of every group: columns ``within, name, quota``.

    ``seats`` is the same for all rows of a group. With n parties, the divisors votes/(seats + n/2)
    and votes/(seats - n/2) surely give too many and too few seats. So only the few quotients
    between them - two a party on average - have to be ranked. Equal quotients go by name.
    """
    group = Window.partitionBy(within)
    share = lambda extra: F.col(votes) * F.greatest(F.col(seats) + extra * F.count("*").over(group) / 2, F.lit(0.0)) / F.sum(votes).over(group)
    df = parties.where(F.col(votes) > 0).select(
        within, name, votes, seats, F.floor(share(-1) + 0.5).alias("sure"), F.ceil(share(1) + 0.5).alias("most")
    ).withColumn("open", F.col(seats) - F.sum("sure").over(group))
    quotients = df.select("*", F.explode(F.sequence(F.col("sure") + 1, F.col("most") + 1)).alias("k"))
    best = Window.partitionBy(within).orderBy((F.col(votes) / (2 * F.col("k") - 1)).desc(), name, "k")
    won = quotients.withColumn("place", F.row_number().over(best)).groupBy(within, name).agg(
        (F.first("sure") + F.count(F.when(F.col("place") <= F.col("open"), 1))).alias("quota")
    )
    return won


def mix_shares(
    sizes: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total: float = 1.5,
    most: int = 2,
    block_words: int = 64,
    shard_words: int = 1 << 20,
    seed: int = 17,
) -> DataFrame:
    """What the mix takes of each document; ``sizes`` has ``doc_id, source, size`` (words) and may have more.

    Adds ``source_size, target`` (words, see source_targets), ``spans`` (array of ``a, b, times``:
    words a to b-1 are taken so many times) and ``taken``. No word is taken more than ``most``
    times. A source's taken words differ from its target by about a block a shard at the most. The
    same rows and seed always give the same mix.
    """
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total, most)
    targets = targets.withColumns({"_s": F.xxhash64(F.coalesce("source", F.lit("\0"))), "_shards": F.ceil(F.greatest("source_size", F.lit(1)) / shard_words)})
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = sizes.withColumn("_s", F.xxhash64(F.coalesce("source", F.lit("\0")))).join(targets.drop("source"), "_s")
    dealt = dealt.withColumn("_shard", F.xxhash64("_s", F.pmod(place, "_shards")))
    seats = F.round(F.sum("target").over(Window.partitionBy("_all")) / block_words).cast("long")
    by_source = apportion(targets.withColumn("_all", F.lit(0)).withColumn("_seats", seats), "_s", "target", "_seats", "_all")
    shards = dealt.groupBy("_s", "_shard").agg(F.sum("size").alias("_words"))
    quotas = apportion(shards.join(by_source.drop("_all"), "_s"), "_shard", "_words", "quota", "_s").select("_shard", F.col("quota").alias("_quota"))
    blocks = F.ceil(F.col("_words") / block_words)
    quotas = shards.join(quotas, "_shard").select(
        "_shard", blocks.alias("_blocks"), F.least(F.col("_quota"), most * blocks).alias("_quota"), F.pmod(F.xxhash64(F.lit(seed), "_shard"), blocks).alias("_first")
    )
    order = Window.partitionBy("_shard").orderBy(place, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    df = dealt.withColumn("_before", F.coalesce(F.sum("size").over(order), F.lit(0))).join(quotas, "_shard", "left")
    q, n, before, size = F.col("_quota"), F.col("_blocks"), F.col("_before"), F.col("size")
    drawn = lambda b: F.pmod(b + F.col("_first"), n) < q % n
    span = lambda b: F.struct(
        F.greatest(b * block_words - before, F.lit(0)).alias("a"),
        F.least((b + 1) * block_words - before, size).alias("b"),
        (F.floor(q / n) + drawn(b).cast("long")).alias("times"),
    )
    touched = F.sequence(F.floor(before / block_words), F.floor((before + size - 1) / block_words))
    spans = F.when((size > 0) & q.isNotNull(), F.filter(F.transform(touched, span), lambda x: x["times"] > 0))
    df = df.withColumn("spans", F.coalesce(spans, F.array().cast("array<struct<a:bigint,b:bigint,times:bigint>>")))
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda t, x: t + (x["b"] - x["a"]) * x["times"])
    return df.withColumn("taken", taken).drop("_s", "_shards", "_shard", "_before", "_blocks", "_quota", "_first")


def word_count(text: str) -> Column:
    """Number of words between white space; NULL has none."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


@F.pandas_udf(ArrayType(StringType()))
def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """For each round of the mix, the runs of the text's words that it takes, with the white space between them."""

    def rounds(text, spans):
        ends, out = [m.span() for m in re.finditer(WORD, text or "")], []
        for k in range(1, max((s["times"] for s in spans), default=0) + 1):
            runs = []
            for s in spans:
                if s["times"] >= k and runs and runs[-1][1] == s["a"]:
                    runs[-1][1] = s["b"]
                elif s["times"] >= k:
                    runs.append([s["a"], s["b"]])
            whole = runs == [[0, len(ends)]]
            out += [text] if whole else [text[ends[a][0] : ends[b - 1][1]] for a, b in runs]
        return out

    return pd.Series([rounds(t, s) for t, s in zip(texts, spans)])


def mix_sources(docs: DataFrame, key: str | None = None, **options) -> DataFrame:
    """The mixed texts, in the columns of ``docs``: a row for each run of words that a round takes of a document.

    ``docs`` has ``doc_id, source, text``; a column ``n_chars`` is brought up to date. Documents of
    which the mix takes nothing have no row. Options are those of mix_shares.

    ``key`` names a column that tells all rows apart and is the same each time ``docs`` is read; without
    one, a copy of ``docs`` is written with such keys.
    """
    if key is None:
        rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "unmixed")
    else:
        rows = docs.withColumn("_row", F.col(key))
    sizes = stored(rows.select("_row", "doc_id", "source", word_count("text").alias("size")), "sizes")
    times = F.col("spans")[0]["times"]
    whole = (F.col("taken") == times * F.col("size")) & F.forall("spans", lambda s: s["times"] == times)
    shares = mix_shares(sizes, **options).where(F.col("taken") > 0).select("_row", "spans", times.cast("int").alias("_times"), whole.alias("_whole"))
    # Most texts are taken whole; only the others go to Python to be cut.
    cut = _cut(F.when(~F.col("_whole"), F.col("text")), F.when(~F.col("_whole"), F.col("spans")).otherwise(F.array()))
    texts = F.when(F.col("_whole"), F.array_repeat("text", F.col("_times"))).otherwise(cut)
    mixed = rows.join(shares, "_row").withColumn("text", F.explode(texts))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sizes = read(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_shares(stored(sizes, "sizes")).select("doc_id", "source", "size", "source_size", "target", "taken")
