"""Phrases whose words stand together more often than chance, mined with stripes.

A stripe belongs to a prefix of one or more words and counts the words that follow it. Tasks build
stripes of what they read; stripes of one prefix are merged by adding them element by element. The
merged stripes hold everything the scores need: how often each extension of a prefix occurs, and,
one level down, how often the prefix itself does.

Levels are mined from short to long. A phrase can only be frequent if the phrases it consists of
are, so each level looks up those of the level before in a bit table of fixed size. As the table fills
up it rejects less and more is counted, with the same result. Prefixes that hold a thousandth or more
of all words, of which there are few, have their stripes dealt over several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.common import folding, located_words, mix, read, slices, stored

#: Bytes that end a piece of text, over which no phrase reaches, and those that only part words.
ENDS, GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"
_WORDS = folding(lambda c: c not in ENDS + GAPS)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: Bits of the table of frequent phrases (16 MB), tasks that share a hot prefix, entries of one row of a stripe.
BITS, SHARES, WIDTH = 1 << 27, 64, 512

STRIPE = "prefix binary, share int, nexts array<bigint>, counts array<bigint>"


def _numbered(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], tuple]:
    """Ids of all words of a batch (``lang, text``), their piece of text and language, the languages, and the words' places."""
    data, offsets, ids, first, last = located_words(part.column(1), _WORDS)
    langs = part.column(0).dictionary_encode()
    names = langs.dictionary.to_pylist()
    salt = np.array([int.from_bytes(hashlib.sha256(x.encode()).digest()[:8]) for x in names], np.uint64)
    lang = np.repeat(langs.indices.to_numpy(), np.diff(np.searchsorted(first, offsets)))
    ends = np.flatnonzero(np.isin(data[offsets[0] : offsets[-1]], np.frombuffer(ENDS, np.uint8))) + offsets[0]
    piece = np.searchsorted(np.union1d(ends, offsets), first, side="right")
    return mix(ids ^ salt[lang]), piece, lang, names, (data, first, last)


def _longer(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Ids of phrases that are one word longer than ``grams``, which start at each word."""
    return mix(grams[: len(words)] * np.uint64(0x9E3779B97F4A7C15) + words)


def summed(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal rows of word ids as one, with the sum of their counts; sorted."""
    order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    first = np.flatnonzero(new)
    return rows[first], np.add.reduceat(counts, first) if len(first) else counts


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of each language (``lang, text``): ``lang, word, id, f``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 24):
                ids, _, lang, names, (data, first, last) = _numbered(part)
                ids, at, n = np.unique(ids, return_index=True, return_counts=True)
                text = memoryview(data)
                words = [bytes(text[a:b]).translate(_LOWER) for a, b in zip(first[at].tolist(), last[at].tolist())]
                columns = [pa.array([names[x] for x in lang[at]], pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(ids.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "id", "f"])

    found = docs.mapInArrow(count, "lang string, word string, id bigint, f bigint")
    return found.groupBy("lang", "word", "id").agg(F.sum("f").alias("f"))


def bit_table(ids: DataFrame) -> np.ndarray:
    """Marks the phrases of a column ``id`` in ``BITS`` bits, whatever their number."""
    place = F.col("id").bitwiseAND(F.lit(BITS - 1)) + 1
    marks = ids.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(BITS // 8, np.uint8)
    for at, bits in marks.collect():
        table[(at - 1) * len(bits) : at * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def extensions(docs: DataFrame, n: int, shorter: DataFrame, total: int, least: int) -> DataFrame:
    """Phrases of ``n`` words that occur ``least`` times or more: ``words`` (their ids), ``id`` and ``f``.

    ``shorter`` has the frequent phrases of one word less (``id, f``); ``total`` counts all words.
    """
    spark = docs.sparkSession
    hot = [r.id for r in shorter.where(F.col("f") * 1000 >= total).select("id").collect()]  # a thousand at the most
    hot = np.array(hot, np.int64).view(np.uint64)
    table = spark.sparkContext.broadcast(bit_table(shorter))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in batches:
            for part in slices(batch, "text", 1 << 24):
                ids, piece, *_ = _numbered(part)
                if len(ids) < n:
                    continue
                grams = ids
                for k in range(1, n - 1):
                    grams = _longer(grams, ids[k:])
                low = (grams & np.uint64(BITS - 1)).astype(np.int64)
                known = (bits[low >> 3] >> (low & 7).astype(np.uint8)) & 1 == 1
                at = np.flatnonzero(known[:-1] & known[1:] & (piece[: 1 - n] == piece[n - 1 :]))
                rows, counts = summed(np.column_stack([ids[at + k] for k in range(n)]), np.ones(len(at), np.int64))
                if not len(rows):
                    continue
                prefix, nexts = np.ascontiguousarray(rows[:, :-1]), rows[:, -1]
                key = prefix[:, 0]
                for k in range(1, n - 1):
                    key = _longer(key, prefix[:, k])
                share = np.where(np.isin(key, hot), nexts % np.uint64(SHARES), 0).astype(np.int32)
                if share.any():
                    order = np.lexsort((share, *prefix.T[::-1]))
                    prefix, nexts, counts, share = prefix[order], nexts[order], counts[order], share[order]
                new = np.ones(len(nexts), bool)
                new[1:] = (prefix[1:] != prefix[:-1]).any(axis=1) | (np.diff(share) != 0)
                first = np.flatnonzero(new)
                since = np.arange(len(nexts)) - np.repeat(first, np.diff(np.append(first, len(nexts))))
                first = np.flatnonzero(since % WIDTH == 0)
                ends = pa.array(np.append(first, len(nexts)).astype(np.int32))
                keys = pa.array([row.tobytes() for row in prefix[first]], pa.binary())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (nexts.view(np.int64), counts)]
                yield pa.RecordBatch.from_arrays([keys, pa.array(share[first]), *lists], ["prefix", "share", "nexts", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, counts = np.empty((0, n), np.uint64), np.empty(0, np.int64)

        def frequent(rows: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            rows, counts = rows[counts >= least], counts[counts >= least]
            ids = rows[:, 0]
            for k in range(1, n):
                ids = _longer(ids, rows[:, k])
            words = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, n, dtype=np.int32)), pa.array(rows.ravel().view(np.int64)))
            return pa.RecordBatch.from_arrays([words, pa.array(ids.view(np.int64)), pa.array(counts)], ["words", "id", "f"])

        for batch in batches:
            if not batch.num_rows:
                continue
            prefix = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64).reshape(-1, n - 1)
            sizes = batch.column(2).value_lengths().to_numpy()
            nexts = batch.column(2).flatten().to_numpy().view(np.uint64)
            more = np.column_stack([np.repeat(prefix, sizes, axis=0), nexts])
            rows, counts = np.concatenate((rows, more)), np.concatenate((counts, batch.column(3).flatten().to_numpy()))
            rows, counts = summed(rows, counts)
            final = (rows[:, :-1] != prefix[-1]).any(axis=1)  # the last prefix may go on in the next batch
            yield frequent(rows[final], counts[final])
            rows, counts = rows[~final], counts[~final]
        yield frequent(rows, counts)

    stripes = docs.mapInArrow(build, STRIPE).repartition("prefix", "share").sortWithinPartitions("prefix")
    return stripes.mapInArrow(merge, "words array<bigint>, id bigint, f bigint")


def _exact(count: Column) -> Column:
    """A count as a decimal whose products stay exact."""
    return count.cast("decimal(15,0)")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language (``lang, text``), best first.

    Words are compared in lower case (A-Z) and parted by spaces and tabs; no phrase reaches over ``ENDS``.
    A NULL language is ``und``; a NULL text has no words. A phrase must occur ``least`` times. Cutting it
    in two gives ``floor(1000000 * a * a / (l * r))`` from its count ``a`` and those of the parts, ``l``
    and ``r``; its ``score`` is that of the lowest cut, the first of equals. A phrase that stands inside a
    longer one in half of its occurrences or more is left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = stored(word_counts(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    words = words.where(F.col("f") >= least)
    levels = [words.select(F.array("id").alias("words"), "id", "f")]
    for n in range(2, longest + 1):
        levels.append(stored(extensions(docs, n, levels[-1], total, least), "phrases"))
    counts, phrases = levels[0], levels[1]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    for level in levels[2:]:
        phrases = phrases.unionByName(level)

    size = F.size("words")
    cuts = phrases.select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("words").alias(side), F.col("f").alias(count)), side)
    a = _exact(F.col("a"))
    cuts = cuts.withColumns({"over": F.lit(1_000_000).cast("decimal(7,0)") * (a * a), "under": _exact(F.col("l")) * _exact(F.col("r"))})
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where(size > 2).select("words", "f", F.explode(F.sequence(F.lit(2), size - 1)).alias("m"))
    inner = inner.select("f", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("m") + 1), lambda i: F.slice("words", i, F.col("m")))).alias("words"))
    most = inner.groupBy("words").agg(F.max("f").alias("longer"))
    scored = scored.join(most, "words", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * 50, F.lit(True)))

    spelled = scored.select("words", "a", "cut", F.posexplode("words").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("words", "a", "cut", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
    spelled = spelled.select("lang", F.array_join(F.col("parts")["word"], " ").alias("phrase"), "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of a corpus."""
    return collocations(read(spark, folder, "documents"))
