"""Near-duplicate texts by order MinHash, verified by banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often it came before. An
order MinHash sketch samples the few shingles with the smallest hashes and keeps them in text
order, so it reacts to moved text as well as to changed words. Texts that share one of many
sketches are candidates. An alignment of their shingles within a band tells whether they are alike.

Copies are merged first. In a group of candidates, all texts are compared with a few leaders, not
with each other; that joins most groups to one class. Texts of groups that still have several
classes are compared where they share one of their rarest shingles, as all like texts do, or, if very
many share it, where they differ from one original in the same places. So no link between different
texts is lost, and neither a passage that very many texts hold nor a large class brings all pairs.
Short texts have too few shingles for sketches to agree, so all of them are compared in this way.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.common import LETTERS, hashed_words, mix, read, slices, stored

#: Words in a shingle, shingles in a sketch, and sketches: long texts at 0.8 miss each other about once in 1,500 times.
SHINGLE, SAMPLE, SKETCHES = 5, 8, 40
#: Texts of up to so many shingles also meet by their rarest shingles, whether they share a sketch or not.
SHORT = 60
#: Texts of each group of candidates that all others of the group are compared with.
LEADERS = 4
#: More texts than this that share a rare shingle are compared by their differences from one of them.
CROWD = 32
_BYTES = 8 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def labelled_shingles(words: np.ndarray, n: np.ndarray, size: int, once: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles with their occurrence numbers, in text order, and how many each text has.

    A text of fewer words than ``size``, but not none, is one shingle. ``once`` leaves out later occurrences.
    """
    k = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), k)
    at = np.arange(len(text)) - np.repeat(np.cumsum(k) - k, k) + np.repeat(np.cumsum(n) - n, k)
    end = np.repeat(np.cumsum(n), k)
    h = np.zeros(len(text), np.uint64)
    for i in range(size):
        inside = at + i < end
        h = h * _ODD + np.where(inside, words[np.minimum(at + i, len(words) - 1)], np.uint64(i)) if len(words) else h
    own = mix(h + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own, kind="stable")
    new = np.flatnonzero(np.diff(own[order], prepend=np.uint64(0)) != 0)
    again = np.arange(len(own)) - np.repeat(new, np.diff(np.append(new, len(own)))) if len(new) else np.arange(len(own))
    label = np.empty(len(own), np.uint64)
    label[order] = again
    h = mix(h + label * _ODD)
    return (h[label == 0], np.bincount(text[label == 0], minlength=len(n))) if once else (h, k)


def order_sketches(shingles: np.ndarray, k: np.ndarray, sample: int, sketches: int) -> np.ndarray:
    """A hash per sketch (columns) of each text with shingles (rows)."""
    k = k[k > 0]
    first = np.cumsum(k) - k
    text = np.repeat(np.arange(len(k)), k)
    out = np.empty((len(k), sketches), np.uint64)
    # the smallest of a text lie below this with near certainty; a text that has too few of them is taken whole
    below = np.uint64(2**64 - 1) // np.maximum(k // (sample + 16), 1).astype(np.uint64)
    limit = np.repeat(below, k)
    for s in range(sketches):
        value = mix(shingles + np.uint64(int(_ODD) * (s + 1) % 2**64))
        low = value <= limit
        few = np.add.reduceat(low, first, dtype=np.int64) < np.minimum(sample, k)
        if few.any():
            low |= few[text]
        at = np.flatnonzero(low)
        order = at[np.lexsort((value[at], text[at]))]
        rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        chosen = np.sort(order[rank < sample])  # in text order
        owner, h = text[chosen], np.full(len(k), s + 1, np.uint64)
        place = np.arange(len(chosen)) - np.searchsorted(owner, owner)
        for i in range(sample):
            of = place == i
            h[owner[of]] = h[owner[of]] * _ODD + shingles[chosen[of]]
        out[:, s] = mix(h)
    return out


def _sketched(docs: DataFrame, size: int, sample: int, sketches: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", _BYTES)):
            words, n = hashed_words(batch.column(1), LETTERS)
            shingles, k = labelled_shingles(words, n, size)
            keys = order_sketches(shingles, k, sample, sketches).view(np.int64) if len(words) else np.empty((0, sketches), np.int64)
            ends = np.cumsum(k > 0)
            rows = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends * sketches)), pa.int32()), pa.array(keys.ravel()))
            # two sums over all shingles and their places tell different texts apart: 128 bits
            first = (np.cumsum(k) - k)[k > 0]
            placed = shingles + _ODD * (np.arange(len(shingles)) - np.repeat(first, k[k > 0])).astype(np.uint64)
            same = [np.zeros(len(n), np.uint64) for _ in range(2)]
            for x in same if len(words) else []:
                placed = mix(placed)
                x[k > 0] = np.add.reduceat(placed, first)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(same[0].view(np.int64)), pa.array(same[1].view(np.int64)), rows], ["doc_id", "n_words", "f1", "f2", "keys"])

    schema = "doc_id bigint, n_words bigint, f1 bigint, f2 bigint, keys array<bigint>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Distinct shingles that ``a`` and ``b`` have in common in the same order, over those of both together.

    Texts at ``least`` or more lie within a band around the diagonal as wide as the shingles that
    they may lack at most; matches outside it are left out.
    """
    band = (1 - least) / (1 + least) * (len(a) + len(b)) + 1
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(i) < least * (len(a) + len(b) - len(i)):
        return 0.0
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    j = j[np.argsort(i)]
    if np.all(np.diff(j) > 0):
        n = len(j)
    else:
        tails: list[int] = []  # longest increasing run of places
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        n = len(tails)
    return n / (len(a) + len(b) - n)


def _sequences(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id, seq``: the distinct shingles of the texts in ``ids`` (``doc_id``), in text order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", _BYTES)):
            shingles, k = labelled_shingles(*hashed_words(batch.column(1), LETTERS), size, once=True)
            at = pa.array(np.concatenate(([0], np.cumsum(k))), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(at, pa.array(shingles.view(np.int64)))], ["id", "seq"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stored(texts.mapInArrow(cut, "id bigint, seq array<bigint>"), "sequences")


def _alike(pairs: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """Those ``pairs`` (``a, b``) whose texts align."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (c.values.to_numpy() for c in batch.columns[2:])
            i, j = (c.offsets.to_numpy() for c in batch.columns[2:])
            ok = [aligned_share(x[i[k] : i[k + 1]], y[j[k] : j[k + 1]], least) >= least for k in range(batch.num_rows)]
            yield batch.select([0, 1]).filter(pa.array(ok, pa.bool_()))

    x = sequences.select(F.col("id").alias("a"), F.col("seq").alias("x"))
    y = sequences.select(F.col("id").alias("b"), F.col("seq").alias("y"))
    both = stored(pairs, "pairs").join(x, "a").join(y, "b")
    return stored(both.select("a", "b", "x", "y").mapInArrow(align, "a bigint, b bigint"), "alike")


def _rest_links(rest: DataFrame, hubs: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """Links between texts in ``rest`` (``rep, class``) that are in different classes.

    Like texts share one of their rarest shingles: of n, those beyond a share ``least`` and one more.
    A passage that very many texts hold is not among them, so those texts don't meet. Where more
    than ``CROWD`` texts share one, they meet by their differences from the hub of the largest class
    among them (``hubs``: ``largest, pivot``).
    """
    shingles = rest.join(sequences.withColumnRenamed("id", "rep"), "rep").select("rep", "class", F.size("seq").alias("n"), F.explode("seq").alias("s"))
    common = shingles.groupBy("s").agg(F.count("*").alias("df"), F.min("class").alias("lo"), F.max("class").alias("hi"))
    rarest = Window.partitionBy("rep").orderBy("df", "s")
    first = shingles.join(common, "s").withColumn("nth", F.row_number().over(rarest))
    first = stored(first.where((F.col("nth") <= F.col("n") - F.ceil(least * F.col("n") - 1e-9) + 1) & (F.col("lo") < F.col("hi"))).select("s", "rep", "class"), "rare")
    # within a shingle's largest class no pair is needed, so its texts only meet the others
    sizes = first.groupBy("s", "class").count().groupBy("s").agg(F.max(F.struct("count", "class"))["class"].alias("largest"), F.sum("count").alias("texts"))
    shared = stored(first.join(sizes, "s"), "shared")
    few = shared.where(F.col("texts") <= CROWD)
    others = few.where("class != largest").select("s", F.col("rep").alias("b"), F.col("class").alias("of"))
    pairs = few.join(others, "s").where("class != of").select(F.least("rep", "b").alias("a"), F.greatest("rep", "b").alias("b"))
    crowds = shared.where(F.col("texts") > CROWD).select("largest", "rep", "class").distinct().join(hubs, "largest", "left")
    crowds = crowds.select(F.coalesce("pivot", "largest").alias("pivot"), "largest", "rep", "class")
    linked, more = _crowd_pairs(crowds, sequences, least)
    return _alike(pairs.unionAll(more).distinct(), sequences, least).unionAll(linked)


def _crowd_pairs(crowds: DataFrame, sequences: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Links of texts to their crowd's pivot, and all other pairs (``a, b``) within crowds that may be alike.

    The shingles that only one of two texts has are those in which their differences from the pivot
    differ. A text that is not like the pivot can therefore only be like another if both differ from
    the pivot in the same way in about half of the places or more. Texts meet on the rarest of these
    places, which leaves few pairs even where thousands of texts vary one original.
    """
    r = (1 - least) / (1 + least)  # like texts differ in this share of their shingles at most
    own, hub = sequences.select(F.col("id").alias("rep"), "seq"), sequences.select(F.col("id").alias("pivot"), F.col("seq").alias("base"))
    diff = F.concat(F.array_except("seq", "base"), F.array_except("base", "seq"))
    texts = crowds.join(own, "rep").join(hub, "pivot").select("pivot", "largest", "rep", "class", F.size("seq").alias("n"), F.size("base").alias("p"), diff.alias("diff"))
    texts = texts.withColumn("d", F.size("diff")).withColumn("far", F.col("d") > r * (F.col("n") + F.col("p")) + 1e-9)
    texts = stored(texts, "crowds")

    near = texts.where("not far and class != largest").select("pivot", "rep", "class")
    linked = _alike(near.select(F.col("rep").alias("a"), F.col("pivot").alias("b")), sequences, least)
    moved = near.join(linked.select(F.col("a").alias("rep"), F.col("b").alias("pivot")), ["rep", "pivot"], "left_anti")
    moved = moved.select("pivot", F.col("rep").alias("a"), F.col("class").alias("of"))
    direct = moved.join(texts.select("pivot", F.col("rep").alias("b"), "class"), "pivot").where("class != of").select("a", "b")

    places = texts.select("pivot", "rep", "class", "n", "p", "d", "far", F.explode("diff").alias("s"))
    rare = places.join(places.groupBy("pivot", "s").agg(F.count("*").alias("df")), ["pivot", "s"])
    rare = rare.withColumn("nth", F.row_number().over(Window.partitionBy("pivot", "rep").orderBy("df", "s")))
    # common places that a pair needs: half of (d + d' - r (n + n')); least for a far text, and for one that meets a far text
    needs_far = F.ceil((F.col("d") - r * (F.col("n") + F.col("p"))) / 2 - 1e-9)
    needs_any = F.floor((F.col("d") + r * (F.col("p") - F.col("n"))) / 2 - 1e-9) + 1
    rare = stored(rare.where(F.col("nth") <= F.col("d") + 1 - F.when(F.col("far"), F.least(needs_far, needs_any)).otherwise(needs_any)).withColumn("met", F.col("nth") <= F.col("d") + 1 - needs_any), "places")
    x, y = rare.where("far").alias("x"), rare.where("met").alias("y")
    needed = (F.col("x.d") + F.col("y.d") - r * (F.col("x.n") + F.col("y.n"))) / 2 - 1e-9
    left = F.least(F.col("x.d") - F.col("x.nth"), F.col("y.d") - F.col("y.nth")) + 1
    same = (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.s") == F.col("y.s"))
    met = x.join(y, same & (F.col("x.class") != F.col("y.class")) & (left >= needed)).select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))
    return linked, met.unionAll(direct).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``id, class`` for every id in ``links`` (``a, b``); the class is the smallest id that links lead to.

    Each round hangs larger neighbours, then smaller ones, to the smallest that a node knows. Both
    halves are joins on sums, so a node with very many links is no bottleneck. The number of rounds
    grows with the logarithm of the longest chain.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    mark = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, now = None, mark(edges)
    while now != before:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a > b").distinct(), "links")
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("class")).unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("class")).distinct())


def near_duplicates(
    docs: DataFrame, least: float = 0.8, size: int = SHINGLE, sample: int = SAMPLE, sketches: int = SKETCHES
) -> DataFrame:
    """``doc_id, n_words, class_id, class_size`` for every row of ``docs`` (``doc_id, text``).

    Texts are linked if an alignment matches ``least`` of their distinct shingles; linked texts, and those
    linked to them in turn, form a class, named by its smallest id. Words are compared without case
    and punctuation. A text that is NULL or has no words is alone in its class, and so is a row
    without an id (its class is NULL). Rows of one id count as one document.
    """
    rows = stored(_sketched(docs, size, sample, sketches), "sketches")
    copies = rows.where("n_words > 0 and doc_id is not null").groupBy("n_words", "f1", "f2").agg(F.min("doc_id").alias("rep"), F.first("keys").alias("keys"))
    reps = stored(copies, "texts")
    keyed = reps.select("rep", F.explode(F.array_distinct("keys")).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    groups = keyed.join(shared, "key")
    # texts that share most sketches with others lead: an original before its copies
    degree = groups.groupBy("rep").agg(F.sum("n").alias("degree"))
    order = Window.partitionBy("key").orderBy(F.desc("degree"), "rep")
    groups = groups.join(degree, "rep").select("key", "rep", "n", "degree")
    groups = stored(groups.withColumn("place", F.row_number().over(order)), "groups")
    lead = groups.where(F.col("place") <= LEADERS).select("key", F.col("rep").alias("b"))
    pairs = groups.join(lead, "key").where("rep != b").select(F.least("rep", "b").alias("a"), F.greatest("rep", "b").alias("b"))
    short = reps.where(F.col("n_words") < size + SHORT).select("rep")
    sequences = _sequences(docs, groups.select(F.col("rep").alias("doc_id")).unionAll(short).distinct(), size)
    links = _alike(pairs.distinct(), sequences, least)
    classes = stored(components(links), "classes")
    member = groups.join(classes.withColumnRenamed("id", "rep"), "rep", "left").withColumn("class", F.coalesce("class", "rep"))
    mixed = member.where(F.col("n") > LEADERS + 1).groupBy("key").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo < hi")
    short = short.join(classes.withColumnRenamed("id", "rep"), "rep", "left").select("rep", F.coalesce("class", "rep").alias("class"))
    rest = stored(member.join(mixed, "key", "left_semi").select("rep", "class").unionAll(short).distinct(), "rest")
    if not rest.isEmpty():
        ends = links.select(F.col("a").alias("id")).unionAll(links.select(F.col("b").alias("id"))).groupBy("id").count()
        hubs = ends.join(classes, "id").groupBy(F.col("class").alias("largest")).agg(F.max(F.struct("count", "id"))["id"].alias("pivot"))
        more = stored(_rest_links(rest, hubs, sequences, least), "more")
        if not more.isEmpty():
            classes = stored(components(more.unionAll(classes.select(F.col("id").alias("a"), F.col("class").alias("b")))), "classes")
    of = reps.select("n_words", "f1", "f2", "rep")
    of = of.join(classes.withColumnRenamed("id", "rep"), "rep", "left")
    named = rows.drop("keys").join(of, ["n_words", "f1", "f2"], "left")
    named = named.select("doc_id", "n_words", F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "rep", "doc_id")).alias("class_id"))
    named = stored(named, "named")
    size_of = named.where("class_id is not null").groupBy("class_id").agg(F.count("*").alias("class_size"))
    return named.join(size_of, "class_id", "left").select("doc_id", "n_words", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read(spark, folder, "documents"))
