"""Find benchmark passages in training texts with a distributed positional inverted index.

The index is cut into segments of some thousand documents. For each segment and term it stores the
places where the term stands. A benchmark window - a run of consecutive words of an item - is
looked for only in segments that hold its rarest term. There the places of its terms, each less the
term's offset in the window, are intersected from the rarest term on; what is left are the exact
starts of the phrase. Allowing a few places of difference gives proximity matches.

A frequent term or a passage that every document holds is spread over all segments, so no task
grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import LETTERS, hashed_words, read, slices, stored

#: Words of a window; bytes of text in a segment; distinct benchmark terms that are sent to all tasks.
WINDOW, SEGMENT, TERMS = 13, 24 << 20, 2_000_000

#: Ids are text, as lists of integers with a NULL turn into floats in pandas.
_INDEX = "segment long, term long, n long, places binary, doc_ids array<string>, n_words array<bigint>"


def phrase_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items (``item_id, text``): ``window_id, terms, items``.

    An item of fewer words than ``window``, but not none, is one window. ``terms`` are hashes in text
    order; ``items`` lists the ids, as strings, of the items that hold the window. A NULL id is not
    listed, though its windows count.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = hashed_words(batch.column(1), LETTERS)
            ids, rows, at = batch.column(0).to_pylist(), [], 0
            for item, k in zip(ids, n):
                w, at = words[at : at + k].view(np.int64), at + k
                rows += [(item, w[i : i + window].tolist()) for i in range(max(1, k - window + 1)) if k]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["item", "terms"])

    windows = items.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, "item string, terms array<bigint>")
    return windows.groupBy(F.xxhash64("terms").alias("window_id")).agg(F.first("terms").alias("terms"), F.collect_set("item").alias("items"))


def build_index(docs: DataFrame, terms: np.ndarray | None, gap: int) -> DataFrame:
    """Positional index of ``docs`` (``doc_id, text``), of all terms or of the sorted hashes ``terms``.

    Places count the words of a segment, with ``gap`` free places between documents so that no match
    spans two. Besides, every segment has one row of its documents, with their numbers of words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in (part for b in batches for part in slices(b, "text", SEGMENT)):
            words, n = hashed_words(batch.column(1), LETTERS)
            place = np.arange(len(words)) + np.repeat(np.arange(len(n)) * gap, n)
            if terms is None:
                known, which = np.unique(words, return_inverse=True)
            elif len(terms):
                known, which = terms, np.searchsorted(terms, words)
                held = known[np.minimum(which, len(known) - 1)] == words
                which, place = which[held], place[held]
            else:
                known, which, place = terms, np.empty(0, np.int64), place[:0]
            order = np.argsort(which.astype(np.uint16) if len(known) < 1 << 16 else which, kind="stable")
            which, place = which[order], place[order].astype("<i8")
            cuts = np.flatnonzero(np.diff(which, prepend=-1))
            ends = np.append(cuts[1:], len(which))
            k = len(cuts)
            column = lambda first, rest, kind: pa.array([first, *rest], kind)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([segment] * (k + 1)),
                    column(0, known[which[cuts]].view(np.int64).tolist(), pa.int64()),
                    column(len(n), (ends - cuts).tolist(), pa.int64()),
                    column(None, (place[a:b].astype("<i4").tobytes() if b - a and place[b - 1] < 1 << 31 else place[a:b].tobytes() for a, b in zip(cuts, ends)), pa.binary()),
                    column(batch.column(0).cast(pa.string()).to_pylist(), [None] * k, pa.list_(pa.string())),
                    column(n.tolist(), [None] * k, pa.list_(pa.int64())),
                ],
                ["segment", "term", "n", "places", "doc_ids", "n_words"],
            )
            segment += 1

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _INDEX), "postings")


def _starts(terms: np.ndarray, places: dict[int, np.ndarray], slop: int) -> np.ndarray:
    """Places where a window starts: its terms' places less their offsets, intersected from the rarest on."""
    lists = [(places.get(int(t)), i) for i, t in enumerate(terms)]
    if any(p is None for p, _ in lists):
        return np.empty(0, np.int64)
    lists.sort(key=lambda x: len(x[0]))
    found = lists[0][0] - lists[0][1]
    for p, offset in lists[1:]:
        if not len(found):
            break
        near = np.searchsorted(p, found + (offset - slop))
        found = found[(near < len(p)) & (p[np.minimum(near, len(p) - 1)] <= found + (offset + slop))]
    return found


def _search(slop: int, gap: int):
    """Function for one segment: its postings and the windows to look for, to a row per document."""

    def search(postings: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
        head = postings[postings["doc_ids"].notna()].iloc[0]
        n = np.asarray(head["n_words"], np.int64)
        first = np.concatenate(([0], np.cumsum(n + gap)))
        rows = postings[postings["doc_ids"].isna()]
        places = {int(t): np.frombuffer(p, "<i8" if len(p) == 8 * k else "<i4").astype(np.int64) for t, k, p in zip(rows["term"], rows["n"], rows["places"])}
        cover = np.zeros(first[-1] + 1, np.int32)
        exact, near = [set() for _ in n], [set() for _ in n]
        for terms, items in zip(windows["terms"], windows["items"]):
            starts = _starts(terms, places, 0)
            if len(starts):
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + len(terms), -1)
            close = _starts(terms, places, slop)
            for found, sets in ((starts, exact), (close, near)):
                for d in np.unique(np.searchsorted(first, np.maximum(found, 0), "right") - 1):
                    sets[d].update(items)
        hit = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
        return pd.DataFrame(
            {
                "doc_id": pd.array([None if x is None else int(x) for x in head["doc_ids"]], "Int64"),
                "n_words": n,
                "n_hit": hit[first[1:]] - hit[first[:-1]],
                "items": [sorted(s) for s in exact],
                "near_items": [sorted(s) for s in near],
            }
        )

    return search


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 2) -> DataFrame:
    """Benchmark passages in every document: ``doc_id, n_words, n_hit, items, near_items``.

    Words are lower-cased runs of ASCII letters, digits and characters beyond ASCII. ``n_hit`` counts
    the document's words inside any occurrence of a window; ``items`` are the ids of the items whose
    windows occur, ``near_items`` those with a window whose words all stand within ``slop`` places of
    where the phrase has them. There is a row for each row of ``docs``; a text that is NULL or has no
    words has no matches, and neither has any text if no item has words.
    """
    windows = stored(phrase_windows(items, window), "windows")
    vocabulary = windows.select(F.explode("terms").alias("term")).distinct()
    some = [r[0] for r in vocabulary.limit(TERMS + 1).collect()]
    # a larger benchmark is looked up in an index of all terms
    terms = None if len(some) > TERMS else np.unique(np.array(some, np.int64).view(np.uint64))
    gap = window + slop + 1
    index = build_index(docs, terms, gap)
    frequency = index.where(F.col("doc_ids").isNull()).groupBy("term").agg(F.sum("n").alias("n"))
    rarest = (
        windows.select("window_id", F.explode("terms").alias("term")).join(frequency, "term")
        .groupBy("window_id").agg(F.min(F.struct("n", "term"))["term"].alias("term"))
    )
    sought = rarest.join(windows, "window_id")
    asked = index.where(F.col("doc_ids").isNull()).select("segment", "term").join(sought, "term").select(F.col("segment").alias("within"), "terms", "items")
    used = index.join(vocabulary, "term", "left_semi") if terms is None else index.where(F.col("doc_ids").isNull())
    postings = used.unionByName(index.where(F.col("doc_ids").isNotNull()))
    return postings.groupBy("segment").cogroup(asked.groupBy("within")).applyInPandas(
        _search(slop, gap), "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, near_items array<string>"
    )


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least a twentieth of the words are benchmark text."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document, and whether they make up a twentieth of it."""
    found = benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
