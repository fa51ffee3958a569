"""Runs of words that repeat with a period, found by catching squares over power-of-two blocks.

Texts are cut into blocks of 8, 16, 32, ... words. Once a block is complete, its catcher compares it
with the suffixes that end at each word appended later, up to two blocks on: if the block comes again
``p`` words later, the text repeats itself there with period ``p``. Squares of neighbouring blocks merge
into one run, whose ends are found by halving steps. The periods from ``L`` to ``2 L`` belong to the
blocks of ``L`` words, so each level takes one comparison a word. The comparisons of a level do not
depend on each other and are made for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.common import mix, slices

#: The shortest run in words, and in periods. The smallest blocks and their periods rest on both.
LEAST_WORDS, LEAST_PERIODS = 24, 3
_SMALLEST = 8

RUNS = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _noise(n: int) -> np.ndarray:
    """Values that match no word and no other of them."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _caught(h: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that come again, and after how many words; ``h`` hashes the words from each place on."""
    rows = h[: len(h) // size * size].reshape(-1, size)
    block, p = np.nonzero(rows[1:] == rows[:-1, :1])
    p = p + size
    if size == _SMALLEST:
        near, q = np.nonzero(rows[:, 1:] == rows[:, :1])
        block, p = np.concatenate((near, block)), np.concatenate((q + 1, p))
    return block, p


def _merged(h: np.ndarray, size: int, block: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the longest runs around caught blocks."""
    order = np.lexsort((block, p))
    block, p = block[order], p[order]
    new = np.ones(len(p), bool)
    new[1:] = (np.diff(p) != 0) | (np.diff(block) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(p)) - 1
    start, end, p = block[first] * size, block[last] * size, p[first]
    step = size // 2
    while step:
        at = np.maximum(start - step, 0)
        start = np.where((at == start - step) & (h[at] == h[at + p]), at, start)
        at = np.minimum(end + step, len(h) - 1 - p)
        end = np.where((at == end + step) & (h[at] == h[at + p]), at, end)
        step //= 2
    return start, end + size + p, p


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of every run of each text, by start, then period.

    A text is an array of 64-bit word hashes. A run has ``LEAST_WORDS`` words and ``LEAST_PERIODS``
    periods at least, and no neighbouring word continues it.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")  # longest first: higher levels need only the front
    sizes = sizes[order]
    bases = np.concatenate(([0], np.cumsum(sizes + 1)))
    noise = _noise(len(texts) + int(sizes.max(initial=0)) + _SMALLEST)
    h = np.empty(bases[-1], np.uint64)
    for text, base in zip(order, bases):
        h[base : base + len(texts[text])] = texts[text]
    h[bases[1:] - 1] = noise[: len(texts)]  # no run passes from one text to the next
    starts, ends, periods = [], [], []
    size = 1
    while True:
        if size >= _SMALLEST:
            block, p = _caught(h, size)
            if len(p):
                start, end, p = _merged(h, size, block, p)
                keep = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p)
                starts.append(start[keep]), ends.append(end[keep]), periods.append(p[keep])
        size *= 2
        least = max(LEAST_WORDS, LEAST_PERIODS * size)
        front = int(bases[np.searchsorted(-sizes, -least, side="right")])
        if not front:
            break
        after = h[size // 2 : front + size // 2]
        after = np.concatenate((after, noise[len(noise) - (front - len(after)) :])) if len(after) < front else after
        h = mix(h[:front] * np.uint64(0x9E3779B97F4A7C15) + after)
    if starts:
        start, end, p = map(np.concatenate, (starts, ends, periods))
        by = np.lexsort((p, end, start))
        start, end, p = start[by], end[by], p[by]
        smallest = np.ones(len(p), bool)  # multiples of a period span the same words
        smallest[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
        start, end, p = start[smallest], end[smallest], p[smallest]
        text = np.searchsorted(bases, start, side="right") - 1
        for t, s, n, q in zip(order[text], start - bases[text], end - start, p):
            found[t].append((int(s), int(n), int(q)))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that a run repeats."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text (``doc_id, text``), and the text with one period of each.

    Returns a row per row of ``docs``, in which words stand between ASCII white space: ``doc_id``,
    ``n_words``, ``runs`` (``start`` as word number, ``length``, ``period``; by start, then period) and
    ``collapsed``. NULL and blank texts have no words and no runs. Other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])), pa.string()]
        for batch in batches:
            for part in slices(batch, "text", 1 << 23):
                words = [(t.as_buffer().to_pybytes() if t.is_valid else b"").split() for t in part.column(1)]
                runs = find_runs([np.fromiter(map(hash, w), np.int64, len(w)).view(np.uint64) for w in words])
                rows = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                texts = pa.array(map(collapsed, words, runs), pa.binary()).cast(pa.string())
                columns = [part.column(0), pa.array(map(len, words), kinds[1]), pa.array(rows, kinds[2]), texts]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RUNS)


def strongest(runs: Column) -> Column:
    """The run with most periods, by exact comparison; the first of equals."""
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return F.aggregate(
        runs, none, lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per text, the number of its periodic runs, the strongest one, and SHA-256 digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = repeated_runs(docs).withColumn("_best", strongest(F.col("runs")))
    best = F.col("_best")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.expr("_best.length * 1000 div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
