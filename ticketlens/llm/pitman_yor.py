"""Score texts with a hierarchical Pitman-Yor language model of word pairs.

Every word is a restaurant for the words that follow it. Its customers sit at tables; a table
serves one word, and each new table sends a customer to the parent, which all contexts share. So
the parent learns in how many contexts a word occurs, and its own base is uniform. Gibbs sampling
seats the customers of the contexts and of the parent in turns, and predictions are averages over
the seatings of several sweeps.

The model is as large as the corpus, so no task holds it. Texts are cut into segments of some
million words. A segment sends its distinct words and word pairs, by hash, to owners, who add up
counts and reply. The first segment with a pair seats its customers. In each sweep it does so by the
tables of the sweep before, and the words' owners add up the new tables. A seating is drawn with the
pair's hash as the seed, so every segment knows it from the counts and scores its own texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import SPACED, hashed_words, mix, read, slices, stored

#: Discount and strength of the contexts' restaurants, and of their parent.
DISCOUNT, STRENGTH, ROOT_DISCOUNT, ROOT_STRENGTH = 0.8, 1.0, 0.5, 10.0
#: Customers of a word in one restaurant up to which all their seatings are summed up.
FEW = 100
#: Times that all customers are seated, and how many of these seatings come before those averaged over.
SWEEPS, BURN_IN = 4, 1
SEGMENT = 16 << 20
END = np.uint64(0x5851F42D4C957F2D)

#: Ids are text, as lists of integers with a NULL turn into floats in pandas.
_SEGMENT = "segment bigint, doc_ids array<string>, held array<boolean>, lengths array<bigint>, words binary, low binary, high binary"
_MAIL = "segment bigint, part int, data binary"


def _segments(docs: DataFrame, held: Column) -> DataFrame:
    """Rows of some million tokens: their distinct words by frequency, and the texts as places in that list."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in (part for b in batches for part in slices(b, "text", SEGMENT)):
            h, n = hashed_words(batch.column(1), SPACED)
            h = np.insert(h, np.cumsum(n), END)
            words, at, count = np.unique(h, return_inverse=True, return_counts=True)
            order = np.argsort(-count, kind="stable")
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order))
            t = place[at]
            row = [[segment], [batch.column(0).cast(pa.string()).to_pylist()], [batch.column(2).to_pylist()], [(n + 1).tolist()], [words[order].tobytes()]]
            row += [[(t & 0xFFFF).astype(np.uint16).tobytes()], [(t >> 16).astype(np.uint16).tobytes()]]
            kinds = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            names = ["segment", "doc_ids", "held", "lengths", "words", "low", "high"]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds)], names)
            segment += 1

    rows = docs.select(F.col("doc_id").cast("long"), "text", held.alias("held"))
    return stored(rows.mapInArrow(cut, _SEGMENT), "segments")


class _Segment:
    """A segment's tokens, its distinct word pairs in the order of their hashes, and its mail."""

    def __init__(self, row):
        self.id, self.words = row["segment"], np.frombuffer(row["words"], np.uint64)
        self.lengths = np.asarray(row["lengths"], np.int64)
        self.token = np.frombuffer(row["low"], np.uint16) | np.frombuffer(row["high"], np.uint16).astype(np.int64) << 16
        self.trains = np.repeat(~np.asarray(row["held"], bool), self.lengths)
        self.order = np.argsort(self.words)  # words in the order of their hashes

    def pair_up(self) -> None:
        end = np.flatnonzero(self.words == END)
        before = np.concatenate((end, self.token[:-1]))  # an end comes before each text
        h = _pair_hashes(self.words[before], self.words[self.token])
        self.pairs, first, self.pair = np.unique(h, return_index=True, return_inverse=True)
        self.context, self.word = before[first], self.token[first]


def _pair_hashes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + after)


def _planes(x: np.ndarray) -> bytes:
    """The first bytes of all values, then the second and so on: counts and sorted hashes then compress well."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _values(data: bytes, kind: str, n: int = -1, at: int = 0) -> np.ndarray:
    size = np.dtype(kind).itemsize
    n = len(data) // size if n < 0 else n
    return np.ascontiguousarray(np.frombuffer(data, np.uint8, n * size, at).reshape(size, n).T).view(kind).ravel()


def _mail(segment: int, keys: np.ndarray, parts: int, *columns: np.ndarray) -> pd.DataFrame:
    """Sorted ``keys`` and what belongs to them, dealt to the owners of their ranges."""
    edges = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges), len(keys)]
    data = [b"".join(_planes(c[a:b]) for c in columns) for a, b in zip(cuts, cuts[1:])]
    return pd.DataFrame({"segment": segment, "part": range(parts), "data": data})


def _columns(data: bytes, *kinds: str) -> list[np.ndarray]:
    n, at, out = len(data) // sum(np.dtype(k).itemsize for k in kinds), 0, []
    for k in kinds:
        out.append(_values(data, k, n, at))
        at += n * np.dtype(k).itemsize
    return out


def _all(mail: pd.DataFrame, *kinds: str) -> list[np.ndarray]:
    """The columns of all letters, in the order of the rows."""
    return [np.concatenate(x) for x in zip(*(_columns(d, *kinds) for d in mail["data"]))]


def _replies(mail: pd.DataFrame, size: int, *columns: np.ndarray) -> pd.DataFrame:
    """Letters back to the senders of ``mail``, whose letters have ``size`` bytes for each row of ``columns``."""
    cuts = np.cumsum([0, *(len(d) // size for d in mail["data"])])
    data = [b"".join(_planes(c[a:b]) for c in columns) for a, b in zip(cuts, cuts[1:])]
    return mail[[c for c in mail.columns if c != "data"]].assign(data=data)


@functools.cache
def _few(discount: float) -> np.ndarray:
    """Mean tables of up to FEW customers (columns) for new-table weights of 2 ** (row / 8 - 40)."""
    fresh = np.exp2(np.arange(8 * 80 + 1) / 8 - 40)
    k = np.arange(1, FEW + 1)
    one = np.cumprod(np.append(1.0, (k[:-1] - discount) / k[:-1])) / k  # a table of k customers, over k!
    # sums over all seatings, and the same times their tables, by the size of the first customer's table
    every, tables = np.zeros((FEW + 1, len(fresh))), np.zeros((FEW + 1, len(fresh)))
    every[0] = 1
    scale = np.maximum(fresh, 1)  # keeps large weights within range
    for n in range(1, FEW + 1):
        part = (k[:n] * one[:n] / n)[:, None] * fresh * scale ** -k[:n, None].astype(np.float64)
        every[n] = (part * every[n - 1 :: -1][:n]).sum(0)
        tables[n] = (part * (tables[n - 1 :: -1][:n] + every[n - 1 :: -1][:n])).sum(0)
    return (tables / every).T


def _summed(customers: np.ndarray, fresh: np.ndarray, discount: float) -> np.ndarray:
    level, n, few = (np.log2(fresh) + 40) * 8, customers.astype(np.int64), _few(discount)
    low = level.astype(np.int64)
    return few[low, n] + (level - low) * (few[low + 1, n] - few[low, n])


def _saddle(customers: np.ndarray, fresh: np.ndarray, discount: float) -> np.ndarray:
    low, high = np.full(len(customers), -100.0), np.zeros(len(customers))  # logarithm of 1 - x
    for _ in range(60):
        y = (low + high) / 2
        less = -np.expm1(y) * (fresh * np.exp((discount - 1) * y) + (1 - discount) * np.exp(-y)) < customers
        low, high = np.where(less, low, y), np.where(less, y, high)
    return 1 - fresh / discount * np.expm1(discount * low)


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float) -> np.ndarray:
    """Mean number of tables at which a word's customers sit in a restaurant.

    ``fresh`` is the weight of a new table: strength and discount of all tables, times the parent's
    probability of the word. Gibbs sampling, in which customers leave and sit down again, ends in
    seatings that weigh fresh ** tables times (1 - discount)(2 - discount)... for each table. This
    is their mean over all seatings: summed up for few customers, and from the saddle point of the
    sums' generating function for more, where it is off by less than a hundredth.
    """
    tables = (customers > 0).astype(np.float64)
    fresh = np.clip(np.asarray(fresh, np.float64), 2.0**-40, 2.0**39.99)
    some = np.flatnonzero((customers > 1) & (customers <= FEW))
    tables[some] = _summed(customers[some], fresh[some], discount)
    many = np.flatnonzero(customers > FEW)
    n, f = customers[many].astype(np.float64), fresh[many]
    # the saddle point's error depends on f / n ** discount alone, so it is known from FEW customers
    alike, edge = np.maximum(f * (FEW / n) ** discount, 2.0**-40), np.full(len(n), FEW)
    tables[many] = _saddle(n, f, discount) + _summed(edge, alike, discount) - _saddle(edge, alike, discount)
    return np.minimum(tables, np.maximum(customers, 0))


@functools.cache
def _shares(discount: float) -> np.ndarray:
    """Shares of the seatings with at most t + 1 tables, by weight of a new table as in _few, customers and t."""
    ways = np.full((FEW + 1, FEW + 1), -np.inf)  # logarithm of the seatings of n customers at t tables
    ways[0, 0] = 0
    t = np.arange(FEW + 1)
    with np.errstate(divide="ignore"):
        for n in range(FEW):
            joins = ways[n] + np.log(np.maximum(n - discount * t, 0) * (t > 0))
            ways[n + 1] = np.logaddexp(joins, np.append(-np.inf, ways[n, :-1]))
    p = ways + (np.arange(8 * 80 + 1) / 8 - 40)[:, None, None] * np.log(2) * t
    p = np.exp(p - p.max(2, keepdims=True)).cumsum(2)
    return (p / p[:, :, -1:]).astype(np.float32)[:, :, 1:]


@functools.cache
def _spread(discount: float) -> np.ndarray:
    """Logarithms of mean and variance of the tables after the first, for FEW * 2 ** (row / 2) customers and weights as in _few, every second."""
    n, fresh = np.meshgrid(FEW * np.exp2(np.arange(81) / 2) + 1, np.exp2(np.arange(4 * 80 + 1) / 4 - 40), indexing="ij")
    less, mean, more = (seat(n.ravel(), fresh.ravel() * np.exp(h), discount) for h in (-0.05, 0.0, 0.05))
    both = np.array([mean - 1, (more - less) / 0.1])  # the variance is the slope of the mean over the weight's logarithm
    return np.log(np.maximum(both, 1e-12)).reshape(2, *n.shape)


def drawn(customers: np.ndarray, fresh: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Numbers of tables in random seatings of a word's customers; ``fresh`` as in ``seat``.

    The same 64-bit seed gives the same seating. Up to FEW customers the number follows the exact
    shares of all seatings. It is a sum of independent yes-or-no draws, so for more customers it
    follows the binomial, or if large the normal, distribution of the same mean and variance.
    """
    n, level = np.asarray(customers, np.float64), (np.log2(np.clip(fresh, 2.0**-40, 2.0**39.99)) + 40) * 8
    one, two = ((mix(seeds + np.uint64(k)) >> np.uint64(11)) * 2.0**-53 for k in (1, 2))
    tables = (n > 0).astype(np.float64)
    left = np.flatnonzero((n > 1) & (n <= FEW))
    row, column = (level[left] + two[left]).astype(np.int64), n[left].astype(np.int64)
    for t in range(FEW - 1):
        more = one[left] > _shares(discount)[row, column, t]
        left, row, column = left[more], row[more], column[more]
        tables[left] += 1
    many = np.flatnonzero(n > FEW)
    if len(many):
        a, b = np.minimum(np.log2(n[many] / FEW) * 2, 79.99), level[many] / 2
        i, j = a.astype(np.int64), b.astype(np.int64)
        a, b, at = a - i, b - j, _spread(discount)
        mean, variance = np.exp((1 - a) * ((1 - b) * at[:, i, j] + b * at[:, i, j + 1]) + a * ((1 - b) * at[:, i + 1, j] + b * at[:, i + 1, j + 1]))
        normal = np.sqrt(-2 * np.log1p(-one[many])) * np.cos(2 * np.pi * two[many])
        later = np.rint(mean + np.sqrt(variance) * normal)
        few = np.flatnonzero(mean < 50)
        yes = np.clip(1 - variance[few] / mean[few], 1e-9, 0.99)
        draws, odds, u = mean[few] / yes, yes / (1 - yes), one[many[few]]
        p = np.exp(draws * np.log1p(-yes))
        below, later[few] = p.copy(), 0
        for t in range(150):
            later[few] += u > below
            p = p * np.maximum(draws - t, 0) / (t + 1) * odds
            below += p
        tables[many] += np.clip(later, 0, n[many] - 1)
    return tables


class _Seating:
    """Tables of all words after a sweep: those in a word's own restaurant, and the parent's customers and tables of the word."""

    def __init__(self, data: pd.DataFrame, served: float, root: float, vocabulary: int):
        self.opened, customers, tables = (x.astype(np.float64) for x in _all(data.sort_values("part"), "<u4", "<u4", "<u4"))
        self.shared = (customers - ROOT_DISCOUNT * tables + (ROOT_STRENGTH + ROOT_DISCOUNT * root) / (vocabulary + 1)) / (ROOT_STRENGTH + served)

    def fresh(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Weights of new tables for ``word`` in the restaurants of ``context``."""
        return (STRENGTH + DISCOUNT * self.opened[context]) * self.shared[word]


def _tables(n: np.ndarray, fresh: np.ndarray, pairs: np.ndarray, sweep: int) -> np.ndarray:
    """A sweep's tables of word pairs that occur ``n`` times."""
    return drawn(n, fresh, DISCOUNT, pairs + np.uint64(sweep << 32))


def text_scores(docs: DataFrame, held: Column, sweeps: int = SWEEPS) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id, text``) under a model of the texts where ``held`` is false.

    ``doc_id, held_out, n_tokens, n_known`` (tokens that the model has seen), ``train_tokens``,
    ``base_score`` (sum of log10 of each token's smoothed frequency) and ``score`` (log10 of the text's
    probability under the model). Tokens are words between white space, with A-Z in lower case, and
    an end. A NULL text is an end alone. Without any text to learn from all probabilities are 1.
    All customers are seated ``sweeps`` times; more sweeps, at least two, make the average steadier.
    """
    segments = _segments(docs, F.coalesce(held, F.lit(False)))
    parts = max(4, segments.count())

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, row in (r for b in batches for r in b.iterrows()):
            s = _Segment(row)
            n = np.bincount(s.token[s.trains], minlength=len(s.words))
            yield _mail(s.id, s.words[s.order], parts, s.words[s.order], n[s.order].astype(np.uint32)).assign(kind=0)
            s.pair_up()
            n = np.bincount(s.pair[s.trains], minlength=len(s.pairs))
            short = np.ascontiguousarray(s.pairs.view(np.uint8).reshape(-1, 8)[:, :5]).view("V5").ravel()
            yield _mail(s.id, s.pairs, parts, short, n.astype(np.uint32)).assign(kind=1)

    def own(mail: pd.DataFrame) -> pd.DataFrame:
        mail, words = mail.sort_values("segment"), mail["kind"].iloc[0] == 0
        keys, n = _all(mail, "<u8" if words else "V5", "<u4")
        if not words:
            wide = np.zeros((len(keys), 8), np.uint8)
            wide[:, :5] = keys.view(np.uint8).reshape(-1, 5)
            keys = wide.view("<u8").ravel()
        _, first, at = np.unique(keys, return_index=True, return_inverse=True)
        total = np.bincount(at, n)
        reply = total[at].astype(np.uint64)
        if not words:  # twice a pair's count, and one more for the first segment with it, which seats its customers
            reply *= np.uint64(2)
            reply[first] += np.uint64(1)
        out = _replies(mail, 12 if words else 9, reply).assign(seen=0, tokens=0)
        if words:
            out.iloc[0, -2:] = int((total > 0).sum()), int(total.sum())
        return out

    answer = "segment bigint, part int, kind int, data binary, seen bigint, tokens bigint"
    asked = segments.mapInPandas(ask, _MAIL + ", kind int")
    counts = stored(asked.groupBy("part", "kind").applyInPandas(own, answer), "counts")
    vocabulary, train_tokens = (x or 0 for x in counts.agg(F.sum("seen"), F.sum("tokens")).first())

    def gather(row: pd.DataFrame, mail: pd.DataFrame) -> pd.DataFrame:
        s = _Segment(row.iloc[0])
        s.pair_up()
        (n,) = _all(mail.sort_values("part"), "<u8")
        n = np.where(n & np.uint64(1), n >> np.uint64(1), np.uint64(0))
        place = np.empty(len(s.order), np.uint32)
        place[s.order] = np.arange(len(s.order))
        context, word = place[s.context], place[s.word]
        # a single customer has a table of its own in every seating
        alone = [np.bincount(x[n == 1], minlength=len(s.words)).astype(np.uint32) for x in (context, word)]
        some = np.flatnonzero(n > 1)
        some = some[np.argsort(context[some], kind="stable")]
        columns = [s.words[s.order], *alone, *(x[some] for x in (context, word, n))]
        return pd.DataFrame([[s.id, *map(_planes, columns)]])

    pairs = counts.where("kind = 1").select(F.col("segment").alias("to"), "part", "data")
    kinds = "segment bigint, words binary, opened binary, served binary, context binary, word binary, n binary"
    customers = stored(segments.groupBy("segment").cogroup(pairs.groupBy("to")).applyInPandas(gather, kinds), "customers")

    def sit(row: pd.Series, before: _Seating | None, sweep: int) -> pd.DataFrame:
        words = _values(row["words"], "<u8")
        context, word = (_values(row[c], "<u4") for c in ("context", "word"))
        tables = np.ones(len(word))  # at first, all customers of a pair share a table
        if before:
            tables = _tables(_values(row["n"], "<u8"), before.fresh(context, word), _pair_hashes(words[context], words[word]), sweep)
        sums = [_values(row[c], "<u4") + np.bincount(x, tables, len(words)) for c, x in (("opened", context), ("served", word))]
        return _mail(row["segment"], words, parts, words, *(x.astype(np.uint32) for x in sums))

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, row in (r for b in batches for r in b.iterrows()):
            yield sit(row, None, 0)

    def parent(sweep: int, root: float):
        fresh = (ROOT_STRENGTH + ROOT_DISCOUNT * root) / (vocabulary + 1)

        def add_up(mail: pd.DataFrame) -> pd.DataFrame:
            mail = mail.sort_values("segment")
            keys, opened, served = _all(mail, "<u8", "<u4", "<u4")
            words, at = np.unique(keys, return_inverse=True)
            opened, served = np.bincount(at, opened), np.bincount(at, served)
            tables = drawn(served, np.full(len(served), fresh), ROOT_DISCOUNT, words + np.uint64(sweep << 32))
            out = _replies(mail, 16, *(x[at].astype(np.uint32) for x in (opened, served, tables))).assign(served=0.0, root=0.0)
            out.iloc[0, -2:] = served.sum(), tables.sum()
            return out

        return add_up

    def seated(mail: DataFrame, sweep: int, root: float) -> tuple[DataFrame, tuple[float, float, int]]:
        schema = "segment bigint, part int, data binary, served double, root double"
        tables = stored(mail.groupBy("part").applyInPandas(parent(sweep, root), schema), "tables")
        served, root = (x or 0.0 for x in tables.agg(F.sum("served"), F.sum("root")).first())
        return tables.select(F.col("segment").alias("to"), "part", F.lit(2 + sweep).alias("kind"), "data"), (served, root, vocabulary)

    def again(sweep: int, sums: tuple[float, float, int]):
        return lambda row, mail: sit(row.iloc[0], _Seating(mail, *sums), sweep)

    seatings = [seated(customers.mapInPandas(start, _MAIL), 0, vocabulary)]
    for sweep in range(1, sweeps + 1):
        tables, sums = seatings[-1]
        mail = customers.groupBy("segment").cogroup(tables.groupBy("to")).applyInPandas(again(sweep, sums), _MAIL)
        seatings.append(seated(mail, sweep, sums[1]))
    totals = [sums for _, sums in seatings]

    def score(row: pd.DataFrame, mail: pd.DataFrame) -> pd.DataFrame:
        s, mail = _Segment(row.iloc[0]), mail.sort_values("part")
        s.pair_up()
        place = np.empty(len(s.order), np.int64)
        place[s.order] = np.arange(len(s.order))
        context, word = place[s.context], place[s.word]
        (count,), (n,) = _all(mail[mail["kind"] == 0], "<u8"), _all(mail[mail["kind"] == 1], "<u8")
        count, n, p, before = count.astype(np.float64), (n >> np.uint64(1)).astype(np.float64), np.zeros(len(s.pairs)), None
        for sweep in range(BURN_IN, sweeps + 1):
            now = _Seating(mail[mail["kind"] == 2 + sweep], *totals[sweep])
            fresh = now.fresh(context, word)
            if before is not None:
                p += n - DISCOUNT * _tables(n, before, s.pairs, sweep) + fresh
            before = fresh
        p = np.log10(np.minimum(p / (sweeps - BURN_IN) / (STRENGTH + count[context]), 1.0))
        count = count[place]
        base = np.log10((count + 1) / (train_tokens + vocabulary + 1))
        first = np.cumsum(s.lengths) - s.lengths
        add = lambda x: np.add.reduceat(x, first)
        return pd.DataFrame(
            {
                "doc_id": pd.array([None if x is None else int(x) for x in row["doc_ids"].iloc[0]], "Int64"),
                "held_out": row["held"].iloc[0],
                "n_tokens": s.lengths,
                "n_known": add((count > 0)[s.token].astype(np.int64)),
                "train_tokens": train_tokens,
                "base_score": add(base[s.token]),
                "score": add(p[s.pair]),
            }
        )

    answers = counts.select(F.col("segment").alias("to"), "part", "kind", "data")
    for tables, _ in seatings[BURN_IN:]:
        answers = answers.unionByName(tables)
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return segments.groupBy("segment").cogroup(answers.groupBy("to")).applyInPandas(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them, by id, is not learned from."""
    return text_scores(read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
