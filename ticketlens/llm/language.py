"""Languages of texts as mixtures: expectation-maximisation over n-gram likelihoods.

Each language has probabilities of three-letter sequences, counted over all labelled texts. A
text's passages of a few words may each come from another language. Expectation-maximisation estimates the share of
each language in the text. Languages are then dropped one by one, as long as the likelihood that
this costs is less than what a language must earn; the largest share left is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import folding, read, slices

#: Buckets that sequences are hashed to; steps of the estimate; the log-likelihood that a language must earn.
BUCKETS, STEPS, PENALTY = 1 << 16, 8, 12.0
#: Words in a passage, which is taken to be in one language.
PASSAGE = 6
_BYTES = 4 << 20
#: Letters of the Latin alphabet and all characters beyond ASCII; digits are no sign of a language.
_ALPHA = folding(lambda c: 65 <= c <= 90 or 97 <= c <= 122 or c >= 128)
_HAS_LETTER = r"\p{L}"


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all texts' three-byte sequences, the text of each, and where a new word begins."""
    none, gap = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), none), none, gap)
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    # a gap comes before the first text, too, as each letter is looked at between two others
    b = np.append(np.uint32(0), _ALPHA[np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]].astype(np.uint32))
    if len(b) < 3:
        return (np.empty(0, np.int64),) * 3
    at = np.flatnonzero(b[1:-1] != 0)  # around each letter: the one before and the one after, or a gap
    h = ((b[at] << 16 | b[at + 1] << 8 | b[at + 2]) * np.uint32(2654435761)) >> np.uint32(16)
    text = np.searchsorted(offsets - offsets[0], at, "right") - 1
    return h.astype(np.int64), text, b[at] == 0


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order of their names, and the log-probability of each bucket (rows) in each of them.

    Counts cover every text with a label. Each task adds up its own; what reaches the driver is one
    row of counts per language, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in (part for b in batches for part in slices(b, "text", _BYTES)):
            names = batch.column(0).dictionary_encode()
            which = names.indices.to_numpy(zero_copy_only=False)
            h, of, _ = _trigrams(batch.column(1))
            for i, name in enumerate(names.dictionary.to_pylist()):
                sums[name] = sums.get(name, 0) + np.bincount(h[which[of] == i], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.int64()))], ["lang", "counts"])

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    parts = rows.mapInArrow(count, "lang string, counts array<bigint>")
    sums = parts.select("lang", F.posexplode("counts").alias("at", "n")).where("n > 0").groupBy("lang", "at").agg(F.sum("n").alias("n"))
    found = sums.groupBy("lang").agg(F.collect_list(F.struct("at", "n")).alias("counts")).orderBy("lang").collect()
    table = np.zeros((BUCKETS, len(found)))
    for k, row in enumerate(found):
        at, n = np.array([(c["at"], c["n"]) for c in row["counts"]], np.int64).T
        table[at, k] = n
    return [r["lang"] for r in found], np.log((table + 0.5) / (table.sum(0) + 0.5 * BUCKETS))


def _mixtures(likely: np.ndarray, first: np.ndarray, text: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each text, and the log-likelihood of its passages under them."""
    share = allowed / allowed.sum(1, keepdims=True)
    n = np.diff(np.append(first, len(text)))[:, None]
    for _ in range(STEPS):
        part = likely * share[text]
        total = part.sum(1)
        part /= total[:, None]
        share = np.add.reduceat(part, first) / n
    return share, np.add.reduceat(np.log(total), first)


def predict(docs: DataFrame, languages: list[str], table: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share of the passages, 0 to 1) and ``languages`` (all that were selected).

    ``und`` with score 0 where the text is NULL or has no letter, or no language was learned. Equal
    shares go to the first name.
    """
    columns = docs.columns
    weights = table.astype(np.float32)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, text, _BYTES)):
            best, score, sets = ["und"] * batch.num_rows, np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            h, of, begins = _trigrams(batch.column(columns.index(text)))
            if len(h) and languages:
                word = np.flatnonzero(begins | (np.diff(of, prepend=-1) != 0))
                begin = np.flatnonzero(np.diff(of[word], prepend=-1) != 0)
                nth = np.arange(len(word)) - np.repeat(begin, np.diff(np.append(begin, len(word))))
                word = word[nth % PASSAGE == 0]
                logs = np.add.reduceat(weights[h], word).astype(np.float64)
                top = logs.max(1, keepdims=True)
                likely, owner = np.exp(np.maximum(logs - top, -30)), of[word]
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                rows, owner = owner[first], np.repeat(np.arange(len(first)), np.diff(np.append(first, len(owner))))
                allowed = np.ones((len(first), len(languages)))
                share, fit = _mixtures(likely, first, owner, allowed)
                for _ in range(len(languages) - 1):  # try to do without the smallest share
                    fewer = allowed.copy()
                    fewer[np.arange(len(fewer)), np.where(allowed > 0, share, 2).argmin(1)] = 0
                    fewer[fewer.sum(1) == 0] = allowed[fewer.sum(1) == 0]
                    share2, fit2 = _mixtures(likely, first, owner, fewer)
                    drop = (fit - fit2 < PENALTY) & (fewer.sum(1) < allowed.sum(1))
                    if not drop.any():
                        break
                    allowed[drop], share[drop], fit[drop] = fewer[drop], share2[drop], fit2[drop]
                for r, s, a in zip(rows, share, allowed):
                    best[r], score[r] = languages[s.argmax()], min(1.0, s.max())
                    sets[r] = [languages[i] for i in np.flatnonzero(a)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best), pa.array(score), pa.array(sets, pa.list_(pa.string()))], [*columns, "lang_pred", "score", "languages"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.array(F.lit("")).alias("languages")).schema
    found = docs.mapInArrow(label, schema)
    written = F.coalesce(F.col(text).rlike(_HAS_LETTER), F.lit(False))
    return found.withColumns({"lang_pred": F.when(written, F.col("lang_pred")).otherwise("und"), "score": F.when(written, F.col("score")).otherwise(0.0)})


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from the labels of four fifths of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    languages, table = train(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text"), languages, table).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
