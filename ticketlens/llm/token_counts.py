"""Token counts of texts under a unigram model, without building the tokens.

The best way to cut a word into pieces is found from left to right: the forward score of each
prefix is the best over all pieces that end there. Words that begin alike share these scores. So
the distinct words go into a trie, visited in sorted order: each node is scored once, by one more
letter on its parent's scores, and where a word ends its number of pieces is stored.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ticketlens.llm.common import read, slices

_BYTES = 16 << 20
#: Words whose counts a task remembers; then it starts anew.
_KNOWN = 500_000
#: Cost of a byte of a character that no piece holds, in thousandths of a nat.
UNKNOWN = 14_000
SPACE = "▁"


class UnigramCounter:
    """Counts the pieces of words; ``costs`` are whole numbers, so that equal ways stay equal everywhere."""

    def __init__(self, costs: dict[str, int]):
        self.ends: dict = {}  # pieces by their last letter, the one before, and so on; at "" the cost
        for piece, cost in costs.items():
            node = self.ends
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[""] = cost
        self.known: dict[str, int] = {}

    def insert(self, words: set[str]) -> None:
        """Score the words' trie in depth-first order and store the count at the end of each word."""
        ends, last = self.ends, ""
        best, count = [0], [0]  # of each prefix of the word before: least cost, and its pieces
        for word in sorted(words):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared, len(word)):
                size = len(word[end].encode("utf-8", "replace"))
                least, pieces = best[end] + size * UNKNOWN, count[end] + size
                node, at = ends, end
                while at >= 0:
                    node = node.get(word[at])
                    if node is None:
                        break
                    if (cost := node.get("")) is not None:
                        cost += best[at]
                        if cost < least or cost == least and count[at] + 1 < pieces:
                            least, pieces = cost, count[at] + 1
                    at -= 1
                best.append(least)
                count.append(pieces)
            last = word
            self.known[word] = count[-1]

    def __call__(self, words: list[str]) -> int:
        """Pieces of all ``words`` together."""
        if new := set(words).difference(self.known):
            if len(self.known) > _KNOWN:
                self.known.clear()
                new = set(words)
            self.insert(new)
        return sum(map(self.known.__getitem__, words))


def piece_costs(model: str) -> dict[str, int]:
    """Costs of the pieces of a sentencepiece file: the further back a piece, the rarer it is taken to be."""
    from sentencepiece import SentencePieceProcessor

    of = SentencePieceProcessor(model_file=model)
    own = [i for i in range(of.get_piece_size()) if not (of.is_control(i) or of.is_unknown(i) or of.is_byte(i) or of.is_unused(i))]
    own.sort(key=lambda i: (-of.get_score(i), i))
    return {of.id_to_piece(i): round(1000 * math.log((rank + 10) * math.log(len(own)))) for rank, i in enumerate(own)}


def with_token_counts(docs: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words, n_tokens``: words between white space, and their pieces in the best cuts.

    Each word is cut with the space before it. ``model`` is a sentencepiece file, by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names. NULL and empty texts have none.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    at = docs.columns.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(piece_costs(model))
        for batch in (part for b in batches for part in slices(b, text, _BYTES)):
            # words of a slice enter the trie together
            lists = [[SPACE + w for w in (x or "").split()] for x in batch.column(at).to_pylist()]
            counter([w for words in lists for w in words])
            n = [len(x) for x in lists], [counter(x) for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x, pa.int64()) for x in n)], [*batch.schema.names, "n_words", "n_tokens"])

    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_tokens", LongType())])
    return docs.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words and tokens every document has."""
    return with_token_counts(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
