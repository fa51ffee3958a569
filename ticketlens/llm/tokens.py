"""Token ids of a corpus, written as compressed shards and read back.

Texts are encoded by a given tokenizer, joined in ascending document order with an end id after
each, and coded by ``rangecoder``. A shard holds some million ids of whole documents; it is one row
of a Parquet table, so the ids are committed, copied and read like any other table, wherever it
lies.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm import rangecoder
from ticketlens.llm.common import read, release_memory, scratch_path, stored

#: Ids after which a shard is closed; at most one document more.
SHARD_IDS = 1 << 22
SHARD = "part int, shard int, doc_ids array<bigint>, lengths array<bigint>, data binary"

#: Characters of texts whose new pieces are encoded together.
TOGETHER = 1 << 20

#: A word with the space before it; other white space, of which a last space belongs to the next word. Letters are
#: parted from a full stop or comma after them, so that a word is the same at the end of a sentence.
_PIECES = re.compile(r" ?[A-Za-z]++(?=[.,])| ?[^ \n]+|[ \n]+(?![^ \n])|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]|<\|")


class Encoder:
    """Ids of whole texts, by encoding each distinct piece between spaces once.

    Byte-level vocabularies of this kind never join characters over the start of a word, nor letters
    with punctuation, so the ids of the pieces are those of the text. Texts with white space other than spaces and line feeds, or
    with what may be a special token, are encoded whole.
    """

    def __init__(self, tokenizer: str, most: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.of = Tokenizer.from_file(tokenizer)
        if self.of.get_vocab_size() > 1 << 16:
            raise ValueError("ids are stored in 16 bits; this vocabulary has more")
        line = self.of.encode("\n", add_special_tokens=False).ids
        self.line = line[0] if len(line) == 1 else -1
        # pieces of late, and those before them; a piece that is used again stays
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.most = most

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("H", e.ids).tobytes() for e in self.of.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: words as the lines of one text, which takes far less time than one by one."""
        words = [p for p in pieces if not p.isspace()]
        data = self._encode(["\n".join(words)])[0]
        ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint16) == self.line) * 2, len(data)).tolist()
        if len(ends) == len(words):
            self.known.update(zip(words, (data[a:b] for a, b in zip([0, *(e + 2 for e in ends)], ends))))
            pieces = [p for p in pieces if p.isspace()]
        self.known.update(zip(pieces, self._encode(pieces)))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 16-bit integers."""
        pieces = [_PIECES.findall(t) for t in texts]
        if new := set().union(*pieces).difference(self.known):
            if _OTHER_SPACE.search("".join(new)) and any(whole := [bool(_OTHER_SPACE.search(t)) for t in texts]):
                apart = iter(self._encode([t for t, w in zip(texts, whole) if w]))
                rest = iter(self([t for t, w in zip(texts, whole) if not w]))
                return [next(apart if w else rest) for w in whole]
            if len(self.known) > self.most:
                self.older, self.known, new = self.known, {}, set().union(*pieces)
            self.known.update({p: self.older[p] for p in new if p in self.older})
            self._learn([p for p in new if p not in self.older])
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


@functools.lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> Encoder:
    """The process's encoder, which goes on with the pieces that earlier tasks have met."""
    return Encoder(tokenizer)


def together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of the documents in order, in lists that end once they have TOGETHER characters."""
    for batch in batches:
        doc_ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= TOGETHER:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
        if texts:
            yield doc_ids, texts


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 0) -> None:
    """Write the ids of all texts (``doc_id, text``) to ``path``, in ascending order of ``doc_id``.

    ``end`` follows each document. A NULL text is empty. Rows without an id come first; rows of one
    id stay next to each other. Other columns are ignored.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, n = encoder_of(tokenizer), TaskContext.get().partitionId(), 0
        last = np.array([end], np.uint16).tobytes()
        names, ids, size = [], [], 0

        def shard() -> pa.RecordBatch:
            data = rangecoder.encode(np.frombuffer(b"".join(ids), np.uint16))
            row = [[part], [n], [names], [[len(x) // 2 for x in ids]], [data]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds)], ["part", "shard", "doc_ids", "lengths", "data"])

        for doc_ids, texts in together(batches):
            for doc_id, found in zip(doc_ids, encoder(texts)):
                names.append(doc_id)
                ids.append(found + last)
                size += len(ids[-1]) // 2
                if size >= SHARD_IDS:
                    yield shard()
                    names, ids, size, n = [], [], 0, n + 1
        if ids:
            yield shard()
        names, ids = [], []
        release_memory()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a written corpus: ``doc_id, start, n_tokens, ids_crc32``, from its decoded ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of its ids as
    little-endian 32-bit integers. A damaged block fails the read.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = rangecoder.decode(row["data"]).astype("<u4")
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
                cols = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + starts), pa.array(row["lengths"], pa.int64()), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(cols, ["doc_id", "start", "n_tokens", "ids_crc32"])
                ids = None
                release_memory()

    table = spark.read.schema(SHARD).parquet(path)
    ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda t, x: t + x)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    first = table.select("part", "shard", ids.alias("_n")).select("part", "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("first"))
    # Written, so that the planner knows how small it is and needn't move the shards to join it.
    return table.join(stored(first, "starts"), ["part", "shard"]).mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenized(docs: DataFrame, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write a corpus as token shards and return what they hold, see read_tokens.

    ``tokenizer`` is the vocabulary's file, by default byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names; ``path`` defaults to a new folder beside the
    session's checkpoints.
    """
    path = path or scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(docs.sparkSession, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the written shards."""
    return tokenized(read(spark, folder, "documents"))
