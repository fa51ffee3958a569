"""Packing of token ids into training sequences of equal length with little padding.

Documents longer than a sequence fill whole sequences first. What is left of them is spread over
windows by multiway differencing: two partial partitions are merged by putting the fullest windows of
one with the emptiest of the other, always taking the two that are most uneven. Windows end up nearly
equal, so few of them exceed a sequence; those give up their excess to windows with room, and a new
window is opened when there is no room. Tasks pack what they read: nothing is shuffled, and each
loses less than a sequence per ``WINDOWS`` to padding.
"""

from __future__ import annotations

import functools
import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read

#: Windows that are balanced against each other.
WINDOWS = 512
#: Words whose ids a process keeps.
KEPT_WORDS = 500_000
#: Characters of a text that are split into words at once.
_CHUNK = 1 << 22

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordIds(dict):
    """Ids of words between white space, as little-endian 32-bit integers, encoded when first asked for.

    For tokenizers that drop white space, fold case and never join letters with what follows them.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.of = Tokenizer.from_file(tokenizer)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,;:!?")
        if stem != word and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isascii() and word.isalpha():
            low = word.lower()
            ids = self[low] if low != word else np.array([t.id for t in self.of.model.tokenize(word)], "<u4").tobytes()
        else:
            ids = np.array(self.of.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= KEPT_WORDS:
            self.clear()  # frequent words are back at once
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        """The ids of a whole text."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # these part words for str.split, but not for tokenizers
            return np.array(self.of.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        ids, at = [], 0
        while at < len(text):
            end = text.find(" ", at + _CHUNK)
            end = len(text) if end < 0 else end
            ids.extend(map(self.__getitem__, text[at:end].split()))
            at = end
        return b"".join(ids)


@functools.cache
def word_ids(tokenizer: str) -> WordIds:
    """The words known to this process, kept from task to task."""
    return WordIds(tokenizer)


def balanced(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Spread items over ``windows`` of nearly equal sums; returns the items of each window.

    A partition holds the sums of its used windows, largest first, with the first and last item of each.
    """
    follows = np.full(len(sizes), -1)
    heap = []
    for i in np.argsort(-sizes, kind="stable"):
        one = np.array([i])
        heap.append((-int(sizes[i]), len(heap), (sizes[one], one, one)))
    made = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(a[0]) + len(b[0]) - windows)
        alone = len(a[0]) - shared
        b = [x[::-1] for x in b]  # the emptiest windows of one meet the fullest of the other
        follows[a[2][alone:]] = b[1][:shared]
        sums = np.concatenate((a[0][:alone], a[0][alone:] + b[0][:shared], b[0][shared:]))
        first = np.concatenate((a[1], b[1][shared:]))
        last = np.concatenate((a[2][:alone], b[2]))
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        uneven = int(sums[0]) - (int(sums[-1]) if len(sums) == windows else 0)
        heapq.heappush(heap, (-uneven, made, (sums, first[order], last[order])))
        made += 1
    found = []
    for i in heap[0][2][1] if heap else ():
        found.append([])
        while i >= 0:
            found[-1].append(int(i))
            i = follows[i]
    return found


def packed(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of at most ``size`` that hold documents of ``lengths`` whole or in pieces (document, start, length)."""
    full = [[(d, s, size)] for d, n in enumerate(lengths) for s in range(0, n - size + 1, size)]
    rest = [(d, n - n % size, n % size) for d, n in enumerate(lengths) if n % size]
    sizes = np.array([n for _, _, n in rest], np.int64)
    windows = [[rest[i] for i in items] for items in balanced(sizes, max(1, int(sizes.sum()) // size))] if rest else []
    excess, room = [], []
    for window in windows:
        over = sum(n for _, _, n in window) - size
        while over > 0:
            d, s, n = window.pop()
            cut = min(over, n)
            if cut < n:
                window.append((d, s, n - cut))
            excess.append((d, s + n - cut, cut))
            over -= cut
        if over < 0:
            room.append((over, len(room), window))
    heapq.heapify(room)
    for d, s, n in sorted(excess, key=lambda piece: -piece[2]):
        while n:
            if not room:  # all windows are full: one more
                windows.append([])
                room.append((-size, 0, windows[-1]))
            left, i, window = heapq.heappop(room)
            put = min(n, -left)
            window.append((d, s, put))
            s, n = s + put, n - put
            if left + put:
                heapq.heappush(room, (left + put, i, window))
    return full + windows


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, end: int = 1) -> DataFrame:
    """Pack the token ids of all texts (``doc_id, text``) into sequences of at most ``size`` ids.

    Returns a row per piece of a document: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place there). ``end`` follows each document; a NULL text is
    empty. Every row of ``docs`` is packed, also repeated ones and those without an id; other columns are
    ignored. ``tokenizer`` is the vocabulary's file, by default word_bpe_49k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last = word_ids(tokenizer), np.array([end], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 40
        names, ids, waiting = [], [], 0

        def group() -> pa.RecordBatch:
            nonlocal number
            rows = []
            for pieces in packed([len(x) // 4 for x in ids], size):
                offset = 0
                for d, s, n in pieces:
                    crc = zlib.crc32(memoryview(ids[d])[4 * s : 4 * (s + n)])
                    rows.append((names[d], s, n, crc, len(ids[d]) // 4, number, offset))
                    offset += n
                number += 1
            columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], columns)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(doc_id)
                ids.append(known.text(text.as_py() or "") + last)
                waiting += len(ids[-1]) // 4
                if waiting >= WINDOWS * size:
                    yield group()
                    names, ids, waiting = [], [], 0
        if ids:
            yield group()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sequences, PIECES)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences of a corpus."""
    return pack(read(spark, folder, "documents"))
