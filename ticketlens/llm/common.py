"""What several operators share: scratch tables, table readers and hashed words."""

from __future__ import annotations

import ctypes
import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.sources.storage import checkpoint_dir, fresh_name

#: White space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"

#: Bytes of text worked on at once; bounds the memory of the hashing arrays.
_CHUNK = 1 << 19


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a corpus folder, by a path that only Spark needs to understand."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` in the shared checkpoint folder; never an existing one."""
    root = checkpoint_dir(spark)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{fresh_name(name)}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from the written table.

    Cuts the lineage, survives lost executors, and gives the planner the table's true size in
    bytes, from which it chooses broadcasts by itself. Scratch tables hold whole texts, so they are
    compressed well.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spaced_words(text: Column) -> Column:
    """The words of a text, parted by white space, as an array; NULL has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def folding(is_word) -> np.ndarray:
    """Byte table: A-Z to lower case, bytes outside words to 0, and NUL in words to a byte that UTF-8 never has."""
    low = np.arange(256, dtype=np.uint8)
    low[65:91] += 32
    low[0] = 255
    return np.where([is_word(c) for c in range(256)], low, 0).astype(np.uint8)


#: Words of ASCII letters and digits and of all characters beyond ASCII.
LETTERS = folding(lambda c: 48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 or c >= 128)
#: Words between white space.
SPACED = folding(lambda c: c != 32 and not 9 <= c <= 13)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(29))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(29)
    return h


@functools.cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    both = []
    for r in (base, pow(base, -1, 1 << 64)):
        p = np.full(n, r, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def hashed_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a column of texts, and the number of words of each text; see located_words."""
    _, offsets, words, first, _ = located_words(texts, table)
    return words, np.diff(np.searchsorted(first, offsets))


def located_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, ...]:
    """The bytes of a column of texts, where each text starts and the last ends, 64-bit hashes of all words, and their bounds.

    Words are runs of bytes that ``table`` maps to a value other than 0, compared after that
    mapping. Equal words have equal hashes in every process. Works through the column's bytes in
    chunks cut between words, so a text of any length needs bounded memory besides its hashes.
    """
    none, gap = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), none), none, gap)
    n = len(spaced)
    if n == 0:
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint8), np.zeros(1, np.int64), none.view(np.uint64), none, none
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + n + 1]
    data = np.frombuffer(spaced.buffers()[2], np.uint8)
    values = _byte_values()
    at, end, hashes, starts, ends = int(offsets[0]), int(offsets[-1]), [], [], []
    while at < end:
        size = _CHUNK
        while True:
            low = table[data[at : min(at + size, end)]]
            gaps = np.flatnonzero(low[::-1] == 0)
            if at + size >= end or len(gaps):
                break
            size *= 2
        if at + size < end:
            low = low[: len(low) - gaps[0]]
        edge = np.flatnonzero(np.diff(np.concatenate(([0], (low != 0).view(np.int8), [0]))))
        first, last = edge[::2], edge[1::2]
        up, down = _powers(max(_CHUNK, 1 << (len(low) - 1).bit_length()))
        sums = np.zeros(len(low) + 1, np.uint64)
        np.cumsum(values[low] * up[: len(low)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[np.minimum(first, len(down) - 1)] + (last - first).astype(np.uint64)))
        starts.append(first + at)
        ends.append(last + at)
        at += len(low)
    found = tuple(map(np.concatenate, (hashes, starts, ends)))
    release_memory()
    return data, offsets, *found


def release_memory() -> None:
    """Hand memory that this process no longer uses back to the system; workers stay idle between stages and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, most: int) -> list[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``most`` bytes of ``column`` at the most."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
