"""Range coding of token ids under mixed predictions of order 0 to 2, in checksummed blocks.

After two ids the model guesses the next from what followed that pair last time (order 2), from
what followed the last id (order 1), and from how frequent every id is (order 0, a table at the
head of the data). How far a guess is trusted follows its own record of success in the block. The
mixed prediction sets the width that the range coder gives to the id: about log2(1/probability)
bits. Every block starts from the same fresh guesses and trust, so it can be read alone.

The model is sequential, so speed comes from coding many blocks side by side: each numpy operation
advances all of them by one id.

Format, in unsigned 32-bit little-endian integers: the number of distinct ids; these ids; their
shares of 2^19; then each block as id count, payload bytes, CRC-32 of the payload and
then its ids as 16-bit little-endian integers, and the payload.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids in a block, and blocks coded side by side (about 15 KB each).
BLOCK, LANES = 1 << 10, 4096
#: A step's probabilities are shares of 2^24; the coder's state has 56 bits and puts out 24 at once.
_SHARES, _OUT, _STATE, _LEAST = 24, np.uint64(24), np.uint64(56), np.uint64(1 << 32)
_TOTAL, _KEEP = 1 << _SHARES, np.uint64((1 << 56) - 1)
#: Guesses together get 15/16 at most.
_MOST = _TOTAL * 15 // 16
#: Frequencies of order 0 are shares of 2^19, so that a table of all shares finds an id at once.
_ORDER0 = 19
_SLOTS = 1 << 10
_HEAD = struct.Struct("<III")


class _Guesses:
    """For each lane and both orders, the id that last followed a context, with its streak of hits, and what streaks are worth.

    Arrays hold order 2 of all lanes, then order 1.
    """

    def __init__(self, lanes: int):
        self.slot0, self.trust0 = np.arange(2 * lanes) * _SLOTS, np.arange(2 * lanes) * 4
        self.table = np.zeros(2 * lanes * _SLOTS, np.int32)  # 4 x id + streak
        self.trust = np.tile(np.array([2000, 20000, 40000, 55000], np.int32), 2 * lanes)

    def look(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context &= _SLOTS - 1
        context += self.slot0
        self.at = context
        self.found = self.table.take(context)
        self.streak = self.found & 3
        self.which = self.trust0 + self.streak
        self.chance = self.trust.take(self.which)
        return self.found >> 2, self.chance

    def learn(self, hit: np.ndarray, ids: np.ndarray) -> None:
        self.trust[self.which] = self.chance + ((hit * np.int32(65535) - self.chance) >> 5)
        # a hit lengthens the streak up to 3, a miss shortens it, and without one the new id takes the place
        self.table[self.at] = np.where(hit | (self.streak > 0), self.found + _STEP.take(self.streak + 4 * hit), ids << 2)


#: Change of a streak of 0 to 3 after a miss, then after a hit.
_STEP = np.array([0, -1, -1, -1, 1, 1, 1, 0], np.int32)


class _Writer:
    """Range encoder of every lane. A carry runs back through the words already put out."""

    def __init__(self, lanes: int, length: int):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, _KEEP)
        self.out, self.n = np.zeros((lanes, length + 4), np.uint32), np.zeros(lanes, np.int64)

    def step(self, start: np.ndarray, width: np.ndarray) -> None:
        part = self.range >> np.uint64(_SHARES)
        self.low += part * start.view(np.uint64)
        self.range = part * width.view(np.uint64)
        lane = np.flatnonzero(self.low > _KEEP)
        if len(lane):
            self.low &= _KEEP
            at = self.n[lane] - 1
            while len(lane):
                self.out[lane, at] = (self.out[lane, at] + np.uint32(1)) & np.uint32(0xFFFFFF)
                more = self.out[lane, at] == 0
                lane, at = lane[more], at[more] - 1
        self._shift(np.flatnonzero(self.range < _LEAST))

    def _shift(self, lane: np.ndarray) -> None:
        low, n = self.low[lane], self.n[lane]
        self.out[lane, n] = low >> (_STATE - _OUT)
        self.n[lane] = n + 1
        self.low[lane] = (low << _OUT) & _KEEP
        self.range[lane] <<= _OUT

    def close(self) -> list[bytes]:
        for _ in range(3):
            self._shift(np.arange(len(self.n)))
        return [row[:n].astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes() for row, n in zip(self.out, self.n)]


class _Reader:
    """Range decoder of every lane."""

    def __init__(self, payloads: list[bytes]):
        words = np.zeros((len(payloads), max(map(len, payloads)) // 3 + 4), np.uint64)
        for row, p in zip(words, payloads):
            b = np.frombuffer(p, np.uint8).reshape(-1, 3).astype(np.uint64)
            row[: len(b)] = b[:, 0] << np.uint64(16) | b[:, 1] << np.uint64(8) | b[:, 2]
        self.code = words[:, 0] << np.uint64(32) | words[:, 1] << np.uint64(8) | words[:, 2] >> np.uint64(16)
        # the state begins with two words and a third; so each later one straddles two
        self.next = (words[:, 2:-1] & np.uint64(0xFFFF)) << np.uint64(8) | words[:, 3:] >> np.uint64(16)
        self.n, self.range = np.zeros(len(payloads), np.int64), np.full(len(payloads), _KEEP)

    def value(self) -> np.ndarray:
        self.part = self.range >> np.uint64(_SHARES)
        return np.minimum(self.code // self.part, np.uint64(_TOTAL - 1)).view(np.int64)

    def step(self, start: np.ndarray, width: np.ndarray) -> None:
        self.code -= self.part * start.view(np.uint64)
        self.range = self.part * width.view(np.uint64)
        lane = np.flatnonzero(self.range < _LEAST)
        n = self.n[lane]
        self.code[lane] = self.code[lane] << _OUT | self.next[lane, n]
        self.range[lane] <<= _OUT
        self.n[lane] = n + 1


def _code(lanes: int, length: int, sums: np.ndarray, ids: np.ndarray | None, reader: _Reader | None) -> np.ndarray | list[bytes]:
    """Encode ``ids`` (a row per step, a column per block), or decode them from ``reader``; both under the same model.

    Ids are places in the table of order 0, whose running sums of shares are ``sums``.
    """
    guesses = _Guesses(lanes)
    coder = reader or _Writer(lanes, length)
    out = np.zeros((length, lanes), np.uint16)
    context = np.empty(2 * lanes, np.int64)
    of_share = np.repeat(np.arange(len(sums) - 1, dtype=np.uint16), np.diff(sums)) if reader else None
    last = before = np.zeros(lanes, np.int64)
    for t in range(length):
        context[:lanes] = last * 40503 + before
        context[lanes:] = last + (last >> 12) * 1021
        guess, chance = guesses.look(context.copy())
        g2, g1 = guess[:lanes], guess[lanes:]
        # shares of both guesses; a second one gets a part of what the first leaves
        w2 = chance[:lanes] * np.int32(239) + np.int32(32)
        both = w2 + ((chance[lanes:] >> 4) * ((_MOST - w2) >> 12) + 1) * (g1 != g2)
        rest = _TOTAL - both.astype(np.int64)
        if reader:
            value = reader.value()
            x = np.zeros(lanes, np.int64)
            free = np.flatnonzero(value >= both)
            share = ((value[free] - both[free] + 1 << _ORDER0) - 1).view(np.uint64) // rest[free].view(np.uint64)
            x[free] = of_share.take(share.view(np.int64), mode="clip")  # only damaged data lead beyond
            x = np.where(value < w2, g2, np.where(value < both, g1, x))
            out[t] = x
        else:
            x = ids[t].astype(np.int64)
        short = x.astype(np.int32)
        hit = guess.reshape(2, lanes) == short
        start = both + (rest * sums.take(x, mode="clip") >> _ORDER0)
        width = both + (rest * sums.take(x + 1, mode="clip") >> _ORDER0) - start
        guessed = np.flatnonzero(hit[0] | hit[1])
        second = ~hit[0, guessed]
        start[guessed] = w2[guessed] * second
        width[guessed] = np.where(second, both[guessed] - w2[guessed], w2[guessed])
        coder.step(start, width)
        guesses.learn(hit.ravel(), np.concatenate((short, short)))
        last, before = x, last
    return out if reader else coder.close()


def _running(shares: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(shares, dtype=np.int64)))


def _checksum(payload: bytes, ids: np.ndarray) -> int:
    return zlib.crc32(ids.tobytes(), zlib.crc32(payload))


def encode(ids: np.ndarray) -> bytes:
    """Code a sequence of ids below 2^16."""
    ids = np.asarray(ids, np.uint16)
    if not len(ids):
        return b""
    count = np.bincount(ids)
    used = np.flatnonzero(count)
    shares = 1 + count[used] * ((1 << _ORDER0) - len(used)) // len(ids)
    shares[np.argmax(shares)] += (1 << _ORDER0) - shares.sum()
    place = np.zeros(len(count), np.uint16)
    place[used] = np.arange(len(used))
    out = [struct.pack("<I", len(used)), used.astype("<u4").tobytes(), shares.astype("<u4").tobytes()]
    for i in range(0, len(ids), BLOCK * LANES):
        some = ids[i : i + BLOCK * LANES]
        length = min(BLOCK, len(some))
        lanes = -(-len(some) // length)
        wide = np.zeros(lanes * length, np.uint16)
        wide[: len(some)] = place[some]
        payloads = _code(lanes, length, _running(shares), np.ascontiguousarray(wide.reshape(lanes, length).T), None)
        for k, payload in enumerate(payloads):
            b = some[k * length : (k + 1) * length]
            out += [_HEAD.pack(len(b), len(payload), _checksum(payload, b.astype("<u2"))), payload]
    return b"".join(out)


def decode(data: bytes) -> np.ndarray:
    """The ids that encode() was given. Raises ValueError where a block's checksum does not fit."""
    if not data:
        return np.empty(0, np.uint16)
    n = struct.unpack_from("<I", data)[0]
    used, shares = np.frombuffer(data, "<u4", 2 * n, 4).reshape(2, n)
    at, heads, payloads, out = 4 + 8 * n, [], [], []
    while at < len(data):
        heads.append(_HEAD.unpack_from(data, at))
        at += _HEAD.size + heads[-1][1]
        payloads.append(data[at - heads[-1][1] : at])
    for i in range(0, len(heads), LANES):
        some = heads[i : i + LANES]
        places = _code(len(some), some[0][0], _running(shares), None, _Reader(payloads[i : i + LANES]))
        for k, ((size, _, crc), payload, column) in enumerate(zip(some, payloads[i : i + LANES], np.ascontiguousarray(places.T))):
            b = used[np.minimum(column[:size], n - 1)].astype("<u2")
            if _checksum(payload, b) != crc:
                raise ValueError(f"block {i + k} is damaged")
            out.append(b)
    return np.concatenate(out).astype(np.uint16)
