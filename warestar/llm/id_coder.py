"""Compressed blocks of token ids: a range coder driven by mixed id predictions.

Three orders predict the next id: the id that last followed the same two ids, the one that
last followed the same id, and the ids' frequencies so far. How far to trust the first two is
learned from how often predictions of like confidence came true, which mixes the three into
one distribution. The coder spends the fewer bits, the better the prediction was.

A block is laid out as lanes that advance together, one id each per step, and share the
adapting model, so that each step is a handful of numpy operations over all lanes. The reader
repeats the writer's steps. Every block starts from an empty model and ends in a checksum, so
it can be read alone and a damaged one is noticed.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 8192
_LEAST_STEPS = 64
_HEAD = struct.Struct("<4sIQI")
_MAGIC = b"IDB3"
# An id takes a part of 2**32: a choice of 2**12, and within the last choice an id of 2**20.
_CHOICE_BITS, _ID_BITS = 12, 20
_PAIR_SLOTS = 1 << 18
# Ranges lie below 2**62, and are widened by a digit of 16 bits when they fall below 2**46.
_LOW, _TOP = 46, 62


class _Model:
    """Predictions shared by all lanes; writer and reader keep it alike.

    Tables hold ``id * 4 + confidence``, with a confidence from 0 to 3. Ids are 64 bits wide, as
    numpy converts narrower ones each time it looks something up by them.
    """

    def __init__(self, ids: int, lanes: int):
        self.after_one = np.zeros(ids, np.int64)
        self.after_two = np.zeros(_PAIR_SLOTS, np.int64)
        # By confidence: how often the pair's id, the single id's or neither came next.
        self.came = np.ones((32, 3), np.int64)
        self.counts = np.zeros(ids, np.int64)
        self.recent: list[np.ndarray] = []
        self.steps = self.refreshed = 0
        self.one = np.zeros(lanes, np.int64)
        self.two = np.zeros(lanes, np.int64)
        self._refresh()

    def _refresh(self) -> None:
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.recent.clear()
        free = (1 << _ID_BITS) - len(self.counts)
        widths = 1 + self.counts * free // max(int(self.counts.sum()), 1)
        self.ends = np.concatenate([[0], np.cumsum(widths)])
        self.owners = None

    def owner(self, place: np.ndarray) -> np.ndarray:
        """The ids whose parts of the frequency distribution hold these places."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(len(self.counts), dtype=np.int32), np.diff(self.ends))
        return self.owners.take(place).astype(np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that the two orders expect; sets the shares of the mixed distribution."""
        self.pair = (self.one * 40503 ^ self.two * 60493) & (_PAIR_SLOTS - 1)
        self.by_two, self.by_one = self.after_two.take(self.pair), self.after_one.take(self.one)
        a, b = self.by_two >> 2, self.by_one >> 2
        self.mood = (self.by_two & 3) * 8 + (self.by_one & 3) * 2 + (a == b)
        self.shares = self.came * ((1 << _CHOICE_BITS) - 3) // self.came.sum(axis=1, keepdims=True) + 1
        self.shares[:, 2] = (1 << _CHOICE_BITS) - self.shares[:, 0] - self.shares[:, 1]
        self.starts = np.cumsum(self.shares, axis=1) - self.shares
        return a, b

    def span(self, choice: np.ndarray, rest: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each lane's part of 2**32.

        ``choice`` is 0 for the pair's id, 1 for the single id's and 2 for neither; ``rest`` lists
        the lanes with 2 and ``others`` their ids.
        """
        self.chosen = self.mood * 3 + choice
        start, size = self.starts.take(self.chosen) << _ID_BITS, self.shares.take(self.chosen)
        own, at = size.take(rest), self.ends.take(others)
        size <<= _ID_BITS
        start[rest] += own * at
        size[rest] = own * (self.ends.take(others + 1) - at)
        return start, size

    def learn(self, ids: np.ndarray, others: np.ndarray) -> None:
        """Take in each lane's id; ``others`` are those that neither order had expected."""
        self.came += np.bincount(self.chosen, minlength=96).reshape(32, 3)
        fresh = ids << 2
        for table, at, had in ((self.after_two, self.pair, self.by_two), (self.after_one, self.one, self.by_one)):
            trust = had & 3
            table[at] = np.where(had - trust == fresh, fresh + np.minimum(trust + 1, 3), np.where(trust > 0, had - 1, fresh))
        self.recent.append(others)
        self.two, self.one = self.one, ids
        self.steps += 1
        # Often at first, then each time a quarter has been added.
        if self.steps - self.refreshed > self.refreshed // 4:
            self.refreshed = self.steps
            self._refresh()


class _Writer:
    def __init__(self, lanes: int, steps: int):
        self.low = np.zeros(lanes, np.int64)
        self.width = np.full(lanes, (1 << _TOP) - 1, np.int64)
        # A step adds at most 32 bits; room for the carry above each 16-bit digit.
        self.digits = np.zeros((lanes, 2 * steps + 8), np.int32)
        self.used = np.ones(lanes, np.int64)

    def put(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each lane's range to ``[start, start + size)`` of 2**32."""
        unit = self.width >> 32
        self.low += unit * start
        self.width = unit * size
        self._carry()
        while len(narrow := np.flatnonzero(self.width < 1 << _LOW)):
            self._shift(narrow)
            self.width[narrow] <<= 16

    def _carry(self) -> None:
        over = np.flatnonzero(self.low >> _TOP)
        self.digits[over, self.used[over] - 1] += 1
        self.low[over] &= (1 << _TOP) - 1

    def _shift(self, lanes: np.ndarray) -> None:
        low = self.low.take(lanes)
        self.digits[lanes, self.used[lanes]] = low >> _LOW
        self.used[lanes] += 1
        self.low[lanes] = (low << 16) & ((1 << _TOP) - 1)

    def finish(self) -> bytes:
        # Two digits name a place inside any range, whatever digits the reader finds behind them.
        self.low += (1 << _TOP - 32) - 1
        self._carry()
        for _ in range(2):
            self._shift(np.arange(len(self.low)))
        for at in range(self.used.max() - 1, 0, -1):
            self.digits[:, at - 1] += self.digits[:, at] >> 16
        inside = np.arange(self.digits.shape[1]) < self.used[:, None]
        inside[:, 0] = False
        return (self.used - 1).astype("<u4").tobytes() + (self.digits[inside] & 0xFFFF).astype("<u2").tobytes()


class _Reader:
    """The code of a lane is its next four digits: 64 bits, two more than its range has."""

    def __init__(self, raw: bytes, lanes: int):
        used = np.frombuffer(raw, "<u4", lanes).astype(np.int64)
        # The last lane reads two digits more than it has.
        self.digits = np.append(np.frombuffer(raw, "<u2", offset=4 * lanes).astype(np.uint64), np.zeros(2, np.uint64))
        self.at = np.cumsum(used) - used
        self.width = np.full(lanes, (1 << _TOP) - 1, np.int64)
        self.code = np.zeros(lanes, np.uint64)
        for _ in range(4):
            self._shift(np.arange(lanes))

    def _shift(self, lanes: np.ndarray) -> None:
        at = self.at.take(lanes)
        self.code[lanes] = self.code.take(lanes) << np.uint64(16) | self.digits.take(at)
        self.at[lanes] = at + 1

    def look(self) -> np.ndarray:
        """Where in 2**32 the code of each lane lies."""
        return (self.code >> np.uint64(2)).view(np.int64) // (self.width >> 32)

    def take(self, start: np.ndarray, size: np.ndarray) -> None:
        unit = self.width >> 32
        self.code -= (unit * start).view(np.uint64) << np.uint64(2)
        self.width = unit * size
        while len(narrow := np.flatnonzero(self.width < 1 << _LOW)):
            self._shift(narrow)
            self.width[narrow] <<= 16


def encode_ids(ids: np.ndarray) -> bytes:
    """One block with all of ``ids`` (unsigned, below about half a million)."""
    lanes = max(1, min(LANES, len(ids) // _LEAST_STEPS))
    steps = -(-len(ids) // lanes)
    size = int(ids.max()) + 1 if len(ids) else 1
    table = np.zeros(lanes * steps, np.int64)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model, writer = _Model(size, lanes), _Writer(lanes, steps)
    for now in table:
        a, b = model.predict()
        choice = np.where(now == a, 0, 2 - (now == b))
        rest = np.flatnonzero(choice == 2)
        others = now[rest]
        writer.put(*model.span(choice, rest, others))
        model.learn(now, others)
    body = _HEAD.pack(_MAGIC, lanes, len(ids), size) + writer.finish()
    return body + struct.pack("<I", zlib.crc32(body))


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if the block is damaged."""
    if len(block) < _HEAD.size + 4 or struct.unpack("<I", block[-4:])[0] != zlib.crc32(block[:-4]):
        raise ValueError("damaged block of token ids")
    magic, lanes, count, size = _HEAD.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    steps = -(-count // lanes)
    table = np.zeros((steps, lanes), np.int64)
    model, reader = _Model(size, lanes), _Reader(block[_HEAD.size : -4], lanes)
    for now in table:
        a, b = model.predict()
        place = reader.look()
        second, third = (model.starts.take(3 * model.mood + i) << _ID_BITS for i in (1, 2))
        choice = (place >= second).astype(np.int64) + (place >= third)
        rest = np.flatnonzero(choice == 2)
        inside = (place - third).take(rest) // model.shares.take(3 * model.mood.take(rest) + 2)
        others = model.owner(inside)
        reader.take(*model.span(choice, rest, others))
        now[:] = np.where(choice == 0, a, b)
        now[rest] = others
        model.learn(now, others)
    return table.T.reshape(-1)[:count].astype(np.uint32)
