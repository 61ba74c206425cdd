"""External induced sorting of the suffixes of a byte text.

Only the suffixes at local minima (a smaller byte follows a larger one) are
sorted directly.  All others are induced: taking a suffix off the front of the
queue puts the one before it into the queue of its first symbol.  The queues
hold (position, common prefix with the suffix before it) and live in files
beyond a memory limit.  The text itself and the ranks of its minima are held in
memory, so callers bound the text they sort at a time.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np

#: Parts of a queue with more elements are handled on their own.
STEP = 1 << 18


class SuffixQueue:
    """A monotone priority queue: one first-in-first-out list per first symbol."""

    def __init__(self, symbols: int, folder: str, memory: int):
        self.lists: list[list] = [[] for _ in range(symbols)]
        self.folder, self.memory, self.held, self.files = folder, memory, 0, 0

    def push(self, symbol: int, places: np.ndarray, common: np.ndarray) -> None:
        self.lists[symbol].append((places, common))
        self.held += 9 * len(places)
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        for parts in self.lists:
            kept = [i for i, part in enumerate(parts) if isinstance(part, tuple)]
            if kept:
                path = os.path.join(self.folder, f"{id(self)}-{self.files}")
                self.files += 1
                with open(path, "wb") as file:
                    for column in (0, 1):
                        np.save(file, np.concatenate([parts[i][column] for i in kept]))
                parts[kept[0]:] = [path]  # files come first, so order stays
        self.held = 0

    def take(self, symbol: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Everything queued under a symbol, in order, small parts joined."""
        found, small = [], []

        def join() -> None:
            if small:
                found.append(tuple(map(np.concatenate, zip(*small))))
                small.clear()

        for part in self.lists[symbol]:
            if isinstance(part, str):
                join()
                with open(part, "rb") as file:
                    found.append((np.load(file), np.load(file)))
                os.remove(part)
            else:
                small.append(part)
                self.held -= 9 * len(part[0])
                if len(part[0]) > STEP:
                    join()
        join()
        self.lists[symbol] = []
        return found


def refine(rank: np.ndarray, active: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Split ties of ``rank`` among ``active`` by ``key``; returns those still tied."""
    if len(rank) < 1 << 31 and not key.max() >> np.uint64(32):
        order = np.argsort((rank[active].astype(np.uint64) << np.uint64(32)) | key)
    elif not rank[active].any():
        order = np.argsort(key)
    else:
        order = np.lexsort((key, rank[active]))
    at, old, key = active[order], rank[active[order]], key[order]
    group = np.append(True, old[1:] != old[:-1])
    part = group | np.append(True, key[1:] != key[:-1])
    place = np.arange(len(at))
    first = np.maximum.accumulate(np.where(part, place, 0))
    rank[at] = old + first - np.maximum.accumulate(np.where(group, place, 0))
    return at[~(part & np.append(part[1:], True))]


def sorted_minima(text: np.ndarray, minima: np.ndarray, smaller: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes at local minima in order, as far as ``depth`` symbols tell.

    The stretches between minima are ranked by their symbols; then ranks are
    paired with those of the following stretches, twice as far each time.
    """
    typed = np.append((text.astype(np.uint64) << np.uint64(1)) | smaller, np.zeros(8, np.uint64))
    ends = np.append(minima[1:], len(text) - 1)
    rank, active, offset = np.zeros(len(minima), np.int64), np.arange(len(minima)), 0
    while len(active):
        key = np.zeros(len(active), np.uint64)
        for i in range(offset, offset + 6):
            at = minima[active] + i
            key = (key << np.uint64(10)) | np.where(at <= ends[active], typed[np.minimum(at, len(text))], 0)
        active, offset = refine(rank, active, key), offset + 6
        active = active[minima[active] + offset <= ends[active]]
    tied, distance = np.arange(len(minima)), 1
    counts = np.bincount(rank, minlength=len(minima))
    tied = tied[counts[rank] > 1]
    while len(tied) and 2 * distance <= depth + 2:  # a stretch has two symbols at least
        after = np.minimum(tied + distance, len(minima) - 1)
        tied, distance = refine(rank, tied, rank[after].astype(np.uint64)), 2 * distance
    return minima[np.argsort(rank, kind="stable")]


def common_prefixes(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Symbols that each suffix shares with the one before it, up to ``depth``."""
    common = np.zeros(len(places), np.uint8)
    active = np.arange(1, len(places))
    padded = np.append(text, np.zeros(depth + 1, text.dtype))
    for i in range(depth):
        active = active[padded[places[active] + i] == padded[places[active - 1] + i]]
        common[active] += 1
        if not len(active):
            break
    return common


class _Inducer:
    """Moves suffixes from a sorted stream into the queues of the next symbol."""

    def __init__(self, queue: SuffixQueue, symbols: int, depth: int):
        self.queue, self.depth = queue, depth
        self.least = np.zeros(symbols, np.uint8)  # common prefix since the last push under a symbol
        self.begun = np.zeros(symbols, bool)

    def feed(self, text: np.ndarray, places: np.ndarray, common: np.ndarray, wanted: np.ndarray) -> None:
        before = np.where(wanted, text[places - 1], 0xFFFF).astype(np.uint16)
        order = np.argsort(before, kind="stable")
        order = order[:np.count_nonzero(wanted)]
        found = before[order]
        ends = np.flatnonzero(np.append(found[1:] != found[:-1], True)) + 1 if len(found) else np.zeros(0, int)
        padded = np.append(common, np.uint8(255))
        pushed = np.zeros(len(self.least), bool)
        pushed[found] = True
        np.minimum(self.least, common.min(), out=self.least, where=~pushed)
        start = 0
        for end in ends.tolist():
            index, symbol = order[start:end], int(found[start])
            shared = np.minimum.reduceat(padded, np.append(0, index + 1))
            shared[0] = min(shared[0], self.least[symbol])
            values = np.minimum(shared[:-1].astype(np.int16) + 1, self.depth).astype(np.uint8)
            if not self.begun[symbol]:
                values[0], self.begun[symbol] = 0, True
            self.least[symbol] = shared[-1]
            self.queue.push(symbol, places[index] - 1, values)
            start = end


def _run(text: np.ndarray, place: int, depth: int) -> int:
    part = text[place:place + depth]
    other = np.flatnonzero(part != part[0])
    return int(other[0]) if len(other) else len(part)


def descending_suffixes(text: np.ndarray, depth: int, memory: int = 256 << 20,
                        folder: str | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of ``text`` from the largest to the smallest, in batches.

    ``text`` holds small numbers and ends with its only 0.  Each batch has the
    suffixes' positions and the symbols each shares with the one just before
    it, counted up to ``depth`` (at most 250).  Suffixes that agree in
    ``depth`` symbols come in any order.
    """
    symbols, n = int(text.max()) + 1, len(text)
    # A suffix is "smaller" if it sorts before the one that follows it.
    change = np.flatnonzero(text[:-1] != text[1:])
    rising = text[change] < text[change + 1]
    smaller = np.append(np.repeat(rising, np.diff(np.append(-1, change))), True)[:n]
    minima = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    seeds = sorted_minima(text, minima, smaller, depth)
    seed_common = common_prefixes(text, seeds, depth)
    bounds = np.searchsorted(text[seeds], np.arange(symbols + 1))

    with tempfile.TemporaryDirectory(dir=folder) as scratch:
        larger = SuffixQueue(symbols, scratch, memory)
        kept = SuffixQueue(symbols, scratch, memory)
        inducer = _Inducer(larger, symbols, depth)
        for symbol in range(symbols):
            last = None
            while parts := larger.take(symbol):  # grows while it is read
                for places, common in parts:
                    kept.push(symbol, places, common)
                    last = places[-1]
                    before = np.maximum(places - 1, 0)
                    inducer.feed(text, places, common, (places > 0) & (text[before] >= symbol))
            if bounds[symbol] < bounds[symbol + 1]:
                places, common = (x[bounds[symbol]:bounds[symbol + 1]] for x in (seeds, seed_common.copy()))
                common[0] = 0 if last is None else min(_run(text, last, depth), _run(text, places[0], depth))
                inducer.feed(text, places, common, places > 0)

        below = SuffixQueue(symbols, scratch, memory)
        inducer = _Inducer(below, symbols, depth)
        for symbol in range(symbols - 1, -1, -1):
            last = None
            if symbol == 0:
                below.push(0, np.array([n - 1]), np.zeros(1, np.uint8))
            while parts := below.take(symbol):
                for places, common in parts:
                    yield places, common
                    last = places[-1]
                    if symbol:
                        before = np.maximum(places - 1, 0)
                        inducer.feed(text, places, common, (places > 0) & (text[before] <= symbol))
            parts = kept.take(symbol)
            ahead = 0
            for i in range(len(parts) - 1, -1, -1):
                places, common = parts[i]
                turned = np.append(ahead, common[:0:-1]).astype(np.uint8)
                ahead, places = common[0], places[::-1]
                if last is not None and i == len(parts) - 1:
                    turned[0] = min(_run(text, last, depth), _run(text, places[0], depth))
                yield places, turned
                before = np.maximum(places - 1, 0)
                inducer.feed(text, places, turned, (places > 0) & (text[before] < symbol))
