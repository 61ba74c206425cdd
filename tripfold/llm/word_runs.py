"""Find stretches of a text that repeat the same words periodically.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are
equal) that neither neighbour extends.  Every run holds a Lyndon root: a word
sequence as long as its period that is the longest Lyndon word starting at its
place under one of the two orders of the vocabulary.  The first phase of
Baier's suffix sorter groups all suffixes by exactly these longest Lyndon
words, so it is run once per order, and each root found is extended to both
sides by longest common extensions.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import per_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at each place.

    Groups of places are taken from the highest to the lowest.  A place that
    leaves hands its Lyndon word to the nearest place on its left that is still
    waiting, and places that received equally many words move together into a
    new group right above their old one.
    """
    n = len(symbols)
    ranks = {symbol: rank for rank, symbol in enumerate(sorted(set(symbols)))}
    group = [ranks[symbol] for symbol in symbols]
    members: list[list[int]] = [[] for _ in ranks]
    for place, rank in enumerate(group):
        members[rank].append(place)
    width = [1] * len(ranks)
    below, above = list(range(-1, len(ranks) - 1)), list(range(1, len(ranks) + 1))
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    lengths = [0] * n
    current = len(ranks) - 1
    while current >= 0:
        size = width[current]
        received: dict[int, int] = {}
        for place in members[current]:
            if group[place] != current:  # it has moved up since
                continue
            lengths[place] = size
            before, after = left[place], right[place]
            if after < n:
                left[after] = before
            if before >= 0:
                right[before] = after
                received[before] = received.get(before, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for place, times in received.items():
            moves.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moves, reverse=True):
            new, higher = len(members), above[old]
            members.append(moves[times, old])
            width.append(width[old] + times * size)
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for place in members[new]:
                group[place] = new
        current = below[current]
    return lengths


def _window_names(symbols: np.ndarray) -> list[np.ndarray]:
    """For each power of two, numbers that are equal where windows of that length are."""
    names = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
    while 2 ** len(names) <= len(symbols):
        half, last = 2 ** (len(names) - 1), names[-1]
        pairs = last[:-half] * len(symbols) + last[half:]
        names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
    return names


def runs_of_symbols(symbols: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run that is long enough, in order."""
    n = len(symbols)
    windows = _window_names(symbols)
    found = set()
    for ordered in (symbols, -symbols):
        period = np.array(lyndon_lengths(ordered.tolist()), np.int64)
        root = np.arange(n)
        ahead, behind = np.zeros_like(root), np.zeros_like(root)
        for power in range(len(windows) - 1, -1, -1):
            names, size = windows[power], 2 ** power
            last = len(names) - 1
            one, two = root + ahead, root + period + ahead
            ahead += size * ((two <= last) & (names[np.minimum(one, last)] == names[np.minimum(two, last)]))
            one = root - behind - size
            two = one + period
            behind += size * ((one >= 0) & (names[np.clip(one, 0, last)] == names[np.clip(two, 0, last)]))
        length = behind + period + ahead
        keep = length >= np.maximum(min_length, min_periods * period)
        found.update(zip((root - behind)[keep].tolist(), length[keep].tolist(), period[keep].tolist()))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: list[str], window: int) -> list[tuple[int, int]]:
    """Stretches (start, end) of words inside windows that occur twice or more."""
    if len(words) <= window:
        return []
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(len(words) - window + 1, np.uint64)
    for offset in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[offset:offset + len(mixed)]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return []
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges[starts] += 1
    edges[starts + window] -= 1
    covered = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    turns = np.flatnonzero(covered[1:] != covered[:-1])
    return list(zip(turns[::2].tolist(), turns[1::2].tolist()))


def word_runs(words: list[str], min_length: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_length`` words
    and ``min_periods`` periods, by start, then period.

    Each word of such a run lies in a window of words that occurs elsewhere in
    the run as well, so words outside all repeated windows are set aside first.
    """
    if min_periods < 2:
        raise ValueError("a run has two periods at least")
    runs = []
    for start, end in _stretches(words, min_length * (min_periods - 2) // min_periods + 1):
        if end - start < min_length:
            continue
        numbers: dict[str, int] = {}
        symbols = np.array([numbers.setdefault(word, len(numbers)) for word in words[start:end]], np.int64)
        runs += [(start + at, length, period) for at, length, period in runs_of_symbols(symbols, min_length, min_periods)]
    return runs


def without_repetition(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[place] for place in np.flatnonzero(keep)]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 24,
                  min_periods: int = 3) -> DataFrame:
    """Rows (id, runs, collapsed), one for each row of ``docs``.

    ``runs`` lists start (word number from 0), length and period, in words;
    ``collapsed`` is the text with each run cut to its first period, words joined
    by one space.  Null and empty texts have no runs and an empty ``collapsed``.
    Repeated rows each give a row; other columns of ``docs`` are not read.  A text
    is searched whole in one task, in memory that grows with its length times its logarithm.
    """
    def measure(text: str | None) -> tuple[list[dict[str, int]], str]:
        words = WORD.findall(text or "")
        runs = word_runs(words, min_length, min_periods)
        return ([dict(zip(("start", "length", "period"), run)) for run in runs],
                " ".join(without_repetition(words, runs)))

    return per_text(docs, id_col, text_col, measure, {"runs": RUNS, "collapsed": "string"})


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: how many runs it has, the one with the most periods, and
    digests of all runs and of the collapsed text.

    Equally many periods go to the run that starts first, then to the shorter
    period.  Texts without runs have null for start, length, period and
    exponent (in thousandths).
    """
    found = periodic_runs(docs, id_col, text_col)
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]  # runs are by start, then period
    top = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))),
                                                     F.lit("\n")))
    return found.withColumn("top", top).select(
        F.col("id").alias(id_col), F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
