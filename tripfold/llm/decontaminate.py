"""Find benchmark passages in training texts with suffix arrays of the texts.

Every batch of training texts is a shard with its own suffix array over words.
Each benchmark suffix is looked up in it by binary search, which gives the
places of all its windows.  The text's own suffixes are looked up among those of
the benchmark for their longest verbatim match; matches of whole windows grow
word by word as long as text and item agree.  Training suffixes
whose first words no benchmark item holds, and benchmark suffixes whose first
words the shard lacks, are left out beforehand: they cannot match.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage

#: Bytes to word characters in lower case (digits, letters, all non-ASCII) or a space.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Bytes of benchmark text that are searched for at a time, and so broadcast at most.
BLOCK = 32 << 20
#: Bytes of training text per suffix array, beyond one text.
SHARD = 8 << 20
TABLE = 1 << 22


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORDS).split()


class Passages:
    """The suffixes of benchmark items, as rows of ``window`` word numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        split = [(key, words) for key, text in items if (words := words_of(text))]
        self.window = window
        self.numbers = {w: i for i, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.items = sorted({key for key, _ in split if key is not None})
        at = {key: i for i, key in enumerate(self.items)}
        rows, owner, size, place, used = [], [], [], [], 0
        for key, words in split:
            numbers = np.array([self.numbers[w] for w in words] + [0] * (window - 1), np.uint32)
            rows.append(np.lib.stride_tricks.sliding_window_view(numbers, window))
            owner.append(np.full(len(words), at.get(key, -1)))
            place.append(np.arange(used, used + len(words)))
            used += len(words) + 1  # items do not touch
            whole = min(window, len(words))
            size.append(np.where(np.arange(len(words)) <= len(words) - whole, whole, 0))
        self.suffixes = np.concatenate(rows) if rows else np.zeros((0, window), np.uint32)
        self.owner = np.concatenate(owner) if rows else np.zeros(0, int)
        self.place = np.concatenate(place) if rows else np.zeros(0, int)
        #: Words of the window that starts at a suffix; 0 where none does.
        self.size = np.concatenate(size) if rows else np.zeros(0, int)
        self.first = int(min(3, self.size[self.size > 0].min())) if rows else 1
        self.heads = self.mark(self.suffixes)

    def head(self, rows: np.ndarray) -> np.ndarray:
        """Slots of the first words of each row."""
        slots = np.zeros(len(rows), np.uint64)
        for i in range(self.first):
            slots = (slots + rows[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        return (slots >> np.uint64(42)).astype(np.int64)

    def mark(self, rows: np.ndarray) -> np.ndarray:
        table = np.zeros(TABLE, bool)
        table[self.head(rows)] = True
        return table


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows as byte strings that sort like their numbers."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _followed(places: np.ndarray, names: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Which places are followed by the next one, and the names of both as one number."""
    at = np.flatnonzero(places[1:] == places[:-1] + 1)
    return at, names[at] * base + names[at + 1]


def _longest(places: np.ndarray, rows: np.ndarray, keys: np.ndarray, text_of: np.ndarray, n_texts: int, passages: Passages,
             wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's longest verbatim match: words, place in the shard and suffix."""
    size, at, suffix = (np.zeros(n_texts, np.int64) for _ in range(3))
    if not len(wanted):
        return size, at, suffix
    own = _keys(passages.suffixes[wanted])
    order = np.argsort(own, kind="stable")
    own, ranked = own[order], wanted[order]
    low = np.searchsorted(own, keys, "left")
    for near in (low, low - 1):  # a suffix's longest match is one of its neighbours
        near = ranked[np.clip(near, 0, len(own) - 1)]
        met = passages.suffixes[near]
        same = np.logical_and.accumulate((rows == met) & (met > 0), axis=1).sum(axis=1)
        best = np.lexsort((places, -same, text_of))
        texts, first = np.unique(text_of[best], return_index=True)
        best = best[first]
        more = (same[best] > size[texts]) & (same[best] >= passages.first)
        texts, best = texts[more], best[more]
        size[texts], at[texts], suffix[texts] = same[best], places[best], near[best]

    # Equal runs of words have equal names; a run one word longer is named by the two runs in it.
    whole = ranked[passages.size[ranked] == passages.window]
    item_names = np.searchsorted(own, _keys(passages.suffixes[whole]), "left")
    in_order = np.argsort(whole)
    items, item_names = whole[in_order], item_names[in_order]
    full = np.flatnonzero(np.isin(low, item_names) & (own[np.minimum(low, len(own) - 1)] == keys))
    full = full[np.argsort(places[full])]
    found, names, texts, length = places[full], low[full], text_of[full], passages.window
    while len(found) > 1 and len(items) > 1:
        base = int(max(names.max(), item_names.max())) + 1
        here, names = _followed(found, names, base)
        there, item_names = _followed(passages.place[items], item_names, base)
        common = np.intersect1d(names, item_names)
        kept, item_kept = np.isin(names, common), np.isin(item_names, common)
        found, texts, names = found[here[kept]], texts[here[kept]], np.searchsorted(common, names[kept])
        items, item_names = items[there[item_kept]], np.searchsorted(common, item_names[item_kept])
        length += 1
        holder = items[np.unique(item_names, return_index=True)[1]]
        longer, first = np.unique(texts, return_index=True)
        if len(longer):
            size[longer], at[longer], suffix[longer] = length, found[first], holder[names[first]]
    return size, at, suffix


def search(shard: list[list[bytes]], passages: Passages) -> tuple[np.ndarray, np.ndarray, list[set[int]], list[tuple]]:
    """Look all passages up in the suffix array of a shard's texts.

    Returns the words' hit flags over all texts, the texts' bounds in them,
    the matched items of each text, and for each text the longest verbatim
    match as (words, first word in the text, item).
    """
    window, sizes = passages.window, np.array([len(words) for words in shard])
    ends = np.cumsum(sizes + window)
    starts = ends - sizes - window
    numbers = np.zeros(ends[-1] if len(shard) else 0, np.uint32)
    for start, words in zip(starts.tolist(), shard):
        numbers[start:start + len(words)] = list(map(passages.numbers.get, words, repeat(0)))
    hit, items = np.zeros(len(numbers) + 1, np.int32), [set() for _ in shard]
    longest = [(0, None, None)] * len(shard)
    if not len(passages.suffixes) or not len(numbers):
        return hit[:-1] > 0, starts, items, longest
    rows = np.lib.stride_tricks.sliding_window_view(np.append(numbers, np.zeros(window - 1, np.uint32)), window)
    places = np.flatnonzero((numbers > 0) & passages.heads[passages.head(rows)])
    if not len(places):
        return hit[:-1] > 0, starts, items, longest

    keys = _keys(rows[places])
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]  # the suffix array of the shard
    wanted = np.flatnonzero(passages.mark(rows[places])[passages.head(passages.suffixes)])
    suffixes = passages.suffixes[wanted]
    low = np.searchsorted(keys, _keys(suffixes), "left")
    text_of = np.searchsorted(starts, places, "right") - 1

    for text, (words, at, suffix) in enumerate(zip(*(x.tolist() for x in _longest(places, rows[places], keys, text_of, len(shard), passages, wanted)))):
        if words:
            owner = passages.owner[suffix]
            longest[text] = (words, int(at - starts[text]), passages.items[owner] if owner >= 0 else None)

    size = passages.size[wanted]
    upper = np.where(np.arange(window) < size[:, None], suffixes, np.uint32(2**32 - 1))
    high = np.searchsorted(keys, _keys(upper), "right")
    found = np.flatnonzero((size > 0) & (high > low))
    for i in found.tolist():
        span = places[low[i]:high[i]]
        np.add.at(hit, span, 1)
        np.add.at(hit, span + size[i], -1)
        if (owner := int(passages.owner[wanted[i]])) >= 0:
            for text in np.unique(text_of[low[i]:high[i]]).tolist():
                items[text].add(owner)
    return np.cumsum(hit[:-1]) > 0, starts, items, longest


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """What each row of ``docs`` shares with the benchmark items.

    Columns: id, n_words, n_hit (words inside any occurrence of ``window``
    consecutive item words, or of a whole shorter item), items (sorted ids, as
    strings, of the items with such occurrences), and the longest verbatim
    match, if of three words at least: longest, longest_at (word position in the
    text) and longest_item.  Null texts have no words.  Items without words
    match nothing; an item without an id marks words but is not listed.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK + 1
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    empty = {"flags": "binary", "n_words": "bigint", "n_hit": "bigint", "items": "array<string>", "longest": "int",
             "longest_at": "int", "longest_item": "string"}
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect() if blocks > 1 else items.collect()
        # As bytes that carry their class along, since executors may not have this package.
        shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(Passages([tuple(r) for r in part], window)))
        if block == 0:
            found = found.select("*", *(F.lit(None).cast(t).alias(c) for c, t in empty.items()))
        else:  # a benchmark beyond one block: hits so far are kept as flags
            found = stage(found, "contamination")
        last = block == blocks - 1
        fields = ", ".join(f"{c} {t}" for c, t in empty.items())
        found = found.mapInArrow(_searcher(shared, last), f"id {kind}, text string, {fields}")
    return found.drop("text", "flags")


def _searcher(shared, last: bool):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = pickle.loads(shared.value)
        for batch in batches:
            sizes = batch.column(1).fill_null("").to_numpy(zero_copy_only=False)
            start, held = 0, 0
            for i, text in enumerate(sizes):
                held += len(text)
                if held > SHARD or i == len(sizes) - 1:
                    yield _search_batch(batch.slice(start, i + 1 - start), passages, last)
                    start, held = i + 1, 0
    return searched


def _search_batch(batch: pa.RecordBatch, passages: Passages, last: bool) -> pa.RecordBatch:
    shard = [words_of(text) for text in batch.column(1).to_pylist()]
    hit, starts, items, longest = search(shard, passages)
    rows = []
    before = batch.select(["flags", "items", "longest", "longest_at", "longest_item"]).to_pylist()
    for start, words, own, match, old in zip(starts.tolist(), shard, items, longest, before):
        flags = hit[start:start + len(words)]
        if old["flags"]:
            flags = flags | np.unpackbits(np.frombuffer(old["flags"], np.uint8))[:len(words)].astype(bool)
        if old["longest"] and old["longest"] >= match[0]:
            match = (old["longest"], old["longest_at"], old["longest_item"])
        names = sorted({passages.items[i] for i in own} | set(old["items"] or ()))
        rows.append((None if last else np.packbits(flags).tobytes(), len(words), int(flags.sum()), names, *match))
    columns = list(zip(*rows))
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int32(), pa.int32(), pa.string()]
    text = pa.nulls(len(batch), pa.string()) if last else batch.column(1)
    return pa.RecordBatch.from_arrays([batch.column(0), text, *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                      names=batch.schema.names)


def contaminated(share: int = 20):
    """Whether hits cover at least one word in ``share``."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no benchmark item has contaminated."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return contamination(whole, benchmark, "row").where(~contaminated()).select("id.*")
