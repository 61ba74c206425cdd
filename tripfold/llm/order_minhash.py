"""Near duplicates by order MinHash and banded alignment.

A text is its sequence of five-word shingles, each labelled with how often it
occurred before.  A sketch takes the few labelled shingles that are smallest
under one hash function and keeps them in text order, so texts share it when
they agree in content and in order.  Texts that share a sketch are aligned
with the most connected text of their bucket, and linked if aligned shingles
are at least 0.8 of all their shingles.

A passage that many texts quote puts texts into one bucket that are not alike.
Buckets that one alignment per text does not settle are therefore dealt anew,
by the rarest shingles of each text: two texts at 0.8 always share one of the
rarest fifth, whatever the order of rarity, while mere quotations do not count.
There members take turns as leaders until every pair that may be similar is
aligned or known to be of one class.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import link_components
from .staging import shared_folder, stage, stage_bucketed

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches per text and shingles per sketch: a pair at 0.8 misses all sketches about once in 100,000 times.
SKETCHES, KEPT = 16, 3
#: Counters for the rarity of shingles, 4 MB whatever the input's size.
COUNTERS = 1 << 20
SEEDS = np.random.default_rng(20).integers(1, 2**63, SKETCHES, dtype=np.uint64) | np.uint64(1)


def shingles_of(text: str) -> np.ndarray:
    """Hashes of all runs of five words; one of all words where fewer."""
    words = np.array([zlib.crc32(w) for w in text.encode("utf-8", "surrogatepass").split()], np.uint64)
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - size + 1 + i]
    return _mixed(total)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def labelled_shingles(text: str | None) -> np.ndarray:
    """The text's shingles in order, each mixed with how often it occurred before."""
    shingles = shingles_of(text or "")
    if not len(shingles):
        return shingles
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    if not first.all():  # label repeats with their number
        place = np.arange(len(ranked))
        shingles = shingles.copy()
        shingles[order] += _mixed((place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64))
    return shingles


def sketches_of(text: str | None) -> list[int]:
    """The text's order MinHash sketches; none for a text without words."""
    shingles = labelled_shingles(text)
    if not len(shingles):
        return []
    kept = min(KEPT, len(shingles))
    hashed = _mixed(shingles[None, :] * SEEDS[:, None])
    least = np.argpartition(hashed, kept - 1, axis=1)[:, :kept] if kept < len(shingles) else np.tile(np.arange(kept), (SKETCHES, 1))
    least.sort(axis=1)  # text order
    sketch = SEEDS.copy()
    for column in shingles[least].T:
        sketch = _mixed(sketch * np.uint64(0x94D049BB133111EB) + column)
    return sketch.astype(np.int64).tolist()


def rarest_of(text: str | None, counts: np.ndarray) -> list[int]:
    """Keys from the text's labelled shingles, rarest first by ``counts``.

    Of two texts at ``SIMILARITY``, take the first shingle in that order which
    both hold: all they share is at or after it.  That bounds its place in
    either text and the lengths that the other one can have.  So the shorter
    text files the shingle under its own length class (an even key), and the
    longer one looks it up under all classes still possible (odd keys); the
    keys of a pair agree but for the last bit.
    """
    shingles = labelled_shingles(text)
    n = len(shingles)
    if not n:
        return []
    shingles = shingles[np.lexsort((shingles, counts[shingles % np.uint64(COUNTERS)]))]
    left = n - np.arange(n)  # shingles from this place on
    longest = np.minimum(n, np.floor(left * (1 + SIMILARITY) / SIMILARITY - n + 1e-6))
    shortest = np.ceil(SIMILARITY * n - 1e-6)

    def key(at: np.ndarray, length_class: int, last_bit: int) -> np.ndarray:
        return _mixed(shingles[at] + np.full(1, length_class, np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & ~np.uint64(1) | np.uint64(last_bit)

    keys = [key(longest >= n, _length_class(n), 0)]
    reach = _length_class(np.maximum(longest, 1))
    for length_class in range(int(_length_class(shortest)), int(_length_class(n)) + 1):
        keys.append(key((longest >= shortest) & (reach >= length_class), length_class, 1))
    return np.concatenate(keys).astype(np.int64).tolist()


def _length_class(n):
    return np.floor(np.log(n) / np.log(1.1)).astype(np.int64)


def aligned(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence within ``band`` of the diagonal."""
    places = defaultdict(list)
    for i, symbol in enumerate(a):
        places[symbol].append(i)
    full = (1 << len(a)) - 1
    row = full  # a cleared bit marks a column where the alignment grows
    for j, symbol in enumerate(b):
        matches = 0
        for i in places.get(symbol, ()):
            if -band <= i - j <= band:
                matches |= 1 << i
        if matches:
            met = row & matches
            row = ((row + met) | (row - met)) & full
    return len(a) - row.bit_count()


def similarity(a: list[int], b: list[int]) -> float:
    """Aligned shingles over all shingles; 0 if it cannot reach the threshold."""
    total, shorter = len(a) + len(b), min(len(a), len(b))
    if not shorter or shorter < SIMILARITY * (total - shorter):
        return 0.0
    start = next((i for i in range(shorter) if a[i] != b[i]), shorter)
    end = next((i for i in range(shorter - start) if a[-1 - i] != b[-1 - i]), shorter - start)
    rest_a, rest_b = a[start:len(a) - end], b[start:len(b) - end]
    band = int(total * (1 - SIMILARITY) / (1 + SIMILARITY)) + 1
    common = start + end + (aligned(rest_a, rest_b, band) if rest_a and rest_b else 0)
    return common / (total - common)


def _keyed(nodes: DataFrame, keys_of: Callable[[str], list[int]]) -> DataFrame:
    """(sketch, node) for the keys that ``keys_of`` finds in each text."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [keys_of(t.as_py()) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(pa.int64()))], names=["node", "sketches"])

    keys = nodes.select("node", "text").mapInArrow(keyed, "node binary, sketches array<bigint>")
    return keys.select("node", F.explode("sketches").alias("sketch"))


def _shingle_counts(nodes: DataFrame) -> np.ndarray:
    """How many labelled shingles of all texts fall on each counter."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, labelled_shingles(text.as_py()) % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["counter", "n"])

    sums = nodes.select("text").mapInArrow(counted, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[sums["counter"].to_numpy()] = sums["n"].to_numpy()
    return np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)


def _dealt_by_rarity(pool: DataFrame, texts: DataFrame) -> DataFrame:
    """The members of unsettled buckets, in buckets of one rare shingle and length class each.

    Members that only look for shorter texts there are not ``filed``: two of them need no alignment.
    """
    members = stage(pool.groupBy("node").agg(F.first("rank").alias("rank"), F.first("label").alias("label")), "unsettled")
    unsettled = texts.join(members.select("node"), "node", "left_semi")
    counts = pool.sparkSession.sparkContext.broadcast(_shingle_counts(unsettled))
    keys = stage(_keyed(unsettled, lambda text: rarest_of(text, counts.value)), "rare-shingles")
    keys = (keys.groupBy("node", F.shiftright("sketch", 1).alias("sketch"))
            .agg((F.min(F.col("sketch").bitwiseAND(F.lit(1))) == 0).alias("filed")))
    shared = keys.groupBy("sketch").agg(F.count("*").alias("size"), F.max("filed").alias("any")).where("size > 1 and any").select("sketch")
    return stage(keys.join(shared, "sketch", "left_semi").join(members, "node")
                 .select("sketch", "node", "rank", "label", "filed"), "open-buckets")


def _leaders(pool: DataFrame, leading: int) -> DataFrame:
    """Up to ``leading`` members of each bucket, from its classes in turn.

    Once all classes but one have led, no pair is left, so small classes are
    through after few leaders, however large the other one is.
    """
    best = [F.desc("filed"), F.desc("rank")]
    own = F.row_number().over(Window.partitionBy("sketch", "label").orderBy(*best))
    place = F.row_number().over(Window.partitionBy("sketch").orderBy("turn", *best))
    return (pool.withColumn("turn", own).where(F.col("turn") <= leading).withColumn("place", place).where(F.col("place") <= leading)
            .select("sketch", F.col("node").alias("leader"), F.col("label").alias("leader_label"), F.col("filed").alias("leader_filed")))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: tuple[str | None, list[int]] = (None, [])
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part, similar = batch.slice(start, 256), []
            for text, leader in zip(part.column(2), part.column(3)):
                if (leader := leader.as_py()) != known[0]:
                    known = (leader, shingles_of(leader).tolist())
                similar.append(similarity(shingles_of(text.as_py()).tolist(), known[1]) >= SIMILARITY)
            yield part.select(["node", "leader"]).filter(pa.array(similar, pa.bool_()))


def _text_labels(docs: DataFrame, text_col: str) -> DataFrame:
    """(node, label) of each text that has a near duplicate; a node is a text's
    digest, a label the smallest one of its class."""
    shared_folder(docs.sparkSession)
    nodes = docs.select(F.unhex(F.md5(F.col(text_col).cast("string"))).alias("node"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    sketches = stage(_keyed(nodes, sketches_of).distinct(), "sketches")
    sizes = sketches.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    sketches = sketches.join(sizes, "sketch")
    weight = sketches.groupBy("node").agg(F.sum("size").alias("weight"))
    # Members of a bucket, the one with most company first in (weight, node) order.
    members = stage(sketches.select("sketch", "node").join(weight, "node")
                    .select("sketch", "node", F.struct("weight", "node").alias("rank")), "sketch-members")
    texts = nodes.groupBy("node").agg(F.first("text").alias("text"))
    # Each round joins these twice by node; bucketed, they are not shuffled again.
    texts = stage_bucketed(texts.join(members.select("node").distinct(), "node", "left_semi"), "node")

    links, labels, leading = None, None, 1
    pool = members.select("sketch", "node", "rank", F.col("node").alias("label"), F.lit(True).alias("filed"))
    while True:
        leaders = stage(_leaders(pool, leading), "leaders")
        pairs = pool.join(leaders, "sketch").where("label != leader_label and (filed or leader_filed)").select("node", "leader").distinct()
        checked = (pairs.join(texts, "node")
                   .join(texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text")), "leader")
                   .select("node", "leader", "text", "leader_text").mapInArrow(_verified, "node binary, leader binary"))
        new = stage(checked.select(F.col("node").alias("a"), F.col("leader").alias("b")), "links")
        if labels is None or not new.isEmpty():
            links = new if links is None else links.unionByName(new)
            labels = stage(link_components(links), "classes")
        # Leaders are through with their bucket; it is settled when the others are of one class.
        rest = (pool.drop("label").join(leaders.select("sketch", F.col("leader").alias("node")), ["sketch", "node"], "left_anti")
                .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
        unsettled = (rest.groupBy("sketch").agg(F.max("filed").alias("any"), F.min("label").alias("low"), F.max("label").alias("high"))
                     .where("any and low < high").select("sketch"))
        pool = stage(rest.select("sketch", "node", "rank", "label", "filed").join(unsettled, "sketch", "left_semi"), "open-buckets")
        if leading == 1 and not pool.isEmpty():
            pool = _dealt_by_rarity(pool, texts)
        if pool.isEmpty():
            return labels
        leading *= 8


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, text_key, class_id, keeper) for each row of ``docs``.

    ``class_id`` is the smallest id in the row's class of near duplicates;
    equal texts always share a class.  ``keeper`` is the digest of the text
    that holds that id.  Null texts and texts without words are nobody's
    duplicate: they are classes of their own.
    """
    labels = _text_labels(docs, text_col)
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("text_key"), text.rlike(r"[^ \t\n\x0B\f\r]").alias("worded"))
    rows = stage(rows, "document-keys")
    smallest = rows.where("worded").groupBy("text_key").agg(F.min("id").alias("first"))
    smallest = smallest.join(labels.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn("label", F.coalesce("label", "text_key"))
    heads = smallest.groupBy("label").agg(F.min(F.struct(F.col("first").isNull(), "first", "text_key")).alias("head"))
    found = smallest.join(heads, "label").select("text_key", F.col("head.first").alias("class_id"), F.col("head.text_key").alias("keeper"))
    own = rows.where("worded is null or not worded").select("id", "text_key", F.col("id").alias("class_id"), F.col("text_key").alias("keeper"))
    return rows.where("worded").join(found, "text_key").select("id", "text_key", "class_id", "keeper").unionByName(own)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one row of each class.

    The row with the smallest id stays; of rows that repeat its id and text,
    one does.  Null texts and texts without words all stay.
    """
    classes = near_duplicate_classes(docs, id_col, text_col)
    heads = (classes.where((F.col("text_key") == F.col("keeper")) & F.col("id").eqNullSafe(F.col("class_id")))
             .select(F.col("id").alias("head_id"), F.col("text_key").alias("head_key")).distinct())
    text = F.col(text_col).cast("string")
    worded = F.coalesce(text.rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    keyed = docs.where(worded).select(F.struct("*").alias("row"), F.unhex(F.md5(text)).alias("key"), F.col(id_col).alias("id"))
    kept = keyed.join(heads, (F.col("key") == F.col("head_key")) & F.col("id").eqNullSafe(F.col("head_id")), "left_semi")
    return kept.dropDuplicates(["key", "id"]).select("row.*").unionByName(docs.where(~worded))
