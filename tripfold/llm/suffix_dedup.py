"""Remove passages that repeat across documents, byte for byte.

A string of ``LENGTH`` bytes is cut where it also starts in a document with a
smaller id.  Every such string contains the smallest-hashed ``GRAM``-byte piece
of its own text, its anchor, so equal strings have equal anchors:

1. documents are packed into blocks, written once and bucketed by block;
2. each block sends short anchor hashes; those seen in one document only are
   discarded, as nothing can repeat around them;
3. text around the other anchors goes to the shard of its anchor, where an
   external induced suffix sort finds equal strings and their smallest id.
   Where an anchor has more text than a shard should hold, each string around
   it goes to the shard of its own hash instead;
4. each block gets its verdicts back as bits and cuts its documents.

Blocks send every different piece of text once, so copies collapse before any
shuffle, and only bits travel back.
"""

from __future__ import annotations

import hashlib
import secrets
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .induced_sort import descending_suffixes
from .staging import stage, stage_bucketed

LENGTH, GRAM = 50, 20
#: Bytes of text per block (beyond one document), per group of anchors, and per suffix shard.
#: Every block writes to every shard, so small blocks would make messages the main work of a large corpus.
BLOCK, ANCHORED, SHARD = 4 << 20, 32 << 20, 3 << 20
CACHED = 1 << 16
#: Bytes that count as one when the text around an anchor is measured, and counters per group of anchors.
UNIT, COUNTERS = 128, 1 << 20
#: States of an anchor: in one document only, in several, and in several with more text than a shard should hold.
SINGLE, SHARED, CROWDED = range(3)
NO_ID = np.int64(2**63 - 1)
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _no_text(docs: DataFrame) -> str:
    """A field name for null texts that no column of ``docs`` has."""
    return "_" * max(map(len, docs.columns)) + "no_text"


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: (start, count, hash, document)."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    # Eight bytes from every position on, three of which cover a piece of GRAM bytes.
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    size = len(data) - GRAM + 1
    total = eight[:size] * MULTIPLIERS[0]
    for place, multiplier in zip((8, GRAM - 8), MULTIPLIERS[1:]):
        total += eight[place:place + size] * multiplier
    total ^= total >> np.uint64(32)
    total *= MULTIPLIERS[0]
    least, covered = total, 1
    while covered < LENGTH - GRAM + 1:
        step = min(covered, LENGTH - GRAM + 1 - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    # Runs end where the anchor changes, and where documents or their last whole strings end.
    ends = bounds[1:] - LENGTH + 1
    ends_here = np.ones(len(least) + 1, bool)
    np.not_equal(least[1:], least[:-1], out=ends_here[1:-1])
    ends_here[bounds[bounds < len(least)]] = True
    ends_here[ends[(ends > 0) & (ends < len(least))]] = True
    cuts = np.flatnonzero(ends_here)
    start, count = cuts[:-1], np.diff(cuts)
    owner = np.searchsorted(bounds, start, "right") - 1
    whole = start < ends[owner]
    return start[whole], count[whole], least[start[whole]], owner[whole]


class Block:
    """One packed block and its anchors, the same whenever it is read."""

    def __init__(self, text: bytes, bounds: bytes, ids: bytes):
        self.text, self.bounds, self.ids = text, np.frombuffer(bounds, np.int64), np.frombuffer(ids, np.int64)
        data, runs, first = np.frombuffer(text, np.uint8), [], 0
        while first < len(self.bounds) - 1:  # a few documents at a time, to stay in the processor's cache
            last = max(first + 1, int(np.searchsorted(self.bounds, self.bounds[first] + CACHED, "right")) - 1)
            at = self.bounds[first]
            start, count, value, owner = anchors(data[at:self.bounds[last]], self.bounds[first:last + 1] - at)
            runs.append((start + at, count, value, owner + first))
            first = last
        self.start, self.count, value, owner = map(np.concatenate, zip(*runs))
        self.owner = self.ids[owner]
        self.hashes, self.hash_of = np.unique(value, return_inverse=True)

    def several(self) -> np.ndarray:
        """Hashes that two documents of this block hold."""
        low, high = np.full(len(self.hashes), NO_ID), np.full(len(self.hashes), -NO_ID)
        np.minimum.at(low, self.hash_of, self.owner)
        np.maximum.at(high, self.hash_of, self.owner)
        return low < high

    def load(self) -> np.ndarray:
        """Units of text around each hash; at the highest number it is crowded anyway."""
        units = np.bincount(self.hash_of, (self.count + LENGTH - 1 + UNIT - 1) // UNIT, len(self.hashes))
        return np.minimum(units, np.iinfo(np.uint16).max).astype(np.uint16)

    def pieces(self, state: np.ndarray, shards: int):
        """Different texts around shared anchors: by text (shard, smallest id),
        and of each place its text, start, number of strings and document.
        Around crowded anchors every string is a text of its own."""
        found: dict[bytes, list] = {}
        runs = np.flatnonzero(state[self.hash_of])
        start, count, owner = self.start[runs], self.count[runs], self.owner[runs]
        shard = ((self.hashes[self.hash_of[runs]] >> np.uint64(7)) % np.uint64(shards)).astype(np.int64)
        crowded = state[self.hash_of[runs]] == CROWDED
        if crowded.any():
            times = np.where(crowded, count, 1)
            start = np.repeat(start - np.cumsum(times) + times, times) + np.arange(times.sum())
            count = np.repeat(np.where(crowded, 1, count), times)
            owner, shard = np.repeat(owner, times), np.repeat(np.where(crowded, -1, shard), times)
        keys = []
        for at, size, own, to in zip(start.tolist(), count.tolist(), owner.tolist(), shard.tolist()):
            key = self.text[at:at + size + LENGTH - 1]
            keys.append(key)
            known = found.get(key)
            if known is None:
                found[key] = [to if to >= 0 else zlib.crc32(key) % shards, own]
            elif own < known[1]:
                known[1] = own
        return found, keys, start, count, owner


def _groups(total: int, size: int) -> int:
    return int(total // size) + 1


def _packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Blocks (block, text, bounds, ids, rows), written as a bucketed table."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                         F.struct(F.col(text_col).isNull().alias(_no_text(docs)), *(c for c in docs.columns if c != text_col)).alias("row"))
    kinds = f"block bigint, text binary, bounds binary, ids binary, rows array<{source.schema['row'].dataType.simpleString()}>"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1)], np.int64)
            block = (np.cumsum(sizes) - 1) // BLOCK
            cuts = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(sizes)) if len(sizes) else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(a, b - a)
                bounds = np.append(0, np.cumsum(sizes[a:b]))
                ids = part.column(0).fill_null(int(NO_ID)).to_numpy()
                rows = pa.concat_arrays([part.column(2)])
                yield pa.RecordBatch.from_arrays([
                    pa.array([secrets.randbits(62)], pa.int64()), pa.array([b"".join(t.as_buffer().to_pybytes() for t in part.column(1))]),
                    pa.array([bounds.tobytes()]), pa.array([ids.tobytes()]), pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), rows),
                ], names=["block", "text", "bounds", "ids", "rows"])

    return stage_bucketed(source.mapInArrow(packed, kinds), "block")


def _send_anchors(groups: int):
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["text"], row["bounds"], row["ids"])
                group = block.hashes % np.uint64(groups)
                order = np.argsort(group, kind="stable")
                short = (block.hashes >> np.uint64(24)).astype(np.uint32)[order]
                several, load, group = block.several()[order], block.load()[order], group[order]
                cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)) if len(group) else [0]
                parts = [(int(group[a]), row["block"], short[a:b].tobytes(), np.packbits(several[a:b]).tobytes(), load[a:b].tobytes())
                         for a, b in zip(cuts[:-1], cuts[1:])]
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], names=["part", "block", "hashes", "several", "load"])
    return sent


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Which of each block's hashes occur in more than one document, and the places of crowded ones."""
    rows = table.select(["hashes", "several", "load"]).to_pylist()
    hashes = [np.frombuffer(r["hashes"], np.uint32) for r in rows]
    flags = [np.unpackbits(np.frombuffer(r["several"], np.uint8))[:len(h)].astype(bool) for r, h in zip(rows, hashes)]
    # Equal short hashes of one block would count as shared: more work for the next step, nothing lost.
    every = np.sort(np.concatenate(hashes + [h[f] for h, f in zip(hashes, flags)]))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    bits = [np.packbits(repeated[np.minimum(np.searchsorted(repeated, h), len(repeated) - 1)] == h).tobytes() if len(repeated)
            else bytes((len(h) + 7) // 8) for h in hashes]
    units = np.zeros(COUNTERS)
    for h, row in zip(hashes, rows):
        units += np.bincount(h % COUNTERS, np.frombuffer(row["load"], np.uint16), COUNTERS)
    # A hash that shares the counter of a crowded one is dealt like it: more text to send, nothing lost.
    crowded = units * UNIT > SHARD
    places = [np.flatnonzero(crowded[h % COUNTERS]).astype(np.uint32).tobytes() for h in hashes]
    return pa.table({"block": table["block"], "part": table["part"], "bits": pa.array(bits, pa.binary()), "crowded": pa.array(places, pa.binary())})


def _anchor_states(block: Block, groups: int, replies: list[dict]) -> np.ndarray:
    group = (block.hashes % np.uint64(groups)).astype(np.int64)
    state = np.full(len(block.hashes), SINGLE, np.uint8)
    for reply in replies:
        at = np.flatnonzero(group == reply["part"])
        state[at] = np.unpackbits(np.frombuffer(reply["bits"], np.uint8))[:len(at)]
        crowded = at[np.frombuffer(reply["crowded"], np.uint32)]
        state[crowded[state[crowded] == SHARED]] = CROWDED
    return state


def _send_pieces(groups: int, shards: int):
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["text"], row["bounds"], row["ids"])
                found, *_ = block.pieces(_anchor_states(block, groups, row["anchored"]), shards)
                by_shard: dict[int, list] = {}
                for text, (shard, owner) in found.items():
                    by_shard.setdefault(shard, []).append((text, owner))
                parts = [(shard, row["block"], b"".join(t for t, _ in own), np.array([len(t) for t, _ in own], np.uint32).tobytes(),
                          np.array([o for _, o in own], np.int64).tobytes()) for shard, own in by_shard.items()]
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], names=["part", "block", "text", "sizes", "owners"])
    return sent


def smallest_owners(pieces: dict[bytes, int]) -> dict[bytes, np.ndarray]:
    """For each text the smallest owner of every ``LENGTH``-byte string in it."""
    sizes = np.array([len(t) + 1 for t in pieces], np.int64)
    ends = np.cumsum(sizes)
    raw = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
    text = np.append(raw.astype(np.uint16) + 2, np.uint16(0))
    text[ends - 1] = 1
    owner = np.repeat(np.fromiter(pieces.values(), np.int64, len(pieces)), sizes)
    whole = np.arange(len(owner)) + LENGTH < np.repeat(ends, sizes)
    least = np.full(len(text), NO_ID)
    places, common = map(np.concatenate, zip(*descending_suffixes(text, LENGTH)))
    starts = np.flatnonzero(common < LENGTH)  # strings that agree follow each other
    inside = np.append(whole, False)[places]
    lowest = np.minimum.reduceat(np.where(inside, np.append(owner, NO_ID)[places], NO_ID), starts)
    least[places] = np.repeat(lowest, np.diff(np.append(starts, len(places))))
    return {t: least[end - size:end - LENGTH] for t, size, end in zip(pieces, sizes.tolist(), ends.tolist())}


def _judged(table: pa.Table) -> pa.Table:
    """For every string that a block sent: whether a smaller id has it too."""
    sent, owners = [], {}
    for row in table.select(["text", "sizes", "owners"]).to_pylist():
        ends = np.cumsum(np.frombuffer(row["sizes"], np.uint32).astype(np.int64)).tolist()
        own = [(row["text"][a:b], o) for a, b, o in zip([0, *ends], ends, np.frombuffer(row["owners"], np.int64).tolist())]
        sent.append(own)
        for text, owner in own:
            if owner < owners.get(text, owner + 1 if owner < NO_ID else owner) or text not in owners:
                owners[text] = owner
    least = smallest_owners(owners)
    bits = [np.packbits(np.concatenate([least[t] < o for t, o in own])).tobytes() for own in sent]
    return pa.table({"block": table["block"], "part": table["part"], "bits": pa.array(bits, pa.binary())})


def repeated_bytes(block: Block, state: np.ndarray, shards: int, replies: list[dict]) -> np.ndarray:
    """Flags of the block's bytes that are to be cut."""
    found, keys, start, count, owner = block.pieces(state, shards)
    bits = {r["part"]: np.unpackbits(np.frombuffer(r["bits"], np.uint8)) for r in replies}
    at, place, size, flags = dict.fromkeys(bits, 0), {}, 0, []
    for text, (shard, first) in found.items():
        strings = len(text) - LENGTH + 1
        flags.append(bits[shard][at[shard]:at[shard] + strings])
        at[shard] += strings
        place[text] = (size, first)
        size += strings
    change = np.zeros(len(block.text) + 1, np.int32)
    if keys:
        where, first = np.array([place[key] for key in keys], np.int64).T
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        # A smaller id of this block may have the same text; else the shard's verdict holds.
        cut = np.concatenate(flags)[np.repeat(where, count) + step].astype(bool) | np.repeat(owner > first, count)
        string = (np.repeat(start, count) + step)[cut]
        change[string] += 1  # strings differ, so no place counts twice
        change[string + LENGTH] -= 1
    return np.cumsum(change[:-1]) > 0


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep_text: bool = True) -> DataFrame:
    """One row for each row of ``docs``, with its repeated passages removed.

    Columns: row (the input row's other columns as a struct), kept (the
    remaining text, or null without ``keep_text``),
    n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 (of
    the remaining bytes; in ``kept`` characters that a cut splits are missing).  Ids
    are whole numbers.  Null texts are empty.  A row without an id counts as
    the last: it can lose text to others but takes none from them.  Rows with
    the same id do not remove each other's text.
    """
    blocks = _packed(docs, id_col, text_col)
    total = blocks.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups, shards = _groups(total, ANCHORED), _groups(total, SHARD)
    parts = "block bigint, part bigint, bits binary"
    replies = lambda df, name: df.groupBy("block").agg(F.collect_list(F.struct(*(c for c in df.columns if c != "block"))).alias(name))

    bare = blocks.select("block", "text", "bounds", "ids")
    anchored = (bare.mapInArrow(_send_anchors(groups), "part bigint, block bigint, hashes binary, several binary, load binary")
                .groupBy("part").applyInArrow(_shared_anchors, f"{parts}, crowded binary"))
    anchored = stage(replies(anchored, "anchored"), "shared-anchors")
    judged = (bare.join(anchored, "block").mapInArrow(_send_pieces(groups, shards), "part bigint, block bigint, text binary, sizes binary, owners binary")
              .groupBy("part").applyInArrow(_judged, parts))
    verdicts = anchored.join(replies(judged, "judged"), "block", "left")

    fields = f"row {blocks.schema['rows'].dataType.elementType.simpleString()}, kept string, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], fields).schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["text", "bounds", "ids", "anchored", "judged"]).to_pylist()):
                block = Block(row["text"], row["bounds"], row["ids"])
                state = _anchor_states(block, groups, row["anchored"] or [])
                removed = repeated_bytes(block, state, shards, row["judged"] or [])
                data, results = np.frombuffer(block.text, np.uint8), []
                for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
                    gone = removed[a:b]
                    kept = data[a:b][~gone].tobytes() if gone.any() else block.text[a:b]
                    spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(b > a and gone[0])
                    results.append((kept.decode("utf-8", "ignore") if keep_text else None, b - a, b - a - len(kept), spans, hashlib.sha256(kept).hexdigest()))
                rows = batch.column("rows").slice(i, 1).flatten()
                yield pa.RecordBatch.from_arrays([rows.cast(schema.field(0).type), *(pa.array(c, f.type) for c, f in zip(zip(*results), list(schema)[1:]))], schema=schema)

    return blocks.join(verdicts, "block", "left").select("rows", "text", "bounds", "ids", "anchored", "judged").mapInArrow(cut, fields)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from its text; every row stays."""
    cut = cut_repeats(docs, id_col, text_col)
    text = F.when(~F.col(f"row.{_no_text(docs)}"), F.col("kept"))
    return cut.select(*(text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
