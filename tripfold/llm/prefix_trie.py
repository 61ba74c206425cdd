"""Trie of conversations that begin with the same turns.

Conversations are sorted by their turns and dealt to shards by range.  A shard
keeps its part of the trie as balanced parentheses: a node opens where it is
entered and closes after its last child.  The closing parenthesis delimits a
node's subtree, so that counts over subtrees are differences of cumulative
arrays.  Nodes on the first and last branch of a shard may go on in the next
one; their counts are made to add up, and equal ones are merged.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

#: Turns that a shard holds, more or less.
SHARD_TURNS = 200_000
#: Ids of conversations that are joined to one text before they are hashed.
ID_BLOCK = 1024
#: Parentheses of one block of the search tree.
BLOCK = 64
#: Characters that stand for a turn in a path.
TURN = 32
NO_ID = np.iinfo(np.int64).max

PARTS = """key string, parent_key string, depth long, parent_conv_id long, conv_id long, n_convs long, n_children long,
n_leaves long, saved_tokens long, ends_sha256 string"""


def find_closes(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parentheses that open at ``opens`` close.

    ``excess`` counts open parentheses after each place.  A pair closes at the
    first later place with one fewer, looked for in the own block, then by a tree
    over the blocks' minima, then in the block found.
    """
    target = excess[opens] - 1
    padded = np.concatenate([excess, np.full(-len(excess) % BLOCK, np.iinfo(excess.dtype).max)])
    minima = [padded.reshape(-1, BLOCK).min(axis=1)]
    while len(minima[-1]) > 1:
        row = minima[-1]
        minima.append(np.minimum(row[::2], np.concatenate([row[1::2], row[-1:]])[:len(row[::2])]))
    closes = np.full(len(opens), -1)

    def scan(which: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Look from ``start`` to the end of its block; return those not found."""
        place = start
        inside = place < (start // BLOCK + 1) * BLOCK
        rest = [which[~inside]]
        which, place = which[inside], place[inside]
        while len(which):
            hit = padded[place] == target[which]
            closes[which[hit]] = place[hit]
            which, place = which[~hit], place[~hit] + 1
            out = place % BLOCK == 0
            rest.append(which[out])
            which, place = which[~out], place[~out]
        return np.concatenate(rest)

    within = (opens + 1) % BLOCK != 0
    everyone = np.arange(len(opens))
    waiting = np.concatenate([everyone[~within], scan(everyone[within], opens[within] + 1)])
    node, level_of, found = opens[waiting] // BLOCK, np.full(len(waiting), -1), np.zeros(len(waiting), np.int64)
    for level, row in enumerate(minima):
        beside = np.minimum(node + 1, len(row) - 1)
        hit = (level_of < 0) & (node % 2 == 0) & (node + 1 < len(row)) & (row[beside] <= target[waiting])
        level_of[hit], found[hit] = level, beside[hit]
        node = node // 2
    for level in range(len(minima) - 1, 0, -1):
        down = level_of >= level
        left = 2 * found[down]
        found[down] = left + (minima[level - 1][left] > target[waiting][down])
    scan(waiting, found * BLOCK)
    return closes


def _branch_keys(path: str) -> list[str]:
    """A name for each node from the root to the end of a path."""
    running, keys = hashlib.sha256(), []
    for end in range(0, len(path) + TURN, TURN):
        running.update(path[end - TURN:end].encode() if end else b"")
        keys.append(running.hexdigest())
    return keys


def _shared_turns(one: str, two: str) -> int:
    limit = min(len(one), len(two)) // TURN
    low, high = 0, limit
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[:middle * TURN] == two[:middle * TURN] else (low, middle - 1)
    return low


def shard_nodes(paths: list[str], sizes: list[list[int]], members: list[int], lowest: list[int], ends: list[str],
                before: str | None) -> dict[str, list]:
    """Columns of ``PARTS`` for the trie of sorted distinct ``paths``.

    ``before`` is the last path of the shard before (None in the first one).  What
    they share was counted there and is only added to here.  Nodes on the first
    and last branch have a key, others have their final values.
    """
    depth, weight, parent, fresh, own, low, end_of = [0], [0], [-1], [before is None], [0], [NO_ID], [None]
    branch, last = [0], ""
    known = -1 if before is None else _shared_turns(before, paths[0])
    for row, path in enumerate(paths):
        del branch[_shared_turns(last, path) + 1:]
        for level in range(len(branch), len(path) // TURN + 1):
            parent.append(branch[-1])
            branch.append(len(depth))
            depth.append(level)
            weight.append(sizes[row][level - 1])
            fresh.append(row > 0 or level > known)
            own.append(0)
            low.append(NO_ID)
            end_of.append(None)
        own[branch[-1]], low[branch[-1]], end_of[branch[-1]] = members[row], lowest[row], ends[row]
        last = path
    n = len(depth)
    keys: list[str | None] = [None] * n
    for node, key in zip(branch, _branch_keys(last)):
        keys[node] = key
    for node, key in zip(range(known + 1), _branch_keys(paths[0])):
        keys[node] = key

    nodes, level, new = np.arange(n), np.array(depth), np.array(fresh)
    opens = 2 * nodes - level
    step = np.full(2 * n, -1)
    step[opens] = 1
    after = nodes + (find_closes(np.cumsum(step), opens) - opens + 1) // 2  # the first node past the subtree

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[after] - sums[nodes]

    convs = total(np.array(own))
    leaf = ((step[opens] == 1) & (step[opens + 1] == -1)).astype(np.int64)
    if before is not None and known * TURN == len(before):
        leaf[known] -= 1  # the shard before took the end of its last path for a leaf
    children = np.bincount(np.array(parent[1:], np.int64)[new[1:]], minlength=n)
    for node in range(n - 1, 0, -1):
        low[parent[node]] = min(low[parent[node]], low[node])
    above = [None if up < 0 else keys[up] for up in parent]
    return {"key": keys, "parent_key": above, "depth": depth,
            "parent_conv_id": [None if up < 0 or keys[up] else low[up] for up in parent], "conv_id": low,
            "n_convs": convs.tolist(), "n_children": children.tolist(), "n_leaves": total(leaf).tolist(),
            "saved_tokens": total((convs - new) * np.array(weight)).tolist(), "ends_sha256": end_of}


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from sorted rows that each hold some of its conversations."""
    path, count, lowest, sizes, running = None, 0, NO_ID, [], hashlib.sha256()
    done: list[tuple] = []

    def written() -> pa.RecordBatch:
        columns = zip(*done)
        kinds = (pa.string(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string())
        batch = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                           ["path", "sizes", "members", "lowest", "ends"])
        done.clear()
        return batch

    for batch in batches:
        for item in batch.to_pylist():
            if item["path"] != path:
                if path is not None:
                    done.append((path, sizes, count, lowest, running.hexdigest()))
                path, count, lowest, sizes, running = item["path"], 0, item["lowest"], item["sizes"], hashlib.sha256()
            running.update(("," if count else "").encode() + item["ids"].encode())
            count += item["members"]
        if done:
            yield written()
    if path is not None:
        done.append((path, sizes, count, lowest, running.hexdigest()))
        yield written()


def prefix_trie(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of a conversation, from no turns at all on.

    ``conv_id`` is the smallest conversation that begins so, ``n_convs`` their number,
    ``parent_conv_id`` the same for one turn less, ``n_leaves`` the beginnings below
    (or here) that nothing continues, ``saved_tokens`` the bytes of text below and here
    that need not be read again when shared beginnings are read once, and ``ends_sha256``
    hashes the ids of the conversations that end here, ascending and joined by commas.

    Turns are ordered by ``turn_col``, equal ones by content.  A row without a turn number
    names a conversation but adds no turn.  Null roles and texts count as empty.  Repeated
    rows are turns of their own; rows without a conversation id are left out.  Texts are
    hashed whole where they are read; a conversation travels as 32 characters per turn.
    An empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("name"),
                    F.octet_length(text).cast("long").alias("size"))
    convs = (turns.where(F.col(conv_col).isNotNull()).groupBy(F.col(conv_col).cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(F.when(F.col(turn_col).isNotNull(), turn))).alias("turns"))
             .select("conv_id", F.array_join("turns.name", "").alias("path"), F.col("turns.size").alias("sizes")))
    blocks = (convs.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.first("sizes").alias("sizes"), F.count("*").alias("members"), F.min("conv_id").alias("lowest"),
                   F.sort_array(F.collect_list("conv_id")).alias("ids"))
              .withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ",")))
    paths = stage(blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(
        _ends, "path string, sizes array<long>, members long, lowest long, ends string"), "paths")

    spark = turns.sparkSession
    n_turns = paths.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_turns / shard_turns))
    dealt = stage(paths.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "shards")
    # One row per shard, so one task can look at all of them.
    bounds = dealt.groupBy("shard").agg(F.max("path").alias("last")).select(
        "shard", F.lag("last").over(Window.orderBy("shard")).alias("before"))

    def nodes(table: pa.Table) -> pa.Table:
        rows = table.sort_by("path").to_pydict()
        return pa.table(shard_nodes(*(rows[c] for c in ("path", "sizes", "members", "lowest", "ends")), rows["before"][0]), schema)

    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (field.split() for field in PARTS.split(","))])
    parts = stage(dealt.join(bounds, "shard").groupBy("shard").applyInArrow(nodes, PARTS), "nodes")
    branches = parts.where("key is not null").groupBy("key").agg(
        *(how(c).alias(c) for how, c in [(F.max, "parent_key"), (F.max, "depth"), (F.max, "parent_conv_id"), (F.min, "conv_id"),
                                         (F.sum, "n_convs"), (F.sum, "n_children"), (F.sum, "n_leaves"),
                                         (F.sum, "saved_tokens"), (F.max, "ends_sha256")]))
    every = parts.where("key is null").unionByName(branches)
    tops = branches.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("top"))
    below = every.where("parent_key is not null").join(tops, "parent_key").withColumn("parent_conv_id", F.col("top")).drop("top")
    return (every.where("parent_key is null").unionByName(below).drop("key", "parent_key")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
