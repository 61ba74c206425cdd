"""Nearest neighbours by inner product, through randomly rotated one-bit codes.

Every vector is rotated into a higher dimension and kept as the signs of its
coordinates, one bit each, with two numbers: what turns a product with the signs
into an estimate of the inner product, and how far that estimate may be off.
A search estimates all products of a block from the packed bits and computes
exact ones only where the error bound leaves room for a nearest vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

#: Rows of the index, and queries, that one task compares.
INDEX_BLOCK, QUERY_BLOCK = 8192, 16384
#: Queries whose estimates are in memory at a time.
ROWS = 128


def _is_usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.empty(0), *(c.flatten().to_numpy(zero_copy_only=False) for c in chunks)]).reshape(-1, size)


def rotation(size: int, bits: int, seed: int) -> np.ndarray:
    """A random matrix that maps ``size`` dimensions to at least ``bits`` and keeps inner products."""
    wide = 8 * math.ceil(max(size, bits) / 8)
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((wide, size)))[0].astype(np.float32)


def encode(vectors: np.ndarray, turned: np.ndarray, deviations: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, scale and error bound (for a query of length 1) of each vector."""
    length = np.linalg.norm(vectors, axis=1)
    rotated = (vectors / length[:, None]) @ turned.T
    width = rotated.shape[1]
    kept = np.abs(rotated).sum(axis=1) / math.sqrt(width)  # product of a vector with its own code
    spread = np.sqrt(np.maximum(1 - kept ** 2, 0) / (width - 1)) / kept
    return np.packbits(rotated > 0, axis=1), length / kept / math.sqrt(width), deviations * length * spread + 1e-5 * length


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", bits: int = 256,
                deviations: float = 1.9, seed: int = 1) -> DataFrame:
    """Rows (id, vector, size, code, scale, error), one for each usable row.

    Vectors that are null, empty, all zero, or hold null or non-finite components
    are left out.  ``deviations`` sets the error bound: larger ones find more of
    the true neighbours and compute more exact products.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    source = source.where(_is_usable(F.col("vector"))).withColumn("size", F.size("vector"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = {}
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                if size not in turned:
                    turned[size] = rotation(size, bits, seed)
                code, scale, error = encode(_matrix(rows.column(1), size), turned[size], deviations)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(scale), pa.array(error)],
                    ["id", "vector", "size", "code", "scale", "error"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(coded, f"id {kind}, vector array<double>, size int, code binary, scale double, error double")


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray,
                     scale: np.ndarray, error: np.ndarray, turned: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(query ids, ids, inner products) of the ``k`` nearest of one block, some queries at a time."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    for start in range(0, len(queries), ROWS):
        part, names = queries[start:start + ROWS], query_ids[start:start + ROWS]
        guess = ((part @ turned.T).astype(np.float32) @ signs.T) * scale
        own = names[:, None] == ids
        guess[own] = -np.inf
        at_least = np.full(len(part), -np.inf)
        if len(ids) > k:  # exact products of the likeliest ones tell what the others must reach
            likely = np.argpartition(-guess, k - 1, axis=1)[:, :k]
            exact = np.einsum("qd,qkd->qk", part, vectors[likely])
            at_least = np.where(np.take_along_axis(own, likely, 1), -np.inf, exact).min(axis=1)
        guess += error * np.linalg.norm(part, axis=1)[:, None]
        row, column = np.nonzero((guess >= at_least[:, None]) & ~own)
        score = np.einsum("nd,nd->n", part[row], vectors[column])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield names[row[first]], ids[column[first]], score[first]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            bits: int = 256, deviations: float = 1.9, seed: int = 1) -> DataFrame:
    """Rows (query_id, rank, id, score): the ``k`` rows of ``vectors`` with the
    largest inner product for every row of ``queries``, nearest first.

    Scores are exact; rows that the error bound rules out may rarely be missed.
    A query never finds a row with its own id.  Equal scores go to the smaller id,
    and repeated rows count once; an id with several vectors counts with its best
    pair.  Vectors of another length than the query's, and those that
    :func:`build_index` leaves out, are neither found nor searched for; a query
    with fewer than ``k`` candidates gets them all.  Ids are whole numbers and never
    null; other columns are not read.

    Of equal vectors only the ``k + 1`` smallest ids can be among the nearest, so
    only these are compared.  Index and queries meet in blocks of bounded size.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    index = build_index(vectors.select(id_col, vector_col).where(F.col(id_col).isNotNull()).distinct(), id_col, vector_col,
                        bits, deviations, seed)
    index = stage(index.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "codes")
    asked = queries.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).distinct()
    asked = asked.where(F.col("id").isNotNull() & _is_usable(F.col("vector"))).withColumn("size", F.size("vector"))
    parts, turns = (max(1, math.ceil(table.count() / rows)) for table, rows in ((index, INDEX_BLOCK), (asked, QUERY_BLOCK)))

    def in_blocks(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return table.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))})

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            size = left.column("size")[0].as_py()
            code = np.frombuffer(b"".join(left.column("code").to_pylist()), np.uint8).reshape(left.num_rows, -1)
            found = list(nearest_in_block(
                right.column("id").to_numpy(), _matrix(right.column("vector"), size), left.column("id").to_numpy(),
                _matrix(left.column("vector"), size), code, left.column("scale").to_numpy().astype(np.float32),
                left.column("error").to_numpy().astype(np.float32), rotation(size, bits, seed), k))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table({"query_id": columns[0].astype(np.int64), "id": columns[1].astype(np.int64), "score": columns[2]})

    pair = ["index_block", "query_block", "size"]
    found = (in_blocks(index, "index_block", parts, "query_block", turns).groupBy(*pair)
             .cogroup(in_blocks(asked, "query_block", turns, "index_block", parts).groupBy(*pair))
             .applyInArrow(search, "query_id bigint, id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
