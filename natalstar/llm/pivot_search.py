"""The vectors with the largest inner products with each query, exact, by a table of pivot distances.

A few rows far from each other are the pivots. Every vector's distances to all pivots are
computed once and stored with it. By the triangle inequality, a query and a vector are at
least as far apart as their distances to any pivot differ, so the largest difference is a
lower bound of their distance, and with their lengths an upper bound of their product.
Vectors are evaluated in the order of these bounds, until the next bound is below the
smallest product that still counts.

Queries and vectors are packed into blocks, and every block of queries meets every block of
vectors. Tasks carry the best of one block over to the next and return those alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalstar.llm.storage import saved

PIVOTS = 32
#: Rows that the pivots are chosen from: those whose ids have the lowest hashes.
PIVOT_SAMPLE = 512
BLOCK_ROWS = 2048
#: Vectors evaluated at a time, in the order of their bounds.
STEP = 512
#: Rounding errors of distances, as a part of the lengths involved.
SLACK = 1e-6

_BLOCK = "dims int, ids binary, vectors binary, distances binary"


def _choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` distinct rows, each as far as possible from those before."""
    chosen, apart = [0], ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < PIVOTS and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def _pack(pivots: dict[int, np.ndarray], scale: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of (id, embedding) as blocks of vectors of one length, with their distances to the pivots."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
            values, starts = batch.column(1).flatten().to_numpy(), np.cumsum(sizes) - sizes
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                for at in range(0, len(rows), BLOCK_ROWS):
                    some = rows[at : at + BLOCK_ROWS]
                    x = np.floor(scale * values[starts[some][:, None] + np.arange(dims)])
                    p = pivots.get(dims, np.empty((0, dims)))
                    squares = _squares(p)[:, None] + _squares(x) - 2 * p @ x.T
                    block = {"dims": dims, "ids": ids[some].tobytes(), "vectors": x.tobytes(),
                             "distances": np.sqrt(np.maximum(squares, 0)).astype(np.float32).tobytes()}
                    yield pa.RecordBatch.from_pylist([block], schema=pa.schema(
                        [("dims", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("distances", pa.binary())]))

    return of_batches


class _Block:
    def __init__(self, dims: int, ids: bytes, vectors: bytes, distances: bytes) -> None:
        self.dims, self.key = dims, ids
        self.ids = np.frombuffer(ids, dtype=np.int64)
        self.x = np.frombuffer(vectors, dtype=np.float64).reshape(len(self.ids), dims)
        self.distances = np.frombuffer(distances, dtype=np.float32).reshape(-1, len(self.ids))
        self.squares = _squares(self.x)
        self.distinct = len(np.unique(self.ids)) == len(self.ids)


def _bounds(queries: _Block, block: _Block) -> np.ndarray:
    """Upper bounds of the products of each query with each vector."""
    apart = np.zeros((len(queries.ids), len(block.ids)), dtype=np.float32)
    for q, x in zip(queries.distances, block.distances):
        difference = q[:, None] - x
        np.maximum(apart, np.abs(difference, out=difference), out=apart)
    # A distance to a pivot is at most the sum of the two lengths, which its rounding error follows.
    longest = max(np.sqrt(b.squares.max()) + b.distances.max(initial=0) for b in (queries, block))
    apart = np.maximum(apart - SLACK * 4 * longest, 0, dtype=np.float64)
    squares = queries.squares[:, None] + block.squares
    return (squares * (1 + SLACK) - apart**2) / 2


def _products(x: np.ndarray, q: np.ndarray, largest: float) -> np.ndarray:
    """Exact products: in floating point where all sums keep below 2^53, else with Python's integers."""
    if largest < 2**53:
        return x @ q
    return np.array([[int(v) for v in row] for row in x], dtype=object).reshape(x.shape) @ np.array([int(v) for v in q], dtype=object)


def _search(best: list[dict[int, int]], queries: _Block, block: _Block, k: int) -> None:
    """Add to ``best``, products by id for every query, what ``block`` has among the ``k`` largest."""
    bounds = _bounds(queries, block)
    for n, (found, own, q) in enumerate(zip(best, queries.ids, queries.x)):
        order = np.argsort(-bounds[n])
        largest = np.sqrt(queries.squares[n] * block.squares.max())
        for at in range(0, len(order), STEP):
            least = min(found.values()) if len(found) == k else -np.inf
            some = order[at : at + STEP]
            if bounds[n, some[0]] < least:
                break
            products = _products(block.x[some], q, largest)
            good = np.flatnonzero(products >= least)
            if len(good) > 4 * k and block.distinct and largest < 2**53:
                good = np.flatnonzero(products >= max(least, np.partition(products, -2 * k)[-2 * k]))
            for i, product in zip(block.ids[some[good]].tolist(), products[good].tolist()):
                if i != own:
                    found[i] = max(int(product), found.get(i, int(product)))
            if len(found) > k:
                kept = sorted(found.items(), key=lambda f: (-f[1], f[0]))[:k]
                found.clear()
                found.update(kept)


def _find(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    limit = 2**63 - 1

    def of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, bytes], list[dict[int, int]]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block, queries = (_Block(*(batch.column(i)[row].as_py() for i in range(at, at + 4))) for at in (0, 4))
                if block.dims == queries.dims:
                    found = best.setdefault((queries.dims, queries.key), [{} for _ in queries.ids])
                    _search(found, queries, block, k)
        for (_, key), found in best.items():
            rows = [(q, i, max(-limit - 1, min(limit, s))) for q, f in zip(np.frombuffer(key, dtype=np.int64).tolist(), found) for i, s in f.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["query_id", "vec_id", "score"])

    return of_pairs


def largest_products(vectors: DataFrame, is_query: Column, k: int, scale: float = 1) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) with the largest inner products with each query.

    Queries are the rows where ``is_query`` holds; a query never finds itself. Components
    count as ``floor(scale * x)``, and products are exact integers, cut to the range of a long.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, equal scores in the order of
    ``vec_id``. Queries with fewer than ``k`` others return them all. Rows without an id, and
    vectors that are NULL or hold a NULL or non-finite component (also once scaled), take no
    part. Vectors of different lengths aren't compared. Rows that share an id count as one, with
    the largest of their products.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x * F.lit(float(scale))) < float("inf")) & ~F.isnan(x))
    rows = vectors.where(F.col("vec_id").isNotNull() & fine).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    sample: dict[int, list] = {}
    for row in rows.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).select("embedding").toLocalIterator():
        sample.setdefault(len(row[0]), []).append(row[0])
    pivots = {dims: _choose_pivots(np.floor(scale * np.array(some))) for dims, some in sample.items() if dims}
    pack = _pack(pivots, scale)
    blocks = saved(rows.select("vec_id", "embedding").mapInArrow(pack, _BLOCK), "vector-blocks")
    asked = rows.where("asked").select("vec_id", "embedding")
    asked = asked.repartition(1 + asked.count() // BLOCK_ROWS)
    queries = saved(asked.mapInArrow(pack, _BLOCK), "query-blocks")
    # Blocks meet as they are read, neither side is copied for the other.
    found = blocks.crossJoin(queries.toDF(*(f"query_{c}" for c in queries.columns))).mapInArrow(_find(k), "query_id long, vec_id long, score long")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
