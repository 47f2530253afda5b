"""Near-duplicate vectors by a pigeonhole join on subspaces.

Unit vectors with a cosine of at least ``c`` are at most ``2 - 2c`` apart, as squared
distance. After a random rotation the dimensions are cut into blocks, and each block gets
a share of that budget in proportion to its dimensions. A near pair keeps within the
share in at least one block, or the sum would exceed the budget. So each block has a range
join of its own: vectors are sorted along the block's first dimension, and compared by matrix
products with those within reach. Pairs whose distance in the block is within the share have
their cosine verified in double precision. A pair counts in the first block that finds it.

The vectors of a label are dealt into tiles that fit a task, and a task joins two tiles in
all blocks. A step joins every tile with one other, so it shuffles each vector twice at most,
and its shuffle files are gone before the next step. Tasks return a row per vector, with its
number of links and a node it is connected to, and never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstar.llm.components import connected_components
from natalstar.llm.storage import saved

BLOCKS = 8
#: Vectors, and components of vectors, that one task may hold on either side.
TILE_ROWS = 32768
TILE_VALUES = 2**21
#: Rows compared at a time, and the most that they are compared with.
ROWS_AT_ONCE, OTHERS_AT_ONCE = 256, 16384
#: Added to distances so that rounding errors lose no pair before it is verified.
SLACK = 1e-6
#: The same for squared distances from products in single precision.
SINGLE_SLACK = 1e-5


def _rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def _shares(dims: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """First dimension of every block, and its share of the squared distance."""
    starts = np.unique(np.linspace(0, dims, min(BLOCKS, dims), endpoint=False).astype(int))
    return starts, (2 - 2 * cosine) * np.diff(starts, append=dims) / dims + SLACK


def _units(vectors: np.ndarray) -> np.ndarray:
    values = vectors.astype(np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _turned(vectors: np.ndarray) -> np.ndarray:
    """Rotated unit vectors in single precision."""
    turned, rotation = np.empty(vectors.shape, dtype=np.float32), _rotation(vectors.shape[1])
    for lo in range(0, len(vectors), OTHERS_AT_ONCE):
        turned[lo : lo + OTHERS_AT_ONCE] = _units(vectors[lo : lo + OTHERS_AT_ONCE]) @ rotation
    return turned


def _within(part: np.ndarray, a: np.ndarray, b: np.ndarray, share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, one of ``a`` and one of ``b``, whose squared distance in ``part`` may be within ``share``.

    If ``a`` is ``b``, every pair comes once.
    """
    once, reach = a is b, np.sqrt(share) + SINGLE_SLACK
    a, b = a[np.argsort(part[a, 0], kind="stable")], b[np.argsort(part[b, 0], kind="stable")]
    square, one = (part**2).sum(axis=1, keepdims=True), np.ones((len(part), 1), dtype=np.float32)
    # The product of such rows is their squared distance.
    left, right = np.hstack([-2 * part, square, one])[a], np.hstack([part, one, square])[b]
    x, y = part[a, 0], part[b, 0]
    for lo in range(0, len(a), ROWS_AT_ONCE):
        some = left[lo : lo + ROWS_AT_ONCE]
        first = lo if once else np.searchsorted(y, x[lo] - reach)
        last = np.searchsorted(y, x[lo + len(some) - 1] + reach, side="right")
        for start in range(first, last, OTHERS_AT_ONCE):
            i, j = np.nonzero(some @ right[start : min(start + OTHERS_AT_ONCE, last)].T <= share + SINGLE_SLACK)
            i, j = i + lo, j + start
            if once:
                i, j = i[i < j], j[i < j]
            for cut in range(0, len(i), 50_000):
                yield a[i[cut : cut + 50_000]], b[j[cut : cut + 50_000]]


def _link(cosine: float):
    """Links between two tiles, or within one, as counts and a spanning forest."""

    def of_tiles(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = np.flatnonzero(rows["first"]), np.flatnonzero(~rows["first"])
        if rows["step"].iat[0] == 0:
            b = a
        links, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        vectors, copies, ids = np.stack(rows["embedding"]), rows["copies"].to_numpy(), rows["id"].to_numpy()
        turned = _turned(vectors)
        starts, shares = _shares(vectors.shape[1], cosine)
        for block, part in enumerate(np.split(turned, starts[1:], axis=1)):
            for i, j in _within(part, a, b, shares[block]):
                distances = np.add.reduceat((turned[i].astype(np.float64) - turned[j]) ** 2, starts, axis=1)
                mine = (np.argmax(distances <= shares, axis=1) == block) & (distances[:, block] <= shares[block])
                i, j = i[mine], j[mine]
                near = np.einsum("ij,ij->i", _units(vectors[i]), _units(vectors[j])) >= cosine
                i, j = i[near], j[near]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                root = _merge(root, i, j)
        seen = links > 0
        return pd.DataFrame({"id": ids[seen], "links": links[seen], "root": ids[root[seen]]})

    return of_tiles


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, which names the lowest node connected to each, after linking ``i`` with ``j``."""
    while (apart := root[i] != root[j]).any():
        a, b = root[i[apart]], root[j[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _step_links(classes: DataFrame, tiles: DataFrame, step: int, cosine: float) -> DataFrame:
    """Links between every tile and the one ``step`` further on, in a ring of the tiles of a label."""
    # Half-way round, tiles meet in both directions: once is enough.
    dealt = classes.join(F.broadcast(tiles.where(F.col("tiles") >= 2 * step)), ["label", "dims"]).withColumn(
        "tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    before = F.pmod(F.col("tile") - step, F.col("tiles"))
    firsts = F.col("tile") if step == 0 else F.when((F.col("tiles") > 2 * step) | (F.col("tile") < step), F.col("tile"))
    seconds = F.when((F.lit(step) > 0) & ((F.col("tiles") > 2 * step) | (before < step)), before)
    sides = F.explode(F.array(F.struct(F.lit(True).alias("first"), firsts.alias("pair")), F.struct(F.lit(False).alias("first"), seconds.alias("pair"))))
    rows = dealt.withColumn("side", sides).where("side.pair IS NOT NULL").select(
        "label", "dims", "side.pair", "side.first", F.lit(step).alias("step"), "id", "copies", "embedding")
    return rows.groupBy("label", "dims", "pair").applyInPandas(_link(cosine), "id long, links long, root long")


def near_duplicates(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Groups of near-duplicate ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors are linked if their labels and lengths are equal and their cosine is at
    least ``cosine``. Vectors without a label, that are NULL or zero, or hold a NULL or
    non-finite component link with nothing. Returns one row per row: ``vec_id``,
    ``n_links`` (other vectors linked directly) and ``component_id`` (smallest ``vec_id``
    that links lead to, its own included). Equal vectors are compared once.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), "embedding")
    rows = rows.withColumn("fine", F.coalesce(fine & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)))
    classes = saved(rows.where("fine").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    classes = classes.withColumn("dims", F.size("embedding"))
    size = F.greatest(F.count("*") / TILE_ROWS, F.sum("dims") / TILE_VALUES)
    tiles = saved(classes.groupBy("label", "dims").agg(F.ceil(size).cast("int").alias("tiles")), "vector-tiles")
    most = tiles.agg(F.max("tiles")).first()[0] or 0
    found = saved(_step_links(classes, tiles, 0, cosine), "vector-links")
    for step in range(1, most // 2 + 1):
        found = found.unionAll(saved(_step_links(classes, tiles, step, cosine), "vector-links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    placed = classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(roots, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    known = rows.where("fine").join(placed, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return known.unionAll(rows.where("NOT fine").select("vec_id", F.lit(0).cast("long"), "vec_id"))
