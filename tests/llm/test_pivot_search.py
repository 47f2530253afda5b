"""Exact search against products computed one by one; the vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from natalstar.llm.pivot_search import largest_products

SCHEMA = "vec_id long, embedding array<double>, rank string, score string, query_id int"


def brute(rows: list[tuple], every: int, k: int, scale: float) -> dict[int, list[tuple[int, int]]]:
    vectors = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = {}
    for i, q in vectors:
        if i % every == 0:
            best: dict[int, int] = {}
            for j, v in vectors:
                if j != i and len(v) == len(q):
                    best[j] = max(sum(a * b for a, b in zip(q, v)), best.get(j, -(2**63)))
            result[i] = sorted(best.items(), key=lambda s: (-s[1], s[0]))[:k]
    return {i: found for i, found in result.items() if found}


def search(spark, rows, every=5, k=5, scale=256.0):
    table = spark.createDataFrame([(i, v, "a", "b", 1) for i, v in rows], SCHEMA).repartition(3)
    result: dict = {}
    for r in largest_products(table, F.col("vec_id") % every == 0, k, scale).orderBy("query_id", "rank").collect():
        result.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(result[r["query_id"]])
    return result


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_products_in_clusters_and_without(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + spread * rng.normal(size=16)).tolist()) for i in range(1500)]
    assert search(spark, rows) == brute(rows, 5, 5, 256.0)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [1.0, 2.0]), (7, [0.0, 0.0]), (8, [-1.0, -3.0]), (10, None), (11, [1.0, None]), (12, [nan, 1.0]),
            (13, [1.0, inf]), (15, [1.0]), (16, [3.0]), (20, []), (None, [9.0, 9.0]), (25, [1e7, -3e7]), (26, [2e7 + 1 / 256, 1e7]), (30, [1.0, 1.0, 1.0]), (-5, [0.001, -0.001])]
    assert search(spark, rows) == brute(rows, 5, 5, 256.0)
    repeated = [*rows, (5, [4.0, 4.0]), (6, [1.0, 2.0]), (6, [0.5, 2.0])]
    found = search(spark, repeated, every=7, k=3)
    assert found == brute(repeated, 7, 3, 256.0)


def test_no_vectors(spark):
    assert search(spark, []) == {}
