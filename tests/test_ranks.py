"""Ranks over ranges against sorted lists; the totals are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from natalstar.operators.ranks import ranked_within


def test_one_large_group_spans_many_tasks(spark):
    pick = random.Random(3)
    rows = [(pick.choice([2000] * 30 + [1999, None]), pick.choice([None, 5, pick.randrange(10**6)]), f"area {i}") for i in range(20_000)]
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        totals = spark.createDataFrame(rows, "year int, births long, area string")
        found = ranked_within(totals, "year", F.col("births").desc(), F.col("area").asc())
        got = {(r.year, r.area): (r.position, r.size) for r in found.collect()}
    finally:
        spark.conf.set(size, before)
    for year in (2000, 1999, None):
        order = sorted((b is None, -(b or 0), a) for y, b, a in rows if y == year)
        for place, (*_, area) in enumerate(order, 1):
            assert got.pop((year, area)) == (place, len(order))
    assert not got


def test_nothing_to_rank(spark):
    assert ranked_within(spark.createDataFrame([], "year int, births long"), "year", F.col("births")).isEmpty()
