"""The corpus pipeline on small tables built here; texts, labels and benchmark items are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, source string, size long, copies int, quality_score string, component_id int"
PICK = random.Random(11)
WORDS = ["".join(PICK.choice("abcdefgiklmnoprstu") for _ in range(PICK.randrange(3, 9))) for _ in range(600)]
ITEM = "Which " + " ".join(PICK.sample(WORDS, 20)) + "? It is " + " ".join(PICK.sample(WORDS, 6)) + "."


def prose(n: int) -> str:
    return " ".join(" ".join(PICK.choices(WORDS, k=9)).capitalize() + "." for _ in range(n))


def row(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, ["a", "b", None][(doc_id or 0) % 3], 1, 2, "x", 3


GOOD = [row(i, prose(8)) for i in range(60)]
JUNK = [row(i, " ".join(["$$$ >>> 0000 ||| ###"] * 20)) for i in range(100, 160)]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = os.path.join(scratch, "pipeline-tables")
    labels = [(r[0], int(r in GOOD), 0) for r in GOOD + JUNK]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, "Why?"), (3, None), (None, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df) -> list:
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i or 0))


def test_stages_keep_what_they_should(spark, folder):
    quality, copies, leaks, mix, tokens = (stage for _, stage in STAGES)
    docs = spark.createDataFrame(GOOD + JUNK, SCHEMA)
    good = quality(spark, docs, folder)
    assert ids(good) == list(range(60)) and good.columns == docs.columns

    some = [row(1, GOOD[0][1]), row(2, GOOD[0][1]), row(3, GOOD[3][1]), row(3, GOOD[3][1]), row(4, GOOD[4][1])]
    one = copies(spark, spark.createDataFrame(some, SCHEMA), folder)
    assert ids(one) == [1, 3, 4] and one.columns == docs.columns

    some = [row(1, f"{GOOD[0][1]} {ITEM}"), row(2, f"Why? {GOOD[1][1]}"), row(3, None), row(None, GOOD[2][1]), row(2, f"Why? {GOOD[1][1]}")]
    clean = leaks(spark, spark.createDataFrame(some, SCHEMA), folder)
    assert ids(clean) == [2, 2, 3, None] and clean.columns == docs.columns

    mixed = mix(spark, spark.createDataFrame(GOOD, SCHEMA), folder)
    assert set(ids(mixed)) <= set(range(60)) and mixed.columns == docs.columns
    assert 0.5 * 60 < mixed.count() < 2 * 60

    placed = tokens(spark, spark.createDataFrame([*GOOD[:3], GOOD[1], row(9, None)], SCHEMA), folder).orderBy("start").collect()
    assert [r["doc_id"] for r in placed] == [0, 1, 1, 2, 9]
    assert [r["start"] for r in placed] == [sum(r["n_tokens"] for r in placed[:i]) for i in range(5)]


def test_stages_take_empty_tables(spark, folder):
    nothing = spark.createDataFrame([], SCHEMA)
    for name, stage in STAGES:
        assert stage(spark, nothing, folder).count() == 0, name


def test_whole_run(spark, folder):
    copies, leak, short = row(200, GOOD[5][1]), row(201, f"{prose(4)} {ITEM} {prose(4)}"), row(202, "Why? " + prose(8))
    spark.createDataFrame([*GOOD, *JUNK, copies, leak, short], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    kept = set(ids(corpus_pipeline.run(spark, folder)))
    assert kept <= {*range(60), 202} and len(kept) > 30
