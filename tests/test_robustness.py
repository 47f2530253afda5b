"""Inputs beyond the samples: long fields, flat series, and streams in several files.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from natalstar.operators import analytics
from natalstar.sources.star_store import StarStore
from natalstar.sources.tables import STAGING_SCHEMA, Star
from natalstar.streaming import jobs


def test_lines_through_flat_series(spark):
    schema = "state_id string, education_id string, year int, gender string, births int, age double, weight double"
    rows = [("flat", "1", y, "M", 5, 30.0, 3000.0) for y in range(2000, 2004)] + [("up", "1", y, "M", y, 30.0, 3000.0) for y in range(2000, 2004)]
    facts = spark.createDataFrame(rows, schema)
    found = {r.state_id: r for r in analytics.trend_fit(facts).collect()}
    assert found["flat"].slope == 0 and found["flat"].r2 is None
    assert found["up"].slope == pytest.approx(1) and found["up"].r2 == pytest.approx(1)
    assert analytics.weight_age_fit(facts).first().slope is None


def staged(file, line, day, state, births=5, code="ZQ"):
    return (file, line, dt.datetime(2006, 1, day), state, code, 2001, "M" if line % 2 else "F", "level", "77", births, 30.0, 3200.0)


BATCHES = [
    [staged("b", 2, 3, "New Area"), staged("n", 2, 3, None)],
    [staged("b", 3, 3, "New Area"), staged("n", 3, 3, None)],
    [staged("a", 2, 1, "New Area"), staged("c", 2, 5, "Other", code="ZR")],
]


@pytest.fixture()
def arriving(spark, tmp_path):
    """One input file per batch, the oldest delivery last."""
    for i, rows in enumerate(BATCHES):
        path = str(tmp_path / f"part{i}")
        spark.createDataFrame(rows, STAGING_SCHEMA).coalesce(1).write.parquet(path)
        part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        (tmp_path / "in").mkdir(exist_ok=True)
        target = tmp_path / "in" / f"{i}.parquet"
        target.write_bytes((tmp_path / f"part{i}" / part).read_bytes())
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return jobs.StreamSource(str(tmp_path / "in"), files_per_batch=1)


def test_counts_keep_rows_without_a_name(spark, arriving, tmp_path):
    found = {r.state: (r.files, r.rows) for r in jobs.monthly_rows_per_state(spark, arriving, str(tmp_path / "out")).collect()}
    assert found == {"New Area": (2, 3), None: (1, 2), "Other": (1, 1)}


def test_alerts_name_the_earliest_delivery(spark, arriving, small, tmp_path):
    known = spark.read.parquet(f"{small}/state_dim.parquet")
    found = {r.state_name: r.first_file for r in jobs.new_member_alerts(spark, arriving, known, str(tmp_path / "out")).collect()}
    assert found == {"New Area": "a", "Other": "c"}


def test_split_deliveries_load_whole(spark, arriving, small, tmp_path):
    store = StarStore(spark, str(tmp_path / "star"), Star.read(spark, small))
    jobs.staged_load(spark, arriving, store, str(tmp_path / "out"))
    assert {(r.source_file, r.data_rows) for r in store.verdicts().collect()} == {("a", 1), ("b", 2), ("c", 1), ("n", 2)}
