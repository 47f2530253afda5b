"""Only rows that can have a partner are brought together; the others stay where they are."""

from __future__ import annotations

import datetime as dt

import pytest

from natalstar.operators import quality as Q
from natalstar.sources.tables import STAGING_SCHEMA


@pytest.fixture()
def staging(spark):
    """Lines made up for the test: 50 files of 70 lines, one line of f7 three times, one cell also in another file."""
    def line(file, no, state):
        row = {"source_file": f"f{file}", "line_no": no, "received_at": dt.datetime(2020, 1, 1 + file % 28), "state": state, "year": 2019,
               "gender": "F", "mother_education_level": "None", "births": no}
        return tuple(row.get(c) for c in STAGING_SCHEMA.names)

    lines = [line(f, n, f"S{f}-{n}") for f in range(50) for n in range(1, 71)]
    return spark.createDataFrame([*lines, line(7, 65, "S7-65"), line(7, 65, "S7-65"), line(8, 71, "S9-3")], STAGING_SCHEMA).cache()


@pytest.fixture()
def together(monkeypatch):
    """Numbers of rows that were brought together by their keys."""
    counts, gathered = [], Q.gathered
    monkeypatch.setattr(Q, "gathered", lambda rows, keys: counts.append((keys, rows.count())) or gathered(rows, keys))
    return counts


def test_distinct_lines(staging, together):
    lines = Q.distinct_lines(staging)
    assert lines.count() == lines.select(*Q.LINE).distinct().count() == 3501
    assert together == [(Q.LINE, 72)]


def test_duplicated_lines(staging, together):
    assert [tuple(r) for r in Q.duplicated_lines(staging).collect()] == [("f7", 1, 2)]
    assert together == [(Q.LINE, 72)]


def test_revisions(staging, together):
    assert [(r.state, r.deliveries, r.first_births, r.latest_births) for r in Q.revisions(staging).collect()] == [("S9-3", 2, 71, 3)]
    assert together[-1] == (Q.CELL, 2)
