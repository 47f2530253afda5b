"""Audits of a stored star: what they find, and that years without changes are not read again. The facts are made up."""

from __future__ import annotations

import glob
import os

import pytest

from natalstar.operators.star_audit import audit
from natalstar.sources.star_store import LINE_SCHEMA, MEMBER_SCHEMA, VERDICT_SCHEMA, StarStore
from natalstar.sources.tables import EDUCATION_DIM_SCHEMA, STATE_DIM_SCHEMA, YEAR_DIM_SCHEMA


def commit(store: StarStore, facts: list[tuple], states=(), years=(), education=()) -> str:
    """Store a load of (state_id, education_id, year, gender) facts and of members."""
    def table(rows, schema):
        return store.spark.createDataFrame(list(rows), schema)

    lines = [("a.csv", i, *grain, 10 * i, 30.5, 3300.0) for i, grain in enumerate(facts)]
    return store.commit(table([], VERDICT_SCHEMA), table(states, STATE_DIM_SCHEMA), table(years, YEAR_DIM_SCHEMA),
                        table(education, EDUCATION_DIM_SCHEMA), table(lines, LINE_SCHEMA), table([], MEMBER_SCHEMA))


def found(store: StarStore) -> set[tuple]:
    rows = [tuple(r) for r in audit(store).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def spoil(store: StarStore, year: int) -> None:
    """Make the stored facts of ``year`` unreadable."""
    files = glob.glob(os.path.join(store.root, "birth_fact", "load=*", f"year={year}", "*.parquet"))
    assert files
    for file in files:
        with open(file, "wb") as out:
            out.write(b"not a table")


def test_audit_reads_changed_years_only(spark, scratch):
    store = StarStore(spark, os.path.join(scratch, "audited-star"))
    assert found(store) == set()
    commit(store, [("AK", "1", 2000, "F"), ("AK", "1", 2000, "F"), ("AL", "1", 2001, "F"), ("ZZ", "1", 2001, None)],
           [("AK", "Alaska"), ("AL", "Alabama")], [(2000, True), (2001, False)], [("1", "None"), ("1", "Some")])
    first = {("grain repeated", 2000, "AK", "1", "F", 2), ("state_id without member", 2001, "ZZ", None, None, 1),
             ("gender missing", 2001, None, None, None, 1), ("education_id of several members", None, None, "1", None, 2)}
    assert found(store) == first

    # The new load repeats a grain of 2001 and brings the missing member.
    commit(store, [("AL", "1", 2001, "F"), ("AL", "1", 2002, "female")], [("ZZ", "Elsewhere")])
    store.merge_loads()
    spoil(store, 2000)
    second = first - {("state_id without member", 2001, "ZZ", None, None, 1)} | {
        ("grain repeated", 2001, "AL", "1", "F", 2), ("year without member", 2002, None, None, None, 1),
        ("gender too long", 2002, None, None, "female", 1)}
    assert found(store) == second

    spoil(store, 2001)
    assert found(store) == second
    commit(store, [("AK", "1", 2001, "F")])
    with pytest.raises(Exception, match="year=2001"):
        audit(store)


def test_stopped_audit_is_not_taken_up(spark, scratch, monkeypatch):
    from natalstar.operators import star_audit

    store = StarStore(spark, os.path.join(scratch, "stopped-audit"))
    commit(store, [("AK", "1", 2000, "F")] * 3, [("AK", "Alaska")], [(2000, True)], [("1", "None")])

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(star_audit, "write_marker", stop)
        with pytest.raises(OSError, match="stopped"):
            audit(store)
    assert found(store) == {("grain repeated", 2000, "AK", "1", "F", 3)}
