"""Merging committed loads: same star, fewer files, and one whole state for readers at any time."""

from __future__ import annotations

import os

import pytest

from natalstar.plans.loading import load_files, stored_report
from natalstar.sources import star_store
from natalstar.sources.star_store import StarStore
from natalstar.sources.tables import read_table


def contents(store: StarStore) -> list:
    star = store.star()
    tables = [star.state_dim, star.year_dim, star.education_dim, store.fact_lines(), store.new_members(), store.verdicts()]
    return [sorted(map(str, t.collect())) for t in tables]


def test_merged_loads_hold_the_same_star(spark, scratch, small, monkeypatch):
    root = os.path.join(scratch, "merged-star")
    staging, store = read_table(spark, small, "birth_staging"), StarStore(spark, root)
    for part in range(3):
        load_files(spark, staging.where(f"pmod(crc32(cast(source_file AS binary)), 3) = {part}"), store)
    before, files, report = contents(store), {r.year: r for r in store.fact_files().collect()}, stored_report(spark, root).collect()
    assert len(store.committed()) == 3
    reader = store.star().birth_fact

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(star_store, "write_marker", stop)
        with pytest.raises(OSError, match="stopped"):
            store.merge_loads()
    assert len(store.committed()) == 3 and contents(store) == before

    merged = store.merge_loads()
    assert store.committed() == [merged] and contents(store) == before
    assert sorted(map(str, stored_report(spark, root).collect())) == sorted(map(str, report))
    assert reader.count() == len(before[3])
    for r in store.fact_files().collect():
        old = files.pop(r.year)
        assert (r.loads, r.rows, r.births) == (1, old.rows, old.births)
        assert r.files < old.files if old.loads > 1 else r.files == old.files == 1
    assert not files and store.merge_loads() is None
    assert load_files(spark, staging, store).count() == len(before[5])
