"""Audits of members and grains, and the rebuilt star, against plain-Python versions."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from folders import data_folder
from natalstar.plans import loading, quality
from sequential_load import sequential_load

KINDS = [("state", "state", "state_abbreviation"),
         ("education", "mother_education_level", "education_level_code")]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_folder(request.param)


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def trimmed(text):
    return None if text is None else text.rstrip(" ")


def arrival(row):
    """Arrival order, NULLs first."""
    return tuple((v is not None, v) for v in (row["received_at"], row["source_file"], row["line_no"]))


def first_codes(staging, name, code):
    """The first non-NULL code of every staged name."""
    found = {}
    for row in sorted(staging, key=arrival):
        if row[name] is not None and row[code] is not None:
            found.setdefault(trimmed(row[name]), trimmed(row[code]))
    return found


def stored_keys(folder, kind):
    """Stored members as (name, key)."""
    return [(trimmed(r[f"{kind}_name"]), r[f"{kind}_id"]) for r in rows(folder, f"{kind}_dim")]


def test_member_key_conflicts(spark, folder):
    staging, want = rows(folder, "birth_staging"), set()
    for kind, name, code in KINDS:
        stored, holders = stored_keys(folder, kind), defaultdict(set)
        for label, key in stored:
            holders[key].add(label)
        for label, key in first_codes(staging, name, code).items():
            if label not in dict(stored):
                holders[key].add(label)
        for key, names in holders.items():
            if len(names - {None}) > 1:
                labels = [label for label, k in stored if k == key and label is not None]
                want.add((kind, key, len(names - {None}), max(labels, default=None)))
    assert {tuple(r) for r in quality.check_member_key_conflicts(spark, folder).collect()} == want


def test_grain_duplicates(spark, folder):
    staging = {(r["source_file"], r["line_no"]): r for r in rows(folder, "birth_staging")}.values()
    keys = {}
    for kind, name, code in KINDS:
        keys[kind] = first_codes(staging, name, code)
        for label, key in sorted(stored_keys(folder, kind), key=str, reverse=True):
            if label is not None:
                keys[kind][label] = key
    stored = Counter((r["state_id"], r["education_id"], r["year"], r["gender"]) for r in rows(folder, "birth_fact"))
    staged = Counter((keys["state"].get(trimmed(r["state"])), keys["education"].get(trimmed(r["mother_education_level"])),
                      r["year"], r["gender"]) for r in staging)
    want = {(*g, stored[g], 0 if None in g else staged[g]) for g in {*stored, *staged}}
    want = {w for w in want if w[-1] + w[-2] > 1}
    assert want and {tuple(r) for r in quality.check_grain_duplicates(spark, folder).collect()} == want


def test_name_variants(spark, folder):
    staged = Counter(trimmed(r["state"]) for r in rows(folder, "birth_staging") if r["state"] is not None)
    stored = {name for name, _ in stored_keys(folder, "state") if name is not None}
    folds = defaultdict(set)
    for name in {*staged, *stored}:
        folds[re.sub(" +", " ", unicodedata.normalize("NFC", name).casefold().lstrip(" "))].add(name)
    want = {(fold, n, staged[n], n in stored) for fold, names in folds.items() if len(names) > 1 for n in names}
    assert {tuple(r) for r in quality.name_variant_collisions(spark, folder).collect()} == want


def test_rebuilt_star_decides_like_a_sequential_load(spark, small):
    want = sequential_load(rows(small, "birth_staging"), [], [], [], years=set(), members=None)
    assert {r.source_file: r.accepted for r in loading.staging_rebuild_load(spark, small).collect()} == want
