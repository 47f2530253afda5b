"""Inbox files: line breaks in quoted fields, reading in splits, stored stars and broken rules."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from folders import data_folder
from natalstar.plans import loading
from natalstar.sources.tables import read_table
from sequential_load import WIDTHS, sequential_load

# Made-up files; the quotes of some stay open over several lines.
FILES = {
    "a": ["header", 'Te"xas', 'x"', '"one', "", " ", 'two"\r', "plain", "  ", '"a""b', '""', 'c"', "end"],
    "b": ['head "er', 'still" header', '"x"', '"never closed', "lost", 'a""b', "lost too"],
    "c": ["header"] + ['"', "in", '"'] * 9,
}


def expected_records(lines: list[str]) -> list[tuple[int, str, int, bool]]:
    out, start, text = [], 1, None
    for number, line in enumerate(lines, 1):
        text, start = (line, number) if text is None else (f"{text}\n{line}", start)
        if text.count('"') % 2 == 0:
            out.append((start, text, number - start + 1, False))
            text = None
    return out + ([(start, lines[start - 1], 1, True)] if text is not None else [])


def write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines) + "\n")


def expected_reasons(folder: str) -> set[tuple[str, str]]:
    """Rules broken by each rejected file, walking the files in order with the star in plain sets."""
    def arrow(name):
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()

    staged, dims = arrow("birth_staging"), {"state": arrow("state_dim"), "education": arrow("education_dim")}
    grains = {(r["state_id"], r["education_id"], r["year"], r["gender"]) for r in arrow("birth_fact")}
    pairs = {k: [(r[f"{k}_id"], r[f"{k}_name"]) for r in d] for k, d in dims.items()}
    accepted = sequential_load(staged, pairs["state"], pairs["education"], list(grains), years={r["year"] for r in arrow("year_dim")})
    keys = {k: {name.rstrip(" "): key for key, name in sorted(p, reverse=True) if name is not None} for k, p in pairs.items()}
    used = {k: {key for key, _ in p} for k, p in pairs.items()}
    files: dict = {}
    for r in staged:
        files.setdefault((r["received_at"], r["source_file"]), {})[r["line_no"]] = r
    columns = {"state": ("state", "state_abbreviation"), "education": ("mother_education_level", "education_level_code")}
    found = set()
    for (_, file), lines in sorted(files.items()):
        broken, fresh = set(), {}
        for _, r in sorted(lines.items()):
            if None in (r["state"], r["year"], r["gender"], r["mother_education_level"]):
                broken.add("null_key")
            if any(r[c] is not None and len(r[c].rstrip(" ")) > w for c, w in WIDTHS.items()):
                broken.add("too_long")
            if any(x is not None and x - x != 0 for x in (r["mother_average_age"], r["average_birth_weight"])):
                broken.add("non_finite")
            for kind, (name, code) in columns.items():
                if r[name] is not None and r[name].rstrip(" ") not in keys[kind]:
                    fresh.setdefault((kind, r[name].rstrip(" ")), None if r[code] is None else r[code].rstrip(" "))
        claims = Counter((kind, code) for (kind, _), code in fresh.items())
        local = {(kind, name): key for kind in keys for name, key in keys[kind].items()} if fresh else None
        for (kind, name), code in fresh.items():
            if code is None:
                broken.add("new_name_without_code")
            elif code in used[kind] or claims[kind, code] > 1:
                broken.add("code_in_use")
                code = None
            local[kind, name] = code
        seen = Counter()
        for r in lines.values():
            key = [None if r[n] is None else (local[k, r[n].rstrip(" ")] if local else keys[k][r[n].rstrip(" ")]) for k, (n, _) in columns.items()]
            if None not in (grain := (*key, r["year"], r["gender"])):
                seen[grain] += 1
        broken |= {"repeated_grain"} if any(n > 1 for n in seen.values()) else set()
        broken |= {"grain_exists"} if seen.keys() & grains else set()
        if accepted[file]:
            assert not broken
            grains |= seen.keys()
            for (kind, name), code in fresh.items():
                keys[kind][name] = code
                used[kind].add(code)
        else:
            found |= {(file, rule) for rule in broken}
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reasons_equal_a_sequential_walk(spark, name):
    folder = data_folder(name)
    got = loading.load_verdict_reasons(spark, folder).collect()
    assert {tuple(r) for r in got} == expected_reasons(folder)
    assert len(got) == len(set(got))


def test_loads_keep_no_rows_in_memory(spark, scratch, small):
    from natalstar.plans.loading import csv_file_load, wrapped_file_load

    spark.catalog.clearCache()
    for job in (csv_file_load, wrapped_file_load):
        assert job(spark, small).count()
        assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
