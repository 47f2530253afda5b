"""The per-file load against a plain one-file-at-a-time loader, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from folders import data_folder
from natalstar.plans.loading import load_files
from natalstar.sources.star_store import StarStore
from natalstar.sources.tables import (
    EDUCATION_DIM_SCHEMA,
    FACT_SCHEMA,
    STAGING_SCHEMA,
    STATE_DIM_SCHEMA,
    YEAR_DIM_SCHEMA,
    Star,
    read_table,
)
from sequential_load import sequential_load


def expected_verdicts(folder: str, members: list | None = None) -> dict[str, bool]:
    def arrow(name):
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()

    return sequential_load(
        arrow("birth_staging"),
        [(r["state_id"], r["state_name"]) for r in arrow("state_dim")],
        [(r["education_id"], r["education_name"]) for r in arrow("education_dim")],
        [(r["state_id"], r["education_id"], r["year"], r["gender"]) for r in arrow("birth_fact")],
        years={r["year"] for r in arrow("year_dim")},
        members=members,
    )


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_new_members_equal_sequential_load(spark, name):
    from natalstar.plans.loading import staged_load_new_members

    folder = data_folder(name)
    want: list = []
    expected_verdicts(folder, want)
    got = {tuple(r) for r in staged_load_new_members(spark, folder).collect()}
    assert got == set(want)


T0 = dt.datetime(2020, 1, 1)


def staged(rows):
    """Staged rows from (file, line, minutes after T0, state, code, year, gender, level, level code,
    births, age, weight)."""
    out = []
    for f, line, minutes, *rest in rows:
        out.append((f, line, T0 + dt.timedelta(minutes=minutes), *rest))
    return out


def tiny_star(spark):
    return Star(
        spark.createDataFrame([("TX", "Texas"), ("AL", "Alabama")], STATE_DIM_SCHEMA),
        spark.createDataFrame([(2016, True)], YEAR_DIM_SCHEMA),
        spark.createDataFrame([("1", "Primary"), ("-9", "Unknown or Not Stated")],
                              EDUCATION_DIM_SCHEMA),
        spark.createDataFrame([("TX", "1", 2016, "F", 10, 30.0, 3000.0)], FACT_SCHEMA),
    )


# Invented deliveries, one file per case, judged in the order of their minutes.
CASES = [
    # name, rows, accepted
    ("repeat_of_stored_fact", [("TX", "TX", 2016, "F", "Primary", "1", 5, 30.0, 3000.0)], False),
    ("known_name_other_code", [("Texas", "ZZ", 2016, "M", "Primary", "1", 5, 30.0, 3000.0)], True),
    ("trailing_blanks_match", [("Texas   ", "TX", 2017, "M", "Primary", "1", 5, 30.0, 3000.0)],
     True),
    ("known_name_null_code", [("Alabama", None, 2016, "M", "Primary", "1", 5, 30.0, 3000.0)], True),
    ("new_name_code_in_use", [("texas", "TX", 2016, "M", "Primary", "1", 5, 30.0, 3000.0)], False),
    ("new_name_null_code", [("Utah", None, 2016, "M", "Primary", "1", 5, 30.0, 3000.0)], False),
    ("null_year", [("Texas", "TX", None, "M", "Primary", "1", 5, 30.0, 3000.0)], False),
    ("null_gender", [("Texas", "TX", 2016, None, "Primary", "1", 5, 30.0, 3000.0)], False),
    ("long_state", [("X" * 31, "XX", 2016, "M", "Primary", "1", 5, 30.0, 3000.0)], False),
    ("long_gender", [("Texas", "TX", 2016, "Male", "Primary", "1", 5, 30.0, 3000.0)], False),
    ("nan_age", [("Texas", "TX", 2018, "M", "Primary", "1", 5, float("nan"), 3000.0)], False),
    ("negative_births", [("Texas", "TX", 2019, "M", "Primary", "1", -5, 30.0, 3000.0)], True),
    ("same_cell_twice", [("Texas", "TX", 2020, "M", "Primary", "1", 5, 30.0, 3000.0),
                         ("Texas", "T2", 2020, "M", "Primary", "1", 6, 30.0, 3000.0)], False),
    ("two_new_names_one_code", [("Nevada", "NV", 2016, "M", "Primary", "1", 5, 30.0, 3000.0),
                                ("nevada", "NV", 2016, "F", "Primary", "1", 5, 30.0, 3000.0)],
     False),
    ("new_name_and_level", [("Ohio", "OH", 2021, "M", "Secondary", "3", 5, 30.0, 3000.0)], True),
    ("new_level_code_in_use", [("Ohio", "OH", 2022, "M", "secondary", "3", 5, 30.0, 3000.0)],
     False),
    ("later_known_name_keeps_key", [("Ohio", "O2", 2023, "M", "Secondary", "9", 5, 30.0, 3000.0)],
     True),
    ("repeat_of_loaded_fact", [("Ohio", "OH", 2021, "M", "Secondary", "3", 7, 30.0, 3000.0)],
     False),
]


def test_load_resumes_without_loading_twice(spark, scratch, small):
    store = StarStore(spark, os.path.join(scratch, "resume-star"), Star.read(spark, small))
    staging = read_table(spark, small, "birth_staging")
    files = [r.source_file for r in staging.select("source_file").distinct().collect()]
    first_half = staging.where(staging.source_file.isin(sorted(files)[: len(files) // 2]))
    load_files(spark, first_half, store)
    committed = len(store.committed())
    # The second run skips every file already decided; a third run has nothing to do.
    load_files(spark, staging, store)
    load_files(spark, staging, store)
    assert len(store.committed()) == committed + 1
    verdicts = store.verdicts()
    assert verdicts.count() == len(files)
    assert verdicts.select("source_file").distinct().count() == len(files)
    facts = store.fact_lines()
    assert facts.count() == facts.select("source_file", "line_no").distinct().count()


class FirstLoadStore(StarStore):
    """Has no verdicts to hold files against before a load is committed."""

    def verdicts(self):
        assert self.committed(), "a first load must not join its rows with verdicts"
        return super().verdicts()


def test_first_load_does_not_look_for_decided_files(spark, scratch):
    rows = staged([("0.csv", 2, 0, "Texas", "TX", 2019, "M", "Primary", "1", 5, 30.0, 3000.0)])  # an invented delivery
    store = FirstLoadStore(spark, os.path.join(scratch, "first-load-star"), tiny_star(spark))
    verdicts = load_files(spark, spark.createDataFrame(rows, STAGING_SCHEMA), store).collect()
    assert [(r.source_file, r.accepted) for r in verdicts] == [("0.csv", True)]
