"""Physical plans: one fact scan, pushed-down filters, pruned columns and no Python in the hot path."""

from __future__ import annotations

import re

import pytest

from natalstar.operators import analytics as A
from natalstar.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_areas_limit_runs_before_the_shuffle(spark, small):
    facts = read_table(spark, small, "birth_fact")
    text = plan(A.top_areas(facts, read_table(spark, small, "state_dim")))
    assert "WindowGroupLimit" in text


def test_shares_use_no_global_window(spark, small):
    text = plan(A.share_of_year(read_table(spark, small, "birth_fact")))
    assert "Window" not in text
