"""The star as named tables: which facts are published, and plans that leave stored facts where they are."""

from __future__ import annotations

import os
import re
import uuid

import pytest

from natalstar.sources import published
from natalstar.sources.tables import EDUCATION_DIM_SCHEMA, FACT_SCHEMA, STATE_DIM_SCHEMA, YEAR_DIM_SCHEMA, Star, read_table

NAN = float("nan")


def make_star(spark, facts) -> Star:
    return Star(
        spark.createDataFrame([("A", "Alpha  "), ("B", None)], STATE_DIM_SCHEMA), spark.createDataFrame([(2000, True)], YEAR_DIM_SCHEMA),
        spark.createDataFrame([("1", "None")], EDUCATION_DIM_SCHEMA), spark.createDataFrame(facts, FACT_SCHEMA))


def publish(spark, scratch, star, **options):
    name = f"star_{uuid.uuid4().hex[:8]}"
    folder = os.path.join(scratch, "it's " + name)
    published.publish(spark, star, folder, name, **options)
    return folder, name


def test_facts_that_break_a_key_are_set_aside_with_the_reason(spark, scratch):
    fine = [("A", "1", 2000, "F", None, NAN, 3000.0), ("B", "1", 2000, "M", 5, 30.0, None)]
    several = [("A", "1", 2000, "M", 5, 30.0, 1.0), ("A", "1", 2000, "M", 5, 30.0, None)]
    lacking = [("a", "1", 1999, "F", 1, 1.0, 1.0), ("A", None, 2000, "F", 1, 1.0, 1.0), ("A", "1", 2000, None, 1, 1.0, 1.0)]
    folder, name = publish(spark, scratch, make_star(spark, 2 * (fine + several + lacking)), buckets=3)
    later = spark.newSession()
    published.attach(later, folder, name + "_later")
    assert sorted(map(str, later.table(f"{name}_later.birth_fact").collect())) == sorted(map(str, spark.createDataFrame(fine, FACT_SCHEMA).collect()))
    assert {r.state_name for r in later.table(f"{name}_later.state_dim").collect()} == {"Alpha", None}
    reasons = sorted((str(tuple(r)[:7]), r.reason) for r in published.set_aside(later, folder).collect())
    assert reasons == sorted([(str(f), "several facts") for f in several] + list(zip(map(str, lacking), [
        "state_id without member, year without member", "education_id without member", "no gender"])))


def test_empty_star_and_unfinished_publication(spark, scratch):
    folder, name = publish(spark, scratch, Star.empty(spark))
    assert spark.table(f"{name}.birth_fact").count() == 0 and published.set_aside(spark, folder).count() == 0
    with pytest.raises(Exception, match="(?i)path"):
        published.attach(spark, os.path.join(scratch, "nothing"), "no_star")


def test_grain_checks_do_not_shuffle_stored_facts(spark, scratch, small):
    _, name = publish(spark, scratch, Star.read(spark, small))
    facts = spark.table(f"{name}.birth_fact")
    repeated = published.repeated_grains(facts)
    assert "Exchange" not in repeated._jdf.queryExecution().executedPlan().toString()
    assert facts.count() > 0 and repeated.count() == 0

    rows = read_table(spark, small, "birth_fact")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = published.already_published(rows, name)
        plan = stored._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
        right = plan[plan.rindex("Sort ["):] if "Sort [" in plan else plan
        assert "Exchange" not in right and "Bucketed: true" in plan
        assert stored.count() >= facts.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
