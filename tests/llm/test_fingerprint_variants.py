"""How the variants of fingerprints are brought together."""

from __future__ import annotations

from natalstar.llm import simhash_groups


def test_variants_are_shuffled_before_they_are_counted(spark, monkeypatch):
    plans = []

    def noted(df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(simhash_groups, "saved", noted)
    bits = spark.createDataFrame([(0b1,), (0b111,), (1 << 40,), (-1,)], "bits long")
    found = {frozenset(r) for r in simhash_groups.links(bits).collect()}
    assert found == {frozenset((0b1, 0b111)), frozenset((0b1, 1 << 40))}
    (plan,) = plans
    aggregate, _, below = plan.partition("Aggregate")[2].partition("\n")
    assert "rest" in aggregate and "RepartitionByExpression" in below
