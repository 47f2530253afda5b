"""Approximate and model-based answers: sketches, samples and clusters.

These operators trade exactness for cost on the full feed: HyperLogLog++
distinct counts, Greenwald-Khanna quantiles, a mergeable heavy-hitters summary,
Bernoulli sampling and k-means, all computed on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstar.functions.expressions import is_finite, name_key

# Accuracy of percentile_approx: rank error at most values / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100000


def approx_distinct_names(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct area names per year (HyperLogLog++ with relative error ``rsd``)."""
    rows = staging.where(F.col("state").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy("year").agg(
        F.approx_count_distinct(name_key("state"), rsd).cast("bigint").alias("approx_states")
    )


def approx_quantiles(values: DataFrame, key: str, value: str, qs=(0.5, 0.9),
                     names=("p50", "p90")) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key`` plus the exact count of values.

    percentile_approx is a mergeable sketch, so a hot key is partially
    aggregated on every map task and never gathered whole in one task.
    """
    q = F.percentile_approx(value, list(qs), QUANTILE_ACCURACY)
    out = values.groupBy(key).agg(q.alias("_q"), F.count(value).alias("values"))
    return out.select(
        key, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "values"
    )


def age_quantiles_by_year(staging: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of staged mothers' mean age per year."""
    ages = staging.where(
        F.col("year").isNotNull()
        & F.col("mother_average_age").isNotNull()
        & is_finite("mother_average_age")
    ).dropDuplicates(["source_file", "line_no"])
    return approx_quantiles(ages, "year", "mother_average_age")


def births_median_by_area(facts: DataFrame) -> DataFrame:
    """Approximate median of cell births per area, with the exact count of values."""
    q = F.percentile_approx("births", 0.5, QUANTILE_ACCURACY)
    return facts.where(F.col("births").isNotNull()).groupBy("state_id").agg(
        F.count("births").alias("values"), q.cast("bigint").alias("approx_median")
    )


def heavy_hitter_names(staging: DataFrame, top: int = 20, share: float = 0.0075,
                       tracked: int = 10_000) -> DataFrame:
    """Area names with more than ``share`` of the staged rows, with approximate row counts.

    The counts come from a mergeable sketch of ``tracked`` names, so only sketches are
    shuffled. A count exceeds the true one by at most 3.5 / ``tracked`` of all rows.
    """
    names = staging.where(F.col("state").isNotNull()).select(name_key("state").alias("name"))
    # No more than 1 / share names can have that share, give or take the sketch's error.
    found = names.agg(F.count("*").alias("n"), F.expr(
        f"approx_top_k(name, {math.ceil(2 / share)}, {tracked})").alias("frequent"))
    return (
        found.select("n", F.explode("frequent").alias("f"))
        .where(F.col("f.count") > share * F.col("n"))
        .select(F.col("f.item").alias("state_name"), F.col("f.count").cast("bigint").alias("approx_rows"))
        .orderBy(F.col("approx_rows").desc(), "state_name")
        .limit(top)
    )


def sampled_year_estimates(facts: DataFrame, fraction: float = 0.01, seed: int = 20240601
                           ) -> DataFrame:
    """Estimate yearly births from an independent Bernoulli sample of fact rows."""
    sample = facts.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("year").agg(
        F.count("*").alias("sampled_rows"),
        (F.coalesce(F.sum("births"), F.lit(0)) / F.lit(fraction)).cast("double").alias("estimate"),
    )


def education_mix_clusters(facts: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster areas by the share of their births in each education level (k-means).

    The mix vector of an area is its births per stored education key divided
    by its total (other keys count only in the total); k-means runs as Spark ML
    jobs over those vectors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from natalstar.operators.analytics import EDUCATION_PIVOT

    keys = [key for key, _ in EDUCATION_PIVOT]
    per_level = facts.groupBy("state_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("education_id") == key, F.col("births"))), F.lit(0))
            .alias(f"_b{i}")
            for i, key in enumerate(keys)
        ],
        F.coalesce(F.sum("births"), F.lit(0)).alias("_total"),
    ).where(F.col("_total") > 0)
    shares = per_level.select(
        "state_id",
        "_total",
        *[(F.col(f"_b{i}") / F.col("_total")).alias(f"s{i}") for i in range(len(keys))],
    )
    vec = VectorAssembler(inputCols=[f"s{i}" for i in range(len(keys))], outputCol="features")
    data = vec.transform(shares)
    n_areas = data.count()
    if n_areas == 0:
        return shares.select(
            "state_id", F.lit(0).alias("cluster"), F.col("_total").cast("bigint").alias("births"),
            F.lit(0.0).alias("distance"),
        )
    model = KMeans(k=max(1, min(k, n_areas)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(data)
    centers = model.clusterCenters()
    assigned = model.transform(data)
    center_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    dist = F.sqrt(
        F.aggregate(
            F.arrays_zip(
                F.array(*[F.col(f"s{i}") for i in range(len(keys))]),
                F.element_at(center_arr, F.col("cluster") + 1),
            ),
            F.lit(0.0),
            lambda acc, z: acc + F.pow(z["0"] - z["1"], 2),
        )
    )
    return assigned.select(
        "state_id",
        F.col("cluster").cast("int"),
        F.col("_total").cast("bigint").alias("births"),
        dist.cast("double").alias("distance"),
    )
