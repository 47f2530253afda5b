"""Analytics over stored facts: shares, ranks, trends, rollups and estimates.

All operators take the fact DataFrame (and dimensions where needed) and return
a DataFrame. Per-(area, year) totals are computed once by :func:`area_year_totals`
with a partial (map-side) aggregate; windows then work on those totals, which
are orders of magnitude smaller than the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalstar.functions.expressions import is_finite, name_key
from natalstar.operators.ranks import ranked_within

# Education keys with their own pivot column, in column order, with the column names.
EDUCATION_PIVOT = [
    ("-9", "edu_m9"),
    ("1", "edu_1"),
    ("2", "edu_2"),
    ("3", "edu_3"),
    ("4", "edu_4"),
    ("5", "edu_5"),
    ("6", "edu_6"),
    ("7", "edu_7"),
    ("8", "edu_8"),
]


def area_year_totals(facts: DataFrame, keep_all_null: bool = True) -> DataFrame:
    """Births per (state_id, year); sums skip NULLs, NULL when all are NULL.

    ``cells`` counts fact rows. With ``keep_all_null=False`` the all-NULL groups
    are dropped.
    """
    out = facts.groupBy("state_id", "year").agg(
        F.sum("births").cast("bigint").alias("births"), F.count("*").alias("cells")
    )
    return out if keep_all_null else out.where(F.col("births").isNotNull())


def share_of_year(facts: DataFrame) -> DataFrame:
    """Each area's share of its year's births.

    Year totals are a tiny one-row-per-year aggregate of the area totals and are
    joined back by broadcast, so no window has to gather a whole year in one task.
    """
    totals = area_year_totals(facts)
    years = totals.groupBy("year").agg(F.sum("births").alias("year_births"))
    return totals.join(years, "year").select(
        "state_id",
        "year",
        "births",
        "year_births",
        F.when(F.col("year_births") != 0, F.col("births") / F.col("year_births"))
        .cast("double")
        .alias("share"),
    )


def education_mix(facts: DataFrame) -> DataFrame:
    """Share of each (area, year)'s births by education level.

    The facts are hash-partitioned once by (state_id, year); that partitioning
    serves both the (state_id, year, education_id) aggregate and the window over
    (state_id, year), so the job has a single shuffle.
    """
    per_level = (
        facts.repartition("state_id", "year")
        .groupBy("state_id", "year", "education_id")
        .agg(F.sum("births").cast("bigint").alias("births"))
    )
    area = F.sum("births").over(Window.partitionBy("state_id", "year"))
    return per_level.select(
        "state_id",
        "year",
        "education_id",
        "births",
        F.when(area != 0, F.col("births") / area).cast("double").alias("share"),
    )


def gender_ratio(facts: DataFrame) -> DataFrame:
    """Male births per 100 female births per (area, year); other codes are ignored."""
    male = F.coalesce(F.sum(F.when(F.col("gender") == "M", F.col("births"))), F.lit(0))
    female = F.coalesce(F.sum(F.when(F.col("gender") == "F", F.col("births"))), F.lit(0))
    out = facts.groupBy("state_id", "year").agg(
        male.cast("bigint").alias("male_births"), female.cast("bigint").alias("female_births")
    )
    return out.withColumn(
        "ratio",
        F.when(
            F.col("female_births") != 0, 100 * F.col("male_births") / F.col("female_births")
        ).cast("double"),
    )


def top_areas(facts: DataFrame, state_dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` areas with most births per year, ties by state_id.

    ``row_number() <= k`` is planned as a window group limit, so every map task
    keeps only its local top ``k`` per year before the shuffle.
    """
    totals = area_year_totals(facts, keep_all_null=False)
    w = Window.partitionBy("year").orderBy(F.col("births").desc(), F.col("state_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = state_dim.select("state_id", name_key("state_name").alias("state_name"))
    return ranked.join(names, "state_id", "left").select(
        "year", F.col("rank").cast("int"), "state_id", "state_name", "births"
    )


def education_pivot(facts: DataFrame, levels=EDUCATION_PIVOT) -> DataFrame:
    """Births per year with one column per listed education key, and the year total."""
    cols = [
        F.coalesce(
            F.sum(F.when(F.col("education_id") == key, F.col("births"))), F.lit(0)
        ).cast("bigint").alias(name)
        for key, name in levels
    ]
    return facts.groupBy("year").agg(*cols, F.sum("births").cast("bigint").alias("total"))


def coverage_gaps(facts: DataFrame) -> DataFrame:
    """Calendar years missing inside each area's span of fact years."""
    present = facts.select("state_id", "year").distinct()
    spans = present.groupBy("state_id").agg(
        F.min("year").alias("span_start"), F.max("year").alias("span_end")
    )
    calendar = spans.select(
        "state_id",
        "span_start",
        "span_end",
        F.explode(F.sequence("span_start", "span_end")).alias("year"),
    )
    return calendar.join(present, ["state_id", "year"], "left_anti").select(
        "state_id",
        F.col("year").cast("int").alias("missing_year"),
        F.col("span_start").cast("int"),
        F.col("span_end").cast("int"),
    )


def incomplete_area_years(facts: DataFrame, education_dim: DataFrame) -> DataFrame:
    """Area-years lacking some expected (education level, M/F) cell."""
    levels = education_dim.select("education_id").distinct()
    expected = levels.count() * 2
    cells = (
        facts.where(F.col("gender").isin("M", "F"))
        .join(levels, "education_id", "left_semi")
        .groupBy("state_id", "year")
        .agg(F.count_distinct("education_id", "gender").alias("present"))
    )
    return (
        facts.select("state_id", "year")
        .distinct()
        .join(cells, ["state_id", "year"], "left")
        .select(
            "state_id",
            "year",
            F.coalesce("present", F.lit(0)).cast("int").alias("present"),
            (F.lit(expected) - F.coalesce("present", F.lit(0))).cast("int").alias("missing"),
        )
        .where(F.col("missing") > 0)
    )


def null_rates(facts: DataFrame) -> DataFrame:
    """Per area: fact rows and how many lack births, age or weight."""
    any_null = F.col("births").isNull() | F.col("age").isNull() | F.col("weight").isNull()
    return facts.groupBy("state_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("births").isNull()).alias("null_births"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if(F.col("weight").isNull()).alias("null_weight"),
        (F.count_if(any_null) / F.count("*")).cast("double").alias("null_share"),
    )


def _arg_best(value: Column, key: Column) -> Column:
    """Row with the highest ``value``, ties to the smallest ``key``, as a (neg, key) struct."""
    return F.min(F.when(value.isNotNull(), F.struct((-value).alias("v"), key.alias("k"))))


def year_extremes(facts: DataFrame) -> DataFrame:
    """Per year, the area with the oldest mothers and the one with heaviest babies on average."""
    means = facts.groupBy("year", "state_id").agg(
        F.avg("age").alias("mean_age"), F.avg("weight").alias("mean_weight")
    )
    best = means.groupBy("year").agg(
        _arg_best(F.col("mean_age"), F.col("state_id")).alias("o"),
        _arg_best(F.col("mean_weight"), F.col("state_id")).alias("h"),
    )
    return best.where(F.col("o").isNotNull() | F.col("h").isNotNull()).select(
        "year",
        F.col("o.k").alias("oldest_state"),
        (-F.col("o.v")).alias("oldest_age"),
        F.col("h.k").alias("heaviest_state"),
        (-F.col("h.v")).alias("heaviest_weight"),
    )


def decade_rollup(facts: DataFrame) -> DataFrame:
    """Births rolled up from (area, decade, year) to (area, decade), (area) and all."""
    with_decade = facts.withColumn("decade", (F.col("year") - F.col("year") % 10).cast("int"))
    out = with_decade.rollup("state_id", "decade", "year").agg(
        F.grouping_id().alias("_gid"), F.sum("births").cast("bigint").alias("births")
    )
    level = (
        F.when(F.col("_gid") == 0, 0)
        .when(F.col("_gid") == 1, 1)
        .when(F.col("_gid") == 3, 2)
        .otherwise(3)
    )
    return out.select(
        level.cast("int").alias("level"),
        "state_id",
        F.col("decade").cast("int"),
        F.col("year").cast("int"),
        "births",
    )


def births_cube(facts: DataFrame) -> DataFrame:
    """Births and fact rows for every subset of (year, state_id, education_id, gender).

    ``level`` is the bit mask of rolled-up columns: 8 year, 4 state, 2 education, 1 gender.
    """
    out = facts.cube("year", "state_id", "education_id", "gender").agg(
        F.grouping_id().alias("level"),
        F.sum("births").cast("bigint").alias("births"),
        F.count("*").alias("rows"),
    )
    return out.select(
        F.col("level").cast("int"),
        F.col("year").cast("int"),
        "state_id",
        "education_id",
        "gender",
        "births",
        "rows",
    )


def year_over_year(facts: DataFrame) -> DataFrame:
    """Births against the previous calendar year for each area."""
    totals = area_year_totals(facts).select("state_id", "year", "births")
    prev = totals.select(
        "state_id", (F.col("year") + 1).alias("year"), F.col("births").alias("prev_births")
    )
    change = F.col("births") - F.col("prev_births")
    return totals.join(prev, ["state_id", "year"], "left").select(
        "state_id",
        "year",
        "births",
        "prev_births",
        change.alias("change"),
        F.when(F.col("prev_births") != 0, 100 * change / F.col("prev_births"))
        .cast("double")
        .alias("change_pct"),
    )


def rolling_three_years(facts: DataFrame) -> DataFrame:
    """Mean of the non-NULL yearly births over the calendar years year-2 .. year."""
    totals = area_year_totals(facts)
    w = Window.partitionBy("state_id").orderBy("year").rangeBetween(-2, 0)
    return totals.select(
        "state_id",
        "year",
        F.count("births").over(w).cast("int").alias("years_present"),
        F.avg("births").over(w).cast("double").alias("avg3"),
    )


def cumulative_births(facts: DataFrame) -> DataFrame:
    """Running total of births per area over its stored years."""
    totals = area_year_totals(facts).select(
        "state_id", "year", F.coalesce("births", F.lit(0)).cast("bigint").alias("births")
    )
    w = Window.partitionBy("state_id").orderBy("year").rangeBetween(
        Window.unboundedPreceding, 0
    )
    return totals.select(
        "state_id", "year", "births", F.sum("births").over(w).cast("bigint").alias("cumulative")
    )


def rank_changes(facts: DataFrame) -> DataFrame:
    """Each area's rank by births within its year and its move from the previous year."""
    totals = area_year_totals(facts, keep_all_null=False)
    ranked = ranked_within(totals, "year", F.col("births").desc(), F.col("state_id").asc())
    ranked = ranked.select("state_id", "year", F.col("position").cast("int").alias("rank"))
    prev = ranked.select(
        "state_id", (F.col("year") + 1).alias("year"), F.col("rank").alias("prev_rank")
    )
    return ranked.join(prev, ["state_id", "year"], "left").select(
        "state_id",
        "year",
        "rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("moved"),
    )


def anomalous_years(facts: DataFrame, z: float = 3.0, min_years: int = 4) -> DataFrame:
    """Area-years whose births stray more than ``z`` population deviations from the area mean."""
    totals = area_year_totals(facts, keep_all_null=False)
    w = Window.partitionBy("state_id")
    stats = totals.select(
        "state_id",
        "year",
        "births",
        F.avg("births").over(w).alias("mean"),
        F.stddev_pop("births").over(w).alias("sd"),
        F.count("births").over(w).alias("n"),
    )
    return stats.where(
        (F.col("n") >= min_years)
        & (F.col("sd") > 0)
        & (F.abs(F.col("births") - F.col("mean")) > z * F.col("sd"))
    ).select(
        "state_id",
        "year",
        "births",
        F.col("mean").cast("double"),
        ((F.col("births") - F.col("mean")) / F.col("sd")).cast("double").alias("z"),
    )


def total_percentiles(facts: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of area totals within each year."""
    totals = area_year_totals(facts, keep_all_null=False)
    ranked = ranked_within(totals, "year", F.col("births"), F.col("state_id"))
    picks = [
        F.max(F.when(F.col("position") == F.ceil(F.lit(q) * F.col("size")), F.col("births"))).alias(
            f"p{round(q * 100)}"
        )
        for q in qs
    ]
    return ranked.groupBy("year").agg(
        F.first("size").cast("int").alias("areas"),
        *picks,
        F.max("births").alias("max_total"),
    )


def weighted_means(facts: DataFrame) -> DataFrame:
    """Births-weighted mean age and weight per (area, year)."""
    positive = F.col("births").isNotNull() & (F.col("births") > 0)

    def wmean(c: str) -> Column:
        ok = positive & F.col(c).isNotNull()
        num = F.sum(F.when(ok, F.col("births") * F.col(c)))
        den = F.sum(F.when(ok, F.col("births")))
        return (num / den).cast("double")

    return facts.groupBy("state_id", "year").agg(
        wmean("age").alias("weighted_age"), wmean("weight").alias("weighted_weight")
    )


def _fit(x: Column, y: Column) -> list[Column]:
    """Slope, intercept and r2 of a line; NULL where the values don't vary."""
    slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    return [
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.try_divide(F.pow(F.covar_pop(x, y), 2), F.var_pop(x) * F.var_pop(y)).alias("r2"),
    ]


def trend_fit(facts: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares line of yearly births against year, per area."""
    totals = area_year_totals(facts, keep_all_null=False).withColumn(
        "x", F.col("year").cast("double")
    ).withColumn("y", F.col("births").cast("double"))
    fit = totals.groupBy("state_id").agg(F.count("*").alias("years"), *_fit(F.col("x"), F.col("y")))
    return fit.where(F.col("years") >= min_years).select(
        "state_id", F.col("years").cast("int"), "slope", "intercept", "r2"
    )


def weight_age_fit(facts: DataFrame) -> DataFrame:
    """One least-squares line of weight (grams) against age over all finite fact rows."""
    rows = facts.where(
        F.col("age").isNotNull() & F.col("weight").isNotNull() & is_finite("age")
        & is_finite("weight")
    )
    return rows.agg(F.count("*").alias("rows"), *_fit(F.col("age"), F.col("weight")))


def forecast_holdout(facts: DataFrame, last_train_year: int = 2003,
                     forecast_years=(2004, 2005), min_train_years: int = 5) -> DataFrame:
    """Forecast each area's births in held-out years from its earlier years.

    The model is a damped trend: the mean of the last three training years plus
    half of the least-squares slope over the last ``min_train_years`` training
    years, projected to the forecast year and floored at zero. All statistics are
    per-area aggregates computed on the executors.
    """
    totals = area_year_totals(facts, keep_all_null=False)
    train = totals.where(F.col("year") <= last_train_year)
    recent = Window.partitionBy("state_id").orderBy(F.col("year").desc())
    ranked = train.withColumn("_r", F.row_number().over(recent))
    stats = ranked.groupBy("state_id").agg(
        F.count("*").alias("train_years"),
        F.avg(F.when(F.col("_r") <= 3, F.col("births"))).alias("level"),
        F.avg(F.when(F.col("_r") <= 3, F.col("year"))).alias("level_year"),
        F.try_divide(
            F.covar_pop(
                F.when(F.col("_r") <= min_train_years, F.col("year")),
                F.when(F.col("_r") <= min_train_years, F.col("births")),
            ),
            F.var_pop(F.when(F.col("_r") <= min_train_years, F.col("year"))),
        ).alias("slope"),
    ).where(F.col("train_years") >= min_train_years)
    actual = totals.where(F.col("year").isin(*forecast_years)).select(
        "state_id", "year", F.col("births").alias("actual")
    )
    pred = F.col("level") + 0.5 * F.coalesce(F.col("slope"), F.lit(0.0)) * (
        F.col("year") - F.col("level_year")
    )
    return actual.join(stats, "state_id").select(
        "state_id",
        F.col("year").cast("int"),
        F.greatest(pred, F.lit(0.0)).cast("double").alias("predicted"),
        F.col("actual").cast("bigint"),
    )


def suppressed_cells(facts: DataFrame, smallest: int = 10) -> DataFrame:
    """Cells of the facts ready for publication: births from 1 to ``smallest`` - 1 are hidden.

    Where an area-year has exactly one such cell, its total would reveal it. There the cell with
    the fewest births of at least ``smallest`` is hidden too. Exact repeats of a fact count once.
    """
    cell = ["state_id", "year", "education_id", "gender"]
    totals = facts.distinct().groupBy(*cell).agg(F.sum("births").alias("births"))
    area_year = Window.partitionBy("state_id", "year")
    small = F.col("births").between(1, smallest - 1)
    second = F.min(F.when(F.col("births") >= smallest, F.struct("births", "education_id", "gender"))).over(area_year)
    placed = totals.select(*cell, "births", small.alias("small"), F.count_if(small).over(area_year).alias("hidden"), second.alias("second"))
    status = (
        F.when(F.col("births").isNull(), "missing")
        .when(F.col("small"), "small")
        .when((F.col("hidden") == 1) & (F.struct("births", "education_id", "gender") == F.col("second")), "complementary")
        .otherwise("shown")
    )
    return placed.withColumn("status", status).select(*cell, "status", F.when(F.col("status") == "shown", F.col("births")).alias("births"))
