"""Analytics jobs over the stored star: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natalstar.operators import analytics as A
from natalstar.operators import estimates as E
from natalstar.sources.tables import read_table


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "birth_fact")


def state_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Births and fact rows per area and year, every fact counted."""
    return A.area_year_totals(_facts(spark, folder))


def state_share_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's share of all births of its year."""
    return A.share_of_year(_facts(spark, folder))


def education_mix_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each area-year's births by education level."""
    return A.education_mix(_facts(spark, folder))


def gender_ratio_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Male births per 100 female births per area and year."""
    return A.gender_ratio(_facts(spark, folder))


def top_states_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten areas with most births in each year."""
    return A.top_areas(_facts(spark, folder), read_table(spark, folder, "state_dim"))


def education_pivot_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Births per year with one column per stored education level."""
    return A.education_pivot(_facts(spark, folder))


def state_year_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Years missing inside each area's span of stored years."""
    return A.coverage_gaps(_facts(spark, folder))


def incomplete_state_years(spark: SparkSession, folder: str) -> DataFrame:
    """Area-years lacking some of the expected education-by-gender cells."""
    return A.incomplete_area_years(_facts(spark, folder), read_table(spark, folder,
                                                                     "education_dim"))


def measure_null_rates_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """How often each area's facts lack births, age or weight."""
    return A.null_rates(_facts(spark, folder))


def year_extreme_states(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the areas with the oldest mothers and the heaviest babies on average."""
    return A.year_extremes(_facts(spark, folder))


def births_by_decade_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Births rolled up from year to decade to all time, per area."""
    return A.decade_rollup(_facts(spark, folder))


def births_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Births for every combination of year, area, education and gender."""
    return A.births_cube(_facts(spark, folder))


def state_births_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of births per area."""
    return A.year_over_year(_facts(spark, folder))


def rolling_three_year_births(spark: SparkSession, folder: str) -> DataFrame:
    """Three-calendar-year moving average of births per area."""
    return A.rolling_three_years(_facts(spark, folder))


def cumulative_births_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of births per area."""
    return A.cumulative_births(_facts(spark, folder))


def state_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each area by births and its move from the previous year."""
    return A.rank_changes(_facts(spark, folder))


def anomalous_state_years(spark: SparkSession, folder: str) -> DataFrame:
    """Area-years more than three deviations from the area's own mean."""
    return A.anomalous_years(_facts(spark, folder))


def state_total_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank percentiles of area totals per year."""
    return A.total_percentiles(_facts(spark, folder))


def weighted_state_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Births-weighted mean age and weight per area and year."""
    return A.weighted_means(_facts(spark, folder))


def births_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of yearly births per area."""
    return A.trend_fit(_facts(spark, folder))


def weight_age_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of weight against age over all facts."""
    return A.weight_age_fit(_facts(spark, folder))


def births_forecast_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each area's last two stored years from its earlier years."""
    return A.forecast_holdout(_facts(spark, folder))


def state_clusters_by_education_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster areas by their mothers' education mix."""
    return E.education_mix_clusters(_facts(spark, folder))


def approx_births_median_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median cell births per area."""
    return E.births_median_by_area(_facts(spark, folder))


def sampled_year_birth_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly births estimated from a 1% Bernoulli sample of facts."""
    return E.sampled_year_estimates(_facts(spark, folder))


def approx_distinct_states_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct area names delivering each year."""
    return E.approx_distinct_names(read_table(spark, folder, "birth_staging"))


def approx_age_quantiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of staged mothers' age per year."""
    return E.age_quantiles_by_year(read_table(spark, folder, "birth_staging"))


def approx_top_states_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Areas that dominate the staged feed, with approximate row counts."""
    return E.heavy_hitter_names(read_table(spark, folder, "birth_staging"))


def suppressed_public_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The stored facts for publication, small cells hidden."""
    return A.suppressed_cells(_facts(spark, folder))
