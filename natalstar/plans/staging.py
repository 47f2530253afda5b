"""Jobs over staged rows: derived members, encodings, profiles, deliveries and cells.

Each takes (spark, folder) and returns a DataFrame; ``folder`` holds
``birth_staging`` and the stored star.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstar.functions.expressions import is_leap
from natalstar.operators import members as M
from natalstar.operators import quality as Q
from natalstar.session import new_output_dir
from natalstar.sources.star_store import write_by_year
from natalstar.sources.tables import STAGING_SCHEMA, read_table


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "birth_staging")


def state_members(spark: SparkSession, folder: str) -> DataFrame:
    """The state dimension derived from staged rows: each name keyed by its first code."""
    return M.derived_members(_staging(spark, folder), "state")


def education_members(spark: SparkSession, folder: str) -> DataFrame:
    """The education dimension derived from staged rows: each description by its first code."""
    return M.derived_members(_staging(spark, folder), "education")


def year_members(spark: SparkSession, folder: str) -> DataFrame:
    """The year dimension derived from staged rows, with leap flags."""
    return M.year_members(_staging(spark, folder))


def new_state_members(spark: SparkSession, folder: str) -> DataFrame:
    """Staged area names the stored state dimension lacks, with their proposed keys."""
    out = M.new_names(_staging(spark, folder), read_table(spark, folder, "state_dim"), "state")
    return out.select(
        F.col("name").alias("state_name"), F.col("code").alias("proposed_id"), "rows",
        "key_in_use",
    )


def new_year_members(spark: SparkSession, folder: str) -> DataFrame:
    """Staged years the stored year dimension lacks, with leap flag and staged rows."""
    staged = _staging(spark, folder).where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count("*").alias("rows")
    )
    fresh = staged.join(read_table(spark, folder, "year_dim").select("year"), "year",
                        "left_anti")
    return fresh.select("year", is_leap("year").alias("is_leap"), "rows")


def staging_encoded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct staged line with its state and education replaced by member keys."""
    staged = _staging(spark, folder)
    encoded = M.encode(
        Q.distinct_lines(staged), read_table(spark, folder, "state_dim"), read_table(spark, folder, "education_dim"), staged
    )
    return encoded.select(
        "source_file", "line_no", "state", "state_abbreviation", "year", "gender",
        "mother_education_level", "education_level_code", "births", "mother_average_age",
        "average_birth_weight",
    )


def staging_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Drop copies of delivered lines and write the de-duplicated staging table."""
    out = os.path.join(new_output_dir(spark, "staging_dedupe"), "birth_staging")
    Q.distinct_lines(_staging(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.schema(STAGING_SCHEMA).parquet(out)


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, distinct values and value range of every staging column."""
    return Q.profile(_staging(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files received more than a year after the end of their data years."""
    return Q.late_files(_staging(spark, folder))


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cells delivered by several files, with first and latest births."""
    return Q.revisions(_staging(spark, folder))


def latest_cell_values(spark: SparkSession, folder: str) -> DataFrame:
    """Most recently received figures of every staged cell."""
    return Q.latest_cells(_staging(spark, folder))


def births_revision_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Births of each data year as known at the end of every calendar year since its first delivery."""
    return Q.revision_triangle(_staging(spark, folder))


def staging_vs_star_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Staged births (latest per cell) against stored births per area and year."""
    latest = Q.latest_cells(_staging(spark, folder))
    names = M.stored_names(read_table(spark, folder, "state_dim"), "state").select(
        F.col("name").alias("state"), F.col("key").alias("state_id")
    )
    staged = latest.join(names, "state").groupBy("state_id", "year").agg(
        F.sum("births").cast("bigint").alias("staged_births")
    )
    stored = read_table(spark, folder, "birth_fact").groupBy("state_id", "year").agg(
        F.sum("births").cast("bigint").alias("stored_births")
    )
    return staged.join(stored, ["state_id", "year"]).select(
        "state_id",
        "year",
        "staged_births",
        "stored_births",
        (F.col("staged_births") - F.col("stored_births")).alias("difference"),
    )


def fact_year_partition_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored facts as a year-partitioned Parquet folder; rows per partition.

    Only the partitions being written are replaced (dynamic partition overwrite).
    """
    facts = read_table(spark, folder, "birth_fact")
    out = os.path.join(new_output_dir(spark, "fact_year_partition_export"), "birth_fact")
    write_by_year(facts, out, "overwrite")
    back = spark.read.parquet(out)
    return back.groupBy(F.col("year").cast("int").alias("year")).agg(F.count("*").alias("rows"))
