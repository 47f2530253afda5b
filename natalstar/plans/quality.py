"""Data-quality jobs: each takes (spark, folder) and returns the violations it finds.

``folder`` holds the staged rows (``birth_staging``) and the stored star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstar.operators import members as M
from natalstar.operators import quality as Q
from natalstar.operators.star_audit import audit
from natalstar.session import new_output_dir
from natalstar.sources.star_store import StarStore
from natalstar.sources.tables import Star, read_table


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "birth_staging")


def check_field_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Staged text values longer than their declared width."""
    return Q.field_lengths(_staging(spark, folder))


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines with NULL in a key or lookup column, per column."""
    return Q.null_keys(_staging(spark, folder))


def check_non_finite_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines whose age or weight is NaN or infinite."""
    return Q.non_finite_measures(_staging(spark, folder))


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Staged measures outside plausible ranges."""
    return Q.value_ranges(_staging(spark, folder))


def check_orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts whose keys have no member in their dimension."""
    return Q.orphan_facts(
        read_table(spark, folder, "birth_fact"),
        read_table(spark, folder, "state_dim"),
        read_table(spark, folder, "education_dim"),
        read_table(spark, folder, "year_dim"),
    )


def check_member_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Member keys that two names would share once staged names join the star."""
    return M.key_conflicts(
        _staging(spark, folder),
        read_table(spark, folder, "state_dim"),
        read_table(spark, folder, "education_dim"),
    )


def check_grain_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fact grains occurring more than once among stored facts and resolved staged lines."""
    delivered = _staging(spark, folder)
    encoded = M.encode(
        Q.distinct_lines(delivered), read_table(spark, folder, "state_dim"),
        read_table(spark, folder, "education_dim"), delivered
    )
    grain = ["state_id", "education_id", "year", "gender"]
    staged = encoded.select(
        F.col("state").alias("state_id"),
        F.col("mother_education_level").alias("education_id"),
        "year",
        "gender",
        F.lit(0).alias("s"),
        F.lit(1).alias("t"),
    ).where(
        F.col("state_id").isNotNull() & F.col("education_id").isNotNull()
        & F.col("year").isNotNull() & F.col("gender").isNotNull()
    )
    stored = read_table(spark, folder, "birth_fact").select(
        *grain, F.lit(1).alias("s"), F.lit(0).alias("t")
    )
    return (
        Q.gathered(stored.unionByName(staged), grain)
        .groupBy(*grain)
        .agg(F.sum("s").cast("bigint").alias("stored_rows"),
             F.sum("t").cast("bigint").alias("staged_rows"))
        .where(F.col("stored_rows") + F.col("staged_rows") >= 2)
    )


def check_stored_star(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule on keys, members and grains that the stored star breaks."""
    return audit(StarStore(spark, new_output_dir(spark, "check_stored_star"), Star.read(spark, folder)))


def gender_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Gender codes other than M and F, per source."""
    return Q.gender_codes(_staging(spark, folder), read_table(spark, folder, "birth_fact"))


def file_row_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, rows breaking each row-level load rule."""
    return Q.file_violations(_staging(spark, folder))


def duplicate_line_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose lines were ingested more than once."""
    return Q.duplicated_lines(_staging(spark, folder))


def leap_year_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored years with a wrong or missing leap flag."""
    return Q.leap_flags(read_table(spark, folder, "year_dim"))


def orphan_state_members(spark: SparkSession, folder: str) -> DataFrame:
    """Stored area members no fact uses."""
    return Q.unused_members(read_table(spark, folder, "state_dim"),
                            read_table(spark, folder, "birth_fact"))


def education_code_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Known descriptions delivered with a NULL or different code."""
    return M.code_mismatches(_staging(spark, folder), read_table(spark, folder, "education_dim"))


def first_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Area names delivered with several codes and which code wins."""
    return M.code_conflicts(_staging(spark, folder))


def name_variant_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Area names differing only in case, composition or blanks."""
    return Q.name_variants(_staging(spark, folder), read_table(spark, folder, "state_dim"))
