"""Schemas of the birth-statistics star and its staging inputs, and typed readers.

Every table is read with an explicit schema, never inferred, so a scan only
decodes the columns a query asks for and a drifting file fails loudly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared widths of the text columns of a staged row (VARCHAR/CHAR sizes).
FIELD_WIDTHS = {
    "state": 30,
    "state_abbreviation": 10,
    "gender": 1,
    "mother_education_level": 100,
    "education_level_code": 10,
}

# The nine CSV data columns, in file order.
CSV_COLUMNS = [
    "state",
    "state_abbreviation",
    "year",
    "gender",
    "mother_education_level",
    "education_level_code",
    "births",
    "mother_average_age",
    "average_birth_weight",
]

CSV_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("state_abbreviation", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("mother_education_level", T.StringType()),
        T.StructField("education_level_code", T.StringType()),
        T.StructField("births", T.IntegerType()),
        T.StructField("mother_average_age", T.DoubleType()),
        T.StructField("average_birth_weight", T.DoubleType()),
    ]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + CSV_SCHEMA.fields
)

REGISTRY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

STATE_DIM_SCHEMA = T.StructType(
    [T.StructField("state_id", T.StringType()), T.StructField("state_name", T.StringType())]
)
YEAR_DIM_SCHEMA = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("is_leap", T.BooleanType())]
)
EDUCATION_DIM_SCHEMA = T.StructType(
    [T.StructField("education_id", T.StringType()), T.StructField("education_name", T.StringType())]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("state_id", T.StringType()),
        T.StructField("education_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("births", T.IntegerType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

SCHEMAS = {
    "registry_lines": REGISTRY_LINES_SCHEMA,
    "wrapped_lines": REGISTRY_LINES_SCHEMA,
    "birth_staging": STAGING_SCHEMA,
    "state_dim": STATE_DIM_SCHEMA,
    "year_dim": YEAR_DIM_SCHEMA,
    "education_dim": EDUCATION_DIM_SCHEMA,
    "birth_fact": FACT_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of the star or its inputs with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with a table's schema, e.g. an empty star to rebuild into."""
    return spark.createDataFrame([], SCHEMAS[name])


class Star:
    """The four stored tables of the star, read lazily from one folder."""

    def __init__(self, state_dim: DataFrame, year_dim: DataFrame, education_dim: DataFrame,
                 birth_fact: DataFrame):
        self.state_dim = state_dim
        self.year_dim = year_dim
        self.education_dim = education_dim
        self.birth_fact = birth_fact

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(
            read_table(spark, folder, "state_dim"),
            read_table(spark, folder, "year_dim"),
            read_table(spark, folder, "education_dim"),
            read_table(spark, folder, "birth_fact"),
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> "Star":
        return cls(
            empty_table(spark, "state_dim"),
            empty_table(spark, "year_dim"),
            empty_table(spark, "education_dim"),
            empty_table(spark, "birth_fact"),
        )
