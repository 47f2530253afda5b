"""Spark SQL functions for users who write SQL against the star.

After ``register(spark)``, queries can call ``is_leap(year)``,
``gender_label(code)``, ``age_int(x)`` and ``weight_kg(grams)`` with the same
meaning as the column expressions in :mod:`natalstar.functions.expressions`.
They are SQL-bodied temporary functions, so they run inside generated code like
any built-in expression.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTIONS = {
    "is_leap": (
        "year INT", "BOOLEAN",
        "year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0)",
    ),
    "gender_label": (
        "code STRING", "STRING",
        "CASE code WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END",
    ),
    "age_int": (
        "x DOUBLE", "INT",
        "CAST(rint(CAST(CASE WHEN NOT isnan(x) AND abs(x) <> double('inf') "
        "THEN format_string('%.14e', x) END AS DOUBLE)) AS INT)",
    ),
    "weight_kg": (
        "grams DOUBLE", "DECIMAL(5,3)",
        "try_cast(CASE WHEN NOT isnan(grams) AND abs(grams) <> double('inf') "
        "THEN format_string('%.14e', grams / 1000) END AS DECIMAL(5,3))",
    ),
}


def register(spark: SparkSession) -> list[str]:
    """Create the temporary SQL functions in this session; returns their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} "
            f"RETURN {body}"
        )
    return list(FUNCTIONS)
