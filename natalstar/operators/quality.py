"""Data-quality checks and audits over staged rows and the stored star.

Staging may hold copies of a delivered line (a file ingested twice); most
checks count each (source_file, line_no) once. Where a check flags few rows it
filters first and counts distinct lines afterwards, so the full feed is never
shuffled just to drop copies.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalstar.functions.apart import apart
from natalstar.functions.expressions import (
    any_non_finite,
    any_null,
    any_too_long,
    is_finite,
    is_leap,
    name_key,
    non_finite,
)
from natalstar.sources.tables import FIELD_WIDTHS, STAGING_SCHEMA

LINE = ["source_file", "line_no"]

# Columns whose NULL breaks a key or a key lookup of the load.
KEY_COLUMNS = ["state", "year", "gender", "mother_education_level", "state_abbreviation",
               "education_level_code"]
# Columns whose NULL alone rejects a staged row.
REQUIRED_COLUMNS = ["state", "year", "gender", "mother_education_level"]
MEASURES = ["mother_average_age", "average_birth_weight"]

# Plausible ranges of the staged measures: births, age in years, weight in grams.
BIRTHS_MIN = 0
AGE_RANGE = (10.0, 60.0)
WEIGHT_RANGE = (300.0, 99999.0)


def gathered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with equal ``keys`` in one task, for keys that few rows share.

    An aggregate over such keys then only sorts what a task has received. Before the
    shuffle it would sort, and spill, whole input splits without making them smaller.
    """
    return rows.repartition(*keys)


def copied_files(staging: DataFrame) -> DataFrame:
    """Files with a line that was ingested more than once.

    A line is one bit of a number that stands for 64 lines of its file, so a file has copies
    when some number has fewer bits than rows. No single lines are shuffled for it.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("line_no", F.lit(64)))
    blocks = staging.groupBy("source_file", F.shiftright("line_no", 6).alias("block")).agg(
        F.count("*").alias("rows"), F.bit_or(bit).alias("lines"))
    return blocks.where(F.col("rows") > F.coalesce(F.bit_count("lines"), F.lit(0))).select("source_file")


def distinct_lines(staging: DataFrame) -> DataFrame:
    """One row per delivered (source_file, line_no); copies are identical, any one is kept.

    Only files with copies are shuffled.
    """
    copied, once = apart(staging, ["source_file"], copied_files(staging))
    return once.unionByName(gathered(copied, LINE).dropDuplicates(LINE))


def _count_lines() -> Column:
    return F.count_distinct("source_file", "line_no")


def field_lengths(staging: DataFrame, widths: dict[str, int] = FIELD_WIDTHS) -> DataFrame:
    """Staged text values longer than their declared width (trailing blanks ignored)."""
    long_values = F.array(
        *[
            F.when(
                F.char_length(F.rtrim(c)) > w,
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
            )
            for c, w in widths.items()
        ]
    )
    flagged = staging.where(any_too_long(widths)).select(
        *LINE, F.explode(F.filter(long_values, lambda x: x.isNotNull())).alias("v")
    )
    return flagged.groupBy(F.col("v.column_name").alias("column_name"),
                           F.col("v.value").alias("value")).agg(
        F.char_length(F.rtrim(F.first("v.value"))).cast("int").alias("length"),
        _count_lines().alias("rows"),
    ).select("column_name", "value", "length", "rows")


def null_keys(staging: DataFrame, columns=KEY_COLUMNS) -> DataFrame:
    """Per key column with NULLs: distinct lines and files holding a NULL there."""
    nulls = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    flagged = staging.where(any_null(columns)).select(
        *LINE, F.explode(F.filter(nulls, lambda x: x.isNotNull())).alias("column_name")
    )
    return flagged.groupBy("column_name").agg(
        _count_lines().alias("null_rows"), F.count_distinct("source_file").alias("files")
    )


def non_finite_measures(staging: DataFrame) -> DataFrame:
    """Lines whose age or weight is NaN or infinite."""
    age, weight = non_finite("mother_average_age"), non_finite("average_birth_weight")
    bad = (
        F.when(age & weight, "both").when(age, "age").otherwise("weight")
    )
    return (
        staging.where(age | weight)
        .select(*LINE, bad.alias("bad_column"))
        .dropDuplicates(LINE)
    )


def value_ranges(staging: DataFrame) -> DataFrame:
    """Finite staged measures outside plausible ranges, one row per line and column."""
    b, a, w = F.col("births"), F.col("mother_average_age"), F.col("average_birth_weight")
    checks = [
        ("births", b.isNotNull() & (b < BIRTHS_MIN), b.cast("double")),
        ("age", a.isNotNull() & is_finite(a) & ((a < AGE_RANGE[0]) | (a > AGE_RANGE[1])), a),
        (
            "weight",
            w.isNotNull() & is_finite(w) & ((w < WEIGHT_RANGE[0]) | (w > WEIGHT_RANGE[1])),
            w,
        ),
    ]
    flags = F.array(
        *[
            F.when(cond, F.struct(F.lit(n).alias("column_name"), v.alias("value")))
            for n, cond, v in checks
        ]
    )
    any_flag = checks[0][1] | checks[1][1] | checks[2][1]
    return (
        staging.where(any_flag)
        .select(*LINE, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("v"))
        .select(*LINE, "v.column_name", "v.value")
        .dropDuplicates(LINE + ["column_name"])
    )


def gender_codes(staging: DataFrame, facts: DataFrame) -> DataFrame:
    """Gender codes other than 'M' and 'F' (NULL included) per source of data."""
    odd = ~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False))
    staged = staging.where(odd).groupBy("gender").agg(_count_lines().alias("rows"))
    stored = facts.where(odd).groupBy("gender").agg(F.count("*").alias("rows"))
    return staged.select(F.lit("staging").alias("source"), F.col("gender").alias("code"),
                         "rows").unionByName(
        stored.select(F.lit("fact").alias("source"), F.col("gender").alias("code"), "rows")
    )


def row_faults(df: DataFrame) -> DataFrame:
    """Adds the three row-level faults of the load: null_key, too_long, non_finite."""
    return df.select(
        "*",
        F.coalesce(any_null(REQUIRED_COLUMNS), F.lit(False)).alias("_null_key"),
        F.coalesce(any_too_long(), F.lit(False)).alias("_too_long"),
        F.coalesce(any_non_finite(MEASURES), F.lit(False)).alias("_non_finite"),
    )


def file_violations(staging: DataFrame) -> DataFrame:
    """Per delivered file: distinct lines and how many break each row-level rule.

    Copies of a line meet in one task, whole files never do.
    """
    faults = row_faults(distinct_lines(staging))
    out = faults.groupBy("source_file").agg(
        F.count("*").cast("int").alias("rows"),
        F.count_if("_null_key").cast("int").alias("null_key"),
        F.count_if("_too_long").cast("int").alias("too_long"),
        F.count_if("_non_finite").cast("int").alias("non_finite"),
    )
    return out.withColumn(
        "clean", (F.col("null_key") + F.col("too_long") + F.col("non_finite")) == 0
    )


def duplicated_lines(staging: DataFrame) -> DataFrame:
    """Files with lines ingested more than once: lines repeated and extra copies."""
    copied, _ = apart(staging.select(*LINE), ["source_file"], copied_files(staging))
    per_line = gathered(copied, LINE).groupBy(*LINE).agg(F.count("*").alias("n"))
    return (
        per_line.where(F.col("n") > 1)
        .groupBy("source_file")
        .agg(
            F.count("*").cast("int").alias("duplicated_lines"),
            F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"),
        )
    )


def _number_text(c: Column) -> Column:
    """Shortest text that reads back to the same double; 'nan', 'inf', '-inf' for specials."""
    return (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(c.cast("string"))
    )


def _text(c: Column, dtype) -> Column:
    name = dtype.typeName()
    if name == "timestamp":
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    if name == "double":
        return _number_text(c)
    return c.cast("string")


def _distinct_key(c: Column, dtype) -> Column:
    """Text that is equal exactly when two values count as the same distinct value.

    Doubles compare numerically: 0.0 and -0.0 are one value and every NaN is one value.
    """
    if dtype.typeName() == "double":
        return F.when(c == 0, F.lit("0")).when(F.isnan(c), F.lit("nan")).otherwise(
            c.cast("string"))
    return c.cast("string")


def profile(staging: DataFrame) -> DataFrame:
    """Per staging column: rows, NULLs, distinct non-NULL values, smallest and largest value.

    Two passes over the rows: one plain aggregate for counts and extremes, and one
    aggregate over (column, value) pairs, partially combined on the map side, for
    the distinct counts. Neither multiplies rows before the map-side combine.
    """
    fields = list(STAGING_SCHEMA.fields)
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    wide = staging.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                _text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
                _text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
            )
            for i, f in enumerate(fields)
        ]
    )
    extremes = wide.select(F.col("_rows").alias("rows"), F.explode(rows).alias("p")).select(
        "p.column_name", "rows", "p.nulls", "p.min_value", "p.max_value"
    )
    pairs = staging.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"),
                             _distinct_key(F.col(f.name), f.dataType).alias("v"))
                    for f in fields
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.v").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(
        F.count("*").alias("distinct_values")
    )
    return extremes.join(distinct, "column_name", "left").select(
        "column_name",
        "rows",
        "nulls",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value",
        "max_value",
    )


def late_files(staging: DataFrame, max_days: int = 365) -> DataFrame:
    """Files received more than ``max_days`` after the end of their latest data year."""
    per_file = staging.groupBy("source_file").agg(
        F.max("year").alias("max_year"),
        F.max("received_at").alias("received_at"),
        F.count_distinct("line_no").cast("int").alias("rows"),
    ).where(F.col("max_year").isNotNull())
    year_end = F.try_make_timestamp(
        F.col("max_year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    seconds = F.unix_seconds("received_at") - F.unix_seconds(year_end)
    days = F.floor(seconds / 86400).cast("int")
    return per_file.select(
        "source_file", "max_year", "received_at", days.alias("lateness_days"), "rows"
    ).where(F.col("lateness_days") > max_days)


CELL = ["state", "year", "gender", "education"]


def cells(staging: DataFrame) -> DataFrame:
    """Staged rows with a complete cell key: names without trailing blanks as state, education."""
    rows = staging.where(
        F.col("state").isNotNull() & F.col("year").isNotNull() & F.col("gender").isNotNull()
        & F.col("mother_education_level").isNotNull()
    )
    return rows.withColumn("state", name_key("state")).withColumn(
        "education", name_key("mother_education_level")
    )


def latest_cells(staging: DataFrame) -> DataFrame:
    """Most recently received figures of every staged cell (area, year, gender, education)."""
    latest = F.max(
        F.struct(
            "received_at", "source_file", "line_no", "births", "mother_average_age",
            "average_birth_weight",
        )
    ).alias("w")
    columns = [*CELL, "received_at", "source_file", "line_no", "births", "mother_average_age", "average_birth_weight"]
    return gathered(cells(staging).select(*columns), CELL).groupBy(*CELL).agg(latest).select(
        *CELL,
        "w.births",
        "w.mother_average_age",
        "w.average_birth_weight",
        "w.source_file",
    )


def revisions(staging: DataFrame) -> DataFrame:
    """Cells delivered by several files: first and latest births and receipt times.

    Most cells come in one file. They are told by small numbers and left out, so that only the
    others are sorted. Cells that share a number are told apart afterwards.
    """
    order = F.struct("received_at", "source_file", "line_no", "births")
    rows = cells(staging).select(*CELL, "received_at", "source_file", "line_no", "births", F.xxhash64(*CELL).alias("_cell"))
    files = gathered(rows.select("_cell", F.xxhash64("source_file").alias("_file")), ["_cell"])
    several = files.groupBy("_cell").agg(F.min("_file").alias("_low"), F.max("_file").alias("_high")).where("_low < _high").select("_cell")
    # Hashing the few cells spares sorting all rows for the join.
    out = gathered(rows.join(several.hint("shuffle_hash"), "_cell", "left_semi"), CELL).groupBy(*CELL).agg(
        F.count_distinct("source_file").cast("int").alias("deliveries"),
        F.min(order).alias("f"),
        F.max(order).alias("l"),
    )
    return out.where(F.col("deliveries") >= 2).select(
        *CELL,
        "deliveries",
        F.col("f.births").alias("first_births"),
        F.col("l.births").alias("latest_births"),
        F.col("f.received_at").alias("first_received"),
        F.col("l.received_at").alias("latest_received"),
    )


def revision_triangle(staging: DataFrame) -> DataFrame:
    """Births of each data year as known at the end of every calendar year (UTC) since its first delivery.

    Each cell counts with its latest row received by then. Only a cell's changes are summed,
    one per calendar year in which it was delivered, and added up over the calendar.
    """
    known_year = F.year(F.to_utc_timestamp("received_at", F.current_timezone()))
    latest = cells(staging).groupBy(*CELL, known_year.alias("known_year")).agg(
        F.max(F.struct("received_at", "source_file", "line_no", "births"))["births"].alias("births"))
    per_cell = Window.partitionBy(*CELL).orderBy("known_year")
    steps = latest.select(
        "year", "known_year", "births", F.lag("births").over(per_cell).alias("old"), (F.row_number().over(per_cell) == 1).alias("new"))
    changes = steps.groupBy("year", "known_year").agg(
        F.count_if("new").alias("cells"),
        F.sum(F.col("births").isNotNull().cast("int") - F.col("old").isNotNull().cast("int")).alias("filled"),
        F.sum(F.coalesce("births", F.lit(0)).cast("long") - F.coalesce("old", F.lit(0))).alias("births"))
    last = staging.agg(F.max(known_year).alias("last"))
    calendar = changes.groupBy("year").agg(F.min("known_year").alias("first")).join(F.broadcast(last)).select(
        "year", F.explode(F.sequence("first", "last")).alias("known_year"))
    by_year = Window.partitionBy("year").orderBy("known_year")
    totals = calendar.join(changes, ["year", "known_year"], "left").select(
        "year", "known_year", *[F.sum(c).over(by_year).alias(c) for c in ("cells", "filled", "births")])
    births = totals.withColumn("births", F.when(F.col("filled") > 0, F.col("births")))
    return births.select("year", "known_year", "cells", "births", (F.col("births") - F.lag("births").over(by_year)).alias("change"))


def orphan_facts(facts: DataFrame, state_dim: DataFrame, education_dim: DataFrame,
                 year_dim: DataFrame) -> DataFrame:
    """Fact keys missing from their dimension, with the fact rows holding each."""
    parts = [
        ("state", "state_id", state_dim),
        ("education", "education_id", education_dim),
        ("year", "year", year_dim),
    ]
    out = None
    for dim_name, key, dim in parts:
        missing = (
            facts.join(dim.select(key).distinct(), key, "left_anti")
            .groupBy(key)
            .agg(F.count("*").alias("fact_rows"))
            .select(
                F.lit(dim_name).alias("dimension"),
                F.col(key).cast("string").alias("missing_key"),
                "fact_rows",
            )
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def unused_members(state_dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored area members that no fact uses."""
    return state_dim.join(facts.select("state_id").distinct(), "state_id", "left_anti").select(
        "state_id", name_key("state_name").alias("state_name")
    )


def leap_flags(year_dim: DataFrame) -> DataFrame:
    """Stored years whose leap flag is missing or wrong."""
    expected = is_leap("year")
    return year_dim.where(F.col("is_leap").isNull() | (F.col("is_leap") != expected)).select(
        "year", "is_leap", expected.alias("expected")
    )


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Composed (NFC) and case-folded form of each name."""
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).casefold()
    )


def name_variants(staging: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Written area names that fold to the same name: case, composition and blanks aside.

    Folding runs once per distinct written name, not once per staged row.
    """
    staged = staging.where(F.col("state").isNotNull()).groupBy(
        name_key("state").alias("name")
    ).agg(F.count("*").alias("staged_rows"))
    stored = state_dim.where(F.col("state_name").isNotNull()).select(
        name_key("state_name").alias("name"), F.lit(True).alias("stored")
    ).distinct()
    names = staged.join(stored, "name", "full_outer").select(
        "name",
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        F.coalesce("stored", F.lit(False)).alias("stored"),
    )
    folded = names.withColumn(
        "fold", F.regexp_replace(F.ltrim(fold_name("name")), " +", " ")
    )
    shared = F.count("*").over(Window.partitionBy("fold"))
    return folded.withColumn("_n", shared).where(F.col("_n") >= 2).select(
        "fold", "name", "staged_rows", "stored"
    )
