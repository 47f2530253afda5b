"""Dimension members derived from staged rows and key resolution against a star.

The load keys an area by the first code delivered for its name and an
education level by the first code delivered for its description. "First" is
arrival order: received_at, then source_file, then line_no. Every "first of"
below is a ``min`` over a struct led by that order, which Spark aggregates
partially on each map task, so a name that holds a large share of the rows
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalstar.functions.expressions import is_leap, name_key

# (staged name column, staged code column, dimension key, dimension name) per kind.
KINDS = {
    "state": ("state", "state_abbreviation", "state_id", "state_name"),
    "education": ("mother_education_level", "education_level_code", "education_id",
                  "education_name"),
}


def first_of(value: Column, when: Column | None = None) -> Column:
    """The ``value`` of the earliest arriving row (optionally among rows meeting ``when``)."""
    s = F.struct(
        F.col("received_at").alias("r"),
        F.col("source_file").alias("f"),
        F.col("line_no").alias("l"),
        value.alias("v"),
    )
    return F.min(s if when is None else F.when(when, s))["v"]


def first_codes(staging: DataFrame, kind: str) -> DataFrame:
    """One row per staged name: the name (trailing blanks removed) and its first non-NULL code.

    ``code`` is NULL for a name never delivered with a code.
    """
    name_col, code_col, _, _ = KINDS[kind]
    rows = staging.where(F.col(name_col).isNotNull())
    return rows.groupBy(name_key(name_col).alias("name")).agg(
        first_of(F.rtrim(code_col), F.col(code_col).isNotNull()).alias("code"),
        F.count("*").alias("rows"),
    )


def stored_names(dim: DataFrame, kind: str) -> DataFrame:
    """Stored members as (name, key), names without trailing blanks, one key per name."""
    _, _, key, name = KINDS[kind]
    return dim.where(F.col(name).isNotNull()).groupBy(name_key(name).alias("name")).agg(
        F.min(key).alias("key")
    )


def derived_members(staging: DataFrame, kind: str) -> DataFrame:
    """Members a dimension would hold if built from staged rows alone."""
    _, _, key, name = KINDS[kind]
    return first_codes(staging, kind).where(F.col("code").isNotNull()).select(
        F.col("code").alias(key), F.col("name").alias(name)
    )


def year_members(staging: DataFrame) -> DataFrame:
    """Distinct staged years with their leap flag."""
    years = staging.where(F.col("year").isNotNull()).select("year").distinct()
    return years.select("year", is_leap("year").alias("is_leap"))


def new_names(staging: DataFrame, dim: DataFrame, kind: str) -> DataFrame:
    """Staged names the stored dimension lacks, with the code each would be keyed by."""
    _, _, key, _ = KINDS[kind]
    fresh = first_codes(staging, kind).join(stored_names(dim, kind), "name", "left_anti")
    used = dim.select(F.col(key).alias("code"), F.lit(True).alias("in_use")).distinct()
    return fresh.join(used, "code", "left").select(
        "name", "code", "rows", F.coalesce("in_use", F.lit(False)).alias("key_in_use")
    )


def name_keys(staging: DataFrame, dim: DataFrame, kind: str) -> DataFrame:
    """Key of every staged name: the stored key when the name is known, else its first code."""
    firsts = first_codes(staging, kind).select("name", "code")
    stored = stored_names(dim, kind)
    return firsts.join(stored, "name", "left").select(
        "name", F.coalesce("key", "code").alias("key")
    )


def encode(staging: DataFrame, state_dim: DataFrame, education_dim: DataFrame,
           delivered: DataFrame | None = None) -> DataFrame:
    """Staged rows with state and education replaced by their member keys.

    ``delivered`` are the rows that names get their first codes from, by default ``staging``.
    Copies of lines don't change those, so it saves work to give the rows with their copies.

    The name-to-key maps have one row per distinct name; adaptive execution
    broadcasts them when their measured size allows and shuffles otherwise.
    """
    delivered = staging if delivered is None else delivered
    skeys = name_keys(delivered, state_dim, "state").select(
        F.col("name").alias("_sname"), F.col("key").alias("_skey")
    )
    ekeys = name_keys(delivered, education_dim, "education").select(
        F.col("name").alias("_ename"), F.col("key").alias("_ekey")
    )
    out = (
        staging.withColumn("_sname", name_key("state"))
        .withColumn("_ename", name_key("mother_education_level"))
        .join(skeys, "_sname", "left")
        .join(ekeys, "_ename", "left")
    )
    return out.withColumn("state", F.col("_skey")).withColumn(
        "mother_education_level", F.col("_ekey")
    ).drop("_sname", "_ename", "_skey", "_ekey")


def key_conflicts(staging: DataFrame, state_dim: DataFrame, education_dim: DataFrame
                  ) -> DataFrame:
    """Member keys that two different names would share after the staged names join the star."""
    parts = []
    for kind, dim in (("state", state_dim), ("education", education_dim)):
        _, _, key, name = KINDS[kind]
        stored = dim.select(
            F.col(key).alias("member_key"),
            name_key(name).alias("name"),
            name_key(name).alias("stored_name"),
        )
        fresh = (
            first_codes(staging, kind)
            .join(stored_names(dim, kind), "name", "left_anti")
            .where(F.col("code").isNotNull())
            .select(
                F.col("code").alias("member_key"), "name", F.lit(None).cast("string")
                .alias("stored_name")
            )
        )
        parts.append(stored.unionByName(fresh).withColumn("kind", F.lit(kind)))
    members = parts[0].unionByName(parts[1])
    return (
        members.groupBy("kind", "member_key")
        .agg(F.count_distinct("name").alias("names"), F.max("stored_name").alias("stored_name"))
        .where(F.col("names") >= 2)
        .select("kind", "member_key", F.col("names").cast("int"), "stored_name")
    )


def code_conflicts(staging: DataFrame) -> DataFrame:
    """Area names delivered with several codes: each (name, code) pair and which one wins."""
    rows = staging.where(F.col("state").isNotNull() & F.col("state_abbreviation").isNotNull())
    arrival = F.struct("received_at", "source_file", "line_no")
    pairs = rows.groupBy(
        name_key("state").alias("state_name"), F.rtrim("state_abbreviation").alias("code")
    ).agg(
        F.count("*").alias("rows"),
        F.min("received_at").alias("first_seen"),
        F.min(arrival).alias("_first"),
    )
    by_name = Window.partitionBy("state_name")
    return (
        pairs.withColumn("_codes", F.count("*").over(by_name))
        .withColumn("_earliest", F.min("_first").over(by_name))
        .where(F.col("_codes") >= 2)
        .select(
            "state_name",
            "code",
            "rows",
            "first_seen",
            (F.col("_first") == F.col("_earliest")).alias("winner"),
        )
    )


def code_mismatches(staging: DataFrame, education_dim: DataFrame) -> DataFrame:
    """Staged rows with a known description whose code is NULL or differs from the stored key."""
    stored = stored_names(education_dim, "education").select(
        F.col("name").alias("_ename"), F.col("key").alias("education_id")
    )
    rows = staging.where(F.col("mother_education_level").isNotNull()).withColumn(
        "_ename", name_key("mother_education_level")
    )
    code = F.rtrim("education_level_code")
    return (
        rows.join(stored, "_ename")
        .where(F.col("education_level_code").isNull() | (code != F.col("education_id")))
        .groupBy("education_id", code.alias("delivered_code"))
        .agg(F.count("*").alias("rows"))
    )
