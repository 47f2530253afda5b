"""The star as named tables for SQL users, laid out by the grain of its facts.

``publish`` saves the four tables of a star so that their keys hold: every fact has its
members, and no two facts share area, education level, year and gender. Facts that would
break this are set aside, each with the reason. ``attach`` gives the tables their names in
any later session, from the folder alone.

Facts lie in buckets of their grain. Looking for repeated grains, or joining new rows to
stored facts by grain, therefore never shuffles the stored ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstar.functions.expressions import name_key
from natalstar.session import ensure_checkpoint_dir
from natalstar.sources.tables import EDUCATION_DIM_SCHEMA, FACT_SCHEMA, STATE_DIM_SCHEMA, YEAR_DIM_SCHEMA, Star

GRAIN = ["state_id", "education_id", "year", "gender"]
MEASURES = ["births", "age", "weight"]
MEMBERS = {"state_dim": STATE_DIM_SCHEMA, "year_dim": YEAR_DIM_SCHEMA, "education_dim": EDUCATION_DIM_SCHEMA}


def _agree(measure: str) -> Column:
    """True if all facts of a group have the same value, or all have none."""
    same = F.min(measure).eqNullSafe(F.max(measure))
    return same & F.count(measure).isin(F.lit(0), F.count("*"))


def _with_reason(facts: DataFrame, star: Star) -> DataFrame:
    """``facts`` with ``reason``: the keys that have no member, or '' if none is missing."""
    reasons = [F.when(F.col("gender").isNull(), "no gender")]
    for name, schema in MEMBERS.items():
        key = schema.names[0]
        known = getattr(star, name).select(key, F.lit(True).alias(f"_{name}")).distinct()
        facts = facts.join(known, key, "left")
        reasons.append(F.when(F.col(f"_{name}").isNull(), f"{key} without member"))
    return facts.withColumn("reason", F.concat_ws(", ", *reasons)).drop(*[f"_{name}" for name in MEMBERS])


def publish(spark: SparkSession, star: Star, folder: str, database: str, buckets: int | None = None) -> None:
    """Save ``star`` in the new ``folder`` and name its tables in ``database``.

    Facts that agree in every column count once. A grain with several different facts is set
    aside whole. All members are published; names lose trailing blanks. ``buckets`` (the
    session's shuffle partitions unless given) should keep a bucket within a task's memory.
    The layout is written last, so nobody can attach a star that is only partly there.
    """
    ensure_checkpoint_dir(spark)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    facts = star.birth_fact.select(*FACT_SCHEMA.names)
    agreed = _agree("births") & _agree("age") & _agree("weight")
    grains = facts.groupBy(*GRAIN).agg(*[F.min(m).alias(m) for m in MEASURES], agreed.alias("_agreed"))
    # Read from its own table, a grain with very many facts can be split between tasks in the join below.
    several = grains.where("not _agreed").select(*GRAIN, F.lit("several facts").alias("_several")).checkpoint()

    _name_tables(spark, folder, database, buckets)
    for name, schema in MEMBERS.items():
        columns = [name_key(c).alias(c) if c.endswith("_name") else F.col(c) for c in schema.names]
        getattr(star, name).select(*columns).write.insertInto(f"{database}.{name}")
    valid = _with_reason(grains.where("_agreed"), star).where("reason = ''")
    valid.select(*FACT_SCHEMA.names).repartition(buckets, *GRAIN).write.insertInto(f"{database}.birth_fact")

    reason = F.concat_ws(", ", F.nullif("reason", F.lit("")), "_several")
    others = _with_reason(facts, star).join(several, GRAIN, "left").withColumn("reason", reason).where("reason <> ''")
    others.select(*FACT_SCHEMA.names, "reason").distinct().write.parquet(os.path.join(folder, "set_aside"))
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(os.path.join(folder, "layout"))


def _name_tables(spark: SparkSession, folder: str, database: str, buckets: int) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    grain = ", ".join(GRAIN)
    for name, schema in (MEMBERS | {"birth_fact": FACT_SCHEMA}).items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        layout = f"CLUSTERED BY ({grain}) SORTED BY ({grain}) INTO {buckets} BUCKETS" if name == "birth_fact" else ""
        place = os.path.join(folder, name).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {database}.{name} ({columns}) USING parquet {layout} LOCATION '{place}'")


def attach(spark: SparkSession, folder: str, database: str) -> None:
    """Name the tables of the star published in ``folder`` in this session's ``database``."""
    buckets = spark.read.schema("buckets int").parquet(os.path.join(folder, "layout")).first().buckets
    _name_tables(spark, folder, database, buckets)


def set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """Facts that were not published, each once, with the ``reason``."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    return spark.read.schema(f"{schema}, reason string").parquet(os.path.join(folder, "set_aside"))


def repeated_grains(facts: DataFrame) -> DataFrame:
    """Grains that occur more than once in ``facts``, with their number of ``facts``."""
    return facts.groupBy(*GRAIN).agg(F.count("*").alias("facts")).where("facts > 1")


def already_published(rows: DataFrame, database: str) -> DataFrame:
    """Those of ``rows`` (with the columns of the grain) whose grain the published star already has."""
    return rows.join(rows.sparkSession.table(f"{database}.birth_fact").select(*GRAIN), GRAIN, "left_semi")
