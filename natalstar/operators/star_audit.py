"""Checks of a stored star that read only the facts of years that have changed.

Loads store measures of their facts by year and key, with a checksum. Missing keys, keys
without a member and keys that are too long follow from these alone. Only the search for
repeated grains reads facts, and only those of years whose checksum is not that of the last
audit. Results of the other years are taken over.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstar.sources.star_store import StarStore, list_dirs, path_exists, write_marker
from natalstar.sources.tables import FIELD_WIDTHS, Star

GRAIN = ["state_id", "education_id", "year", "gender"]
KEY_SCHEMA = "year int, section string, member string, facts long, checksum decimal(38,0)"
GRAIN_SCHEMA = "state_id string, education_id string, year int, gender string, rows long"
#: Section of the stored measures, key column, its dimension, and its greatest width.
KEYS = [
    ("state", "state_id", "state_dim", FIELD_WIDTHS["state_abbreviation"]),
    ("education", "education_id", "education_dim", FIELD_WIDTHS["education_level_code"]),
    ("gender", "gender", None, FIELD_WIDTHS["gender"]),
    ("total", "year", "year_dim", None)]
NAMES = {"state_dim": ("state_name", FIELD_WIDTHS["state"]), "education_dim": ("education_name", FIELD_WIDTHS["mother_education_level"])}


def _too_long(text: str, width: int | None) -> Column:
    return F.char_length(F.rtrim(text)) > width if width else F.lit(False)


def _violations(rows: DataFrame, column: str, rules: dict[str, Column]) -> DataFrame:
    """One row per rule that a row of (``year``, ``key``, ``rows``) breaks; ``key`` is a value of ``column``."""
    broken = F.array_compact(F.array(*[F.when(broken, f"{column} {rule}") for rule, broken in rules.items()]))
    values = [F.col("key").alias(c) if c == column else F.lit(None).cast("string").alias(c) for c in ("state_id", "education_id", "gender")]
    return rows.select(F.explode(broken).alias("rule"), "year", *values, "rows")


def key_violations(keys: DataFrame, star: Star) -> DataFrame:
    """Facts whose keys are missing, too long or without member, from ``keys`` (``KEY_SCHEMA``)."""
    found = None
    for section, column, dim, width in KEYS:
        key = F.col("year").cast("string") if column == "year" else F.col("member")
        rows = keys.where(F.col("section") == section).select("year", key.alias("key"), F.col("facts").alias("rows"))
        rules = {"missing": F.isnull("key"), "too long": _too_long("key", width)}
        if dim:
            known = getattr(star, dim).select(F.col(column).cast("string").alias("key"), F.lit(True).alias("known")).distinct()
            rows = rows.join(known, "key", "left")
            rules["without member"] = F.isnotnull("key") & F.isnull("known")
        part = _violations(rows, column, rules)
        found = part if found is None else found.unionByName(part)
    return found


def member_violations(star: Star) -> DataFrame:
    """Members that share a key or have none, and names that are too long. ``rows`` counts members."""
    found = None
    for _, column, dim, _ in KEYS:
        if dim:
            name, width = NAMES.get(dim, (column, None))
            members = getattr(star, dim).groupBy(F.col(column).alias("_key")).agg(
                F.count("*").alias("rows"), F.coalesce(F.max(_too_long(name, width)), F.lit(False)).alias("long"))
            year = F.col("_key") if column == "year" else F.lit(None).cast("int")
            rows = members.select(year.alias("year"), F.col("_key").cast("string").alias("key"), "rows", "long")
            part = _violations(rows, column, {
                "of several members": F.isnotnull("key") & (F.col("rows") > 1), "of member missing": F.isnull("key"), "with a name too long": F.col("long")})
            found = part if found is None else found.unionByName(part)
    return found


def _in_years(years: list[int | None]) -> Column:
    return F.col("year").isin([y for y in years if y is not None]) | (F.isnull("year") if None in years else F.lit(False))


def audit(store: StarStore) -> DataFrame:
    """Every broken rule of the star in ``store``: ``rule``, ``year``, the keys it concerns, and the number of ``rows``.

    Results are kept below the store's root. An audit that stops half-way is not taken up by
    later ones. NULL keys of a grain count as equal. Facts of a base star have no stored
    measures and are read for their checksum every time.
    """
    spark, folder = store.spark, os.path.join(store.root, "audits")
    runs = list_dirs(spark, folder)
    done = [run for run in runs if path_exists(spark, os.path.join(run, "done"))]
    last = max((int(run.rsplit("=", 1)[1]) for run in runs), default=0)
    run = os.path.join(folder, f"run={last + 1:08}")

    # A load stored without checksums makes its years count as changed.
    whole = F.when(F.count("checksum") == F.count("*"), F.sum("checksum"))
    # Measures first: facts of a load committed in between are checked now, and again next time.
    measures, star = store.measures(), store.star()
    measures.groupBy("year", "section", "member").agg(
        F.sum("facts").alias("facts"), whole.cast("decimal(38,0)").alias("checksum")).write.parquet(os.path.join(run, "keys"))
    keys = spark.read.schema(KEY_SCHEMA).parquet(os.path.join(run, "keys"))

    def years(of: DataFrame) -> DataFrame:
        return of.where("section = 'total'").select("year", "facts", "checksum")

    now, old = years(keys), spark.createDataFrame([], GRAIN_SCHEMA)
    same = []
    if done:
        before = years(spark.read.schema(KEY_SCHEMA).parquet(os.path.join(max(done), "keys"))).toDF("_year", "_facts", "_checksum")
        equal = F.col("year").eqNullSafe(F.col("_year")) & (F.col("facts") == F.col("_facts")) & (F.col("checksum") == F.col("_checksum"))
        # No longer than the list of year folders that a scan of the facts plans with.
        same = [r.year for r in now.join(before, equal, "left_semi").collect()]
        old = spark.read.schema(GRAIN_SCHEMA).parquet(os.path.join(max(done), "grains")).where(_in_years(same))
    facts = star.birth_fact.where(~F.coalesce(_in_years(same), F.lit(False)))
    fresh = facts.groupBy(*GRAIN).agg(F.count("*").alias("rows")).where("rows > 1")
    fresh.unionByName(old).write.parquet(os.path.join(run, "grains"))
    write_marker(spark, os.path.join(run, "done"))

    grains = spark.read.schema(GRAIN_SCHEMA).parquet(os.path.join(run, "grains"))
    repeated = grains.select(F.lit("grain repeated").alias("rule"), "year", "state_id", "education_id", "gender", "rows")
    return repeated.unionByName(key_violations(keys, star)).unionByName(member_violations(star))
