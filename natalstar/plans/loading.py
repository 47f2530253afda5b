"""Load jobs: staged or CSV files onto a star, one all-or-nothing load per file.

Each job takes (spark, folder), where ``folder`` holds the staged rows
(``birth_staging``), the inbox lines (``registry_lines``) and the stored star.
The stored star is never modified: loads are written under the session's
output folder as committed load folders on top of it (see
:mod:`natalstar.sources.star_store`).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstar.functions.expressions import is_finite, name_key
from natalstar.operators import report as R
from natalstar.operators.load import NAME_ORDER, STAGED_ORDER, judge_files
from natalstar.operators.load_reasons import broken_rules
from natalstar.operators.members import stored_names
from natalstar.operators.quality import gathered
from natalstar.plans.reporting import SAMPLE_SPANS
from natalstar.session import new_output_dir, stored
from natalstar.sources import csv_lines
from natalstar.sources.star_store import StarStore, list_dirs, path_exists, rename, write_by_year
from natalstar.sources.tables import CSV_COLUMNS, FACT_SCHEMA, Star, read_table


def load_files(spark: SparkSession, batch: DataFrame, store: StarStore,
               order: list[str] = STAGED_ORDER) -> DataFrame:
    """Load the files of ``batch`` that no committed load decided; return all verdicts.

    Files already decided by a committed load are skipped, so re-running after
    a stop never loads an accepted file twice. ``batch`` is read several times.
    """
    pending = batch
    if store.committed():
        pending = stored(batch.join(store.verdicts().select("source_file"), "source_file", "left_anti"), "pending")
    if pending.isEmpty():
        return store.verdicts()
    result = judge_files(pending, store.star(), order)
    members = (
        result.state_members.select(
            F.lit("state").alias("kind"), F.col("state_id").alias("member_key"),
            F.col("state_name").alias("member_name"), "first_file")
        .unionByName(result.year_members.select(
            F.lit("year").alias("kind"), F.col("year").cast("string").alias("member_key"),
            F.lit(None).cast("string").alias("member_name"), "first_file"))
        .unionByName(result.education_members.select(
            F.lit("education").alias("kind"), F.col("education_id").alias("member_key"),
            F.col("education_name").alias("member_name"), "first_file"))
    )
    store.commit(result.verdicts, result.state_members, result.year_members,
                 result.education_members, result.facts, members)
    return store.verdicts()


def _verdict_columns(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("source_file", "received_at", "data_rows", "accepted")


def staged_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every staged file onto the stored star, file by file; one verdict per file."""
    store = StarStore(spark, new_output_dir(spark, "staged_file_load"), Star.read(spark, folder))
    return _verdict_columns(load_files(spark, read_table(spark, folder, "birth_staging"), store))


def staged_load_new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members the per-file staged load appends to the stored star's dimensions."""
    store = StarStore(spark, new_output_dir(spark, "staged_load_new_members"),
                      Star.read(spark, folder))
    load_files(spark, read_table(spark, folder, "birth_staging"), store)
    return store.new_members()


def staging_rebuild_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star from nothing by loading every staged file in arrival order.

    The rebuild is written beside the current star and moved into place with
    one rename once it is complete.
    """
    root = new_output_dir(spark, "staging_rebuild_load")
    building = os.path.join(root, "_building")
    store = StarStore(spark, building)
    load_files(spark, read_table(spark, folder, "birth_staging"), store)
    final = os.path.join(root, "star")
    if not rename(spark, building, final):
        raise RuntimeError(f"could not move the rebuilt star to {final}")
    return _verdict_columns(StarStore(spark, final).verdicts())


def report_after_staged_load(spark: SparkSession, folder: str) -> DataFrame:
    """The typed consolidated report over every year of the star after the staged load."""
    store = StarStore(spark, new_output_dir(spark, "report_after_staged_load"),
                      Star.read(spark, folder))
    load_files(spark, read_table(spark, folder, "birth_staging"), store)
    return R.consolidated(store.star(), 2147483647)


def load_lines(spark: SparkSession, lines: DataFrame, store: StarStore, quarantine: str, line_breaks: bool = False) -> DataFrame:
    """Parse the CSV ``lines`` of delivered files and load each file onto ``store``, all or nothing.

    With ``line_breaks``, quoted fields may hold line breaks, and records take the place of
    lines; a file whose last quote stays open is rejected. Lines or records that do not parse
    are written to the folder ``quarantine`` with their file, first line and reason, and their
    whole file is rejected. Files load in file-name order. Returns source_file, data_lines (or
    records, without the first and blank ones) and accepted for every file.
    """
    if line_breaks:
        records = stored(csv_lines.records(lines), "records")
        parsed = stored(csv_lines.parse(records.drop("open")), "parsed")
        # The first record is skipped, but not that its quote never closes.
        headers = records.where("open AND line_no = 1").select("source_file", "line_no", "line", F.lit("quote").alias("reason"))
    else:
        parsed = stored(csv_lines.parse(lines), "parsed")
        headers = parsed.where("false").select("source_file", "line_no", "line", "reason")
    rejected = parsed.where("reason IS NOT NULL").select("source_file", "line_no", "line", "reason").unionByName(headers)
    rejected.write.parquet(quarantine)
    broken = spark.read.schema(rejected.schema).parquet(quarantine).select("source_file").distinct()
    rows = (
        parsed.join(broken, "source_file", "left_anti")
        .drop("line", "reason")
        .withColumn("received_at", F.lit(None).cast("timestamp"))
    )
    verdicts = load_files(spark, stored(rows, "rows"), store, NAME_ORDER)
    data_lines = parsed.groupBy("source_file").agg(F.count("*").cast("int").alias("data_lines"))
    files = lines.select("source_file").distinct()
    return (
        files.join(data_lines, "source_file", "left")
        .join(broken.withColumn("_broken", F.lit(True)), "source_file", "left")
        .join(verdicts.select("source_file", F.col("accepted").alias("_ok")), "source_file",
              "left")
        .select(
            "source_file",
            F.coalesce("data_lines", F.lit(0)).cast("int").alias("data_lines"),
            F.when(F.col("_broken"), False).otherwise(F.coalesce("_ok", F.lit(True)))
            .alias("accepted"),
        )
    )


def csv_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inbox lines of ``folder`` onto its stored star, file by file; one verdict per file."""
    root = new_output_dir(spark, "csv_file_load")
    store = StarStore(spark, os.path.join(root, "star"), Star.read(spark, folder))
    return load_lines(spark, read_table(spark, folder, "registry_lines"), store, os.path.join(root, "quarantine"))


def wrapped_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load files whose quoted fields hold line breaks onto the stored star; one verdict per file."""
    root = new_output_dir(spark, "wrapped_file_load")
    store = StarStore(spark, os.path.join(root, "star"), Star.read(spark, folder))
    lines = read_table(spark, folder, "wrapped_lines")
    return load_lines(spark, lines, store, os.path.join(root, "quarantine"), line_breaks=True).withColumnRenamed("data_lines", "records")


def load_inbox(spark: SparkSession, inbox: str, star: str, glob: str = "*.csv", name: Column | None = None,
               line_breaks: bool = False) -> DataFrame:
    """Load the CSV files under the folder ``inbox`` into the star stored at ``star``.

    The star starts empty and grows with every call. Files that have a verdict from an
    earlier call are skipped, so a stopped load can be called again. Verdicts and
    quarantined lines are kept beside the star. ``name`` names the files, by default by
    their path. ``line_breaks`` says that quoted fields may hold line breaks. Returns the verdicts of all calls; :func:`stored_report` reports on the star.
    """
    schema = "source_file string, data_lines int, accepted boolean"
    run, deliveries = uuid.uuid4().hex[:12], os.path.join(star, "deliveries")

    def verdicts() -> DataFrame:
        runs = [d for d in list_dirs(spark, deliveries) if path_exists(spark, os.path.join(d, "_SUCCESS"))]
        return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)

    lines = csv_lines.read_delivered_files(spark, inbox, glob, name)
    if path_exists(spark, deliveries):
        lines = lines.join(verdicts(), "source_file", "left_anti")
    load_lines(spark, lines, StarStore(spark, star), os.path.join(star, "quarantine", run), line_breaks).write.parquet(os.path.join(deliveries, run))
    return verdicts()


def stored_report(spark: SparkSession, star: str, n: int | None = 2147483647, collation: str | None = None) -> DataFrame:
    """The typed consolidated report over the first ``n`` years of the star that loads have stored at ``star``.

    It merges the measures that every load has stored, so its cost doesn't grow with the facts.
    """
    store = StarStore(spark, star)
    return R.consolidated_from_partials(store.measures(), store.star(), n, collation=collation)


def print_stored_report(spark: SparkSession, star: str, path: str, n: int | None = 2147483647,
                        collation: str | None = None) -> DataFrame:
    """The stored report as fixed-width text: written as one file below ``path``, returned as (line_no, line)."""
    lines = R.report_lines(stored_report(spark, star, n, collation).cache()).cache()
    R.write_lines(lines, path)
    return lines


def report_session_printout(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inbox lines into an empty star, then print its report for 1, 0, 2 and -1 years in a later session."""
    root = new_output_dir(spark, "report_session_printout")
    star = os.path.join(root, "star")
    load_lines(spark, read_table(spark, folder, "registry_lines"), StarStore(spark, star), os.path.join(root, "quarantine")).write.parquet(
        os.path.join(root, "verdicts"))
    later, printed = spark.newSession(), None
    for n in SAMPLE_SPANS:
        lines = print_stored_report(later, star, os.path.join(root, f"report-{n}"), n, "UNICODE").select(F.lit(n).alias("n"), "line_no", "line")
        printed = lines if printed is None else printed.unionAll(lines)
    return printed


def load_verdict_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every load rule that each rejected staged file breaks."""
    batch, star = read_table(spark, folder, "birth_staging"), Star.read(spark, folder)
    return broken_rules(star, judge_files(batch, star))


def csv_multiline_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the inbox files read with line breaks in quoted fields; others are quarantined."""
    root = new_output_dir(spark, "csv_multiline_records")
    parsed = csv_lines.parse_records(read_table(spark, folder, "registry_lines"))
    parsed.write.parquet(os.path.join(root, "parsed"))
    parsed = spark.read.parquet(os.path.join(root, "parsed"))
    parsed.where("reason IS NOT NULL").select("source_file", "line_no", "line", "reason").write.parquet(os.path.join(root, "quarantine"))
    return parsed.where("reason IS NULL").select("source_file", "line_no", "line_count", *CSV_COLUMNS)


def csv_parse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every inbox data line into a typed staging row and write the staging table."""
    rows = csv_lines.parsed_rows(read_table(spark, folder, "registry_lines"))
    out = os.path.join(new_output_dir(spark, "csv_parse_rows"), "birth_staging")
    rows.write.parquet(out)
    return spark.read.parquet(out).select(*rows.columns)


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox lines that cannot become staged rows, written to a quarantine folder."""
    rejected = csv_lines.rejected_lines(read_table(spark, folder, "registry_lines"))
    out = os.path.join(new_output_dir(spark, "csv_rejected_lines"), "quarantine")
    rejected.write.parquet(out)
    return spark.read.parquet(out).select(*rejected.columns)


def csv_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox files whose first line is not the expected header."""
    return csv_lines.header_status(read_table(spark, folder, "registry_lines"))


def latest_revision_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged rows into the stored facts: each grain keeps its latest values.

    The stored facts are first laid out as a year-partitioned table with one row
    per grain (exact repeats once; differing repeats keep the largest births, age,
    weight); the merge then rewrites only the year partitions that staged rows
    touch.
    """
    facts = read_table(spark, folder, "birth_fact")
    staging = read_table(spark, folder, "birth_staging")
    out = os.path.join(new_output_dir(spark, "latest_revision_upsert"), "birth_fact")
    fact_cols = [f.name for f in FACT_SCHEMA.fields]
    grain = ["state_id", "education_id", "year", "gender"]
    write_by_year(
        gathered(facts, grain).groupBy(*grain)
        .agg(F.max(F.struct("births", "age", "weight")).alias("w"))
        .select(*grain, "w.births", "w.age", "w.weight"), out)

    staged = staging.where(
        F.col("state").isNotNull() & F.col("year").isNotNull() & F.col("gender").isNotNull()
        & F.col("mother_education_level").isNotNull()
        & F.coalesce(is_finite("mother_average_age"), F.lit(True))
        & F.coalesce(is_finite("average_birth_weight"), F.lit(True))
    )
    snames = stored_names(read_table(spark, folder, "state_dim"), "state").select(
        F.col("name").alias("_s"), F.col("key").alias("_skey"))
    enames = stored_names(read_table(spark, folder, "education_dim"), "education").select(
        F.col("name").alias("_e"), F.col("key").alias("_ekey"))
    keyed = (
        staged.withColumn("_s", name_key("state")).withColumn("_e", name_key(
            "mother_education_level"))
        .join(snames, "_s", "left").join(enames, "_e", "left")
        .select(
            F.coalesce("_skey", F.rtrim("state_abbreviation")).alias("state_id"),
            F.coalesce("_ekey", F.rtrim("education_level_code")).alias("education_id"),
            "year", "gender", "births",
            F.col("mother_average_age").alias("age"),
            F.col("average_birth_weight").alias("weight"),
            F.struct(F.lit(1).alias("p"), "received_at", "source_file", "line_no").alias("_rank"),
        )
        .where(F.col("state_id").isNotNull() & F.col("education_id").isNotNull())
    )
    touched = keyed.select("year").distinct()
    current = spark.read.schema(FACT_SCHEMA).parquet(out).join(touched, "year", "left_semi")
    stored = current.select(
        *fact_cols,
        F.struct(F.lit(0).alias("p"), F.lit(None).cast("timestamp").alias("received_at"),
                 F.lit(None).cast("string").alias("source_file"),
                 F.lit(None).cast("int").alias("line_no")).alias("_rank"),
    )
    winners = (
        gathered(keyed.unionByName(stored), grain)
        .groupBy(*grain)
        .agg(F.max(F.struct("_rank", "births", "age", "weight")).alias("w"))
        .select(*grain, "w.births", "w.age", "w.weight")
    )
    # The winners are materialised first: the overwrite below replaces the very
    # partitions they are read from.
    staged_out = out + "_touched"
    winners.write.parquet(staged_out)
    write_by_year(spark.read.parquet(staged_out).select(*fact_cols), out, "overwrite")
    return spark.read.schema(FACT_SCHEMA).parquet(out).select(*fact_cols)
