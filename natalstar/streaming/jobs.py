"""Structured Streaming jobs over staged rows as they arrive.

Every job reads staged rows with the declared schema from a folder of Parquet
files (``source``), keeps its progress in a checkpoint under ``out`` and writes
its result under ``out``. Started again with the same ``out``, a job resumes
where it stopped: rows are neither lost nor counted twice.

Copies of a delivered line (same source_file and line_no) count once. Most jobs drop them with a
streaming ``dropDuplicates``: the seen keys live in the checkpointed state
store, so a copy arriving in any later batch, also after a restart, is
dropped. There is no watermark, because the semantics drop nothing as late;
the state therefore grows with the number of distinct lines. It is kept in
RocksDB, on disk and within a fixed share of memory.

Sinks written from ``foreachBatch`` are keyed by batch id and overwritten on
replay, or merged idempotently, so a batch replayed after a failure leaves the
same result as a batch run once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstar.functions.expressions import name_key
from natalstar.operators import quality as Q
from natalstar.operators.members import stored_names
from natalstar.sources.star_store import write_by_year
from natalstar.sources.tables import STAGING_SCHEMA

LINE = ["source_file", "line_no"]
CELL = ["state", "year", "gender", "education"]


@dataclass(frozen=True)
class StreamSource:
    """A folder of staged-row Parquet files; ``glob`` selects the files to read."""

    folder: str
    glob: str = "*.parquet"
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(STAGING_SCHEMA).option("pathGlobFilter", self.glob)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(self.files_per_batch))
        return reader.parquet(self.folder)


def _among(rows: DataFrame, keys: DataFrame, columns: list[str], how: str) -> DataFrame:
    """``rows`` joined (``left_semi`` or ``left_anti``) with ``keys``; NULL equals NULL."""
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in columns]
    return rows.alias("r").join(keys.select(*columns).distinct().alias("k"), same, how)


_STATE = "spark.sql.streaming.stateStore."
#: Streams started before with other settings keep those of their checkpoint.
STATE_SETTINGS = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE}rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Have streams that start within keep their state in RocksDB."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(writer, out: str, name: str, available_now: bool = True):
    w = writer.option("checkpointLocation", os.path.join(out, "_checkpoints", name))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with _state_on_disk(SparkSession.active()):
        query = w.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(_batch_dir(root, batch_id))


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    from natalstar.sources.star_store import path_exists

    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(
        *[c.strip().split(" ")[0] for c in schema.split(",")]
    )


# --- copies of lines -------------------------------------------------------


def file_dedupe(spark: SparkSession, source: StreamSource, out: str) -> DataFrame:
    """Pass each delivered line once: later copies are dropped whenever they arrive."""
    lines = source.read(spark).dropDuplicates(LINE)
    sink = os.path.join(out, "lines")
    _run(lines.writeStream.format("parquet").option("path", sink).outputMode("append"), out,
         "file_dedupe")
    return spark.read.schema(STAGING_SCHEMA).parquet(sink)


# --- running counts --------------------------------------------------------


def _kept_current(spark: SparkSession, counts: DataFrame, values: tuple[str, ...], out: str, name: str, date: str) -> str:
    """Keep the running aggregates ``counts`` in a table and return its path.

    The stream emits only the groups a micro-batch changed (update mode); they
    replace their previous ``values`` in a table partitioned by the year of ``date``,
    one of the keys, and only the touched years are rewritten. The values are
    running totals, so a replayed batch writes the same rows again.
    """
    table = os.path.join(out, name)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        from natalstar.sources.star_store import path_exists

        changed = batch.select(*counts.columns, F.year(date).alias("year"))
        cols = changed.columns
        key_cols = [c for c in cols if c not in values]
        if path_exists(spark, table):
            current = _among(spark.read.parquet(table), changed, ["year"], "left_semi")
            merged = _among(current, changed, key_cols, "left_anti").select(*cols).unionByName(changed)
        else:
            merged = changed
        staged = os.path.join(out, "_upserts", name, f"batch={batch_id}")
        merged.write.mode("overwrite").parquet(staged)
        write_by_year(spark.read.parquet(staged), table, "overwrite")

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), out, name)
    return table


def daily_received_births(spark: SparkSession, source: StreamSource, out: str) -> DataFrame:
    """Files, distinct lines and births received per UTC day, as the stream advances."""
    day = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())).alias("day")
    # Each file belongs to one day, so counts per file sum to exact distinct counts.
    counts = source.read(spark).dropDuplicates(LINE).groupBy(day, "source_file").agg(
        F.count("*").alias("rows"), F.sum("births").alias("births"))
    table = _kept_current(spark, counts, ("rows", "births"), out, "daily", "day")
    per_file = spark.read.parquet(table)
    return per_file.groupBy("day").agg(
        F.count_distinct("source_file").alias("files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("births").cast("bigint").alias("births"),
    )


def monthly_rows_per_state(spark: SparkSession, source: StreamSource, out: str) -> DataFrame:
    """Files and distinct lines received per area name and UTC month.

    A line is one bit of a number that stands for 64 lines of its file. Copies set the same
    bit, so the stream keeps an entry per 64 lines and needs no list of all seen ones.
    """
    month = F.trunc(F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())),
                    "month").alias("month")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("line_no", F.lit(64)))
    lines = source.read(spark).groupBy(
        name_key("state").alias("state"), month, "source_file", F.shiftright("line_no", 6).alias("block")).agg(F.bit_or(bit).alias("lines"))
    table = _kept_current(spark, lines, ("lines",), out, "monthly", "month")
    return spark.read.parquet(table).groupBy("state", "month").agg(
        F.count_distinct("source_file").alias("files"), F.sum(F.bit_count("lines")).cast("bigint").alias("rows"))


# --- latest values per cell ------------------------------------------------


CELL_SCHEMA = (
    "state string, year int, gender string, education string, received_at timestamp, "
    "source_file string, line_no int, births int, mother_average_age double, "
    "average_birth_weight double"
)


def latest_cell_values(spark: SparkSession, source: StreamSource, out: str) -> DataFrame:
    """Keep the latest figures of every cell, upserting the cell table at every batch.

    The cell table is partitioned by year; a batch rewrites only the years it
    touches, merging its rows with the current ones by (received_at,
    source_file, line_no). The merge is a maximum, so a replayed batch changes
    nothing.
    """
    table = os.path.join(out, "cells")
    cols = [c.strip().split(" ")[0] for c in CELL_SCHEMA.split(",")]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        cells = Q.cells(batch).select(*cols)
        current = _among(_read_batches(spark, table, CELL_SCHEMA), cells, ["year"], "left_semi")
        order = F.struct("received_at", "source_file", "line_no", "births", "mother_average_age",
                         "average_birth_weight")
        merged = (
            Q.gathered(cells.unionByName(current), CELL)
            .groupBy(*CELL)
            .agg(F.max(order).alias("w"))
            .select(*CELL, "w.*")
            .select(*cols)
        )
        # Materialise before overwriting the partitions the merge reads.
        staged = os.path.join(out, "_upserts", f"batch={batch_id}")
        merged.write.mode("overwrite").parquet(staged)
        write_by_year(spark.read.parquet(staged), table, "overwrite")

    _run(source.read(spark).writeStream.foreachBatch(upsert), out, "cells")
    return _read_batches(spark, table, CELL_SCHEMA).select(
        *CELL, "births", "mother_average_age", "average_birth_weight", "source_file"
    )


# --- row quarantine --------------------------------------------------------


def row_quarantine(spark: SparkSession, source: StreamSource, out: str) -> DataFrame:
    """Split streamed lines into clean rows and quarantined rows with the first failing rule."""
    lines = Q.row_faults(source.read(spark).dropDuplicates(LINE))
    reason = (
        F.when(F.col("_null_key"), "null_key")
        .when(F.col("_too_long"), "too_long")
        .when(F.col("_non_finite"), "non_finite")
    )
    tagged = lines.withColumn("reason", reason).drop("_null_key", "_too_long", "_non_finite")
    clean_dir, bad_dir = os.path.join(out, "clean"), os.path.join(out, "quarantine")

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        _write_batch(batch.where(F.col("reason").isNull()).drop("reason"), clean_dir, batch_id)
        _write_batch(batch.where(F.col("reason").isNotNull()), bad_dir, batch_id)
        batch.unpersist()

    _run(tagged.writeStream.foreachBatch(split), out, "quarantine")
    return _read_batches(
        spark, bad_dir, "source_file string, line_no int, reason string"
    )


# --- alerts ----------------------------------------------------------------


ALERT_SCHEMA = (
    "state_name string, first_file string, first_received timestamp, code string, line_no int"
)


def new_member_alerts(spark: SparkSession, source: StreamSource, state_dim: DataFrame,
                      out: str) -> DataFrame:
    """Alert once per area name the stored state dimension does not know.

    The alert carries the name's earliest row (received_at, source_file,
    line_no) of all batches. A batch writes a name only if no other batch has an
    earlier row of it, so deliveries that arrive out of order correct the alert.
    """
    known = stored_names(state_dim, "state").select(F.col("name").alias("state_name"))
    rows = source.read(spark).where(F.col("state").isNotNull()).withColumn(
        "state_name", name_key("state")
    ).join(known, "state_name", "left_anti")
    alerts_dir = os.path.join(out, "alerts")

    def alert(batch: DataFrame, batch_id: int) -> None:
        first = _earliest(batch.select(
            "state_name", F.col("source_file").alias("first_file"),
            F.col("received_at").alias("first_received"),
            F.rtrim("state_abbreviation").alias("code"), "line_no"))
        others = _earliest(_read_batches(spark, alerts_dir, ALERT_SCHEMA + ", batch int").where(
            F.col("batch") != batch_id))
        order = ("first_received", "first_file", "line_no")
        known = others.select("state_name", F.struct(*order).alias("known"))
        fresh = first.join(known, "state_name", "left").where(
            F.col("known").isNull() | (F.struct(*order) < F.col("known"))).drop("known")
        _write_batch(fresh, alerts_dir, batch_id)

    _run(rows.writeStream.foreachBatch(alert), out, "alerts")
    return _earliest(_read_batches(spark, alerts_dir, ALERT_SCHEMA)).drop("line_no")


def _earliest(alerts: DataFrame) -> DataFrame:
    """The earliest alert of every name."""
    first = F.min(F.struct("first_received", "first_file", "line_no", "code")).alias("f")
    return alerts.groupBy("state_name").agg(first).select(
        "state_name", "f.first_file", "f.first_received", "f.code", "f.line_no")


# --- continuous load -------------------------------------------------------


def staged_load(spark: SparkSession, source: StreamSource, store, out: str,
                on_batch: Callable[[DataFrame], None] | None = None) -> None:
    """Load streamed files onto ``store`` as they arrive, each file all or nothing.

    A delivery's lines may arrive in several input files. It is held back until
    a later delivery has arrived (by ``received_at``), or the run ends. What is held
    back is written with every batch, so a replayed batch finds the same rows.
    Lines of a delivery that was already decided are not loaded: they are kept
    in ``late`` under ``out``, one folder per batch.
    """
    from natalstar.plans.loading import load_files
    from natalstar.sources.star_store import path_exists

    held_dir, late_dir = os.path.join(out, "held"), os.path.join(out, "late")
    last = []

    def held(batch_id: int) -> DataFrame:
        return spark.read.schema(STAGING_SCHEMA).parquet(_batch_dir(held_dir, batch_id))

    def load(batch: DataFrame, batch_id: int) -> None:
        if not path_exists(spark, os.path.join(_batch_dir(held_dir, batch_id), "_SUCCESS")):
            # Before the first load no file is decided, and no row has to be held against the verdicts.
            decided = store.verdicts().select("source_file") if store.committed() else None
            late = batch.limit(0) if decided is None else batch.join(decided, "source_file", "left_semi")
            _write_batch(late, late_dir, batch_id)
            if path_exists(spark, _batch_dir(held_dir, batch_id - 1)):
                batch = batch.unionByName(held(batch_id - 1))
            _write_batch(batch if decided is None else batch.join(decided, "source_file", "left_anti"), held_dir, batch_id)
        newest = held(batch_id).agg(F.max("received_at")).first()[0]
        load_files(spark, held(batch_id).where(F.col("received_at") < F.lit(newest)), store)
        # Files that this load has decided needn't be looked for in the last one.
        last[:] = [held(batch_id).where(~F.coalesce(F.col("received_at") < F.lit(newest), F.lit(False)))]
        if on_batch is not None:
            on_batch(batch)

    _run(source.read(spark).writeStream.foreachBatch(load), out, "load")
    if last:
        load_files(spark, last[0], store)
