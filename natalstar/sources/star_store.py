"""A star that grows by committed loads, stored as Parquet folders.

Layout under ``root``::

    state_dim/load=<id>          members a load added
    year_dim/load=<id>
    education_dim/load=<id>
    birth_fact/load=<id>/year=.. facts a load added, each with the source_file and line_no
                                 it was loaded from
    measures/load=<id>           partial measures of those facts, for reports
    new_members/load=<id>        the file that added each member
    verdicts/load=<id>           one row per file the load decided
    replaced/<id>/<old id>       the loads that a merged load stands for
    commits/<id>                 written last; a load without it never happened

The current star is a read-only *base* star (any folder of the four tables, or
nothing) plus every committed load. Members are written before facts and the
commit marker after both, so a load stopped half-way leaves files that no
reader sees, and a restart re-judges exactly the files no committed load
decided. Nothing is ever deleted or rewritten: once many small loads are merged into one,
readers leave the old ones out, and whoever still reads them can go on. Each table is read in one scan,
however many loads it has.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstar.functions.measures import PARTIAL_SCHEMA, partial_measures
from natalstar.sources.tables import (
    EDUCATION_DIM_SCHEMA,
    FACT_SCHEMA,
    STATE_DIM_SCHEMA,
    YEAR_DIM_SCHEMA,
    Star,
)

VERDICT_SCHEMA = (
    "source_file string, received_at timestamp, data_rows int, accepted boolean, reason string"
)
MEMBER_SCHEMA = "kind string, member_key string, member_name string, first_file string"
LINE_SCHEMA = "source_file string, line_no int, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)


#: Tables that loads write, beside the measures, which follow from the facts.
TABLES = {
    "state_dim": STATE_DIM_SCHEMA, "year_dim": YEAR_DIM_SCHEMA, "education_dim": EDUCATION_DIM_SCHEMA,
    "birth_fact": LINE_SCHEMA, "new_members": MEMBER_SCHEMA, "verdicts": VERDICT_SCHEMA}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_marker(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a folder in one file-system rename (atomic on HDFS-like stores)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    return fs.rename(s, d)


def write_by_year(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``rows`` partitioned by year; ``overwrite`` replaces only the years in ``rows``.

    Rows of a year come together first, in as many tasks as its size needs, so a year
    gets few files of a good size.
    """
    rows.hint("rebalance", "year").write.mode(mode).option(
        "partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)


def _names(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders in ``path``, none if there is no such folder."""
    fs, folder = _fs(spark, path)
    return {s.getPath().getName() for s in fs.listStatus(folder)} if fs.exists(folder) else set()


class StarStore:
    """A base star plus committed loads under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: Star | None = None):
        self.spark = spark
        self.root = root
        self.base = base if base is not None else Star.empty(spark)

    def committed(self) -> list[str]:
        """Ids of the committed loads, without those that a merged one has replaced."""
        loads = _names(self.spark, os.path.join(self.root, "commits"))
        replaced = os.path.join(self.root, "replaced")
        for merged in _names(self.spark, replaced) & loads:
            loads = loads - _names(self.spark, os.path.join(replaced, merged))
        return sorted(loads)

    def _loaded(self, table: str, schema, loads: list[str] | None = None) -> DataFrame:
        """The rows that committed loads, or those of them in ``loads``, have added to ``table``."""
        empty = self.spark.createDataFrame([], schema)
        folder = os.path.join(self.root, table)
        loads = [os.path.join(folder, f"load={i}") for i in (self.committed() if loads is None else loads)]
        if not loads:
            return empty
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*loads).select(*empty.columns)

    def star(self) -> Star:
        """The current star: base plus committed loads."""

        def merged(base: DataFrame, name: str, schema) -> DataFrame:
            return base.select(*schema.names).unionByName(self._loaded(name, schema))

        return Star(
            merged(self.base.state_dim, "state_dim", STATE_DIM_SCHEMA),
            merged(self.base.year_dim, "year_dim", YEAR_DIM_SCHEMA),
            merged(self.base.education_dim, "education_dim", EDUCATION_DIM_SCHEMA),
            merged(self.base.birth_fact, "birth_fact", FACT_SCHEMA),
        )

    def fact_lines(self) -> DataFrame:
        """Facts added by committed loads with the delivered line each came from."""
        return self._loaded("birth_fact", LINE_SCHEMA)

    def measures(self) -> DataFrame:
        """Partial measures of all facts. Only the facts of the base, and of loads without measures, are read."""
        measured = {os.path.basename(d).removeprefix("load=") for d in list_dirs(self.spark, os.path.join(self.root, "measures"))}
        loads = self.committed()
        rest = self.base.birth_fact.select(*FACT_SCHEMA.names).unionByName(
            self._loaded("birth_fact", FACT_SCHEMA, [i for i in loads if i not in measured]))
        return self._loaded("measures", PARTIAL_SCHEMA, [i for i in loads if i in measured]).unionByName(partial_measures(rest))

    def new_members(self) -> DataFrame:
        """Members added by committed loads, with the file that added each."""
        return self._loaded("new_members", MEMBER_SCHEMA)

    def verdicts(self) -> DataFrame:
        """Verdicts of every committed load."""
        return self._loaded("verdicts", VERDICT_SCHEMA)

    def commit(self, verdicts: DataFrame, state_members: DataFrame, year_members: DataFrame,
               education_members: DataFrame, facts: DataFrame, new_members: DataFrame) -> str:
        """Write one load: members, then facts by year, then verdicts and the marker.

        ``new_members`` (kind, member_key, member_name, first_file) is kept beside the
        dimensions as a record of which file added each member. Returns the load's id.
        """
        load = uuid.uuid4().hex[:16]

        def path(table: str) -> str:
            return os.path.join(self.root, table, f"load={load}")

        new_members.write.parquet(path("new_members"))
        state_members.select("state_id", "state_name").write.parquet(path("state_dim"))
        year_members.select("year", "is_leap").write.parquet(path("year_dim"))
        education_members.select("education_id", "education_name").write.parquet(path("education_dim"))
        write_by_year(facts.select("source_file", "line_no", *FACT_SCHEMA.names), path("birth_fact"))
        written = self.spark.read.schema(FACT_SCHEMA).parquet(path("birth_fact"))
        partial_measures(written).write.parquet(path("measures"))
        verdicts.select("source_file", "received_at", "data_rows", "accepted", "reason").write.parquet(
            path("verdicts"))
        write_marker(self.spark, os.path.join(self.root, "commits", load))
        return load

    def fact_files(self) -> DataFrame:
        """Per year with facts of committed loads: ``loads``, ``rows``, ``births`` and data ``files``."""
        rows = self._loaded("birth_fact", LINE_SCHEMA + ", load string, file string")
        folder, loads = os.path.join(self.root, "birth_fact"), self.committed()
        if loads:
            rows = self.spark.read.schema(LINE_SCHEMA + ", load string").option("basePath", folder).parquet(
                *[os.path.join(folder, f"load={i}") for i in loads]).withColumn("file", F.col("_metadata.file_path"))
        return rows.groupBy("year").agg(
            F.count_distinct("load").cast("int").alias("loads"), F.count("*").alias("rows"),
            F.sum("births").alias("births"), F.count_distinct("file").cast("int").alias("files"))

    def merge_loads(self, file_rows: int = 5_000_000) -> str | None:
        """Rewrite all committed loads as one with few files per year, and return its id; None if there is nothing to merge.

        Readers see the old loads until the new one's commit marker is there, and it alone
        afterwards. A merge that stops earlier changes nothing. The rows of every table are
        compared before the switch. Facts get a file per ``file_rows`` rows, and fewer than before.
        """
        loads, merged = self.committed(), uuid.uuid4().hex[:16]
        if len(loads) < 2:
            return None
        for table, schema in TABLES.items():
            there = {name.removeprefix("load=") for name in _names(self.spark, os.path.join(self.root, table))}
            if old := [i for i in loads if i in there]:
                rows, path = self._loaded(table, schema, old), os.path.join(self.root, table, f"load={merged}")
                if table == "birth_fact":
                    self._rewrite_facts(rows, path, file_rows)
                else:
                    rows.coalesce(1).write.parquet(path)
                if _content(rows) != _content(self._loaded(table, schema, [merged])):
                    raise RuntimeError(f"{table}: the merged load {merged} differs from the loads it should replace")
        facts = self._loaded("birth_fact", FACT_SCHEMA, [merged])
        partial_measures(facts).coalesce(1).write.parquet(os.path.join(self.root, "measures", f"load={merged}"))
        for load in loads:
            write_marker(self.spark, os.path.join(self.root, "replaced", merged, load))
        write_marker(self.spark, os.path.join(self.root, "commits", merged))
        return merged

    def _rewrite_facts(self, rows: DataFrame, path: str, file_rows: int) -> None:
        """Write ``rows`` by year; a year's rows are dealt to as many tasks as it gets files."""
        files = F.greatest(F.lit(1), F.least(F.col("files") - 1, F.ceil(F.col("rows") / file_rows))).cast("int")
        years = self.fact_files().select(F.col("year").alias("_year"), files.alias("_files"))
        dealt = rows.join(F.broadcast(years), F.col("year").eqNullSafe(F.col("_year"))).withColumn(
            "_file", F.pmod(F.xxhash64("source_file", "line_no"), F.col("_files")))
        dealt.repartition("year", "_file").select(*rows.columns).write.partitionBy("year").parquet(path)


def _content(rows: DataFrame) -> tuple:
    """Number of rows and a checksum over them that doesn't depend on their order."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())
