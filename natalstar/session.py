"""Session settings and shared locations for the jobs.

Jobs read the checkpoint folder from ``spark.checkpoint.dir`` and write their
outputs under ``spark.natalstar.output.dir`` (default: a ``natalstar`` folder inside
``spark.sql.warehouse.dir``). On a cluster both must name shared storage; the
local defaults below are only for single-machine use and tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.natalstar.output.dir"


def local_session(app: str = "natalstar", cores: int = 8, scratch: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for tests and single-machine runs.

    ``scratch`` is a folder owned by the caller; checkpoints, the warehouse and
    job outputs go below it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if scratch:
        builder = (
            builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
            .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
            .config(OUTPUT_DIR_KEY, os.path.join(scratch, "output"))
            .config("spark.sql.streaming.checkpointLocation", os.path.join(scratch, "streams"))
        )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables and files."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        conf = spark.sparkContext.getConf()
        if not conf.get("spark.master", "local").startswith("local") and not conf.get("spark.sql.warehouse.dir"):
            raise ValueError(f"set {OUTPUT_DIR_KEY} to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = os.path.join(warehouse, "natalstar")
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; the run never touches earlier runs."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex[:12])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by the session, registered with the context.

    When the session names none (a local run), one is made under the output root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = os.path.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once to a new folder below the checkpoint folder and read from there."""
    path = os.path.join(ensure_checkpoint_dir(rows.sparkSession), f"{name}-{uuid.uuid4().hex[:12]}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
