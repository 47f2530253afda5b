"""Intermediate tables in the shared folder that the session names for checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from natalstar.session import ensure_checkpoint_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query when it ends, not when memory runs low."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read again.

    This cuts the lineage: what follows reads the table, also after executors are lost, so
    the shuffle files behind it are deleted.
    """
    return saved_at(df, label)[0]


def saved_at(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Like :func:`saved`, with the table's path, for :func:`forget`."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/tables/{label}-{uuid.uuid4().hex}"
    with _shuffles_released(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def forget(df: DataFrame, path: str) -> None:
    """Delete a table that :func:`saved_at` wrote in this run; ``df`` lends its session."""
    jvm_path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    conf = df.sparkSession._jsc.hadoopConfiguration()
    jvm_path.getFileSystem(conf).delete(jvm_path, True)
