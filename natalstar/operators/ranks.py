"""Exact ranks within groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalstar.session import ensure_checkpoint_dir


def ranked_within(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """``rows`` with ``position``, from 1 in the given order within each ``group``, and ``size``, the group's rows.

    Rows are dealt to tasks by ranges of the group and the order, so a large group spans many
    tasks. Each numbers its own rows, and the rows of the group in earlier ranges are added. The
    ranges are stored in the checkpoint folder in between, as both steps must see the same ones.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    in_group = Window.partitionBy("_group")
    ranges = dealt.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_its")).agg(F.count("*").alias("_rows")).select(
        "_group", "_its", F.sum("_rows").over(in_group).alias("size"),
        F.coalesce(F.sum("_rows").over(in_group.orderBy("_its").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    numbered = dealt.withColumn("_own", F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)))
    return numbered.join(ranges, (F.col("_range") == F.col("_its")) & F.col(group).eqNullSafe(F.col("_group"))).select(
        *rows.columns, (F.col("_before") + F.col("_own")).alias("position"), "size")
