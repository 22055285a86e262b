"""Exact positions of rows in an order, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocklens.session import materialize

ROWS_PER_RANGE = 1_000_000


def tagged(rows: DataFrame) -> DataFrame:
    """``rows`` written down with a unique ``tag`` each, which tells equal rows apart."""
    return materialize(rows.withColumn("tag", F.monotonically_increasing_id()))


def numbered(rows: DataFrame, groups: list[str], order: list[str], position: str, total: str) -> DataFrame:
    """Adds ``position``, from 0 on, in the order of the columns ``order`` within each group, and the group's ``total``.

    ``rows`` must be a written table, and ``groups`` and ``order`` together must tell all rows apart.
    Rows are sorted into ranges over all groups, so that a large group covers many ranges; a row's
    position is its place in its range after the rows of the group in earlier ranges. Nulls come first.
    """
    spark = rows.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + rows.count() // ROWS_PER_RANGE)
    # The ranges are written down, so that a repeated task cannot draw their borders anew.
    ranged = materialize(rows.repartitionByRange(ranges, *groups, *order).withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy(*groups, "range").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *(F.col(g).alias(f"in_{g}") for g in groups),
        F.col("range").alias("in_range"),
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("starts_at"),
        F.sum("size").over(Window.partitionBy(*groups)).alias(total),
    )
    within = Window.partitionBy(*groups, "range").orderBy(*order)
    same = F.col("range") == F.col("in_range")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"in_{g}"))
    placed = ranged.withColumn("place", F.row_number().over(within) - 1).join(starts, same)
    return placed.withColumn(position, F.col("starts_at") + F.col("place")).select(*rows.columns, position, total)
