"""Stockout episodes and their causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.schema import PAIR, VALUE_COLUMNS


def stockout_causes(flagged_rows: DataFrame) -> DataFrame:
    """Each stockout episode of a pair with its length and its cause.

    ``flagged_rows`` is the panel with the delivered ``stockout_flag``; a day counts as stocked out if any
    of its rows says so. An episode is a run of such days without a missing one. It is judged by what
    was known before it began: ``threshold`` if the reorder point did not cover usual sales over the
    lead time, ``no_order`` if no supplier order was due on its first day or later, else ``demand``;
    ``unknown`` without a reorder point, a lead time or known sales.
    """
    days = flagged_rows.groupBy("date", *PAIR).agg(
        F.coalesce(F.max(F.col("stockout_flag") == 1), F.lit(False)).alias("out"), *(F.first(c).alias(c) for c in VALUE_COLUMNS)
    )
    in_order = Window.partitionBy(*PAIR).orderBy("date")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    day = F.unix_date("date").cast("long")
    arrives = F.when(F.col("order_quantity") > 0, day + F.col("supplier_lead_time_days"))
    known = F.struct(
        F.lag("reorder_point").over(in_order).alias("reorder_point"),
        F.lag("supplier_lead_time_days").over(in_order).alias("lead_time"),
        F.sum("units_sold").over(earlier).alias("sold"),
        F.count("units_sold").over(earlier).alias("days"),
        F.coalesce(F.max(arrives).over(earlier) >= day, F.lit(False)).alias("order_under_way"),
    )
    # Within a run of days, the day and the number of stocked-out days so far grow alike.
    out_days = days.withColumn("known", known).where("out").withColumn("run", day - F.row_number().over(in_order))
    episodes = out_days.groupBy(*PAIR, "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"), F.min_by("known", "date").alias("known")
    )
    exact = lambda c: F.col(f"known.{c}").cast("decimal(19,0)")
    usual = F.try_divide(F.col("known.sold").cast("double"), F.col("known.days").cast("double"))
    cause = (
        F.when(F.col("reorder_point").isNull() | F.col("lead_time").isNull() | F.col("usual_velocity").isNull(), "unknown")
        .when(exact("sold") * exact("lead_time") > exact("reorder_point") * exact("days"), "threshold")
        .when(~F.col("order_under_way"), "no_order")
        .otherwise("demand")
    )
    return episodes.select(
        *PAIR, "start_date", "end_date", "days", "known.reorder_point", "known.lead_time", usual.alias("usual_velocity"), "known.order_under_way", "known"
    ).withColumn("cause", cause).drop("known")
