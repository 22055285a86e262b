"""Profiles of the business measures over any period, from one stored summary per day and measure.

A summary holds exact figures and two mergeable sketches: one of the values, for their quartiles, and
one of the products. Any period is profiled by merging its days, and a late delivery only renews the
summaries of the days it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.schema import METRICS

SUMMARY = (
    "measure string, count long, total double, min double, max double, value_sketch binary, sku_sketch binary, date date"
)
# Ranks of quartiles are off by about 0.3 % of the count at most, numbers of products by about 2.5 %
# (three standard deviations); fewer than 16,384 products are counted exactly.
VALUE_SKETCH_SIZE = 1_000
SKU_SKETCH_BITS = 14


def daily_summaries(panel: DataFrame) -> DataFrame:
    """One summary per day and measure; a measure without values on a day has a count of 0."""
    parts = {}
    for measure in METRICS:
        value = F.col(measure).cast("double")
        parts[measure] = {
            "count": F.count(value),
            "total": F.sum(value),
            "min": F.min(value),
            "max": F.max(value),
            "value_sketch": F.kll_sketch_agg_double(value, VALUE_SKETCH_SIZE),
            "sku_sketch": F.theta_sketch_agg(F.when(value.isNotNull(), F.col("sku_id")), SKU_SKETCH_BITS),
        }
    days = panel.groupBy("date").agg(*(F.struct(F.lit(m).alias("measure"), *(c.alias(n) for n, c in p.items())).alias(m) for m, p in parts.items()))
    return days.select(F.inline(F.array(*METRICS)), "date")


def store_summaries(panel: DataFrame, path: str) -> None:
    """Writes the summaries of all days in ``panel`` to ``path``, replacing those of the same days only.

    ``panel`` must hold the whole content of each of its days. A run that was stopped is simply repeated.
    """
    writer = daily_summaries(panel).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def period_profiles(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Count, mean, extremes, approximate quartiles and number of products per period and measure.

    ``periods`` are first and last days, and may overlap; by default each calendar quarter with data is
    one. Quartiles are values that occur in the period. A period without values has a count of 0.
    """
    if periods is None:
        dated = summaries.withColumn("period_start", F.trunc("date", "quarter"))
    else:
        given = F.array(*(F.struct(F.lit(a).alias("first"), F.lit(b).alias("last")) for a, b in periods))
        within = F.filter(given, lambda p: F.col("date").between(p["first"], p["last"]))
        dated = summaries.withColumn("period_start", F.explode(within["first"]))
    merged = dated.groupBy("period_start", "measure").agg(
        F.sum("count").alias("count"),
        F.sum("total").alias("total"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_double(F.when(F.col("count") > 0, F.col("value_sketch"))).alias("values"),
        F.theta_union_agg("sku_sketch", SKU_SKETCH_BITS).alias("skus"),
    )
    if periods is not None:
        asked = [(first, measure) for first, _ in periods for measure in METRICS]
        merged = summaries.sparkSession.createDataFrame(asked, "period_start date, measure string").join(
            merged, ["period_start", "measure"], "left"
        )
    some = F.col("count") > 0
    quartile = lambda rank: F.when(some, F.kll_sketch_get_quantile_double("values", F.lit(rank)))
    return merged.select(
        "period_start",
        "measure",
        F.coalesce("count", F.lit(0)).alias("count"),
        F.when(some, F.col("total") / F.col("count")).alias("mean"),
        "min",
        quartile(0.25).alias("q25"),
        quartile(0.5).alias("median"),
        quartile(0.75).alias("q75"),
        "max",
        F.when(some, F.theta_sketch_estimate("skus")).otherwise(0).cast("long").alias("skus"),
    )
