"""Exact running totals and order statistics without a global window.

A window without a partition key runs in one task, and an exact ``percentile`` holds a whole group
in one task. Both break when one group (a rotation class, a measure) holds most of the data.

These helpers compute exact results in three bounded steps:

1. collapse equal values, so ties and hot values become one weighted row;
2. cut each group's value range into buckets at approximate quantiles (a one-pass sketch whose
   result is a small array per group, broadcast to every task), and total the weight per bucket;
3. prefix-sum the few bucket totals, then the values inside each bucket with a window partitioned
   by (group, bucket), so every window task holds about 1/``buckets`` of a group's distinct values.

The buckets only balance the work; the results are exact whatever the sketch returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.session import materialize

DEFAULT_BUCKETS = 256
DEFAULT_ACCURACY = 10_000


def value_histogram(df: DataFrame, group_cols: list[str], value_col: str, weight_col: str | None = None) -> DataFrame:
    """Each group's distinct values with their total weight (row count by default), written once.

    Null values are kept as one row per group, so groups without any value still appear. Everything
    after this step reads the histogram, never the input again.
    """
    weight = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    return materialize(df.groupBy(*group_cols, value_col).agg(weight.alias("weight")))


def _group_join(df: DataFrame, small: DataFrame, group_cols: list[str]) -> DataFrame:
    # ``small`` has one row per group (or per group and bucket), bounded by the caller's number of
    # groups times the bucket count, so broadcasting it is safe.
    if group_cols:
        return df.join(F.broadcast(small), group_cols)
    return df.crossJoin(F.broadcast(small))


def _count_below(df: DataFrame, bounds: str, key: str, size: int, out: str) -> DataFrame:
    """Number of elements of the ascending array ``bounds`` below ``key``, by binary search.

    One compiled comparison per halving step, instead of a lambda over every element.
    """
    step = 1
    while step * 2 <= size:
        step *= 2
    df = df.withColumn(out, F.lit(0))
    while step >= 1:
        probe = F.try_element_at(F.col(bounds), F.col(out) + step)
        df = df.withColumn(out, F.when(probe < F.col(key), F.col(out) + step).otherwise(F.col(out)))
        step //= 2
    return df


def prefix_before(
    df: DataFrame,
    group_cols: list[str] | tuple[str, ...],
    order_col: str,
    weight_col: str | None = None,
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group and distinct ``order_col`` value: its total weight and the weight strictly before it.

    Returns ``group_cols``, ``order_col``, ``weight`` (the value's total weight; its row count when
    ``weight_col`` is None) and ``weight_before`` (the total weight of values that come strictly
    earlier in the group, ascending or descending). Null order values are left out.

    ``group_cols`` must have few distinct values (classes, measures): their per-bucket totals are
    broadcast.
    """
    g = list(group_cols)
    return _prefix_in_histogram(value_histogram(df, g, order_col, weight_col), g, order_col, descending, buckets, accuracy)


def _prefix_in_histogram(
    histogram: DataFrame,
    g: list[str],
    order_col: str,
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """``prefix_before`` over a histogram that is already written."""
    key = F.col(order_col).cast("double")
    if descending:
        key = -key
    values = histogram.filter(F.col(order_col).isNotNull()).withColumn("_key", key)
    fractions = [i / buckets for i in range(1, buckets)]
    # Small groups repeat the same bounds many times; keeping each once shortens the scan below.
    bounds = values.groupBy(*g).agg(
        F.array_distinct(F.percentile_approx("_key", fractions, accuracy)).alias("_bounds")
    )
    bucketed = _count_below(_group_join(values, bounds, g), "_bounds", "_key", buckets, "_bucket").drop("_bounds")
    bucket_totals = bucketed.groupBy(*g, "_bucket").agg(F.sum("weight").alias("_bucket_weight"))
    earlier_buckets = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucket_totals.select(
        *g,
        "_bucket",
        F.coalesce(F.sum("_bucket_weight").over(earlier_buckets), F.lit(0)).alias("_offset"),
    )
    earlier_values = Window.partitionBy(*g, "_bucket").orderBy("_key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return _group_join(bucketed, offsets, g + ["_bucket"]).select(
        *g,
        order_col,
        "weight",
        (F.col("_offset") + F.coalesce(F.sum("weight").over(earlier_values), F.lit(0))).alias(
            "weight_before"
        ),
    )


def values_at_ranks(
    df: DataFrame,
    group_cols: list[str] | tuple[str, ...],
    value_col: str,
    ranks: DataFrame,
    rank_col: str = "rank",
    weight_col: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """The value at each requested 1-based rank of a group's ascending non-null values.

    ``ranks`` holds ``group_cols`` and ``rank_col`` (few rows per group); the result adds
    ``value_col``. Ranks outside 1..count find no value and are left out.
    """
    g = list(group_cols)
    return _values_at(prefix_before(df, g, value_col, weight_col=weight_col, buckets=buckets), g, value_col, ranks, rank_col)


def _values_at(ranked: DataFrame, g: list[str], value_col: str, ranks: DataFrame, rank_col: str = "rank") -> DataFrame:
    condition = (F.col("weight_before") < F.col(rank_col)) & (
        F.col(rank_col) <= F.col("weight_before") + F.col("weight")
    )
    r = F.broadcast(ranks)
    if g:
        joined = ranked.alias("v").join(
            r.alias("r"), [F.col(f"v.{c}") == F.col(f"r.{c}") for c in g] + [condition]
        )
        return joined.select(*[F.col(f"r.{c}").alias(c) for c in g], F.col(rank_col), F.col(f"v.{value_col}"))
    return ranked.join(r, condition).select(F.col(rank_col), F.col(value_col))


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str] | tuple[str, ...],
    value_col: str,
    probabilities: dict[str, float],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics.

    For ``count`` non-null values, quantile p sits at position p * (count - 1) counted from 0 and
    interpolates between the two neighbouring order statistics (on 1, 2, 3, 4 the quartiles are
    1.75, 2.5 and 3.25). Returns ``group_cols``, ``count`` and one column per name in
    ``probabilities``; a group without values has count 0 and null quantiles.
    """
    g = list(group_cols)
    if not g:
        ungrouped = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value_col, probabilities, buckets)
        return ungrouped.drop("_all")
    return histogram_quantiles(value_histogram(df, g, value_col), g, value_col, probabilities, buckets)


def histogram_quantiles(
    histogram: DataFrame,
    group_cols: list[str] | tuple[str, ...],
    value_col: str,
    probabilities: dict[str, float],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """``exact_quantiles`` from the result of ``value_histogram``, which other statistics may share."""
    g = list(group_cols)
    known = F.when(F.col(value_col).isNotNull(), F.col("weight")).otherwise(F.lit(0))
    counts = histogram.groupBy(*g).agg(F.sum(known).cast("bigint").alias("count"))
    targets = []
    for name, p in probabilities.items():
        pos = F.lit(p) * (F.col("count") - 1)
        targets.append(
            counts.filter(F.col("count") > 0).select(
                *g,
                F.lit(name).alias("_name"),
                (pos - F.floor(pos)).alias("_frac"),
                (F.floor(pos) + 1).cast("bigint").alias("_lo"),
                (F.ceil(pos) + 1).cast("bigint").alias("_hi"),
            )
        )
    wanted = targets[0]
    for t in targets[1:]:
        wanted = wanted.unionByName(t)
    rank_rows = wanted.select(*g, F.col("_lo").alias("rank")).unionByName(
        wanted.select(*g, F.col("_hi").alias("rank"))
    ).distinct()
    found = _values_at(_prefix_in_histogram(histogram, g, value_col, buckets=buckets), g, value_col, rank_rows)
    lo = found.select(*g, F.col("rank").alias("_lo"), F.col(value_col).cast("double").alias("_vlo"))
    hi = found.select(*g, F.col("rank").alias("_hi"), F.col(value_col).cast("double").alias("_vhi"))
    interpolated = (
        wanted.join(lo, g + ["_lo"])
        .join(hi, g + ["_hi"])
        .select(
            *g,
            "_name",
            (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_q"),
        )
    )
    pivoted = interpolated.groupBy(*g).pivot("_name", list(probabilities)).agg(F.first("_q"))
    return counts.join(pivoted, g, "left")


def exact_median(
    df: DataFrame, group_cols: list[str] | tuple[str, ...], value_col: str, name: str = "median"
) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values."""
    return exact_quantiles(df, group_cols, value_col, {name: 0.5})


def top_n_per_group(df: DataFrame, group_cols, order, n: int, salts: int = 16) -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (a total order), numbered from 1 as ``rank``.

    Rows are first ranked within (group, salt), the salt being a hash of the row, so a group holding
    a large share of the rows is split over ``salts`` tasks; only the first ``n`` of each slice move
    on, and the final ranking per group sees at most ``n * salts`` rows.
    """
    g = list(group_cols)
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salts))
    sliced = df.withColumn("_salt", salt)
    first = sliced.withColumn("_r", F.row_number().over(Window.partitionBy(*g, "_salt").orderBy(*order)))
    kept = first.filter(F.col("_r") <= n).drop("_r", "_salt")
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*g).orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") <= n)
