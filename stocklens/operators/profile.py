"""Profiling and integrity checks of the extract: one aggregation per check, then an unpivot.

Wide checks compute every column's figures in a single ``agg`` (one scan, partial aggregation on
each task) and turn the one-row result into one row per column with ``unpivot``. Distinct counts
that would need one ``Expand`` per column are computed by grouping on (column name, value) pairs
instead, which collapses repeated values before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.parsing import (
    clean_text,
    is_missing,
    parse_bigint,
    parse_day,
    parse_double,
    trimmed,
)
from stocklens.functions.ranking import histogram_quantiles, value_histogram
from stocklens.schema import (
    GRAIN,
    INTEGER_MEASURES,
    METRICS,
    MONEY_MEASURES,
    PAIR,
    STAGING_COLUMNS,
    staging_type_name,
)
from stocklens.session import spread_by
from stocklens.sources.tables import normalize_columns


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _long_form(df: DataFrame, columns, value: callable, name_col: str = "column_name") -> DataFrame:
    """(column name, derived value) rows for each named column, via one explode per row."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), value(c).alias("v")) for c in columns])
    return df.select(F.inline(pairs)).toDF(name_col, "value")


# A column with more different values than this is dealt by value before it is counted.
FEW_VALUES = 100_000


def _distinct_per_column(df: DataFrame, columns, value: callable, few: int = FEW_VALUES) -> DataFrame:
    """Distinct non-null derived values per column, as (column_name, distinct_values).

    Repeated values collapse before the shuffle. Where a column has very many, such as row numbers, next to
    nothing would collapse and a task would hold most values of its file split in memory. An estimate
    over the stored values tells these columns; it decides only how they are counted.
    """
    estimates = [F.approx_count_distinct(_q(c)).alias(f"_{i}") for i, c in enumerate(columns)]
    rows, *estimates = df.agg(F.count(F.lit(1)).alias("_rows"), *estimates).first()
    many = [c for c, n in zip(columns, estimates) if n > few]
    rest = [c for c in columns if c not in many]
    parts = [_long_form(df, rest, value)] if rest else []
    if many:
        parts.append(spread_by(_long_form(df, many, value), "column_name", "value", rows=rows * len(many)))
    # No column is in both parts.
    return reduce(DataFrame.unionByName, map(_counted_values, parts))


def _counted_values(long: DataFrame) -> DataFrame:
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.lit(1).alias("_one"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )


def _with_all_columns(names, per_column: DataFrame, spark, defaults: dict) -> DataFrame:
    """Left-join per-column results onto the full list of column names, filling defaults."""
    listed = spark.createDataFrame([(c,) for c in names], "column_name string")
    out = listed.join(per_column, "column_name", "left")
    for col, default in defaults.items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(default)))
    return out


def raw_text_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, missing values, padded values, distinct trimmed values, longest value."""
    cols = raw.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = _q(c)
        aggs += [
            F.count_if(is_missing(v)).alias(f"_m{i}"),
            F.count_if(~is_missing(v) & (v != trimmed(v))).alias(f"_p{i}"),
            F.max(F.char_length(v)).alias(f"_l{i}"),
        ]
    wide = raw.agg(*aggs)
    per_col = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("_rows").alias("rows"),
                        F.col(f"_m{i}").alias("missing"),
                        F.col(f"_p{i}").alias("padded"),
                        F.col(f"_l{i}").cast("int").alias("max_length"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
    distinct = _distinct_per_column(raw, cols, lambda c: clean_text(_q(c)))
    return per_col.join(distinct, "column_name", "left").select(
        "column_name",
        "rows",
        "missing",
        "padded",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "max_length",
    )


def constant_columns(raw: DataFrame) -> DataFrame:
    """Raw columns with at most one distinct non-missing value, like a flag that is always zero."""
    distinct = _distinct_per_column(raw, raw.columns, lambda c: clean_text(_q(c)))
    out = _with_all_columns(raw.columns, distinct, raw.sparkSession, {"distinct_values": 0})
    return out.select(
        "column_name",
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        (F.col("distinct_values") <= 1).alias("constant"),
    )


def _parses(column: str) -> callable:
    if column == "date":
        return parse_day
    if column in INTEGER_MEASURES:
        return parse_bigint
    if column in MONEY_MEASURES:
        return parse_double
    return clean_text


def schema_conformance(raw: DataFrame, columns=STAGING_COLUMNS) -> DataFrame:
    """Per staging column: presence, expected and stored type, and values that cannot be cast.

    A value is uncastable when, once trimmed, it is not a missing token yet does not parse under
    the extract's rules. Text columns always cast. Absent columns give null counts.
    """
    df = normalize_columns(raw)
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    present = [c for c in columns if c in stored]
    aggs = [
        F.count_if(~is_missing(c) & _parses(c)(F.col(c).cast("string")).isNull()).alias(c)
        for c in present
        if staging_type_name(c) != "string"
    ]
    counts = df.agg(*aggs) if aggs else None
    spark = raw.sparkSession
    rows = [(c, staging_type_name(c), stored.get(c), c in stored) for c in columns]
    meta = spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string, present boolean")
    if counts is None:
        return meta.withColumn("uncastable", F.when(F.col("present"), F.lit(0).cast("bigint")))
    long = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("uncastable")) for c in counts.columns]))
    )
    return meta.join(F.broadcast(long), "column_name", "left").select(
        "column_name",
        "expected_type",
        "actual_type",
        "present",
        F.when(F.col("present"), F.coalesce(F.col("uncastable"), F.lit(0))).cast("bigint").alias("uncastable"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, non-null and null counts."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(_q(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(types[c]).alias("type"),
                        F.col("_rows").alias("rows"),
                        F.col(f"_n{i}").alias("non_null"),
                        (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )


def describe_metrics(parsed: DataFrame, cols=METRICS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each business measure.

    Quartiles interpolate linearly between order statistics (on 1, 2, 3, 4: 1.75, 2.5, 3.25).
    The extract is parsed once, into the number of rows per measure and distinct value; all statistics
    come from there, and no measure is held whole in one task.
    """
    long = _long_form(parsed, cols, lambda c: F.col(c).cast("double"), name_col="measure")
    histogram = value_histogram(long, ["measure"], "value")
    known = histogram.filter(F.col("value").isNotNull())
    sums = known.groupBy("measure").agg(
        F.sum("weight").alias("count"),
        F.try_divide(F.sum(F.col("value") * F.col("weight")), F.sum("weight")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    # One row per measure. Distances from the mean are summed in a second pass, which loses no digits.
    squares = known.join(F.broadcast(sums.select("measure", "mean")), "measure").groupBy("measure").agg(
        F.sum(F.col("weight") * F.pow(F.col("value") - F.col("mean"), 2)).alias("squares")
    )
    stddev = F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1)))
    moments = sums.join(squares, "measure").withColumn("stddev", stddev).drop("squares")
    quartiles = histogram_quantiles(histogram, ["measure"], "value", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    out = _with_all_columns(cols, moments.withColumnRenamed("measure", "column_name"), parsed.sparkSession, {"count": 0})
    return out.withColumnRenamed("column_name", "measure").join(quartiles.drop("count"), "measure", "left").select(
        "measure",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        "stddev",
        "min",
        "q25",
        "median",
        "q75",
        "max",
    )


def approx_metric_quartiles(parsed: DataFrame, cols=METRICS, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quartiles of each business measure, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per measure: each quartile is a measured value
    whose rank is within ``count / accuracy`` of the exact position.
    """
    long = _long_form(parsed, cols, lambda c: F.col(c).cast("double"), name_col="measure")
    agg = long.groupBy("measure").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    out = _with_all_columns(cols, agg.withColumnRenamed("measure", "column_name"), parsed.sparkSession, {"count": 0})
    return out.select(
        F.col("column_name").alias("measure"),
        F.col("count").cast("bigint").alias("count"),
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
    )


def distinct_values(raw: DataFrame, column: str = "stockout_flag") -> DataFrame:
    """The distinct trimmed values of a raw column, missing tokens as one null."""
    return raw.select(clean_text(_q(column)).alias("value")).distinct()


def value_shares(raw: DataFrame, column: str = "stockout_flag") -> DataFrame:
    """Rows and percent of known rows per integer value of a raw column; nulls left out."""
    counts = (
        raw.select(parse_bigint(_q(column)).alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # The grand total is a one-row aggregate, broadcast to the per-value counts.
    total = counts.agg(F.sum("rows").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "value", "rows", (F.lit(100.0) * F.col("rows") / F.col("_total")).alias("percent")
    )


def parameter_variability(parsed: DataFrame, keys=PAIR, cols=("reorder_point", "supplier_lead_time_days")) -> DataFrame:
    """Per pair: distinct non-null reorder points and lead times (0 when all are null).

    The parameters are stacked as (pair, parameter, value) rows and grouped on all three, so each
    distinct count becomes a plain count and no ``Expand`` multiplies the rows.
    """
    keyed = parsed.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    names = {"reorder_point": "reorder_points", "supplier_lead_time_days": "lead_times"}
    stacked = keyed.select(
        *keys,
        F.inline(F.array(*[F.struct(F.lit(c).alias("_p"), F.col(c).cast("double").alias("_v")) for c in cols])),
    )
    per_value = stacked.groupBy(*keys, "_p", "_v").agg(F.lit(1).alias("_one"))
    return per_value.groupBy(*keys).agg(
        *[
            F.count_if((F.col("_p") == c) & F.col("_v").isNotNull()).alias(names.get(c, f"{c}_values"))
            for c in cols
        ]
    )


def parameter_stability(variability: DataFrame) -> DataFrame:
    """Per pair setting, the number of pairs that show more than one value of it."""
    return variability.select(
        F.inline(
            F.array(
                F.struct(F.lit("reorder_point").alias("parameter"), F.col("reorder_points").alias("_n")),
                F.struct(F.lit("supplier_lead_time_days").alias("parameter"), F.col("lead_times").alias("_n")),
            )
        )
    ).groupBy("parameter").agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("_n") > 1).alias("varying_pairs"))


def days_per_pair(parsed: DataFrame, expected_days: int = 365) -> DataFrame:
    """Per pair: distinct observed days, first and last day, and whether the year is complete."""
    keyed = parsed.filter(F.col("date").isNotNull() & F.col("sku_id").isNotNull() & F.col("warehouse_id").isNotNull())
    days = keyed.select(*PAIR, "date").distinct()
    return days.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    ).withColumn("complete", F.col("days") == expected_days)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Surplus identical rows over all columns (three copies count 2), nulls equal."""
    columns = [_q(c) for c in df.columns]
    # Most rows are different, so counting them before the shuffle would only fill the memory.
    counts = spread_by(df, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return counts.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def key_uniqueness(df: DataFrame, keys=GRAIN) -> DataFrame:
    """Keys seen on more than one row (three copies count 1); rows with a null key part ignored."""
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.agg(F.count_if(F.col("_rows") > 1).alias("duplicated_keys"))


def entity_counts(parsed: DataFrame) -> DataFrame:
    """Exact distinct products, warehouses, pairs and days, in one row.

    Each count is the number of distinct (kind, value) rows after one grouping on both, so the
    repeated values collapse map-side and no per-column ``Expand`` is needed.
    """
    pair = F.when(F.col("sku_id").isNotNull() & F.col("warehouse_id").isNotNull(), F.concat_ws("\u0000", *PAIR))
    stacked = parsed.select(
        F.inline(
            F.array(
                F.struct(F.lit("skus").alias("kind"), F.col("sku_id").alias("value")),
                F.struct(F.lit("warehouses").alias("kind"), F.col("warehouse_id").alias("value")),
                F.struct(F.lit("pairs").alias("kind"), pair.alias("value")),
                F.struct(F.lit("days").alias("kind"), F.col("date").cast("string").alias("value")),
            )
        )
    ).filter(F.col("value").isNotNull())
    per_kind = stacked.groupBy("kind", "value").agg(F.lit(1).alias("_one")).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    wide = per_kind.groupBy().pivot("kind", ["skus", "warehouses", "pairs", "days"]).agg(F.first("n"))
    return wide.select(*[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("skus", "warehouses", "pairs", "days")])


def panel_completeness(parsed: DataFrame, expected_days: int = 365) -> DataFrame:
    """Pairs seen against products x warehouses, and pairs whose day count is not the expected one.

    One row: skus, warehouses, possible_pairs (their product), seen_pairs, and incomplete_pairs,
    the seen pairs whose number of distinct non-null days differs from ``expected_days``.
    """
    keyed = parsed.filter(F.col("sku_id").isNotNull() & F.col("warehouse_id").isNotNull())
    days = (
        keyed.select(*PAIR, "date")
        .distinct()
        .groupBy(*PAIR)
        .agg(F.count("date").alias("_days"))
    )
    pairs = days.agg(
        F.count(F.lit(1)).alias("seen_pairs"),
        F.count_if(F.col("_days") != expected_days).alias("incomplete_pairs"),
    )
    entities = keyed.agg(F.count_distinct("sku_id").alias("skus"), F.count_distinct("warehouse_id").alias("warehouses"))
    return entities.crossJoin(pairs).select(
        "skus",
        "warehouses",
        (F.col("skus") * F.col("warehouses")).alias("possible_pairs"),
        "seen_pairs",
        "incomplete_pairs",
    )


def approx_entity_counts(parsed: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct products, warehouses, pairs and days in one pass.

    A sketch of ``2 ** log_buckets`` buckets errs by well under 5%; it keeps small numbers of values
    as they are, so counts below 100 are exact.
    """

    def distinct(values):
        return F.hll_sketch_estimate(F.hll_sketch_agg(values, F.lit(log_buckets)))

    pair = F.when(F.col("sku_id").isNotNull() & F.col("warehouse_id").isNotNull(), F.xxhash64(*PAIR))
    return parsed.agg(
        distinct(F.col("sku_id")).alias("skus"),
        distinct(F.col("warehouse_id")).alias("warehouses"),
        distinct(pair).alias("pairs"),
        distinct(F.unix_date("date")).alias("days"),
    )


def eda_findings_report(raw: DataFrame, parsed: DataFrame, expected_days: int = 365) -> DataFrame:
    """The extract's integrity findings as named counts, one row per metric.

    ``raw`` is the 17-column text extract and ``parsed`` its staging rows with the raw date text
    kept as ``_raw_date``.
    """
    size = raw.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(raw.columns)).cast("bigint"))
    dups = duplicate_rows(raw)
    nulls = parsed.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in STAGING_COLUMNS],
        F.count_if(~is_missing("_raw_date") & F.col("date").isNull()).alias("unparseable_dates"),
    )
    keys = key_uniqueness(parsed)
    pair_days = parsed.filter(F.col("sku_id").isNotNull() & F.col("warehouse_id").isNotNull())
    pair_params = parameter_variability(parsed)
    pair_dates = (
        pair_days.filter(F.col("date").isNotNull())
        .select(*PAIR, "date")
        .distinct()
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("_days"))
    )
    all_pairs = pair_params.join(pair_dates, list(PAIR), "left")
    stability = all_pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.coalesce(F.col("_days"), F.lit(0)) != expected_days).alias("incomplete_pairs"),
        F.count_if(F.col("reorder_points") > 1).alias("varying_reorder_point"),
        F.count_if(F.col("lead_times") > 1).alias("varying_lead_time"),
    )
    entities = parsed.agg(
        F.count_distinct("sku_id").alias("skus"), F.count_distinct("warehouse_id").alias("warehouses")
    )
    wide = size.crossJoin(dups).crossJoin(nulls).crossJoin(keys).crossJoin(entities).crossJoin(stability)
    metrics = (
        ["rows", "columns", "duplicate_rows"]
        + [f"nulls_{c}" for c in STAGING_COLUMNS]
        + ["duplicated_keys", "skus", "warehouses", "pairs", "incomplete_pairs", "varying_reorder_point", "varying_lead_time", "unparseable_dates"]
    )
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics]))
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the stored tables as views of their names.
# ---------------------------------------------------------------------------------------------


def _reference_sql() -> dict[str, str]:
    from stocklens.operators.prepare import PARSED_EXTRACT_SQL as parsed
    from stocklens.operators.prepare import _TRIM_SQL, clean_text_sql, parse_bigint_sql, parsed_sql
    from stocklens.schema import RAW_COLUMNS

    out = {}
    stats = " UNION ALL ".join(
        f"""SELECT '{c}' AS measure, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
                   CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median,
                   quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM ({parsed})"""
        for c in METRICS
    )
    out["describe_metrics"] = stats
    out["distinct_values"] = f"SELECT DISTINCT {clean_text_sql('stockout_flag')} AS value FROM stock_extract"
    flag = parse_bigint_sql(clean_text_sql("stockout_flag"))
    out["value_shares"] = f"""
SELECT value, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM (SELECT {flag} AS value FROM stock_extract) WHERE value IS NOT NULL GROUP BY value
"""
    out["parameter_variability"] = f"""
SELECT sku_id, warehouse_id, count(DISTINCT reorder_point) AS reorder_points,
       count(DISTINCT supplier_lead_time_days) AS lead_times
FROM ({parsed}) WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY sku_id, warehouse_id
"""
    out["days_per_pair"] = f"""
SELECT sku_id, warehouse_id, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) = 365 AS complete
FROM ({parsed}) WHERE date IS NOT NULL AND sku_id IS NOT NULL AND warehouse_id IS NOT NULL
GROUP BY sku_id, warehouse_id
"""
    out["constant_columns"] = " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(DISTINCT {clean_text_sql(c)}) AS distinct_values,
                   count(DISTINCT {clean_text_sql(c)}) <= 1 AS constant FROM stock_extract"""
        for c in RAW_COLUMNS
    )
    out["raw_text_profile"] = " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(*) AS rows,
                   count_if({clean_text_sql(c)} IS NULL) AS missing,
                   count_if({clean_text_sql(c)} IS NOT NULL AND {c} <> {_TRIM_SQL.format(c=c)}) AS padded,
                   count(DISTINCT {clean_text_sql(c)}) AS distinct_values,
                   CAST(max(length({c})) AS INTEGER) AS max_length FROM stock_extract"""
        for c in RAW_COLUMNS
    )
    with_raw = parsed_sql("stock_extract").replace(
        "SELECT CASE WHEN regexp_full_match(date", "SELECT raw_date, CASE WHEN regexp_full_match(date", 1
    ).replace("FROM (SELECT ", "FROM (SELECT date AS raw_date, ", 1)
    keyed = "sku_id IS NOT NULL AND warehouse_id IS NOT NULL"
    metrics = [
        ("rows", "(SELECT count(*) FROM stock_extract)"),
        ("columns", "17"),
        (
            "duplicate_rows",
            "((SELECT count(*) FROM stock_extract) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_extract)))",
        ),
    ]
    metrics += [(f"nulls_{c}", f"(SELECT count_if({c} IS NULL) FROM ({parsed}))") for c in STAGING_COLUMNS]
    metrics += [
        (
            "duplicated_keys",
            f"(SELECT count(*) FROM (SELECT 1 FROM ({parsed}) WHERE date IS NOT NULL AND {keyed} "
            "GROUP BY date, sku_id, warehouse_id HAVING count(*) > 1))",
        ),
        ("skus", f"(SELECT count(DISTINCT sku_id) FROM ({parsed}))"),
        ("warehouses", f"(SELECT count(DISTINCT warehouse_id) FROM ({parsed}))"),
        ("pairs", f"(SELECT count(*) FROM (SELECT DISTINCT sku_id, warehouse_id FROM ({parsed}) WHERE {keyed}))"),
        (
            "incomplete_pairs",
            f"(SELECT count_if(d <> 365) FROM (SELECT count(DISTINCT date) AS d FROM ({parsed}) WHERE {keyed} "
            "GROUP BY sku_id, warehouse_id))",
        ),
        (
            "varying_reorder_point",
            f"(SELECT count_if(n > 1) FROM (SELECT count(DISTINCT reorder_point) AS n FROM ({parsed}) WHERE {keyed} "
            "GROUP BY sku_id, warehouse_id))",
        ),
        (
            "varying_lead_time",
            f"(SELECT count_if(n > 1) FROM (SELECT count(DISTINCT supplier_lead_time_days) AS n FROM ({parsed}) "
            f"WHERE {keyed} GROUP BY sku_id, warehouse_id))",
        ),
        (
            "unparseable_dates",
            f"(SELECT count_if({clean_text_sql('raw_date')} IS NOT NULL AND date IS NULL) FROM ({with_raw}))",
        ),
    ]
    out["eda_findings_report"] = " UNION ALL ".join(
        f"SELECT '{m}' AS metric, CAST({expr} AS BIGINT) AS value" for m, expr in metrics
    )
    return out


_SQL = _reference_sql()
DESCRIBE_METRICS_SQL = _SQL["describe_metrics"]
DISTINCT_VALUES_SQL = _SQL["distinct_values"]
VALUE_SHARES_SQL = _SQL["value_shares"]
PARAMETER_VARIABILITY_SQL = _SQL["parameter_variability"]
DAYS_PER_PAIR_SQL = _SQL["days_per_pair"]
CONSTANT_COLUMNS_SQL = _SQL["constant_columns"]
RAW_TEXT_PROFILE_SQL = _SQL["raw_text_profile"]
EDA_FINDINGS_REPORT_SQL = _SQL["eda_findings_report"]


def _parsed_sql_text() -> str:
    from stocklens.operators.prepare import PARSED_EXTRACT_SQL

    return PARSED_EXTRACT_SQL


_SQL_PARSED = _parsed_sql_text()


def _added_sql() -> dict[str, str]:
    from stocklens.operators.prepare import PARSED_EXTRACT_SQL as parsed

    keyed = "sku_id IS NOT NULL AND warehouse_id IS NOT NULL"
    types = {c: staging_type_name(c) for c in STAGING_COLUMNS}
    return {
        "table_profile": " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, '{types[c]}' AS type, count(*) AS rows, count({c}) AS non_null, "
            f"count(*) - count({c}) AS nulls FROM ({parsed})"
            for c in STAGING_COLUMNS
        ),
        "duplicate_rows": "SELECT CAST((SELECT count(*) FROM stock_extract) - "
        "(SELECT count(*) FROM (SELECT DISTINCT * FROM stock_extract)) AS BIGINT) AS duplicate_rows",
        "key_uniqueness": f"SELECT count(*) AS duplicated_keys FROM (SELECT 1 FROM ({parsed}) "
        f"WHERE date IS NOT NULL AND {keyed} GROUP BY date, sku_id, warehouse_id HAVING count(*) > 1)",
        "entity_counts": f"""
SELECT count(DISTINCT sku_id) AS skus, count(DISTINCT warehouse_id) AS warehouses,
       (SELECT count(*) FROM (SELECT DISTINCT sku_id, warehouse_id FROM ({parsed}) WHERE {keyed})) AS pairs,
       count(DISTINCT date) AS days
FROM ({parsed})
""",
        "panel_completeness": f"""
WITH k AS (SELECT * FROM ({parsed}) WHERE {keyed}),
d AS (SELECT sku_id, warehouse_id, count(DISTINCT date) AS n FROM k GROUP BY ALL)
SELECT count(DISTINCT sku_id) AS skus, count(DISTINCT warehouse_id) AS warehouses,
       count(DISTINCT sku_id) * count(DISTINCT warehouse_id) AS possible_pairs,
       (SELECT count(*) FROM d) AS seen_pairs, (SELECT count_if(n <> 365) FROM d) AS incomplete_pairs
FROM k
""",
    }


_ADDED = _added_sql()
_ADDED["parameter_stability"] = " UNION ALL ".join(
    f"SELECT '{c}' AS parameter, count(*) AS pairs, count_if(n > 1) AS varying_pairs FROM ("
    f"SELECT count(DISTINCT {c}) AS n FROM ({{parsed}}) WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL "
    "GROUP BY sku_id, warehouse_id)"
    for c in ("reorder_point", "supplier_lead_time_days")
)
TABLE_PROFILE_SQL = _ADDED["table_profile"]
DUPLICATE_ROWS_SQL = _ADDED["duplicate_rows"]
KEY_UNIQUENESS_SQL = _ADDED["key_uniqueness"]
ENTITY_COUNTS_SQL = _ADDED["entity_counts"]
PANEL_COMPLETENESS_SQL = _ADDED["panel_completeness"]
PARAMETER_STABILITY_SQL = _ADDED["parameter_stability"].replace("{parsed}", _SQL_PARSED)
