"""From raw extract text to the typed, one-row-per-grain staging panel.

``prepare_inventory`` is one projection: it never shuffles and keeps every row. ``deduplicate`` is
one shuffle by pair and an aggregation on the grain behind it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.parsing import (
    clean_text,
    epoch_nanos_to_date,
    normalize_name,
    parse_bigint,
    parse_day,
    parse_decimal_comma,
    parse_double,
)
from stocklens.schema import (
    GRAIN,
    INDEX_HEADERS,
    INTEGER_MEASURES,
    MONEY_MEASURES,
    PAIR,
    RAW_ONLY_COLUMNS,
    STAGING_COLUMNS,
    VALUE_COLUMNS,
)
from stocklens.session import spread_by
from stocklens.sources.tables import normalize_columns


def header_normalization(raw: DataFrame) -> DataFrame:
    """Each raw header with its normalized name and whether the staging layout keeps it.

    Fails, like the load itself, when two headers normalize to the same name.
    """
    normalize_columns(raw)
    rows = [(c, normalize_name(c), normalize_name(c) in STAGING_COLUMNS) for c in raw.columns]
    spark = raw.sparkSession
    return spark.createDataFrame(rows, "raw_name string, normalized_name string, kept boolean")


def staging_columns(raw: DataFrame) -> list[Column]:
    """The ten staging columns parsed from raw text columns of the same (normalized) names."""
    return [
        parse_day("date").alias("date"),
        clean_text("sku_id").alias("sku_id"),
        clean_text("warehouse_id").alias("warehouse_id"),
        *[parse_bigint(c).alias(c) for c in INTEGER_MEASURES],
        *[parse_double(c).alias(c) for c in MONEY_MEASURES],
    ]


def drop_columns(df: DataFrame, cols=RAW_ONLY_COLUMNS + INDEX_HEADERS) -> DataFrame:
    """Drop index and out-of-scope columns; absent names are ignored."""
    return df.drop(*cols)


def prepare_inventory(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw extract text to the ten typed staging columns, one output row per input row.

    Headers are normalized first (failing on a collision); every value is trimmed, missing tokens
    become null, numbers and days that do not follow their rule become null, and nothing else is
    corrected. ``extra`` names raw-only columns to carry along as trimmed text.
    """
    df = normalize_columns(raw)
    missing = [c for c in STAGING_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"extract lacks staging columns: {missing}")
    carried = [clean_text(c).alias(c) for c in extra]
    return df.select(*staging_columns(df), *carried)


def prepare_with_flags(raw: DataFrame) -> DataFrame:
    """The staging columns plus the delivered stockout flag and demand forecast.

    ``stockout_flag`` is read as an integer and ``demand_forecast`` as a decimal number that may use
    a comma; both follow the same trimming and missing-value rules as the staging columns.
    """
    df = normalize_columns(raw)
    return df.select(
        *staging_columns(df),
        parse_bigint("stockout_flag").alias("stockout_flag"),
        parse_decimal_comma("demand_forecast").alias("demand_forecast"),
    )


def _has_key(df: DataFrame, keys=GRAIN) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def keyed_rows(parsed: DataFrame) -> DataFrame:
    """The rows with a whole key, dealt by pair, so that all rows of a grain, and of a pair, share a task.

    Few rows repeat a grain. Aggregating before the shuffle would collapse next to nothing and hold most
    rows of a large file split in memory, while behind it a task holds one partition. Later
    steps per pair need no shuffle of their own.
    """
    # Spark filters before it shuffles; counting all rows spares parsing their keys.
    return spread_by(parsed, *PAIR).filter(_has_key(parsed))


def _grain_summary(rows: DataFrame, values=VALUE_COLUMNS, more: tuple[Column, ...] = (), keys=GRAIN) -> DataFrame:
    """Per grain: row count and, per value column, whether all of its rows agree.

    A grain's rows are all identical exactly when every column takes a single value over them (all
    null, or no null and min = max), so one hash aggregation with partial aggregation decides it
    without comparing rows. ``more`` are further aggregates over the same rows.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in values:
        aggs += [
            F.count(c).alias(f"_n_{c}"),
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
        ]
    return rows.groupBy(*keys).agg(*aggs, *more)


def _agrees(values=VALUE_COLUMNS) -> Column:
    checks = [
        (F.col(f"_n_{c}") == 0)
        | ((F.col(f"_n_{c}") == F.col("_rows")) & (F.col(f"_min_{c}") == F.col(f"_max_{c}")))
        for c in values
    ]
    return reduce(lambda a, b: a & b, checks)


def deduplicate(parsed: DataFrame, values=VALUE_COLUMNS, apart: tuple[str, ...] = ()) -> DataFrame:
    """One row per grain: exact copies collapse; grains whose copies disagree are left out.

    Rows that differ in the columns ``apart``, such as the delivery they came in, are not compared.

    Rows with a null key part are dropped. Nulls count as equal. The result does not depend on row
    order or partitioning, and every output row equals an input row.
    """
    summary = _grain_summary(keyed_rows(parsed), values, keys=(*GRAIN, *apart))
    return summary.filter(_agrees(values)).select(
        *GRAIN, *[F.col(f"_max_{c}").alias(c) for c in values], *apart
    )


def deduplicate_with(parsed: DataFrame, extra: tuple[str, ...], values=VALUE_COLUMNS) -> DataFrame:
    """The panel's grains with the raw-only columns ``extra`` carried along.

    A grain is kept exactly when ``deduplicate`` keeps it. Its rows that differ only in ``extra``
    (such as the delivered stockout flag) each appear once: rows identical in the ten staging
    columns and ``extra`` count once. The distinct ``extra`` values of a grain are gathered in the
    same single aggregation on the grain that decides the panel, so there is no second shuffle.
    """
    summary = keyed_rows(parsed).groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            agg
            for c in values
            for agg in (F.count(c).alias(f"_n_{c}"), F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"))
        ],
        F.collect_set(F.struct(*extra)).alias("_extras"),
    )
    return (
        summary.filter(_agrees(values))
        .select(*GRAIN, *[F.col(f"_max_{c}").alias(c) for c in values], F.explode("_extras").alias("_x"))
        .select(*GRAIN, *values, *[F.col(f"_x.{c}").alias(c) for c in extra])
    )


def grain_conflicts(parsed: DataFrame, values=VALUE_COLUMNS) -> DataFrame:
    """Grains carrying more than one different row, with their row and distinct-row counts.

    Exactly the grains that ``deduplicate`` leaves out. Identical copies are collapsed map-side
    before the first shuffle, and the second aggregation sees one row per distinct row.
    """
    keyed = parsed.filter(_has_key(parsed)).select(*GRAIN, *values)
    distinct_rows = keyed.groupBy(*GRAIN, *values).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy(*GRAIN)
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("distinct_rows") > 1)
    )


# Validity rules of the staging load: a name and the condition that breaks it. A null measure
# breaks no rule except a missing key part.
QUARANTINE_RULES = (
    ("missing_key", "date IS NULL OR sku_id IS NULL OR warehouse_id IS NULL"),
    (
        "negative_quantity",
        "units_sold < 0 OR inventory_level < 0 OR order_quantity < 0 OR supplier_lead_time_days < 0",
    ),
    ("negative_reorder_point", "reorder_point < 0"),
    ("cost_not_positive", "unit_cost <= 0"),
    ("price_not_positive", "unit_price <= 0"),
)


def quarantine_invalid_rows(parsed: DataFrame, rules=QUARANTINE_RULES) -> DataFrame:
    """One row per input row and broken rule, with the rule name and the ten parsed columns.

    Every rule is tested on every row in one pass: the broken rules form an array that is exploded,
    so rows breaking no rule produce nothing and duplicated rows appear once per copy.
    """
    broken = F.array_compact(
        F.array(*[F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(name)) for name, cond in rules])
    )
    return parsed.select(F.explode(broken).alias("rule"), *STAGING_COLUMNS)


def valid_rows(parsed: DataFrame, rules=QUARANTINE_RULES) -> DataFrame:
    """The rows that break no validity rule: the complement of ``quarantine_invalid_rows``."""
    any_broken = reduce(lambda a, b: a | b, [F.coalesce(F.expr(c), F.lit(False)) for _, c in rules])
    return parsed.filter(~any_broken)


def repair_epoch_date(df: DataFrame, col: str = "date") -> DataFrame:
    """Replace an integer count of nanoseconds since 1970 by its UTC calendar day, in place."""
    return df.withColumn(col, epoch_nanos_to_date(col))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the stored tables as views of their names.
# ---------------------------------------------------------------------------------------------

_TRIM_SQL = r"regexp_replace({c}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')"


def clean_text_sql(column: str) -> str:
    """SQL for a trimmed raw value with the missing-value tokens as null."""
    t = _TRIM_SQL.format(c=column)
    return f"CASE WHEN {t} IN ('', 'NA', 'NaN') THEN NULL ELSE {t} END"


def parse_bigint_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+([.]0*)?') "
        f"THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def parse_double_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({c} AS DOUBLE) END"


def parse_day_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END"
    )


def parsed_sql(table: str, extra: tuple[str, ...] = ()) -> str:
    """SQL for the ten staging columns parsed from a raw text table, plus cleaned ``extra`` text."""
    cleaned = ", ".join(f"{clean_text_sql(c)} AS {c}" for c in STAGING_COLUMNS + tuple(extra))
    typed = ", ".join(
        [parse_day_sql("date") + " AS date", "sku_id", "warehouse_id"]
        + [f"{parse_bigint_sql(c)} AS {c}" for c in INTEGER_MEASURES]
        + [f"{parse_double_sql(c)} AS {c}" for c in MONEY_MEASURES]
        + list(extra)
    )
    return f"SELECT {typed} FROM (SELECT {cleaned} FROM {table})"


def panel_sql(parsed: str) -> str:
    """SQL for the deduplicated panel of parsed rows: distinct rows, grains with one row kept."""
    return (
        f"SELECT * FROM (SELECT DISTINCT * FROM ({parsed}) "
        "WHERE date IS NOT NULL AND sku_id IS NOT NULL AND warehouse_id IS NOT NULL) "
        "QUALIFY count(*) OVER (PARTITION BY date, sku_id, warehouse_id) = 1"
    )


PARSED_EXTRACT_SQL = parsed_sql("stock_extract")
PREPARE_CLEAN_INVENTORY_SQL = PARSED_EXTRACT_SQL
DEDUPLICATED_PANEL_SQL = panel_sql(PARSED_EXTRACT_SQL)

DUPLICATE_GRAIN_CONFLICTS_SQL = f"""
SELECT date, sku_id, warehouse_id, sum(copies) AS row_count, count(*) AS distinct_rows
FROM (
  SELECT *, count(*) AS copies FROM ({PARSED_EXTRACT_SQL})
  WHERE date IS NOT NULL AND sku_id IS NOT NULL AND warehouse_id IS NOT NULL
  GROUP BY ALL
)
GROUP BY date, sku_id, warehouse_id
HAVING count(*) > 1
"""

QUARANTINE_INVALID_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, * FROM ({PARSED_EXTRACT_SQL}) WHERE coalesce({cond}, false)"
    for name, cond in QUARANTINE_RULES
)

STAGED_DATE_REPAIR_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST((date - ((date % 86400000000000) + 86400000000000) % 86400000000000)
                                     // 86400000000000 AS INTEGER) AS DATE) AS date,
       sku_id, warehouse_id, units_sold, inventory_level, supplier_lead_time_days, reorder_point,
       order_quantity, unit_cost, unit_price
FROM staged_inventory
"""
