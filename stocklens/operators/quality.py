"""Data quality checks that the inventory analysis relies on.

Per-pair checks use windows partitioned by the pair and ordered by date, so a task holds one pair's
series at a time. Checks grouped by warehouse rely on map-side partial aggregation, which keeps a
hub warehouse holding a large share of rows from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.parsing import clean_text, parse_bigint, trimmed
from stocklens.schema import PAIR
from stocklens.session import materialize

# Validity rules of the range check: the column checked and the condition its non-null values must
# meet. Costs and prices are positive, quantities and thresholds not negative, flags binary.
RANGE_RULES = (
    ("unit_cost", "unit_cost > 0"),
    ("unit_price", "unit_price > 0"),
    ("units_sold", "units_sold >= 0"),
    ("inventory_level", "inventory_level >= 0"),
    ("order_quantity", "order_quantity >= 0"),
    ("supplier_lead_time_days", "supplier_lead_time_days >= 0"),
    ("reorder_point", "reorder_point >= 0"),
    ("stockout_flag", "stockout_flag IN (0, 1)"),
    ("promotion_flag", "promotion_flag IN (0, 1)"),
)

# Orders with a longer lead time count as never received.
LONGEST_LEAD_DAYS = 36_500


def with_raw_flags(parsed_raw: DataFrame) -> DataFrame:
    """Parse ``stockout_flag`` and ``promotion_flag`` text as integers, in place."""
    return parsed_raw.withColumn("stockout_flag", parse_bigint("stockout_flag")).withColumn(
        "promotion_flag", parse_bigint("promotion_flag")
    )


def range_checks(rows: DataFrame, rules=RANGE_RULES) -> DataFrame:
    """Per rule: rows whose non-null value breaks it, and rows whose value is null."""
    aggs = []
    for i, (column, cond) in enumerate(rules):
        aggs += [
            F.count_if(F.col(column).isNotNull() & ~F.expr(cond)).alias(f"_v{i}"),
            F.count_if(F.col(column).isNull()).alias(f"_u{i}"),
        ]
    wide = rows.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("rule"), F.col(f"_v{i}").alias("violations"), F.col(f"_u{i}").alias("unknown"))
                    for i, (c, _) in enumerate(rules)
                ]
            )
        )
    )


def margin_check(panel: DataFrame) -> DataFrame:
    """Per warehouse and overall: mean price, mean cost and whether price is the higher."""
    agg = panel.rollup("warehouse_id").agg(
        F.grouping_id().alias("_gid"), F.avg("unit_price").alias("mean_price"), F.avg("unit_cost").alias("mean_cost")
    )
    return agg.select(
        F.when(F.col("_gid") == 0, F.col("warehouse_id")).alias("warehouse_id"),
        "mean_price",
        "mean_cost",
        (F.col("mean_price") > F.col("mean_cost")).alias("price_above_cost"),
    )


def order_activity(panel: DataFrame) -> DataFrame:
    """Per warehouse and overall: days with a known order quantity, order days, share without order, largest order."""
    agg = panel.rollup("warehouse_id").agg(
        F.grouping_id().alias("_gid"),
        F.count("order_quantity").alias("days"),
        F.count_if(F.col("order_quantity") > 0).alias("order_days"),
        F.max("order_quantity").alias("largest_order"),
    )
    return agg.select(
        F.when(F.col("_gid") == 0, F.col("warehouse_id")).alias("warehouse_id"),
        "days",
        "order_days",
        F.try_divide((F.col("days") - F.col("order_days")).cast("double"), F.col("days").cast("double")).alias(
            "no_order_share"
        ),
        "largest_order",
    )


def _previous_day(panel: DataFrame, cols: list[str]) -> DataFrame:
    """The panel with the named columns of the pair's row dated exactly one day earlier."""
    series = Window.partitionBy(*PAIR).orderBy("date")
    consecutive = F.lag("date").over(series) == F.date_sub("date", 1)
    out = panel
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(consecutive, F.lag(c).over(series)))
    return out.withColumn("_has_prev", F.coalesce(consecutive, F.lit(False)))


def reorder_trigger_check(panel: DataFrame) -> DataFrame:
    """Days counted by (order placed, stock under the threshold the day before).

    A day counts when its pair has a row dated exactly one day earlier and both signals are known.
    """
    rows = _previous_day(panel, ["inventory_level", "reorder_point"])
    signals = rows.filter("_has_prev").select(
        (F.col("order_quantity") > 0).alias("ordered"),
        (F.col("prev_inventory_level") < F.col("prev_reorder_point")).alias("below_before"),
    )
    return (
        signals.filter(F.col("ordered").isNotNull() & F.col("below_before").isNotNull())
        .groupBy("ordered", "below_before")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def reorder_events(panel: DataFrame) -> DataFrame:
    """Every supplier order with that day's stock and threshold and the previous day's stock."""
    rows = _previous_day(panel, ["inventory_level"])
    return rows.filter(F.col("order_quantity") > 0).select(
        "date",
        *PAIR,
        "order_quantity",
        "inventory_level",
        "reorder_point",
        (F.col("inventory_level") < F.col("reorder_point")).alias("below_reorder_point"),
        F.col("prev_inventory_level").alias("previous_stock"),
    )


def functional_dependency(raw: DataFrame, lhs: str = "warehouse_id", rhs: str = "region") -> DataFrame:
    """Keys of ``lhs`` that the extract maps to several ``rhs`` values (compared upper-cased).

    Missing tokens on either side leave the row out. Grouping on (key, value) first collapses the
    repeated values map-side, so a hub warehouse does not hold its rows in one task.
    """
    pairs = raw.select(clean_text(lhs).alias(lhs), F.upper(clean_text(rhs)).alias("_v")).filter(
        F.col(lhs).isNotNull() & F.col("_v").isNotNull()
    )
    distinct = pairs.groupBy(lhs, "_v").agg(F.lit(1).alias("_one"))
    per_key = distinct.groupBy(lhs).agg(
        F.count(F.lit(1)).alias("regions"), F.array_sort(F.collect_list("_v")).alias("region_values")
    )
    return per_key.filter(F.col("regions") > 1)


def missing_pairs(panel: DataFrame) -> DataFrame:
    """Product and warehouse combinations that never appear although both the product and the
    warehouse do.

    Per product, the warehouses it is stocked in are gathered (at most the warehouse network's
    size) and subtracted from the full warehouse list, a one-row array broadcast to every task;
    only the missing combinations are ever produced, never the full product x warehouse grid.
    """
    network = panel.agg(F.array_sort(F.collect_set("warehouse_id")).alias("_all"))
    stocked = panel.groupBy("sku_id").agg(F.collect_set("warehouse_id").alias("_seen"))
    return stocked.crossJoin(F.broadcast(network)).select(
        "sku_id", F.explode(F.array_except("_all", "_seen")).alias("warehouse_id")
    )


def calendar_gaps(panel_rows: DataFrame) -> DataFrame:
    """Every run of missing days between two observed days of a pair: start, end and length."""
    days = panel_rows.filter(
        F.col("date").isNotNull() & F.col("sku_id").isNotNull() & F.col("warehouse_id").isNotNull()
    ).select(*PAIR, "date").distinct()
    series = Window.partitionBy(*PAIR).orderBy("date")
    with_prev = days.withColumn("_prev", F.lag("date").over(series))
    gaps = with_prev.filter(F.datediff("date", "_prev") > 1)
    return gaps.select(
        *PAIR,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "_prev") - 1).cast("bigint").alias("gap_days"),
    )


def entity_lifespan(rows: DataFrame) -> DataFrame:
    """First and last day of each product and each warehouse, against the overall span.

    The rows are read once, into the first and last day of each pair, from which all three follow.
    """
    days = F.min("date").alias("first"), F.max("date").alias("last")
    pairs = materialize(rows.filter(F.col("date").isNotNull()).groupBy("sku_id", "warehouse_id").agg(*days))
    span = pairs.agg(F.min("first").alias("_min"), F.max("last").alias("_max"))

    def per(kind: str, col: str) -> DataFrame:
        return (
            pairs.filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("entity_id"))
            .agg(F.min("first").alias("first_date"), F.max("last").alias("last_date"))
            .select(F.lit(kind).alias("entity_type"), "entity_id", "first_date", "last_date")
        )

    both = per("sku", "sku_id").unionByName(per("warehouse", "warehouse_id"))
    # The overall span is a one-row aggregate.
    return both.crossJoin(F.broadcast(span)).select(
        "entity_type",
        "entity_id",
        "first_date",
        "last_date",
        (F.col("first_date") > F.col("_min")).alias("late_start"),
        (F.col("last_date") < F.col("_max")).alias("early_end"),
    )


# Pair settings whose changes are logged: the reorder point, the lead time and the unit cost.
LOGGED_PARAMETERS = ("reorder_point", "supplier_lead_time_days", "unit_cost")


def parameter_change_log(panel: DataFrame, params=LOGGED_PARAMETERS) -> DataFrame:
    """Each day a pair's parameter differs from its previous known value, with old and new values."""
    stacked = panel.select(
        *PAIR,
        "date",
        F.inline(F.array(*[F.struct(F.lit(p).alias("parameter"), F.col(p).cast("double").alias("value")) for p in params])),
    ).filter(F.col("value").isNotNull())
    series = Window.partitionBy(*PAIR, "parameter").orderBy("date")
    with_prev = stacked.withColumn("old_value", F.lag("value").over(series))
    return with_prev.filter(F.col("old_value").isNotNull() & (F.col("old_value") != F.col("value"))).select(
        *PAIR, "date", "parameter", "old_value", F.col("value").alias("new_value")
    )


def unknown_warehouses(panel: DataFrame, sites: DataFrame) -> DataFrame:
    """Warehouses of the panel missing from the site list, and listed sites without stock rows."""
    used = panel.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("rows"))
    listed = sites.select(trimmed("warehouse_id").alias("warehouse_id")).distinct()
    not_listed = used.join(listed, "warehouse_id", "left_anti").select(
        "warehouse_id", F.lit("not_in_sites").alias("issue"), "rows"
    )
    unused = listed.join(used, "warehouse_id", "left_anti").select(
        "warehouse_id", F.lit("no_stock_rows").alias("issue"), F.lit(0).cast("bigint").alias("rows")
    )
    return not_listed.unionByName(unused)


def stock_flow_reconciliation(panel: DataFrame) -> DataFrame:
    """Days whose stock breaks the balance with the previous day, sales and supplier receipts.

    An order placed on day t with lead time L is received on day t + L. For each pair-day with a
    row exactly one day earlier, the expected stock is the previous stock minus the day's sales
    plus the units received that day; every day where the recorded stock differs (or cannot be
    checked because a term is unknown) is reported with the gap.
    """
    receipts = (
        panel.filter((F.col("order_quantity") > 0) & F.col("supplier_lead_time_days").between(0, LONGEST_LEAD_DAYS))
        .select(
            *PAIR,
            F.date_add("date", F.col("supplier_lead_time_days").cast("int")).alias("date"),
            "order_quantity",
        )
        .groupBy(*PAIR, "date")
        .agg(F.sum("order_quantity").alias("received_units"))
    )
    rows = _previous_day(panel, ["inventory_level"]).filter("_has_prev")
    joined = rows.join(receipts, [*PAIR, "date"], "left").withColumn(
        "received_units", F.coalesce("received_units", F.lit(0)).cast("bigint")
    )
    expected = F.col("prev_inventory_level") - F.col("units_sold") + F.col("received_units")
    out = joined.select(
        "date",
        *PAIR,
        F.col("prev_inventory_level").alias("previous_stock"),
        "units_sold",
        "received_units",
        expected.alias("expected_stock"),
        F.col("inventory_level").alias("stock"),
        (F.col("inventory_level") - expected).alias("gap"),
    )
    return out.filter(F.col("gap").isNull() | (F.col("gap") != 0)).withColumn(
        "issue",
        F.when(F.col("gap").isNull(), F.lit("unknown"))
        .when(F.col("gap") > 0, F.lit("surplus"))
        .otherwise(F.lit("shortfall")),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the stored tables as views of their names.
# ---------------------------------------------------------------------------------------------


def _reference_sql() -> dict[str, str]:
    from stocklens.operators.prepare import DEDUPLICATED_PANEL_SQL as panel
    from stocklens.operators.prepare import PARSED_EXTRACT_SQL as parsed
    from stocklens.operators.prepare import _TRIM_SQL, clean_text_sql, parsed_sql

    out = {}
    flags = parsed_sql("stock_extract", ("stockout_flag", "promotion_flag"))
    from stocklens.operators.prepare import parse_bigint_sql

    typed_flags = (
        f"SELECT * REPLACE ({parse_bigint_sql('stockout_flag')} AS stockout_flag, "
        f"{parse_bigint_sql('promotion_flag')} AS promotion_flag) FROM ({flags})"
    )
    out["range_checks"] = " UNION ALL ".join(
        f"SELECT '{c}' AS rule, count_if({c} IS NOT NULL AND NOT ({cond})) AS violations, "
        f"count_if({c} IS NULL) AS unknown FROM ({typed_flags})"
        for c, cond in RANGE_RULES
    )
    out["margin_check"] = f"""
SELECT CASE WHEN grouping(warehouse_id) = 0 THEN warehouse_id END AS warehouse_id,
       avg(unit_price) AS mean_price, avg(unit_cost) AS mean_cost, avg(unit_price) > avg(unit_cost) AS price_above_cost
FROM ({panel}) GROUP BY ROLLUP (warehouse_id)
"""
    out["order_activity"] = f"""
SELECT CASE WHEN grouping(warehouse_id) = 0 THEN warehouse_id END AS warehouse_id,
       count(order_quantity) AS days, count_if(order_quantity > 0) AS order_days,
       CASE WHEN count(order_quantity) > 0
            THEN CAST(count(order_quantity) - count_if(order_quantity > 0) AS DOUBLE) / count(order_quantity) END
         AS no_order_share,
       max(order_quantity) AS largest_order
FROM ({panel}) GROUP BY ROLLUP (warehouse_id)
"""
    prev = f"""
SELECT a.*, b.inventory_level AS prev_inventory_level, b.reorder_point AS prev_reorder_point, b.date IS NOT NULL AS has_prev
FROM ({panel}) a LEFT JOIN ({panel}) b
  ON b.sku_id = a.sku_id AND b.warehouse_id = a.warehouse_id AND b.date = a.date - INTERVAL 1 DAY
"""
    out["reorder_trigger_check"] = f"""
SELECT ordered, below_before, count(*) AS days FROM (
  SELECT order_quantity > 0 AS ordered, prev_inventory_level < prev_reorder_point AS below_before
  FROM ({prev}) WHERE has_prev)
WHERE ordered IS NOT NULL AND below_before IS NOT NULL GROUP BY ALL
"""
    out["reorder_events"] = f"""
SELECT date, sku_id, warehouse_id, order_quantity, inventory_level, reorder_point,
       inventory_level < reorder_point AS below_reorder_point, prev_inventory_level AS previous_stock
FROM ({prev}) WHERE order_quantity > 0
"""
    out["warehouse_region_dependency"] = f"""
SELECT warehouse_id, count(*) AS regions, list(r ORDER BY r) AS region_values FROM (
  SELECT DISTINCT {clean_text_sql('warehouse_id')} AS warehouse_id, upper({clean_text_sql('region')}) AS r FROM stock_extract)
WHERE warehouse_id IS NOT NULL AND r IS NOT NULL GROUP BY warehouse_id HAVING count(*) > 1
"""
    out["missing_pairs"] = f"""
SELECT s.sku_id, w.warehouse_id
FROM (SELECT DISTINCT sku_id FROM ({panel})) s CROSS JOIN (SELECT DISTINCT warehouse_id FROM ({panel})) w
ANTI JOIN (SELECT DISTINCT sku_id, warehouse_id FROM ({panel})) p USING (sku_id, warehouse_id)
"""
    out["calendar_gaps"] = f"""
SELECT sku_id, warehouse_id, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date - prev - 1 AS BIGINT) AS gap_days
FROM (SELECT *, lag(date) OVER (PARTITION BY sku_id, warehouse_id ORDER BY date) AS prev
      FROM (SELECT DISTINCT sku_id, warehouse_id, date FROM ({parsed})
            WHERE date IS NOT NULL AND sku_id IS NOT NULL AND warehouse_id IS NOT NULL))
WHERE date - prev > 1
"""
    out["entity_lifespan"] = f"""
WITH d AS (SELECT * FROM ({parsed}) WHERE date IS NOT NULL), span AS (SELECT min(date) AS lo, max(date) AS hi FROM d),
e AS (
  SELECT 'sku' AS entity_type, sku_id AS entity_id, min(date) AS first_date, max(date) AS last_date FROM d
  WHERE sku_id IS NOT NULL GROUP BY sku_id
  UNION ALL
  SELECT 'warehouse', warehouse_id, min(date), max(date) FROM d WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id)
SELECT e.*, first_date > lo AS late_start, last_date < hi AS early_end FROM e, span
"""
    out["parameter_change_log"] = " UNION ALL ".join(
        f"""SELECT sku_id, warehouse_id, date, '{p}' AS parameter, old_value, new_value FROM (
              SELECT sku_id, warehouse_id, date, CAST({p} AS DOUBLE) AS new_value,
                     lag(CAST({p} AS DOUBLE)) OVER (PARTITION BY sku_id, warehouse_id ORDER BY date) AS old_value
              FROM ({panel}) WHERE {p} IS NOT NULL)
            WHERE old_value IS NOT NULL AND old_value <> new_value"""
        for p in LOGGED_PARAMETERS
    )
    site_ids = f"SELECT DISTINCT {_TRIM_SQL.format(c='warehouse_id')} AS warehouse_id FROM warehouse_sites"
    out["unknown_warehouses"] = f"""
SELECT warehouse_id, 'not_in_sites' AS issue, count(*) AS rows FROM ({panel})
WHERE warehouse_id NOT IN ({site_ids}) GROUP BY warehouse_id
UNION ALL
SELECT warehouse_id, 'no_stock_rows', 0 FROM ({site_ids}) WHERE warehouse_id NOT IN (SELECT warehouse_id FROM ({panel}))
"""
    return out


_SQL = _reference_sql()
RANGE_CHECKS_SQL = _SQL["range_checks"]
MARGIN_CHECK_SQL = _SQL["margin_check"]
ORDER_ACTIVITY_SQL = _SQL["order_activity"]
REORDER_TRIGGER_CHECK_SQL = _SQL["reorder_trigger_check"]
REORDER_EVENTS_SQL = _SQL["reorder_events"]
WAREHOUSE_REGION_DEPENDENCY_SQL = _SQL["warehouse_region_dependency"]
MISSING_PAIRS_SQL = _SQL["missing_pairs"]
CALENDAR_GAPS_SQL = _SQL["calendar_gaps"]
ENTITY_LIFESPAN_SQL = _SQL["entity_lifespan"]
PARAMETER_CHANGE_LOG_SQL = _SQL["parameter_change_log"]
UNKNOWN_WAREHOUSES_SQL = _SQL["unknown_warehouses"]
