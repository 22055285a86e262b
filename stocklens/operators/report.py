"""Time series and warehouse reports: sales trend, daily stock value, capacity use, year over year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.parsing import trimmed
from stocklens.schema import PAIR


def sales_trend(panel: DataFrame, n: int = 28) -> DataFrame:
    """Per pair and day: mean daily sales over the trailing ``n`` calendar days and its change.

    ``trailing_mean`` covers days d - n + 1 to d and ``previous_mean`` days d - 2n + 1 to d - n;
    absent days and unknown sales are not counted. The windows are date ranges over each pair's
    own rows, so a task never holds more than one pair's series.
    """
    day = F.unix_date("date")
    series = Window.partitionBy(*PAIR).orderBy(day)
    trailing = F.avg("units_sold").over(series.rangeBetween(-(n - 1), 0))
    previous = F.avg("units_sold").over(series.rangeBetween(-(2 * n - 1), -n))
    return panel.select(
        *PAIR,
        "date",
        trailing.alias("trailing_mean"),
        previous.alias("previous_mean"),
    ).withColumn("change", F.col("trailing_mean") - F.col("previous_mean"))


def daily_stock_value(panel: DataFrame) -> DataFrame:
    """Per warehouse and day: pairs, units in stock and their value at purchase cost.

    Stock adds across products, never across days. Negative costs are used as delivered.
    """
    both = F.col("inventory_level").isNotNull() & F.col("unit_cost").isNotNull()
    return panel.groupBy("warehouse_id", "date").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.coalesce(F.sum("inventory_level"), F.lit(0)).cast("bigint").alias("stock_units"),
        F.coalesce(F.sum(F.when(both, F.col("inventory_level") * F.col("unit_cost"))), F.lit(0.0)).alias(
            "stock_value"
        ),
    )


def warehouse_capacity_use(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Per listed warehouse and day: stock units against the site's storage capacity."""
    listed = sites.select(trimmed("warehouse_id").alias("warehouse_id"), "capacity_units")
    joined = daily.join(listed, "warehouse_id")
    cap = F.col("capacity_units")
    return joined.select(
        "warehouse_id",
        "date",
        "stock_units",
        cap.alias("capacity_units"),
        F.try_divide(F.col("stock_units").cast("double"), cap.cast("double")).alias("utilisation"),
        (F.col("stock_units") > cap).alias("over_capacity"),
    )


def _day(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def period_velocity(panel: DataFrame, previous: tuple, current: tuple) -> DataFrame:
    """Per pair, mean daily sales in a previous period against a current one, and their ratio.

    Period bounds are dates or date columns. One row per pair with a row in either period; a mean over no known value is null, and the ratio
    is null when the previous mean is null or zero.
    """
    in_prev = F.col("date").between(_day(previous[0]), _day(previous[1]))
    in_cur = F.col("date").between(_day(current[0]), _day(current[1]))
    rows = panel.filter(in_prev | in_cur)
    agg = rows.groupBy(*PAIR).agg(
        F.avg(F.when(in_prev, F.col("units_sold"))).alias("prior_velocity"),
        F.avg(F.when(in_cur, F.col("units_sold"))).alias("current_velocity"),
    )
    return agg.withColumn("ratio", F.try_divide(F.col("current_velocity"), F.col("prior_velocity")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the stored tables as views of their names.
# ---------------------------------------------------------------------------------------------


def _reference_sql() -> dict[str, str]:
    from stocklens.operators.prepare import DEDUPLICATED_PANEL_SQL as panel
    from stocklens.operators.prepare import _TRIM_SQL
    from stocklens.operators.redelivery import HISTORY_AND_CURRENT_PANEL_SQL as history

    out = {}
    out["sales_trend"] = f"""
SELECT sku_id, warehouse_id, date,
       avg(units_sold) OVER (PARTITION BY sku_id, warehouse_id ORDER BY date
                             RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS trailing_mean,
       avg(units_sold) OVER (PARTITION BY sku_id, warehouse_id ORDER BY date
                             RANGE BETWEEN INTERVAL 55 DAY PRECEDING AND INTERVAL 28 DAY PRECEDING) AS previous_mean,
       trailing_mean - previous_mean AS change
FROM ({panel})
"""
    daily = f"""
SELECT warehouse_id, date, count(*) AS pairs, CAST(coalesce(sum(inventory_level), 0) AS BIGINT) AS stock_units,
       coalesce(sum(inventory_level * unit_cost), 0.0) AS stock_value
FROM ({panel}) GROUP BY warehouse_id, date
"""
    out["daily_stock_value"] = daily
    out["warehouse_capacity_use"] = f"""
SELECT d.warehouse_id, d.date, d.stock_units, s.capacity_units,
       CASE WHEN s.capacity_units <> 0 THEN CAST(d.stock_units AS DOUBLE) / s.capacity_units END AS utilisation,
       d.stock_units > s.capacity_units AS over_capacity
FROM ({daily}) d JOIN (SELECT {_TRIM_SQL.format(c='warehouse_id')} AS warehouse_id, capacity_units FROM warehouse_sites) s
  USING (warehouse_id)
"""
    out["velocity_year_over_year"] = f"""
WITH h AS ({history}),
p AS (
  SELECT sku_id, warehouse_id,
         avg(CASE WHEN date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31' THEN units_sold END) AS prior_velocity,
         avg(CASE WHEN date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' THEN units_sold END) AS current_velocity
  FROM h
  WHERE date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
     OR date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
  GROUP BY sku_id, warehouse_id)
SELECT *, CASE WHEN prior_velocity <> 0 THEN current_velocity / prior_velocity END AS ratio FROM p
"""
    return out


_SQL = _reference_sql()
SALES_TREND_SQL = _SQL["sales_trend"]
DAILY_STOCK_VALUE_SQL = _SQL["daily_stock_value"]
WAREHOUSE_CAPACITY_USE_SQL = _SQL["warehouse_capacity_use"]
VELOCITY_YEAR_OVER_YEAR_SQL = _SQL["velocity_year_over_year"]
