"""Stockout risk: sales velocity, current stock, reorder alert, threshold calibration, segments.

Everything per pair comes from one hash aggregation over the pair's daily rows (sums, counts and
``max_by`` of each latest-row column); the alerts and segments are projections of that aggregate.
Only that aggregation reads the daily rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.schema import PAIR
from stocklens.session import materialize

# Segment names, in the order they are decided: a null signal makes the segment unknown, both
# signals make it critical, then the reorder alert alone, then the calibration alone.
SEGMENTS = ("critical", "immediate", "structural", "none", "unknown")

# What a pair's position is made of.
POSITION_COLUMNS = ("units_sold", "inventory_level", "reorder_point", "supplier_lead_time_days", "unit_cost")

RISK_COLUMNS = (
    "sku_id",
    "warehouse_id",
    "snapshot_date",
    "velocity",
    "stock",
    "reorder_point",
    "lead_time",
    "unit_cost",
    "stock_ratio",
    "below_reorder_point",
    "calibration_index",
    "undersized",
    "segment",
)


def latest_date(panel: DataFrame) -> Column:
    """The panel's latest date, as a scalar subquery evaluated once by Spark."""
    return panel.select(F.max("date").alias("as_of")).scalar()


def as_day(panel: DataFrame, as_of) -> Column:
    if as_of is None:
        return latest_date(panel)
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def rows_up_to(panel: DataFrame, as_of=None) -> DataFrame:
    """The panel's rows dated on or before ``as_of``; all of them by default."""
    return panel if as_of is None else panel.filter(F.col("date") <= as_day(panel, as_of))


def pair_position(panel: DataFrame, as_of=None, window_days: int | None = None, more: tuple[Column, ...] = ()) -> DataFrame:
    """Per pair, as of a day: total and count of known sales, and the latest row's values.

    ``U`` is the sum of non-null ``units_sold`` and ``N`` their count over rows dated on or before
    ``as_of`` (default: the panel's latest date), or over the last ``window_days`` days up to it. Without
    known sales ``U`` is 0, or null in a window; a sum beyond 64 bits is null, which leaves the pair's pace unknown.
    The latest row gives ``snapshot_date``, ``stock``, ``reorder_point``, ``lead_time`` and
    ``unit_cost``, each null when null there. Rows after ``as_of`` change nothing. ``more`` are further
    aggregates over the same rows.
    """
    sold = F.col("units_sold")
    if as_of is None and window_days is None:
        # Every panel row is dated on or before the panel's latest date, so the default as-of day
        # filters nothing and needs no extra pass over the data to find it.
        rows = panel
    else:
        day = as_day(panel, as_of)
        rows = panel.filter(F.col("date") <= day)
        if window_days is not None:
            # Only the sales are limited to the window: the latest row may be older.
            sold = F.when(F.col("date") > F.date_sub(day, window_days), sold)
    units = F.try_sum(sold)
    if window_days is None:
        units = F.when(F.count(sold) == 0, F.lit(0).cast("bigint")).otherwise(units)
    return rows.groupBy(*PAIR).agg(
        units.alias("U"),
        F.count(sold).alias("N"),
        F.max("date").alias("snapshot_date"),
        F.max_by("inventory_level", "date").alias("stock"),
        F.max_by("reorder_point", "date").alias("reorder_point"),
        F.max_by("supplier_lead_time_days", "date").alias("lead_time"),
        F.max_by("unit_cost", "date").alias("unit_cost"),
        *more,
    )


def velocity(position: DataFrame) -> Column:
    """Mean daily sales over the days with known sales; null without any."""
    return F.try_divide(position["U"].cast("double"), position["N"].cast("double"))


def risk_from_position(position: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reorder alert (level 2), threshold calibration (level 3) and segment from a pair position.

    ``below_reorder_point`` is ``stock < reorder_point``, strictly. ``undersized`` compares exact
    integers, ``U * lead_time > reorder_point * N``: the threshold does not cover the mean sales over
    the lead time. Equality fires neither test; a null signal makes the segment ``unknown``.
    """
    p = position
    demand_over_lead = F.try_multiply(F.col("U"), F.col("lead_time"))
    threshold_days = F.try_multiply(F.col("reorder_point"), F.col("N"))
    below = F.col("stock") < F.col("reorder_point")
    undersized = F.when(F.col("N") > 0, demand_over_lead > threshold_days)
    segment = (
        F.when(below.isNull() | undersized.isNull(), F.lit("unknown"))
        .when(below & undersized, F.lit("critical"))
        .when(below, F.lit("immediate"))
        .when(undersized, F.lit("structural"))
        .otherwise(F.lit("none"))
    )
    return p.select(
        *keep,
        *PAIR,
        "snapshot_date",
        velocity(p).alias("velocity"),
        "stock",
        "reorder_point",
        "lead_time",
        "unit_cost",
        F.try_divide(F.col("stock").cast("double"), F.col("reorder_point").cast("double")).alias("stock_ratio"),
        below.alias("below_reorder_point"),
        F.try_divide(demand_over_lead.cast("double"), threshold_days.cast("double")).alias("calibration_index"),
        undersized.alias("undersized"),
        segment.alias("segment"),
        "U",
        "N",
    )


def stockout_risk_segments(panel: DataFrame, as_of=None) -> DataFrame:
    """Per pair as of a day: velocity, current stock, reorder alert, calibration and risk segment."""
    return risk_from_position(pair_position(panel, as_of)).select(*RISK_COLUMNS)


def recent_pace_risk(panel: DataFrame, as_of=None, days: int = 28) -> DataFrame:
    """Risk and cover of each pair at the sales pace of the last ``days`` days, beside the usual segment.

    Only the sales are limited to those days: stock and settings come from the pair's latest row,
    however old. Without known recent sales the recent segment is ``unknown``.
    """
    if as_of is None:
        # The latest day is needed first; the written copy spares more passes over the extract.
        panel = materialize(panel.select("date", *PAIR, *POSITION_COLUMNS))
    recent = pair_position(panel, as_day(panel, as_of), days).select(
        *PAIR, F.coalesce("U", F.lit(0)).alias("recent_u"), F.col("N").alias("recent_n")
    )
    usual = risk_from_position(pair_position(panel, as_of).join(recent, list(PAIR)), keep=("recent_u", "recent_n"))
    usual = usual.drop("U", "N", "velocity").withColumnsRenamed({"segment": "usual_segment", "recent_u": "U", "recent_n": "N"})
    found = risk_from_position(usual, keep=("usual_segment",))
    return found.select(
        *PAIR,
        "stock",
        F.col("velocity").alias("recent_velocity"),
        F.try_divide((F.col("stock") * F.col("N")).cast("double"), F.col("U").cast("double")).alias("recent_cover"),
        F.col("segment").alias("recent_segment"),
        "usual_segment",
        (F.col("segment") != F.col("usual_segment")).alias("changed"),
    )


def stock_ageing(panel: DataFrame, as_of=None, ages: tuple[int, ...] = (30, 90, 180)) -> DataFrame:
    """Units on hand, and their value, that were already there a number of days before ``as_of``.

    The oldest units are taken to leave first: of the stock at that time, what was sold since is gone.
    A pair appears for each age that it has a row for. All ages are looked up in one aggregation.
    """
    if as_of is None:
        # The latest day is needed first; the written copy spares a second pass over the extract.
        panel = materialize(panel.select("date", *PAIR, "units_sold", "inventory_level", "unit_cost"))
    day = as_day(panel, as_of)
    looked_up = []
    for age in ages:
        there = F.col("date") <= F.date_sub(day, age)
        looked_up += [
            F.max(there).alias(f"seen_{age}"),
            F.max_by("inventory_level", F.when(there, F.col("date"))).alias(f"level_{age}"),
            F.coalesce(F.sum(F.when(~there, F.col("units_sold"))), F.lit(0)).alias(f"sold_{age}"),
        ]
    pairs = panel.filter(F.col("date") <= day).groupBy(*PAIR).agg(
        F.max_by("inventory_level", "date").alias("stock"), F.max_by("unit_cost", "date").alias("unit_cost"), *looked_up
    )
    left = lambda age: F.col(f"level_{age}") - F.col(f"sold_{age}")
    by_age = F.array(
        *(F.struct(F.lit(age).alias("age_days"), F.col(f"seen_{age}").alias("seen"), left(age).alias("left")) for age in ages)
    )
    # least() and greatest() skip nulls, so a missing level or stock is handled first.
    units = F.when(F.col("left").isNotNull() & F.col("stock").isNotNull(), F.greatest(F.least("left", "stock"), F.lit(0)))
    return (
        pairs.select(*PAIR, "stock", "unit_cost", F.inline(by_age))
        .where("seen")
        .select(*PAIR, "age_days", units.alias("aged_units"), (units * F.col("unit_cost")).alias("aged_value"))
    )


def month_ends(panel: DataFrame) -> DataFrame:
    """The last calendar day of every month from the panel's first month to its last."""
    bounds = panel.agg(
        F.trunc(F.min("date"), "month").alias("first_month"),
        F.trunc(F.max("date"), "month").alias("last_month"),
    )
    months = bounds.select(
        F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.select(F.last_day("month").alias("as_of"))


def monthly_risk_snapshots(panel: DataFrame) -> DataFrame:
    """Stockout risk segments of every pair at each month end of the panel's span.

    Each row of the panel is assigned to the first month end on or after its date; per pair, a
    running total over the month ends (a window bounded by the pair's months) turns those monthly
    sums into the as-of totals, and the latest row per month carries forward. One pass over the
    daily rows, whatever the number of months.
    """
    monthly = (
        panel.withColumn("as_of", F.last_day("date"))
        .groupBy(*PAIR, "as_of")
        .agg(
            F.try_sum("units_sold").alias("_u"),
            F.count("units_sold").alias("_n"),
            F.max("date").alias("_last"),
            F.max_by("inventory_level", "date").alias("_stock"),
            F.max_by("reorder_point", "date").alias("_rop"),
            F.max_by("supplier_lead_time_days", "date").alias("_lead"),
            F.max_by("unit_cost", "date").alias("_cost"),
        )
    )
    # One row per pair and month, read by the month range, the grid and the running totals:
    # written once instead of recomputing the daily aggregation for each.
    monthly = materialize(monthly)
    ends = month_ends(monthly.select(F.col("as_of").alias("date")))
    first_month = monthly.groupBy(*PAIR).agg(F.min("as_of").alias("_first"))
    # Every pair at every month end from its first month on; the month ends are at most a few
    # hundred rows, so they are broadcast.
    grid = first_month.join(F.broadcast(ends), F.col("as_of") >= F.col("_first")).drop("_first")
    filled = grid.join(monthly, [*PAIR, "as_of"], "left")
    upto = Window.partitionBy(*PAIR).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    position = filled.select(
        *PAIR,
        "as_of",
        # A month whose sum does not fit leaves all later totals unknown.
        F.when(~F.bool_or(F.col("_u").isNull() & (F.col("_n") > 0)).over(upto), F.try_sum("_u").over(upto)).alias("U"),
        F.sum("_n").over(upto).alias("N"),
        F.max("_last").over(upto).alias("snapshot_date"),
        F.max_by("_stock", "_last").over(upto).alias("stock"),
        F.max_by("_rop", "_last").over(upto).alias("reorder_point"),
        F.max_by("_lead", "_last").over(upto).alias("lead_time"),
        F.max_by("_cost", "_last").over(upto).alias("unit_cost"),
    )
    risk = risk_from_position(position.withColumn("N", F.coalesce("N", F.lit(0))), keep=("as_of",))
    return risk.select(
        "as_of",
        *PAIR,
        "snapshot_date",
        "stock",
        "below_reorder_point",
        "undersized",
        "segment",
    )


def risk_segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Pairs moving from each segment to each segment between consecutive month ends.

    Unchanged segments count too; a pair counts only when present at both month ends.
    """
    ends = snapshots.select("as_of").distinct()
    # One row per month end: this unpartitioned window holds as many rows as the span has months.
    step = Window.orderBy("as_of")
    consecutive = ends.select(
        F.lag("as_of").over(step).alias("from_as_of"), F.col("as_of").alias("to_as_of")
    ).filter(F.col("from_as_of").isNotNull())
    before = snapshots.select(*PAIR, F.col("as_of").alias("from_as_of"), F.col("segment").alias("from_segment"))
    after = snapshots.select(*PAIR, F.col("as_of").alias("to_as_of"), F.col("segment").alias("to_segment"))
    moves = after.join(F.broadcast(consecutive), "to_as_of").join(before, [*PAIR, "from_as_of"])
    return moves.groupBy("to_as_of", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("pairs"))


def daily_alert_counts(panel: DataFrame) -> DataFrame:
    """Per warehouse and day: pairs, pairs under their reorder point, unknowns and the alert share."""
    below = F.col("inventory_level") < F.col("reorder_point")
    unknown = F.col("inventory_level").isNull() | F.col("reorder_point").isNull()
    agg = panel.groupBy("warehouse_id", "date").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.coalesce(below, F.lit(False))).alias("below"),
        F.count_if(unknown).alias("unknown"),
    )
    return agg.withColumn(
        "below_share",
        F.try_divide(F.col("below").cast("double"), (F.col("pairs") - F.col("unknown")).cast("double")),
    )


def stockout_history(rows: DataFrame) -> DataFrame:
    """Per pair, recorded stockout days from the delivered flag: count, rate and latest day.

    Stockouts are never inferred from other columns; a null flag is not a known day.
    """
    flagged = F.col("stockout_flag") == 1
    return rows.groupBy(*PAIR).agg(
        F.count_if(flagged).alias("flagged_days"),
        F.count("stockout_flag").alias("known_days"),
        F.try_divide(F.count_if(flagged).cast("double"), F.count("stockout_flag").cast("double")).alias("stockout_rate"),
        F.max(F.when(flagged, F.col("date"))).alias("last_stockout"),
    )


def lost_sales_value(rows: DataFrame) -> DataFrame:
    """Per pair, units and sales value lost on stockout days, with the forecast as demand.

    On a flagged day with known demand, sales and price, the shortfall is the demand above the
    units sold; it is valued at the sale price.
    """
    flagged = F.col("stockout_flag") == 1
    usable = flagged & F.col("demand_forecast").isNotNull() & F.col("units_sold").isNotNull() & F.col("unit_price").isNotNull()
    gap = F.col("demand_forecast") - F.col("units_sold")
    shortfall = F.when(usable, F.when(gap > 0, gap).otherwise(F.lit(0.0)))
    return rows.groupBy(*PAIR).agg(
        F.count_if(flagged).alias("flagged_days"),
        F.coalesce(F.sum(shortfall), F.lit(0.0)).alias("lost_units"),
        F.coalesce(F.sum(shortfall * F.col("unit_price")), F.lit(0.0)).alias("lost_value"),
    )


def stockout_by_warehouse_month(rows: DataFrame) -> DataFrame:
    """Per warehouse and calendar month: recorded stockout days, known days and the rate."""
    flagged = F.col("stockout_flag") == 1
    return (
        rows.withColumn("month", F.trunc("date", "month").cast("date"))
        .groupBy("warehouse_id", "month")
        .agg(F.count_if(flagged).alias("flagged_days"), F.count("stockout_flag").alias("known_days"))
        .withColumn(
            "stockout_rate",
            F.try_divide(F.col("flagged_days").cast("double"), F.col("known_days").cast("double")),
        )
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the stored tables as views of their names.
# ---------------------------------------------------------------------------------------------


def position_sql(panel: str, as_of: str | None = None) -> str:
    """SQL for the per-pair position as of a day (default: the panel's latest date)."""
    day = as_of or f"(SELECT max(date) FROM ({panel}))"
    return f"""
SELECT sku_id, warehouse_id, sum(units_sold) AS U, count(units_sold) AS N, max(date) AS snapshot_date,
       arg_max_null(inventory_level, date) AS stock, arg_max_null(reorder_point, date) AS reorder_point,
       arg_max_null(supplier_lead_time_days, date) AS lead_time, arg_max_null(unit_cost, date) AS unit_cost
FROM ({panel}) WHERE date <= {day} GROUP BY sku_id, warehouse_id
"""


def risk_sql(position: str) -> str:
    """SQL for the risk columns of a position, with U and N kept."""
    below = "(stock < reorder_point)"
    under = "(CASE WHEN N > 0 THEN U * lead_time > reorder_point * N END)"
    return f"""
SELECT sku_id, warehouse_id, snapshot_date,
       CASE WHEN N > 0 THEN CAST(U AS DOUBLE) / N END AS velocity,
       stock, reorder_point, lead_time, unit_cost,
       CASE WHEN reorder_point <> 0 THEN CAST(stock AS DOUBLE) / reorder_point END AS stock_ratio,
       {below} AS below_reorder_point,
       CASE WHEN reorder_point * N <> 0 THEN CAST(U * lead_time AS DOUBLE) / CAST(reorder_point * N AS DOUBLE) END
         AS calibration_index,
       {under} AS undersized,
       CASE WHEN {below} IS NULL OR {under} IS NULL THEN 'unknown'
            WHEN {below} AND {under} THEN 'critical'
            WHEN {below} THEN 'immediate'
            WHEN {under} THEN 'structural'
            ELSE 'none' END AS segment,
       U, N
FROM ({position})
"""


def _segments_sql(panel: str) -> str:
    cols = ", ".join(RISK_COLUMNS)
    return f"SELECT {cols} FROM ({risk_sql(position_sql(panel))})"


def _flagged_sql() -> str:
    from stocklens.operators.prepare import DEDUPLICATED_PANEL_SQL, parse_bigint_sql, parsed_sql

    parsed = parsed_sql("stock_extract", ("stockout_flag", "demand_forecast"))
    return f"""
SELECT DISTINCT p.date, p.sku_id, p.warehouse_id, p.units_sold, p.inventory_level, p.supplier_lead_time_days,
       p.reorder_point, p.order_quantity, p.unit_cost, p.unit_price,
       {parse_bigint_sql('p.stockout_flag')} AS stockout_flag,
       {{demand}} AS demand_forecast
FROM ({parsed}) p
SEMI JOIN ({DEDUPLICATED_PANEL_SQL}) k USING (date, sku_id, warehouse_id)
"""


def _demand_sql(c: str) -> str:
    d = f"replace({c}, ',', '.')"
    return f"CASE WHEN regexp_full_match({d}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({d} AS DOUBLE) END"


def _stockout_rows_sql() -> str:
    # Rows identical in the ten columns and the flag count once.
    body = _flagged_sql().replace("{demand}", "NULL")
    return f"SELECT DISTINCT * EXCLUDE (demand_forecast) FROM ({body})"


def _lost_rows_sql() -> str:
    return _flagged_sql().replace("{demand}", _demand_sql("p.demand_forecast"))


def _build_sql():
    from stocklens.operators.prepare import DEDUPLICATED_PANEL_SQL as panel

    out = {}
    out["stockout_risk_segments"] = _segments_sql(panel)
    out["daily_alert_counts"] = f"""
SELECT warehouse_id, date, count(*) AS pairs,
       count_if(coalesce(inventory_level < reorder_point, false)) AS below,
       count_if(inventory_level IS NULL OR reorder_point IS NULL) AS unknown,
       CASE WHEN count(*) - count_if(inventory_level IS NULL OR reorder_point IS NULL) > 0
            THEN CAST(count_if(coalesce(inventory_level < reorder_point, false)) AS DOUBLE)
                 / (count(*) - count_if(inventory_level IS NULL OR reorder_point IS NULL)) END AS below_share
FROM ({panel}) GROUP BY warehouse_id, date
"""
    rows = _stockout_rows_sql()
    out["stockout_history"] = f"""
SELECT sku_id, warehouse_id, count_if(stockout_flag = 1) AS flagged_days, count(stockout_flag) AS known_days,
       CASE WHEN count(stockout_flag) > 0 THEN CAST(count_if(stockout_flag = 1) AS DOUBLE) / count(stockout_flag) END
         AS stockout_rate,
       max(CASE WHEN stockout_flag = 1 THEN date END) AS last_stockout
FROM ({rows}) GROUP BY sku_id, warehouse_id
"""
    out["stockout_by_warehouse_month"] = f"""
SELECT warehouse_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count_if(stockout_flag = 1) AS flagged_days, count(stockout_flag) AS known_days,
       CASE WHEN count(stockout_flag) > 0 THEN CAST(count_if(stockout_flag = 1) AS DOUBLE) / count(stockout_flag) END
         AS stockout_rate
FROM ({rows}) GROUP BY ALL
"""
    lost = _lost_rows_sql()
    usable = "stockout_flag = 1 AND demand_forecast IS NOT NULL AND units_sold IS NOT NULL AND unit_price IS NOT NULL"
    short = f"CASE WHEN {usable} THEN greatest(demand_forecast - units_sold, 0.0) END"
    out["lost_sales_value"] = f"""
SELECT sku_id, warehouse_id, count_if(stockout_flag = 1) AS flagged_days,
       coalesce(sum({short}), 0.0) AS lost_units,
       coalesce(sum({short} * unit_price), 0.0) AS lost_value
FROM ({lost}) GROUP BY sku_id, warehouse_id
"""
    ends = f"""
SELECT last_day(m) AS as_of FROM (
  SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS m
  FROM ({panel}))
"""
    snaps = f"""
SELECT e.as_of, r.sku_id, r.warehouse_id, r.snapshot_date, r.stock, r.below_reorder_point, r.undersized, r.segment
FROM ({ends}) e,
LATERAL ({risk_sql(position_sql(panel, 'e.as_of'))}) r
"""
    out["monthly_risk_snapshots"] = snaps
    out["risk_segment_transitions"] = f"""
WITH s AS ({snaps}), d AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS prev FROM (SELECT DISTINCT as_of FROM s))
SELECT d.as_of AS to_as_of, a.segment AS from_segment, b.segment AS to_segment, count(*) AS pairs
FROM d JOIN s a ON a.as_of = d.prev JOIN s b ON b.as_of = d.as_of AND b.sku_id = a.sku_id AND b.warehouse_id = a.warehouse_id
GROUP BY ALL
"""
    return out


REFERENCE_SQL = _build_sql()

STOCKOUT_RISK_SEGMENTS_SQL = REFERENCE_SQL["stockout_risk_segments"]
DAILY_ALERT_COUNTS_SQL = REFERENCE_SQL["daily_alert_counts"]
STOCKOUT_HISTORY_SQL = REFERENCE_SQL["stockout_history"]
STOCKOUT_BY_WAREHOUSE_MONTH_SQL = REFERENCE_SQL["stockout_by_warehouse_month"]
LOST_SALES_VALUE_SQL = REFERENCE_SQL["lost_sales_value"]
MONTHLY_RISK_SNAPSHOTS_SQL = REFERENCE_SQL["monthly_risk_snapshots"]
RISK_SEGMENT_TRANSITIONS_SQL = REFERENCE_SQL["risk_segment_transitions"]
