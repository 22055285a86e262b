"""Overstock exposure: days of cover, rotation classes, class-relative limits and tied-up capital.

The pair position (one aggregation of the daily rows) feeds everything. Rotation classes need, per
product, the units of all products that sell more; class limits need the exact median cover of
each class. Both are computed with the bucketed prefix sums of ``stocklens.functions.ranking``, so
no window or percentile ever holds a whole class or the whole catalogue in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.ranking import exact_median, prefix_before, top_n_per_group
from stocklens.operators.risk import POSITION_COLUMNS, as_day, latest_date, pair_position, risk_from_position
from stocklens.schema import PAIR
from stocklens.session import materialize

# Cumulative shares of units held by faster-selling products below which a product is class A,
# then class B; every other product is class C.
ROTATION_CUTOFFS = (0.80, 0.95)
# A pair is overstocked when its cover exceeds this multiple of its class's median cover.
OVERSTOCK_FACTOR = 1.5
# Days of cover allowed per rotation class where limits are set rather than derived.
SET_LIMITS = {"A": 20.0, "B": 30.0, "C": 40.0}

OVERSTOCK_COLUMNS = (
    "sku_id",
    "warehouse_id",
    "rotation_class",
    "cover",
    "dormant",
    "class_limit",
    "overstock",
    "tied_up_value",
    "excess_value",
)


def rotation_classes(sku_totals: DataFrame, cutoffs=ROTATION_CUTOFFS) -> DataFrame:
    """ABC-like class per product from its total units.

    ``larger_share`` is the total of the products with strictly larger totals over the grand total
    (0 when the grand total is 0). Class A below the first cutoff, B below the second, else C;
    products with equal totals share a class.
    """
    shares = _larger_shares(sku_totals)
    a, b = cutoffs
    return sku_totals.join(shares, "total_units").select(
        "sku_id",
        "total_units",
        "larger_share",
        F.when(F.col("larger_share") < a, F.lit("A"))
        .when(F.col("larger_share") < b, F.lit("B"))
        .otherwise(F.lit("C"))
        .alias("rotation_class"),
    )


def _larger_shares(sku_totals: DataFrame) -> DataFrame:
    """Per distinct ``total_units``, the share of all units that products with larger totals hold."""
    # The totals of all products together may not fit into 64 bits.
    weighted = sku_totals.withColumn("_units", F.col("total_units").cast("decimal(38,0)"))
    ahead = prefix_before(weighted, [], "total_units", weight_col="_units", descending=True)
    grand = weighted.agg(F.sum("_units").alias("_grand"))
    share = F.try_divide(F.col("weight_before").cast("double"), F.col("_grand").cast("double"))
    return ahead.crossJoin(F.broadcast(grand)).select(
        "total_units", F.when(F.col("_grand") == 0, F.lit(0.0)).otherwise(share).alias("larger_share")
    )


def sku_totals_from_position(position: DataFrame) -> DataFrame:
    """Total units sold per product over all its warehouses, 0 when none is known."""
    return position.groupBy("sku_id").agg(F.coalesce(F.try_sum("U"), F.lit(0)).cast("bigint").alias("total_units"))


def sku_rotation_classes(panel: DataFrame, as_of=None, cutoffs=ROTATION_CUTOFFS) -> DataFrame:
    """Rotation class of each product from its units sold up to ``as_of`` across warehouses."""
    # One row per product, read by the shares, the grand total and the final join: written once.
    return rotation_classes(materialize(sku_totals_from_position(pair_position(panel, as_of))), cutoffs)


def _cover(position: DataFrame) -> Column:
    return F.try_divide(
        F.try_multiply(F.col("stock"), F.col("N")).cast("double"), F.col("U").cast("double")
    )


def _dormant() -> Column:
    return F.coalesce((F.col("U") == 0) & (F.col("stock") > 0), F.lit(False))


def _with_class(pairs: DataFrame, sku_totals: DataFrame, cutoffs) -> DataFrame:
    """Adds each pair's rotation class.

    Products that sell more have a better class, so the fewest units of a product in class A and of one
    in class A or B decide: one row, whatever the number of products.
    """
    sku_totals = materialize(sku_totals)
    a, b = cutoffs
    least = _larger_shares(sku_totals).agg(
        F.min(F.when(F.col("larger_share") < a, F.col("total_units"))).alias("_a"),
        F.min(F.when(F.col("larger_share") < b, F.col("total_units"))).alias("_b"),
    )
    rotation = F.when(F.col("total_units") >= F.col("_a"), "A").when(F.col("total_units") >= F.col("_b"), "B").otherwise("C")
    classes = sku_totals.crossJoin(F.broadcast(least)).select("sku_id", rotation.alias("rotation_class"))
    return pairs.join(classes, "sku_id")


def _classed_pairs(panel: DataFrame, as_of=None, cutoffs=ROTATION_CUTOFFS) -> DataFrame:
    """Per pair, the risk columns, ``rotation_class``, ``cover`` and ``dormant``."""
    # One row per pair, read by the class totals and the final join: written once.
    position = materialize(pair_position(panel, as_of))
    risk = _with_class(risk_from_position(position), sku_totals_from_position(position), cutoffs)
    return risk.withColumn("cover", _cover(risk)).withColumn("dormant", _dormant())


def pair_kpis(panel: DataFrame, as_of=None, factor: float = OVERSTOCK_FACTOR, cutoffs=ROTATION_CUTOFFS):
    """Per pair, risk and overstock KPIs from one position; and the per-class cover statistics.

    Returns ``(pairs, classes)``. ``pairs`` holds the risk columns, ``rotation_class``, ``cover``,
    ``dormant``, ``class_limit``, ``overstock``, ``tied_up_value`` and ``excess_value``.
    ``classes`` holds per class: pairs, covered_pairs, median_cover and class_limit.
    """
    # Read by the medians, the counts and the final join: written once.
    with_cover = materialize(_classed_pairs(panel, as_of, cutoffs))
    medians = exact_median(with_cover, ["rotation_class"], "cover", name="median_cover")
    class_counts = with_cover.groupBy("rotation_class").agg(
        F.count(F.lit(1)).alias("pairs"), F.count("cover").alias("covered_pairs")
    )
    classes = class_counts.join(medians.drop("count"), "rotation_class", "left").withColumn(
        "class_limit", F.lit(factor) * F.col("median_cover")
    )
    # One row per rotation class (three at most), so the class table is broadcast.
    limits = F.broadcast(classes.select("rotation_class", "class_limit"))
    return _against_limit(with_cover.join(limits, "rotation_class", "left"), "class_limit"), classes


def _against_limit(pairs: DataFrame, limit: str) -> DataFrame:
    """Adds overstock, tied_up_value and excess_value of each pair against its days-of-cover limit."""
    overstock = F.col("dormant") | F.coalesce(F.col("cover") > F.col(limit), F.lit(False))
    value = F.col("stock") * F.col("unit_cost")
    excess = (F.col("stock") - F.col(limit) * F.col("velocity")) * F.col("unit_cost")
    return pairs.withColumn("overstock", overstock).select(
        "*",
        F.when(F.col("overstock"), value).otherwise(F.lit(0.0)).alias("tied_up_value"),
        F.when(F.col("dormant"), value)
        .when(F.col("overstock"), excess)
        .otherwise(F.lit(0.0))
        .alias("excess_value"),
    )


def overstock_by_set_limits(panel: DataFrame, as_of=None, limits: dict[str, float] = SET_LIMITS) -> DataFrame:
    """Overstocks against days-of-cover limits set per rotation class.

    A median-based limit finds no overstock where most of a class has too much; a set one does. A class
    without a limit in ``limits`` keeps the one relative to its median.
    """
    pairs, _ = pair_kpis(panel, as_of)
    limit = F.col("class_limit")
    for rotation_class, days in limits.items():
        limit = F.when(F.col("rotation_class") == rotation_class, F.lit(float(days))).otherwise(limit)
    judged = pairs.drop("overstock", "tied_up_value", "excess_value").withColumn("limit_days", limit)
    return _against_limit(judged, "limit_days").select(
        *PAIR, "rotation_class", "cover", "dormant", "limit_days", "overstock", "tied_up_value", "excess_value"
    )


def overstock_report(panel: DataFrame, as_of=None, factor: float = OVERSTOCK_FACTOR) -> DataFrame:
    """Per pair as of a day: cover, dormancy, rotation class, class limit and tied-up capital."""
    pairs, _ = pair_kpis(panel, as_of, factor)
    return pairs.select(*OVERSTOCK_COLUMNS)


def tied_up_capital_bridge(panel: DataFrame, from_day=None, to_day=None) -> DataFrame:
    """Per warehouse, how the capital tied up in overstock moved from one day to a later one.

    New overstocks add their value, cleared ones take theirs away; of pairs overstocked on both days, the
    change splits into one of stock, at the old cost, and one of cost, for the new stock. By default the
    last 90 days are explained.
    """
    panel = materialize(panel.select("date", *PAIR, *POSITION_COLUMNS))
    if to_day is None:
        to_day = latest_date(panel)
    if from_day is None:
        from_day = F.date_sub(as_day(panel, to_day), 90)
    held = F.struct("stock", "unit_cost", F.col("tied_up_value").alias("value"))
    held = F.when(F.col("overstock") & F.col("tied_up_value").isNotNull(), held)
    before, after = (pair_kpis(panel, day)[0].select(*PAIR, held.alias(name)) for day, name in ((from_day, "old"), (to_day, "new")))
    # Every pair known on the first day is known on the later one.
    pairs = after.join(before, list(PAIR), "left")
    added, cleared = F.col("old").isNull(), F.col("new").isNull()
    parts = {
        "opening_value": F.col("old.value"),
        "added_value": F.when(added, F.col("new.value")),
        "cleared_value": F.when(cleared, F.col("old.value")),
        "stock_effect": (F.col("new.stock") - F.col("old.stock")) * F.col("old.unit_cost"),
        "cost_effect": F.col("new.stock") * (F.col("new.unit_cost") - F.col("old.unit_cost")),
        "closing_value": F.col("new.value"),
    }
    return pairs.groupBy("warehouse_id").agg(*(F.coalesce(F.sum(part), F.lit(0.0)).alias(name) for name, part in parts.items()))


def class_cover_limits(panel: DataFrame, as_of=None, factor: float = OVERSTOCK_FACTOR) -> DataFrame:
    """Per rotation class: pairs, pairs with a cover, median cover, limit, overstocks and dormant pairs."""
    pairs, classes = pair_kpis(panel, as_of, factor)
    flags = pairs.groupBy("rotation_class").agg(
        F.count_if("overstock").alias("overstocked"), F.count_if("dormant").alias("dormant")
    )
    return classes.join(flags, "rotation_class").select(
        "rotation_class", "pairs", "covered_pairs", "median_cover", "class_limit", "overstocked", "dormant"
    )


def approx_class_cover_medians(
    panel: DataFrame, as_of=None, factor: float = OVERSTOCK_FACTOR, accuracy: int = 10_000
) -> DataFrame:
    """Class overstock limits from one-pass approximate medians of cover.

    ``percentile_approx`` keeps a bounded sketch per class, so the rank of the returned median is
    within ``count / accuracy`` of the middle, whatever the number of pairs.
    """
    return _classed_pairs(panel, as_of).groupBy("rotation_class").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("cover").alias("covered_pairs"),
        F.percentile_approx("cover", 0.5, accuracy).alias("approx_median_cover"),
    ).withColumn("approx_limit", F.lit(factor) * F.col("approx_median_cover"))


def overstock_top_n(panel: DataFrame, n: int = 100, as_of=None, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` overstocked pairs tying up the most capital, ranked from 1.

    Ordered by tied-up value descending, then product and warehouse ascending. The ordering and
    limit run as one top-n per task before a single merge of at most ``n`` rows per task; the rank
    is numbered over those ``n`` rows only.
    """
    pairs, _ = pair_kpis(panel, as_of)
    order = [F.col("tied_up_value").desc(), F.col("sku_id").asc(), F.col("warehouse_id").asc()]
    if by:
        # Per group (such as per warehouse): a salted two-step top-n, safe when one group is large.
        candidates = pairs.filter(F.col("overstock") & F.col("tied_up_value").isNotNull()).select(
            *[c for c in by if c not in ("sku_id", "warehouse_id")],
            "sku_id",
            "warehouse_id",
            "rotation_class",
            "tied_up_value",
            "excess_value",
        )
        return top_n_per_group(candidates, list(by), order, n)
    top = (
        pairs.filter(F.col("overstock") & F.col("tied_up_value").isNotNull())
        .select("sku_id", "warehouse_id", "rotation_class", "tied_up_value", "excess_value")
        .orderBy(*order)
        .limit(n)
    )
    # The rank window runs over the ``n`` rows left by the limit only.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sku_id",
        "warehouse_id",
        "rotation_class",
        "tied_up_value",
        "excess_value",
    )


def inventory_kpi_dashboard(panel: DataFrame, as_of=None) -> DataFrame:
    """Risk segment counts, overstocks and tied-up capital by warehouse and rotation class.

    Level 0 rows are (warehouse, class) groups, level 1 rows warehouse subtotals with a null class,
    and the level 2 row the grand total; one ``rollup`` aggregation computes all three.
    """
    pairs, _ = pair_kpis(panel, as_of)
    seg = F.col("segment")
    agg = pairs.rollup("warehouse_id", "rotation_class").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(seg == "critical").alias("critical"),
        F.count_if(seg == "immediate").alias("immediate"),
        F.count_if(seg == "structural").alias("structural"),
        F.count_if(seg == "none").alias("none_count"),
        F.count_if(seg == "unknown").alias("unknown"),
        F.count_if("overstock").alias("overstocked"),
        F.coalesce(F.sum("tied_up_value"), F.lit(0.0)).alias("tied_up_value"),
        F.coalesce(F.sum("excess_value"), F.lit(0.0)).alias("excess_value"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return agg.select(
        "warehouse_id",
        "rotation_class",
        level.alias("level"),
        "pairs",
        "critical",
        "immediate",
        "structural",
        "none_count",
        "unknown",
        "overstocked",
        "tied_up_value",
        "excess_value",
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the stored tables as views of their names.
# ---------------------------------------------------------------------------------------------


def _kpis_sql() -> str:
    from stocklens.operators.prepare import DEDUPLICATED_PANEL_SQL as panel
    from stocklens.operators.risk import position_sql, risk_sql

    return f"""
WITH r AS ({risk_sql(position_sql(panel))}),
sku AS (SELECT sku_id, CAST(coalesce(sum(U), 0) AS BIGINT) AS total_units FROM r GROUP BY sku_id),
shares AS (
  SELECT sku_id, total_units,
         CASE WHEN sum(total_units) OVER () = 0 THEN 0.0
              ELSE CAST(sum(total_units) OVER (ORDER BY total_units DESC) - sum(total_units) OVER (PARTITION BY total_units) AS DOUBLE)
                   / sum(total_units) OVER () END AS larger_share
  FROM sku),
classes AS (
  SELECT *, CASE WHEN larger_share < 0.8 THEN 'A' WHEN larger_share < 0.95 THEN 'B' ELSE 'C' END AS rotation_class
  FROM shares),
c AS (
  SELECT r.*, k.rotation_class,
         CASE WHEN U <> 0 THEN CAST(stock * N AS DOUBLE) / U END AS cover,
         coalesce(coalesce(U, 0) = 0 AND stock > 0, false) AS dormant
  FROM r JOIN classes k USING (sku_id)),
lim AS (
  SELECT rotation_class, count(*) AS pairs, count(cover) AS covered_pairs, median(cover) AS median_cover,
         1.5 * median(cover) AS class_limit
  FROM c GROUP BY rotation_class),
o AS (
  SELECT c.*, lim.class_limit,
         dormant OR coalesce(cover > lim.class_limit, false) AS overstock
  FROM c JOIN lim USING (rotation_class))
SELECT *,
       CASE WHEN overstock THEN stock * unit_cost ELSE 0.0 END AS tied_up_value,
       CASE WHEN dormant THEN stock * unit_cost
            WHEN overstock THEN (stock - class_limit * velocity) * unit_cost ELSE 0.0 END AS excess_value
FROM o
"""


def _classes_sql() -> str:
    from stocklens.operators.prepare import DEDUPLICATED_PANEL_SQL as panel

    return f"""
WITH sku AS (SELECT sku_id, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units FROM ({panel}) GROUP BY sku_id)
SELECT sku_id, total_units,
       CASE WHEN sum(total_units) OVER () = 0 THEN 0.0
            ELSE CAST(sum(total_units) OVER (ORDER BY total_units DESC) - sum(total_units) OVER (PARTITION BY total_units) AS DOUBLE)
                 / sum(total_units) OVER () END AS larger_share,
       CASE WHEN larger_share < 0.8 THEN 'A' WHEN larger_share < 0.95 THEN 'B' ELSE 'C' END AS rotation_class
FROM sku
"""


PAIR_KPIS_SQL = _kpis_sql()
SKU_ROTATION_CLASSES_SQL = _classes_sql()
OVERSTOCK_REPORT_SQL = f"SELECT {', '.join(OVERSTOCK_COLUMNS)} FROM ({PAIR_KPIS_SQL})"
CLASS_COVER_LIMITS_SQL = f"""
SELECT rotation_class, count(*) AS pairs, count(cover) AS covered_pairs, median(cover) AS median_cover,
       1.5 * median(cover) AS class_limit, count_if(overstock) AS overstocked, count_if(dormant) AS dormant
FROM ({PAIR_KPIS_SQL}) GROUP BY rotation_class
"""
OVERSTOCK_TOP_N_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tied_up_value DESC, sku_id, warehouse_id) AS INTEGER) AS rank,
       sku_id, warehouse_id, rotation_class, tied_up_value, excess_value
FROM ({PAIR_KPIS_SQL}) WHERE overstock AND tied_up_value IS NOT NULL
QUALIFY rank <= 100
"""
INVENTORY_KPI_DASHBOARD_SQL = f"""
SELECT warehouse_id, rotation_class,
       CAST(CASE grouping(warehouse_id, rotation_class) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS pairs, count_if(segment = 'critical') AS critical, count_if(segment = 'immediate') AS immediate,
       count_if(segment = 'structural') AS structural, count_if(segment = 'none') AS none_count,
       count_if(segment = 'unknown') AS unknown, count_if(overstock) AS overstocked,
       coalesce(sum(tied_up_value), 0.0) AS tied_up_value, coalesce(sum(excess_value), 0.0) AS excess_value
FROM ({PAIR_KPIS_SQL}) GROUP BY ROLLUP (warehouse_id, rotation_class)
"""
