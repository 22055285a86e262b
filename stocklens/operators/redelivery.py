"""Late and restated deliveries, and the previous quarter's repaired staging rows.

Both sides of every merge are first reduced to one summary row per grain by the same single
aggregation that builds the panel, so the joins that follow are between tables already
hash-partitioned on the grain and need no further shuffle of the daily rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.prepare import _agrees, _grain_summary, _has_key, deduplicate
from stocklens.operators.risk import stockout_risk_segments
from stocklens.schema import GRAIN, PAIR, STAGING_COLUMNS, VALUE_COLUMNS


def _summarized(parsed: DataFrame) -> DataFrame:
    summary = _grain_summary(parsed.filter(_has_key(parsed)))
    return summary.select(
        *GRAIN, _agrees().alias("agrees"), *[F.col(f"_max_{c}").alias(c) for c in VALUE_COLUMNS]
    )


def redelivery_diff(extract: DataFrame, redelivery: DataFrame) -> DataFrame:
    """Each redelivered grain classified against the extract, with old and new stock.

    ``conflicting`` when the redelivery's own copies differ; else ``late`` when the extract has no
    row for the grain; else ``identical`` when the extract's panel row equals the redelivered row in
    all ten columns; else ``restated`` (also when the extract's copies conflict).
    """
    new = _summarized(redelivery).alias("n")
    old = _summarized(extract).alias("o")
    joined = new.join(old, list(GRAIN), "left")
    same = reduce(
        lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in VALUE_COLUMNS]
    )
    kind = (
        F.when(~F.col("n.agrees"), F.lit("conflicting"))
        .when(F.col("o.agrees").isNull(), F.lit("late"))
        .when(F.col("o.agrees") & same, F.lit("identical"))
        .otherwise(F.lit("restated"))
    )
    return joined.select(
        *GRAIN,
        kind.alias("kind"),
        F.when(F.col("o.agrees"), F.col("o.inventory_level")).alias("old_inventory_level"),
        F.when(F.col("n.agrees"), F.col("n.inventory_level")).alias("new_inventory_level"),
    )


def merge_panels(base_panel: DataFrame, delivery_panel: DataFrame) -> DataFrame:
    """Upsert by grain: every delivered grain replaces or inserts; other base grains stay."""
    kept = base_panel.join(delivery_panel.select(*GRAIN), list(GRAIN), "left_anti")
    return delivery_panel.select(*STAGING_COLUMNS).unionByName(kept.select(*STAGING_COLUMNS))


def redelivery_upsert(extract: DataFrame, redelivery: DataFrame) -> DataFrame:
    """The extract's panel with a later delivery merged in by grain.

    Late rows are inserted and restated rows replace the old ones; a redelivered grain whose own
    copies differ is quarantined and not applied, and an extract grain left out for conflicting
    copies takes the redelivered row when there is one. Applying the same delivery twice gives the
    same table.
    """
    return merge_panels(deduplicate(extract), deduplicate(redelivery))


def redelivery_quarantine(redelivery: DataFrame) -> DataFrame:
    """The redelivered grains whose copies differ, which an upsert must not apply."""
    summary = _summarized(redelivery)
    return summary.filter(~F.col("agrees")).select(*GRAIN)


def history_and_current_panel(staged_repaired: DataFrame, extract_panel: DataFrame) -> DataFrame:
    """One panel from the repaired previous-quarter staging rows and the current extract's panel.

    The staged rows are deduplicated like the extract; when both sides hold a grain, the extract
    row wins. ``source`` tells where each row comes from.
    """
    staged = deduplicate(staged_repaired.select(*STAGING_COLUMNS))
    older = staged.join(extract_panel.select(*GRAIN), list(GRAIN), "left_anti")
    return extract_panel.select(*STAGING_COLUMNS, F.lit("extract").alias("source")).unionByName(
        older.select(*STAGING_COLUMNS, F.lit("staged").alias("source"))
    )


def risk_segments_after_redelivery(extract: DataFrame, redelivery: DataFrame) -> DataFrame:
    """Stockout risk segments before and after the redelivery merge, side by side per pair.

    Each side uses its own panel's latest date as the as-of day.
    """
    before_panel = deduplicate(extract)
    after_panel = merge_panels(before_panel, deduplicate(redelivery))
    before = stockout_risk_segments(before_panel).select(
        *PAIR, F.col("segment").alias("segment_before"), F.col("snapshot_date").alias("snapshot_before")
    )
    after = stockout_risk_segments(after_panel).select(
        *PAIR, F.col("segment").alias("segment_after"), F.col("snapshot_date").alias("snapshot_after")
    )
    joined = before.join(after, list(PAIR), "full_outer")
    return joined.select(
        *PAIR,
        "segment_before",
        "segment_after",
        "snapshot_before",
        "snapshot_after",
        (~F.col("segment_before").eqNullSafe(F.col("segment_after"))).alias("changed"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over the stored tables as views of their names.
# ---------------------------------------------------------------------------------------------


def _reference_sql() -> dict[str, str]:
    from stocklens.operators.prepare import DEDUPLICATED_PANEL_SQL as panel
    from stocklens.operators.prepare import PARSED_EXTRACT_SQL, STAGED_DATE_REPAIR_SQL, panel_sql, parsed_sql
    from stocklens.operators.risk import position_sql, risk_sql

    out = {}
    red_parsed = parsed_sql("stock_redelivery")
    red_panel = panel_sql(red_parsed)
    keyed = "WHERE date IS NOT NULL AND sku_id IS NOT NULL AND warehouse_id IS NOT NULL"
    out["redelivery_diff"] = f"""
WITH n AS (SELECT DISTINCT * FROM ({red_parsed}) {keyed}),
ng AS (SELECT date, sku_id, warehouse_id, count(*) AS copies, any_value(inventory_level) AS inv FROM n GROUP BY ALL),
o AS (SELECT DISTINCT date, sku_id, warehouse_id FROM ({PARSED_EXTRACT_SQL}) {keyed}),
p AS ({panel})
SELECT ng.date, ng.sku_id, ng.warehouse_id,
       CASE WHEN ng.copies > 1 THEN 'conflicting'
            WHEN o.date IS NULL THEN 'late'
            WHEN EXISTS (SELECT 1 FROM p JOIN n USING (date, sku_id, warehouse_id)
                         WHERE p.date = ng.date AND p.sku_id = ng.sku_id AND p.warehouse_id = ng.warehouse_id
                           AND p.units_sold IS NOT DISTINCT FROM n.units_sold
                           AND p.inventory_level IS NOT DISTINCT FROM n.inventory_level
                           AND p.supplier_lead_time_days IS NOT DISTINCT FROM n.supplier_lead_time_days
                           AND p.reorder_point IS NOT DISTINCT FROM n.reorder_point
                           AND p.order_quantity IS NOT DISTINCT FROM n.order_quantity
                           AND p.unit_cost IS NOT DISTINCT FROM n.unit_cost
                           AND p.unit_price IS NOT DISTINCT FROM n.unit_price) THEN 'identical'
            ELSE 'restated' END AS kind,
       (SELECT p.inventory_level FROM p WHERE p.date = ng.date AND p.sku_id = ng.sku_id AND p.warehouse_id = ng.warehouse_id)
         AS old_inventory_level,
       CASE WHEN ng.copies = 1 THEN ng.inv END AS new_inventory_level
FROM ng LEFT JOIN o USING (date, sku_id, warehouse_id)
"""
    merged = f"""
SELECT * FROM ({red_panel})
UNION ALL
SELECT * FROM ({panel}) ANTI JOIN ({red_panel}) r USING (date, sku_id, warehouse_id)
"""
    out["redelivery_upsert"] = merged
    staged = panel_sql(STAGED_DATE_REPAIR_SQL)
    out["history_and_current_panel"] = f"""
SELECT *, 'extract' AS source FROM ({panel})
UNION ALL
SELECT *, 'staged' AS source FROM ({staged}) ANTI JOIN ({panel}) e USING (date, sku_id, warehouse_id)
"""
    before = risk_sql(position_sql(panel))
    after = risk_sql(position_sql(merged))
    out["risk_segments_after_redelivery"] = f"""
SELECT coalesce(b.sku_id, a.sku_id) AS sku_id, coalesce(b.warehouse_id, a.warehouse_id) AS warehouse_id,
       b.segment AS segment_before, a.segment AS segment_after,
       b.snapshot_date AS snapshot_before, a.snapshot_date AS snapshot_after,
       b.segment IS DISTINCT FROM a.segment AS changed
FROM ({before}) b FULL OUTER JOIN ({after}) a ON a.sku_id = b.sku_id AND a.warehouse_id = b.warehouse_id
"""
    return out


_SQL = _reference_sql()
REDELIVERY_DIFF_SQL = _SQL["redelivery_diff"]
REDELIVERY_UPSERT_SQL = _SQL["redelivery_upsert"]
HISTORY_AND_CURRENT_PANEL_SQL = _SQL["history_and_current_panel"]
RISK_SEGMENTS_AFTER_REDELIVERY_SQL = _SQL["risk_segments_after_redelivery"]
