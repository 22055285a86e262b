"""Single cases with rows and results written out by hand."""

from __future__ import annotations

from datetime import date

from stocklens.operators import classifier, profile, quality, risk

PANEL = (
    "date date, sku_id string, warehouse_id string, units_sold long, inventory_level long, "
    "supplier_lead_time_days long, reorder_point long, order_quantity long, unit_cost double, unit_price double"
)


def row(day, sku, sold, stock, lead=1, ordered=0):
    return (date(2025, 1, day), sku, "W", sold, stock, lead, 5, ordered, 1.0, 2.0)


def test_recent_window_limits_sales_but_keeps_the_latest_row(spark):
    panel = spark.createDataFrame([row(1, "old", 9, 40), row(1, "new", 9, 8), row(20, "new", 3, 7)], PANEL)
    found = {r["sku_id"]: (r["U"], r["N"], r["stock"]) for r in risk.pair_position(panel, window_days=7).collect()}
    assert found == {"old": (None, 0, 40), "new": (3, 1, 7)}


def test_few_distinct_values_are_counted_exactly(spark):
    rows = [row(1 + i % 30, f"S{i}", 1, 1) for i in range(90)]
    found = profile.approx_entity_counts(spark.createDataFrame(rows, PANEL)).first()
    assert tuple(found) == (90, 1, 90, 30)


def test_a_lead_time_beyond_any_calendar_is_never_received(spark):
    rows = [row(1, "S", 0, 10, lead=3_000_000_000, ordered=5), row(2, "S", 4, 7)]
    found = quality.stock_flow_reconciliation(spark.createDataFrame(rows, PANEL)).collect()
    assert [(r["previous_stock"], r["units_sold"]) for r in found] == [(10, 4)]


def test_days_with_unknown_measures_have_features(spark):
    rows = spark.createDataFrame([(*row(1, "S", 1, None), 1), (*row(2, "S", 2, 3), 0)], PANEL + ", stockout_flag int")
    found = {r["date"].day: r["unknown"] for r in classifier.stockout_features(rows).collect()}
    assert found == {1: 3.0, 2: 0.0}
