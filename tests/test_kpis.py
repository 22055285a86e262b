"""Risk and overstock KPIs on a small table whose values are checked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocklens.operators.overstock import (
    class_cover_limits,
    inventory_kpi_dashboard,
    overstock_report,
    overstock_top_n,
    sku_rotation_classes,
)
from stocklens.operators.risk import monthly_risk_snapshots, stockout_risk_segments
from stocklens.schema import STAGING_SCHEMA

# (sku, warehouse, sales on three days, last day's stock, lead time, reorder point, unit cost)
PAIRS = [
    ("SKU_1", "WH_1", (40, 50, 60), 90, 3, 100, 10.0),
    ("SKU_1", "WH_2", (20, 20, 20), 50, 2, 60, 10.0),
    ("SKU_2", "WH_1", (30, 30, 30), 600, 5, 100, 4.0),
    ("SKU_2", "WH_2", (10, 10, 10), 40, 4, 40, 4.0),
    ("SKU_3", "WH_1", (10, 10, 10), 100, 2, 30, 2.5),
    ("SKU_3", "WH_2", (0, 5, 10), 450, 2, 30, 2.5),
    ("SKU_4", "WH_1", (0, 0, 0), 80, 7, 0, 20.0),
    ("SKU_4", "WH_2", (1, 2, 3), 0, 7, 20, 20.0),
]

# (velocity, calibration index, segment, cover, class, limit, overstock, tied-up value, excess value)
EXPECTED = {
    ("SKU_1", "WH_1"): (50, 1.5, "critical", 1.8, "A", 4.875, False, 0, 0),
    ("SKU_1", "WH_2"): (20, 2 / 3, "immediate", 2.5, "A", 4.875, False, 0, 0),
    ("SKU_2", "WH_1"): (30, 1.5, "structural", 20, "A", 4.875, True, 2400, 1815),
    ("SKU_2", "WH_2"): (10, 1, "none", 4, "A", 4.875, False, 0, 0),
    ("SKU_3", "WH_1"): (10, 2 / 3, "none", 10, "B", 75, False, 0, 0),
    ("SKU_3", "WH_2"): (5, 1 / 3, "none", 90, "B", 75, True, 1125, 187.5),
    ("SKU_4", "WH_1"): (0, None, "none", None, "C", 0, True, 1600, 1600),
    ("SKU_4", "WH_2"): (2, 0.7, "immediate", 0, "C", 0, False, 0, 0),
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for sku, wh, sales, stock, lead, rop, cost in PAIRS:
        for i, sold in enumerate(sales):
            level = stock + sum(sales[i + 1 :])
            rows.append((dt.date(2023, 1, 1 + i), sku, wh, sold, level, lead, rop, 0, cost, 2 * cost))
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-9


def test_risk_segments(golden):
    got = {(r["sku_id"], r["warehouse_id"]): r for r in stockout_risk_segments(golden).collect()}
    assert set(got) == set(EXPECTED)
    for key, (velocity, index, segment, *_rest) in EXPECTED.items():
        r = got[key]
        assert _close(r["velocity"], velocity), key
        assert _close(r["calibration_index"], index), key
        assert r["segment"] == segment, key
        assert r["snapshot_date"] == dt.date(2023, 1, 3)


def test_overstock_report(golden):
    got = {(r["sku_id"], r["warehouse_id"]): r for r in overstock_report(golden).collect()}
    for key, (_v, _i, _s, cover, cls, limit, over, tied, excess) in EXPECTED.items():
        r = got[key]
        assert _close(r["cover"], cover), key
        assert r["rotation_class"] == cls, key
        assert _close(r["class_limit"], limit), key
        assert r["overstock"] is over, key
        assert _close(r["tied_up_value"], tied), key
        assert _close(r["excess_value"], excess), key


def test_rotation_classes_and_limits(golden):
    classes = {r["sku_id"]: r for r in sku_rotation_classes(golden).collect()}
    assert {k: v["total_units"] for k, v in classes.items()} == {"SKU_1": 210, "SKU_2": 120, "SKU_3": 45, "SKU_4": 6}
    assert _close(classes["SKU_2"]["larger_share"], 210 / 381)
    limits = {r["rotation_class"]: r for r in class_cover_limits(golden).collect()}
    assert _close(limits["A"]["median_cover"], 3.25) and _close(limits["B"]["median_cover"], 50)
    assert _close(limits["C"]["median_cover"], 0) and limits["C"]["covered_pairs"] == 1


def test_top_n_order(golden):
    got = [(r["rank"], r["sku_id"], r["warehouse_id"]) for r in overstock_top_n(golden, 10).orderBy("rank").collect()]
    assert got == [(1, "SKU_2", "WH_1"), (2, "SKU_4", "WH_1"), (3, "SKU_3", "WH_2")]
    assert overstock_top_n(golden, 2).count() == 2


def test_dashboard_subtotals_add_up(golden):
    rows = [r.asDict() for r in inventory_kpi_dashboard(golden).collect()]
    total = [r for r in rows if r["level"] == 2]
    assert len(total) == 1 and total[0]["pairs"] == 8
    counts = ("pairs", "critical", "immediate", "structural", "none_count", "unknown", "overstocked")
    for wh in ("WH_1", "WH_2"):
        sub = [r for r in rows if r["level"] == 1 and r["warehouse_id"] == wh][0]
        parts = [r for r in rows if r["level"] == 0 and r["warehouse_id"] == wh]
        for c in counts:
            assert sub[c] == sum(p[c] for p in parts)
    assert total[0]["critical"] + total[0]["immediate"] + total[0]["structural"] + total[0]["none_count"] + total[0]["unknown"] == 8
    assert _close(total[0]["tied_up_value"], 2400 + 1125 + 1600)


def test_unknown_when_latest_stock_is_null(spark, golden):
    nulled = golden.withColumn(
        "inventory_level",
        F.when((F.col("sku_id") == "SKU_1") & (F.col("warehouse_id") == "WH_1") & (F.col("date") == dt.date(2023, 1, 3)), None)
        .otherwise(F.col("inventory_level")),
    )
    got = {(r["sku_id"], r["warehouse_id"]): r["segment"] for r in stockout_risk_segments(nulled).collect()}
    assert got[("SKU_1", "WH_1")] == "unknown"


def test_rows_after_as_of_change_nothing(golden):
    later = golden.withColumn("units_sold", F.when(F.col("date") > dt.date(2023, 1, 2), 999).otherwise(F.col("units_sold")))
    a = stockout_risk_segments(golden, as_of="2023-01-02")
    b = stockout_risk_segments(later, as_of="2023-01-02")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_monthly_snapshot_of_last_day_equals_segments(golden):
    snaps = monthly_risk_snapshots(golden)
    last = snaps.filter(F.col("as_of") == dt.date(2023, 1, 31)).drop("as_of")
    seg = stockout_risk_segments(golden, as_of="2023-01-31").select(*last.columns)
    assert last.exceptAll(seg).count() == 0 and seg.exceptAll(last).count() == 0


def test_top_n_per_warehouse_matches_brute_force(golden):
    got = {(r["warehouse_id"], r["rank"]): r["sku_id"] for r in overstock_top_n(golden, 1, by=("warehouse_id",)).collect()}
    assert got == {("WH_1", 1): "SKU_2", ("WH_2", 1): "SKU_3"}


def _one_pair(spark, sales, stock=10):
    """Daily rows of one made-up pair."""
    rows = [(dt.date(2023, 1, 1 + i), "SKU_9", "WH_1", sold, stock, 3, 5, 0, 2.0, 4.0) for i, sold in enumerate(sales)]
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def test_stock_without_known_sales_is_dormant(spark):
    row = overstock_report(_one_pair(spark, [None, None])).first()
    assert (row["dormant"], row["cover"], row["overstock"], row["tied_up_value"]) == (True, None, True, 20.0)
    assert stockout_risk_segments(_one_pair(spark, [None, None])).first()["segment"] == "unknown"


def test_sales_beyond_64_bits_leave_the_pace_unknown(spark):
    panel = _one_pair(spark, [2**62, 2**62, 1])
    assert stockout_risk_segments(panel).first()["segment"] == "unknown"
    assert monthly_risk_snapshots(panel).first()["segment"] == "unknown"
    assert overstock_report(panel).count() == 1
    large = _one_pair(spark, [2**62]).unionByName(_one_pair(spark, [2**62]).withColumn("sku_id", F.lit("SKU_8")))
    assert {r["total_units"] for r in sku_rotation_classes(large.unionByName(_one_pair(spark, [5]).withColumn("sku_id", F.lit("SKU_7")))).collect()} == {2**62, 5}
