"""The reporting tables on made-up stock rows."""

from __future__ import annotations

import datetime as dt

import pytest

from stocklens.operators import reporting_model
from stocklens.plans import jobs
from stocklens.schema import STAGING_SCHEMA


def row(day: int, warehouse: str = "WH_1", point=10, lead=3, cost=2.0, price=4.0, stock=5) -> tuple:
    return (dt.date(2024, 1, day), "SKU_1", warehouse, 1, stock, lead, point, 0, cost, price)


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame([(" WH_1 ", "hub"), ("WH_9", "new")], "warehouse_id string, site_name string")


@pytest.fixture(scope="module")
def panel(spark):
    rows = [
        row(1, point=None, cost=0.0),  # nothing valid yet
        row(2),
        row(3, cost=-1.0, price=None),  # carried forward: still the same period
        row(9, point=None, stock=None),  # days without a row do not end it
        row(10, point=12),
        row(11, point=10),  # the earlier values again are a new period
        row(5, "wh_1"),
    ]
    return spark.createDataFrame(rows, STAGING_SCHEMA).repartition(3)


def test_periods_carry_valid_settings(panel, sites):
    model = reporting_model.reporting_model(panel, sites)
    periods = {(r["warehouse_id"], r["settings_from"].day): r for r in model.settings.collect()}
    found = {key: (r["last_day"].day, r["reorder_point"], r["unit_cost"], r["unit_price"]) for key, r in periods.items()}
    assert found == {
        ("WH_1", 1): (1, None, None, 4.0),
        ("WH_1", 2): (9, 10, 2.0, 4.0),
        ("WH_1", 10): (10, 12, 2.0, 4.0),
        ("WH_1", 11): (11, 10, 2.0, 4.0),
        ("wh_1", 5): (5, 10, 2.0, 4.0),
    }
    facts = {(r["warehouse_id"], r["date"].day): (r["settings_from"].day, r["stock_value"], r["listed_site"]) for r in model.facts.collect()}
    assert facts == {
        ("WH_1", 1): (1, None, True),
        ("WH_1", 2): (2, 10.0, True),
        ("WH_1", 3): (2, 10.0, True),
        ("WH_1", 9): (2, None, True),
        ("WH_1", 10): (10, 10.0, True),
        ("WH_1", 11): (11, 10.0, True),
        ("wh_1", 5): (5, 10.0, False),
    }
    assert {(r["warehouse_id"], r["listed_site"]) for r in model.warehouses.collect()} == {("WH_1", True), ("WH_9", True), ("wh_1", False)}
    assert [(r["sku_id"], r["warehouses"]) for r in model.products.collect()] == [("SKU_1", 2)]


def test_a_fact_without_its_product_is_an_error(panel, sites):
    model = reporting_model.reporting_model(panel, sites)
    broken = reporting_model.ReportingModel(model.products.limit(0), model.warehouses, model.settings, model.facts)
    with pytest.raises(reporting_model.UnlinkedFactsError, match="7 facts have no row in products"):
        reporting_model.check_links(broken)


def test_every_delivered_grain_appears_once_and_again(spark, small_dir):
    first, second = (jobs.inventory_reporting_model(spark, small_dir) for _ in range(2))
    grains = first.select("date", "sku_id", "warehouse_id")
    assert first.count() == grains.distinct().count() > jobs.panel(spark, small_dir).count()
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0


def test_later_deliveries_win_and_all_are_shuffled_once(spark):
    staged, extract, redelivered = (
        spark.createDataFrame(rows, STAGING_SCHEMA).repartition(2)
        for rows in (
            [row(1, stock=1), row(2, stock=1), row(3, stock=1)],
            [row(2, stock=2), row(3, stock=2), row(4, stock=2), row(4, stock=3)],
            [row(3, stock=3), row(2, stock=4), row(2, stock=5)],  # copies that disagree replace nothing
        )
    )
    every = reporting_model.dated_settings(reporting_model.full_panel(staged, extract, redelivered))
    assert every._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r["date"].day: r["inventory_level"] for r in every.collect()} == {1: 1, 2: 2, 3: 3}
