"""Shapes of the physical plans: what runs where, and what is shuffled."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocklens import session
from stocklens.operators import profile
from stocklens.operators.prepare import deduplicate, prepare_inventory
from stocklens.operators.profile import duplicate_rows
from stocklens.operators.risk import stockout_risk_segments
from stocklens.plans import jobs
from stocklens.schema import STAGING_SCHEMA
from stocklens.session import fresh_work_path
from stocklens.sources.staging import DatePartitionedPanel
from stocklens.sources.tables import normalize_columns


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def split_extract(spark, small_dir):
    """The extract stored as many files, like a large table that yields many splits."""
    path = fresh_work_path(spark, "many-files")
    spark.read.parquet(f"{small_dir}/stock_extract.parquet").repartition(32).write.parquet(path)
    return path


def test_parsing_is_map_only_on_a_splittable_table(spark, split_extract):
    raw = spark.read.parquet(split_extract)
    plan = _plan(prepare_inventory(normalize_columns(raw)))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_panel_is_one_shuffle_with_partial_aggregation(spark, split_extract):
    panel = deduplicate(prepare_inventory(spark.read.parquet(split_extract)))
    panel.write.format("noop").mode("overwrite").save()
    plan = _plan(panel)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan


def test_rows_are_shuffled_before_they_fill_an_aggregation(spark, split_extract):
    """Most rows have a grain of their own, so a hash table before the shuffle would hold a whole file split."""
    raw = spark.read.parquet(split_extract)
    for result in (deduplicate(prepare_inventory(raw)), duplicate_rows(raw)):
        lines = _plan(result).splitlines()
        shuffle = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
        assert not any("Aggregate" in line for line in lines[shuffle:])


def test_as_of_filter_runs_before_any_shuffle(spark, split_extract):
    panel = deduplicate(prepare_inventory(spark.read.parquet(split_extract)))
    lines = _plan(stockout_risk_segments(panel, as_of=dt.date(2025, 6, 30))).splitlines()
    deepest_exchange = max(i for i, line in enumerate(lines) if "Exchange" in line)
    below = "\n".join(lines[deepest_exchange:])
    # Catalyst may rewrite the bound as the next day, exclusive
    assert any(text in below for text in ("2025-06-30", "2025-07-01", "20269"))


@pytest.mark.parametrize(
    "name",
    [
        "stockout_risk_segments",
        "overstock_report",
        "inventory_kpi_dashboard",
        "describe_metrics",
        "sales_trend",
        "monthly_risk_snapshots",
        "redelivery_diff",
        "eda_findings_report",
        "missing_pairs",
    ],
)
def test_jobs_stay_in_the_jvm(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


def test_rotation_classes_read_the_extract_once(spark, small_dir):
    assert not any("stock_extract" in file for file in jobs.sku_rotation_classes(spark, small_dir).inputFiles())


def test_columns_of_many_values_are_dealt_by_value(spark):
    rows = spark.createDataFrame([(f" {i}", str(i % 3), None) for i in range(300)] + [("7", "NA", "")], "a string, b string, c string")
    value = lambda c: profile.clean_text(F.col(c))
    for few, dealt in ((1_000, False), (50, True), (0, True)):
        counted = profile._distinct_per_column(rows, rows.columns, value, few)
        assert {r["column_name"]: r["distinct_values"] for r in counted.collect()} == {"a": 300, "b": 3}
        assert ("REPARTITION_BY_NUM" in counted._jdf.queryExecution().executedPlan().toString()) == dealt


def test_partitions_grow_with_the_rows(spark, small_dir, monkeypatch):
    """A task's memory follows the rows it aggregates, so more rows need more tasks."""
    monkeypatch.setattr(session, "ROWS_TOGETHER", 100)
    raw = spark.read.parquet(f"{small_dir}/stock_extract.parquet")
    panel = deduplicate(prepare_inventory(raw))
    assert panel.rdd.getNumPartitions() == -(-raw.count() // 100) > 8
    assert session.spread_by(raw, "date", rows=50).rdd.getNumPartitions() == 8


def test_partitions_grow_with_the_values(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_TOGETHER", 20)
    rows = spark.createDataFrame([(str(i), str(-i)) for i in range(300)], "a string, b string")
    counted = profile._distinct_per_column(rows, rows.columns, profile.clean_text, few=50)
    assert "hashpartitioning(column_name" in (plan := _plan(counted)) and ", 30), REPARTITION_BY_NUM" in plan
    assert {r["column_name"]: r["distinct_values"] for r in counted.collect()} == {"a": 300, "b": 300}


def test_stored_days_are_written_by_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_TOGETHER", 10)
    day = dt.date(2025, 1, 1)
    rows = [(day + dt.timedelta(i % 4), f"SKU_{i}", "W", 1, i, 2, 3, 0, 1.0, 2.0) for i in range(200)]
    table = DatePartitionedPanel(spark, fresh_work_path(spark, "many-tasks"))
    panel = spark.createDataFrame(rows, STAGING_SCHEMA)
    assert table._by_day(panel).rdd.getNumPartitions() == 20
    table.create(panel)
    restated = panel.where("sku_id = 'SKU_7'").withColumn("inventory_level", F.lit(-1).cast("long"))
    found = {r["sku_id"]: r["inventory_level"] for r in table.upsert(restated).collect()}
    assert found == {f"SKU_{i}": -1 if i == 7 else i for i in range(200)}
