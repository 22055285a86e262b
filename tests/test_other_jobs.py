"""Jobs without reference SQL: approximate profiles, first rows, conformance, flows and the classifier."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stocklens.operators.classifier import holdout_auc
from stocklens.plans import jobs
from stocklens.schema import METRICS


def test_approx_quartiles_stay_within_rank_tolerance(spark, medium_dir):
    parsed = jobs.parsed_extract(spark, medium_dir)
    got = {r["measure"]: r for r in jobs.approx_metric_quartiles(spark, medium_dir).collect()}
    for m in METRICS:
        values = sorted(r[0] for r in parsed.select(m).collect() if r[0] is not None)
        n = len(values)
        assert got[m]["count"] == n
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            q = got[m][name]
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (m, name)
            best = min(abs(r - p * n) for r in ranks)
            assert best <= math.ceil(0.01 * n), (m, name)


def test_approx_entity_counts_within_five_percent(spark, medium_dir):
    parsed = jobs.parsed_extract(spark, medium_dir)
    got = jobs.approx_entity_counts(spark, medium_dir).collect()[0]
    exact = {
        "skus": parsed.select("sku_id").dropna().distinct().count(),
        "warehouses": parsed.select("warehouse_id").dropna().distinct().count(),
        "pairs": parsed.select("sku_id", "warehouse_id").dropna().distinct().count(),
        "days": parsed.select("date").dropna().distinct().count(),
    }
    for k, v in exact.items():
        if v < 100:
            assert got[k] == v, k
        else:
            assert abs(got[k] - v) <= 0.05 * v, k


def test_approx_class_medians_within_tolerance(spark, small_dir):
    report = jobs.overstock_report(spark, small_dir)
    got = {r["rotation_class"]: r for r in jobs.approx_class_cover_medians(spark, small_dir).collect()}
    for cls, r in got.items():
        covers = sorted(x[0] for x in report.filter(F.col("rotation_class") == cls).select("cover").collect() if x[0] is not None)
        n = len(covers)
        assert r["covered_pairs"] == n
        if n:
            ranks = [i + 1 for i, v in enumerate(covers) if v == r["approx_median_cover"]]
            assert min(abs(k - n / 2) for k in ranks) <= math.ceil(0.01 * n) + 1
            assert r["approx_limit"] == 1.5 * r["approx_median_cover"]


def test_first_rows_by_key_in_code_point_order(spark, small_dir):
    got = [tuple(r) for r in jobs.first_rows_by_key(spark, small_dir).collect()]
    every = sorted((tuple(r) for r in jobs.panel(spark, small_dir).collect()), key=lambda r: (r[0], r[1], r[2]))
    assert got == every[:5]


def test_schema_conformance_counts_uncastable_values(spark, medium_dir):
    got = {r["column_name"]: r for r in jobs.schema_conformance(spark, medium_dir).collect()}
    assert len(got) == 10 and all(r["present"] and r["actual_type"] == "string" for r in got.values())
    assert got["sku_id"]["uncastable"] == 0 and got["date"]["expected_type"] == "date"
    raw = spark.read.parquet(f"{medium_dir}/stock_extract.parquet")
    bad_dates = raw.filter(F.trim("date").isin("31/12/2025", "2025-02-30")).count()
    assert got["date"]["uncastable"] >= bad_dates


def test_stock_flow_breaks_are_real_breaks(spark, small_dir):
    breaks = jobs.stock_flow_reconciliation(spark, small_dir)
    assert breaks.filter((F.col("gap") == 0)).count() == 0
    rows = breaks.filter(F.col("gap").isNotNull()).collect()
    assert all(r["stock"] - r["expected_stock"] == r["gap"] for r in rows)


def test_classifier_beats_chance_on_held_out_days(spark, medium_dir):
    scored = jobs.stockout_classifier(spark, medium_dir)
    assert scored.count() > 0
    assert holdout_auc(scored) > 0.6
