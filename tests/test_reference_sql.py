"""Each job against DuckDB SQL that states the same result, on small and odd data."""

from __future__ import annotations

import os

import pytest

from compare import diff
from stocklens.operators import overstock, prepare, profile, quality, redelivery, report, risk
from stocklens.plans import jobs

CASES = {
    "prepare_clean_inventory": (jobs.parsed_extract, prepare.PREPARE_CLEAN_INVENTORY_SQL),
    "deduplicated_panel": (jobs.deduplicated_panel, prepare.DEDUPLICATED_PANEL_SQL),
    "duplicate_grain_conflicts": (jobs.duplicate_grain_conflicts, prepare.DUPLICATE_GRAIN_CONFLICTS_SQL),
    "quarantine_invalid_rows": (jobs.quarantine_invalid_rows, prepare.QUARANTINE_INVALID_ROWS_SQL),
    "staged_date_repair": (jobs.staged_date_repair, prepare.STAGED_DATE_REPAIR_SQL),
    "stockout_risk_segments": (jobs.stockout_risk_segments, risk.STOCKOUT_RISK_SEGMENTS_SQL),
    "daily_alert_counts": (jobs.daily_alert_counts, risk.DAILY_ALERT_COUNTS_SQL),
    "stockout_history": (jobs.stockout_history, risk.STOCKOUT_HISTORY_SQL),
    "stockout_by_warehouse_month": (jobs.stockout_by_warehouse_month, risk.STOCKOUT_BY_WAREHOUSE_MONTH_SQL),
    "lost_sales_value": (jobs.lost_sales_value, risk.LOST_SALES_VALUE_SQL),
    "monthly_risk_snapshots": (jobs.monthly_risk_snapshots, risk.MONTHLY_RISK_SNAPSHOTS_SQL),
    "risk_segment_transitions": (jobs.risk_segment_transitions, risk.RISK_SEGMENT_TRANSITIONS_SQL),
    "sku_rotation_classes": (jobs.sku_rotation_classes, overstock.SKU_ROTATION_CLASSES_SQL),
    "overstock_report": (jobs.overstock_report, overstock.OVERSTOCK_REPORT_SQL),
    "class_cover_limits": (jobs.class_cover_limits, overstock.CLASS_COVER_LIMITS_SQL),
    "overstock_top_n": (jobs.overstock_top_n, overstock.OVERSTOCK_TOP_N_SQL),
    "inventory_kpi_dashboard": (jobs.inventory_kpi_dashboard, overstock.INVENTORY_KPI_DASHBOARD_SQL),
    "describe_metrics": (jobs.describe_metrics, profile.DESCRIBE_METRICS_SQL),
    "distinct_values": (jobs.distinct_values, profile.DISTINCT_VALUES_SQL),
    "value_shares": (jobs.value_shares, profile.VALUE_SHARES_SQL),
    "parameter_variability": (jobs.parameter_variability, profile.PARAMETER_VARIABILITY_SQL),
    "days_per_pair": (jobs.days_per_pair, profile.DAYS_PER_PAIR_SQL),
    "constant_columns": (jobs.constant_columns, profile.CONSTANT_COLUMNS_SQL),
    "raw_text_profile": (jobs.raw_text_profile, profile.RAW_TEXT_PROFILE_SQL),
    "eda_findings_report": (jobs.eda_findings_report, profile.EDA_FINDINGS_REPORT_SQL),
    "range_checks": (jobs.range_checks, quality.RANGE_CHECKS_SQL),
    "margin_check": (jobs.margin_check, quality.MARGIN_CHECK_SQL),
    "order_activity": (jobs.order_activity, quality.ORDER_ACTIVITY_SQL),
    "reorder_trigger_check": (jobs.reorder_trigger_check, quality.REORDER_TRIGGER_CHECK_SQL),
    "reorder_events": (jobs.reorder_events, quality.REORDER_EVENTS_SQL),
    "warehouse_region_dependency": (jobs.warehouse_region_dependency, quality.WAREHOUSE_REGION_DEPENDENCY_SQL),
    "missing_pairs": (jobs.missing_pairs, quality.MISSING_PAIRS_SQL),
    "calendar_gaps": (jobs.calendar_gaps, quality.CALENDAR_GAPS_SQL),
    "entity_lifespan": (jobs.entity_lifespan, quality.ENTITY_LIFESPAN_SQL),
    "parameter_change_log": (jobs.parameter_change_log, quality.PARAMETER_CHANGE_LOG_SQL),
    "unknown_warehouses": (jobs.unknown_warehouses, quality.UNKNOWN_WAREHOUSES_SQL),
    "sales_trend": (jobs.sales_trend, report.SALES_TREND_SQL),
    "daily_stock_value": (jobs.daily_stock_value, report.DAILY_STOCK_VALUE_SQL),
    "warehouse_capacity_use": (jobs.warehouse_capacity_use, report.WAREHOUSE_CAPACITY_USE_SQL),
    "velocity_year_over_year": (jobs.velocity_year_over_year, report.VELOCITY_YEAR_OVER_YEAR_SQL),
    "redelivery_diff": (jobs.redelivery_diff, redelivery.REDELIVERY_DIFF_SQL),
    "redelivery_upsert": (jobs.redelivery_upsert, redelivery.REDELIVERY_UPSERT_SQL),
    "history_and_current_panel": (jobs.history_and_current_panel, redelivery.HISTORY_AND_CURRENT_PANEL_SQL),
    "risk_segments_after_redelivery": (jobs.risk_segments_after_redelivery, redelivery.RISK_SEGMENTS_AFTER_REDELIVERY_SQL),
    "table_profile": (jobs.table_profile, profile.TABLE_PROFILE_SQL),
    "duplicate_rows": (jobs.duplicate_rows, profile.DUPLICATE_ROWS_SQL),
    "key_uniqueness": (jobs.key_uniqueness, profile.KEY_UNIQUENESS_SQL),
    "entity_counts": (jobs.entity_counts, profile.ENTITY_COUNTS_SQL),
    "panel_completeness": (jobs.panel_completeness, profile.PANEL_COMPLETENESS_SQL),
    "parameter_stability": (jobs.parameter_stability, profile.PARAMETER_STABILITY_SQL),
}


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [f"{root}/sf0.001"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    only_spark, only_reference = diff(job(spark, folder), folder, sql)
    assert not only_spark and not only_reference, (only_spark, only_reference)
