"""Runnable jobs: each reads the tables of a data folder and returns its result as a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the stored tables as
``<name>.parquet``: ``stock_extract`` (the raw daily extract, all text), ``stock_redelivery`` (a
later delivery in the same layout), ``staged_inventory`` (the previous quarter as staged, with the
date loaded as epoch nanoseconds) and ``warehouse_sites`` (the site list).

Jobs that write (the Parquet export, the staging table, side tables, streams) write under a fresh
folder inside the session's checkpoint folder, which on a cluster must be shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators import change_points, classifier, dependencies, episodes, outlook, overstock, period_profiles as profiles
from stocklens.operators import prepare, profile, quality, redelivery, replenishment, report, reporting_model, risk
from stocklens.session import fresh_table_name, fresh_work_path, materialize
from stocklens.sources import staging
from stocklens.sources.tables import read_raw_extract, read_table, stream_source
from stocklens.streaming import pair_state
from stocklens.streaming import staging as streams


# ---------------------------------------------------------------------------------------------
# Shared inputs
# ---------------------------------------------------------------------------------------------


def raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw 17-column text extract."""
    return read_raw_extract(spark, data_dir, "stock_extract")


def parsed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row as the ten typed staging columns."""
    return prepare.prepare_inventory(raw_extract(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated panel: one typed row per grain."""
    return prepare.deduplicate(parsed_extract(spark, data_dir))


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel grains with the delivered stockout flag and demand forecast, exact copies once."""
    parsed = prepare.prepare_with_flags(raw_extract(spark, data_dir))
    return prepare.deduplicate_with(parsed, ("stockout_flag", "demand_forecast"))


def stockout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel grains with the delivered stockout flag, rows identical in eleven columns once."""
    parsed = prepare.prepare_with_flags(raw_extract(spark, data_dir))
    return prepare.deduplicate_with(parsed, ("stockout_flag",))


def parsed_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_inventory(read_raw_extract(spark, data_dir, "stock_redelivery"))


def staged_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous quarter's staged rows with their epoch-nanosecond dates turned into days."""
    return prepare.repair_epoch_date(read_table(spark, data_dir, "staged_inventory"))


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_sites")


# ---------------------------------------------------------------------------------------------
# Loading and cleaning
# ---------------------------------------------------------------------------------------------


def header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.header_normalization(read_table(spark, data_dir, "stock_extract"))


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_conformance(read_table(spark, data_dir, "stock_extract"))


def prepare_clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extract and write it as a date-partitioned Parquet dataset; return it read back."""
    out = fresh_work_path(spark, "clean-inventory")
    staging.parquet_export(parsed_extract(spark, data_dir), out, partition_by=("date",))
    return staging.read_staging_dataset(spark, out)


def load_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean dataset, check it against the staging schema and load the catalog table."""
    dataset = fresh_work_path(spark, "clean-inventory")
    staging.parquet_export(parsed_extract(spark, data_dir), dataset, partition_by=("date",))
    table = fresh_table_name("stg_inventory")
    return staging.load_staging_table(spark, dataset, table, location=fresh_work_path(spark, table))


def deduplicated_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel(spark, data_dir)


def duplicate_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.grain_conflicts(parsed_extract(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows breaking a validity rule, one per rule, to a side table; return it."""
    rows = prepare.quarantine_invalid_rows(parsed_extract(spark, data_dir))
    return staging.write_side_table(rows, fresh_work_path(spark, "quarantine"))


def staged_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_repaired(spark, data_dir)


# ---------------------------------------------------------------------------------------------
# Profiling
# ---------------------------------------------------------------------------------------------


def raw_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.raw_text_profile(read_table(spark, data_dir, "stock_extract"))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.constant_columns(read_table(spark, data_dir, "stock_extract"))


def describe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_metrics(parsed_extract(spark, data_dir))


def approx_metric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_metric_quartiles(parsed_extract(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(raw_extract(spark, data_dir), "stockout_flag")


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_shares(raw_extract(spark, data_dir), "stockout_flag")


def parameter_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.parameter_variability(parsed_extract(spark, data_dir))


def parameter_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.parameter_stability(profile.parameter_variability(parsed_extract(spark, data_dir)))


def days_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.days_per_pair(parsed_extract(spark, data_dir))


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_entity_counts(parsed_extract(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(parsed_extract(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_rows(read_table(spark, data_dir, "stock_extract"))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.key_uniqueness(parsed_extract(spark, data_dir))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.entity_counts(parsed_extract(spark, data_dir))


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.panel_completeness(parsed_extract(spark, data_dir))


def eda_findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrity findings; the parsed rows (with the raw date text) are written once and every
    count reads that copy instead of parsing the extract again."""
    raw = raw_extract(spark, data_dir)
    parsed = materialize(raw.select(*prepare.staging_columns(raw), F.col("date").alias("_raw_date")))
    return profile.eda_findings_report(raw, parsed)


# ---------------------------------------------------------------------------------------------
# Quality checks
# ---------------------------------------------------------------------------------------------


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_extract(spark, data_dir)
    rows = prepare.prepare_inventory(raw, extra=("stockout_flag", "promotion_flag"))
    return quality.range_checks(quality.with_raw_flags(rows))


def margin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.margin_check(panel(spark, data_dir))


def order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_activity(panel(spark, data_dir))


def reorder_trigger_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reorder_trigger_check(panel(spark, data_dir))


def reorder_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reorder_events(panel(spark, data_dir))


def warehouse_region_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.functional_dependency(raw_extract(spark, data_dir), "warehouse_id", "region")


def missing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_pairs(panel(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.calendar_gaps(parsed_extract(spark, data_dir))


def entity_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.entity_lifespan(parsed_extract(spark, data_dir))


def parameter_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parameter_change_log(panel(spark, data_dir))


def unknown_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_warehouses(panel(spark, data_dir), sites(spark, data_dir))


def stock_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stock_flow_reconciliation(panel(spark, data_dir))


def first_rows_by_key(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` panel rows in key order (date, product, warehouse; code point order)."""
    return panel(spark, data_dir).orderBy("date", "sku_id", "warehouse_id").limit(n)


# ---------------------------------------------------------------------------------------------
# Stockout risk
# ---------------------------------------------------------------------------------------------


def stockout_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.stockout_risk_segments(panel(spark, data_dir))


def monthly_risk_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.monthly_risk_snapshots(panel(spark, data_dir))


def risk_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_segment_transitions(risk.monthly_risk_snapshots(panel(spark, data_dir)))


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.daily_alert_counts(panel(spark, data_dir))


def stockout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.stockout_history(stockout_rows(spark, data_dir))


def lost_sales_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost sales per pair; of copies that differ in their forecast only, the largest forecast counts."""
    rows = flagged_rows(spark, data_dir)
    others = [c for c in rows.columns if c != "demand_forecast"]
    return risk.lost_sales_value(rows.groupBy(*others).agg(F.max("demand_forecast").alias("demand_forecast")))


def stockout_by_warehouse_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.stockout_by_warehouse_month(stockout_rows(spark, data_dir))


def stockout_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.stockout_classifier(stockout_rows(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Overstock
# ---------------------------------------------------------------------------------------------


def sku_rotation_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return overstock.sku_rotation_classes(panel(spark, data_dir))


def overstock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return overstock.overstock_report(panel(spark, data_dir))


def class_cover_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return overstock.class_cover_limits(panel(spark, data_dir))


def approx_class_cover_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return overstock.approx_class_cover_medians(panel(spark, data_dir))


def overstock_top_n(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return overstock.overstock_top_n(panel(spark, data_dir), n)


def inventory_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return overstock.inventory_kpi_dashboard(panel(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------------


def sales_trend(spark: SparkSession, data_dir: str, n: int = 28) -> DataFrame:
    return report.sales_trend(panel(spark, data_dir), n)


def daily_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_stock_value(panel(spark, data_dir))


def warehouse_capacity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.warehouse_capacity_use(report.daily_stock_value(panel(spark, data_dir)), sites(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Decisions: what to move, when to order, what went wrong
# ---------------------------------------------------------------------------------------------


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.stock_transfer_plan(panel(spark, data_dir))


def reorder_point_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.reorder_point_proposals(panel(spark, data_dir))


def stockout_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.stockout_causes(stockout_rows(spark, data_dir))


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.stock_ageing(panel(spark, data_dir))


def recent_pace_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.recent_pace_risk(panel(spark, data_dir))


def overstock_by_set_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return overstock.overstock_by_set_limits(panel(spark, data_dir))


def projected_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.projected_stockouts(panel(spark, data_dir))


def reorder_threshold_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.reorder_threshold_replay(panel(spark, data_dir))


def tied_up_capital_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return overstock.tied_up_capital_bridge(panel(spark, data_dir))


def sales_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_points.sales_change_points(panel(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return dependencies.column_dependencies(dependencies.comparable_columns(raw_extract(spark, data_dir)))


def inventory_reporting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reporting tables of all deliveries to a new folder, check their links and return the daily facts."""
    every = reporting_model.full_panel(
        staged_repaired(spark, data_dir), parsed_extract(spark, data_dir), parsed_redelivery(spark, data_dir)
    )
    model = reporting_model.reporting_model(every, sites(spark, data_dir))
    return reporting_model.write_model(model, fresh_work_path(spark, "reporting-model")).facts


# ---------------------------------------------------------------------------------------------
# Deliveries and history
# ---------------------------------------------------------------------------------------------


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return redelivery.redelivery_diff(parsed_extract(spark, data_dir), parsed_redelivery(spark, data_dir))


def redelivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the extract's panel as a day-partitioned table, then upsert the redelivery into it by
    grain, rewriting only the days the delivery touches; conflicting redelivered grains go to a
    quarantine side table and are not applied."""
    table = staging.DatePartitionedPanel(spark, fresh_work_path(spark, "staging-panel"))
    table.create(panel(spark, data_dir), rows=raw_extract(spark, data_dir).count())
    delivered = parsed_redelivery(spark, data_dir)
    staging.write_side_table(redelivery.redelivery_quarantine(delivered), fresh_work_path(spark, "redelivery-quarantine"))
    return table.upsert(prepare.deduplicate(delivered))


def period_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily summaries of the extract's panel, renew those of the redelivered days, and profile each quarter."""
    summaries = fresh_work_path(spark, "daily-summaries")
    table = staging.DatePartitionedPanel(spark, fresh_work_path(spark, "staging-panel"))
    staged = table.create(panel(spark, data_dir), rows=raw_extract(spark, data_dir).count())
    profiles.store_summaries(staged, summaries)
    delivered = materialize(prepare.deduplicate(parsed_redelivery(spark, data_dir)))
    merged = table.upsert(delivered)
    profiles.store_summaries(merged.join(delivered.select("date").distinct(), "date", "left_semi"), summaries)
    return profiles.period_profiles(profiles.read_summaries(spark, summaries))


def risk_segments_after_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return redelivery.risk_segments_after_redelivery(parsed_extract(spark, data_dir), parsed_redelivery(spark, data_dir))


def history_and_current_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return redelivery.history_and_current_panel(staged_repaired(spark, data_dir), panel(spark, data_dir))


def velocity_year_over_year(
    spark: SparkSession,
    data_dir: str,
    previous: tuple[str, str] = ("2024-10-01", "2024-12-31"),
    current: tuple[str, str] = ("2025-10-01", "2025-12-31"),
) -> DataFrame:
    """Mean daily sales of one period against the same period a year earlier (first and last day)."""
    days = [tuple(F.lit(day).cast("date") for day in period) for period in (previous, current)]
    return report.period_velocity(history_and_current_panel(spark, data_dir), previous=days[0], current=days[1])


# ---------------------------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = fresh_work_path(spark, label)
    return f"{root}/table", f"{root}/checkpoint"


def extract_stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_dirs(spark, "extract-stream")
    return streams.extract_stream_staging(spark, stream_source(data_dir, "stock_extract"), table, checkpoint)


def streaming_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_dirs(spark, "risk-stream")
    return pair_state.streaming_risk_segments(spark, stream_source(data_dir, "stock_extract"), table, checkpoint)


def weekly_stockout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_dirs(spark, "weekly-stream")
    return streams.weekly_stockout_stream(spark, stream_source(data_dir, "stock_extract"), table, checkpoint)
