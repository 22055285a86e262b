"""Sinks (Parquet export, staging table, side tables, upserts) and the restartable streams."""

from __future__ import annotations

import datetime as dt
import shutil
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stocklens.operators.classifier import stockout_classifier
from stocklens.operators.prepare import deduplicate, prepare_inventory
from stocklens.operators.risk import stockout_risk_segments
from stocklens.plans import jobs
from stocklens.schema import GRAIN, RAW_COLUMNS, RAW_SCHEMA, STAGING_SCHEMA
from stocklens.session import fresh_work_path
from stocklens.sources import staging
from stocklens.sources.tables import csv_ingest
from stocklens.streaming import pair_state
from stocklens.streaming import staging as streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_round_trip_keeps_rows_and_days(spark, small_dir):
    parsed = jobs.parsed_extract(spark, small_dir)
    back = jobs.prepare_clean_inventory(spark, small_dir)
    assert back.schema == STAGING_SCHEMA
    assert _same(parsed, back)
    assert back.filter(F.col("date").isNull()).count() == parsed.filter(F.col("date").isNull()).count()


def test_staging_load_checks_first_and_reruns_to_one_copy(spark, small_dir):
    dataset = fresh_work_path(spark, "dataset")
    staging.parquet_export(jobs.parsed_extract(spark, small_dir), dataset)
    table = f"stg_test_{uuid.uuid4().hex[:8]}"
    location = fresh_work_path(spark, table)
    first = staging.load_staging_table(spark, dataset, table, location).count()
    again = staging.load_staging_table(spark, dataset, table, location)
    assert again.count() == first == jobs.parsed_extract(spark, small_dir).count()
    assert [f.name for f in again.schema.fields] == [f.name for f in STAGING_SCHEMA.fields]
    # a dataset lacking a column is refused and the table keeps its rows
    broken = fresh_work_path(spark, "broken")
    spark.read.parquet(dataset).drop("unit_price").write.parquet(broken)
    with pytest.raises(staging.ConformanceError):
        staging.load_staging_table(spark, broken, table, location)
    assert spark.table(table).count() == first


def test_partitioned_upsert_rewrites_touched_days_only(spark, small_dir):
    table = staging.DatePartitionedPanel(spark, fresh_work_path(spark, "panel"))
    base = jobs.panel(spark, small_dir)
    table.create(base)
    delivery = deduplicate(jobs.parsed_redelivery(spark, small_dir))
    once = spark.createDataFrame(table.upsert(delivery).collect(), STAGING_SCHEMA)
    twice = table.upsert(delivery)
    assert _same(once, twice)
    assert twice.groupBy(*GRAIN).count().filter("count > 1").count() == 0
    assert _same(twice, jobs.redelivery_upsert(spark, small_dir))
    untouched = base.join(delivery.select("date").distinct(), "date", "left_anti")
    assert _same(twice.join(delivery.select("date").distinct(), "date", "left_anti"), untouched)


def test_an_interrupted_upsert_is_finished_by_the_next(spark, small_dir, monkeypatch):
    table = staging.DatePartitionedPanel(spark, fresh_work_path(spark, "panel"))
    table.create(jobs.panel(spark, small_dir))
    delivery = deduplicate(jobs.parsed_redelivery(spark, small_dir))
    expected = spark.createDataFrame(jobs.redelivery_upsert(spark, small_dir).collect(), STAGING_SCHEMA)

    def stop(saved):
        raise RuntimeError("stopped before the overwrite ended")

    with monkeypatch.context() as stopped:
        stopped.setattr(table, "_overwrite_days", stop)
        with pytest.raises(RuntimeError):
            table.upsert(delivery)
    # Spark has deleted a day's old folder and not yet moved the new one into its place.
    day = delivery.agg(F.max("date")).first()[0]
    shutil.rmtree(f"{table.path.removeprefix('file:')}/date={day}")
    assert _same(table.upsert(delivery), expected)


def test_an_empty_extract_gives_an_empty_table(spark, small_dir):
    dataset = fresh_work_path(spark, "empty")
    staging.parquet_export(jobs.parsed_extract(spark, small_dir).where("false"), dataset)
    table = f"stg_test_{uuid.uuid4().hex[:8]}"
    loaded = staging.load_staging_table(spark, dataset, table, fresh_work_path(spark, table))
    assert loaded.count() == 0 and loaded.columns == STAGING_SCHEMA.fieldNames()


def test_a_quoted_csv_field_may_hold_a_line_break(spark, tmp_path):
    (tmp_path / "export.csv").write_text(' Sku_Id ,region\nSKU_1,"north\neast"\nSKU_2,south\n')
    rows = csv_ingest(spark, str(tmp_path / "export.csv")).collect()
    assert [tuple(r) for r in rows] == [("SKU_1", "north\neast"), ("SKU_2", "south")]


def test_nothing_to_learn_from_gives_no_scores(spark, small_dir):
    scored = stockout_classifier(jobs.stockout_rows(spark, small_dir).where("false"))
    assert scored.count() == 0 and scored.columns[-1] == "predicted_flag"


def _split_source(spark, data_dir, parts=4):
    """The extract dealt over several files, for a multi-batch stream."""
    folder = fresh_work_path(spark, "stream-source")
    raw = spark.read.parquet(f"{data_dir}/stock_extract.parquet")
    raw.repartition(parts).write.parquet(folder)
    return folder


def test_stream_staging_survives_a_restart(spark, small_dir):
    source = _split_source(spark, small_dir)
    root, checkpoint = fresh_work_path(spark, "t"), fresh_work_path(spark, "c")
    streams.extract_stream_staging(spark, source, root, checkpoint, max_files_per_trigger=1)
    # a second run over the same checkpoint finds nothing new and changes nothing
    restarted = streams.extract_stream_staging(spark, source, root, checkpoint, max_files_per_trigger=1)
    assert _same(restarted, jobs.panel(spark, small_dir))


def test_stream_staging_resumes_after_a_crash(spark, small_dir):
    source = _split_source(spark, small_dir, parts=5)
    root, checkpoint = fresh_work_path(spark, "t"), fresh_work_path(spark, "c")
    grains = streams._grain_aggregates(prepare_inventory(streams.raw_stream(spark, source, 1)))

    def crash_after_writing_batch_two(batch, batch_id):
        streams._write_batch(batch, f"{root}/grains", batch_id)
        if batch_id == 2:
            # a stop after the batch's output is written but before the batch is committed
            raise RuntimeError("stopped for the test")

    query = (
        grains.writeStream.outputMode("update")
        .foreachBatch(crash_after_writing_batch_two)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        query.awaitTermination(120)
        raise AssertionError("the stream should have stopped with an error")
    final = streams.extract_stream_staging(spark, source, root, checkpoint, max_files_per_trigger=1)
    assert _same(final, jobs.panel(spark, small_dir))


def test_streaming_risk_segments_equal_batch(spark, small_dir):
    source = _split_source(spark, small_dir)
    root, checkpoint = fresh_work_path(spark, "t"), fresh_work_path(spark, "c")
    got = pair_state.streaming_risk_segments(spark, source, root, checkpoint, 1)
    want = stockout_risk_segments(jobs.panel(spark, small_dir))
    assert _same(got, want)
    # the older design, recomputing touched pairs from the staged grains, agrees as well
    older = streams.streaming_risk_segments(spark, source, fresh_work_path(spark, "t"), fresh_work_path(spark, "c"), 1)
    assert _same(older, want)


def test_weekly_stream_counts_copies_once(spark, small_dir):
    source = _split_source(spark, small_dir)
    got = streams.weekly_stockout_stream(spark, source, fresh_work_path(spark, "t"), fresh_work_path(spark, "c"), 1)
    raw = spark.read.parquet(f"{small_dir}/stock_extract.parquet").distinct()
    rows = prepare_inventory(raw, extra=("stockout_flag",)).filter("date IS NOT NULL AND warehouse_id IS NOT NULL")
    expected = rows.groupBy("warehouse_id", F.date_trunc("week", "date").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("stockout_flag").cast("int") == 1).alias("flagged_days"),
        F.count("stockout_flag").alias("known_days"),
    )
    assert _same(got.select(*expected.columns), expected)
    assert all(r["week"].weekday() == 0 for r in got.select("week").distinct().collect())


def test_streams_keep_no_state_of_the_history(spark, small_dir):
    source = f"{small_dir}/stock_extract.parque[t]"
    starts = (streams.start_extract_stream_staging, streams.start_weekly_stockout_stream, pair_state.start_pair_risk_stream)
    for start in starts:
        query = start(spark, source, fresh_work_path(spark, "t"), fresh_work_path(spark, "c"))
        query.awaitTermination()
        assert query.recentProgress and all(not progress["stateOperators"] for progress in query.recentProgress)


def test_pair_state_stream_resumes_after_a_crash(spark, small_dir):
    source = _split_source(spark, small_dir, parts=4)
    root, checkpoint = fresh_work_path(spark, "t"), fresh_work_path(spark, "c")

    def crash_after_writing_batch_one(batch, folder, batch_id):
        streams._write_batch(batch, folder, batch_id)
        if batch_id == 1:
            # a stop after the batch's output is written but before the batch is committed
            raise RuntimeError("stopped for the test")

    query = pair_state.start_pair_risk_stream(spark, source, root, checkpoint, 1, crash_after_writing_batch_one)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        query.awaitTermination(120)
    got = pair_state.streaming_risk_segments(spark, source, root, checkpoint, 1)
    assert _same(got, stockout_risk_segments(jobs.panel(spark, small_dir)))


def test_late_copies_correct_the_totals_and_the_latest_day(spark, small_dir):
    """Later deliveries contradict a pair's latest day, then all its days."""
    first = spark.read.parquet(f"{small_dir}/stock_extract.parquet").where("sku_id is not null and warehouse_id is not null").first()
    row = {**first.asDict(), "units_sold": "4", "inventory_level": "9", "reorder_point": "5", "supplier_lead_time_days": "2"}
    deliveries = [
        [{"date": "2024-01-01"}, {"date": "2024-01-03", "units_sold": "10"}, {"date": "2024-01-02", "units_sold": None}],
        [{"date": "2024-01-03", "units_sold": "11"}, {"date": "2024-01-01"}],
        [{"date": "2024-01-02", "units_sold": "1"}, {"date": "2024-01-01", "units_sold": "5"}],
    ]
    wanted = [("2024-01-03", 7.0), ("2024-01-02", 4.0), None]
    source, root, checkpoint = (fresh_work_path(spark, label) for label in ("late", "t", "c"))
    for changes, want in zip(deliveries, wanted):
        rows = [tuple({**row, **change}[c] for c in RAW_COLUMNS) for change in changes]
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        found = pair_state.streaming_risk_segments(spark, source, root, checkpoint).collect()
        assert [(str(r["snapshot_date"]), r["velocity"]) for r in found] == ([want] if want else [])
