"""Parsing of raw extract text: tokens, numbers, days, headers and epoch dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocklens.functions.parsing import (
    clean_text,
    epoch_nanos_to_date,
    parse_bigint,
    parse_day,
    parse_decimal_comma,
    parse_double,
)
from stocklens.operators.prepare import header_normalization, prepare_inventory
from stocklens.schema import RAW_COLUMNS, STAGING_SCHEMA
from stocklens.sources.tables import normalize_columns


def _one(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn("v")).collect()]


def test_missing_tokens_become_null(spark):
    got = _one(spark, ["NA", "NaN", "", "   ", None, " x ", "na"], clean_text)
    assert got == [None, None, None, None, None, "x", "na"]


def test_integers(spark):
    got = _one(spark, ["12", " 7 ", "-3", "+4", "123.0", "123.00", "12.5", "1e3", "abc", "NA", "99999999999999999999"], parse_bigint)
    assert got == [12, 7, -3, 4, 123, 123, None, None, None, None, None]


def test_decimals(spark):
    got = _one(spark, ["2.84", " 10 ", "-8.1", "0.0", "12,5", ".5", "1e2", "x"], parse_double)
    assert got == [2.84, 10.0, -8.1, 0.0, None, 0.5, None, None]
    assert _one(spark, ["12,5", "3.25", "x", "NaN"], parse_decimal_comma) == [12.5, 3.25, None, None]


def test_days(spark):
    got = _one(
        spark,
        ["2023-01-02", "2023-01-02 23:59:59", "2025-02-30", "31/12/2025", "x", "NA", "", " 2024-02-29 "],
        parse_day,
    )
    assert got == [dt.date(2023, 1, 2), dt.date(2023, 1, 2), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_epoch_nanoseconds_floor_to_the_day(spark):
    got = _one(spark, [1672617599999999999, -1, 0, 86_400_000_000_000, None], epoch_nanos_to_date, "v bigint")
    assert got == [dt.date(2023, 1, 1), dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 2), None]


def test_headers_normalize_and_collisions_fail(spark):
    df = spark.createDataFrame([("a", "b")], "` Date ` string, `SKU_ID` string")
    assert normalize_columns(df).columns == ["date", "sku_id"]
    clash = spark.createDataFrame([("a", "b")], "`SKU_ID` string, ` sku_id` string")
    with pytest.raises(ValueError):
        normalize_columns(clash)
    with pytest.raises(ValueError):
        header_normalization(clash)


def _raw_row(**values):
    row = {c: None for c in RAW_COLUMNS}
    row.update(values)
    return row


def test_prepare_keeps_every_row_and_binds_by_name(spark):
    rows = [
        _raw_row(old_row_no="0", row_no="0", date="2025-01-01", sku_id="SKU_1 ", warehouse_id=" WH_1",
                 units_sold=" 5", inventory_level="100.0", unit_cost="NA", unit_price="2.5"),
        _raw_row(old_row_no="1", row_no="1", date="NA", sku_id="SKU_1", warehouse_id="WH_1", units_sold="NaN"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in RAW_COLUMNS))
    shuffled = raw.select(*reversed(raw.columns))
    for frame in (raw, shuffled):
        out = prepare_inventory(frame)
        assert out.schema == STAGING_SCHEMA
        got = out.collect()
        assert len(got) == 2
        first = got[0].asDict()
        assert first["date"] == dt.date(2025, 1, 1)
        assert (first["sku_id"], first["warehouse_id"]) == ("SKU_1", "WH_1")
        assert first["units_sold"] == 5 and first["inventory_level"] == 100
        assert first["unit_cost"] is None and first["unit_price"] == 2.5
        assert got[1]["date"] is None and got[1]["units_sold"] is None


def test_header_normalization_of_the_extract(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/stock_extract.parquet")
    rows = {r["raw_name"]: r for r in header_normalization(raw).collect()}
    assert len(rows) == 17
    assert sum(r["kept"] for r in rows.values()) == 10
    assert all(r["normalized_name"] == r["normalized_name"].strip().lower() for r in rows.values())
    assert not rows["stockout_flag"]["kept"] and rows["date"]["kept"]


def test_csv_export_reads_back_by_header_name(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/stock_extract.parquet")
    # the same rows exported as CSV with reordered, padded and capitalised headers
    renamed = raw.select(*[F.col(c).alias(f" {c.upper()} ") for c in reversed(raw.columns)])
    path = str(tmp_path / "extract_csv")
    renamed.write.option("header", True).csv(path)
    from stocklens.sources.tables import csv_ingest

    back = csv_ingest(spark, path)
    assert sorted(back.columns) == sorted(raw.columns)
    a = prepare_inventory(back)
    b = prepare_inventory(raw)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
