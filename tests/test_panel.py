"""Laws of the deduplicated panel, its conflicts and the quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stocklens.operators.prepare import deduplicate, grain_conflicts, quarantine_invalid_rows, valid_rows
from stocklens.plans import jobs
from stocklens.schema import GRAIN, STAGING_COLUMNS, STAGING_SCHEMA

D1 = dt.date(2025, 1, 1)
D2 = dt.date(2025, 1, 2)


def _rows(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def test_copies_collapse_and_conflicts_are_left_out(spark):
    rows = [
        (D1, "S", "W", 1, None, 2, 3, 0, 1.0, 2.0),
        (D1, "S", "W", 1, None, 2, 3, 0, 1.0, 2.0),
        (D1, "S", "W", 1, None, 2, 3, 0, 1.0, 2.0),
        (D2, "S", "W", 1, 5, 2, 3, 0, 1.0, 2.0),
        (D2, "S", "W", 1, None, 2, 3, 0, 1.0, 2.0),
        (D1, "T", "W", 4, 5, 6, 7, 0, 1.5, None),
        (None, "T", "W", 4, 5, 6, 7, 0, 1.5, None),
    ]
    df = _rows(spark, rows)
    panel = {tuple(r[c] for c in GRAIN): r for r in deduplicate(df).collect()}
    assert set(panel) == {(D1, "S", "W"), (D1, "T", "W")}
    assert panel[(D1, "S", "W")]["inventory_level"] is None
    conflicts = [r.asDict() for r in grain_conflicts(df).collect()]
    assert conflicts == [{"date": D2, "sku_id": "S", "warehouse_id": "W", "row_count": 2, "distinct_rows": 2}]


def test_panel_laws_on_the_extract(spark, medium_dir):
    parsed = jobs.parsed_extract(spark, medium_dir)
    panel = deduplicate(parsed)
    assert panel.groupBy(*GRAIN).count().filter("count > 1").count() == 0
    # every output row equals an input row
    assert panel.exceptAll(parsed.select(*STAGING_COLUMNS).distinct()).count() == 0
    # independent of row order and partitioning
    shuffled = deduplicate(parsed.repartition(13, "unit_cost").sortWithinPartitions(F.rand(7)))
    assert panel.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(panel).count() == 0
    # left-out grains are exactly the conflicts
    keyed = parsed.dropna(subset=list(GRAIN)).select(*GRAIN).distinct()
    left_out = keyed.join(panel.select(*GRAIN), list(GRAIN), "left_anti")
    conflicts = grain_conflicts(parsed).select(*GRAIN)
    assert left_out.exceptAll(conflicts).count() == 0 and conflicts.exceptAll(left_out).count() == 0


def test_quarantine_complements_valid_rows(spark):
    rows = [
        (D1, "S", "W", -1, 5, 2, -3, 0, 0.0, 2.0),
        (None, "S", "W", 1, 5, 2, 3, 0, 1.0, None),
        (D1, "S", "W", 1, 5, 2, 3, 0, 1.0, 2.0),
        (D1, "S", "W", None, None, None, None, None, None, None),
    ]
    df = _rows(spark, rows)
    q = quarantine_invalid_rows(df).collect()
    assert sorted(r["rule"] for r in q) == [
        "cost_not_positive",
        "missing_key",
        "negative_quantity",
        "negative_reorder_point",
    ]
    assert valid_rows(df).count() == 2
