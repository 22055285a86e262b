"""Transfers, reorder points, stockout causes, ageing, recent pace and set limits against brute force.

The stock rows are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stocklens.operators import episodes, overstock, replenishment, risk
from stocklens.schema import STAGING_SCHEMA

DAY = dt.date(2024, 3, 1)


def made_up_panel(seed: int = 7) -> list[tuple]:
    """(date, sku, warehouse, sold, stock, lead time, reorder point, ordered, cost, price) with holes and nulls."""
    rng = random.Random(seed)
    rows = []
    for sku in range(6):
        for warehouse in range(7):
            lead, point, pace = rng.choice([0, 1, 2, 3, 5, None]), rng.choice([None, -3, 0, 8, 20, 45]), rng.choice([0, 1, 5, 9])
            for day in range(rng.choice([1, 8, 40])):
                if rng.random() < 0.12:
                    continue
                rows.append(
                    (
                        DAY + dt.timedelta(day),
                        f"SKU_{sku}",
                        f"WH_{warehouse}",
                        None if rng.random() < 0.05 else rng.randint(0, 2 * pace),
                        None if rng.random() < 0.03 else rng.choice([0, 3, 15, 60, 200]),
                        lead if rng.random() < 0.9 else 4,
                        point if rng.random() < 0.95 else 10,
                        rng.choice([0, 0, 0, 30]),
                        rng.choice([2.0, 3.5, None]),
                        9.0,
                    )
                )
    return rows


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(made_up_panel(), STAGING_SCHEMA).repartition(5)


def by_pair(rows: list[tuple]) -> dict[tuple, list[tuple]]:
    pairs = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        pairs[row[1:3]].append(row)
    return pairs


def greedy_transfers(pairs: list) -> dict[tuple, int]:
    """Serves one taker after the other from one giver after the other."""
    moved = {}
    for sku in {p["sku_id"] for p in pairs}:
        own = [p for p in pairs if p["sku_id"] == sku]
        givers = [
            [p, p["stock"] - max(p["reorder_point"], 0)] for p in own if p["overstock"] and p["reorder_point"] is not None
        ]
        worth = lambda p: (p["unit_cost"] is None, -(p["stock"] * (p["unit_cost"] or 0)), p["warehouse_id"])
        givers = sorted((g for g in givers if g[1] > 0), key=lambda g: worth(g[0]))
        takers = [p for p in own if p["below_reorder_point"]]
        takers.sort(key=lambda p: (p["segment"] != "critical", p["stock"] - p["reorder_point"], p["warehouse_id"]))
        for taker in takers:
            need = taker["reorder_point"] - taker["stock"]
            for giver in givers:
                units = min(need, giver[1])
                if units:
                    moved[sku, giver[0]["warehouse_id"], taker["warehouse_id"]] = units
                    need, giver[1] = need - units, giver[1] - units
    return moved


@pytest.mark.parametrize("seed", [7, 8])
def test_transfers_equal_a_greedy_plan(spark, seed):
    table = spark.createDataFrame(made_up_panel(seed), STAGING_SCHEMA)
    pairs = overstock.pair_kpis(table)[0].collect()
    found = replenishment.stock_transfer_plan(table).collect()
    assert len(found) > 2
    assert {(r["sku_id"], r["from_warehouse"], r["to_warehouse"]): r["units"] for r in found} == greedy_transfers(pairs)
    costs = {(p["sku_id"], p["warehouse_id"]): p["unit_cost"] for p in pairs}
    for r in found:
        cost = costs[r["sku_id"], r["from_warehouse"]]
        assert r["value"] == (None if cost is None else cost * r["units"])


def test_units_are_given_in_turn(spark):
    givers = spark.createDataFrame([("A", "g1", 2.0, 5), ("A", "g2", 1.0, 5), ("B", "g1", 1.0, 5)], "sku_id string, warehouse_id string, unit_cost double, units long")
    takers = spark.createDataFrame([("A", "t1", 5), ("A", "t2", 3), ("A", "t3", 9), ("C", "t1", 1)], "sku_id string, warehouse_id string, units long")
    found = replenishment.allocate(givers, takers, ["warehouse_id"], ["warehouse_id"]).collect()
    assert sorted(tuple(r)[1:4] for r in found) == [("g1", "t1", 5), ("g2", "t2", 3), ("g2", "t3", 2)]


@pytest.mark.parametrize("service", [95, 60, 100])
def test_proposals_equal_all_windows(panel, service):
    found = {(r["sku_id"], r["warehouse_id"]): tuple(r)[2:] for r in replenishment.reorder_point_proposals(panel, service=service).collect()}
    pairs = by_pair(made_up_panel())
    assert set(found) == set(pairs)
    for pair, rows in pairs.items():
        lead, point = rows[-1][5], rows[-1][6]
        sold = {r[0]: r[3] for r in rows if r[3] is not None}
        windows = []
        for day in sold:
            days = [day + dt.timedelta(i) for i in range(lead or 0)]
            if days and all(d in sold for d in days):
                windows.append(sum(sold[d] for d in days))
        windows.sort()
        proposed = next((d for i, d in enumerate(windows, 1) if 100 * i >= service * len(windows)), None)
        share = sum(d <= point for d in windows) / len(windows) if windows and point is not None else None
        change = None if proposed is None or point is None else proposed - point
        assert found[pair] == (point, lead, len(windows), proposed, share, change)


def test_proposals_ignore_later_rows(panel):
    day = DAY + dt.timedelta(6)
    early = replenishment.reorder_point_proposals(panel.where(F.col("date") <= day)).collect()
    assert sorted(replenishment.reorder_point_proposals(panel, as_of=day).collect()) == sorted(early)


def cause_of(rows: list[tuple], start: dt.date) -> tuple:
    """(reorder point, lead time, usual sales, order under way, cause) before a day, from all earlier rows."""
    earlier = [r for r in rows if r[0] < start]
    sold = [r[3] for r in earlier if r[3] is not None]
    lead, point = (earlier[-1][5], earlier[-1][6]) if earlier else (None, None)
    usual = sum(sold) / len(sold) if sold else None
    coming = any((r[7] or 0) > 0 and r[5] is not None and r[0] + dt.timedelta(r[5]) >= start for r in earlier)
    if None in (lead, point, usual):
        return point, lead, usual, coming, "unknown"
    if sum(sold) * lead > point * len(sold):
        return point, lead, usual, coming, "threshold"
    return point, lead, usual, coming, "demand" if coming else "no_order"


def test_causes_of_stockouts(spark):
    rng = random.Random(3)
    rows = [(*r, rng.choice([0, 0, 1, None]), i) for i, r in enumerate(made_up_panel())]
    twice = [(*r[:10], 1 - (r[10] or 0), r[11]) for r in rows[::9]]  # the same day with another flag
    columns = [*STAGING_SCHEMA.fieldNames(), "stockout_flag", "row"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAGING_SCHEMA) + ", stockout_flag long, row long"
    found = episodes.stockout_causes(spark.createDataFrame(rows + twice, schema).select(columns).repartition(4)).collect()
    out = {(*r[1:3], r[0]) for r in rows + twice if r[10] == 1}
    expected = {}
    for pair, own in by_pair(made_up_panel()).items():
        for day in sorted(d for *p, d in out if tuple(p) == pair):
            if (*pair, day - dt.timedelta(1)) not in out:
                length = 1
                while (*pair, day + dt.timedelta(length)) in out:
                    length += 1
                expected[(*pair, day)] = (day + dt.timedelta(length - 1), length, *cause_of(own, day))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected
    assert {r["cause"] for r in found} == {"unknown", "threshold", "no_order", "demand"}


@pytest.mark.parametrize("as_of", [None, DAY + dt.timedelta(20)])
def test_aged_stock(panel, as_of):
    ages = (3, 10, 30)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in risk.stock_ageing(panel, as_of, ages).collect()}
    pairs, expected = by_pair(made_up_panel()), {}
    day = as_of or max(r[0] for r in made_up_panel())
    for pair, rows in pairs.items():
        rows = [r for r in rows if r[0] <= day]
        for age in ages:
            then = [r for r in rows if r[0] <= day - dt.timedelta(age)]
            if then:
                level, stock, cost = then[-1][4], rows[-1][4], rows[-1][8]
                sold = sum(r[3] or 0 for r in rows[len(then) :])
                units = None if level is None or stock is None else max(min(level - sold, stock), 0)
                expected[(*pair, age)] = (units, None if units is None or cost is None else units * cost)
    assert found == expected


def test_recent_pace(panel):
    usual = {(r["sku_id"], r["warehouse_id"]): r for r in risk.stockout_risk_segments(panel).collect()}
    whole = risk.recent_pace_risk(panel, days=400).collect()
    assert len(whole) == len(usual) and not any(r["changed"] for r in whole)
    last = max(r[0] for r in made_up_panel())
    pairs = by_pair(made_up_panel())
    recent = risk.recent_pace_risk(panel, days=7).collect()
    assert {(r["sku_id"], r["warehouse_id"]) for r in recent} == set(usual)
    for r in recent:
        rows = pairs[r["sku_id"], r["warehouse_id"]]
        sold = [x[3] for x in rows if x[3] is not None and x[0] > last - dt.timedelta(7)]
        assert r["stock"] == rows[-1][4] and r["usual_segment"] == usual[r["sku_id"], r["warehouse_id"]]["segment"]
        assert r["recent_velocity"] == (sum(sold) / len(sold) if sold else None)
        cover = r["stock"] * len(sold) / sum(sold) if sum(sold) and r["stock"] is not None else None
        assert r["recent_cover"] == (None if cover is None else pytest.approx(cover))
        assert sold or r["recent_segment"] == "unknown"


def test_set_limits(panel):
    pair = lambda r: (r["sku_id"], r["warehouse_id"])
    given = {pair(r): r for r in overstock.overstock_report(panel).collect()}
    derived = overstock.overstock_by_set_limits(panel, limits={}).collect()
    assert all(r["overstock"] == given[pair(r)]["overstock"] and r["excess_value"] == given[pair(r)]["excess_value"] for r in derived)
    low, high = (
        {pair(r): r for r in overstock.overstock_by_set_limits(panel, limits={"A": days}).collect()} for days in (2, 30)
    )
    for key, r in low.items():
        if r["rotation_class"] == "A":
            assert r["limit_days"] == 2 and r["overstock"] == (r["dormant"] or (r["cover"] is not None and r["cover"] > 2))
            assert r["overstock"] >= high[key]["overstock"]
        else:
            assert r == high[key]


def test_empty_panel(spark):
    none = spark.createDataFrame([], STAGING_SCHEMA)
    for job in (replenishment.stock_transfer_plan, replenishment.reorder_point_proposals, risk.stock_ageing, risk.recent_pace_risk):
        assert job(none).count() == 0
    assert overstock.overstock_by_set_limits(none).count() == 0
    assert episodes.stockout_causes(none.withColumn("stockout_flag", F.lit(1))).count() == 0
