"""Projected stockouts, replayed reorder points, change points, dependencies, daily summaries and the
capital bridge against brute force. The stock rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocklens.operators import change_points, outlook, overstock, period_profiles, replenishment
from stocklens.schema import METRICS, STAGING_SCHEMA
from test_decisions import DAY, by_pair, made_up_panel


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(made_up_panel(), STAGING_SCHEMA).repartition(5)


def run_out(rows: list[tuple], far: int = 5_000) -> tuple:
    """(under way, days left, order in time, lost units) day by day."""
    last = rows[-1]
    sold = [r[3] for r in rows if r[3] is not None]
    stock, lead = last[4], last[5]
    coming = Counter()
    for r in rows:
        if (r[7] or 0) > 0 and r[5] is not None and r[0] + dt.timedelta(r[5]) > last[0]:
            coming[(r[0] - last[0]).days + r[5]] += r[7]
    arrived, left, lost = 0, None, Fraction(0)
    for day in range(1, far):
        arrived += coming[day]
        if stock is not None and sold:
            short = Fraction(day * sum(sold), len(sold)) - stock - arrived
            if short > 0 and left is None:
                left = day - 1
            if lead is not None and day < lead:
                lost = max(lost, short)
    known = stock is not None and lead is not None and sold
    in_time = None if lead is None or left is None else lead <= left + 1
    return sum(coming.values()), left, in_time, float(lost) if known else None


@pytest.mark.parametrize("seed", [7, 9])
def test_projected_stockouts_equal_a_daily_count(spark, seed):
    rows = made_up_panel(seed)
    found = outlook.projected_stockouts(spark.createDataFrame(rows, STAGING_SCHEMA)).collect()
    pairs = by_pair(rows)
    assert len(found) == len(pairs)
    for r in found:
        own = pairs[r["sku_id"], r["warehouse_id"]]
        *exact, lost = run_out(own)
        assert [r["under_way"], r["days_left"], r["order_in_time"]] == exact
        assert r["lost_units"] == (None if lost is None else pytest.approx(lost))
        assert r["lost_value"] == (None if lost is None else pytest.approx(9 * lost))
        if lost is not None and r["order_in_time"] is not None:
            assert (lost > 0) == (not r["order_in_time"])
    assert {r["order_in_time"] for r in found} == {None, True, False}


def test_projection_ignores_later_rows(panel):
    day = DAY + dt.timedelta(6)
    early = outlook.projected_stockouts(panel.where(F.col("date") <= day)).collect()
    assert sorted(map(str, outlook.projected_stockouts(panel, day).collect())) == sorted(map(str, early))


def test_replay_of_a_short_history():
    # Orders of 10 take two days. Day 1 leaves 2 and orders; day 2 loses 2; day 3 gets 10; day 4 leaves 4.
    assert outlook.replayed({1: 3, 2: 4, 4: 6}, 4, 5, 3, 2, 10) == (2, 1, 1, (2 + 0 + 10 + 4) / 4)
    assert outlook.replayed({}, 0, 5, 3, 2, 10) == (0, 0, 0, None)


def test_replay_uses_each_pairs_own_settings(panel):
    found = {(r["sku_id"], r["warehouse_id"], r["policy"]): tuple(r)[3:] for r in outlook.reorder_threshold_replay(panel).collect()}
    proposals = {tuple(r)[:2]: r for r in replenishment.reorder_point_proposals(panel).collect()}
    pairs = by_pair(made_up_panel())
    assert len(found) == 2 * len(pairs)
    for pair, rows in pairs.items():
        orders = sorted(r[7] for r in rows if r[7])
        opened = next((r for r in rows if r[4] is not None), None)
        for policy, column in (("current", "reorder_point"), ("proposed", "proposed_reorder_point")):
            threshold, lead = proposals[pair][column], proposals[pair]["lead_time"]
            expected = (None,) * 4
            if None not in (threshold, lead, opened) and orders:
                sold = {(r[0] - opened[0]).days: r[3] or 0 for r in rows}
                last = (rows[-1][0] - opened[0]).days
                expected = outlook.replayed(sold, last, opened[4], threshold, lead, orders[(len(orders) - 1) // 2])
            assert found[(*pair, policy)] == (threshold, *expected)
    assert any(f[1] for f in found.values()) and any(f[1] is None for f in found.values())


def cheapest_split(sold: list[int], shortest: int, penalty: int) -> list[int]:
    """Tries every split with exact numbers."""
    squares = lambda part: sum(x * x for x in part) - Fraction(sum(part) ** 2, len(part))
    best = None
    for count in range(len(sold) // shortest or 1):
        for cuts in itertools.combinations(range(1, len(sold)), count):
            edges = [0, *cuts, len(sold)]
            if count and min(b - a for a, b in zip(edges, edges[1:])) < shortest:
                continue
            cost = sum(squares(sold[a:b]) for a, b in zip(edges, edges[1:])) + count * penalty * squares(sold) / len(sold)
            best = min(best or (cost, count, cuts), (cost, count, cuts))
    return [0, *best[2]]


def test_change_points_equal_every_split():
    rng = random.Random(5)
    lengths = set()
    for _ in range(150):
        days, shortest = rng.randint(1, 14), rng.randint(1, 4)
        sold = [rng.choice([0, 1, 5]) + (6 if i > days // 2 else 0) * rng.randint(0, 1) for i in range(days)]
        found = change_points.period_starts(np.array(sold), shortest, 1)
        assert found == cheapest_split(sold, shortest, 1)
        assert found == change_points.period_starts(np.array(sold) * 1_000, shortest, 1)
        lengths.add(len(found))
    assert len(lengths) > 3
    assert change_points.period_starts(np.full(400, 2**60 + 1), 28, 15) == [0]


def test_series_of_different_lengths_are_split_together():
    rng = random.Random(6)
    series = [np.array([rng.choice([0, 1, 5]) for _ in range(rng.randint(1, 14))]) for _ in range(150)]
    for shortest in (1, 3):
        found = change_points.all_period_starts(series, shortest, 1)
        assert found == [cheapest_split(sold.tolist(), shortest, 1) for sold in series]


def test_planted_changes_are_dated(spark):
    day = lambda i: DAY + dt.timedelta(i)
    rows = [(day(i), "A", "w", 4 + i % 2 + 20 * (40 <= i < 90), *[None] * 6) for i in range(130) if i != 7]
    rows += [(day(i), "B", "w", 3, *[None] * 6) for i in range(70)] + [(day(0), "C", "w", *[None] * 7)]
    found = change_points.sales_change_points(spark.createDataFrame(rows, STAGING_SCHEMA)).orderBy("sku_id", "start_date").collect()
    assert [(r["sku_id"], r["start_date"], r["end_date"], r["days"]) for r in found] == [
        ("A", day(0), day(39), 39),
        ("A", day(40), day(89), 50),
        ("A", day(90), day(129), 40),
        ("B", day(0), day(69), 70),
    ]
    assert found[0]["change"] is None and found[3]["change"] is None and found[3]["mean_sales"] == 3
    assert found[1]["change"] == pytest.approx(24.5 - found[0]["mean_sales"])


def near_rank(values: list, quartile: float, share: float) -> bool:
    ranks = [i for i, v in enumerate(sorted(values), 1) if v == quartile]
    allowed = math.ceil(0.01 * len(values))
    return bool(ranks) and min(abs(r - share * len(values)) for r in ranks) <= allowed


def test_profiles_come_from_renewed_days(spark, tmp_path):
    rng = random.Random(1)
    row = lambda day, sku: (day, f"S{sku}", "w", rng.randint(0, 10**6), None, *(rng.choice([None, 3, 8]) for _ in range(3)), rng.random(), 2.0)
    days = [dt.date(2024, 3, 20) + dt.timedelta(i) for i in range(20)]
    rows = [row(day, sku) for day in days for sku in range(400)]
    path = str(tmp_path / "summaries")
    period_profiles.store_summaries(spark.createDataFrame(rows, STAGING_SCHEMA), path)
    untouched = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "summaries" / "date=2024-03-21").iterdir()}
    late = [row(days[0], sku) for sku in range(1_000)]
    rows = [r for r in rows if r[0] != days[0]] + late
    periods = [(days[0], days[11]), (days[5], days[-1]), (dt.date(2030, 1, 1), dt.date(2030, 1, 2))]
    for _ in range(2):  # the same days again change nothing
        period_profiles.store_summaries(spark.createDataFrame(late, STAGING_SCHEMA), path)
        stored = period_profiles.read_summaries(spark, path)
        quarters = [(dt.date(2024, 1, 1), dt.date(2024, 3, 31)), (dt.date(2024, 4, 1), dt.date(2024, 6, 30))]
        for asked, result in ((periods, period_profiles.period_profiles(stored, periods)), (quarters, period_profiles.period_profiles(stored))):
            found = {(r["period_start"], r["measure"]): r for r in result.collect()}
            assert len(found) == len(asked) * len(METRICS)
            for (first, last), (i, measure) in itertools.product(asked, enumerate(METRICS, 3)):
                r = found[first, measure]
                within = [x for x in rows if first <= x[0] <= last and x[i] is not None]
                values = [x[i] for x in within]
                assert r["count"] == len(values)
                if not values:
                    assert tuple(r)[3:] == (None,) * 6 + (0,)
                    continue
                assert (r["min"], r["max"], r["mean"]) == (min(values), max(values), pytest.approx(sum(values) / len(values)))
                assert all(near_rank(values, r[q], share) for q, share in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)))
                assert r["skus"] == len({x[1] for x in within})
    assert untouched == {p.name: p.stat().st_mtime_ns for p in (tmp_path / "summaries" / "date=2024-03-21").iterdir()}


def test_capital_bridge_adds_up(panel):
    days = DAY + dt.timedelta(5), DAY + dt.timedelta(39)
    old, new = ({tuple(r[c] for c in ("sku_id", "warehouse_id")): r for r in overstock.pair_kpis(panel, d)[0].collect()} for d in days)
    held = lambda r: r is not None and r["overstock"] and r["tied_up_value"] is not None
    expected = {w: [0.0] * 6 for _, w in new}
    for pair, after in new.items():
        before, parts = old.get(pair), expected[pair[1]]
        if held(before):
            parts[0] += before["tied_up_value"]
            parts[2] += 0 if held(after) else before["tied_up_value"]
        if held(after):
            parts[5] += after["tied_up_value"]
            parts[1] += 0 if held(before) else after["tied_up_value"]
        if held(before) and held(after):
            parts[3] += (after["stock"] - before["stock"]) * before["unit_cost"]
            parts[4] += after["stock"] * (after["unit_cost"] - before["unit_cost"])
    found = {r["warehouse_id"]: list(r)[1:] for r in overstock.tied_up_capital_bridge(panel, *days).collect()}
    assert found == {w: pytest.approx(parts) for w, parts in expected.items()}
    for opening, added, cleared, stock, cost, closing in found.values():
        assert opening + added - cleared + stock + cost == pytest.approx(closing)
    assert all(any(parts[i] for parts in found.values()) for i in range(6))
