"""Exact running totals and quantiles against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocklens.functions import ranking


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(3)
    rows = [(str(g), float(v)) for g in range(3) for v in rng.integers(0, 40, size=300 + 50 * g)]
    rows += [("3", None), ("4", 7.0)]
    return spark.createDataFrame(rows, "g string, v double")


def test_prefix_before_matches_brute_force(values):
    got = {(r["g"], r["v"]): (r["weight"], r["weight_before"]) for r in ranking.prefix_before(values, ["g"], "v", buckets=8).collect()}
    rows = [(r["g"], r["v"]) for r in values.collect() if r["v"] is not None]
    for (g, v), (w, before) in got.items():
        assert w == sum(1 for x in rows if x == (g, v))
        assert before == sum(1 for x in rows if x[0] == g and x[1] < v)
    assert len(got) == len(set(rows))


def test_descending_weighted_prefix(values):
    got = ranking.prefix_before(values, [], "v", weight_col="v", descending=True, buckets=4).collect()
    vs = [r["v"] for r in values.collect() if r["v"] is not None]
    for r in got:
        assert r["weight_before"] == pytest.approx(sum(x for x in vs if x > r["v"]))


def test_exact_quantiles_match_numpy(values):
    got = {r["g"]: r for r in ranking.exact_quantiles(values, ["g"], "v", {"q25": 0.25, "median": 0.5, "q75": 0.75}, buckets=8).collect()}
    data = {}
    for r in values.collect():
        data.setdefault(r["g"], []).append(r["v"])
    for g, vs in data.items():
        known = [v for v in vs if v is not None]
        assert got[g]["count"] == len(known)
        if not known:
            assert got[g]["median"] is None
            continue
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            assert got[g][name] == pytest.approx(float(np.quantile(known, p, method="linear")))


def test_small_groups_are_ranked_in_buckets_too(values):
    plan = ranking.prefix_before(values, ["g"], "v", buckets=8)._jdf.queryExecution().optimizedPlan().toString()
    assert "_bucket" in plan


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "v double")
    r = ranking.exact_quantiles(df, [], "v", {"q25": 0.25, "median": 0.5, "q75": 0.75}).collect()[0]
    assert (r["q25"], r["median"], r["q75"]) == (1.75, 2.5, 3.25)


def test_top_n_per_group_matches_sorting(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), int(i), float(v)) for i, (g, v) in enumerate(zip(rng.integers(0, 3, 500), rng.integers(0, 50, 500)))]
    df = spark.createDataFrame(rows, "g int, id int, v double")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r["g"], r["rank"]): r["id"] for r in ranking.top_n_per_group(df, ["g"], order, 7, salts=4).collect()}
    want = {}
    for g in range(3):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:7]
        want.update({(g, i + 1): r[1] for i, r in enumerate(ranked)})
    assert got == want
