"""What comes next: when each pair runs out, and what another reorder point would have changed."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.replenishment import reorder_point_proposals
from stocklens.operators.risk import pair_position, rows_up_to, velocity
from stocklens.schema import PAIR
from stocklens.session import materialize

REPLAYED = "lost_units long, stockout_days long, orders long, mean_stock double"


def projected_stockouts(panel: DataFrame, as_of=None) -> DataFrame:
    """When each pair runs out at its usual pace, and the sales lost before a new order could arrive.

    Supplier orders under way count from the day they arrive. ``days_left`` is the number of days that
    are still served, null if stock lasts. An order placed now is in time if it arrives by the day after.
    ``lost_units`` is the largest shortfall before it arrives.
    """
    arrives = F.unix_date("date") + F.col("supplier_lead_time_days")
    order = F.when(
        (F.col("order_quantity") > 0) & F.col("supplier_lead_time_days").isNotNull(),
        F.struct(arrives.alias("day"), F.col("order_quantity").alias("units")),
    )
    latest = (F.collect_list(order).alias("orders"), F.max_by("unit_price", "date").alias("unit_price"))
    pairs = pair_position(panel, as_of, more=latest)
    today = F.unix_date("snapshot_date").cast("long")
    coming = F.filter("orders", lambda o: o["day"] > today)
    deliveries = F.transform(coming, lambda o: F.struct((o["day"] - today).alias("day"), o["units"].alias("units")))
    tomorrow = F.array(F.struct(F.lit(1).cast("long").alias("day"), F.lit(0).cast("long").alias("units")))
    kept = [*PAIR, "snapshot_date", "stock", "lead_time", "unit_price", "U", "N"]
    stretches = pairs.withColumn("velocity", velocity(pairs)).select(
        *kept, "velocity", F.inline(F.concat(tomorrow, deliveries))
    )
    # Between two deliveries the shortfall changes evenly, so its first positive day can be computed and
    # its largest value lies at an end. Products of two 64-bit numbers need decimals.
    in_order = Window.partitionBy(*PAIR).orderBy("day")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    stretches = stretches.withColumn("arrived", F.sum(exact("units")).over(in_order)).withColumn("next", F.lead("day").over(in_order))
    available = (exact("stock") + F.col("arrived")).cast("decimal(19,0)") * exact("N")
    short_on = lambda day: day.cast("decimal(19,0)") * exact("U") - F.col("available")
    served = F.expr("available div nullif(cast(U as decimal(19,0)), 0)")
    first_short = F.when(short_on(F.col("day")) > 0, exact("day")).when(F.col("U") > 0, served + 1)
    last_before = F.least(F.col("next") - 1, F.col("lead_time") - 1)
    worst = F.when(F.col("day") <= last_before, F.greatest(short_on(F.col("day")), short_on(last_before)))
    within = F.col("next").isNull() | (first_short < F.col("next"))
    ends = stretches.withColumn("available", available).select("*", F.when(within, first_short).alias("first_short"), worst.alias("worst"))
    found = ends.groupBy(*PAIR).agg(
        *(F.first(c).alias(c) for c in [*kept[2:], "velocity"]),
        F.sum(exact("units")).cast("long").alias("under_way"),
        (F.min("first_short") - 1).cast("long").alias("days_left"),
        F.max("worst").alias("worst"),
    )
    known = F.col("velocity").isNotNull() & F.col("stock").isNotNull() & F.col("lead_time").isNotNull()
    lost = F.when(known, F.when(F.col("worst") > 0, F.col("worst").cast("double") / F.col("N")).otherwise(0.0))
    return found.select(
        *PAIR,
        "snapshot_date",
        "stock",
        "under_way",
        "days_left",
        (F.col("lead_time") <= F.col("days_left") + 1).alias("order_in_time"),
        lost.alias("lost_units"),
        (lost * F.col("unit_price")).alias("lost_value"),
    )


def replayed(sold: dict[int, int], last: int, stock: int, threshold: int, lead_time: int, order_size: int) -> tuple:
    """(lost units, days with lost units, orders, mean stock) of days 1 to ``last`` under a threshold.

    Each day an order due arrives first, then demand is served, then an order is placed if stock is
    under the threshold and none is under way.
    """
    lost = days_out = orders = held = 0
    due = None
    for day in range(1, last + 1):
        if day == due:
            stock, due = stock + order_size, None
        demand = sold.get(day, 0)
        served = min(demand, stock)
        stock -= served
        lost += demand - served
        days_out += demand > served
        if stock < threshold and due is None:
            due, orders = day + max(lead_time, 1), orders + 1
        held += stock
    return lost, days_out, orders, held / last if last else None


def reorder_threshold_replay(panel: DataFrame, as_of=None, service: float = 95) -> DataFrame:
    """Past sales of each pair replayed under its current and its proposed reorder point.

    The replay starts from the first known stock and orders the pair's median quantity each time. It
    shows the sales lost, the days with losses, the orders placed and the mean stock; all are null if
    the threshold, the lead time, the order size or the first stock is unknown.
    """

    @F.pandas_udf(REPLAYED)
    def replay(days: pd.Series, sold: pd.Series, settings: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for on, units, last, *values in zip(days, sold, *(settings[c] for c in settings)):
            known = not any(pd.isna(v) for v in values)
            rows.append(replayed(dict(zip(on.tolist(), units.tolist())), int(last), *map(int, values)) if known else (None,) * 4)
        found = pd.DataFrame(rows, columns=["lost_units", "stockout_days", "orders", "mean_stock"])
        return found.astype({"lost_units": "Int64", "stockout_days": "Int64", "orders": "Int64"})

    panel = materialize(rows_up_to(panel, as_of))  # read for the proposals and for the replay
    proposals = reorder_point_proposals(panel, service=service)
    policy = lambda name, threshold: F.struct(F.lit(name).alias("policy"), F.col(threshold).alias("threshold"))
    policies = proposals.select(
        *PAIR, "lead_time", F.inline(F.array(policy("current", "reorder_point"), policy("proposed", "proposed_reorder_point")))
    )
    day = F.unix_date("date").cast("long")
    ordered = F.array_sort(F.collect_list(F.when(F.col("order_quantity") > 0, F.col("order_quantity"))))
    history = panel.groupBy(*PAIR).agg(
        F.collect_list(F.when(F.col("units_sold").isNotNull(), F.struct(day.alias("day"), "units_sold"))).alias("sales"),
        F.min(F.when(F.col("inventory_level").isNotNull(), day)).alias("first"),
        F.min_by("inventory_level", F.when(F.col("inventory_level").isNotNull(), day)).alias("opening"),
        F.max(day).alias("last"),
        ordered.alias("ordered"),
    )
    middle = F.get("ordered", F.floor((F.size("ordered") - 1) / 2).cast("int"))
    settings = F.struct(
        F.coalesce(F.col("last") - F.col("first"), F.lit(0)).alias("last"), "opening", "threshold", "lead_time", middle.alias("order_size")
    )
    offsets = F.transform("sales", lambda s: s["day"] - F.coalesce("first", F.lit(0)))
    return (
        history.join(policies, list(PAIR))
        .withColumn("found", replay(offsets, F.col("sales.units_sold"), settings))
        .select(*PAIR, "policy", "threshold", "found.*")
    )
