"""What to do about thin stock: transfers between warehouses, and reorder points rebuilt from sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.overstock import pair_kpis
from stocklens.operators.risk import pair_position, rows_up_to
from stocklens.schema import PAIR


def stock_transfer_plan(panel: DataFrame, as_of=None) -> DataFrame:
    """Transfers of a product from its overstocked warehouses to those under their reorder point.

    A giver can spare what it holds above its reorder point, a taker needs what it lacks up to its own.
    Critical takers are served first, then those with the larger need; the costliest stock gives first.
    """
    pairs, _ = pair_kpis(panel, as_of)
    spare = F.col("stock") - F.greatest(F.col("reorder_point"), F.lit(0))
    givers = pairs.where(F.col("overstock") & F.col("reorder_point").isNotNull() & (spare > 0)).select(
        "sku_id", "warehouse_id", "unit_cost", (F.col("stock") * F.col("unit_cost")).alias("stock_value"), spare.alias("units")
    )
    takers = pairs.where("below_reorder_point").select(
        "sku_id", "warehouse_id", "segment", (F.col("reorder_point") - F.col("stock")).alias("units")
    )
    return allocate(
        givers,
        takers,
        [F.col("stock_value").desc_nulls_last(), "warehouse_id"],
        [F.when(F.col("segment") == "critical", 0).otherwise(1), F.desc("units"), "warehouse_id"],
    )


def allocate(givers: DataFrame, takers: DataFrame, giving_order: list, taking_order: list) -> DataFrame:
    """Gives the units of ``givers`` to ``takers`` of the same product, both in turn, until one side is used up.

    The units of each side are laid end to end per product. Giver and taker meet where their stretches
    overlap, and a stretch of the overlap ends where the next giver or taker begins, so one sorted pass
    over both sides finds all transfers. ``givers`` has sku_id, warehouse_id, unit_cost and units above
    0, ``takers`` the same without a cost.
    """

    def laid(side: DataFrame, order: list, name: str, *fields: str) -> DataFrame:
        in_turn = Window.partitionBy("sku_id").orderBy(*order)
        through = F.sum("units").over(in_turn.rowsBetween(Window.unboundedPreceding, 0))
        return side.withColumn("at", through - F.col("units")).select(
            "sku_id", "at", "units", F.struct("warehouse_id", *fields).alias(name)
        )

    both = laid(givers, giving_order, "giver", "unit_cost").unionByName(
        laid(takers, taking_order, "taker"), allowMissingColumns=True
    )
    whole = Window.partitionBy("sku_id")
    moved = F.least(
        F.sum(F.when(F.col("giver").isNotNull(), F.col("units"))).over(whole),
        F.sum(F.when(F.col("taker").isNotNull(), F.col("units"))).over(whole),
    )
    one_sided = F.count("giver").over(whole) * F.count("taker").over(whole) == 0
    begins = whole.orderBy("at")
    # Of two stretches that begin together, both rows see both, and the first one has no length.
    begun = begins.rangeBetween(Window.unboundedPreceding, 0)
    transfers = both.select(
        "sku_id",
        F.last("giver", ignorenulls=True).over(begun).alias("giver"),
        F.last("taker", ignorenulls=True).over(begun).alias("taker"),
        (F.least(F.lead("at").over(begins), moved) - F.least("at", moved)).alias("units"),
        one_sided.alias("one_sided"),
    )
    return transfers.where("not one_sided and units > 0").select(
        "sku_id",
        F.col("giver.warehouse_id").alias("from_warehouse"),
        F.col("taker.warehouse_id").alias("to_warehouse"),
        "units",
        (F.col("units") * F.col("giver.unit_cost")).alias("value"),
    )


def reorder_point_proposals(panel: DataFrame, as_of=None, service: float = 95) -> DataFrame:
    """Per pair, the reorder point that would have covered ``service`` percent of its past lead times.

    Every run of as many days as the pair's latest lead time, with known sales on each, is a window; its
    demand is the sales in it. The proposal is the smallest demand that covers the wanted share of
    windows. A window is found from two running totals, at its first and at its last day, so lead times
    may differ per pair without a join or a loop over days.
    """
    settings = pair_position(panel, as_of).select(*PAIR, "reorder_point", "lead_time")
    of_pair = Window.partitionBy(*PAIR)
    latest_lead = F.max_by("supplier_lead_time_days", "date").over(of_pair)
    by_day = of_pair.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    totals = (
        rows_up_to(panel, as_of)
        .select(*PAIR, "units_sold", F.unix_date("date").cast("long").alias("day"), latest_lead.alias("lead"), "date")
        .where("units_sold is not null and lead >= 1")
        .select(*PAIR, "day", "lead", "units_sold", F.sum("units_sold").over(by_day).alias("sold"), F.count("*").over(by_day).alias("days"))
    )
    # Each day ends one window and starts another, which ends lead - 1 days later.
    ends = F.struct(F.col("day").alias("last_day"), F.struct("sold", "days").alias("through"), F.lit(None).alias("before"))
    before = F.struct((F.col("sold") - F.col("units_sold")).alias("sold"), (F.col("days") - 1).alias("days"))
    starts = F.struct((F.col("day") + F.col("lead") - 1).alias("last_day"), F.lit(None).alias("through"), before.alias("before"))
    windows = (
        totals.select(*PAIR, "lead", F.inline(F.array(ends, starts)))
        .groupBy(*PAIR, "lead", "last_day")
        .agg(F.max("through").alias("through"), F.max("before").alias("before"))
        .where("through.days - before.days = lead")
        .select(*PAIR, (F.col("through.sold") - F.col("before.sold")).alias("demand"))
    )
    in_rank = F.row_number().over(of_pair.orderBy("demand"))
    ranked = windows.select(*PAIR, "demand", in_rank.alias("rank"), F.count("*").over(of_pair).alias("windows"))
    found = ranked.join(settings.select(*PAIR, "reorder_point"), list(PAIR)).groupBy(*PAIR).agg(
        F.first("windows").alias("windows"),
        F.min(F.when(F.col("rank") * 100 >= F.lit(service) * F.col("windows"), F.col("demand"))).alias("proposed"),
        F.count_if(F.col("demand") <= F.col("reorder_point")).alias("covered"),
    )
    covered_share = F.when(F.col("reorder_point").isNotNull(), F.col("covered") / F.col("windows"))
    return settings.join(found, list(PAIR), "left").select(
        *PAIR,
        "reorder_point",
        "lead_time",
        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
        F.col("proposed").alias("proposed_reorder_point"),
        covered_share.alias("covered_share"),
        (F.col("proposed") - F.col("reorder_point")).alias("change"),
    )
