"""The tables behind the stock dashboard: products, warehouses, dated stock settings and daily facts.

A pair's settings (reorder point, lead time, cost and price) change rarely, so they are kept once per
period in which they hold; a daily fact refers to its period by the period's first day.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.prepare import deduplicate
from stocklens.schema import GRAIN, PAIR, STAGING_COLUMNS
from stocklens.session import materialize

# A null setting is not valid, and a cost or price of 0 or less is not either.
SETTINGS = {
    "reorder_point": "reorder_point is not null",
    "supplier_lead_time_days": "supplier_lead_time_days is not null",
    "unit_cost": "unit_cost > 0",
    "unit_price": "unit_price > 0",
}


class UnlinkedFactsError(ValueError):
    """Some daily facts refer to a product, warehouse or settings period that the model lacks."""


@dataclass(frozen=True)
class ReportingModel:
    """products: one row per sku_id. warehouses: one per known id. settings: one per period. facts: one per grain."""

    products: DataFrame
    warehouses: DataFrame
    settings: DataFrame
    facts: DataFrame


def full_panel(staged: DataFrame, extract: DataFrame, redelivered: DataFrame) -> DataFrame:
    """All deliveries by grain: the redelivery before the extract, and both before the earlier staging.

    Each delivery is deduplicated by itself. All of them are dealt by pair once, and the settings periods
    need no other order either.
    """
    numbered = [d.select(*STAGING_COLUMNS, F.lit(i).alias("delivery")) for i, d in enumerate((staged, extract, redelivered))]
    panels = deduplicate(reduce(DataFrame.unionByName, numbered), apart=("delivery",))
    latest = F.max("delivery").over(Window.partitionBy(*PAIR, "date"))
    return panels.withColumn("latest", latest).filter("delivery = latest").drop("delivery", "latest")


def dated_settings(panel: DataFrame) -> DataFrame:
    """``panel`` with each setting's latest valid value so far, and ``settings_from``, the first day these values held.

    A period ends only when a later row brings other values; days without a row do not end it.
    """
    in_order = Window.partitionBy(*PAIR).orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    carried = panel.withColumns(
        {name: F.last(F.when(F.expr(valid), F.col(name)), ignorenulls=True).over(so_far) for name, valid in SETTINGS.items()}
    )
    values = F.struct(*SETTINGS)
    first = F.row_number().over(in_order) == 1
    begins = carried.withColumn("begins", first | ~values.eqNullSafe(F.lag(values).over(in_order)))
    return begins.withColumn("settings_from", F.max(F.when(F.col("begins"), F.col("date"))).over(so_far)).drop("begins")


def reporting_model(panel: DataFrame, sites: DataFrame) -> ReportingModel:
    """The four tables of all grains of ``panel`` and of the site list.

    Warehouses that only the panel or only the site list knows are both kept; ``listed_site`` tells them
    apart. Stock is valued at the cost of its settings period.
    """
    dated = materialize(dated_settings(panel))
    products = dated.groupBy("sku_id").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.countDistinct("warehouse_id").alias("warehouses")
    )
    listed = sites.withColumn("warehouse_id", F.trim("warehouse_id")).dropDuplicates(["warehouse_id"])
    seen = dated.groupBy("warehouse_id").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    warehouses = seen.join(listed.withColumn("listed_site", F.lit(True)), "warehouse_id", "full").fillna({"listed_site": False})
    settings = dated.groupBy(*PAIR, "settings_from").agg(
        F.max("date").alias("last_day"), *(F.first(name).alias(name) for name in SETTINGS)
    )
    facts = dated.join(F.broadcast(warehouses.select("warehouse_id", "listed_site")), "warehouse_id").select(
        *GRAIN,
        "units_sold",
        "inventory_level",
        "order_quantity",
        "settings_from",
        (F.col("inventory_level") * F.col("unit_cost")).alias("stock_value"),
        "listed_site",
    )
    return ReportingModel(products, warehouses, settings, facts)


def write_model(model: ReportingModel, folder: str) -> ReportingModel:
    """Writes each table under ``folder``, which must not hold them yet, and checks the links of the written facts."""
    spark = model.facts.sparkSession
    written = {}
    for table in fields(model):
        getattr(model, table.name).write.parquet(f"{folder}/{table.name}")
        written[table.name] = spark.read.parquet(f"{folder}/{table.name}")
    stored = ReportingModel(**written)
    check_links(stored)
    return stored


def check_links(model: ReportingModel) -> None:
    """Raises ``UnlinkedFactsError`` unless each fact has its product, warehouse and settings period."""
    links = {"products": ["sku_id"], "warehouses": ["warehouse_id"], "settings": [*PAIR, "settings_from"]}
    for table, keys in links.items():
        # Many facts share their keys, so the keys are looked up once each.
        unlinked = model.facts.groupBy(*keys).count().join(getattr(model, table), keys, "left_anti")
        lost = unlinked.agg(F.sum("count")).first()[0]
        if lost:
            raise UnlinkedFactsError(f"{lost} facts have no row in {table}")
