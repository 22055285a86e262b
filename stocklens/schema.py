"""Column names and types of the inventory data model.

A *pair* is a product in a warehouse, ``(sku_id, warehouse_id)``; the *grain* is a pair and a day.
The staging layout holds ten typed columns; the raw extract carries seven more that the staging
layout drops.
"""

from pyspark.sql import types as T

PAIR = ("sku_id", "warehouse_id")
GRAIN = ("date", "sku_id", "warehouse_id")

# Integer measures of the staging layout, in staging order.
INTEGER_MEASURES = (
    "units_sold",
    "inventory_level",
    "supplier_lead_time_days",
    "reorder_point",
    "order_quantity",
)
# Money measures, EUR.
MONEY_MEASURES = ("unit_cost", "unit_price")

# The seven business measures, in staging order.
METRICS = INTEGER_MEASURES + MONEY_MEASURES

# The ten staging columns, in staging order.
STAGING_COLUMNS = GRAIN + METRICS

# Non-key columns of the staging layout (everything but the grain).
VALUE_COLUMNS = METRICS

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
    ]
    + [T.StructField(c, T.LongType()) for c in INTEGER_MEASURES]
    + [T.StructField(c, T.DoubleType()) for c in MONEY_MEASURES]
)

# The raw-only columns of the extract, dropped on the way to staging: two row-number columns left by
# earlier exports, then region, supplier, promotion flag, demand forecast and stockout flag.
RAW_ONLY_COLUMNS = (
    "old_row_no",
    "row_no",
    "region",
    "supplier_id",
    "promotion_flag",
    "demand_forecast",
    "stockout_flag",
)

# Headers that spreadsheet tools give to an exported index column; dropped like the row numbers.
INDEX_HEADERS = ("unnamed: 0", "unnamed: 0.1", "_c0")

# The seventeen columns of the raw extract, all text.
RAW_COLUMNS = (
    "old_row_no",
    "row_no",
    "date",
    "sku_id",
    "warehouse_id",
    "units_sold",
    "inventory_level",
    "supplier_lead_time_days",
    "reorder_point",
    "order_quantity",
    "unit_cost",
    "unit_price",
    "stockout_flag",
    "region",
    "supplier_id",
    "promotion_flag",
    "demand_forecast",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])


def staging_type_name(column: str) -> str:
    """The SQL type name of a staging column: date, string, bigint or double."""
    return STAGING_SCHEMA[column].dataType.simpleString()
