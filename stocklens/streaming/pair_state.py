"""Live stockout risk segments per pair, from stored rows and monthly totals instead of a state store.

Each micro-batch stores its rows by month. The months that it brings are summed up again for each pair,
over the copies of all batches, so that a grain whose copies differ drops out whichever batches they
came in. A pair's risk then follows from its monthly totals. A batch thus reads neither other months
nor keeps anything in memory, and late copies need no case of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stocklens.operators.prepare import _agrees, _grain_summary, _has_key, keyed_rows, prepare_inventory
from stocklens.operators.risk import RISK_COLUMNS, risk_from_position
from stocklens.schema import PAIR, STAGING_SCHEMA
from stocklens.streaming.staging import _latest, _run, _write_batch, raw_stream

STORED_SCHEMA = T.StructType([*STAGING_SCHEMA, T.StructField("batch", T.LongType()), T.StructField("month", T.DateType())])

# The columns of a pair's latest row, as the risk columns name them.
LATEST = {
    "inventory_level": "stock",
    "reorder_point": "reorder_point",
    "supplier_lead_time_days": "lead_time",
    "unit_cost": "unit_cost",
}


def monthly_positions(stored: DataFrame, batch_id: int) -> DataFrame:
    """Known sales and the latest row of each pair and month that the batch brings rows of.

    ``stored`` holds all rows of these months. Only grains whose copies agree count; a month without
    any has no ``snapshot_date``.
    """
    grains = _grain_summary(keyed_rows(stored), more=(F.max("batch").alias("_brought"),))
    value = lambda c: F.when(_agrees(), F.col(c))
    days = grains.select(
        *PAIR,
        F.trunc("date", "month").alias("month"),
        "_brought",
        value("date").alias("date"),
        *[value(f"_max_{c}").alias(c) for c in ("units_sold", *LATEST)],
    )
    months = days.groupBy(*PAIR, "month").agg(
        F.max("_brought").alias("_brought"),
        F.sum(F.col("units_sold").cast("decimal(38,0)")).alias("U"),
        F.count("units_sold").alias("N"),
        F.max("date").alias("snapshot_date"),
        *[F.max_by(c, "date").alias(name) for c, name in LATEST.items()],
    )
    return months.where(F.col("_brought") == batch_id).drop("_brought")


def pair_positions(months: DataFrame) -> DataFrame:
    """Each pair's position, as the batch job has it, from its monthly ones."""
    return months.groupBy(*PAIR).agg(
        F.coalesce(F.sum("U"), F.lit(0)).try_cast("bigint").alias("U"),
        F.sum("N").alias("N"),
        F.max("snapshot_date").alias("snapshot_date"),
        *[F.max_by(name, "snapshot_date").alias(name) for name in LATEST.values()],
    )


def start_pair_risk_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    write: Callable[[DataFrame, str, int], None] = _write_batch,
) -> StreamingQuery:
    """Start the live risk stream; it drains what is available and stops.

    ``write`` gets each batch of changed pairs, the folder of all batches and the batch's number.
    """
    rows_folder, months_folder = f"{table_root}/rows", f"{table_root}/months"
    parsed = prepare_inventory(raw_stream(spark, source, max_files_per_trigger))
    keyed = parsed.filter(_has_key(parsed)).withColumn("month", F.trunc("date", "month"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch overwrites its own folder, so it is stored once.
        batch.write.mode("overwrite").partitionBy("month").parquet(f"{rows_folder}/batch={batch_id:09d}")
        stored = spark.read.schema(STORED_SCHEMA).parquet(rows_folder).where(F.col("batch") <= batch_id)
        # At most one row per month of the calendar.
        brought = F.broadcast(stored.where(F.col("batch") == batch_id).select("month").distinct())
        _write_batch(monthly_positions(stored.join(brought, "month", "left_semi"), batch_id), months_folder, batch_id)

        columns = ["U", "N", "snapshot_date", *LATEST.values()]
        changed = spark.read.parquet(months_folder).where(F.col("batch") == batch_id).select(*PAIR).distinct()
        months = _latest(spark, months_folder, [*PAIR, "month"], columns).join(changed, list(PAIR), "left_semi")
        risk = risk_from_position(pair_positions(months)).select(*RISK_COLUMNS)
        write(risk.withColumn("_present", F.col("snapshot_date").isNotNull()), f"{table_root}/pairs", batch_id)

    return (
        keyed.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def streaming_risk_segments(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep every pair's stockout risk segment current while extract rows stream in.

    The as-of day is the panel's latest date, so each pair's KPIs depend on its own rows only; a
    pair left without agreeing grains is withdrawn. Restarting on the same checkpoint resumes after
    the last committed batch.
    """
    _run(start_pair_risk_stream(spark, source, table_root, checkpoint, max_files_per_trigger))
    latest = _latest(spark, f"{table_root}/pairs", PAIR, [c for c in RISK_COLUMNS if c not in PAIR] + ["_present"])
    return latest.filter(F.col("_present")).select(*RISK_COLUMNS)
