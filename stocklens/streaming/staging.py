"""Streaming ingestion of extract files into the staging panel, and live KPIs over it.

Each row is stored as a summary of itself: row count and, per column, the count, minimum and maximum of
its values. Merged by grain, these decide the panel as in the batch job, so a grain whose copies differ
drops out whichever batches they came in. ``foreachBatch`` writes each micro-batch into a folder named
after the batch id, replacing what a replayed batch wrote before; together with the checkpoint this
makes a stop and restart resume after the last committed batch with no batch applied twice. The
stream itself keeps no state, so its memory does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stocklens.functions.parsing import clean_text, parse_bigint, parse_day
from stocklens.operators.prepare import _agrees, _has_key, keyed_rows, prepare_inventory
from stocklens.operators.risk import RISK_COLUMNS, pair_position, risk_from_position
from stocklens.schema import GRAIN, PAIR, RAW_COLUMNS, RAW_SCHEMA, STAGING_SCHEMA, VALUE_COLUMNS
from stocklens.session import spread_by


def raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw extract files under ``source`` as a stream of text rows with the fixed raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _grain_aggregates(parsed: DataFrame) -> DataFrame:
    """Each row with a whole key as a summary, to be merged by grain when the panel is read."""
    values = []
    for c in VALUE_COLUMNS:
        values += [F.col(c).isNotNull().cast("long").alias(f"_n_{c}"), F.col(c).alias(f"_min_{c}"), F.col(c).alias(f"_max_{c}")]
    return parsed.filter(_has_key(parsed)).select(*GRAIN, F.lit(1).cast("long").alias("_rows"), *values)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    # A replayed batch overwrites its own folder, so it is applied once.
    df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{folder}/batch={batch_id:09d}"
    )


def _latest(spark: SparkSession, folder: str, keys, cols) -> DataFrame:
    """Per key, the columns of its row from the latest batch."""
    updates = spark.read.parquet(folder)
    return updates.groupBy(*keys).agg(*[F.max_by(c, "_batch").alias(c) for c in cols])


def _has_updates(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and len(fs.listStatus(path)) > 0


def staged_panel(spark: SparkSession, table_root: str) -> DataFrame:
    """The streamed staging panel: each grain's summaries merged over all batches, kept when its copies agree."""
    folder = f"{table_root}/grains"
    if not _has_updates(spark, folder):
        return spark.createDataFrame([], STAGING_SCHEMA)
    merged = [F.sum("_rows").alias("_rows")]
    for c in VALUE_COLUMNS:
        merged += [step(f"_{k}_{c}").alias(f"_{k}_{c}") for k, step in (("n", F.sum), ("min", F.min), ("max", F.max))]
    grains = keyed_rows(spark.read.parquet(folder)).groupBy(*GRAIN).agg(*merged)
    return grains.filter(_agrees()).select(*GRAIN, *[F.col(f"_max_{c}").alias(c) for c in VALUE_COLUMNS])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_extract_stream_staging(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    with_risk: bool = False,
) -> StreamingQuery:
    """Start the ingestion stream; it drains what is available and stops.

    With ``with_risk``, each batch also recomputes the risk segments of the pairs it touched, from
    those pairs' grains in the staged panel, and writes them under ``table_root/pairs``.
    """
    parsed = prepare_inventory(raw_stream(spark, source, max_files_per_trigger))
    grains = _grain_aggregates(parsed)
    grains_folder = f"{table_root}/grains"
    pairs_folder = f"{table_root}/pairs"

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, grains_folder, batch_id)
        if with_risk:
            touched = spark.read.parquet(grains_folder).where(F.col("batch") == batch_id).select(*PAIR).distinct()
            panel = staged_panel(spark, table_root).join(touched, list(PAIR), "left_semi")
            risk = risk_from_position(pair_position(panel)).select(*RISK_COLUMNS)
            # Touched pairs left without any panel row get a tombstone, so an earlier result row
            # of theirs does not survive.
            gone = touched.join(risk.select(*PAIR), list(PAIR), "left_anti")
            rows = risk.withColumn("_present", F.lit(True)).unionByName(
                gone.withColumn("_present", F.lit(False)), allowMissingColumns=True
            )
            _write_batch(rows, pairs_folder, batch_id)

    return (
        grains.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def extract_stream_staging(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest the extract files under ``source`` as a stream into the staging panel; return the panel.

    Run again with the same ``checkpoint`` after a stop, it resumes after the last committed batch.
    """
    _run(start_extract_stream_staging(spark, source, table_root, checkpoint, max_files_per_trigger))
    return staged_panel(spark, table_root)


def streamed_risk_segments(spark: SparkSession, table_root: str) -> DataFrame:
    """The live risk segments: each pair's row from the latest batch that touched it."""
    folder = f"{table_root}/pairs"
    latest = _latest(spark, folder, PAIR, [c for c in RISK_COLUMNS if c not in PAIR] + ["_present"])
    return latest.filter("_present").select(*RISK_COLUMNS)


def streaming_risk_segments(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep every pair's stockout risk segment current while extract rows stream in.

    The as-of day is the panel's latest date, so each pair's KPIs depend on its own rows only and a
    batch recomputes just the pairs it touched.
    """
    _run(start_extract_stream_staging(spark, source, table_root, checkpoint, max_files_per_trigger, with_risk=True))
    return streamed_risk_segments(spark, table_root)


def start_weekly_stockout_stream(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the weekly stockout count stream; it drains what is available and stops.

    Each batch's rows are stored by week, and the weeks that it brings are counted again over all batches:
    rows identical in all raw columns count once, whichever batches they came in, and none is dropped
    for arriving late. Other weeks are not read.
    """
    rows_folder, weeks_folder = f"{table_root}/rows", f"{table_root}/weeks"
    stored_schema = T.StructType([*RAW_SCHEMA, T.StructField("batch", T.LongType()), T.StructField("week", T.DateType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("week", F.date_trunc("week", parse_day("date")).cast("date"))
        kept = dated.filter(F.col("week").isNotNull() & clean_text("warehouse_id").isNotNull())
        # A replayed batch overwrites its own folder, so it is stored once.
        kept.write.mode("overwrite").partitionBy("week").parquet(f"{rows_folder}/batch={batch_id:09d}")
        stored = spark.read.schema(stored_schema).parquet(rows_folder)
        # At most one row per week of the calendar.
        brought = F.broadcast(stored.where(F.col("batch") == batch_id).select("week").distinct())
        raw = stored.where(F.col("batch") <= batch_id).join(brought, "week", "left_semi").select(*RAW_COLUMNS)
        # Equal rows have equal keys, so they meet in one task.
        parsed = prepare_inventory(spread_by(raw, *GRAIN).distinct(), extra=("stockout_flag",))
        flag = parse_bigint("stockout_flag")
        weekly = parsed.groupBy("warehouse_id", F.date_trunc("week", "date").cast("date").alias("week")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(flag == 1).alias("flagged_days"), F.count(flag).alias("known_days")
        )
        _write_batch(weekly, weeks_folder, batch_id)

    return (
        raw_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def weekly_stockout_stream(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count recorded stockout days per warehouse and week from a stream of extract rows."""
    _run(start_weekly_stockout_stream(spark, source, table_root, checkpoint, max_files_per_trigger))
    return _latest(spark, f"{table_root}/weeks", ["warehouse_id", "week"], ["rows", "flagged_days", "known_days"])
