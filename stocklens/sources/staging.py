"""Sinks: the clean Parquet dataset, the typed staging table, side tables and upserts.

Every write goes to a path or table name chosen by the caller; nothing here deletes a path it did
not create in the same call.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklens.schema import GRAIN, STAGING_COLUMNS, STAGING_SCHEMA
from stocklens.session import materialize, partitions_for

# Where an update's replacement days are saved, and whether they have reached the table.
UPDATE_LOG = "saved string, finished boolean"


def parquet_export(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("date",)) -> None:
    """Write a Parquet dataset, partitioned by ``partition_by``; a ``DateType`` column stays a day.

    Rows are first ranged by partition value, then by a hash of the row. A folder thus gets few files,
    not one from every task, and a large one is still written by several tasks.
    """
    if partition_by:
        df = df.repartitionByRange(*partition_by, F.xxhash64(*df.columns))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_staging_dataset(spark: SparkSession, path: str) -> DataFrame:
    """A staging Parquet dataset read back with the staging schema, columns in staging order.

    The schema is given, so a date-partitioned dataset reads ``date`` back as a day (null rows
    come from the default partition) rather than as inferred text.
    """
    return spark.read.schema(STAGING_SCHEMA).parquet(path).select(*STAGING_COLUMNS)


class ConformanceError(ValueError):
    """A dataset does not conform to the staging schema; nothing was loaded."""


def conformance_failures(report: DataFrame) -> list[str]:
    """The failures a conformance report names: absent columns and uncastable values."""
    bad = report.filter(~F.col("present") | (F.coalesce(F.col("uncastable"), F.lit(0)) > 0))
    return [
        f"{r['column_name']}: " + ("absent" if not r["present"] else f"{r['uncastable']} uncastable values")
        for r in bad.collect()
    ]


def typed_conformance(df: DataFrame) -> DataFrame:
    """Per staging column of a typed dataset: presence, expected and actual type, uncastable values.

    Matching is by name. A value is uncastable when it is not null yet ``try_cast`` to the staging
    type gives null; an impossible type pairing counts every non-null value.
    """
    spark = df.sparkSession
    actual = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for field in STAGING_SCHEMA.fields:
        if field.name in actual:
            c = F.col(field.name)
            if actual[field.name] == field.dataType:
                aggs.append(F.lit(0).cast("bigint").alias(field.name))
            else:
                aggs.append(F.count_if(c.isNotNull() & c.try_cast(field.dataType).isNull()).alias(field.name))
    counts = df.agg(*aggs).collect()[0].asDict() if aggs else {}
    rows = [
        (
            f.name,
            f.dataType.simpleString(),
            actual[f.name].simpleString() if f.name in actual else None,
            f.name in actual,
            counts.get(f.name),
        )
        for f in STAGING_SCHEMA.fields
    ]
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, present boolean, uncastable bigint"
    )


def load_staging_table(spark: SparkSession, dataset_path: str, table: str, location: str | None = None) -> DataFrame:
    """Create or replace the typed staging table from a Parquet dataset, after a conformance check.

    Columns bind by name and are cast to the staging types. If a column is missing or a non-null
    value cannot be cast, ``ConformanceError`` is raised before anything is written, so the table
    stays as it was. The table is replaced as a whole, so a rerun leaves exactly one copy of the
    rows. A dataset written from no rows at all gives an empty table. Returns the table read back from
    the catalog.
    """
    try:
        data = spark.read.parquet(dataset_path)
    except AnalysisException as error:
        # A partitioned export of no rows has a folder but no file that could tell its columns.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        data = spark.createDataFrame([], STAGING_SCHEMA)
    failures = conformance_failures(typed_conformance(data))
    if failures:
        raise ConformanceError("; ".join(failures))
    typed = data.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])
    writer = typed.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return spark.table(table)


def write_side_table(df: DataFrame, path: str) -> DataFrame:
    """Write rows set aside by a check to a Parquet side table and return them as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class DatePartitionedPanel:
    """A staging panel stored as a Parquet table partitioned by day, updated in place by grain.

    An upsert rewrites only the day partitions that the delivery touches (dynamic partition
    overwrite): each such day becomes its current rows minus the delivered grains, plus the
    delivered rows. The new content of those days is written to the checkpoint folder first, so the
    overwrite never reads the files it replaces. That content is saved beside the table and logged
    before the overwrite starts. If the overwrite stops halfway, the table lacks days until the next
    ``upsert`` or ``finish_updates`` writes the saved content once more.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.updates = f"{self.path}-updates"

    def current(self) -> DataFrame:
        return read_staging_dataset(self.spark, self.path)

    @staticmethod
    def _by_day(df: DataFrame, rows: int | None = None) -> DataFrame:
        # Range-partitioned on (date, sku_id): each task holds a contiguous, size-balanced slice
        # and writes few day folders, while a large day can still span several tasks.
        parts = partitions_for(df.sparkSession, df.count() if rows is None else rows)
        return df.repartitionByRange(parts, "date", "sku_id")

    def create(self, panel: DataFrame, rows: int | None = None) -> DataFrame:
        """Writes ``panel`` as the table. ``rows``, at least its number of rows, spares computing it once more to count it."""
        days = self._by_day(panel.select(*STAGING_COLUMNS), rows)
        days.write.mode("errorifexists").partitionBy("date").parquet(self.path)
        self._log()
        return self.current()

    def _log(self, *entries: tuple[str, bool]) -> None:
        self.spark.createDataFrame(list(entries), UPDATE_LOG).coalesce(1).write.mode("append").parquet(f"{self.updates}/log")

    def finish_updates(self) -> None:
        """Writes the saved content of updates that were logged but not finished."""
        log = self.spark.read.schema(UPDATE_LOG).parquet(f"{self.updates}/log")
        states = log.groupBy("saved").agg(F.max("finished").alias("finished"))
        for update in states.where("not finished").collect():  # one at most: every update starts with this
            self._overwrite_days(update["saved"])

    def _overwrite_days(self, saved: str) -> None:
        # Ranged again, as one task would read, and sort by day, many of the saved files together.
        days = self._by_day(read_staging_dataset(self.spark, saved))
        writer = days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("date").parquet(self.path)
        self._log((saved, True))

    def upsert(self, delivery_panel: DataFrame) -> DataFrame:
        self.finish_updates()
        delivered = materialize(delivery_panel.select(*STAGING_COLUMNS))
        days = F.broadcast(delivered.select("date").distinct())  # at most one row per day of the calendar
        # Only the touched days are read back; the partition filter prunes every other day.
        touched = self.current().join(days, "date", "left_semi")
        both = delivered.withColumn("_new", F.lit(True)).unionByName(touched.withColumn("_new", F.lit(False)))
        # The ranges keep a grain together, so replacing its row needs no shuffle of its own. Null keys match nothing.
        replaced = F.max("_new").over(Window.partitionBy(*GRAIN)) & F.concat(*GRAIN).isNotNull()
        merged = self._by_day(both).withColumn("_replaced", replaced).filter("_new or not _replaced")
        saved = f"{self.updates}/{uuid.uuid4().hex}"
        merged.select(*STAGING_COLUMNS).write.parquet(saved)
        self._log((saved, False))
        self._overwrite_days(saved)
        return self.current()
