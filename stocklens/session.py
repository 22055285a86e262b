"""Session settings and the shared work folder.

Jobs that write intermediate tables (staging loads, quarantine tables, stream checkpoints) put them
under the folder that the session names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage; only a local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

# Settings every session of this library relies on: UTC days, runtime re-planning of joins and
# shuffle partitions, and skew-join splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "stocklens") -> SparkSession:
    """A local session with the library's defaults, for tests, timing and small runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", os.environ.get("STOCKLENS_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the session names none and runs in local mode, a fresh temporary folder is set; a cluster
    session without one is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="stocklens-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def fresh_work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder, for one job run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(label: str) -> str:
    """A new catalog table name for one job run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


# A task that aggregates or sorts this many daily rows takes some 200 MB of memory.
ROWS_TOGETHER = 250_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """The session's number of shuffle partitions, or more where these would get over ``ROWS_TOGETHER`` rows each."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_TOGETHER))


def spread_by(df: DataFrame, *columns: str | Column, rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``columns`` over as many partitions as its number of rows needs.

    Adaptive execution merges shuffle partitions by their size on disk. Well compressed rows take many
    times that in an aggregation's memory, so these partitions stay apart. Unless ``rows`` is given, the
    rows are counted first, which reads no column of a stored table.
    """
    return df.repartition(partitions_for(df.sparkSession, df.count() if rows is None else rows), *columns)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and continue from that copy.

    Used where several branches of a plan read the same intermediate result: each reads back only
    the columns it needs instead of recomputing them from the source, and the lineage is cut, so the
    loss of an executor later on does not replay the upstream stages.
    """
    path = fresh_work_path(df.sparkSession, "shared")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
