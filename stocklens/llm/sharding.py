"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's fractional rank is its rank as
a share of its source, so sorting all rows by it deals the sources out evenly, large and small ones
alike. Cutting this order into equal stretches gives shards of equal row counts, each with its share of
every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.ordering import numbered, tagged

SHUFFLE_SEED = 29


def interleaved_shards(rows: DataFrame, stratum: str, key: str, shards: int, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (the place in the shard, from 0 on).

    Row counts of shards differ by one at most, and so do those of one stratum by about one. Rows without
    a ``stratum`` are one of their own. Repeated rows all get a slot. Columns named shard or slot are
    replaced.
    """
    given = [c for c in rows.columns if c not in ("shard", "slot")]
    dealt = tagged(
        rows.select(
            F.struct(*given).alias("row"), F.col(stratum).alias("stratum"), F.xxhash64(key, stratum, F.lit(seed)).alias("deal")
        )
    )
    ranked = numbered(dealt, ["stratum"], ["deal", "tag"], "rank", "size")
    share = ((F.col("rank") + 0.5) / F.col("size")).alias("share")
    ordered = numbered(ranked.select("row", share, "deal", "tag"), [], ["share", "deal", "tag"], "at", "total")
    # Shard s holds the places from ceil(s * total / shards) on.
    shard = F.expr(f"at * {shards} div total")
    start = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard.cast("int")).select("row.*", "shard", (F.col("at") - start).alias("slot"))


def document_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with its size in bytes (a line break included) and checksum.

    A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleaved_shards(rows, "source", "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
