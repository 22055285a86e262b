"""From raw documents to token ids for training, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes each result as
Parquet and hands the written copy to the next stage, so a lost executor never replays an earlier one.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm import lines, minhash, mixing, pieces, toxicity
from stocklens.llm.queries import piece_model, table
from stocklens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents with a toxicity score of one half or more."""
    model = toxicity.learn_toxicity(docs, table(spark, data_dir, "labels"))
    scored = docs.select(F.struct("*").alias("row"), toxicity.toxicity("text", model).alias("found"))
    return scored.where("found.score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes runs of lines that occurred earlier, and documents that have nothing else."""
    found = lines.without_repeated_lines(docs)
    found = found.where(r"n_removed = 0 or text rlike '\\S'")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles.

    Different texts under one doc_id stay together; rows without a doc_id all stay.
    """
    kept = minhash.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id")
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return one_each.unionByName(docs.where("doc_id is null")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of small sources, so that no source dominates."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each text and whether they decode to the same text."""
    encoded = pieces.encode_texts(docs, piece_model())
    same = F.col("pieces.decoded") == F.coalesce("text", F.lit(""))
    return encoded.withColumn("round_trip", same).withColumn("pieces", F.col("pieces.ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
