"""Corpus queries: each reads the tables of a data folder and returns its full result.

Tables are ``<name>.parquet`` in the folder: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stocklens.llm import credentials, digests, languages, lattices, lines, manifest, minhash, mixing, negatives, pieces
from stocklens.llm import sharding, substrings, toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model() -> str:
    """The merge-type vocabulary in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document and the text decoded from them, as digests."""
    return pieces.encoding_digests(table(spark, data_dir, "documents"), piece_model())


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of known formats and randomly generated strings in every document."""
    return credentials.secret_report(table(spark, data_dir, "documents"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy and of the next document, compared."""
    return digests.edited_digests(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return languages.predicted_languages(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), words=4)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return lattices.near_embeddings(table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading order of the documents with nearly even sources, in as many tokens as the corpus has."""
    return mixing.mixed_order(table(spark, data_dir, "documents"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred earlier."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that the corpus holds more than once."""
    return substrings.repeated_string_digests(table(spark, data_dir, "documents"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle tree over all documents, and a check of a received copy against its root."""
    return manifest.document_manifest(table(spark, data_dir, "documents"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of the same mixture of sources."""
    return sharding.document_shards(table(spark, data_dir, "documents"))


def hard_negative_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of other labels that are almost as near to an anchor as its positives."""
    return negatives.embedding_negatives(table(spark, data_dir, "embeddings"))
