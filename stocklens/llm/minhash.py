"""Near-duplicate documents by circulant MinHash, with every link confirmed on the full sets.

A document is its set of distinct word shingles. One permutation scatters the shingles over a circle
of 2**32 places; a second one ranks the places, and shifting it around the circle by 0, 1, 2, ...
gives all coordinates of the signature. Bands of coordinates bring candidates together.

Documents with equal sets are represented by one of them. Candidates form clusters, and the members
of a cluster are joined by comparing their full sets, in blocks of bounded size. The chance
that the bands miss two sets of similarity 0.8 is about 1 in 80,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklens.llm.batches import in_pieces
from stocklens.llm.clusters import connected_components, joined_members, likely_members
from stocklens.session import materialize

BANDS = 48
BAND_ROWS = 7
SHINGLES_TOGETHER = 2_048
BLOCK_MEMBERS = 1_000
MEMBERS_PER_TASK = 1_250
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SIGNATURE = (
    T.StructType()
    .add("n_shingles", T.LongType())
    .add("set_key", T.BinaryType())
    .add("bands", T.ArrayType(T.LongType()))
)


def _mix64(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _permuted(places: np.ndarray, multiplier: int) -> np.ndarray:
    """A permutation of the 2**32 places: every step can be undone."""
    places = places ^ (places >> np.uint32(16))
    places *= np.uint32(multiplier)
    places ^= places >> np.uint32(13)
    places *= np.uint32(0xC2B2AE35)
    places ^= places >> np.uint32(16)
    return places


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    Words are separated by ASCII white space and compared without the case of A to Z. A text with
    fewer than ``words`` words is one shingle, a text without words none.
    """
    cut = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    coded = cut.flatten().dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), object)
    codes = coded.indices.to_numpy()
    keep = (distinct != "")[codes] if len(distinct) else np.empty(0, bool)
    hashes = pd.util.hash_array(distinct, categorize=False)[codes[keep]] if len(distinct) else np.empty(0, np.uint64)
    bounds = np.concatenate([[0], np.cumsum(keep)])[cut.offsets.to_numpy()].tolist()
    joined = hashes.copy()
    for k in range(1, min(words, len(hashes))):
        joined[: len(hashes) - k] = joined[: len(hashes) - k] * MULTIPLIER + hashes[k:]
    joined = _mix64(joined)
    sets = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= words:
            sets.append(np.unique(joined[start : end - words + 1]))
        elif end > start:
            short = np.array([end - start], np.uint64)
            for k in range(start, end):
                short = _mix64(short * MULTIPLIER + hashes[k : k + 1])
            sets.append(short)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest rank of any shingle under each shift of the second permutation."""
    shifts = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]
    lowest = np.full(len(shifts), 0xFFFFFFFF, np.uint32)
    places = _permuted(shingles.astype(np.uint32), 0x85EBCA6B)
    for start in range(0, len(places), SHINGLES_TOGETHER):
        ranks = _permuted(places[start : start + SHINGLES_TOGETHER] + shifts, 0x7FEB352D)
        np.minimum(lowest, ranks.min(axis=1), out=lowest)
    return lowest


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One hash per band of the signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND_ROWS).astype(np.uint64).T:
        keys = _mix64(keys * MULTIPLIER + column)
    return keys.view(np.int64)


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by a similarity of ``percent`` or more, one per joined set.

    Starting from one set, each set reached is compared with all that are not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    has, links = np.zeros(len(shingles), np.int64), []
    left = np.arange(len(sets))
    flat_left = flat
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        flat_left = flat_left[sizes[reached[0]] :]
        while reached and len(left):
            one = reached.pop()
            own = flat[bounds[one] : bounds[one + 1]]
            has[own] = 1
            starts = np.cumsum(sizes[left]) - sizes[left]
            common = np.add.reduceat(has[flat_left], starts)
            has[own] = 0
            near = 100 * common >= percent * (sizes[one] + sizes[left] - common)
            if near.any():
                links += [(one, int(other)) for other in left[near]]
                reached += left[near].tolist()
                flat_left = flat_left[np.repeat(~near, sizes[left])]
                left = left[~near]
    return links


def near_duplicates(
    docs: DataFrame, text: str = "text", words: int = 5, percent: int = 80, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Per row of ``docs`` (with doc_id): n_shingles, component_id and kept.

    Two documents are linked if their shingles in common are at least ``percent`` percent of all
    their shingles. ``component_id`` is the smallest doc_id that a document reaches over links,
    ``kept`` tells whether it is its own. Texts without words, null texts and rows without a doc_id
    are linked with nothing; rows that share a doc_id count as one document. ``block_members`` bounds how
    many documents are compared together; it changes no result.
    """

    @F.pandas_udf(SIGNATURE)
    def signed(texts: pd.Series) -> pd.DataFrame:
        rows = [
            (len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), band_keys(signature(s)) if len(s) else None)
            for piece in in_pieces(texts)
            for s in shingle_sets(piece, words)
        ]
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])

    @F.pandas_udf(T.BinaryType())
    def shingled(texts: pd.Series) -> pd.Series:
        sets = [s.tobytes() for piece in in_pieces(texts) for s in shingle_sets(piece, words)]
        return pd.Series(sets, dtype=object)

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby("block"):
            ids = block["id"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
            found += [(ids[a], ids[b]) for a, b in linked(sets, percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    signed_docs = materialize(docs.select("doc_id", signed(text).alias("s")).select("doc_id", "s.*"))
    sets = (
        signed_docs.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    )
    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b < most")
    candidates = banded.join(shared.select("band", "b"), "band").select(F.col("id").alias("a"), "b")
    clusters = materialize(connected_components(candidates).withColumnRenamed("component", "cluster"))
    texts = docs.select(F.col("doc_id").alias("id"), F.col(text).alias("text"))

    def links(placed: DataFrame) -> DataFrame:
        copies = placed.agg(F.sum(F.size("blocks"))).first()[0] or 0
        members = likely_members(texts, placed).join(placed, "id").select("id", "blocks", shingled("text").alias("shingles"))
        blocks = members.select("id", "shingles", F.explode("blocks").alias("block"))
        task = F.pmod("block", F.lit(1 + copies // MEMBERS_PER_TASK))
        return blocks.withColumn("task", task).groupBy("task").applyInPandas(compared, "a long, b long")

    components = joined_members(clusters, block_members, links)
    by_set = signed_docs.join(
        sets.select("set_key", "id").join(components, "id", "left").withColumn("component", F.coalesce("component", "id")),
        "set_key",
        "left",
    )
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return by_set.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
