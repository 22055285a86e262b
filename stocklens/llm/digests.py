"""Document fingerprints: similarity digests of improbable features.

A feature is a window of 32 bytes. Windows are classed by their entropy, and a class is the more
improbable the fewer windows of the whole corpus fall into it. A window is selected if it is the
most improbable one (the first among equals) in at least 8 of the 32-window stretches around it; a
text with few windows keeps them all. Selected features go, in order, into a chain of Bloom filters of 2,048 bits, 192 features each. Two
digests are compared filter by filter: common bits beyond those expected by chance, as a share of
what equal filters would have.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

WINDOW = 32
STRETCH = 32  # a power of two
SELECTED_FROM = 8
ALL_SELECTED_BELOW = 128
FILTER_BITS = 2_048
FILTER_FEATURES = 192
HASHES = 5
BYTES_TOGETHER = 1 << 18
NO_ID = -(1 << 63)

# Entropy is summed exactly in integers: c * log2(c) for each count c of a byte value in a window.
TERM = np.array([0, 0] + [round(c * np.log2(c) * (1 << 14)) for c in range(2, WINDOW + 1)], np.int32)
CLASS_SHIFT = 12
CLASSES = (int(TERM[WINDOW]) >> CLASS_SHIFT) + 1


def window_classes(data: np.ndarray) -> np.ndarray:
    """Entropy class of each window of ``data``: 0 for one byte value only, the last for all different."""
    if len(data) < WINDOW:
        return np.empty(0, np.int32)
    earlier = np.zeros(len(data), np.uint8)  # equal bytes among the 31 before each byte
    later = np.zeros(len(data), np.uint8)  # and among the 31 after it
    for step in range(1, WINDOW):
        equal = (data[step:] == data[:-step]).view(np.uint8)
        earlier[step:] += equal
        later[:-step] += equal
    # Moving a window by one byte takes out its first byte and then takes in the next one.
    change = TERM[1:] - TERM[:-1]
    sums = np.empty(len(data) - WINDOW + 1, np.int32)
    sums[0] = TERM[np.bincount(data[:WINDOW], minlength=256)].sum()
    np.subtract(change[earlier[WINDOW:]], change[later[: len(data) - WINDOW]], out=sums[1:])
    return (TERM[WINDOW] - np.cumsum(sums, dtype=np.int32)) >> CLASS_SHIFT


def selected_windows(data: np.ndarray, end: np.ndarray, start: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Starts of the selected windows; ``start`` and ``end`` give the bounds of each byte's text."""
    at = np.arange(len(data) - WINDOW + 1)
    end, start = end[: len(at)], start[: len(at)]
    keys = rarity[window_classes(data)].astype(np.int64) << 40 | at
    width = 1
    while width < STRETCH:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    within = at[: len(keys)] + STRETCH + WINDOW - 1 <= end[: len(keys)]
    wins = np.bincount(keys[within] & ((1 << 40) - 1), minlength=len(at))
    few = (end - start < ALL_SELECTED_BELOW + WINDOW - 1) & (at + WINDOW <= end)
    return np.flatnonzero((wins >= SELECTED_FROM) | few)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _digests_together(texts: list[bytes], rarity: np.ndarray) -> list[str]:
    padded = [t + bytes([len(t)]) * (WINDOW - len(t)) if 0 < len(t) < WINDOW else t for t in texts]
    ends, lengths = _bounds(padded)
    buffer = b"".join(padded)
    features = np.zeros(len(texts), np.int64)
    if buffer:
        data = np.frombuffer(buffer, np.uint8)
        chosen = selected_windows(data, np.repeat(ends, lengths), np.repeat(ends - lengths, lengths), rarity)
        text_of = np.searchsorted(ends, chosen, side="right")
        words = np.ndarray((len(buffer) - 7,), "<u8", buffer, strides=(1,))
        hashes = np.zeros(len(chosen), np.uint64)
        for offset in range(0, WINDOW, 8):
            hashes = _mixed(hashes ^ words[chosen + offset])
        first = ~pd.Series(hashes ^ _mixed(text_of.astype(np.uint64))).duplicated().to_numpy()
        hashes, text_of = hashes[first], text_of[first]
        features = np.bincount(text_of, minlength=len(texts))
    filters = np.maximum(1, -(-features // FILTER_FEATURES))
    last = np.cumsum(filters)
    bits = np.zeros((last[-1], FILTER_BITS), np.uint8)
    if buffer:
        order = np.arange(len(hashes)) - np.repeat(np.cumsum(features) - features, features)
        own = (last - filters)[text_of] + order // FILTER_FEATURES
        for k in range(HASHES):
            bits[own, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = 1
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[b - n : b]).decode() for b, n in zip(last.tolist(), filters.tolist())]


def _together(texts: Iterable[str]) -> Iterator[list[bytes]]:
    """Texts as UTF-8 in lists of about BYTES_TOGETHER bytes, or of one longer text."""
    together, size = [], 0
    for text in texts:
        together.append(text.encode())
        size += len(together[-1])
        if size >= BYTES_TOGETHER:
            yield together
            together, size = [], 0
    if together:
        yield together


def _bounds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """End of each text in the joined bytes, and its length."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.cumsum(lengths), lengths


def digests(texts: Iterable[str], rarity: np.ndarray) -> list[str]:
    """The chained filters of each text as base64; equal texts have equal digests."""
    return [d for together in _together(texts) for d in _digests_together(together, rarity)]


def likenesses(ones: list[str], others: list[str]) -> np.ndarray:
    """How much of the shorter digest's features the longer one has, 0 to 1; 1 for equal digests."""
    parts = [[np.frombuffer(base64.b64decode(x), np.uint8) for x in side] for side in (ones, others)]
    sizes = np.array([[len(x) // (FILTER_BITS // 8) for x in side] for side in parts]).reshape(2, -1)
    result = np.zeros(len(ones))
    single = (sizes == 1).all(axis=0)
    if single.any():
        a, b = (np.stack([x for x, alone in zip(side, single) if alone]) for side in parts)
        result[single] = _shares(a, b)
    for i in np.flatnonzero(~single).tolist():
        a, b = sorted((side[i].reshape(-1, FILTER_BITS // 8) for side in parts), key=len)
        bits = np.bitwise_count(a).sum(axis=1, dtype=np.int64)
        best = [_shares(own[None], b).max() for own in a]
        result[i] = np.dot(best, bits) / max(bits.sum(), 1)
    result[[one == other for one, other in zip(ones, others)]] = 1
    return result


def _shares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common bits of filters beyond those expected by chance, as a share of the most possible."""
    in_a, in_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    common = np.bitwise_count(a & b).sum(axis=1, dtype=np.int64)
    chance, most = in_a * in_b / FILTER_BITS, np.minimum(in_a, in_b)
    return np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1)


def class_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many windows of all texts fall into each entropy class."""

    def counted(batches):
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for together in _together(batch[text].fillna("")):
                ends = np.repeat(*_bounds(together))
                classes = window_classes(np.frombuffer(b"".join(together), np.uint8))
                within = np.arange(len(classes)) + WINDOW <= ends[: len(classes)]
                total += np.bincount(classes[within], minlength=CLASSES)
        yield pd.DataFrame({"class": np.arange(CLASSES), "windows": total})

    counts = docs.select(text).mapInPandas(counted, "class int, windows long").groupBy("class").sum("windows")
    total = np.zeros(CLASSES, np.int64)
    for entropy_class, windows in counts.collect():  # one row per class
        total[entropy_class] = windows
    return total


def rarity(counts: np.ndarray) -> np.ndarray:
    """Rank of each class, 0 for the class with the fewest windows."""
    ranks = np.empty(CLASSES, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(CLASSES)
    return ranks


def digest_column(text: str | Column, rarity_of_class: np.ndarray) -> Column:
    """Digest of each text; a null text counts as empty."""

    @F.pandas_udf(T.StringType())
    def digested(texts: pd.Series) -> pd.Series:
        return pd.Series(digests(texts.fillna(""), rarity_of_class), dtype=object)

    return digested(text)


@F.pandas_udf(T.DoubleType())
def likeness_column(one: pd.Series, other: pd.Series) -> pd.Series:
    """Likeness of two digests, 0 to 1."""
    return pd.Series(likenesses(one.tolist(), other.tolist()))


def with_next_text(docs: DataFrame, partitions: int) -> DataFrame:
    """Adds ``next_text`` and ``next_digest``, those of the document with the next smaller doc_id.

    The first document follows the last one; documents of one doc_id follow each other by text, and
    those without a doc_id come last. The ids are cut at quantiles into ranges of similar size, so
    that no task sees more than a few ranges; the first document of each range is copied to the end
    of the range before it.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"))
    cuts = ids.approxQuantile("id", [i / partitions for i in range(1, partitions)], 0.1 / partitions)
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="id", outputCol="range")
    # One row per range, the number of which is bounded by ``partitions``.
    firsts = bucketizer.transform(ids).groupBy("range").agg(F.max("id").alias("id")).orderBy(F.desc("range")).collect()
    seams = docs.sparkSession.createDataFrame(
        [(first["id"], firsts[i - 1]["range"]) for i, first in enumerate(firsts)], "id long, before double"
    )
    ranged = bucketizer.transform(docs.withColumn("id", F.coalesce("doc_id", F.lit(NO_ID))))
    own = ranged.withColumn("copied", F.lit(False))
    copies = ranged.join(F.broadcast(seams), "id").withColumn("range", F.col("before")).drop("before")
    order = Window.partitionBy("range").orderBy("copied", F.desc("id"), "text")
    return (
        own.unionByName(copies.withColumn("copied", F.lit(True)))
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("next_digest", F.lead("digest").over(order))
        .where(~F.col("copied"))
        .drop("copied", "range", "id")
    )


def edited_digests(docs: DataFrame) -> DataFrame:
    """Digests of every document and of an edited copy of it, and how alike they are.

    The edited text has its last third (rounded down, in code points) replaced by the first as many
    of the next document's text, or by all of it if that is shorter.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rarity_of_class = rarity(class_counts(docs))
    paired = with_next_text(
        docs.withColumn("digest", digest_column("text", rarity_of_class)),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring("next_text", F.lit(1), third))
    return (
        paired.select("doc_id", "digest", "next_digest", n_chars.cast("long").alias("n_chars"), edited.alias("edited"))
        .withColumn("edited_digest", digest_column("edited", rarity_of_class))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            F.col("digest").alias("fingerprint"),
            F.col("edited_digest").alias("edited_fingerprint"),
            likeness_column("digest", "edited_digest").alias("near_edited"),
            likeness_column("digest", "next_digest").alias("near_next"),
        )
    )
