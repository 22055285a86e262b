"""Removal of long byte strings that occur more than once in the corpus, found with suffix arrays.

Every string of 200 bytes contains an anchor: the place whose following 73 bytes have the smallest
hash of all such places in the string. Equal strings have their anchors at equal offsets, so only the
surroundings of anchors that occur twice can hold repeats. Each such anchor gives two contexts, one
for the strings that reach further to its left and one for those that reach further to its right,
filed under the bytes that all these strings share. If more contexts come together under one key than
a shard holds, each is cut into two, for the strings that start in either half of its range. These
share more bytes and so have longer keys; at the latest when a key is a whole string, all is decided.

Contexts that occur twice as a whole are repeated throughout. Where the contexts under one key differ,
a shard of them is laid out as one string. Its suffix array is built by prefix doubling: suffixes are
sorted by their first letter, and those that are still equal by twice as many letters each time, which
their ranks of the time before tell. Permuted common prefixes then tell which 200-byte strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklens.llm.batches import in_pieces
from stocklens.session import materialize

LENGTH = 200
ANCHOR = 73
CHOICES = LENGTH - ANCHOR + 1  # places an anchor can have in a string: a power of two
HALF = CHOICES // 2
STEP = 16
FILTER_BITS = 1 << 26
FILTER_PART = 1 << 19
SHARD_CONTEXTS = 20_000
FEW_POWERS = 1 << 18

_RNG = np.random.default_rng(73)
BYTE_VALUE = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPANS = T.ArrayType(T.StructType().add("start", T.LongType()).add("end", T.LongType()))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hashes:
    """Hashes of any substrings of a byte string, from running sums."""

    def __init__(self, data: np.ndarray):
        self.inverse = _powers(BASE_INVERSE, len(data) + 1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUE[data] * _powers(BASE, len(data) + 1)[:-1])])

    def of_width(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes, by its start."""
        sums = self.sums[width:] - self.sums[: len(self.sums) - width]
        return _mix(sums * self.inverse[: len(sums)] + np.uint64(width))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``width`` neighbours, for a power of two."""
    step = 1
    while step < width:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def anchors(data: np.ndarray, hashes: Hashes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all anchors of a byte string; none if it is shorter than LENGTH."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    values = hashes.of_width(ANCHOR)
    smallest = _sliding(values, CHOICES, np.minimum)
    padding = np.zeros(CHOICES - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([padding, smallest, padding]), CHOICES, np.maximum) == values)
    return chosen, values[chosen]


def contexts(size: int, hashes: Hashes, at: np.ndarray) -> dict[str, np.ndarray]:
    """The two contexts of each anchor: key, hash, bounds in the text and distance of the anchor."""
    parts = []
    for first, last in ((-CHOICES + 1, -HALF), (-HALF + 1, 0)):  # where the strings start, from the anchor
        start, last_start = np.maximum(at + first, 0), np.minimum(at + last, size - LENGTH)
        some = start <= last_start  # then the shared bytes lie within the text, too
        place, start, end = at[some], start[some], last_start[some] + LENGTH
        key = hashes.of(place + last, place + first + LENGTH)
        parts.append((key, _mix(hashes.of(start, end) + (place - start).astype(np.uint64)) ^ key, start, end, place - start))
    key, context, start, end, lead = (np.concatenate(x) for x in zip(*parts))
    return {"key": key.view(np.int64), "context": context.view(np.int64), "start": start, "end": end, "lead": lead}


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling; ``text`` ends with its only 0.

    A suffix has the place of the first one that it equals so far as its rank. Those that still share a
    rank are sorted by the rank of the suffix that starts where the compared letters end.
    """
    order = np.argsort(text, kind="stable")
    rank, tied, width = np.empty(len(text), np.int64), np.arange(len(text)), 1
    suffixes, keys = order, text[order]
    while True:
        differs = keys[1:] != keys[:-1]
        opens, closes = np.append(True, differs), np.append(differs, True)
        rank[suffixes] = np.maximum.accumulate(np.where(opens, tied, 0))
        tied = tied[~(opens & closes)]
        if not len(tied):
            return order
        # Tied suffixes hold no 0 in the letters compared, so others start behind these.
        suffixes = order[tied]
        keys = rank[suffixes] * len(text) + rank[suffixes + width]
        by_key = np.argsort(keys)
        suffixes, keys = suffixes[by_key], keys[by_key]
        order[tied] = suffixes
        width *= 2


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1, modulo 2**64."""
    return _few_powers(base)[:n] if n <= FEW_POWERS else _new_powers(base, n)


@cache
def _few_powers(base: int) -> np.ndarray:
    """Enough powers for most texts, computed once in a process."""
    powers = _new_powers(base, FEW_POWERS)
    powers.flags.writeable = False
    return powers


def _new_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the length it has in common with the one sorted before it.

    It is one less than that of the suffix before it in the text if the two letters before both
    suffixes agree; only the others are compared letter by letter.
    """
    previous = np.full(len(text), -1)
    previous[order[1:]] = order[:-1]
    at = np.arange(len(text))
    compared = np.flatnonzero((previous <= 0) | (at == 0) | (text[at - 1] != text[previous - 1]))
    lengths = np.zeros(len(text), np.int64)
    open_ = compared[previous[compared] >= 0]
    step = np.arange(16)
    padded = np.append(text, np.zeros(16, text.dtype))
    while len(open_):
        mine = padded[(open_ + lengths[open_])[:, None] + step]
        other = padded[(previous[open_] + lengths[open_])[:, None] + step]
        equal = mine == other
        run = np.where(equal.all(axis=1), 16, equal.argmin(axis=1))
        lengths[open_] += run
        open_ = open_[run == 16]
    last = np.maximum.accumulate(np.where(np.isin(at, compared, assume_unique=True), at, 0))
    return lengths[last] - (at - last)


def repeated_starts(windows: np.ndarray) -> np.ndarray:
    """Which strings of STEP letters occur in several rows; ``windows`` has rows of 2 * STEP - 1 letters.

    Rows are laid out one after the other, each followed by a letter that is smaller than all others.
    """
    rows = len(windows)
    if not rows:
        return np.zeros((0, STEP), bool)
    joined = np.ones((rows, 2 * STEP), np.int64)
    joined[:, :-1] = windows + 2
    joined = np.append(joined.ravel(), 0)
    order = suffix_array(joined)
    string = np.empty(len(joined), np.int64)
    string[order] = np.cumsum(common_prefixes(joined, order)[order] < STEP)
    string = string[:-1].reshape(rows, 2 * STEP)[:, :STEP]
    return np.bincount(string.ravel())[string] > 1


def repeated_spans(texts: list[bytes], keys: np.ndarray, leads: np.ndarray) -> list[list[tuple[int, int]]]:
    """Per context, the bytes covered by strings that another context under its key holds, too.

    Equal strings start at equal distances from their anchors. The strings of STEP neighbouring
    distances share all but STEP - 1 bytes at either end; where these shared bytes are equal, they
    stand in the suffix array as one letter.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts) + bytes(2 * LENGTH), np.uint8)
    origin, hashes = np.cumsum(sizes) - sizes, Hashes(data)
    least = -leads // STEP * STEP  # the first distance, rounded down
    owner, base = [], []
    for step in range(0, HALF + 2 * STEP, STEP):
        some = np.flatnonzero((least + step + leads <= sizes - LENGTH))
        owner.append(some)
        base.append((least + step + leads)[some])
    owner, base = np.concatenate(owner), np.concatenate(base)
    shared = hashes.of(origin[owner] + base + STEP - 1, origin[owner] + base + LENGTH)
    distance = base - leads[owner]
    letter = pd.factorize(_mix(shared ^ _mix(keys[owner].astype(np.uint64) + distance.astype(np.uint64))))[0]
    common = np.bincount(letter, minlength=1)[letter] > 1
    owner, base, letter = owner[common], base[common], pd.factorize(letter[common])[0]

    flanks = np.concatenate([np.arange(STEP - 1), np.arange(LENGTH, LENGTH + STEP - 1)])
    at = base[:, None] + flanks
    inside = (at >= 0) & (at < sizes[owner][:, None])
    windows = np.empty((len(owner), 2 * STEP - 1), np.int64)
    windows[:, np.r_[: STEP - 1, STEP : 2 * STEP - 1]] = np.where(inside, data[np.maximum(origin[owner][:, None] + at, 0)], -1)
    windows[:, STEP - 1] = letter + 256
    # Rows that are equal throughout need no suffix array; one of them stands for all.
    row = pd.factorize(_row_hashes(windows))[0]
    first = np.unique(row, return_index=True)[1] if len(row) else np.empty(0, np.int64)
    copies = np.bincount(row, minlength=1)
    differing = np.bincount(letter[first], minlength=1)[letter[first]] > 1
    repeated = np.repeat((copies[: len(first)] > 1)[:, None], STEP, axis=1)
    repeated[differing] |= repeated_starts(windows[first[differing]])
    start = base[:, None] + np.arange(STEP)
    repeated = repeated[row] & (start >= 0) & (start + LENGTH <= sizes[owner][:, None])

    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    which, column = np.nonzero(repeated)
    order = np.lexsort((start[which, column], owner[which]))
    for i, begin in zip(owner[which][order].tolist(), start[which, column][order].tolist()):
        if spans[i] and begin <= spans[i][-1][1]:
            spans[i][-1] = (spans[i][-1][0], begin + LENGTH)
        else:
            spans[i].append((begin, begin + LENGTH))
    return spans


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = _mix(hashes * np.uint64(BASE) + column.astype(np.uint64))
    return hashes


def _counted_in_text(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Each distinct context of a text once, with its number ``n``; and what repeated ones cover, with n = 0."""
    _, first, own, n = np.unique(found["context"], return_index=True, return_inverse=True, return_counts=True)
    again = np.flatnonzero(n[own] > 1)
    again = again[np.argsort(found["start"][again], kind="stable")]
    starts, ends = found["start"][again], np.maximum.accumulate(found["end"][again])
    opens = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])) if len(again) else again
    closes = np.append(opens[1:], len(again)) - 1 if len(again) else again
    empty = np.zeros(len(opens), np.int64)
    return {
        "key": np.concatenate([found["key"][first], empty]),
        "context": np.concatenate([found["context"][first], empty]),
        "start": np.concatenate([found["start"][first], starts[opens]]),
        "end": np.concatenate([found["end"][first], ends[closes]]),
        "n": np.concatenate([n, empty]),
    }


def _bit_filter(hashes: DataFrame) -> np.ndarray:
    """A set of 64-bit hashes as bits of fixed size: it may let others pass, never lacks one.

    Tasks fill parts of it, so the driver only puts the finished parts together.
    """

    def filled(rows: pd.DataFrame) -> pd.DataFrame:
        bits = rows["bit"].to_numpy()
        part = np.zeros(FILTER_PART, np.uint8)
        part[bits % FILTER_PART] = 1
        return pd.DataFrame({"part": [int(bits[0]) // FILTER_PART], "bits": [np.packbits(part).tobytes()]})

    bits = hashes.select(F.pmod("hash", F.lit(FILTER_BITS)).alias("bit"))
    parts = bits.groupBy(F.expr(f"bit div {FILTER_PART}")).applyInPandas(filled, "part long, bits binary")
    filter_ = np.zeros((FILTER_BITS // FILTER_PART, FILTER_PART // 8), np.uint8)
    for part, own in parts.collect():  # FILTER_BITS / 8 bytes at most
        filter_[part] = np.frombuffer(own, np.uint8)
    return filter_.ravel()


def _passes(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes.astype(np.int64) % FILTER_BITS
    return (filter_[bit // 8] >> (7 - bit % 8).astype(np.uint8)) & 1 == 1


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _halved(pieces: DataFrame, starts: int) -> DataFrame:
    """``pieces`` cut up so that the strings of each start at one of ``starts`` distances from the anchor.

    ``at`` is the place of a piece in its context. ``part`` is equal for equal pieces.
    """
    last = f"(octet_length(bytes) - {LENGTH})"  # where the last string starts
    halves = pieces.withColumn("half", F.explode(F.expr(f"sequence((lead - {last}) div {starts}, lead div {starts})")))
    halves = halves.withColumn("shared", F.expr(f"lead - half * {starts}"))  # where the bytes in common start
    halves = halves.withColumn("from", F.expr(f"greatest(shared - {starts - 1}, 0)"))
    cut = f"substring(bytes, cast(from + 1 as int), cast(least(shared, {last}) - from + {LENGTH} as int))"
    halves = halves.select(
        F.expr(f"xxhash64(substring(bytes, cast(shared + 1 as int), {LENGTH + 1 - starts}), half)").alias("key"),
        "context",
        (F.col("at") + F.col("from")).alias("at"),
        (F.col("lead") - F.col("from")).alias("lead"),
        F.expr(cut).alias("bytes"),
    )
    return halves.withColumn("part", F.xxhash64("key", "lead", "bytes"))


def _in_small_groups(pieces: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None, int]:
    """``pieces`` with at most ``most`` under a key, what is known to be repeated, and how many pieces there are."""
    small, repeated, total, starts = None, None, 0, HALF
    while True:
        sizes = pieces.groupBy("key").count()
        n, largest = sizes.agg(F.sum("count"), F.max("count")).first()
        total += n or 0
        if (largest or 0) <= most:
            return (small.union(pieces) if small else pieces), repeated, total
        large = F.broadcast(sizes.where(F.col("count") > most).select("key"))  # one in ``most`` pieces at most
        rest = pieces.join(large, "key", "left_anti")
        small = small.union(rest) if small else rest
        starts //= 2
        halves = materialize(_halved(pieces.join(large, "key", "left_semi"), starts))
        row = F.struct("key", "context", "at", "lead", "bytes")
        parts = materialize(halves.groupBy("part").agg(F.count("*").alias("n"), F.first(row).alias("row")))
        again = halves.select("part", "context", "at", (F.col("at") + F.octet_length("bytes")).alias("end"))
        again = again.join(parts.where("n > 1").select("part"), "part", "left_semi")
        again = again.select("context", F.col("at").alias("a"), F.col("end").cast("long").alias("b"))
        repeated = repeated.union(again) if repeated else again
        pieces = parts.select("row.*")


def without_repeated_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, ``removed`` (start and end of each run) and ``kept`` bytes.

    A byte is removed if it lies in any string of 200 bytes that starts at another place of the
    corpus, too, in the same text or another. Null texts count as empty. Texts are compared as UTF-8.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def anchor_hashes(texts: pd.Series) -> pd.Series:
        data = (np.frombuffer(t.encode(), np.uint8) for t in texts)
        return pd.Series([anchors(d, Hashes(d))[1].view(np.int64) for d in data], dtype=object)

    anchored = docs.select(F.explode(anchor_hashes("text")).alias("hash")).groupBy("hash").count()
    twice = spark.sparkContext.broadcast(_bit_filter(anchored.where("count > 1")))

    def found_contexts(data: np.ndarray) -> dict[str, np.ndarray]:
        hashes = Hashes(data)
        at, values = anchors(data, hashes)
        return contexts(len(data), hashes, at[_passes(twice.value, values.view(np.int64))])

    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                found = [_counted_in_text(found_contexts(np.frombuffer(t.encode(), np.uint8))) for t in part["text"]]
                keys = np.repeat(part["row_key"].to_numpy(), [len(f["n"]) for f in found])
                yield pd.DataFrame({"row_key": keys, **{c: np.concatenate([f[c] for f in found]) for c in found[0]}})

    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    places = materialize(
        keyed.mapInPandas(located, "row_key long, key long, context long, start long, end long, n long")
    )
    counted = materialize(
        places.where("n > 0").groupBy("context").agg(F.sum("n").alias("n"), F.first("key").alias("key"))
    )
    differing = counted.groupBy("key").agg(F.count("*").alias("c"), F.min("n").alias("n")).where("c > 1 and n = 1")
    compared = counted.join(differing.select("key"), "key", "left_semi").select(F.col("context").alias("hash"))
    wanted = spark.sparkContext.broadcast(_bit_filter(compared))

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in (piece for batch in batches for piece in in_pieces(batch["text"])):
            rows = []
            for t in texts:
                data = t.encode()
                found = found_contexts(np.frombuffer(data, np.uint8))
                use = _passes(wanted.value, found["context"])
                rows += [
                    (key, context, lead, data[start:end])
                    for key, context, start, end, lead in zip(*(found[c][use].tolist() for c in ("key", "context", "start", "end", "lead")))
                ]
            yield pd.DataFrame(rows, columns=["key", "context", "lead", "bytes"])

    def compared_in_shard(rows: pd.DataFrame) -> pd.DataFrame:
        spans = repeated_spans(rows["bytes"].tolist(), rows["key"].to_numpy(), rows["lead"].to_numpy())
        found = [
            (context, at + a, at + b)
            for context, at, own in zip(rows["context"].tolist(), rows["at"].tolist(), spans)
            for a, b in own
        ]
        return pd.DataFrame(found, columns=["context", "a", "b"]).astype("int64")

    pieces = materialize(
        docs.select("text")
        .mapInPandas(cut_out, "key long, context long, lead long, bytes binary")
        .groupBy("key", "context")
        .agg(F.first("lead").alias("lead"), F.first("bytes").alias("bytes"))
    )
    pieces = pieces.select("key", "context", F.lit(0).cast("long").alias("at"), "lead", "bytes")
    pieces, repeated, n_pieces = _in_small_groups(pieces, SHARD_CONTEXTS)
    shards = 1 + n_pieces // SHARD_CONTEXTS
    partly = pieces.groupBy(F.pmod("key", F.lit(shards))).applyInPandas(compared_in_shard, "context long, a long, b long")
    partly = partly.union(repeated) if repeated else partly
    # A context that occurs twice is covered throughout, which a null end stands for.
    whole = counted.where("n > 1").select("context", F.lit(0).cast("long").alias("a"), F.lit(None).cast("long").alias("b"))
    across = places.where("n > 0").select("row_key", "context", "start", "end").join(whole.union(partly), "context")
    across = across.select(
        "row_key", (F.col("start") + F.col("a")).alias("start"), F.coalesce(F.col("start") + F.col("b"), "end").alias("end")
    )
    within = places.where("n = 0").select("row_key", "start", "end")
    spans = across.union(within).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf(T.StructType().add("removed", SPANS).add("kept", T.BinaryType()))
    def removed(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        runs, kept = [], []
        for t, own in zip(texts, spans):
            data = t.encode()
            merged = _merged([(s["start"], s["end"]) for s in own] if own is not None else [])
            runs.append([{"start": a, "end": b} for a, b in merged])
            starts = [0, *(b for _, b in merged)]
            kept.append(b"".join(data[a:b] for a, b in zip(starts, [*(a for a, _ in merged), len(data)])))
        return pd.DataFrame({"removed": runs, "kept": kept})

    return (
        keyed.join(spans, "row_key", "left")
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed("text", "spans").alias("r"))
        .select("doc_id", "n_bytes", "r.*")
    )


def repeated_string_digests(docs: DataFrame) -> DataFrame:
    """Per document: its size, what was removed as repeated, and a digest of the bytes left."""
    return without_repeated_strings(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
