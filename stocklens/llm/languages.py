"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of three letters in a row binds (multiplies)
the vectors of the letters, each permuted (rotated) by its place; a text bundles (adds) the vectors of
all its letter triples, and a language bundles those of its texts. A text gets the language whose
profile, taken relative to the mean of all profiles, has the highest cosine with the text's vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS = 512
UNKNOWN = "und"
CHARS_TOGETHER = 1 << 19
LETTER_SEED = 20_011
ROWS = T.StructType().add("lang", T.StringType()).add("score", T.DoubleType())


@cache
def _letters() -> np.ndarray:
    """For each code point, that of its lower-case letter; 32 for everything but letters."""
    lower = np.full(0x110000, 32, np.int32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower[point] = ord(char.lower()[0])
    return lower


def _letter_vectors(points: np.ndarray) -> np.ndarray:
    """The vector of each letter depends on its code point alone, so that every task derives the same."""
    return np.stack(
        [np.random.default_rng([LETTER_SEED, int(p)]).integers(0, 2, DIMENSIONS) * 2 - 1 for p in points]
    ).astype(np.float32)


def _distinct(values: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and the place of each value among them; by a table if it is small."""
    if below > 1 << 22:
        return np.unique(values, return_inverse=True)
    place = np.zeros(below, np.int64)
    place[values] = 1
    found = np.flatnonzero(place)
    place[found] = np.arange(len(found))
    return found, place[values]


class Triples:
    """Counts of letter triples in texts, and the texts' vectors."""

    def __init__(self):
        self.points = np.empty(0, np.int64)
        self.vectors = np.empty((0, DIMENSIONS), np.float32)

    def bundled(self, texts: list[str], groups: np.ndarray, n_groups: int) -> np.ndarray:
        """The sum of the triple vectors of the texts in each group."""
        total = np.zeros((n_groups, DIMENSIONS), np.float32)
        pieces, owners, size = [], [], 0
        for text, group in zip(texts, groups.tolist()):
            around = f" {text} "
            for start in range(0, len(text), CHARS_TOGETHER):
                piece = around[start : start + CHARS_TOGETHER + 2]  # with a neighbour at either end
                pieces.append(piece)
                owners.append(group)
                size += len(piece)
                if size >= CHARS_TOGETHER:
                    self._add(pieces, owners, total)
                    pieces, owners, size = [], [], 0
        if pieces:
            self._add(pieces, owners, total)
        return total

    def _add(self, pieces: list[str], owners: list[int], total: np.ndarray) -> None:
        letters = _letters()[np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)]
        rows, own_row = np.unique(owners, return_inverse=True)
        lengths = np.array([len(p) for p in pieces])
        row_of = np.repeat(own_row, lengths)[1:-1]
        ends = np.cumsum(lengths)
        inside = np.ones(len(letters), bool)
        inside[ends - 1] = inside[ends - lengths] = False
        points, at = _distinct(letters, 0x110000)
        keys = (at[:-2] * len(points) + at[1:-1]) * len(points) + at[2:]
        with_letter = (letters[1:-1] != 32) & inside[1:-1]  # triples around a letter of the piece itself
        row_of, keys = row_of[with_letter], keys[with_letter]
        keys, column_of = _distinct(keys, len(points) ** 3)
        if not len(keys):
            return
        new = np.setdiff1d(points, self.points)
        if len(new):
            self.vectors = np.concatenate([self.vectors, _letter_vectors(new)])
            self.points = np.concatenate([self.points, new])
        order = np.argsort(self.points)
        own = self.vectors[order[np.searchsorted(self.points, points, sorter=order)]]
        rotated = [own, np.roll(own, 1, axis=1), np.roll(own, 2, axis=1)]
        for start in range(0, len(keys), 4_096):
            part = keys[start : start + 4_096]
            vectors = rotated[0][part // len(points) ** 2]
            vectors *= rotated[1][part // len(points) % len(points)]
            vectors *= rotated[2][part % len(points)]
            here = (column_of >= start) & (column_of < start + 4_096) if len(keys) > 4_096 else slice(None)
            counts = np.bincount(
                row_of[here] * len(part) + column_of[here] - start, minlength=len(rows) * len(part)
            )
            total[rows] += counts.reshape(len(rows), len(part)).astype(np.float32) @ vectors


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One vector per language, from all texts of ``docs`` whose language is given.

    Each task adds up its own texts, so one vector per language and task is moved.
    """

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        triples, sums = Triples(), {}
        for batch in batches:
            codes, langs = pd.factorize(batch["lang"])
            for name, vector in zip(langs, triples.bundled(batch["text"].tolist(), codes, len(langs))):
                sums[name] = sums.get(name, 0) + vector.astype(float)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": [v.tolist() for v in sums.values()]})

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    parts = labelled.mapInPandas(summed, "lang string, profile array<double>")
    profile = F.array(*[F.sum(F.col("profile")[i]) for i in range(DIMENSIONS)])
    return {lang: np.array(vector) for lang, vector in parts.groupBy("lang").agg(profile).collect()}


def detect_language(text: Column | str, profiles: dict[str, np.ndarray]) -> Column:
    """Struct of the most similar language and a score from 0 to 1, the cosine.

    A null text and one without letters are ``und`` with score 0, as is every text if no language
    was learned. Equal cosines go to the first language in alphabetical order.
    """
    names = sorted(profiles)
    directions = np.array([profiles[n] / max(np.linalg.norm(profiles[n]), 1e-9) for n in names]).reshape(-1, DIMENSIONS)
    if len(names) > 1:
        directions = directions - directions.mean(axis=0)
        directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-9)

    @F.pandas_udf(ROWS)
    def detected(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        triples = Triples()
        for texts in batches:
            vectors = triples.bundled(texts.fillna("").tolist(), np.arange(len(texts)), len(texts))
            norms = np.linalg.norm(vectors, axis=1)
            known = (norms > 0) & (len(names) > 0)
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                cosines = vectors[known] @ directions.T / norms[known, None]
                langs[known] = np.array(names, object)[cosines.argmax(axis=1)]
                scores[known] = np.clip(cosines.max(axis=1), 0, 1)
            yield pd.DataFrame({"lang": langs, "score": scores})

    return detected(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from the four fifths that are not held out."""
    profiles = learn_profiles(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), detect_language("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
