"""Hard negatives for contrastive training, mined with an inverted multi-index.

A hard negative of an anchor and a positive is a row of another label that scores nearly as high as the
positive. Anchors and rows meet in a grid of blocks of bounded size. In each block, the two halves of
the vectors get a codebook each, and a pair of codewords is a cell. For an anchor, the half-scores of
the codewords plus the reach of their cells bound the score of any row in a cell. A heap merges the two
sorted lists of half-score bounds and visits the cells by falling sum, until the rows found are
certain to be the best ones within their score windows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocklens.session import materialize

BLOCK_ROWS = 8_000
BLOCK_ANCHORS = 2_000
CODEWORDS = 6  # a cell then holds some 200 rows, whose scores cost little more than the visit itself
LLOYD_STEPS = 4
LONGEST = 2.0**53


class MultiIndex:
    """Rows in cells of two half-space codebooks.

    ``vectors`` hold whole numbers whose inner products are exact in double precision. ``order`` of the
    results is by falling score, then by rising id.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        half = vectors.shape[1] // 2
        self.half = half
        codes, self.words, self.reach = [], [], []
        for part in (vectors[:, :half], vectors[:, half:]):
            words, code = _codebook(part)
            away = np.sqrt(((part - words[code]) ** 2).sum(axis=1))
            reach = np.zeros(len(words))
            np.maximum.at(reach, code, away)
            codes.append(code)
            self.words.append(words)
            self.reach.append(reach)
        cell = codes[0] * len(self.words[1]) + codes[1]
        by_cell = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[by_cell], labels[by_cell], vectors[by_cell]
        self.starts = np.searchsorted(cell[by_cell], np.arange(len(self.words[0]) * len(self.words[1]) + 1))

    def cells(self, anchor: np.ndarray):
        """(bound, start, end) of the filled cells, highest bound first: no row in a cell scores above its bound."""
        sides = (anchor[: self.half], anchor[self.half :])
        bounds = [w @ a + r * np.linalg.norm(a) for w, r, a in zip(self.words, self.reach, sides)]
        first, second = (np.argsort(-b, kind="stable").tolist() for b in bounds)
        one, two = (b.tolist() for b in bounds)
        slack = 1 + 1e-9 * sum(np.abs(b).max() for b in bounds)  # of rounding in the codewords
        starts, width = self.starts, len(two)
        heap = [(-(one[first[0]] + two[second[0]]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = first[i] * width + second[j]
            if starts[cell] < starts[cell + 1]:
                yield slack - bound, starts[cell], starts[cell + 1]
            if j + 1 < width:
                heapq.heappush(heap, (-(one[first[i]] + two[second[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(one[first[i + 1]] + two[second[0]]), i + 1, 0))

    def search(
        self, anchor: np.ndarray, allowed: Callable[[slice], np.ndarray], windows: list[tuple[float, float]], most: int
    ) -> list[list[tuple[float, int]]]:
        """For each window (lowest, highest score): its ``most`` best (score, id) among the allowed rows."""
        found: list[list[tuple[float, int]]] = [[] for _ in windows]
        open_windows = list(range(len(windows)))
        for bound, start, end in self.cells(anchor):
            # A later cell may still hold an equal score with a smaller id.
            open_windows = [
                k for k in open_windows if bound >= windows[k][0] and (len(found[k]) < most or bound >= -found[k][-1][0])
            ]
            if not open_windows:
                break
            at = slice(start, end)
            scores = np.where(allowed(at), self.vectors[at] @ anchor, -math.inf)
            highest = scores.max()
            for k in open_windows:
                low, high = windows[k]
                # Only a score that reaches the last of a full list can change it.
                low = max(low, -found[k][-1][0]) if len(found[k]) == most else low
                if highest < low:
                    continue
                within = np.flatnonzero((scores >= low) & (scores <= high) & (scores > -math.inf))
                if len(within):
                    new_scores, new_ids = scores[within], self.ids[at][within]
                    best = np.lexsort((new_ids, -new_scores))[:most]
                    found[k] = sorted([*found[k], *zip((-new_scores[best]).tolist(), new_ids[best].tolist())])[:most]
        return [[(-score, row) for score, row in rows] for rows in found]


def _codebook(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codewords of half vectors by a few steps of Lloyd's method, and the nearest one of each."""
    words = part[np.linspace(0, len(part) - 1, min(CODEWORDS, len(part))).astype(int)].astype(float)
    code = np.zeros(len(part), np.int64)
    for _ in range(LLOYD_STEPS):
        code = ((words**2).sum(axis=1) - 2 * part @ words.T).argmin(axis=1)
        sizes = np.bincount(code, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, code, part)
        words = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], words)
    return words, code


def _stacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block's rows, one row per id."""
    rows = rows.assign(written=[v.tobytes() for v in rows["vector"]])
    rows = rows.sort_values(["id", "label", "written"]).drop_duplicates("id")
    vectors = np.stack(rows["vector"].to_numpy()).astype(float)
    return rows["id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), vectors


def _grid(rows: DataFrame, own: Column, other: Column, own_name: str, other_name: str) -> DataFrame:
    """Each row in its own block, once for each block of the other side.

    Both sides need blocks of the same type: equal numbers of different types are shuffled apart.
    """
    others = F.explode(F.sequence(F.lit(0), other.cast("int") - 1))
    return rows.withColumn(own_name, own.cast("int")).withColumn(other_name, others)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of every find.

    ``vectors`` has id, label and vector (whole numbers). An anchor's positives are the other rows of its
    label with the highest inner products; its negatives for a positive are the best rows of other labels
    whose score is ``low_percent`` to ``high_percent`` percent of the positive's. Equal scores go by
    rising id. Rows with nulls or non-finite components take no part, nor do vectors whose squared length
    reaches 2**53, as their scores would not be exact; vectors of different dimensions never meet. Of
    rows that share an id, one of the smallest label counts, always the same.
    """
    whole = "id is not null and label is not null and vector is not null and size(vector) > 0"
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = vectors.select(
        F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), is_anchor.alias("anchor")
    )
    usable = materialize(usable.where(whole).where(finite).where(length < LONGEST).withColumn("dims", F.size("vector")))
    counts = usable.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = 1 + counts[0] // BLOCK_ROWS, 1 + counts[1] // BLOCK_ANCHORS
    # Rows of one id share a block, so that it can count them as one.
    place = F.xxhash64("id")
    row_block, anchor_block = F.pmod(place, F.lit(row_blocks)), F.pmod(place, F.lit(anchor_blocks))
    keys = ["dims", "row_block", "anchor_block"]
    rows = _grid(usable, row_block, F.lit(anchor_blocks), "row_block", "anchor_block").groupBy(*keys)
    anchors = _grid(usable.where("anchor"), anchor_block, F.lit(row_blocks), "anchor_block", "row_block")

    def best_positives(others: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(others) and len(own):
            index = MultiIndex(*_stacked(others))
            for anchor, label, vector in zip(*_stacked(own)):
                allowed = lambda at: (index.labels[at] == label) & (index.ids[at] != anchor)
                (best,) = index.search(vector, allowed, [(-math.inf, math.inf)], positives)
                found += [(anchor, row, score) for score, row in best]
        return pd.DataFrame(found, columns=["id", "positive_id", "positive_score"]).astype("int64")

    def best_negatives(others: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(others) and len(own):
            index = MultiIndex(*_stacked(others))
            targets = own.drop_duplicates("id").set_index("id")["positives"]
            for anchor, label, vector in zip(*_stacked(own)):
                scores = [(p["positive_id"], p["positive_score"]) for p in targets[anchor]]
                # The lowest and the highest whole score allowed.
                windows = [(-(-low_percent * s // 100), high_percent * s // 100) for _, s in scores]
                best = index.search(vector, lambda at: index.labels[at] != label, windows, negatives)
                for (positive, score), rows in zip(scores, best):
                    found += [(anchor, positive, score, row, negative) for negative, row in rows]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pd.DataFrame(found, columns=names).astype("int64")

    best_first = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    near = rows.cogroup(anchors.groupBy(*keys)).applyInPandas(best_positives, "id long, positive_id long, positive_score long")
    near = near.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= positives)
    chosen = materialize(near.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    # New names for the same columns tell the two sides of the second search apart.
    matched = anchors.join(chosen, "id").select("positives", *(F.col(c).alias(c) for c in anchors.columns)).groupBy(*keys)
    hard = rows.cogroup(matched).applyInPandas(
        best_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        hard.withColumn("rank", F.row_number().over(hardest))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding, in whole 256ths; every seventh counts under the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    # Spark's floor turns what is not finite into whole numbers, so such components stay as they are.
    scaled = F.transform(
        F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < 1e12, F.floor(x * 256).cast("double")).otherwise(x)
    )
    rows = embeddings.select(F.col("vec_id").alias("id"), label.alias("label"), scaled.alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)
