"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects a vector to three times eight random dimensions and looks for the nearest points
of the E8 lattice. That lattice is the union of two shifted copies of a simpler one; the nearest point
of either copy is taken as a cell, so that a vector near a border is also found in the neighbouring
cell. Vectors that share a cell are candidates and form clusters, whose members are then compared by
exact cosine, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklens.llm.clusters import connected_components, in_blocks
from stocklens.session import materialize

TABLES = 80
DEPTH = 3
SCALE = 0.55
PROJECTION_SEED = 808
BLOCK_MEMBERS = 2_000
MEMBERS_PER_TASK = 5_000


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def lattice_cells(vectors: np.ndarray) -> np.ndarray:
    """Hashes of the two cells of each unit vector in each table."""
    rng = np.random.default_rng(PROJECTION_SEED)
    weights = rng.integers(1, 1 << 62, 8 * DEPTH, dtype=np.int64)
    cells = np.empty((len(vectors), 2 * TABLES), np.int64)
    for table in range(TABLES):
        projected = vectors @ (rng.standard_normal((vectors.shape[1], 8 * DEPTH)) * SCALE)
        for copy in (0, 1):
            points = [_nearest_even(x - copy / 2) for x in np.split(projected, DEPTH, axis=1)]
            doubled = np.concatenate(points, axis=1).astype(np.int64) * 2 + copy
            cells[:, 2 * table + copy] = (doubled * weights).sum(axis=1) * (2 * TABLES) + 2 * table + copy
    return cells


@F.pandas_udf(T.ArrayType(T.LongType()))
def cells_column(embeddings: pd.Series) -> pd.Series:
    """Cells of each embedding; none for one that has no direction."""
    found = pd.Series([None] * len(embeddings), dtype=object)
    units = [_unit(e) for e in embeddings]
    by_size = pd.Series([-1 if u is None else len(u) for u in units])
    for size, at in by_size.groupby(by_size).groups.items():
        if size > 0:
            for i, cells in zip(at, lattice_cells(np.stack([units[i] for i in at]))):
                found[i] = cells
    return found


def _unit(embedding) -> np.ndarray | None:
    """The vector at length one in double precision; None if it is null, zero or not all finite."""
    if embedding is None:
        return None
    vector = np.array(embedding, float)
    largest = np.abs(vector).max(initial=0)
    if not np.isfinite(largest) or largest == 0:
        return None
    vector = vector / largest
    return vector / np.linalg.norm(vector)


def near_embeddings(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): n_links, component_id and kept.

    Vectors of equal label are linked if their cosine is at least ``least_cosine``. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest vec_id reached over links, and
    ``kept`` tells whether it is the vector's own. Rows without a vec_id or label, and vectors that
    are null, zero, or hold null or non-finite components, are linked with nothing. Equal vectors are
    represented by one of them.
    """

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby("block"):
            ids, copies, parts = (block[c].to_numpy() for c in ("id", "copies", "part"))
            units = [_unit(e) for e in block["embedding"]]
            sizes = np.array([len(u) for u in units])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                stacked = np.stack([units[i] for i in at])
                near = stacked @ stacked.T >= least_cosine
                if len(np.unique(parts)) > 1:
                    near &= parts[at][:, None] != parts[at][None]
                np.fill_diagonal(near, False)
                links = near @ copies[at]
                first = np.where(near.any(axis=1), near.argmax(axis=1), np.arange(len(at)))
                found += zip(ids[at].tolist(), ids[at][first].tolist(), links.tolist())
                found += [(ids[at[i]], ids[at[j]], 0) for i, j in _joining(near, first)]
        return pd.DataFrame(found, columns=["a", "b", "n"]).astype("int64")

    usable = vectors.where("vec_id is not null and label is not null")
    distinct = materialize(
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("cells", cells_column("embedding"))
    )
    cells = distinct.select("id", "label", F.explode("cells").alias("cell"))
    shared = cells.groupBy("label", "cell").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b < most")
    candidates = cells.join(shared, ["label", "cell"]).select(F.col("id").alias("a"), "b")
    clusters = materialize(connected_components(candidates).withColumnRenamed("component", "cluster"))
    tasks = 4 * (1 + clusters.count() // MEMBERS_PER_TASK)
    blocks = in_blocks(distinct.drop("cells", "label").join(clusters, "id"), BLOCK_MEMBERS, tasks)
    links = materialize(blocks.groupBy("task").applyInPandas(compared, "a long, b long, n long"))
    components = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    found = distinct.join(counts, "id", "left").join(components, "id", "left")
    linkable = F.col("cells").isNotNull()
    found = found.select(
        "label",
        "embedding",
        F.when(linkable, F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(linkable, F.coalesce("component", "id")).alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return vectors.join(found, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _joining(near: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what ``near`` joins beyond each row's first link, at most one per row."""
    group = np.arange(len(near))
    while True:  # hand the smallest group number on until nothing changes
        lowest = np.minimum(group, np.where(near, group[None], len(near)).min(axis=1, initial=len(near)))
        if (lowest == group).all():
            return [(i, int(g)) for i, g in enumerate(group.tolist()) if g != i and first[i] != g]
        group = lowest
