"""Merkle manifest of a dataset: proves row by row that a copy is unchanged.

Every row is hashed into a leaf. The leaves of a source form a tree in which every three consecutive
nodes have one parent, the hash of the three; the trees of all sources form one more tree above them.
The tree is persistent: a changed row makes a new version, which copies only the nodes between its leaf
and the root and shares all others.

Trees are built in aligned blocks of ``BLOCK_LEAVES`` leaves. Each block yields its top node, the tops are
the leaves of the next layer, and so on up to the root. Downwards, each block hands the siblings above
its top to its leaves, so that every row continues its own version up to the root by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.ordering import numbered, tagged
from stocklens.session import materialize

FAN_OUT = 3
BLOCK_LEVELS = 6
BLOCK_LEAVES = FAN_OUT**BLOCK_LEVELS
ROW_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values: each as its length in UTF-8 bytes, a colon and itself, or ``-`` if null."""
    parts = []
    for value in values:
        written = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(written).cast("string"), F.lit(":"), written), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _joined(nodes: Column, first: Column, count: Column) -> Column:
    """``count`` digests from the zero-based place ``first`` on, in a row."""
    return F.array_join(F.slice(nodes, first + 1, count), "")


def _parents(nodes: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(FAN_OUT))
    return F.transform(starts, lambda first: F.sha2(_joined(nodes, first, F.lit(FAN_OUT)), 256))


def _blocks(entries: DataFrame) -> DataFrame:
    """One row per block of a layer: tree, size, block, its entries in order, and the nodes of each level.

    A tree of one block ends where one node is left; in a larger one, every block goes up all levels.
    """
    blocks = entries.groupBy("tree", "size", F.expr(f"at div {BLOCK_LEAVES}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("entries")
    )
    blocks = blocks.withColumn("alone", F.col("size") <= BLOCK_LEAVES).withColumn("nodes0", F.col("entries.digest"))
    for level in range(BLOCK_LEVELS):
        below = F.col(f"nodes{level}")
        ended = F.col("alone") & (F.size(below) <= 1)
        blocks = blocks.withColumn(f"nodes{level + 1}", F.when(~ended, _parents(below)).otherwise(below))
    return blocks


def _siblings(at: Column) -> Column:
    """For each level of the own block, the other nodes of an entry's run: those before and after it."""
    steps = []
    for level in range(BLOCK_LEVELS):
        nodes = F.col(f"nodes{level}")
        place = F.floor(at % BLOCK_LEAVES / FAN_OUT**level).cast("int")
        in_run = place % FAN_OUT
        step = F.struct(
            _joined(nodes, place - in_run, in_run).alias("before"),
            _joined(nodes, place + 1, FAN_OUT - 1 - in_run).alias("after"),
        )
        steps.append(F.when(~F.col("alone") | (F.size(nodes) > 1), step))
    return F.array_compact(F.array(*steps))


def build_trees(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trees over ``entries``: (tree, top) for each, and (tree, row, path) for each entry.

    ``entries`` has tree (may be null), size (of the tree), at (the entry's place in it), digest and row.
    ``path`` lists, level by level up to the top, the digests before and after the entry's own node in
    its run.
    """
    blocks = materialize(_blocks(entries))
    ends = blocks.select("tree", "size", "block", "alone", F.element_at(f"nodes{BLOCK_LEVELS}", 1).alias("digest"))
    tops = ends.where("alone").select("tree", F.col("digest").alias("top"))
    above = ends.where("alone").select(F.col("tree").alias("of"), F.col("block").alias("part"), _no_path().alias("above"))
    higher = ends.where("not alone")
    if not higher.isEmpty():
        layer = higher.select(
            "tree",
            F.ceil(F.col("size") / BLOCK_LEAVES).alias("size"),
            F.col("block").alias("at"),
            "digest",
            F.struct("block").alias("row"),
        )
        higher_tops, higher_paths = build_trees(layer)
        tops = tops.union(higher_tops)
        above = above.union(higher_paths.select("tree", "row.block", "path"))
    own = F.transform("entries", lambda e: F.struct(e["row"].alias("row"), _siblings(e["at"]).alias("own")))
    placed = blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
    paths = placed.select("tree", "above", F.explode(own).alias("e"))
    return tops, paths.select("tree", "e.row", F.concat("e.own", "above").alias("path"))


def _no_path() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def new_version(leaf: Column | str, path: Column | str) -> Column:
    """The nodes that a changed leaf copies, from the leaf itself up to the new root."""

    def copied(nodes: Column, step: Column) -> Column:
        parent = F.sha2(F.concat(step["before"], F.element_at(nodes, -1), step["after"]), 256)
        return F.concat(nodes, F.array(parent))

    return F.aggregate(path, F.array(leaf), copied)


def merkle_manifest(leaves: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Adds subroot, root and path to ``leaves``, whose column ``leaf`` is a digest of each row.

    Rows form one tree per value of ``tree`` (null is a value), in ascending order of ``order`` (null
    first) and then of their digests. The trees follow each other in the order of the UTF-8 bytes of
    their names. ``path`` has the siblings from the leaf to the root; equal rows each have a leaf. An
    empty table stays empty. Columns named subroot, root or path are replaced.
    """
    given = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = tagged(
        leaves.select(
            F.col(tree).alias("tree"), F.col(order).alias("by"), F.col(leaf).alias("digest"), F.struct(*given).alias("row")
        )
    )
    tops, paths = build_trees(numbered(rows, ["tree"], ["by", "digest", "tag"], "at", "size"))
    subroots = materialize(tops.select(F.col("tree").alias("name"), F.col("top").alias("digest")))
    layer = numbered(subroots, [], ["name"], "at", "size").select(
        F.lit("").alias("tree"), "size", "at", "digest", F.struct("name", "digest").alias("row")
    )
    roots, above = build_trees(layer)
    above = above.join(roots.select("tree", F.col("top").alias("root")), "tree").select(
        F.col("row.name").alias("name"), F.col("row.digest").alias("subroot"), "root", F.col("path").alias("above")
    )
    found = paths.join(above, F.col("tree").eqNullSafe(F.col("name")))
    return found.select("row.*", "subroot", "root", F.concat("path", "above").alias("path"))


def document_manifest(docs: DataFrame) -> DataFrame:
    """Per document: its leaf, the roots over it, a digest of its proof, and whether a received copy is intact.

    The received copy of every document whose doc_id has an even CRC-32 lacks its line breaks. Its leaf is
    recomputed and continued to the root along the original siblings: ``folded_root`` is the root of
    that version of the tree, and ``verified`` tells whether it is the original one. Null and empty
    texts have leaves of their own; a null doc_id counts as untouched.
    """
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id",
        "source",
        leaf_digest(*ROW_COLUMNS).alias("leaf"),
        leaf_digest(*ROW_COLUMNS[:-1], received).alias("received"),
    )
    siblings = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    folded = F.element_at(new_version("received", "path"), -1)
    return (
        merkle_manifest(leaves, "source", "doc_id")
        .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), folded.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
