"""The dataset manifest, shards and hard negatives against brute force on made-up tables, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocklens.llm import manifest, negatives, ordering, sharding

# Several column names clash with those the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tag string, size string, path string, tree int"


def made_up_documents() -> list[tuple]:
    rng = random.Random(12)
    rows = []
    for i in range(230):
        source = rng.choice(["hot", "hot", "hot", "é", "web", None, f"s{i % 9}"])
        text = rng.choice([None, "", "a\nb", f"line {i}\n\nmore", "ü\n", "plain"])
        rows.append((i * 3 - 40, text, rng.choice(["en", None]), source, rng.choice([None, i]), "t", "s", "p", 1))
    return [*rows, rows[5], (None, "no id", None, "web", None, "t", "s", "p", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(6)


@pytest.fixture
def many_partitions(spark):
    """Keeps shuffle partitions apart, so that only rows with equal keys meet."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple, text: str | None) -> str:
    values = [row[0], row[3], row[2], row[4], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def siblings_and_root(leaves: list[str]) -> tuple[list[list[tuple[str, str]]], str]:
    """For each leaf the digests before and after its node on each level; and the root."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            start = place // 3 * 3
            path.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 3])))
        at = [place // 3 for place in at]
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return paths, nodes[0]


def expected_manifest(rows: list[tuple]) -> list[tuple]:
    trees = collections.defaultdict(list)
    for row in rows:
        trees[row[3]].append((row[0] is not None, row[0] or 0, leaf_of(row, row[1]), row))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {name: siblings_and_root([leaf for *_, leaf, _ in sorted(trees[name], key=lambda r: r[:3])]) for name in names}
    above, root = siblings_and_root([built[name][1] for name in names])
    expected = []
    for name, upper in zip(names, above):
        paths, subroot = built[name]
        for (*_, leaf, row), own in zip(sorted(trees[name], key=lambda r: r[:3]), paths):
            text = row[1]
            if text is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf_of(row, text)
            for before, after in own + upper:
                folded = sha(before + folded + after)
            proof = sha("".join(before + after for before, after in own + upper))
            expected.append((row[0], leaf, subroot, root, proof, folded, folded == root))
    return sorted(expected, key=str)


@pytest.mark.parametrize("levels", [6, 1, 2])
def test_manifest_equals_one_tree_built_at_once(docs, monkeypatch, many_partitions, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", 3**levels)
    found = [tuple(r) for r in manifest.document_manifest(docs).collect()]
    assert sorted(found, key=str) == expected_manifest(made_up_documents())


@pytest.mark.parametrize("count", [1, 2])
def test_manifest_of_few_rows(spark, count):
    rows = made_up_documents()[:count]
    found = [tuple(r) for r in manifest.document_manifest(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == expected_manifest(rows)


def test_a_version_copies_only_the_nodes_above_its_leaf(docs):
    leaves = docs.select("*", manifest.leaf_digest("doc_id", "text").alias("leaf"))
    built = manifest.merkle_manifest(leaves, "source", "doc_id")
    assert set(docs.columns) <= set(built.columns)
    for row in built.select("leaf", "root", "path", manifest.new_version("leaf", "path").alias("same")).collect():
        assert row["same"][0] == row["leaf"] and row["same"][-1] == row["root"]
        assert len(row["same"]) == len(row["path"]) + 1


def test_shards_hold_the_mixture(docs, many_partitions):
    rows = made_up_documents()
    found = sharding.interleaved_shards(docs, "source", "doc_id", 7).collect()
    assert collections.Counter((r["doc_id"], r["text"]) for r in found) == collections.Counter(r[:2] for r in rows)
    shards = collections.defaultdict(list)
    for r in found:
        shards[r["shard"]].append(r)
    counts = [len(shards[s]) for s in range(7)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in shards.values())
    sources = collections.Counter(r[3] for r in rows)
    for part in shards.values():
        held = collections.Counter(r["source"] for r in part)
        assert all(abs(held[s] - n / 7) < 2 for s, n in sources.items())
    again = sharding.interleaved_shards(docs.repartition(3), "source", "doc_id", 7).where("doc_id <> -25").collect()
    assert {(r["doc_id"], r["shard"]) for r in again} <= {(r["doc_id"], r["shard"]) for r in found}


def test_document_shards_report_sizes(docs):
    texts = {r[0]: r[1] or "" for r in made_up_documents()}
    for r in sharding.document_shards(docs).collect():
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "rows", None)
        assert 0 <= r["shard"] < 16


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.document_manifest(none).count() == 0
    assert sharding.document_shards(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.embedding_negatives(vectors).count() == 0


def test_positions_within_groups(spark):
    rows = spark.range(1_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 13).alias("v"))
    placed = ordering.numbered(ordering.tagged(rows), ["g"], ["v", "tag"], "at", "total").collect()
    for g in range(3):
        own = sorted((r["at"], r["v"]) for r in placed if r["g"] == g)
        assert [at for at, _ in own] == list(range(len(own))) and [v for _, v in own] == sorted(v for _, v in own)
        assert {r["total"] for r in placed if r["g"] == g} == {len(own)}


def expected_negatives(rows: list[tuple]) -> list[tuple]:
    usable = {}
    for vec_id, vector, label in rows:
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector):
            label = (label + 1) % 10 if vec_id % 7 == 0 else label
            usable[vec_id] = (label, [int(np.floor(256.0 * float(np.float32(x)))) for x in vector])
    found = []
    for anchor, (label, own) in usable.items():
        if anchor % 100:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(own, v)), i, other)
            for i, (other, v) in usable.items()
            if i != anchor and len(v) == len(own)
        )
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, i) for n, i, other in scored if other != label and -80 * positive <= -100 * n <= -100 * positive]
            found += [(anchor, positive_id, rank, i, -positive, -n) for rank, (n, i) in enumerate(near[:5], 1)]
    return sorted(found)


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(21)
    centres = rng.standard_normal((6, 12))
    rows = []
    for i in range(900):
        vector = centres[i % 6] + 0.4 * rng.standard_normal(12)
        rows.append((i * 5, (vector / np.linalg.norm(vector)).tolist(), int(i % 6 if i % 4 else i % 5)))
    same = rows[40][1]
    rows += [(10_000 + i, same, i % 3) for i in range(60)]
    odd = [(20_000, None, 1), (20_001, [float("nan")] * 12, 1), (20_002, [None] * 12, 1), (20_003, same, None)]
    return rows + odd + [(20_100, [], 1), (20_200, [0.0] * 12, 2), (20_300, [1.0, 2.0], 1), (20_301, [1.0, 2.0], 1), (20_303, [1.0, 1.9], 2)]


def test_hard_negatives_equal_all_scores(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    table = spark.createDataFrame(made_up_vectors(), "vec_id long, embedding array<float>, label int").repartition(4)
    found = sorted(tuple(r) for r in negatives.embedding_negatives(table).collect())
    expected = expected_negatives(made_up_vectors())
    assert len(expected) > 100 and found == expected


def test_cells_are_visited_by_falling_bounds():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.standard_normal((500, 8)))
    index = negatives.MultiIndex(np.arange(500), np.zeros(500, int), vectors)
    visited = list(index.cells(vectors[3]))
    assert [b for b, *_ in visited] == sorted((b for b, *_ in visited), reverse=True)
    assert sum(end - start for _, start, end in visited) == 500
    assert all((index.vectors[start:end] @ vectors[3] <= bound).all() for bound, start, end in visited)
