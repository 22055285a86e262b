"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_keeps_rows_under_their_columns(spark, tmp_path):
    """The texts and the offensive word are made up."""
    rng = random.Random(2)
    words = lambda n: " ".join(f"w{rng.randint(0, 5_000)}" for _ in range(n))
    near = words(200)
    texts = [words(30) for _ in range(150)] + [near, near + " end", None, ""]
    toxic = [i % 5 == 1 and i < 150 for i in range(len(texts))]
    texts = [f"{t} vlumf" if bad else t for t, bad in zip(texts, toxic)]
    # doc_id is not the first column, and one column is named like a result of the stages.
    docs = spark.createDataFrame(
        [(t, "en", i, ("a", "b", None)[i % 3], len(t or ""), "mine") for i, t in enumerate(texts)],
        "text string, lang string, doc_id long, source string, n_chars long, kept string",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        if name != "sentence pieces":
            assert docs.columns == ["text", "lang", "doc_id", "source", "n_chars", "kept"]
        assert docs.where("kept <> 'mine'").count() == 0
    clean = {i for i, bad in enumerate(toxic) if not bad} - {151}
    assert {r["doc_id"] for r in docs.collect()} == clean
    assert docs.where("not round_trip").count() == 0
