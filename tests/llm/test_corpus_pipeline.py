"""Every stage of the corpus pipeline on planted cases, odd rows and columns with unlucky names."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from souk.llm.storage import new_folder

WORDS = [f"w{k}" for k in range(5000)]
EXTRA = ["_id", "_key", "_cuts", "doc", "hit", "cuts", "left", "rows", "kept"]


def passage(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def folder(spark):
    """A made-up corpus: one toxic word, near copies, a shared passage and a benchmark item."""
    rows = [(k, f"{passage(k, 120)} {'zorgling' if k % 4 == 0 and k < 200 else 'plain'} {passage(k + 9999, 60)}") for k in range(240)]
    rows += [(300, passage(100_001, 200)), (301, passage(100_001, 200) + " more"), (302, passage(100_001, 200))]
    rows += [(k, f"{passage(k, 50)} {passage(100_002, 60)} {passage(k + 50, 50)}") for k in (310, 311)]
    rows += [(k, f"{passage(k, 50)} {passage(100_004, 60)} {passage(k + 50, 50)} {passage(100_005, 60)}") for k in (312, 313)]
    rows += [(320, f"{passage(320, 30)} {passage(100_003, 25)} {passage(321, 30)}"), (330, None), (331, ""), (332, "w " * 60_000), (333, passage(333, 9)), (333, passage(333, 9)), (None, passage(334, 30))]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    path = new_folder(spark, "corpus")
    docs.withColumns({c: F.lit(c) for c in EXTRA}).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, int(k % 4 == 0)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", passage(100_003, 25))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_do_their_work_and_keep_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before, after = docs.columns, docs, []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, before, folder), name)
        after.append(docs.collect())
        if name != "packing":
            assert docs.columns == columns
            assert all(r[c] == c for r in after[-1] for c in EXTRA)
        before = docs
    toxic, near, cut, leaks, packed = after
    clean = {k for k in range(240) if k % 4 or k >= 200} | {300, 301, 302, 310, 311, 312, 313, 320, 330, 331, 332, 333, None}
    assert {r.doc_id for r in toxic} == clean
    assert {r.doc_id for r in near} == clean - {301, 302}
    assert [r.doc_id for r in near].count(333) == 1
    texts = {r.doc_id: r for r in cut}
    assert texts[311].n_chars == len(texts[311].text) < len(texts[310].text) - 100
    assert len(texts[313].text) < len(texts[312].text) - 300
    assert all(texts[r.doc_id].text == r.text for r in near if r.doc_id not in (311, 313))
    assert {r.doc_id for r in leaks} == {r.doc_id for r in cut} - {320}
    assert {r.doc_id for r in packed} == {r.doc_id for r in leaks}


def test_empty_corpus(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.count() == 0
