"""Each stage of the corpus pipeline leaves other columns alone and defines odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

NAMES = "score double, kept string, n_replaced int, _key int, key long, others string, document string"


@pytest.fixture(scope="module")
def root(spark) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    rng = random.Random(2)
    item = " ".join("".join(rng.choices("etaoin", k=6)) for _ in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_user_columns(spark, root):
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshr", k=5)) for _ in range(300)]
    item = spark.read.parquet(f"{root}/benchmark.parquet").first().text
    make = lambda: " ".join(rng.choices(words, k=80))
    texts = [make() for _ in range(20)]
    texts += [texts[0], f"{make()} {item} {make()}", f"{make()} write to anna@mail.example.org {make()}", "too short", "", None]
    own = (77.0, "mine", 5, 6, 7, "o", "d")
    rows = [(i, text, f"s{i % 2}", *own) for i, text in enumerate(texts)] + [(3, texts[3], "s1", *own), (None, texts[4], "s0", *own)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {NAMES}")
    gone = {"quality rules": {23, 24, 25}, "near duplicates": {20}, "benchmark decontamination": {21}, "personal data": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.collect()
        docs = stage(spark, docs, root).checkpoint()
        after = docs.collect()
        assert docs.columns[:3] == ["doc_id", "text", "source"] and {tuple(r)[3:] for r in after} == {own}, name
        assert {r.doc_id for r in before} - {r.doc_id for r in after} == gone[name], name
        assert len(after) == len(before) - len(gone[name]) - (name == "near duplicates"), name
        assert stage(spark, docs.limit(0), root).count() == 0
    assert "anna@mail.example.org" not in docs.where("doc_id = 22").first().text
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert mixed.count() > 0
