"""The note classifier learns a label that the notes reveal, scored on held-out rows."""

from __future__ import annotations

import random

from cohortforge.operators.model import note_label_model
from cohortforge.plans.gold import GOLD_SCHEMA


def test_classifier_separates_a_learnable_label(spark):
    # made-up notes for the test: the word "wheeze" appears exactly when J45 is a label
    rng = random.Random(7)
    words = "fever cough pain stable follow review normal mild chronic acute".split()
    rows = []
    for i in range(600):
        has = rng.random() < 0.3
        text = " ".join(rng.choice(words) for _ in range(12)) + (" wheeze" if has else "")
        split = "val" if i % 5 == 0 else "train"
        rows.append((f"e{i}", "p", 30, "v", "o", text, ["J45"] if has else ["Z00"], None, split))
    rows.append(("e600", "p", 30, "v", "o", "seen once", ["r.are"], None, "train"))
    gold = spark.createDataFrame(rows, GOLD_SCHEMA)
    metrics = {r["label"]: r for r in note_label_model(gold).collect()}
    assert set(metrics) == {"J45", "Z00", "RARE"}
    assert metrics["RARE"]["val_positives"] == 0 and metrics["RARE"]["auc"] is None
    assert metrics["J45"]["auc"] > 0.95
    assert metrics["J45"]["recall"] > 0.9 and metrics["J45"]["val_rows"] == 120


def test_empty_training_set_gives_no_rows(spark):
    assert note_label_model(spark.createDataFrame([], GOLD_SCHEMA)).collect() == []


def test_model_larger_than_the_driver(spark):
    # made-up notes for the test; 1000 labels with a weight for each of 2^20 token buckets would be 8 GB
    rows = [
        (f"e{i}", "p", 30, "v", "o", f"fever finding{i % 1000}", [f"A{i % 1000}"], None, "val" if i >= 2000 else "train")
        for i in range(3000)
    ]
    metrics = note_label_model(spark.createDataFrame(rows, GOLD_SCHEMA), num_features=1 << 20, smoothing=1e-6).collect()
    assert len(metrics) == 1000
    assert {(r["train_rows"], r["train_positives"], r["val_rows"], r["val_positives"]) for r in metrics} == {(2000, 2, 1000, 1)}
    # two words may share a bucket
    assert sum(r["recall"] for r in metrics) >= 996
