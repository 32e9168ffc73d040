"""A diagnosis-label classifier over cleaned notes: naive Bayes, trained and scored by Spark tasks.

One multinomial naive Bayes model covers every (normalised) diagnosis label of the train
split.  Fitting it is one aggregation of token counts per label; scoring gives each
held-out row a probability for every label.  The model is a table with a row per label.
It is sent to the tasks that score the notes and never comes to the driver, which sees
three counts only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions.codes import normalize_code

METRICS = (
    "label", "train_rows", "train_positives", "val_rows", "val_positives", "auc", "precision", "recall", "f1",
)
NO_LABEL = ""
# Probabilities are ranked in steps of a tenth of their natural logarithm, down to e^-70.
STEPS_PER_E, LOWEST_LOG = 10, -70
# A model's entry that holds the label's number of rows; all others count tokens.
ROWS = -1
# A frequent label's rows are counted by so many tasks.
SHARES = 16
# Each task scores about so many notes, some of them at a time.
NOTES_PER_TASK, NOTES_AT_ONCE = 20_000, 256
COUNTED = "split string, labels array<string>, buckets array<int>, counts array<double>"
STEPS = "label string, step int, n bigint, positives bigint, predicted bigint, hits bigint"


def _labelled(gold: DataFrame) -> DataFrame:
    labels = F.array_compact(F.transform(F.coalesce(F.col("icd10_labels"), F.array()), lambda c: normalize_code(c)))
    return gold.select("split", "clinical_note", F.array_distinct(labels).alias("labels"))


def _ratio(a, b):
    return F.when(b > 0, a / b)


def _as_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sparse vectors as two lists: token buckets and their counts."""
    for split, labels, features in (batch.columns for batch in batches):
        lists = [pc.struct_field(features, name) for name in ("indices", "values")]
        yield pa.RecordBatch.from_arrays([split, labels, *lists], ["split", "labels", "buckets", "counts"])


def _fit(train: DataFrame) -> DataFrame:
    """The model: for each label, how often each token bucket occurs in its notes."""
    # Rows without any label form a class of their own, which is not reported.
    classes = F.when(F.size("labels") == 0, F.array(F.lit(NO_LABEL))).otherwise(F.col("labels"))
    entries = F.arrays_zip(
        F.concat(F.array(F.lit(ROWS)), "buckets").alias("bucket"), F.concat(F.array(F.lit(1.0)), "counts").alias("count")
    )
    share = F.pmod(F.xxhash64("buckets"), F.lit(SHARES)).alias("share")
    examples = train.select(F.explode(classes).alias("label"), share, entries.alias("entries")).repartition("label", "share")
    counts = examples.select("label", "share", F.inline("entries")).groupBy("label", "share", "bucket").agg(F.sum("count").alias("count"))
    counts = counts.groupBy("label", "bucket").agg(F.sum("count").alias("count"))
    return counts.groupBy("label").agg(
        F.sum(F.when(F.col("bucket") == ROWS, F.col("count"))).cast("bigint").alias("train_positives"),
        F.collect_list(F.when(F.col("bucket") != ROWS, F.struct("bucket", "count"))).alias("entries"),
    ).select("label", "train_positives", F.col("entries.bucket").alias("buckets"), F.col("entries.count").alias("counts"))


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The values of a column of lists, and for each value the row that it is in."""
    column = lists.combine_chunks()
    return pc.list_parent_indices(column).to_numpy(zero_copy_only=False), pc.list_flatten(column)


def _scorer(num_features: int, smoothing: float, least: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores notes by the model, and counts them by label and step of probability."""
    bins = -LOWEST_LOG * STEPS_PER_E + 1

    def score(notes: pa.Table, model: pa.Table) -> pa.Table:
        names = model["label"].combine_chunks()
        row, bucket = _flat(notes["buckets"])
        used, column = np.unique(bucket.to_numpy(zero_copy_only=False), return_inverse=True)
        count = _flat(notes["counts"])[1].to_numpy(zero_copy_only=False)
        of_label, known = _flat(model["buckets"])
        known, seen = known.to_numpy(zero_copy_only=False), _flat(model["counts"])[1].to_numpy(zero_copy_only=False)
        weights = np.full((len(used), len(names)), np.log(smoothing))
        here = np.isin(known, used)
        weights[np.searchsorted(used, known[here]), of_label[here]] = np.log(seen[here] + smoothing)
        weights -= np.log(np.bincount(of_label, seen, len(names)) + smoothing * num_features)
        prior = np.log(model["train_positives"].to_numpy() + smoothing)

        carrier, label = _flat(notes["labels"])
        place = pc.fill_null(pc.index_in(label, names), -1).to_numpy(zero_copy_only=False)
        carrier, place = carrier[place >= 0], place[place >= 0]
        n, positives, predicted, hits = tallies = np.zeros((4, len(names) * bins), np.int64)
        first_cell = np.arange(len(names)) * bins
        for start in range(0, notes.num_rows, NOTES_AT_ONCE):
            size = min(NOTES_AT_ONCE, notes.num_rows - start)
            tokens = slice(*np.searchsorted(row, (start, start + size)))
            texts = np.zeros((size, len(used)))
            texts[row[tokens] - start, column[tokens]] = count[tokens]
            logs = texts @ weights + prior
            logs -= logs.max(axis=1, keepdims=True)
            logs -= np.log(np.exp(logs).sum(axis=1, keepdims=True))
            cells = np.maximum(np.floor(logs * STEPS_PER_E), LOWEST_LOG * STEPS_PER_E).astype(np.int64) + bins - 1 + first_cell
            likely = logs >= np.log(least)
            labels = slice(*np.searchsorted(carrier, (start, start + size)))
            carried = carrier[labels] - start, place[labels]
            n += np.bincount(cells.ravel(), minlength=len(n))
            np.add.at(predicted, cells[likely], 1)
            np.add.at(positives, cells[carried], 1)
            np.add.at(hits, cells[carried][likely[carried]], 1)
        filled = np.flatnonzero(n)
        found = [names.take(pa.array(filled // bins)), pa.array((filled % bins - bins + 1).astype(np.int32))]
        return pa.table([*found, *(pa.array(x[filled]) for x in tallies)], ["label", "step", "n", "positives", "predicted", "hits"])

    return score


def note_label_model(gold: DataFrame, num_features: int = 1 << 12, smoothing: float = 0.01) -> DataFrame:
    """Fit the classifier on the train split and report its quality on val.

    Returns one row per diagnosis label of the train split: row and positive
    counts of both splits, the area under the ROC curve on val, and precision,
    recall and F1.  A row is predicted to carry a label whose probability is at
    least half an even share among the labels of an average row.  Metrics are
    NULL where val leaves them undefined; without labels in train the result is
    empty.  ``smoothing`` is the count given to unseen tokens; a large one hides
    rare labels.

    Token counts and the model are checkpointed.  A task holds one weight for each
    label and each token bucket that its notes use.
    """
    tokens = RegexTokenizer(inputCol="clinical_note", outputCol="tokens", pattern=r"\W+", minTokenLength=2)
    counts = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    used = _labelled(gold.where(F.col("split").isin("train", "val")))
    vectors = PipelineModel([tokens, counts]).transform(used).select("split", "labels", "features")
    rows = vectors.mapInArrow(_as_lists, COUNTED).checkpoint()
    train, val = (rows.where(F.col("split") == s) for s in ("train", "val"))
    in_train = F.col("split") == "train"
    totals = rows.agg(
        F.count_if(in_train).alias("train"), F.count_if(~in_train).alias("val"),
        F.sum(F.when(in_train, F.greatest(F.size("labels"), F.lit(1)))).alias("examples"),
    ).first()
    model = _fit(train).checkpoint()
    least = 0.5 * totals["train"] / totals["examples"] if totals["train"] else 1.0

    tasks = totals["val"] // NOTES_PER_TASK + 1
    notes = val.select(F.pmod(F.monotonically_increasing_id(), F.lit(tasks)).cast("int").alias("task"), "labels", "buckets", "counts")
    sent = model.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), "*")
    steps = notes.groupBy("task").cogroup(sent.groupBy("task")).applyInArrow(_scorer(num_features, smoothing, least), STEPS)
    sums = [F.sum(c).alias(c) for c in ("n", "positives", "predicted", "hits")]
    steps = steps.groupBy("label", "step").agg(*sums)
    lower = Window.partitionBy("label").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    negatives = F.col("n") - F.col("positives")
    ranked = steps.withColumn("won", F.col("positives") * (F.coalesce(F.sum(negatives).over(lower), F.lit(0)) + negatives / 2))
    quality = ranked.groupBy("label").agg(*sums, F.sum("won").alias("won"))
    precision, recall = _ratio(F.col("hits"), F.col("predicted")), _ratio(F.col("hits"), F.col("positives"))
    metrics = quality.select(
        "label",
        F.col("n").alias("val_rows"),
        F.col("positives").alias("val_positives"),
        _ratio(F.col("won"), F.col("positives") * (F.col("n") - F.col("positives"))).alias("auc"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"),
    )
    return _report(model.select("label", "train_positives"), metrics, totals["train"])


def _report(per_label: DataFrame, metrics: DataFrame, train_rows: int) -> DataFrame:
    found = per_label.where(F.col("label") != NO_LABEL).withColumn("train_rows", F.lit(train_rows).cast("bigint"))
    counted = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("val_rows", "val_positives")}
    shares = {c: F.col(c).cast("double") for c in ("auc", "precision", "recall", "f1")}
    return found.join(metrics, "label", "left").withColumns(counted | shares).select(*METRICS)
