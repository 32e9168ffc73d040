"""The languages of a text, as a mixture inferred from byte n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortforge.llm.counts import BUCKETS, class_counts
from cohortforge.llm.words import Texts, sliced

UNKNOWN = "und"
SMOOTHING = 0.5
STEPS = 10
# Letters in lower case; 0 for every ASCII byte that is none. Bytes of other scripts stay.
_LETTER = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(256)], dtype=np.uint32)
RESULT = "lang_pred string, score double, languages array<string>, shares array<double>"


class Grams(Texts):
    """Runs of letters, and the bucket of the 4 bytes that end at each of their letters."""

    def __init__(self, column: pa.Array):
        super().__init__(column)
        code = _LETTER[self.data]
        gram = code.copy()
        for back in (1, 2, 3):
            gram[back:] |= code[:-back] << np.uint32(8 * back)
        self.bucket = ((gram * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], code > 0)).astype(np.int8)))
        self.start, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.offset)


def _count(batches: Iterable[pa.RecordBatch], found: dict[str, np.ndarray]) -> None:
    for batch in sliced(batches):
        names = batch.column("lang").dictionary_encode()
        grams = Grams(batch.column("text"))
        letters = _LETTER[grams.data] > 0
        owner = np.repeat(names.indices.to_numpy(), np.diff(grams.offset))
        for i, name in enumerate(names.dictionary.to_pylist()):
            found[name] = found.get(name, 0) + np.bincount(grams.bucket[letters & (owner == i)], minlength=BUCKETS)


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """(names, log-probabilities of the n-gram buckets) of each language in the column
    ``lang`` of some texts. Rows without a language or text are left out."""
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).filter("text is not null and lang is not null")
    counts = class_counts(rows, _count)
    names = sorted(counts)
    table = np.array([counts[n] for n in names], dtype=np.float64).reshape(len(names), BUCKETS) + SMOOTHING
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixture(likelihood: np.ndarray, edges: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of each text's language shares over its words' likelihoods.
    Returns the shares and each text's log-likelihood under them."""
    count = np.diff(edges)
    for _ in range(steps):
        joint = likelihood * np.repeat(shares, count, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, edges[:-1], axis=0) / count[:, None]
    fit = np.log((likelihood * np.repeat(shares, count, axis=0)).sum(axis=1))
    return shares, np.add.reduceat(fit.astype(np.float64), edges[:-1])


def _chosen(likelihood: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Language shares of each text, zero outside the set with the best penalised likelihood."""
    texts, languages = len(edges) - 1, likelihood.shape[1]
    full, _ = _mixture(likelihood, edges, np.full((texts, languages), 1 / languages, np.float32), STEPS)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, value = np.zeros_like(full), np.full(texts, -np.inf)
    for size in range(1, languages + 1):
        start = np.where(rank < size, full + np.float32(1e-3), 0).astype(np.float32)
        shares, fit = _mixture(likelihood, edges, start / start.sum(axis=1, keepdims=True), STEPS // 2 if size > 1 else 0)
        fit = fit - size * np.log(np.diff(edges) + 1)
        better = fit > value
        best[better], value[better] = shares[better], fit[better]
    return best


def _between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    upto = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return upto[end] - upto[start]


def _predicted(column: pa.Array, has_letter: np.ndarray, names: list[str], table: np.ndarray) -> list[pa.Array]:
    grams = Grams(column)
    n = len(grams)
    shares = np.zeros((n, len(names)), np.float32)
    known = np.flatnonzero((np.diff(grams.first) > 0) & has_letter)
    if len(known) and len(names):
        fit = np.stack([_between(row[grams.bucket], grams.start, grams.end) for row in table], axis=1)
        likelihood = np.exp(np.maximum(fit - fit.max(axis=1, keepdims=True), -60)).astype(np.float32)
        shares[known] = _chosen(likelihood, np.append(grams.first[known], grams.first[-1]))
    order = np.argsort(-shares, axis=1, kind="stable")
    picked = [[(names[j], float(s[j])) for j in o if s[j] > 0] for s, o in zip(shares, order, strict=True)]
    top = [x[0] if x else (UNKNOWN, 0.0) for x in picked]
    return [
        pa.array([t[0] for t in top], pa.string()),
        pa.array([min(1.0, t[1]) for t in top], pa.float64()),
        pa.array([[a for a, _ in x] for x in picked], pa.list_(pa.string())),
        pa.array([[b for _, b in x] for x in picked], pa.list_(pa.float64())),
    ]


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Find the languages each text mixes, and the main one.

    A word's likelihood under a language is the product over its 4-byte n-grams. The
    shares that languages have in a text's words are estimated by expectation-
    maximisation; of the sets of its likeliest languages, from one to all that the model
    knows, the one with the best likelihood after a penalty for its size is kept.

    Only ``text`` is read. Returns the columns of ``docs`` and ``lang_pred`` (the language
    with the largest share; the first by name on a tie), ``score`` (its share),
    ``languages`` and ``shares``; columns of ``docs`` with these names are replaced. A text
    that is null or has no letter gets ``und``, score 0 and empty lists, and so does every
    text if the model knows no language. An empty table gives an empty result.
    """
    names, table = model
    added = [x.split()[0] for x in RESULT.split(", ")]
    kept = docs.drop(*added, "_has_letter")
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(RESULT).fields])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            has_letter = batch.column("_has_letter").to_numpy(zero_copy_only=False)
            found = _predicted(batch.column("text"), has_letter, names, table)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], *added])

    return kept.withColumn("_has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(predict, schema)
