"""Quality rules: counts of each text, and how much it reads like a trusted corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortforge.llm.counts import BUCKETS, class_counts
from cohortforge.llm.words import Words, again, byte_codes, covered, mix, prefix_sums, sliced, span_hashes, twice

RAW, TARGET, TOXIC, CLEAN = "raw", "target", "toxic", "clean"
SMOOTHING = 5.0
LEAST_SCORE = -0.2
MOST_TRUSTED = 100_000
# A feature is toxic if toxic texts have it over e^2.5 times as often as clean ones. Held-out
# labelled texts part best where toxic features come twice and are over 0.5% of the words.
TOXIC_RATIO, LEAST_TOXIC, MOST_TOXIC_SHARE = 2.5, 2, 0.005
LEAST_WORDS, MOST_REPEATED_PERCENT, REPEAT_WINDOW = 20, 30, 8
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
RESULT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, score double"


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of the single words and word pairs of some texts."""
    owner = words.text_of_word()
    at, pairs = words.windows(2)
    buckets = np.concatenate((words.hash, pairs)) >> np.uint64(64 - 16)
    return np.concatenate((owner, owner[at])), buckets.astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch], found: dict[str, np.ndarray]) -> None:
    for batch in sliced(batches):
        text, bucket = _features(Words(batch.column("text")))
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False)[text]
        for name, chosen in ((RAW, bucket), (TARGET, bucket[trusted])):
            found[name] = found.get(name, 0) + np.bincount(chosen, minlength=BUCKETS)
        toxic = batch.column("toxic").fill_null(-1).to_numpy()
        labelled = toxic[text] >= 0
        # Each labelled text counts once for a feature, so one text can't make it toxic.
        once = np.unique(text[labelled] * BUCKETS + bucket[labelled])
        for name, value in ((TOXIC, 1), (CLEAN, 0)):
            found[name] = found.get(name, 0) + np.bincount(once[toxic[once // BUCKETS] == value] % BUCKETS, minlength=BUCKETS)


def _log_ratio(part: np.ndarray, whole: np.ndarray, smoothing: float) -> np.ndarray:
    """Per bucket, the log of its count in a part over the count that its share in the
    whole lets expect. Both are smoothed, so rare features tell little."""
    expected = part.sum() * whole / max(whole.sum(), 1)
    return np.log((part + smoothing) / (expected + smoothing))


def log_ratios(docs: DataFrame, trusted: DataFrame, toxicity: DataFrame | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Per bucket, how much more the trusted documents have of it than all documents, and
    whether it marks toxic documents."""

    def drawn(ids: DataFrame) -> DataFrame:
        return ids.orderBy(F.xxhash64("id"), "id").limit(MOST_TRUSTED)

    ids = drawn(trusted.select(F.col("doc_id").alias("id")).filter("id is not null").distinct()).select("id", F.lit(True).alias("trusted"), F.lit(None).cast("int").alias("toxic"))
    if toxicity is not None:
        labels = toxicity.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).filter("id is not null and toxic is not null")
        labels = labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
        for value in (0, 1):
            ids = ids.union(drawn(labels.filter(F.col("toxic") == value)).select("id", F.lit(False), "toxic"))
    ids = F.broadcast(ids.groupBy("id").agg(F.max("trusted").alias("trusted"), F.max("toxic").alias("toxic")))
    marked = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("id"), "left")
    counts = class_counts(marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"), "toxic"), _count)
    raw, target, toxic, clean = (counts.get(name, np.zeros(BUCKETS)) for name in (RAW, TARGET, TOXIC, CLEAN))
    return _log_ratio(target, raw, SMOOTHING), _log_ratio(toxic, clean, 1.0) > TOXIC_RATIO if clean.any() else np.zeros(BUCKETS, bool)


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of values between consecutive edges."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[edges])


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    ends = np.flatnonzero(words.data == 0x0A)
    ends = np.sort(np.concatenate((ends, words.offset[1:] - 1)))
    owner = np.searchsorted(words.offset, ends, side="right") - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(ends)]
    full = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends, owner = starts[full], ends[full], owner[full]
    keys = mix(span_hashes(prefix_sums(byte_codes(words.data)), starts, ends) + owner.astype(np.uint64))
    return np.bincount(owner[again(keys)], minlength=len(words))


def _measures(column: pa.Array, ratios: np.ndarray, toxic: np.ndarray, least_score: float) -> dict[str, np.ndarray]:
    words = Words(column)
    characters = (words.data & 0xC0) != 0x80
    upto = np.concatenate(([0], np.cumsum(characters)))
    word_chars = _sums(upto[words.end] - upto[words.start], words.first)
    at, windows = words.windows(REPEAT_WINDOW)
    owner = words.text_of_word()
    repeated = covered(at[twice(mix(windows + owner[at].astype(np.uint64)))], REPEAT_WINDOW, len(owner))
    n_repeat = _sums(repeated, words.first)
    text, bucket = _features(words)
    total = np.bincount(text, weights=ratios[bucket], minlength=len(words))
    score = total / np.maximum(np.bincount(text, minlength=len(words)), 1)
    n_toxic = np.bincount(text[toxic[bucket]], minlength=len(words))
    harmful = (n_toxic >= LEAST_TOXIC) & (n_toxic > MOST_TOXIC_SHARE * words.count)
    failed = (words.count < LEAST_WORDS) | (100 * n_repeat > MOST_REPEATED_PERCENT * words.count)
    return {
        "n_words": words.count,
        "word_chars": word_chars,
        "n_symbols": _sums(_SYMBOL[words.data], words.offset),
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": ~failed & ~harmful & (score >= least_score),
        "score": score,
    }


def score_quality(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE, toxicity: DataFrame | None = None) -> DataFrame:
    """Measure every document and decide whether it stays.

    ``trusted`` names good documents by ``doc_id``; up to ``MOST_TRUSTED`` of them, drawn
    by a hash of their id, form the trusted corpus. Single words and word pairs of all
    documents and of the trusted ones are counted in 65,536 hash buckets. A document's
    ``score`` is the mean log-likelihood ratio of its features between the two; it is
    ``kept`` with a score of ``least_score`` or more, unless it has fewer than 20 words
    or over 30% of its words lie in 8-word windows found twice (``base_failed``).

    ``toxicity`` labels some documents by ``doc_id`` with ``toxic``, 1 or 0; up to
    ``MOST_TRUSTED`` of each kind are drawn. Words and pairs that toxic ones have far more
    often than clean ones are looked for in all documents, and a document with too large a
    share of them is not ``kept``. Without labels of both kinds nothing counts as toxic.

    Returns the columns of ``docs`` and the measures; a column of ``docs`` with the name
    of a measure is replaced. A null text counts as empty and fails the base rules. If no
    document is trusted, every score is 0. Repeated rows are each judged alike; an empty
    table gives an empty result.
    """
    ratios, toxic = log_ratios(docs, trusted, toxicity)
    names = [x.split()[0] for x in RESULT.split(", ")]
    kept = docs.drop(*names)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(RESULT).fields])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = _measures(batch.column("text"), ratios, toxic, least_score)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(found[n]) for n in names)], [*batch.schema.names, *names])

    return kept.mapInArrow(measure, schema)
