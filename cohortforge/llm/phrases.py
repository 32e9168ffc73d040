"""Phrases whose words belong together, from counts of the longest windows alone."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.words import Words, byte_set, mix, sliced

LONGEST = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
# Bits of a filter of frequent runs: 8 MB at any size of the corpus.
FILTER_BITS = 26
# Bits of the keys that runs are counted by; runs that share one only lengthen windows.
KEY_BITS = 40
RUNS_AT_ONCE = 1 << 21
# Windows are summed by length, as ROLLUP would also sum the padding of short ones.
LENGTHS = ((1, 1), (2, 2), (3, LONGEST))
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_BREAK, _SEPARATOR = byte_set(_PIECE_ENDS), byte_set(_PIECE_ENDS + b" \t")
_LEAD = [f"w{i}" for i in range(1, LONGEST + 1)]


class _Pieces(Words):
    """Lower-case words, and for each whether the next one follows in the same piece of text."""

    def __init__(self, batch: pa.RecordBatch):
        super().__init__(batch.column("text"), _SEPARATOR, lower=True)
        self.lang = pc.fill_null(batch.column("lang"), NO_LANGUAGE)
        piece = np.cumsum(_BREAK[self.data])[self.start]
        self.text = self.text_of_word()
        self.followed = np.append((piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1]), False)[: len(piece)]

    def language_codes(self) -> np.ndarray:
        """For each word, a number that stands for its language."""
        found = self.lang.dictionary_encode()
        codes = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in found.dictionary.to_pylist()]
        return np.array(codes, np.uint64)[found.indices.to_numpy()][self.text]

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, key) of every ``size`` consecutive words of a piece."""
        last = len(self.start) - size + 1
        inside = np.ones(max(last, 0), bool)
        for k in range(size - 1):
            inside &= self.followed[k : k + len(inside)]
        at = np.flatnonzero(inside)
        key = self.language_codes()[at] + np.uint64(size)
        for k in range(size):
            key = mix(key * np.uint64(3) + self.hash[at + k])
        return at, key >> np.uint64(64 - KEY_BITS)


def _is_held(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter has the place of each key."""
    place = keys >> np.uint64(KEY_BITS - FILTER_BITS)
    return ((found[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def _frequent_starts(words: _Pieces, found: np.ndarray, size: int) -> np.ndarray:
    """For each word, whether it starts a run of ``size`` words that the filter has."""
    at, keys = words.runs(size)
    starts = np.zeros(len(words.start) + LONGEST, bool)
    starts[at[_is_held(found, keys)]] = True
    return starts


def _counted_runs(size: int, pairs: np.ndarray | None):
    """Count the runs of ``size`` words, of three only those made of frequent pairs. Each
    key's number is summed over many texts before it leaves the task."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in sliced(batches):
            words = _Pieces(batch)
            at, keys = words.runs(size)
            if pairs is not None:
                frequent = _frequent_starts(words, pairs, 2)
                keys = keys[frequent[at] & frequent[at + 1]]
            held.append(keys)
            if sum(map(len, held)) > RUNS_AT_ONCE:
                yield _tally(held)
                held = []
        if held:
            yield _tally(held)

    return counted


def _tally(held: list[np.ndarray]) -> pa.RecordBatch:
    keys, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def _frequent_runs(docs: DataFrame, least: int, size: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """A bitmap that has the places of all runs of ``size`` words found ``least`` times, and few others.

    Its size is fixed. On a corpus with so many frequent runs that it fills up, windows
    get longer than they need be, but no count changes.
    """
    counts = docs.mapInArrow(_counted_runs(size, pairs), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    place = F.shiftrightunsigned("key", KEY_BITS - FILTER_BITS) + 1
    frequent = counts.filter(F.col("n") >= least).select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
    parts = frequent.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    found = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row.bits, np.uint8)
        start = (row.part - 1) * len(bits)
        found[start : start + len(bits)] = bits
    return found


def _lead_windows(pairs: np.ndarray, triples: np.ndarray, shortest: int, longest: int):
    """Count, for every word, the window of five that it leads, if that has ``shortest`` to
    ``longest`` words. A window ends early, padded with empty words, where its piece ends or
    its last two or three words are no frequent run."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = _Pieces(batch)
            total = len(words.start)
            if not total:
                continue
            pair, triple = _frequent_starts(words, pairs, 2), _frequent_starts(words, triples, 3)
            window, inside = mix(words.hash + words.language_codes()), np.ones(total, bool)
            length = np.ones(total, np.int64)
            padded = np.append(words.hash, np.zeros(LONGEST, np.uint64))
            for k in range(1, LONGEST):
                inside &= pair[:total] if k == 1 else triple[k - 2 : k - 2 + total]
                length += inside
                window = np.where(inside, mix(window * np.uint64(3) + padded[k : k + total]), window)
            chosen = np.flatnonzero((length >= shortest) & (length <= longest))
            _keys, first, n = np.unique(window[chosen], return_index=True, return_counts=True)
            first = chosen[first]
            strings, length = words.strings(), length[first]
            columns = [
                pc.fill_null(strings.take(pa.array(first + k, mask=length <= k)), "").cast(pa.string()) for k in range(LONGEST)
            ]
            lang = words.lang.take(pa.array(words.text[first]))
            yield pa.RecordBatch.from_arrays([lang, *columns, pa.array(n)], ["lang", *_LEAD, "n"])

    return windows


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, words, n) of each run of one to five words found ``least`` times in a language,
    and of no words, where ``n`` is the number of all words of the language.

    Only the windows that each word leads are counted. Sums over their first words, by
    ROLLUP, are the counts of all shorter runs.
    """
    texts = docs.select(F.col("lang").cast("string").alias("lang"), "text")
    pairs = _frequent_runs(texts, least, 2)
    triples = _frequent_runs(texts, least, 3, pairs)
    schema = f"lang string, {', '.join(f'{w} string' for w in _LEAD)}, n long"
    counts = []
    for shortest, longest in LENGTHS:
        lead = _LEAD[:longest]
        sums = texts.mapInArrow(_lead_windows(pairs, triples, shortest, longest), schema).rollup("lang", *lead).agg(F.sum("n").alias("n"))
        rows = sums.filter("lang is not null").select("lang", F.array_compact(F.array(*lead)).alias("words"), "n")
        counts.append(rows.filter((F.size("words") == 0) | (F.get("words", F.size("words") - 1) != "")))
    total = reduce(DataFrame.union, counts).groupBy("lang", "words").agg(F.sum("n").alias("n"))
    return total.filter((F.size("words") == 0) | (F.col("n") >= least))


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, absorbed_percent: int = 100, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The phrases of two to five words of each language that say more than their parts.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line ends, and those
    into words at spaces and tabs. A phrase needs ``least`` occurrences. Its score is
    1000 * a * n / (l * r), rounded down, at the cut where this is least: a, l and r count
    the phrase, its part before the cut and the rest, n all words of the language. A phrase
    inside a longer one that has ``absorbed_percent`` of its occurrences is left out.

    Needs ``text`` and ``lang``; other columns are ignored. Returns (lang, rank, phrase, a,
    l, r, n, score), the ``most`` best of each language; equal scores are ranked by a, then
    by phrase. Repeated rows count again. Texts without a language form the language
    ``und``. Null and empty texts have no words, and an empty table gives an empty result.
    """
    counts = phrase_counts(docs, least).checkpoint()
    text = lambda words: F.concat_ws(" ", words)
    runs = counts.filter("size(words) > 0").select("lang", text("words").alias("phrase"), "n")
    found = counts.filter("size(words) > 1").withColumnRenamed("n", "a")

    size = F.size("words")
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    longer = found.filter("size(words) > 2").select("lang", "a", inner.alias("inner"))
    longer = longer.groupBy("lang", text("inner").alias("phrase")).agg(F.max("a").alias("longer"))
    phrases = found.withColumn("phrase", text("words")).join(longer, ["lang", "phrase"], "left")
    phrases = phrases.filter(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", text(F.slice("words", F.lit(1), F.col("cut"))).alias("before"), text(F.slice("words", F.col("cut") + 1, size)).alias("rest"))
    part = lambda phrase, n: runs.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    totals = counts.filter("size(words) = 0").select("lang", "n")
    judged = cuts.join(part("before", "l"), ["lang", "before"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    exact = {x: f"cast({x} as decimal(18, 0))" for x in "alrn"}
    score = F.expr(f"(1000BD * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    least_cut = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("x")
    scored = judged.groupBy("lang", "phrase", "a", "n").agg(least_cut).select("lang", "phrase", "a", "x.l", "x.r", "n", "x.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
