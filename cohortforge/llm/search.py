"""The best documents for each of many questions, by words in common."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortforge.llm.words import Words, byte_set, sliced

BEST = 20
ITEMS_AT_ONCE = 1000
IMPACTS_AT_ONCE = 1 << 22
_SEPARATOR = byte_set([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def _terms(column: pa.Array) -> Words:
    return Words(column, _SEPARATOR, lower=True)


class _Question(NamedTuple):
    """The pairs of an item's distinct terms, as places in the vocabulary, and how often the
    item has each. A last single term is paired with one that it has no times."""

    item_id: int
    terms: np.ndarray
    times: np.ndarray


def _questions(items: list[Row], vocabulary: np.ndarray, words: Words, weight: np.ndarray) -> list[_Question]:
    """Terms of like weight are paired: rare ones seldom meet, so their joint bound is low."""
    found = []
    for row, start, end in zip(items, words.first[:-1], words.first[1:], strict=True):
        terms, times = np.unique(np.searchsorted(vocabulary, words.hash[start:end]), return_counts=True)
        if len(terms):
            order = np.argsort(-weight[terms], kind="stable")
            terms, times = (np.append(x[order], np.zeros(len(x) % 2, np.int64)).reshape(-1, 2) for x in (terms, times))
            found.append(_Question(row.item_id, terms, times))
    return found


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, times): each document's number of terms, and those that occur in the
    vocabulary."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = _terms(batch.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
            known = vocabulary[place] == words.hash
            keys, times = np.unique(words.text_of_word()[known] * len(vocabulary) + place[known], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(batch) + 1) * len(vocabulary)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (keys % len(vocabulary), times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.count), *lists], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(found, "doc_id long, n long, terms array<int>, times array<int>")


class _Impacts(NamedTuple):
    """What a term adds to a document's score, given figures of the whole corpus."""

    weight: np.ndarray
    documents: int
    terms: int

    def of(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Some documents' ids, and their impacts by term and document."""
        step = max(1, IMPACTS_AT_ONCE // len(self.weight))
        for whole in batches:
            for start in range(0, len(whole), step):
                batch = whole.slice(start, step)
                lists = batch.column("terms")
                owner = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
                term, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
                length = 75 + 25 * batch.column("n").to_numpy() * self.documents // self.terms
                impacts = np.zeros((len(self.weight), len(batch)), np.int64)
                impacts[term, owner] = self.weight[term] * (1_000_000_000 * times // (1000 * times + 12 * length[owner]))
                yield batch.column("doc_id").to_numpy(), impacts


def _pair_bounds(index: DataFrame, questions: list[_Question], impacts: _Impacts) -> list[np.ndarray]:
    """For each question and pair of its terms, the most that the two add to any document.

    Documents with both terms seldom have the greatest impact of either, so this is less
    than the sum of two maxima, and much less for terms that never meet.
    """
    terms, times = (np.concatenate([getattr(q, x) for q in questions]) for x in ("terms", "times"))

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros(len(terms), np.int64)
        for _ids, impact in impacts.of(batches):
            for pair, (a, b) in enumerate(terms):
                most[pair] = max(most[pair], (times[pair, 0] * impact[a] + times[pair, 1] * impact[b]).max())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(most))), pa.array(most)], ["pair", "most"])

    found = index.mapInArrow(highest, "pair long, most long").groupBy("pair").agg(F.max("most").alias("most"))
    bounds = np.zeros(len(terms), np.int64)
    for row in found.collect():
        bounds[row.pair] = row.most
    return np.split(bounds, np.cumsum([len(q.terms) for q in questions])[:-1])


def _best(index: DataFrame, questions: list[_Question], impacts: _Impacts, bounds: list[np.ndarray], most: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for each question.

    Once a task has ``most`` documents, others have to reach the least of their scores. The
    pairs that together can't do so open no document: only documents with a term of another
    pair are looked at, and only those are summed up that the closed pairs could still lift.
    """
    plans = []
    for question, bound in zip(questions, bounds, strict=True):
        order = np.argsort(bound, kind="stable")
        plans.append((question.terms[order].reshape(-1), question.times[order].reshape(-1), np.append(0, np.cumsum(bound[order]))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in plans]
        for ids, impact in impacts.of(batches):
            for i, (terms, times, upto) in enumerate(plans):
                least = best[i][1][-1] if len(best[i][1]) == most else 1
                closed = int(np.searchsorted(upto, least)) - 1
                if closed == len(upto) - 1:
                    continue
                cut = 2 * closed
                score = times[cut:] @ impact[terms[cut:]]
                at = np.flatnonzero((score > 0) & (score + upto[closed] >= least))
                score = score[at] + times[:cut] @ impact[np.ix_(terms[:cut], at)]
                id_, score = np.append(best[i][0], ids[at]), np.append(best[i][1], score)
                first = np.lexsort((id_, -score))[:most]
                best[i] = id_[first], score[first]
        for question, (id_, score) in zip(questions, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(id_), question.item_id)), pa.array(id_), pa.array(score)], ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def _answers(docs: DataFrame, items: list[Row], most: int) -> DataFrame | None:
    words = _terms(pa.array([x.text for x in items], pa.string()))
    vocabulary = np.unique(words.hash)
    if not len(vocabulary):
        return None
    index = _index(docs, vocabulary).checkpoint()
    size = index.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    if not size.terms:
        return None
    weight = np.full(len(vocabulary), math.floor(1000 * math.log(2 * size.documents + 2)), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[row.term] = math.floor(1000 * math.log((2 * size.documents + 2) / (2 * row["count"] + 1)))
    impacts = _Impacts(weight, size.documents, size.terms)
    questions = _questions(items, vocabulary, words, weight)
    return _best(index, questions, impacts, _pair_bounds(index, questions, impacts), most)


def rank_documents(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` documents of the highest score for each item, exactly.

    Terms are runs of digits, letters and all characters beyond ASCII, with A-Z lower-cased.
    A term adds more the rarer it is in the corpus, the more often the document has it and
    the shorter the document is; terms that an item repeats count again. Scores are whole
    numbers, and equal ones are ranked by ``doc_id``.

    Needs ``doc_id`` and ``text``, ``item_id`` and ``text``; other columns are ignored.
    Returns (item_id, rank, doc_id, score) for scores above 0. Null and empty texts have no
    terms. Rows without an id are left out; documents that share an id are ranked each for
    itself, and of items that share one the greatest text counts. Without documents or items the result is
    empty. Items are taken in blocks of about a thousand, each with one pass over all texts.
    """
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text").filter("doc_id is not null")
    items = items.selectExpr("cast(item_id as long) as item_id", "text").filter("item_id is not null")
    items = items.groupBy("item_id").agg(F.max("text").alias("text"))
    blocks = math.ceil(items.count() / ITEMS_AT_ONCE)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(blocks):
        answers = _answers(docs, items.filter(block == number).collect(), most)
        found = found if answers is None else found.union(answers)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
