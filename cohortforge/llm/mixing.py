"""Mixing sources to target weights by a low-discrepancy schedule of word blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.words import Words, sliced

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
GOLDEN = 0.6180339887498949
MOST_PASSES = 2
PIECE = pa.schema([("slot", pa.int64()), ("at", pa.int64()), ("doc_id", pa.int64()), ("source", pa.string()), ("from_word", pa.int64()), ("text", pa.string())])
CUTS = 16  # bits of the order key that part a group's running sums


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MOST_PASSES) -> list[float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size, and what is
    above goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, w in enumerate(weights) if w > 0]
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def _with_sum_before(rows: DataFrame, group: str, cut: Column, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of a group. ``cut`` grows with the
    order and parts large groups, so no task has to sort a whole one."""
    rows = rows.withColumn("_cut", cut)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(F.col(group).alias("_group"), F.col("_cut").alias("_part")).agg(F.sum(value).alias("_sum"))
    sums = sums.select("_group", "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, "_cut").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(sums, (F.col(group) == F.col("_group")) & (F.col("_cut") == F.col("_part")))
    return joined.withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("_cut", "_group", "_part", "_base")


def _slots(spark, targets: Sequence[float], block_words: int) -> DataFrame:
    """The schedule: (slot, place, block). Slot n draws the point n of the golden-ratio
    sequence, which falls on the source at that part of the summed targets; the source's
    slots take its blocks in turn."""
    total, upto, bounds, places = sum(targets), 0.0, [], []
    for place, target in enumerate(targets):
        if target > 0:
            upto += target
            bounds.append(upto / total)
            places.append(place)
    count = round(total / block_words) if total else 0
    point = ((F.col("id") + 0.5) * GOLDEN) % 1.0
    slots = spark.range(count).withColumn("point", point)
    splits = [float("-inf"), *bounds[:-1], 1.0, float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="point", outputCol="at").transform(slots)
    numbered = F.array(*(F.lit(x) for x in places or [0]))
    dealt = dealt.select(F.col("id").alias("slot"), numbered[F.col("at").cast("int")].alias("place"), F.lit(1).alias("one"))
    return _with_sum_before(dealt, "place", F.shiftright("slot", CUTS), ["slot"], "one", "block").drop("one")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each piece, with the white space after them."""
    for batch in sliced(batches):
        words = Words(batch.column("text"))
        data, starts = words.data.tobytes(), [*words.start.tolist(), len(words.data)]
        rows = []
        for i, (doc, source, pieces) in enumerate(zip(*(batch.column(n).to_pylist() for n in ("doc_id", "source", "pieces")), strict=True)):
            first, last, end = int(words.first[i]), int(words.first[i + 1]), int(words.offset[i + 1]) - 1
            for x in pieces:
                low = first + x["from_word"]
                high = low + x["n_words"]
                text = data[starts[low] : starts[high] if high < last else end].decode()
                rows.append({"slot": x["slot"], "at": x["at"], "doc_id": doc, "source": source, "from_word": x["from_word"], "text": text})
        yield pa.RecordBatch.from_pylist(rows, PIECE)


class Mix:
    """A schedule over documents. ``documents`` has their columns with ``size``,
    ``source_size`` and ``target``; ``pieces`` says which words each slot takes."""

    def __init__(self, docs: DataFrame, weight_of: Callable[[int], float], share: float, block_words: int = BLOCK_WORDS, seed: int = 7):
        spark = docs.sparkSession
        size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        key = F.xxhash64(F.lit(seed), "doc_id")
        rows = docs.select("doc_id", "source", size.alias("size"), key.alias("key"), F.xxhash64("text").alias("tie")).checkpoint()
        sources = rows.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
        sizes = [r.n for r in sources]
        targets = source_targets(sizes, [weight_of(i) for i in range(len(sizes))], share * sum(sizes))
        table = [(r.source, i, r.n, t) for i, (r, t) in enumerate(zip(sources, targets, strict=True))]
        named = spark.createDataFrame(table, "name string, place int, source_size long, target double")
        placed = rows.join(named, F.col("source").cast("string").eqNullSafe(F.col("name"))).drop("name")
        order = ["key", "doc_id", "tie", "size"]
        self.documents = _with_sum_before(placed, "place", F.shiftright("key", 64 - CUTS), order, "size", "start").checkpoint()
        self.slots = _slots(spark, targets, block_words)
        self.pieces = self._pieces(block_words)

    def _pieces(self, block_words: int) -> DataFrame:
        """(slot, at, place, start, doc_id, tie, from_word, n_words): the words of a document
        that a slot takes, and how many words of the slot are before them. A source is read up to twice, in the same shuffled order."""
        begin = F.col("start") + F.col("pass") * F.col("source_size")
        passes = self.documents.filter("size > 0").withColumn("pass", F.explode(F.array(*(F.lit(i) for i in range(MOST_PASSES)))))
        cut = passes.withColumn("begin", begin).withColumn(
            "number", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words)))
        )
        low = F.greatest("begin", F.col("number") * block_words)
        high = F.least(F.col("begin") + F.col("size"), (F.col("number") + 1) * block_words)
        parts = cut.select(F.col("place").alias("of"), "number", (low - F.col("number") * block_words).alias("at"), "start", "doc_id", "tie", (low - F.col("begin")).alias("from_word"), (high - low).alias("n_words"))
        joined = self.slots.join(parts, (F.col("place") == F.col("of")) & (F.col("block") == F.col("number")))
        return joined.select("slot", "at", "place", "start", "doc_id", "tie", "from_word", "n_words")

    def text(self, docs: DataFrame) -> DataFrame:
        """The mixed text in its order: (slot, at, doc_id, source, from_word, text), the words
        of each piece as they stand in ``docs``, the documents that the mix was made of.
        Each text is moved once, however many pieces it has."""
        fields = F.struct(*(F.col(x).cast("long").alias(x) for x in ("slot", "at", "from_word", "n_words")))
        pieces = self.pieces.groupBy(F.xxhash64("doc_id", "tie").alias("_key"), "place").agg(F.collect_list(fields).alias("pieces"))
        named = self.documents.select("place", F.col("source").cast("string").alias("source")).distinct()
        pieces = pieces.join(F.broadcast(named), "place")
        texts = docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("_key"), F.col("doc_id").cast("long").alias("doc_id"), "text").dropDuplicates(["_key"])
        cut = texts.join(pieces, "_key").select("doc_id", "source", "text", "pieces")
        return cut.mapInArrow(_cut, "slot long, at long, doc_id long, source string, from_word long, text string").orderBy("slot", "at")

    def taken(self) -> DataFrame:
        """Every document with the words that the mix takes of it, repeats counted."""
        sums = self.pieces.groupBy(F.col("place").alias("_place"), F.col("start").alias("_start")).agg(F.sum("n_words").alias("_taken"))
        at = (F.col("place") == F.col("_place")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0)
        found = self.documents.join(sums, at, "left")
        return found.select("doc_id", "source", "tie", "size", "source_size", "target", F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, block_words: int = BLOCK_WORDS, seed: int = 7) -> Mix:
    """Schedule words of all sources so that their shares follow weights at every point.

    Sources in order of their names (code points, null last) get ``weights`` in turn,
    repeating, and share ``share`` times all words; none gets over twice its own words.
    Points of the golden-ratio sequence choose a source for each slot, and the source's
    n-th slot takes its n-th block of ``block_words`` words from its documents in a
    shuffled order that depends on ``seed`` and ``doc_id`` only, so reruns agree.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored. A null text has
    no words and is never taken; a null source is a source. Repeated rows count each.
    The list of sources, with one weight each, is held by the driver; documents are not.
    An empty table gives an empty mix.
    """
    return Mix(docs, lambda i: weights[i % len(weights)], share, block_words, seed)
