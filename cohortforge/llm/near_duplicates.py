"""Near-duplicate documents by ProbMinHash signatures of their weighted shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.components import connected_components
from cohortforge.llm.words import Words, mix, sliced

SHINGLE = 5
LEAST_SIMILARITY = 0.8
# A pair at the least similarity shares a band of 5 equal places out of 24 with 99.99%.
BANDS, ROWS = 24, 5
PLACES = BANDS * ROWS
ROUNDING = 1e-9
BLOCK_TEXTS = 128
SIGNED = "doc_id long, text_key binary, bands array<long>"


def weighted_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight): each text's distinct runs of five words and how often it
    has them. A shingle is known by 44 bits, enough within a pair of texts."""
    at, hashes = words.windows(SHINGLE)
    owner = words.text_of_word()[at].astype(np.uint64)
    keys = np.sort((owner << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    keys, weight = keys[first], np.diff(np.append(first, len(keys)))
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), weight


def signatures(texts: int, owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each text and place, the shingle that arrives there first.

    Each shingle sends a Poisson process of arrivals, at the rate of its weight, to
    random places. It stops as soon as its next arrival is later than the latest first
    arrival of its text, so few arrivals are drawn. Two texts agree on a place with the
    probability Jaccard similarity of their weighted shingles.
    """
    earliest = np.full((texts, PLACES), np.inf)
    flat = earliest.reshape(-1)
    drawn: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    time, turn = np.zeros(len(owner)), 0
    while len(owner):
        turn += 1
        random = mix(shingle + np.uint64((turn * 0x9E3779B97F4A7C15) % (1 << 64)))
        time = time - np.log(((random >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53) / weight
        place = owner * PLACES + ((random & np.uint64(0x7FF)) * np.uint64(0x9E3779B1) + (random >> np.uint64(40))).astype(np.int64) % PLACES
        near = time < flat[place]
        np.minimum.at(flat, place[near], time[near])
        drawn.append((place[near], time[near], shingle[near]))
        alive = time < earliest.max(axis=1)[owner]
        owner, shingle, weight, time = owner[alive], shingle[alive], weight[alive], time[alive]
    found = np.zeros(texts * PLACES, np.uint64)
    for place, when, what in drawn:
        won = flat[place] == when
        found[place[won]] = what[won]
    return found.reshape(texts, PLACES)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        words = Words(batch.column("text"))
        signature = signatures(len(words), *weighted_shingles(words))
        bands = np.stack([_band_keys(signature[:, i * ROWS : (i + 1) * ROWS], i) for i in range(BANDS)], axis=1)
        enough = words.count >= SHINGLE
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(enough * BANDS))), pa.int32()), pa.array(bands[enough].reshape(-1).view(np.int64))
        )
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), lists], ["doc_id", "text_key", "bands"])


def _band_keys(rows: np.ndarray, band: int) -> np.ndarray:
    """One key for each row of a band."""
    keys = np.full(len(rows), band + 1, np.uint64)
    for column in rows.T:
        keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + column)
    return keys


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The exact similarity of two (shingles, weights): the sum over common shingles i of
    1 / sum over all j of max(a_j / a_i, b_j / b_i)."""
    common, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    x, y = a[1][at_a].astype(float), b[1][at_b].astype(float)
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    ratio = x / y
    # Shingles of one text only add their weight on that side for every i.
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    above = np.concatenate((np.cumsum(x[::-1])[::-1], [0.0]))[np.searchsorted(ratio, ratio, side="right")] + only_a
    upto = np.concatenate(([0.0], np.cumsum(y)))[np.searchsorted(ratio, ratio, side="right")] + only_b
    return float((1 / (above / x + upto / y)).sum())


def _similar(least: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text_a", 1 << 20):
            sides = []
            for name in ("text_a", "text_b"):
                words = Words(batch.column(name))
                owner, shingle, weight = weighted_shingles(words)
                edges = np.searchsorted(owner, np.arange(len(words) + 1))
                sides.append([(shingle[i:j], weight[i:j]) for i, j in zip(edges[:-1], edges[1:], strict=True)])
            alike = [probability_jaccard(a, b) >= least for a, b in zip(*sides, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.bool_())], ["a", "b", "alike"])

    return check


def _checked(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) with ``alike``, judged by their whole texts."""
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(_similar(least), "a long, b long, alike boolean").checkpoint()


class _Shingled:
    """Texts as sorted shingles with their weights."""

    def __init__(self, rows: pa.RecordBatch):
        self.group = rows.column("group").to_pylist()
        owner, self.shingle, self.weight = weighted_shingles(Words(rows.column("text")))
        self.edges = np.searchsorted(owner, np.arange(len(rows) + 1))
        self.owner = owner
        self.total = np.maximum(np.bincount(owner, self.weight, len(rows)), 1)

    def text(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.edges[i], self.edges[i + 1])
        return self.shingle[part], self.weight[part]


def _similar_in_block(least: float):
    """Link some texts' groups with the groups of others that are similar to them.

    If shares x and y of two texts' weights are in common, their similarity is at most
    1 / (1 / x + 1 / y - 1). Sums over common shingles give x and y for a text and all
    of a block at once, and few pairs are left to judge exactly.
    """

    def compare(rows: pa.Table) -> pa.Table:
        few, many = rows.filter(rows["outside"]), rows.filter(pc.invert(rows["outside"]))
        found: set[tuple[int, int]] = set()
        if len(few) and len(many):
            block = _Shingled(few.combine_chunks().to_batches()[0])
            order = np.argsort(block.shingle, kind="stable")
            shingle, weight, owner = block.shingle[order], block.weight[order], block.owner[order]
            for batch in sliced(many.to_batches()):
                others = _Shingled(batch)
                for i, group in enumerate(others.group):
                    keys, weights = others.text(i)
                    low, high = np.searchsorted(shingle, keys, "left"), np.searchsorted(shingle, keys, "right")
                    at = np.repeat(low - np.concatenate(([0], np.cumsum(high - low)[:-1])), high - low) + np.arange((high - low).sum())
                    x = np.bincount(owner[at], weight[at], len(block.group)) / block.total
                    y = np.bincount(owner[at], np.repeat(weights, high - low), len(block.group)) / others.total[i]
                    with np.errstate(divide="ignore"):
                        may = np.flatnonzero(1 / x + 1 / y - 1 <= 1 / least + ROUNDING)
                    for k in may:
                        link = block.group[k], group
                        if link[0] != group and link not in found and probability_jaccard(block.text(k), (keys, weights)) >= least:
                            found.add(link)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return compare


def _links_between_groups(near: DataFrame, groups: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between groups that have similar texts near one hub.

    All texts near one hub are a cluster. Its largest group is linked already, so only the
    texts outside it are compared with the others, in blocks: a text is sent once for
    each block of such texts, not for each text.
    """
    clusters = near.union(near.select("hub", F.col("hub").alias("id"))).distinct().join(groups.withColumnRenamed("node", "id"), "id", "left")
    clusters = clusters.select("hub", "id", F.coalesce("component", "id").alias("group")).checkpoint()
    sizes = clusters.groupBy("hub", "group").agg(F.count("*").alias("n")).groupBy("hub")
    sizes = sizes.agg(F.max(F.struct("n", "group")).alias("core"), F.sum("n").alias("n")).filter("n > core.n")
    many = lambda n: F.ceil(n / BLOCK_TEXTS).cast("int")
    sizes = sizes.select("hub", F.col("core.group").alias("core"), many(F.col("n") - F.col("core.n")).alias("blocks"), many(F.col("n")).alias("parts"))
    split = clusters.join(sizes, "hub").join(texts.withColumnRenamed("doc_id", "id"), "id")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sent = lambda rows, outside, block, part: rows.select("hub", "group", "text", F.lit(outside).alias("outside"), block.alias("block"), part.alias("part"))
    outside = sent(split.filter("group <> core"), True, own("blocks"), every("parts"))
    blocks = outside.union(sent(split, False, every("blocks"), own("parts"))).groupBy("hub", "block", "part")
    return blocks.applyInArrow(_similar_in_block(least), "a long, b long")


def _groups(members: DataFrame, texts: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """(node, component) of texts linked through one hub, and of such groups linked later.

    In each bucket, the members (key, id) are compared with one of them, the hub. That is
    the text with most neighbours over all buckets: the one that others are copies of, if
    it is there, and so most are linked at once.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = members.join(sizes, "key").checkpoint()
    neighbours = shared.groupBy("id").agg(F.sum("n").alias("neighbours"))
    hubs = shared.join(neighbours, "id").groupBy("key").agg(F.max_by("id", F.struct("neighbours", "id")).alias("hub"))
    near = shared.join(hubs, "key").filter("id <> hub").groupBy("hub", "id").agg(F.max("n").alias("n")).checkpoint()
    checked = _checked(near.select(F.col("id").alias("a"), F.col("hub").alias("b")), texts, least)
    groups = connected_components(checked.filter("alike").select("a", "b")).checkpoint()
    more = _links_between_groups(near.filter("n > 2").select("hub", "id"), groups, texts, least)
    return groups, connected_components(more.checkpoint())


def near_duplicate_classes(docs: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Group documents that are copies or near copies of each other.

    Texts are near copies if the probability Jaccard similarity of their five-word
    shingles, weighted by count, is ``least_similarity`` or more. Signatures find
    candidates, shingles of the whole texts decide. Exact copies are one text from the
    start, so a large group of them costs no comparison.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns (doc_id, class_id)
    for each distinct ``doc_id``; a class is a connected component and named by its least
    id. A text with under five words is in a class with its exact copies only, a null text
    is alone, and a document without an id is left out. Of several rows with one id, the
    text that is greatest counts. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    keyed = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("text_key"), "text")
    signed = keyed.mapInArrow(_signed, SIGNED).groupBy("doc_id").agg(F.max(F.struct("text_key", "bands")).alias("x")).select("doc_id", "x.*").checkpoint()
    firsts = signed.filter("text_key is not null").groupBy("text_key").agg(F.min("doc_id").alias("first"), F.max("bands").alias("bands")).checkpoint()
    members = firsts.select(F.explode("bands").alias("key"), F.col("first").alias("id"))
    kept = texts.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text"))
    named = firsts.select(F.col("text_key").alias("key"), F.col("first").alias("class_id"))
    for found in _groups(members, kept, least_similarity):
        named = named.join(found, F.col("class_id") == F.col("node"), "left").select("key", F.coalesce("component", "class_id").alias("class_id"))
    return signed.join(named, F.col("text_key") == F.col("key"), "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
