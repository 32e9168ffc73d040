"""Comparing keys of all documents without gathering a key's occurrences.

Documents are dealt into blocks by ranges of ``doc_id``. A block sends each of its
distinct keys once, to the task that holds the key's range; that task answers with
the keys other blocks have as well. However often a key occurs, no task sees more
than one entry of it from each block, and a block has a bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
SENT = "part int, block int, keys binary"
SHARED = "block int, kind int, keys binary"


class Blocks:
    """All documents in blocks; ``rows`` has block, doc_id and text.

    Documents without an id come last. Rows that share an id are in one block.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        size = rows.agg(F.sum(F.octet_length("text") + F.lit(8))).first()[0] or 0
        self.count = max(1, -(-size // block_bytes))
        self.parts = -(-self.count // 2)
        place = F.coalesce(F.col("doc_id"), F.lit(2**63 - 1)).cast("double")
        cuts = rows.select(place.alias("place")).approxQuantile("place", [i / self.count for i in range(1, self.count)], 0.1 / self.count) if self.count > 1 else []
        splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
        dealt = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows.withColumn("place", place))
        self.rows = dealt.select(F.col("range").cast("int").alias("block"), "doc_id", "text").repartition(self.parts, "block")

    def send(self, keys_of: Callable[[pa.Table, dict[int, np.ndarray]], np.ndarray], known: DataFrame | None = None) -> DataFrame:
        """The distinct keys of each block, cut by key range. ``keys_of`` gets a block's
        documents in order and what the block knows already, by kind."""
        parts = self.parts

        def cut(block: int, keys: np.ndarray) -> pa.Table:
            keys = np.unique(keys)
            edges = np.searchsorted(keys, np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64))
            found = [(i, x.tobytes()) for i, x in enumerate(np.split(keys, edges)) if len(x)]
            return pa.table({"part": pa.array([i for i, _ in found], pa.int32()), "block": pa.array([block] * len(found), pa.int32()), "keys": pa.array([x for _, x in found], pa.binary())})

        return self.each(lambda table, kinds: cut(table["block"][0].as_py(), keys_of(table, kinds)), SENT, known)

    def each(self, function: Callable[[pa.Table, dict[int, np.ndarray]], pa.Table], schema: str, known: DataFrame | None = None) -> DataFrame:
        """Apply a function to the documents of each block and what the block knows."""
        if known is None:
            return self.rows.groupBy("block").applyInArrow(lambda table: function(in_order(table), {}), schema)

        names = [x.split()[0] for x in schema.split(", ")]

        def both(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not table.num_rows:
                return pa.table({n: [] for n in names})
            return function(in_order(table), by_kind(answers))

        return self.rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(both, schema)


def in_order(table: pa.Table) -> pa.Table:
    """Rows by doc_id, then text; those without an id last."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def by_kind(answers: pa.Table) -> dict[int, np.ndarray]:
    """The sorted keys of each kind that other blocks told this one."""
    found: dict[int, list[np.ndarray]] = {}
    for kind, keys in zip(answers["kind"].to_pylist(), answers["keys"], strict=True):
        found.setdefault(kind, []).append(np.frombuffer(keys.as_buffer(), np.uint64))
    return {kind: np.sort(np.concatenate(x)) for kind, x in found.items()}


def shared(sent: DataFrame, kind: int, earlier: bool) -> DataFrame:
    """For each block, its keys that another block has too, or only those that an
    earlier block has."""

    def answer(table: pa.Table) -> pa.Table:
        blocks = table["block"].to_numpy()
        lists = [np.frombuffer(table["keys"][int(i)].as_buffer(), np.uint64) for i in np.argsort(blocks)]
        blocks = np.sort(blocks)
        keys = np.concatenate(lists)
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        same = np.concatenate(([False], ordered[1:] == ordered[:-1]))
        if not earlier:
            same[:-1] |= same[1:]
        hit = np.zeros(len(keys), dtype=bool)
        hit[order] = same
        found, at = [], 0
        for block, x in zip(blocks, lists, strict=True):
            if (mine := x[hit[at : at + len(x)]]).size:
                found.append((int(block), mine.tobytes()))
            at += len(x)
        return pa.table({"block": pa.array([b for b, _ in found], pa.int32()), "kind": pa.array([kind] * len(found), pa.int32()), "keys": pa.array([x for _, x in found], pa.binary())})

    return sent.groupBy("part").applyInArrow(answer, SHARED)


def union(frames: Iterable[DataFrame]) -> DataFrame:
    first, *rest = frames
    for x in rest:
        first = first.union(x)
    return first
