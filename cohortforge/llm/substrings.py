"""Removing byte strings that occur earlier in the corpus, by refining suffix buckets.

Positions of the corpus are suffixes. They start in buckets of equal 25-byte prefixes
and are refined by the bucket that lies a prefix further on: 25 bytes become 50, and
the refined 50-byte buckets, reused, become 100. Buckets with one member are done and
drop out; only the others are refined to the end. A bucket's identifier is a hash of
its prefix, so every block of documents refines on its own and blocks compare
identifiers instead of suffixes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortforge.llm.blocks import Blocks, shared, union
from cohortforge.llm.words import Texts, again, byte_codes, covered, members, mix, window_hashes

LENGTH, HALF, QUARTER = 100, 50, 25
BUCKETS, RUNS, STRINGS = 0, 1, 2
PIECE = 1 << 16
NONE = np.zeros(0, np.uint64)
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary"


def _refined(ids: np.ndarray, offset: int) -> np.ndarray:
    """Bucket identifiers of prefixes longer by ``offset``, from each position's
    identifier and the one ``offset`` further on."""
    return mix(ids[:-offset] * np.uint64(0x9FB21C651E98DF25) + ids[offset:])


def _least(ids: np.ndarray, width: int) -> np.ndarray:
    """The least identifier among each ``width`` consecutive ones."""
    size = 1
    while size * 2 <= width:
        ids = np.minimum(ids[:-size], ids[size:])
        size *= 2
    rest = width - size
    return np.minimum(ids[:-rest], ids[rest:]) if rest else ids


class Suffixes(Texts):
    """The positions of a block's texts where a string of 100 bytes starts.

    ``at`` are the positions, ``string`` the identifiers of their 100-byte buckets and
    ``bucket`` the least 50-byte bucket inside the string, which equal strings share.
    Consecutive positions with one ``bucket`` form a run: ``run`` numbers the runs,
    ``run_bucket`` and ``run_text`` identify a run's bucket and its whole text.
    """

    def __init__(self, column: pa.ChunkedArray):
        super().__init__(column)
        size = max(0, len(self.data) - LENGTH + 1)
        string, bucket = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        for a in range(0, size, PIECE):
            ids = _refined(window_hashes(byte_codes(self.data[a : a + PIECE + LENGTH - 1]), QUARTER), QUARTER)
            string[a : a + PIECE] = _refined(ids, HALF)
            bucket[a : a + PIECE] = _least(ids, LENGTH - HALF + 1)
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        lasts = self.offset[1:] - LENGTH  # one past the last start: the byte after a text is no part of it
        fits = lasts > self.offset[:-1]
        inside[self.offset[:-1][fits]] += 1
        inside[lasts[fits]] -= 1
        self.at = np.flatnonzero(np.cumsum(inside[:size], dtype=np.int8))
        self.string, bucket = string[self.at], bucket[self.at]
        new = np.ones(len(self.at), dtype=bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (self.at[1:] != self.at[:-1] + 1)
        first = np.flatnonzero(new)
        # A long run, as in periodic text, is cut so that its first and last string cover it.
        length = np.diff(np.append(first, len(new)))
        for i in np.flatnonzero(length > LENGTH):
            new[first[i] : first[i] + length[i] : LENGTH] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1 if len(first) else first
        self.run = np.cumsum(new) - 1
        self.run_bucket = bucket[first]
        self.run_text = mix(self.string[first] * np.uint64(3) + mix(self.string[last] + (last - first).astype(np.uint64)))


def _bucket_keys(table: pa.Table, _known: dict) -> np.ndarray:
    return Suffixes(table["text"]).run_bucket


def _run_keys(table: pa.Table, known: dict) -> np.ndarray:
    """Whole runs, where another block has their bucket too."""
    found = Suffixes(table["text"])
    return found.run_text[members(found.run_bucket, known.get(BUCKETS, NONE))]


def _string_keys(table: pa.Table, known: dict) -> np.ndarray:
    """Single strings, where another block has the bucket but none before has the run."""
    found = Suffixes(table["text"])
    left = members(found.run_bucket, known.get(BUCKETS, NONE)) & ~members(found.run_text, known.get(RUNS, NONE))
    return found.string[left[found.run]]


def _cleaned(with_bytes: bool):
    def clean(table: pa.Table, known: dict) -> pa.Table:
        found = Suffixes(table["text"])
        repeated = again(found.string) | members(found.string, known.get(STRINGS, NONE))
        if len(repeated):
            repeated |= members(found.run_text, known.get(RUNS, NONE))[found.run]
        gone = covered(found.at[repeated], LENGTH, len(found.data))
        upto = lambda flags: np.concatenate(([0], np.cumsum(flags)))[found.offset]
        kept, edge = found.data[~gone].tobytes(), upto(~gone).tolist()
        texts = [kept[a : b - 1] for a, b in zip(edge[:-1], edge[1:], strict=True)]
        starts = gone & ~np.concatenate(([False], gone[:-1]))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_bytes": pa.array(np.diff(found.offset) - 1),
                "n_removed": pa.array(np.diff(upto(gone))),
                "n_spans": pa.array(np.diff(upto(starts))),
                "kept_sha256": [hashlib.sha256(x).hexdigest() for x in texts],
                "kept_bytes": pa.array(texts if with_bytes else [None] * len(texts), pa.binary()),
            }
        )

    return clean


def remove_repeated_substrings(docs: DataFrame, with_bytes: bool = True) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier: in a
    document with a smaller ``doc_id``, or before in the same text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept_bytes`` (the remaining bytes, which may cut a character;
    null unless ``with_bytes``). Strings are judged on the texts as they came and never
    cross two texts.

    A null text counts as empty. A null id ranks after all others. Rows that share an id
    rank by their text, so of equal rows one stays. An empty table gives an empty result.
    """
    blocks = Blocks(docs)
    buckets = shared(blocks.send(_bucket_keys), BUCKETS, earlier=False)
    runs = shared(blocks.send(_run_keys, buckets), RUNS, earlier=True)
    strings = shared(blocks.send(_string_keys, union([buckets, runs])), STRINGS, earlier=True)
    return blocks.each(_cleaned(with_bytes), RESULT, union([runs, strings]))
