"""Removing passages of words that an earlier document has already."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortforge.llm.blocks import Blocks, shared
from cohortforge.llm.words import Words, covered, members

WINDOW = 13
# Any two numbers of places modulo 7 have a common shift into this set, so two equal
# windows of 13 words share an aligned anchor of 7 words.
PERIOD, COVER, ANCHOR = 7, (0, 1, 3), 7
ANCHORS, WINDOWS = 0, 1
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the anchors: windows that start at cover places of their text."""
    at, hashes = words.windows(ANCHOR)
    place = (at - np.repeat(words.first[:-1], words.count)[at]) % PERIOD
    chosen = np.isin(place, COVER)
    return at[chosen], hashes[chosen]


def _anchor_keys(table: pa.Table, _known: dict) -> np.ndarray:
    return _anchors(Words(table["text"]))[1]


def _window_keys(table: pa.Table, known: dict) -> np.ndarray:
    """Hashes of the windows around anchors that another document has as well."""
    words = Words(table["text"])
    at, hashes = _anchors(words)
    order = np.argsort(hashes)
    again = hashes[order][1:] == hashes[order][:-1]
    repeated = members(hashes, known.get(ANCHORS, np.zeros(0, np.uint64)))
    repeated[order[1:][again]] = repeated[order[:-1][again]] = True
    start = at[repeated]
    near = np.zeros(len(words.hash) + 1, dtype=bool)
    for back in range(WINDOW - ANCHOR + 1):
        near[np.maximum(start - back, 0)] = True
    first, windows = words.windows(WINDOW)
    return windows[near[first]]


def _removed(words: Words, ids: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Which words lie in a window that a document with a smaller id has too."""
    first, windows = words.windows(WINDOW)
    owner = ids[words.text_of_word()[first]]
    order = np.lexsort((owner, windows))
    new = np.concatenate(([True], windows[order][1:] != windows[order][:-1]))
    least = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else owner
    again = members(windows, seen)
    again[order] |= owner[order] > least
    return covered(first[again], WINDOW, len(words.hash))


def _cleaned(with_text: bool):
    def clean(table: pa.Table, known: dict) -> pa.Table:
        words = Words(table["text"])
        ids = table["doc_id"].fill_null(2**63 - 1).to_numpy()
        gone = _removed(words, ids, known.get(WINDOWS, np.zeros(0, np.uint64)))
        # A kept word stays with the separator after it, which becomes one space.
        steps = np.zeros(len(words.data) + 2, dtype=np.int8)
        steps[words.start[~gone]] += 1
        steps[words.end[~gone] + 1] -= 1
        keep = np.cumsum(steps[: len(words.data)], dtype=np.int8) > 0
        data = words.data.copy()
        data[words.end] = 0x20
        kept = data[keep].tobytes()
        edge = np.concatenate(([0], np.cumsum(keep)))[words.offset]
        texts = [kept[a : max(a, b - 1)] for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True)]
        removed = np.concatenate(([0], np.cumsum(gone)))[words.first]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(words.count.astype(np.int64)),
                "n_removed": pa.array(np.diff(removed).astype(np.int64)),
                "kept_sha256": [hashlib.sha256(x).hexdigest() for x in texts],
                "kept_text": pa.array([x.decode() for x in texts] if with_text else [None] * len(texts), pa.string()),
            }
        )

    return clean


def remove_repeated_passages(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Remove every word covered by 13 consecutive words that also start in a document
    with a smaller ``doc_id``.

    Windows of 7 words are hashed at difference-cover places only; where another
    document has the same anchor, the 13-word windows around it are compared, and
    those found in a smaller document are cut. Needs ``doc_id`` and ``text``; other
    columns are ignored. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` and ``kept_text`` (kept words joined by one space;
    null unless ``with_text``).

    A null text counts as empty. A null id ranks after all others. Rows that share an
    id count as one document and never remove each other's words. An empty table gives
    an empty result.
    """
    blocks = Blocks(docs)
    anchors = shared(blocks.send(_anchor_keys), ANCHORS, earlier=False)
    windows = shared(blocks.send(_window_keys, anchors), WINDOWS, earlier=True)
    return blocks.each(_cleaned(with_text), RESULT, windows)
