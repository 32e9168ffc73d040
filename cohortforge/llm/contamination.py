"""Finding benchmark items in documents, edits included, by embedding edit distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.words import Words, byte_codes, members, mix, sliced, window_hashes

MOST_EDITS = 0.1
# A walk of 48 steps passes about 24 bytes; each of 4 samples reads 16 of its steps.
STEPS, SAMPLES, SAMPLED = 48, 4, 16
ANCHOR_BYTES = 32
# Shorter items have too few words for walks to be sure of one without edits around it.
SHORT_BYTES = 80
ITEMS_AT_ONCE = 20_000
RESULT = "doc_id long, item_id long, edits int, end_byte long"

_random = np.random.Generator(np.random.PCG64(11))
_MOVES = _random.integers(0, 2, (STEPS, 256), dtype=np.int64)
_CODES = np.zeros((SAMPLES, STEPS, 256), np.uint64)
for _sample in range(SAMPLES):
    for _step in _random.choice(STEPS, SAMPLED, replace=False):
        _CODES[_sample, _step] = _random.integers(0, 2**63, 256, dtype=np.uint64)
# One spelling for letters in upper case and for all white space.
_PLAIN = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)
_PLAIN[[9, 10, 11, 12, 13]] = 32


def _walk_keys(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of the random walks from each start, one for each sample.

    At every step the walk writes the byte it stands on and moves on or stays, by a random
    bit for this step and byte. After an edit two walks soon meet again, so few written
    bytes differ, and a sample of them is likely to agree.
    """
    at = starts.copy()
    keys = np.zeros((SAMPLES, len(starts)), np.uint64)
    for step in range(STEPS):
        byte = data[at]
        for sample in range(SAMPLES):
            if _CODES[sample, step, 0]:
                keys[sample] += _CODES[sample, step][byte]
        at += _MOVES[step][byte]
    return mix(keys + np.arange(SAMPLES, dtype=np.uint64)[:, None])


def _plain(words: Words) -> np.ndarray:
    return np.concatenate((_PLAIN[words.data], np.zeros(STEPS + 1, np.uint8)))


def edits_within(item: bytes, text: bytes) -> tuple[int, int]:
    """(edits, end) of the part of ``text`` that takes the fewest edits to become ``item``."""
    match: dict[int, int] = {}
    for i, byte in enumerate(item):
        match[byte] = match.get(byte, 0) | 1 << i
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, score = full, 0, len(item)
    best = (score, 0)
    for end, byte in enumerate(text, 1):
        equal = match.get(byte, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        more, less = down | (~(across | up) & full), up & across
        score += bool(more & top) - bool(less & top)
        more, less = (more << 1) & full, (less << 1) & full
        up, down = less | (~(across | more) & full), more & across
        if score < best[0]:
            best = (score, end)
    return best


class Items:
    """Benchmark items and the keys of the walks from each of their words.

    A short item is cut into one part more than it may have edits, so one part at least is
    in any copy as it is. These parts are looked up at every byte of a text.
    """

    def __init__(self, rows: list[tuple[int, str]], most_edits: float):
        words = Words(pa.array([text for _, text in rows], pa.string()))
        data = _plain(words)
        self.ids = [i for i, _ in rows]
        self.texts = [data[a : b - 1].tobytes() for a, b in zip(words.offset[:-1], words.offset[1:], strict=True)]
        owner = words.text_of_word()
        long_ = np.array([len(text) >= SHORT_BYTES for text in self.texts], bool)
        room = (words.offset[1:][owner] - words.start >= ANCHOR_BYTES) & long_[owner]
        starts, owner = words.start[room], owner[room]
        keys = _walk_keys(data, starts).reshape(-1)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.owner = np.tile(owner, SAMPLES)[order]
        self.shift = np.tile(starts - words.offset[owner], SAMPLES)[order]
        bits = 22
        self.bits = np.uint64(64 - bits)
        self.may = np.zeros(1 << bits, dtype=bool)
        self.may[self.keys >> self.bits] = True
        parts: dict[int, list[tuple[int, int, int]]] = {}
        for item, text in enumerate(self.texts):
            if 0 < len(text) < SHORT_BYTES:
                size = len(text) // (int(most_edits * len(text)) + 1)
                hashes = window_hashes(byte_codes(np.frombuffer(text, np.uint8)), size)
                parts.setdefault(size, []).extend((int(hashes[at]), item, at) for at in range(0, len(text) - size + 1, size))
        self.parts = {size: sorted(found) for size, found in parts.items()}

    def parts_in(self, data: np.ndarray) -> set[tuple[int, int]]:
        """(item, place where it would begin) for each part of a short item in the data."""
        found = set()
        codes = byte_codes(data) if self.parts else data
        for size, parts in self.parts.items():
            hashes, keys = window_hashes(codes, size), np.array([key for key, _, _ in parts], np.uint64)
            at = np.flatnonzero(members(hashes, np.unique(keys)))
            low, high = np.searchsorted(keys, hashes[at], "left"), np.searchsorted(keys, hashes[at], "right")
            for begin, first, last in zip(at.tolist(), low.tolist(), high.tolist(), strict=True):
                found.update((item, begin - shift) for _, item, shift in parts[first:last])
        return found

    def candidates(self, keys: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """(item, place where it would begin) for words whose walk agrees with an item's."""
        found = set()
        for sample in keys:
            may = np.flatnonzero(self.may[sample >> self.bits])
            low, high = np.searchsorted(self.keys, sample[may], "left"), np.searchsorted(self.keys, sample[may], "right")
            for i in np.flatnonzero(high > low):
                for k in range(low[i], high[i]):
                    found.add((int(self.owner[k]), int(starts[may[i]] - self.shift[k])))
        return found


def _leaks(items: Items, most_edits: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, limit=1 << 20):
            words = Words(batch.column("text"))
            data = _plain(words)
            ids, best = batch.column("doc_id"), {}
            for item, begin in sorted(items.candidates(_walk_keys(data, words.start), words.start) | items.parts_in(data)):
                text = items.texts[item]
                doc = int(np.searchsorted(words.offset, begin + len(text) // 2, side="right")) - 1
                if not 0 <= doc < len(words) or best.get((doc, item), (1, 0))[0] == 0:
                    continue
                allowed = int(most_edits * len(text))
                low = max(int(words.offset[doc]), begin - allowed)
                near = data[low : min(int(words.offset[doc + 1]) - 1, begin + len(text) + allowed)].tobytes()
                place = near.find(text)
                edits, end = (0, place + len(text)) if place >= 0 else edits_within(text, near)
                if edits <= allowed and (edits, 0) < best.get((doc, item), (len(text), 0)):
                    best[doc, item] = edits, low + end - int(words.offset[doc])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[doc].as_py() for doc, _ in best], pa.int64()),
                    pa.array([items.ids[item] for _, item in best], pa.int64()),
                    pa.array([e for e, _ in best.values()], pa.int32()),
                    pa.array([e for _, e in best.values()], pa.int64()),
                ],
                ["doc_id", "item_id", "edits", "end_byte"],
            )

    return find


def find_contamination(docs: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """Find the documents that hold a benchmark item with at most ``most_edits`` times its
    length in edits.

    Random walks embed edit distance into Hamming distance. Walks start at every word of
    the documents and of the items; samples of their steps are looked up, and a window of
    the item's size around each agreement is checked by its exact edit distance. Case and
    the kind of white space do not count. An item is found from any of its words, so edits
    elsewhere do not hide it. Items under 80 bytes are found from exact parts instead, which
    misses none.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. Returns (doc_id, item_id, edits, end_byte) for each pair found;
    clean documents have no row. Items go to all tasks in blocks of 20,000, each against all
    documents. Null and empty texts hold and match nothing; repeated
    rows and items are each reported; an empty table on either side gives an empty result.
    """
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.octet_length("text") > 0)
    blocks = max(1, -(-rows.count() // ITEMS_AT_ONCE))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in range(blocks):
        items = [tuple(r) for r in rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        part = texts.mapInArrow(_leaks(Items(items, most_edits), most_edits), RESULT)
        found = part if found is None else found.union(part)
    return found
