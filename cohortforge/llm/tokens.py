"""Token counts of documents under a public tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortforge.llm.words import sliced

if TYPE_CHECKING:
    from tokenizers import Tokenizer

BATCH_BYTES = 1 << 20
PIECE_CHARACTERS = 1 << 15
CONTEXT_TOKENS = 2048
# Between a visible character and white space no token, word or composed letter goes on.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=\s)")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    """Spark's tasks share the cores already, so the library gets one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(text: str, size: int = PIECE_CHARACTERS) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (found := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Per document, its bytes, its tokens and whether these are more than ``limit``.

    ``tokenizer_file`` is a JSON definition for the ``tokenizers`` library whose tokens do
    not span from a visible character into white space, as is usual. It is read where the
    job starts, so executors need no copy. No begin or end tokens are added; special
    strings in a text count as the library takes them by default.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns (doc_id, n_bytes,
    n_tokens, over_limit) for each row, repeated ones too. A null text is empty, a null id
    stays null, and an empty table gives an empty result. Long texts are encoded in pieces;
    only a single word is never cut, whatever its length.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in sliced(batches, limit=BATCH_BYTES):
            tokens = np.zeros(len(batch), np.int64)
            waiting, owner, size = [], [], 0
            for row, text in enumerate(batch.column("text")):
                for piece in pieces(text.as_py() or ""):
                    waiting.append(piece)
                    owner.append(row)
                    size += len(piece)
                    if size > BATCH_BYTES:
                        _add(tokenizer, tokens, waiting, owner)
                        waiting, owner, size = [], [], 0
            _add(tokenizer, tokens, waiting, owner)
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), size, pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"]
            )

    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def _add(tokenizer: Tokenizer, tokens: np.ndarray, texts: list[str], owner: list[int]) -> None:
    """Add each text's number of tokens to that of its owner."""
    np.add.at(tokens, owner, [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
