"""Ranked search, phrase mining and token counts against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from cohortforge.llm import search, tokens
from cohortforge.llm.phrases import mine_phrases
from cohortforge.llm.queries import TOKENIZER
from cohortforge.llm.search import rank_documents
from cohortforge.llm.tokens import count_tokens

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, rank int, n long, terms string, a int"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    """Random texts in which some words often follow each other, copies, nulls and odd ones."""
    rng = random.Random(11)
    words = ["The", "the", "of", "ÉTÉ", "été", "x9", "ist-es", "New", "york", "new", "York", "city", "ж", " a", "b\x00c", "long-lost"]
    chunks = [*words, "new york city", "red hot chili pepper sauce", "red hot", "of the"]
    make = lambda n: "".join(rng.choice(chunks) + rng.choice("      \t  . ,\n;!\r\n  ") for _ in range(n))
    rows = [(i, make(rng.randint(1, 120)), rng.choice(["en", "en", "fr", None])) for i in range(160)]
    rows += [(i + 200, text, lang) for i, text, lang in rows[:20]]
    return rows + [(400, None, "en"), (401, "", None), (402, " \n.", "en"), (403, "red hot " * 3000, "en"), (None, "red hot", "fr"), (7, "new york", "en")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, 1, 2, "t", 3) for row in texts], DOCS).repartition(3)


def test_ranked_documents_match_scores_of_all_documents(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 4)
    monkeypatch.setattr(search, "IMPACTS_AT_ONCE", 100)
    items = [(1, "The red hot city"), (2, "york YORK york pepper"), (3, None), (4, "..."), (5, "unseen words"), (6, "ÉTÉ x9"), (7, "sauce"), (8, "the of new york city ж b c a"), (None, "the")]
    items = [*items, *((i, f"red of {i} new") for i in range(10, 16)), (7, "a lesser text of one id")]
    got = rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    terms = [(i, Counter(TERM.findall(lower(t)))) for i, t, _ in texts if i is not None]
    n_docs, total = sum(bool(t) for _, t in terms), sum(t.total() for _, t in terms)
    found = Counter(x for _, t in terms for x in t)
    want = []
    for item, text in sorted({i: max(t or "" for j, t in items if j == i) for i, _ in items if i is not None}.items()):
        scores = []
        for i, has in terms:
            m = 75 + 25 * has.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[t] + 1))) * (1_000_000_000 * has[t] // (1000 * has[t] + 12 * m))
                for t in TERM.findall(lower(text)) if has[t]
            )
            scores += [(-score, i)] if score else []
        want += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:20], 1)]
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100
    assert rank_documents(docs.limit(0), items=spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert rank_documents(docs, items=docs.selectExpr("doc_id as item_id", "text").limit(0)).count() == 0


@pytest.mark.parametrize("absorbed", [100, 60])
def test_phrases_match_counts_of_all_runs(docs, texts, absorbed):
    least, runs, total = 30, Counter(), Counter()
    for _, text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            runs.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {x: a for x, a in runs.items() if a >= least and len(x[1]) > 1}
    inside = lambda short, long: len(short) < len(long) and any(long[i : i + len(short)] == short for i in range(len(long)))
    want = []
    for lang in total:
        rows = []
        for (of, words), a in found.items():
            if of != lang or any(o == lang and inside(words, w) and 100 * n >= absorbed * a for (o, w), n in found.items()):
                continue
            cut = lambda k: (1000 * a * total[lang] // (runs[lang, words[:k]] * runs[lang, words[k:]]), k)
            score, k = min(map(cut, range(1, len(words))))
            rows.append((-score, -a, " ".join(words).encode(), runs[lang, words[:k]], runs[lang, words[k:]]))
        want += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:12], 1)]
    got = mine_phrases(docs, least, absorbed, most=12)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 20
    assert mine_phrases(docs.limit(0)).count() == 0


def test_token_counts_equal_those_of_whole_texts(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(tokens, "PIECE_CHARACTERS", 50)
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    odd = ["a<|endoftext|>b <|startoftext|> c", "é e ́ " * 40, "y" * 70_000, "it's WE'LL  \t\n 123 " * 30, "日本語 テキスト。" * 30, "　x  \u0085y " * 40, "İstanbul ΣΑΣ " * 20]
    rows = [*((i, t) for i, t, _ in texts), *enumerate(odd, 500), (500, odd[0])]
    got = count_tokens(spark.createDataFrame([(*x, 7) for x in rows], "doc_id long, text string, n_tokens int"), file, limit=300)
    whole = Tokenizer.from_file(file)
    want = [(i, len((t or "").encode()), n := len(whole.encode(t or "", add_special_tokens=False)), n > 300) for i, t in rows]
    order = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)
    assert count_tokens(docs.limit(0), file).count() == 0
