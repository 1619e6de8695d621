"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from wagespark.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _expected(docs, items, top):
    counted = [(doc_id, _terms(text)) for doc_id, text in docs]
    counted = [(doc_id, terms) for doc_id, terms in counted if terms]
    n, total = len(counted), sum(terms.total() for _, terms in counted)
    held = Counter(term for _, terms in counted for term in terms)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, terms in counted:
            m = 75 + (25 * terms.total() * n) // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                        * (10**9 * terms[term] // (1000 * terms[term] + 12 * m))
                        for term, times in _terms(text).items() if term in terms)
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0))
        out += [(item_id, rank, doc_id if known else None, -score)
                for rank, (score, known, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def _tables(spark, docs, items):
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("sample", [8, 100_000])
def test_search_equals_scoring_every_document(spark, monkeypatch, sample):
    monkeypatch.setattr(lexical_search, "SAMPLE_DOCS", sample)
    rng = random.Random(sample)
    words = [f"{a}{b}" for a in "Abcdé漢7" for b in "xYz_-ß"] + ["the"] * 8
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 20, 20, 400])))) for i in range(300)]
    docs += [(1000 + i, "same text the same") for i in range(60)]  # ties beyond the last rank
    docs += [(2000, None), (2001, ""), (2002, " .,;"), (None, "Ax the"), (2003, "the " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40])))) for i in range(12)]
    items += [(50, "same"), (51, "same same"), (52, None), (53, "unheard"), (50, "text")]
    found = lexical_search.search(*_tables(spark, docs, items), top=7).collect()
    assert sorted(map(tuple, found), key=str) == _expected(docs, items, 7)


def test_blocks_and_chunks_change_nothing(spark, monkeypatch):
    docs = [(i, f"w{i % 7} w{i % 3} w{i % 2}") for i in range(90)]
    items = [(i, f"w{i} w{i + 1}") for i in range(6)]
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 15)
    monkeypatch.setattr(lexical_search, "CHUNK_POSTINGS", 10)
    found = lexical_search.search(*_tables(spark, docs, items), top=5).collect()
    assert sorted(map(tuple, found), key=str) == _expected(docs, items, 5)


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "...")], [(1, "a")])])
def test_nothing_to_find(spark, docs, items):
    assert lexical_search.search(*_tables(spark, docs, items)).count() == 0
