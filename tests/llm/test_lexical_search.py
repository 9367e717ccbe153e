"""Ranked search against scores of every document for every item."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from tidemark.llm import lexical_search

WORDS = [a + b for a in "ka lo mi ru te sa no vi".split() for b in "ra lin mu tos pe dan gor".split()]
ITEMS = [(0, "Kara lolin MIMU rutos"), (1, "tepe tepe sadan-nogor, kara"), (2, None), (3, "nowhere"), (None, "vira"), (1, "vigor"), (4, "éa 42")]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(3)
    out = []
    for i in range(900):
        words = rng.choices(WORDS, weights=[1 / (k + 1) for k in range(len(WORDS))], k=rng.choice([1, 5, 40, 200]))
        out.append((i * 7919 % 1009, rng.choice([" ", ". ", "\n"]).join(words), "clash"))
    copies = [(2000 + i, "kara tepe sadan vigor", "clash") for i in range(30)]
    return out + copies + [out[0], (3000, None, ""), (3001, " .", ""), (3002, "kara " * 100_000 + "éa", ""), (None, "kara", "")]


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(texts: list[tuple], items: list[tuple]) -> set[tuple]:
    counts = [(i, collections.Counter(terms(t))) for i, t, _ in texts if i is not None]
    docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    out = set()
    for item, wanted in asked.items():
        found = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * docs // total
            score = sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            if score:
                found.append((-score, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:10], 1)}
    return out


@pytest.mark.parametrize("at_once", [500, 2])
def test_search_equals_scores_of_all(spark, texts, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    docs = spark.createDataFrame(texts, "doc_id long, text string, item string").repartition(5)
    found = lexical_search.search(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == expected(texts, ITEMS)


def test_bounds_exclude_most_documents(spark, texts):
    docs = spark.createDataFrame([t[:2] for t in texts if t[0] is not None], "doc_id long, text string")
    items = lexical_search.Items.of(spark.createDataFrame(ITEMS[:1], "item_id long, text string").toArrow())
    signatures = lexical_search.index(docs, items)
    scale = lexical_search.measure(signatures, items)
    tenth = min(s for *_, s in expected(texts, ITEMS[:1]))
    left = lexical_search.candidates(signatures, items, scale, np.array([tenth])).count()
    assert 10 <= left < len(texts) / 2


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts[:3], "doc_id long, text string, item string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
