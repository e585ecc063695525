"""Ranked search against scores computed for every pair of query and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lakestar.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n // max(1, total)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, r, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture
def rows():
    rng = random.Random(5)
    say = lambda n: " ".join(f"W{min(int(rng.paretovariate(0.6)), 400)}" for _ in range(n))
    docs = [(i, say(rng.randrange(1, 60))) for i in range(700)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [docs[7]] * 3  # ties and repeated rows
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "w3 w5 w5"), (2003, "w1 É-w2 " * 20_000)]
    items = [(i, say(rng.randrange(1, 30))) for i in range(30)] + [(50, None), (51, ""), (52, "unseen"), (53, docs[7][1]), (54, "é É")]
    return docs, items


def test_search_matches_all_scores(spark, rows, monkeypatch):
    docs, items = rows
    monkeypatch.setattr(lexical_search, "STRETCH", 2)
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(5)
    queries = spark.createDataFrame(items + items[:2], "item_id int, text string")
    for chars in (1_000_000, 900):
        found = lexical_search.search_documents(table, queries, block_chars=chars)
        assert sorted(map(tuple, found.collect())) == ranked(docs, items)


def test_bounds_end_with_exact_scores(rows):
    docs, items = rows
    import numpy as np
    import pyarrow as pa

    queries = lexical_search.Queries([t for _, t in items])
    _, _, size, doc, term, times, *_ = queries.index(pa.array([t for _, t in docs]))
    weight = np.arange(len(queries.vocabulary)) % 7 * 1000
    shard = lexical_search.Shard.build(size, doc, term, times, weight, 700, 20_000)
    for words, repeats in queries.words:
        whole = np.zeros(len(docs), np.int64)
        for t, r in zip(words, repeats):
            own = slice(shard.first[t], shard.first[t + 1])
            whole[shard.doc[own]] += shard.impact[own] * r
        found, scores = shard.best(words, repeats, 10, 1)
        assert (whole[found] == scores).all()
        assert set(np.flatnonzero(whole >= max(1, np.sort(whole)[-10]))) <= set(found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
