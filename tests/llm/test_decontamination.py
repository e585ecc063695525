"""Benchmark overlap against a window-by-window search."""

from __future__ import annotations

import random
import re

import pytest

from lakestar.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own = tokens(text)
    hit, names = set(), set()
    for name, item in items:
        t = tokens(item)
        size = min(window, len(t))
        for i in range(len(t) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == t[i : i + size]:
                    hit.update(range(j, j + size))
                    names.add(str(name))
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_matches_window_search(spark, block_chars):
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["a", "B", "é", "x1", "zz"]) for _ in range(n))
    items = [(i, say(rng.randrange(0, 12))) for i in range(12)] + [(12, None), (3, "a a a a a a")]
    texts = [say(rng.randrange(0, 60)) + rng.choice(["", "!", " -- Q"]) for _ in range(60)]
    texts += [None, "", "...", texts[0], items[1][1], "a-a\x00a " * 400]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id int, text string")
    rows = d.benchmark_overlap(docs, bench, window=5, block_chars=block_chars).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == expected(r.text, items, 5), r.text


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([(1, "q w one two three four five end"), (2, "one two")], "doc_id int, text string")
    bench = spark.createDataFrame([(1, "zero one two three four five six")], "item_id int, text string")
    rows = {r.doc_id: (r.longest, r.longest_at) for r in d.benchmark_overlap(docs, bench, window=3).collect()}
    assert rows == {1: (5, 2), 2: (0, -1)}


def test_decontaminate_keeps_columns_and_clean_rows(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, passage, 5), (2, "clean text", 6), (2, "clean text", 6), (None, None, None)],
        "doc_id int, text string, n_words int",
    )
    bench = spark.createDataFrame([(1, passage)], "item_id int, text string")
    left = d.decontaminate(docs, bench)
    assert left.columns == docs.columns
    assert sorted(left.collect(), key=str) == sorted([(2, "clean text", 6), (2, "clean text", 6), (None, None, None)], key=str)
    assert d.decontaminate(docs, bench.limit(0)).count() == 4
    assert d.decontaminate(docs.limit(0), bench).count() == 0
