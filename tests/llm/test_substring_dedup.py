"""Repeated passages against a count of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

from lakestar.llm import substring_dedup as s


def expected(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_matches_window_count(spark):
    rng = random.Random(2)
    say = lambda n, words="abcdefgh": [rng.choice(words) * rng.randrange(1, 3) for _ in range(n)]
    passages = [say(n) for n in (11, 12, 13, 20, 60)]
    texts = []
    for _ in range(80):
        parts = [say(rng.randrange(0, 30))]
        for _ in range(rng.randrange(0, 3)):
            p = rng.choice(passages)
            a = rng.randrange(0, 5)
            parts += [p[a:], say(rng.randrange(0, 10))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for part in parts for w in part))
    texts += [texts[0], texts[1], None, "", "  ", " ".join("a" * 40), "é " * 13]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [(1, texts[1], "x"), (None, texts[2], "x")]  # a row repeated as a whole, and one without an id
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ranges string")
    got = s.remove_repeats(docs, window=12).select("text", "n_words", "n_removed", "kept_text").collect()
    want = [(r[1], *e) for r, e in zip(rows, expected([r[1] for r in rows], 12))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert s.remove_repeats(docs).count() == 0
