"""Source mixes hit their targets and repeat exactly."""

from __future__ import annotations

import random

import pytest

from lakestar.llm import mixing as m


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted([s for s in sizes if s is not None], key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        share = sum(weight[s] for s in names if s not in capped)
        level = left / share if share else 0
        over = {s for s in names if s not in capped and weight[s] * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else weight[s] * level for s in names}
        capped |= over


def made_up_documents():
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        source = rng.choice(["a", "a", "a", "a", "B", "é", "tiny" if i < 40 else "a", None])
        rows.append((i, " ".join(["w"] * int(rng.lognormvariate(3, 1.3))), source))
    rows += [(3000, None, "a"), (3001, "", "B"), (None, "x y", "B"), (5, rows[5][1], rows[5][2]), (3002, None, "silent")]
    return rows


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(m, "BLOCK", 300)
    rows = made_up_documents()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = expected_targets(sizes)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = m.mix_sources(docs).collect()
    assert len(got) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    for source, words in taken.items():
        assert abs(words - want[source]) <= 3, (source, words, want[source])
    again = m.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mixed_documents_keep_columns(spark):
    rows = [(1, "a b c", "s", 9), (1, "a b c", "s", 9), (2, "d e f", "s", None), (3, None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    out = m.mixed_documents(docs)
    assert out.columns == [*docs.columns, "copies"]
    assert {(*r[:4], r.copies) for r in out.collect()} == {(1, "a b c", "s", 9, 2), (2, "d e f", "s", None, 1)}
    assert m.mixed_documents(docs.limit(0)).count() == 0
