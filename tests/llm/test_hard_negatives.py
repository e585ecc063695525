"""Hard negatives against scores computed for every pair of rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from lakestar.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string"


def mined(rows, step):
    """What should be found, for sound rows with different ids."""
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for anchor, v, label in rows:
        if anchor % step:
            continue
        ranked = sorted((-score(v, w), i, other == label) for i, w, other in rows if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2]][:5]:
            hard = [(-s, i) for s, i, same in ranked if not same and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out += [(anchor, positive, r, i, -p, s) for r, (s, i) in enumerate(hard, 1)]
    return sorted(out)


def test_mining_matches_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.2) for _ in range(12)] for _ in range(4)]
    near = lambda c: [round((x + rng.gauss(0, 0.1)) * 64) / 64 for x in c]  # few values, so many ties
    sound = [(i, near(centres[i % 3]), rng.choice([i % 3, 3])) for i in range(900)]
    sound += [(900, [0.0] * 12, 1), (901, [0.0] * 12, 2), (1000, sound[50][1], 1), (1010, [-9000.0] * 12, 2)]
    odd = [(1020, None, 1), (1030, [None] * 12, 1), (1040, [math.nan] * 12, 1), (1050, [math.inf] * 12, 1)]
    odd += [(1060, sound[0][1], None), (None, sound[0][1], 1), (1070, [3e38] * 12, 1), sound[10], sound[11]]
    table = spark.createDataFrame([(*r, "x") for r in sound + odd], SCHEMA).repartition(3)
    for sizes in ({}, {"SHARD": 100, "TASK": 300, "TOGETHER": 7, "BLOCK": 200}):
        for name, value in sizes.items():
            monkeypatch.setattr(hard_negatives, name, value)
        found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
        assert sorted(map(tuple, found)) == mined(sound, 10)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_short_vectors_are_filled_up(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.9], 2), (3, [], 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 58880)]


def test_reading_ends_early():
    import numpy as np

    rng = np.random.default_rng(7)
    vectors = np.zeros((8000, 8), np.int64)
    vectors[np.arange(8000), rng.integers(0, 8, 8000)] = rng.integers(1, 1000, 8000)
    shard = hard_negatives.SortedLists(np.arange(8000), np.zeros(8000, np.int64), vectors)
    anchor = np.eye(8, dtype=np.int64)[:1]
    assert shard.most_ahead(anchor, 50) < np.sort(vectors[:, 0])[-5]
    assert len(shard.read(anchor, 0, 50)) < 800
