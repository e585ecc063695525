"""Fingerprints, edited texts and the radius search against direct computation."""

from __future__ import annotations

import hashlib
import random

from lakestar.llm import fingerprints as f


def test_documents_and_their_edits(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 12))) for _ in range(400)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(30, 200))) for _ in range(60)]
    texts += ["", None, "x", texts[3], "word " * 50, "😀" * 9]
    ids = [i * 10 for i in range(len(texts))]
    rows = list(zip(ids, texts))
    spark.createDataFrame(rows[::-1] + [rows[5]], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = f.text_fingerprints(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + 1
    by_id = {r.doc_id: r for r in got}
    for i, (doc, text) in enumerate(rows):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        r = by_id[doc]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        differ = bin(int(r.fingerprint, 16) ^ int(r.edited_fingerprint, 16)).count("1")
        assert r.near_edited == 1 - differ / 128
        differ = bin(int(r.fingerprint, 16) ^ int(by_id[ids[(i + 1) % len(ids)]].fingerprint, 16)).count("1")
        assert r.near_next == 1 - differ / 128
        if i < 60:
            assert r.near_edited > r.near_next
    assert by_id[30].fingerprint == by_id[630].fingerprint
    assert by_id[60].n_near == 1 and by_id[50].n_near is None and by_id[0].n_near >= 1


def test_search_finds_all_within_radius(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(128) for _ in range(20)]
    prints = set(base)
    for b in base:
        for flips in range(1, 24):
            prints.add(b ^ sum(1 << i for i in rng.sample(range(128), flips)))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    split = lambda x: (signed(x >> 64), signed(x & ((1 << 64) - 1)))
    table = spark.createDataFrame([split(p) for p in prints], "high bigint, low bigint")
    for radius in (0, 3, 4, 20, 22):
        got = {tuple(r) for r in f.within_radius(table, table, radius).collect()}
        want = {(*split(a), *split(b), n) for a in prints for b in prints if (n := bin(a ^ b).count("1")) <= radius}
        assert got == want


def test_near_copies_are_counted(spark, tmp_path):
    # Random words, made up for the test; each copy has 3% of them replaced.
    rng = random.Random(5)
    say = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 12)))
    rows = []
    for group in range(20):
        words = [say() for _ in range(300)]
        rows.append((group * 20, " ".join(words)))
        for copy in range(1, 6):
            edited = list(words)
            for at in rng.sample(range(300), 9):
                edited[at] = say()
            rows.append((group * 20 + copy, " ".join(edited)))
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    near = [r.n_near for r in f.text_fingerprints(spark, str(tmp_path)).collect() if r.doc_id % 20 == 0]
    assert len(near) == 20 and max(near) == 6 and sum(near) >= 0.95 * 6 * 20


def test_tables_as_long_as_the_documents_are_not_collected(spark, tmp_path):
    rows = [(i, f"made up text {i}") for i in range(50)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    plan = f.text_fingerprints(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
