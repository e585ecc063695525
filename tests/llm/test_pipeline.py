"""The training pipeline on a small table. The credential is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(n)) + "."
    item = say(40)
    rows = [(i, say(60), "en", f"s{i % 3}", None) for i in range(60)]
    copy = rows[0][1].replace(".", " end.")
    secret = "Zq81" * 8
    rows += [(100, copy, "en", "s1", 5), (101, item, "en", "s1", 5), (102, "spam " * 80, "en", "s1", 5)]
    rows += [(103, f'{say(50)} token = "{secret}"', "en", "s2", 5), (104, None, None, None, None), (None, "", "en", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.cache()
        seen.append({r.doc_id: r.text for r in docs.collect()})
    clean = set(range(60)) | {103, 104, None}
    assert set(seen[0]) == clean | {100, 101}
    assert set(seen[1]) == clean | {101}
    assert set(seen[2]) == clean
    assert secret in seen[2][103] and secret not in seen[3][103]
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "copies"]
    assert {r.doc_id for r in mixed.collect()} <= clean
