"""Secret spans against Python's regular expressions. All credentials are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from lakestar.llm import secret_scan as s

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
HEX = "0123456789abcdef" * 2


def expected(text):
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def test_base_spans(spark, tmp_path):
    rng = random.Random(1)
    parts = ["Token = \"", HEX, "secret: token: abcdefgh", "AKIA", "ABCDEFGH12345678", " ", "é😀", "api_key='x.y=z/1'", "'", "password", ":=", "\n", "abc"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(300)] + [None, "", "😀" + HEX]
    rows = [(i, t, f"s{i % 7}") for i, t in enumerate(texts)] + [(None, HEX, None), (3, texts[3], "s3")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    names = ["assign", "access", "hex"]
    want = []
    for i, t, _ in rows:
        e = expected(t or "")
        listed = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in e)
        want.append((i, *[sum(x[1] == k for x in e) for k in range(3)], hashlib.sha256(listed.encode()).hexdigest()))
    got = s.secret_spans(spark, str(tmp_path)).collect()
    assert sorted((tuple(r[:5]) for r in got), key=str) == sorted(want, key=str)


def test_widely_copied_examples_stay(spark):
    shared, own, token = "f" * 30, "e1" * 15, "Zx9" * 8
    rows = [(i, f"key {shared} ends", f"owner{i}/code", None) for i in range(6)]
    rows += [(7, f'é token="{own}", and {token}.', "owner7/code", 1), (8, None, None, 2), (9, "clean", "a", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, live int")
    out = s.mask_live_secrets(docs)
    assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    assert texts == {**{r[0]: r[1] for r in rows}, 7: 'é token="<secret>", and <secret>.'}
    assert s.mask_live_secrets(docs.limit(0)).count() == 0
