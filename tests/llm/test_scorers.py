"""Quality and toxicity against held-out labels, and token counts against greedy matching."""

from __future__ import annotations

import random

import numpy as np

from lakestar.llm import quality, token_counts, toxicity


def auc(score, label):
    good, bad = np.sort(score[label == 1]), np.sort(score[label == 0])
    return (np.searchsorted(bad, good, "left") + np.searchsorted(bad, good, "right")).mean() / 2 / len(bad)


def labelled(spark, folder, scored, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", f"{label} as label")
    return scored.join(labels, "doc_id").toPandas()


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = labelled(spark, folder, toxicity.toxic_documents(spark, folder), "toxic")
    rows = rows[rows["held_out"]]
    assert auc(rows["score"].to_numpy(), rows["label"].to_numpy()) > 0.95
    assert (rows["predicted"] == rows["label"]).mean() > 0.97


def test_disguised_words_and_exceptions():
    # Cyrillic letters, digits for letters, accents and a zero-width space, made up for the test.
    assert toxicity.fold("ТRА​SH, 1d10t! Çlówn\n") == " trash idiot clown "
    lexicon = toxicity.Lexicon({"tras": 3.0, "trash can ": 0.0}, 1.0, -1.0)
    bad, fine, none = lexicon.density(["you tra5h", "the trash can here", None])
    assert bad > 0 and fine == none == 0


def test_long_words_are_learned_whole(spark):
    # Made-up words: they differ only at their ends, and one of them marks toxic texts.
    start = "q" * 60
    rows = [(i, f"{start}{'bad' if i % 2 else 'good'} and text", i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.drop("text"))
    assert f"{start}bad " in lexicon.weights
    bad, good = lexicon.score(lexicon.density([rows[1][1], rows[0][1]]))
    assert bad > 0.5 > good


def test_odd_toxicity_rows(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (None, "", 5.0), (2, "x" * 100000, None)], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id bigint, toxic int")
    for labels_ in (labels, labels.limit(0)):
        rows = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels_)).collect()
        assert len(rows) == 3 and all(0 <= r.score < 1 for r in rows)


def test_quality_on_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = labelled(spark, folder, quality.document_quality(spark, folder), "quality")
    right = rows["accepted"] == (rows["label"] == 1)
    assert right.mean() > 0.97


def test_odd_quality_rows(spark):
    rows = [(1, None, 3), (1, None, 3), (None, "", None), (2, "x" * 100000, 1), (3, "a b c", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    out = quality.score_quality(docs, quality.train_quality_model(docs))
    assert out.count() == 5
    assert quality.accept_good(docs).columns == docs.columns
    assert quality.accept_good(docs.limit(0)).count() == 0


def greedy(word, pieces):
    n = 0
    while word:
        size = next((k for k in range(len(word), 1, -1) if word[:k] in pieces), 1)
        word, n = word[size:], n + 1
    return n


def test_tokens_match_greedy_search(spark):
    rng = random.Random(9)
    say = lambda n, letters="abc": "".join(rng.choice(letters) for _ in range(n))
    pieces = {(" " * rng.randrange(2) + say(rng.randrange(1, 9))).encode() for _ in range(300)}
    texts = [" \n".join(say(rng.randrange(1, 40), "abcé") for _ in range(rng.randrange(20))) for _ in range(200)]
    texts += [None, "", say(5000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, list(pieces)).collect()}
    for i, t in enumerate(texts):
        split = (t or "").split()
        assert got[i] == (len(split), sum(greedy(b" " + w.encode(), pieces) for w in split))
