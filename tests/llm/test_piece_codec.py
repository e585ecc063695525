"""Piece ids against the library and against merging by repeated search."""

from __future__ import annotations

import os
import random

import sentencepiece

from lakestar.llm.piece_codec import CUTS, PieceEncoder, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def merged_by_search(encoder, text):
    """Merge the best pair of the whole text, over and over."""
    pieces = list(text)
    while True:
        pairs = [(encoder.cost[a + b], i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])) if a + b in encoder.cost]
        if not pairs:
            return pieces
        i = min(pairs)[1]
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]


def test_merges_and_cuts():
    encoder, rng = PieceEncoder(open(MODEL, "rb").read()), random.Random(3)
    assert encoder.cut.pattern == CUTS[0]
    for _ in range(300):
        text = "".join(rng.choice("aaabenst  .,_²1\né漢▁") for _ in range(rng.randrange(1, 80)))
        text = encoder.library.normalize(text)
        parts = encoder.cut.findall(text)
        assert "".join(parts) == text
        merged = merged_by_search(encoder, text)
        for merge in (encoder._merge_short, encoder._merge_long):
            assert [p for part in parts for p in merge(part)] == merged


def test_texts_match_the_library(spark):
    rng = random.Random(4)
    say = lambda n: "".join(rng.choice("abcdefgst  \n\t.é¿ñ<>/s😀\0") for _ in range(n))
    texts = [say(rng.randrange(300)) for _ in range(200)]
    texts += [None, "", " ", "   a  ", "</s><0x0A><unk>", "a" * 50_000, say(100_000), "같은 말 漢字​"]
    rows = [(None if i == 5 else i, t, "old") for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, tokens string")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    out = encode_texts(docs, MODEL).collect()
    assert len(out) == len(rows)
    for row in out:
        ids = library.encode(row.text or "", add_eos=True)
        assert row.tokens == ids and row.decoded == library.decode(ids) and row.agrees
    assert encode_texts(docs.limit(0), MODEL).count() == 0
