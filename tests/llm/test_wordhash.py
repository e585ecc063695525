"""Different words have different hashes, also where sums of their bytes are equal."""

from __future__ import annotations

import pyarrow as pa

from lakestar.llm import near_dedup, substring_dedup
from lakestar.llm.wordhash import ALNUM_LOWER, PLAIN, PLAIN_LOWER, words


def crafted(n, letters="ab"):
    """Words made up for the test: weighted sums of their bytes agree in all of 64 bits."""
    return ["".join(letters[(i.bit_count() + odd) % 2] for i in range(n)) for odd in (0, 1)]


def test_words_are_told_apart():
    texts = ["a\0b", "a\1b", "a\2b", "ab", "a", "A", "é", "É", "x\x7f", *crafted(1024), *crafted(4096), *crafted(70_000)]
    for table, same in ((PLAIN, 0), (PLAIN_LOWER, 1)):
        hashes = words(pa.array(texts), table).hashes
        assert len(hashes) == len(texts) and len(set(hashes)) == len(texts) - same
    assert len(words(pa.array(["a\0b C3é-c3É"]), ALNUM_LOWER).hashes) == 4


def test_operators_tell_crafted_words_apart(spark):
    common = [f"w{i}" for i in range(40)]
    for one, other in (("x\0", "x\1"), crafted(1024)):
        texts = [" ".join([*common[:20], odd, *common[20:]]) for odd in (one, other)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        assert [r.n_removed for r in substring_dedup.remove_repeats(docs).collect()] == [0, 0]
        short = docs.selectExpr("doc_id", "array_join(slice(split(text, ' '), 17, 9), ' ') as text")
        assert near_dedup.deduplicate(short).count() == 2
