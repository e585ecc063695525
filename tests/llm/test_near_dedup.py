"""Near-duplicate groups against all-pairs similarity."""

from __future__ import annotations

import random
import re

from lakestar.llm import near_dedup as n
from lakestar.llm.tables import flag_possible


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(texts):
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    x, y = find(a), find(b)
                    root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_texts():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for size in [1, 3, 5, 40, 40, 90, 200]:
        base = [rng.choice(vocabulary) for _ in range(size)]
        for copy in range(25):
            own = list(base)
            for _ in range(copy * size // 200):
                own[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(own).upper() if copy % 3 else "\n".join(own))
    texts += [None, "", "  \t", "A", "a"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = n.near_duplicate_groups(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e f", 1), (3, "A b c d e f", 2), (3, "A b c d e f", 2), (None, "a b c d e f", 3), (7, None, 4), (None, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_shingles int")
    left = n.deduplicate(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[1], rows[4], rows[5]], key=str)
    assert n.deduplicate(docs.limit(0)).count() == 0


def test_key_filter_loses_no_match(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 7 = 0, null, id * 3) as k")
    lookup = rows.where("id % 50 = 0")
    flagged = flag_possible(rows, lookup, ["id", "k"])
    assert flagged.columns == ["id", "k", "possible"] and flagged.count() == 5000
    assert flagged.where("id % 50 = 0 and not possible").count() == 0
    assert flagged.where("possible").count() < 150
