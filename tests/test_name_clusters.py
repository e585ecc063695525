"""Name clusters equal a brute-force all-pairs Levenshtein grouping on small data."""

from __future__ import annotations

import re

from lakestar.plans import profiles
from lakestar.sources.extracts import read_table


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def norm(s):
    s = re.sub("[�']", "", s.lower())
    return re.sub(r"\s+", " ", s).strip()


def test_clusters_match_brute_force(spark, odd):
    names = {r[0] for r in read_table(spark, odd, "customer_rows").select("CUSTOMERNAME").collect()}
    names |= {r[0] for r in read_table(spark, odd, "sales_rows").select("Customer").collect()}
    names = sorted(n for n in names if n is not None and n != "nan")
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    forms = {n: norm(n) for n in names}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if forms[a] == forms[b] or lev(forms[a], forms[b]) == 1:
                parent[find(a)] = find(b)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["name"]: (r["cluster_id"], r["cluster_size"]) for r in profiles.customer_name_clusters(spark, odd).collect()}
    assert got == want
