"""Run log built set-wise equals replaying the events one by one."""

from __future__ import annotations

import datetime as dt

import pytest

from lakestar.operators.scan import max_before
from lakestar.plans import runlog
from lakestar.sources.extracts import read_table


def replay(events):
    seen, runs = set(), {}
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["seq"] in seen:
            continue
        seen.add(e["seq"])
        pair = (e["data_factory"].rstrip(" ").lower(), e["pipeline"].rstrip(" ").lower())
        if e["kind"] == "start":
            if len(e["data_factory"]) <= 20 and len(e["pipeline"]) <= 30:
                runs[e["seq"]] = {"Id": e["seq"], "DataFactory": e["data_factory"], "Pipeline": e["pipeline"],
                                  "StartTime": e["event_time"], "EndTime": None, "Status": None, "Error": None, "pair": pair}
        else:
            cands = [r for r in runs.values() if r["pair"] == pair and r["Id"] < e["seq"]]
            if cands:
                r = max(cands, key=lambda r: r["Id"])
                r["EndTime"], r["Status"] = e["event_time"], e["status"]
                r["Error"] = None if e["error"] is None else e["error"][:100]
    return runs


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_run_log_matches_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    events = [r.asDict() for r in read_table(spark, folder, "run_events").collect()]
    want = replay(events)
    got = {r["Id"]: r.asDict() for r in runlog.run_status_log(spark, folder).collect()}
    assert set(got) == set(want)
    for k, r in want.items():
        for c in ["DataFactory", "Pipeline", "StartTime", "EndTime", "Status", "Error"]:
            assert got[k][c] == r[c], (k, c)


def test_max_before_matches_brute_force(spark):
    # Small made-up rows: one hot key, gaps in the order column, null values.
    rows = [("a", i, None if i % 7 == 0 else (i * 37) % 101) for i in range(0, 400, 3)]
    rows += [("b", i, i % 5) for i in (5, 9, 1000)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {(r.k, r.o): r.m for r in max_before(df, ["k"], "o", "v", "m", blocks=7).collect()}
    for k, o, _ in rows:
        prior = [v for kk, oo, v in rows if kk == k and oo < o and v is not None]
        assert got[(k, o)] == (max(prior) if prior else None)
    a_rows = [r for r in rows if r[0] == "a"]
    glob = {r.o: r.m for r in max_before(df.where("k = 'a'"), [], "o", "v", "m", blocks=5).collect()}
    for _, o, _ in a_rows:
        prior = [v for _, oo, v in a_rows if oo < o and v is not None]
        assert glob[o] == (max(prior) if prior else None)


def test_out_of_order_and_orphans(spark, sf0001):
    events = {r["seq"]: r.asDict() for r in read_table(spark, sf0001, "run_events").collect()}
    ordered = sorted(events.values(), key=lambda e: e["seq"])
    want, best = set(), None
    for e in ordered:
        if best is not None and e["event_time"] < best:
            want.add(e["seq"])
        best = e["event_time"] if best is None else max(best, e["event_time"])
    got = {r["seq"] for r in runlog.out_of_order_events(spark, sf0001).collect()}
    assert got == want
    runs = replay(list(events.values()))
    orphans = set()
    for e in ordered:
        if e["kind"] != "end":
            continue
        pair = (e["data_factory"].rstrip(" ").lower(), e["pipeline"].rstrip(" ").lower())
        if not any(r["pair"] == pair and r["Id"] < e["seq"] for r in runs.values()):
            orphans.add(e["seq"])
    assert {r["seq"] for r in runlog.orphan_run_ends(spark, sf0001).collect()} == orphans
