"""Member histories, corrections and product pairs against literal models and made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lakestar.plans import corrections, facts, history, reports
from lakestar.plans.star import star
from lakestar.sources.extracts import read_table
from tests import batch_model
from tests.small_tables import customer, line, write_tables


def rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


def stored(rows, columns):
    return Counter(tuple(bytes(r[c]) if c == "HashValue" else r[c] for c in columns) for r in rows)


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_versions_match_the_dimension_after_each_batch(spark, folder):
    customers = rows(spark, folder, "customer_rows")
    want, known = [], {}
    for batch in sorted({r["batch_no"] for r in customers}):
        as_of = max(r["extracted_at"] for r in customers if r["batch_no"] == batch).date()
        for m in batch_model.customer_dimension(customers, upto=batch)[0].values():
            state = [m["Name"], *(m[a] for a in batch_model.ATTRS)]
            versions = known.setdefault(m["CustomerSK"], [])
            if not versions or versions[-1][0] != state:
                versions.append((state, as_of))
    for sk, versions in known.items():
        ends = [start for _, start in versions[1:]] + [None]
        want += [(sk, i, *state, start, end) for i, ((state, start), end) in enumerate(zip(versions, ends), 1)]
    assert sorted(map(tuple, history.dim_customer_history(spark, folder).collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_withdrawn_batch_leaves_no_trace(spark, folder):
    tables = {t: rows(spark, folder, t) for t in ("sales_rows", "customer_rows", "product_rows", "date_rows")}
    accepted = [r[0] for r in star(spark, folder).table("SalesBatches").where("accepted").select("batch_no").collect()]
    batch = sorted(accepted)[len(accepted) // 2] if accepted else 20
    others = [r for r in tables["sales_rows"] if r["batch_no"] != batch]
    want = batch_model.fact_load(others, tables["customer_rows"], tables["product_rows"], tables["date_rows"])
    got = corrections.withdraw_sales_batch(spark, folder, batch).collect()
    assert stored(got, facts.FACT_COLUMNS) == stored(want, facts.FACT_COLUMNS)


def test_backfill_keeps_the_latest_valid_lines(spark, folder):
    latest = defaultdict(int)
    valid = [r for r in rows(spark, folder, "sales_rows") if batch_model.line_valid(r)]
    for r in valid:
        latest[r["SalesOrderId"] + r["LineItemId"]] = max(latest[r["SalesOrderId"] + r["LineItemId"]], r["batch_no"])
    want = Counter(
        (r["SalesOrderId"], r["LineItemId"], r["Status"], r["batch_no"])
        for r in valid if latest[r["SalesOrderId"] + r["LineItemId"]] == r["batch_no"]
    )
    got = corrections.backfill_rejected_batches(spark, folder)
    assert Counter(map(tuple, got.select("SalesOrderId", "LineItemId", "Status", "batch_no").collect())) == want
    loaded = star(spark, folder)
    once = corrections.with_rejected_batches(loaded, loaded.table("FactSales"))
    twice = corrections.with_rejected_batches(loaded, once)
    assert stored(once.collect(), facts.FACT_COLUMNS) == stored(twice.collect(), facts.FACT_COLUMNS)


def test_backfilled_lines_take_current_keys(spark, tmp_path):
    sales = [line(1, 1), line(1, 2, amount="x"), line(2, 3), line(3, 3, amount="y"), line(3, 4, amount="z"), line(3, 5)]
    source = write_tables(spark, tmp_path / "raw", sales, [customer(2, "ANN ")], [(1, "Cars", "P1")])
    got = corrections.backfill_rejected_batches(spark, source, str(tmp_path / "out")).collect()
    assert {(r.SalesOrderId, r.batch_no, r.CustomerSK) for r in got} == {("1", 1, 1), ("3", 2, 1), ("5", 3, 1)}
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 3


def test_revenue_follows_the_line_of_its_batch(spark, tmp_path):
    products = [(1, "Cars", "P1"), (2, "Boats", "p1"), (2, "Cars", "P2"), (4, "Planes", "P1")]
    sales = [line(1, 1), line(2, 2), line(3, 3, amount="5"), line(4, 4), line(1, 5, product="P2"), line(3, 6, date="2022-01-01")]
    source = write_tables(spark, tmp_path / "raw", sales, products=products)
    got = {tuple(r) for r in history.revenue_moved_between_lines(spark, source).collect()}
    assert got == {
        (2021, "Cars", "Planes", 1, 10.0), (2021, "Boats", "Planes", 2, 15.0),
        (2021, "Planes", "Planes", 1, 10.0), (None, "Boats", "Planes", 1, 10.0),
    }


def test_product_pairs(spark, tmp_path, monkeypatch):
    codes = [f"P{i:02}" for i in range(12)]
    orders = {1: codes, 2: codes[:2], 3: codes[1:2], 4: ["none"], 5: [codes[0], codes[0], codes[5]]}
    sales = [line(1, o, item=str(i), product=p) for o, held in orders.items() for i, p in enumerate(held)]
    source = write_tables(spark, tmp_path / "raw", sales, products=[(1, "Cars", c) for c in codes])
    together, alone = Counter(), Counter()
    for held in orders.values():
        keys = sorted({codes.index(p) + 1 for p in held if p in codes})
        alone.update(keys)
        together.update(combinations(keys, 2))
    want = {(a, b, n, alone[a], alone[b], n * 5 / (alone[a] * alone[b])) for (a, b), n in together.items()}
    for size in (500, 3):
        monkeypatch.setattr(reports, "PAIRED_AT_ONCE", size)
        got = reports.products_bought_together(spark, source).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
