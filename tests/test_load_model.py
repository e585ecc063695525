"""The one-plan loads equal a literal batch-by-batch application of the rules."""

from __future__ import annotations

from collections import Counter

import pytest

from lakestar.plans import dimensions, facts
from lakestar.sources.extracts import read_table
from tests import batch_model

FACT_COLS = ["CustomerSK", "ProductSK", "DateSK", "SalesOrderId", "LineItemId", "Quantity", "UnitPrice",
             "TotalAmount", "Status", "DateInserted", "HashValue"]


def rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_dim_customer_matches_model(spark, folder):
    model, log = batch_model.customer_dimension(rows(spark, folder, "customer_rows"))
    got = {r["CustomerSK"]: r.asDict() for r in dimensions.load_dim_customer(spark, folder).collect()}
    assert len(got) == len(model)
    for m in model.values():
        g = got[m["CustomerSK"]]
        for c in ["Name", *batch_model.ATTRS, "DateInserted"]:
            assert g[c] == m[c], (c, g, m)
    changes = dimensions.changed_customers_by_batch(spark, folder).collect()
    assert sorted((r["batch_no"], r["CustomerSK"], list(r["changed_columns"])) for r in changes) == sorted(log)


def test_dim_customer_as_of_matches_model(spark, folder):
    for b in (12, 24):
        model, _ = batch_model.customer_dimension(rows(spark, folder, "customer_rows"), upto=b)
        got = dimensions.dim_customer_as_of(spark, folder, b).collect()
        assert sorted((r["CustomerSK"], r["Name"], r["Phone"]) for r in got) == sorted(
            (m["CustomerSK"], m["Name"], m["Phone"]) for m in model.values()
        )


def test_dim_product_matches_model(spark, folder):
    model = batch_model.product_dimension(rows(spark, folder, "product_rows"))
    got = dimensions.load_dim_product(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (m["ProductSK"], m["Code"], m["Name"], m["DateInserted"]) for m in model.values()
    )


def test_dim_date_matches_model(spark, folder):
    model = batch_model.date_dimension(rows(spark, folder, "date_rows"))
    got = dimensions.load_dim_date(spark, folder).collect()
    assert sorted((r["DateSK"], r["Date"], r["DateInserted"]) for r in got) == sorted(
        (m["DateSK"], m["Date"], m["DateInserted"]) for m in model.values()
    )
    for r in got:
        assert (r["Year"], r["Month"], r["Day"]) == (r["Date"].year, r["Date"].month, r["Date"].day)


def test_fact_matches_model(spark, folder):
    model = batch_model.fact_load(
        rows(spark, folder, "sales_rows"), rows(spark, folder, "customer_rows"),
        rows(spark, folder, "product_rows"), rows(spark, folder, "date_rows"),
    )
    got = facts.load_fact_sales(spark, folder).collect()
    want = Counter(tuple(bytes(m[c]) if c == "HashValue" else m[c] for c in FACT_COLS) for m in model)
    have = Counter(tuple(bytes(r[c]) if c == "HashValue" else r[c] for c in FACT_COLS) for r in got)
    assert have == want
