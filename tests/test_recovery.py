"""Members of rejected extracts join the dimensions once, and their lines take the new keys."""

from __future__ import annotations

from lakestar.plans import recovery
from lakestar.plans.star import star
from lakestar.sources.extracts import read_table
from tests.small_tables import customer, line, write_tables


def test_members_of_rejected_extracts(spark, tmp_path):
    # Customer batches 2 and 3 and product batch 2 are refused for one row each.
    customers = [customer(1, "Ann"), customer(2, "bob "), customer(2, "Bob", phone="2"), customer(2, "ANN", phone="9")]
    customers += [customer(2, "Dee", city=None), customer(2, None), customer(3, "Abe"), customer(3, "BOB"), customer(3, "Eve", phone=None)]
    products = [(1, "Cars", "P1"), (2, "Boats", "P2"), (2, None, "P3")]
    sales = [line(1, 1, customer="BOB"), line(4, 2, customer="Bob", product="p2"), line(4, 3, customer="Dee"), line(4, 4, product="P3")]
    source = write_tables(spark, tmp_path / "raw", sales, customers, products)
    extracts = recovery.dimension_extracts(*(read_table(spark, source, t) for t in ("customer_rows", "product_rows")))
    once, report = recovery.recover_members(star(spark, source), extracts, str(tmp_path / "once"))
    assert {tuple(r) for r in report.collect()} == {
        ("DimCustomer", 2, "Bob", 2, 2, 20.0), ("DimCustomer", 3, "Abe", 3, 0, 0.0), ("DimProduct", 2, "P2", 2, 1, 10.0),
    }
    fact = {(r.SalesOrderId, r.CustomerSK, r.ProductSK) for r in once.table("FactSales").collect()}
    assert fact == {("1", 2, 1), ("2", 2, 2), ("3", -1, 1), ("4", 1, -1)}
    assert {(r.Name, r.Phone) for r in once.table("DimCustomer").collect()} == {("Ann", "1"), ("Bob", "2"), ("Abe", "1")}
    assert [r.Name for r in spark.read.parquet(f"{once.root}/quarantine/DimCustomer").orderBy("Name").collect()] == ["Dee", "Eve"]
    twice, report = recovery.recover_members(once, extracts, str(tmp_path / "twice"))
    assert report.count() == 0
    for table in ("DimCustomer", "DimProduct", "FactSales"):
        assert sorted(map(str, twice.table(table).collect())) == sorted(map(str, once.table(table).collect()))
