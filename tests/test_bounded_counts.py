"""Reports that count many values or pairs do so in tasks of bounded size."""

from __future__ import annotations

from lakestar.plans import profiles, reports
from tests.small_tables import customer, line, write_tables


def test_file_profile_reads_columns_one_by_one(spark, tmp_path, capsys):
    sales = [line(1, 1), line(1, 1, amount="nan"), line(1, 2, amount=""), line(1, 30, amount=None)]
    source = write_tables(spark, tmp_path / "raw", sales, [customer(1, "Ann")], [(1, "Cars", "P1")])
    profile = profiles.extract_file_profile(spark, source)
    found = {r.column_name: tuple(r)[3:] for r in profile.where("table_name = 'sales_rows'").collect()}
    assert found["SalesOrderId"] == (4, 0, 3, 2) and found["TotalAmount"][:3] == (4, 3, 1)
    capsys.readouterr()
    profile.explain()
    assert "Generate" not in capsys.readouterr().out  # no task multiplies its rows by the columns


def test_pairs_are_counted_in_more_tasks_the_more_there_are(spark, tmp_path, monkeypatch):
    held = spark.createDataFrame([(o, p) for o in "ab" for p in range(4)], "SalesOrderId string, ProductSK long")
    assert reports.pairing_tasks(held) == 1 and reports.pairing_tasks(held.limit(0)) == 1
    monkeypatch.setattr(reports, "PAIRS_PER_TASK", 4)
    assert reports.pairing_tasks(held) == 4
    products = [(1, "Cars", f"P{i}") for i in (1, 2, 3)]
    sales = [line(1, order, item=str(i), product=f"P{i}") for order, items in ((1, (1, 2, 3)), (2, (1, 2))) for i in items]
    source = write_tables(spark, tmp_path / "raw", sales, [customer(1, "Ann")], products)
    pairs = {(r.product_a, r.product_b): r.orders_together for r in reports.products_bought_together(spark, source).collect()}
    assert pairs == {(1, 2): 2, (1, 3): 1, (2, 3): 1}
