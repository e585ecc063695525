"""Tables are created once, and one bad row refuses a whole write."""

from __future__ import annotations

from lakestar.plans.deploy import WarehouseTables, deploy_warehouse_tables
from lakestar.specs import ALL_TABLES, DIM_PRODUCT, LAKE_LOGS


def test_writes_are_refused_whole_and_tables_keep_their_rows(spark, tmp_path):
    tables = WarehouseTables(spark, str(tmp_path))
    assert all(tables.table(spec).count() == 0 for spec in ALL_TABLES)
    assert tables.table(DIM_PRODUCT).dtypes == [("ProductSK", "bigint"), ("Code", "string"), ("Name", "string"), ("DateInserted", "date")]

    offer = lambda *rows: spark.createDataFrame(rows, "id int, value string, key string, more int")
    good = offer((1, "", "k" * 50, 0), (2, "v" * 100, "k", 0))
    assert tables.replace(LAKE_LOGS, good) == {"Id": 0, "Key": 0, "Value": 0}
    bad = offer((3, "v", "k" * 51, 0), (4, None, "k", 0), (None, "v", "k", 0), (5, "v", "k", 0))
    assert tables.replace(LAKE_LOGS, bad) == {"Id": 1, "Key": 1, "Value": 1}

    again = WarehouseTables(spark, str(tmp_path))
    assert again.locations == tables.locations
    assert {tuple(r) for r in again.table(LAKE_LOGS).collect()} == {(1, "k" * 50, ""), (2, "k", "v" * 100)}


def test_deploying_twice_gives_the_same_report(spark, sf0001, tmp_path):
    first, second = (
        sorted(map(tuple, deploy_warehouse_tables(spark, sf0001, str(tmp_path)).collect())) for _ in range(2)
    )
    assert first == second and len(first) == sum(len(spec.columns) for spec in ALL_TABLES)
    stored = {row[1]: row[7] for row in first}
    refused = {row[1] for row in first if row[6]}
    assert stored["FactSales"] > 0 and all((stored[t] == 0) == (t in refused) for t in stored)
