"""Small raw tables with rows made up by the tests."""

from __future__ import annotations

import datetime as dt

SALES = "SalesOrderId string, Quantity string, UnitPrice string, LineItemId string, TotalAmount string, Date string, Status string, Product string, Customer string"
CUSTOMER = "CUSTOMERNAME string, PHONE string, ADDRESSLINE1 string, ADDRESSLINE2 string, CITY string, STATE string, POSTALCODE string, COUNTRY string"
LINEAGE = ", source_file string, batch_no int, extracted_at timestamp_ntz"


def lineage(name, batch):
    return f"{name}/{batch}.csv", batch, dt.datetime(2021, 1, 1) + dt.timedelta(days=31 * batch)


def line(batch, order, item="1", customer="Ann", product="P1", amount="10.00", date="2021-01-05", file="fact/sales"):
    return (str(order), "2", "5.00", item, amount, date, "Shipped", product, customer, *lineage(file, batch))


def customer(batch, name, phone="1", city="Rome", state=None):
    return (name, phone, "1 Main St", None, city, state, "007", "Italy", *lineage("dimension/customer", batch))


def write_tables(spark, folder, sales, customers=(), products=(), dates=("2021-01-05", "2021-02-05")):
    """Write the raw tables to ``folder``; products are (batch, line, code)."""
    products = [(name, code, *lineage("dimension/product", b)) for b, name, code in products]
    dates = [(d, *lineage("dimension/date", 1)) for d in dates]
    for name, rows, columns in (
        ("sales_rows", sales, SALES),
        ("customer_rows", customers, CUSTOMER),
        ("product_rows", products, "PRODUCTLINE string, PRODUCTCODE string"),
        ("date_rows", dates, "ORDERDATE string"),
    ):
        spark.createDataFrame(list(rows), columns + LINEAGE).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
