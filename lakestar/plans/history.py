"""Past states of dimension members, which the type-1 dimensions themselves overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.conform import fold_key
from lakestar.operators.keys import global_rank, join_dimension
from lakestar.operators.scd import scd1_versions
from lakestar.plans.dimensions import CUSTOMER_ATTRS, accepted_customers, accepted_products
from lakestar.plans.star import star
from lakestar.session import new_work_dir
from lakestar.sources.extracts import read_table


def customer_versions(customer_rows: DataFrame) -> DataFrame:
    """One row per state of each customer, with the dates between which it held.

    Version 1 starts when the member is inserted, each further one when a batch overwrites
    its attributes; the current one has no end. Keys are those of DimCustomer.
    """
    members = scd1_versions(accepted_customers(customer_rows), "name_key", CUSTOMER_ATTRS, ["Name", "as_of"])
    members = global_rank(members, ["first_batch", "name_key"], "CustomerSK")
    return members.select("CustomerSK", "versions", F.posexplode("versions").alias("at", "v")).select(
        "CustomerSK",
        (F.col("at") + 1).alias("Version"),
        F.col("versions")[0]["r"]["Name"].alias("Name"),
        *[F.col("v")["r"][a].alias(a) for a in CUSTOMER_ATTRS],
        F.col("v")["r"]["as_of"].alias("ValidFrom"),
        F.get("versions", F.col("at") + 1)["r"]["as_of"].alias("ValidTo"),
    )


def dim_customer_history(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write every state of every customer to a new folder, which is complete or not there."""
    path = path or new_work_dir(spark, "customer-history")
    customer_versions(read_table(spark, source_dir, "customer_rows")).write.parquet(path)
    return spark.read.parquet(path)


def revenue_moved_between_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by order year, product line when the sale was loaded, and product line now.

    Lines are summed up per product, batch and date before any join. Each product brings its
    few versions along, so the one of a batch is found without a join over ranges.
    """
    s = star(spark, source_dir)
    sums = (
        s.table("FactSales").where("ProductSK != -1").groupBy("ProductSK", "batch_no", "DateSK")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("TotalAmount").cast("decimal(18,2)")).alias("revenue"))
    )
    versions = scd1_versions(accepted_products(read_table(spark, source_dir, "product_rows")), "code_key", ["Name"], ["Code"])
    keys = s.table("DimProduct").select("ProductSK", fold_key("Code").alias("code_key"))
    products = keys.join(versions, "code_key").select(F.col("ProductSK").alias("_p"), "versions")
    dates = s.table("DimDate").select(F.col("DateSK").alias("_d"), F.col("Year").alias("order_year"))
    rows = join_dimension(join_dimension(sums, products, [F.col("ProductSK")], ["_p"]), dates, [F.col("DateSK")], ["_d"])
    then = F.filter("versions", lambda v: v["b"] <= F.col("batch_no"))
    line = lambda versions: F.element_at(versions, -1)["r"]["Name"]
    return (
        rows.groupBy("order_year", line(then).alias("line_when_loaded"), line(F.col("versions")).alias("line_now"))
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("double").alias("revenue"))
    )
