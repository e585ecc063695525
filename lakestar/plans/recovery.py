"""Members that only rejected extracts delivered.

One invalid row keeps a whole customer or product batch out of its dimension. The sound rows
of such batches can still bring members that no other batch has; sales lines that name them
were stored with the unknown member until then.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.conform import fold_key
from lakestar.operators.keys import global_rank, join_dimension
from lakestar.operators.scd import CHANGE_LOG_TYPE
from lakestar.plans import dimensions as dims
from lakestar.plans.star import Star, star
from lakestar.session import new_work_dir
from lakestar.sources.extracts import read_table
from lakestar.specs import DIM_CUSTOMER, DIM_PRODUCT


@dataclass
class Extract:
    """Conformed rows of one dimension's extracts, their batches, and how they fit the dimension."""

    table: str
    rows: DataFrame
    batches: DataFrame
    violations: Column
    name: str
    surrogate_key: str
    attributes: tuple[str, ...]
    fact_text: str

    def rejected(self) -> DataFrame:
        """Named rows of rejected batches, with the batch's load date and the rules each row breaks."""
        batches = self.batches.where("not accepted").select("batch_no", "as_of")  # one row per batch
        named = self.rows.where(F.col(self.name).isNotNull()).withColumn("violations", self.violations)
        return named.join(F.broadcast(batches), "batch_no")


def dimension_extracts(customer_rows: DataFrame, product_rows: DataFrame) -> list[Extract]:
    customers, products = dims.conform_customers(customer_rows), dims.conform_products(product_rows)
    return [
        Extract(
            "DimCustomer", customers, dims.customer_batches(customers), dims.customer_violations(), "Name", "CustomerSK",
            tuple(DIM_CUSTOMER.attributes), "Customer",
        ),
        Extract(
            "DimProduct", products, dims.product_batches(products), dims.product_violations(), "Code", "ProductSK",
            tuple(DIM_PRODUCT.attributes), "Product",
        ),
    ]


def new_members(extract: Extract, dimension: DataFrame) -> DataFrame:
    """Sound rows of rejected batches whose name no member has, as members with the next keys.

    The first such batch makes the member; of its rows for one name, the first by text counts.
    """
    columns = [extract.name, *extract.attributes]
    sound = extract.rejected().where(F.size("violations") == 0).withColumn("_key", fold_key(extract.name))
    sound = sound.join(dimension.select(fold_key(extract.name).alias("_key")), "_key", "left_anti")
    firsts = sound.groupBy("_key").agg(F.min(F.struct("batch_no", *columns, "as_of")).alias("r"))
    top = dimension.agg(F.coalesce(F.max(extract.surrogate_key), F.lit(0))).first()[0]
    ranked = global_rank(firsts.select("_key", "r.*"), ["batch_no", "_key"], extract.surrogate_key, start=top)
    return ranked.select(
        extract.surrogate_key, *columns, F.col("as_of").alias("DateInserted"), F.col("batch_no").alias("InsertedBatch"),
        F.array().cast(CHANGE_LOG_TYPE).alias("changes"),
    )


def recover_members(loaded: Star, extracts: list[Extract], path: str) -> tuple[Star, DataFrame]:
    """Publish the star with recovered members under ``path``, and report them.

    Fact rows with an unknown customer or product take a new member's key if their line names
    it. Rows that stay out go to ``quarantine``. Over a star that was recovered before, no
    member is new and the fact stays.
    """
    out = Star(loaded.spark, path.rstrip("/"), dict(loaded.locations))
    fact = loaded.table("FactSales")
    added = {}
    for extract in extracts:
        sk = extract.surrogate_key
        extract.rejected().where(F.size("violations") > 0).write.parquet(f"{out.root}/quarantine/{extract.table}")
        dimension = loaded.table(extract.table)
        fresh = out.publish(f"{extract.table}Recovered", new_members(extract, dimension))
        out.publish(extract.table, dimension.unionByName(fresh.select(*dimension.columns)))
        added[extract.table] = fresh
        names = fresh.select(fold_key(extract.name).alias("_key"), F.col(sk).alias("_sk"))
        # Lines of known members stay where they are.
        unknown, known = fact.where(F.col(sk) == -1), fact.where(F.col(sk) != -1)
        found = join_dimension(unknown, names, [fold_key(extract.fact_text)], ["_key"]).withColumn(sk, F.coalesce("_sk", sk))
        fact = known.unionByName(found.select(*fact.columns))
    fact = out.publish("FactSales", fact.select(*loaded.table("FactSales").columns))
    reports = []
    for extract in extracts:
        sk, fresh = extract.surrogate_key, added[extract.table]
        lines = fact.join(fresh.select(sk), sk, "left_semi").groupBy(sk).agg(
            F.count("*").alias("lines"), F.sum(F.col("TotalAmount").cast("decimal(18,2)")).cast("double").alias("revenue")
        )
        reports.append(fresh.join(lines, sk, "left").select(
            F.lit(extract.table).alias("table_name"), F.col(sk).alias("member_sk"), F.col(extract.name).alias("business_key"),
            F.col("InsertedBatch").alias("batch_no"), F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        ))
    return out, reports[0].unionByName(reports[1])


def recover_rejected_members(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Add the members that only rejected extracts delivered, and give their sales lines the new keys.

    Returns one row per new member, with the lines and revenue it took over.
    """
    extracts = dimension_extracts(*(read_table(spark, source_dir, t) for t in ("customer_rows", "product_rows")))
    return recover_members(star(spark, source_dir), extracts, path or new_work_dir(spark, "star-recovered"))[1]
