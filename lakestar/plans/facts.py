"""The FactSales load and the reports that follow its batches.

Loading batch ``b`` deletes every fact row whose hash equals a hash of the batch
and then inserts all of the batch's lines. Applied over batches 1..n, a hash's
rows in the final fact are exactly the lines of the *latest accepted batch*
holding that hash. The load is therefore one plan: keep each staged line whose
batch is the latest accepted batch of its hash, then resolve surrogate keys.

Surrogate keys never change once assigned, so "the member as the dimension stood
before batch ``b``" is simply a member whose creating batch is ``<= b``; the
lookups carry that condition. Unknown members get ``-1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.functions.conform import fold_key, money, unknown_member
from lakestar.operators.keys import join_dimension, part_by_key, save
from lakestar.plans.staging import accepted_lines
from lakestar.specs import FACT_SALES

FACT_COLUMNS = FACT_SALES.column_names
# Lineage kept next to each stored fact line: the batch that inserted it, its file and
# the line's own business-key texts, so late members can be repaired later.
LINEAGE_COLUMNS = ["batch_no", "source_file", "Customer", "Product", "OrderDate"]


def resolve_keys(
    lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame, as_loaded: bool = True,
    dates_as_loaded: bool = False,
) -> DataFrame:
    """Add CustomerSK, ProductSK and DateSK to staged lines (``-1`` when unknown).

    A customer or product matches ignoring case and trailing spaces. With ``as_loaded``
    it must not have been created later than the line's batch. Dates match on the
    parsed date, and with ``dates_as_loaded`` likewise on their batch.
    """
    known = lambda created: F.col(created) <= F.col("batch_no") if as_loaded else None
    cust = dim_customer.select(fold_key("Name").alias("_ck"), F.col("CustomerSK"), F.col("InsertedBatch").alias("_cb"))
    prod = dim_product.select(fold_key("Code").alias("_pk"), F.col("ProductSK"), F.col("InsertedBatch").alias("_pb"))
    date = dim_date.select(F.col("Date").alias("_dk"), F.col("DateSK"))
    out = join_dimension(lines, cust, [fold_key("Customer")], ["_ck"], condition=known("_cb"))
    out = join_dimension(out, prod, [fold_key("Product")], ["_pk"], condition=known("_pb"))
    if dates_as_loaded:
        date = dim_date.select(F.col("Date").alias("_dk"), F.col("DateSK"), F.col("InsertedBatch").alias("_db"))
    out = join_dimension(out, date, [F.col("Date")], ["_dk"], condition=F.col("_db") <= F.col("batch_no") if dates_as_loaded else None)
    return (
        out.drop("_cb", "_pb", "_db")
        .withColumn("CustomerSK", unknown_member("CustomerSK"))
        .withColumn("ProductSK", unknown_member("ProductSK"))
        .withColumn("DateSK", unknown_member("DateSK"))
    )


def fact_row(lines: DataFrame, *more: str) -> DataFrame:
    """Project keyed lines to the stored fact layout plus lineage, and ``more`` of their columns."""
    return lines.select(
        "CustomerSK", "ProductSK", "DateSK", "SalesOrderId", "LineItemId", "Quantity", "UnitPrice", "TotalAmount",
        "Status", F.col("as_of").alias("DateInserted"), "HashValue",
        "batch_no", "source_file", "Customer", "Product", F.col("Date").alias("OrderDate"), *more,
    )


def surviving_lines(staged: DataFrame) -> DataFrame:
    """Staged lines that survive all later batches: those of the latest accepted
    batch holding their hash.

    Most hashes occur in one batch only, so hashes are compared first, and whole lines are
    joined only if another batch may have theirs.
    """
    batches = staged.groupBy("HashValue").agg(F.min("batch_no").alias("_first"), F.max("batch_no").alias("_latest"))
    restated = save(batches.where("_first < _latest").select("HashValue", "_latest"), "restated")
    shared, others = part_by_key(staged, restated, ["HashValue"])
    latest = shared.join(restated, "HashValue", "left").where("_latest is null or batch_no = _latest")
    return others.unionByName(latest.select(*staged.columns))


def build_fact_lines(
    staged: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """FactSales after all batches, with lineage columns, from the lines of accepted batches."""
    return fact_row(resolve_keys(surviving_lines(staged), dim_customer, dim_product, dim_date))


def _star(spark: SparkSession, source_dir: str):
    from lakestar.plans.star import star

    return star(spark, source_dir)


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """FactSales after loading every sales batch in order."""
    return _star(spark, source_dir).table("FactSales").select(*FACT_COLUMNS)


ENRICHED_COLUMNS = [c for c in FACT_COLUMNS if c != "HashValue"] + [
    "customer_name", "country", "product_code", "product_line", "order_date",
]


def enrich(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Join fact rows to the dimensions on surrogate keys (left joins; -1 gives nulls)."""
    cust = dim_customer.select(F.col("CustomerSK").alias("_c"), F.col("Name").alias("customer_name"), F.col("Country").alias("country"))
    prod = dim_product.select(F.col("ProductSK").alias("_p"), F.col("Code").alias("product_code"), F.col("Name").alias("product_line"))
    date = dim_date.select(F.col("DateSK").alias("_d"), F.col("Date").alias("order_date"))
    out = join_dimension(fact, cust, [F.col("CustomerSK")], ["_c"])
    out = join_dimension(out, prod, [F.col("ProductSK")], ["_p"])
    return join_dimension(out, date, [F.col("DateSK")], ["_d"])


def enriched_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines with dimension attributes, keeping the lineage columns."""
    s = _star(spark, source_dir)
    return enrich(s.table("FactSales"), s.table("DimCustomer"), s.table("DimProduct"), s.table("DimDate"))


def fact_sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide reporting view of FactSales with customer, product and date attributes."""
    return enriched_lines(spark, source_dir).select(*ENRICHED_COLUMNS)


# ------------------------------------------------------------ batch follow-up


def hash_history(lines: DataFrame) -> DataFrame:
    """Per (hash, accepted batch) of typed lines: number and amount of its lines, and the
    previous accepted batch with the hash, whose lines the load deleted, with theirs.

    A hash occurs in few batches, so the window per hash is small.
    """
    staged = accepted_lines(lines)
    per = staged.groupBy("HashValue", "batch_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("TotalAmount").cast("decimal(18,2)")).alias("amount"),
    )
    w = Window.partitionBy("HashValue").orderBy("batch_no")
    return (
        per.withColumn("previous_batch", F.lag("batch_no").over(w))
        .withColumn("previous_lines", F.lag("lines").over(w))
        .withColumn("previous_amount", F.lag("amount").over(w))
    )


def restated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines of each accepted batch whose hash matched rows already in the fact."""
    staged = accepted_lines(_star(spark, source_dir).table("SalesLines"))
    keys = staged.groupBy("HashValue", "batch_no", "SalesOrderId", "LineItemId").agg(F.count(F.lit(1)).alias("rows_inserted"))
    # Few keys share a hash, and a hash occurs in few batches.
    earlier = Window.partitionBy("HashValue").orderBy("batch_no").rangeBetween(Window.unboundedPreceding, -1)
    before = F.max("batch_no").over(earlier)
    rows = keys.withColumn("previous_batch", before).withColumn("_all", F.collect_list(F.struct("batch_no", "rows_inserted")).over(earlier))
    deleted = F.aggregate(
        "_all", F.lit(0).cast("bigint"),
        lambda n, r: n + F.when(r["batch_no"] == F.col("previous_batch"), r["rows_inserted"]).otherwise(0),
    )
    return rows.where(F.col("previous_batch").isNotNull()).select(
        "batch_no", "SalesOrderId", "LineItemId", "previous_batch", deleted.alias("rows_deleted"), "rows_inserted"
    )


def restatement_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted batch that deleted fact rows: restated hashes and amount change."""
    restated = hash_history(_star(spark, source_dir).table("SalesLines")).where(F.col("previous_batch").isNotNull())
    return restated.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("restated_keys"),
        F.sum("previous_amount").alias("_before"),
        F.sum("amount").alias("_after"),
    ).select(
        "batch_no",
        "restated_keys",
        F.col("_before").cast("double").alias("amount_before"),
        F.col("_after").cast("double").alias("amount_after"),
        (F.col("_after") - F.col("_before")).cast("double").alias("delta"),
    )


def source_target_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales batch against what the final fact holds from it, in rows and money."""
    from lakestar.sources.extracts import read_table

    s = _star(spark, source_dir)
    batches = s.table("SalesBatches")
    amounts = (
        read_table(spark, source_dir, "sales_rows")
        .groupBy(F.col("batch_no").cast("int").alias("batch_no"))
        .agg(F.sum(F.trim("TotalAmount").try_cast("decimal(18,2)")).alias("_src_amount"))
    )
    held = s.table("FactSales").groupBy("DateInserted").agg(
        F.count(F.lit(1)).alias("_fact_rows"), F.sum(F.col("TotalAmount").cast("decimal(18,2)")).alias("_fact_amount")
    )
    joined = batches.join(amounts, "batch_no", "left").join(held, F.col("as_of") == F.col("DateInserted"), "left")
    fact_rows = F.coalesce("_fact_rows", F.lit(0)).cast("bigint")
    return joined.select(
        F.col("batch_no").cast("int").alias("batch_no"),
        F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("accepted"),
        F.when(F.col("accepted"), F.col("_src_amount").cast("double")).alias("source_amount"),
        fact_rows.alias("fact_rows"),
        F.coalesce(F.col("_fact_amount").cast("double"), F.lit(0.0)).alias("fact_amount"),
        F.when(F.col("accepted"), F.col("source_rows") - fact_rows).otherwise(F.lit(0)).cast("bigint").alias("superseded_rows"),
    )


def duplicate_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines stored more than once in FactSales."""
    fact = load_fact_sales(spark, source_dir)
    rest = [c for c in FACT_COLUMNS if c not in ("DateInserted", "HashValue", "SalesOrderId", "LineItemId")]
    per_row = fact.groupBy("SalesOrderId", "LineItemId", *rest).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("SalesOrderId", "LineItemId")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .where("copies > 1")
        .select("SalesOrderId", "LineItemId", F.col("copies").cast("bigint"), F.col("distinct_rows").cast("bigint"))
    )


def unknown_member_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines pointing at the unknown member of each dimension, by load date."""
    fact = load_fact_sales(spark, source_dir)
    tagged = fact.select(
        "DateInserted",
        "TotalAmount",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("CustomerSK") == -1, F.lit("customer")),
                    F.when(F.col("ProductSK") == -1, F.lit("product")),
                    F.when(F.col("DateSK") == -1, F.lit("date")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("dimension"),
    )
    return tagged.groupBy("DateInserted", "dimension").agg(
        F.count(F.lit(1)).alias("lines"), money("TotalAmount").alias("amount")
    )


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales order: lines, units, amount, distinct customers and first order date."""
    lines = enriched_lines(spark, source_dir)
    return lines.groupBy("SalesOrderId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("total_quantity"),
        money("TotalAmount").alias("total_amount"),
        F.countDistinct("CustomerSK").alias("customers"),
        F.min("order_date").alias("first_date"),
    )


def late_member_repair(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """FactSales with ``-1`` keys replaced where the member has arrived since.

    Each stored line keeps its own customer, product and date text, which are
    matched against the final dimensions (ignoring case and trailing spaces).
    Known keys and all other columns stay. The repaired fact is published as a
    new version folder and read back.
    """
    from lakestar.session import new_work_dir

    s = _star(spark, source_dir)
    fact = s.table("FactSales")
    cust = s.table("DimCustomer").select(fold_key("Name").alias("_ck"), F.col("CustomerSK").alias("_csk"))
    prod = s.table("DimProduct").select(fold_key("Code").alias("_pk"), F.col("ProductSK").alias("_psk"))
    date = s.table("DimDate").select(F.col("Date").alias("_dk"), F.col("DateSK").alias("_dsk"))
    # Lines whose members are all known stay where they are.
    unknown = F.least("CustomerSK", "ProductSK", "DateSK") == -1
    out = join_dimension(fact.where(unknown), cust, [F.when(F.col("CustomerSK") == -1, fold_key("Customer"))], ["_ck"])
    out = join_dimension(out, prod, [F.when(F.col("ProductSK") == -1, fold_key("Product"))], ["_pk"])
    out = join_dimension(out, date, [F.when(F.col("DateSK") == -1, F.col("OrderDate"))], ["_dk"])
    repaired = out.select(
        F.when(F.col("CustomerSK") == -1, F.coalesce("_csk", F.lit(-1))).otherwise(F.col("CustomerSK")).cast("bigint").alias("CustomerSK"),
        F.when(F.col("ProductSK") == -1, F.coalesce("_psk", F.lit(-1))).otherwise(F.col("ProductSK")).cast("bigint").alias("ProductSK"),
        F.when(F.col("DateSK") == -1, F.coalesce("_dsk", F.lit(-1))).otherwise(F.col("DateSK")).cast("bigint").alias("DateSK"),
        *FACT_COLUMNS[3:],
    ).unionByName(fact.where(~unknown).select(*FACT_COLUMNS))
    path = output or new_work_dir(spark, "fact-repaired")
    repaired.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_bucketed_fact(fact: DataFrame, table_name: str, path: str, buckets: int = 64) -> DataFrame:
    """Store FactSales bucketed by (SalesOrderId, LineItemId) and read it back.

    All rows of one key land in one bucket file, so a later join or anti join of a
    batch against the fact on these keys (with the batch bucketed the same way)
    needs no shuffle of the fact.
    """
    spark = fact.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    (
        fact.repartition(buckets, "SalesOrderId", "LineItemId")
        .write.bucketBy(buckets, "SalesOrderId", "LineItemId")
        .sortBy("SalesOrderId", "LineItemId")
        .option("path", path)
        .mode("overwrite")
        .saveAsTable(table_name)
    )
    return spark.table(table_name)


def fact_bucketed_layout(spark: SparkSession, source_dir: str, buckets: int = 64) -> DataFrame:
    """FactSales written as a table bucketed by order and line into ``buckets`` buckets."""
    import uuid

    from lakestar.session import new_work_dir

    name = f"fact_sales_bucketed_{uuid.uuid4().hex[:8]}"
    return write_bucketed_fact(load_fact_sales(spark, source_dir), name, new_work_dir(spark, "fact-bucketed"), buckets)
