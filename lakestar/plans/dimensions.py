"""Dimension loads: customers and products (type 1), dates (insert only).

Each load applies the extract's batches in order to an initially empty
dimension. A batch whose kept rows break a target limit is rejected whole and
changes nothing. Business keys match ignoring case and trailing spaces; the
member keeps the spelling of the row that created it.

All batches are applied in one Spark plan (see ``lakestar.operators.scd``); the
per-batch outcome is kept alongside (``changes`` per member, and a batch summary)
so batch-level reports need no replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.conform import DATE_FORMATS, fold_key, null_sentinels, parse_date_text
from lakestar.operators.keys import global_rank
from lakestar.operators.scd import scd1_fold
from lakestar.specs import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, violation_list
from lakestar.sources.extracts import read_table

CUSTOMER_ATTRS = list(DIM_CUSTOMER.attributes)
CUSTOMER_COLUMNS = DIM_CUSTOMER.column_names
PRODUCT_COLUMNS = DIM_PRODUCT.column_names
DATE_COLUMNS = DIM_DATE.column_names

# Customer extract columns and the dimension columns they bind to, by position.
CUSTOMER_BINDING = (
    ("CUSTOMERNAME", "Name"),
    ("PHONE", "Phone"),
    ("ADDRESSLINE1", "AddressLine1"),
    ("ADDRESSLINE2", "AddressLine2"),
    ("CITY", "City"),
    ("STATE", "State"),
    ("POSTALCODE", "PostalCode"),
    ("COUNTRY", "Country"),
)
# Columns where the extract's missing-value token stands for null.
CUSTOMER_NULLABLE_TEXT = ("AddressLine2", "State", "PostalCode")


def _upto(df: DataFrame, up_to_batch: int | None) -> DataFrame:
    return df if up_to_batch is None else df.where(F.col("batch_no") <= up_to_batch)


# ---------------------------------------------------------------- customers


def conform_customers(customer_rows: DataFrame) -> DataFrame:
    """Customer rows as the load stages them: bound names, ``nan`` made null in the
    three optional columns, and the folded business key ``name_key``."""
    bound = customer_rows.select(
        *[F.col(src).alias(dst) for src, dst in CUSTOMER_BINDING],
        F.col("batch_no").cast("int").alias("batch_no"),
        "extracted_at",
        "source_file",
    )
    return null_sentinels(bound, CUSTOMER_NULLABLE_TEXT).withColumn("name_key", fold_key("Name"))


def customer_violations() -> F.Column:
    cols = {c: F.col(c) for c in ["Name", *CUSTOMER_ATTRS]}
    return violation_list(DIM_CUSTOMER, cols)


def customer_batches(conformed: DataFrame) -> DataFrame:
    """One row per customer batch: rows read, kept rows, acceptance and load date."""
    kept = F.col("Name").isNotNull()
    bad = kept & (F.size(customer_violations()) > 0)
    return conformed.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(kept, 1)).alias("kept_rows"),
        F.count(F.when(bad, 1)).alias("bad_rows"),
        F.to_date(F.max("extracted_at")).alias("as_of"),
    ).withColumn("accepted", F.col("bad_rows") == 0)


def accepted_customers(customer_rows: DataFrame) -> DataFrame:
    """Conformed rows with a name from accepted batches, with the batch's load date ``as_of``."""
    conformed = conform_customers(customer_rows)
    batches = customer_batches(conformed).where("accepted").select("batch_no", "as_of")
    # One row per batch: bounded by the load schedule, so it is broadcast.
    return conformed.where(F.col("Name").isNotNull()).join(F.broadcast(batches), "batch_no")


def customer_members(customer_rows: DataFrame, up_to_batch: int | None = None) -> DataFrame:
    """DimCustomer after every batch (or batches up to ``up_to_batch``).

    Extra columns: ``InsertedBatch`` (batch that created the member) and
    ``changes`` (each later overwrite: batch and changed attribute names).
    """
    rows = accepted_customers(_upto(customer_rows, up_to_batch))
    members = scd1_fold(rows, "name_key", CUSTOMER_ATTRS, insert_cols=["Name", "as_of"])
    keyed = global_rank(members, ["first_batch", "name_key"], "CustomerSK")
    return keyed.select(
        "CustomerSK",
        "Name",
        *CUSTOMER_ATTRS,
        F.col("as_of").alias("DateInserted"),
        F.col("first_batch").alias("InsertedBatch"),
        "changes",
    )


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every customer extract batch to DimCustomer (type 1, stable keys)."""
    from lakestar.plans.star import star

    return star(spark, source_dir).table("DimCustomer").select(*CUSTOMER_COLUMNS)


def dim_customer_as_of(spark: SparkSession, source_dir: str, batch_no: int = 12) -> DataFrame:
    """DimCustomer as it stood right after ``batch_no``; later batches have no effect."""
    members = customer_members(read_table(spark, source_dir, "customer_rows"), up_to_batch=batch_no)
    return members.select(*CUSTOMER_COLUMNS)


def changed_customers_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members each accepted customer batch overwrote, with the attributes changed."""
    from lakestar.plans.star import star

    members = star(spark, source_dir).table("DimCustomer")
    return members.select("CustomerSK", F.explode("changes").alias("c")).select(
        F.col("c.batch_no").cast("int").alias("batch_no"), "CustomerSK", F.col("c.changed_columns").alias("changed_columns")
    )


# ---------------------------------------------------------------- products


def conform_products(product_rows: DataFrame) -> DataFrame:
    """Product rows bound to the dimension: PRODUCTCODE is Code, PRODUCTLINE is Name."""
    return product_rows.select(
        F.col("PRODUCTCODE").alias("Code"),
        F.col("PRODUCTLINE").alias("Name"),
        F.col("batch_no").cast("int").alias("batch_no"),
        "extracted_at",
        "source_file",
    ).withColumn("code_key", fold_key("Code"))


def product_violations() -> F.Column:
    return violation_list(DIM_PRODUCT, {"Code": F.col("Code"), "Name": F.col("Name")})


def product_batches(conformed: DataFrame) -> DataFrame:
    kept = F.col("Code").isNotNull()
    bad = kept & (F.size(product_violations()) > 0)
    return conformed.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(kept, 1)).alias("kept_rows"),
        F.count(F.when(bad, 1)).alias("bad_rows"),
        F.to_date(F.max("extracted_at")).alias("as_of"),
    ).withColumn("accepted", F.col("bad_rows") == 0)


def accepted_products(product_rows: DataFrame) -> DataFrame:
    """Conformed rows with a code from accepted batches, with the batch's load date ``as_of``."""
    conformed = conform_products(product_rows)
    batches = product_batches(conformed).where("accepted").select("batch_no", "as_of")
    return conformed.where(F.col("Code").isNotNull()).join(F.broadcast(batches), "batch_no")


def product_members(product_rows: DataFrame, up_to_batch: int | None = None) -> DataFrame:
    """DimProduct after every batch, with ``InsertedBatch`` and ``changes``."""
    rows = accepted_products(_upto(product_rows, up_to_batch))
    members = scd1_fold(rows, "code_key", ["Name"], insert_cols=["Code", "as_of"])
    keyed = global_rank(members, ["first_batch", "code_key"], "ProductSK")
    return keyed.select(
        "ProductSK",
        "Code",
        "Name",
        F.col("as_of").alias("DateInserted"),
        F.col("first_batch").alias("InsertedBatch"),
        "changes",
    )


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every product extract batch to DimProduct (type 1, keyed by code)."""
    from lakestar.plans.star import star

    return star(spark, source_dir).table("DimProduct").select(*PRODUCT_COLUMNS)


# ---------------------------------------------------------------- dates


def conform_dates(date_rows: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Calendar rows without blank lines, with the parsed ``Date`` (null if no real date)."""
    return date_rows.where(F.col("ORDERDATE").isNotNull() & (F.col("ORDERDATE") != "")).select(
        "ORDERDATE",
        parse_date_text("ORDERDATE", formats).alias("Date"),
        F.col("batch_no").cast("int").alias("batch_no"),
        "extracted_at",
    )


def date_batches(date_rows: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    conformed = conform_dates(date_rows, formats)
    summary = conformed.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count(F.when(F.col("Date").isNull(), 1)).alias("bad_rows"),
        F.to_date(F.max("extracted_at")).alias("as_of"),
    )
    read = date_rows.groupBy(F.col("batch_no").cast("int").alias("batch_no")).agg(F.count(F.lit(1)).alias("rows_read"))
    return read.join(summary, "batch_no", "left").select(
        "batch_no",
        "rows_read",
        F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
        F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"),
        "as_of",
        (F.coalesce("bad_rows", F.lit(0)) == 0).alias("accepted"),
    )


def date_members(date_rows: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """DimDate: one member per distinct date, numbered in (first batch, date) order."""
    conformed = conform_dates(date_rows, formats)
    batches = date_batches(date_rows, formats).where("accepted").select("batch_no", "as_of")
    firsts = (
        conformed.join(F.broadcast(batches), "batch_no")
        .groupBy("Date")
        .agg(F.min(F.struct("batch_no", "as_of")).alias("f"))
        .select("Date", F.col("f.batch_no").alias("first_batch"), F.col("f.as_of").alias("DateInserted"))
    )
    keyed = global_rank(firsts, ["first_batch", "Date"], "DateSK")
    return keyed.select(
        "DateSK",
        "Date",
        F.year("Date").cast("int").alias("Year"),
        F.month("Date").cast("int").alias("Month"),
        F.dayofmonth("Date").cast("int").alias("Day"),
        "DateInserted",
        F.col("first_batch").alias("InsertedBatch"),
    )


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """DimDate built from the calendar extract."""
    from lakestar.plans.star import star

    return star(spark, source_dir).table("DimDate").select(*DATE_COLUMNS)
