"""Staging of sales lines: typing, validation, hashing and batch acceptance.

A sales line is valid when its keys and status are present and short enough,
its three measures are finite decimals and its date is a real calendar date in
an accepted form. A batch with any invalid line is rejected whole, exactly as the
fact load would refuse it before touching the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.conform import (
    DATE_FORMATS,
    decimal_value,
    double_value,
    hash_key,
    is_decimal_text,
    parse_date_text,
)
from lakestar.sources.extracts import read_table

# Rejection reasons, in the order they are checked.
REJECT_REASONS = (
    "missing_key", "bad_quantity", "bad_unit_price", "bad_total_amount", "bad_date", "missing_status", "too_long",
)

STAGED_COLUMNS = (
    "SalesOrderId", "Quantity", "UnitPrice", "LineItemId", "TotalAmount", "Date", "Status", "Product", "Customer",
    "HashValue", "batch_no",
)


def reject_reason(date_formats=DATE_FORMATS) -> Column:
    """First rule a raw sales line breaks, or null for a valid line."""
    too_long = (
        (F.length("SalesOrderId") > 20) | (F.length("LineItemId") > 10) | (F.length("Status") > 20)
    )
    return (
        F.when(F.col("SalesOrderId").isNull() | F.col("LineItemId").isNull(), "missing_key")
        .when(~is_decimal_text("Quantity"), "bad_quantity")
        .when(~is_decimal_text("UnitPrice"), "bad_unit_price")
        .when(~is_decimal_text("TotalAmount"), "bad_total_amount")
        .when(parse_date_text("Date", date_formats).isNull(), "bad_date")
        .when(F.col("Status").isNull(), "missing_status")
        .when(too_long, "too_long")
    )


def classify_sales(sales_rows: DataFrame, date_formats=DATE_FORMATS) -> DataFrame:
    """Raw sales rows with their rejection reason (null when valid)."""
    return sales_rows.withColumn("reason", reject_reason(date_formats))


def sales_batches(classified: DataFrame) -> DataFrame:
    """One row per batch of classified or typed lines: rows, invalid rows, acceptance and load date.

    ``as_of`` is the date of the batch's latest extraction time; it becomes the
    DateInserted of everything the batch loads.
    """
    return classified.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count("reason").alias("invalid_rows"),
        F.to_date(F.max("extracted_at")).alias("as_of"),
    ).withColumn("accepted", F.col("invalid_rows") == 0)


def typed_lines(classified: DataFrame, date_formats=DATE_FORMATS) -> DataFrame:
    """Every line typed: doubles for the measures, a date, and the MD5 key hash.

    Exact decimal copies of the measures (``*_dec``) are kept for money checks, and the
    rejection reason, the line's file and its extraction time for what follows.
    """
    return classified.select(
        "SalesOrderId",
        double_value("Quantity").alias("Quantity"),
        double_value("UnitPrice").alias("UnitPrice"),
        "LineItemId",
        double_value("TotalAmount").alias("TotalAmount"),
        parse_date_text("Date", date_formats).alias("Date"),
        "Status",
        "Product",
        "Customer",
        hash_key("SalesOrderId", "LineItemId").alias("HashValue"),
        F.col("batch_no").cast("int").alias("batch_no"),
        decimal_value("Quantity").alias("Quantity_dec"),
        decimal_value("UnitPrice").alias("UnitPrice_dec"),
        decimal_value("TotalAmount").alias("TotalAmount_dec"),
        "source_file",
        "extracted_at",
        "reason",
    )


def staged_lines(sales_rows: DataFrame, date_formats=DATE_FORMATS) -> DataFrame:
    """Typed lines of accepted batches, straight from the raw rows (see ``accepted_lines``)."""
    return accepted_lines(typed_lines(classify_sales(sales_rows, date_formats), date_formats))


def accepted_lines(typed: DataFrame) -> DataFrame:
    """Typed lines of accepted batches, with the batch's load date ``as_of``.

    Batch acceptance is decided first, as in the load itself: the batch summary
    (one row per batch, a size set by the load schedule, not by data volume) is
    computed once, and the lines are then kept with a ``batch_no IN (...)``
    filter that prunes partitions of batch-partitioned data. Every later use of
    the staged lines reuses that decision instead of re-aggregating the input.
    """
    summary = sales_batches(typed).where("accepted").select("batch_no", "as_of").collect()
    loads = {int(r["batch_no"]): r["as_of"] for r in summary}
    lines = typed.drop("reason")
    if not loads:
        return lines.where(F.lit(False)).withColumn("as_of", F.lit(None).cast("date"))
    as_of = F.create_map(*[x for b, d in sorted(loads.items()) for x in (F.lit(b), F.lit(d))])
    return lines.where(F.col("batch_no").isin(sorted(loads))).withColumn("as_of", as_of[F.col("batch_no")])


def sales_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed and hashed sales lines of every batch that passes validation."""
    staged = staged_lines(read_table(spark, source_dir, "sales_rows"))
    return staged.select(*STAGED_COLUMNS)


def sales_rejects(sales_rows: DataFrame, date_formats=DATE_FORMATS) -> DataFrame:
    """Every invalid raw sales row, repeats kept, with the first rule it breaks."""
    return (
        classify_sales(sales_rows, date_formats)
        .where(F.col("reason").isNotNull())
        .select(
            "SalesOrderId", "Quantity", "UnitPrice", "LineItemId", "TotalAmount", "Date", "Status", "Product",
            "Customer", "source_file", F.col("batch_no").cast("int").alias("batch_no"), "reason",
        )
    )


def sales_rejects_quarantine(spark: SparkSession, source_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the rejected sales rows to a quarantine table and return it."""
    from lakestar.session import new_work_dir

    path = quarantine_path or new_work_dir(spark, "sales-quarantine")
    sales_rejects(read_table(spark, source_dir, "sales_rows")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def amount_mismatch_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines whose total is not quantity times unit price (exact, to the cent)."""
    staged = staged_lines(read_table(spark, source_dir, "sales_rows"))
    expected = F.round(F.col("Quantity_dec") * F.col("UnitPrice_dec"), 2)
    diff = F.col("TotalAmount_dec") - expected
    return staged.where(F.abs(diff) > F.lit(0.005).cast("decimal(10,3)")).select(
        "batch_no", "SalesOrderId", "LineItemId", "Quantity", "UnitPrice", "TotalAmount",
        expected.cast("double").alias("expected"), diff.cast("double").alias("difference"),
    )


def late_arriving_orders(spark: SparkSession, source_dir: str, first_batch_month: str = "2021-01-01") -> DataFrame:
    """Valid lines that arrive in a batch later than their order month.

    Batch ``b`` covers the ``b``-th month counted from ``first_batch_month``.
    """
    classified = classify_sales(read_table(spark, source_dir, "sales_rows"))
    lines = typed_lines(classified).where(F.col("reason").isNull())
    start = F.to_date(F.lit(first_batch_month))
    batch_month = F.year(start) * 12 + F.month(start) + F.col("batch_no") - 1
    lag = (batch_month - (F.year("Date") * 12 + F.month("Date"))).cast("int")
    return (
        lines.withColumn("lag_months", lag)
        .where(F.col("lag_months") > 0)
        .groupBy("batch_no", "lag_months")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("TotalAmount_dec").cast("decimal(18,2)")).cast("double").alias("amount"))
    )


def hash_collision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order-line keys whose undelimited key text (and so hash) is shared."""
    keys = (
        read_table(spark, source_dir, "sales_rows")
        .where(F.col("SalesOrderId").isNotNull() & F.col("LineItemId").isNotNull())
        .select("SalesOrderId", "LineItemId")
        .distinct()
        .withColumn("hashed_text", F.concat("SalesOrderId", "LineItemId"))
    )
    groups = keys.groupBy("hashed_text").agg(F.count(F.lit(1)).alias("keys_in_group")).where("keys_in_group > 1")
    return keys.join(groups, "hashed_text").select("SalesOrderId", "LineItemId", "hashed_text", "keys_in_group")


def audit_sample_per_batch(spark: SparkSession, source_dir: str, k: int = 100, seed: int = 17) -> DataFrame:
    """A uniform random sample of ``min(k, rows)`` staged lines per accepted batch.

    Each line draws a number from a hash of ``seed``, its values and, for lines that
    repeat, a repeat number, so the sample does not depend on how files are split. The
    ``k`` smallest per batch are kept; the ``row_number() <= k`` filter lets Spark keep
    only the top ``k`` per batch in each task before the shuffle.
    """
    from pyspark.sql import Window

    staged = sales_staging(spark, source_dir)
    lines = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_n"))
    lines = lines.withColumn("_repeat", F.explode(F.sequence(F.lit(1).cast("bigint"), "_n")))
    w = Window.partitionBy("batch_no").orderBy("_draw")
    return (
        lines.withColumn("_draw", F.xxhash64(F.lit(seed), *staged.columns, "_repeat"))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .select(
            "batch_no", "SalesOrderId", "LineItemId", "Quantity", "UnitPrice", "TotalAmount", "Date", "Status",
            "Product", "Customer",
        )
    )
