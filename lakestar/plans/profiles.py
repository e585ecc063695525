"""Data-quality profiles of the extracts and settings.

These reports look at the raw extract tables before or beside the loads: how
names are spelled, which rows conflict, which values break the warehouse's
limits, which settings repeat, and what each landed file contains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.conform import DATE_FORMATS, NULL_TOKEN, fold_key, is_decimal_text, parse_date_text
from lakestar.plans.dimensions import conform_customers, conform_products
from lakestar.sources.extracts import (
    CUSTOMER_EXTRACT,
    DATE_EXTRACT,
    PRODUCT_EXTRACT,
    SALES_EXTRACT,
    read_table,
)
from lakestar.specs import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, violation_list


def new_customers_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names at the first batch that delivered them."""
    rows = read_table(spark, source_dir, "customer_rows").where(F.col("CUSTOMERNAME").isNotNull())
    per = rows.groupBy(F.col("batch_no").cast("int").alias("batch_no"), fold_key("CUSTOMERNAME").alias("name_folded")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("CUSTOMERNAME").alias("spellings")
    )
    return per.groupBy("name_folded").agg(F.min(F.struct("batch_no", "rows", "spellings")).alias("_f")).select(
        F.col("_f.batch_no").alias("batch_no"), "name_folded", F.col("_f.rows").alias("rows"),
        F.col("_f.spellings").alias("spellings"),
    )


def customer_batch_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names delivered more than once in a batch: repeats versus conflicting rows."""
    rows = read_table(spark, source_dir, "customer_rows").where(F.col("CUSTOMERNAME").isNotNull())
    keyed = rows.select(
        F.col("batch_no").cast("int").alias("batch_no"), fold_key("CUSTOMERNAME").alias("name_folded"), *CUSTOMER_EXTRACT
    )
    per_row = keyed.groupBy("batch_no", "name_folded", *CUSTOMER_EXTRACT).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("batch_no", "name_folded")
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where("rows > 1")
    )


def customer_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folded names that occur in several exact spellings across customers and sales."""
    cust = read_table(spark, source_dir, "customer_rows").select(F.col("CUSTOMERNAME").alias("name"), F.lit(1).alias("_c"), F.lit(0).alias("_s"))
    sales = read_table(spark, source_dir, "sales_rows").select(F.col("Customer").alias("name"), F.lit(0).alias("_c"), F.lit(1).alias("_s"))
    names = cust.unionByName(sales).where(F.col("name").isNotNull() & (F.col("name") != NULL_TOKEN))
    # Pre-aggregate per exact spelling, so a hot name is counted in every task.
    per = names.groupBy("name").agg(F.sum("_c").alias("_c"), F.sum("_s").alias("_s"))
    return (
        per.groupBy(fold_key("name").alias("name_folded"))
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("_c").cast("bigint").alias("customer_rows_n"),
            F.sum("_s").cast("bigint").alias("sales_rows_n"),
        )
        .where("spellings > 1")
    )


def unknown_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names used by sales lines that the final DimCustomer does not hold."""
    from lakestar.plans.star import star

    members = star(spark, source_dir).table("DimCustomer").select(fold_key("Name").alias("name_folded"))
    sales = read_table(spark, source_dir, "sales_rows").where(F.col("Customer").isNotNull())
    per = sales.groupBy(fold_key("Customer").alias("name_folded")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("batch_no").cast("int").alias("first_batch"),
        F.max("batch_no").cast("int").alias("last_batch"),
    )
    return per.join(members, "name_folded", "left_anti")


def product_line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which product lines each product code was delivered with, and when."""
    rows = read_table(spark, source_dir, "product_rows").where(
        F.col("PRODUCTCODE").isNotNull() & F.col("PRODUCTLINE").isNotNull()
    )
    pairs = rows.groupBy(fold_key("PRODUCTCODE").alias("code_folded"), "PRODUCTLINE").agg(
        F.min("batch_no").cast("int").alias("first_batch"),
        F.max("batch_no").cast("int").alias("last_batch"),
        F.count(F.lit(1)).alias("rows"),
    )
    lines = pairs.groupBy("code_folded").agg(F.count(F.lit(1)).alias("lines_for_code"))
    return pairs.join(lines, "code_folded")


def settings_lookup(spark: SparkSession, source_dir: str, wanted: list[str] | None = None) -> DataFrame:
    """Every settings value stored for each wanted key (keys fold case and trailing spaces)."""
    wanted = wanted or ["sales_path", "date_format", "unknown_member_key", "data_factory", "no_such_key"]
    keys = spark.createDataFrame([(k,) for k in wanted], "wanted_key string")
    settings = read_table(spark, source_dir, "lake_settings")
    return keys.join(settings, fold_key(keys["wanted_key"]) == fold_key(settings["key"])).select(
        "wanted_key", "id", "value"
    )


def settings_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settings keys stored more than once or with several values."""
    settings = read_table(spark, source_dir, "lake_settings")
    return (
        settings.groupBy(fold_key("key").alias("key_folded"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("value").alias("n_values"),
            F.countDistinct("key").alias("spellings"),
        )
        .where("n_rows > 1")
    )


def calendar_gaps(spark: SparkSession, source_dir: str, formats=DATE_FORMATS) -> DataFrame:
    """Days missing from the calendar extract between its first and last date."""
    dates = read_table(spark, source_dir, "date_rows").select(parse_date_text("ORDERDATE", formats).alias("d")).where(
        F.col("d").isNotNull()
    )
    present = dates.distinct()
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.join(present, "d", "left_anti").select(F.col("d").alias("missing_date"))


def generated_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """A gap-free date dimension from the first to the last valid sales date."""
    from lakestar.plans.staging import classify_sales, typed_lines

    lines = typed_lines(classify_sales(read_table(spark, source_dir, "sales_rows"))).where(F.col("reason").isNull())
    span = lines.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi")).where(F.col("lo").isNotNull())
    days = span.select("lo", F.explode(F.sequence("lo", "hi")).alias("Date"))
    return days.select(
        (F.datediff("Date", "lo") + 1).cast("bigint").alias("DateSK"),
        "Date",
        F.year("Date").cast("int").alias("Year"),
        F.month("Date").cast("int").alias("Month"),
        F.dayofmonth("Date").cast("int").alias("Day"),
    )


def extract_file_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, missing values, distinct values and longest text per file and column."""
    parts = []
    for table, cols in (
        ("customer_rows", CUSTOMER_EXTRACT),
        ("product_rows", PRODUCT_EXTRACT),
        ("date_rows", DATE_EXTRACT),
        ("sales_rows", SALES_EXTRACT),
    ):
        rows = read_table(spark, source_dir, table)
        # Each column is read and counted on its own, so a task never holds the values of all of them.
        parts += [_column_profile(rows, c).select(F.lit(table).alias("table_name"), "*") for c in cols]
    return reduce(DataFrame.unionByName, parts)


def _column_profile(rows: DataFrame, column: str) -> DataFrame:
    value = F.col(column)
    missing = value.isNull() | (value == "") | (value == NULL_TOKEN)
    # Pre-aggregate per exact value so repeated values collapse before the shuffle.
    per_value = rows.groupBy("source_file", F.when(~missing, value).alias("v")).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("missing"),
        F.count("v").alias("distinct_values"),
        F.max(F.length("v")).cast("int").alias("max_length"),
    ).select("source_file", F.lit(column).alias("column_name"), "rows", "missing", "distinct_values", "max_length")


def contract_violation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch and column: values that break NOT NULL, length and type rules."""
    from lakestar.plans.staging import classify_sales

    cust = conform_customers(read_table(spark, source_dir, "customer_rows")).where(F.col("Name").isNotNull())
    cust_v = cust.select(
        F.lit("DimCustomer").alias("table_name"),
        "batch_no",
        F.explode(violation_list(DIM_CUSTOMER, {c: F.col(c) for c in ["Name", *DIM_CUSTOMER.attributes]})).alias("_v"),
    )
    prod = conform_products(read_table(spark, source_dir, "product_rows")).where(F.col("Code").isNotNull())
    prod_v = prod.select(
        F.lit("DimProduct").alias("table_name"),
        "batch_no",
        F.explode(violation_list(DIM_PRODUCT, {"Code": F.col("Code"), "Name": F.col("Name")})).alias("_v"),
    )
    sales = classify_sales(read_table(spark, source_dir, "sales_rows"))
    # A null feeds the NOT NULL rule; other text that is no finite decimal is not_a_number.
    text = {c: F.col(c) for c in ("SalesOrderId", "LineItemId", "Status", "Quantity", "UnitPrice", "TotalAmount")}
    typed = []
    for c in ("Quantity", "UnitPrice", "TotalAmount"):
        bad_number = F.col(c).isNotNull() & ~is_decimal_text(c)
        typed.append(F.when(bad_number, F.struct(F.lit(c).alias("column_name"), F.lit("not_a_number").alias("rule"))))
    typed.append(
        F.when(
            parse_date_text("Date").isNull(), F.struct(F.lit("Date").alias("column_name"), F.lit("not_a_date").alias("rule"))
        )
    )
    sales_checks = F.concat(violation_list(FACT_SALES, text), F.filter(F.array(*typed), lambda x: x.isNotNull()))
    sales_v = sales.select(
        F.lit("FactSales").alias("table_name"), F.col("batch_no").cast("int").alias("batch_no"),
        F.explode(sales_checks).alias("_v"),
    )
    return (
        cust_v.unionByName(prod_v)
        .unionByName(sales_v)
        .groupBy("table_name", "batch_no", F.col("_v.column_name").alias("column_name"), F.col("_v.rule").alias("rule"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def name_normal_form(c) -> F.Column:
    """Lower case, U+FFFD and apostrophes removed, white-space runs collapsed, trimmed."""
    cleaned = F.regexp_replace(F.lower(c), "[�']", "")
    return F.trim(F.regexp_replace(cleaned, r"\s+", " "))


def customer_name_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer names that probably denote one customer.

    Names link when their normal forms are equal or one edit apart (Levenshtein
    distance 1 over code points); clusters are the connected components.

    One-edit links are found without comparing all pairs. Two normal forms of the
    same length that agree after deleting position ``i`` from both differ only at
    ``i``, so every group sharing (that deletion, ``i``) is a clique and is linked
    as a star to its smallest member. A form one character longer than another is
    one edit away exactly when one of its deletions equals the other form, which
    is an equi-join of deletions against the forms.
    """
    from lakestar.operators.components import connected_components

    cust = read_table(spark, source_dir, "customer_rows").select(F.col("CUSTOMERNAME").alias("name"))
    sales = read_table(spark, source_dir, "sales_rows").select(F.col("Customer").alias("name"))
    names = (
        cust.unionByName(sales)
        .where(F.col("name").isNotNull() & (F.col("name") != NULL_TOKEN))
        .distinct()
        .withColumn("norm", name_normal_form(F.col("name")))
    )
    forms = names.select("norm").distinct()
    deletions = forms.select(
        "norm", F.posexplode(F.sequence(F.lit(0), F.greatest(F.length("norm") - 1, F.lit(0)))).alias("i", "_x")
    ).where(F.length("norm") > 0).select(
        "norm",
        "i",
        F.length("norm").alias("len"),
        F.concat(F.substring("norm", 1, F.col("i")), F.expr("substring(norm, i + 2)")).alias("variant"),
    )
    stars = deletions.groupBy("variant", "i", "len").agg(F.min("norm").alias("hub"))
    substitution = deletions.join(stars, ["variant", "i", "len"]).select(F.col("norm").alias("src"), F.col("hub").alias("dst"))
    insertion = deletions.join(forms.withColumnRenamed("norm", "variant"), "variant").select(
        F.col("norm").alias("src"), F.col("variant").alias("dst")
    )
    labels = connected_components(forms.withColumnRenamed("norm", "node"), substitution.unionByName(insertion))
    clustered = names.join(labels.withColumnRenamed("node", "norm"), "norm")
    sizes = clustered.groupBy("label").agg(F.min("name").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "label").select("name", "cluster_id", "cluster_size")
