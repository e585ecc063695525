"""Reports over the loaded star.

All reports read the published FactSales joined to the final dimensions on
surrogate keys (``-1`` keys give null attributes). Money is summed as
``decimal(18,2)`` and returned as double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.functions.conform import money, month_start
from lakestar.operators.keys import dense_rank_within, join_dimension
from lakestar.plans.facts import enriched_lines, load_fact_sales

UNKNOWN = "Unknown"


def revenue_by_year_country_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines and revenue by order year, customer country and product line.

    Unknown members fall into year -1 and the ``Unknown`` country or line.
    """
    lines = enriched_lines(spark, source_dir)
    return lines.groupBy(
        F.coalesce(F.year("order_date"), F.lit(-1)).cast("int").alias("order_year"),
        F.coalesce("country", F.lit(UNKNOWN)).alias("country"),
        F.coalesce("product_line", F.lit(UNKNOWN)).alias("product_line"),
    ).agg(F.count(F.lit(1)).alias("line_count"), money("TotalAmount").alias("revenue"))


def monthly_revenue_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per month and product line, with the month's share of the line's year."""
    lines = enriched_lines(spark, source_dir).where(F.col("DateSK") != -1)
    monthly = lines.groupBy(
        month_start("order_date").alias("month"), F.coalesce("product_line", F.lit(UNKNOWN)).alias("product_line")
    ).agg(F.sum(F.col("TotalAmount").cast("decimal(18,2)")).alias("_rev"), F.sum("Quantity").alias("units"))
    # One row per (month, line): at most twelve rows per (year, line) window.
    year = Window.partitionBy(F.year("month"), "product_line")
    total = F.sum("_rev").over(year)
    return monthly.select(
        "month",
        "product_line",
        F.col("_rev").cast("double").alias("revenue"),
        "units",
        F.when(total != 0, F.col("_rev").cast("double") / total.cast("double")).alias("year_share"),
    )


def _customer_year_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = enriched_lines(spark, source_dir).where((F.col("CustomerSK") != -1) & (F.col("DateSK") != -1))
    return lines.groupBy(F.year("order_date").cast("int").alias("order_year"), "CustomerSK").agg(
        F.first("customer_name").alias("customer_name"),
        F.sum(F.col("TotalAmount").cast("decimal(18,2)")).alias("_rev"),
    )


def top_customers_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue in each order year.

    The ``row_number() <= k`` filter is planned as a per-task top-k before the
    shuffle, so each year's customers are never gathered in one task.
    """
    per = _customer_year_revenue(spark, source_dir)
    w = Window.partitionBy("order_year").orderBy(F.col("_rev").desc(), F.col("CustomerSK").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("order_year", F.col("rank").cast("int"), "CustomerSK", "customer_name", F.col("_rev").cast("double").alias("revenue"))
    )


def customer_revenue_rank_in_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every known customer's lifetime revenue, dense rank and share within its country."""
    lines = enriched_lines(spark, source_dir).where(F.col("CustomerSK") != -1)
    per = lines.groupBy("CustomerSK").agg(
        F.first("country").alias("country"), F.sum(F.col("TotalAmount").cast("decimal(18,2)")).alias("_rev")
    )
    totals = per.groupBy("country").agg(F.sum("_rev").alias("_total"))
    ranked = dense_rank_within(per, ["country"], "_rev", "country_rank")
    # One row per country: the join is keyed on a small table and planned as needed.
    return ranked.join(totals, "country").select(
        "CustomerSK",
        "country",
        F.col("_rev").cast("double").alias("revenue"),
        F.col("country_rank").cast("int"),
        F.when(F.col("_total") != 0, F.col("_rev").cast("double") / F.col("_total").cast("double")).alias("country_share"),
    )


def revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with its year-to-date total and a trailing seven-day sum.

    The daily table has one row per calendar day, so the windows over it are
    bounded by the calendar, not by the number of sales.
    """
    lines = enriched_lines(spark, source_dir).where(F.col("DateSK") != -1)
    daily = lines.groupBy("order_date").agg(F.sum(F.col("TotalAmount").cast("decimal(18,2)")).alias("_rev"))
    ytd = Window.partitionBy(F.year("order_date")).orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    # Each day's revenue counts toward itself and the six following days: a fixed
    # seven-way fan-out summed per day, instead of one window over all days.
    spread = daily.select(
        F.explode(F.sequence(F.col("order_date"), F.date_add("order_date", 6))).alias("order_date"), "_rev"
    )
    week = spread.groupBy("order_date").agg(F.sum("_rev").alias("_week"))
    return daily.join(week, "order_date", "left").select(
        "order_date",
        F.col("_rev").cast("double").alias("revenue"),
        F.sum("_rev").over(ytd).cast("double").alias("ytd_revenue"),
        F.col("_week").cast("double").alias("trailing_7d"),
    )


def status_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored order lines and amount by exact status text and order month."""
    lines = enriched_lines(spark, source_dir)
    return lines.groupBy(month_start("order_date").alias("month"), "Status").agg(
        F.count(F.lit(1)).alias("lines"), money("TotalAmount").alias("amount")
    )


def days_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days of DimDate that no stored sales line uses (Monday = 1)."""
    from lakestar.plans.star import star

    s = star(spark, source_dir)
    used = s.table("FactSales").select("DateSK").distinct()
    return s.table("DimDate").join(used, "DateSK", "left_anti").select(
        "Date", (F.weekday("Date") + 1).cast("int").alias("day_of_week")
    )


def customer_first_last_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each known customer's first and last order date, orders and active months."""
    lines = enriched_lines(spark, source_dir).where((F.col("CustomerSK") != -1) & (F.col("DateSK") != -1))
    return lines.groupBy("CustomerSK").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.countDistinct("SalesOrderId").alias("orders"),
        F.countDistinct(month_start("order_date")).alias("active_months"),
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of customers first ordering in a month, how many order again each later month."""
    lines = enriched_lines(spark, source_dir).where((F.col("CustomerSK") != -1) & (F.col("DateSK") != -1))
    active = lines.select("CustomerSK", month_start("order_date").alias("month")).distinct()
    cohorts = active.groupBy("CustomerSK").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "CustomerSK")
        .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def product_line_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product line's share of revenue within each customer country."""
    lines = enriched_lines(spark, source_dir)
    per = lines.groupBy(
        F.coalesce("country", F.lit(UNKNOWN)).alias("country"),
        F.coalesce("product_line", F.lit(UNKNOWN)).alias("product_line"),
    ).agg(F.sum(F.col("TotalAmount").cast("decimal(18,2)")).alias("_rev"))
    # One row per (country, line): the per-country window is bounded by the number of lines.
    total = F.sum("_rev").over(Window.partitionBy("country"))
    return per.select(
        "country",
        "product_line",
        F.col("_rev").cast("double").alias("revenue"),
        F.when(total != 0, F.col("_rev").cast("double") / total.cast("double")).alias("share"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying customers per order month (HyperLogLog++, 1% error)."""
    lines = enriched_lines(spark, source_dir).where((F.col("CustomerSK") != -1) & (F.col("DateSK") != -1))
    return lines.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("CustomerSK", rsd=0.01).cast("bigint").alias("customers")
    )


def approx_amount_quantiles_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per product line.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot line is
    summarised in every task before the shuffle.
    """
    lines = enriched_lines(spark, source_dir)
    q = F.percentile_approx("TotalAmount", [0.5, 0.9, 0.99], 2000)
    return (
        lines.groupBy(F.coalesce("product_line", F.lit(UNKNOWN)).alias("product_line"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("product_line", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_top_products(spark: SparkSession, source_dir: str, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of the stored sales lines, with their counts.

    Counting per product is partially aggregated in every task, so the result is
    exact at the cost of a sketch; only products over the threshold are returned.
    """
    fact = load_fact_sales(spark, source_dir)
    total = fact.count()
    counts = fact.groupBy("ProductSK").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= F.lit(total * support)).select("ProductSK", "lines")


# Products of an order that one task pairs with as many others.
PAIRED_AT_ONCE = 500
# Pairs that one task counts, on average. A pair takes about a hundred bytes while it is counted.
PAIRS_PER_TASK = 500_000


def pairing_tasks(held: DataFrame) -> int:
    """Number of tasks that pair the products of orders, so that each counts a bounded number of pairs."""
    n = F.col("n").cast("double")
    pairs = held.groupBy("SalesOrderId").agg(F.count("*").alias("n")).agg(F.sum(n * (n - 1) / 2)).first()[0] or 0
    return 1 + int(pairs / PAIRS_PER_TASK)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products ordered together, and how much more often than chance would give.

    Products of a large order are dealt into groups, and each pair of groups is joined on
    its own, so no order fills a task. Orders are counted per pair before the next shuffle.
    """
    fact = load_fact_sales(spark, source_dir)
    held = fact.where("ProductSK != -1").select("SalesOrderId", "ProductSK").distinct()
    sizes = held.groupBy("SalesOrderId").agg((1 + F.floor(F.count("*") / PAIRED_AT_ONCE)).cast("int").alias("groups"))
    dealt = held.join(sizes, "SalesOrderId").withColumn("own", F.pmod(F.xxhash64("ProductSK"), F.col("groups")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    left = dealt.select("SalesOrderId", F.col("ProductSK").alias("product_a"), F.col("own").alias("ga"), others.alias("gb"))
    right = dealt.select("SalesOrderId", F.col("ProductSK").alias("product_b"), F.col("own").alias("gb"), others.alias("ga"))
    keys = ["SalesOrderId", "ga", "gb"]
    tasks = pairing_tasks(held)
    pairs = left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = float(fact.select("SalesOrderId").distinct().count())
    each = held.groupBy("ProductSK").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = join_dimension(
            pairs, each.select(F.col("ProductSK").alias("_p"), F.col("n").alias(f"orders_{side}")), [F.col(f"product_{side}")], ["_p"]
        )
    lift = F.col("orders_together") * F.lit(orders) / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )
