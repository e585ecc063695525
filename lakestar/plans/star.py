"""Build and publish the whole star from the raw extract tables.

``build_star`` runs the dimension loads, then the fact load, each as one Spark
plan over all batches, and publishes every table as a new version folder under a
warehouse root. Reports read the published tables, so the load runs once per
source and session however many reports follow (``star`` keeps the published
locations per source folder).
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.session import new_work_dir
from lakestar.specs import SPECS, enforce_contract


@dataclass
class Star:
    """Published star tables of one source, by table name."""

    spark: SparkSession
    root: str
    locations: dict[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.locations[name])

    def publish(self, name: str, df: DataFrame, version: str = "v1") -> DataFrame:
        """Write a table's next version; a row that breaks its declared rules fails the write."""
        path = f"{self.root}/{name}/{version}"
        if name in SPECS:
            df = enforce_contract(df, SPECS[name])
        df.write.mode("errorifexists").parquet(path)
        self.locations[name] = path
        return self.table(name)


def build_star(
    spark: SparkSession,
    source_dir: str | None,
    root: str | None = None,
    formats=None,
    frames: dict[str, DataFrame] | None = None,
) -> Star:
    """Load DimDate, DimCustomer, DimProduct and FactSales from ``source_dir``.

    Dimensions are published before the fact load reads them, as the nightly
    order requires; each table becomes visible only after its write committed.
    Sales lines are parsed once, into ``SalesLines``, which everything later reads.
    ``frames`` may supply the raw tables directly (by table name) instead of
    ``source_dir``; ``formats`` overrides the accepted date forms.
    """
    from lakestar.plans import dimensions as dims
    from lakestar.plans import facts
    from lakestar.plans.staging import accepted_lines, classify_sales, sales_batches, typed_lines
    from lakestar.functions.conform import DATE_FORMATS
    from lakestar.sources.extracts import read_table

    formats = tuple(formats or DATE_FORMATS)
    frames = frames or {}

    def raw(name: str) -> DataFrame:
        return frames[name] if name in frames else read_table(spark, source_dir, name)

    star_ = Star(spark, root or new_work_dir(spark, "star"))
    customer_rows, product_rows = raw("customer_rows"), raw("product_rows")
    date_rows, sales_rows = raw("date_rows"), raw("sales_rows")

    star_.publish("DimDate", dims.date_members(date_rows, formats))
    star_.publish("DimCustomer", dims.customer_members(customer_rows))
    star_.publish("DimProduct", dims.product_members(product_rows))
    lines = star_.publish("SalesLines", typed_lines(classify_sales(sales_rows, formats), formats))
    star_.publish("SalesBatches", sales_batches(lines))
    star_.publish(
        "FactSales",
        facts.build_fact_lines(
            accepted_lines(lines), star_.table("DimCustomer"), star_.table("DimProduct"), star_.table("DimDate")
        ),
    )
    return star_


_STARS: dict[tuple, Star] = {}
_LOCK = threading.Lock()


def source_state(spark: SparkSession, source_dir: str) -> tuple:
    """Number and fingerprint of the files behind a star: names, sizes and modification times."""
    paths = [f"{source_dir.rstrip('/')}/{t}.parquet" for t in ("customer_rows", "product_rows", "date_rows", "sales_rows")]
    # Only the listing is read; the content column is not selected.
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def star(spark: SparkSession, source_dir: str) -> Star:
    """The published star of ``source_dir`` in this application, built anew when its files change."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), source_state(spark, source_dir))
    with _LOCK:
        found = _STARS.get(key)
        if found is None:
            found = build_star(spark, source_dir)
            _STARS[key] = found
        return found
