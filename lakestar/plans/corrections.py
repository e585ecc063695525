"""Corrections of a loaded FactSales: take a batch out, or bring rejected batches in.

A load keeps, for each hash, the lines of the latest batch that has one. So a correction
only has to look at the hashes of the batches it is about, and finds the lines it needs
among the staged ones. The corrected fact is written to a new folder; dimensions stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.operators.keys import part_by_key, save
from lakestar.plans.facts import FACT_COLUMNS, fact_row, resolve_keys, surviving_lines
from lakestar.plans.staging import accepted_lines, sales_rejects_quarantine
from lakestar.plans.star import Star, star
from lakestar.session import new_work_dir
from lakestar.specs import FACT_SALES, enforce_contract


def _publish(fact: DataFrame, path: str) -> DataFrame:
    enforce_contract(fact, FACT_SALES).write.parquet(path)
    return fact.sparkSession.read.parquet(path)


def _keyed(loaded: Star, lines: DataFrame, as_loaded: bool) -> DataFrame:
    dimensions = map(loaded.table, ("DimCustomer", "DimProduct", "DimDate"))
    return fact_row(resolve_keys(lines, *dimensions, as_loaded=as_loaded))


def without_batch(loaded: Star, fact: DataFrame, batch_no: int) -> DataFrame:
    """``fact`` as though ``batch_no`` had never been loaded.

    Its rows go. What it deleted comes back as it was, unless a later batch deleted that as
    well; rows of later batches are in the fact already.
    """
    lines = accepted_lines(loaded.table("SalesLines"))
    hashes = save(lines.where(F.col("batch_no") == batch_no).select("HashValue").distinct(), "hashes")
    others, _ = part_by_key(lines.where(F.col("batch_no") != batch_no), hashes, ["HashValue"])
    others = save(others.join(hashes, "HashValue", "left_semi"), "lines")
    deleted = surviving_lines(others).where(F.col("batch_no") < batch_no)
    return fact.where(F.col("batch_no") != batch_no).unionByName(_keyed(loaded, deleted, True).select(*fact.columns))


def withdraw_sales_batch(spark: SparkSession, source_dir: str, batch_no: int = 20, path: str | None = None) -> DataFrame:
    """Take a wrongly delivered sales batch out of FactSales and publish the result."""
    loaded = star(spark, source_dir)
    fact = without_batch(loaded, loaded.table("FactSales"), batch_no)
    return _publish(fact.select(*FACT_COLUMNS), path or new_work_dir(spark, "fact-withdrawn"))


def with_rejected_batches(loaded: Star, fact: DataFrame) -> DataFrame:
    """``fact`` with the valid lines of rejected batches, where no newer batch has their hash.

    They take their keys from the dimensions as they are now. Doing it again changes nothing.
    """
    rejected = loaded.table("SalesBatches").where("not accepted").select("batch_no", "as_of")
    lines = loaded.table("SalesLines").where("reason is null").drop("reason")
    lines = save(surviving_lines(lines.join(F.broadcast(rejected), "batch_no")), "lines")  # one row per batch
    hashes = save(lines.select("HashValue").distinct(), "hashes")
    shared, others = part_by_key(fact, hashes, ["HashValue"])
    held = shared.groupBy("HashValue").agg(F.max("batch_no").alias("_held"))
    new = lines.join(held, "HashValue", "left").where("_held is null or _held < batch_no").drop("_held")
    kept = others.unionByName(shared.join(new.select("HashValue").distinct(), "HashValue", "left_anti").select(*fact.columns))
    return kept.unionByName(_keyed(loaded, new, False).select(*fact.columns))


def backfill_rejected_batches(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Bring the sound lines of rejected batches into FactSales; the others go to a quarantine table."""
    path = (path or new_work_dir(spark, "fact-backfilled")).rstrip("/")
    sales_rejects_quarantine(spark, source_dir, f"{path}/quarantine")
    loaded = star(spark, source_dir)
    fact = with_rejected_batches(loaded, loaded.table("FactSales"))
    return _publish(fact.select(*FACT_COLUMNS, "batch_no"), f"{path}/FactSales")


def lost_to_collisions(lines: DataFrame) -> DataFrame:
    """Lines that a later batch deleted, though it holds no line of their order and line number.

    The load deletes by hash, and a hash is the same for order 1, line 11 and order 11, line 1.
    """
    by_key = lines.groupBy("HashValue", "SalesOrderId", "LineItemId").agg(F.max("batch_no").alias("batch_no"))
    # Few keys share a hash.
    latest = F.max("batch_no").over(Window.partitionBy("HashValue"))
    lost = by_key.withColumn("_latest", latest).where("batch_no < _latest").drop("_latest")
    return lines.join(lost, ["HashValue", "SalesOrderId", "LineItemId", "batch_no"], "left_semi")


def restore_collided_lines(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Bring back order lines that were deleted only because another line has their hash.

    They return as they were stored. ``restored`` marks them, and ``batch_no`` is the batch that
    inserted a line. The loaded star stays, so a second run gives the same.
    """
    loaded = star(spark, source_dir)
    back = _keyed(loaded, lost_to_collisions(accepted_lines(loaded.table("SalesLines"))), True)
    columns = [*FACT_COLUMNS, "batch_no"]
    stored = loaded.table("FactSales").select(*columns, F.lit(False).alias("restored"))
    fact = stored.unionByName(back.select(*columns, F.lit(True).alias("restored")))
    return _publish(fact, path or new_work_dir(spark, "fact-restored"))
