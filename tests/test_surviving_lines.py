"""Loading the fact moves only lines that another batch may restate."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakestar.plans import facts


def test_lines_of_one_batch_stay_in_their_tasks(spark):
    # Orders 0 to 9 are restated by batch 2; the other lines need no shuffle.
    order = F.col("id") % 990
    lines = spark.range(0, 1000, 1, 4).select(
        order.cast("string").cast("binary").alias("HashValue"), F.when(F.col("id") < 990, 1).otherwise(2).alias("batch_no"),
        F.spark_partition_id().alias("task"),
    )
    kept = facts.surviving_lines(lines).withColumn("now", F.spark_partition_id()).collect()
    assert len(kept) == 990 and sum(r.batch_no == 2 for r in kept) == 10
    assert sum(r.task == r.now for r in kept) >= 970
