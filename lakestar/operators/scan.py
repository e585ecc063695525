"""Running maximum "over earlier rows" without gathering a key in one task.

A window partitioned by a key puts every row of that key in one task; a window
with no key puts every row in one task. ``max_before`` instead cuts the order
column into fixed-width blocks:

1. each (key, block) is scanned locally with a window (blocks are bounded),
2. each block's maximum goes into a small table, one row per (key, block), whose
   running maximum over earlier blocks is the carry into the block,
3. the answer is the larger of the local running maximum and the carry.

A key holding a third of all rows is spread over as many blocks as its order
range covers, so the work stays parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.session import shuffle_partitions


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out: str,
    blocks: int | None = None,
) -> DataFrame:
    """Add ``out`` = max of ``value_col`` over rows with the same ``keys`` and a
    smaller ``order_col`` (null when there is none or all are null).

    ``order_col`` must be an integral column with distinct values per key.
    """
    keys = list(keys)
    n_blocks = blocks or max(4 * shuffle_partitions(df.sparkSession), 16)
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return df.withColumn(out, F.lit(None).cast(df.schema[value_col].dataType))
    width = max(1, -(-(hi - lo + 1) // n_blocks))
    blocked = df.withColumn("_blk", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long"))

    # Small table: one row per (key, block).
    per_block = blocked.groupBy(*keys, "_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_blk", F.max("_bmax").over(earlier).alias("_carry"))

    local = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    joined = blocked.join(carry, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.greatest(F.max(value_col).over(local), F.col("_carry"))).drop("_blk", "_carry")
