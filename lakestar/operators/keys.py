"""Ranking and key lookup at scale.

``global_rank`` numbers rows 1..n in a total order without a single-partition
window: rows are range-partitioned on the order, each range is numbered locally,
and a per-range offset (one row per range) is added. ``join_dimension`` broadcasts
a lookup side only after proving its row count is small, and otherwise salts the
hot keys of the join so that none of them lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.session import new_work_dir

# Largest lookup side, in rows, that a join may broadcast. Lookup sides are
# projected to a key and one or two surrogate-key columns before the check, so
# this bounds the broadcast to a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# Number of salt values used to spread a hot key over tasks when the lookup side
# is too large to broadcast.
SALT_BUCKETS = 32

# Number of keys that are spread so. A less frequent key holds too few rows to fill a task.
HOT_KEYS = 1000


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_rank(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    out: str,
    partitions: int | None = None,
    start: int | Column = 0,
) -> DataFrame:
    """Add ``out`` = ``start`` + the 1-based position of each row in ``order_cols``.

    The order must be total (no two rows tie). The range partitioning is
    checkpointed, because its bounds are sampled and must not change between the
    count pass and the numbering pass.
    """
    order = _cols(order_cols)
    # Without a set number, adaptive execution merges neighbouring ranges that are small.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: bounded by their number, so a single ordered window and
    # a broadcast are both safe here.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_range").orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out, (start_col + F.col("_offset") + F.row_number().over(local)).cast("bigint"))
        .drop("_range", "_offset")
    )


def dense_rank_within(
    df: DataFrame,
    partition_cols: Sequence[str],
    value_col: str,
    out: str,
    descending: bool = True,
) -> DataFrame:
    """Dense rank of ``value_col`` within each partition, without one task per partition.

    The distinct (partition, value) pairs are ranked globally, then each partition's
    first global position is subtracted. Equal values share a rank.
    """
    pairs = df.select(*partition_cols, value_col).distinct()
    order_value = F.col(value_col).desc() if descending else F.col(value_col).asc()
    ranked = global_rank(pairs, [*partition_cols, order_value], "_pos")
    firsts = ranked.groupBy(*partition_cols).agg(F.min("_pos").alias("_first"))
    ranked = ranked.join(firsts, list(partition_cols)).select(
        *partition_cols, value_col, (F.col("_pos") - F.col("_first") + 1).cast("int").alias(out)
    )
    return df.join(ranked, [*partition_cols, value_col], "left")


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Hashes of the most frequent keys, judged by about one row in a hundred.

    They only say how a join spreads its rows over tasks, never which rows match.
    """
    seen = rows.select(F.xxhash64(*keys).alias("_key")).sample(0.01, seed=1).groupBy("_key").count()
    return [r["_key"] for r in seen.orderBy(F.desc("count"), "_key").limit(HOT_KEYS).collect()]


def join_dimension(
    facts: DataFrame,
    lookup: DataFrame,
    fact_keys: Sequence[Column],
    lookup_keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join facts to a lookup table on ``fact_keys == lookup_keys``.

    ``lookup`` should already be projected to the key and the columns wanted.
    When its row count is proven small it is broadcast, which also makes a hot
    fact key harmless. Otherwise the shuffle join runs on (key, salt). Fact rows with a
    hot key get a salt from a hash of their own values, and only the lookup rows of hot keys
    are replicated once per salt, so a key holding a third of the facts spreads over
    ``salt_buckets`` tasks while all other lookup rows are shuffled once.
    """
    fk = [f"_fk{i}" for i in range(len(fact_keys))]
    left = facts
    for name, expr in zip(fk, fact_keys):
        left = left.withColumn(name, expr)
    cond = [F.col(a) == lookup[b] for a, b in zip(fk, lookup_keys)]
    if condition is not None:
        cond.append(condition)
    if fits_broadcast(lookup, max_rows):
        joined = left.join(F.broadcast(lookup), cond, how)
    else:
        hot = hot_keys(left, fk)
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salt_buckets)).cast("int")
        left = left.withColumn("_salt", F.when(F.xxhash64(*fk).isin(hot), salt).otherwise(0))
        # Equal keys of different types have different hashes.
        same = [F.col(b).cast(left.schema[a].dataType) for a, b in zip(fk, lookup_keys)]
        salts = F.when(F.xxhash64(*same).isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
        right = lookup.withColumn("_rsalt", F.explode(salts))
        joined = left.join(right, [*cond, F.col("_salt") == F.col("_rsalt")], how).drop("_salt", "_rsalt")
    return joined.drop(*fk, *[k for k in lookup_keys if k not in facts.columns])


def save(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, which cuts lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# A key filter has 2**20 words of 64 bits, so at most 16 MB are broadcast.
FILTER_SHIFT = 44


def flag_possible(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``possible``, which is false where ``lookup`` surely has no row with the same ``keys``.

    Wide rows that can't match so stay out of the shuffle of the exact join that follows.
    Each key sets one of 67 million bits. More keys than that leave few rows out, which
    makes the join larger but never changes its result.
    """
    key = F.xxhash64(*keys)
    word = F.shiftrightunsigned(key, FILTER_SHIFT).alias("_word")
    bit = F.expr(f"shiftleft(1L, cast(xxhash64({', '.join(keys)}) & 63 as int))")
    words = save(lookup.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits")), "filter")
    found = rows.select("*", word).join(F.broadcast(words), "_word", "left")
    hit = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return found.withColumn("possible", hit).drop("_word", "_bits")


def part_by_key(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``keys`` may be in ``lookup``, and those whose keys surely are not.

    An exact join then shuffles only the first part, and the second stays where it is.
    """
    flagged = flag_possible(rows, lookup, keys)
    return flagged.where("possible").drop("possible"), flagged.where("not possible").drop("possible")
