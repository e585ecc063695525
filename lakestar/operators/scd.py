"""Type-1 slowly changing dimensions, computed over a whole run of batches.

Applying batches one after another to a type-1 dimension is a fold per business
key: a member's state only depends on its own rows, in batch order. Instead of
one Spark job per batch, all batches are applied in one plan:

1. keep one row per (key, batch) (identical rows collapse; of conflicting rows
   one is taken),
2. gather each key's rows in batch order - at most one per batch, so the list
   is bounded by the number of batches, however hot the key,
3. fold the list with Spark's ``aggregate`` higher-order function, which runs in
   the JVM and records every overwrite with the columns it changed,
4. number new members with ``global_rank`` by (first batch, key), which equals
   "previous maximum + rank among the batch's new keys".

Surrogate keys never change once assigned and are never reused.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_LOG_TYPE = "array<struct<batch_no:int,changed_columns:array<string>>>"


def changed(cur: Column, new: Column, attrs: Sequence[str], null_safe: bool = False) -> Column:
    """True when the incoming row overwrites the member.

    With ``null_safe=False`` (the warehouse rule) an overwrite needs some attribute
    that is non-null on both sides and different; a change only to or from null is
    not applied on its own. ``null_safe=True`` also treats null-vs-text as a change.
    """
    if null_safe:
        terms = [~cur[a].eqNullSafe(new[a]) for a in attrs]
    else:
        terms = [cur[a].isNotNull() & new[a].isNotNull() & (cur[a] != new[a]) for a in attrs]
    return reduce(lambda x, y: x | y, terms)


def differing_columns(cur: Column, new: Column, attrs: Sequence[str]) -> Column:
    """Names of the attributes that differ, in ``attrs`` order; null differs from text."""
    flags = [F.when(~cur[a].eqNullSafe(new[a]), F.lit(a)) for a in attrs]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def _batches_of_each(rows: DataFrame, key: str, payload: Sequence[str], batch_col: str) -> DataFrame:
    """Each key's rows ``h`` in batch order, one per batch: the smallest by ``payload``, nulls first."""
    one = rows.groupBy(key, batch_col).agg(F.min(F.struct(*[F.col(c) for c in payload])).alias("r"))
    return one.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(batch_col).cast("int").alias("b"), F.col("r")))).alias("h")
    )


def scd1_versions(
    rows: DataFrame, key: str, attrs: Sequence[str], insert_cols: Sequence[str] = (), batch_col: str = "batch_no"
) -> DataFrame:
    """Every state that ``scd1_fold`` takes each member through.

    Returns ``key``, ``first_batch`` and ``versions``: the batch ``b`` and row ``r`` that the
    member was made of, then those of each overwrite.
    """
    history = _batches_of_each(rows, key, [*insert_cols, *attrs], batch_col)

    def step(versions: Column, new: Column) -> Column:
        known = F.element_at(versions, -1)["r"]
        return F.when(changed(known, new["r"], attrs), F.concat(versions, F.array(new))).otherwise(versions)

    versions = F.aggregate("h", F.slice("h", 1, 1), step)
    return history.select(key, F.col("h")[0]["b"].alias("first_batch"), versions.alias("versions"))


def scd1_fold(
    rows: DataFrame,
    key: str,
    attrs: Sequence[str],
    insert_cols: Sequence[str] = (),
    batch_col: str = "batch_no",
    null_safe: bool = False,
) -> DataFrame:
    """Apply every batch's rows to an initially empty type-1 dimension.

    ``rows`` holds the accepted rows of all batches with the folded business key
    ``key``, the batch number, the attributes, and ``insert_cols`` (values kept from
    the row that created the member, such as the business-key text and its load
    date). Returns one row per member: ``key``, ``first_batch``, the insert
    columns, the final attributes, and ``changes``, the overwrites in batch order.
    """
    history = _batches_of_each(rows, key, [*insert_cols, *attrs], batch_col)
    first = F.col("h")[0]
    init = F.struct(
        F.struct(*[first["r"][a].alias(a) for a in attrs]).alias("cur"),
        F.array().cast(CHANGE_LOG_TYPE).alias("log"),
    )

    def step(acc: Column, x: Column) -> Column:
        cur, new = acc["cur"], x["r"]
        entry = F.struct(x["b"].alias("batch_no"), differing_columns(cur, new, attrs).alias("changed_columns"))
        applied = F.struct(
            F.struct(*[new[a].alias(a) for a in attrs]).alias("cur"),
            F.concat(acc["log"], F.array(entry)).alias("log"),
        )
        return F.when(changed(cur, new, attrs, null_safe), applied).otherwise(acc)

    folded = F.aggregate(F.slice("h", 2, F.greatest(F.size("h") - 1, F.lit(1))), init, step)
    # slice(h, 2, 0) is not allowed; a one-row history gives slice(h, 2, 1) = [].
    return history.select(
        F.col(key),
        first["b"].alias("first_batch"),
        *[first["r"][c].alias(c) for c in insert_cols],
        folded.alias("_s"),
    ).select(
        key,
        "first_batch",
        *insert_cols,
        *[F.col("_s.cur")[a].alias(a) for a in attrs],
        F.col("_s.log").alias("changes"),
    )
