"""Row identity, scratch tables and skew-safe lookups shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakestar.llm.wordhash import slices
from lakestar.operators.keys import flag_possible, save

__all__ = ["HEAVY", "NO_ID", "add_columns", "flag_possible", "join_counted", "row_id", "save", "text_key"]

# A key is heavy when it holds over 1/HEAVY of all rows, so at most HEAVY keys are.
HEAVY = 1000


def text_key(text: str = "text") -> Column:
    """Second half of a document row's identity, next to ``doc_id``.

    Ids may be null or repeat. Rows equal in id and text are interchangeable.
    """
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def join_counted(rows: DataFrame, lookup: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join to a lookup with one row per key and the number of ``rows`` that hold it.

    Counts add up to the number of rows, so fewer than ``HEAVY`` keys can each hold over
    1/HEAVY of them. Those few are broadcast, which leaves their rows where they are;
    the others are shuffled, and none of them can fill a task.
    """
    total = lookup.agg(F.sum(count)).first()[0] or 0
    is_heavy = F.col(count) * HEAVY > F.lit(total)
    heavy = F.broadcast(lookup.where(is_heavy))
    others = rows.join(F.broadcast(lookup.where(is_heavy).select(*keys)), keys, "left_anti")
    return rows.join(heavy, keys).unionByName(others.join(lookup.where(~is_heavy), keys))


def add_columns(
    df: DataFrame, compute: Callable[[pa.RecordBatch], list], schema: str, drop: tuple[str, ...] = (), text: str = "text"
) -> DataFrame:
    """Append columns computed from Arrow batches, without moving rows between tasks.

    ``compute`` gets parts of batches that hold a few megabytes of text (a longer text
    comes alone) and returns one array or list per field of ``schema``. Columns in
    ``drop``, and columns that have the name of a new one, are left out of the result.
    """
    fields = StructType.fromDDL(schema)
    df = df.drop(*[f.name for f in fields if f.name != text])
    kept = StructType([f for f in df.schema if f.name not in drop])
    result = StructType([*kept, *fields])
    kinds = [to_arrow_type(f.dataType) for f in fields]
    names, order = [f.name for f in result], [f.name for f in kept]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                new = [v.cast(k) if isinstance(v, pa.Array) else pa.array(v, k) for v, k in zip(compute(part), kinds)]
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in order], *new], names)

    return df.mapInArrow(run, result)


# Stands for a null ``doc_id`` in join keys, and comes after every other id.
NO_ID = (1 << 63) - 1


def row_id() -> Column:
    return F.coalesce(F.col("doc_id"), F.lit(NO_ID))
