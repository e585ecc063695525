"""Built-in column expressions that conform extract text to warehouse types.

All of these stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text forms a date may take in the extracts: ISO, US month/day/year, and US with a
# time of day that is dropped.
DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "M/d/yyyy", "M/d/yyyy H:mm")

# The text the extract tool writes for a missing cell.
NULL_TOKEN = "nan"

# A finite decimal: optional sign, digits, optional point followed by digits.
# No exponent, no grouping comma, no nan or inf.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Decimal type for exact arithmetic on extract amounts, and for money sums.
EXACT_DECIMAL = "decimal(24,6)"
MONEY = "decimal(18,2)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: str | Column) -> Column:
    """Business-key comparison form: lower case with trailing spaces removed.

    This is how the warehouse compares customer names, product codes, settings keys
    and pipeline names.
    """
    return F.lower(F.rtrim(col_of(c)))


def is_decimal_text(c: str | Column) -> Column:
    """True when the text, without surrounding spaces, is a finite decimal."""
    return F.coalesce(F.trim(col_of(c)).rlike(DECIMAL_TEXT), F.lit(False))


def decimal_value(c: str | Column, dtype: str = EXACT_DECIMAL) -> Column:
    """Exact decimal value of valid decimal text, else null."""
    return F.when(is_decimal_text(c), F.trim(col_of(c)).cast(dtype))


def double_value(c: str | Column) -> Column:
    """Double value of valid decimal text, else null (so nan and inf never load)."""
    return F.when(is_decimal_text(c), F.trim(col_of(c)).cast("double"))


def parse_date_text(c: str | Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Date written in one of ``formats``; null when no form fits a real date.

    Parsing is strict, so ``2022-02-30`` or ``31/12/2022`` give null rather than a
    rolled-over date. Failed attempts are slow, so a form is only tried on text that has
    its separators.
    """
    col = col_of(c)

    def parsed(fmt: str) -> Column:
        attempt = F.try_to_timestamp(col, F.lit(fmt))
        marks = [col.contains(mark) for mark in "-/:" if mark in fmt]
        return F.when(reduce(Column.__and__, marks), attempt) if marks else attempt

    return F.coalesce(*map(parsed, formats)).cast("date")


def hash_key(*cols: str | Column) -> Column:
    """16-byte MD5 of the key texts joined with no separator.

    Without a separator ``('101', '11')`` and ``('1011', '1')`` share a hash; the
    loaders match on this value deliberately and the collision report finds them.
    """
    return F.unhex(F.md5(F.concat(*[col_of(c) for c in cols])))


def null_sentinels(df: DataFrame, cols: Iterable[str], token: str = NULL_TOKEN) -> DataFrame:
    """Turn the missing-value token into a real null in the given columns."""
    out = df
    for name in cols:
        out = out.withColumn(name, F.nullif(F.col(name), F.lit(token)))
    return out


def unknown_member(c: str | Column) -> Column:
    """Surrogate key of the unknown member (-1) when a lookup found nothing."""
    return F.coalesce(col_of(c), F.lit(-1).cast("bigint"))


def money(c: str | Column) -> Column:
    """Sum form for money: exact decimal(18,2) sum, returned as double."""
    return F.sum(col_of(c).cast(MONEY)).cast("double")


def month_start(c: str | Column) -> Column:
    return F.trunc(col_of(c), "month")
