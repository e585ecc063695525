"""The feed of fact changes, the run log of a load, and lines lost to colliding hashes."""

from __future__ import annotations

from collections import Counter

import pytest

from lakestar.plans import corrections, facts
from tests.small_tables import customer, line, write_tables


def key(row):
    return tuple(bytes(row[c]) if c == "HashValue" else row[c] for c in facts.FACT_COLUMNS)


@pytest.fixture
def source(spark, tmp_path):
    """Batch 2 restates order 1 and repeats a line of its own, batch 3 is refused, and batch 4
    has order 11, line 1, whose hash is that of order 1, line 11."""
    sales = [line(1, 1), line(1, 1, item="11"), line(1, 2), line(2, 1, amount="7"), line(2, 3), line(2, 3)]
    sales += [line(3, 2), line(3, 4, amount="x"), line(3, 5, amount="y"), line(3, 6, date="?"), line(4, 11), line(4, 3)]
    customers = [customer(1, "Ann"), customer(3, "Bob", city=None), customer(4, "Cy")]
    folder = write_tables(spark, tmp_path / "raw", sales, customers, [(1, "Cars", "P1")])
    settings = [(1, "date_format", "yyyy-MM-dd")]
    spark.createDataFrame(settings, "id bigint, key string, value string").write.parquet(f"{folder}/lake_settings.parquet")
    return folder


def test_collided_lines_return(spark, source):
    rows = corrections.restore_collided_lines(spark, source).collect()
    assert Counter((r.SalesOrderId, r.LineItemId, r.batch_no, r.restored) for r in rows) == {
        ("1", "1", 2, False): 1, ("2", "1", 1, False): 1, ("3", "1", 4, False): 1, ("11", "1", 4, False): 1,
        ("1", "11", 1, True): 1,
    }
