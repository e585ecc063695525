"""Queries with a plain-SQL statement of their result agree with DuckDB over the raw tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from lakestar.plans import profiles, runlog, staging

SQL_DIR = Path(__file__).resolve().parents[1] / "lakestar" / "plans" / "sql"
QUERIES = {
    "run_status_log": runlog.run_status_log,
    "hash_collision_report": staging.hash_collision_report,
    "settings_conflicts": profiles.settings_conflicts,
    "new_customers_by_batch": profiles.new_customers_by_batch,
    "product_line_history": profiles.product_line_history,
    "factory_daily_activity": runlog.factory_daily_activity,
    "error_message_catalog": runlog.error_message_catalog,
    "customer_batch_conflicts": profiles.customer_batch_conflicts,
}
TABLES = ["sales_rows", "customer_rows", "product_rows", "date_rows", "run_events", "lake_settings"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    cols, rows = duck(folder, (SQL_DIR / f"{name}.sql").read_text())
    got = QUERIES[name](spark, folder)
    assert sorted(got.columns) == sorted(cols)
    want = Counter(tuple(norm(r[cols.index(c)]) for c in got.columns) for r in rows)
    have = Counter(tuple(norm(v) for v in r) for r in got.collect())
    assert have == want
