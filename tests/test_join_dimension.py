"""Joins to a lookup table that is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakestar.operators import keys


def test_only_hot_keys_are_replicated(spark, monkeypatch):
    monkeypatch.setattr(keys, "HOT_KEYS", 1)
    # Key 0 holds half of the rows, and every seventh key has no match.
    facts = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).cast("int").alias("key"))
    lookup = spark.range(4000).where("id = 0 or id % 7 > 0").select(F.col("id").alias("k"), (F.col("id") * 10).alias("value"))
    joined = keys.join_dimension(facts, lookup, [F.col("key")], ["k"], max_rows=10)
    rows = {r["id"]: r["value"] for r in joined.collect()}
    assert rows == {i: None if i % 2 and i % 7 == 0 else i % 2 * i * 10 for i in range(4000)}
    assert keys.hot_keys(facts, ["key"]) == [facts.where("key = 0").select(F.xxhash64("key")).first()[0]]
