"""Loads follow changed files, samples repeat, long chains connect, and errors are logged whole."""

from __future__ import annotations

import shutil

import pytest

from lakestar.operators.components import connected_components
from lakestar.plans import dimensions, staging


def test_chain_of_300_is_one_component(spark):
    links = spark.range(1, 300).selectExpr("id as src", "id + 1 as dst")
    nodes = spark.range(1, 303).selectExpr("id as node")
    got = {r.node: r.label for r in connected_components(nodes, links).collect()}
    assert got == {i: 1 if i <= 300 else i for i in range(1, 303)}


def test_load_sees_changed_source(spark, sf0001, tmp_path):
    folder = str(tmp_path / "raw")
    shutil.copytree(sf0001, folder, copy_function=shutil.copyfile)
    first = dimensions.load_dim_customer(spark, folder).count()
    rows = spark.read.parquet(f"{sf0001}/customer_rows.parquet").where("batch_no = 1").toPandas()
    rows.to_parquet(f"{folder}/customer_rows.parquet", coerce_timestamps="us")
    spark.catalog.refreshByPath(folder)
    assert dimensions.load_dim_customer(spark, folder).count() < first


def test_sample_does_not_depend_on_splits(spark, sf0001):
    draw = lambda: sorted(map(str, staging.audit_sample_per_batch(spark, sf0001, k=5).collect()))
    once = draw()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert draw() == once
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
