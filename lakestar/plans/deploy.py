"""Create the warehouse and log tables, and fill each only with rows that keep its rules.

The declared tables live under one root as typed Parquet; a ledger says which folder holds
a table's rows. Creating tables adds the missing ones and leaves the others alone. Rows
offered to a table are written to a new folder first and checked there, all of them and
before anyone can see them. Only a write without violations becomes the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.plans.runlog import run_status_log
from lakestar.plans.star import star
from lakestar.session import new_work_dir
from lakestar.sources.extracts import read_table
from lakestar.sources.tables import Ledger
from lakestar.specs import ALL_TABLES, ColumnSpec, TableSpec, empty_table


class WarehouseTables:
    """The declared tables under ``root``; missing ones are created empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.ledger = Ledger(spark, f"{self.root}/_tables")
        self.locations = {name: path for (name, _), path in self.ledger.current_locations().items()}
        missing = [spec for spec in ALL_TABLES if spec.name not in self.locations]
        self._record({spec.name: self._write(spec, empty_table(spark, spec)) for spec in missing})

    def _write(self, spec: TableSpec, rows: DataFrame) -> str:
        path = f"{self.root}/{spec.schema_name}/{spec.name}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return path

    def _record(self, locations: dict[str, str]) -> None:
        if locations:
            rows = [{"batch_no": 0, "table_name": name, "location": path, "outcome": "stored"} for name, path in locations.items()]
            self.ledger.append(rows)
            self.locations |= locations

    def table(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.struct_type()).parquet(self.locations[spec.name])

    def replace(self, spec: TableSpec, rows: DataFrame) -> dict[str, int]:
        """Offer ``rows`` as a table's new content; returns the violations of each column.

        With any violation the whole write is refused and the table keeps its rows.
        """
        columns = [F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns]
        path = self._write(spec, rows.select(*columns))
        counts = [F.count_if(breaks_rule(c)).alias(c.name) for c in spec.columns]
        violations = self.spark.read.parquet(path).agg(*counts).first().asDict()
        if not any(violations.values()):
            self._record({spec.name: path})
        return violations


def breaks_rule(column: ColumnSpec) -> F.Column:
    """True for a null in a NOT NULL column, and for text over the declared length."""
    value = F.col(column.name)
    null = F.lit(False) if column.nullable else value.isNull()
    long = F.lit(False) if column.max_length is None else F.coalesce(F.length(value) > column.max_length, F.lit(False))
    return null | long


def deploy_warehouse_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Create the tables, offer each the rows that its load gives, and report every column.

    ``violations`` counts the offered rows that break the column's rule; ``stored_rows`` is
    what the table holds afterwards.
    """
    tables = WarehouseTables(spark, root or new_work_dir(spark, "tables"))
    loaded = star(spark, source_dir)
    offers = {name: loaded.table(name) for name in ("DimCustomer", "DimProduct", "DimDate", "FactSales")}
    offers["PipelineStatus"] = run_status_log(spark, source_dir)
    offers["LakeLogs"] = read_table(spark, source_dir, "lake_settings")
    report = []
    for spec in ALL_TABLES:
        violations = tables.replace(spec, offers[spec.name])
        stored = tables.table(spec).count()
        report += [
            (spec.schema_name, spec.name, c.name, i, c.nullable, c.max_length, violations[c.name], stored)
            for i, c in enumerate(spec.columns, 1)
        ]
    return spark.createDataFrame(
        report,
        "schema_name string, table_name string, column_name string, position int, nullable boolean, "
        "max_length int, violations bigint, stored_rows bigint",
    )
