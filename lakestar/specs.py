"""Warehouse table specs: columns, types, NOT NULL and text-length limits.

One small spec drives validation, empty-table creation and publishing for every
table, so the dimension and fact loaders stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    nullable: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema_name: str
    columns: tuple[ColumnSpec, ...]
    business_key: tuple[str, ...] = ()
    surrogate_key: str | None = None
    attributes: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct_type(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, T._parse_datatype_string(c.dtype), c.nullable) for c in self.columns]
        )

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name: str, dtype: str, nullable: bool = True, max_length: int | None = None) -> ColumnSpec:
    return ColumnSpec(name, dtype, nullable, max_length)


# Target tables of the warehouse, with the limits their DDL declares.
DIM_CUSTOMER = TableSpec(
    name="DimCustomer",
    schema_name="DWH_Dim",
    columns=(
        _c("CustomerSK", "bigint", False),
        _c("Name", "string", False, 50),
        _c("Phone", "string", False, 20),
        _c("AddressLine1", "string", False, 50),
        _c("AddressLine2", "string", True, 50),
        _c("City", "string", False, 50),
        _c("State", "string", True, 50),
        _c("PostalCode", "string", True, 20),
        _c("Country", "string", False, 50),
        _c("DateInserted", "date", False),
    ),
    business_key=("Name",),
    surrogate_key="CustomerSK",
    attributes=("Phone", "AddressLine1", "AddressLine2", "City", "State", "PostalCode", "Country"),
)

DIM_PRODUCT = TableSpec(
    name="DimProduct",
    schema_name="DWH_Dim",
    columns=(
        _c("ProductSK", "bigint", False),
        _c("Code", "string", False, 20),
        _c("Name", "string", False, 50),
        _c("DateInserted", "date", False),
    ),
    business_key=("Code",),
    surrogate_key="ProductSK",
    attributes=("Name",),
)

DIM_DATE = TableSpec(
    name="DimDate",
    schema_name="DWH_Dim",
    columns=(
        _c("DateSK", "bigint", False),
        _c("Date", "date", False),
        _c("Year", "int", False),
        _c("Month", "int", False),
        _c("Day", "int", False),
        _c("DateInserted", "date", False),
    ),
    business_key=("Date",),
    surrogate_key="DateSK",
)

FACT_SALES = TableSpec(
    name="FactSales",
    schema_name="DWH_Fact",
    columns=(
        _c("CustomerSK", "bigint", False),
        _c("ProductSK", "bigint", False),
        _c("DateSK", "bigint", False),
        _c("SalesOrderId", "string", False, 20),
        _c("LineItemId", "string", False, 10),
        _c("Quantity", "double", False),
        _c("UnitPrice", "double", False),
        _c("TotalAmount", "double", False),
        _c("Status", "string", False, 20),
        _c("DateInserted", "date", False),
        _c("HashValue", "binary", True),
    ),
    business_key=("SalesOrderId", "LineItemId"),
)

PIPELINE_STATUS = TableSpec(
    name="PipelineStatus",
    schema_name="log",
    columns=(
        _c("Id", "bigint", False),
        _c("DataFactory", "string", False, 20),
        _c("Pipeline", "string", False, 30),
        _c("StartTime", "timestamp_ntz", False),
        _c("EndTime", "timestamp_ntz", True),
        _c("Status", "string", True, 10),
        _c("Error", "string", True, 200),
    ),
)

LAKE_LOGS = TableSpec(
    name="LakeLogs",
    schema_name="log",
    columns=(
        _c("Id", "bigint", False),
        _c("Key", "string", False, 50),
        _c("Value", "string", False, 100),
    ),
)

ALL_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_SALES, PIPELINE_STATUS, LAKE_LOGS)
SPECS = {spec.name: spec for spec in ALL_TABLES}


def violation_list(spec: TableSpec, columns: dict[str, Column] | None = None) -> Column:
    """Per row: an array of ``(column_name, rule)`` structs the row breaks.

    ``null`` is a NOT NULL column holding null, ``too_long`` text over its limit.
    ``columns`` maps target column names to the expressions that feed them; by
    default the row's own columns of those names.
    """
    columns = columns or {}
    checks = []
    for c in spec.columns:
        if c.name not in columns and c.name == spec.surrogate_key:
            continue
        expr = columns.get(c.name)
        if expr is None:
            continue
        if not c.nullable:
            checks.append(F.when(expr.isNull(), F.struct(F.lit(c.name).alias("column_name"), F.lit("null").alias("rule"))))
        if c.max_length is not None:
            checks.append(
                F.when(
                    F.length(expr) > c.max_length,
                    F.struct(F.lit(c.name).alias("column_name"), F.lit("too_long").alias("rule")),
                )
            )
    if not checks:
        return F.array().cast("array<struct<column_name:string,rule:string>>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def enforce_contract(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fail the job on the first row that breaks a NOT NULL or length rule.

    The check runs inside the write's own scan, so a bad table fails before any
    published folder changes.
    """
    present = {c.name: F.col(c.name) for c in spec.columns if c.name in df.columns}
    bad = violation_list(spec, present)
    guarded = F.when(
        F.size(bad) > 0,
        F.raise_error(F.concat(F.lit(f"{spec.name} contract violated: "), F.to_json(bad))),
    )
    first = spec.columns[0].name
    return df.withColumn(first, F.coalesce(guarded.cast(df.schema[first].dataType), F.col(first)))


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.struct_type())
