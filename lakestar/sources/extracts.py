"""Raw extract tables and CSV landing.

The raw tables carry the extract columns as text plus lineage: ``source_file``,
``batch_no`` and ``extracted_at``. CSV extracts are read with a declared all-text
schema - no type guessing, so leading zeros and exact spellings survive.

Headers are checked in the same scan that reads the data: files are parsed
without a header, each file's header row is recognised as the row that holds
exactly the expected column names, and a small per-file table (one row per file)
says where each column sits. That allows both a strict mode (a file whose header
is not exactly the declared layout fails the job before anything is written) and
binding by column name when files list the same columns in another order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.functions.conform import NULL_TOKEN
from lakestar.operators.keys import save

# Extract column layouts, as the files' header rows list them.
CUSTOMER_EXTRACT = (
    "CUSTOMERNAME", "PHONE", "ADDRESSLINE1", "ADDRESSLINE2", "CITY", "STATE", "POSTALCODE", "COUNTRY",
)
PRODUCT_EXTRACT = ("PRODUCTLINE", "PRODUCTCODE")
DATE_EXTRACT = ("ORDERDATE",)
SALES_EXTRACT = (
    "SalesOrderId", "Quantity", "UnitPrice", "LineItemId", "TotalAmount", "Date", "Status", "Product", "Customer",
)
EXTRACTS = {
    "customer_rows": CUSTOMER_EXTRACT,
    "product_rows": PRODUCT_EXTRACT,
    "date_rows": DATE_EXTRACT,
    "sales_rows": SALES_EXTRACT,
}

# Files may bring their batch number and extraction time in the folders they lie in.
LINEAGE_FOLDERS = r"batch_no=([0-9]+)/extracted_at=([^/]+)/(.*)$"
FOLDER_TIME = "yyyy-MM-dd'T'HH.mm.ss.SSSSSS"

# An unquoted empty cell is null and a quoted one is empty text. The mark stands for the
# former while a file is parsed; U+FFFE is no character, so no text holds it.
CSV_OPTIONS = {
    "quote": '"', "escape": '"', "encoding": "UTF-8", "mode": "FAILFAST", "multiLine": True,
    "nullValue": "\ufffe", "emptyValue": "", "recursiveFileLookup": True,
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def relative_path(root: str | None) -> F.Column:
    """The current input file's path, relative to ``root`` when given."""
    path = F.input_file_name()
    if not root:
        return path
    tail = root.rstrip("/").split("/")[-1]
    return F.regexp_extract(path, "/" + re.escape(tail) + "/(.*)$", 1)


def lineage_from_path(path: F.Column) -> list[F.Column]:
    """``source_file``, ``batch_no`` and ``extracted_at`` of a file in lineage folders."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    part = lambda i: F.regexp_extract(plain, LINEAGE_FOLDERS, i)
    return [
        part(3).alias("source_file"),
        part(1).cast("int").alias("batch_no"),
        F.to_timestamp(part(2), FOLDER_TIME).cast("timestamp_ntz").alias("extracted_at"),
    ]


def read_csv_extract(
    spark: SparkSession,
    paths: Sequence[str] | str,
    columns: Sequence[str],
    by_name: bool = False,
    missing: str | None = NULL_TOKEN,
    root: str | None = None,
) -> DataFrame:
    """Read CSV extracts with a declared all-text schema and no type inference.

    Quoted commas, quotes, line breaks, apostrophes, leading zeros and spaces are kept
    as written. An empty cell becomes ``missing`` (the text ``nan`` by default); with
    None, an unquoted one becomes null and a quoted one stays empty text.
    Blank lines give no row. ``source_file`` is the file's path, relative to
    ``root`` when given.

    A file without a header of exactly these ``columns`` fails the read, and with
    ``by_name=False`` so does one that has them in another order. With ``by_name=True`` each file's
    values bind to ``columns`` by the names in its own header.
    """
    k = len(columns)
    raw_names = [f"_c{i}" for i in range(k)]
    raw = (
        spark.read.schema(text_schema(raw_names))
        .options(header=False, **CSV_OPTIONS)
        .csv(paths)
        .withColumn("_file", relative_path(root))
    )
    values = F.array(*[F.col(c) for c in raw_names])
    expected = F.array(*[F.lit(c) for c in columns])
    is_header = F.coalesce(F.array_sort(values) == F.array_sort(expected), F.lit(False))
    # One row per file: the layout of its header, null when it has none.
    headers = save(raw.groupBy("_file").agg(F.max(F.when(is_header, values)).alias("_header")), "headers")
    bad = F.col("_header").isNull() if by_name else ~F.col("_header").eqNullSafe(expected)
    wrong = headers.where(bad).select("_file").orderBy("_file").limit(20).collect()
    if wrong:
        files = ", ".join(r["_file"] for r in wrong)
        raise ValueError(f"extract header is not {','.join(columns)}: {files}")
    moved = headers.where(F.col("_header") != expected)
    if moved.isEmpty():
        data = raw.where(~is_header).select(*[F.col(r).alias(c) for r, c in zip(raw_names, columns)], "_file")
    else:
        positions = moved.select(
            "_file", *[F.array_position("_header", F.lit(c)).cast("int").alias(f"_p{i}") for i, c in enumerate(columns)]
        )
        data = (
            raw.where(~is_header)
            .join(positions, "_file", "left")
            .select(
                *[
                    F.when(F.col(f"_p{i}").isNotNull(), F.element_at(values, F.col(f"_p{i}")))
                    .otherwise(F.col(raw_names[i]))
                    .alias(c)
                    for i, c in enumerate(columns)
                ],
                "_file",
            )
        )
    cells = [
        (F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(missing)) if missing is not None else F.col(c)).alias(c)
        for c in columns
    ]
    return data.select(*cells, F.col("_file").alias("source_file"))


def land_files(spark: SparkSession, table: str, folder: str, path: str) -> DataFrame:
    """Land all CSV files of a raw table from lineage folders under ``folder``, as text.

    Null, empty text and the text ``nan`` stay three values. A file whose header has
    other names than the table fails before anything is written.
    """
    rows = read_csv_extract(spark, folder, EXTRACTS[table], by_name=True, missing=None)
    rows.select(*EXTRACTS[table], *lineage_from_path(F.col("source_file"))).write.parquet(path)
    return spark.read.parquet(path)


def read_text_extract(
    spark: SparkSession, paths: Sequence[str] | str, column: str, root: str | None = None
) -> DataFrame:
    """Read one-column extracts line by line, dropping header and blank lines.

    Each value keeps its text exactly (a trailing carriage return of a CRLF file
    is not part of the value).
    """
    lines = spark.read.text(paths).select(
        F.regexp_replace("value", "\r$", "").alias(column), relative_path(root).alias("source_file")
    )
    return lines.where((F.col(column) != F.lit("")) & (F.col(column) != F.lit(column)))


def land(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Overwrite a landing folder with the dataset as Parquet and return it read back.

    ``single_file`` funnels the write through one task; it is off by default
    because it serialises the whole write.
    """
    (df.coalesce(1) if single_file else df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
