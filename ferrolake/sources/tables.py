"""Declared schemas of the operational inputs and a reader that applies them.

Every input is read with its schema declared, never inferred, so a job plans the
same way on any data and Parquet can prune columns and push filters to the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "materials": "material_id bigint, name string, unit string",
    "products": "product_id bigint, name string, product_type string, unit_price decimal(18,2)",
    "bom": "bom_id bigint, product_id bigint, material_id bigint, ratio decimal(9,4)",
    "sentiment_lexicon": "word string, polarity double",
    "customers": (
        "customer_id bigint, company string, street string, postal_code string, "
        "city string, country string"
    ),
    "machines": (
        "machine_id bigint, machine_type string, maintenance_status string, "
        "hourly_kwh decimal(12,2), capacity decimal(9,3)"
    ),
    "sales_orders": (
        "order_id bigint, customer_id bigint, order_date date, order_total decimal(18,2), "
        "delivery_date date"
    ),
    "order_lines": (
        "line_id bigint, product_id bigint, quantity bigint, line_total decimal(18,2), order_id bigint"
    ),
    "stock_ledger": (
        "ledger_id bigint, material_id bigint, quantity decimal(18,4), "
        "min_quantity decimal(18,4), stock_date date"
    ),
    "production_runs": (
        "run_id bigint, machine_id bigint, start_ts timestamp_ntz, output double, scrap double, "
        "product_id bigint, utilization int, energy_kwh double"
    ),
    "price_payloads": "payload_id bigint, series_id string, fetched_at timestamp, body string",
    "published_forecasts": (
        "forecast_id bigint, series_id string, time_key string, forecast double, published_at timestamp"
    ),
    "web_documents": (
        "doc_id bigint, kind string, url string, category string, fetched_at timestamp, body string"
    ),
}

# Column holding the stored order of a row: its file, then its position in the file.
ORDER_COL = "_src_order"
# Files are numbered in the high bits of the order and rows in the low 40 bits.
ROW_BITS = 40


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, stored_order: bool = False) -> DataFrame:
    """Read one operational table from ``data_dir`` with its declared schema.

    With ``stored_order`` the column ``_src_order`` gives every row's place in stored
    order (file, then row position), so "first row in stored order" is well defined
    however Spark splits the files.
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
    return with_stored_order(df) if stored_order else df


def file_ranks(df: DataFrame) -> DataFrame:
    """(rank, path) of the files of a scan in name order, from the listing that the scan holds anyway."""
    paths = sorted(re.sub(r"^(\w+):///", r"\1:/", path) for path in df.inputFiles())
    listed = F.posexplode(F.split(F.lit("\n".join(paths)), "\n")).alias("_rank", "_path")
    return df.sparkSession.range(1).select(listed)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add the stored order of each row of a Parquet scan: file rank, then row position.

    The order is one ``bigint``, so aggregations that pick a first row stay hash-based.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row"))
    rank = F.coalesce(F.col("_rank"), F.lit(0)).cast("bigint")
    return rows.join(F.broadcast(file_ranks(df)), "_path", "left").select(
        *df.columns, (F.shiftleft(rank, ROW_BITS) + F.col("_row")).alias(ORDER_COL))


#: Header names of the exports, in the order of the tables' columns.
EXPORT_HEADERS = {
    "sales_orders": ("AuftragsID", "KundenID", "Bestelldatum", "Auftragsvolumen", "Lieferdatum"),
    "order_lines": ("ID", "ProduktID", "Menge", "Preis", "AuftragsID"),
}


def read_export_csv(spark: SparkSession, path: str, name: str, stored_order: bool = False) -> DataFrame:
    """Read a comma-separated export (one file or a folder of them) under ``name``'s schema.

    Columns are found by their header names, whatever their order in a file.  A value that
    does not fit its type becomes NULL instead of failing the load.  With ``stored_order``
    rows carry their place: files in name order, then lines.
    """
    schema = schema_of(name)
    raw = spark.read.option("header", True).option("enforceSchema", False).csv(path)
    rows = raw.select(*[
        F.col(f"`{header}`").try_cast(field.dataType).alias(field.name)
        for header, field in zip(EXPORT_HEADERS[name], schema, strict=True)],
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_line"))  # rises within a split of a file
    if not stored_order:
        return rows.select(*schema.names)
    return rows.join(F.broadcast(file_ranks(raw)), "_path", "left").select(
        *schema.names, F.struct("_rank", "_start", "_line").alias(ORDER_COL))


def stored_order_by_path() -> Column:
    """Stored order as (file path, row position), for any file source."""
    return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def stored_order_key() -> Column:
    """Sort key of the stored order, usable in ``min_by`` / ``max_by``."""
    return F.col(ORDER_COL)
