"""Warehouse load: dimensions, facts, the shared time dimension and the stock snapshot.

Each loader is a pure function from source DataFrames to the rows to merge, plus a
keyed upsert into a versioned table of a ``TableStore``.  A load never deletes, and
loading the same batch twice leaves every table as it was.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timekeys import time_attributes, time_key
from ..operators.upsert import last_per_key, merge_table, upsert, upsert_partitions
from ..sources.tables import ORDER_COL, read_table, stored_order_key
from ..store import TableStore
from . import orders as order_plans

log = logging.getLogger(__name__)

AS_OF = order_plans.AS_OF

TIME_COLUMNS = ["time_key", "date", "time_of_day", "year", "month", "quarter", "weekday"]


# -- dimensions -------------------------------------------------------------------------------
def customer_rows(customers: DataFrame, *extra: str) -> DataFrame:
    """The six customer columns, exactly as in the source."""
    return customers.select("customer_id", "company", "street", "postal_code", "city", "country", *extra)


def machine_rows(machines: DataFrame, *extra: str) -> DataFrame:
    """Machine type, constant unknown location, status and hourly energy; no capacity."""
    return machines.select(
        "machine_id", "machine_type", F.lit("Unbekannt").alias("location"), "maintenance_status",
        F.col("hourly_kwh").alias("energy_consumption"), *extra)


def material_rows(materials: DataFrame, *extra: str) -> DataFrame:
    return materials.select("material_id", F.col("name").alias("material_name"), "unit", *extra)


def product_rows(products: DataFrame, *extra: str) -> DataFrame:
    return products.select("product_id", "name", "product_type", "unit_price", *extra)


DIMENSIONS = {
    # name: (source table, row builder, key)
    "dim_customer": ("customers", customer_rows, "customer_id"),
    "dim_machine": ("machines", machine_rows, "machine_id"),
    "dim_material": ("materials", material_rows, "material_id"),
    "dim_product": ("products", product_rows, "product_id"),
}


def load_dimension(target: DataFrame | None, rows: DataFrame, key: str) -> DataFrame:
    """Upsert dimension rows: a known key gets all columns overwritten, NULLs included.

    ``rows`` carries the stored-order columns; for a repeated key the last row in
    stored order wins.
    """
    cols = [c for c in rows.columns if c not in (key, ORDER_COL)]
    return upsert(target, rows, [key], cols, [stored_order_key()], [key, *cols])


def dimension_batch(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    source, build, _ = DIMENSIONS[name]
    return build(read_table(spark, data_dir, source, stored_order=True), ORDER_COL)


def _dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_dimension(None, dimension_batch(spark, data_dir, name), DIMENSIONS[name][2])


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_customer")


def dim_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_machine")


def dim_material(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_material")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_product")


def run_load_dimensions(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Load the four dimensions independently; an empty or unreadable source is skipped.

    Returns (table_name, row_count) for every dimension that holds rows afterwards.
    """
    counts = []
    for name, (source, build, key) in DIMENSIONS.items():
        try:
            rows = dimension_batch(spark, data_dir, name)
            if rows.isEmpty():
                log.warning("source %s is empty; %s left as it was", source, name)
            else:
                merge_table(store, name, lambda held: load_dimension(held, rows, key))
        except Exception as exc:  # a failed extract must not stop the other dimensions
            log.warning("loading %s failed: %s", name, exc)
        current = store.read(name)
        if current is not None:
            counts.append((name, current.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# -- facts ------------------------------------------------------------------------------------
PRODUCTION_MEASURES = ["utilization", "output", "scrap", "energy_kwh"]
PRODUCTION_COLUMNS = ["product_id", "machine_id", "time_key", *PRODUCTION_MEASURES]


def production_batch(runs: DataFrame) -> DataFrame:
    """Runs keyed by product, machine and start minute; runs without product are skipped."""
    return runs.where(F.col("product_id").isNotNull()).select(
        "product_id", "machine_id", time_key("start_ts", "minute").alias("time_key"),
        *PRODUCTION_MEASURES, "run_id")


PRODUCTION_KEYS = ["product_id", "machine_id", "time_key"]


def load_production(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert in run id order: the highest run id of a key sets all four measures."""
    return upsert(target, batch, PRODUCTION_KEYS, PRODUCTION_MEASURES, ["run_id"], PRODUCTION_COLUMNS,
                  unique_order=True)


def fact_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_production(None, production_batch(read_table(spark, data_dir, "production_runs")))


SALES_COLUMNS = ["order_id", "product_id", "customer_id", "order_day", "delivery_day", "quantity",
                 "line_total", "order_total"]


def sales_batch(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines joined to their order, with day keys of order and delivery date."""
    o = orders.select("order_id", "customer_id", "order_total",
                      time_key("order_date", "day").alias("order_day"),
                      time_key("delivery_date", "day").alias("delivery_day"))
    return lines.select("line_id", "order_id", "product_id", "quantity", "line_total").join(o, "order_id")


SALES_KEYS = ["order_id", "product_id"]
SALES_UPDATES = ["order_day", "delivery_day", "quantity", "line_total", "order_total"]


def load_sales(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert in line id order keyed (order, product); the customer is set once."""
    return upsert(target, batch, SALES_KEYS, SALES_UPDATES, ["line_id"], SALES_COLUMNS)


def fact_sales(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    orders = order_plans.orders_due(spark, data_dir, as_of)
    lines = order_plans.importable_lines(
        read_table(spark, data_dir, "order_lines", stored_order=True), orders)
    return load_sales(None, sales_batch(lines, orders))


def sales_keys(sales: DataFrame) -> DataFrame:
    """Distinct non-null day keys of order and delivery dates, with their date."""
    keys = sales.select(F.explode(F.array("order_day", "delivery_day")).alias("time_key"))
    return (keys.where(F.col("time_key").isNotNull()).distinct()
            .select("time_key", F.to_date(F.substring("time_key", 1, 10)).alias("day")))


def sales_time_keys(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return sales_keys(fact_sales(spark, data_dir, as_of))


# -- stock snapshot ---------------------------------------------------------------------------
SNAPSHOT_COLUMNS = ["time_key", "material_id", "quantity", "min_quantity"]


def snapshot(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Each material's latest stock row on or before ``as_of`` (ties: highest ledger id),
    keyed to the day ``as_of``.  An as-of join done as one aggregation on the material."""
    rows = ledger.where(F.col("stock_date") <= F.lit(as_of))
    latest = last_per_key(rows, ["material_id"], ["stock_date", "ledger_id"], ["quantity", "min_quantity"])
    return latest.select(time_key(F.lit(as_of), "day").alias("time_key"), "material_id",
                         "quantity", "min_quantity")


def inventory_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return snapshot(read_table(spark, data_dir, "stock_ledger"), as_of)


def snapshots(ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The ``snapshot`` of every day from ``first`` to ``last``, in one pass over the ledger.

    Each material's rows are first reduced to the last one of every day; all days before
    ``first`` count as one.  A row is valid until the day before the material's next row, so
    what is ordered per material is at most one row for each day of the range.
    """
    rows = ledger.where(F.col("stock_date") <= F.lit(last)).withColumn(
        "_from", F.greatest("stock_date", F.lit(first)))
    daily = last_per_key(rows, ["material_id", "_from"], ["stock_date", "ledger_id"], ["quantity", "min_quantity"])
    following = F.lead("_from").over(Window.partitionBy("material_id").orderBy("_from"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last))
    return daily.withColumn("_until", until).select(
        "material_id", "quantity", "min_quantity", F.explode(F.sequence("_from", "_until")).alias("_day")).select(
        time_key("_day", "day").alias("time_key"), "material_id", "quantity", "min_quantity")


SNAPSHOT_KEYS = ["time_key", "material_id"]
SNAPSHOT_MEASURES = ["quantity", "min_quantity"]


def load_snapshot(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    return upsert(target, batch, SNAPSHOT_KEYS, SNAPSHOT_MEASURES, [F.lit(0)], SNAPSHOT_COLUMNS)


def write_snapshots(store: TableStore, rows: DataFrame) -> None:
    """Upsert snapshot rows into the stock fact, and add their time keys to the time dimension."""
    batch = rows.persist()
    if batch.isEmpty():
        log.warning("no stock row in time for the snapshot; nothing written")
    else:
        upsert_partitions(store, "fact_stock", batch, SNAPSHOT_KEYS, SNAPSHOT_MEASURES, [F.lit(0)],
                          SNAPSHOT_COLUMNS, fact_partition("fact_stock"))
        add_time_keys(store, batch.select("time_key"))
    batch.unpersist()


def backfill_snapshots(spark: SparkSession, data_dir: str, store: TableStore, first: dt.date,
                       last: dt.date) -> DataFrame:
    """Write the snapshots that missed runs left out, and return the fact's rows of those days.

    Days outside the range stay as they are, and a second run changes nothing."""
    write_snapshots(store, snapshots(read_table(spark, data_dir, "stock_ledger"), first, last))
    fact = store.read_partitions("fact_stock")
    if fact is None:
        return spark.createDataFrame([], "time_key string, material_id bigint, quantity decimal(18,4), "
                                         "min_quantity decimal(18,4)")
    days = [time_key(F.lit(day), "day") for day in (first, last)]
    return fact.where(F.col("time_key").between(*days)).select(*SNAPSHOT_COLUMNS)


# -- time dimension ---------------------------------------------------------------------------
def time_rows(keys: DataFrame) -> DataFrame:
    """Time-dimension rows for distinct keys (column ``time_key``)."""
    return keys.select("time_key").where(F.col("time_key").isNotNull()).distinct().select(
        "time_key", *time_attributes("time_key"))


def extend_time(target: DataFrame | None, keys: DataFrame) -> DataFrame:
    """New time rows for the keys not yet present; existing rows are never rewritten."""
    rows = time_rows(keys)
    if target is not None:
        rows = rows.join(target.select("time_key"), "time_key", "left_anti")
    return rows.select(*TIME_COLUMNS)


def add_time_keys(store: TableStore, keys: DataFrame, table: str = "time_dim") -> DataFrame:
    """Append the missing time rows to the store's time dimension; returns the rows added."""
    held = store.read_batches(table)
    new = extend_time(held, keys)
    return new if held is not None and new.isEmpty() else store.append(table, new)


def time_dim_extend(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    keys = (fact_production(spark, data_dir).select("time_key")
            .unionByName(sales_time_keys(spark, data_dir, as_of).select("time_key"))
            .unionByName(inventory_snapshot(spark, data_dir, as_of).select("time_key")))
    return extend_time(None, keys)


# -- bill of materials bridge -----------------------------------------------------------------
BOM_COLUMNS = ["bom_id", "product_id", "material_id", "ratio"]


def reload_bom_bridge(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Replace the bridge with the current bill of materials in one atomic step.

    An empty or unreadable source keeps the old bridge.  Returns the bridge as stored.
    """
    try:
        rows = read_table(spark, data_dir, "bom").select(*BOM_COLUMNS)
        if rows.isEmpty():
            log.warning("bill of materials is empty; bridge kept")
        else:
            return store.replace("bom_bridge", rows)
    except Exception as exc:  # a failed extract keeps the old bridge
        log.warning("bill of materials unreadable (%s); bridge kept", exc)
    current = store.read("bom_bridge")
    if current is None:
        return spark.createDataFrame([], "bom_id bigint, product_id bigint, material_id bigint, ratio decimal(9,4)")
    return current


# -- the daily fact job -----------------------------------------------------------------------
# A load rewrites only the partitions its batch touches.  A row's partition must follow from
# its key, or a revision would leave the old row in another one: production and stock are
# stored by the month of their time key, sales by ranges of order ids (an order's day may change).
ORDERS_PER_PARTITION = 1_000_000


def fact_partition(table: str):
    if table == "fact_sales":
        return F.floor(F.col("order_id") / ORDERS_PER_PARTITION).cast("string")
    return F.substring("time_key", 1, 7)


def run_load_facts(spark: SparkSession, data_dir: str, store: TableStore, as_of: dt.date = AS_OF,
                   ledger: DataFrame | None = None, imported: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Production, then sales, then the stock snapshot, each adding the time keys of its
    batch to the time dimension.  The snapshot is taken from ``ledger`` (default: the landed one).
    ``imported`` are the orders and lines that an import of the exports into empty stores gives, if
    the caller has them.

    A failing fact is logged and the later ones still run.  Returns (table_name,
    row_count) of every table that holds rows afterwards.
    """

    # Each batch feeds the partition list, the merge and the time keys, so it is kept
    # in memory (recomputed from its lineage if an executor is lost) until its step ends.
    def production():
        batch = production_batch(read_table(spark, data_dir, "production_runs")).persist()
        upsert_partitions(store, "fact_production", batch, PRODUCTION_KEYS, PRODUCTION_MEASURES,
                          ["run_id"], PRODUCTION_COLUMNS, fact_partition("fact_production"), unique_order=True)
        add_time_keys(store, batch.select("time_key"))
        batch.unpersist()

    def sales():
        if imported is None:
            orders = order_plans.orders_due(spark, data_dir, as_of)
            lines = order_plans.importable_lines(
                read_table(spark, data_dir, "order_lines", stored_order=True), orders)
        else:
            orders, lines = imported
        batch = sales_batch(lines, orders).persist()
        upsert_partitions(store, "fact_sales", batch, SALES_KEYS, SALES_UPDATES, ["line_id"], SALES_COLUMNS,
                          fact_partition("fact_sales"))
        add_time_keys(store, sales_keys(batch))
        batch.unpersist()

    def stock():
        rows = read_table(spark, data_dir, "stock_ledger") if ledger is None else ledger
        write_snapshots(store, snapshot(rows, as_of))

    for name, step in (("fact_production", production), ("fact_sales", sales), ("fact_stock", stock)):
        try:
            step()
        except Exception as exc:  # reported; the later facts still load
            log.error("loading %s failed: %s", name, exc)

    counts = []
    for name in ("fact_production", "fact_sales", "fact_stock"):
        current = store.read_partitions(name)
        if current is not None:
            counts.append((name, current.count()))
    time_dim = store.read_batches("time_dim")
    if time_dim is not None:
        counts.append(("time_dim", time_dim.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# -- the same results as SQL (DuckDB, over the source tables by name), used as test oracles -----
DIM_CUSTOMER_SQL = "SELECT customer_id, company, street, postal_code, city, country FROM customers"
DIM_MACHINE_SQL = ("SELECT machine_id, machine_type, 'Unbekannt' AS location, maintenance_status, "
                   "hourly_kwh AS energy_consumption FROM machines")
DIM_MATERIAL_SQL = "SELECT material_id, name AS material_name, unit FROM materials"
DIM_PRODUCT_SQL = "SELECT product_id, name, product_type, unit_price FROM products"
BOM_BRIDGE_SQL = "SELECT bom_id, product_id, material_id, ratio FROM bom"
FACT_PRODUCTION_SQL = """
SELECT product_id, machine_id, strftime(start_ts, '%Y-%m-%d:%H-%M') AS time_key,
       utilization, output, scrap, energy_kwh
FROM production_runs
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, machine_id, strftime(start_ts, '%Y-%m-%d:%H-%M')
                           ORDER BY run_id DESC) = 1
"""
STOCK_SNAPSHOT_BACKFILL_SQL = """
WITH days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-06-15', INTERVAL 1 DAY))::DATE AS day),
last_of_day AS (
  SELECT * FROM stock_ledger
  QUALIFY row_number() OVER (PARTITION BY material_id, stock_date ORDER BY ledger_id DESC) = 1)
SELECT strftime(day, '%Y-%m-%d:00-00') AS time_key, wanted.material_id, quantity, min_quantity
FROM (SELECT day, material_id FROM days, (SELECT DISTINCT material_id FROM stock_ledger)) AS wanted
ASOF JOIN last_of_day ON wanted.material_id = last_of_day.material_id AND wanted.day >= last_of_day.stock_date
"""
INVENTORY_SNAPSHOT_SQL = """
SELECT '2025-06-15:00-00' AS time_key, material_id, quantity, min_quantity
FROM stock_ledger
WHERE stock_date <= DATE '2025-06-15'
QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY stock_date DESC, ledger_id DESC) = 1
"""
