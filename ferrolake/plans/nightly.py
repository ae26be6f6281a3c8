"""The nightly run: every recurring job, one after another, into one warehouse."""

from __future__ import annotations

import datetime as dt
import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..store import TableStore
from . import forecast, news, orders, prices, quotes, warehouse

log = logging.getLogger(__name__)

#: Reported name, name in the store, how it is stored, and its columns with time keys.
TABLES = (
    ("dim_customer", "dim_customer", TableStore.read, ()),
    ("dim_machine", "dim_machine", TableStore.read, ()),
    ("dim_material", "dim_material", TableStore.read, ()),
    ("dim_product", "dim_product", TableStore.read, ()),
    ("bom_bridge", "bom_bridge", TableStore.read, ()),
    ("fact_production", "fact_production", TableStore.read_partitions, ("time_key",)),
    ("fact_sales", "fact_sales", TableStore.read_partitions, ("order_day", "delivery_day")),
    ("fact_stock", "fact_stock", TableStore.read_partitions, ("time_key",)),
    ("fact_energy_price", "fact_energy_price", TableStore.read_partitions, ("time_key",)),
    ("fact_energy_forecast", "fact_price_forecast", TableStore.read_partitions, ("time_key",)),
    ("market_price", "dim_market_price", TableStore.read, ("time_key",)),
    ("news", "news", TableStore.read, ("time_key",)),
)


def table_counts(store: TableStore) -> DataFrame:
    """(table_name, row_count, time_keys) of the warehouse's tables; a table never written has no rows."""
    counts = []
    for name, stored_name, read, keys in TABLES:
        rows, found = read(store, stored_name), (0, 0)
        if rows is not None:
            found = (rows.count(), rows.select(F.explode(F.array(*keys)).alias("key")).agg(
                F.count_distinct("key")).first()[0] if keys else None)
        counts.append((name, found[0], found[1] if keys else None))
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint, time_keys bigint")


def run_nightly(spark: SparkSession, data_dir: str, store: TableStore, as_of: dt.date = warehouse.AS_OF) -> DataFrame:
    """Run all nightly jobs on ``store`` and return :func:`table_counts`.

    The order intake comes first, so that the stock snapshot includes the stock it posts.  All
    jobs add to the same time dimension.  A job that fails is logged and the later ones still
    run; running the whole night again changes nothing.

    Payloads are parsed once, by the first job that needs their hours.  On the first night, the
    sales fact takes the orders and lines that the intake has just imported.
    """
    first_night = not store.batch_ids("orders") and not store.batch_ids("order_lines")

    @cache
    def hours() -> DataFrame:
        return prices.stored_hours(spark, data_dir)

    def imported() -> tuple[DataFrame, DataFrame] | None:
        if first_night and store.batch_ids("orders") and store.batch_ids("order_lines"):
            return store.read_batches("orders"), store.read_batches("order_lines")
        return None  # the exports may differ from what earlier nights imported

    jobs = {
        "order intake": lambda: orders.order_intake(spark, data_dir, store, as_of),
        "dimensions": lambda: warehouse.run_load_dimensions(spark, data_dir, store),
        "bill of materials": lambda: warehouse.reload_bom_bridge(spark, data_dir, store),
        "facts": lambda: warehouse.run_load_facts(
            spark, data_dir, store, as_of, orders.with_posted(read_table(spark, data_dir, "stock_ledger"), store),
            imported()),
        "energy prices": lambda: prices.run_energy_price_ingest(spark, data_dir, store, hours()),
        "steel quotes": lambda: quotes.run_steel_quote_ingest(spark, data_dir, store),
        "news": lambda: news.run_news_ingest(spark, data_dir, store),
        "next-day forecast": lambda: forecast.run_next_day_forecast(spark, data_dir, store, hours()),
    }
    for name, job in jobs.items():
        try:
            job()
        except Exception as exc:  # reported; the later jobs still run
            log.error("nightly job %s failed: %s", name, exc)
    return table_counts(store)
