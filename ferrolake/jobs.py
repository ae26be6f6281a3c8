"""Entry points of the recurring jobs, each a function of ``(spark, data_dir, ...)``.

``data_dir`` holds the landed operational tables, one Parquet file per table.  Jobs
that write take the root folder of their warehouse, model or stream state; without
one they start a new, empty one below the session's shared folder
(``spark.checkpoint.dir``), which is what a first run or a dry run needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .plans import forecast, news, nightly, orders, prices, quotes, reports, warehouse
from .session import fresh_dir
from .sources.tables import read_table
from .store import TableStore
from .streaming import streams

AS_OF = orders.AS_OF


def _store(spark: SparkSession, root: str | None, label: str) -> TableStore:
    return TableStore(spark, root or fresh_dir(spark, label))


# -- warehouse --------------------------------------------------------------------------------
def load_dimensions(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Nightly dimension load; returns (table_name, row_count) per dimension written."""
    return warehouse.run_load_dimensions(spark, data_dir, _store(spark, warehouse_root, "warehouse"))


def load_facts(spark: SparkSession, data_dir: str, warehouse_root: str | None = None,
               as_of: dt.date = AS_OF) -> DataFrame:
    """Daily fact load with time-dimension extension; returns (table_name, row_count)."""
    return warehouse.run_load_facts(spark, data_dir, _store(spark, warehouse_root, "warehouse"), as_of)


def stock_snapshot_backfill(spark: SparkSession, data_dir: str, warehouse_root: str | None = None,
                            first: dt.date = dt.date(2024, 1, 1), last: dt.date = AS_OF) -> DataFrame:
    """Daily stock snapshots of a range of days, after missed runs; returns the fact's rows of those days."""
    return warehouse.backfill_snapshots(spark, data_dir, _store(spark, warehouse_root, "warehouse"), first, last)


def bom_bridge_reload(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Atomic full reload of the product-to-material bridge; returns the bridge."""
    return warehouse.reload_bom_bridge(spark, data_dir, _store(spark, warehouse_root, "warehouse"))


def missing_master_data(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Keys that facts and the bill of materials use but no dimension holds.  Without a
    warehouse, one is first loaded."""
    store = _store(spark, warehouse_root, "warehouse")
    if warehouse_root is None:
        warehouse.run_load_dimensions(spark, data_dir, store)
        warehouse.run_load_facts(spark, data_dir, store)
        warehouse.reload_bom_bridge(spark, data_dir, store)
    return reports.missing_keys(store)


def nightly_warehouse_run(spark: SparkSession, data_dir: str, warehouse_root: str | None = None,
                          as_of: dt.date = AS_OF) -> DataFrame:
    """All nightly jobs into one warehouse; returns (table_name, row_count, time_keys)."""
    return nightly.run_nightly(spark, data_dir, _store(spark, warehouse_root, "warehouse"), as_of)


# -- orders -----------------------------------------------------------------------------------
def order_intake(spark: SparkSession, data_dir: str, store_root: str | None = None,
                 as_of: dt.date = AS_OF) -> DataFrame:
    """Order, line and purchase import plus the day's stock posting; returns the ledger
    rows appended by this run."""
    return orders.order_intake(spark, data_dir, _store(spark, store_root, "order_store"), as_of)


def order_csv_intake(spark: SparkSession, orders_csv: str, lines_csv: str, data_dir: str,
                     store_root: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """The same intake from CSV exports of orders and lines."""
    return orders.order_csv_intake(spark, orders_csv, lines_csv, data_dir, _store(spark, store_root, "order_store"),
                                   as_of)


# -- prices -----------------------------------------------------------------------------------
def energy_price_ingest(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Hourly prices into the price fact, time dimension and archive; returns the fact."""
    return prices.run_energy_price_ingest(spark, data_dir, _store(spark, warehouse_root, "warehouse"))


def price_archive_append(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    """Append first-seen hours to the semicolon archive; returns the appended rows."""
    return prices.price_archive_append(spark, data_dir, archive_root or fresh_dir(spark, "price_archive"))


def clean_price_series(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    """Read a price archive back as a clean series.  Without an archive, one is first
    written from the landed payloads."""
    if archive_root is None:
        archive_root = fresh_dir(spark, "price_archive")
        prices.price_archive_append(spark, data_dir, archive_root)
    return prices.clean_price_series(spark, archive_root)


# -- forecasting ------------------------------------------------------------------------------
def forecast_model_training(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Train (or reuse) and save one forecaster per series; returns the training report."""
    return forecast.run_training(spark, data_dir, _store(spark, model_root, "forecast_model"))


def forecast_model_evaluation(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Evaluate the saved forecaster; fails when ``model_root`` holds none.  Without a
    root, a model is first trained into a new one."""
    if model_root is None:
        model_root = fresh_dir(spark, "forecast_model")
        forecast.run_training(spark, data_dir, TableStore(spark, model_root))
    return forecast.run_evaluation(spark, data_dir, TableStore(spark, model_root))


def next_day_forecast_publish(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish tomorrow's 24 hourly forecasts per series; returns them."""
    return forecast.run_next_day_forecast(spark, data_dir, _store(spark, warehouse_root, "warehouse"))


# -- market text ------------------------------------------------------------------------------
def news_ingest(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Articles from pages and feeds into the news table by link; returns the table."""
    return news.run_news_ingest(spark, data_dir, _store(spark, warehouse_root, "warehouse"))


def steel_quote_ingest(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Steel quotes into the market price dimension; returns the dimension."""
    return quotes.run_steel_quote_ingest(spark, data_dir, _store(spark, warehouse_root, "warehouse"))


# -- streams ----------------------------------------------------------------------------------
def stream_hourly_prices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return streams.stream_hourly_prices(spark, data_dir, root or fresh_dir(spark, "stream_hourly_prices"))


def stream_price_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return streams.stream_price_archive(spark, data_dir, root or fresh_dir(spark, "stream_price_archive"))


def stream_news_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return streams.stream_news_upsert(spark, data_dir, read_table(spark, data_dir, "sentiment_lexicon"),
                                      root or fresh_dir(spark, "stream_news"))


def stream_quote_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return streams.stream_quote_upsert(spark, data_dir, root or fresh_dir(spark, "stream_quotes"))


def stream_production_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return streams.stream_production_upsert(spark, data_dir, root or fresh_dir(spark, "stream_production"))


def stream_order_import(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return streams.stream_order_import(spark, data_dir, root or fresh_dir(spark, "stream_orders"))
