"""Structured Streaming versions of the recurring loads.

Each stream reads landed Parquet files as they arrive, and ``foreachBatch`` writes each
micro-batch to a table of a ``TableStore``.  The order import and the hourly prices keep what
they have seen in Spark's state store.  News and quotes append the rows that win
within their micro-batch, and readers pick the winners among those; a replayed micro-batch
finds its rows committed and writes nothing.  Hourly prices and production are stored by
month, of which a micro-batch rewrites only those it changes.  A restart resumes from the
checkpoint, and the final tables equal the batch jobs whatever the split into micro-batches.
Only hourly prices have a watermark: of hours half a year back, later revisions are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timekeys import VIENNA, local_hour_key, utc_wall, wall_text
from ..operators.upsert import (FIRST_ORDER, LAST_ORDER, combine_ordered, merge_ordered, merge_partitions,
                                upsert_partitions)
from ..plans import news as news_plans
from ..plans import orders as order_plans
from ..plans import prices as price_plans
from ..plans import quotes as quote_plans
from ..plans.warehouse import PRODUCTION_MEASURES, production_batch
from ..sources.documents import embedded_quotes
from ..sources.payloads import payload_means
from ..sources.tables import ORDER_COL, schema_of, stored_order_by_path, stored_order_key
from ..store import TableStore


def read_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
                files_per_batch: int | None = None, stored_order: bool = False) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``source_dir``.

    ``file_glob`` selects the files (default ``<table>.parquet``); ``files_per_batch``
    caps the files of one micro-batch.
    """
    reader = spark.readStream.schema(schema_of(table)).option("pathGlobFilter", file_glob or f"{table}.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(source_dir)
    if stored_order:
        df = df.select("*", stored_order_by_path().alias(ORDER_COL))
    return df


def run_until_done(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                   mode: str = "append") -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle).outputMode(mode).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# -- hourly prices ----------------------------------------------------------------------------
HOURLY_TABLE = "stream_hourly_prices"
HOURLY_COLUMNS = ["series_id", "hour_start", "price"]
#: Payloads count up to 180 days after their hours; others may by then hold the prices of the next two days.
LATENESS = "183 days"


def current_hours(payloads: DataFrame) -> DataFrame:
    """For an update-mode stream: the price of every hour that a micro-batch changes, from the latest fetch.

    The state holds one row per series and hour, and forgets hours older than ``LATENESS``
    before the newest one."""
    order = F.struct("fetched_at", "payload_id")
    hours = payload_means(payloads).withWatermark("hour_start", LATENESS)
    return hours.groupBy("series_id", F.window("hour_start", "1 hour").alias("hour")).agg(
        F.max_by("price", order).alias("price"))


def hourly_prices_table(store: TableStore) -> DataFrame:
    t = store.read_partitions(HOURLY_TABLE)
    if t is None:
        return store.spark.createDataFrame([], "series_id string, hour_start timestamp, time_key string, price double")
    return t.select("series_id", "hour_start", local_hour_key("hour_start", VIENNA).alias("time_key"), "price")


def stream_hourly_prices(spark: SparkSession, source_dir: str, root: str, file_glob: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep the price of every hour current; a micro-batch rewrites only the months in which a price changes."""
    store = TableStore(spark, f"{root}/tables")
    month = F.substring(wall_text(utc_wall("hour_start")), 1, 7)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("series_id", F.col("hour.start").alias("hour_start"), "price").persist()
        upsert_partitions(store, HOURLY_TABLE, rows, ["series_id", "hour_start"], ["price"], [F.lit(0)],
                          HOURLY_COLUMNS, month)
        rows.unpersist()

    run_until_done(current_hours(read_stream(spark, source_dir, "price_payloads", file_glob, files_per_batch)),
                   handle, f"{root}/checkpoints/hourly_prices", "update")
    return hourly_prices_table(store)


# -- price archive ----------------------------------------------------------------------------
def stream_price_archive(spark: SparkSession, source_dir: str, root: str, file_glob: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Append each micro-batch's first-seen hours to the archive.

    The rows are committed first, under the micro-batch's number; they are the state, so
    history is never forgotten.  The text is then written from the stored rows, leaving out
    hours it already holds, so a replay after a stop between the two completes it."""
    store = TableStore(spark, f"{root}/tables")
    archive_path = store.path("price_archive")

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = price_plans.first_archived(batch, store.read_batches("price_archive_rows"))
        stored = store.append("price_archive_rows", first, batch_id=batch_id)
        price_plans.write_missing_lines(spark, stored, archive_path)

    run_until_done(read_stream(spark, source_dir, "price_payloads", file_glob, files_per_batch),
                   handle, f"{root}/checkpoints/price_archive")
    rows = store.read_batches("price_archive_rows")
    if rows is None:
        return spark.createDataFrame([], "series_id string, hour_start timestamp, line string, payload_id bigint")
    return rows


# -- news -------------------------------------------------------------------------------------
NEWS_TABLE = "stream_news"


def stream_news_upsert(spark: SparkSession, source_dir: str, lexicon: DataFrame, root: str,
                       file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    store = TableStore(spark, f"{root}/tables")
    lex = lexicon.select("word", "polarity")
    update = ["summary", "category", "sentiment", "time_key", "page_category"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = news_plans.news_rows(batch, lex)
        store.append(NEWS_TABLE, merge_ordered(
            None, rows, ["link"], ["title"], update, ["fetched_at", "doc_id", "position"]), batch_id)

    run_until_done(read_stream(spark, source_dir, "web_documents", file_glob, files_per_batch),
                   handle, f"{root}/checkpoints/news")
    t = store.read_batches(NEWS_TABLE)
    if t is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in news_plans.NEWS_COLUMNS))
    return combine_ordered(t, ["link"], ["title"], update).select(*news_plans.NEWS_COLUMNS)


# -- quotes -----------------------------------------------------------------------------------
QUOTE_TABLE = "stream_market_price"


def stream_quote_upsert(spark: SparkSession, source_dir: str, root: str, file_glob: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    store = TableStore(spark, f"{root}/tables")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = quote_plans.stamped(embedded_quotes(batch))
        store.append(QUOTE_TABLE, merge_ordered(
            None, rows, ["time_key", "material_name"], [], ["price", "unit"], ["fetched_at", "doc_id"]), batch_id)

    run_until_done(read_stream(spark, source_dir, "web_documents", file_glob, files_per_batch),
                   handle, f"{root}/checkpoints/quotes")
    t = store.read_batches(QUOTE_TABLE)
    if t is None:
        return spark.createDataFrame([], "time_key string, material_name string, price double, unit string")
    return combine_ordered(t, ["time_key", "material_name"], [], ["price", "unit"]).select(*quote_plans.MARKET_COLUMNS)


# -- production -------------------------------------------------------------------------------
PRODUCTION_TABLE = "stream_fact_production"


def stream_production_upsert(spark: SparkSession, source_dir: str, root: str, file_glob: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    store = TableStore(spark, f"{root}/tables")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = production_batch(batch).persist()
        merge_partitions(store, PRODUCTION_TABLE, rows, F.substring("time_key", 1, 7), lambda t, b: merge_ordered(
            t, b, ["product_id", "machine_id", "time_key"], [], PRODUCTION_MEASURES, ["run_id"]))
        rows.unpersist()

    run_until_done(read_stream(spark, source_dir, "production_runs", file_glob, files_per_batch),
                   handle, f"{root}/checkpoints/production")
    t = store.read_partitions(PRODUCTION_TABLE)
    if t is None:
        return spark.createDataFrame([], "product_id bigint, machine_id bigint, time_key string, utilization int, "
                                         "output double, scrap double, energy_kwh double")
    return t.drop(FIRST_ORDER, LAST_ORDER)


# -- orders -----------------------------------------------------------------------------------
def first_seen(stream: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """For an update-mode stream: per key its first row, with ``is_new`` true in the micro-batch that brings the key.

    Spark's state store keeps the first row of every key, without an end.  A key is new while all
    its rows carry the time of one micro-batch; a replayed micro-batch has the same time again.
    """
    rest = [c for c in columns if c not in keys]
    timed = stream.withColumn("_at", F.current_timestamp())
    seen = timed.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct("_at", order)).alias("_row"),
                                    (F.min("_at") == F.max("_at")).alias("is_new"))
    return seen.select(*keys, "_row.*", "is_new").select(*columns, "is_new")


def stream_order_import(spark: SparkSession, source_dir: str, root: str, file_glob: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Append the first row of every order id ever seen.

    The known ids are in the stream's state, so a micro-batch reads no stored order, and a
    revision arriving any time later is still dropped.  A replayed micro-batch finds its rows
    committed and writes nothing, but still runs, as that is what restores its state."""
    store = TableStore(spark, f"{root}/tables")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.batch_ids("orders"):
            batch.write.format("noop").mode("overwrite").save()
        else:
            store.append("orders", batch.where("is_new").drop("is_new"), batch_id=batch_id)

    orders = read_stream(spark, source_dir, "sales_orders", file_glob, files_per_batch, stored_order=True)
    run_until_done(first_seen(orders, ["order_id"], stored_order_key(), order_plans.ORDER_COLUMNS), handle,
                   f"{root}/checkpoints/orders", "update")
    t = store.read_batches("orders")
    if t is None:
        return spark.createDataFrame([], "order_id bigint, customer_id bigint, order_date date, "
                                         "order_total decimal(18,2), delivery_date date")
    return t
