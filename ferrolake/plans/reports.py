"""Reports that bring several facts of the warehouse together: energy cost, sales,
production beside sales, the daily market picture, and keys without master data.

Facts are reduced to the grain of the report before they are joined, so a product, day
or customer that holds a large share of all rows reaches a join as a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.upsert import upsert
from ..sources.tables import read_table
from ..store import TableStore
from . import news as news_plans
from . import prices as price_plans
from . import quotes as quote_plans
from . import warehouse

AS_OF = warehouse.AS_OF


def key_day(key: str) -> Column:
    """The date written in a time key."""
    return F.to_date(F.substring(key, 1, 10))


def key_month(key: str) -> Column:
    """First day of the month written in a time key."""
    return F.trunc(key_day(key), "month")


def _total(column: str, digits: str) -> Column:
    """Exact sum of an integer or decimal column; NULL if it holds no value."""
    return F.sum(F.col(column).cast(f"decimal(28,{digits})")).cast(f"decimal(38,{digits})").alias(column)


def energy_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price fact as a first load leaves it: one price per series and Vienna hour label."""
    return upsert(None, price_plans.hourly_prices(spark, data_dir), ["series_id", "time_key"], ["price"],
                  ["hour_start"], price_plans.FACT_COLUMNS)


# -- energy cost ------------------------------------------------------------------------------
def energy_cost(production: DataFrame, energy_prices: DataFrame) -> DataFrame:
    """Cost of production energy per product and month, at the mean price of each run's start hour.

    Prices are in ct/kWh, costs in EUR.  Runs in hours without a price count in ``runs`` and
    ``energy_kwh`` only; a sum over no value is NULL.
    """
    hour = F.concat(F.substring("time_key", 1, 13), F.lit("-00"))
    used = production.groupBy("product_id", hour.alias("time_key")).agg(
        F.count("*").alias("runs"), F.sum("energy_kwh").alias("energy_kwh"))
    price = energy_prices.groupBy("time_key").agg(F.avg("price").alias("price"))
    priced = F.when(F.col("price").isNotNull(), F.col("energy_kwh"))
    return used.join(price, "time_key", "left").groupBy("product_id", key_month("time_key").alias("month")).agg(
        F.sum("runs").alias("runs"), F.sum("energy_kwh").alias("energy_kwh"), F.sum(priced).alias("priced_kwh"),
        F.sum(F.col("energy_kwh") * F.col("price") / 100).alias("cost_eur"))


def production_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the energy of each product's runs cost, month by month."""
    return energy_cost(warehouse.fact_production(spark, data_dir), energy_fact(spark, data_dir))


# -- sales ------------------------------------------------------------------------------------
def sales_by_type_and_country(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per month, product type and customer country.

    Letter case and outer spaces of both texts are ignored.  Sales of unknown products or
    customers count under NULL.
    """
    types = products.select("product_id", F.lower(F.trim("product_type")).alias("product_type"))
    countries = customers.select("customer_id", F.lower(F.trim("country")).alias("country"))
    return (sales.join(types, "product_id", "left").join(countries, "customer_id", "left")
            .groupBy(key_month("order_day").alias("month"), "product_type", "country")
            .agg(F.count_distinct("order_id").alias("orders"), _total("quantity", "0"),
                 _total("line_total", "2").alias("revenue")))


def sales_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly sales by product type and country, from the sales fact and its dimensions."""
    return sales_by_type_and_country(warehouse.fact_sales(spark, data_dir, as_of), warehouse.dim_product(spark, data_dir),
                                     warehouse.dim_customer(spark, data_dir))


def production_beside_sales(production: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and month, what was made and what was sold; a side without rows counts 0 and sums to NULL."""
    made = production.groupBy("product_id", key_month("time_key").alias("month")).agg(
        F.count("*").alias("runs"), *[F.sum(c).alias(c) for c in ("output", "scrap", "energy_kwh")])
    sold = sales.groupBy("product_id", key_month("order_day").alias("month")).agg(
        F.count("*").alias("orders"), _total("quantity", "0"), _total("line_total", "2").alias("revenue"))
    names = products.select("product_id", F.col("name").alias("product_name"))
    return made.join(sold, ["product_id", "month"], "full").join(names, "product_id", "left").select(
        "product_id", "month", "product_name", F.coalesce("runs", F.lit(0)).alias("runs"), "output", "scrap",
        "energy_kwh", F.coalesce("orders", F.lit(0)).alias("orders"), "quantity", "revenue")


def production_vs_sales(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly production and sales of every product, from the two facts."""
    return production_beside_sales(warehouse.fact_production(spark, data_dir),
                                   warehouse.fact_sales(spark, data_dir, as_of), warehouse.dim_product(spark, data_dir))


# -- market -----------------------------------------------------------------------------------
def market_days(energy_prices: DataFrame, steel_prices: DataFrame, articles: DataFrame) -> DataFrame:
    """Per day of any of the three inputs: mean energy price, last steel price and news by mood.

    Articles without a time key count on a row without a day.
    """
    day = key_day("time_key").alias("day")
    moods = {"positive": "positiv", "neutral": "neutral", "negative": "negativ"}
    energy = energy_prices.groupBy(day).agg(F.avg("price").alias("energy_price"))
    steel = steel_prices.groupBy(day).agg(F.max_by("price", "time_key").alias("steel_price"))
    mood = articles.groupBy(day).agg(F.count("*").alias("articles"), *[
        F.count_if(F.col("sentiment") == label).alias(name) for name, label in moods.items()])
    days = energy.unionByName(steel, allowMissingColumns=True).unionByName(mood, allowMissingColumns=True)
    return days.groupBy("day").agg(
        F.max("energy_price").alias("energy_price"), F.max("steel_price").alias("steel_price"),
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("articles", *moods)])


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electricity price, steel quote and news mood side by side, day by day."""
    documents = read_table(spark, data_dir, "web_documents")
    articles = news_plans.load_news(None, news_plans.news_rows(
        documents, read_table(spark, data_dir, "sentiment_lexicon")))
    return market_days(energy_fact(spark, data_dir), quote_plans.market_price_rows(spark, data_dir), articles)


# -- keys without master data -----------------------------------------------------------------
#: Key columns of the facts and the bridge, with the dimension that should hold them.
REFERENCES = (
    ("fact_production", "product_id", "dim_product"), ("fact_production", "machine_id", "dim_machine"),
    ("fact_sales", "product_id", "dim_product"), ("fact_sales", "customer_id", "dim_customer"),
    ("fact_stock", "material_id", "dim_material"),
    ("bom_bridge", "product_id", "dim_product"), ("bom_bridge", "material_id", "dim_material"),
)


def missing_keys(store: TableStore) -> DataFrame:
    """(table_name, key_column, key_value, row_count) for every key that its dimension lacks.

    Reads the warehouse in ``store`` and changes nothing.  NULL keys are not reported; of a
    dimension that was never loaded, all keys are missing.
    """
    result = store.spark.createDataFrame(
        [], "table_name string, key_column string, key_value bigint, row_count bigint")
    for table, column, dimension in REFERENCES:
        rows = store.read(table) if table == "bom_bridge" else store.read_partitions(table)
        if rows is None:
            continue
        used = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("row_count"))
        known = store.read(dimension)
        missing = used if known is None else used.join(known.select(column), column, "left_anti")
        result = result.unionByName(missing.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), F.col(column).alias("key_value"),
            "row_count"))
    return result


# -- the same results as SQL (DuckDB, over the source tables by name), used as test oracles -----
PRODUCTION_ENERGY_COST_SQL = "WITH " + price_plans.HOURLY_PRICES_CTE + """,
labels AS (
  SELECT time_key, avg(price) AS price
  FROM (SELECT series_id, time_key, arg_max_null(price, hour_start) AS price FROM hourly GROUP BY ALL)
  GROUP BY time_key),
production AS (""" + warehouse.FACT_PRODUCTION_SQL + """)
SELECT product_id, CAST(substr(p.time_key, 1, 7) || '-01' AS DATE) AS month, count(*) AS runs,
       sum(energy_kwh) AS energy_kwh, sum(CASE WHEN price IS NOT NULL THEN energy_kwh END) AS priced_kwh,
       sum(energy_kwh * price / 100) AS cost_eur
FROM production p LEFT JOIN labels l ON l.time_key = substr(p.time_key, 1, 13) || '-00'
GROUP BY ALL"""
