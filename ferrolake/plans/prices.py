"""Spot prices: landed payloads to hourly prices, the price fact and archive, and the
descriptive profile of every price series.

Hourly means are computed per payload without a shuffle (see ``sources.payloads``);
the only wide step is choosing, per (series, hour), the row of the latest fetch.
Series statistics are aggregated before the shuffle; quartiles come from counted ranges of
prices, so no task holds a series.  Per-series arrays have at most 336 values.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import german_month, german_weekday, weekday_num
from ..functions.timekeys import VIENNA, local_hour_key, wall_time
from ..operators import sequences
from ..operators.columns import materialize
from ..operators.quantiles import exact_quantiles
from ..operators.upsert import last_per_key, upsert_partitions
from ..session import stored
from ..sources import archive
from ..sources.payloads import payload_hours, price_ticks as unnest_ticks
from ..sources.tables import read_table
from ..store import TableStore
from .warehouse import add_time_keys

ACF_LAGS = 336
QUARTILES = [0.25, 0.5, 0.75]
QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


# -- hourly prices ----------------------------------------------------------------------------
def hourly(payloads: DataFrame, *more: str) -> DataFrame:
    """Hourly prices: per (series, UTC hour) the mean of the latest-fetched payload
    (ties: higher payload id), labelled with its Vienna hour key.  Empty hours inside a
    payload's range carry a NULL price.  ``more`` names further columns of ``payload_hours``."""
    return latest_hours(payload_hours(payloads, empty_hours=True), *more)


def latest_hours(hours: DataFrame, *more: str) -> DataFrame:
    """``hourly`` from rows of ``payload_hours``."""
    latest = last_per_key(hours, ["series_id", "hour_start"], ["fetched_at", "payload_id"],
                          ["price", "payload_id", *more])
    return latest.select("series_id", "hour_start", local_hour_key("hour_start", VIENNA).alias("time_key"),
                         "price", "payload_id", *more)


def price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return unnest_ticks(read_table(spark, data_dir, "price_payloads"))


def hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly(read_table(spark, data_dir, "price_payloads"))


def time_slice(series: DataFrame, day: dt.date | str, before: bool = False, zone: str = VIENNA,
               ts: str = "hour_start") -> DataFrame:
    """Rows of one local calendar day, or (``before``) all rows strictly before it.

    The day's ends are computed here, so the filter compares the plain instant column with
    constants and can reach the scan.
    """
    day = dt.date.fromisoformat(str(day))
    start, end = (dt.datetime.combine(d, dt.time(), ZoneInfo(zone)) for d in (day, day + dt.timedelta(days=1)))
    first = F.col(ts) < F.lit(start.isoformat()).cast("timestamp")
    return series.where(first if before else ~first & (F.col(ts) < F.lit(end.isoformat()).cast("timestamp")))


def price_day(spark: SparkSession, data_dir: str, day: dt.date | str = "2025-04-24") -> DataFrame:
    """The hourly prices of one Vienna day, for every series with a price that day."""
    rows = hourly_prices(spark, data_dir).where(F.col("price").isNotNull())
    return time_slice(rows, day).select("series_id", "hour_start", "time_key", "price")


def valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-null hourly prices: series_id, hour_start, price."""
    return hourly_prices(spark, data_dir).where(F.col("price").isNotNull()).select(
        "series_id", "hour_start", "price")


def stored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours of every payload written as a table first, so that the bodies are parsed only once."""
    return stored(payload_hours(read_table(spark, data_dir, "price_payloads"), empty_hours=True), "payload-hours")


def stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``valid_prices`` written as a table first, for results that read them several times."""
    return stored(valid_prices(spark, data_dir), "hourly-prices")


def gaps(prices: DataFrame, zone: str = VIENNA) -> DataFrame:
    """Per series and local day between its first and last priced hour, the hours the
    day has (23 or 25 on clock-change days), the hours priced and the hours missing;
    only days with a missing hour are returned."""
    local = prices.select("series_id", F.to_date(wall_time("hour_start", zone)).alias("day"))
    priced = local.groupBy("series_id", "day").agg(F.count(F.lit(1)).alias("priced_hours"))
    span = local.groupBy("series_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = span.select("series_id", F.explode(F.sequence("_first", "_last")).alias("day"))

    def utc_midnight(day):
        return F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz"))

    expected = F.timestamp_diff("HOUR", utc_midnight(F.col("day")), utc_midnight(F.date_add("day", 1)))
    out = days.join(priced, ["series_id", "day"], "left").select(
        "series_id", "day", expected.cast("int").alias("expected_hours"),
        F.coalesce(F.col("priced_hours"), F.lit(0)).cast("int").alias("priced_hours"))
    out = out.withColumn("missing_hours", F.col("expected_hours") - F.col("priced_hours"))
    return out.where(F.col("missing_hours") > 0)


def price_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps(valid_prices(spark, data_dir))


# -- archive ----------------------------------------------------------------------------------
def archive_lines(hourly_rows: DataFrame) -> DataFrame:
    return hourly_rows.select("series_id", "hour_start",
                              archive.archive_line(*map(F.col, ("hour_start", "price", "cents"))).alias("line"))


def price_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_lines(hourly(read_table(spark, data_dir, "price_payloads"), "cents"))


def first_archived(payloads: DataFrame, archived: DataFrame | None) -> DataFrame:
    """Lines an append-only archive gains from ``payloads``, taken in fetch order.

    Each payload contributes its own hourly means.  For every (series, date and start
    text) not yet archived, the lines of the first payload holding it are kept, both
    autumn 02:00 lines included; later payloads never change the archive.
    """
    return first_archived_hours(payload_hours(payloads, empty_hours=True), archived)


def first_archived_hours(hours: DataFrame, archived: DataFrame | None) -> DataFrame:
    """``first_archived`` from rows of ``payload_hours``."""
    rows = hours.select("series_id", "hour_start", "payload_id",
                       F.struct("fetched_at", "payload_id").alias("_order"),
                       archive.archive_line(*map(F.col, ("hour_start", "price", "cents"))).alias("line"))
    rows = rows.withColumn("_label", archive.line_label(F.col("line")))
    first = F.min("_order").over(Window.partitionBy("series_id", "_label"))
    kept = rows.withColumn("_first", first).where(F.col("_order") == F.col("_first"))
    if archived is not None:
        labels = archived.select("series_id", archive.line_label(F.col("line")).alias("_label")).distinct()
        kept = kept.join(labels, ["series_id", "_label"], "left_anti")
    return kept.select("series_id", "hour_start", "line", "payload_id")


def append_archive(spark: SparkSession, payloads: DataFrame, path: str) -> DataFrame:
    """Append first-seen hours of ``payloads`` to the archive at ``path``.

    Returns the appended rows (series_id, hour_start, line, payload_id).  They are
    checkpointed before the write, so the result does not re-run against the grown
    archive.
    """
    return append_archive_hours(spark, payload_hours(payloads, empty_hours=True), path)


def append_archive_hours(spark: SparkSession, hours: DataFrame, path: str) -> DataFrame:
    """``append_archive`` from rows of ``payload_hours``."""
    existing = archive.read_archive_lines(spark, path)
    new_lines = first_archived_hours(hours, existing).checkpoint(eager=True)
    write_missing_lines(spark, new_lines, path)
    return new_lines


def write_missing_lines(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Append those of the rows (series_id, hour_start, line) whose hour the archive at ``path`` lacks."""
    existing = archive.read_archive_lines(spark, path)
    new_lines = lines
    if existing is not None:
        labels = existing.select("series_id", archive.line_label(F.col("line")).alias("_label")).distinct()
        new_lines = lines.withColumn("_label", archive.line_label(F.col("line"))).join(
            labels, ["series_id", "_label"], "left_anti").drop("_label")
    series = new_lines.select("series_id").distinct()
    if existing is not None:
        series = series.join(existing.select("series_id").distinct(), "series_id", "left_anti")
    if not new_lines.isEmpty():
        archive.write_archive(new_lines, path, series)


def price_archive_append(spark: SparkSession, data_dir: str, archive_path: str) -> DataFrame:
    return append_archive(spark, read_table(spark, data_dir, "price_payloads"), archive_path)


def clean_price_series(spark: SparkSession, archive_path: str, strict: bool = False) -> DataFrame:
    """The archive read back as a clean wall-clock series (series_id, ts, price).

    Bad lines are dropped; with ``strict`` (for training inputs) any line other than a
    header that does not give a timestamp and a price fails the read instead."""
    lines = archive.read_archive_lines(spark, archive_path)
    if lines is None:
        return spark.createDataFrame([], "series_id string, ts timestamp_ntz, price double")
    clean = archive.parse_archive(lines)
    if strict:
        body = lines.where(~F.col("line").startswith("Datum;"))
        bad = body.count() - clean.count()
        if bad:
            raise ValueError(f"{bad} archive lines in {archive_path} have no valid timestamp or price")
    return clean


# -- profile ----------------------------------------------------------------------------------
def summarize(prices: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, linear-interpolated quartiles and max."""
    out = prices.groupBy("series_id").agg(
        F.count("price").alias("n"), F.avg("price").alias("mean"), F.stddev_samp("price").alias("std"),
        F.min("price").alias("min"), F.max("price").alias("max"))
    return out.join(exact_quantiles(prices, "series_id", "price", QUARTILES, "_q"), "series_id", "left").select("series_id", "n", "mean", "std", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q75"), "max")


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(stored_prices(spark, data_dir))


def boxplot(prices: DataFrame) -> DataFrame:
    """Quartiles, whiskers at the farthest prices within 1.5 IQR, outliers and notch."""
    quart = prices.groupBy("series_id").agg(F.count("price").alias("n")).join(
        exact_quantiles(prices, "series_id", "price", QUARTILES, "_q"), "series_id")
    quart = quart.select("series_id", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    # One row per series: a join bounded by the number of series.
    joined = prices.join(quart, "series_id")
    whiskers = joined.groupBy("series_id").agg(
        F.min(F.when(F.col("price") >= lo_fence, F.col("price"))).alias("lower_whisker"),
        F.max(F.when(F.col("price") <= hi_fence, F.col("price"))).alias("upper_whisker"))
    out = joined.join(whiskers, "series_id").groupBy(
        "series_id", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker").agg(
        F.count_if((F.col("price") < F.col("lower_whisker")) | (F.col("price") > F.col("upper_whisker")))
        .alias("outliers"))
    half = 1.57 * (F.col("q3") - F.col("q1")) / F.sqrt(F.col("n"))
    return out.select("series_id", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      "outliers", (F.col("median") - half).alias("notch_low"),
                      (F.col("median") + half).alias("notch_high"))


def price_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxplot(stored_prices(spark, data_dir))


def _local(prices: DataFrame) -> DataFrame:
    return prices.withColumn("_wall", wall_time("hour_start", VIENNA))


def by_weekday(prices: DataFrame) -> DataFrame:
    out = _local(prices).groupBy("series_id", weekday_num(F.col("_wall")).alias("weekday_num")).agg(
        F.count("price").alias("n"), F.min("price").alias("min"), F.avg("price").alias("mean"),
        F.max("price").alias("max"))
    return out.select("series_id", "weekday_num", german_weekday(F.col("weekday_num")).alias("weekday_name"),
                      "n", "min", "mean", "max")


def by_month(prices: DataFrame) -> DataFrame:
    out = _local(prices).groupBy("series_id", F.month("_wall").alias("month")).agg(
        F.count("price").alias("n"), F.avg("price").alias("mean"))
    return out.select("series_id", "month", german_month(F.col("month")).alias("month_name"), "n", "mean")


def by_hour(prices: DataFrame) -> DataFrame:
    return _local(prices).groupBy("series_id", F.hour("_wall").alias("hour_of_day")).agg(
        F.count("price").alias("n"), F.avg("price").alias("mean"))


def price_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_weekday(valid_prices(spark, data_dir))


def price_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_month(valid_prices(spark, data_dir))


def price_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_hour(valid_prices(spark, data_dir))


def first_values(prices: DataFrame, n: int) -> DataFrame:
    """Per series, its first ``n`` prices in hour order as one array (bounded by ``n``)."""
    head = sequences.numbered(prices, ["series_id"], "hour_start").where(F.col("_i") < n)
    return head.groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("hour_start", "price"))).alias("_v")).select(
        "series_id", F.col("_v.price").alias("x"))


def autocorrelation(prices: DataFrame, max_lag: int = ACF_LAGS) -> DataFrame:
    """r(h) = Σ d[t]·d[t+h] / Σ d[t]² on the first ``max_lag`` prices, for every lag."""
    x = first_values(prices, max_lag).where(F.size("x") >= 2)
    n = F.size("x")
    x = materialize(x, "_mean", F.aggregate("x", F.lit(0.0), lambda a, v: a + v) / n)
    d = materialize(x, "d", F.transform("x", lambda v: v - F.col("_mean"))).select("series_id", "d")
    denom = F.aggregate("d", F.lit(0.0), lambda a, v: a + v * v)
    size = F.size("d")

    def r_at(h: Column) -> Column:
        s = F.aggregate(F.sequence(F.lit(0), size - h - 1), F.lit(0.0),
                        lambda a, t: a + F.get(F.col("d"), t) * F.get(F.col("d"), t + h))
        return (F.when(F.col("_denom") == 0, F.lit(None).cast("double"))
                .when(h >= size, F.lit(0.0)).otherwise(s / F.col("_denom")))

    d = materialize(d, "_denom", denom)
    r = d.select("series_id", size.alias("n"), F.transform(F.sequence(F.lit(1), size), r_at).alias("r"))
    out = r.select("series_id", "n", F.posexplode("r").alias("pos", "r"))
    return out.select("series_id", (F.col("pos") + 1).cast("int").alias("lag"), "r",
                      (F.lit(1.96) / F.sqrt("n")).alias("band95"), (F.lit(2.576) / F.sqrt("n")).alias("band99"))


def price_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return autocorrelation(valid_prices(spark, data_dir))


def quantiles_approx(ticks: DataFrame, levels: list[float] = QUANTILE_LEVELS, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (rank error 1/accuracy) of the latest-fetched ticks."""
    latest = last_per_key(ticks, ["series_id", "tick_ts"], ["fetched_at", "payload_id"], ["price"])
    priced = latest.where(F.col("price").isNotNull())
    agg = priced.groupBy("series_id").agg(
        F.count("price").alias("n"), F.percentile_approx("price", levels, accuracy).alias("_v"))
    zipped = agg.select("series_id", "n", F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in levels]).alias("p"), F.col("_v").alias("value"))).alias("z"))
    return zipped.select("series_id", F.col("z.p").alias("p"), "n", F.col("z.value").alias("value"))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles_approx(price_ticks(spark, data_dir))


def fit_bounds(prices: DataFrame) -> DataFrame:
    return prices.groupBy("series_id").agg(
        F.count("price").alias("n"), F.min("price").alias("lo"), F.max("price").alias("hi"))


def scale(value: Column, lo: Column, hi: Column) -> Column:
    """(value − lo)/(hi − lo); 0 for a constant series."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((value - lo) / (hi - lo))


def unscale(scaled: Column, lo: Column, hi: Column) -> Column:
    return scaled * (hi - lo) + lo


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_bounds(valid_prices(spark, data_dir))


def scaled_prices(prices: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    bounds = fit_bounds(prices) if bounds is None else bounds
    joined = prices.join(bounds.select("series_id", "lo", "hi"), "series_id")
    return joined.select("series_id", "hour_start", "price",
                         scale(F.col("price"), F.col("lo"), F.col("hi")).alias("scaled"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_prices(valid_prices(spark, data_dir))


def analysis_report(prices: DataFrame) -> DataFrame:
    """All profiles of every series as one long table (series_id, section, label, value)."""
    s = summarize(prices)
    summary = s.select("series_id", F.lit("summary").alias("section"), F.explode(F.create_map(
        F.lit("count"), F.col("n").cast("double"), F.lit("mean"), F.col("mean"), F.lit("std"), F.col("std"),
        F.lit("min"), F.col("min"), F.lit("25%"), F.col("q25"), F.lit("50%"), F.col("median"),
        F.lit("75%"), F.col("q75"), F.lit("max"), F.col("max"))).alias("label", "value"))
    weekday = by_weekday(prices).select("series_id", F.lit("weekday").alias("section"),
                                        F.col("weekday_name").alias("label"), F.col("mean").alias("value"))
    month = by_month(prices).select("series_id", F.lit("month").alias("section"),
                                    F.col("month_name").alias("label"), F.col("mean").alias("value"))
    hour = by_hour(prices).select("series_id", F.lit("hour").alias("section"),
                                  F.col("hour_of_day").cast("string").alias("label"), F.col("mean").alias("value"))
    acf = autocorrelation(prices).select("series_id", F.lit("acf").alias("section"),
                                         F.col("lag").cast("string").alias("label"), F.col("r").alias("value"))
    return summary.unionByName(weekday).unionByName(month).unionByName(hour).unionByName(acf)


def price_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_report(stored_prices(spark, data_dir))


# -- the ingest job ---------------------------------------------------------------------------
FACT_COLUMNS = ["series_id", "time_key", "price"]


def run_energy_price_ingest(spark: SparkSession, data_dir: str, store: TableStore,
                            hours: DataFrame | None = None) -> DataFrame:
    """Hourly prices into the price fact (keyed series and Vienna hour label, the later
    hour winning on the repeated autumn label), new time rows, and the archive.

    ``hours`` are the ``stored_hours`` of the landed payloads, if the caller has them."""
    hours = stored_hours(spark, data_dir) if hours is None else hours
    rows = latest_hours(hours).checkpoint(eager=True)
    fact = upsert_partitions(store, "fact_energy_price", rows, ["series_id", "time_key"], ["price"],
                             ["hour_start"], FACT_COLUMNS, F.substring("time_key", 1, 7))
    add_time_keys(store, fact.select("time_key"))
    append_archive_hours(spark, hours, store.path("price_archive"))
    return fact


# -- the same results as SQL (DuckDB, over the source tables by name), used as test oracles -----
PRICE_TICKS_CTE = """
ticks AS (
  SELECT payload_id, series_id, fetched_at,
         TRY_CAST(e ->> 'date' AS TIMESTAMPTZ) AS tick_ts, TRY_CAST(e ->> 'value' AS DOUBLE) AS price
  FROM price_payloads, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS u(e)
  WHERE json_valid(body) AND json_type(json_extract(body, '$.data')) = 'ARRAY'),
valid_ticks AS (SELECT * FROM ticks WHERE tick_ts IS NOT NULL)"""
HOURLY_PRICES_CTE = PRICE_TICKS_CTE + """,
hours AS (
  SELECT payload_id, series_id, fetched_at, to_timestamp(floor(epoch(tick_ts) / 3600) * 3600) AS hour_start, price
  FROM valid_ticks),
spans AS (
  SELECT payload_id, series_id, fetched_at, min(hour_start) AS lo, max(hour_start) AS hi
  FROM hours GROUP BY ALL),
spine AS (
  SELECT payload_id, series_id, fetched_at, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start,
         CAST(NULL AS DOUBLE) AS price
  FROM spans),
payload_hours AS (
  SELECT payload_id, series_id, fetched_at, hour_start,
         CAST(sum(CAST(price AS DECIMAL(28, 10))) AS DOUBLE) / count(price) AS price
  FROM (SELECT * FROM hours UNION ALL SELECT * FROM spine) GROUP BY ALL),
hourly AS (
  SELECT series_id, hour_start, strftime(timezone('Europe/Vienna', hour_start), '%Y-%m-%d:%H-00') AS time_key,
         price, payload_id
  FROM payload_hours
  QUALIFY row_number() OVER (PARTITION BY series_id, hour_start ORDER BY fetched_at DESC, payload_id DESC) = 1),
prices AS (
  SELECT series_id, hour_start, price, timezone('Europe/Vienna', hour_start) AS wall
  FROM hourly WHERE price IS NOT NULL)"""

PRICE_TICKS_SQL = "WITH " + PRICE_TICKS_CTE + """
SELECT payload_id, series_id, fetched_at, tick_ts, price FROM valid_ticks"""

HOURLY_PRICES_SQL = "WITH " + HOURLY_PRICES_CTE + """
SELECT series_id, hour_start, time_key, price, payload_id FROM hourly"""

PRICE_ARCHIVE_LINES_SQL = "WITH " + HOURLY_PRICES_CTE + """
SELECT series_id, hour_start,
       strftime(timezone('Europe/Vienna', hour_start), '%d.%m.%Y;%H:%M') || ';CET;'
       || strftime(timezone('Europe/Vienna', hour_start) + INTERVAL 1 HOUR, '%H:%M') || ';CET;'
       || CASE WHEN price IS NULL THEN 'nan'
               ELSE replace(CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS VARCHAR), '.', ',')
          END AS line
FROM hourly"""

PRICE_SUMMARY_SQL = "WITH " + HOURLY_PRICES_CTE + """
SELECT series_id, count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
       quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q75, max(price) AS max
FROM prices GROUP BY series_id"""

PRICE_BOXPLOT_STATS_SQL = "WITH " + HOURLY_PRICES_CTE + """,
q AS (
  SELECT series_id, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
         quantile_cont(price, 0.75) AS q3
  FROM prices GROUP BY series_id),
w AS (
  SELECT q.*, min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM prices JOIN q USING (series_id) GROUP BY ALL)
SELECT w.series_id, n, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM prices p WHERE p.series_id = w.series_id
          AND (p.price < lower_whisker OR p.price > upper_whisker)) AS outliers,
       median - 1.57 * (q3 - q1) / sqrt(n) AS notch_low, median + 1.57 * (q3 - q1) / sqrt(n) AS notch_high
FROM w"""

PRICE_BY_WEEKDAY_SQL = "WITH " + HOURLY_PRICES_CTE + """
SELECT series_id, CAST(isodow(wall) - 1 AS INTEGER) AS weekday_num,
       ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag'][isodow(wall)] AS weekday_name,
       count(*) AS n, min(price) AS min, avg(price) AS mean, max(price) AS max
FROM prices GROUP BY ALL"""

PRICE_BY_MONTH_SQL = "WITH " + HOURLY_PRICES_CTE + """
SELECT series_id, CAST(month(wall) AS INTEGER) AS month,
       ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September', 'Oktober',
        'November', 'Dezember'][month(wall)] AS month_name,
       count(*) AS n, avg(price) AS mean
FROM prices GROUP BY ALL"""

PRICE_BY_HOUR_SQL = "WITH " + HOURLY_PRICES_CTE + """
SELECT series_id, CAST(hour(wall) AS INTEGER) AS hour_of_day, count(*) AS n, avg(price) AS mean
FROM prices GROUP BY ALL"""

MINMAX_FIT_SQL = "WITH " + HOURLY_PRICES_CTE + """
SELECT series_id, count(*) AS n, min(price) AS lo, max(price) AS hi FROM prices GROUP BY series_id"""

MINMAX_SCALE_SQL = "WITH " + HOURLY_PRICES_CTE + """,
b AS (SELECT series_id, min(price) AS lo, max(price) AS hi FROM prices GROUP BY series_id)
SELECT series_id, hour_start, price, CASE WHEN hi = lo THEN 0.0 ELSE (price - lo) / (hi - lo) END AS scaled
FROM prices JOIN b USING (series_id)"""

PRICE_AUTOCORRELATION_SQL = "WITH " + HOURLY_PRICES_CTE + """,
x AS (
  SELECT series_id, price, row_number() OVER (PARTITION BY series_id ORDER BY hour_start) AS i
  FROM prices QUALIFY i <= 336),
s AS (SELECT series_id, count(*) AS n, avg(price) AS m FROM x GROUP BY series_id HAVING count(*) >= 2),
d AS (SELECT x.series_id, x.i, x.price - s.m AS d FROM x JOIN s USING (series_id)),
den AS (SELECT series_id, sum(d * d) AS den FROM d GROUP BY series_id),
lags AS (SELECT s.series_id, s.n, l.lag FROM s, range(1, 337) AS l(lag) WHERE l.lag <= s.n),
num AS (
  SELECT a.series_id, b.i - a.i AS lag, sum(a.d * b.d) AS num
  FROM d a JOIN d b ON a.series_id = b.series_id AND b.i > a.i GROUP BY ALL)
SELECT lags.series_id, CAST(lags.lag AS INTEGER) AS lag,
       CASE WHEN den.den = 0 THEN NULL ELSE coalesce(num.num, 0) / den.den END AS r,
       1.96 / sqrt(lags.n) AS band95, 2.576 / sqrt(lags.n) AS band99
FROM lags JOIN den USING (series_id) LEFT JOIN num USING (series_id, lag)"""
