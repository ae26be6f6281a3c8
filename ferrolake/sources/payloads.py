"""Landed spot-price payloads: JSON bodies holding one delivery day of quarter-hour ticks.

A good body is ``{"data": [{"date": "<ISO date-time with offset>", "value": <price>}, ...]}``.
Bodies are parsed with a declared schema; a NULL, truncated or error body parses to
no ticks instead of failing the job.

Hourly means are partial-aggregated in the task that parses the payload, so only
the hourly rows of a payload (at most 25 for a delivery day) are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timekeys import utc_hour_floor
from ..operators.columns import materialize

# A body is parsed inside an array, so that text after its end makes it invalid, and its
# elements as text first, so that a bad element costs only itself.
BODY_SCHEMA = "struct<body: array<struct<data: array<string>>>>"
TICK_SCHEMA = "struct<date: string, value: double>"
#: The same in one pass, for the bodies whose elements all have a date.
WHOLE_SCHEMA = f"struct<body: array<struct<data: array<{TICK_SCHEMA}>>>>"
#: The form that is read by its fixed places; a general conversion looks up a zone for every value.
USUAL_INSTANT = (r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
                 r"(Z|[+-](0\d|1[0-7]):[0-5]\d)$")
ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"


def iso_instant(text: Column) -> Column:
    """The instant of an ISO-8601 date-time with offset; seconds, fraction and the offset's colon are optional."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    with_colon = F.regexp_replace(with_seconds, r"([+-]\d\d)(\d\d)$", "$1:$2")
    rewritten = F.when(text.rlike(ISO_INSTANT), with_colon)

    def digits(start: int) -> Column:
        return F.substring(text, start, 2).cast("int")

    sign = F.substring(text, 20, 1)
    offset = F.when(sign == "Z", 0).otherwise(F.when(sign == "-", -1).otherwise(1) * (digits(21) * 3600 + digits(24) * 60))
    day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("bigint")
    usual = F.timestamp_seconds(day * 86400 + (digits(12) * 3600 + digits(15) * 60 + digits(18) - offset))
    return F.when(text.rlike(USUAL_INSTANT), usual).otherwise(rewritten.try_cast("timestamp"))


def tick_array(body: Column) -> Column:
    """``array<struct<ts: timestamp, price: double>>`` of the ticks with a valid date."""
    text = F.concat(F.lit('{"body":['), body, F.lit("]}"))
    wrapped = F.from_json(text, BODY_SCHEMA).getField("body")
    data = F.when(F.size(wrapped) == 1, F.get(wrapped, 0).getField("data"))
    one_by_one = F.transform(data, lambda e: F.from_json(e, TICK_SCHEMA))

    def chosen(whole: Column) -> Column:
        read = F.get(whole, 0).getField("data")
        complete = F.forall(read, lambda e: e.getField("date").isNotNull())
        return F.when((F.size(whole) == 1) & complete, read).otherwise(one_by_one)

    # bound as a lambda's argument, the whole parse runs once
    elements = F.get(F.transform(F.array(F.from_json(text, WHOLE_SCHEMA).getField("body")), chosen), 0)
    ticks = F.transform(elements, lambda e: F.struct(
        iso_instant(e.getField("date")).alias("ts"), e.getField("value").alias("price")))
    return F.filter(ticks, lambda t: t.getField("ts").isNotNull())


def price_ticks(payloads: DataFrame) -> DataFrame:
    """One row per tick: payload_id, series_id, fetched_at, tick_ts, price."""
    t = payloads.select("payload_id", "series_id", "fetched_at",
                        F.explode(tick_array(F.col("body"))).alias("t"))
    return t.select("payload_id", "series_id", "fetched_at",
                    F.col("t.ts").alias("tick_ts"), F.col("t.price").alias("price"))


def payload_hours(payloads: DataFrame, empty_hours: bool = True) -> DataFrame:
    """Each payload's own hourly means: payload_id, series_id, fetched_at, hour_start, price, cents.

    Ticks are grouped by UTC hour ``[h, h+1)``.  With ``empty_hours`` every hour from
    the payload's first tick hour to its last appears, its price NULL when it holds no
    priced tick; otherwise only hours with a priced tick appear.  ``cents`` is the exact mean of
    the prices as written, in hundredths rounded half-up, or NULL for an empty hour and
    where a price has nine or more digits before the point.  The ticks of one
    payload sit in one task, so partial aggregation leaves at most one row per hour
    of a payload before the shuffle.
    """
    keys = ["payload_id", "series_id", "fetched_at"]
    parsed = materialize(payloads.select(*keys, "body"), "_ticks", tick_array(F.col("body")))
    values = F.transform("_ticks", lambda t: F.struct(
        utc_hour_floor(t.getField("ts")).alias("hour_start"), t.getField("price").alias("price")))
    if empty_hours:
        first = utc_hour_floor(F.array_min(F.col("_ticks.ts")))
        last = utc_hour_floor(F.array_max(F.col("_ticks.ts")))
        hours = F.transform(F.sequence(first, last, F.expr("INTERVAL 1 HOUR")), lambda h: F.struct(
            h.alias("hour_start"), F.lit(None).cast("double").alias("price")))
        values = F.when(F.size("_ticks") > 0, F.concat(values, hours))
    ticks = parsed.select(*keys, F.inline(values))
    if not empty_hours:
        ticks = ticks.where(F.col("price").isNotNull())
    exact = F.try_sum(F.col("price").try_cast("decimal(24,16)")).cast("decimal(34,16)")
    all_exact = F.count("price") == F.count(F.col("price").try_cast("decimal(24,16)"))
    hours = ticks.groupBy(*keys, "hour_start").agg(
        F.avg("price").alias("price"), F.when(all_exact, exact).alias("_sum"), F.count("price").alias("_n"))
    # half-up without a rounded quotient: the whole part of (2 * 100 * sum + n) / (2 * n)
    cents = F.when(F.col("_n") > 0, F.signum(F.col("_sum")).cast("bigint") * F.expr(
        "(abs(_sum) * 200BD + cast(_n AS decimal(10,0))) div cast(2 * _n AS decimal(11,0))"))
    return hours.select("payload_id", "series_id", "fetched_at", "hour_start", "price", cents.alias("cents"))


def payload_means(payloads: DataFrame) -> DataFrame:
    """The rows of ``payload_hours`` without empty hours, each payload's computed within its own row.

    No grouping is involved, so a stream can aggregate the result."""
    ticks = F.filter(tick_array(F.col("body")), lambda t: t.getField("price").isNotNull())
    priced = F.transform(ticks, lambda t: F.struct(
        utc_hour_floor(t.getField("ts")).alias("hour"), t.getField("price").alias("price")))

    def mean(hour: Column) -> Column:
        own = F.filter("_priced", lambda t: t.getField("hour") == hour)
        total = F.aggregate(own, F.lit(0.0), lambda total, t: total + t.getField("price"))
        return F.struct(hour.alias("hour_start"), (total / F.size(own)).alias("price"))

    keys = ["payload_id", "series_id", "fetched_at"]
    parsed = materialize(payloads.select(*keys, "body"), "_priced", priced)
    return parsed.select(*keys, F.inline(F.transform(F.array_distinct("_priced.hour"), mean)))
