"""Spot-price payloads, hourly prices, the archive and the series profiles."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
from pyspark.sql import functions as F

from ferrolake.plans import prices
from ferrolake.sources.payloads import payload_hours, price_ticks
from ferrolake.store import TableStore

UTC = dt.timezone.utc
PAYLOADS = "payload_id bigint, series_id string, fetched_at timestamp, body string"


def body(ticks):
    # made up for the test: a spot-price API response
    return json.dumps({"object": "list", "data": [{"date": d, "value": v} for d, v in ticks], "url": "x"})


def payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOADS)


def at(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_malformed_payloads_give_no_ticks(spark):
    good = body([("2025-03-03T08:15:00+01:00", 11.42), ("2025-03-03T07:30:00Z", None), ("bad", 1.0)])
    rows = [(1, "s", at(2025, 3, 4), good), (2, "s", at(2025, 3, 4), None),
            (3, "s", at(2025, 3, 4), '{"error": {"code": 429}}'), (4, "s", at(2025, 3, 4), good[:40]),
            (5, "s", at(2025, 3, 4), '{"data": []}')]
    ticks = price_ticks(payloads(spark, rows)).collect()
    got = sorted((t.payload_id, t.tick_ts.astimezone(UTC).strftime("%H:%M"), t.price) for t in ticks)
    assert got == [(1, "07:15", 11.42), (1, "07:30", None)]


def test_iso_forms_bad_elements_and_trailing_text(spark):
    ticks = ['{"date": "2025-03-03T08:15+01:00", "value": 1}', "5", "null", '"{"', "[{}]", '{"date": {"a": 1}, "value": 3}',
             '{"date": "2025-03-03T07:55:00Z", "value": {"b": [2]}}', '{"date": "2025-03-03T08:30:00.250+0100", "value": 2}',
             '{"date": "2025-03-03T08:45:00", "value": 9}', '{"date": "2025-03-03T07:50:00Z", "value": 1e19}']
    text = '{"data": [' + ", ".join(ticks) + "]}"
    rows = [(1, "s", at(2025, 3, 4), text), (2, "s", at(2025, 3, 4), text + " x"), (3, "s", at(2025, 3, 4), text + "," + text)]
    got = sorted((t.payload_id, t.tick_ts.astimezone(UTC).strftime("%H:%M:%S.%f"), t.price)
                 for t in price_ticks(payloads(spark, rows)).collect())
    assert got == [(1, "07:15:00.000000", 1.0), (1, "07:30:00.250000", 2.0), (1, "07:50:00.000000", 1e19),
                   (1, "07:55:00.000000", None)]
    assert prices.hourly(payloads(spark, rows)).first().price == (1e19 + 3) / 3


def test_half_cents_round_up_in_the_archive(spark):
    hours = {"08": [15.81, 15.82], "09": [15.8149999998], "10": [-0.005], "11": [-0.004, None], "12": [0.1, 0.2, 0.015, 0.005],
             "13": [15.814999999999, 15.815000000001], "14": [1e40], "15": [1e40, 1.0], "16": [None], "17": [12345678901.125],
             "18": [0.004999999999999]}
    b = body([(f"2025-03-03T{hour}:{15 * i:02d}:00Z", v) for hour, own in hours.items() for i, v in enumerate(own)])
    rows = prices.archive_lines(prices.hourly(payloads(spark, [(1, "s", at(2025, 3, 4), b)]), "cents")).collect()
    found = {f"{r.hour_start.astimezone(UTC):%H}": r.line.split(";")[-1] for r in rows}
    assert found.pop("14").startswith("1000000000000000") and found.pop("15").startswith("5000000000000000")
    assert found == {"08": "15,82", "09": "15,81", "10": "-0,01", "11": "0,00", "12": "0,08", "13": "15,82", "16": "nan",
                     "17": "12345678901,13", "18": "0,00"}


def test_hours_between_ticks_are_null(spark):
    b = body([("2025-03-03T08:00:00Z", 1.0), ("2025-03-03T08:30:00Z", 3.0), ("2025-03-03T10:15:00Z", 5.0)])
    rows = sorted((r.hour_start.astimezone(UTC).hour, r.price)
                  for r in payload_hours(payloads(spark, [(1, "s", at(2025, 3, 4), b)])).collect())
    assert rows == [(8, 2.0), (9, None), (10, 5.0)]


def test_latest_fetch_wins_and_autumn_hours_share_a_label(spark, scratch):
    first = body([("2024-10-27T00:00:00Z", 10.0), ("2024-10-27T01:00:00Z", 20.0)])
    refetch = body([("2024-10-27T00:00:00Z", 30.0)])
    rows = [(1, "s", at(2024, 10, 27, 12), first), (2, "s", at(2024, 11, 20), refetch)]
    hourly = {r.hour_start.astimezone(UTC).hour: r for r in prices.hourly(payloads(spark, rows)).collect()}
    assert hourly[0].price == 30.0 and hourly[0].payload_id == 2
    assert hourly[0].time_key == hourly[1].time_key == "2024-10-27:02-00"
    # the price fact keeps the later of the two hours with the same label
    from ferrolake.operators.upsert import upsert
    fact = upsert(None, prices.hourly(payloads(spark, rows)), ["series_id", "time_key"], ["price"],
                  ["hour_start"], ["series_id", "time_key", "price"]).collect()
    assert [(f.time_key, f.price) for f in fact] == [("2024-10-27:02-00", 20.0)]
    # the archive writes both 02:00 lines of the first payload and ignores the refetch
    arch = prices.append_archive(spark, payloads(spark, rows), f"{scratch}/arch").collect()
    assert sorted(a.line for a in arch) == ["27.10.2024;02:00;CET;03:00;CET;10,00",
                                            "27.10.2024;02:00;CET;03:00;CET;20,00"]
    assert all(a.payload_id == 1 for a in arch)
    assert prices.append_archive(spark, payloads(spark, rows), f"{scratch}/arch").count() == 0


def test_summary_quartiles_and_std(spark):
    df = spark.createDataFrame([("s", at(2025, 1, 1, h), v) for h, v in enumerate([1.0, 2.0, 4.0, 10.0])],
                               "series_id string, hour_start timestamp, price double")
    r = prices.summarize(df).first()
    assert (r.q25, r.median, r.q75) == (1.75, 3.0, 5.5)
    assert math.isclose(r.std, 4.031129, rel_tol=1e-6)
    b = prices.boxplot(df).first()
    assert (b.lower_whisker, b.upper_whisker, b.outliers) == (1.0, 10.0, 0)


def test_autocorrelation_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    values = list(rng.normal(size=50))
    df = spark.createDataFrame([("s", at(2025, 1, 1) + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)],
                               "series_id string, hour_start timestamp, price double")
    got = {r.lag: r.r for r in prices.autocorrelation(df, max_lag=40).collect()}
    x = np.array(values[:40])
    d = x - x.mean()
    for h in range(1, 41):
        expected = float(np.sum(d[:40 - h] * d[h:]) / np.sum(d * d))
        assert math.isclose(got[h], expected, abs_tol=1e-12)
    const = spark.createDataFrame([("c", at(2025, 1, 1, h), 2.0) for h in range(5)],
                                  "series_id string, hour_start timestamp, price double")
    assert all(r.r is None for r in prices.autocorrelation(const).collect())


def test_scaling_round_trip_and_constant_series(spark):
    df = spark.createDataFrame([("a", at(2025, 1, 1, h), v) for h, v in enumerate([3.0, 5.0, 4.0])] +
                               [("c", at(2025, 1, 1, h), 7.0) for h in range(3)],
                               "series_id string, hour_start timestamp, price double")
    scaled = prices.scaled_prices(df).join(prices.fit_bounds(df), "series_id")
    back = scaled.select("series_id", "price", "scaled",
                         prices.unscale(F.col("scaled"), F.col("lo"), F.col("hi")).alias("back")).collect()
    assert all(math.isclose(r.back, r.price) for r in back)
    assert {r.scaled for r in back if r.series_id == "c"} == {0.0}


def test_profiles_use_vienna_time(spark):
    df = spark.createDataFrame([("s", at(2024, 10, 27, 0), 1.0), ("s", at(2024, 10, 27, 1), 3.0)],
                               "series_id string, hour_start timestamp, price double")
    hours = prices.by_hour(df).collect()
    assert [(h.hour_of_day, h.n, h.mean) for h in hours] == [(2, 2, 2.0)]
    wd = prices.by_weekday(df).first()
    assert (wd.weekday_num, wd.weekday_name) == (6, "Sonntag")
    assert prices.by_month(df).first().month_name == "Oktober"


def test_quantiles_are_prices_within_rank_error(spark, sf001):
    q = prices.price_quantiles_approx(spark, sf001).collect()
    ticks = prices.price_ticks(spark, sf001)
    latest = ticks.groupBy("series_id", "tick_ts").agg(
        F.max_by("price", F.struct("fetched_at", "payload_id")).alias("price")).where("price is not null")
    values = {}
    for r in latest.collect():
        values.setdefault(r.series_id, []).append(r.price)
    for r in q:
        v = np.sort(values[r.series_id])
        assert r.n == len(v) and r.value in set(v)
        below, at_or_below = np.mean(v < r.value), np.mean(v <= r.value)
        assert below - 0.01 <= r.p <= at_or_below + 0.01


def test_energy_ingest_second_run_changes_nothing(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    first = sorted(prices.run_energy_price_ingest(spark, sf0001, store).collect())
    archived = spark.read.text(store.path("price_archive")).count()
    second = sorted(prices.run_energy_price_ingest(spark, sf0001, store).collect())
    assert first == second
    assert spark.read.text(store.path("price_archive")).count() == archived
    keys = {r.time_key for r in first}
    assert keys <= {r.time_key for r in store.read_batches("time_dim").collect()}


def test_gaps_count_clock_change_days(spark):
    # 2024-10-27 has 25 Vienna hours; price every hour but two of them
    start = at(2024, 10, 26, 22)
    rows = [("s", start + dt.timedelta(hours=h), 1.0) for h in range(25) if h not in (3, 4)]
    rows.append(("s", at(2024, 10, 28, 5), 1.0))
    df = spark.createDataFrame(rows, "series_id string, hour_start timestamp, price double")
    got = {r.day: (r.expected_hours, r.priced_hours, r.missing_hours) for r in prices.gaps(df).collect()}
    assert got[dt.date(2024, 10, 27)] == (25, 23, 2)
    assert got[dt.date(2024, 10, 28)] == (24, 1, 23)


def test_time_slice_of_a_vienna_day(spark):
    df = spark.createDataFrame([("s", at(2025, 3, 4, 22, 59), 1.0), ("s", at(2025, 3, 4, 23), 2.0),
                                ("s", at(2025, 3, 5, 22, 59), 3.0), ("s", at(2025, 3, 5, 23), 4.0)],
                               "series_id string, hour_start timestamp, price double")
    assert [r.price for r in prices.time_slice(df, "2025-03-05").collect()] == [2.0, 3.0]
    assert [r.price for r in prices.time_slice(df, "2025-03-05", before=True).collect()] == [1.0]
