"""Streams equal their batch twins, whatever the micro-batches, also after a restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

import pytest

from ferrolake.functions.timekeys import VIENNA, local_hour_key
from ferrolake.operators.upsert import last_per_key
from ferrolake.plans import orders, prices
from ferrolake.sources.payloads import payload_hours
from ferrolake.sources.tables import read_table, table_path
from ferrolake.store import TableStore
from ferrolake.streaming import streams


def split_files(data_dir, table, order_cols, folder, parts=4):
    """Land ``table`` as ``parts`` files in ``order_cols`` order, oldest file first."""
    rows = pq.read_table(table_path(data_dir, table)).sort_by([(c, "ascending") for c in order_cols])
    os.makedirs(folder, exist_ok=True)
    size = -(-rows.num_rows // parts)
    for p in range(parts):
        path = os.path.join(folder, f"{table}-{p + 1:03d}.parquet")
        pq.write_table(rows.slice(p * size, size), path)
        os.utime(path, (1_700_000_000 + p, 1_700_000_000 + p))
    return folder


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hourly_prices_stream(spark, sf001, scratch):
    src = split_files(sf001, "price_payloads", ["fetched_at", "payload_id"], f"{scratch}/src")
    got = streams.stream_hourly_prices(spark, src, f"{scratch}/state", "price_payloads-*.parquet", 1)
    hours = payload_hours(read_table(spark, sf001, "price_payloads"), empty_hours=False)
    latest = last_per_key(hours, ["series_id", "hour_start"], ["fetched_at", "payload_id"], ["price"])
    expected = latest.select("series_id", "hour_start", local_hour_key("hour_start", VIENNA).alias("time_key"), "price")
    assert same(got, expected)


def test_prices_fetched_half_a_year_late_still_count(spark, scratch):
    def landed(part, rows):
        body = '{"data": [{"date": "%s", "value": %s}]}'
        table = spark.createDataFrame(
            [(i, "n", dt.datetime.fromisoformat(at), body % (tick, price)) for i, at, tick, price in rows],
            "payload_id bigint, series_id string, fetched_at timestamp, body string")
        os.makedirs(f"{scratch}/src", exist_ok=True)
        pq.write_table(table.toArrow(), f"{scratch}/src/price_payloads-{part}.parquet")
        os.utime(f"{scratch}/src/price_payloads-{part}.parquet", (1_700_000_000 + part, 1_700_000_000 + part))

    landed(1, [(1, "2025-01-01T12:00+00:00", "2025-01-01T08:00:00Z", 10), (2, "2025-01-01T12:00+00:00", "2025-01-01T09:00:00Z", 20)])
    landed(2, [(3, "2025-06-29T12:00+00:00", "2025-07-01T08:15:00Z", 30)])
    landed(3, [(4, "2025-06-30T07:00+00:00", "2025-01-01T08:15:00Z", 11)])  # 180 days late
    landed(4, [(0, "2025-06-30T07:00+00:00", "2025-01-01T08:30:00Z", 99), (9, "2024-12-31T07:00+00:00", "2025-07-01T08:30:00Z", 99)])
    for files in ("price_payloads-[12].parquet", "price_payloads-*.parquet"):  # stops once
        got = streams.stream_hourly_prices(spark, f"{scratch}/src", f"{scratch}/state", files, 1)
    assert sorted((r.time_key, r.price) for r in got.collect()) == [
        ("2025-01-01:09-00", 11.0), ("2025-01-01:10-00", 20.0), ("2025-07-01:10-00", 30.0)]


def test_archive_stream_restarts_without_duplicates(spark, sf001, scratch):
    src = split_files(sf001, "price_payloads", ["fetched_at", "payload_id"], f"{scratch}/src", parts=3)
    state = f"{scratch}/state"
    streams.stream_price_archive(spark, src, state, "price_payloads-00[12].parquet", 1)
    got = streams.stream_price_archive(spark, src, state, "price_payloads-*.parquet", 1)
    expected = prices.append_archive(spark, read_table(spark, sf001, "price_payloads"), f"{scratch}/batch_archive")
    assert same(got, expected)


def test_archive_stream_completes_after_a_stop(spark, sf0001, scratch, monkeypatch):
    def stop(*args):
        raise InterruptedError

    write = prices.write_missing_lines
    monkeypatch.setattr(prices, "write_missing_lines", stop)
    with pytest.raises(Exception, match="InterruptedError"):
        streams.stream_price_archive(spark, sf0001, f"{scratch}/state")
    monkeypatch.setattr(prices, "write_missing_lines", write)
    got = streams.stream_price_archive(spark, sf0001, f"{scratch}/state")
    expected = prices.append_archive(spark, read_table(spark, sf0001, "price_payloads"), f"{scratch}/batch_archive")
    assert same(got, expected)
    assert same(prices.clean_price_series(spark, f"{scratch}/state/tables/price_archive"),
                prices.clean_price_series(spark, f"{scratch}/batch_archive"))


def test_order_stream_keeps_first_rows_across_restarts(spark, sf001, scratch, monkeypatch):
    src = split_files(sf001, "sales_orders", ["order_total", "delivery_date"], f"{scratch}/src", parts=4)
    read_batches = TableStore.read_batches
    monkeypatch.setattr(TableStore, "read_batches", lambda *args: pytest.fail("a micro-batch read stored orders"))
    with pytest.raises(pytest.fail.Exception):  # only the final read of the result
        streams.stream_order_import(spark, src, f"{scratch}/state", "sales_orders-00[12].parquet", 1)
    monkeypatch.setattr(TableStore, "read_batches", read_batches)
    got = streams.stream_order_import(spark, src, f"{scratch}/state", "sales_orders-*.parquet", 1)
    first: dict = {}
    for part in (1, 2, 3, 4):
        for row in pq.read_table(f"{src}/sales_orders-{part:03d}.parquet").to_pylist():
            first.setdefault(row["order_id"], tuple(row[c] for c in orders.ORDER_COLUMNS))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(first.values(), key=str)
    assert got.count() < sum(pq.read_metadata(f"{src}/sales_orders-{p:03d}.parquet").num_rows for p in (1, 2, 3, 4))


def test_order_stream_repeats_a_stopped_micro_batch(spark, sf0001, scratch, monkeypatch):
    src = split_files(sf0001, "sales_orders", ["order_total", "delivery_date"], f"{scratch}/src", parts=3)
    append, calls = TableStore.append, []

    def stop_after_second(self, *args, **kwargs):
        rows = append(self, *args, **kwargs)
        calls.append(1)
        if len(calls) == 2:
            raise InterruptedError
        return rows

    monkeypatch.setattr(TableStore, "append", stop_after_second)
    with pytest.raises(Exception, match="InterruptedError"):
        streams.stream_order_import(spark, src, f"{scratch}/state", "sales_orders-*.parquet", 1)
    got = streams.stream_order_import(spark, src, f"{scratch}/state", "sales_orders-*.parquet", 1)
    landed = spark.read.parquet(*[f"{src}/sales_orders-{p:03d}.parquet" for p in (1, 2, 3)])
    assert got.count() == got.select("order_id").distinct().count() == landed.select("order_id").distinct().count()
