"""Order import, bill-of-materials explosion, stock movements and the ledger."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ferrolake.plans import orders
from ferrolake.sources.tables import ORDER_COL, table_path
from ferrolake.store import TableStore

D = dt.date

ORDERS = "order_id bigint, customer_id bigint, order_date date, order_total decimal(18,2), delivery_date date"
LINES = "line_id bigint, product_id bigint, quantity bigint, line_total decimal(18,2), order_id bigint"
BOM = "bom_id bigint, product_id bigint, material_id bigint, ratio decimal(9,4)"
LEDGER = "ledger_id bigint, material_id bigint, quantity decimal(18,4), min_quantity decimal(18,4), stock_date date"


def with_position(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df.select("*", F.monotonically_increasing_id().alias(ORDER_COL))


def test_due_orders_keep_first_row_in_stored_order(spark):
    rows = [(1, 10, D(2025, 6, 1), Decimal("5.00"), D(2025, 6, 9)),
            (1, 10, D(2025, 6, 1), Decimal("7.00"), D(2025, 6, 12)),  # later revision: ignored
            (2, 11, D(2025, 6, 20), Decimal("1.00"), None),  # not due yet
            (3, None, D(2025, 6, 15), None, None)]
    due = orders.due_orders(with_position(spark, rows, ORDERS), D(2025, 6, 15)).orderBy("order_id").collect()
    assert [(r.order_id, r.order_total) for r in due] == [(1, Decimal("5.00")), (3, None)]


def test_movements_of_one_day_come_from_few_orders(spark, sf0001):
    due, lines, bom = orders._imported(spark, sf0001, orders.AS_OF)
    parts = (lines, due, bom)
    every = orders.movements(*parts)
    for day in (D(2025, 6, 15), D(2025, 3, 3)):
        assert sorted(map(tuple, orders.movements(*parts, day).collect())) == sorted(
            map(tuple, every.where(F.col("day") == F.lit(day)).collect()))
    assert orders.orders_moving(due, orders.AS_OF).count() < due.count() / 10


def test_suppliers_and_lead_times_from_the_caller(spark):
    order = spark.createDataFrame([(1, 1, D(2025, 3, 1), None, D(2025, 3, 20)), (2, 1, D(2025, 3, 1), None, None)], ORDERS)
    lines = spark.createDataFrame([(30, 7, 10, None, 1), (31, 7, 20, None, 2), (32, 8, 5, None, 1)], LINES)
    bom = spark.createDataFrame([(1, 7, 500, Decimal("1")), (2, 7, 501, Decimal("2")), (3, 8, 500, Decimal("1"))], BOM)
    suppliers = spark.createDataFrame([(500, 77)], "material_id bigint, supplier_id bigint")
    leads = spark.createDataFrame([(7, 14), (9, 1)], "product_id bigint, lead_days bigint")
    schedule = orders.delivery_schedule(orders.explode_purchases(lines, order, bom, suppliers, leads))
    assert sorted(map(tuple, schedule.collect()), key=str) == sorted([
        (77, D(2025, 3, 15), 500, 2, 30), (None, D(2025, 3, 15), 501, 2, 60), (77, None, 500, 1, 5)], key=str)
    moved = orders.movements(lines, order, bom, D(2025, 3, 15), leads)
    assert sorted((r.material_id, r.inflow, r.outflow) for r in moved.collect()) == [(500, 30, 0), (501, 60, 0)]


def test_purchase_quantities_round_up_in_decimals(spark):
    order = spark.createDataFrame([(1, 1, D(2025, 3, 1), None, D(2025, 3, 9))], ORDERS)
    lines = spark.createDataFrame([(30, 7, 10, None, 1), (31, 8, 100, None, 1), (32, 9, -10, None, 1),
                                   (33, 7, None, None, 1)], LINES)
    bom = spark.createDataFrame([(1, 7, 500, Decimal("0.25")), (2, 8, 501, Decimal("0.07")),
                                 (3, 9, 502, Decimal("0.25")), (4, 9, 503, None)], BOM)
    got = {r.line_id: r for r in orders.explode_purchases(lines, order, bom).collect()}
    assert got[30].quantity == 3 and got[31].quantity == 7 and got[32].quantity == -2
    assert set(got) == {30, 31, 32}
    assert got[30].supplier_id == 1 + (30 + 500) % 4
    assert got[30].delivery_date == D(2025, 3, 1) + dt.timedelta(days=3 + 30 % 3)
    out = {r.material_id: r.outflow for r in orders.outflow(lines, order, bom).collect()}
    assert out[500] == Decimal("2.5") and out[501] == Decimal("7.00") and out[502] == Decimal("-2.5")


def test_roll_forward_unknown_material_and_ids(spark):
    ledger = spark.createDataFrame([(5, 700, Decimal("10"), None, D(2025, 6, 1)),
                                    (9, 700, Decimal("12"), Decimal("3"), D(2025, 5, 1))], LEDGER)
    moves = spark.createDataFrame([(D(2025, 6, 15), 800, 0, Decimal("4")), (D(2025, 6, 15), 700, 5, Decimal("1.5"))],
                                  "day date, material_id bigint, inflow bigint, outflow decimal(38,4)")
    moves = moves.withColumn("net", (F.col("inflow") - F.col("outflow")).cast("decimal(38,4)"))
    rows = {r.material_id: r for r in orders.roll_forward(ledger, moves, D(2025, 6, 15)).collect()}
    # the last row by id (9) wins over the later-dated row 5
    assert rows[700].quantity == Decimal("15.5000") and rows[700].min_quantity == Decimal("3.0000")
    assert rows[800].quantity == Decimal("-4.0000") and rows[800].min_quantity == Decimal("0.0000")
    assert (rows[700].ledger_id, rows[800].ledger_id) == (10, 11)


def test_stock_positions_conserve_stock(spark, sf001):
    positions = orders.daily_stock_positions(spark, sf001)
    moves = orders.net_movements(spark, sf001)
    start = orders.latest_stock(spark, sf001).select("material_id", F.col("quantity").alias("start"))
    last = positions.groupBy("material_id").agg(F.max_by("stock", "day").alias("stock"))
    total = moves.groupBy("material_id").agg(F.sum("net").alias("net"))
    check = last.join(total, "material_id").join(start, "material_id", "left").select(
        "stock", (F.coalesce("start", F.lit(0)) + F.col("net")).alias("expected"))
    assert check.where(F.col("stock") != F.col("expected")).count() == 0


def test_order_intake_rerun_posts_nothing(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    first = orders.order_intake(spark, sf0001, store)
    assert first.count() > 0
    assert orders.order_intake(spark, sf0001, store).count() == 0
    assert store.read_batches("ledger").count() == first.count()


@pytest.mark.parametrize("table", ["order_lines", "purchases", "ledger"])
def test_order_intake_completes_after_a_stop(spark, sf0001, scratch, monkeypatch, table):
    expected = orders.inventory_roll_forward(spark, sf0001).collect()
    purchases = orders.purchase_orders(spark, sf0001).count()
    store = TableStore(spark, scratch)
    append = store.append

    def stop(name, *args, **kwargs):
        if name == table:
            raise InterruptedError(name)
        return append(name, *args, **kwargs)

    monkeypatch.setattr(store, "append", stop)
    with pytest.raises(InterruptedError):
        orders.order_intake(spark, sf0001, store)
    monkeypatch.setattr(store, "append", append)
    assert sorted(orders.order_intake(spark, sf0001, store).collect()) == sorted(expected)
    assert store.read_batches("purchases").count() == purchases


def test_intake_from_csv_exports(spark, scratch):
    # made up for the test: exports in two files, columns in another order, a revised order and line
    files = {"orders/1.csv": "KundenID,AuftragsID,Lieferdatum,Bestelldatum,Auftragsvolumen\n9,1,2025-06-15,2025-06-01,10.00\n",
             "orders/2.csv": "KundenID,AuftragsID,Lieferdatum,Bestelldatum,Auftragsvolumen\n9,1,2025-06-16,2025-06-01,\n",
             "lines/1.csv": "AuftragsID,ID,ProduktID,Menge,Preis\n1,11,5,4,\n1,11,5,400,\n"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    spark.createDataFrame([(1, 5, 700, Decimal("0.5"))], BOM).write.parquet(f"{scratch}/data/bom.parquet")
    spark.createDataFrame([(1, 700, Decimal("9"), None, D(2025, 6, 1))], LEDGER).write.parquet(
        f"{scratch}/data/stock_ledger.parquet")
    args = (spark, f"{scratch}/orders", f"{scratch}/lines", f"{scratch}/data", TableStore(spark, f"{scratch}/store"))
    assert [(r.material_id, r.quantity) for r in orders.order_csv_intake(*args).collect()] == [(700, Decimal("7.0000"))]
    assert orders.order_csv_intake(*args).count() == 0


def test_imports_match_duckdb_first_rows(spark, sf001):
    con = duckdb.connect()
    lines = con.execute(f"""
        with o as (
          select * from read_parquet('{table_path(sf001, "sales_orders")}', file_row_number=true)
          where order_date <= date '2025-06-15'
          qualify row_number() over (partition by order_id order by file_row_number) = 1),
        l as (
          select * from read_parquet('{table_path(sf001, "order_lines")}', file_row_number=true)
          where order_id in (select order_id from o)
          qualify row_number() over (partition by line_id order by file_row_number) = 1)
        select count(*), sum(quantity), (select count(*) from o), (select sum(order_total) from o) from l""").fetchone()
    got_lines = orders.order_line_import(spark, sf001).agg(F.count("*"), F.sum("quantity")).first()
    got_orders = orders.orders_due(spark, sf001).agg(F.count("*"), F.sum("order_total")).first()
    assert (got_lines[0], got_lines[1]) == (lines[0], lines[1])
    assert (got_orders[0], got_orders[1]) == (lines[2], lines[3])


def test_stock_below_minimum(spark):
    ledger = spark.createDataFrame([(1, 700, Decimal("5"), Decimal("4"), D(2025, 6, 1)),
                                    (2, 800, Decimal("5"), None, D(2025, 6, 1))], LEDGER)
    positions = spark.createDataFrame(
        [(700, D(2025, 6, 2), Decimal("-1"), Decimal("4.5")), (700, D(2025, 6, 3), Decimal("-1"), Decimal("3.5")),
         (800, D(2025, 6, 3), Decimal("-9"), Decimal("-4"))],
        "material_id bigint, day date, net decimal(38,4), stock decimal(38,4)")
    rows = orders.below_minimum(positions, ledger).collect()
    assert [(r.material_id, r.day, r.shortfall) for r in rows] == [(700, D(2025, 6, 3), Decimal("0.5000"))]


def test_csv_export_reader(spark, scratch):
    # made up for the test: an order export as a comma file with its own header names
    path = f"{scratch}/orders.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("AuftragsID,KundenID,Bestelldatum,Auftragsvolumen,Lieferdatum\r\n")
        fh.write("1,10,2025-01-02,1000000.00,2025-02-01\r\n2,11,2025-01-03,kaputt,\r\n")
    from ferrolake.sources.tables import read_export_csv
    rows = read_export_csv(spark, path, "sales_orders").orderBy("order_id").collect()
    assert [(r.order_id, r.order_total, r.delivery_date) for r in rows] == [
        (1, Decimal("1000000.00"), D(2025, 2, 1)), (2, None, None)]


def test_reconciliation_and_movements_by_hand(spark):
    order_rows = [(1, 9, D(2025, 1, 2), Decimal("10.00"), None), (2, 9, D(2025, 1, 2), None, None),
                  (3, 9, D(2025, 1, 2), Decimal("5.00"), None)]
    line_rows = [(11, 5, 2, Decimal("4.00"), 1), (12, 6, 3, Decimal("6.00"), 1), (13, 5, 1, None, 3)]
    got = {r.order_id: r for r in orders.reconcile(spark.createDataFrame(order_rows, ORDERS),
                                                     spark.createDataFrame(line_rows, LINES)).collect()}
    assert (got[1].line_count, got[1].lines_total, got[1].matches) == (2, Decimal("10.00"), True)
    assert (got[2].line_count, got[2].lines_total, got[2].matches) == (0, None, None)
    assert (got[3].line_count, got[3].lines_total, got[3].matches) == (1, None, None)
    bom = spark.createDataFrame([(1, 5, 700, Decimal("1.25")), (2, 6, 700, None)], BOM)
    delivered = [(1, 9, D(2025, 1, 2), None, D(2025, 1, 7)), (3, 9, D(2025, 1, 2), None, None)]
    moves = orders.movements(spark.createDataFrame(line_rows, LINES), spark.createDataFrame(delivered, ORDERS), bom)
    # line 11 (2 × 1.25 = 2.5) arrives after 5 days and leaves on the 7th; line 13 (1.25) after 4 days and never leaves
    assert {(r.day, r.inflow, r.outflow, r.net) for r in moves.collect()} == {
        (D(2025, 1, 7), 3, Decimal("2.5000"), Decimal("0.5000")), (D(2025, 1, 6), 2, Decimal("0.0000"), Decimal("2.0000"))}
