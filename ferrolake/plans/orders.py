"""Order intake and stock: import due orders and their lines, explode lines through the
bill of materials into purchases, and post daily stock movements to the ledger.

Exported order and line files are not keyed: rows repeat and ids are revised.  An
import keeps the first row of each id in stored order (file, then row position) and
never changes an id it already holds, like an insert that skips known keys.

Joins against the bill of materials broadcast it only after checking its size; the
order and line tables are joined on ``order_id`` with a shuffle.  The hot product that
carries a tenth of all lines is a key only of the bill-of-materials join, which is a
broadcast, so it never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.upsert import insert_new, last_per_key
from ..sources.tables import read_export_csv, read_table, stored_order_key
from ..store import TableStore

AS_OF = dt.date(2025, 6, 15)

#: Days from an order to the arrival of its material, unless the caller lists lead times.
SHORTEST_LEAD, LONGEST_LEAD = 3, 5

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_total", "delivery_date"]
LINE_COLUMNS = ["line_id", "product_id", "quantity", "line_total", "order_id"]
LEDGER_COLUMNS = ["ledger_id", "material_id", "quantity", "min_quantity", "stock_date"]
PURCHASE_COLUMNS = ["line_id", "bom_id", "material_id", "supplier_id", "quantity", "order_date",
                    "delivery_date"]


# -- imports ----------------------------------------------------------------------------------
def due_orders(orders_export: DataFrame, as_of: dt.date, store: DataFrame | None = None) -> DataFrame:
    """Orders with ``order_date <= as_of`` that are new to ``store``: first row per id.

    ``orders_export`` must carry the stored-order column of ``read_table``.
    """
    due = orders_export.where(F.col("order_date") <= F.lit(as_of))
    return insert_new(store, due, ["order_id"], [stored_order_key()], ORDER_COLUMNS, unique_order=True)


def importable_lines(lines_export: DataFrame, orders: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Lines whose order is imported and whose id is new to ``store``: first row per id."""
    known = lines_export.join(orders.select("order_id"), "order_id", "left_semi")
    return insert_new(store, known, ["line_id"], [stored_order_key()], LINE_COLUMNS, unique_order=True)


def orders_due(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customer orders whose order date has come, imported into an empty order store."""
    return due_orders(read_table(spark, data_dir, "sales_orders", stored_order=True), as_of)


def order_line_import(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Order lines of imported orders, first row per line id, into an empty line store."""
    orders = orders_due(spark, data_dir, as_of)
    return importable_lines(read_table(spark, data_dir, "order_lines", stored_order=True), orders)


# -- rows that the import leaves out ----------------------------------------------------------
def _left_out(rows: DataFrame, imported: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """Rejects among distinct export rows with their count ``n`` and, where it is known already, their ``reason``.

    Of the rows that equal the imported one, one was imported and the others repeat it.
    """
    held = imported.select(F.col(key).alias("_key"), F.struct(*columns).alias("_held"))
    same = F.struct(*columns).eqNullSafe(F.col("_held"))
    open_rows = rows.where(F.col("reason").isNull()).join(held, F.col(key) == F.col("_key")).select(
        key, F.when(same, "repeat").otherwise("revision").alias("reason"), (F.col("n") - same.cast("int")).alias("n"))
    return (rows.where(F.col("reason").isNotNull()).select(key, "reason", "n").unionByName(open_rows)
            .groupBy(key, "reason").agg(F.sum("n").alias("row_count")).where("row_count > 0")
            .select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), "reason", "row_count"))


def import_rejects(orders_export: DataFrame, lines_export: DataFrame, orders: DataFrame, lines: DataFrame,
                   as_of: dt.date) -> DataFrame:
    """(table_name, row_id, reason, row_count) of the export rows that are not in ``orders`` and ``lines``.

    The reason is 'not due' for orders dated after ``as_of``, 'no order' for lines whose order is
    not imported, 'repeat' for rows equal to the imported row of their id, and else 'revision'.
    Equal rows are counted before any join, so an id exported very often is one row there.
    """
    due = F.coalesce(F.col("order_date") <= F.lit(as_of), F.lit(False))
    order_rows = orders_export.groupBy(*ORDER_COLUMNS).agg(F.count("*").alias("n")).withColumn(
        "reason", F.when(~due, "not due"))
    known = orders.select("order_id", F.lit(True).alias("_known"))
    line_rows = lines_export.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("n")).join(known, "order_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), "no order"))
    return _left_out(order_rows, orders, "sales_orders", "order_id", ORDER_COLUMNS).unionByName(
        _left_out(line_rows, lines, "order_lines", "line_id", LINE_COLUMNS))


def order_import_rejects(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Exported orders and lines that an import into empty stores leaves out, with the reason."""
    return import_rejects(read_table(spark, data_dir, "sales_orders"), read_table(spark, data_dir, "order_lines"),
                          orders_due(spark, data_dir, as_of), order_line_import(spark, data_dir, as_of), as_of)


# -- bill of materials explosion -------------------------------------------------------------
def materials_of(lines: DataFrame, orders: DataFrame, bom: DataFrame, lead_times: DataFrame | None = None) -> DataFrame:
    """One row per (line, bill-of-materials row) of the line's product.

    ``used`` is line quantity × ratio in exact decimals.  Its purchase arrives after the
    product's lead time in ``lead_times`` (product_id, lead_days), on no day if that lacks the
    product; without the list, after 3 to 5 days that derive from the line id.  Lines with a
    NULL quantity and rows with a NULL ratio yield nothing.
    """
    b = bom.where(F.col("ratio").isNotNull()).select("bom_id", "product_id", "material_id", "ratio")
    l = lines.where(F.col("quantity").isNotNull()).select("line_id", "product_id", "quantity", "order_id")
    ordered = l.join(orders.select("order_id", "order_date", "delivery_date"), "order_id")
    lead = F.lit(SHORTEST_LEAD) + F.pmod(F.col("line_id"), F.lit(LONGEST_LEAD - SHORTEST_LEAD + 1)).cast("int")
    if lead_times is not None:
        ordered = ordered.join(lead_times.select("product_id", "lead_days"), "product_id", "left")
        lead = F.col("lead_days").cast("int")
    return ordered.join(b, "product_id").select(
        "line_id", "bom_id", "material_id", "order_date", "delivery_date",
        (F.col("quantity").cast("decimal(20,0)") * F.col("ratio")).alias("used"),
        F.date_add("order_date", lead).alias("arrival"))


def explode_purchases(lines: DataFrame, orders: DataFrame, bom: DataFrame, suppliers: DataFrame | None = None,
                      lead_times: DataFrame | None = None) -> DataFrame:
    """One purchase per row of ``materials_of``, of the used quantity rounded up.

    ``suppliers`` (material_id, supplier_id) says who delivers a material, no one if it is not
    listed; without the list, one of four suppliers follows from the ids.
    """
    used = materials_of(lines, orders, bom, lead_times)
    supplier = F.lit(1) + F.pmod(F.col("line_id") + F.col("material_id"), F.lit(4))
    if suppliers is not None:
        used = used.join(suppliers.select("material_id", "supplier_id"), "material_id", "left")
        supplier = F.col("supplier_id")
    return used.select(
        "line_id", "bom_id", "material_id", supplier.cast("bigint").alias("supplier_id"),
        F.ceil("used").cast("bigint").alias("quantity"), "order_date", F.col("arrival").alias("delivery_date"))


def purchase_orders(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Purchases for the lines imported into an empty store."""
    orders = orders_due(spark, data_dir, as_of)
    lines = importable_lines(read_table(spark, data_dir, "order_lines", stored_order=True), orders)
    return explode_purchases(lines, orders, read_table(spark, data_dir, "bom"))


def delivery_schedule(purchases: DataFrame) -> DataFrame:
    """What each supplier delivers on which day: purchases and their quantity per material."""
    return purchases.groupBy("supplier_id", "delivery_date", "material_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("quantity").cast("bigint").alias("quantity"))


# -- movements --------------------------------------------------------------------------------
def inflow(purchases: DataFrame) -> DataFrame:
    """Purchased quantity arriving per (delivery day, material)."""
    return (purchases.groupBy(F.col("delivery_date").alias("day"), "material_id")
            .agg(F.sum("quantity").cast("bigint").alias("inflow")))


def outflow(lines: DataFrame, orders: DataFrame, bom: DataFrame) -> DataFrame:
    """Exact decimal material consumption per (delivery day, material), not rounded."""
    used = materials_of(lines, orders, bom).where(F.col("delivery_date").isNotNull())
    return (used.groupBy(F.col("delivery_date").alias("day"), "material_id")
            .agg(F.sum("used").cast("decimal(38,4)").alias("outflow")))


def orders_moving(orders: DataFrame, day: dt.date, shortest: int = SHORTEST_LEAD, longest: int = LONGEST_LEAD) -> DataFrame:
    """The orders that can move stock on ``day``: delivered then, or placed a lead time before."""
    placed = F.col("order_date").between(F.lit(day - dt.timedelta(longest)), F.lit(day - dt.timedelta(shortest)))
    return orders.where((F.col("delivery_date") == F.lit(day)) | placed)


def movements(lines: DataFrame, orders: DataFrame, bom: DataFrame, day: dt.date | None = None,
              lead_times: DataFrame | None = None) -> DataFrame:
    """Inflow, outflow and their difference per (day, material), in one pass over the lines.

    A purchase arrives on its own day and is used when its order is delivered; a side
    without a movement counts as 0.  With ``day``, only that day's, and only the orders that
    can move stock on it are exploded.
    """
    if day is not None:
        bounds = () if lead_times is None else lead_times.agg(
            F.coalesce(F.min("lead_days"), F.lit(0)), F.coalesce(F.max("lead_days"), F.lit(0))).first()
        orders = orders_moving(orders, day, *bounds)
    none, nothing = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(30,4)")
    arrives = F.struct(F.col("arrival").alias("day"), F.ceil("used").cast("bigint").alias("inflow"),
                       nothing.alias("outflow"))
    leaves = F.struct(F.col("delivery_date").alias("day"), none.alias("inflow"),
                      F.col("used").cast("decimal(30,4)").alias("outflow"))
    both = materials_of(lines, orders, bom, lead_times).select("material_id", F.inline(F.array(arrives, leaves)))
    wanted = F.col("day").isNotNull() if day is None else F.col("day") == F.lit(day)
    sums = both.where(wanted).groupBy("day", "material_id").agg(
        F.sum("inflow").cast("bigint").alias("inflow"), F.sum("outflow").cast("decimal(38,4)").alias("outflow"))
    return sums.select("day", "material_id", "inflow", "outflow", (
        F.col("inflow").cast("decimal(38,4)") - F.col("outflow")).cast("decimal(38,4)").alias("net"))


def _imported(spark: SparkSession, data_dir: str, as_of: dt.date):
    orders = orders_due(spark, data_dir, as_of)
    lines = importable_lines(read_table(spark, data_dir, "order_lines", stored_order=True), orders)
    bom = read_table(spark, data_dir, "bom")
    return orders, lines, bom


def material_inflow(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    orders, lines, bom = _imported(spark, data_dir, as_of)
    return inflow(explode_purchases(lines, orders, bom))


def material_outflow(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    orders, lines, bom = _imported(spark, data_dir, as_of)
    return outflow(lines, orders, bom)


def net_movements(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    orders, lines, bom = _imported(spark, data_dir, as_of)
    return movements(lines, orders, bom)


# -- ledger -----------------------------------------------------------------------------------
def last_stock(ledger: DataFrame) -> DataFrame:
    """Each material's row with the highest ledger id, whatever its date."""
    return last_per_key(ledger, ["material_id"], ["ledger_id"],
                        ["ledger_id", "quantity", "min_quantity", "stock_date"], unique_order=True)


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_stock(read_table(spark, data_dir, "stock_ledger")).select(
        "material_id", "ledger_id", "quantity", "min_quantity", "stock_date")


def roll_forward(ledger: DataFrame, moves: DataFrame, day: dt.date,
                 posted: DataFrame | None = None) -> DataFrame:
    """New ledger rows for the materials that moved on ``day``.

    quantity = last stock (0 without ledger rows) + inflow − outflow, possibly negative;
    min_quantity carries over (0 without ledger rows).  Ids continue after the highest
    existing ledger id in ascending material order.  (material, day) pairs listed in
    ``posted`` are skipped, so a rerun posts nothing twice.
    """
    today = moves.where(F.col("day") == F.lit(day)).select("material_id", "inflow", "outflow")
    if posted is not None:
        today = today.join(posted.where(F.col("day") == F.lit(day)).select("material_id"),
                           "material_id", "left_anti")
    last = last_stock(ledger).select(
        "material_id", F.col("quantity").alias("last_qty"), F.col("min_quantity").alias("last_min"),
        F.lit(True).alias("_known"))
    max_id = ledger.select(F.coalesce(F.max("ledger_id"), F.lit(0))).scalar()
    joined = today.join(last, "material_id", "left")
    # The movement list of one day has at most one row per material, so numbering it in a
    # single ordered window is bounded by the size of the material dimension.
    with_max = joined.withColumn("_rank", F.row_number().over(Window.orderBy("material_id")))
    qty = (F.coalesce(F.col("last_qty"), F.lit(0)).cast("decimal(38,4)")
           + F.col("inflow").cast("decimal(38,4)") - F.col("outflow"))
    return with_max.select(
        (max_id + F.col("_rank")).cast("bigint").alias("ledger_id"),
        "material_id",
        qty.cast("decimal(18,4)").alias("quantity"),
        F.when(F.col("_known"), F.col("last_min")).otherwise(F.lit(0)).cast("decimal(18,4)").alias("min_quantity"),
        F.lit(day).alias("stock_date"),
    )


def inventory_roll_forward(spark: SparkSession, data_dir: str, day: dt.date = AS_OF) -> DataFrame:
    """Ledger rows that posting ``day``'s movements appends to the given ledger."""
    orders, lines, bom = _imported(spark, data_dir, day)
    moves = movements(lines, orders, bom, day)
    return roll_forward(read_table(spark, data_dir, "stock_ledger"), moves, day)


def stock_positions(ledger: DataFrame, moves: DataFrame) -> DataFrame:
    """Stock per material after each movement day, starting from its last ledger stock."""
    start = last_stock(ledger).select("material_id", F.col("quantity").alias("_start"))
    w = (Window.partitionBy("material_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = moves.select("material_id", "day", "net").join(start, "material_id", "left")
    running = F.sum("net").over(w)
    return joined.select(
        "material_id", "day", F.col("net").cast("decimal(38,4)").alias("net"),
        (F.coalesce(F.col("_start"), F.lit(0)).cast("decimal(38,4)") + running)
        .cast("decimal(38,4)").alias("stock"),
    )


def daily_stock_positions(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    orders, lines, bom = _imported(spark, data_dir, as_of)
    moves = movements(lines, orders, bom)
    return stock_positions(read_table(spark, data_dir, "stock_ledger"), moves)


def below_minimum(positions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Movement days on which a material's stock falls under its safety stock (the
    minimum of its last ledger row); a material without a minimum is never flagged."""
    minimum = last_stock(ledger).where(F.col("min_quantity").isNotNull()).select("material_id", "min_quantity")
    short = positions.join(minimum, "material_id").where(F.col("stock") < F.col("min_quantity"))
    return short.select("material_id", "day", "stock", F.col("min_quantity").cast("decimal(38,4)").alias("min_quantity"),
                        (F.col("min_quantity") - F.col("stock")).cast("decimal(38,4)").alias("shortfall"))


def stock_below_minimum(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    orders, lines, bom = _imported(spark, data_dir, as_of)
    moves = movements(lines, orders, bom)
    ledger = read_table(spark, data_dir, "stock_ledger")
    return below_minimum(stock_positions(ledger, moves), ledger)


# -- reconciliation ---------------------------------------------------------------------------
def reconcile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Stated order total against the exact sum of the order's lines."""
    sums = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_total").cast("decimal(38,2)").alias("lines_total"))
    joined = orders.select("order_id", "order_total").join(sums, "order_id", "left")
    return joined.select(
        "order_id", "order_total",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "lines_total",
        (F.col("order_total").cast("decimal(38,2)") == F.col("lines_total")).alias("matches"),
    )


def order_line_reconciliation(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    orders, lines, _ = _imported(spark, data_dir, as_of)
    return reconcile(orders, lines)


def with_posted(base_ledger: DataFrame, store: TableStore) -> DataFrame:
    """The landed stock ledger with the rows that order intakes have posted to ``store``."""
    base_ledger, posted = base_ledger.select(*LEDGER_COLUMNS), store.read_batches("ledger")
    return base_ledger if posted is None else base_ledger.unionByName(posted.select(*LEDGER_COLUMNS))


# -- the intake job ---------------------------------------------------------------------------
def run_order_intake(orders_export: DataFrame, lines_export: DataFrame, bom: DataFrame, base_ledger: DataFrame,
                     store: TableStore, as_of: dt.date = AS_OF, suppliers: DataFrame | None = None,
                     lead_times: DataFrame | None = None) -> DataFrame:
    """Import due orders and lines into ``store``, write purchases for the new lines and
    post ``as_of``'s stock movements.  Returns the ledger rows this run appended.

    The exports carry their stored order.  Every step looks at what is stored, not at what
    this run did before it, so a run after a stop between two writes completes the work:
    purchases are written per stored batch of lines, under its number, and a material is
    posted unless the stored ledger rows hold it for the day.  ``suppliers`` and ``lead_times``
    work as in ``explode_purchases``.
    """
    store.append("orders", due_orders(orders_export, as_of, store.read_batches("orders")))
    orders = store.read_batches("orders")
    store.append("order_lines", importable_lines(lines_export, orders, store.read_batches("order_lines")))
    for batch_id in sorted(set(store.batch_ids("order_lines")) - set(store.batch_ids("purchases"))):
        new_lines = store.read_batches("order_lines", [batch_id])
        store.append("purchases", explode_purchases(new_lines, orders, bom, suppliers, lead_times).select(
            *PURCHASE_COLUMNS), batch_id)

    posted = store.read_batches("ledger")
    days = None if posted is None else posted.select("material_id", F.col("stock_date").alias("day"))
    moves = movements(store.read_batches("order_lines"), orders, bom, as_of, lead_times)
    new_rows = roll_forward(with_posted(base_ledger, store), moves, as_of, days)
    return store.append("ledger", new_rows).select(*LEDGER_COLUMNS)


def order_intake(spark: SparkSession, data_dir: str, store: TableStore, as_of: dt.date = AS_OF) -> DataFrame:
    """The intake from the export tables."""
    return run_order_intake(read_table(spark, data_dir, "sales_orders", stored_order=True),
                            read_table(spark, data_dir, "order_lines", stored_order=True),
                            read_table(spark, data_dir, "bom"), read_table(spark, data_dir, "stock_ledger"), store, as_of)


def order_csv_intake(spark: SparkSession, orders_csv: str, lines_csv: str, data_dir: str, store: TableStore,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """The intake from CSV exports of orders and lines; the other tables come from ``data_dir``."""
    return run_order_intake(read_export_csv(spark, orders_csv, "sales_orders", stored_order=True),
                            read_export_csv(spark, lines_csv, "order_lines", stored_order=True),
                            read_table(spark, data_dir, "bom"), read_table(spark, data_dir, "stock_ledger"), store, as_of)


# -- the same results as SQL (DuckDB, over the source tables by name), used as test oracles -----
LATEST_STOCK_SQL = """
SELECT material_id, ledger_id, quantity, min_quantity, stock_date
FROM stock_ledger
QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY ledger_id DESC) = 1
"""
