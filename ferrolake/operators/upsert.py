"""Keyed writes expressed as DataFrame plans: upsert, insert-if-absent and first-per-key.

The semantics are those of applying a batch to a keyed table one row at a time in a
given order:

* ``upsert``: the first row of a new key inserts every column; every later row
  overwrites the *update* columns (NULLs included), so those end with the values of
  the last row, while the other columns keep the table's value, else the first row's.
* ``insert_new``: an insert that skips known keys; the table's row wins, else the
  first row of the batch.

Both run as one aggregation on the key (partial aggregation before the shuffle, so a
hot key costs no more than its number of partitions) plus, against an existing
table, one join on the key.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _order_struct(order_by: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return F.struct(*cols)


def first_per_key(batch: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                  columns: Sequence[str] | None = None, unique_order: bool = False) -> DataFrame:
    """One row per key: the first in ``order_by`` order, with ``columns`` (default: all).

    With ``unique_order`` (no two rows share an order value) each column is picked by
    its own ``min_by``; all picks then come from the same row, and with fixed-width
    columns and order the aggregation stays hash-based.  An order of several values is
    sorted in any case, so there all columns are picked together and a row carries it once.
    """
    columns = [c for c in (columns or batch.columns) if c not in keys]
    if not columns:
        return batch.select(*keys).distinct()
    order = order_by[0] if len(order_by) == 1 else _order_struct(order_by)
    order = F.col(order) if isinstance(order, str) else order
    if unique_order and not isinstance(batch.select(order).schema[0].dataType, StructType):
        return batch.groupBy(*keys).agg(*[F.min_by(c, order).alias(c) for c in columns])
    picked = F.min_by(F.struct(*columns), _order_struct(order_by)).alias("_row")
    return batch.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def last_per_key(batch: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                 columns: Sequence[str] | None = None, unique_order: bool = False) -> DataFrame:
    """One row per key: the last in ``order_by`` order, with ``columns`` (default: all).

    ``unique_order`` works as in ``first_per_key``."""
    columns = [c for c in (columns or batch.columns) if c not in keys]
    if not columns:
        return batch.select(*keys).distinct()
    if unique_order:
        order = order_by[0] if len(order_by) == 1 else _order_struct(order_by)
        order = F.col(order) if isinstance(order, str) else order
        return batch.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in columns])
    picked = F.max_by(F.struct(*columns), _order_struct(order_by)).alias("_row")
    return batch.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def collapse_batch(batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
                   order_by: Sequence[str | Column], columns: Sequence[str],
                   unique_order: bool = False) -> DataFrame:
    """Reduce a batch to one row per key as a row-by-row upsert into nothing would.

    ``unique_order`` works as in ``first_per_key``."""
    keep_cols = [c for c in columns if c not in keys and c not in update_cols]
    if unique_order and len(order_by) == 1:
        order = F.col(order_by[0]) if isinstance(order_by[0], str) else order_by[0]
        picks = {c: F.min_by(c, order) for c in keep_cols}
        picks.update({c: F.max_by(c, order) for c in update_cols})
        return batch.groupBy(*keys).agg(*[picks[c].alias(c) for c in columns if c not in keys]).select(*columns)
    order = _order_struct(order_by)
    aggs = []
    if keep_cols:
        aggs.append(F.min_by(F.struct(*keep_cols), order).alias("_first"))
    if update_cols:
        aggs.append(F.max_by(F.struct(*update_cols), order).alias("_last"))
    if not aggs:
        return batch.select(*keys).distinct()
    out = batch.groupBy(*keys).agg(*aggs)
    picked = {c: F.col(f"_first.{c}") for c in keep_cols}
    picked.update({c: F.col(f"_last.{c}") for c in update_cols})
    return out.select(*[F.col(c) if c in keys else picked[c].alias(c) for c in columns])


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str], order_by: Sequence[str | Column],
           columns: Sequence[str] | None = None, unique_order: bool = False) -> DataFrame:
    """The table after upserting ``batch`` into ``target`` (None means empty).

    Keys missing from the batch are kept; nothing is ever deleted.  The columns of the
    result are ``columns`` (default: the target's, else the batch's) in that order.
    """
    if columns is None:
        columns = target.columns if target is not None else batch.columns
    columns = list(columns)
    collapsed = collapse_batch(batch, keys, update_cols, order_by, columns, unique_order)
    if target is None:
        return collapsed
    t = target.select(*columns).withColumn("_in_t", F.lit(True))
    b = collapsed.withColumn("_in_b", F.lit(True))
    joined = t.alias("t").join(b.alias("b"), on=list(keys), how="full_outer")
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("b._in_b"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("t._in_t"), F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return joined.select(*out)


def insert_new(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
               order_by: Sequence[str | Column], columns: Sequence[str] | None = None,
               unique_order: bool = False) -> DataFrame:
    """The rows an insert-that-skips-known-keys adds to ``target``: first per new key."""
    if columns is None:
        columns = target.columns if target is not None else batch.columns
    firsts = first_per_key(batch, keys, order_by, columns, unique_order).select(*columns)
    if target is None:
        return firsts
    return firsts.join(target.select(*keys), on=list(keys), how="left_anti")


FIRST_ORDER = "_first_order"
LAST_ORDER = "_last_order"


def merge_ordered(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  first_cols: Sequence[str], last_cols: Sequence[str],
                  order_by: Sequence[str | Column]) -> DataFrame:
    """Order-aware upsert for batches that may arrive out of order.

    The table keeps, per key, the order value of the row that set ``first_cols`` (the
    smallest seen) and of the row that set ``last_cols`` (the largest seen), in the
    hidden columns ``_first_order`` and ``_last_order``.  Merging any split of the rows,
    in any sequence, therefore gives the table a single ordered upsert would give, and
    merging a batch twice changes nothing.
    """
    order = _order_struct(order_by)
    aggs = [F.min(order).alias(FIRST_ORDER), F.max(order).alias(LAST_ORDER)]
    if first_cols:
        aggs.append(F.min_by(F.struct(*first_cols), order).alias("_f"))
    if last_cols:
        aggs.append(F.max_by(F.struct(*last_cols), order).alias("_l"))
    collapsed = batch.groupBy(*keys).agg(*aggs).select(
        *keys, FIRST_ORDER, LAST_ORDER,
        *[F.col(f"_f.{c}").alias(c) for c in first_cols], *[F.col(f"_l.{c}").alias(c) for c in last_cols])
    if target is None:
        return collapsed
    t, b = target.alias("t"), collapsed.alias("b")
    joined = t.join(b, on=list(keys), how="full_outer")
    b_first = F.col(f"t.{FIRST_ORDER}").isNull() | (F.col(f"b.{FIRST_ORDER}") < F.col(f"t.{FIRST_ORDER}"))
    b_last = F.col(f"t.{LAST_ORDER}").isNull() | (F.col(f"b.{LAST_ORDER}") > F.col(f"t.{LAST_ORDER}"))
    b_first = F.col(f"b.{FIRST_ORDER}").isNotNull() & b_first
    b_last = F.col(f"b.{LAST_ORDER}").isNotNull() & b_last
    out = [F.col(k) for k in keys]
    out.append(F.when(b_first, F.col(f"b.{FIRST_ORDER}")).otherwise(F.col(f"t.{FIRST_ORDER}")).alias(FIRST_ORDER))
    out.append(F.when(b_last, F.col(f"b.{LAST_ORDER}")).otherwise(F.col(f"t.{LAST_ORDER}")).alias(LAST_ORDER))
    out += [F.when(b_first, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in first_cols]
    out += [F.when(b_last, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in last_cols]
    return joined.select(*out)


def combine_ordered(parts: DataFrame, keys: Sequence[str], first_cols: Sequence[str],
                    last_cols: Sequence[str]) -> DataFrame:
    """The table that ``merge_ordered`` results, stored one after another, add up to."""
    return parts.groupBy(*keys).agg(*[F.min_by(c, FIRST_ORDER).alias(c) for c in first_cols],
                                    *[F.max_by(c, LAST_ORDER).alias(c) for c in last_cols])


def changed_rows(merged: DataFrame, held: DataFrame) -> DataFrame:
    """The distinct rows of ``merged`` that ``held`` lacks; nulls count as equal."""
    return merged.subtract(held.select(*merged.columns))


def merge_table(store, name: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Merge into the versioned table ``name`` of ``store`` and return it; a merge that never
    deletes and changes no row writes no version."""
    held = store.read(name)
    merged = merge(held)
    if held is not None and changed_rows(merged, held).isEmpty():
        return held
    return store.replace(name, merged)


def _falls_in(partition: Column, values: Sequence[str | None]) -> Column:
    value = partition.cast("string")
    return F.when(value.isNull(), F.lit(None in values)).otherwise(value.isin([v for v in values if v is not None]))


def merge_partitions(store, name: str, batch: DataFrame, partition: Column,
                     merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame | None:
    """Merge ``batch`` into the partitioned table ``name`` of ``store``, rewriting only
    the partitions in which it changes a row; returns the whole table afterwards.

    ``partition`` is an expression over the table's columns that every key maps to a
    single value of (for example the day of a time key), and ``merge(current, batch)``
    gives the new rows of the touched partitions, deleting none.  The touched values are the
    distinct partition values of the batch, a short list (the days of a load), which is all
    that reaches the driver.
    """
    def values_in(rows: DataFrame) -> list[str | None]:
        return [r[0] for r in rows.select(partition.cast("string").alias("_p")).distinct().collect()]

    touched = values_in(batch)
    held = store.read_partitions(name, touched)
    if held is not None:
        touched = values_in(changed_rows(merge(held, batch), held))
        batch, held = batch.where(_falls_in(partition, touched)), store.read_partitions(name, touched)
    if touched:
        store.write_partitions(name, merge(held, batch), partition)
    return store.read_partitions(name)


def upsert_partitions(store, name: str, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
                      order_by: Sequence[str | Column], columns: Sequence[str], partition: Column,
                      unique_order: bool = False) -> DataFrame:
    """``upsert`` into a partitioned table, rewriting only the partitions that change."""
    table = merge_partitions(store, name, batch, partition, lambda current, rows: upsert(
        current, rows, keys, update_cols, order_by, columns, unique_order))
    return table if table is not None else batch.sparkSession.createDataFrame([], batch.select(*columns).schema)
