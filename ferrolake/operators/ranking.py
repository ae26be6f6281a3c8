"""Positions within very large groups without putting a group into one task.

``row_number().over(partitionBy(key))`` sends every row of a key to one task; a key
holding a third of all rows then sets the run time of the whole job.  Here the order
is first cut into coarse buckets that follow it (for a time order, its calendar day):
rows are numbered within (key, bucket), bucket sizes are summed into running offsets
per key on the small table of bucket counts, and the offsets are joined back.  Every
step is deterministic, so a lost task recomputes the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    bucket: Column, name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``keys`` group in
    ``order`` order.  ``bucket`` must never decrease along ``order`` within a group."""
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn("_local", F.row_number().over(
        Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    counts = local.groupBy(*keys, "_bucket").agg(F.max("_local").alias("_count"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [*keys, "_bucket"])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_local", "_offset")
