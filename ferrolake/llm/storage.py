"""Running totals over sorted rows, and groups of texts that fit in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrolake.session import stored


def _sum_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        sums = np.cumsum(batch.column("value").to_numpy(zero_copy_only=False)) + total
        total = int(sums[-1]) if len(sums) else total
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(sums, pa.int64()), pa.array(np.full(len(sums), part, np.int32))],
            names=[*batch.schema.names, "running", "part"])


def running_total(df: DataFrame, order: list[str], label: str) -> DataFrame:
    """Add ``running``: the sum of the long column ``value`` up to and including each row.

    The rows are range-partitioned and sorted by ``order``; each task sums its own range
    and the ranges are joined up by one total per partition, so no task sees all rows.
    """
    schema = f"{', '.join(f'`{c}` {t}' for c, t in df.dtypes)}, running bigint, part int"
    summed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_sum_in_partition, schema), label)
    before = (summed.groupBy("part").agg(F.sum("value").alias("total"))
              .select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before")))
    return (summed.join(before, "part")
            .withColumn("running", F.col("running") + F.col("before")).drop("part", "before"))


def text_groups(texts: pa.Array, most_chars: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of a bounded total length (a longer text stands alone), with their first position."""
    start, group, chars = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        if group and chars + len(text) > most_chars:
            yield start, group
            start, group, chars = i, [], 0
        group.append(text)
        chars += len(text)
    if group:
        yield start, group
