"""A small versioned table store on any Hadoop-compatible file system.

Plain Parquet folders give no atomic replace and a job must not overwrite the files
it is reading.  Each table here is a folder of numbered versions; a version counts
only once Spark has committed it (its ``_SUCCESS`` marker exists).  Replacing a table
writes the next version beside the current one, so readers see the old or the new
table, never a mix.  Append-only tables are folders of committed batches instead.

Large facts are *partitioned*: each write is a committed batch folder holding only
the partitions (for example days) it rewrites, and a partition's current rows are
those of the latest committed batch that holds it.  An upsert therefore rewrites
the partitions its batch touches, never the whole table.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

_VERSION = "v="
_BATCH = "batch="
_PART_BATCH = "b="
PART_COL = "_part"
# Tables are read more often than written, and this halves some of them for little time.
COMPRESSION = "zstd"
# Folder name Spark gives the partition of NULL values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableStore:
    """Tables below one root folder, as named versions or append-only batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- listing -------------------------------------------------------------------------
    def _committed(self, folder: str, prefix: str) -> list[tuple[int, str]]:
        path = self._Path(folder)
        if not self._fs.exists(path):
            return []
        found = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(prefix)):
                continue
            full = f"{folder}/{name}"
            if self._fs.exists(self._Path(f"{full}/_SUCCESS")):
                found.append((int(name[len(prefix):].split("-")[0]), full))
        return sorted(found)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- versioned tables ----------------------------------------------------------------
    def current_version(self, name: str) -> int:
        versions = self._committed(self.path(name), _VERSION)
        return versions[-1][0] if versions else 0

    def read(self, name: str) -> DataFrame | None:
        """The current version of a table, or None if it was never written."""
        versions = self._committed(self.path(name), _VERSION)
        if not versions:
            return None
        return self.spark.read.parquet(versions[-1][1])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it read back from storage."""
        version = self.current_version(name) + 1
        target = f"{self.path(name)}/{_VERSION}{version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(target)
        return self.spark.read.parquet(target)

    # -- append-only tables --------------------------------------------------------------
    def read_batches(self, name: str, batch_ids: list[int] | None = None) -> DataFrame | None:
        """The committed batches of an append-only table (all, or those listed), or None if there are none."""
        batches = [b for b in self._committed(self.path(name), _BATCH) if batch_ids is None or b[0] in batch_ids]
        if not batches:
            return None
        return self.spark.read.parquet(*[p for _, p in batches])

    def batch_ids(self, name: str) -> list[int]:
        return [b for b, _ in self._committed(self.path(name), _BATCH)]

    def append(self, name: str, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Commit ``df`` as one new batch; with a known ``batch_id`` a repeat is skipped.

        Returns the rows of the batch as stored.  A stream passes its micro-batch id, so
        a replayed micro-batch writes nothing twice.
        """
        committed = dict(self._committed(self.path(name), _BATCH))
        if batch_id is None:
            batch_id = (max(committed) + 1) if committed else 0
        if batch_id in committed:
            return self.spark.read.parquet(committed[batch_id])
        # A folder left by a failed attempt has no marker and is ignored by readers.
        target = f"{self.path(name)}/{_BATCH}{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(target)
        return self.spark.read.parquet(target)

    # -- partitioned tables --------------------------------------------------------------
    def _partition_winners(self, name: str) -> dict[str | None, str]:
        """Partition value -> folder of its latest committed batch."""
        winners: dict[str | None, str] = {}
        for _, folder in self._committed(self.path(name), _PART_BATCH):
            for status in self._fs.listStatus(self._Path(folder)):
                part = status.getPath().getName()
                if status.isDirectory() and part.startswith(PART_COL + "="):
                    value = unquote(part[len(PART_COL) + 1:])
                    winners[None if value == _NULL_PARTITION else value] = f"{folder}/{part}"
        return winners

    def read_partitions(self, name: str, values: list[str | None] | None = None) -> DataFrame | None:
        """Current rows of a partitioned table, or of the listed partition values only."""
        winners = self._partition_winners(name)
        if values is not None:
            wanted = set(values)
            winners = {v: p for v, p in winners.items() if v in wanted}
        if not winners:
            return None
        return self.spark.read.parquet(*winners.values())

    def write_partitions(self, name: str, df: DataFrame, partition: Column) -> None:
        """Commit the rows of ``df`` as the new content of the partitions they fall in."""
        committed = self._committed(self.path(name), _PART_BATCH)
        batch_id = (committed[-1][0] + 1) if committed else 0
        target = f"{self.path(name)}/{_PART_BATCH}{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        # Rebalancing by partition value gives few files per partition; adaptive execution
        # splits a partition too large for one task and merges small ones.
        out = df.withColumn(PART_COL, partition.cast("string")).hint("rebalance", PART_COL)
        out.write.partitionBy(PART_COL).option("compression", COMPRESSION).parquet(target)

    def partition_values(self, name: str) -> list[str | None]:
        return sorted(self._partition_winners(name), key=lambda v: (v is None, v or ""))
