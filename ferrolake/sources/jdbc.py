"""Reading operational tables from, and publishing warehouse batches to, a SQL database.

Reads are split on a numeric key into ``partitions`` parallel range queries; only the
named columns are selected, and Spark pushes that selection into each query.

Publishing writes the batch in parallel into a staging table, then applies it to
the target with one set-based statement in one transaction, so the warehouse sees
the whole batch or none of it.  The batch must hold one row per key (the upsert
helpers produce that).  MySQL's ``INSERT … ON DUPLICATE KEY UPDATE`` and the
standard ``MERGE`` are supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, columns: Sequence[str], key: str,
               lower: int, upper: int, partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Named columns of ``table``, read as ``partitions`` range queries on ``key``."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", key).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for name, value in (properties or {}).items():
        reader = reader.option(name, value)
    return reader.load().select(*columns)


def merge_statement(target: str, staging: str, columns: Sequence[str], keys: Sequence[str],
                    update_cols: Sequence[str], dialect: str = "mysql") -> str:
    """The statement that applies ``staging`` to ``target``: insert new keys, overwrite
    ``update_cols`` of known keys, delete nothing."""
    cols = ", ".join(columns)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in update_cols) or f"{keys[0]} = {keys[0]}"
        return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    values = ", ".join(f"s.{c}" for c in columns)
    sql = f"MERGE INTO {target} t USING {staging} s ON ({on})"
    if update_cols:
        sql += " WHEN MATCHED THEN UPDATE SET " + ", ".join(f"{c} = s.{c}" for c in update_cols)
    return sql + f" WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"


def publish(df: DataFrame, url: str, target: str, keys: Sequence[str], update_cols: Sequence[str],
            properties: dict[str, str] | None = None, dialect: str = "mysql", batch_size: int = 10_000) -> None:
    """Deliver ``df`` into ``target`` with keyed-upsert semantics and a single commit."""
    spark = df.sparkSession
    props = dict(properties or {})
    staging = f"{target}_staging"
    (df.write.format("jdbc").option("url", url).option("dbtable", staging)
     .option("batchsize", str(batch_size)).option("truncate", "true")
     .options(**props).mode("overwrite").save())
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for name, value in props.items():
        info.setProperty(name, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, df.columns, keys, update_cols, dialect))
        conn.commit()
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
