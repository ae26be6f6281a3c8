"""Production: expected measures of each run, maintenance windows, shifts and the
shift report over the production fact.

Runs are joined to machines with a size-checked broadcast of the machine table.  Run
numbering per machine uses ``position_within`` so that a machine holding a third of
all runs is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timekeys import key_to_wall
from ..operators.ranking import position_within
from ..sources.tables import read_table
from .warehouse import fact_production

MAINTENANCE_LO = 2000
MAINTENANCE_HI = 4000
HIGH_LOAD_FROM = 10
HIGH_LOAD_UNTIL = 16
MEASURES = ["utilization", "output", "scrap", "energy_kwh"]


def expected_measures(runs: DataFrame, machines: DataFrame) -> DataFrame:
    """Expected output, scrap and energy from capacity, energy rating, utilisation and
    the run's scrap rate, in exact decimals rounded half-up."""
    m = machines.select("machine_id", "capacity", "hourly_kwh")
    j = runs.select("run_id", "machine_id", "utilization", "output", "scrap").join(m, "machine_id", "left")
    output = F.round(F.col("capacity") * F.col("utilization").cast("decimal(10,0)") / F.lit(100), 3)
    scrap_rate = F.when(F.col("output") != 0, F.col("scrap") / F.col("output"))
    j = j.withColumn("expected_output", output.cast("decimal(18,3)"))
    energy = F.when(F.col("capacity") != 0, F.round(
        F.col("expected_output") * F.col("hourly_kwh") / F.col("capacity"), 2))
    return j.select(
        "run_id", "machine_id", "expected_output",
        F.round(F.col("expected_output").cast("double") * scrap_rate, 3).alias("expected_scrap"),
        energy.cast("decimal(18,2)").alias("expected_energy"))


def production_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_measures(read_table(spark, data_dir, "production_runs"),
                             read_table(spark, data_dir, "machines"))


def maintenance(runs: DataFrame, lo: int = MAINTENANCE_LO, hi: int = MAINTENANCE_HI) -> DataFrame:
    """Number each machine's runs by start (ties: run id) over its whole history; runs
    numbered in [lo, hi] are maintenance and have their four measures set to 0."""
    numbered = position_within(runs, ["machine_id"], ["start_ts", "run_id"], F.to_date("start_ts"),
                               "run_number")
    inside = F.col("run_number").between(lo, hi)
    zeroed = [F.when(inside, F.lit(0).cast(runs.schema[c].dataType)).otherwise(F.col(c)).alias(c)
              for c in MEASURES]
    return numbered.select("run_id", "machine_id", "start_ts", "run_number", inside.alias("in_maintenance"),
                           *zeroed)


def maintenance_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance(read_table(spark, data_dir, "production_runs"))


def shift_of(hour: Column) -> Column:
    """Shift 0 covers 00:00–07:59, 1 covers 08:00–15:59, 2 covers 16:00–23:59."""
    return F.floor(hour / 8).cast("int")


def high_load(hour: Column) -> Column:
    return (hour >= HIGH_LOAD_FROM) & (hour < HIGH_LOAD_UNTIL)


def shifts(runs: DataFrame) -> DataFrame:
    h = F.hour("start_ts")
    return runs.select("run_id", "machine_id", "start_ts", shift_of(h).alias("shift"),
                       high_load(h).alias("high_load"))


def shift_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts(read_table(spark, data_dir, "production_runs"))


def by_shift(fact: DataFrame) -> DataFrame:
    """Output, scrap and energy per machine, day and shift of the production fact."""
    wall = key_to_wall("time_key")
    h = F.hour(wall)
    rows = fact.select("machine_id", F.to_date(wall).alias("day"), shift_of(h).alias("shift"),
                       high_load(h).alias("_high"), "output", "scrap", "energy_kwh")
    return rows.groupBy("machine_id", "day", "shift").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("output").alias("output"), F.sum("scrap").alias("scrap"),
        F.sum("energy_kwh").alias("energy_kwh"), F.count_if("_high").alias("high_load_runs"))


def production_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_shift(fact_production(spark, data_dir))


# -- the same results as SQL (DuckDB, over the source tables by name), used as test oracles -----
SHIFT_CALENDAR_SQL = """
SELECT run_id, machine_id, start_ts, CAST(floor(hour(start_ts) / 8) AS INTEGER) AS shift,
       hour(start_ts) >= 10 AND hour(start_ts) < 16 AS high_load
FROM production_runs
"""
MAINTENANCE_HOURS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY start_ts, run_id) AS run_number
  FROM production_runs)
SELECT run_id, machine_id, start_ts, run_number,
       run_number BETWEEN 2000 AND 4000 AS in_maintenance,
       CASE WHEN run_number BETWEEN 2000 AND 4000 THEN 0 ELSE utilization END AS utilization,
       CASE WHEN run_number BETWEEN 2000 AND 4000 THEN 0.0 ELSE output END AS output,
       CASE WHEN run_number BETWEEN 2000 AND 4000 THEN 0.0 ELSE scrap END AS scrap,
       CASE WHEN run_number BETWEEN 2000 AND 4000 THEN 0.0 ELSE energy_kwh END AS energy_kwh
FROM numbered
"""
PRODUCTION_BY_SHIFT_SQL = """
WITH fact AS (
  SELECT machine_id, strptime(strftime(start_ts, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') AS t,
         output, scrap, energy_kwh
  FROM production_runs
  WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, machine_id, strftime(start_ts, '%Y-%m-%d:%H-%M')
                             ORDER BY run_id DESC) = 1)
SELECT machine_id, CAST(t AS DATE) AS day, CAST(floor(hour(t) / 8) AS INTEGER) AS shift,
       count(*) AS runs, sum(output) AS output, sum(scrap) AS scrap, sum(energy_kwh) AS energy_kwh,
       count(*) FILTER (WHERE hour(t) >= 10 AND hour(t) < 16) AS high_load_runs
FROM fact
GROUP BY ALL
"""
