"""Expected measures, run numbering, maintenance windows and shifts."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ferrolake.operators.ranking import position_within
from ferrolake.plans import production

RUNS = ("run_id bigint, machine_id bigint, start_ts timestamp_ntz, output double, scrap double, "
        "product_id bigint, utilization int, energy_kwh double")
MACHINES = "machine_id bigint, machine_type string, maintenance_status string, hourly_kwh decimal(12,2), capacity decimal(9,3)"


def test_expected_measures(spark):
    runs = spark.createDataFrame([(1, 7, dt.datetime(2025, 1, 1, 8), 5.0, 0.1, 1, 80, 1.0),
                                  (2, 8, dt.datetime(2025, 1, 1, 8), 5.0, 0.1, 1, 80, 1.0),
                                  (3, 9, dt.datetime(2025, 1, 1, 8), 0.0, 0.1, 1, 80, 1.0),
                                  (4, 99, dt.datetime(2025, 1, 1, 8), 5.0, 0.1, 1, 80, 1.0)], RUNS)
    machines = spark.createDataFrame([(7, "a", None, Decimal("20000.00"), Decimal("10.000")),
                                      (8, "b", None, Decimal("100.00"), Decimal("0.000")),
                                      (9, "c", None, Decimal("100.00"), Decimal("3.000"))], MACHINES)
    got = {r.run_id: r for r in production.expected_measures(runs, machines).collect()}
    assert (got[1].expected_output, got[1].expected_scrap, got[1].expected_energy) == (
        Decimal("8.000"), 0.16, Decimal("16000.00"))
    assert got[2].expected_output == Decimal("0.000") and got[2].expected_energy is None
    assert got[3].expected_scrap is None
    assert (got[4].expected_output, got[4].expected_scrap, got[4].expected_energy) == (None, None, None)


def test_position_within_matches_row_number(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        machine = 1 if rng.random() < 0.6 else rng.randint(2, 4)  # one hot machine
        start = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 20))
        rows.append((i, machine, start, 1.0, 0.1, 1, 50, 1.0))
    runs = spark.createDataFrame(rows, RUNS)
    got = position_within(runs, ["machine_id"], ["start_ts", "run_id"], F.to_date("start_ts"), "pos")
    expected = runs.withColumn("pos", F.row_number().over(
        Window.partitionBy("machine_id").orderBy("start_ts", "run_id")).cast("bigint"))
    assert sorted(got.select("run_id", "pos").collect()) == sorted(expected.select("run_id", "pos").collect())


def test_maintenance_window_zeroes_measures(spark):
    rows = [(i, 1, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), 2.0, None, 1, 70, 3.0) for i in range(10)]
    out = {r.run_id: r for r in production.maintenance(spark.createDataFrame(rows, RUNS), lo=3, hi=5).collect()}
    assert [out[i].in_maintenance for i in range(10)] == [False, False, True, True, True] + [False] * 5
    assert (out[2].output, out[2].scrap, out[2].utilization, out[2].energy_kwh) == (0.0, 0.0, 0, 0.0)
    assert (out[0].output, out[0].scrap, out[0].run_number) == (2.0, None, 1)


def test_shifts(spark):
    rows = [(i, 1, dt.datetime(2025, 1, 1, h, 30), 1.0, 0.1, 1, 70, 1.0) for i, h in enumerate([0, 7, 8, 10, 15, 16, 23])]
    got = [(r.shift, r.high_load) for r in production.shifts(spark.createDataFrame(rows, RUNS)).orderBy("run_id").collect()]
    assert got == [(0, False), (0, False), (1, False), (1, True), (1, True), (2, False), (2, False)]


def test_production_by_shift_sums(spark, sf0001):
    report = production.production_by_shift(spark, sf0001)
    fact = production.fact_production(spark, sf0001)
    assert report.agg(F.sum("runs")).first()[0] == fact.count()
    assert abs(report.agg(F.sum("output")).first()[0] - fact.agg(F.sum("output")).first()[0]) < 1e-6
