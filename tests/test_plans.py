"""Physical plans: no cartesian products, no row-at-a-time Python, pushed-down scans."""

from __future__ import annotations

import pytest

from ferrolake.plans import  orders, prices, production, warehouse

QUERIES = {
    "fact_sales": warehouse.fact_sales,
    "fact_production": warehouse.fact_production,
    "inventory_snapshot": warehouse.inventory_snapshot,
    "time_dim_extend": warehouse.time_dim_extend,
    "purchase_orders": orders.purchase_orders,
    "net_movements": orders.net_movements,
    "daily_stock_positions": orders.daily_stock_positions,
    "inventory_roll_forward": orders.inventory_roll_forward,
    "order_line_reconciliation": orders.order_line_reconciliation,
    "production_measures": production.production_measures,
    "maintenance_hours": production.maintenance_hours,
    "hourly_prices": prices.hourly_prices,
    "price_boxplot_stats": prices.price_boxplot_stats,
    "price_autocorrelation": prices.price_autocorrelation,
    "price_quantiles_approx": prices.price_quantiles_approx,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_pair_products_or_row_udfs(spark, sf0001, name):
    plan = physical_plan(QUERIES[name](spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = physical_plan(warehouse.inventory_snapshot(spark, sf0001))
    assert "ReadSchema: struct<ledger_id:bigint,material_id:bigint,quantity:decimal(18,4)," in \
        warehouse.inventory_snapshot(spark, sf0001)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "LessThanOrEqual(stock_date,2025-06-15)" in plan
    shift = production.shift_calendar(spark, sf0001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<run_id:bigint,machine_id:bigint,start_ts:timestamp_ntz>" in shift


@pytest.mark.parametrize("name", ["fact_production", "order_line_import", "latest_stock"])
def test_first_row_picks_stay_hash_based(spark, sf0001, name):
    query = {"fact_production": warehouse.fact_production, "order_line_import": orders.order_line_import,
             "latest_stock": orders.latest_stock}[name]
    plan = physical_plan(query(spark, sf0001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
