"""The three marts built from silver lines, and the jobs that write them.

delivery_performance: outcome counts, mean shipping days and late rate per
market and order region. supplier_performance: orders, units, revenue, profit,
discount and margin per department and category. shipping_analysis: actual
against scheduled days and outcome rates per shipping mode and market.

Counts are of distinct orders, means are over lines. An order counts in an
outcome bucket when any of its lines has exactly that delivery status, so an
order can sit in several buckets and buckets need not add up to the total.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.numeric import exact, mean, pct
from depotline.operators.measures import (
    add_up,
    line_exact_sum,
    line_sum,
    orders_flagged,
    orders_total,
    per_order,
)
from depotline.plans.layers import clean_lines, stored_for_input
from depotline.plans.oracle_sql import CLEAN_LINES_CTE, pct_sql, round_sql
from depotline.schema import ADVANCE, CANCELED, LATE, ON_TIME
from depotline.sources.tables import fresh_work_root, write_table

def _status():
    return F.col("delivery_status")


def _outcome_orders(lines: DataFrame, dims: list[str], with_canceled: bool) -> DataFrame:
    status, real, sched = _status(), F.col("days_shipping_real"), F.col("days_shipping_scheduled")
    flags = {"late": status == LATE, "on_time": status == ON_TIME, "advance": status == ADVANCE}
    if with_canceled:
        flags["canceled"] = status == CANCELED
    aggs = line_sum("real", real) + line_sum("sched", sched) + line_sum("delay", real - sched)
    orders = per_order(lines, dims, flags, aggs)
    return orders.groupBy(*dims).agg(
        orders_total().alias("total_orders"),
        *[orders_flagged(f).alias(f) for f in flags],
        *add_up("real"), *add_up("sched"), *add_up("delay"),
    )


def delivery_performance_mart(lines: DataFrame) -> DataFrame:
    """Delivery outcomes and delay per market and order region."""
    g = _outcome_orders(lines, ["market", "order_region"], with_canceled=True)
    return g.select(
        "market", "order_region", "total_orders",
        F.col("late").alias("late_deliveries"),
        F.col("on_time").alias("on_time_deliveries"),
        F.col("advance").alias("advance_deliveries"),
        F.col("canceled").alias("canceled_deliveries"),
        mean("real__sum", "real__n", 2).alias("avg_days_shipping_real"),
        mean("sched__sum", "sched__n", 2).alias("avg_days_shipping_scheduled"),
        mean("delay__sum", "delay__n", 2).alias("avg_shipping_delay_days"),
        pct("late", "total_orders").alias("late_delivery_rate_pct"),
    ).orderBy(F.asc_nulls_first("market"), F.asc_nulls_first("order_region"))


def shipping_analysis_mart(lines: DataFrame) -> DataFrame:
    """Actual against scheduled days and outcome rates per shipping mode and market."""
    g = _outcome_orders(lines, ["shipping_mode", "market"], with_canceled=False)
    return g.select(
        "shipping_mode", "market", "total_orders",
        mean("real__sum", "real__n", 2).alias("avg_days_shipping_real"),
        mean("sched__sum", "sched__n", 2).alias("avg_days_shipping_scheduled"),
        mean("delay__sum", "delay__n", 2).alias("avg_delay_days"),
        F.col("late").alias("late_orders"),
        F.col("on_time").alias("on_time_orders"),
        F.col("advance").alias("early_orders"),
        pct("on_time", "total_orders").alias("on_time_rate_pct"),
        pct("late", "total_orders").alias("late_rate_pct"),
        pct("advance", "total_orders").alias("early_rate_pct"),
    ).orderBy(F.asc_nulls_first("shipping_mode"), F.asc_nulls_first("market"))


def supplier_performance_mart(lines: DataFrame) -> DataFrame:
    """Orders, units, revenue, profit, discount and margin per department and category."""
    dims = ["department_name", "category_name"]
    aggs = (
        [F.sum("order_item_quantity").alias("units__sum")]
        + [F.sum(exact("sales")).alias("revenue__sum"), F.sum(exact("order_profit_per_order")).alias("profit__sum")]
        + line_exact_sum("discount", F.col("order_item_discount_rate"))
        + line_exact_sum("ratio", F.col("order_item_profit_ratio"))
        + line_exact_sum("price", F.col("product_price"))
    )
    orders = per_order(lines, dims, None, aggs)
    g = orders.groupBy(*dims).agg(
        orders_total().alias("total_orders"),
        F.sum("units__sum").cast("long").alias("total_units_sold"),
        F.round(F.sum("revenue__sum"), 2).alias("revenue"),
        F.round(F.sum("profit__sum"), 2).alias("profit"),
        *add_up("discount"), *add_up("ratio"), *add_up("price"),
    )
    return g.select(
        *dims, "total_orders", "total_units_sold",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("profit").cast("double").alias("total_profit"),
        mean("discount__sum", "discount__n", 4).alias("avg_discount_rate"),
        mean("ratio__sum", "ratio__n", 4).alias("avg_profit_ratio"),
        mean("price__sum", "price__n", 2).alias("avg_product_price"),
        pct("profit", "revenue").alias("profit_margin_pct"),
    ).orderBy(F.asc_nulls_first("department_name"), F.asc_nulls_first("category_name"))


MART_BUILDERS = {
    "delivery_performance": delivery_performance_mart,
    "supplier_performance": supplier_performance_mart,
    "shipping_analysis": shipping_analysis_mart,
}


def write_mart(mart: DataFrame, path: str) -> None:
    """Replace a mart. Marts hold one row per pair of dimension values, so one file."""
    write_table(mart.coalesce(1), path)


def stored_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The mart for the landed lines as they are now: built on first use, then read as stored."""
    build = MART_BUILDERS[name]
    return spark.read.parquet(
        stored_for_input(spark, source_dir, name, lambda: build(clean_lines(spark, source_dir)).coalesce(1)))


def _mart_job(name: str, spark: SparkSession, source_dir: str, work_root: str | None) -> DataFrame:
    root = work_root or fresh_work_root(spark, name)
    mart = MART_BUILDERS[name](clean_lines(spark, source_dir))
    path = os.path.join(root, name)
    write_mart(mart, path)
    keys = mart.columns[:2]
    return spark.read.schema(mart.schema).parquet(path).orderBy(*[F.asc_nulls_first(k) for k in keys])


def delivery_performance(spark: SparkSession, source_dir: str, work_root: str | None = None) -> DataFrame:
    """Build and write the delivery_performance mart from the landed lines."""
    return _mart_job("delivery_performance", spark, source_dir, work_root)


def supplier_performance(spark: SparkSession, source_dir: str, work_root: str | None = None) -> DataFrame:
    """Build and write the supplier_performance mart from the landed lines."""
    return _mart_job("supplier_performance", spark, source_dir, work_root)


def shipping_analysis(spark: SparkSession, source_dir: str, work_root: str | None = None) -> DataFrame:
    """Build and write the shipping_analysis mart from the landed lines."""
    return _mart_job("shipping_analysis", spark, source_dir, work_root)


def _orders_with(status: str) -> str:
    return f"COUNT(DISTINCT CASE WHEN delivery_status = '{status}' THEN order_id END)"


DELIVERY_PERFORMANCE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT market, order_region,
  COUNT(DISTINCT order_id) AS total_orders,
  {_orders_with(LATE)} AS late_deliveries,
  {_orders_with(ON_TIME)} AS on_time_deliveries,
  {_orders_with(ADVANCE)} AS advance_deliveries,
  {_orders_with(CANCELED)} AS canceled_deliveries,
  {round_sql('AVG(days_shipping_real)', 2)} AS avg_days_shipping_real,
  {round_sql('AVG(days_shipping_scheduled)', 2)} AS avg_days_shipping_scheduled,
  {round_sql('AVG(days_shipping_real - days_shipping_scheduled)', 2)} AS avg_shipping_delay_days,
  {pct_sql(_orders_with(LATE), 'COUNT(DISTINCT order_id)')} AS late_delivery_rate_pct
FROM clean_lines GROUP BY market, order_region
ORDER BY market ASC NULLS FIRST, order_region ASC NULLS FIRST"""

SHIPPING_ANALYSIS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT shipping_mode, market,
  COUNT(DISTINCT order_id) AS total_orders,
  {round_sql('AVG(days_shipping_real)', 2)} AS avg_days_shipping_real,
  {round_sql('AVG(days_shipping_scheduled)', 2)} AS avg_days_shipping_scheduled,
  {round_sql('AVG(days_shipping_real - days_shipping_scheduled)', 2)} AS avg_delay_days,
  {_orders_with(LATE)} AS late_orders,
  {_orders_with(ON_TIME)} AS on_time_orders,
  {_orders_with(ADVANCE)} AS early_orders,
  {pct_sql(_orders_with(ON_TIME), 'COUNT(DISTINCT order_id)')} AS on_time_rate_pct,
  {pct_sql(_orders_with(LATE), 'COUNT(DISTINCT order_id)')} AS late_rate_pct,
  {pct_sql(_orders_with(ADVANCE), 'COUNT(DISTINCT order_id)')} AS early_rate_pct
FROM clean_lines GROUP BY shipping_mode, market
ORDER BY shipping_mode ASC NULLS FIRST, market ASC NULLS FIRST"""

SUPPLIER_PERFORMANCE_SQL = f"""WITH {CLEAN_LINES_CTE},
g AS (
  SELECT department_name, category_name,
    COUNT(DISTINCT order_id) AS total_orders,
    CAST(SUM(order_item_quantity) AS BIGINT) AS total_units_sold,
    ROUND(SUM(CAST(sales AS DECIMAL(30,10))), 2) AS rev,
    ROUND(SUM(CAST(order_profit_per_order AS DECIMAL(30,10))), 2) AS prof,
    {round_sql('AVG(CAST(order_item_discount_rate AS DECIMAL(30,10)))', 4)} AS avg_discount_rate,
    {round_sql('AVG(CAST(order_item_profit_ratio AS DECIMAL(30,10)))', 4)} AS avg_profit_ratio,
    {round_sql('AVG(CAST(product_price AS DECIMAL(30,10)))', 2)} AS avg_product_price
  FROM clean_lines GROUP BY department_name, category_name
)
SELECT department_name, category_name, total_orders, total_units_sold,
  CAST(rev AS DOUBLE) AS total_revenue, CAST(prof AS DOUBLE) AS total_profit,
  avg_discount_rate, avg_profit_ratio, avg_product_price,
  {pct_sql('prof', 'rev')} AS profit_margin_pct
FROM g ORDER BY department_name ASC NULLS FIRST, category_name ASC NULLS FIRST"""


