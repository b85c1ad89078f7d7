"""Reports and headline numbers computed from the marts, never from the lines.

Roll-ups add the marts' distinct counts, so an order seen in two regions counts
twice, and average the marts' rounded means without weights; that is what the
dashboard shows. Row order is part of each report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.numeric import bround_pct, exact, mean, pct
from depotline.plans.layers import clean_lines
from depotline.plans.marts import (
    DELIVERY_PERFORMANCE_SQL,
    SHIPPING_ANALYSIS_SQL,
    SUPPLIER_PERFORMANCE_SQL,
    delivery_performance_mart,
    shipping_analysis_mart,
    stored_mart,
    supplier_performance_mart,
    write_mart,
)
from depotline.plans.oracle_sql import pct_sql, round_sql
from depotline.sources.tables import fresh_work_root, write_table


def by_keys_nulls_last(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def delivery_report_of(mart: DataFrame) -> DataFrame:
    """All delivery mart rows by market, order_region (nulls last)."""
    return by_keys_nulls_last(mart, ["market", "order_region"])


def supplier_report_of(mart: DataFrame) -> DataFrame:
    """All supplier mart rows, highest revenue first."""
    return mart.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("department_name"),
                        F.asc_nulls_last("category_name"))


def shipping_report_of(mart: DataFrame) -> DataFrame:
    """All shipping mart rows by shipping_mode, market (nulls last)."""
    return by_keys_nulls_last(mart, ["shipping_mode", "market"])


def delivery_summary_of(mart: DataFrame) -> DataFrame:
    """The delivery mart rolled up to markets, highest late rate first."""
    g = mart.groupBy("market").agg(
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum("late_deliveries").cast("long").alias("late_deliveries"),
    )
    return g.withColumn("late_rate_pct", pct("late_deliveries", "total_orders")).orderBy(
        F.desc_nulls_last("late_rate_pct"), F.asc_nulls_last("market"))


def top_categories_of(mart: DataFrame, n: int = 10) -> DataFrame:
    """The n department and category pairs with the most revenue."""
    if not isinstance(n, int) or isinstance(n, bool) or n < 0:
        raise ValueError(f"n must be an integer >= 0, got {n!r}")
    return supplier_report_of(mart).select(
        "department_name", "category_name", "total_revenue", "total_profit", "profit_margin_pct").limit(n)


def shipping_mode_summary_of(mart: DataFrame) -> DataFrame:
    """The shipping mart rolled up to shipping modes, highest late rate first."""
    g = mart.groupBy("shipping_mode").agg(
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum(exact("avg_days_shipping_real")).alias("real_sum"),
        F.count("avg_days_shipping_real").alias("real_n"),
        F.sum(exact("avg_days_shipping_scheduled")).alias("sched_sum"),
        F.count("avg_days_shipping_scheduled").alias("sched_n"),
        F.sum("late_orders").alias("late"),
        F.sum("on_time_orders").alias("on_time"),
    )
    return g.select(
        "shipping_mode", "total_orders",
        mean("real_sum", "real_n", 2).alias("avg_days_real"),
        mean("sched_sum", "sched_n", 2).alias("avg_days_scheduled"),
        pct("late", "total_orders").alias("late_rate_pct"),
        pct("on_time", "total_orders").alias("on_time_rate_pct"),
    ).orderBy(F.desc_nulls_last("late_rate_pct"), F.asc_nulls_last("shipping_mode"))


def overview_kpis_of(summary: DataFrame) -> DataFrame:
    """Total orders, total late deliveries and the overall late rate (half to even)."""
    g = summary.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("late_deliveries"), F.lit(0)).cast("long").alias("total_late"),
    )
    return g.withColumn("overall_late_rate", bround_pct("total_late", "total_orders"))


def best_shipping_mode_of(summary: DataFrame) -> DataFrame:
    """The shipping mode with the lowest rounded late rate; null rates never win."""
    rated = summary.where(F.col("late_rate_pct").isNotNull())
    order = F.struct(F.col("late_rate_pct"), F.col("shipping_mode").isNull(), F.col("shipping_mode"))
    return rated.agg(F.min_by("shipping_mode", order).alias("best_mode"))


def shipping_mode_measures_long_of(summary: DataFrame) -> DataFrame:
    """One row per shipping mode and measure, for grouped charts; null values kept."""
    wide = summary.select(
        "shipping_mode",
        F.col("avg_days_real").alias("Actual Days"),
        F.col("avg_days_scheduled").alias("Scheduled Days"),
        F.col("late_rate_pct").alias("Late Rate %"),
        F.col("on_time_rate_pct").alias("On Time Rate %"),
    )
    return wide.unpivot(["shipping_mode"], ["Actual Days", "Scheduled Days", "Late Rate %", "On Time Rate %"],
                        "series", "value")


# Reports of a source folder read its stored marts, which the first of them builds.

def delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_report_of(stored_mart(spark, source_dir, "delivery_performance"))


def supplier_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return supplier_report_of(stored_mart(spark, source_dir, "supplier_performance"))


def shipping_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_report_of(stored_mart(spark, source_dir, "shipping_analysis"))


def delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_summary_of(stored_mart(spark, source_dir, "delivery_performance"))


def top_categories(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return top_categories_of(stored_mart(spark, source_dir, "supplier_performance"), n)


def shipping_mode_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_mode_summary_of(stored_mart(spark, source_dir, "shipping_analysis"))


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview_kpis_of(delivery_summary(spark, source_dir))


def best_shipping_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return best_shipping_mode_of(shipping_mode_summary(spark, source_dir))


def shipping_mode_measures_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_mode_measures_long_of(shipping_mode_summary(spark, source_dir))


def dashboard_refresh(spark: SparkSession, source_dir: str, work_root: str | None = None) -> DataFrame:
    """Write the three marts, then the six report tables from them; return the headline numbers.

    Marts are written once and read back, so every report reads a few hundred
    stored rows instead of recomputing from the lines. Output: one row with
    total_orders, total_late, overall_late_rate and best_mode.
    """
    root = work_root or fresh_work_root(spark, "dashboard_refresh")
    lines = clean_lines(spark, source_dir)
    marts = {}
    for name, build in (("delivery_performance", delivery_performance_mart),
                        ("supplier_performance", supplier_performance_mart),
                        ("shipping_analysis", shipping_analysis_mart)):
        mart = build(lines)
        path = os.path.join(root, "marts", name)
        write_mart(mart, path)
        marts[name] = spark.read.schema(mart.schema).parquet(path)
    summary = delivery_summary_of(marts["delivery_performance"])
    mode_summary = shipping_mode_summary_of(marts["shipping_analysis"])
    reports = {
        "delivery_report": delivery_report_of(marts["delivery_performance"]),
        "supplier_report": supplier_report_of(marts["supplier_performance"]),
        "shipping_report": shipping_report_of(marts["shipping_analysis"]),
        "delivery_summary": summary,
        "top_categories": top_categories_of(marts["supplier_performance"]),
        "shipping_mode_summary": mode_summary,
    }
    for name, df in reports.items():
        write_table(df.coalesce(1), os.path.join(root, "reports", name))
    kpis = overview_kpis_of(spark.read.parquet(os.path.join(root, "reports", "delivery_summary")))
    best = best_shipping_mode_of(spark.read.parquet(os.path.join(root, "reports", "shipping_mode_summary")))
    # Both sides are single-row aggregates; joining on a constant keeps one row.
    return kpis.withColumn("_one", F.lit(1)).join(best.withColumn("_one", F.lit(1)), "_one").drop("_one")


DELIVERY_REPORT_SQL = (f"SELECT * FROM ({DELIVERY_PERFORMANCE_SQL}) m "
                       "ORDER BY market ASC NULLS LAST, order_region ASC NULLS LAST")
SUPPLIER_REPORT_SQL = (f"SELECT * FROM ({SUPPLIER_PERFORMANCE_SQL}) m ORDER BY total_revenue DESC NULLS LAST, "
                       "department_name ASC NULLS LAST, category_name ASC NULLS LAST")
SHIPPING_REPORT_SQL = (f"SELECT * FROM ({SHIPPING_ANALYSIS_SQL}) m "
                       "ORDER BY shipping_mode ASC NULLS LAST, market ASC NULLS LAST")
DELIVERY_SUMMARY_SQL = f"""SELECT market, CAST(SUM(total_orders) AS BIGINT) AS total_orders,
  CAST(SUM(late_deliveries) AS BIGINT) AS late_deliveries,
  {pct_sql('SUM(late_deliveries)', 'SUM(total_orders)')} AS late_rate_pct
FROM ({DELIVERY_PERFORMANCE_SQL}) m GROUP BY market
ORDER BY late_rate_pct DESC NULLS LAST, market ASC NULLS LAST"""
TOP_CATEGORIES_SQL = f"""SELECT department_name, category_name, total_revenue, total_profit, profit_margin_pct
FROM ({SUPPLIER_PERFORMANCE_SQL}) m ORDER BY total_revenue DESC NULLS LAST,
  department_name ASC NULLS LAST, category_name ASC NULLS LAST LIMIT 10"""
SHIPPING_MODE_SUMMARY_SQL = f"""SELECT shipping_mode, CAST(SUM(total_orders) AS BIGINT) AS total_orders,
  {round_sql('AVG(CAST(avg_days_shipping_real AS DECIMAL(30,10)))', 2)} AS avg_days_real,
  {round_sql('AVG(CAST(avg_days_shipping_scheduled AS DECIMAL(30,10)))', 2)} AS avg_days_scheduled,
  {pct_sql('SUM(late_orders)', 'SUM(total_orders)')} AS late_rate_pct,
  {pct_sql('SUM(on_time_orders)', 'SUM(total_orders)')} AS on_time_rate_pct
FROM ({SHIPPING_ANALYSIS_SQL}) m GROUP BY shipping_mode
ORDER BY late_rate_pct DESC NULLS LAST, shipping_mode ASC NULLS LAST"""
OVERVIEW_KPIS_SQL = f"""SELECT CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
  CAST(COALESCE(SUM(late_deliveries), 0) AS BIGINT) AS total_late,
  CAST(ROUND_EVEN(CAST(CAST(CAST(SUM(late_deliveries) AS DOUBLE) * 100 / NULLIF(SUM(total_orders), 0)
    AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)
    AS overall_late_rate
FROM ({DELIVERY_SUMMARY_SQL}) s"""
BEST_SHIPPING_MODE_SQL = f"""SELECT arg_min(shipping_mode, (late_rate_pct, shipping_mode IS NULL, shipping_mode))
  AS best_mode FROM ({SHIPPING_MODE_SUMMARY_SQL}) s WHERE late_rate_pct IS NOT NULL"""
SHIPPING_MODE_MEASURES_LONG_SQL = f"""SELECT shipping_mode, series, value FROM ({SHIPPING_MODE_SUMMARY_SQL}) s,
  LATERAL (VALUES ('Actual Days', avg_days_real), ('Scheduled Days', avg_days_scheduled),
                  ('Late Rate %', late_rate_pct), ('On Time Rate %', on_time_rate_pct)) v(series, value)"""
