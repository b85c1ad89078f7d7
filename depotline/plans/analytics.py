"""Analyses of clean order lines: trends, customers, products and orders.

Every query takes silver lines (``clean_lines``) and returns a DataFrame; the
``*_of`` functions take the lines directly so they can run on a stored silver
table. Distinct-order counts go through ``per_order`` (lines grouped by the
dimensions and the order first), so a large market, customer or product is
combined map-side and never held whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline import schema
from depotline.functions.dates import month_start, utc_date, week_start
from depotline.functions.numeric import exact, mean, pct, rounded
from depotline.operators.measures import line_sum, orders_flagged, orders_total, per_order
from depotline.operators.ranking import equal_groups, top_k, top_k_per_group, with_global_index
from depotline.plans.layers import clean_lines
from depotline.plans.oracle_sql import CLEAN_LINES_CTE, pct_sql, round_sql
from depotline.sources.tables import fresh_work_root, read_table, staged
from depotline.schema import CANCELED, LATE, ON_TIME, ADVANCE

def _status():
    return F.col("delivery_status")


def _late():
    return F.col("delivery_status") == LATE




def monthly_delivery_trend_of(lines: DataFrame) -> DataFrame:
    """Orders, late and canceled orders per market and month of order date."""
    dated = lines.withColumn("month", month_start("order_date"))
    orders = per_order(dated, ["market", "month"], {"late": _late(), "canceled": _status() == CANCELED})
    g = orders.groupBy("market", "month").agg(
        orders_total().alias("orders"), orders_flagged("late").alias("late_orders"),
        orders_flagged("canceled").alias("canceled_orders"))
    return g.withColumn("late_rate_pct", pct("late_orders", "orders"))


def order_summary_of(lines: DataFrame) -> DataFrame:
    """One row per order: customer, date, lines, units, money, statuses, lateness."""
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_item_quantity").cast("long").alias("units"),
        rounded(F.sum(exact("sales")), 2).alias("sales"),
        rounded(F.sum(exact("order_profit_per_order")), 2).alias("profit"),
        # Bounded by the number of distinct status labels.
        F.array_sort(F.collect_set("delivery_status")).alias("delivery_statuses"),
        F.coalesce(F.bool_or(_late()), F.lit(False)).alias("is_late"),
    )


def customer_summary_of(lines: DataFrame) -> DataFrame:
    """Per customer: orders, lines, revenue, profit, first and last dates, late rate."""
    orders = per_order(lines, ["customer_id"], {"late": _late()}, [
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(exact("sales")).alias("sales"),
        F.sum(exact("order_profit_per_order")).alias("profit"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
    ])
    g = orders.groupBy("customer_id").agg(
        orders_total().alias("orders"), F.sum("n_lines").cast("long").alias("lines"),
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"),
        orders_flagged("late").alias("late_orders"))
    return g.select("customer_id", "orders", "lines", rounded("sales", 2).alias("revenue"),
                    rounded("profit", 2).alias("profit"), "first_order_date", "last_order_date", "late_orders",
                    pct("late_orders", "orders").alias("late_rate_pct"))


def segment_market_performance_of(lines: DataFrame) -> DataFrame:
    """Orders, revenue, mean discount and late rate per customer segment and market."""
    dims = ["customer_segment", "market"]
    orders = per_order(lines, dims, {"late": _late()}, [
        F.sum(exact("sales")).alias("sales"),
        F.sum(exact("order_item_discount_rate")).alias("disc_sum"),
        F.count("order_item_discount_rate").alias("disc_n"),
    ])
    g = orders.groupBy(*dims).agg(
        orders_total().alias("orders"), F.sum("sales").alias("sales"),
        F.sum("disc_sum").alias("disc_sum"), F.sum("disc_n").alias("disc_n"),
        orders_flagged("late").alias("late"))
    return g.select(*dims, "orders", rounded("sales", 2).alias("revenue"),
                    mean("disc_sum", "disc_n", 4).alias("avg_discount_rate"),
                    pct("late", "orders").alias("late_rate_pct"))


def top_products_per_market_of(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the most revenue in each market."""
    # Grouped by name first: a minimum over text would have every line sorted.
    per_name = lines.where(F.col("product_card_id").isNotNull()).groupBy("market", "product_card_id", "product_name").agg(
        F.sum(exact("sales")).alias("revenue"), F.sum("order_item_quantity").alias("units"))
    per_product = per_name.groupBy("market", "product_card_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").cast("long").alias("units"),
        F.min("product_name").alias("product_name"))
    top = top_k_per_group(per_product, ["market"],
                          [F.desc_nulls_last("revenue"), F.asc("product_card_id")], k)
    return top.select("market", F.col("rank").cast("int").alias("rank"), "product_card_id", "product_name",
                      rounded("revenue", 2).alias("revenue"), "units")


def delay_histogram_of(lines: DataFrame) -> DataFrame:
    """Lines per shipping mode and delay in days, with each delay's share of the mode."""
    both = lines.where(F.col("days_shipping_real").isNotNull() & F.col("days_shipping_scheduled").isNotNull())
    g = both.groupBy("shipping_mode", (F.col("days_shipping_real") - F.col("days_shipping_scheduled"))
                     .cast("int").alias("delay_days")).agg(F.count(F.lit(1)).alias("lines"))
    # One row per (mode, delay) value: a mode's window holds only its distinct delays.
    mode_total = F.sum("lines").over(Window.partitionBy("shipping_mode"))
    return g.withColumn("share_pct", pct(F.col("lines"), mode_total))


def order_status_breakdown_of(lines: DataFrame) -> DataFrame:
    """Orders per market and order status, and each status's share of the market's orders."""
    by_status = (lines.select("market", "order_status", "order_id").where(F.col("order_id").isNotNull())
                 .distinct().groupBy("market", "order_status").agg(F.count(F.lit(1)).alias("orders")))
    by_market = (lines.select("market", "order_id").where(F.col("order_id").isNotNull()).distinct()
                 .groupBy("market").agg(F.count(F.lit(1)).alias("market_orders")))
    j = by_status.join(by_market, by_status["market"].eqNullSafe(by_market["market"])).select(
        by_status["market"], "order_status", "orders", "market_orders")
    return j.withColumn("share_pct", pct("orders", "market_orders"))


def late_flag_agreement_of(lines: DataFrame) -> DataFrame:
    """Lines per late-risk flag and delivery status, and whether the two agree."""
    g = lines.groupBy("late_delivery_risk", "delivery_status").agg(F.count(F.lit(1)).alias("lines"))
    flag, status = F.col("late_delivery_risk"), F.col("delivery_status")
    agrees = F.when(flag.isNull() | status.isNull(), F.lit(None).cast("boolean")).otherwise(
        ((flag == 1) & (status == LATE)) | ((flag == 0) & status.isin(ON_TIME, ADVANCE)))
    return g.withColumn("agrees", agrees)


def discount_rate_profit_of(lines: DataFrame) -> DataFrame:
    """Lines, revenue, profit and margin per discount rate."""
    g = lines.groupBy(F.col("order_item_discount_rate").alias("discount_rate")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.round(F.sum(exact("sales")), 2).alias("rev"),
        F.round(F.sum(exact("order_profit_per_order")), 2).alias("prof"))
    return g.select("discount_rate", "lines", F.col("rev").cast("double").alias("revenue"),
                    F.col("prof").cast("double").alias("profit"),
                    pct("prof", "rev").alias("margin_pct"))


def product_daily_sales_of(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per product and order day."""
    return lines.groupBy("product_card_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_item_quantity").cast("long").alias("units"),
        rounded(F.sum(exact("sales")), 2).alias("revenue"))


def category_revenue_share_of(lines: DataFrame) -> DataFrame:
    """Each category's revenue, share of its department and rank within it."""
    g = lines.groupBy("department_name", "category_name").agg(F.sum(exact("sales")).alias("rev"))
    # Windows over one row per category: a department's partition holds its categories only.
    dept = Window.partitionBy("department_name")
    ranked = g.withColumn("dept_rev", F.sum("rev").over(dept)).withColumn(
        "rank_in_department",
        F.row_number().over(dept.orderBy(F.desc_nulls_last("rev"), F.asc_nulls_last("category_name"))))
    return ranked.select("department_name", "category_name", rounded("rev", 2).alias("revenue"),
                         pct("rev", "dept_rev").alias("share_pct"),
                         F.col("rank_in_department").cast("int").alias("rank_in_department"))


def country_shipping_delay_of(lines: DataFrame) -> DataFrame:
    """Lines, mean delay and share of late lines per market and destination country."""
    real, sched = F.col("days_shipping_real"), F.col("days_shipping_scheduled")
    g = lines.groupBy("market", "order_country").agg(
        F.count(F.lit(1)).alias("lines"), *line_sum("delay", real - sched),
        F.count_if(_late()).alias("late"))
    return g.select("market", "order_country", "lines", mean("delay__sum", "delay__n", 2).alias("avg_delay_days"),
                    pct("late", "lines").alias("late_line_pct"))


def mixed_status_orders_of(lines: DataFrame) -> DataFrame:
    """Orders whose lines carry two or more distinct delivery statuses."""
    g = lines.groupBy("order_id").agg(
        # Bounded by the number of distinct status labels.
        F.array_sort(F.collect_set("delivery_status")).alias("statuses"),
        F.count(F.lit(1)).alias("lines"))
    return g.where(F.size("statuses") >= 2)


def repeat_customer_rate_of(lines: DataFrame) -> DataFrame:
    """Share of each market's customers with two or more orders there."""
    per_customer = (lines.where(F.col("customer_id").isNotNull())
                    .groupBy("market", "customer_id").agg(F.count_distinct("order_id").alias("orders")))
    g = per_customer.groupBy("market").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") >= 2).alias("repeat_customers"))
    return g.withColumn("repeat_rate_pct", pct("repeat_customers", "customers"))


def running_revenue_by_day_of(lines: DataFrame) -> DataFrame:
    """Daily revenue per market and its running total since the market's first day."""
    g = lines.groupBy("market", "order_date").agg(
        F.coalesce(F.sum(exact("sales")), F.lit(0).cast("decimal(38,10)")).alias("rev"))
    # One row per market and day: a market's partition holds its days only.
    w = Window.partitionBy("market").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return g.select("market", "order_date", rounded("rev", 2).alias("revenue"),
                    rounded(F.sum("rev").over(w), 2).alias("cumulative_revenue"))


def weekly_late_rate_change_of(lines: DataFrame) -> DataFrame:
    """Weekly late rate per order region and its change from the week before."""
    dated = lines.withColumn("week_start", week_start("order_date"))
    orders = per_order(dated, ["order_region", "week_start"], {"late": _late()})
    g = orders.groupBy("order_region", "week_start").agg(
        orders_total().alias("orders"), orders_flagged("late").alias("late_orders"))
    rate = pct("late_orders", "orders").cast("decimal(20,2)")
    g = g.withColumn("_rate", rate)
    # One row per region and week: a region's partition holds its weeks only.
    w = Window.partitionBy("order_region").orderBy("week_start")
    prev_week, prev_rate = F.lag("week_start").over(w), F.lag("_rate").over(w)
    change = F.when(prev_week == F.date_sub("week_start", 7), F.col("_rate") - prev_rate)
    return g.select("order_region", "week_start", "orders", "late_orders",
                    F.col("_rate").cast("double").alias("late_rate_pct"),
                    change.cast("double").alias("change_pts"))


def top_customers_by_revenue_of(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the most revenue and their share of all revenue."""
    per_customer = lines.groupBy("customer_id").agg(
        F.sum(exact("sales")).alias("rev"), F.count_distinct("order_id").alias("orders"))
    top = top_k(per_customer, [F.desc_nulls_last("rev"), F.asc("customer_id")], k)
    total = lines.agg(F.sum(exact("sales")).alias("total"))
    # The total is a single row; join it on a constant key.
    j = top.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return j.select(F.col("rank").cast("int").alias("rank"), "customer_id", rounded("rev", 2).alias("revenue"),
                    "orders", pct("rev", "total").alias("share_pct"))


def customer_cohort_retention_of(lines: DataFrame) -> DataFrame:
    """Monthly retention of customer cohorts defined by their first order month."""
    active = (lines.where(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("order_date").alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    # Both sides are keyed by customer; a heavy customer has one row per active month.
    j = active.join(cohorts, "customer_id")
    j = j.withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
    g = j.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    r = g.join(sizes, "cohort_month")
    return r.select("cohort_month", "months_since", "active_customers", "cohort_size",
                    pct("active_customers", "cohort_size").alias("retention_pct"))


# Orders with more distinct products than this pair their products in several tasks.
PAIR_SPLIT_ABOVE = 10_000
# Most tasks one order's pairing is spread over.
PAIR_MAX_SPREAD = 1024


def product_pair_baskets_of(lines: DataFrame, split_above: int = PAIR_SPLIT_ABOVE) -> DataFrame:
    """Orders holding each pair of products bought together, and orders of each product.

    The pair list is the answer itself, so products are paired within their
    order; (order, product) is made distinct first so a product repeated in an
    order pairs once. An order with more than ``split_above`` products is
    salted: its first-side products are spread over ``s`` salt values and its
    second-side products are copied to every salt, so its pairs are produced by
    ``s`` tasks, each pair exactly once.
    """
    basket = lines.where(F.col("product_card_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "product_card_id").distinct()
    sizes = basket.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    # At most (distinct order lines) / split_above orders qualify.
    big = sizes.where(F.col("n") > split_above).select(
        "order_id", F.least(F.ceil(F.col("n") / split_above), F.lit(PAIR_MAX_SPREAD)).cast("int").alias("s"))
    spread = basket.join(big, "order_id", "left").withColumn(
        "s", F.coalesce("s", F.lit(1)))
    a = spread.select("order_id", F.col("product_card_id").alias("product_a"),
                      F.pmod(F.xxhash64("product_card_id"), F.col("s")).cast("int").alias("salt"))
    b = spread.select("order_id", F.col("product_card_id").alias("product_b"),
                      F.explode(F.sequence(F.lit(0), F.col("s") - 1)).alias("salt"))
    pairs = a.join(b, ["order_id", "salt"]).where(F.col("product_a") < F.col("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    per_product = basket.groupBy("product_card_id").agg(F.count(F.lit(1)).alias("n"))
    pa = per_product.select(F.col("product_card_id").alias("product_a"), F.col("n").alias("orders_a"))
    pb = per_product.select(F.col("product_card_id").alias("product_b"), F.col("n").alias("orders_b"))
    return counts.join(pa, "product_a").join(pb, "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b")


def monthly_delivery_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_delivery_trend_of(clean_lines(spark, source_dir))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_summary_of(clean_lines(spark, source_dir))


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_summary_of(clean_lines(spark, source_dir))


def segment_market_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_market_performance_of(clean_lines(spark, source_dir))


def top_products_per_market(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return top_products_per_market_of(clean_lines(spark, source_dir), k)


def delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_histogram_of(clean_lines(spark, source_dir))


def order_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_breakdown_of(clean_lines(spark, source_dir))


def late_flag_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_flag_agreement_of(clean_lines(spark, source_dir))


def discount_rate_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return discount_rate_profit_of(clean_lines(spark, source_dir))


def product_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_daily_sales_of(clean_lines(spark, source_dir))


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_revenue_share_of(clean_lines(spark, source_dir))


def country_shipping_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_shipping_delay_of(clean_lines(spark, source_dir))


def mixed_status_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return mixed_status_orders_of(clean_lines(spark, source_dir))


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_customer_rate_of(clean_lines(spark, source_dir))


def running_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_revenue_by_day_of(clean_lines(spark, source_dir))


def weekly_late_rate_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_late_rate_change_of(clean_lines(spark, source_dir))


def top_customers_by_revenue(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return top_customers_by_revenue_of(clean_lines(spark, source_dir), k)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention_of(clean_lines(spark, source_dir))


def product_pair_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_pair_baskets_of(clean_lines(spark, source_dir))


def _late_orders_sql() -> str:
    return f"COUNT(DISTINCT CASE WHEN delivery_status = '{LATE}' THEN order_id END)"


def _money(expr: str) -> str:
    return f"CAST(ROUND(SUM(CAST({expr} AS DECIMAL(30,10))), 2) AS DOUBLE)"


MONTHLY_DELIVERY_TREND_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT market, CAST(date_trunc('month', order_date) AS DATE) AS month,
  COUNT(DISTINCT order_id) AS orders, {_late_orders_sql()} AS late_orders,
  COUNT(DISTINCT CASE WHEN delivery_status = '{CANCELED}' THEN order_id END) AS canceled_orders,
  {pct_sql(_late_orders_sql(), 'COUNT(DISTINCT order_id)')} AS late_rate_pct
FROM clean_lines GROUP BY 1, 2"""

ORDER_SUMMARY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_date) AS order_date, COUNT(*) AS lines,
  CAST(SUM(order_item_quantity) AS BIGINT) AS units, {_money('sales')} AS sales,
  {_money('order_profit_per_order')} AS profit,
  COALESCE(list_sort(list(DISTINCT delivery_status) FILTER (WHERE delivery_status IS NOT NULL)), [])
    AS delivery_statuses,
  COALESCE(bool_or(delivery_status = '{LATE}'), false) AS is_late
FROM clean_lines GROUP BY order_id"""

CUSTOMER_SUMMARY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines, {_money('sales')} AS revenue,
  {_money('order_profit_per_order')} AS profit, MIN(order_date) AS first_order_date,
  MAX(order_date) AS last_order_date, {_late_orders_sql()} AS late_orders,
  {pct_sql(_late_orders_sql(), 'COUNT(DISTINCT order_id)')} AS late_rate_pct
FROM clean_lines GROUP BY customer_id"""

SEGMENT_MARKET_PERFORMANCE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT customer_segment, market, COUNT(DISTINCT order_id) AS orders, {_money('sales')} AS revenue,
  {round_sql('AVG(CAST(order_item_discount_rate AS DECIMAL(30,10)))', 4)} AS avg_discount_rate,
  {pct_sql(_late_orders_sql(), 'COUNT(DISTINCT order_id)')} AS late_rate_pct
FROM clean_lines GROUP BY 1, 2"""

TOP_PRODUCTS_PER_MARKET_SQL = f"""WITH {CLEAN_LINES_CTE},
p AS (SELECT market, product_card_id, SUM(CAST(sales AS DECIMAL(30,10))) AS rev,
        CAST(SUM(order_item_quantity) AS BIGINT) AS units, MIN(product_name) AS product_name
      FROM clean_lines WHERE product_card_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY market ORDER BY rev DESC NULLS LAST, product_card_id) AS INT)
        AS rank FROM p)
SELECT market, rank, product_card_id, product_name, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue, units
FROM r WHERE rank <= 5"""

DELAY_HISTOGRAM_SQL = f"""WITH {CLEAN_LINES_CTE},
g AS (SELECT shipping_mode, CAST(days_shipping_real - days_shipping_scheduled AS INT) AS delay_days,
        COUNT(*) AS lines FROM clean_lines
      WHERE days_shipping_real IS NOT NULL AND days_shipping_scheduled IS NOT NULL GROUP BY 1, 2)
SELECT shipping_mode, delay_days, lines,
  {pct_sql('lines', 'SUM(lines) OVER (PARTITION BY shipping_mode)')} AS share_pct FROM g"""

ORDER_STATUS_BREAKDOWN_SQL = f"""WITH {CLEAN_LINES_CTE},
s AS (SELECT market, order_status, COUNT(DISTINCT order_id) AS orders FROM clean_lines GROUP BY 1, 2),
m AS (SELECT market, COUNT(DISTINCT order_id) AS market_orders FROM clean_lines GROUP BY 1)
SELECT s.market, order_status, orders, market_orders, {pct_sql('orders', 'market_orders')} AS share_pct
FROM s JOIN m ON s.market IS NOT DISTINCT FROM m.market"""

LATE_FLAG_AGREEMENT_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT late_delivery_risk, delivery_status, COUNT(*) AS lines,
  CASE WHEN late_delivery_risk IS NULL OR delivery_status IS NULL THEN NULL
       ELSE (late_delivery_risk = 1 AND delivery_status = '{LATE}')
         OR (late_delivery_risk = 0 AND delivery_status IN ('{ON_TIME}', '{ADVANCE}')) END AS agrees
FROM clean_lines GROUP BY 1, 2"""

DISCOUNT_RATE_PROFIT_SQL = f"""WITH {CLEAN_LINES_CTE},
g AS (SELECT order_item_discount_rate AS discount_rate, COUNT(*) AS lines,
        ROUND(SUM(CAST(sales AS DECIMAL(30,10))), 2) AS rev,
        ROUND(SUM(CAST(order_profit_per_order AS DECIMAL(30,10))), 2) AS prof FROM clean_lines GROUP BY 1)
SELECT discount_rate, lines, CAST(rev AS DOUBLE) AS revenue, CAST(prof AS DOUBLE) AS profit,
  {pct_sql('prof', 'rev')} AS margin_pct FROM g"""

PRODUCT_DAILY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT product_card_id, order_date, COUNT(*) AS lines, CAST(SUM(order_item_quantity) AS BIGINT) AS units,
  {_money('sales')} AS revenue FROM clean_lines GROUP BY 1, 2"""

CATEGORY_REVENUE_SHARE_SQL = f"""WITH {CLEAN_LINES_CTE},
g AS (SELECT department_name, category_name, SUM(CAST(sales AS DECIMAL(30,10))) AS rev
      FROM clean_lines GROUP BY 1, 2)
SELECT department_name, category_name, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue,
  {pct_sql('rev', 'SUM(rev) OVER (PARTITION BY department_name)')} AS share_pct,
  CAST(row_number() OVER (PARTITION BY department_name ORDER BY rev DESC NULLS LAST,
    category_name ASC NULLS LAST) AS INT) AS rank_in_department
FROM g"""

COUNTRY_SHIPPING_DELAY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT market, order_country, COUNT(*) AS lines,
  {round_sql('AVG(days_shipping_real - days_shipping_scheduled)', 2)} AS avg_delay_days,
  {pct_sql(f"COUNT(*) FILTER (WHERE delivery_status = '{LATE}')", 'COUNT(*)')} AS late_line_pct
FROM clean_lines GROUP BY 1, 2"""

MIXED_STATUS_ORDERS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT order_id, list_sort(list(DISTINCT delivery_status) FILTER (WHERE delivery_status IS NOT NULL)) AS statuses,
  COUNT(*) AS lines
FROM clean_lines GROUP BY order_id HAVING COUNT(DISTINCT delivery_status) >= 2"""

REPEAT_CUSTOMER_RATE_SQL = f"""WITH {CLEAN_LINES_CTE},
c AS (SELECT market, customer_id, COUNT(DISTINCT order_id) AS orders FROM clean_lines GROUP BY 1, 2)
SELECT market, COUNT(*) AS customers, COUNT(*) FILTER (WHERE orders >= 2) AS repeat_customers,
  {pct_sql('COUNT(*) FILTER (WHERE orders >= 2)', 'COUNT(*)')} AS repeat_rate_pct
FROM c GROUP BY market"""

RUNNING_REVENUE_BY_DAY_SQL = f"""WITH {CLEAN_LINES_CTE},
g AS (SELECT market, order_date, COALESCE(SUM(CAST(sales AS DECIMAL(30,10))), 0) AS rev
      FROM clean_lines GROUP BY 1, 2)
SELECT market, order_date, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue,
  CAST(ROUND(SUM(rev) OVER (PARTITION BY market ORDER BY order_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS cumulative_revenue
FROM g"""

WEEKLY_LATE_RATE_CHANGE_SQL = f"""WITH {CLEAN_LINES_CTE},
g AS (SELECT order_region, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
        COUNT(DISTINCT order_id) AS orders, {_late_orders_sql()} AS late_orders FROM clean_lines GROUP BY 1, 2),
r AS (SELECT *, ROUND(CAST(CAST(CAST(late_orders AS DOUBLE) * 100 / orders AS VARCHAR) AS DECIMAL(38,18)), 2)
        AS rate FROM g)
SELECT a.order_region, a.week_start, a.orders, a.late_orders, CAST(a.rate AS DOUBLE) AS late_rate_pct,
  CAST(a.rate - b.rate AS DOUBLE) AS change_pts
FROM r a LEFT JOIN r b ON a.order_region IS NOT DISTINCT FROM b.order_region
  AND b.week_start = a.week_start - INTERVAL 7 DAY"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""WITH {CLEAN_LINES_CTE},
c AS (SELECT customer_id, SUM(CAST(sales AS DECIMAL(30,10))) AS rev, COUNT(DISTINCT order_id) AS orders
      FROM clean_lines GROUP BY 1),
t AS (SELECT SUM(CAST(sales AS DECIMAL(30,10))) AS total FROM clean_lines),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY rev DESC NULLS LAST, customer_id) AS INT) AS rank FROM c)
SELECT rank, customer_id, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue, orders,
  {round_sql('CAST(rev AS DOUBLE) * 100 / NULLIF(CAST(total AS DOUBLE), 0)', 2)} AS share_pct
FROM r, t WHERE rank <= 20"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {CLEAN_LINES_CTE},
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM clean_lines),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INT) AS months_since,
        COUNT(*) AS active_customers FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, months_since, active_customers, cohort_size,
  {pct_sql('active_customers', 'cohort_size')} AS retention_pct FROM g JOIN s USING (cohort_month)"""

PRODUCT_PAIR_BASKETS_SQL = f"""WITH {CLEAN_LINES_CTE},
b AS (SELECT DISTINCT order_id, product_card_id FROM clean_lines WHERE product_card_id IS NOT NULL),
n AS (SELECT product_card_id, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_card_id AS product_a, y.product_card_id AS product_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_card_id < y.product_card_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, na.n AS orders_a, nb.n AS orders_b
FROM p JOIN n na ON na.product_card_id = product_a JOIN n nb ON nb.product_card_id = product_b"""


def customer_rfm_scores_of(lines: DataFrame, work_root: str | None = None) -> DataFrame:
    """Recency, frequency and spend per customer, each scored 1-5 in near-equal groups.

    Scores rank every customer, so each ranking numbers the rows of a
    distributed sort (``with_global_index``) rather than running ``ntile`` over
    one unpartitioned window. Rank 1 is the best customer (smallest recency,
    largest frequency or spend; ties to the smaller id); groups are as equal as
    possible with the larger ones first, and the first group scores 5.
    """
    spark = lines.sparkSession
    per_customer = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum(exact("sales")), F.lit(0).cast("decimal(38,10)")).alias("_money"))
    as_of = lines.agg(F.max("order_date").alias("_as_of"), F.count_distinct("customer_id").alias("_n"))
    # as_of is a one-row aggregate.
    base = per_customer.withColumn("_one", F.lit(1)).join(F.broadcast(as_of.withColumn("_one", F.lit(1))), "_one")
    base = base.withColumn("recency_days", F.datediff("_as_of", "_last").cast("int")).select(
        "customer_id", "recency_days", "frequency", "_money", "_n")
    # One row per customer, stored once: the three rankings would each aggregate all lines again.
    root = work_root or fresh_work_root(spark, "customer_rfm_scores")
    base = staged(spark, base, root)
    scored = base
    for score, by, order in (("r_score", "recency_days", F.asc), ("f_score", "frequency", F.desc), ("m_score", "_money", F.desc)):
        idx = with_global_index(spark, base.select("customer_id", by, "_n"), [order(by), F.asc("customer_id")], "_i", root)
        s = idx.select("customer_id", (6 - equal_groups(F.col("_i"), F.col("_n"), 5)).alias(score))
        scored = scored.join(s, "customer_id")
    return scored.select("customer_id", "recency_days", "frequency", rounded("_money", 2).alias("monetary"),
                         "r_score", "f_score", "m_score")


def customer_rfm_scores(spark: SparkSession, source_dir: str, work_root: str | None = None) -> DataFrame:
    return customer_rfm_scores_of(clean_lines(spark, source_dir), work_root)


CUSTOMER_RFM_SCORES_SQL = f"""WITH {CLEAN_LINES_CTE},
c AS (SELECT customer_id, MAX(order_date) AS last, COUNT(DISTINCT order_id) AS frequency,
        COALESCE(SUM(CAST(sales AS DECIMAL(30,10))), 0) AS money FROM clean_lines GROUP BY 1),
a AS (SELECT MAX(order_date) AS as_of FROM clean_lines)
SELECT customer_id, CAST(datediff('day', last, as_of) AS INT) AS recency_days, frequency,
  CAST(ROUND(money, 2) AS DOUBLE) AS monetary,
  CAST(6 - NTILE(5) OVER (ORDER BY datediff('day', last, as_of) ASC, customer_id ASC) AS INT) AS r_score,
  CAST(6 - NTILE(5) OVER (ORDER BY frequency DESC, customer_id ASC) AS INT) AS f_score,
  CAST(6 - NTILE(5) OVER (ORDER BY money DESC, customer_id ASC) AS INT) AS m_score
FROM c, a"""


def view_to_order_conversion_of(views: DataFrame, lines: DataFrame) -> DataFrame:
    """Successful product views against ordered lines per product name and day.

    Both sides are aggregated to one row per (product, day) before a full
    outer join on that key, so the join moves two small tables, not the log.
    """
    ok = views.where(F.col("product_name").isNotNull() & (F.col("http_status") == 200)).dropDuplicates()
    v = ok.groupBy("product_name", utc_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("views"))
    o = lines.where(F.col("product_name").isNotNull()).groupBy(
        "product_name", F.col("order_date").alias("day")).agg(F.count(F.lit(1)).alias("ordered_lines"))
    j = v.join(o, ["product_name", "day"], "full_outer").select(
        "product_name", "day", F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("ordered_lines", F.lit(0)).cast("long").alias("ordered_lines"))
    return j.withColumn("conversion_pct", pct("ordered_lines", "views"))


def view_to_order_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_to_order_conversion_of(read_table(spark, source_dir, schema.PRODUCT_VIEWS),
                                       clean_lines(spark, source_dir))


VIEW_TO_ORDER_CONVERSION_SQL = f"""WITH {CLEAN_LINES_CTE},
v AS (SELECT product_name, CAST(timezone('UTC', event_time) AS DATE) AS day, COUNT(*) AS views
      FROM (SELECT DISTINCT * FROM product_views WHERE product_name IS NOT NULL AND http_status = 200) GROUP BY 1, 2),
o AS (SELECT product_name, order_date AS day, COUNT(*) AS ordered_lines FROM clean_lines
      WHERE product_name IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(v.product_name, o.product_name) AS product_name, COALESCE(v.day, o.day) AS day,
  CAST(COALESCE(views, 0) AS BIGINT) AS views, CAST(COALESCE(ordered_lines, 0) AS BIGINT) AS ordered_lines,
  {pct_sql('COALESCE(ordered_lines, 0)', 'COALESCE(views, 0)')} AS conversion_pct
FROM v FULL OUTER JOIN o ON v.product_name = o.product_name AND v.day = o.day"""


def shipping_lead_time_of(lines: DataFrame) -> DataFrame:
    """Days from order date to shipping date per market and shipping mode.

    Over lines whose shipping date parses: mean lead days (rounded to 2), the
    longest lead, and the share of lines shipped on the order day.
    """
    dated = lines.where(F.col("shipping_date").isNotNull()).withColumn(
        "_lead", F.datediff("shipping_date", "order_date"))
    g = dated.groupBy("market", "shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_lead").alias("_sum"), F.max("_lead").alias("max_lead_days"),
        F.count_if(F.col("_lead") == 0).alias("_same_day"))
    return g.select("market", "shipping_mode", "lines", mean("_sum", "lines", 2).alias("avg_lead_days"),
                    F.col("max_lead_days").cast("int").alias("max_lead_days"),
                    pct("_same_day", "lines").alias("same_day_pct"))


def shipping_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_lead_time_of(clean_lines(spark, source_dir))


def market_profitability_of(lines: DataFrame) -> DataFrame:
    """Orders, revenue, profit and margin per market and order region."""
    dims = ["market", "order_region"]
    orders = per_order(lines, dims, None, [F.sum(exact("sales")).alias("s"),
                                           F.sum(exact("order_profit_per_order")).alias("p")])
    g = orders.groupBy(*dims).agg(orders_total().alias("orders"), F.round(F.sum("s"), 2).alias("rev"),
                                  F.round(F.sum("p"), 2).alias("prof"))
    return g.select(*dims, "orders", F.col("rev").cast("double").alias("revenue"),
                    F.col("prof").cast("double").alias("profit"),
                    pct("prof", "rev").alias("margin_pct"))


def market_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_profitability_of(clean_lines(spark, source_dir))


SHIPPING_LEAD_TIME_SQL = f"""WITH {CLEAN_LINES_CTE},
d AS (SELECT market, shipping_mode, datediff('day', order_date, shipping_date) AS lead FROM clean_lines
      WHERE shipping_date IS NOT NULL)
SELECT market, shipping_mode, COUNT(*) AS lines, {round_sql('AVG(lead)', 2)} AS avg_lead_days,
  CAST(MAX(lead) AS INT) AS max_lead_days, {pct_sql('COUNT(*) FILTER (WHERE lead = 0)', 'COUNT(*)')} AS same_day_pct
FROM d GROUP BY 1, 2"""

MARKET_PROFITABILITY_SQL = f"""WITH {CLEAN_LINES_CTE},
g AS (SELECT market, order_region, COUNT(DISTINCT order_id) AS orders,
        ROUND(SUM(CAST(sales AS DECIMAL(30,10))), 2) AS rev,
        ROUND(SUM(CAST(order_profit_per_order AS DECIMAL(30,10))), 2) AS prof FROM clean_lines GROUP BY 1, 2)
SELECT market, order_region, orders, CAST(rev AS DOUBLE) AS revenue, CAST(prof AS DOUBLE) AS profit,
  {pct_sql('prof', 'rev')} AS margin_pct FROM g"""
