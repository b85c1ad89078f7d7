"""Approximate distinct counts, quantiles and heavy hitters for very large histories.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): a sketch is a
few kilobytes whatever the group size, partial sketches merge map-side, and
stored per-day sketches can be unioned later for any date range. A sketch can
be off by one even for few values, so groups that it puts near
``EXACT_UP_TO`` or below are counted again, exactly; they hold few values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline import schema
from depotline.functions.dates import month_start, utc_date
from depotline.plans.layers import clean_lines
from depotline.sources.tables import read_table

# log2 of the sketch's register count: relative standard error about 0.8%.
SKETCH_LG_K = 14
# Groups with so few distinct values get their exact number.
EXACT_UP_TO = 100
# Rank accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def with_distinct_estimate(df: DataFrame, group: list[str], value: str, name: str, *aggs: F.Column) -> DataFrame:
    """Per ``group``: ``aggs``, and the number of distinct ``value`` as ``name``, exact up to ``EXACT_UP_TO``."""
    estimated = df.groupBy(*group).agg(
        *aggs, F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), SKETCH_LG_K)).cast("double").alias(name))
    small = estimated.where(F.col(name) <= 1.1 * EXACT_UP_TO).select(*[F.col(c).alias(f"_{c}") for c in group])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    counted = df.select(*group, value).distinct().join(small, same, "left_semi").groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(
        F.count(value).cast("double").alias("_exact"))
    return estimated.join(counted, same, "left").withColumn(name, F.coalesce("_exact", name)).select(*estimated.columns)


def approx_customers_per_market_of(lines: DataFrame) -> DataFrame:
    """Estimated distinct customers per market and month of order date."""
    dated = lines.select("market", month_start("order_date").alias("month"), "customer_id")
    return with_distinct_estimate(dated, ["market", "month"], "customer_id", "customers_estimate")


def approx_customers_per_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_customers_per_market_of(clean_lines(spark, source_dir))


def approx_shipping_day_quantiles_of(lines: DataFrame) -> DataFrame:
    """Exact line counts and approximate median and 90th percentile of actual days."""
    g = lines.where(F.col("days_shipping_real").isNotNull()).groupBy("shipping_mode", "market").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("days_shipping_real", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return g.select("shipping_mode", "market", "lines", F.col("_q")[0].cast("int").alias("p50_days"),
                    F.col("_q")[1].cast("int").alias("p90_days"))


def approx_shipping_day_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_shipping_day_quantiles_of(clean_lines(spark, source_dir))


def approx_daily_visitors_of(views: DataFrame) -> DataFrame:
    """Exact views and estimated distinct visitors per product and UTC day."""
    named = views.where(F.col("product_name").isNotNull()).select("product_name", utc_date("event_time").alias("day"), "visitor_ip")
    return with_distinct_estimate(
        named, ["product_name", "day"], "visitor_ip", "visitors_estimate", F.count(F.lit(1)).alias("views")
    ).select("product_name", "day", "views", "visitors_estimate")


def approx_daily_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_visitors_of(read_table(spark, source_dir, schema.PRODUCT_VIEWS))


def heavy_hitter_products_of(views: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with more than ``share`` of all product views.

    Per-product counts are one partial aggregation (a combiner on every map
    task), so the counts reported are exact, which is within any error bound;
    the total is a one-row aggregate joined on a constant key.
    """
    named = views.where(F.col("product_name").isNotNull())
    counts = named.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
    total = named.agg(F.count(F.lit(1)).alias("total"))
    j = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return j.where(F.col("n") > F.col("total") * share).select(
        "product_name", F.col("n").cast("double").alias("views_estimate"))


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_products_of(read_table(spark, source_dir, schema.PRODUCT_VIEWS))
