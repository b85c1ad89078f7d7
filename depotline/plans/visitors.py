"""Visitors that products share over any range of days, from small stored summaries.

Each product and day has a theta sketch of its visitors, written once. Sketches of
different days and products can be united and intersected, so a question about any
range of days reads the sketches of that range and no row of the access log.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline import schema
from depotline.functions.dates import utc_date
from depotline.sources.tables import fresh_work_root, read_table, write_table

#: Sketches keep up to 2^14 visitors: exact below that, and a standard error of 0.8% above.
SKETCH_BITS = 14


def daily_visitor_sketches(views: DataFrame) -> DataFrame:
    """product_name, day and a sketch of the visitors, for rows that name a product."""
    return views.where(F.col("product_name").isNotNull()).groupBy("product_name", utc_date("event_time").alias("day")).agg(
        F.theta_sketch_agg("visitor_ip", SKETCH_BITS).alias("visitors"))


def visitor_overlap_of(sketches: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """For each two products with visitors between the two days, inclusive: estimates of shared and of all visitors."""
    within = F.lit(True)
    if first_day is not None:
        within &= F.col("day") >= F.lit(first_day)
    if last_day is not None:
        within &= F.col("day") <= F.lit(last_day)
    products = sketches.where(within).groupBy("product_name").agg(F.theta_union_agg("visitors", SKETCH_BITS).alias("visitors"))
    a, b = (products.select(F.col("product_name").alias(f"product_{x}"), F.col("visitors").alias(f"visitors_{x}")) for x in "ab")
    # The result has every pair of products, so every pair is met.
    return a.join(b, F.col("product_a") < F.col("product_b")).select(
        "product_a", "product_b",
        F.theta_sketch_estimate(F.theta_intersection("visitors_a", "visitors_b")).cast("double").alias("shared_estimate"),
        F.theta_sketch_estimate(F.theta_union("visitors_a", "visitors_b", SKETCH_BITS)).cast("double").alias("either_estimate"))


def visitor_overlap(spark: SparkSession, source_dir: str, work_root: str | None = None,
                    first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Write the daily summaries of the access log, and answer from them alone."""
    path = os.path.join(work_root or fresh_work_root(spark, "visitor_overlap"), "daily_visitors")
    write_table(daily_visitor_sketches(read_table(spark, source_dir, schema.PRODUCT_VIEWS)), path)
    return visitor_overlap_of(spark.read.parquet(path), first_day, last_day)
