"""Hourly product view counts from the storefront access log as a stream.

Log rows arrive in receiving order, often hours or days after they happened, and
whole files may come out of order. Every row counts in the hour it happened,
however late, and exact repeats count once, however far apart they arrive. So
each batch is added to a stored log partitioned by event day, and the hourly
counts of the days it touches are counted again. Nothing has to expire, and the
work follows the days that a batch touches, not the whole history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from depotline.functions.dates import utc_date, utc_hour_start
from depotline.sources.tables import replace_partitions

PRODUCT_VIEW_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("visitor_ip", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
])

OK_STATUSES = (200, 304)
EVENT_DAY = "event_day"
_LOG_SCHEMA = T.StructType([*PRODUCT_VIEW_SCHEMA.fields, T.StructField(EVENT_DAY, T.DateType())])
_HOURLY_SCHEMA = ("product_name string, hour_start timestamp, views bigint, ok_views bigint, visitors bigint, "
                  f"{EVENT_DAY} date")


def view_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 10) -> DataFrame:
    """Landed access-log Parquet files as a stream, in file modification order."""
    return (spark.readStream.schema(PRODUCT_VIEW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d").parquet(landing_dir))


def hourly_product_views_of(views: DataFrame) -> DataFrame:
    """Views, OK views and visitors per product and event hour; exact repeats count once."""
    once = views.select(*PRODUCT_VIEW_SCHEMA.names).where(F.col("product_name").isNotNull()).distinct()
    per_visitor = once.groupBy("product_name", utc_hour_start("event_time").alias("hour_start"), "visitor_ip").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("http_status").isin(*OK_STATUSES)).alias("ok_views"))
    return per_visitor.groupBy("product_name", "hour_start").agg(
        F.sum("views").alias("views"), F.sum("ok_views").alias("ok_views"),
        F.count("visitor_ip").alias("visitors"))


def merge_view_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Add log rows to the stored log and recount the days they fall on.

    The stored log is partitioned by event day and batch, so a repeated batch replaces its own rows and a
    recount reads no other day.
    """
    log_path = os.path.join(root, "log")
    dated = batch.where(F.col("product_name").isNotNull()).withColumns(
        {EVENT_DAY: utc_date("event_time"), "batch_id": F.lit(batch_id)})
    replace_partitions(dated, log_path, EVENT_DAY, "batch_id")
    # One value per day of the batch.
    days = [r[0] for r in dated.select(EVENT_DAY).distinct().collect()]
    if not days:
        return
    touched = F.col(EVENT_DAY).isin([d for d in days if d is not None])
    log = spark.read.schema(_LOG_SCHEMA).parquet(log_path)
    counts = hourly_product_views_of(log.where(touched | F.col(EVENT_DAY).isNull() if None in days else touched))
    replace_partitions(counts.withColumn(EVENT_DAY, utc_date("hour_start")), os.path.join(root, "hourly"), EVENT_DAY)


def start_hourly_views_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                              files_per_batch: int = 10, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly table under ``root`` up to date as log files arrive."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_view_batch(spark, batch, root, batch_id)

    writer = (view_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_product_views(spark: SparkSession, root: str) -> DataFrame:
    """Views, OK views and visitors per product and hour, as of the latest batch."""
    return spark.read.schema(_HOURLY_SCHEMA).parquet(os.path.join(root, "hourly")).drop(EVENT_DAY)


HOURLY_PRODUCT_VIEWS_SQL = """WITH v AS (SELECT DISTINCT * FROM product_views WHERE product_name IS NOT NULL)
SELECT product_name, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, COUNT(*) AS views,
  COUNT(*) FILTER (WHERE http_status IN (200, 304)) AS ok_views, COUNT(DISTINCT visitor_ip) AS visitors
FROM v GROUP BY 1, 2"""
