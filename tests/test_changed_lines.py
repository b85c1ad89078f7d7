"""Status changes and merges shuffle only the lines that they change."""

from __future__ import annotations

from unittest import mock

from pyspark.sql import functions as F

from depotline.plans import incremental
from depotline.plans.incremental import updated_lines


def test_unchanged_lines_stay_where_they_are(spark, work_root):
    lines = spark.range(0, 400, 1, 5).select(
        F.col("id").alias("order_id"), F.col("id").alias("order_item_id"), F.lit("OPEN").alias("order_status"), F.lit("x").alias("delivery_status"),
        F.lit("1/2/2016 3:04").alias("shipping_date_raw"), F.lit("2016-01-02").cast("date").alias("shipping_date"), F.lit(1).alias("days_shipping_real"),
        F.lit("2016-01-01").cast("date").alias("order_date"), F.spark_partition_id().alias("part"))
    updates = spark.sql("""SELECT 9L AS update_id, 7L AS order_id, 7L AS order_item_id, 'CLOSED' AS order_status, 'y' AS delivery_status,
        '1/5/2016 3:04' AS shipping_date_raw, 4 AS days_shipping_real, TIMESTAMP '2016-01-06 00:00:00' AS updated_at, 'feed' AS source""")
    rows = updated_lines(spark, lines, updates, work_root).withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r["order_id"] for r in rows) == list(range(400))
    assert [(r["order_id"], r["last_update_id"], r["days_shipping_real"]) for r in rows if r["order_status"] == "CLOSED"] == [(7, 9, 4)]
    assert len({(r["part"], r["now"]) for r in rows if r["order_id"] != 7}) == 5


def test_a_merge_shuffles_only_lines_that_come_again(spark, work_root):
    lines = spark.range(0, 400, 1, 4).select(
        F.col("id").alias("order_id"), F.lit(None).cast("long").alias("order_item_id"), F.lit("2016-01-01 00:00:00").cast("timestamp").alias("landed_at"),
        F.lit("old").alias("order_status"), F.date_add(F.lit("2016-01-01").cast("date"), (F.col("id") / 100).cast("int")).alias("order_date"))
    new = lines.where("order_id in (7, 150)").withColumns({
        "order_status": F.lit("new"), "order_date": F.lit("2016-02-01").cast("date"),
        "landed_at": F.when(F.col("order_id") == 7, F.col("landed_at")).otherwise(F.lit("2015-01-01 00:00:00").cast("timestamp"))})
    table = f"{work_root}/table"
    incremental.merge_lines(spark, lines, table, work_root, dealt=True)
    rewritten = []
    with mock.patch.object(incremental, "rewrite_partitions", lambda spark, rows, *args, **kw: rewritten.append(rows)):
        touched = incremental.merge_lines(spark, new, table, work_root, dealt=True)
    assert sorted(str(r[0]) for r in touched.collect()) == ["2016-01-01", "2016-01-02", "2016-02-01"]
    rows = rewritten[0].withColumn("part", F.spark_partition_id()).collect()
    # Line 7 landed again at the same time and is replaced; the new version of line 150 is older than the stored one.
    assert sorted(r["order_id"] for r in rows) == list(range(200))
    assert [(r["order_id"], str(r["order_date"])) for r in rows if r["order_status"] == "new"] == [(7, "2016-02-01")]
    # The others are read by date, apart from the two that are compared.
    assert {r["part"] for r in rows if r["order_id"] in (7, 150)}.isdisjoint(r["part"] for r in rows if r["order_id"] not in (7, 150))
