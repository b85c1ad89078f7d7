"""The lake after several daily runs equals one built in a single pass, and small runs touch few dates."""

from __future__ import annotations

import datetime as dt
import os
from glob import glob

from depotline.plans import daily, incremental, layers, marts
from depotline.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, rows_of

RUN_TS = "2026-01-01 00:00:00"


def test_lake_equals_one_pass(spark, work_root):
    folder, runs = "odd", 2
    got = daily.daily_increment(spark, data_dir(folder), work_root, runs, RUN_TS)
    raw, updates = layers.raw_lines(spark, data_dir(folder)), read_table(spark, data_dir(folder), "order_status_updates")
    want, _ = incremental.apply_status_updates(layers.silver_lines(layers.bronze_lines(raw, RUN_TS), RUN_TS), updates)
    silver = spark.read.schema(want.schema).parquet(os.path.join(work_root, "silver")).select(*want.columns)
    assert_same_rows(rows_of(silver.collect()), rows_of(want.collect()))
    assert spark.read.parquet(os.path.join(work_root, "bronze")).count() == raw.count()
    figures = {tuple(r)[:4]: r["value"] for r in got.collect()}
    row = marts.delivery_performance_mart(want).first()
    assert figures["delivery_performance", row[0], row[1], "total_orders"] == row["total_orders"]


def test_a_new_file_rewrites_only_the_dates_it_touches(spark, work_root):
    raw = layers.raw_lines(spark, data_dir("sf0.001")).where("order_date_raw like '%/2016 %'")
    updates = read_table(spark, data_dir("sf0.001"), "order_status_updates")
    landings = [r[0] for r in raw.select("landed_at").distinct().orderBy("landed_at").collect()]
    end = max(landings[-1], updates.selectExpr("max(updated_at)").first()[0]) + dt.timedelta(days=1)
    old = raw.where(raw["landed_at"] < landings[-1])
    daily.take_increment(spark, old, updates, work_root, end, RUN_TS)
    files = {p: os.stat(p).st_mtime_ns for p in glob(f"{work_root}/silver/order_date=*/part-*")}
    assert daily.take_increment(spark, old, updates, work_root, end + dt.timedelta(days=1), RUN_TS) == 0

    line = old.where("order_id is not null and order_item_id is not null and customer_id is not null").orderBy("order_id").limit(1)
    resent = line.withColumn("landed_at", layers.F.lit(end + dt.timedelta(days=2))).withColumn("order_status", layers.F.lit("ON_HOLD"))
    assert daily.take_increment(spark, old.unionAll(resent), updates, work_root, end + dt.timedelta(days=3), RUN_TS) <= 2
    after = {p: os.stat(p).st_mtime_ns for p in glob(f"{work_root}/silver/order_date=*/part-*")}
    assert len(files.items() - after.items()) <= 2 < len(files)
