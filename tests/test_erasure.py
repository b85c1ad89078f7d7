"""Erasing inactive customers: what goes, what stays, and which files are touched."""

from __future__ import annotations

import os
from glob import glob
from unittest import mock

from depotline.plans import erasure, layers, marts
from tests.conftest import assert_same_rows, data_dir, duck, rows_of

RUN_TS = "2026-01-01 00:00:00"


def _files(root: str) -> dict[str, int]:
    return {p: os.stat(p).st_mtime_ns for p in glob(f"{root}/order_date=*/part-*.parquet")}


def test_only_personal_data_of_inactive_customers_goes(spark, work_root):
    folder, days = "odd", 400
    got = erasure.inactive_customer_erasure(spark, data_dir(folder), work_root, days, RUN_TS)
    cleared = ", ".join(f"CASE WHEN last IS NULL THEN {c} END AS {c}" for c in erasure.PERSONAL_COLUMNS)
    expected = duck(folder).sql(f"""WITH {layers.BRONZE_CTE},
      gone AS (SELECT COALESCE(customer_id, order_customer_id) AS who, MAX(order_date) AS last FROM bronze
               GROUP BY 1 HAVING last < (SELECT MAX(order_date) FROM bronze) - INTERVAL {days} DAY)
      SELECT bronze.* REPLACE ({cleared}) FROM bronze LEFT JOIN gone ON who = COALESCE(customer_id, order_customer_id)""")
    assert_same_rows(rows_of(got.drop("ingestion_timestamp").select(*expected.columns).collect()), rows_of(expected.fetchall()))
    raw = layers.raw_lines(spark, data_dir(folder))
    assert got.where("latitude is null").count() > raw.where("latitude is null").count()


def test_marts_and_untouched_files_stay_and_a_second_run_does_nothing(spark, work_root):
    bronze = layers.bronze_lines(layers.raw_lines(spark, data_dir("sf0.001")).where("order_date_raw like '%/2016 %'"), RUN_TS)
    silver_path = os.path.join(work_root, "silver")
    layers.write_silver(bronze, silver_path, RUN_TS)
    before = _files(silver_path)
    figures = [rows_of(build(spark.read.parquet(silver_path)).collect()) for build in marts.MART_BUILDERS.values()]
    customers = erasure.inactive_customers(bronze, 60).orderBy("customer").limit(3).persist()
    touched = erasure.erase_customers(spark, silver_path, customers, work_root)
    after = _files(silver_path)
    assert 0 < touched < len(before)
    assert len(after.items() & before.items()) == len(before) - touched
    assert [rows_of(build(spark.read.parquet(silver_path)).collect()) for build in marts.MART_BUILDERS.values()] == figures
    assert erasure.erase_customers(spark, silver_path, customers, work_root) == 0
    assert _files(silver_path) == after


def test_rewritten_rows_stay_by_date(spark, work_root, capsys):
    table = os.path.join(work_root, "table")
    spark.range(6).selectExpr("id AS customer_id", "id AS order_customer_id", "1.5D AS latitude", "date_add(DATE'2016-01-01', CAST(id / 2 AS INT)) AS order_date"
                              ).write.partitionBy("order_date").parquet(table)
    customers = spark.range(1, 3).withColumnRenamed("id", "customer")
    with mock.patch.object(erasure, "rewrite_partitions") as rewrite:
        assert erasure.erase_customers(spark, table, customers, work_root) == 2
    rows = rewrite.call_args.args[1]
    assert sorted(map(tuple, rows.select("customer_id", "latitude").collect())) == [(0, 1.5), (1, None), (2, None), (3, 1.5)]
    capsys.readouterr()
    rows.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
