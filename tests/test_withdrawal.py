"""Withdrawn files leave the tables as if they had never landed."""

from __future__ import annotations

import os
from glob import glob
from unittest import mock

from pyspark.sql import functions as F

from depotline import schema
from depotline.plans import layers, marts, refresh, withdrawal
from depotline.sources.tables import read_table, table_path
from tests.conftest import assert_same_rows, data_dir, rows_of

RUN_TS = "2026-01-01 00:00:00"


def _tables(spark, lake: str) -> list[list[tuple]]:
    return [rows_of(spark.read.parquet(os.path.join(lake, name)).collect()) for name in ("bronze", "silver")]


def test_tables_equal_those_without_the_files(spark, work_root):
    source = os.path.join(work_root, "source")
    # A third of the lines keeps the number of dates small; nulls and repeated rows stay among them.
    raw = layers.raw_lines(spark, data_dir("odd")).where("order_date_raw is null or order_date_raw like '%/2016 %'")
    raw.write.parquet(table_path(source, schema.ORDER_LINES))
    raw = layers.raw_lines(spark, source)
    files = raw.groupBy(F.col("landing_file").alias("file_name")).agg(F.count(F.lit(1)).alias("declared_rows"))
    names = [r[0] for r in files.orderBy("file_name").collect()]
    faulty = names[::5]
    # Every fifth file declares one row more than it brought.
    manifest = files.withColumn("declared_rows", F.col("declared_rows") + F.col("file_name").isin(faulty).cast("int"))
    manifest.write.parquet(table_path(source, schema.LANDING_FILES))

    lake = os.path.join(work_root, "lake")
    got = rows_of(withdrawal.faulty_file_withdrawal(spark, source, lake, RUN_TS).collect())
    rest = layers.bronze_lines(raw.where(~F.col("landing_file").isin(faulty)), RUN_TS)
    silver = layers.silver_lines(rest, RUN_TS)
    bronze_rows, silver_rows = _tables(spark, lake)
    assert_same_rows(bronze_rows, rows_of(rest.collect()))
    assert_same_rows(silver_rows, rows_of(silver.select(*spark.read.parquet(os.path.join(lake, "silver")).columns).collect()))
    figures = {r[:4]: r[4] for r in got}
    for name, build in marts.MART_BUILDERS.items():
        for row in build(silver).collect():
            assert figures[name, row[0], row[1], "total_orders"] == row["total_orders"]
    listed = dict(spark.read.parquet(os.path.join(lake, "withdrawn_files")).select("file_name", "rows").collect())
    assert listed == {r["landing_file"]: r["count"] for r in raw.groupBy("landing_file").count().collect() if r["landing_file"] in faulty}

    before = {p: os.stat(p).st_mtime_ns for p in glob(f"{lake}/*/**/part-*", recursive=True)}
    again = withdrawal.miscounted_files(read_table(spark, source, schema.LANDING_FILES), raw)
    assert withdrawal.withdraw_files(spark, lake, again, RUN_TS) == 0
    after = {p: os.stat(p).st_mtime_ns for p in glob(f"{lake}/*/**/part-*", recursive=True)}
    assert before.items() <= after.items()
    assert all("/staging/" in p for p in after.keys() - before.keys())


def test_rows_without_a_date_can_all_go(spark, work_root):
    raw = layers.raw_lines(spark, data_dir("odd")).where("order_date_raw is null or order_date_raw like '1/%/2016 %'")
    undated = raw.withColumn("landing_file", F.when(F.col("order_date_raw").isNull(), "undated.csv").otherwise("dated.csv"))
    undated.write.parquet(table_path(work_root, schema.ORDER_LINES))
    lake = os.path.join(work_root, "lake")
    refresh.full_refresh(spark, work_root, lake, RUN_TS)
    assert spark.read.parquet(f"{lake}/bronze").where("order_date is null").count() > 0
    assert withdrawal.withdraw_files(spark, lake, spark.createDataFrame([("undated.csv",)], "file_name string"), RUN_TS) == 1
    assert spark.read.parquet(f"{lake}/bronze").where("source_file_name = 'undated.csv'").count() == 0


def test_rows_that_stay_are_not_shuffled(spark, work_root, capsys):
    raw = layers.raw_lines(spark, data_dir("odd")).where("order_date_raw like '1/_/2016 %'")
    raw.write.parquet(table_path(work_root, schema.ORDER_LINES))
    lake = os.path.join(work_root, "lake")
    refresh.full_refresh(spark, work_root, lake, RUN_TS)
    files = raw.selectExpr("min(landing_file) AS file_name")
    with mock.patch.object(withdrawal, "rewrite_partitions") as rewrite:
        assert withdrawal.withdraw_files(spark, lake, files, RUN_TS) == 1
    assert [call.kwargs for call in rewrite.call_args_list] == [{"dealt": True}] * 2
    capsys.readouterr()
    rewrite.call_args.args[1].explain()
    assert "hashpartitioning(order" not in capsys.readouterr().out
