"""Tables stored per version of the landed lines: written once, complete, and never stale."""

from __future__ import annotations

import os

from depotline import schema
from depotline.plans import layers, reports
from depotline.sources.tables import stored_once, table_path
from tests.conftest import data_dir


def test_half_written_table_is_not_read(spark, work_root):
    builds = []

    def build():
        builds.append(1)
        return spark.range(5)

    folder = os.path.join(work_root, "numbers")
    spark.range(3).write.parquet(os.path.join(folder, "0-broken-off"))
    os.remove(os.path.join(folder, "0-broken-off", "_SUCCESS"))
    first = stored_once(spark, folder, build)
    assert stored_once(spark, folder, build).endswith(first) and len(builds) == 1
    assert spark.read.parquet(first).count() == 5


def test_new_file_gives_new_rows(spark, work_root):
    lines = layers.raw_lines(spark, data_dir("odd"))
    path = table_path(work_root, schema.ORDER_LINES)
    first, rest = lines.where("order_id % 2 = 0"), lines.where("order_id % 2 = 1")
    first.write.parquet(path)
    before = layers.clean_lines(spark, work_root).count()
    assert layers.silver_snapshot(spark, work_root) == layers.silver_snapshot(spark, work_root)
    rest.write.mode("append").parquet(path)
    after = layers.clean_lines(spark, work_root).count()
    assert 0 < before < after == layers.silver_lines(layers.bronze_lines(lines)).count()


def test_reports_read_stored_marts_only(spark):
    reports.delivery_summary(spark, data_dir("odd"))
    for report in (reports.delivery_report, reports.delivery_summary, reports.overview_kpis):
        files = report(spark, data_dir("odd")).inputFiles()
        assert files and all("/delivery_performance/" in f for f in files)
