"""Merging small files: rows stay, crowded dates shrink, all other files are left alone."""

from __future__ import annotations

import datetime as dt
import os
from glob import glob

from pyspark.sql import functions as F

from depotline.plans import compaction
from tests.conftest import assert_same_rows, rows_of

DAY = dt.date(2020, 1, 1)


def _files(path: str) -> dict[str, int]:
    return {p: os.stat(p).st_mtime_ns for p in glob(f"{path}/order_date=*/part-*.parquet")}


def _append(spark, path: str, days: list[int | None], rows: int = 3) -> None:
    dates = spark.createDataFrame([(None if d is None else DAY + dt.timedelta(d),) for d in days], "order_date date")
    # The second half of the rows repeats the first.
    lines = dates.crossJoin(spark.range(2 * rows).select((F.col("id") % rows).alias("id"), F.sha2((F.col("id") % rows).cast("string"), 256).alias("text")))
    lines.coalesce(1).write.mode("append").partitionBy("order_date").parquet(path)


def test_small_dates_get_one_file_and_single_files_stay(spark, work_root):
    path = os.path.join(work_root, "t")
    for days in ([0, 1, None], [0, None], [0, 2]):
        _append(spark, path, days)
    before, rows = _files(path), rows_of(spark.read.parquet(path).collect())
    report = {r["order_date"]: tuple(r)[1:] for r in compaction.compaction_report(spark, path).collect()}
    day = [DAY + dt.timedelta(d) for d in range(3)]
    assert report == {day[0]: (18, 3, 1), day[1]: (6, 1, 1), day[2]: (6, 1, 1), None: (12, 2, 1)}
    after = _files(path)
    assert len(after) == 4 and len(after.items() & before.items()) == 2
    assert_same_rows(rows_of(spark.read.parquet(path).collect()), rows)
    assert compaction.compact_dates(spark, path) == 0
    assert _files(path) == after


def test_large_dates_never_get_more_files(spark, work_root):
    path = os.path.join(work_root, "t")
    for _ in range(8):
        _append(spark, path, [0], 300)
    _append(spark, path, [1], 300)
    before, rows = _files(path), rows_of(spark.read.parquet(path).collect())
    target = sum(os.path.getsize(p) for p in before if f"order_date={DAY}" in p) // 3
    report = {r["order_date"]: tuple(r)[2:] for r in compaction.compaction_report(spark, path, target).collect()}
    assert report[DAY][0] == 8 and 1 <= report[DAY][1] <= 4
    assert_same_rows(rows_of(spark.read.parquet(path).collect()), rows)
    assert compaction.compact_dates(spark, path, target) == 0


def test_a_table_without_dates(spark, work_root):
    path = os.path.join(work_root, "t")
    _append(spark, path, [None])
    _append(spark, path, [None])
    assert [tuple(r) for r in compaction.compaction_report(spark, path).collect()] == [(None, 12, 2, 1)]
