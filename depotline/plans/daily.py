"""Carry what is new through every table: landed files and status changes, without rebuilding any layer.

A lake folder holds

- ``bronze``: every landed row, by order date and the run that brought it,
- ``clean``: the latest version of each line as it landed,
- ``changes``: every status change taken so far,
- ``silver``: the clean lines with their latest change applied,
- ``gold``: the three marts, and ``runs``: up to when each run has taken its input.

A run reads only input newer than the last run's. It merges new lines into the order
dates they touch, and builds silver anew for those dates and for the dates of lines
with new changes. Silver always comes from the clean lines and all changes taken,
so a change also reaches a line or version that lands after it, and it does not
matter where the runs are cut. A run is noted last. One that stops early is simply
repeated, and replaces what it had written.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline import schema
from depotline.plans.incremental import PARTITION, merge_lines, rewrite_partitions, updated_lines
from depotline.plans.layers import bronze_lines, raw_lines, silver_lines, silver_lines_to_store
from depotline.plans.marts import MART_BUILDERS
from depotline.plans.refresh import mart_figures, refresh_marts
from depotline.sources.tables import (
    fresh_work_root,
    read_if_present,
    read_table,
    replace_partitions,
    staged,
    write_partitioned,
)

_RUNS = "upto timestamp"


def _newer(table: DataFrame, at: str, last: dt.datetime | None, upto: dt.datetime) -> DataFrame:
    """Rows of ``table`` after the last run and up to this one; the bounds reach the file scan."""
    rows = table.where(F.col(at) <= F.lit(upto))
    return rows if last is None else rows.where(F.col(at) > F.lit(last))


def take_increment(spark: SparkSession, raw: DataFrame, updates: DataFrame, lake: str, upto: dt.datetime, run_ts=None) -> int:
    """Bring the lake up to date with what landed or changed up to ``upto``; the number of order dates rewritten.

    Without anything new no table is touched.
    """
    bronze, clean, silver, changes, runs = (os.path.join(lake, n) for n in ("bronze", "clean", "silver", "changes", "runs"))
    staging = os.path.join(lake, "staging")
    done = read_if_present(spark, runs, _RUNS)
    last = done.agg(F.max("upto")).first()[0] if done is not None else None
    if last is not None and upto <= last:
        return 0
    new_lines = _newer(raw, "landed_at", last, upto)
    new_changes = _newer(updates, "updated_at", last, upto)
    if new_lines.isEmpty() and new_changes.isEmpty():
        return 0
    run = F.lit(upto.strftime("%Y%m%dT%H%M%S%f"))

    landed = bronze_lines(new_lines, run_ts)
    by_run = landed.withColumn("run", run)
    replace_partitions(by_run, bronze, PARTITION, "run")
    # Read back from bronze, rows lie by order date, so the tables after it need no shuffle of all rows.
    landed = spark.read.schema(by_run.schema).parquet(bronze).where(F.col("run") == run).select(*landed.columns)
    touched = merge_lines(spark, silver_lines_to_store(spark, landed, run_ts, by_date=True), clean, staging, dealt=True)
    replace_partitions(new_changes.withColumn("run", run), changes, "run")

    like = silver_lines(landed, run_ts)
    lines = spark.read.schema(like.schema).parquet(clean).select(*like.columns)
    changed = lines.select(PARTITION, *schema.LINE_KEY).join(new_changes.select(*schema.LINE_KEY), schema.LINE_KEY, "left_semi")
    touched = staged(spark, touched.select(PARTITION).union(changed.select(PARTITION)).distinct(), staging)
    days = touched.count()
    if days:
        taken = spark.read.schema(updates.schema).parquet(changes).select(*updates.columns)
        if read_if_present(spark, silver) is None:
            write_partitioned(updated_lines(spark, lines, taken, staging), silver, dealt=True)
        else:
            lines = lines.join(F.broadcast(touched), PARTITION, "left_semi").select(*like.columns)
            rewrite_partitions(spark, updated_lines(spark, lines, taken, staging), silver, staging, touched, dealt=True)
        refresh_marts(spark, silver, os.path.join(lake, "gold"))
    spark.createDataFrame([(upto,)], _RUNS).write.mode("append").parquet(runs)
    return days


def daily_increment(spark: SparkSession, source_dir: str, work_root: str | None = None, runs: int = 2, run_ts=None) -> DataFrame:
    """Take all landed lines and status changes in ``runs`` successive runs; the marts' figures after the last."""
    lake = work_root or fresh_work_root(spark, "daily_increment")
    raw, updates = raw_lines(spark, source_dir), read_table(spark, source_dir, schema.STATUS_UPDATES)
    times = raw.select(F.col("landed_at").alias("at")).union(updates.select("updated_at")).agg(F.min("at"), F.max("at")).first()
    if times[0] is not None:
        for k in range(1, runs + 1):
            take_increment(spark, raw, updates, lake, times[0] + (times[1] - times[0]) * k / runs, run_ts)
    return mart_figures(spark, {name: os.path.join(lake, "gold", name) for name in MART_BUILDERS})
