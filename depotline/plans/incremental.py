"""Jobs that change part of the silver table instead of rebuilding it.

silver_incremental merges newly landed files into silver, remembering which
files it has processed. order_status_upsert applies the status change feed.
silver_partition_backfill rebuilds a range of order dates. Each one rewrites
only the order_date partitions it touches (dynamic partition overwrite), and
stages the rewritten rows as a table first so the write never reads the
partitions it is replacing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline import schema
from depotline.functions.dates import parse_local_date
from depotline.operators.cleaning import latest_first
from depotline.operators.joins import broadcast_if_small
from depotline.plans.audits import compact_status_feed
from depotline.plans.layers import (
    NAMED_LINES,
    bronze_lines,
    line_hash,
    raw_lines,
    silver_lines,
    silver_lines_to_store,
    write_silver,
)
from depotline.sources.tables import (
    fresh_work_root,
    read_if_present,
    read_table,
    replace_partitions,
    staged,
    write_partitioned,
)

PARTITION = "order_date"


def _try_read(spark: SparkSession, path: str, schema_like=None) -> DataFrame | None:
    return read_if_present(spark, path, schema_like)


# Spark's folder name for rows without a value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _empty_partitions(spark: SparkSession, path: str, days: set[dt.date | None], row_schema) -> None:
    """Overwrite each listed day's partition with no rows, leaving it empty; None is the rows without a date."""
    body = [f for f in row_schema.fields if f.name != PARTITION]
    empty = spark.createDataFrame([], schema=type(row_schema)(body))
    for day in days:
        empty.write.mode("overwrite").parquet(os.path.join(path, f"{PARTITION}={day.isoformat() if day else _NO_VALUE}"))


#: Files that a date may be spread over before its rows are shuffled into fewer.
FILES_PER_DATE = 16


def rewrite_partitions(spark: SparkSession, rows: DataFrame, table_path: str, staging_root: str,
                        touched: DataFrame, dealt: bool = False) -> None:
    """Stage ``rows``, then replace exactly the ``touched`` partitions of the table with them.

    Rows that are ``dealt`` by date already, as they are when read from a table stored by date, are not shuffled,
    unless a date has come to be spread over more than ``FILES_PER_DATE`` files.

    A touched day with no rows left is emptied. The day lists hold one value per
    order date touched, so they are small whatever the table size; they are
    taken before the table changes, since ``touched`` may read it.
    """
    touched_days = {r[PARTITION] for r in touched.select(PARTITION).distinct().collect()}
    if not touched_days:
        return
    # By date as well, so that a task that writes dealt rows has few dates to sort.
    fresh = staged(spark, rows, staging_root, *[PARTITION] if dealt else [])
    files = dict(fresh.select(PARTITION, "_metadata.file_path").distinct().groupBy(PARTITION).count().collect())
    replace_partitions(fresh, table_path, PARTITION, dealt=dealt and max(files.values(), default=0) <= FILES_PER_DATE)
    _empty_partitions(spark, table_path, touched_days - files.keys(), rows.schema)


# ---------------------------------------------------------------- incremental merge

def merge_lines(spark: SparkSession, lines: DataFrame, silver_path: str, root: str, dealt: bool = False) -> DataFrame:
    """Merge clean ``lines``, one row per line, into the table at ``silver_path``; the order dates rewritten.

    A new row replaces the stored row of its line when its landed_at is later or equal. Only lines that are both stored
    and new are shuffled, unless there are very many. ``lines`` that are ``dealt`` by date already are not dealt again.
    """
    lines = lines if dealt else lines.hint("rebalance", PARTITION)
    stored = _try_read(spark, silver_path, lines.schema)
    if stored is None:
        write_partitioned(lines, silver_path, PARTITION, dealt=True)
        return spark.read.schema(lines.schema).parquet(silver_path).select(PARTITION).distinct()
    new = staged(spark, lines, root, PARTITION)
    stored = stored.select(*new.columns)
    hashes = new.select(line_hash().alias("_line"))
    again = staged(spark, stored.select(PARTITION, line_hash().alias("_line")).join(hashes, "_line", "left_semi"), root)
    touched = staged(spark, again.select(PARTITION).union(new.select(PARTITION)).distinct(), root)
    kept = stored.join(F.broadcast(touched), PARTITION, "left_semi")
    both = kept.withColumn("_newer", F.lit(0)).unionByName(new.withColumn("_newer", F.lit(1)))
    order = [F.col("landed_at").desc_nulls_last(), F.col("_newer").desc()] + latest_first(new)[1:]
    w = Window.partitionBy(*schema.LINE_KEY).orderBy(*order)

    def latest(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank").hint("rebalance", PARTITION)

    if again.count() > NAMED_LINES:
        merged = latest(both)
    else:
        named, same_line = F.broadcast(again.select("_line")), line_hash() == F.col("_line")
        merged = both.join(named, same_line, "left_anti").unionByName(latest(both.join(named, same_line, "left_semi")))
    rewrite_partitions(spark, merged.drop("_newer"), silver_path, root, touched, dealt=True)
    return touched


def merge_landed_files(spark: SparkSession, raw: DataFrame, silver_path: str, log_path: str,
                       upto: dt.datetime | None = None, run_ts=None) -> int:
    """Clean files landed up to ``upto`` and not yet processed, and merge them into silver.

    A new row replaces the stored row of its line when its landed_at is later or
    equal. Returns the number of files processed; with none, nothing is written
    to silver or its log.
    """
    root = os.path.dirname(log_path)
    files = raw if upto is None else raw.where(F.col("landed_at") <= F.lit(upto))
    files = files.select("landing_file").distinct()
    done = _try_read(spark, log_path)
    if done is not None:
        files = files.join(done, "landing_file", "left_anti")
    files = staged(spark, files, root)
    count = files.count()
    if not count:
        return 0
    new_raw = raw.join(files, "landing_file", "left_semi").select(*raw.columns)
    merge_lines(spark, silver_lines_to_store(spark, bronze_lines(new_raw, run_ts), run_ts), silver_path, root)
    files.withColumn("processed_at", F.current_timestamp()).write.mode("append").parquet(log_path)
    return count


def silver_incremental(spark: SparkSession, source_dir: str, work_root: str | None = None,
                       runs: int = 2, run_ts=None) -> DataFrame:
    """Build silver from the landed lines in several incremental runs, then rerun once with nothing new.

    Run cut-offs split the landing period into ``runs`` parts; each run merges
    only files not yet processed. Returns the silver table as stored.
    """
    root = work_root or fresh_work_root(spark, "silver_incremental")
    raw = raw_lines(spark, source_dir)
    silver_path, log_path = os.path.join(root, "silver"), os.path.join(root, "processed_files")
    bounds = raw.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if bounds["lo"] is not None:
        lo, hi = bounds["lo"], bounds["hi"]
        for i in range(1, runs):
            merge_landed_files(spark, raw, silver_path, log_path, lo + (hi - lo) * i / runs, run_ts)
        merge_landed_files(spark, raw, silver_path, log_path, None, run_ts)
        # A rerun with nothing new lands no files and writes nothing.
        merge_landed_files(spark, raw, silver_path, log_path, None, run_ts)
    like = silver_lines(bronze_lines(raw, run_ts), run_ts)
    stored = _try_read(spark, silver_path, like.schema)
    return stored.select(*like.columns) if stored is not None else like.limit(0)


# ---------------------------------------------------------------- status upsert

def apply_status_updates(silver: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver rows with their latest status change applied, and changes whose line is absent.

    Lines without a change keep the ``last_update_id`` they have, if any.
    """
    known = F.col("last_update_id") if "last_update_id" in silver.columns else F.lit(None).cast("long")
    latest = compact_status_feed(updates).where(
        F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
    u = latest.select(*[F.col(c).alias(f"u_{c}") for c in latest.columns])
    cond = (silver["order_id"] == u["u_order_id"]) & (silver["order_item_id"] == u["u_order_item_id"])
    j = silver.join(u, cond, "left")
    hit = F.col("u_update_id").isNotNull()
    replaced = {
        "order_status": F.when(hit, F.col("u_order_status")).otherwise(F.col("order_status")),
        "delivery_status": F.when(hit, F.col("u_delivery_status")).otherwise(F.col("delivery_status")),
        "shipping_date_raw": F.when(hit, F.col("u_shipping_date_raw")).otherwise(F.col("shipping_date_raw")),
        "shipping_date": F.when(hit, parse_local_date(F.col("u_shipping_date_raw"))).otherwise(
            F.col("shipping_date")),
        "days_shipping_real": F.coalesce(F.when(hit, F.col("u_days_shipping_real")), F.col("days_shipping_real")),
        "last_update_id": F.coalesce(F.col("u_update_id"), known),
    }
    out = j.select(*[replaced.get(c, F.col(c)).alias(c) for c in silver.columns if c != "last_update_id"],
                   replaced["last_update_id"].alias("last_update_id"))
    absent = latest.join(silver.select("order_id", "order_item_id"), ["order_id", "order_item_id"], "left_anti")
    return out, absent


def updated_lines(spark: SparkSession, lines: DataFrame, updates: DataFrame, staging_root: str) -> DataFrame:
    """The silver rows of ``apply_status_updates``, dealt by date if ``lines`` are.

    Only lines with a change are shuffled, and dealt by date again; the others stay where they are. With very many changes all rows are.
    """
    named = staged(spark, updates.select(line_hash().alias("_line")).distinct(), staging_root)
    if named.count() > NAMED_LINES:
        return apply_status_updates(lines, updates)[0].hint("rebalance", PARTITION)
    same_line = line_hash() == F.col("_line")
    changed, _ = apply_status_updates(lines.join(F.broadcast(named), same_line, "left_semi"), updates)
    rest = lines.join(F.broadcast(named), same_line, "left_anti")
    if "last_update_id" not in lines.columns:
        rest = rest.withColumn("last_update_id", F.lit(None).cast("long"))
    return rest.unionByName(changed.hint("rebalance", PARTITION))


def upsert_status_updates(spark: SparkSession, silver_path: str, updates: DataFrame, root: str,
                          silver_like: DataFrame) -> None:
    """Merge the change feed into the stored silver table, rewriting only partitions with changed lines.

    Applied changes are kept in a table of their own. A line takes the latest of
    those and the feed's, so an older change that comes in a later feed does not
    undo a newer one, and a feed that is run again changes nothing.
    """
    schema_with_id = silver_like.withColumn("last_update_id", F.lit(None).cast("long")).schema
    stored = spark.read.schema(schema_with_id).parquet(silver_path).select(*schema_with_id.fieldNames())
    applied_path = os.path.join(root, "applied_updates")
    applied = _try_read(spark, applied_path, updates.schema)
    if applied is not None:
        updates = updates.unionByName(applied.join(updates.select(*schema.LINE_KEY), schema.LINE_KEY, "left_semi"))
    latest = staged(spark, compact_status_feed(updates).select(*updates.columns), root)
    _, absent = apply_status_updates(stored, latest)
    news = stored.select(PARTITION, *schema.LINE_KEY, F.col("last_update_id").alias("_known")).join(
        latest, schema.LINE_KEY).where(~F.col("update_id").eqNullSafe(F.col("_known")))
    touched = staged(spark, news.select(PARTITION).distinct(), root)
    lines = stored.join(F.broadcast(touched), PARTITION, "left_semi").select(*stored.columns)
    rows = updated_lines(spark, lines, latest, root)
    # Both are read off the stored table, so they are written before it changes.
    absent.write.mode("overwrite").parquet(os.path.join(root, "unmatched_updates"))
    news.select(*updates.columns).write.mode("append").parquet(applied_path)
    rewrite_partitions(spark, rows, silver_path, root, touched, dealt=True)


def order_status_upsert(spark: SparkSession, source_dir: str, work_root: str | None = None,
                        run_ts=None) -> DataFrame:
    """Write silver, apply the status change feed to it in place, and return the merged table."""
    root = work_root or fresh_work_root(spark, "order_status_upsert")
    silver_path = os.path.join(root, "silver")
    bronze = bronze_lines(raw_lines(spark, source_dir), run_ts)
    write_silver(bronze, silver_path, run_ts)
    like = silver_lines(bronze, run_ts)
    upsert_status_updates(spark, silver_path, read_table(spark, source_dir, schema.STATUS_UPDATES), root, like)
    cols = like.columns + ["last_update_id"]
    full = like.withColumn("last_update_id", F.lit(None).cast("long"))
    return spark.read.schema(full.schema).parquet(silver_path).select(*cols)


# ---------------------------------------------------------------- backfill

DEFAULT_BACKFILL = (dt.date(2017, 1, 1), dt.date(2017, 3, 31))


def backfill_silver(spark: SparkSession, raw: DataFrame, silver_path: str, start: dt.date, end: dt.date,
                    staging_root: str, run_ts=None) -> DataFrame:
    """Replace the silver partitions of days in [start, end] with freshly cleaned rows.

    Only lines with some landed version in the range are cleaned again; all their
    versions are compared, as the latest may name a day outside it. Lines with versions on both sides
    are found by their hashes first, so no other row outside the range is shuffled.
    """
    bronze = bronze_lines(raw, run_ts)
    in_range = F.coalesce(F.col(PARTITION).between(start, end), F.lit(False))
    sides = bronze.groupBy(line_hash().alias("_line")).agg(F.bool_or(in_range).alias("inside"), F.bool_and(in_range).alias("only"))
    moved = staged(spark, sides.where("inside and not only").select("_line"), staging_root)
    outside = bronze.where(~in_range).join(broadcast_if_small(moved, NAMED_LINES), line_hash() == F.col("_line"), "left_semi")
    rows = silver_lines(bronze.where(in_range).unionByName(outside), run_ts).where(in_range)
    stored = _try_read(spark, silver_path, rows.schema)
    touched = rows.select(PARTITION).distinct()
    if stored is not None:
        touched = touched.union(stored.where(F.col(PARTITION).between(start, end)).select(PARTITION)).distinct()
    rewrite_partitions(spark, rows, silver_path, staging_root, touched)
    return rows


def silver_partition_backfill(spark: SparkSession, source_dir: str, work_root: str | None = None,
                              start: dt.date = DEFAULT_BACKFILL[0], end: dt.date = DEFAULT_BACKFILL[1],
                              run_ts=None) -> DataFrame:
    """Write silver, then rebuild the days in [start, end]; return the stored rows of those days."""
    root = work_root or fresh_work_root(spark, "silver_partition_backfill")
    silver_path = os.path.join(root, "silver")
    raw = raw_lines(spark, source_dir)
    write_silver(bronze_lines(raw, run_ts), silver_path, run_ts)
    rows = backfill_silver(spark, raw, silver_path, start, end, root, run_ts)
    stored = spark.read.schema(rows.schema).parquet(silver_path).select(*rows.columns)
    return stored.where(F.col(PARTITION).between(start, end))
