"""Bronze and silver layers of the order-line tables, and the jobs that write them.

bronze = every landed row, unchanged, plus lineage stamps and the parsed order
date, partitioned by order date. silver = bronze without personal columns,
with the parsed shipping date, rows missing a key dropped, and one row per
order line (the latest landed).
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from depotline import schema
from depotline.operators.cleaning import (
    drop_sensitive,
    keep_latest_per_key,
    parse_order_date,
    parse_shipping_date,
    require_not_null,
    stamp_clean,
    stamp_ingest,
    standardize_names,
)
from depotline.plans.oracle_sql import BRONZE_CTE
from depotline.sources.tables import (
    fresh_work_root,
    read_table,
    shared_root,
    staged,
    stored_once,
    table_path,
    write_partitioned,
)


log = logging.getLogger("depotline.layers")


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed order lines of a source folder."""
    return read_table(spark, source_dir, schema.ORDER_LINES)


def bronze_lines(raw: DataFrame, run_ts=None, file_name: str | None = None) -> DataFrame:
    """Landed rows, names unchanged, plus ``ingestion_timestamp``, ``source_file_name`` and ``order_date``.

    The order date text is read from ``order_date_raw``, or from the export's
    own header when the file still carries it. The file name comes from the
    ``landing_file`` column, or is ``file_name`` for input without one.
    """
    export = {v: k for k, v in schema.RAW_HEADER_RENAMES.items()}["order_date_raw"]
    source = "order_date_raw" if "order_date_raw" in raw.columns else export
    return (raw.transform(stamp_ingest, run_ts, "landing_file" if "landing_file" in raw.columns else None, file_name)
            .transform(parse_order_date, f"`{source}`"))


def checked_lines(bronze: DataFrame) -> DataFrame:
    """Bronze rows without personal columns that have every required value; lines may still repeat."""
    return (
        bronze.transform(drop_sensitive)
        .transform(standardize_names)
        .transform(parse_shipping_date)
        .transform(require_not_null)
    )


def silver_lines(bronze: DataFrame, run_ts=None) -> DataFrame:
    """Clean bronze rows into one row per order line."""
    return checked_lines(bronze).transform(keep_latest_per_key).transform(stamp_clean, run_ts)


#: Repeated or changed lines that are named to every executor, about 200 MB. With more of them, all rows are dealt by line.
NAMED_LINES = 4_000_000


def line_hash() -> Column:
    """Hash of a row's order line. Different lines may share one, so it only preselects rows."""
    return F.xxhash64(*schema.LINE_KEY)


def repeated_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Hashes (``_line``) of the order lines that have more than one row in ``lines``, stored. Only hashes are shuffled."""
    counts = lines.groupBy(line_hash().alias("_line")).count()
    return staged(spark, counts.where("count > 1").select("_line"), fresh_work_root(spark, "repeated_lines"))


def once_and_latest(lines: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Rows of lines that came once, and the latest row of each line among ``repeated``.

    Together they are one row per line, as ``keep_latest_per_key`` gives them, but
    only repeated lines are shuffled. With very many of those, the first table has all lines and the second is None.
    """
    if repeated.count() > NAMED_LINES:
        return keep_latest_per_key(lines), None
    named = F.broadcast(repeated)
    again = lines.join(named, line_hash() == F.col("_line"), "left_semi")
    return lines.join(named, line_hash() == F.col("_line"), "left_anti"), keep_latest_per_key(again)


def silver_lines_to_store(spark: SparkSession, bronze: DataFrame, run_ts=None, by_date: bool = False) -> DataFrame:
    """The rows of ``silver_lines`` for jobs that write them: a first job finds repeated lines, so the others need no shuffle.

    ``by_date`` says that ``bronze`` is read from a table stored by order date; the result is then dealt by date as well.
    """
    lines = checked_lines(bronze)
    once, latest = once_and_latest(lines, repeated_lines(spark, lines))
    shuffled = once if latest is None else latest
    if by_date:
        shuffled = shuffled.hint("rebalance", "order_date")
    return (shuffled if latest is None else once.unionByName(shuffled)).transform(stamp_clean, run_ts)


def compute_clean_lines(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Silver rows computed from the landed lines, without writing anything."""
    return silver_lines(bronze_lines(raw_lines(spark, source_dir), run_ts), run_ts)


# Bump when the rules for cleaning or for the marts change, so tables stored under older rules are not reused.
RULES_VERSION = "2"


def _input_version(spark: SparkSession, path: str) -> str:
    """Names the files under ``path`` as they are now: their number and a sum over name, size and modification time."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    each = F.xxhash64("path", "length", "modificationTime")  # contents are not read
    row = files.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(each.cast("decimal(38,0)")), F.lit(0)).alias("sum")).first()
    return f"{RULES_VERSION}-{row['n']}-{int(row['sum']) % (1 << 64):016x}"


def stored_for_input(spark: SparkSession, source_dir: str, name: str, build: Callable[[], DataFrame]) -> str:
    """Path of the table ``name`` derived from the landed lines as they are now; ``build`` makes it on first use.

    A new or changed file gives the input another version, so a stale table is never read.
    """
    version = _input_version(spark, table_path(source_dir, schema.ORDER_LINES))
    return stored_once(spark, os.path.join(shared_root(spark), "depotline", "derived", version, name), build)


def silver_snapshot(spark: SparkSession, source_dir: str) -> str:
    """Path of a stored silver table for the landed lines as they are now, written once.

    Analyses read clean lines; rebuilding silver for each of them would rescan
    and re-deduplicate every landed line.
    """
    return stored_for_input(spark, source_dir, "silver", lambda: silver_lines_to_store(spark, bronze_lines(raw_lines(spark, source_dir))))


def clean_lines(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Silver rows of the landed lines in ``source_dir``.

    With a fixed ``run_ts`` the rows are computed directly, carrying that stamp;
    otherwise they are read from the stored snapshot for the current input.
    """
    if run_ts is not None:
        return compute_clean_lines(spark, source_dir, run_ts)
    like = compute_clean_lines(spark, source_dir)
    return spark.read.schema(like.schema).parquet(silver_snapshot(spark, source_dir)).select(*like.columns)


def write_bronze(bronze: DataFrame, path: str) -> int:
    """Replace the bronze table at ``path``; return the number of rows written."""
    obs = Observation("bronze_rows")
    write_partitioned(bronze.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def read_layer(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written layer table back with the schema it was written from."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def bronze_ingest(spark: SparkSession, source_dir: str, work_root: str | None = None, run_ts=None) -> DataFrame:
    """Land all order lines as the bronze table and return the table as written."""
    root = work_root or fresh_work_root(spark, "bronze_ingest")
    bronze = bronze_lines(raw_lines(spark, source_dir), run_ts)
    path = os.path.join(root, "bronze")
    rows = write_bronze(bronze, path)
    log.info("bronze: %d rows written to %s", rows, path)
    return read_layer(spark, path, bronze)


def quality_counts(bronze: DataFrame, key: list[str] | None = None,
                   required: list[str] | None = None) -> DataFrame:
    """One row: bronze rows kept and dropped by the silver checks, split by cause.

    null_key_rows lack a required column; duplicate_rows are the surplus copies
    of a line key among the rest. Lines are grouped by key first, so the count
    is a distributed aggregate whatever the number of keys.
    """
    key = key or schema.LINE_KEY
    required = required or schema.REQUIRED_COLUMNS
    has_null = F.lit(False)
    for c in required:
        has_null = has_null | F.col(c).isNull()
    per_key = (
        bronze.select(*key, has_null.alias("null_key"))
        .groupBy(*key, "null_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.sum(F.when(F.col("null_key"), F.col("n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~F.col("null_key"), F.col("n") - 1)), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if(~F.col("null_key")).cast("long").alias("rows_after"),
    )
    return counts.withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))


def quality_gate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows the silver checks keep and drop, split by cause."""
    return quality_counts(bronze_lines(raw_lines(spark, source_dir)))


def write_silver(bronze: DataFrame, path: str, run_ts=None, by_date: bool = False) -> dict[str, int]:
    """Clean ``bronze`` into the silver table at ``path``; return the quality counts.

    Rows before, after and dropped are observed while they are read and written instead of
    running extra count jobs. ``by_date`` says that ``bronze`` is read from a table stored by order date: its
    files hold whole days already, and only repeated lines are dealt by date again.
    """
    spark = bronze.sparkSession
    before, after = Observation("silver_before"), Observation("silver_after")
    repeated = repeated_lines(spark, checked_lines(bronze.observe(before, F.count(F.lit(1)).alias("rows"))))
    once, latest = once_and_latest(checked_lines(bronze), repeated)
    dealt = by_date and latest is not None
    if latest is not None:
        once = once.unionByName(latest.hint("rebalance", "order_date") if dealt else latest)
    silver = once.transform(stamp_clean, run_ts).observe(after, F.count(F.lit(1)).alias("rows"))
    write_partitioned(silver, path, dealt=dealt)
    b, a = int(before.get["rows"]), int(after.get["rows"])
    return {"rows_before": b, "rows_after": a, "rows_dropped": b - a}


def silver_transform(spark: SparkSession, source_dir: str, work_root: str | None = None, run_ts=None) -> DataFrame:
    """Clean the landed lines into the silver table and return the table as written."""
    root = work_root or fresh_work_root(spark, "silver_transform")
    bronze = bronze_lines(raw_lines(spark, source_dir), run_ts)
    path = os.path.join(root, "silver")
    report = write_silver(bronze, path, run_ts)
    log.info("silver: %(rows_before)d rows before checks, %(rows_after)d after, %(rows_dropped)d dropped", report)
    return read_layer(spark, path, silver_lines(bronze, run_ts))


def sensitive_column_scrub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row without the personal and junk columns, under standard names."""
    return raw_lines(spark, source_dir).transform(drop_sensitive).transform(standardize_names)


QUALITY_GATE_REPORT_SQL = f"""WITH {BRONZE_CTE},
k AS (SELECT order_id, order_item_id,
        (order_id IS NULL OR customer_id IS NULL OR order_date IS NULL) AS null_key, COUNT(*) AS n
      FROM bronze GROUP BY 1, 2, 3)
SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows_before,
  CAST(COALESCE(SUM(n) FILTER (WHERE null_key), 0) AS BIGINT) AS null_key_rows,
  CAST(COALESCE(SUM(n - 1) FILTER (WHERE NOT null_key), 0) AS BIGINT) AS duplicate_rows,
  COUNT(*) FILTER (WHERE NOT null_key) AS rows_after,
  CAST(COALESCE(SUM(n), 0) - COUNT(*) FILTER (WHERE NOT null_key) AS BIGINT) AS rows_dropped
FROM k"""

SENSITIVE_COLUMN_SCRUB_SQL = (f"SELECT * EXCLUDE ({', '.join(schema.SENSITIVE_COLUMNS)}) "
                              f"FROM {schema.ORDER_LINES}")
