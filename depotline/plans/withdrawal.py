"""Take landed files back out of bronze, silver and the marts, as if they had never arrived.

Files whose number of rows contradicts the landing manifest were cut off or sent
twice over, so none of their rows can be trusted. A line that another file also
carries returns to its latest remaining version; a line that only withdrawn
files carry disappears. Only the order dates that held such rows are rewritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline import schema
from depotline.operators.joins import broadcast_if_small
from depotline.plans.audits import landing_manifest_reconcile_of
from depotline.plans.incremental import PARTITION, rewrite_partitions
from depotline.plans.layers import NAMED_LINES, line_hash, raw_lines, silver_lines
from depotline.plans.marts import MART_BUILDERS
from depotline.plans.refresh import full_refresh, mart_figures, refresh_marts
from depotline.sources.tables import fresh_work_root, read_table, staged


def miscounted_files(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_name`` of registered files that arrived with another number of rows than declared."""
    return landing_manifest_reconcile_of(manifest, lines).where("status = 'count_mismatch'").select("file_name")


def _of_dates(table: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of the given order dates; rows without a date are one of them."""
    wanted = broadcast_if_small(dates.select(F.col(PARTITION).alias("_date")))
    return table.join(wanted, F.col(PARTITION).eqNullSafe(F.col("_date")), "left_semi")


def withdraw_files(spark: SparkSession, lake: str, files: DataFrame, run_ts=None) -> int:
    """Remove the rows of ``files`` (``file_name``) from the tables under ``lake``; the number of files that had any.

    ``lake`` holds ``bronze``, ``silver`` and ``gold`` as a full refresh writes them. Withdrawn files are added to
    its table ``withdrawn_files`` with their row counts. Bronze changes last: a run that stops early is
    repeated and finds the same rows. It may then list a file twice.
    """
    bronze_path, silver_path, staging = (os.path.join(lake, n) for n in ("bronze", "silver", "staging"))
    # Without any dated row, the folders do not tell the partition column's type.
    bronze, silver = (spark.read.parquet(p).withColumn(PARTITION, F.col(PARTITION).cast("date")) for p in (bronze_path, silver_path))
    named = broadcast_if_small(files.select(F.col("file_name").alias("_file")).distinct())
    withdrawn = F.col("source_file_name") == F.col("_file")

    found = staged(spark, bronze.join(named, withdrawn, "left_semi").groupBy(F.col("source_file_name").alias("file_name"))
                   .agg(F.count(F.lit(1)).alias("rows")), staging)
    count = found.count()
    if not count:
        return 0

    gone = staged(spark, silver.join(named, withdrawn, "left_semi").select(PARTITION, *schema.LINE_KEY), staging)
    lines = gone.select(*[F.col(c).alias(f"_{c}") for c in schema.LINE_KEY])
    same_line = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in schema.LINE_KEY]
    rest = bronze.join(named, withdrawn, "left_anti")
    # By their hashes first, so that no other row of bronze is shuffled.
    hashes = broadcast_if_small(gone.select(line_hash().alias("_line")), NAMED_LINES)
    others = rest.join(hashes, line_hash() == F.col("_line"), "left_semi").join(lines, same_line, "left_semi")
    restored = staged(spark, silver_lines(others, run_ts).select(*silver.columns), staging)
    touched = staged(spark, gone.select(PARTITION).union(restored.select(PARTITION)).distinct(), staging)
    kept = _of_dates(silver, touched).join(named, withdrawn, "left_anti")
    # Both tables are read by date and keep their rows there; only restored lines are dealt by date again.
    rewrite_partitions(spark, kept.unionByName(restored.hint("rebalance", PARTITION)), silver_path, staging, touched, dealt=True)
    refresh_marts(spark, silver_path, os.path.join(lake, "gold"))

    found.withColumn("withdrawn_at", F.current_timestamp()).write.mode("append").parquet(os.path.join(lake, "withdrawn_files"))
    touched = staged(spark, bronze.join(named, withdrawn, "left_semi").select(PARTITION).distinct(), staging)
    rewrite_partitions(spark, _of_dates(rest, touched), bronze_path, staging, touched, dealt=True)
    return count


def faulty_file_withdrawal(spark: SparkSession, source_dir: str, work_root: str | None = None, run_ts=None) -> DataFrame:
    """Build all tables, withdraw the miscounted files from them, and return the marts' figures afterwards."""
    lake = work_root or fresh_work_root(spark, "faulty_file_withdrawal")
    full_refresh(spark, source_dir, lake, run_ts)
    manifest = read_table(spark, source_dir, schema.LANDING_FILES)
    withdraw_files(spark, lake, miscounted_files(manifest, raw_lines(spark, source_dir)), run_ts)
    return mart_figures(spark, {name: os.path.join(lake, "gold", name) for name in MART_BUILDERS})
