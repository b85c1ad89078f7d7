"""Merge the small files that repeated appends leave in a table partitioned by order date.

Every append adds a file to each date it has rows for, so a table fed daily soon
holds many files of a few rows, and listing and opening them takes longer than
reading. Only dates with too many files are rewritten; the others keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.operators.joins import broadcast_if_small

PARTITION = "order_date"
TARGET_BYTES = 128 * 1024 * 1024


def _dated(table: DataFrame) -> DataFrame:
    """``table`` with its partition column as a date, also where no folder names one to infer it from."""
    return table.withColumn(PARTITION, F.col(PARTITION).cast("date"))


def date_files(spark: SparkSession, path: str) -> DataFrame:
    """``order_date``, ``files`` and ``bytes`` of the table's data files; file contents are not read."""
    listed = spark.read.format("binaryFile").load(path)
    return (_dated(listed.select(PARTITION, "length")).groupBy(PARTITION)
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def _wanted_files(target_bytes: int) -> Column:
    return F.ceil(F.col("bytes") / F.lit(target_bytes)).cast("long")


def crowded_dates(files: DataFrame, target_bytes: int) -> DataFrame:
    """Dates to rewrite, with the number of files each is to have.

    A date smaller than the target gets one file. A larger one is rewritten only when that at least halves its files.
    """
    small = F.col("bytes") < target_bytes
    crowded = F.when(small, F.col("files") > 1).otherwise(F.col("files") >= 2 * _wanted_files(target_bytes))
    return files.where(crowded).select(PARTITION, F.when(small, 1).otherwise(_wanted_files(target_bytes)).alias("parts"))


def compact_dates(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files of crowded dates in the table at ``path``; the number of dates rewritten.

    The table is read and replaced in one job: Spark removes a date's old files only after all new ones are
    complete. Merged files can come out smaller than their parts together, which may bring a date under the
    target. So dates are looked up again until none is crowded, and a further call rewrites nothing.
    """
    rewritten = 0
    while True:
        dates = crowded_dates(date_files(spark, path), target_bytes).collect()  # one row per calendar day at most
        if not dates:
            return rewritten
        rewritten += len(dates)
        table = _dated(spark.read.parquet(path))
        days = [r[PARTITION] for r in dates if r[PARTITION] is not None]
        chosen = F.col(PARTITION).isin(days)  # a plain filter, so other dates' files are not opened
        if len(days) < len(dates):
            chosen = chosen | F.col(PARTITION).isNull()
        parts = broadcast_if_small(spark.createDataFrame([tuple(r) for r in dates], "_date date, _parts long"))
        rows = table.where(chosen).join(parts, F.col(PARTITION).eqNullSafe(F.col("_date")))
        # Dealt by content, not at random, so a task that runs again gets the same rows.
        part = F.pmod(F.xxhash64(*table.columns), F.col("_parts"))
        (rows.withColumn("_part", part).repartition(PARTITION, "_part").select(*table.columns)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 0)
         .partitionBy(PARTITION).parquet(path))


def compaction_report(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the table at ``path``; per order date its rows and its files before and after."""
    before = date_files(spark, path).collect()  # taken before the table changes; one row per calendar day
    compact_dates(spark, path, target_bytes)
    none = F.lit(0).cast("long")
    counted = [
        spark.createDataFrame([(r[PARTITION], 0, r["files"], 0) for r in before],
                              f"{PARTITION} date, rows long, files_before long, files_after long"),
        date_files(spark, path).select(PARTITION, none, none, "files"),
        _dated(spark.read.parquet(path)).groupBy(PARTITION).agg(F.count(F.lit(1)).alias("rows")).select("*", none, none),
    ]
    return counted[0].union(counted[1]).union(counted[2]).groupBy(PARTITION).agg(
        *[F.sum(c).alias(c) for c in ("rows", "files_before", "files_after")])
