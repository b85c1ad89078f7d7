"""Table-to-table refresh jobs: silver to marts, and landed lines to every table.

Each stage reads the previous stage's written table, so lineage is cut at every
layer and a failed stage stops the run before anything downstream is written.
Every write replaces the whole table, including partitions absent from the new
input, so a rerun on smaller input leaves nothing stale.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotline.plans.layers import bronze_lines, raw_lines, silver_snapshot, write_bronze, write_silver
from depotline.plans.marts import MART_BUILDERS, write_mart
from depotline.sources.landed_csv import read_export_csv
from depotline.sources.tables import fresh_work_root


def _row_counts(spark: SparkSession, tables: dict[str, str], name_col: str) -> DataFrame:
    """One row per written table with its row count, counted by Spark from the files."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(name).alias(name_col), "rows_written")
        for name, path in tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def refresh_marts(spark: SparkSession, silver_path: str, root: str) -> dict[str, str]:
    """Rebuild every mart from the silver table at ``silver_path``; return their paths."""
    silver = spark.read.parquet(silver_path)
    written = {}
    for name, build in MART_BUILDERS.items():
        path = os.path.join(root, name)
        write_mart(build(silver), path)
        written[name] = path
    return written


def gold_refresh(spark: SparkSession, source_dir: str, work_root: str | None = None,
                 silver_path: str | None = None) -> DataFrame:
    """Rebuild the three marts from a stored silver table and report rows per mart.

    ``silver_path`` names the silver table; by default it is the stored silver
    snapshot of the landed lines in ``source_dir``.
    """
    root = work_root or fresh_work_root(spark, "gold_refresh")
    marts = refresh_marts(spark, silver_path or silver_snapshot(spark, source_dir), os.path.join(root, "gold"))
    return _row_counts(spark, marts, "mart")


def refresh_from_export(spark: SparkSession, export: str, work_root: str | None = None, run_ts=None,
                        encoding: str = "UTF-8", columns: StructType | None = None) -> dict[str, str]:
    """Bronze, silver and marts from CSV files under the original export's headers; the paths of the marts written.

    ``export`` is a file, a folder or a pattern. The export has no landing time, so of clean rows
    with one key any one stays. A rerun into the same ``work_root`` replaces all earlier content.
    ``columns`` declares the file's columns and types; without it they are inferred in an extra pass.
    """
    root = work_root or fresh_work_root(spark, "refresh_from_export")
    bronze_path, silver_path = os.path.join(root, "bronze"), os.path.join(root, "silver")
    write_bronze(bronze_lines(read_export_csv(spark, export, encoding, columns), run_ts), bronze_path)
    write_silver(spark.read.parquet(bronze_path), silver_path, run_ts, by_date=True)
    return refresh_marts(spark, silver_path, os.path.join(root, "gold"))


def mart_figures(spark: SparkSession, marts: dict[str, str]) -> DataFrame:
    """Every figure of the stored ``marts`` (name to path) as a row: mart, group_1, group_2, measure and value.

    The two groups are the mart's first two columns. Marts of different columns can so be compared as one table.
    """
    parts = []
    for name, path in marts.items():
        mart = spark.read.parquet(path)
        first, second, *measures = mart.columns
        figures = mart.select(F.col(first).alias("group_1"), F.col(second).alias("group_2"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])).alias("figure"))
        parts.append(figures.select(F.lit(name).alias("mart"), "group_1", "group_2", "figure.measure", "figure.value"))
    return reduce(DataFrame.unionAll, parts)


def full_refresh(spark: SparkSession, source_dir: str, work_root: str | None = None, run_ts=None) -> DataFrame:
    """Rebuild bronze, silver and the marts from all landed lines; report rows per table."""
    root = work_root or fresh_work_root(spark, "full_refresh")
    bronze_path = os.path.join(root, "bronze")
    silver_path = os.path.join(root, "silver")
    write_bronze(bronze_lines(raw_lines(spark, source_dir), run_ts), bronze_path)
    write_silver(spark.read.parquet(bronze_path), silver_path, run_ts, by_date=True)
    marts = refresh_marts(spark, silver_path, os.path.join(root, "gold"))
    tables = {"bronze": bronze_path, "silver": silver_path, **marts}
    return _row_counts(spark, tables, "table_name")
