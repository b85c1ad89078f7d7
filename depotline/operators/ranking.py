"""Ranking and top-k without funnelling a whole table into one task.

Top-k per group uses ``row_number() <= k``, which Spark plans as a window group
limit: each map task keeps at most k rows per group before the shuffle. Global
top-k uses ``orderBy().limit()``, planned as a per-partition top-k plus a merge
of k rows per partition. Equal-size score groups over a whole table (``ntile``
without a partition) would sort every row in one task; ``with_global_index``
numbers rows of a distributed sort instead.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.sources.tables import fresh_work_root


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order`` (a total order), numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of the whole table under ``order``, numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_global_index(spark: SparkSession, df: DataFrame, order: list[Column], index_col: str = "_index",
                      work_root: str | None = None) -> DataFrame:
    """Add a 0-based position of every row under ``order`` (a total order).

    The table is range-partitioned and sorted by Spark; each row records its
    partition and its offset inside it, and the sorted rows are written once so
    later steps see the same partitioning. Partition sizes (one row per
    partition) are summed into starting offsets and broadcast back.
    """
    root = work_root or fresh_work_root(spark, "global_index")
    path = os.path.join(root, f"sorted-{uuid.uuid4().hex[:12]}")
    (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_start")
    # One row per partition of the sort: bounded by the shuffle partition count.
    joined = stored.join(F.broadcast(starts), "_part")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return joined.withColumn(index_col, F.col("_start") + local).drop("_part", "_mono", "_start")


def equal_groups(index: Column, total: Column, groups: int) -> Column:
    """1-based group of a 0-based position when ``total`` rows form ``groups`` near-equal groups.

    Sizes differ by at most one and the larger groups come first, as ``ntile`` does.
    """
    q = F.floor(total / groups).cast("long")
    r = total - q * groups
    big = r * (q + 1)
    return F.when(index < big, F.floor(index / (q + 1)) + 1).otherwise(
        r + F.floor((index - big) / q) + 1).cast("int")
