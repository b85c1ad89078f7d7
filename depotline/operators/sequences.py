"""Cutting each entity's ordered rows into segments (sessions, runs) at scale.

A segment starts at an entity's first row and wherever a row differs enough
from the row before it (a long gap, a changed value). The obvious plan, a
window over the whole entity, puts a heavy entity (a crawler, a large account)
into one task. Here rows are windowed per (entity, bucket) instead, with the
bucket a day: each row compares with its predecessor inside the bucket, and
the first row of a bucket compares with the last row of the entity's previous
non-empty bucket, found from a small one-row-per-bucket table. Segments are
named by the sort key of their first row and carried across buckets the same
way, so a segment may span any number of days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# is_start(prev, cur) -> boolean Column; prev and cur map value names to Columns.
StartRule = Callable[[dict[str, Column], dict[str, Column]], Column]


def segment_rows(df: DataFrame, entity: list[str], bucket: Column, order: list[str], values: list[str],
                 is_start: StartRule, segment_col: str = "_segment") -> DataFrame:
    """Add ``segment_col``: the struct of ``order`` values of the row starting each row's segment.

    ``order`` must totally order an entity's rows and be ascending with the
    bucket (a later bucket never holds an earlier row). ``values`` are the
    columns ``is_start`` compares; a row with no predecessor always starts.
    """
    key = F.struct(*[F.col(c) for c in order])
    vals = F.struct(*[F.col(c) for c in values])
    rows = df.withColumn("_bucket", bucket).withColumn("_key", key).withColumn("_vals", vals)
    in_bucket = Window.partitionBy(*entity, "_bucket").orderBy("_key")
    prev = F.lag("_vals").over(in_bucket)
    cur_map = {c: F.col(f"_vals.{c}") for c in values}
    prev_map = {c: prev[c] for c in values}
    # Starts among the second and later rows of a bucket need no other bucket.
    inner_start = prev.isNotNull() & is_start(prev_map, cur_map)
    rows = rows.withColumn("_inner_start", inner_start).withColumn(
        "_inner_seg",
        F.last(F.when(F.col("_inner_start"), F.col("_key")), ignorenulls=True).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, 0)))

    # One row per (entity, bucket): first and last rows, and the last inner start.
    buckets = rows.groupBy(*entity, "_bucket").agg(
        F.min_by("_vals", "_key").alias("_first_vals"), F.min("_key").alias("_first_key"),
        F.max_by("_vals", "_key").alias("_last_vals"),
        F.max(F.when(F.col("_inner_start"), F.col("_key"))).alias("_last_inner"))
    across = Window.partitionBy(*entity).orderBy("_bucket")
    prev_last = F.lag("_last_vals").over(across)
    first_start = prev_last.isNull() | is_start({c: prev_last[c] for c in values},
                                                {c: F.col(f"_first_vals.{c}") for c in values})
    buckets = buckets.withColumn("_first_start", first_start).withColumn(
        "_bucket_last_seg", F.coalesce(F.col("_last_inner"), F.when(F.col("_first_start"), F.col("_first_key"))))
    buckets = buckets.withColumn(
        "_carried",
        F.last("_bucket_last_seg", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)))
    info = buckets.select(*entity, "_bucket", "_first_start", "_first_key", "_carried")

    j = rows.join(info, [*entity, "_bucket"])
    seg = F.coalesce(F.col("_inner_seg"), F.when(F.col("_first_start"), F.col("_first_key")), F.col("_carried"))
    return j.withColumn(segment_col, seg).drop(
        "_bucket", "_key", "_vals", "_inner_start", "_inner_seg", "_first_start", "_first_key", "_carried")


def running_totals(df: DataFrame, entity: list[str], bucket: Column, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add a running total for each of ``totals``: new name to ``sum(column)`` or ``max(column)``.

    A total covers the entity's rows up to and including the current one under ``order``, which must be ascending
    with the bucket. Rows are added up within their bucket, and a table of one row per bucket carries the totals
    on, so an entity's rows are spread over as many tasks as it has buckets. Nulls in the entity are one value.
    """
    rows = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*entity, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*entity).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy(*entity, "_bucket").agg(*[F.expr(t).alias(name) for name, t in totals.items()])
    again = {name: f"{t.split('(')[0]}({name})" for name, t in totals.items()}
    carried = whole.select(
        *[F.col(c).alias(f"_of_{c}") for c in [*entity, "_bucket"]],
        *[F.expr(t).over(earlier).alias(f"_carried_{name}") for name, t in again.items()])
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*entity, "_bucket"]]
    joined = rows.withColumns({name: F.expr(t).over(in_bucket) for name, t in totals.items()}).join(carried, same)

    def both(name: str, total: str) -> Column:
        if total.startswith("max"):
            return F.greatest(name, f"_carried_{name}")
        return F.coalesce(F.col(name) + F.col(f"_carried_{name}"), name, f"_carried_{name}")

    return joined.select(*df.columns, *[both(name, t).alias(name) for name, t in totals.items()])
