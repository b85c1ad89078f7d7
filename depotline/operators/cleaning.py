"""Steps that turn landed order lines into bronze and then silver rows.

Each step is a plain ``DataFrame -> DataFrame`` function, chained with
``DataFrame.transform``; Catalyst collapses the projections into one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.dates import parse_local_date
from depotline.schema import (
    LINE_KEY,
    RAW_HEADER_RENAMES,
    REQUIRED_COLUMNS,
    SENSITIVE_COLUMNS,
    SENSITIVE_EXPORT_HEADERS,
)


def _stamp(run_ts: datetime | str | None) -> Column:
    """A fixed run timestamp if given, else the query's current time."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def stamp_ingest(df: DataFrame, run_ts=None, file_column: str | None = "landing_file",
                 file_name: str | None = None) -> DataFrame:
    """Add ``ingestion_timestamp`` and ``source_file_name``.

    The file name comes from ``file_column`` (the file that carried each row),
    or is the constant ``file_name``; with neither, it is the name of the file
    the row was read from.
    """
    source = F.col(file_column) if file_column and file_name is None else F.lit(file_name)
    if file_column is None and file_name is None:
        source = F.col("_metadata.file_name")
    return df.withColumns({"ingestion_timestamp": _stamp(run_ts), "source_file_name": source.cast("string")})


def parse_order_date(df: DataFrame, source: str = "order_date_raw", target: str = "order_date") -> DataFrame:
    """Add the calendar date of the order date text; null when it does not parse."""
    return df.withColumn(target, parse_local_date(source))


def parse_shipping_date(df: DataFrame, source: str = "shipping_date_raw", target: str = "shipping_date") -> DataFrame:
    """Add the calendar date of the shipping date text; null when it does not parse."""
    return df.withColumn(target, parse_local_date(source))


def drop_sensitive(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove personal and junk columns (standard or export names), ignoring case."""
    names = columns or SENSITIVE_COLUMNS + SENSITIVE_EXPORT_HEADERS
    doomed = {c.lower() for c in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in doomed])


def standardize_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename export headers to standard names in one projection.

    Names absent from ``renames`` pass through. Two columns ending with the same
    name is an error rather than a silent collision.
    """
    mapping = RAW_HEADER_RENAMES if renames is None else renames
    new = [mapping.get(c, c) for c in df.columns]
    clashes = sorted({n for n in new if new.count(n) > 1})
    if clashes:
        raise ValueError(f"renaming would give duplicate columns: {clashes}")
    if new == df.columns:
        return df
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, new)])


def stamp_clean(df: DataFrame, run_ts=None) -> DataFrame:
    """Add ``silver_timestamp``."""
    return df.withColumn("silver_timestamp", _stamp(run_ts))


def require_not_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows where every required column is non-null."""
    cond = F.lit(True)
    for c in columns or REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def latest_first(df: DataFrame, recency: str = "landed_at", key: list[str] | None = None) -> list[Column]:
    """Total order that puts a key's latest row first.

    Latest ``recency`` first, where the table has it; rows tied there are ordered by every other column,
    descending with nulls last, so the survivor does not depend on partitioning.
    """
    key = key or LINE_KEY
    rest = [c for c in df.columns if c not in set(key) | {recency}]
    first = [F.col(recency).desc_nulls_last()] if recency in df.columns else []
    return first + [F.col(c).desc_nulls_last() for c in rest]


def keep_latest_per_key(df: DataFrame, key: list[str] | None = None, recency: str = "landed_at") -> DataFrame:
    """One row per key: the latest by ``recency``; nulls in the key compare equal.

    A ``row_number() == 1`` filter, which Spark plans as a window group limit:
    each map task already keeps one row per key before the shuffle, so a key
    repeated many times costs no more shuffle than a unique one.
    """
    key = key or LINE_KEY
    w = Window.partitionBy(*key).orderBy(*latest_first(df, recency, key))
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
