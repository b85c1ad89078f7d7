"""Reading source tables and writing layer tables.

A source folder holds one Parquet file or folder per table, named
``<table>.parquet``. Layer tables are written under a work root that the caller
names; when none is given, a fresh folder under the session's checkpoint
directory (``spark.checkpoint.dir``) is used, which on a cluster is shared
storage that every executor can reach.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the path now
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def shared_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes when its caller names none: the session's ``spark.checkpoint.dir``.

    A session on one machine may leave it unset and gets its warehouse folder. On a cluster that folder can be
    a local path, different on each executor, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or name a work_root")
    return spark.conf.get("spark.sql.warehouse.dir")


def fresh_work_root(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared root for one run of ``job``."""
    return os.path.join(shared_root(spark), "depotline", f"{job}-{uuid.uuid4().hex[:12]}")


def staged(spark: SparkSession, rows: DataFrame, root: str, *keys: str) -> DataFrame:
    """``rows`` written once to a new folder under ``root``, with a subfolder per value of ``keys`` if any, and read back."""
    path = os.path.join(root, f"staging-{uuid.uuid4().hex[:12]}")
    rows.write.partitionBy(*keys).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def stored_once(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> str:
    """Path of a complete table under ``folder``; the rows of ``build`` are written there only if there is none yet.

    Each writer uses a folder of its own. Spark writes its ``_SUCCESS`` marker
    last, and only a folder with the marker counts, so nobody reads half a table
    and no file is renamed, also on object stores.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path_of(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(root):
        complete = [c.getPath() for c in fs.listStatus(root) if fs.exists(path_of(c.getPath(), "_SUCCESS"))]
        if complete:
            return min(path.toString() for path in complete)
    path = os.path.join(folder, uuid.uuid4().hex[:12])
    build().write.parquet(path)
    return path


def _write_days(df: DataFrame, path: str, keys: tuple[str, ...], overwrite: str, dealt: bool = False) -> None:
    """Write one folder per value of ``keys``, rows of a value together in as few files as its size asks for.

    The rebalance hint deals rows by key and lets adaptive execution split the
    partitions that turn out large and merge the small ones, by their measured
    bytes. So a day, or the rows without a date, may hold a third of the table.
    Rows that are ``dealt`` by key already are written as they are.
    """
    (
        (df if dealt else df.hint("rebalance", *keys))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .partitionBy(*keys)
        .parquet(path)
    )


def write_partitioned(df: DataFrame, path: str, *keys: str, dealt: bool = False) -> None:
    """Replace the whole table at ``path``: values of ``keys`` absent from ``df`` disappear, whatever the session says."""
    _write_days(df, path, keys or ("order_date",), "static", dealt)


def replace_partitions(df: DataFrame, path: str, *keys: str, dealt: bool = False) -> None:
    """Replace only the partitions by ``keys`` present in ``df``; others stay untouched."""
    _write_days(df, path, keys or ("order_date",), "dynamic", dealt)


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table (a mart) at ``path``."""
    df.write.mode("overwrite").parquet(path)
