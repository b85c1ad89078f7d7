"""Load CSV exports whose columns change over the years into one bronze table.

Columns are matched by name, never by place. A column the export lacks is null in
its rows, a renamed one goes to its standard name, and an unknown one is kept as
text, null in the rows of other exports. A bronze folder holds

- ``lines``: the rows, by export and order date. An export replaces only its own
  rows when it is added again, and the order in which exports come does not matter,
- ``column_changes``: per export its missing, new and renamed columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from depotline import schema
from depotline.operators.cleaning import standardize_names
from depotline.plans.layers import bronze_lines
from depotline.sources.landed_csv import CSV_OPTIONS
from depotline.sources.tables import write_partitioned

#: Later header names of standard columns.
LATER_NAMES = {"payment_type": "order_type"}

_CHANGES = "change string, column_name string, standard_name string"
_TYPES = dict(schema.RAW_LINE_FIELDS)


def _header(spark: SparkSession, export: str, encoding: str) -> list[str]:
    return spark.read.options(**CSV_OPTIONS).option("encoding", encoding).csv(export).columns


def column_changes(header: list[str], renames: dict[str, str] | None = None) -> list[tuple[str, str, str | None]]:
    """How ``header`` departs from the standard columns: (missing, new or renamed; column; standard name)."""
    names = LATER_NAMES if renames is None else renames
    standard = [names.get(c, c) for c in header]
    return ([("missing", c, c) for c in schema.RAW_LINE_COLUMNS if c not in standard]
            + [("new", c, None) for c, s in zip(header, standard) if s not in _TYPES]
            + [("renamed", c, s) for c, s in zip(header, standard) if c != s])


def add_export(spark: SparkSession, export: str, name: str, bronze: str, run_ts=None, encoding: str = "UTF-8",
               renames: dict[str, str] | None = None) -> None:
    """Add the CSV files at ``export``, which share one header, to the ``bronze`` folder as the export ``name``.

    Values are read as the standard columns' types. One that does not fit its type ends the load instead of being lost.
    """
    names = LATER_NAMES if renames is None else renames
    header = _header(spark, export, encoding)
    fields = T.StructType([T.StructField(c, _TYPES.get(names.get(c, c), T.StringType())) for c in header])
    # enforceSchema off: a file whose header differs from the first one's is an error, not shifted columns.
    rows = spark.read.schema(fields).options(**CSV_OPTIONS).options(encoding=encoding, enforceSchema=False).csv(export)
    rows = standardize_names(rows, names)
    write_partitioned(bronze_lines(rows, run_ts, None if "landing_file" in rows.columns else name),
                      os.path.join(bronze, "lines", f"export={name}"))
    changes = spark.createDataFrame(column_changes(header, names), _CHANGES)
    changes.coalesce(1).write.mode("overwrite").parquet(os.path.join(bronze, "column_changes", f"export={name}"))


def read_column_changes(spark: SparkSession, bronze: str) -> DataFrame:
    """Missing, new and renamed columns of every export in the ``bronze`` folder."""
    return spark.read.schema(f"{_CHANGES}, export string").parquet(os.path.join(bronze, "column_changes"))


def read_exports(spark: SparkSession, bronze: str) -> DataFrame:
    """All rows added so far: the standard columns, new ones by name, then the bronze stamps."""
    found = read_column_changes(spark, bronze).where("change = 'new'").select("column_name").distinct()
    new = sorted(r[0] for r in found.collect())  # column names only
    fields = schema.RAW_LINE_FIELDS + [(c, T.StringType()) for c in new] + list(
        zip(schema.BRONZE_STAMP_COLUMNS, [T.TimestampType(), T.StringType(), T.DateType()]))
    layout = T.StructType([T.StructField(c, t) for c, t in fields])
    return spark.read.schema(layout).parquet(os.path.join(bronze, "lines")).select(*layout.fieldNames())
