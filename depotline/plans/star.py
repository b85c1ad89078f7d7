"""Split the clean lines into a fact table and three dimensions, as dashboards query them.

Each dimension has one row per distinct combination of its columns, nulls
included, under a key of its own. The fact table has one row per line with the
three keys in place of the dimensions' columns, so a product's name is stored
once and not with every line that sold it. Joined back, both give the clean lines.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.plans.layers import clean_lines
from depotline.plans.oracle_sql import CLEAN_LINES_CTE
from depotline.sources.tables import fresh_work_root, write_partitioned, write_table

DIMENSIONS = {
    "customer": ["customer_id", "customer_segment", "customer_city", "customer_state", "customer_country", "customer_zipcode"],
    "product": ["product_card_id", "product_name", "product_price", "category_id", "category_name", "department_id",
                "department_name"],
    "destination": ["market", "order_region", "order_country", "order_state", "order_city", "order_zipcode"],
}
_LINE = ["order_id", "order_item_id", "order_date"]
_MEASURES = ["shipping_mode", "delivery_status", "order_item_quantity", "sales", "order_profit_per_order"]


def _key(dimension: str) -> str:
    return f"{dimension}_key"


def write_dimension(lines: DataFrame, columns: list[str], key: str, path: str) -> None:
    """Write the distinct combinations of ``columns``, each with a ``key`` that no other one has.

    Keys number the rows as they are written, so they hold for this copy of the table only.
    """
    write_table(lines.select(*columns).distinct().withColumn(key, F.monotonically_increasing_id()), path)


def with_key(lines: DataFrame, dimension: DataFrame, columns: list[str]) -> DataFrame:
    """``lines`` with the dimension's key in place of ``columns``; nulls match nulls."""
    match = reduce(and_, [lines[c].eqNullSafe(dimension[c]) for c in columns])
    key = next(c for c in dimension.columns if c not in columns)
    return lines.join(dimension, match).select(*[lines[c] for c in lines.columns if c not in columns], dimension[key])


def write_star(spark: SparkSession, lines: DataFrame, root: str) -> dict[str, str]:
    """Write the dimensions and then the facts of clean ``lines`` under ``root``; the tables' paths by name."""
    paths = {name: os.path.join(root, f"{name}_dimension") for name in DIMENSIONS}
    facts = lines
    for name, columns in DIMENSIONS.items():
        write_dimension(lines, columns, _key(name), paths[name])
        facts = with_key(facts, spark.read.parquet(paths[name]), columns)
    paths["facts"] = os.path.join(root, "facts")
    write_partitioned(facts, paths["facts"])
    return paths


def star_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The stored facts with the columns of all dimensions: one row per line."""
    lines = spark.read.parquet(paths["facts"])
    columns = list(_LINE)
    for name, described in DIMENSIONS.items():
        lines = lines.join(spark.read.parquet(paths[name]), _key(name))
        columns += [_key(name), *described]
    return lines.select(*columns, *_MEASURES)


def star_schema_build(spark: SparkSession, source_dir: str, work_root: str | None = None) -> DataFrame:
    """Write the facts and dimensions of the landed lines and return them joined."""
    root = work_root or fresh_work_root(spark, "star_schema_build")
    return star_lines(spark, write_star(spark, clean_lines(spark, source_dir), root))


# The joined tables without their keys, whose values are free.
STAR_LINES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT {', '.join(_LINE + [c for columns in DIMENSIONS.values() for c in columns] + _MEASURES)} FROM clean_lines"""
