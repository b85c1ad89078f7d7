"""Profile of a landed table: nulls, distinct values, the weight of the commonest value, and untidy text.

Exact distinct counts of many columns are usually many aggregations, each with
its own copy of the rows. Here every row gives one small entry for each column,
with a 128-bit digest in place of the value, and all columns are counted
together: first per column and value, where each task combines what it has before
it sends anything, then per column. The table is read once, and neither long
texts nor common values weigh on the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline import schema
from depotline.plans.layers import raw_lines


def _entry(position: int, field: T.StructField) -> Column:
    """Column position, digest of the value (null for null) and whether it is text that is empty or has outer spaces."""
    value = F.col(f"`{field.name}`")
    untidy = F.lit(None).cast("boolean")
    if isinstance(field.dataType, T.StringType):
        untidy = (value == "") | value.startswith(" ") | value.endswith(" ")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = F.when(value == 0, F.lit(0).cast(field.dataType)).otherwise(value)  # minus zero is zero
    # The second hash starts from another seed, so the two together make 128 bits.
    digest = F.when(value.isNotNull(), F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(position), value).alias("b")))
    return F.struct(F.lit(position).alias("position"), digest.alias("digest"), untidy.alias("untidy"))


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column: null_rows, distinct_values, top_value_rows and untidy_rows (null unless text).

    Values are compared exactly. NaN is one value, and so are 0.0 and -0.0.
    """
    fields = table.schema.fields
    entries = table.select(F.explode(F.array(*[_entry(k, f) for k, f in enumerate(fields)])).alias("e")).select("e.*")
    values = entries.groupBy("position", "digest").agg(F.count(F.lit(1)).alias("rows"), F.count_if("untidy").alias("untidy"))
    known = F.col("digest").isNotNull()
    counts = values.groupBy("position").agg(
        F.sum(F.when(~known, F.col("rows"))).alias("null_rows"), F.count_if(known).alias("distinct_values"),
        F.max(F.when(known, F.col("rows"))).alias("top_value_rows"), F.sum("untidy").alias("untidy_rows"))
    # One row per column of the schema, so an empty table has a profile too.
    names = table.sparkSession.createDataFrame(
        [(k, f.name, isinstance(f.dataType, T.StringType)) for k, f in enumerate(fields)], "position int, column_name string, is_text boolean")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long")

    return F.broadcast(names).join(counts, "position", "left").select(
        "column_name", *[count(c).alias(c) for c in ("null_rows", "distinct_values", "top_value_rows")],
        F.when(F.col("is_text"), count("untidy_rows")).alias("untidy_rows"))


def landed_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the landed order lines."""
    return column_profile(raw_lines(spark, source_dir))


def _column_sql(field: tuple[str, T.DataType]) -> str:
    name, kind = field
    untidy = "NULL"
    if isinstance(kind, T.StringType):
        untidy = f"COUNT(*) FILTER (WHERE {name} = '' OR {name} LIKE ' %' OR {name} LIKE '% ')"
    top = f"(SELECT MAX(n) FROM (SELECT COUNT({name}) AS n FROM {schema.ORDER_LINES} GROUP BY {name}))"
    return (f"SELECT '{name}' AS column_name, COUNT(*) - COUNT({name}) AS null_rows, COUNT(DISTINCT {name}) AS distinct_values, "
            f"COALESCE({top}, 0) AS top_value_rows, {untidy} AS untidy_rows FROM {schema.ORDER_LINES}")


LANDED_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(map(_column_sql, schema.RAW_LINE_FIELDS))
