"""Erase personal data of customers who have not ordered for long from stored bronze and silver tables.

Only order dates that still hold such data are rewritten, by Spark's overwrite of
single partitions, which leaves no file with the old values behind. All other
files stay as they are, and a second run finds nothing to do. Business columns
keep their values, so marts built before and after are the same.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.operators.joins import broadcast_if_small
from depotline.plans.incremental import PARTITION, rewrite_partitions
from depotline.plans.layers import bronze_lines, raw_lines, read_layer, write_bronze, write_silver
from depotline.sources.tables import fresh_work_root, staged

#: What can tell who a customer is. The city and segment stay: reports use them.
PERSONAL_COLUMNS = [
    "customer_first_name", "customer_last_name", "customer_email", "customer_password", "customer_street",
    "customer_zipcode", "latitude", "longitude",
]
RETENTION_DAYS = 730
#: Customers that are named to every executor, about 200 MB. With more of them, the rows of touched dates are dealt by customer.
NAMED_CUSTOMERS = 4_000_000


def _customer() -> Column:
    return F.coalesce("customer_id", "order_customer_id")


def inactive_customers(bronze: DataFrame, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """``customer`` of those whose last order is more than ``retention_days`` before the last order of all.

    Customers without any readable order date stay, since nothing shows how long they have been away.
    """
    last = bronze.groupBy(_customer().alias("customer")).agg(F.max("order_date").alias("last")).where("customer is not null")
    newest = bronze.agg(F.max("order_date").alias("newest"))  # one row
    return last.join(F.broadcast(newest), F.datediff("newest", "last") > retention_days).select("customer")


def erase_customers(spark: SparkSession, path: str, customers: DataFrame, staging_root: str) -> int:
    """Clear the personal columns of ``customers`` in the table at ``path``; the number of order dates rewritten.

    ``customers`` has one column, ``customer``. The rows of an order date are staged whole before its
    partition is replaced, so a job that stops between the two can be run again from the staged rows.
    """
    table = spark.read.parquet(path)
    personal = [c for c in PERSONAL_COLUMNS if c in table.columns]
    holds_data = reduce(or_, [F.col(c).isNotNull() for c in personal])
    many = customers.count() > NAMED_CUSTOMERS
    few = customers if many else F.broadcast(customers)
    mine = _customer() == F.col("customer")
    # Only the ids, the date and the personal columns are read to find the dates.
    dates = table.where(holds_data).join(few, mine, "left_semi").select(PARTITION).distinct()
    dates = staged(spark, dates, staging_root)
    touched = dates.count()
    if touched:
        wanted = broadcast_if_small(dates.select(F.col(PARTITION).alias("touched")))
        rows = table.join(wanted, F.col(PARTITION).eqNullSafe(F.col("touched")), "left_semi").join(few, mine, "left")
        cleared = {c: F.when(F.col("customer").isNull(), F.col(c)) for c in personal}
        fresh = rows.select(*[cleared.get(c, F.col(c)).alias(c) for c in table.columns])
        rewrite_partitions(spark, fresh.hint("rebalance", PARTITION) if many else fresh, path, staging_root, dates, dealt=True)
    return touched


def inactive_customer_erasure(spark: SparkSession, source_dir: str, work_root: str | None = None,
                              retention_days: int = RETENTION_DAYS, run_ts=None) -> DataFrame:
    """Write bronze and silver, erase the personal data of inactive customers in both, and return bronze as stored."""
    root = work_root or fresh_work_root(spark, "inactive_customer_erasure")
    bronze_path, silver_path = os.path.join(root, "bronze"), os.path.join(root, "silver")
    like = bronze_lines(raw_lines(spark, source_dir), run_ts)
    write_bronze(like, bronze_path)
    bronze = read_layer(spark, bronze_path, like)
    write_silver(bronze, silver_path, run_ts, by_date=True)
    # Stored first: who is inactive must not be asked again while bronze changes.
    customers = staged(spark, inactive_customers(bronze, retention_days), root)
    for path in (silver_path, bronze_path):
        erase_customers(spark, path, customers, root)
    return read_layer(spark, bronze_path, like)
