"""Order-level measures computed in two ordinary aggregations.

Marts count distinct orders per outcome (an order counts once in a bucket if
any of its lines has that status) and take means over lines. Written directly
with several ``count(distinct ...)`` aggregates, Spark copies every line once
per distinct aggregate (an ``Expand``). Instead, lines are first grouped by the
dimensions and the order, keeping one flag per outcome and a sum and count per
mean; the second grouping counts flagged orders and adds sums and counts. Both
steps aggregate partially before their shuffle, so a market, mode or customer
holding a large share of the lines is combined map-side and never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.numeric import exact


def line_sum(name: str, value: Column) -> list[Column]:
    """Sum and non-null count of a per-line integer value, for a later mean."""
    return [F.sum(value).alias(f"{name}__sum"), F.count(value).alias(f"{name}__n")]


def line_exact_sum(name: str, value: Column) -> list[Column]:
    """Exact decimal sum and non-null count of a per-line double value."""
    return [F.sum(exact(value)).alias(f"{name}__sum"), F.count(value).alias(f"{name}__n")]


def per_order(lines: DataFrame, dims: list[str], flags: dict[str, Column] | None = None,
              aggs: list[Column] | None = None, order_col: str = "order_id") -> DataFrame:
    """Group lines by ``dims`` and order; one boolean per flag (any line matches)."""
    cols = [F.bool_or(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in (flags or {}).items()]
    return lines.groupBy(*dims, order_col).agg(*(cols + list(aggs or [])))


def orders_flagged(flag: str, order_col: str = "order_id") -> Column:
    """Count of non-null orders whose flag is set (second step)."""
    return F.count_if(F.col(flag) & F.col(order_col).isNotNull())


def orders_total(order_col: str = "order_id") -> Column:
    """Count of distinct non-null orders (second step; orders are already unique)."""
    return F.count(order_col)


def add_up(name: str) -> list[Column]:
    """Carry a sum and count from the first step through the second."""
    return [F.sum(f"{name}__sum").alias(f"{name}__sum"), F.sum(f"{name}__n").alias(f"{name}__n")]
