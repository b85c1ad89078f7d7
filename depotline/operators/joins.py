"""Join helpers with a checked broadcast.

A side is broadcast only after its row count is measured and found under a
limit; otherwise the join is left to the planner (sort-merge, or adaptive
execution's own choice at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables beyond this many rows are joined without a broadcast hint.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
