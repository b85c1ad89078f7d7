"""Checkpoints that leave no shuffle files behind."""

from __future__ import annotations

from pyspark.sql import DataFrame

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(rows: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """``rows`` written to the checkpoint folder at once.

    The shuffle files behind them are removed when that is done. Otherwise they
    stay until the driver happens to collect its garbage, and steps that shuffle
    whole texts would add up on the executors' disks. With ``batch_rows``, Python
    workers get that many rows at a time, which bounds the memory that texts take on both sides.
    """
    conf = rows.sparkSession.conf
    wanted = {_CLEANUP: "true"} | ({_BATCH: str(batch_rows)} if batch_rows else {})
    before = {name: conf.get(name) for name in wanted}
    for name, value in wanted.items():
        conf.set(name, value)
    try:
        return rows.select("*").checkpoint()  # the new frame takes up the setting
    finally:
        for name, value in before.items():
            conf.set(name, value)
