"""Streams give the answer of one pass over all rows, however files are grouped into batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from depotline.plans.layers import raw_lines
from depotline.streaming import access_log

FILES = 6


def test_views_count_however_late_their_file_arrives(spark, work_root):
    # Made-up log rows: the second file was received a day before the first, and repeats one of its rows.
    t = dt.datetime(2024, 5, 2, 10, 30)
    row = (t, t, "10.0.0.1", "/a", "Lamp", "Home", "House", 200)
    early = (t, t - dt.timedelta(days=1), "10.0.0.2", "/a", "Lamp", "Home", "House", 404)
    other_day = (t - dt.timedelta(days=1), t, "10.0.0.1", "/a", "Lamp", "Home", "House", 200)
    for batch_id, rows in enumerate([[row, other_day], [early, row], [early, row]]):
        batch = spark.createDataFrame(rows, access_log.PRODUCT_VIEW_SCHEMA)
        # The last batch repeats the one before it, as after a restart.
        access_log.merge_view_batch(spark, batch, work_root, min(batch_id, 1))
    got = {(r.hour_start.day, r.views, r.ok_views, r.visitors)
           for r in access_log.read_hourly_product_views(spark, work_root).collect()}
    assert got == {(2, 2, 1, 2), (1, 1, 1, 1)}
