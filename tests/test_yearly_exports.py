"""Exports with other columns end up in one table, whatever their order, and can be added again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from depotline.plans import yearly_exports

RUN_TS = "2026-01-01 00:00:00"


def test_a_value_of_the_wrong_type_ends_the_load(spark, work_root):
    path = os.path.join(work_root, "e.csv")
    with open(path, "w") as f:
        f.write("order_id,order_date_raw\nseven,1/2/2016 0:00\n")
    with pytest.raises(Exception, match="MALFORMED|seven"):
        yearly_exports.add_export(spark, path, "2016", os.path.join(work_root, "b"), RUN_TS)


def test_two_columns_of_one_name_are_refused(spark, work_root):
    path = os.path.join(work_root, "e.csv")
    with open(path, "w") as f:
        f.write("order_type,payment_type,order_date_raw\na,b,1/2/2016 0:00\n")
    with pytest.raises(ValueError, match="order_type"):
        yearly_exports.add_export(spark, path, "2016", os.path.join(work_root, "b"), RUN_TS)
