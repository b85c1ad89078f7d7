"""Writing clean lines: one row per line as before, and rows of lines that came once stay where they are."""

from __future__ import annotations

import pytest

from depotline.plans import layers
from tests.conftest import assert_same_rows, data_dir, rows_of

RUN_TS = "2024-01-01 00:00:00"


@pytest.mark.parametrize("named", [layers.NAMED_LINES, 0])
def test_stored_clean_lines_are_the_latest_of_each(spark, tmp_path, monkeypatch, named):
    monkeypatch.setattr(layers, "NAMED_LINES", named)
    bronze = layers.bronze_lines(layers.raw_lines(spark, data_dir("odd")), RUN_TS).where("order_date is null or day(order_date) = 3")
    layers.write_bronze(bronze, str(tmp_path / "bronze"))
    stored = layers.read_layer(spark, str(tmp_path / "bronze"), bronze)
    like = layers.silver_lines(stored, RUN_TS)
    expected, rows = rows_of(like.collect()), stored.count()
    counts = layers.write_silver(stored, str(tmp_path / "silver"), RUN_TS, by_date=True)
    assert counts == {"rows_before": rows, "rows_after": len(expected), "rows_dropped": rows - len(expected)}
    assert_same_rows(rows_of(layers.read_layer(spark, str(tmp_path / "silver"), like).collect()), expected)


def test_lines_that_came_once_are_not_shuffled(spark):
    lines = layers.checked_lines(layers.bronze_lines(layers.raw_lines(spark, data_dir("sf0.001")), RUN_TS))
    once, latest = layers.once_and_latest(lines, layers.repeated_lines(spark, lines))
    assert "Exchange hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
    assert once.count() + latest.count() == layers.silver_lines(layers.bronze_lines(layers.raw_lines(spark, data_dir("sf0.001")))).count()
