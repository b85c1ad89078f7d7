"""Physical plans: pruned scans, pushed filters, no row copies per distinct count, no Python in the hot path."""

from __future__ import annotations

import os

from depotline.plans import analytics, layers, marts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stored_silver(spark, tmp_path):
    path = str(tmp_path / "silver")
    layers.compute_clean_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).write.parquet(path)
    return spark.read.parquet(path)


def test_marts_read_only_their_columns_and_never_expand(spark, tmp_path):
    silver = _stored_silver(spark, tmp_path)
    for build, cols in ((marts.delivery_performance_mart, 6), (marts.shipping_analysis_mart, 6),
                        (marts.supplier_performance_mart, 9)):
        plan = _plan(build(silver))
        assert "Expand" not in plan
        assert "EvalPython" not in plan
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
        assert scans and all(line.count("#") <= cols for line in scans), scans


def test_customer_measures_aggregate_before_each_shuffle(spark, tmp_path):
    plan = _plan(analytics.customer_summary_of(_stored_silver(spark, tmp_path)))
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    # Each shuffle is fed by a partial aggregate, so a heavy customer is combined map-side.
    assert all("HashAggregate" in lines[i + 1] for i in exchanges)


def test_landed_line_filters_reach_the_scan(spark):
    raw = layers.raw_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = _plan(layers.silver_lines(layers.bronze_lines(raw)))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in plan
    assert "customer_email" not in plan.split("ReadSchema:")[1].split("\n")[0]
