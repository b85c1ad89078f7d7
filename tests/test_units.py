"""Small hand-built cases for the cleaning steps, marts, reports and their edge cases.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from depotline import schema
from depotline.functions.dates import parse_local_date, parse_local_time, utc_date, utc_hour_start, week_start
from depotline.functions.numeric import bround_pct, mean, pct
from depotline.operators.cleaning import (
    drop_sensitive,
    keep_latest_per_key,
    parse_order_date,
    require_not_null,
    stamp_ingest,
    standardize_names,
)
from depotline.plans import models, reports
from depotline.plans.layers import quality_counts
from depotline.plans.marts import delivery_performance_mart, shipping_analysis_mart, supplier_performance_mart

D = dt.date


def test_order_date_parsing(spark):
    cases = {"9/28/2017 17:05": D(2017, 9, 28), "10/10/2015 0:00": D(2015, 10, 10), "2/29/2016 9:59": D(2016, 2, 29),
             "2/29/2017 9:59": None, "13/1/2016 5:00": None, "8/8/2016": None, "8/8/2016 5:00:01": None,
             "8-8-2016 5:00": None, "8/8/16 5:00": None, "unknown": None, None: None}
    df = spark.createDataFrame([(text,) for text in cases], "s string")
    assert {r.s: r.d for r in df.select("s", parse_local_date("s").alias("d")).collect()} == cases


def test_order_time_is_wall_clock_in_utc(spark):
    df = spark.createDataFrame([("12/31/2017 23:59",)], "s string")
    assert df.select(F.unix_seconds(parse_local_time("s"))).first()[0] == 1514764740


def test_utc_buckets_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1514764740,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        r = df.select(utc_date("t").alias("d"), F.unix_seconds(utc_hour_start("t")).alias("h")).first()
        assert r.d == D(2017, 12, 31) and r.h == 1514764740 - 59 * 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(D(2018, 1, 7),), (D(2018, 1, 8),), (D(2018, 1, 10),)], "d date")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [D(2018, 1, 1), D(2018, 1, 8), D(2018, 1, 8)]


def test_rounding_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(23, 160, 1, 32, -7, 2)], "a long, b long, c long, d long, e long, f long")
    r = df.select(pct("a", "b").alias("p"), bround_pct("c", "d").alias("k"), mean("e", "f", 0).alias("m"),
                  pct("a", F.lit(0)).alias("z")).first()
    assert (r.p, r.k, r.m, r.z) == (14.38, 3.12, -4.0, None)


def test_quotients_are_rounded_once(spark):
    """Values just beside a tie, which rounding twice would push over it."""
    cases = [(5001, 10001, 50.0), (8336, 10003, 83.33), (-8336, 10003, -83.33), (1, 8, 12.5), (0, 7, 0.0), (5, 0, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a long, b long")
    assert [r.p for r in df.select(pct("a", "b").alias("p")).collect()] == [p for _, _, p in cases]
    r = spark.createDataFrame([(33.51, 10003, 0.125, 100.0)], "s double, n long, m double, t double").select(
        mean("s", "n", 4).alias("mean"), pct("m", "t").alias("margin"), bround_pct(F.lit(5001), F.lit(10001)).alias("headline")).first()
    assert tuple(r) == (0.0033, 0.13, 50.0)


def test_stamps_and_file_names(spark):
    df = spark.createDataFrame([(1, "9/28/2017 17:05", "a.csv"), (2, "x", "b.csv")],
                               "order_id long, order_date_raw string, landing_file string")
    out = df.transform(stamp_ingest, "2024-02-29 00:00:00").transform(parse_order_date).collect()
    assert [r.source_file_name for r in out] == ["a.csv", "b.csv"]
    assert {str(r.ingestion_timestamp) for r in out} == {"2024-02-29 00:00:00"}
    assert [r.order_date for r in out] == [D(2017, 9, 28), None]


def test_drop_sensitive_ignores_case_and_export_headers(spark):
    df = spark.createDataFrame([(1, "a", "b", "c")], "order_id long, `customer email` string, "
                               "`Customer Password` string, product_image string")
    assert drop_sensitive(df).columns == ["order_id"]


def test_standardize_names_skips_absent_and_rejects_clashes(spark):
    df = spark.createDataFrame([(1, 2, "x")], "`Order Id` long, `Order Item Id` long, `Shipping Mode` string")
    assert standardize_names(df).columns == ["order_id", "order_item_id", "shipping_mode"]
    clash = spark.createDataFrame([(1.0, 2.0)], "Sales double, sales double")
    with pytest.raises(ValueError):
        standardize_names(clash)


def _keyed(spark, rows):
    return spark.createDataFrame(rows, "order_id long, order_item_id long, customer_id long, order_date date, "
                                       "landed_at timestamp, order_status string")


def test_rows_without_a_required_key_go_and_copies_become_one(spark):
    t, day = dt.datetime(2016, 5, 9), D(2016, 5, 2)
    rows = [(70, 1, 900, day, t, "PENDING")] * 3 + [(70, 2, 900, day, t, "PENDING"), (71, 1, None, day, t, "CLOSED"),
            (None, 1, 901, day, t, "CLOSED"), (72, 1, 902, None, t, "CLOSED"), (73, None, 903, day, t, "CLOSED")]
    for df in (_keyed(spark, rows), _keyed(spark, rows).drop("landed_at")):
        left = keep_latest_per_key(require_not_null(df)).collect()
        assert sorted((r.order_id, r.order_item_id or 0) for r in left) == [(70, 1), (70, 2), (73, 0)]


def test_filter_runs_before_dedup_and_latest_wins(spark):
    t1, t2 = dt.datetime(2018, 2, 1), dt.datetime(2018, 3, 1)
    rows = [(1, 101, None, D(2017, 9, 28), t2, "LATER BUT INVALID"), (1, 101, 10, D(2017, 9, 28), t1, "OLD"),
            (1, 102, 10, D(2017, 9, 28), t1, "OLD"), (1, 102, 10, D(2017, 9, 28), t2, "NEW"),
            (3, None, 10, D(2017, 9, 28), t1, "X"), (3, None, 10, D(2017, 9, 28), t1, "Y")]
    got = {(r.order_id, r.order_item_id): r.order_status
           for r in keep_latest_per_key(require_not_null(_keyed(spark, rows).repartition(3))).collect()}
    assert got == {(1, 101): "OLD", (1, 102): "NEW", (3, None): "Y"}


def test_quality_counts_add_up(spark):
    t = dt.datetime(2018, 2, 1)
    rows = [(1, 1, 1, D(2018, 1, 1), t, "a"), (1, 1, 1, D(2018, 1, 1), t, "b"), (None, 1, 1, D(2018, 1, 1), t, "a"),
            (2, None, 1, D(2018, 1, 1), t, "a"), (2, None, 1, D(2018, 1, 1), t, "a"), (3, 1, 1, None, t, "a")]
    r = quality_counts(_keyed(spark, rows)).first()
    assert (r.rows_before, r.null_key_rows, r.duplicate_rows, r.rows_after, r.rows_dropped) == (6, 2, 2, 2, 4)


def _five_orders(spark):
    """Five made-up one-line orders: three to Oceania, two of them late, and two to East Africa."""
    rows = [
        (11, 1, 501, D(2016, 4, 2), "Pacific Asia", "Oceania", "Late delivery", 1, 6, 4, "Standard Class",
         "Golf", "Golf Balls", 5, 80.0, 8.0, 0.2, 0.1, 16.0),
        (12, 1, 502, D(2016, 4, 2), "Pacific Asia", "Oceania", "Shipping on time", 0, 4, 4, "Standard Class",
         "Golf", "Golf Balls", 1, 16.0, -4.0, 0.0, -0.25, 16.0),
        (13, 1, 501, D(2016, 4, 3), "Pacific Asia", "Oceania", "Late delivery", 1, 5, 4, "Standard Class",
         "Outdoors", "Tents", 1, 120.0, 30.0, 0.1, 0.25, 120.0),
        (14, 1, 503, D(2016, 4, 5), "Africa", "East Africa", "Advance shipping", 0, 1, 2, "First Class",
         "Outdoors", "Tents", 2, 240.0, 6.0, 0.05, 0.025, 120.0),
        (15, 1, 504, D(2016, 4, 6), "Africa", "East Africa", "Shipping canceled", 0, 2, 2, "First Class",
         "Golf", "Golf Balls", 2, 32.0, 2.0, 0.1, 0.0625, 16.0),
    ]
    return spark.createDataFrame(rows, (
        "order_id long, order_item_id long, customer_id long, order_date date, market string, order_region string, "
        "delivery_status string, late_delivery_risk int, days_shipping_real int, days_shipping_scheduled int, "
        "shipping_mode string, department_name string, category_name string, order_item_quantity int, "
        "sales double, order_profit_per_order double, order_item_discount_rate double, "
        "order_item_profit_ratio double, product_price double"))


def test_marts_on_five_orders(spark):
    lines = _five_orders(spark)
    assert [tuple(r) for r in delivery_performance_mart(lines).collect()] == [
        ("Africa", "East Africa", 2, 0, 0, 1, 1, 1.5, 2.0, -0.5, 0.0),
        ("Pacific Asia", "Oceania", 3, 2, 1, 0, 0, 5.0, 4.0, 1.0, 66.67)]
    assert [tuple(r) for r in supplier_performance_mart(lines).collect()] == [
        ("Golf", "Golf Balls", 3, 8, 128.0, 6.0, 0.1, -0.0292, 16.0, 4.69),
        ("Outdoors", "Tents", 2, 3, 360.0, 36.0, 0.075, 0.1375, 120.0, 10.0)]
    modes = {r.shipping_mode: r for r in shipping_analysis_mart(lines).collect()}
    r = modes["Standard Class"]
    assert (r.market, r.total_orders, r.avg_delay_days) == ("Pacific Asia", 3, 1.0)
    assert (r.on_time_rate_pct, r.late_rate_pct, r.early_rate_pct) == (33.33, 66.67, 0.0)
    assert modes["First Class"].early_rate_pct == 50.0


def test_reports_on_five_orders(spark):
    lines = _five_orders(spark)
    summary = reports.delivery_summary_of(delivery_performance_mart(lines))
    assert [tuple(r) for r in summary.collect()] == [("Pacific Asia", 3, 2, 66.67), ("Africa", 2, 0, 0.0)]
    top = reports.top_categories_of(supplier_performance_mart(lines), 1)
    assert [tuple(r) for r in top.collect()] == [("Outdoors", "Tents", 360.0, 36.0, 10.0)]
    modes = reports.shipping_mode_summary_of(shipping_analysis_mart(lines))
    assert [tuple(r) for r in modes.collect()] == [("Standard Class", 3, 5.0, 4.0, 66.67, 33.33),
                                                   ("First Class", 2, 1.5, 2.0, 0.0, 0.0)]
    assert tuple(reports.overview_kpis_of(summary).first()) == (5, 2, 40.0)
    assert reports.best_shipping_mode_of(modes).first().best_mode == "First Class"
    long = reports.shipping_mode_measures_long_of(modes)
    assert long.count() == 8 and long.columns == ["shipping_mode", "series", "value"]
    with pytest.raises(ValueError):
        reports.top_categories_of(supplier_performance_mart(lines), -1)


def test_mixed_orders_count_once_per_bucket_and_means_are_per_line(spark):
    base = _five_orders(spark).limit(0).schema
    rows = [Row(1, 1, 1, D(2018, 1, 1), "M", "R", "Late delivery", 1, 1, 1, "S", "D", "C", 1, 1.0, 1.0, 0.0, 0.0, 1.0),
            Row(1, 2, 1, D(2018, 1, 1), "M", "R", "Shipping on time", 0, 1, 1, "S", "D", "C", 1, 1.0, 1.0, 0.0, 0.0, 1.0),
            Row(1, 3, 1, D(2018, 1, 1), "M", "R", "Late delivery ", 0, 1, 1, "S", "D", "C", 1, 1.0, 1.0, 0.0, 0.0, 1.0),
            Row(2, 1, 1, D(2018, 1, 1), "M", "R", "Late delivery", 1, 5, None, "S", "D", "C", 1, 1.0, 1.0, 0.0, 0.0, 1.0)]
    r = delivery_performance_mart(spark.createDataFrame(rows, base)).first()
    assert (r.total_orders, r.late_deliveries, r.on_time_deliveries) == (2, 2, 1)
    assert r.avg_days_shipping_real == 2.0 and r.avg_shipping_delay_days == 0.0


def test_zero_revenue_margin_is_null_and_null_rates_never_win(spark):
    base = _five_orders(spark).limit(0).schema
    rows = [Row(1, 1, 1, D(2018, 1, 1), "M", "R", "Late delivery", 1, 1, 1, "S", "D", "C", 1, 5.0, 1.0, 0.0, 0.0, 1.0),
            Row(2, 1, 1, D(2018, 1, 1), "M", "R", "Late delivery", 1, 1, 1, "S", "D", "C", 1, -5.0, 1.0, 0.0, 0.0, 1.0)]
    r = supplier_performance_mart(spark.createDataFrame(rows, base)).first()
    assert r.total_revenue == 0.0 and r.profit_margin_pct is None
    modes = spark.createDataFrame([("B", 1.0), ("A", 1.0), (None, None), ("C", 2.0)], "shipping_mode string, "
                                  "late_rate_pct double")
    assert reports.best_shipping_mode_of(modes).first().best_mode == "A"
    empty = modes.where("late_rate_pct is null")
    assert reports.best_shipping_mode_of(empty).first().best_mode is None
    no_rows = spark.createDataFrame([], "market string, total_orders long, late_deliveries long")
    assert tuple(reports.overview_kpis_of(no_rows).first()) == (0, 0, None)


def test_sensitive_columns_never_reach_silver():
    assert not set(schema.SENSITIVE_COLUMNS) & set(schema.silver_columns())


def test_export_headers_stay_in_bronze_and_are_renamed_in_silver(spark):
    from depotline.plans.layers import bronze_lines, silver_lines
    # Made-up lines under the original export's headers.
    rows = [(1, 101, 10, "9/28/2017 17:05", "10/3/2017 4:20", "a@x.example", "pw", dt.datetime(2017, 10, 4)),
            (2, 102, 11, "6/11/2015 3:40", "6/14/2015 12:00", "b@x.example", "pw", dt.datetime(2015, 6, 15))]
    raw = spark.createDataFrame(rows, "`Order Id` long, `Order Item Id` long, `Customer Id` long, "
                                "`order date (DateOrders)` string, `shipping date (DateOrders)` string, "
                                "`Customer Email` string, `Customer Password` string, landed_at timestamp")
    bronze = bronze_lines(raw, "2024-02-29 00:00:00", file_name="export.csv")
    assert bronze.columns == raw.columns + ["ingestion_timestamp", "source_file_name", "order_date"]
    assert [r.order_date for r in bronze.orderBy("Order Id").collect()] == [D(2017, 9, 28), D(2015, 6, 11)]
    silver = silver_lines(bronze).orderBy("order_id")
    assert "customer_email" not in silver.columns and "Customer Email" not in silver.columns
    assert [(r.order_id, r.shipping_date) for r in silver.collect()] == [(1, D(2017, 10, 3)), (2, D(2015, 6, 14))]
    assert {r.source_file_name for r in silver.collect()} == {"export.csv"}


def test_marts_from_a_small_export(spark, tmp_path):
    from depotline.plans.refresh import refresh_from_export
    headers = {v: k for k, v in schema.RAW_HEADER_RENAMES.items()}
    lines = _five_orders(spark).withColumns({
        "order_date_raw": F.date_format("order_date", "M/d/yyyy H:mm"), "shipping_date_raw": F.lit("5/1/2016 8:30"),
        "customer_email": F.lit("made-up@shop.example")}).drop("order_date")
    names = [headers.get(c, c) for c in lines.columns]
    lines.union(lines.limit(2)).toDF(*names).coalesce(1).write.option("header", True).csv(str(tmp_path / "export"))
    for _ in range(2):  # a rerun replaces everything
        marts = refresh_from_export(spark, str(tmp_path / "export"), str(tmp_path / "lake"))
    expected = delivery_performance_mart(_five_orders(spark)).collect()
    assert sorted(spark.read.parquet(marts["delivery_performance"]).collect()) == sorted(expected)
    assert len(marts) == 3


def test_a_large_day_and_lines_without_a_date_span_several_files(spark, tmp_path):
    from depotline.sources.tables import replace_partitions, write_partitioned
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        day = F.when(F.col("id") % 2 == 0, F.lit(None)).when(F.col("id") % 20 == 1, F.lit("2016-01-02")).otherwise("2016-01-01")
        rows = spark.range(0, 60_000, numPartitions=8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), day.cast("date").alias("order_date"))
        for write in (write_partitioned, replace_partitions):
            write(rows, str(tmp_path / "days"))
            files = {f.name: len(list(f.glob("*.parquet"))) for f in (tmp_path / "days").glob("order_date=*")}
            assert files["order_date=2016-01-01"] > 1 and files["order_date=__HIVE_DEFAULT_PARTITION__"] > 1
            assert spark.read.parquet(str(tmp_path / "days")).count() == 60_000
    finally:
        spark.conf.set(size, before)


def test_training_rows_are_spread_only_when_a_task_would_hold_too_many(spark):
    rows = spark.range(0, 10, 1, 2)
    assert models.spread_rows(rows, 2).rdd.getNumPartitions() == 5
    assert models.spread_rows(rows, 5).rdd.getNumPartitions() == 2
