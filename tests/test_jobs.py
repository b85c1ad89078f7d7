"""Jobs that write tables: layer builds, refreshes, merges, backfills, CSV files and models."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from depotline.functions.dates import parse_local_date
from depotline.plans import approx, incremental, layers, models, refresh
from depotline.plans.oracle_sql import BRONZE_CTE, CLEAN_LINES_CTE
from tests.conftest import assert_same_rows, data_dir, duck, rows_of

RUN_TS = "2026-01-01 00:00:00"
STAMPS = ["ingestion_timestamp", "silver_timestamp"]


def _sql_rows(folder, sql, drop=()):
    rel = duck(folder).sql(sql)
    keep = [c for c in rel.columns if c not in drop]
    return rows_of(rel.select(*keep).fetchall()), keep


def _spark_rows(df, drop=()):
    return rows_of(df.drop(*drop).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bronze_ingest_keeps_every_row(spark, work_root, folder):
    bronze = layers.bronze_ingest(spark, data_dir(folder), work_root, RUN_TS)
    expected, cols = _sql_rows(folder, f"WITH {BRONZE_CTE} SELECT * FROM bronze")
    assert bronze.drop("ingestion_timestamp").columns == cols
    assert_same_rows(_spark_rows(bronze, ["ingestion_timestamp"]), expected)
    assert {str(r[0]) for r in bronze.select("ingestion_timestamp").distinct().collect()} == {RUN_TS}
    assert os.path.isdir(os.path.join(work_root, "bronze", "order_date=__HIVE_DEFAULT_PARTITION__"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silver_transform_matches_clean_lines(spark, work_root, folder):
    silver = layers.silver_transform(spark, data_dir(folder), work_root, RUN_TS)
    expected, cols = _sql_rows(folder, f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean_lines")
    assert silver.drop(*STAMPS).columns == cols
    assert_same_rows(_spark_rows(silver, STAMPS), expected)
    keys = silver.groupBy("order_id", "order_item_id").count()
    assert keys.where("count > 1").count() == 0


def test_full_refresh_rerun_on_smaller_input_leaves_nothing_stale(spark, work_root, tmp_path):
    counts = {r.table_name: r.rows_written for r in
              refresh.full_refresh(spark, data_dir("sf0.01"), work_root, RUN_TS).collect()}
    assert counts["bronze"] == spark.read.parquet(os.path.join(data_dir("sf0.01"), "order_lines_raw.parquet")).count()
    small = refresh.full_refresh(spark, data_dir("sf0.001"), work_root, RUN_TS)
    small_counts = {r.table_name: r.rows_written for r in small.collect()}
    raw_small = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_lines_raw.parquet"))
    assert small_counts["bronze"] == raw_small.count()
    bronze_days = {r[0] for r in spark.read.parquet(os.path.join(work_root, "bronze")).select("order_date")
                   .distinct().collect()}
    expected_days = {r[0] for r in layers.bronze_lines(raw_small).select("order_date").distinct().collect()}
    assert bronze_days == expected_days
    assert small_counts["silver"] == layers.compute_clean_lines(spark, data_dir("sf0.001")).count()


def test_gold_refresh_reports_each_mart(spark, work_root):
    counts = {r.mart: r.rows_written for r in refresh.gold_refresh(spark, data_dir("odd"), work_root).collect()}
    assert set(counts) == {"delivery_performance", "supplier_performance", "shipping_analysis"}
    for mart, n in counts.items():
        assert spark.read.parquet(os.path.join(work_root, "gold", mart)).count() == n


def test_incremental_runs_end_with_the_full_rebuild(spark, work_root):
    merged = incremental.silver_incremental(spark, data_dir("odd"), work_root, runs=3, run_ts=RUN_TS)
    full = layers.compute_clean_lines(spark, data_dir("odd"), RUN_TS)
    assert_same_rows(_spark_rows(merged, STAMPS), _spark_rows(full, STAMPS))
    raw = layers.raw_lines(spark, data_dir("odd"))
    log = os.path.join(work_root, "processed_files")
    assert incremental.merge_landed_files(spark, raw, os.path.join(work_root, "silver"), log) == 0


UPSERT_SQL = f"""WITH {CLEAN_LINES_CTE},
u AS (SELECT * FROM (SELECT DISTINCT * FROM order_status_updates)
      QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT c.* REPLACE (
  CASE WHEN u.update_id IS NULL THEN c.order_status ELSE u.order_status END AS order_status,
  CASE WHEN u.update_id IS NULL THEN c.delivery_status ELSE u.delivery_status END AS delivery_status,
  CASE WHEN u.update_id IS NULL THEN c.days_shipping_real
       ELSE COALESCE(u.days_shipping_real, c.days_shipping_real) END AS days_shipping_real,
  CASE WHEN u.update_id IS NULL THEN c.shipping_date_raw ELSE u.shipping_date_raw END AS shipping_date_raw,
  CASE WHEN u.update_id IS NULL THEN c.shipping_date ELSE
    CASE WHEN regexp_full_match(u.shipping_date_raw, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
    THEN CAST(try_strptime(u.shipping_date_raw, '%m/%d/%Y %H:%M') AS DATE) END END AS shipping_date),
  u.update_id AS last_update_id
FROM clean_lines c LEFT JOIN u ON c.order_id = u.order_id AND c.order_item_id = u.order_item_id"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_upsert_applies_latest_change(spark, work_root, folder):
    merged = incremental.order_status_upsert(spark, data_dir(folder), work_root, RUN_TS)
    expected, cols = _sql_rows(folder, UPSERT_SQL)
    assert merged.drop(*STAMPS).columns == cols
    assert_same_rows(_spark_rows(merged, STAMPS), expected)
    unmatched = spark.read.parquet(os.path.join(work_root, "unmatched_updates"))
    assert unmatched.join(merged, ["order_id", "order_item_id"], "left_semi").count() == 0


def test_an_older_change_in_a_later_feed_does_not_undo_a_newer_one(spark, work_root):
    silver_path = os.path.join(work_root, "silver")
    bronze = layers.bronze_lines(layers.raw_lines(spark, data_dir("sf0.001")), RUN_TS)
    layers.write_silver(bronze, silver_path, RUN_TS)
    like = layers.silver_lines(bronze, RUN_TS)
    first, second = spark.read.parquet(silver_path).where("order_item_id is not null").orderBy(
        "order_date", "order_id", "order_item_id").limit(2).collect()
    feed_schema = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_status_updates.parquet")).schema

    def apply(*changes):
        # Made-up changes: (line, update id, status); the id is also the day of the change.
        rows = [{"update_id": n, "order_id": line.order_id, "order_item_id": line.order_item_id,
                 "order_status": status, "updated_at": dt.datetime(2024, 1, n)} for line, n, status in changes]
        feed = spark.createDataFrame([tuple(r.get(c) for c in feed_schema.names) for r in rows], feed_schema)
        incremental.upsert_status_updates(spark, silver_path, feed, work_root, like)
        stored = spark.read.parquet(silver_path).where("last_update_id is not null").collect()
        return {(r.order_id, r.order_item_id): (r.last_update_id, r.order_status) for r in stored}

    key, other = [(line.order_id, line.order_item_id) for line in (first, second)]
    assert apply((first, 20, "SHIPPED")) == {key: (20, "SHIPPED")}
    files = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(silver_path) for f in names}
    both = {key: (20, "SHIPPED"), other: (5, "HELD")}
    assert apply((first, 10, "PLACED"), (second, 5, "HELD")) == both
    after = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(silver_path) for f in names}
    assert len(set(files) - set(after)) <= 4
    assert apply((first, 10, "PLACED"), (second, 5, "HELD")) == both
    again = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(silver_path) for f in names}
    assert again == after


def test_backfill_replaces_only_the_range(spark, work_root):
    src = data_dir("sf0.01")
    start, end = dt.date(2016, 3, 1), dt.date(2016, 3, 31)
    rows = incremental.silver_partition_backfill(spark, src, work_root, start, end, RUN_TS)
    full = layers.compute_clean_lines(spark, src, RUN_TS)
    in_range = full.where(F.col("order_date").between(start, end))
    assert_same_rows(_spark_rows(rows, STAMPS), _spark_rows(in_range, STAMPS))
    stored = spark.read.parquet(os.path.join(work_root, "silver"))
    assert stored.count() == full.count()


def test_backfill_empties_days_with_no_rows_left(spark, work_root):
    src = data_dir("sf0.001")
    silver_path = os.path.join(work_root, "silver")
    raw = layers.raw_lines(spark, src)
    layers.write_silver(layers.bronze_lines(raw), silver_path)
    day = spark.read.parquet(silver_path).select(F.min("order_date")).first()[0]
    # Rebuild that day from input where its lines are gone.
    parsed = parse_local_date("order_date_raw")
    remaining = raw.where(parsed.isNull() | (parsed != F.lit(day)))
    incremental.backfill_silver(spark, remaining, silver_path, day, day, work_root)
    assert spark.read.parquet(silver_path).where(F.col("order_date") == F.lit(day)).count() == 0


def test_classifier_beats_required_auc_on_later_orders(spark, work_root):
    scored = models.late_delivery_classifier(spark, data_dir("sf0.01"), work_root)
    labels = layers.compute_clean_lines(spark, data_dir("sf0.01")).where(
        F.col("late_delivery_risk").isNotNull() & (F.col("order_date") >= F.lit(models.TRAIN_BEFORE)))
    assert scored.count() == labels.count()
    j = scored.join(labels.select("order_id", "order_item_id", F.col("late_delivery_risk").cast("double")
                                  .alias("label")), ["order_id", "order_item_id"])
    assert j.count() == labels.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(j)
    assert auc >= 0.70
    assert os.path.isdir(os.path.join(work_root, "late_delivery_model"))


def test_forecast_beats_the_mean_of_the_last_four_weeks_on_held_out_weeks(spark):
    lines = layers.compute_clean_lines(spark, data_dir("sf0.01")).select(
        "category_name", "order_date", "order_item_quantity").cache()
    weekly = models.weekly_category_units(lines).toPandas().pivot(
        index="week_start", columns="category_name", values="units").fillna(0).sort_index()
    mine, plain = [], []
    for end in range(len(weekly) - 36, len(weekly) + 1, 4):
        past, held_out = weekly.iloc[: end - 4], weekly.iloc[end - 4: end]
        known = lines.where(F.col("order_date") < F.lit(held_out.index[0]))
        forecast = models.category_demand_forecast_of(known, until=held_out.index[0] - dt.timedelta(days=1)).toPandas().pivot(
            index="week_start", columns="category_name", values="forecast_units")
        assert list(forecast.index) == list(held_out.index)
        mine.append((forecast.reindex(columns=weekly.columns, fill_value=0) - held_out).abs().to_numpy().mean())
        plain.append((past.tail(4).mean() - held_out).abs().to_numpy().mean())
    assert np.mean(mine) < np.mean(plain)
    lines.unpersist()


def test_forecast_leaves_out_the_unfinished_week_and_joins_spellings(spark):
    # Made-up sales of ten units a week, and one unit on the Monday after (2024-03-04).
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * k + 6) for k in range(9)]
    rows = [("Lamps " if k % 2 else "Lamps", day, 10) for k, day in enumerate(days)]
    lines = spark.createDataFrame([*rows, ("Lamps", dt.date(2024, 3, 4), 1)],
                                  "category_name string, order_date date, order_item_quantity int")
    got = models.category_demand_forecast_of(lines, horizon=2).collect()
    assert sorted((r.category_name, r.week_start, r.forecast_units) for r in got) == [
        ("Lamps", dt.date(2024, 3, 4), 10.0), ("Lamps", dt.date(2024, 3, 11), 10.0)]


def test_segments_assign_each_customer_to_its_nearest_centre(spark):
    seg = models.customer_value_segments_of(layers.compute_clean_lines(spark, data_dir("sf0.01"))).toPandas()
    assert seg.customer_id.is_unique
    assert sorted(seg.segment.unique()) == list(range(1, models.SEGMENTS + 1))
    spend = seg.groupby("segment").monetary.mean()
    assert list(spend.sort_values(ascending=False).index) == list(range(1, models.SEGMENTS + 1))


def test_small_distinct_counts_are_exact(spark):
    values = spark.range(2_000_000).selectExpr("nullif(id % 20000, 0) as g", "id as v")
    counts = approx.with_distinct_estimate(values, ["g"], "v", "n")
    assert [tuple(r) for r in counts.groupBy("n").count().collect()] == [(100.0, 20_000)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, folder):
    views = spark.read.parquet(os.path.join(data_dir(folder), "product_views.parquet"))
    est = approx.approx_daily_visitors_of(views)
    exact = views.where(F.col("product_name").isNotNull()).groupBy(
        "product_name", F.to_date(F.col("event_time")).alias("day")).agg(
        F.count_distinct("visitor_ip").alias("n"), F.count(F.lit(1)).alias("views_exact"))
    j = est.join(exact, ["product_name", "day"], "full_outer").collect()
    for r in j:
        assert r.views == r.views_exact
        if r.n <= 100:
            assert r.visitors_estimate == r.n
        else:
            assert abs(r.visitors_estimate - r.n) <= 0.05 * r.n


def test_heavy_hitters_against_exact_counts(spark):
    views = spark.read.parquet(os.path.join(data_dir("sf0.01"), "product_views.parquet"))
    got = {r.product_name: r.views_estimate for r in approx.heavy_hitter_products_of(views).collect()}
    named = views.where(F.col("product_name").isNotNull())
    n = named.count()
    exact = {r.product_name: r["count"] for r in named.groupBy("product_name").count().collect()}
    assert {p for p, c in exact.items() if c > 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_dashboard_headline_numbers_match_the_reports(spark, work_root):
    from depotline.plans import reports
    src = data_dir("sf0.01")
    head = reports.dashboard_refresh(spark, src, work_root).first()
    kpis = reports.overview_kpis(spark, src).first()
    best = reports.best_shipping_mode(spark, src).first()
    assert (head.total_orders, head.total_late, head.overall_late_rate, head.best_mode) == (
        kpis.total_orders, kpis.total_late, kpis.overall_late_rate, best.best_mode)
    for name in ["delivery_report", "supplier_report", "shipping_report", "delivery_summary", "top_categories",
                 "shipping_mode_summary"]:
        assert spark.read.parquet(os.path.join(work_root, "reports", name)).count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_estimates_within_bounds(spark, folder):
    lines = layers.compute_clean_lines(spark, data_dir(folder))
    est = approx.approx_customers_per_market_of(lines)
    exact = lines.groupBy("market", F.trunc("order_date", "month").alias("month")).agg(
        F.count_distinct("customer_id").alias("n"))
    rows = est.join(exact, est["market"].eqNullSafe(exact["market"]) & (est["month"] == exact["month"]),
                    "full_outer").collect()
    assert rows and all(r.n is not None and r.customers_estimate is not None for r in rows)
    for r in rows:
        assert r.customers_estimate == r.n if r.n <= 100 else abs(r.customers_estimate - r.n) <= 0.05 * r.n


def test_day_quantiles_fall_within_the_rank_tolerance(spark):
    lines = layers.compute_clean_lines(spark, data_dir("sf0.01"))
    got = {(r.shipping_mode, r.market): r for r in approx.approx_shipping_day_quantiles_of(lines).collect()}
    groups = lines.where(F.col("days_shipping_real").isNotNull()).groupBy("shipping_mode", "market").agg(
        F.sort_array(F.collect_list("days_shipping_real")).alias("v")).collect()
    assert len(groups) == len(got)
    for g in groups:
        values, r = np.array(g.v), got[(g.shipping_mode, g.market)]
        n, tol = len(values), max(1, int(0.01 * len(values)))
        assert r.lines == n
        for target, q in ((0.5, r.p50_days), (0.9, r.p90_days)):
            lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
            assert lo - tol <= target * n <= hi + tol
