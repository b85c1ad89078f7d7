"""Checks on landed data: quarantine, manifest reconciliation, label spellings,
planned days, money arithmetic, repeated lines, late landings, the status feed
and the product table derived from the lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline import schema
from depotline.functions.dates import parse_local_date, utc_date
from depotline.functions.numeric import exact
from depotline.operators.joins import broadcast_if_small
from depotline.plans.layers import clean_lines, raw_lines
from depotline.plans.oracle_sql import CLEAN_LINES_CTE, parse_date_sql
from depotline.sources.tables import fresh_work_root, read_table, write_table

# Money columns of a line must agree within this many currency units.
MONEY_TOLERANCE = "0.011"


def quarantine_rows(lines: DataFrame, modes: DataFrame) -> DataFrame:
    """One row per landed line and load rule it fails; lines passing every rule are absent."""
    known = broadcast_if_small(modes.select(F.col("shipping_mode").alias("_known_mode")).distinct())
    j = lines.join(known, lines["shipping_mode"] == known["_known_mode"], "left")
    od, sd = F.col("order_date_raw"), F.col("shipping_date_raw")
    status, mode = F.col("delivery_status"), F.col("shipping_mode")
    null_text = F.lit(None).cast("string")

    def rule(reason: str, failed, value):
        return F.when(failed, F.struct(F.lit(reason).alias("reason"), value.alias("raw_value")))

    rules = F.array(
        rule("missing_order_id", F.col("order_id").isNull(), null_text),
        rule("missing_customer_id", F.col("customer_id").isNull(), null_text),
        rule("missing_order_date", od.isNull(), null_text),
        rule("bad_order_date", od.isNotNull() & parse_local_date(od).isNull(), od),
        rule("bad_shipping_date", sd.isNotNull() & parse_local_date(sd).isNull(), sd),
        rule("unknown_delivery_status", status.isNull() | ~status.isin(*schema.DELIVERY_STATUSES), status),
        rule("unknown_shipping_mode", mode.isNull() | F.col("_known_mode").isNull(), mode),
    )
    failed = j.select("order_id", "order_item_id", "landing_file", "landed_at",
                      F.filter(rules, lambda r: r.isNotNull()).alias("_failed"))
    return failed.select("order_id", "order_item_id", "landing_file", "landed_at",
                         F.explode("_failed").alias("_r")).select(
        "order_id", "order_item_id", "landing_file", "landed_at", "_r.reason", "_r.raw_value")


def raw_line_quarantine(spark: SparkSession, source_dir: str, work_root: str | None = None) -> DataFrame:
    """Write the quarantine table of failed load rules and return it as written."""
    root = work_root or fresh_work_root(spark, "raw_line_quarantine")
    rows = quarantine_rows(raw_lines(spark, source_dir), read_table(spark, source_dir, schema.SHIPPING_MODES))
    path = os.path.join(root, "quarantine")
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def landing_manifest_reconcile_of(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file in the manifest or the lines: declared and arrived rows, and a status."""
    arrived = lines.groupBy(F.col("landing_file").alias("file_name")).agg(F.count(F.lit(1)).alias("arrived"))
    declared = manifest.select("file_name", "declared_rows", F.lit(True).alias("_registered"))
    j = declared.join(arrived, "file_name", "full_outer")
    arrived_rows = F.coalesce(F.col("arrived"), F.lit(0)).cast("long")
    status = (F.when(F.col("_registered").isNull(), "unregistered")
              .when(arrived_rows == 0, "missing")
              .when(F.col("declared_rows") != arrived_rows, "count_mismatch")
              .otherwise("ok"))
    return j.select("file_name", "declared_rows", arrived_rows.alias("arrived_rows"), status.alias("status"))


def landing_manifest_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_manifest_reconcile_of(read_table(spark, source_dir, schema.LANDING_FILES),
                                         raw_lines(spark, source_dir))


def _tidy(c):
    """Text with white space trimmed at both ends, in lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def label_variant_audit_of(lines: DataFrame, modes: DataFrame) -> DataFrame:
    """Every raw delivery status and shipping mode spelling, its line count and standard label."""
    values = lines.select(
        F.explode(F.array(
            F.struct(F.lit("delivery_status").alias("field"), F.col("delivery_status").alias("value")),
            F.struct(F.lit("shipping_mode").alias("field"), F.col("shipping_mode").alias("value")),
        )).alias("v")).select("v.field", "v.value")
    g = values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("lines"))
    spark = lines.sparkSession
    statuses = spark.createDataFrame([(s,) for s in schema.DELIVERY_STATUSES], "standard string").select(
        F.lit("delivery_status").alias("field"), "standard")
    labels = statuses.unionByName(modes.select(F.lit("shipping_mode").alias("field"),
                                               F.col("shipping_mode").alias("standard")))
    labels = broadcast_if_small(labels.withColumn("_tidy", _tidy(F.col("standard"))))
    j = g.join(labels, (g["field"] == labels["field"]) & (_tidy(g["value"]) == labels["_tidy"]), "left")
    return j.select(g["field"], "value", "lines", "standard",
                    F.coalesce(F.col("value") == F.col("standard"), F.lit(False)).alias("is_standard"))


def label_variant_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_variant_audit_of(raw_lines(spark, source_dir), read_table(spark, source_dir, schema.SHIPPING_MODES))


def scheduled_days_check_of(lines: DataFrame, modes: DataFrame) -> DataFrame:
    """Line counts per shipping mode and planned days, against the mode's reference days."""
    g = lines.groupBy("shipping_mode", F.col("days_shipping_scheduled").alias("scheduled_days")).agg(
        F.count(F.lit(1)).alias("lines"))
    ref = broadcast_if_small(modes.select(F.col("shipping_mode").alias("_mode"),
                                          F.col("scheduled_days").alias("expected_days")))
    j = g.join(ref, g["shipping_mode"] == ref["_mode"], "left")
    return j.select("shipping_mode", "scheduled_days", "lines", "expected_days",
                    (F.col("scheduled_days") == F.col("expected_days")).alias("agrees"))


def scheduled_days_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return scheduled_days_check_of(raw_lines(spark, source_dir), read_table(spark, source_dir, schema.SHIPPING_MODES))


def money_consistency_check_of(lines: DataFrame) -> DataFrame:
    """Lines checked and failed per money rule, in exact decimal arithmetic."""
    tol = F.lit(MONEY_TOLERANCE).cast("decimal(10,3)")
    e = {c: exact(c) for c in ["sales", "product_price", "order_item_discount", "order_item_discount_rate",
                                "order_item_total", "order_profit_per_order", "order_item_profit_ratio"]}
    qty = F.col("order_item_quantity").cast("decimal(20,0)")
    rules = {
        "sales": (e["sales"], e["product_price"] * qty),
        "discount": (e["order_item_discount"], e["sales"] * e["order_item_discount_rate"]),
        "total": (e["order_item_total"], e["sales"] - e["order_item_discount"]),
        "profit": (e["order_profit_per_order"], e["order_item_total"] * e["order_item_profit_ratio"]),
    }
    aggs = []
    for name, (left, right) in rules.items():
        checked = left.isNotNull() & right.isNotNull()
        aggs += [F.count_if(checked).alias(f"{name}__checked"),
                 F.count_if(checked & (F.abs(left - right) > tol)).alias(f"{name}__failed")]
    wide = lines.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"{n}__checked").alias("lines_checked"),
                 F.col(f"{n}__failed").alias("lines_failed")) for n in rules
    ])).alias("r")).select("r.*")


def money_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return money_consistency_check_of(raw_lines(spark, source_dir))


def repeated_line_report_of(lines: DataFrame) -> DataFrame:
    """Order lines that arrived more than once: copies, versions, landing times, statuses."""
    # A digest stands for the content without landing columns, so descriptions and addresses are not shuffled.
    # Adding zero makes 0 of -0, which counts as the same amount.
    content = [(F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).cast("string").alias(c)
               for c, kind in lines.dtypes if c not in ("landing_file", "landed_at")]
    keyed = lines.where(F.col("order_id").isNotNull()).withColumn("_content", F.sha2(F.to_json(F.struct(*content)), 256))
    # First grouping: one row per distinct version of a line.
    versions = keyed.groupBy(*schema.LINE_KEY, "order_status", "_content").agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    g = versions.groupBy(*schema.LINE_KEY).agg(
        F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first_landed_at"), F.max("last").alias("last_landed_at"),
        # Bounded by the number of distinct order statuses.
        F.array_sort(F.collect_set("order_status")).alias("order_statuses"))
    return g.where(F.col("copies") > 1)


def repeated_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_line_report_of(raw_lines(spark, source_dir))


def late_arrival_report_of(lines: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per UTC landing day: lines, lines with a readable order date, and lines landing late."""
    day = utc_date("landed_at")
    lag = F.datediff(day, parse_local_date("order_date_raw"))
    return lines.groupBy(day.alias("landing_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(lag).alias("dated_lines"),
        F.count_if(lag > threshold_days).alias("late_lines"), F.max(lag).cast("int").alias("max_lag_days"))


def late_arrival_report(spark: SparkSession, source_dir: str, threshold_days: int = 7) -> DataFrame:
    return late_arrival_report_of(raw_lines(spark, source_dir), threshold_days)


def compact_status_feed(updates: DataFrame) -> DataFrame:
    """The latest change per order line (latest updated_at, then greatest update_id).

    Repeated rows share an update_id and count once. A plain aggregation: each
    map task already keeps one candidate per line before the shuffle.
    """
    cols = ["update_id", "order_status", "delivery_status", "days_shipping_real", "shipping_date_raw",
            "updated_at", "source"]
    latest = F.max_by(F.struct(*cols), F.struct("updated_at", "update_id"))
    g = updates.groupBy(*schema.LINE_KEY).agg(latest.alias("_u"), F.count_distinct("update_id").alias("changes"))
    return g.select(*schema.LINE_KEY, *[F.col(f"_u.{c}").alias(c) for c in cols], "changes")


def status_feed_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return compact_status_feed(read_table(spark, source_dir, schema.STATUS_UPDATES))


def product_dimension_of(lines: DataFrame) -> DataFrame:
    """The current product table: attributes from each product's latest landed line."""
    attrs = ["product_name", "product_price", "category_id", "category_name", "department_id", "department_name"]
    latest = F.max_by(F.struct(*attrs), F.struct("landed_at", "order_date", "order_id", "order_item_id"))
    g = lines.where(F.col("product_card_id").isNotNull()).groupBy("product_card_id").agg(
        latest.alias("_p"), F.count(F.lit(1)).alias("lines"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return g.select("product_card_id", *[F.col(f"_p.{c}").alias(c) for c in attrs],
                    "lines", "first_order_date", "last_order_date")


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_dimension_of(clean_lines(spark, source_dir))


_STATUS_LIST = ", ".join(f"'{s}'" for s in schema.DELIVERY_STATUSES)

RAW_LINE_QUARANTINE_SQL = f"""WITH q AS (
  SELECT l.*, m.shipping_mode AS known_mode,
    {parse_date_sql('order_date_raw')} AS od, {parse_date_sql('shipping_date_raw')} AS sd
  FROM order_lines_raw l LEFT JOIN (SELECT DISTINCT shipping_mode FROM shipping_modes) m
    ON l.shipping_mode = m.shipping_mode)
SELECT order_id, order_item_id, landing_file, landed_at, 'missing_order_id' AS reason, NULL::VARCHAR AS raw_value
  FROM q WHERE order_id IS NULL
UNION ALL SELECT order_id, order_item_id, landing_file, landed_at, 'missing_customer_id', NULL FROM q
  WHERE customer_id IS NULL
UNION ALL SELECT order_id, order_item_id, landing_file, landed_at, 'missing_order_date', NULL FROM q
  WHERE order_date_raw IS NULL
UNION ALL SELECT order_id, order_item_id, landing_file, landed_at, 'bad_order_date', order_date_raw FROM q
  WHERE order_date_raw IS NOT NULL AND od IS NULL
UNION ALL SELECT order_id, order_item_id, landing_file, landed_at, 'bad_shipping_date', shipping_date_raw FROM q
  WHERE shipping_date_raw IS NOT NULL AND sd IS NULL
UNION ALL SELECT order_id, order_item_id, landing_file, landed_at, 'unknown_delivery_status', delivery_status FROM q
  WHERE delivery_status IS NULL OR delivery_status NOT IN ({_STATUS_LIST})
UNION ALL SELECT order_id, order_item_id, landing_file, landed_at, 'unknown_shipping_mode', shipping_mode FROM q
  WHERE shipping_mode IS NULL OR known_mode IS NULL"""

LANDING_MANIFEST_RECONCILE_SQL = """WITH a AS (SELECT landing_file AS file_name, COUNT(*) AS arrived
  FROM order_lines_raw GROUP BY 1)
SELECT COALESCE(m.file_name, a.file_name) AS file_name, m.declared_rows,
  CAST(COALESCE(a.arrived, 0) AS BIGINT) AS arrived_rows,
  CASE WHEN m.file_name IS NULL THEN 'unregistered' WHEN COALESCE(a.arrived, 0) = 0 THEN 'missing'
       WHEN m.declared_rows <> a.arrived THEN 'count_mismatch' ELSE 'ok' END AS status
FROM landing_files m FULL OUTER JOIN a ON m.file_name = a.file_name"""

LABEL_VARIANT_AUDIT_SQL = f"""WITH v AS (
  SELECT 'delivery_status' AS field, delivery_status AS value, COUNT(*) AS lines FROM order_lines_raw GROUP BY 2
  UNION ALL SELECT 'shipping_mode', shipping_mode, COUNT(*) FROM order_lines_raw GROUP BY 2),
l AS (SELECT 'delivery_status' AS field, unnest([{_STATUS_LIST}]) AS standard
  UNION ALL SELECT 'shipping_mode', shipping_mode FROM shipping_modes)
SELECT v.field, v.value, v.lines, l.standard, COALESCE(v.value = l.standard, false) AS is_standard
FROM v LEFT JOIN l ON v.field = l.field
  AND lower(regexp_replace(v.value, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(l.standard, '^\\s+|\\s+$', '', 'g'))"""

SCHEDULED_DAYS_CHECK_SQL = """SELECT g.shipping_mode, g.scheduled_days, g.lines, m.scheduled_days AS expected_days,
  g.scheduled_days = m.scheduled_days AS agrees
FROM (SELECT shipping_mode, days_shipping_scheduled AS scheduled_days, COUNT(*) AS lines
      FROM order_lines_raw GROUP BY 1, 2) g
LEFT JOIN shipping_modes m ON g.shipping_mode = m.shipping_mode"""


def _money_rule(name: str, left: str, right: str, cols: list[str]) -> str:
    checked = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{name}' AS rule, COUNT(*) FILTER (WHERE {checked}) AS lines_checked, "
            f"COUNT(*) FILTER (WHERE {checked} AND abs(({left}) - ({right})) > 0.011) AS lines_failed "
            "FROM m")


_D = "CAST({} AS DECIMAL(30,10))"
MONEY_CONSISTENCY_CHECK_SQL = "WITH m AS (SELECT * FROM order_lines_raw)\n" + "\nUNION ALL ".join([
    _money_rule("sales", _D.format("sales"), f"{_D.format('product_price')} * order_item_quantity",
                ["sales", "product_price", "order_item_quantity"]),
    _money_rule("discount", _D.format("order_item_discount"),
                f"{_D.format('sales')} * {_D.format('order_item_discount_rate')}",
                ["order_item_discount", "sales", "order_item_discount_rate"]),
    _money_rule("total", _D.format("order_item_total"), f"{_D.format('sales')} - {_D.format('order_item_discount')}",
                ["order_item_total", "sales", "order_item_discount"]),
    _money_rule("profit", _D.format("order_profit_per_order"),
                f"{_D.format('order_item_total')} * {_D.format('order_item_profit_ratio')}",
                ["order_profit_per_order", "order_item_total", "order_item_profit_ratio"]),
])

REPEATED_LINE_REPORT_SQL = """WITH k AS (SELECT * FROM order_lines_raw WHERE order_id IS NOT NULL),
v AS (SELECT order_id, order_item_id, COUNT(*) AS n FROM (
        SELECT DISTINCT * EXCLUDE (landing_file, landed_at) FROM k) GROUP BY 1, 2)
SELECT k.order_id, k.order_item_id, COUNT(*) AS copies, ANY_VALUE(v.n) AS versions,
  MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at,
  COALESCE(list_sort(list(DISTINCT order_status) FILTER (WHERE order_status IS NOT NULL)), [])
    AS order_statuses
FROM k JOIN v ON k.order_id = v.order_id AND k.order_item_id IS NOT DISTINCT FROM v.order_item_id
GROUP BY 1, 2 HAVING COUNT(*) > 1"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH d AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, {parse_date_sql('order_date_raw')} AS od
  FROM order_lines_raw)
SELECT landing_day, COUNT(*) AS lines, COUNT(od) AS dated_lines,
  COUNT(*) FILTER (WHERE datediff('day', od, landing_day) > 7) AS late_lines,
  CAST(MAX(datediff('day', od, landing_day)) AS INT) AS max_lag_days
FROM d GROUP BY 1"""

STATUS_FEED_COMPACTION_SQL = """WITH u AS (SELECT DISTINCT * FROM order_status_updates)
SELECT order_id, order_item_id, arg_max(update_id, (updated_at, update_id)) AS update_id,
  arg_max(order_status, (updated_at, update_id)) AS order_status,
  arg_max(delivery_status, (updated_at, update_id)) AS delivery_status,
  arg_max(days_shipping_real, (updated_at, update_id)) AS days_shipping_real,
  arg_max(shipping_date_raw, (updated_at, update_id)) AS shipping_date_raw,
  MAX(updated_at) AS updated_at,
  arg_max(source, (updated_at, update_id)) AS source,
  COUNT(DISTINCT update_id) AS changes
FROM u GROUP BY 1, 2"""

PRODUCT_DIMENSION_SQL = f"""WITH {CLEAN_LINES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY product_card_id
        ORDER BY landed_at DESC, order_date DESC, order_id DESC, order_item_id DESC NULLS LAST) AS rn,
        COUNT(*) OVER (PARTITION BY product_card_id) AS lines,
        MIN(order_date) OVER (PARTITION BY product_card_id) AS first_order_date,
        MAX(order_date) OVER (PARTITION BY product_card_id) AS last_order_date
      FROM clean_lines WHERE product_card_id IS NOT NULL)
SELECT product_card_id, product_name, product_price, category_id, category_name, department_id, department_name,
  lines, first_order_date, last_order_date FROM r WHERE rn = 1"""


