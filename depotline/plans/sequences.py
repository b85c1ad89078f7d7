"""Visitor sessions from the access log and customer address history from orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline import schema
from depotline.functions.dates import parse_local_time, utc_date
from depotline.operators.sequences import segment_rows
from depotline.plans.layers import clean_lines
from depotline.plans.oracle_sql import CLEAN_LINES_CTE
from depotline.sources.tables import read_table

SESSION_GAP_SECONDS = 30 * 60


def visitor_sessions_of(views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each visitor's requests cut into sessions by more than ``gap_seconds`` of inactivity."""
    rows = views.dropDuplicates().withColumn("_t", F.unix_micros("event_time"))
    gap_us = gap_seconds * 1_000_000

    def new_session(prev, cur):
        return (cur["_t"] - prev["_t"]) > gap_us

    seg = segment_rows(rows, ["visitor_ip"], utc_date("event_time"), ["_t"], ["_t"], new_session, "_session")
    g = seg.groupBy("visitor_ip", F.col("_session._t").alias("_start")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("requests"), F.count_distinct("product_name").alias("products"),
        F.count("product_name").alias("product_pages"))
    return g.select("visitor_ip", "session_start", "session_end", "requests", "products", "product_pages")


def visitor_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitor_sessions_of(read_table(spark, source_dir, schema.PRODUCT_VIEWS))


ADDRESS = ["customer_city", "customer_state", "customer_zipcode"]


def customer_address_history_of(lines: DataFrame) -> DataFrame:
    """Runs of equal (city, state, zip code) per customer in order-time order, with validity periods."""
    rows = lines.where(F.col("customer_id").isNotNull()).withColumn("_order_time", parse_local_time("order_date_raw"))

    def changed(prev, cur):
        same = F.lit(True)
        for c in ADDRESS:
            same = same & prev[c].eqNullSafe(cur[c])
        return ~same

    seg = segment_rows(rows, ["customer_id"], F.col("order_date"), ["_order_time", "order_id", "order_item_id"],
                       ADDRESS, changed, "_run")
    runs = seg.groupBy("customer_id", "_run").agg(
        F.min_by(F.struct(*ADDRESS), F.struct("_order_time", "order_id", "order_item_id")).alias("_addr"),
        F.count(F.lit(1)).alias("lines"))
    # One row per run: a customer's partition holds its address changes only.
    w = Window.partitionBy("customer_id").orderBy("_run")
    valid_from = F.col("_run._order_time")
    out = runs.select("customer_id", *[F.col(f"_addr.{c}").alias(c) for c in ADDRESS],
                      valid_from.alias("valid_from"), F.lead(valid_from).over(w).alias("valid_to"), "lines")
    return out.select("customer_id", *ADDRESS, "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), "lines")


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_address_history_of(clean_lines(spark, source_dir))


VISITOR_SESSIONS_SQL = """WITH v AS (SELECT DISTINCT * FROM product_views),
o AS (SELECT *, lag(event_time) OVER (PARTITION BY visitor_ip ORDER BY event_time) AS prev FROM v),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY visitor_ip ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o)
SELECT visitor_ip, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS requests,
  COUNT(DISTINCT product_name) AS products, COUNT(product_name) AS product_pages
FROM s GROUP BY visitor_ip, sid"""

CUSTOMER_ADDRESS_HISTORY_SQL = f"""WITH {CLEAN_LINES_CTE},
r AS (SELECT customer_id, customer_city, customer_state, customer_zipcode, order_id, order_item_id,
        strptime(order_date_raw, '%m/%d/%Y %H:%M') AS t FROM clean_lines),
l AS (SELECT *, lag(customer_city) OVER w AS pc, lag(customer_state) OVER w AS ps,
        lag(customer_zipcode) OVER w AS pz, row_number() OVER w AS rn FROM r
      WINDOW w AS (PARTITION BY customer_id ORDER BY t, order_id, order_item_id NULLS FIRST)),
s AS (SELECT *, SUM(CASE WHEN rn = 1 OR pc IS DISTINCT FROM customer_city OR ps IS DISTINCT FROM customer_state
        OR pz IS DISTINCT FROM customer_zipcode THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id
        ORDER BY t, order_id, order_item_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run FROM l),
g AS (SELECT customer_id, run, ANY_VALUE(customer_city) AS customer_city, ANY_VALUE(customer_state) AS customer_state,
        ANY_VALUE(customer_zipcode) AS customer_zipcode, MIN(t) AS valid_from, COUNT(*) AS lines
      FROM s GROUP BY customer_id, run)
SELECT customer_id, customer_city, customer_state, customer_zipcode, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY run) AS valid_to,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY run) IS NULL AS is_current, lines
FROM g"""
