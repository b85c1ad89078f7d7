"""What was known at earlier times: past states of the delivery mart, and the statuses that lines went through.

Lines are resent, so a table rebuilt today differs from the one published in an
earlier month. ``delivery_mart_history`` gives the figures of every month's end in
one pass. It rebuilds no month: each line version adds to the months from its
landing on, and takes the same off again in the month its successor lands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline import schema
from depotline.functions.dates import month_start, utc_date
from depotline.functions.numeric import mean, pct
from depotline.operators.cleaning import keep_latest_per_key
from depotline.plans.layers import bronze_lines, checked_lines, raw_lines
from depotline.plans.oracle_sql import BRONZE_CTE, LATEST_FIRST, pct_sql, round_sql
from depotline.sources.tables import read_table

MART_KEY = ["market", "order_region"]


def _running(name: str, by: list[str], order: str = "month") -> Column:
    """Sum of ``name`` over the rows of a group up to the current one."""
    return F.sum(name).over(Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))


def version_changes(bronze: DataFrame) -> DataFrame:
    """What each line version adds when it becomes current at a month's end, and takes off when it no longer is.

    Columns: market, order_region, order_id, month, lines, late, delay and delayed; delay is the sum of actual
    minus planned days over the ``delayed`` lines that have both. A version replaced in its own month is never
    current at a month's end.
    """
    landed = checked_lines(bronze).withColumn("month", month_start(utc_date("landed_at")))
    latest = keep_latest_per_key(landed, [*schema.LINE_KEY, "month"])
    delay = F.col("days_shipping_real") - F.col("days_shipping_scheduled")
    measures = {
        "lines": F.lit(1), "late": (F.col("delivery_status").eqNullSafe(schema.LATE)).cast("int"),
        "delay": F.coalesce(delay, F.lit(0)), "delayed": delay.isNotNull().cast("int"),
    }
    until = F.lead("month").over(Window.partitionBy(*schema.LINE_KEY).orderBy("month"))
    spans = latest.select(*MART_KEY, *schema.LINE_KEY, "month", *[m.alias(n) for n, m in measures.items()]).withColumn("until", until)
    ends = F.array(F.struct(F.col("month"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    return spans.select(*MART_KEY, "order_id", *measures, F.explode(ends).alias("end")).where("end.month is not null").select(
        *MART_KEY, "order_id", "end.month", *[(F.col(n) * F.col("end.sign")).alias(n) for n in measures])


def delivery_mart_history_of(bronze: DataFrame) -> DataFrame:
    """Orders, late orders, mean delay and late rate per market and region as of the end of every month of landings."""
    per_order = version_changes(bronze).groupBy(*MART_KEY, "order_id", "month").agg(
        *[F.sum(n).alias(n) for n in ("lines", "late", "delay", "delayed")])
    order = [*MART_KEY, "order_id"]
    counted = per_order.withColumns({"has_lines": _running("lines", order), "has_late": _running("late", order)})
    # An order counts while it has a line, and as late while it has a late one.
    now, before = (
        [(F.col(total) - taken > 0).cast("int") for total, taken in (("has_lines", own), ("has_late", late))]
        for own, late in ((F.lit(0), F.lit(0)), (F.col("lines"), F.col("late"))))
    steps = counted.select(
        *MART_KEY, "month", "lines", "delay", "delayed", (now[0] - before[0]).alias("orders"), (now[1] - before[1]).alias("late_orders"))
    measures = ["lines", "delay", "delayed", "orders", "late_orders"]
    monthly = steps.groupBy(*MART_KEY, "month").agg(*[F.sum(m).alias(m) for m in measures])

    # One row for each group and month, from the group's first to the last in which anything landed.
    last = bronze.agg(month_start(utc_date(F.max("landed_at"))).alias("last"))
    months = monthly.groupBy(*MART_KEY).agg(F.min("month").alias("first")).crossJoin(F.broadcast(last)).select(
        *MART_KEY, F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    zero = months.select("*", *[F.lit(0).cast("long").alias(m) for m in measures])
    filled = monthly.unionByName(zero).groupBy(*MART_KEY, "month").agg(*[F.sum(m).alias(m) for m in measures])
    state = filled.select(*MART_KEY, "month", *[_running(m, MART_KEY).alias(m) for m in measures]).where("lines > 0")
    return state.select(
        F.last_day("month").alias("snapshot_date"), *MART_KEY, F.col("orders").alias("total_orders"),
        F.col("late_orders").alias("late_deliveries"), mean("delay", "delayed", 2).alias("avg_shipping_delay_days"),
        pct("late_orders", "orders").alias("late_delivery_rate_pct"))


def delivery_mart_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery mart's main figures as each month's end would have reported them."""
    return delivery_mart_history_of(bronze_lines(raw_lines(spark, source_dir)))


# ---------------------------------------------------------------- order statuses over time

def status_stays(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """The time that each landed line spent in one order status after another.

    Columns: order_id, order_item_id, order_status, since, next_status and next_since (null for the last stay).
    Statuses come from every landed row of a line and from its changes in the feed. Of several at one instant, the
    change with the highest update_id counts, or without changes the highest status by code point. Changes of lines
    that never landed are left out. Repeated rows are combined before anything is sorted.
    """
    line = schema.LINE_KEY
    keyed = F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()
    landed = lines.select(*line, F.col("landed_at").alias("at"), "order_status", F.lit(None).cast("long").alias("update_id"), F.lit(True).alias("landed"))
    changed = updates.select(*line, F.col("updated_at").alias("at"), "order_status", "update_id", F.lit(False).alias("landed"))
    # Nulls compare lowest, so any change outranks a landed row.
    rank = F.when(F.col("order_status").isNotNull(), F.struct("update_id", "order_status"))
    instants = landed.unionAll(changed).where(keyed).groupBy(*line, "at").agg(
        F.max_by("order_status", rank).alias("order_status"), F.bool_or("landed").alias("landed"))
    of_line = Window.partitionBy(*line)
    found = instants.withColumn("landed", F.max("landed").over(of_line)).where("landed and order_status is not null")
    in_time = of_line.orderBy("at")
    starts = found.withColumn("before", F.lag("order_status").over(in_time)).where("before is null or before != order_status")
    return starts.select(
        *line, "order_status", F.col("at").alias("since"), F.lead("order_status").over(in_time).alias("next_status"),
        F.lead("at").over(in_time).alias("next_since"))


def status_transitions_of(stays: DataFrame) -> DataFrame:
    """For each pair of successive statuses: transitions, lines that made them, and mean hours in between."""
    moved = stays.where("next_status is not null")
    time = (F.unix_micros("next_since") - F.unix_micros("since")).cast("decimal(20,0)")
    # Per line first, so that no status pair has its lines listed in one place.
    per_line = moved.groupBy(F.col("order_status").alias("from_status"), F.col("next_status").alias("to_status"), *schema.LINE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(time).alias("micros"))
    return per_line.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("lines"),
        (F.sum("micros").cast("double") / F.sum("n") / 3.6e9).alias("mean_hours"))


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How lines move from one order status to the next, and how long each step takes."""
    return status_transitions_of(status_stays(
        raw_lines(spark, source_dir), read_table(spark, source_dir, schema.STATUS_UPDATES)))


_LATE_ORDERS = f"COUNT(DISTINCT CASE WHEN delivery_status = '{schema.LATE}' THEN order_id END)"

DELIVERY_MART_HISTORY_SQL = f"""WITH {BRONZE_CTE},
months AS (
  SELECT unnest(generate_series(date_trunc('month', MIN(landed_at AT TIME ZONE 'UTC')),
                                date_trunc('month', MAX(landed_at AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS month
  FROM bronze),
known AS (
  SELECT month, bronze.*, NULL AS shipping_date FROM bronze JOIN months
    ON (landed_at AT TIME ZONE 'UTC') < month + INTERVAL 1 MONTH
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY month, order_id, order_item_id ORDER BY {LATEST_FIRST}) = 1)
SELECT CAST(last_day(month) AS DATE) AS snapshot_date, market, order_region,
  COUNT(DISTINCT order_id) AS total_orders, {_LATE_ORDERS} AS late_deliveries,
  {round_sql('AVG(days_shipping_real - days_shipping_scheduled)', 2)} AS avg_shipping_delay_days,
  {pct_sql(_LATE_ORDERS, 'COUNT(DISTINCT order_id)')} AS late_delivery_rate_pct
FROM known GROUP BY month, market, order_region"""

ORDER_STATUS_TRANSITIONS_SQL = """WITH events AS (
  SELECT order_id, order_item_id, landed_at AS moment, order_status, NULL AS update_id FROM order_lines_raw
  UNION ALL
  SELECT order_id, order_item_id, updated_at, order_status, update_id FROM order_status_updates
  WHERE (order_id, order_item_id) IN (
    SELECT (order_id, order_item_id) FROM order_lines_raw WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)),
instants AS (
  SELECT * FROM events WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND order_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id, moment
                             ORDER BY update_id DESC NULLS LAST, order_status DESC) = 1),
starts AS (
  SELECT * FROM instants QUALIFY order_status IS DISTINCT FROM
    lag(order_status) OVER (PARTITION BY order_id, order_item_id ORDER BY moment)),
steps AS (
  SELECT *, lead(order_status) OVER w AS to_status, lead(moment) OVER w AS until FROM starts
  WINDOW w AS (PARTITION BY order_id, order_item_id ORDER BY moment))
SELECT order_status AS from_status, to_status, COUNT(*) AS transitions,
  COUNT(DISTINCT (order_id, order_item_id)) AS lines,
  CAST(SUM(epoch_us(until) - epoch_us(moment)) AS DOUBLE) / COUNT(*) / 3.6e9 AS mean_hours
FROM steps WHERE to_status IS NOT NULL GROUP BY 1, 2"""
