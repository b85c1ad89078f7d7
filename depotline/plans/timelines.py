"""Orders and deliveries on a time line: what was known before each order, lines under way, and time to delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline import schema
from depotline.functions.dates import month_start, parse_local_time, utc_date
from depotline.functions.numeric import exact, pct, rounded
from depotline.operators.sequences import running_totals
from depotline.plans.layers import clean_lines
from depotline.plans.oracle_sql import CLEAN_LINES_CTE, pct_sql


# ---------------------------------------------------------------- customer history before each order

def customer_history_features_of(lines: DataFrame) -> DataFrame:
    """For each order, what was known of its customer just before: orders, spend, last visit and late deliveries.

    Each order first asks, and then adds to what later orders see: itself a second later, and its lines from the
    day after they were shipped. Asking and adding are rows of one time line per customer, on which totals run.
    Orders of the same minute do not see each other.
    """
    per_day = lines.groupBy("customer_id", "order_id", "shipping_date").agg(
        F.min(parse_local_time("order_date_raw")).alias("time"), F.sum(exact("sales")).alias("spend"),
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("delivery_status") == schema.LATE).alias("late"))
    # An order's lines by shipping date: a few entries, however many lines it has.
    orders = per_day.groupBy("customer_id", "order_id").agg(
        F.min("time").alias("order_time"), F.sum("spend").alias("spend"),
        F.collect_list(F.struct("shipping_date", "lines", "late")).alias("shipped"))

    start = F.unix_seconds("order_time")
    names = ["at", "asks", "orders", "spend", "last", "lines", "late"]
    kinds = ["long", "boolean", "long", "decimal(38,10)", "long", "long", "long"]

    def entry(**values):
        return F.struct(*[F.lit(values.get(n)).cast(k).alias(n) for n, k in zip(names, kinds)])

    def known(part):
        after_shipping = (F.unix_date(part["shipping_date"]).cast("long") + 1) * 86400
        return entry(at=F.greatest(start + 1, after_shipping), asks=F.lit(False), lines=part["lines"], late=part["late"])

    dated = F.filter("shipped", lambda part: part["shipping_date"].isNotNull())
    own = F.array(entry(at=start, asks=F.lit(True)), entry(at=start + 1, asks=F.lit(False), orders=F.lit(1), spend=F.col("spend"), last=start))
    events = orders.select("customer_id", "order_id", "order_time", F.explode(F.concat(own, F.transform(dated, known))).alias("e")).select(
        "customer_id", "order_id", "order_time", "e.*")
    month = F.trunc(F.timestamp_seconds("at"), "month")
    seen = running_totals(events, ["customer_id"], month, ["at", "asks"], {
        "prior_orders": "sum(orders)", "prior": "sum(spend)", "last_time": "max(last)", "known": "sum(lines)", "known_late": "sum(late)"})
    known_lines = F.coalesce("known", F.lit(0)).cast("long")
    return seen.where("asks").select(
        "customer_id", "order_id", "order_time", F.coalesce("prior_orders", F.lit(0)).cast("long").alias("prior_orders"),
        rounded(F.coalesce("prior", F.lit(0).cast("decimal(38,10)")), 2).alias("prior_spend"),
        F.datediff(utc_date("order_time"), utc_date(F.timestamp_seconds("last_time"))).alias("days_since_last"),
        known_lines.alias("known_lines"), pct(F.coalesce("known_late", F.lit(0)), known_lines).alias("prior_late_pct"))


def customer_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_history_features_of(clean_lines(spark, source_dir))


# ---------------------------------------------------------------- lines under way

def lines_in_transit_of(lines: DataFrame) -> DataFrame:
    """Per region, the most lines under way at one moment, when that began, and when the number changed again.

    A line is under way from its order time up to its shipping time. Beginnings and ends are first combined per
    minute, so a region has no more rows than minutes; their running sum is the number under way.
    """
    sent = lines.where(~F.col("delivery_status").eqNullSafe(schema.CANCELED)).select(
        "order_region", parse_local_time("order_date_raw").alias("start"), parse_local_time("shipping_date_raw").alias("end")
    ).where("end > start")
    ends = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = sent.select("order_region", F.explode(ends).alias("e")).groupBy("order_region", "e.at").agg(
        F.sum("e.change").alias("change"), F.count_if(F.col("e.change") > 0).alias("begun")).withColumnRenamed("at", "moment")
    level = running_totals(changes, ["order_region"], month_start(utc_date("moment")), ["moment"], {"under_way": "sum(change)"})
    best = F.struct("under_way", -F.unix_seconds("moment"))
    peaks = level.groupBy("order_region").agg(
        F.sum("begun").alias("lines"), F.max("under_way").alias("peak_lines"), F.max_by("moment", best).alias("peak_start"))
    later = changes.where("change != 0").select(F.col("order_region").alias("region"), "moment")
    after = F.col("order_region").eqNullSafe(F.col("region")) & (F.col("moment") > F.col("peak_start"))
    return peaks.join(later, after).groupBy("order_region", "lines", "peak_lines", "peak_start").agg(F.min("moment").alias("peak_end"))


def lines_in_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines_in_transit_of(clean_lines(spark, source_dir))


# ---------------------------------------------------------------- time to delivery

def delivery_time_curve_of(lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per shipping mode, the share of lines not yet delivered after each number of days (product-limit estimate).

    Lines still open on ``as_of`` (default: the day of the last order) count for as long as they were watched. So
    the many recent, still open lines do not make deliveries look quicker than they are.
    """
    end = lines.agg((F.max("order_date") if as_of is None else F.lit(as_of)).alias("as_of"))  # one row
    seen = lines.crossJoin(F.broadcast(end)).where("order_date <= as_of")
    seen = seen.where(~F.col("delivery_status").eqNullSafe(schema.CANCELED) & F.expr("shipping_date is null or shipping_date >= order_date"))
    done = F.coalesce(F.col("shipping_date") <= F.col("as_of"), F.lit(False))
    days = F.datediff(F.when(done, F.col("shipping_date")).otherwise(F.col("as_of")), "order_date")
    per_day = seen.groupBy("shipping_mode", days.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(done).alias("delivered"))
    # From here on there is one row per mode and number of days.
    mode = Window.partitionBy("shipping_mode")
    at_risk = F.sum("lines").over(mode.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    steps = per_day.withColumn("at_risk", at_risk).where("delivered > 0")
    left = 1 - F.col("delivered") / F.col("at_risk")
    return steps.select("shipping_mode", "day", "at_risk", "delivered",
                        F.product(left).over(mode.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("open_share"))


def delivery_time_curve(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return delivery_time_curve_of(clean_lines(spark, source_dir), as_of)


def _time_sql(column: str) -> str:
    """The UTC moment of a date text; rows reach it only where the text fits the pattern."""
    return f"try_strptime({column}, '%m/%d/%Y %H:%M') AT TIME ZONE 'UTC'"


CUSTOMER_HISTORY_FEATURES_SQL = f"""WITH {CLEAN_LINES_CTE},
timed AS (
  SELECT *, MIN({_time_sql('order_date_raw')}) OVER (PARTITION BY customer_id, order_id) AS order_time FROM clean_lines),
orders AS (SELECT DISTINCT customer_id, order_id, order_time FROM timed)
SELECT o.customer_id, o.order_id, o.order_time, COUNT(DISTINCT e.order_id) AS prior_orders,
  CAST(ROUND(COALESCE(SUM(CAST(e.sales AS DECIMAL(30,10))), 0), 2) AS DOUBLE) AS prior_spend,
  CAST(date_diff('day', CAST(MAX(e.order_time) AS DATE), CAST(o.order_time AS DATE)) AS INTEGER) AS days_since_last,
  COUNT(*) FILTER (WHERE e.shipping_date < CAST(o.order_time AS DATE)) AS known_lines,
  {pct_sql(f"COUNT(*) FILTER (WHERE e.shipping_date < CAST(o.order_time AS DATE) AND e.delivery_status = '{schema.LATE}')",
           "COUNT(*) FILTER (WHERE e.shipping_date < CAST(o.order_time AS DATE))")} AS prior_late_pct
FROM orders o LEFT JOIN timed e ON e.customer_id = o.customer_id AND e.order_time < o.order_time
GROUP BY o.customer_id, o.order_id, o.order_time"""

LINES_IN_TRANSIT_SQL = f"""WITH {CLEAN_LINES_CTE},
sent AS (
  SELECT order_region, {_time_sql('order_date_raw')} AS begun, {_time_sql('shipping_date_raw')} AS done FROM clean_lines
  WHERE delivery_status IS DISTINCT FROM '{schema.CANCELED}' AND shipping_date IS NOT NULL),
moments AS (
  SELECT order_region, unnest([begun, done]) AS moment, unnest([1, -1]) AS change FROM sent WHERE done > begun),
changes AS (SELECT order_region, moment, SUM(change) AS change FROM moments GROUP BY ALL HAVING SUM(change) != 0),
levels AS (
  SELECT *, SUM(change) OVER w AS level, lead(moment) OVER w AS until FROM changes
  WINDOW w AS (PARTITION BY order_region ORDER BY moment))
SELECT order_region, (SELECT COUNT(*) FROM sent WHERE done > begun AND order_region IS NOT DISTINCT FROM l.order_region) AS lines,
  CAST(level AS BIGINT) AS peak_lines, moment AS peak_start, until AS peak_end
FROM levels l QUALIFY row_number() OVER (PARTITION BY order_region ORDER BY level DESC, moment) = 1"""

DELIVERY_TIME_CURVE_SQL = f"""WITH {CLEAN_LINES_CTE},
seen AS (
  SELECT shipping_mode, COALESCE(shipping_date <= as_of, FALSE) AS done,
    CASE WHEN shipping_date <= as_of THEN shipping_date ELSE as_of END - order_date AS day
  FROM clean_lines, (SELECT MAX(order_date) AS as_of FROM clean_lines)
  WHERE delivery_status IS DISTINCT FROM '{schema.CANCELED}' AND (shipping_date IS NULL OR shipping_date >= order_date)),
steps AS (
  SELECT s.shipping_mode, s.day, COUNT(*) AS delivered,
    (SELECT COUNT(*) FROM seen r WHERE r.shipping_mode IS NOT DISTINCT FROM s.shipping_mode AND r.day >= s.day) AS at_risk
  FROM seen s WHERE done GROUP BY s.shipping_mode, s.day)
SELECT shipping_mode, CAST(day AS INTEGER) AS day, at_risk, delivered,
  product(1 - delivered / at_risk) OVER (PARTITION BY shipping_mode ORDER BY day) AS open_share
FROM steps"""
