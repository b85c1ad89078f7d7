"""Learned models over clean order lines: late-delivery classifier, weekly demand
forecast per category, and customer value segments.

All three are Spark jobs end to end: features are DataFrame expressions,
fitting runs on Spark ML estimators or on grouped aggregates, and scoring is a
distributed transform. Fitted models are saved under the job's work folder so
later orders can be scored without refitting.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.functions.dates import week_start
from depotline.functions.numeric import exact
from depotline.plans.layers import clean_lines
from depotline.sources.tables import fresh_work_root

# ---------------------------------------------------------------- late delivery

TRAIN_BEFORE = dt.date(2017, 7, 1)

# Known when the order is placed; never real days, statuses, shipping date or the label.
CATEGORICAL = ["shipping_mode", "market", "order_region", "order_country", "customer_segment", "order_type",
               "category_name", "department_name"]
NUMERIC = ["days_shipping_scheduled", "order_item_quantity", "product_price", "order_item_product_price",
           "order_item_discount_rate", "order_item_discount", "sales"]


def order_time_features(lines: DataFrame) -> DataFrame:
    """Add calendar features of the order date."""
    return lines.withColumns({
        "order_month": F.month("order_date").cast("double"),
        "order_weekday": F.dayofweek("order_date").cast("double"),
    })


def late_delivery_pipeline() -> Pipeline:
    """Indexing, one-hot encoding, imputation and a gradient-boosted tree classifier."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    onehot = [f"{c}_vec" for c in CATEGORICAL]
    numeric_in = NUMERIC + ["order_month", "order_weekday"]
    numeric_out = [f"{c}_num" for c in numeric_in]
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        Imputer(inputCols=numeric_in, outputCols=numeric_out, strategy="median"),
        VectorAssembler(inputCols=onehot + numeric_out, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=5, seed=7),
    ]
    return Pipeline(stages=stages)


def _as_features(lines: DataFrame) -> DataFrame:
    cast = {c: F.col(c).cast("double") for c in NUMERIC}
    return order_time_features(lines.withColumns(cast))


#: Training lines per task. Fitting holds each as a wide row in memory, many times its size in the stored table.
TRAINING_ROWS = 200_000


def spread_rows(rows: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """``rows`` dealt evenly to more partitions if they have more than ``most`` each."""
    wanted = -(-rows.count() // most)
    return rows.repartition(wanted) if wanted > rows.rdd.getNumPartitions() else rows


def fit_late_delivery(lines: DataFrame, cutoff: dt.date = TRAIN_BEFORE) -> PipelineModel:
    """Fit on clean lines ordered before ``cutoff`` that carry the late-risk label."""
    train = _as_features(lines.where(F.col("late_delivery_risk").isNotNull() & (F.col("order_date") < F.lit(cutoff))))
    train = train.select(*CATEGORICAL, *NUMERIC, "order_month", "order_weekday", F.col("late_delivery_risk").cast("double").alias("label"))
    return late_delivery_pipeline().fit(spread_rows(train))


def score_late_delivery(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Probability of late delivery for each line."""
    scored = model.transform(_as_features(lines))
    return scored.select("order_id", "order_item_id",
                         vector_to_array("probability")[1].alias("late_probability"))


def late_delivery_classifier(spark: SparkSession, source_dir: str, work_root: str | None = None,
                             cutoff: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Train on lines before ``cutoff``, save the model, and score every labelled line from ``cutoff`` on."""
    root = work_root or fresh_work_root(spark, "late_delivery_classifier")
    labelled = clean_lines(spark, source_dir).where(F.col("late_delivery_risk").isNotNull())
    model = fit_late_delivery(labelled, cutoff)
    path = os.path.join(root, "late_delivery_model")
    model.write().overwrite().save(path)
    test = labelled.where(F.col("order_date") >= F.lit(cutoff))
    return score_late_delivery(PipelineModel.load(path), test)


# ---------------------------------------------------------------- weekly demand forecast

FORECAST_WEEKS = 4
#: Weeks after which a past week counts half as much towards a category's level.
HALF_LIFE_WEEKS = 26


def weekly_category_units(lines: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Units sold per category and finished week, with zero-unit weeks filled in.

    Spellings that differ in spaces are one category. A week counts once the
    data reaches its Sunday; ``until`` is the last day covered, by default that of the last order. Each category's calendar runs from its first week
    to the last of the data; it is generated per category with ``sequence`` (one
    row per week), not by pairing every category with every week.
    """
    name = F.trim(F.regexp_replace("category_name", r"\s+", " "))
    # A one-row aggregate.
    covered = F.coalesce(F.lit(until).cast("date"), F.max("order_date"))
    last = lines.agg(F.date_sub(week_start(F.date_add(covered, 1)), 7).alias("last_week"))
    weekly = lines.where(F.col("category_name").isNotNull()).groupBy(
        name.alias("category_name"), week_start("order_date").alias("week_start")).agg(
        F.coalesce(F.sum("order_item_quantity"), F.lit(0)).cast("long").alias("units"))
    spans = weekly.groupBy("category_name").agg(F.min("week_start").alias("first_week")).join(
        F.broadcast(last), F.col("first_week") <= F.col("last_week"))
    calendar = spans.select("category_name", F.explode(
        F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return calendar.join(weekly, ["category_name", "week_start"], "left").select(
        "category_name", "week_start", F.coalesce("units", F.lit(0)).cast("long").alias("units"))


def month_factors(weekly: DataFrame) -> DataFrame:
    """How far each month's sales lie above or below the straight trend of all sales; twelve rows at most."""
    totals = weekly.groupBy("week_start").agg(F.sum("units").cast("double").alias("units")).withColumn(
        "week", F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7)
    # A one-row aggregate.
    line = totals.agg(F.regr_slope("units", "week").alias("slope"), F.regr_intercept("units", "week").alias("base"))
    expected = F.coalesce(F.col("base") + F.col("slope") * F.col("week"), F.col("units"))
    factor = F.try_divide(F.sum("units"), F.sum(expected))
    months = totals.crossJoin(F.broadcast(line)).groupBy(F.month("week_start").alias("month")).agg(
        factor.alias("factor"))
    return months.where("factor > 0")


def category_demand_forecast_of(lines: DataFrame, horizon: int = FORECAST_WEEKS,
                                half_life: float = HALF_LIFE_WEEKS, until: dt.date | None = None) -> DataFrame:
    """Units per category for each of the ``horizon`` weeks after the last finished one.

    A category's level is the mean of all its weeks, each freed of its month's
    factor and weighted by age. The forecast is that level times the factor of
    the month ahead. A month without sales so far has the factor one.
    """
    weekly = weekly_category_units(lines, until)
    factors = F.broadcast(month_factors(weekly))
    factor = F.coalesce("factor", F.lit(1.0))
    ends = F.broadcast(weekly.agg(F.max("week_start").alias("last_week")))
    aged = weekly.crossJoin(ends).withColumn("month", F.month("week_start")).join(factors, "month", "left")
    weight = F.pow(F.lit(0.5), F.datediff("last_week", "week_start") / 7 / half_life)
    level = aged.groupBy("category_name", "last_week").agg(
        (F.sum(weight * F.col("units") / factor) / F.sum(weight)).alias("level"))
    ahead = level.withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "week_start", F.date_add("last_week", F.col("weeks_ahead") * 7)).withColumn("month", F.month("week_start"))
    return ahead.join(factors, "month", "left").select(
        "category_name", "week_start", "weeks_ahead", F.round(F.col("level") * factor, 2).alias("forecast_units"),
        F.round("level", 4).alias("weekly_level"), F.round(factor, 4).alias("month_factor"))


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_demand_forecast_of(clean_lines(spark, source_dir))


# ---------------------------------------------------------------- customer value segments

SEGMENTS = 4


def rfm_features(lines: DataFrame) -> DataFrame:
    """Recency (days before the last order date in the data), frequency and spend per customer."""
    per_customer = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum(exact("sales")), F.lit(0).cast("decimal(38,10)")).cast("double").alias("monetary"))
    as_of = lines.agg(F.max("order_date").alias("_as_of"))
    # as_of is a one-row aggregate.
    j = per_customer.withColumn("_one", F.lit(1)).join(F.broadcast(as_of.withColumn("_one", F.lit(1))), "_one")
    return j.select("customer_id", F.datediff("_as_of", "_last").cast("int").alias("recency_days"),
                    "frequency", F.round("monetary", 2).alias("monetary"))


def customer_value_segments_of(lines: DataFrame, k: int = SEGMENTS, seed: int = 11) -> DataFrame:
    """k-means over standardized log recency, frequency and spend; segments numbered by mean spend.

    Segment 1 holds the customers with the highest mean spend. ``distance``
    is each customer's distance to its segment centre in the scaled space.
    """
    feats = rfm_features(lines)
    logged = feats.withColumns({
        "_r": F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")),
        "_f": F.log1p(F.col("frequency").cast("double")),
        "_m": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
    })
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(logged)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="_cluster").fit(scaled)
    clustered = model.transform(scaled)
    centers = model.clusterCenters()
    spark = lines.sparkSession
    # k cluster centres: a table of k rows.
    centre_df = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centers)],
                                      "_cluster int, _centre array<double>")
    spend = clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_spend"))
    order = spend.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("_spend"), "_cluster")))
    labels = order.join(centre_df, "_cluster").select("_cluster", "segment", "_centre")
    out = clustered.join(F.broadcast(labels), "_cluster")
    arr = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.sequence(F.lit(0), F.lit(2)), F.lit(0.0),
                              lambda acc, i: acc + F.pow(arr[i] - F.col("_centre")[i], 2)))
    return out.select("customer_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency",
                      "monetary", F.round(dist, 6).alias("distance"))


def customer_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_value_segments_of(clean_lines(spark, source_dir))
