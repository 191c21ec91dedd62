"""Learned and approximate jobs: fare prediction, pickup clusters, demand
forecast, and free-form time parsing.

Training uses Spark MLlib, which fits on partitioned data with distributed
aggregations; nothing is collected to the driver except model parameters.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farestream import session
from farestream.functions import free_times, geo, quality, times
from farestream.plans.tables import table

# Trips whose key ends in this digit are held out for scoring.
HOLD_OUT_DIGIT = "0"

FARE_FEATURES = [
    "distance_km",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "hour",
    "weekday",
    "year",
    "month",
]

# Number of pickup clusters, and steps after which centres that still move are an error.
CLUSTERS = 12
MOST_STEPS = 1_000

# Trips that one task of the training holds.
TRIPS_PER_TASK = 250_000

FORECAST_DAYS = 7


def fare_features(trips: DataFrame) -> DataFrame:
    """Feature columns of trip rows: distance, points, UTC time parts, count."""
    at = times.instant(F.col("pickup_datetime"))
    return trips.withColumns(
        {
            "distance_km": geo.trip_km(),
            "hour": F.hour(at).cast("double"),
            "weekday": F.dayofweek(at).cast("double"),
            "year": F.year(at).cast("double"),
            "month": F.month(at).cast("double"),
        }
    )


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows that pass every validity rule."""
    return table(spark, data_dir, "taxi_fares").where(quality.rule_flags()["valid"]).dropDuplicates()


def spread(train: DataFrame) -> DataFrame:
    """Training rows in so many partitions that none holds much more than ``TRIPS_PER_TASK``.

    Every step of a training reads them all again, and a shuffle alone has a fixed number of partitions."""
    tasks = math.ceil(train.count() / TRIPS_PER_TASK)
    return train.repartition(tasks) if tasks > train.sparkSession.sparkContext.defaultParallelism else train


def train_fare_model(train: DataFrame, *, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees predicting ``fare_amount`` from the features."""
    assembler = VectorAssembler(inputCols=FARE_FEATURES, outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="fare_amount", maxIter=40, maxDepth=5, stepSize=0.2, seed=seed
    )
    return Pipeline(stages=[assembler, gbt]).fit(fare_features(spread(train)))


def score_fares(model: PipelineModel, trips: DataFrame) -> DataFrame:
    return model.transform(fare_features(trips)).select("key", F.col("prediction").alias("predicted_fare"))


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on valid trips, save the model for scoring new trips, reload it
    and predict the fares of the held-out trips (keys ending in 0)."""
    target = f"{session.run_folder(spark, 'fare-model')}/model"
    rows = valid_trips(spark, data_dir)
    held_out = F.substring(F.col("key"), -1, 1) == HOLD_OUT_DIGIT
    model = train_fare_model(rows.where(~held_out))
    model.write().save(target)
    return score_fares(PipelineModel.load(target), rows.where(held_out))


def pickup_clusters(spark: SparkSession, data_dir: str, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """Group pickup points of the service area into ``k`` clusters with
    k-means, iterating until centres move less than the tolerance.

    One row per cluster: its centre, its trips and its mean fare."""
    session.shared_root(spark)
    trips = table(spark, data_dir, "taxi_fares")
    points = trips.where(geo.area_predicate(F.col("pickup_longitude"), F.col("pickup_latitude")))
    assembled = VectorAssembler(inputCols=["pickup_longitude", "pickup_latitude"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=MOST_STEPS, tol=1e-6, initMode="k-means||").fit(assembled)
    if model.summary.numIter >= MOST_STEPS:
        raise RuntimeError(f"cluster centres still move after {MOST_STEPS} steps")
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster INT, centre_longitude DOUBLE, centre_latitude DOUBLE",
    )
    sizes = model.transform(assembled).groupBy(F.col("prediction").alias("cluster")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("average_fare")
    )
    return centres.join(sizes, "cluster", "left").select(
        "cluster", "centre_longitude", "centre_latitude", F.coalesce("trips", F.lit(0)).alias("trips"), "average_fare"
    )


def forecast_trips(daily: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Trips per cell for each of the ``days`` days after the last one of ``daily``, which has
    the past ``trips`` per ``date``, ``cell_x`` and ``cell_y``.

    A day ahead is taken to be like the median of all past days of its weekday, so a single
    holiday or outage does not move it, and each cell has its share in all past trips.  Dates
    with under a tenth of the usual trips at either end of the history are taken for mistyped
    ones and do not stretch it."""
    spark = daily.sparkSession
    totals = daily.groupBy("date").agg(F.sum("trips").alias("trips"))
    usual, total = totals.agg(F.median("trips"), F.sum("trips")).first()
    if not total:
        return spark.createDataFrame([], "date DATE, cell_x BIGINT, cell_y BIGINT, forecast_trips DOUBLE")
    first, last = totals.where(F.col("trips") * 10 >= usual).agg(F.min("date"), F.max("date")).first()
    calendar = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    past = calendar.join(totals, "date", "left").groupBy(F.dayofweek("date").alias("weekday"))
    levels = {r.weekday: r.level for r in past.agg(F.median(F.coalesce("trips", F.lit(0))).alias("level")).collect()}
    dates = [last + timedelta(i) for i in range(1, days + 1)]
    ahead = F.array(*[F.struct(F.lit(d).alias("date"), F.lit(levels.get(d.isoweekday() % 7 + 1, 0.0)).alias("level")) for d in dates])
    cells = daily.groupBy("cell_x", "cell_y").agg((F.sum("trips") / total).alias("share")).withColumn("day", F.explode(ahead))
    return cells.select("day.date", "cell_x", "cell_y", (F.col("day.level") * F.col("share")).alias("forecast_trips"))


def cell_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the lake per pickup date and cell of the service area."""
    rows = table(spark, data_dir, "lake_trips").where(F.col("pickup_datetime").isNotNull())
    rows = rows.where(geo.area_predicate(F.col("pickup_longitude"), F.col("pickup_latitude")))
    return rows.groupBy(
        F.to_date("pickup_datetime").alias("date"),
        geo.cell(F.col("pickup_longitude")).alias("cell_x"),
        geo.cell(F.col("pickup_latitude")).alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup cell for each day of the week after the lake's last one."""
    # The counts are used several times, so the lake is read once and they are kept.
    path = f"{session.run_folder(spark, 'demand')}/cell_days"
    cell_days(spark, data_dir).write.parquet(path)
    return forecast_trips(spark.read.parquet(path))


def parse_free_form_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's pickup text with its instant under the free-form reading,
    and whether only that reading takes it."""
    trips = table(spark, data_dir, "taxi_fares")
    text = F.col("pickup_datetime")
    read = trips.select(
        "key", "pickup_datetime", free_times.instant(text).alias("instant"), times.instant(text).isNull().alias("_loose")
    )
    return read.select("key", "pickup_datetime", "instant", (F.col("_loose") & F.col("instant").isNotNull()).alias("free_form"))
