"""Predictive jobs trained with Spark ML on the cleaned flights.

Features come from the fact with built-in expressions; categorical codes are
indexed and one-hot encoded, numbers assembled into one vector, and the
models (logistic and linear regression, k-means) train with Spark's
distributed optimisers, so no step gathers the data in one place. Flights are
split into training and held-out sets by a hash of their transaction id, which
keeps the split stable across runs and keeps re-sent copies of a flight on the
same side. Each job scores every flight it trained or held out and flags the
held-out ones, so a caller can measure the model on rows it never saw.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import cleanse as C
from tarmac.operators import model
from tarmac.session import checkpoint_dir
from tarmac.sources.geo import read_airport_geo
from tarmac.sources.tables import read_flight_records

# Share of flights held out for evaluation, chosen by transaction-id hash.
HOLDOUT_PERCENT = 20
MAX_ITERATIONS = 25
REGULARIZATION = 0.01
# Days ahead the taxi-out forecast covers, and days after which an observation counts half.
FORECAST_DAYS = 7
FORECAST_HALF_LIFE_DAYS = 60
# Airfield clusters for map aggregation.
DEFAULT_CLUSTERS = 12


def holdout_flag(key: str = "TRANSACTIONID"):
    """True for the held-out share, stable per transaction id (null ids train)."""
    return F.coalesce(F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < HOLDOUT_PERCENT, F.lit(False))


def flight_features(raw: DataFrame) -> DataFrame:
    """Cleaned flights with schedule, route, airline and calendar features."""
    fact = model.flight_fact(raw)
    day = F.try_to_date("FLIGHTDATE", "yyyy-MM-dd")
    return fact.select(
        "*",
        F.coalesce(F.substring("CRSDEPTIME", 1, 2).try_cast("int"), F.lit(-1)).cast("double").alias("dep_hour"),
        F.coalesce(F.month(day), F.lit(0)).cast("double").alias("month_num"),
        F.coalesce(F.dayofweek(day), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.col("CRSELAPSEDTIME"), F.lit(0)).cast("double").alias("planned_minutes"),
        F.coalesce(C.distance_miles("DISTANCE"), F.lit(0)).cast("double").alias("miles"),
        holdout_flag().alias("held_out"),
    )


def _encoded(categorical: list, numeric: list) -> list:
    """Pipeline stages: index and one-hot encode ``categorical``, then assemble with ``numeric``."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features",
                                handleInvalid="keep")
    return indexers + [encoder, assembler]


def _fit(pipeline: Pipeline, training: DataFrame) -> PipelineModel:
    """The fitted pipeline, saved to the shared folder and loaded again.

    A freshly fitted model carries its training summary and with it the whole
    session, which can't always be sent to executors; a loaded one doesn't.
    """
    path = os.path.join(checkpoint_dir(training.sparkSession), f"model-{uuid.uuid4().hex}")
    pipeline.fit(training).save(path)
    return PipelineModel.load(path)


def _categorical(df: DataFrame, columns: list) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c), F.lit("?")).alias(f"{c}_cat") for c in columns])


def _classifier(features: DataFrame, label, categorical: list, numeric: list) -> DataFrame:
    data = _categorical(features.withColumn("label", label.cast("double")), categorical)
    cats = [f"{c}_cat" for c in categorical]
    stages = _encoded(cats, numeric) + [
        LogisticRegression(maxIter=MAX_ITERATIONS, regParam=REGULARIZATION, labelCol="label")]
    fitted = _fit(Pipeline(stages=stages), data.filter(~F.col("held_out")))
    scored = fitted.transform(data)
    return scored.select(
        "TRANSACTIONID", "FLIGHTDATE", "AIRLINECODE", "ORIGINAIRPORTCODE", "DESTAIRPORTCODE",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        "held_out",
    )


def delay_risk_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight with a known delay and its learned probability of departing over 15 minutes late."""
    features = flight_features(read_flight_records(spark, folder)).filter(F.col("DEPDELAY").isNotNull())
    return _classifier(features, F.col("DEPDELAYGT15"),
                       ["AIRLINECODE", "ORIGINAIRPORTCODE", "DESTAIRPORTCODE"],
                       ["dep_hour", "month_num", "weekday", "planned_minutes", "miles"])


def cancellation_risk_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight with a readable flag and its learned probability of cancellation."""
    features = flight_features(read_flight_records(spark, folder)).filter(F.col("CANCELLED").isNotNull())
    return _classifier(features, F.col("CANCELLED"),
                       ["AIRLINECODE", "ORIGINAIRPORTCODE", "DESTAIRPORTCODE"],
                       ["dep_hour", "month_num", "weekday"])


def arrival_delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight with both delays known, its predicted arrival delay in minutes and the actual one."""
    features = flight_features(read_flight_records(spark, folder)).filter(
        F.col("ARRDELAY").isNotNull() & F.col("DEPDELAY").isNotNull())
    categorical = ["AIRLINECODE", "ORIGINAIRPORTCODE", "DESTAIRPORTCODE"]
    data = _categorical(features.withColumn("label", F.col("ARRDELAY").cast("double"))
                        .withColumn("dep_delay", F.col("DEPDELAY").cast("double")), categorical)
    stages = _encoded([f"{c}_cat" for c in categorical], ["dep_delay", "dep_hour", "planned_minutes", "miles"]) + [
        LinearRegression(maxIter=MAX_ITERATIONS, regParam=REGULARIZATION, labelCol="label")]
    fitted = _fit(Pipeline(stages=stages), data.filter(~F.col("held_out")))
    return fitted.transform(data).select(
        "TRANSACTIONID", "FLIGHTDATE", "AIRLINECODE", "ORIGINAIRPORTCODE", "DESTAIRPORTCODE",
        F.col("DEPDELAY"), F.col("ARRDELAY"), F.col("prediction").alias("predicted_arrdelay"), "held_out")


def taxi_out_observations(fact: DataFrame) -> DataFrame:
    """(ORIGINAIRPORTCODE, day, hour, taxi_out) of every flight with all four known."""
    return fact.select(
        "ORIGINAIRPORTCODE",
        F.try_to_date("FLIGHTDATE", "yyyy-MM-dd").alias("day"),
        F.substring("CRSDEPTIME", 1, 2).try_cast("int").alias("hour"),
        F.col("TAXIOUT").cast("double").alias("taxi_out")).dropna()


def forecast_taxi_out(obs: DataFrame, days: int = FORECAST_DAYS,
                      half_life: int = FORECAST_HALF_LIFE_DAYS) -> DataFrame:
    """Mean taxi-out minutes per airport and hour for the days after the last regular flight day.

    All history counts, recent days more. An airport's mean is shrunk towards
    the overall one, and an hour's towards its airport's, by how much of their
    spread is more than chance; each day then gets its weekday's mean
    deviation. Days with less than a tenth of the usual flights, such as stray
    dates far ahead, don't set the first day of the forecast.
    """
    per_day = obs.groupBy("day").agg(F.count("*").alias("n"))
    usual = per_day.agg(F.avg("n")).first()[0] or 0
    last_day = per_day.filter(F.col("n") >= usual / 10).agg(F.max("day")).first()[0]
    weight = F.pow(F.lit(0.5), F.greatest(F.date_diff(F.lit(last_day), "day"), F.lit(0)) / half_life)
    sums = obs.groupBy("ORIGINAIRPORTCODE", "hour", F.weekday("day").alias("weekday")).agg(
        F.sum(weight).alias("w"), F.sum(weight * F.col("taxi_out")).alias("s"), F.sum(weight * weight).alias("w2"),
        F.count("*").alias("n"), F.sum("taxi_out").alias("plain"), F.sum(F.col("taxi_out") ** 2).alias("squares"))
    airport = sums.groupBy("ORIGINAIRPORTCODE").agg(
        F.sum("n").alias("airport_n"), (F.sum("plain") / F.sum("n")).alias("airport_plain"),
        (F.sum("s") / F.sum("w")).alias("airport_mean"))
    cells = sums.groupBy("ORIGINAIRPORTCODE", "hour").agg(
        F.sum("w").alias("w"), F.sum("w2").alias("w2"), F.sum("n").alias("n"), F.sum("squares").alias("squares"),
        (F.sum("plain") / F.sum("n")).alias("hour_plain"), (F.sum("s") / F.sum("w")).alias("hour_mean"),
    ).join(airport, "ORIGINAIRPORTCODE")
    total = cells.agg(
        F.sum("n").alias("n"), (F.sum(F.col("w") * F.col("hour_mean")) / F.sum("w")).alias("mean"),
        (F.sum(F.col("n") * F.col("hour_plain")) / F.sum("n")).alias("plain"),
        F.count("*").alias("cells"), F.count_distinct("ORIGINAIRPORTCODE").alias("airports"),
        F.sum(F.col("squares") - F.col("n") * F.col("hour_plain") ** 2).alias("within"),
        F.sum(F.col("n") * (F.col("hour_plain") - F.col("airport_plain")) ** 2).alias("hours"),
        # Old flights count less, so the means rest on fewer flights than there are.
        (F.sum("w") ** 2 / F.sum("w2") / F.sum("n")).alias("counting")).first()
    mean, size = total["mean"] or 0.0, total["n"] or 1
    noise = (total["within"] or 0.0) / max(size - total["cells"], 1)
    between = airport.agg(F.sum(F.col("airport_n") * (F.col("airport_plain") - (total["plain"] or 0.0)) ** 2)).first()[0]
    # Variance of the true means: what is seen beyond the noise expected in means of so many groups.
    of_airports = max(0.0, (between or 0.0) - (total["airports"] - 1) * noise) / size
    of_hours = max(0.0, (total["hours"] or 0.0) - (total["cells"] - total["airports"]) * noise) / size

    def trust(variance: float, count: str) -> Column:
        return F.lit(variance) / (variance + max(noise, 1e-9) / (F.col(count) * (total["counting"] or 1.0)))

    base = cells.select("ORIGINAIRPORTCODE", "hour", "n", (
        mean + trust(of_airports, "airport_n") * (F.col("airport_mean") - mean)
        + trust(of_hours, "n") * (F.col("hour_mean") - F.col("airport_mean"))).alias("base"))
    # Seven rows: how much each weekday departs from the airports' and hours' own means.
    weekday = sums.join(base.drop("n"), ["ORIGINAIRPORTCODE", "hour"]).groupBy("weekday").agg(
        (F.sum(F.col("s") - F.col("w") * F.col("base")) / F.sum("w")).alias("offset"))
    horizon = F.sequence(F.date_add(F.lit(last_day), 1), F.date_add(F.lit(last_day), days))
    ahead = base.select("*", F.explode(horizon).alias("FORECAST_DATE"))
    return ahead.join(F.broadcast(weekday), F.weekday("FORECAST_DATE") == F.col("weekday"), "left").select(
        "ORIGINAIRPORTCODE", "FORECAST_DATE", F.col("hour").cast("int").alias("hour"),
        (F.col("base") + F.coalesce("offset", F.lit(0.0))).alias("forecast_taxi_out"),
        F.col("n").cast("bigint").alias("history_flights"))


def taxi_out_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The taxi-out forecast for the coming week, for every airport and hour with a known taxi-out."""
    return forecast_taxi_out(taxi_out_observations(model.flight_fact(read_flight_records(spark, folder))))


def airport_coordinate_clusters(spark: SparkSession, folder: str, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    """K-means regions of airfields by position, on the unit sphere so longitudes do not wrap.

    One row per airfield with a position: its cluster and the cluster's centre
    in degrees.
    """
    geo = read_airport_geo(spark, folder).filter(
        F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull())
    lat, lon = F.radians("latitude_deg"), F.radians("longitude_deg")
    pts = geo.select("id", "ident", "local_code", "latitude_deg", "longitude_deg",
                     (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                     F.sin(lat).alias("z"))
    assembled = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    fitted = KMeans(k=k, seed=7, maxIter=50).fit(assembled)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(fitted.clusterCenters())],
        "cluster int, cx double, cy double, cz double")
    centres = centres.select(
        "cluster", F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("center_longitude"), "cx", "cy", "cz")
    labelled = fitted.transform(assembled).select(
        "id", "ident", "local_code", "latitude_deg", "longitude_deg", "x", "y", "z",
        F.col("prediction").cast("int").alias("cluster"))
    return labelled.join(F.broadcast(centres), "cluster").select(
        "id", "ident", "local_code", "latitude_deg", "longitude_deg", "cluster",
        "center_latitude", "center_longitude")
