"""Model jobs: held-out quality against trivial baselines, and exact k-means assignment."""

import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators import learn, model
from tarmac.plans import refresh
from tarmac.sources.tables import read_flight_records


def _auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    if not pos or not neg:
        return 0.5
    wins = 0.0
    for p in pos:
        wins += sum(1.0 if p > q else 0.5 if p == q else 0.0 for q in neg)
    return wins / (len(pos) * len(neg))


def test_delay_classifier_scores_every_flight(spark, sf_small):
    out = learn.delay_risk_classifier(spark, sf_small)
    raw_rows = spark.read.parquet(f"{sf_small}/flight_records.parquet").filter("DEPDELAY IS NOT NULL").count()
    assert out.count() == raw_rows


def test_classifier_learns_planted_delays(spark, sf_small):
    # Made-up delays: flights of some airports are late, with a tenth of exceptions.
    late = (F.pmod(F.xxhash64("ORIGINAIRPORTCODE"), F.lit(3)) == 0) != (F.pmod(F.xxhash64("TRANSACTIONID"), F.lit(10)) == 0)
    raw = read_flight_records(spark, sf_small).withColumn("DEPDELAY", F.when(late, 60).otherwise(0).cast("bigint"))
    out = learn._classifier(learn.flight_features(raw), F.col("DEPDELAYGT15"), ["ORIGINAIRPORTCODE"], ["dep_hour"])
    rows = [(r.label, r.probability) for r in out.filter("held_out").collect()]
    assert rows and _auc(rows) > 0.7


def test_arrival_regression_beats_mean(spark, sf_mid):
    out = learn.arrival_delay_regression(spark, sf_mid).filter("held_out").collect()
    mean = sum(r.ARRDELAY for r in out) / len(out)
    model_err = math.sqrt(sum((r.predicted_arrdelay - r.ARRDELAY) ** 2 for r in out) / len(out))
    base_err = math.sqrt(sum((mean - r.ARRDELAY) ** 2 for r in out) / len(out))
    assert model_err < base_err


@pytest.mark.parametrize("job", [learn.delay_risk_classifier, learn.cancellation_risk_classifier])
def test_classifiers_run_after_observed_writes(spark, sf_small, job):
    refresh.extract_snapshot(spark, sf_small)
    out = job(spark, sf_small)
    # The no-op sink evaluates every column.
    out.write.format("noop").mode("overwrite").save()
    assert out.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_taxi_forecast_covers_every_airport_and_hour(spark, sf_small):
    obs = learn.taxi_out_observations(model.flight_fact(read_flight_records(spark, sf_small)))
    out = learn.taxi_out_forecast(spark, sf_small)
    assert out.count() == learn.FORECAST_DAYS * obs.select("ORIGINAIRPORTCODE", "hour").distinct().count()
    assert out.filter("forecast_taxi_out is null").count() == 0


def test_taxi_forecast_beats_overall_mean(spark, sf_mid):
    # Made-up congestion: some airports take longer, and more so in the morning.
    slow = F.pmod(F.xxhash64("ORIGINAIRPORTCODE"), F.lit(3)) * F.when(F.col("hour") < 12, 10).otherwise(5)
    obs = learn.taxi_out_observations(model.flight_fact(read_flight_records(spark, sf_mid))).filter(
        "day < '2025-01-01'").withColumn("taxi_out", F.col("taxi_out") + slow)
    past, future = obs.filter("day < '2024-12-01'"), obs.filter("day >= '2024-12-01'")
    mean = past.agg(F.avg("taxi_out")).first()[0]
    ahead = learn.forecast_taxi_out(past, days=31).withColumnRenamed("FORECAST_DATE", "day")
    own, flat = future.join(ahead, ["ORIGINAIRPORTCODE", "hour", "day"]).agg(
        F.avg((F.col("taxi_out") - F.col("forecast_taxi_out")) ** 2), F.avg((F.col("taxi_out") - mean) ** 2)).first()
    assert own < 0.9 * flat


def test_clusters_assign_nearest_centre(spark, sf_small):
    rows = learn.airport_coordinate_clusters(spark, sf_small).collect()
    centres = {}
    for r in rows:
        centres[r.cluster] = (r.center_latitude, r.center_longitude)

    def xyz(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return (math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a))

    for r in rows:
        p = xyz(r.latitude_deg, r.longitude_deg)
        dist = {c: sum((u - v) ** 2 for u, v in zip(p, xyz(*ll))) for c, ll in centres.items()}
        assert dist[r.cluster] <= min(dist.values()) + 1e-6
