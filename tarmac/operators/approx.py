"""Approximate summaries and sampling for exploring staged flights.

Quantiles use Spark's Greenwald-Khanna style ``percentile_approx`` and
distinct counts use HyperLogLog++; both merge partial sketches per partition,
so their memory is fixed whatever the data volume. Heavy-hitter routes are
counted exactly: a route key space is bounded by the square of the airports,
so map-side partial aggregation already reduces it to one row per route and
a sketch would buy nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import model
from tarmac.operators.reports import route_counts
from tarmac.schemas import STAGING_COLUMNS
from tarmac.sources.tables import read_flight_records

# Accuracy of percentile_approx: relative rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Share of all flights a route must carry to be a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_SAMPLE_SEED = 20240101


def approx_delay_quantiles_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per airline."""
    raw = read_flight_records(spark, folder).filter(F.col("DEPDELAY").isNotNull())
    q = F.percentile_approx("DEPDELAY", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return raw.groupBy("AIRLINECODE").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "AIRLINECODE", "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_tails_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct cleaned tail numbers per airline."""
    fact = model.flight_fact(read_flight_records(spark, folder))
    legs = fact.filter(F.col("TAILNUM").isNotNull() & (F.col("TAILNUM") != ""))
    return legs.groupBy("AIRLINECODE").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("TAILNUM", DISTINCT_RSD).cast("double").alias("approx_tails"),
    )


def approx_top_routes(spark: SparkSession, folder: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Routes carrying at least ``share`` of all flights with known codes, with their flight counts."""
    routes = route_counts(read_flight_records(spark, folder))
    total = routes.agg(F.sum("flights")).scalar()
    return routes.filter(F.col("flights") >= F.lit(share) * total).select(
        "ORIGINAIRPORTCODE", "DESTAIRPORTCODE", F.col("flights").alias("est_flights"))


def sample_flights(raw: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION,
                   seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """Bernoulli sample of a table read from files: each row kept with probability ``fraction``.

    With one fraction for every airline this is a stratified sample by
    airline: each stratum's kept count is binomial around n * fraction. The
    draw is a hash of the seed and the row's place in its file, so the same
    seed and files give the same rows on any cluster.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return raw.filter(draw < int(fraction * (1 << 40)))


def sample_flights_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """A one-percent random sample of staged flights, all 31 columns unchanged."""
    return sample_flights(read_flight_records(spark, folder)).select(*STAGING_COLUMNS)
