"""Aggregates of the reporting view computed without materialising it.

The view left-joins every fact row to its airline and to both airport roles.
A code with k dimension rows repeats its flights k times, so the view can be
several times larger than the fact. Every aggregate here works on the fact
instead, carrying a ``VIEW_ROWS`` weight: the number of view rows the fact
row turns into (airline matches x origin matches x destination matches, 1 for
no match). Counts become sums of weights and the result equals aggregating
the view itself, with one scan, broadcast lookups keyed by code and partial
aggregation before any shuffle.

The calendar is generated with one row per day, so it never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.cleanse import single_value
from tarmac.operators import model
from tarmac.operators.joins import broadcast_if_small
from tarmac.schemas import FACT_COLUMNS, VIEW_CLOCK_COLUMNS, VIEW_COLUMNS
from tarmac.sources.tables import read_flight_records

WEIGHT = "VIEW_ROWS"

# Measures the reporting workbook sums by default.
VIEW_MEASURES = [
    "DEPDELAY", "TAXIOUT", "ARRDELAY", "CRSELAPSEDTIME", "ACTUALELAPSEDTIME",
    "CANCELLED", "DIVERTED", "DEPDELAYGT15", "NEXTDAYARR",
]

# View columns that come from a dimension rather than from the fact.
LABEL_SOURCES = {
    "AIRLINENAME": ("airline", "AIRLINECODE", "AIRLINENAME"),
    "ORIGINAIRPORTNAME": ("airport", "ORIGINAIRPORTCODE", "AIRPORTNAME"),
    "ORIGINACITYNAME": ("airport", "ORIGINAIRPORTCODE", "CITYNAME"),
    "ORIGINSTATENAME": ("airport", "ORIGINAIRPORTCODE", "STATENAME"),
    "DESTAIRPORTNAME": ("airport", "DESTAIRPORTCODE", "AIRPORTNAME"),
    "DESTCITYNAME": ("airport", "DESTAIRPORTCODE", "CITYNAME"),
    "DESTSTATENAME": ("airport", "DESTAIRPORTCODE", "STATENAME"),
}


def airport_lookup(airports: DataFrame) -> DataFrame:
    """Per airport code: its dimension rows and the single-value rule over their names."""
    return airports.groupBy("AIRPORTCODE").agg(
        F.count(F.lit(1)).alias("n"),
        single_value("AIRPORTNAME").alias("name_rule"),
    )


def airline_lookup(airlines: DataFrame) -> DataFrame:
    """Per airline code: its dimension rows."""
    return airlines.groupBy("AIRLINECODE").agg(F.count(F.lit(1)).alias("n"))


class WeightedFact:
    """The fact with ``VIEW_ROWS`` attached (``rows``) and the airport lookup it was weighted with.

    The lookup (one row per airport code: its dimension rows and the name
    rule) is kept so that reports can attach airport names after they have
    aggregated, never carrying text through a fact-sized aggregation.
    """

    def __init__(self, rows: DataFrame, airports: DataFrame):
        self.rows = rows
        self.airports = airports


def weighted_fact(fact: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """The fact with ``VIEW_ROWS``: the number of view rows each fact row becomes."""
    return weigh(fact, airlines, airports).rows


def weigh(fact: DataFrame, airlines: DataFrame, airports: DataFrame) -> WeightedFact:
    """Weights every fact row by its dimension matches; the lookups are broadcast after a size check."""
    al = broadcast_if_small(airline_lookup(airlines))
    ap = broadcast_if_small(airport_lookup(airports))
    origin = ap.select(F.col("AIRPORTCODE").alias("ORIGINAIRPORTCODE"), F.col("n").alias("_w_origin"))
    dest = ap.select(F.col("AIRPORTCODE").alias("DESTAIRPORTCODE"), F.col("n").alias("_w_dest"))
    joined = (
        fact.join(al.select("AIRLINECODE", F.col("n").alias("_w_airline")), "AIRLINECODE", "left")
        .join(origin, "ORIGINAIRPORTCODE", "left")
        .join(dest, "DESTAIRPORTCODE", "left")
    )
    weight = (F.coalesce(F.col("_w_airline"), F.lit(1))
              * F.coalesce(F.col("_w_origin"), F.lit(1))
              * F.coalesce(F.col("_w_dest"), F.lit(1)))
    return WeightedFact(joined.select(*FACT_COLUMNS, weight.cast("bigint").alias(WEIGHT)), ap)


def weighted_fact_from_staging(spark: SparkSession, raw: DataFrame) -> DataFrame:
    return weighted_fact(model.flight_fact(raw), model.airline_dim(raw), model.airport_dim(raw))


def weigh_staging(spark: SparkSession, raw: DataFrame) -> WeightedFact:
    return weigh(model.flight_fact(raw), model.airline_dim(raw), model.airport_dim(raw))


def _calendar_date(spark: SparkSession, key: str = "FLIGHTDATE"):
    """FLIGHTDATE_DATE as the view has it: the calendar day of the text key, null outside the calendar."""
    d = F.try_to_date(F.col(key), "yyyy-MM-dd")
    return F.when(
        (d >= F.lit(model.CALENDAR_START).cast("date")) & (d <= F.lit(model.DEFAULT_CALENDAR_END).cast("date")), d)


def flights_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """View rows with a transaction id per airport code, in the origin and the destination role."""
    wf = weighted_fact_from_staging(spark, read_flight_records(spark, folder))
    w = F.when(F.col("TRANSACTIONID").isNotNull(), F.col(WEIGHT)).otherwise(F.lit(0))
    roles = wf.select(
        F.inline(F.array(
            F.struct(F.lit("origin").alias("role"), F.col("ORIGINAIRPORTCODE").alias("airport_code"), w.alias("w")),
            F.struct(F.lit("dest").alias("role"), F.col("DESTAIRPORTCODE").alias("airport_code"), w.alias("w")),
        ))
    )
    return roles.groupBy("role", "airport_code").agg(F.sum("w").cast("bigint").alias("flights"))


def measure_totals(weighted: DataFrame, dims: list) -> DataFrame:
    """View row count and the sums of the view's measures and flags by any fact columns."""
    aggs = [F.sum(WEIGHT).cast("bigint").alias("FLIGHTS")]
    aggs += [F.sum(F.col(m) * F.col(WEIGHT)).cast("bigint").alias(f"SUM_{m}") for m in VIEW_MEASURES]
    return weighted.groupBy(*dims).agg(*aggs)


def measure_totals_by_airline_date(spark: SparkSession, folder: str) -> DataFrame:
    """View row count and sums of the view's measures and flags per (airline, flight date)."""
    wf = weighted_fact_from_staging(spark, read_flight_records(spark, folder))
    return measure_totals(wf, ["AIRLINECODE", "FLIGHTDATE"])


def flights_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """View rows per hour of day for each of the seven clock columns, null hour included."""
    wf = weighted_fact_from_staging(spark, read_flight_records(spark, folder))
    hours = wf.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("COLUMN_NAME"),
                     F.substring(F.col(c), 1, 2).try_cast("int").alias("HOUR"),
                     F.col(WEIGHT).alias("w"))
            for c in VIEW_CLOCK_COLUMNS
        ]))
    )
    return hours.groupBy("COLUMN_NAME", "HOUR").agg(F.sum("w").cast("bigint").alias("FLIGHTS"))


def flights_by_period(weighted: DataFrame, grain: str = "year") -> DataFrame:
    """View rows per period of FLIGHTDATE_DATE: grain 'year', 'quarter', 'month', 'week'
    (weeks start on Monday) or 'day'; null outside the calendar."""
    period = F.date_trunc(grain, _calendar_date(weighted.sparkSession)).cast("date")
    return weighted.groupBy(period.alias("PERIOD")).agg(F.sum(WEIGHT).cast("bigint").alias("FLIGHTS"))


def _flights_by_period(spark: SparkSession, folder: str, unit: str) -> DataFrame:
    return flights_by_period(weighted_fact_from_staging(spark, read_flight_records(spark, folder)), unit)


def flights_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """View rows per calendar year (1 January) of the flight date; null outside the calendar."""
    return _flights_by_period(spark, folder, "year")


def flights_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """View rows per Monday-starting week of the flight date; null outside the calendar."""
    return _flights_by_period(spark, folder, "week")


def _label_profile(fact: DataFrame, airlines: DataFrame, airports: DataFrame, dates: DataFrame,
                   distinct_fn) -> DataFrame:
    """Distinct counts and null presence of the seven label columns and FLIGHTDATE_DATE.

    A label's values in the view are the dimension values of the codes the fact
    uses; it is null where a fact code finds no match or the matched value is
    null. The fact is reduced once to its distinct (role, code) pairs, each
    dimension is joined once, and all label columns are aggregated together.
    """
    codes = fact.select(F.inline(F.array(
        F.struct(F.lit("airline").alias("role"), F.col("AIRLINECODE").alias("code")),
        F.struct(F.lit("origin").alias("role"), F.col("ORIGINAIRPORTCODE").alias("code")),
        F.struct(F.lit("dest").alias("role"), F.col("DESTAIRPORTCODE").alias("code")),
        F.struct(F.lit("date").alias("role"), F.col("FLIGHTDATE").alias("code")),
    ))).distinct()

    def labelled(role_filter, dim, key, pairs):
        used = codes.filter(role_filter)
        joined = used.join(dim, used["code"] == dim[key], "left")
        return joined.select(F.inline(F.array(*[
            F.struct(name.alias("COLUMN_NAME"), F.col(src).cast("string").alias("v")) for name, src in pairs
        ])))

    is_origin = F.col("role") == "origin"
    airport_pairs = [
        (F.when(is_origin, F.lit("ORIGINAIRPORTNAME")).otherwise(F.lit("DESTAIRPORTNAME")), "AIRPORTNAME"),
        (F.when(is_origin, F.lit("ORIGINACITYNAME")).otherwise(F.lit("DESTCITYNAME")), "CITYNAME"),
        (F.when(is_origin, F.lit("ORIGINSTATENAME")).otherwise(F.lit("DESTSTATENAME")), "STATENAME"),
    ]
    values = (
        labelled(F.col("role").isin("origin", "dest"), airports, "AIRPORTCODE", airport_pairs)
        .unionByName(labelled(F.col("role") == "airline", airlines, "AIRLINECODE",
                              [(F.lit("AIRLINENAME"), "AIRLINENAME")]))
        .unionByName(labelled(F.col("role") == "date", F.broadcast(dates), "FLIGHTDATE",
                              [(F.lit("FLIGHTDATE_DATE"), "DAY_DATE")]))
    )
    return values.groupBy("COLUMN_NAME").agg(
        distinct_fn(F.col("v")).alias("DISTINCT_COUNT"), F.max(F.col("v").isNull()).alias("HAS_NULL"))


def _fact_profile(fact: DataFrame, columns, distinct_fn) -> DataFrame:
    """Distinct counts and null presence of fact columns from one scan.

    Columns are unpivoted into (column, value) rows by a generator and grouped
    by column, so each group needs one counter or one sketch; values are
    compared as text, which is exact per column (each type's text form is
    one-to-one).
    """
    stacked = fact.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).cast("string").alias("v")) for c in columns
    ])))
    return stacked.groupBy("COLUMN_NAME").agg(
        distinct_fn(F.col("v")).alias("DISTINCT_COUNT"), F.max(F.col("v").isNull()).alias("HAS_NULL"))


def _profile_view(spark: SparkSession, folder: str, distinct_fn) -> DataFrame:
    raw = read_flight_records(spark, folder)
    airports, airlines, dates, fact = model.star_schema(spark, raw)
    # Every fact row appears in the view at least once with its own values unchanged.
    fact_cols = [c for c in VIEW_COLUMNS if c in FACT_COLUMNS]
    return _fact_profile(fact, fact_cols, distinct_fn).unionByName(
        _label_profile(fact, airlines, airports, dates, distinct_fn))


def profile_view_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values and null presence for all 33 view columns."""
    return _profile_view(spark, folder, lambda c: F.count_distinct(c).cast("bigint")).select(
        "COLUMN_NAME", F.col("DISTINCT_COUNT").cast("bigint"), F.col("HAS_NULL").cast("boolean"))


# Relative standard deviation of the HyperLogLog++ sketches behind approximate distinct counts.
APPROX_DISTINCT_RSD = 0.01


def profile_view_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog distinct estimates and exact null presence for all 33 view columns."""
    prof = _profile_view(spark, folder, lambda c: F.approx_count_distinct(c, APPROX_DISTINCT_RSD))
    return prof.select("COLUMN_NAME", F.col("DISTINCT_COUNT").cast("double").alias("APPROX_DISTINCT"),
                       F.col("HAS_NULL").cast("boolean"))


# Equivalent SQL (DuckDB), which the tests compare the jobs with.

FLIGHTS_PER_AIRPORT_SQL = f"""
WITH {model.VIEW_CTES}
SELECT 'origin' AS role, ORIGINAIRPORTCODE AS airport_code, count(TRANSACTIONID) AS flights
FROM vw_flights GROUP BY ORIGINAIRPORTCODE
UNION ALL
SELECT 'dest', DESTAIRPORTCODE, count(TRANSACTIONID) FROM vw_flights GROUP BY DESTAIRPORTCODE
"""

MEASURE_TOTALS_BY_AIRLINE_DATE_SQL = f"""
WITH {model.VIEW_CTES}
SELECT AIRLINECODE, FLIGHTDATE, count(*) AS FLIGHTS,
       {", ".join(f"CAST(sum({m}) AS BIGINT) AS SUM_{m}" for m in VIEW_MEASURES)}
FROM vw_flights GROUP BY AIRLINECODE, FLIGHTDATE
"""

FLIGHTS_BY_HOUR_SQL = f"""
WITH {model.VIEW_CTES}
{" UNION ALL ".join(
    f"SELECT '{c}' AS COLUMN_NAME, TRY_CAST(substr({c}, 1, 2) AS INTEGER) AS HOUR, count(*) AS FLIGHTS "
    f"FROM vw_flights GROUP BY 2"
    for c in VIEW_CLOCK_COLUMNS)}
"""

FLIGHTS_BY_YEAR_SQL = f"""
WITH {model.VIEW_CTES}
SELECT CAST(date_trunc('year', FLIGHTDATE_DATE) AS DATE) AS PERIOD, count(*) AS FLIGHTS
FROM vw_flights GROUP BY 1
"""

FLIGHTS_BY_WEEK_SQL = f"""
WITH {model.VIEW_CTES}
SELECT CAST(date_trunc('week', FLIGHTDATE_DATE) AS DATE) AS PERIOD, count(*) AS FLIGHTS
FROM vw_flights GROUP BY 1
"""

PROFILE_VIEW_COLUMNS_SQL = f"""
WITH {model.VIEW_CTES}
{" UNION ALL ".join(
    f"SELECT '{c}' AS COLUMN_NAME, count(DISTINCT {c}) AS DISTINCT_COUNT, bool_or({c} IS NULL) AS HAS_NULL "
    f"FROM vw_flights"
    for c in VIEW_COLUMNS)}
"""
