"""Operational reports over the cleaned flight fact.

Each report is one projection of the fact followed by one grouped aggregate,
so it costs one scan and one shuffle of partial aggregates. Rows are never
multiplied by dimension lookups here: the fact carries every code the reports
group on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import cleanse as C
from tarmac.operators import model
from tarmac.operators.deliveries import MERGE_DELIVERIES_INTO_STAGING_SQL, merge_deliveries_into_staging
from tarmac.sources.tables import read_flight_records

# Block-time difference, in minutes, beyond which a flight is an outlier.
DEFAULT_ELAPSED_THRESHOLD = 60
# Number of routes in the busiest-routes report.
DEFAULT_TOP_ROUTES = 50


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return model.flight_fact(read_flight_records(spark, folder))


def _count():
    return F.count(F.lit(1)).cast("bigint")


def _count_if(cond):
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def _rate(numerator: str, flights: str, unknown: str):
    known = F.col(flights) - F.col(unknown)
    return F.when(known != 0, F.col(numerator) / known).cast("double")


def busiest_origin(df: DataFrame) -> DataFrame:
    """One row, ``hub``: the non-null origin code on most rows, ties to the smallest code.

    Codes are counted with map-side partial aggregation; only one row per code
    reaches the final top-1 selection.
    """
    counts = (df.filter(F.col("ORIGINAIRPORTCODE").isNotNull())
              .groupBy("ORIGINAIRPORTCODE").agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.col("n").desc(), F.col("ORIGINAIRPORTCODE").asc()).limit(1).select(
        F.col("ORIGINAIRPORTCODE").alias("hub"))


def airport_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each departure airport's busiest scheduled hour, ties to the earliest hour."""
    fact = _fact(spark, folder)
    hourly = (
        fact.filter(F.col("ORIGINAIRPORTCODE").isNotNull() & F.col("CRSDEPTIME").isNotNull())
        .groupBy("ORIGINAIRPORTCODE", F.substring("CRSDEPTIME", 1, 2).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # max over (count, -hour) picks the largest count and, among equals, the smallest hour.
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return hourly.groupBy("ORIGINAIRPORTCODE").agg(F.sum("n").alias("departures"), best.alias("best")).select(
        "ORIGINAIRPORTCODE",
        F.col("departures").cast("bigint"),
        (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.n").cast("bigint").alias("peak_departures"),
    )


def cancellation_rate_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled share per departure airport, unreadable flags counted apart."""
    fact = _fact(spark, folder)
    return (
        fact.filter(F.col("ORIGINAIRPORTCODE").isNotNull())
        .groupBy("ORIGINAIRPORTCODE")
        .agg(_count().alias("flights"),
             _count_if(F.col("CANCELLED") == 1).alias("cancelled"),
             _count_if(F.col("CANCELLED").isNull()).alias("unknown"))
        .withColumn("cancel_rate", _rate("cancelled", "flights", "unknown"))
    )


def diversion_rate_by_dest(spark: SparkSession, folder: str) -> DataFrame:
    """Diverted share per arrival airport, unreadable flags counted apart."""
    fact = _fact(spark, folder)
    return (
        fact.filter(F.col("DESTAIRPORTCODE").isNotNull())
        .groupBy("DESTAIRPORTCODE")
        .agg(_count().alias("flights"),
             _count_if(F.col("DIVERTED") == 1).alias("diverted"),
             _count_if(F.col("DIVERTED").isNull()).alias("unknown"))
        .withColumn("divert_rate", _rate("diverted", "flights", "unknown"))
    )


def delay_by_distance_group(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delays and late-departure share per hundred-mile distance band."""
    fact = _fact(spark, folder)
    return (
        fact.groupBy("DISTANCEGROUP")
        .agg(_count().alias("flights"),
             F.avg("DEPDELAY").alias("avg_dep_delay"),
             F.avg("ARRDELAY").alias("avg_arr_delay"),
             F.sum("DEPDELAYGT15").alias("late"))
        .select("DISTANCEGROUP", "flights", "avg_dep_delay", "avg_arr_delay",
                (F.col("late") / F.col("flights")).cast("double").alias("late_share"))
    )


def delay_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delays and late departures per directed route, null codes forming groups."""
    fact = _fact(spark, folder)
    return fact.groupBy("ORIGINAIRPORTCODE", "DESTAIRPORTCODE").agg(
        _count().alias("flights"),
        F.avg("DEPDELAY").alias("avg_dep_delay"),
        F.avg("ARRDELAY").alias("avg_arr_delay"),
        _count_if(F.col("DEPDELAYGT15") == 1).alias("late_departures"),
    )


def next_day_arrivals_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Flights flagged as arriving the next day, per airline."""
    fact = _fact(spark, folder)
    return fact.groupBy("AIRLINECODE").agg(
        _count().alias("flights"),
        _count_if(F.col("NEXTDAYARR") == 1).alias("next_day"),
        _count_if(F.col("ACTUALELAPSEDTIME") >= C.MINUTES_PER_DAY).alias("over_a_day"),
        _count_if(F.col("ACTUALELAPSEDTIME").isNull()).alias("unknown_elapsed"),
    )


def elapsed_time_outliers(spark: SparkSession, folder: str,
                          threshold: int = DEFAULT_ELAPSED_THRESHOLD) -> DataFrame:
    """Flights whose actual block time differs from the schedule by more than ``threshold`` minutes."""
    raw = read_flight_records(spark, folder)
    excess = F.col("ACTUALELAPSEDTIME") - F.col("CRSELAPSEDTIME")
    return raw.filter(F.abs(excess) > threshold).select(
        "TRANSACTIONID", "AIRLINECODE", "ORIGINAIRPORTCODE", "DESTAIRPORTCODE", "FLIGHTDATE",
        "CRSELAPSEDTIME", "ACTUALELAPSEDTIME", excess.cast("bigint").alias("excess"))


def daily_hub_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight day, the share of flights touching the busiest departure airport."""
    raw = read_flight_records(spark, folder)
    # The hub is a scalar subquery: one value, evaluated once, no join at all.
    hub = busiest_origin(raw).scalar()
    touches = (F.col("ORIGINAIRPORTCODE") == F.col("hub")) | (F.col("DESTAIRPORTCODE") == F.col("hub"))
    return (
        raw.filter(F.col("FLIGHTDATE").isNotNull())
        .select("FLIGHTDATE", "ORIGINAIRPORTCODE", "DESTAIRPORTCODE", hub.alias("hub"))
        .groupBy("FLIGHTDATE", "hub")
        .agg(_count().alias("flights"), _count_if(touches).alias("hub_flights"))
        .select("FLIGHTDATE", "flights", "hub_flights",
                (F.col("hub_flights") / F.col("flights")).cast("double").alias("hub_share"), "hub")
    )


def monthly_ontime(staging: DataFrame) -> DataFrame:
    """Flights, cancellations, diversions and late flights per airline and month of the given staged rows."""
    fact = model.flight_fact(staging).withColumn(
        "month", F.trunc(F.try_to_date("FLIGHTDATE", "yyyy-MM-dd"), "month"))
    agg = fact.groupBy("AIRLINECODE", "month").agg(
        _count().alias("flights"),
        _count_if(F.col("CANCELLED") == 1).alias("cancelled"),
        _count_if(F.col("DIVERTED") == 1).alias("diverted"),
        _count_if(F.col("DEPDELAYGT15") == 1).alias("late_departures"),
        F.count("ARRDELAY").cast("bigint").alias("arrivals_known"),
        _count_if(F.col("ARRDELAY") > C.LATE_MINUTES).alias("late_arrivals"),
    )
    return agg.withColumn(
        "ontime_rate",
        F.when(F.col("arrivals_known") != 0,
               (F.col("arrivals_known") - F.col("late_arrivals")) / F.col("arrivals_known")).cast("double"))


def ontime_by_airline_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly on-time performance per airline."""
    return monthly_ontime(read_flight_records(spark, folder))


def restated_ontime(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per airline and month, flights and on-time rate in two states of staging, and the rate's change.

    A group missing on one side has 0 flights and no rate there.
    """
    def side(staging: DataFrame, name: str) -> DataFrame:
        return monthly_ontime(staging).select(
            "AIRLINECODE", "month", F.col("flights").alias(f"flights_{name}"), F.col("ontime_rate").alias(f"ontime_{name}"))

    # Grouping the two small reports, unlike joining them, matches null airlines and months.
    both = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    return both.groupBy("AIRLINECODE", "month").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("flights_before", "flights_after")],
        F.max("ontime_before").alias("ontime_before"), F.max("ontime_after").alias("ontime_after"),
    ).withColumn("ontime_change", F.col("ontime_after") - F.col("ontime_before"))


def restated_ontime_by_airline_month(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the new deliveries changes in each airline's monthly on-time figures."""
    return restated_ontime(read_flight_records(spark, folder), merge_deliveries_into_staging(spark, folder))


def route_counts(df: DataFrame) -> DataFrame:
    """Rows per directed route with both codes known."""
    return (df.filter(F.col("ORIGINAIRPORTCODE").isNotNull() & F.col("DESTAIRPORTCODE").isNotNull())
            .groupBy("ORIGINAIRPORTCODE", "DESTAIRPORTCODE").agg(F.count(F.lit(1)).cast("bigint").alias("flights")))


def busiest_routes_top_k(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_ROUTES) -> DataFrame:
    """The ``k`` busiest directed routes, ranked by flights then codes."""
    order = [F.col("flights").desc(), F.col("ORIGINAIRPORTCODE").asc(), F.col("DESTAIRPORTCODE").asc()]
    # orderBy + limit plans as a per-partition top-k merged at the end, never a global sort.
    top = route_counts(read_flight_records(spark, folder)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "ORIGINAIRPORTCODE", "DESTAIRPORTCODE", "flights")


def taxi_times_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Mean taxi-out minutes at each departure airport and taxi-in minutes at each arrival airport."""
    raw = read_flight_records(spark, folder)
    stacked = raw.select(F.inline(F.array(
        F.struct(F.col("ORIGINAIRPORTCODE").alias("airport_code"),
                 C.whole_number("TAXIOUT").alias("taxi_out"), F.lit(None).cast("bigint").alias("taxi_in")),
        F.struct(F.col("DESTAIRPORTCODE").alias("airport_code"),
                 F.lit(None).cast("bigint").alias("taxi_out"), C.whole_number("TAXIIN").alias("taxi_in")),
    ))).filter(F.col("airport_code").isNotNull())
    return stacked.groupBy("airport_code").agg(
        F.count("taxi_out").cast("bigint").alias("taxi_out_flights"),
        F.avg("taxi_out").alias("avg_taxi_out"),
        F.count("taxi_in").cast("bigint").alias("taxi_in_flights"),
        F.avg("taxi_in").alias("avg_taxi_in"),
    )


def airport_connectivity_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct airports each airport reaches, is reached from, and is linked to either way."""
    routes = route_counts(read_flight_records(spark, folder)).select(
        F.col("ORIGINAIRPORTCODE").alias("o"), F.col("DESTAIRPORTCODE").alias("d"))
    edges = routes.select(F.inline(F.array(
        F.struct(F.col("o").alias("airport_code"), F.col("d").alias("other"), F.lit(True).alias("outbound")),
        F.struct(F.col("d").alias("airport_code"), F.col("o").alias("other"), F.lit(False).alias("outbound")),
    )))
    return edges.groupBy("airport_code").agg(
        F.count_distinct(F.when(F.col("outbound"), F.col("other"))).cast("bigint").alias("out_degree"),
        F.count_distinct(F.when(~F.col("outbound"), F.col("other"))).cast("bigint").alias("in_degree"),
        F.count_distinct("other").cast("bigint").alias("partners"),
    )


# Equivalent SQL (DuckDB), which the tests compare the jobs with.

_FACT = f"WITH flight_fact AS ({model.FLIGHT_FACT_SQL})\n"

AIRPORT_PEAK_HOUR_SQL = _FACT + """
, h AS (SELECT ORIGINAIRPORTCODE, CAST(substr(CRSDEPTIME, 1, 2) AS INTEGER) AS hour, count(*) AS n
        FROM flight_fact WHERE ORIGINAIRPORTCODE IS NOT NULL AND CRSDEPTIME IS NOT NULL GROUP BY 1, 2)
SELECT ORIGINAIRPORTCODE, CAST(sum(n) AS BIGINT) AS departures,
       CAST(arg_max(hour, n * 100 - hour) AS INTEGER) AS peak_hour, CAST(max(n) AS BIGINT) AS peak_departures
FROM h GROUP BY 1
"""

CANCELLATION_RATE_BY_ORIGIN_SQL = _FACT + """
SELECT ORIGINAIRPORTCODE, count(*) AS flights, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE CANCELLED IS NULL) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE CANCELLED IS NULL) <> 0 THEN
            count(*) FILTER (WHERE CANCELLED = 1) / (count(*) - count(*) FILTER (WHERE CANCELLED IS NULL)) END
            AS cancel_rate
FROM flight_fact WHERE ORIGINAIRPORTCODE IS NOT NULL GROUP BY 1
"""

DIVERSION_RATE_BY_DEST_SQL = _FACT + """
SELECT DESTAIRPORTCODE, count(*) AS flights, count(*) FILTER (WHERE DIVERTED = 1) AS diverted,
       count(*) FILTER (WHERE DIVERTED IS NULL) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE DIVERTED IS NULL) <> 0 THEN
            count(*) FILTER (WHERE DIVERTED = 1) / (count(*) - count(*) FILTER (WHERE DIVERTED IS NULL)) END
            AS divert_rate
FROM flight_fact WHERE DESTAIRPORTCODE IS NOT NULL GROUP BY 1
"""

DELAY_BY_DISTANCE_GROUP_SQL = _FACT + """
SELECT DISTANCEGROUP, count(*) AS flights, avg(DEPDELAY) AS avg_dep_delay, avg(ARRDELAY) AS avg_arr_delay,
       sum(DEPDELAYGT15) / count(*) AS late_share
FROM flight_fact GROUP BY 1
"""

DELAY_BY_ROUTE_SQL = _FACT + """
SELECT ORIGINAIRPORTCODE, DESTAIRPORTCODE, count(*) AS flights, avg(DEPDELAY) AS avg_dep_delay,
       avg(ARRDELAY) AS avg_arr_delay, count(*) FILTER (WHERE DEPDELAYGT15 = 1) AS late_departures
FROM flight_fact GROUP BY 1, 2
"""

NEXT_DAY_ARRIVALS_BY_AIRLINE_SQL = _FACT + """
SELECT AIRLINECODE, count(*) AS flights, count(*) FILTER (WHERE NEXTDAYARR = 1) AS next_day,
       count(*) FILTER (WHERE ACTUALELAPSEDTIME >= 1440) AS over_a_day,
       count(*) FILTER (WHERE ACTUALELAPSEDTIME IS NULL) AS unknown_elapsed
FROM flight_fact GROUP BY 1
"""

ELAPSED_TIME_OUTLIERS_SQL = """
SELECT TRANSACTIONID, AIRLINECODE, ORIGINAIRPORTCODE, DESTAIRPORTCODE, FLIGHTDATE, CRSELAPSEDTIME,
       ACTUALELAPSEDTIME, ACTUALELAPSEDTIME - CRSELAPSEDTIME AS excess
FROM flight_records WHERE abs(ACTUALELAPSEDTIME - CRSELAPSEDTIME) > 60
"""

DAILY_HUB_SHARE_SQL = """
WITH hub AS (SELECT ORIGINAIRPORTCODE AS hub FROM flight_records WHERE ORIGINAIRPORTCODE IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT FLIGHTDATE, count(*) AS flights,
       count(*) FILTER (WHERE ORIGINAIRPORTCODE = hub OR DESTAIRPORTCODE = hub) AS hub_flights,
       count(*) FILTER (WHERE ORIGINAIRPORTCODE = hub OR DESTAIRPORTCODE = hub) / count(*) AS hub_share, hub
FROM flight_records, hub WHERE FLIGHTDATE IS NOT NULL GROUP BY FLIGHTDATE, hub
"""

ONTIME_BY_AIRLINE_MONTH_SQL = _FACT + """
SELECT AIRLINECODE, CAST(date_trunc('month', CAST(FLIGHTDATE AS DATE)) AS DATE) AS month, count(*) AS flights,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled, count(*) FILTER (WHERE DIVERTED = 1) AS diverted,
       count(*) FILTER (WHERE DEPDELAYGT15 = 1) AS late_departures, count(ARRDELAY) AS arrivals_known,
       count(*) FILTER (WHERE ARRDELAY > 15) AS late_arrivals,
       CASE WHEN count(ARRDELAY) <> 0 THEN (count(ARRDELAY) - count(*) FILTER (WHERE ARRDELAY > 15))
            / count(ARRDELAY) END AS ontime_rate
FROM flight_fact GROUP BY 1, 2
"""

_MONTHLY_RATE = """SELECT AIRLINECODE, CAST(date_trunc('month', CAST(FLIGHTDATE AS DATE)) AS DATE) AS month, count(*) AS flights,
       count(*) FILTER (WHERE ARRDELAY <= 15) / nullif(count(ARRDELAY), 0) AS rate FROM"""

RESTATED_ONTIME_BY_AIRLINE_MONTH_SQL = f"""
WITH merged AS ({MERGE_DELIVERIES_INTO_STAGING_SQL}),
b AS ({_MONTHLY_RATE} ({model.FLIGHT_FACT_SQL}) GROUP BY 1, 2),
a AS ({_MONTHLY_RATE} ({model.FLIGHT_FACT_SQL.replace("flight_records", "merged")}) GROUP BY 1, 2)
SELECT coalesce(b.AIRLINECODE, a.AIRLINECODE) AS AIRLINECODE, coalesce(b.month, a.month) AS month,
       coalesce(b.flights, 0) AS flights_before, coalesce(a.flights, 0) AS flights_after,
       b.rate AS ontime_before, a.rate AS ontime_after, a.rate - b.rate AS ontime_change
FROM b FULL JOIN a ON b.AIRLINECODE IS NOT DISTINCT FROM a.AIRLINECODE AND b.month IS NOT DISTINCT FROM a.month
"""

BUSIEST_ROUTES_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, ORIGINAIRPORTCODE, DESTAIRPORTCODE) AS INTEGER) AS rank,
       ORIGINAIRPORTCODE, DESTAIRPORTCODE, flights
FROM (SELECT ORIGINAIRPORTCODE, DESTAIRPORTCODE, count(*) AS flights FROM flight_records
      WHERE ORIGINAIRPORTCODE IS NOT NULL AND DESTAIRPORTCODE IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 50
"""

TAXI_TIMES_BY_AIRPORT_SQL = """
WITH s AS (
    SELECT ORIGINAIRPORTCODE AS airport_code,
           CASE WHEN regexp_full_match(TAXIOUT, '[+-]?[0-9]+') THEN TRY_CAST(TAXIOUT AS BIGINT) END AS taxi_out,
           CAST(NULL AS BIGINT) AS taxi_in FROM flight_records
    UNION ALL
    SELECT DESTAIRPORTCODE, NULL,
           CASE WHEN regexp_full_match(TAXIIN, '[+-]?[0-9]+') THEN TRY_CAST(TAXIIN AS BIGINT) END FROM flight_records)
SELECT airport_code, count(taxi_out) AS taxi_out_flights, avg(taxi_out) AS avg_taxi_out,
       count(taxi_in) AS taxi_in_flights, avg(taxi_in) AS avg_taxi_in
FROM s WHERE airport_code IS NOT NULL GROUP BY 1
"""

AIRPORT_CONNECTIVITY_DEGREE_SQL = """
WITH r AS (SELECT DISTINCT ORIGINAIRPORTCODE AS o, DESTAIRPORTCODE AS d FROM flight_records
           WHERE ORIGINAIRPORTCODE IS NOT NULL AND DESTAIRPORTCODE IS NOT NULL),
e AS (SELECT o AS airport_code, d AS other, true AS outbound FROM r
      UNION ALL SELECT d, o, false FROM r)
SELECT airport_code, count(DISTINCT other) FILTER (WHERE outbound) AS out_degree,
       count(DISTINCT other) FILTER (WHERE NOT outbound) AS in_degree, count(DISTINCT other) AS partners
FROM e GROUP BY 1
"""
