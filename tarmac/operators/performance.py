"""Operational performance analyses: aircraft turnarounds, delay build-up and shifts, and route trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import cleanse as C
from tarmac.operators import model
from tarmac.operators.sequence import sequence_within_groups
from tarmac.operators.tails import LEG_ORDER_COLUMNS, TAIL_DAY, leg_order, tail_legs
from tarmac.sources.tables import read_flight_records

# Days with departures that each side of a shift in delays needs.
SHIFT_DAYS = 28


def _minutes(clock):
    """'HH:mm:ss' as minutes after midnight."""
    c = F.col(clock) if isinstance(clock, str) else clock
    return F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int")


def tail_turnaround_times(spark: SparkSession, folder: str) -> DataFrame:
    """Ground time between an aircraft's arrival and its next departure from the same airport.

    Legs are sequenced per tail-day as in the rotation report. A turnaround
    is a leg whose previous leg arrived at the airport it departs from, with
    both the previous arrival and this departure clock known and the
    departure not earlier than the arrival. One row per (departure airport,
    airline): turns, average, shortest and longest turnaround in minutes.
    """
    legs = tail_legs(model.flight_fact(read_flight_records(spark, folder)))
    seq = sequence_within_groups(legs, TAIL_DAY, leg_order(), ["DESTAIRPORTCODE", "ARRTIME"])
    ground = _minutes("DEPTIME") - _minutes("prev_ARRTIME")
    turns = seq.filter((F.col("seq") > 1) & (F.col("prev_DESTAIRPORTCODE") == F.col("ORIGINAIRPORTCODE"))
                       & F.col("prev_ARRTIME").isNotNull() & F.col("DEPTIME").isNotNull() & (ground >= 0))
    return turns.groupBy("ORIGINAIRPORTCODE", "AIRLINECODE").agg(
        F.count(F.lit(1)).cast("bigint").alias("turns"),
        F.avg(ground).alias("avg_turn_minutes"),
        F.min(ground).cast("int").alias("min_turn_minutes"),
        F.max(ground).cast("int").alias("max_turn_minutes"),
    )


def airline_delay_buildup(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline and month: delay at departure, at arrival, added en route, and late departures recovered.

    Only flights with both delays known count. recovered_share is the share
    of late departures (over 15 minutes) that arrived within 15 minutes, null
    without late departures.
    """
    fact = model.flight_fact(read_flight_records(spark, folder))
    known = fact.filter(F.col("DEPDELAY").isNotNull() & F.col("ARRDELAY").isNotNull())
    late_dep = F.col("DEPDELAY") > C.LATE_MINUTES
    agg = known.groupBy(
        "AIRLINECODE", F.trunc(F.try_to_date("FLIGHTDATE", "yyyy-MM-dd"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        F.avg("DEPDELAY").alias("avg_dep_delay"),
        F.avg("ARRDELAY").alias("avg_arr_delay"),
        F.avg(F.col("ARRDELAY") - F.col("DEPDELAY")).alias("avg_added_en_route"),
        F.count_if(late_dep).cast("bigint").alias("late_departures"),
        F.count_if(late_dep & (F.col("ARRDELAY") <= C.LATE_MINUTES)).cast("bigint").alias("recovered"),
    )
    return agg.select(
        "AIRLINECODE", "month", "flights", "avg_dep_delay", "avg_arr_delay", "avg_added_en_route",
        "late_departures",
        F.when(F.col("late_departures") > 0, F.col("recovered") / F.col("late_departures")).alias("recovered_share"))


def route_ontime_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly on-time arrival rate per directed route (weeks start on Monday).

    One row per (origin, destination, week) with at least one known arrival
    delay: arrivals_known, late_arrivals (over 15 minutes) and ontime_rate.
    """
    fact = model.flight_fact(read_flight_records(spark, folder))
    known = fact.filter(F.col("ORIGINAIRPORTCODE").isNotNull() & F.col("DESTAIRPORTCODE").isNotNull()
                        & F.col("ARRDELAY").isNotNull() & F.col("FLIGHTDATE").isNotNull())
    week = F.date_trunc("week", F.try_to_date("FLIGHTDATE", "yyyy-MM-dd")).cast("date")
    agg = known.groupBy("ORIGINAIRPORTCODE", "DESTAIRPORTCODE", week.alias("week")).agg(
        F.count(F.lit(1)).cast("bigint").alias("arrivals_known"),
        F.count_if(F.col("ARRDELAY") > C.LATE_MINUTES).cast("bigint").alias("late_arrivals"))
    return agg.withColumn(
        "ontime_rate", (F.col("arrivals_known") - F.col("late_arrivals")) / F.col("arrivals_known"))


def airport_hourly_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled movements per airport and hour of day, with the taxi times they produce.

    Each flight is a departure in its scheduled departure hour at its origin
    and an arrival in its scheduled arrival hour at its destination (both
    roles come from one scan through a generator). Clocks are cleaned as in
    the fact; taxi times are whole minutes. One row per (airport_code, hour)
    with a known code and hour: departures, arrivals, movements, and the mean
    taxi-out of those departures and taxi-in of those arrivals (null if none
    known).
    """
    raw = read_flight_records(spark, folder)
    dep_hour = F.substring(C.parse_clock("CRSDEPTIME"), 1, 2).cast("int")
    arr_hour = F.substring(C.parse_clock("CRSARRTIME"), 1, 2).cast("int")
    none = F.lit(None).cast("bigint")
    moves = raw.select(F.inline(F.array(
        F.struct(F.col("ORIGINAIRPORTCODE").alias("airport_code"), dep_hour.alias("hour"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr"),
                 C.whole_number("TAXIOUT").alias("taxi_out"), none.alias("taxi_in")),
        F.struct(F.col("DESTAIRPORTCODE").alias("airport_code"), arr_hour.alias("hour"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr"),
                 none.alias("taxi_out"), C.whole_number("TAXIIN").alias("taxi_in")),
    ))).filter(F.col("airport_code").isNotNull() & F.col("hour").isNotNull())
    return moves.groupBy("airport_code", "hour").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
        (F.sum("dep") + F.sum("arr")).cast("bigint").alias("movements"),
        F.avg("taxi_out").alias("avg_taxi_out"),
        F.avg("taxi_in").alias("avg_taxi_in"),
    )


def delay_shifts(raw: DataFrame, least_days: int = SHIFT_DAYS) -> DataFrame:
    """Per departure airport, the date that best splits its daily mean delays into two levels.

    Flights are averaged per airport and date first, so a window sees one row a
    day. Values are taken relative to the airport's mean: the error that a split
    removes then follows from the sum and the number of the days before it.
    """
    days = raw.filter("ORIGINAIRPORTCODE is not null and FLIGHTDATE is not null and DEPDELAY is not null").groupBy(
        "ORIGINAIRPORTCODE", "FLIGHTDATE").agg(F.avg("DEPDELAY").alias("delay"))
    airport = Window.partitionBy("ORIGINAIRPORTCODE")
    earlier = airport.orderBy("FLIGHTDATE").rowsBetween(Window.unboundedPreceding, -1)
    # An airport whose days are all alike has no spread at all, whatever rounding its mean has.
    mean = F.when(F.min("delay").over(airport) == F.max("delay").over(airport), F.col("delay")).otherwise(F.avg("delay").over(airport))
    series = days.withColumns({"mean": mean, "days": F.count(F.lit(1)).over(airport)}).withColumn("off", F.col("delay") - F.col("mean"))
    splits = series.select(
        "ORIGINAIRPORTCODE", "FLIGHTDATE", "mean", F.count(F.lit(1)).over(earlier).alias("before"), "days",
        F.sum("off").over(earlier).alias("off_before"), F.sum(F.col("off") * F.col("off")).over(airport).alias("error"),
    ).withColumn("after", F.col("days") - F.col("before")).filter((F.col("before") >= least_days) & (F.col("after") >= least_days))
    removed = F.col("off_before") * F.col("off_before") * (1 / F.col("before") + 1 / F.col("after"))
    explained = F.when(F.col("error") > 0, F.least(removed / F.col("error"), F.lit(1.0)))
    # Splits that differ by rounding alone are ties.
    rank = F.struct(F.round(F.coalesce(explained, F.lit(0.0)), 12), -F.unix_date("FLIGHTDATE"))
    best = splits.groupBy("ORIGINAIRPORTCODE").agg(F.max_by(F.struct(
        F.col("FLIGHTDATE").alias("shift_date"), F.col("before").alias("days_before"), F.col("after").alias("days_after"),
        (F.col("mean") + F.col("off_before") / F.col("before")).alias("level_before"),
        (F.col("mean") - F.col("off_before") / F.col("after")).alias("level_after"), explained.alias("explained")), rank).alias("best"))
    return best.select("ORIGINAIRPORTCODE", "best.*")


def airport_delay_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each departure airport's delay level shifted most, and how clearly."""
    return delay_shifts(read_flight_records(spark, folder))


# Equivalent SQL (DuckDB), which the tests compare the jobs with.

def _minutes_sql(c: str) -> str:
    return f"(CAST(substr({c}, 1, 2) AS INTEGER) * 60 + CAST(substr({c}, 4, 2) AS INTEGER))"


def _turnaround_sql() -> str:
    order = ", ".join(c + " NULLS LAST" for c in LEG_ORDER_COLUMNS)
    ground = f"({_minutes_sql('DEPTIME')} - {_minutes_sql('prev_arr')})"
    return f"""
WITH flight_fact AS ({model.FLIGHT_FACT_SQL}),
legs AS (
    SELECT *, row_number() OVER w AS seq, lag(DESTAIRPORTCODE) OVER w AS prev_dest, lag(ARRTIME) OVER w AS prev_arr
    FROM flight_fact WHERE TAILNUM IS NOT NULL AND TAILNUM <> ''
    WINDOW w AS (PARTITION BY TAILNUM, FLIGHTDATE ORDER BY {order}))
SELECT ORIGINAIRPORTCODE, AIRLINECODE, count(*) AS turns, avg({ground}) AS avg_turn_minutes,
       CAST(min({ground}) AS INTEGER) AS min_turn_minutes, CAST(max({ground}) AS INTEGER) AS max_turn_minutes
FROM legs
WHERE seq > 1 AND prev_dest = ORIGINAIRPORTCODE AND prev_arr IS NOT NULL AND DEPTIME IS NOT NULL AND {ground} >= 0
GROUP BY 1, 2
"""


TAIL_TURNAROUND_TIMES_SQL = _turnaround_sql()

AIRLINE_DELAY_BUILDUP_SQL = f"""
WITH flight_fact AS ({model.FLIGHT_FACT_SQL})
SELECT AIRLINECODE, CAST(date_trunc('month', CAST(FLIGHTDATE AS DATE)) AS DATE) AS month, count(*) AS flights,
       avg(DEPDELAY) AS avg_dep_delay, avg(ARRDELAY) AS avg_arr_delay,
       avg(ARRDELAY - DEPDELAY) AS avg_added_en_route,
       count(*) FILTER (WHERE DEPDELAY > 15) AS late_departures,
       CASE WHEN count(*) FILTER (WHERE DEPDELAY > 15) > 0 THEN
            count(*) FILTER (WHERE DEPDELAY > 15 AND ARRDELAY <= 15) / count(*) FILTER (WHERE DEPDELAY > 15)
       END AS recovered_share
FROM flight_fact WHERE DEPDELAY IS NOT NULL AND ARRDELAY IS NOT NULL GROUP BY 1, 2
"""

ROUTE_ONTIME_TREND_SQL = f"""
WITH flight_fact AS ({model.FLIGHT_FACT_SQL})
SELECT ORIGINAIRPORTCODE, DESTAIRPORTCODE, CAST(date_trunc('week', CAST(FLIGHTDATE AS DATE)) AS DATE) AS week,
       count(*) AS arrivals_known, count(*) FILTER (WHERE ARRDELAY > 15) AS late_arrivals,
       (count(*) - count(*) FILTER (WHERE ARRDELAY > 15)) / count(*) AS ontime_rate
FROM flight_fact
WHERE ORIGINAIRPORTCODE IS NOT NULL AND DESTAIRPORTCODE IS NOT NULL AND ARRDELAY IS NOT NULL AND FLIGHTDATE IS NOT NULL
GROUP BY 1, 2, 3
"""

_CLOCK_HOUR_SQL = ("CASE WHEN regexp_full_match(lpad({c}, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]') "
                   "THEN CAST(substr(lpad({c}, 4, '0'), 1, 2) AS INTEGER) WHEN {c} = '2400' THEN 0 END")
_WHOLE_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

AIRPORT_HOURLY_CONGESTION_SQL = f"""
WITH m AS (
    SELECT ORIGINAIRPORTCODE AS airport_code, {_CLOCK_HOUR_SQL.format(c='CRSDEPTIME')} AS hour, 1 AS dep, 0 AS arr,
           {_WHOLE_SQL.format(c='TAXIOUT')} AS taxi_out, CAST(NULL AS BIGINT) AS taxi_in FROM flight_records
    UNION ALL
    SELECT DESTAIRPORTCODE, {_CLOCK_HOUR_SQL.format(c='CRSARRTIME')}, 0, 1, NULL,
           {_WHOLE_SQL.format(c='TAXIIN')} FROM flight_records)
SELECT airport_code, hour, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(dep) + sum(arr) AS BIGINT) AS movements, avg(taxi_out) AS avg_taxi_out, avg(taxi_in) AS avg_taxi_in
FROM m WHERE airport_code IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2
"""

AIRPORT_DELAY_SHIFTS_SQL = f"""
WITH s AS (SELECT ORIGINAIRPORTCODE, CAST(FLIGHTDATE AS DATE) AS day, avg(DEPDELAY) AS delay FROM flight_records
           WHERE ORIGINAIRPORTCODE IS NOT NULL AND FLIGHTDATE IS NOT NULL AND DEPDELAY IS NOT NULL GROUP BY 1, 2),
p AS (SELECT a.ORIGINAIRPORTCODE, a.day AS shift_date, count(*) FILTER (WHERE b.day < a.day) AS days_before,
             count(*) FILTER (WHERE b.day >= a.day) AS days_after,
             avg(b.delay) FILTER (WHERE b.day < a.day) AS level_before, avg(b.delay) FILTER (WHERE b.day >= a.day) AS level_after,
             var_pop(b.delay) FILTER (WHERE b.day < a.day) AS spread_before,
             var_pop(b.delay) FILTER (WHERE b.day >= a.day) AS spread_after, var_pop(b.delay) * count(*) AS undivided
      FROM s a JOIN s b USING (ORIGINAIRPORTCODE) GROUP BY 1, 2),
e AS (SELECT *, spread_before * days_before + spread_after * days_after AS error FROM p
      WHERE days_before >= {SHIFT_DAYS} AND days_after >= {SHIFT_DAYS})
SELECT ORIGINAIRPORTCODE, shift_date, days_before, days_after, level_before, level_after,
       CASE WHEN undivided > 0 THEN 1 - error / undivided END AS explained
FROM e QUALIFY row_number() OVER (PARTITION BY ORIGINAIRPORTCODE ORDER BY round(error, 8), shift_date) = 1
"""
