"""How the flown schedule holds up: connections, disrupted days, traffic by weekday, fleet use and flights aloft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import cleanse as C
from tarmac.operators import model
from tarmac.operators.joins import without_repeats
from tarmac.schemas import STAGING_COLUMNS
from tarmac.sources import sinks
from tarmac.sources.tables import read_flight_records

# Minutes between scheduled arrival and departure that make two flights a connection.
SHORTEST_CONNECTION = 30
LONGEST_CONNECTION = 180
BASE_DAYS = 28


def _minutes(clock: str | Column) -> Column:
    """'HH:mm:ss' as minutes after midnight."""
    return F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int")


def scheduled_flights(raw: DataFrame) -> DataFrame:
    """Flights with a route, date and both clocks, and the minutes since 1970 at which they leave and land on schedule."""
    day = F.unix_date("FLIGHTDATE").cast("bigint") * C.MINUTES_PER_DAY
    clocked = raw.withColumns({"day": day, "dep": C.parse_clock("CRSDEPTIME"), "arr": C.parse_clock("CRSARRTIME")}).dropna(
        subset=["ORIGINAIRPORTCODE", "DESTAIRPORTCODE", "day", "dep", "arr"])
    next_day = F.when(F.col("arr") > F.col("dep"), 0).otherwise(C.MINUTES_PER_DAY)
    return clocked.select(
        "AIRLINECODE", "ORIGINAIRPORTCODE", "DESTAIRPORTCODE", "DEPDELAY", "ARRDELAY",
        (F.col("day") + _minutes("dep")).alias("leaves"), (F.col("day") + _minutes("arr") + next_day).alias("lands"))


def missed_connections(raw: DataFrame) -> DataFrame:
    """Per airport of transfer and airline, the connections on schedule and those that delays break.

    Time is cut into slots as long as the longest connection, so an arrival
    meets the departures of its airline and airport in at most two of them,
    however many flights the airport has.
    """
    flights = scheduled_flights(without_repeats(raw.select(*STAGING_COLUMNS))).dropna(subset=["AIRLINECODE"])

    def slot(minute: Column) -> Column:
        return F.floor(minute / LONGEST_CONNECTION)

    arrivals = flights.select(
        "AIRLINECODE", F.col("DESTAIRPORTCODE").alias("airport_code"), F.col("ORIGINAIRPORTCODE").alias("from"),
        "lands", "ARRDELAY", F.explode(F.sequence(slot(F.col("lands") + SHORTEST_CONNECTION),
                                                  slot(F.col("lands") + LONGEST_CONNECTION))).alias("slot"))
    departures = flights.select(
        "AIRLINECODE", F.col("ORIGINAIRPORTCODE").alias("airport_code"), F.col("DESTAIRPORTCODE").alias("to"),
        "leaves", "DEPDELAY", slot(F.col("leaves")).alias("slot"))
    planned = F.col("leaves") - F.col("lands")
    left = planned + F.col("DEPDELAY") - F.col("ARRDELAY")
    found = arrivals.join(departures, ["AIRLINECODE", "airport_code", "slot"]).filter(
        planned.between(SHORTEST_CONNECTION, LONGEST_CONNECTION) & (F.col("from") != F.col("to")))
    return found.groupBy("airport_code", "AIRLINECODE").agg(
        F.count(F.lit(1)).alias("connections"), F.count(left).alias("known"),
        F.count_if(left < SHORTEST_CONNECTION).alias("missed"),
    ).withColumn("missed_rate", F.when(F.col("known") > 0, F.col("missed") / F.col("known")))


def missed_connections_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Connections offered and missed per airport of transfer and airline."""
    return missed_connections(read_flight_records(spark, folder))


def airport_disruption_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport and day, the share of departures cancelled or late against the four weeks before.

    Flights are first counted per airport and day, so the window sees one row a day.
    """
    raw = read_flight_records(spark, folder).filter("ORIGINAIRPORTCODE is not null and FLIGHTDATE is not null")
    bad = (F.coalesce(C.normalize_flag("CANCELLED"), F.lit(0)) == 1) | (C.dep_delay_flag("DEPDELAY") == 1)
    days = raw.groupBy("ORIGINAIRPORTCODE", "FLIGHTDATE").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(bad).alias("disrupted"))
    before = Window.partitionBy("ORIGINAIRPORTCODE").orderBy(F.unix_date("FLIGHTDATE")).rangeBetween(-BASE_DAYS, -1)
    share = F.col("disrupted") / F.col("flights")
    return days.select(
        "*", share.alias("disrupted_share"),
        F.coalesce(F.sum("flights").over(before), F.lit(0)).alias("base_flights"),
        (F.sum("disrupted").over(before) / F.sum("flights").over(before)).alias("base_share"),
    ).withColumn("excess", F.col("disrupted_share") - F.col("base_share"))


def weekday_traffic(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Average daily flights per month and weekday of the calendar, days without flights included.

    Flights without a day in the calendar form one further row without a month.
    """
    daily = fact.groupBy("FLIGHTDATE").agg(F.count(F.lit(1)).alias("n"))
    group = ["YEAR", "MONTH", "DAY_OF_WEEK"]
    profile = dates.join(daily, "FLIGHTDATE", "full").groupBy(*group).agg(
        F.nullif(F.count("DAY_DATE"), F.lit(0)).alias("days"), F.coalesce(F.sum("n"), F.lit(0)).alias("flights"))
    # Seven rows a month.
    in_month = F.sum("flights").over(Window.partitionBy("YEAR", "MONTH"))
    return profile.withColumn("in_month", in_month).filter("in_month > 0").select(
        *group, "days", "flights", (F.col("flights") / F.col("days")).alias("flights_per_day"))


def weekday_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact and a calendar that ends today as named tables, and profile traffic from them."""
    root = sinks.job_root(spark, folder, "traffic")
    dates = sinks.replace_named_table(model.date_dim(spark, end=None), root, "DATE_DIM")
    fact = sinks.replace_named_table(model.build_flight_fact(spark, folder), root, "FLIGHT_FACT")
    return weekday_traffic(fact, dates)


def fleet_in_service(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline and month: aircraft flown, and their mean legs and block hours per flying day.

    Legs are summed per aircraft and day, then per aircraft, so nothing is counted distinctly in one task.
    """
    legs = read_flight_records(spark, folder).select(
        "AIRLINECODE", "FLIGHTDATE", C.clean_tailnum("TAILNUM").alias("TAILNUM"), "ACTUALELAPSEDTIME",
        C.normalize_flag("CANCELLED").alias("CANCELLED")).filter("CANCELLED = 0 and TAILNUM <> ''")
    month = F.trunc("FLIGHTDATE", "month").alias("month")
    days = legs.groupBy("AIRLINECODE", "TAILNUM", "FLIGHTDATE").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("ACTUALELAPSEDTIME").alias("minutes"))
    aircraft = days.groupBy("AIRLINECODE", month, "TAILNUM").agg(
        F.count(F.lit(1)).alias("days"), F.sum("legs").alias("legs"), F.sum("minutes").alias("minutes"))
    return aircraft.groupBy("AIRLINECODE", "month").agg(
        F.count(F.lit(1)).alias("aircraft"), F.sum("days").alias("flying_days"),
        (F.sum("legs") / F.sum("days")).alias("legs_per_day"),
        (F.coalesce(F.sum("minutes"), F.lit(0)) / 60 / F.sum("days")).alias("block_hours_per_day"))


def flights_aloft(raw: DataFrame) -> DataFrame:
    """Per airline and day, the flights in the air and the most of them in one minute.

    Each flight adds one to its first minute of a day and takes it back at the
    minute of landing. These changes are summed per minute first, so a day
    has at most 1,440 rows to run through, however many flights it has.
    """
    day_start = F.unix_date("FLIGHTDATE").cast("bigint") * C.MINUTES_PER_DAY
    taxi_out, taxi_in = C.whole_number("TAXIOUT"), C.whole_number("TAXIIN")
    takeoff = day_start + _minutes(C.parse_clock("CRSDEPTIME")) + F.col("DEPDELAY") + taxi_out
    flights = without_repeats(raw.select(*STAGING_COLUMNS)).select(
        "AIRLINECODE", takeoff.alias("up"), (takeoff + F.col("ACTUALELAPSEDTIME") - taxi_out - taxi_in).alias("down"),
    ).filter("down > up")

    def day_of(minute: Column) -> Column:
        return F.floor(minute / C.MINUTES_PER_DAY).cast("int")

    pieces = flights.withColumn("day", F.explode(F.sequence(day_of(F.col("up")), day_of(F.col("down") - 1))))
    midnight = F.col("day").cast("bigint") * C.MINUTES_PER_DAY
    changes = pieces.select("AIRLINECODE", "day", F.inline(F.array(
        F.struct(F.greatest(F.col("up") - midnight, F.lit(0)).alias("minute"), F.lit(1).alias("started"), F.lit(1).alias("change")),
        F.struct((F.col("down") - midnight).alias("minute"), F.lit(0).alias("started"), F.lit(-1).alias("change")),
    ))).filter(F.col("minute") < C.MINUTES_PER_DAY)
    minutes = changes.groupBy("AIRLINECODE", "day", "minute").agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
    so_far = Window.partitionBy("AIRLINECODE", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    peaks = minutes.withColumn("aloft", F.sum("change").over(so_far)).groupBy("AIRLINECODE", "day").agg(
        F.sum("started").alias("flights"), F.max(F.struct("aloft", (-F.col("minute")).alias("before"))).alias("peak"))
    date = F.date_from_unix_date("day")
    return peaks.select(
        "AIRLINECODE", date.alias("day"), "flights", F.col("peak.aloft").alias("peak"),
        (date.cast("timestamp_ntz") + F.make_dt_interval(mins=(-F.col("peak.before")).cast("int"))).alias("peak_at"))


def peak_flights_aloft(spark: SparkSession, folder: str) -> DataFrame:
    """The most flights each airline has in the air at once on each day: a lower bound for its fleet."""
    return flights_aloft(read_flight_records(spark, folder))


# Equivalent SQL (DuckDB), which the tests compare the jobs with.

_DISTINCT_FACT = model.FLIGHT_FACT_SQL.replace("FROM flight_records", "FROM (SELECT DISTINCT * FROM flight_records)")
_CLOCK = "(CAST(substr({0}, 1, 2) AS INTEGER) * 60 + CAST(substr({0}, 4, 2) AS INTEGER))"

MISSED_CONNECTIONS_BY_AIRPORT_SQL = f"""
WITH flight_fact AS ({_DISTINCT_FACT}),
f AS (SELECT *, date_diff('day', DATE '1970-01-01', CAST(FLIGHTDATE AS DATE)) * 1440 + {_CLOCK.format('CRSDEPTIME')} AS leaves,
             date_diff('day', DATE '1970-01-01', CAST(FLIGHTDATE AS DATE)) * 1440 + {_CLOCK.format('CRSARRTIME')}
             + CASE WHEN CRSARRTIME > CRSDEPTIME THEN 0 ELSE 1440 END AS lands
      FROM flight_fact
      WHERE AIRLINECODE IS NOT NULL AND ORIGINAIRPORTCODE IS NOT NULL AND DESTAIRPORTCODE IS NOT NULL
        AND FLIGHTDATE IS NOT NULL AND CRSDEPTIME IS NOT NULL AND CRSARRTIME IS NOT NULL),
c AS (SELECT a.DESTAIRPORTCODE AS airport_code, a.AIRLINECODE,
             b.leaves + b.DEPDELAY - a.lands - a.ARRDELAY AS remaining
      FROM f a JOIN f b ON a.AIRLINECODE = b.AIRLINECODE AND a.DESTAIRPORTCODE = b.ORIGINAIRPORTCODE
       AND b.leaves BETWEEN a.lands + 30 AND a.lands + 180 AND b.DESTAIRPORTCODE <> a.ORIGINAIRPORTCODE)
SELECT airport_code, AIRLINECODE, count(*) AS connections, count(remaining) AS known,
       count(*) FILTER (WHERE remaining < 30) AS missed,
       CASE WHEN count(remaining) > 0 THEN count(*) FILTER (WHERE remaining < 30) / count(remaining) END AS missed_rate
FROM c GROUP BY 1, 2
"""

AIRPORT_DISRUPTION_DAYS_SQL = f"""
WITH flight_fact AS ({model.FLIGHT_FACT_SQL}),
d AS (SELECT ORIGINAIRPORTCODE, CAST(FLIGHTDATE AS DATE) AS FLIGHTDATE, count(*) AS flights,
             count(*) FILTER (WHERE CANCELLED = 1 OR DEPDELAYGT15 = 1) AS disrupted
      FROM flight_fact WHERE ORIGINAIRPORTCODE IS NOT NULL AND FLIGHTDATE IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, disrupted / flights AS disrupted_share,
             CAST(coalesce(sum(flights) OVER w, 0) AS BIGINT) AS base_flights,
             sum(disrupted) OVER w / sum(flights) OVER w AS base_share
      FROM d WINDOW w AS (PARTITION BY ORIGINAIRPORTCODE ORDER BY FLIGHTDATE
                          RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, disrupted_share - base_share AS excess FROM b
"""

# Counts the flights of every single minute.
PEAK_FLIGHTS_ALOFT_SQL = """
WITH raw AS (SELECT DISTINCT * FROM flight_records),
t AS (SELECT AIRLINECODE, CAST(FLIGHTDATE AS DATE) AS d, DEPDELAY, ACTUALELAPSEDTIME, lpad(CRSDEPTIME, 4, '0') AS clock,
             CASE WHEN regexp_full_match(TAXIOUT, '[+-]?[0-9]+') THEN TRY_CAST(TAXIOUT AS BIGINT) END AS o,
             CASE WHEN regexp_full_match(TAXIIN, '[+-]?[0-9]+') THEN TRY_CAST(TAXIIN AS BIGINT) END AS i FROM raw),
f AS (SELECT row_number() OVER () AS id, AIRLINECODE, ACTUALELAPSEDTIME - o - i AS long,
             date_diff('minute', TIMESTAMP '1970-01-01', CAST(d AS TIMESTAMP)) + DEPDELAY + o + CASE
                 WHEN regexp_full_match(clock, '([01][0-9]|2[0-3])[0-5][0-9]')
                 THEN CAST(substr(clock, 1, 2) AS BIGINT) * 60 + CAST(substr(clock, 3, 2) AS BIGINT)
                 WHEN clock = '2400' THEN 0 END AS up FROM t),
m AS (SELECT id, AIRLINECODE, unnest(range(up, up + long)) AS minute FROM f WHERE long > 0 AND up IS NOT NULL),
n AS (SELECT AIRLINECODE, minute, count(*) AS aloft FROM m GROUP BY 1, 2),
d AS (SELECT AIRLINECODE, minute // 1440 AS day, count(DISTINCT id) AS flights FROM m GROUP BY 1, 2),
p AS (SELECT AIRLINECODE, minute // 1440 AS day, minute, aloft FROM n
      QUALIFY row_number() OVER (PARTITION BY AIRLINECODE, day ORDER BY aloft DESC, minute) = 1)
SELECT d.AIRLINECODE, DATE '1970-01-01' + CAST(d.day AS INTEGER) AS day, d.flights, p.aloft AS peak,
       TIMESTAMP '1970-01-01' + to_minutes(p.minute) AS peak_at
FROM d JOIN p ON d.AIRLINECODE IS NOT DISTINCT FROM p.AIRLINECODE AND d.day = p.day
"""

WEEKDAY_TRAFFIC_PROFILE_SQL = f"""
WITH flight_fact AS ({model.FLIGHT_FACT_SQL}),
date_dim AS ({model.DATE_DIM_SQL.replace("DATE '2025-02-13'", "current_date")}),
p AS (SELECT YEAR, MONTH, DAY_OF_WEEK, count(DISTINCT d.FLIGHTDATE) AS days, count(f.n) AS flights
      FROM date_dim d FULL JOIN (SELECT FLIGHTDATE, 1 AS n FROM flight_fact) f ON d.FLIGHTDATE = f.FLIGHTDATE
      GROUP BY 1, 2, 3)
SELECT YEAR, MONTH, DAY_OF_WEEK, nullif(days, 0) AS days, flights, flights / nullif(days, 0) AS flights_per_day
FROM p QUALIFY sum(flights) OVER (PARTITION BY YEAR, MONTH) > 0
"""

FLEET_IN_SERVICE_SQL = f"""
WITH flight_fact AS ({model.FLIGHT_FACT_SQL}),
d AS (SELECT AIRLINECODE, CAST(date_trunc('month', CAST(FLIGHTDATE AS DATE)) AS DATE) AS month, TAILNUM, FLIGHTDATE,
             count(*) AS legs, sum(ACTUALELAPSEDTIME) AS minutes
      FROM flight_fact WHERE CANCELLED = 0 AND TAILNUM <> '' GROUP BY ALL)
SELECT AIRLINECODE, month, count(DISTINCT TAILNUM) AS aircraft, count(*) AS flying_days,
       sum(legs) / count(*) AS legs_per_day, coalesce(sum(minutes), 0) / 60 / count(*) AS block_hours_per_day
FROM d GROUP BY 1, 2
"""
