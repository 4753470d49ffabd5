"""The star schema: airport, airline and calendar dimensions, the flight fact and the view.

The fact is a pure projection of staging (no shuffle); the dimensions are
distinct projections whose partial aggregation runs map-side, so a hub airport
that appears on a large share of rows never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import cleanse as C
from tarmac.operators.joins import hint_if_small
from tarmac.schemas import (
    AIRLINE_DIM_COLUMNS,
    AIRPORT_DIM_COLUMNS,
    CLOCK_COLUMNS,
    DATE_DIM_COLUMNS,
    FACT_COLUMNS,
    VIEW_COLUMNS,
)
from tarmac.session import store
from tarmac.sources.tables import read_flight_records

# First day of the calendar dimension.
CALENDAR_START = "1970-01-01"
# Last day of the calendar the published reports were built with; None means today.
DEFAULT_CALENDAR_END = "2025-02-13"

VIEW_NAME = "VW_FLIGHTS"

_ROLE_COLUMNS = {
    "origin": ["ORIGINAIRPORTCODE", "ORIGAIRPORTNAME", "ORIGINCITYNAME", "ORIGINSTATE", "ORIGINSTATENAME"],
    "dest": ["DESTAIRPORTCODE", "DESTAIRPORTNAME", "DESTCITYNAME", "DESTSTATE", "DESTSTATENAME"],
}
_RAW_AIRPORT_FIELDS = ["AIRPORTCODE", "RAWNAME", "CITYNAME", "STATE", "STATENAME"]


def airport_tuples(raw: DataFrame) -> DataFrame:
    """Both airport tuples of every staged row, one output row per (row, role), raw name kept.

    Built with a generator over one scan instead of a union of two scans.
    """
    def role_struct(role):
        return F.struct(*[F.col(c).alias(n) for c, n in zip(_ROLE_COLUMNS[role], _RAW_AIRPORT_FIELDS)])

    return raw.select(F.inline(F.array(role_struct("origin"), role_struct("dest"))))


def airports_by_role(raw: DataFrame, role: str) -> DataFrame:
    """One role's distinct raw airport tuples with the name cleaned; spellings that clean
    to the same text leave identical rows (``airport_dim`` removes them)."""
    code, name, city, state, state_name = _ROLE_COLUMNS[role]
    return raw.select(code, name, city, state, state_name).distinct().select(
        F.col(code).alias("AIRPORTCODE"), C.clean_airport_name(name).alias("AIRPORTNAME"),
        F.col(city).alias("CITYNAME"), F.col(state).alias("STATE"), F.col(state_name).alias("STATENAME"))


def union_airport_roles(origins: DataFrame, dests: DataFrame) -> DataFrame:
    """Both roles stacked, duplicates kept."""
    return origins.unionByName(dests)


def airport_dim(raw: DataFrame) -> DataFrame:
    """Every airport seen as an origin or destination, one row per distinct cleaned tuple.

    A code delivered with two spellings keeps two rows; none is picked.
    """
    return (
        airport_tuples(raw)
        .select(
            "AIRPORTCODE",
            C.clean_airport_name("RAWNAME").alias("AIRPORTNAME"),
            "CITYNAME", "STATE", "STATENAME",
        )
        .distinct()
        .select(*AIRPORT_DIM_COLUMNS)
    )


def airline_dim(raw: DataFrame) -> DataFrame:
    """Airline code, cleaned name and the comment that followed the code; distinct triples."""
    return (
        raw.select(
            "AIRLINECODE",
            C.clean_airline_name("AIRLINENAME").alias("AIRLINENAME"),
            C.airline_comments("AIRLINENAME", "AIRLINECODE").alias("AIRLINECOMMENTS"),
        )
        .distinct()
        .select(*AIRLINE_DIM_COLUMNS)
    )


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str | None = None) -> DataFrame:
    """Every day from ``start`` to ``end`` (today when None), both included, as DAY_DATE."""
    start_c = F.lit(start).cast("date")
    end_c = F.current_date() if end is None else F.lit(end).cast("date")
    return spark.range(1).select(
        F.explode(F.sequence(start_c, F.greatest(start_c, end_c))).alias("DAY_DATE")
    )


def calendar_attributes(day) -> list:
    """Year, month, month name, day of month, weekday name, ISO week and day of year."""
    d = F.col(day) if isinstance(day, str) else day
    return [
        F.year(d).cast("bigint").alias("YEAR"),
        F.month(d).cast("bigint").alias("MONTH"),
        F.monthname(d).alias("MONTH_NAME"),
        F.dayofmonth(d).cast("bigint").alias("DAY_OF_MON"),
        F.dayname(d).alias("DAY_OF_WEEK"),
        F.weekofyear(d).cast("bigint").alias("WEEK_OF_YEAR"),
        F.dayofyear(d).cast("bigint").alias("DAY_OF_YEAR"),
    ]


def date_dim(spark: SparkSession, end: str | None = DEFAULT_CALENDAR_END, start: str = CALENDAR_START) -> DataFrame:
    """The calendar dimension, one row per day, keyed by its 'yyyy-MM-dd' text."""
    spine = date_spine(spark, start, end)
    return spine.select(
        C.format_date_key("DAY_DATE").alias("FLIGHTDATE"),
        "DAY_DATE",
        *calendar_attributes("DAY_DATE"),
    ).select(*DATE_DIM_COLUMNS)


def flight_fact(raw: DataFrame, taxiin_as_minutes: bool = False) -> DataFrame:
    """Clean every staged row into the fact: one row per row, no filter, join or shuffle.

    With ``taxiin_as_minutes`` TAXIIN stays a whole number of minutes instead
    of being coerced to a clock time.
    """
    taxiin = C.whole_number("TAXIIN") if taxiin_as_minutes else C.taxiin_clock("TAXIIN")
    cleaned = raw.select(
        "TRANSACTIONID",
        C.format_date_key("FLIGHTDATE").alias("FLIGHTDATE"),
        "AIRLINECODE",
        C.clean_tailnum("TAILNUM").alias("TAILNUM"),
        "FLIGHTNUM",
        "ORIGINAIRPORTCODE",
        "DESTAIRPORTCODE",
        *[C.parse_clock(c).alias(c) for c in CLOCK_COLUMNS],
        F.col("DEPDELAY").cast("bigint").alias("DEPDELAY"),
        C.whole_number("TAXIOUT").alias("TAXIOUT"),
        taxiin.alias("TAXIIN"),
        F.col("ARRDELAY").cast("bigint").alias("ARRDELAY"),
        F.col("CRSELAPSEDTIME").cast("bigint").alias("CRSELAPSEDTIME"),
        F.col("ACTUALELAPSEDTIME").cast("bigint").alias("ACTUALELAPSEDTIME"),
        C.normalize_flag("CANCELLED").alias("CANCELLED"),
        C.normalize_flag("DIVERTED").alias("DIVERTED"),
        "DISTANCE",
        C.distance_miles("DISTANCE").alias("MILESDISTANCE"),
    )
    return cleaned.select(
        *[
            C.dep_delay_flag("DEPDELAY").alias(c) if c == "DEPDELAYGT15"
            else C.next_day_arrival("ACTUALELAPSEDTIME", "DEPTIME", "ARRTIME").alias(c) if c == "NEXTDAYARR"
            else C.distance_group("MILESDISTANCE").alias(c) if c == "DISTANCEGROUP"
            else F.col(c)
            for c in FACT_COLUMNS
        ]
    )


def _airport_role(airports: DataFrame, role: str) -> DataFrame:
    prefix = {"origin": ("ORIGINAIRPORTCODE", "ORIGINAIRPORTNAME", "ORIGINACITYNAME", "ORIGINSTATENAME"),
              "dest": ("DESTAIRPORTCODE", "DESTAIRPORTNAME", "DESTCITYNAME", "DESTSTATENAME")}[role]
    return airports.select(
        F.col("AIRPORTCODE").alias(prefix[0]),
        F.col("AIRPORTNAME").alias(prefix[1]),
        F.col("CITYNAME").alias(prefix[2]),
        F.col("STATENAME").alias(prefix[3]),
    )


def flight_view(fact: DataFrame, dates: DataFrame, airlines: DataFrame, airports: DataFrame,
                size_check: bool = True) -> DataFrame:
    """The flat reporting view: every fact row left-joined to its four dimension lookups.

    A key matching k dimension rows yields k rows; no match gives null labels.
    The calendar has a known size (one row per day) and is always broadcast;
    the airline and airport dimensions are broadcast after their row count is
    checked (``size_check``), otherwise the planner decides from table statistics.
    """
    if size_check:
        airlines = hint_if_small(airlines)
        airports = hint_if_small(airports)
    calendar, *others = view_lookups(dates, airlines, airports).items()
    view = fact.join(F.broadcast(calendar[1]), calendar[0], "left")
    for key, labels in others:
        view = view.join(labels, key, "left")
    return view.select(*VIEW_COLUMNS)


def view_lookups(dates: DataFrame, airlines: DataFrame, airports: DataFrame) -> dict[str, DataFrame]:
    """The labels that the view adds to a fact row, by the fact column that they are looked up with."""
    return {
        "FLIGHTDATE": dates.select("FLIGHTDATE", F.col("DAY_DATE").alias("FLIGHTDATE_DATE")),
        "AIRLINECODE": airlines.select("AIRLINECODE", "AIRLINENAME"),
        "ORIGINAIRPORTCODE": _airport_role(airports, "origin"),
        "DESTAIRPORTCODE": _airport_role(airports, "dest"),
    }


def publish_view(view: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Register ``view`` under ``name`` as a view evaluated on every read, and return a read of it."""
    view.createOrReplaceTempView(name)
    return view.sparkSession.table(name)


def star_schema(spark: SparkSession, raw: DataFrame, calendar_end: str | None = DEFAULT_CALENDAR_END):
    """The four star-schema tables built from staging: (airports, airlines, dates, fact)."""
    return airport_dim(raw), airline_dim(raw), date_dim(spark, calendar_end), flight_fact(raw)


def view_parts(spark: SparkSession, raw: DataFrame,
               calendar_end: str | None = DEFAULT_CALENDAR_END) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What ``flight_view`` joins, built from staging: (fact, dates, airlines, airports).

    The airport and airline dimensions are built and stored once, here, so
    neither measuring nor joining them reads staging again.
    """
    airports, airlines, dates, fact = star_schema(spark, raw, calendar_end)
    # A one-row generator holds the cleaned values. Without it the joins would clean
    # a flight again for each of the view rows that repeat it.
    cleaned = fact.select(F.inline(F.array(F.struct(*fact.columns))))
    return cleaned, dates, store(airlines), store(airports)


def view_from_staging(spark: SparkSession, raw: DataFrame,
                      calendar_end: str | None = DEFAULT_CALENDAR_END) -> DataFrame:
    """The reporting view over staging: the fact is read whenever the view is."""
    return flight_view(*view_parts(spark, raw, calendar_end))


# Jobs over a warehouse folder --------------------------------------------------------

def build_airport_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Airport dimension from the staged flights in ``folder``."""
    return airport_dim(read_flight_records(spark, folder))


def build_airline_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Airline dimension from the staged flights in ``folder``."""
    return airline_dim(read_flight_records(spark, folder))


def build_date_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension through the reports' calendar end (independent of the flights)."""
    return date_dim(spark, DEFAULT_CALENDAR_END)


def build_flight_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Flight fact from the staged flights in ``folder``."""
    return flight_fact(read_flight_records(spark, folder))


def fact_taxiin_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Flight fact with TAXIIN kept as whole minutes."""
    return flight_fact(read_flight_records(spark, folder), taxiin_as_minutes=True)


def build_flight_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish VW_FLIGHTS over the star schema built from ``folder`` and return it."""
    return publish_view(view_from_staging(spark, read_flight_records(spark, folder)))


# Equivalent SQL (DuckDB) over the staged table ``flight_records``, which the tests compare the jobs with.

def clock_sql(c: str) -> str:
    p = f"lpad({c}, 4, '0')"
    return (f"CASE WHEN regexp_full_match({p}, '([01][0-9]|2[0-3])[0-5][0-9]') "
            f"THEN substr({p}, 1, 2) || ':' || substr({p}, 3, 2) || ':00' "
            f"WHEN {c} = '2400' THEN '00:00:00' END")


def _flag_sql(c: str) -> str:
    return (f"CAST(CASE WHEN upper({c}) IN ('1', 'T', 'TRUE') THEN 1 "
            f"WHEN upper({c}) IN ('0', 'F', 'FALSE') THEN 0 END AS INTEGER)")


def _hms_sql(n: str) -> str:
    return (f"lpad(CAST(({n} % 86400) // 3600 AS VARCHAR), 2, '0') || ':' || "
            f"lpad(CAST(({n} % 3600) // 60 AS VARCHAR), 2, '0') || ':' || "
            f"lpad(CAST({n} % 60 AS VARCHAR), 2, '0')")


AIRPORT_DIM_SQL = """
SELECT DISTINCT AIRPORTCODE, trim(split_part(RAWNAME, ':', 2)) AS AIRPORTNAME, CITYNAME, STATE, STATENAME
FROM (
    SELECT ORIGINAIRPORTCODE AS AIRPORTCODE, ORIGAIRPORTNAME AS RAWNAME, ORIGINCITYNAME AS CITYNAME,
           ORIGINSTATE AS STATE, ORIGINSTATENAME AS STATENAME
    FROM flight_records
    UNION ALL
    SELECT DESTAIRPORTCODE, DESTAIRPORTNAME, DESTCITYNAME, DESTSTATE, DESTSTATENAME FROM flight_records
)
"""

AIRLINE_DIM_SQL = """
SELECT DISTINCT AIRLINECODE,
       trim(split_part(AIRLINENAME, ':', 1)) AS AIRLINENAME,
       trim(replace(split_part(AIRLINENAME, ':', 2), AIRLINECODE, '')) AS AIRLINECOMMENTS
FROM flight_records
"""

DATE_DIM_SQL = """
SELECT strftime(d, '%Y-%m-%d') AS FLIGHTDATE, d AS DAY_DATE,
       CAST(year(d) AS BIGINT) AS YEAR, CAST(month(d) AS BIGINT) AS MONTH,
       strftime(d, '%b') AS MONTH_NAME, CAST(day(d) AS BIGINT) AS DAY_OF_MON,
       strftime(d, '%a') AS DAY_OF_WEEK, CAST(weekofyear(d) AS BIGINT) AS WEEK_OF_YEAR,
       CAST(dayofyear(d) AS BIGINT) AS DAY_OF_YEAR
FROM (SELECT CAST(unnest(generate_series(DATE '1970-01-01', DATE '2025-02-13', INTERVAL 1 DAY)) AS DATE) AS d)
"""

_TAXIIN_SECONDS_SQL = "CASE WHEN regexp_full_match(TAXIIN, '[0-9]+') THEN TRY_CAST(TAXIIN AS BIGINT) END"
_MILES_SQL = ("CASE WHEN regexp_full_match(trim(split_part(DISTANCE, ' ', 1)), '[+-]?[0-9]+') "
              "THEN TRY_CAST(trim(split_part(DISTANCE, ' ', 1)) AS BIGINT) END")


def _fact_sql(taxiin_as_minutes: bool) -> str:
    taxiin = ("CASE WHEN regexp_full_match(TAXIIN, '[+-]?[0-9]+') THEN TRY_CAST(TAXIIN AS BIGINT) END"
              if taxiin_as_minutes else
              f"CASE WHEN taxiin_s IS NOT NULL THEN {_hms_sql('taxiin_s')} END")
    clocks = ",\n       ".join(f"{clock_sql(c)} AS {c}" for c in CLOCK_COLUMNS)
    return f"""
SELECT TRANSACTIONID, FLIGHTDATE, AIRLINECODE, TAILNUM, FLIGHTNUM, ORIGINAIRPORTCODE, DESTAIRPORTCODE,
       CRSDEPTIME, DEPTIME, DEPDELAY,
       CAST(CASE WHEN DEPDELAY > 15 THEN 1 ELSE 0 END AS INTEGER) AS DEPDELAYGT15,
       TAXIOUT, WHEELSOFF, WHEELSON, TAXIIN, CRSARRTIME, ARRTIME, ARRDELAY, CRSELAPSEDTIME, ACTUALELAPSEDTIME,
       CAST(CASE WHEN ACTUALELAPSEDTIME IS NULL THEN 0 WHEN ACTUALELAPSEDTIME >= 1440 THEN 1
                 WHEN ARRTIME IS NOT NULL AND DEPTIME IS NOT NULL AND ARRTIME > DEPTIME THEN 0
                 ELSE 1 END AS INTEGER) AS NEXTDAYARR,
       CANCELLED, DIVERTED, DISTANCE,
       CASE WHEN miles <= 100 THEN '0-100 miles'
            WHEN miles IS NOT NULL THEN
                 CAST(CAST(ceil(miles / 100) * 100 - 99 AS BIGINT) AS VARCHAR) || '-' ||
                 CAST(CAST(ceil(miles / 100) * 100 AS BIGINT) AS VARCHAR) || ' miles' END AS DISTANCEGROUP
FROM (
SELECT TRANSACTIONID, strftime(FLIGHTDATE, '%Y-%m-%d') AS FLIGHTDATE, AIRLINECODE,
       CASE WHEN NOT starts_with(TAILNUM, 'UNKNOW') THEN trim(TAILNUM, '@ -') END AS TAILNUM,
       FLIGHTNUM, ORIGINAIRPORTCODE, DESTAIRPORTCODE,
       {clocks},
       DEPDELAY,
       CASE WHEN regexp_full_match(TAXIOUT, '[+-]?[0-9]+') THEN TRY_CAST(TAXIOUT AS BIGINT) END AS TAXIOUT,
       {taxiin} AS TAXIIN,
       ARRDELAY, CRSELAPSEDTIME, ACTUALELAPSEDTIME,
       {_flag_sql('CANCELLED')} AS CANCELLED,
       {_flag_sql('DIVERTED')} AS DIVERTED,
       DISTANCE, miles
FROM (SELECT *, {_TAXIIN_SECONDS_SQL} AS taxiin_s, {_MILES_SQL} AS miles FROM flight_records)
)
"""


FLIGHT_FACT_SQL = _fact_sql(taxiin_as_minutes=False)
FACT_TAXIIN_MINUTES_SQL = _fact_sql(taxiin_as_minutes=True)

# The four star-schema tables as named subqueries, for equivalent SQL built on the schema.
STAR_SCHEMA_CTES = (
    f"airport_dim AS ({AIRPORT_DIM_SQL}),\n"
    f"airline_dim AS ({AIRLINE_DIM_SQL}),\n"
    f"date_dim AS ({DATE_DIM_SQL}),\n"
    f"flight_fact AS ({FLIGHT_FACT_SQL})"
)

FLIGHT_VIEW_SELECT_SQL = """
SELECT f.TRANSACTIONID, f.AIRLINECODE, a.AIRLINENAME, f.FLIGHTDATE, d.DAY_DATE AS FLIGHTDATE_DATE,
       f.TAILNUM, f.FLIGHTNUM,
       f.ORIGINAIRPORTCODE, o.AIRPORTNAME AS ORIGINAIRPORTNAME, o.CITYNAME AS ORIGINACITYNAME,
       o.STATENAME AS ORIGINSTATENAME,
       f.DESTAIRPORTCODE, t.AIRPORTNAME AS DESTAIRPORTNAME, t.CITYNAME AS DESTCITYNAME,
       t.STATENAME AS DESTSTATENAME,
       f.CRSDEPTIME, f.DEPTIME, f.DEPDELAY, f.TAXIOUT, f.WHEELSOFF, f.WHEELSON, f.TAXIIN,
       f.CRSARRTIME, f.ARRTIME, f.ARRDELAY, f.CRSELAPSEDTIME, f.ACTUALELAPSEDTIME,
       f.CANCELLED, f.DIVERTED, f.DEPDELAYGT15, f.NEXTDAYARR, f.DISTANCE, f.DISTANCEGROUP
FROM flight_fact f
LEFT JOIN date_dim d ON f.FLIGHTDATE = d.FLIGHTDATE
LEFT JOIN airline_dim a ON f.AIRLINECODE = a.AIRLINECODE
LEFT JOIN airport_dim o ON f.ORIGINAIRPORTCODE = o.AIRPORTCODE
LEFT JOIN airport_dim t ON f.DESTAIRPORTCODE = t.AIRPORTCODE
"""

# Star schema plus the view as named subqueries; queries over the view select FROM vw_flights.
VIEW_CTES = STAR_SCHEMA_CTES + f",\nvw_flights AS ({FLIGHT_VIEW_SELECT_SQL})"

FLIGHT_VIEW_SQL = f"WITH {STAR_SCHEMA_CTES}\n{FLIGHT_VIEW_SELECT_SQL}"
