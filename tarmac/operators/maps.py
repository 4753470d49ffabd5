"""Map-ready airport traffic: the destination and origin map sheets.

Flights are counted per code before touching the geography (relating the
two sources after aggregation, never joining flights to airfields row by
row), so a code repeated in the geography neither double-counts flights nor
weights an average by traffic. Positions are matched on ``local_code``,
exactly and case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.cleanse import single_value
from tarmac.operators.model import VIEW_CTES
from tarmac.operators.rollups import WEIGHT, WeightedFact, weigh_staging
from tarmac.sources.geo import positions, read_airport_geo
from tarmac.sources.tables import read_flight_records

def traffic_by_code(weighted: WeightedFact, role: str) -> DataFrame:
    """View rows and the airport-name rule per code of one role ('origin' or 'dest').

    Flights are summed per code first (a hash aggregate over numbers only);
    the name rule, one value per code, is looked up afterwards.
    """
    code = "ORIGINAIRPORTCODE" if role == "origin" else "DESTAIRPORTCODE"
    counts = weighted.rows.groupBy(code).agg(F.sum(WEIGHT).cast("bigint").alias("FLIGHTS"))
    names = weighted.airports.select(F.col("AIRPORTCODE").alias(code), F.col("name_rule").alias("AIRPORTNAME"))
    return counts.join(names, code, "left")


def dest_map(weighted: WeightedFact, geo: DataFrame) -> DataFrame:
    """Arrivals per (destination code, position); airfields without flights kept with a null code."""
    per_code = traffic_by_code(weighted, "dest")
    pos = positions(geo)
    joined = per_code.join(pos, per_code["DESTAIRPORTCODE"] == pos["local_code"], "full_outer")
    return (
        joined.groupBy(
            F.col("DESTAIRPORTCODE"),
            F.col("latitude_deg").alias("LATITUDE"),
            F.col("longitude_deg").alias("LONGITUDE"),
        )
        .agg(
            F.coalesce(F.sum("FLIGHTS"), F.lit(0)).cast("bigint").alias("FLIGHTS"),
            single_value("AIRPORTNAME").alias("AIRPORTNAME"),
        )
        .select("DESTAIRPORTCODE", "LATITUDE", "LONGITUDE", "FLIGHTS", "AIRPORTNAME",
                F.col("LATITUDE").alias("AVG_LATITUDE"), F.col("LONGITUDE").alias("AVG_LONGITUDE"))
    )


def origin_map(weighted: WeightedFact, geo: DataFrame) -> DataFrame:
    """Departures per (origin code, position) with the mean position of the destinations served.

    The averages run over the geography rows matching the destinations of the
    origin's distinct routes, each such row counted once however many flights
    reach it.
    """
    per_code = traffic_by_code(weighted, "origin")
    pos = positions(geo)
    located = per_code.join(pos, per_code["ORIGINAIRPORTCODE"] == pos["local_code"], "left").select(
        "ORIGINAIRPORTCODE", F.col("latitude_deg").alias("LATITUDE"),
        F.col("longitude_deg").alias("LONGITUDE"), "FLIGHTS", "AIRPORTNAME")
    routes = weighted.rows.select("ORIGINAIRPORTCODE", "DESTAIRPORTCODE").distinct()
    reached = routes.join(
        geo.select("local_code", "latitude_deg", "longitude_deg"),
        routes["DESTAIRPORTCODE"] == F.col("local_code"), "inner")
    served = reached.groupBy("ORIGINAIRPORTCODE").agg(
        F.avg("latitude_deg").alias("AVG_LATITUDE"), F.avg("longitude_deg").alias("AVG_LONGITUDE"))
    return located.join(served, located["ORIGINAIRPORTCODE"].eqNullSafe(served["ORIGINAIRPORTCODE"]), "left").select(
        located["ORIGINAIRPORTCODE"], "LATITUDE", "LONGITUDE", "FLIGHTS", "AIRPORTNAME",
        "AVG_LATITUDE", "AVG_LONGITUDE")


def dest_airport_map(spark: SparkSession, folder: str) -> DataFrame:
    """The destination map sheet's data from the warehouse folder."""
    weighted = weigh_staging(spark, read_flight_records(spark, folder))
    return dest_map(weighted, read_airport_geo(spark, folder))


def origin_airport_map(spark: SparkSession, folder: str) -> DataFrame:
    """The origin map sheet's data from the warehouse folder."""
    weighted = weigh_staging(spark, read_flight_records(spark, folder))
    return origin_map(weighted, read_airport_geo(spark, folder))


# Equivalent SQL (DuckDB), which the tests compare the jobs with.

def _single_value_sql(c: str) -> str:
    return (f"CASE WHEN count({c}) = 0 THEN NULL "
            f"WHEN min({c}) = max({c}) AND count({c}) = count(*) THEN min({c}) ELSE '*' END")


_GEO_CTE = "geo AS (SELECT * FROM airport_geo WHERE NOT coalesce(starts_with(ident, '#'), false))"

DEST_AIRPORT_MAP_SQL = f"""
WITH {{view_ctes}}, {_GEO_CTE},
per_code AS (SELECT DESTAIRPORTCODE AS code, count(*) AS flights,
                    {_single_value_sql('DESTAIRPORTNAME')} AS name
             FROM vw_flights GROUP BY 1),
pos AS (SELECT DISTINCT local_code, latitude_deg, longitude_deg FROM geo),
j AS (SELECT p.code, g.latitude_deg AS lat, g.longitude_deg AS lon, p.flights, p.name
      FROM per_code p FULL OUTER JOIN pos g ON p.code = g.local_code)
SELECT code AS DESTAIRPORTCODE, lat AS LATITUDE, lon AS LONGITUDE,
       CAST(coalesce(sum(flights), 0) AS BIGINT) AS FLIGHTS,
       {_single_value_sql('name')} AS AIRPORTNAME,
       lat AS AVG_LATITUDE, lon AS AVG_LONGITUDE
FROM j GROUP BY code, lat, lon
"""

ORIGIN_AIRPORT_MAP_SQL = f"""
WITH {{view_ctes}}, {_GEO_CTE},
per_code AS (SELECT ORIGINAIRPORTCODE AS code, count(*) AS flights,
                    {_single_value_sql('ORIGINAIRPORTNAME')} AS name
             FROM vw_flights GROUP BY 1),
pos AS (SELECT DISTINCT local_code, latitude_deg, longitude_deg FROM geo),
routes AS (SELECT DISTINCT ORIGINAIRPORTCODE AS code, DESTAIRPORTCODE AS dest FROM vw_flights),
served AS (SELECT r.code, avg(g.latitude_deg) AS alat, avg(g.longitude_deg) AS alon
           FROM routes r JOIN geo g ON r.dest = g.local_code GROUP BY r.code)
SELECT p.code AS ORIGINAIRPORTCODE, g.latitude_deg AS LATITUDE, g.longitude_deg AS LONGITUDE,
       CAST(p.flights AS BIGINT) AS FLIGHTS, p.name AS AIRPORTNAME,
       s.alat AS AVG_LATITUDE, s.alon AS AVG_LONGITUDE
FROM per_code p
LEFT JOIN pos g ON p.code = g.local_code
LEFT JOIN served s ON p.code IS NOT DISTINCT FROM s.code
"""


def _with_view(sql: str) -> str:
    return sql.replace("{view_ctes}", VIEW_CTES)


DEST_AIRPORT_MAP_SQL = _with_view(DEST_AIRPORT_MAP_SQL)
ORIGIN_AIRPORT_MAP_SQL = _with_view(ORIGIN_AIRPORT_MAP_SQL)
