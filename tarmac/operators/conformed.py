"""Dimensions with one label per code, and a reporting view that repeats no flight.

The star schema keeps every spelling delivered for a code, so its view shows a
flight once per spelling. Here each code keeps the label given most often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import cleanse as C
from tarmac.operators import model
from tarmac.session import cut_lineage
from tarmac.sources import sinks
from tarmac.sources.tables import read_flight_records

LABEL_COLUMNS = ["name", "city", "state", "state_name"]
AIRPORTS_TABLE = "AIRPORT_LABELS"
AIRLINES_TABLE = "AIRLINE_LABELS"
FACT_TABLE = "FLIGHT_FACT"
VIEW_NAME = "VW_FLIGHTS_CONFORMED"


def labels_given(raw: DataFrame) -> DataFrame:
    """Each label that staged rows give a code, and how often: dimension, code, the label and n."""
    def given(dimension: str, *columns: str | None):
        names = ["code", "raw_name", "city", "state", "state_name"]
        values = [F.col(c) if c else F.lit(None).cast("string") for c in columns]
        return F.struct(F.lit(dimension).alias("dimension"), *[v.alias(n) for v, n in zip(values, names, strict=True)])

    all_labels = raw.select(F.inline(F.array(
        given("AIRPORT", "ORIGINAIRPORTCODE", "ORIGAIRPORTNAME", "ORIGINCITYNAME", "ORIGINSTATE", "ORIGINSTATENAME"),
        given("AIRPORT", "DESTAIRPORTCODE", "DESTAIRPORTNAME", "DESTCITYNAME", "DESTSTATE", "DESTSTATENAME"),
        given("AIRLINE", "AIRLINECODE", "AIRLINENAME", None, None, None)))).filter("code is not null")
    # Counted by raw name, so that each distinct name is cleaned once.
    counted = all_labels.groupBy(*all_labels.columns).agg(F.count(F.lit(1)).alias("n"))
    name = F.when(F.col("dimension") == "AIRPORT", C.clean_airport_name("raw_name")).otherwise(
        C.clean_airline_name("raw_name"))
    return counted.withColumn("name", name).groupBy("dimension", "code", *LABEL_COLUMNS).agg(F.sum("n").alias("n"))


def conformed_labels(raw: DataFrame) -> DataFrame:
    """One row per airport and airline code with the whole label given most often.

    Ties go to the label that comes first by its columns in order, nulls last.
    """
    rank = F.struct((-F.col("n")).alias("n"), *[
        part for c in LABEL_COLUMNS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    return labels_given(raw).groupBy("dimension", "code").agg(
        F.min(rank).alias("kept"), F.sum("n").alias("uses"), F.count(F.lit(1)).alias("spellings"),
    ).select("dimension", "code", *[f"kept.{c}" for c in LABEL_COLUMNS], "uses",
             (-F.col("kept.n")).alias("label_uses"), "spellings")


def publish_conformed_view(spark: SparkSession, root: str) -> DataFrame:
    """Store the reporting view over the named tables: every fact row once, with its codes' labels."""
    db = sinks.database_of(root)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {db}.{VIEW_NAME} AS
        SELECT f.*, a.name AS AIRLINENAME,
               o.name AS ORIGINAIRPORTNAME, o.city AS ORIGINCITYNAME, o.state_name AS ORIGINSTATENAME,
               d.name AS DESTAIRPORTNAME, d.city AS DESTCITYNAME, d.state_name AS DESTSTATENAME
        FROM {db}.{FACT_TABLE} f
        LEFT JOIN {db}.{AIRLINES_TABLE} a ON f.AIRLINECODE = a.code
        LEFT JOIN {db}.{AIRPORTS_TABLE} o ON f.ORIGINAIRPORTCODE = o.code
        LEFT JOIN {db}.{AIRPORTS_TABLE} d ON f.DESTAIRPORTCODE = d.code""")
    return spark.table(f"{db}.{VIEW_NAME}")


def build_conformed_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Write both dimensions and the fact, publish the view over them, and return the dimensions' rows."""
    raw = read_flight_records(spark, folder)
    root = sinks.job_root(spark, folder, "conformed")
    # One row per code, stored once for both tables.
    labels = cut_lineage(conformed_labels(raw))
    airports = sinks.replace_named_table(labels.filter("dimension = 'AIRPORT'"), root, AIRPORTS_TABLE)
    airlines = sinks.replace_named_table(labels.filter("dimension = 'AIRLINE'"), root, AIRLINES_TABLE)
    sinks.replace_named_table(model.flight_fact(raw), root, FACT_TABLE)
    publish_conformed_view(spark, root)
    return airports.unionByName(airlines)


# Equivalent SQL (DuckDB), which the tests compare the job with.
BUILD_CONFORMED_DIMENSIONS_SQL = """
WITH given AS (
    SELECT 'AIRPORT' AS dimension, ORIGINAIRPORTCODE AS code, trim(split_part(ORIGAIRPORTNAME, ':', 2)) AS name,
           ORIGINCITYNAME AS city, ORIGINSTATE AS state, ORIGINSTATENAME AS state_name FROM flight_records
    UNION ALL
    SELECT 'AIRPORT', DESTAIRPORTCODE, trim(split_part(DESTAIRPORTNAME, ':', 2)), DESTCITYNAME, DESTSTATE, DESTSTATENAME
    FROM flight_records
    UNION ALL
    SELECT 'AIRLINE', AIRLINECODE, trim(split_part(AIRLINENAME, ':', 1)), NULL, NULL, NULL FROM flight_records),
counted AS (SELECT dimension, code, name, city, state, state_name, count(*) AS n
            FROM given WHERE code IS NOT NULL GROUP BY ALL)
SELECT dimension, code, name, city, state, state_name,
       CAST(sum(n) OVER (PARTITION BY dimension, code) AS BIGINT) AS uses, n AS label_uses,
       count(*) OVER (PARTITION BY dimension, code) AS spellings
FROM counted
QUALIFY row_number() OVER (PARTITION BY dimension, code ORDER BY n DESC, name NULLS LAST, city NULLS LAST,
                           state NULLS LAST, state_name NULLS LAST) = 1
"""
