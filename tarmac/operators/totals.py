"""Stored totals for dashboards: every combination of a few dimensions, subtotals included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import cleanse as C
from tarmac.sources import sinks
from tarmac.sources.tables import read_flight_records

DIMENSIONS = ["month", "AIRLINECODE", "ORIGINSTATENAME", "DESTSTATENAME"]
TOTALS_TABLE = "TRAFFIC_TOTALS"


def traffic_totals(staging: DataFrame) -> DataFrame:
    """Flights, cancellations, on-time arrivals and aircraft for each choice of dimensions and each of their values.

    ``totalled_over`` names the dimensions that a row adds up. Flights are first
    summed per aircraft and all dimensions, so the sixteen groupings start from those sums.
    """
    rows = staging.select(
        F.trunc("FLIGHTDATE", "month").alias("month"), *DIMENSIONS[1:], F.nullif(C.clean_tailnum("TAILNUM"), F.lit("")).alias("tail"),
        (C.normalize_flag("CANCELLED") == 1).alias("is_cancelled"), F.col("ARRDELAY").alias("delay"))
    sums = rows.groupBy(*DIMENSIONS, "tail").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("is_cancelled").alias("cancelled"), F.count("delay").alias("arrivals_known"),
        F.count_if(F.col("delay") > C.LATE_MINUTES).alias("late_arrivals"))
    measures = ["flights", "cancelled", "arrivals_known", "late_arrivals"]
    totals = sums.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 1, F.lit(d)) for d in DIMENSIONS]).alias("totalled_over"),
        *[F.sum(m).alias(m) for m in measures], F.count_distinct("tail").alias("aircraft"))
    ontime = F.try_divide(F.col("arrivals_known") - F.col("late_arrivals"), F.col("arrivals_known"))
    # Without flights the total over everything has no row to add up.
    return totals.filter("flights is not null").select(*DIMENSIONS, "totalled_over", *measures, ontime.alias("ontime_rate"), "aircraft")


def traffic_totals_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store the totals of the folder's staged flights, replacing earlier ones."""
    root = sinks.job_root(spark, folder, "totals")
    return sinks.replace_named_table(traffic_totals(read_flight_records(spark, folder)), root, TOTALS_TABLE)


# Equivalent SQL (DuckDB), which the tests compare the job with.

TRAFFIC_TOTALS_CUBE_SQL = """
WITH f AS (SELECT CAST(date_trunc('month', FLIGHTDATE) AS DATE) AS month, AIRLINECODE, ORIGINSTATENAME, DESTSTATENAME, ARRDELAY,
                  upper(CANCELLED) IN ('1', 'T', 'TRUE') AS gone,
                  CASE WHEN NOT starts_with(TAILNUM, 'UNKNOW') THEN nullif(trim(TAILNUM, '@ -'), '') END AS tail
           FROM flight_records)
SELECT month, AIRLINECODE, ORIGINSTATENAME, DESTSTATENAME,
       concat_ws(',', CASE WHEN grouping(month) = 1 THEN 'month' END, CASE WHEN grouping(AIRLINECODE) = 1 THEN 'AIRLINECODE' END,
                 CASE WHEN grouping(ORIGINSTATENAME) = 1 THEN 'ORIGINSTATENAME' END,
                 CASE WHEN grouping(DESTSTATENAME) = 1 THEN 'DESTSTATENAME' END) AS totalled_over,
       count(*) AS flights, count(*) FILTER (WHERE gone) AS cancelled, count(ARRDELAY) AS arrivals_known,
       count(*) FILTER (WHERE ARRDELAY > 15) AS late_arrivals,
       count(*) FILTER (WHERE ARRDELAY <= 15) / nullif(count(ARRDELAY), 0) AS ontime_rate, count(DISTINCT tail) AS aircraft
FROM f GROUP BY CUBE (month, AIRLINECODE, ORIGINSTATENAME, DESTSTATENAME)
"""
