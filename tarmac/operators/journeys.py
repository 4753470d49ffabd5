"""Journeys over the published schedule: how early a traveller can reach each airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.network import graph_nodes
from tarmac.operators.reports import busiest_origin
from tarmac.operators.service import SHORTEST_CONNECTION, scheduled_flights
from tarmac.session import cut_lineage, store
from tarmac.sources.tables import read_flight_records

# Minutes in a slot of the timetable, about a month.
SLOT_MINUTES = 30 * 24 * 60
RESULT = "month date, airport_code string, arrival timestamp_ntz, hours double"


def _slot(minute: Column) -> Column:
    return F.floor(minute / SLOT_MINUTES)


def _moment(minute: Column) -> Column:
    """Minutes since 1970 as a timestamp."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=minute.cast("int"))


def timetable(flights: DataFrame, first_minute: int) -> DataFrame:
    """Per route, the earliest landing for whoever is ready after ``since`` and no later than ``leaves``.

    A later departure may land first, so each row holds the best of its own and
    all later ones. Rows are filed under every slot they cover. A route has at
    most one row a minute to sort, however many flights there are.
    """
    trips = flights.groupBy("ORIGINAIRPORTCODE", "DESTAIRPORTCODE", "leaves").agg(F.min("lands").alias("lands"))
    latest_first = Window.partitionBy("ORIGINAIRPORTCODE", "DESTAIRPORTCODE").orderBy(F.desc("leaves"))
    return trips.select(
        F.col("ORIGINAIRPORTCODE").alias("from"), F.col("DESTAIRPORTCODE").alias("to"), "leaves",
        F.lead("leaves", 1, first_minute - 1).over(latest_first).alias("since"),
        F.min("lands").over(latest_first.rowsBetween(Window.unboundedPreceding, 0)).alias("arrival"),
    ).withColumn("slot", F.explode(F.sequence(_slot(F.col("since") + 1), _slot(F.col("leaves")))))


def earliest_arrivals(flights: DataFrame, starts: DataFrame, hub: str, first_minute: int) -> DataFrame:
    """(start, airport, arrival) for journeys from the hub at each start, in minutes since 1970.

    Every pass adds one flight to the journeys that the pass before made
    earlier, and ends when none gets earlier. These are at most one row per
    start and airport, so the timetable is neither moved nor searched beyond
    the slot in which a traveller is ready.
    """
    table = store(timetable(flights, first_minute))
    reached = cut_lineage(starts.select("start", F.lit(hub).alias("airport"), F.col("start").alias("arrival")))
    ready = reached.withColumnRenamed("arrival", "ready")
    while True:
        waiting = broadcast_if_small(ready.withColumn("slot", _slot(F.col("ready"))))
        offers = table.join(waiting, (F.col("from") == F.col("airport")) & (table["slot"] == waiting["slot"])
                            & (F.col("ready") > F.col("since")) & (F.col("ready") <= F.col("leaves"))).groupBy(
            "start", F.col("to").alias("airport")).agg(F.min(table["arrival"]).alias("offer"))
        earlier = cut_lineage(offers.join(reached, ["start", "airport"], "left").filter(
            F.col("arrival").isNull() | (F.col("offer") < F.col("arrival"))).select("start", "airport", "offer"))
        if earlier.isEmpty():
            return reached
        reached = cut_lineage(reached.unionByName(earlier.withColumnRenamed("offer", "arrival")).groupBy(
            "start", "airport").agg(F.min("arrival").alias("arrival")))
        ready = earlier.select("start", "airport", (F.col("offer") + SHORTEST_CONNECTION).alias("ready"))


def earliest_arrival_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """When a traveller who starts at the busiest airport as each month begins can reach every other one."""
    raw = read_flight_records(spark, folder).filter("ORIGINAIRPORTCODE is not null and DESTAIRPORTCODE is not null")
    hub = busiest_origin(raw).first()
    flights = scheduled_flights(raw)
    month = F.trunc(_moment(F.col("leaves")), "month")
    starts = cut_lineage(flights.select(month.alias("month")).distinct().withColumn(
        "start", F.unix_date("month").cast("bigint") * 24 * 60))
    first_minute = starts.agg(F.min("start")).first()[0]
    if first_minute is None:
        return spark.createDataFrame([], RESULT)
    arrivals = earliest_arrivals(flights, starts, hub["hub"], first_minute)
    airports = graph_nodes(raw.select(F.col("ORIGINAIRPORTCODE").alias("src"), F.col("DESTAIRPORTCODE").alias("dst")))
    # One row per month and airport is what the report lists.
    listed = airports.select(F.col("node").alias("airport"), F.explode(F.lit([r["start"] for r in starts.collect()])).alias("start"))
    return listed.join(arrivals, ["start", "airport"], "left").select(
        F.to_date(_moment(F.col("start"))).alias("month"), F.col("airport").alias("airport_code"),
        _moment(F.col("arrival")).alias("arrival"), ((F.col("arrival") - F.col("start")) / 60).alias("hours"))
