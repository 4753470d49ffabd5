"""Aircraft rotations: each tail number's legs within a flight day.

A tail-day is a (cleaned TAILNUM, FLIGHTDATE) pair; missing tails (null or
'') form no tail-day. Legs are ordered by scheduled departure (unknown last),
then transaction id; the remaining columns only break ties between rows that
are otherwise interchangeable, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import cleanse as C
from tarmac.operators import model
from tarmac.operators.sequence import HOT_GROUP_ROWS, sequence_within_groups
from tarmac.schemas import FACT_COLUMNS
from tarmac.sources.tables import read_flight_records

TAIL_DAY = ["TAILNUM", "FLIGHTDATE"]
# Leg order within a tail-day: scheduled departure (unknown last), then transaction id;
# the other columns only break ties between otherwise interchangeable rows.
LEG_ORDER_COLUMNS = ["CRSDEPTIME", "TRANSACTIONID"] + [c for c in FACT_COLUMNS if c not in (
    "CRSDEPTIME", "TRANSACTIONID", "TAILNUM", "FLIGHTDATE")]


def leg_order():
    return [F.col(c).asc_nulls_last() for c in LEG_ORDER_COLUMNS]


def tail_legs(fact: DataFrame) -> DataFrame:
    """Fact rows that belong to a tail-day."""
    return fact.filter(F.col("TAILNUM").isNotNull() & (F.col("TAILNUM") != ""))


def sequence_legs(legs: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Adds ``seq`` (1-based leg position), ``prev_dest`` and ``prev_arrdelay`` within each tail-day.

    Tail-days larger than ``hot_rows`` (a junk tail shared by many flights) are
    split across tasks instead of being numbered by a single task.
    """
    out = sequence_within_groups(legs, TAIL_DAY, leg_order(), ["DESTAIRPORTCODE", "ARRDELAY"], hot_rows)
    return out.withColumnRenamed("prev_DESTAIRPORTCODE", "prev_dest").withColumnRenamed(
        "prev_ARRDELAY", "prev_arrdelay")


def tail_daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Legs, flown legs, block minutes, first departure and last arrival per aircraft and day."""
    legs = tail_legs(model.flight_fact(read_flight_records(spark, folder)))
    return legs.groupBy(*TAIL_DAY).agg(
        F.count(F.lit(1)).cast("bigint").alias("legs"),
        F.count_if(F.coalesce(F.col("CANCELLED") == 0, F.lit(False))).cast("bigint").alias("flown_legs"),
        F.coalesce(F.sum("ACTUALELAPSEDTIME"), F.lit(0)).cast("bigint").alias("block_minutes"),
        F.min(_clock_seconds("DEPTIME")).alias("first_dep"),
        F.max(_clock_seconds("ARRTIME")).alias("last_arr"),
    ).withColumn("first_dep", _seconds_clock("first_dep")).withColumn("last_arr", _seconds_clock("last_arr"))


def _clock_seconds(c: str):
    """'HH:mm:ss' as seconds after midnight, so that min and max aggregate numbers, not text."""
    return (F.substring(c, 1, 2).cast("int") * 3600 + F.substring(c, 4, 2).cast("int") * 60
            + F.substring(c, 7, 2).cast("int"))


def _seconds_clock(c: str):
    return F.when(F.col(c).isNotNull(), C.seconds_to_clock(F.col(c)))


def tail_rotation_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft's legs in order, with whether each departs where the previous one arrived."""
    legs = sequence_legs(tail_legs(model.flight_fact(read_flight_records(spark, folder))))
    continuous = F.when(
        (F.col("seq") > 1) & F.col("prev_dest").isNotNull() & F.col("ORIGINAIRPORTCODE").isNotNull(),
        F.col("prev_dest") == F.col("ORIGINAIRPORTCODE"))
    return legs.select("TRANSACTIONID", "TAILNUM", "FLIGHTDATE", "seq", "ORIGINAIRPORTCODE",
                       "DESTAIRPORTCODE", "prev_dest", continuous.alias("continuous"))


def tail_delay_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """How often a late inbound leg is followed by a late departure of the same aircraft, per airline."""
    legs = sequence_legs(tail_legs(model.flight_fact(read_flight_records(spark, folder))))
    pairs = legs.filter((F.col("seq") > 1) & F.col("prev_arrdelay").isNotNull() & F.col("DEPDELAY").isNotNull())
    late_in = F.col("prev_arrdelay") > C.LATE_MINUTES
    late_out = F.col("DEPDELAY") > C.LATE_MINUTES
    return pairs.groupBy("AIRLINECODE").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.count_if(late_in & late_out).cast("bigint").alias("late_after_late"),
        F.count_if(~late_in & late_out).cast("bigint").alias("late_after_ontime"),
        F.count_if(late_in).cast("bigint").alias("late_inbound"),
    )


# Equivalent SQL (DuckDB), which the tests compare the jobs with.

_LEGS = f"""
WITH flight_fact AS ({model.FLIGHT_FACT_SQL}),
legs AS (
    SELECT *,
           CAST(row_number() OVER w AS INTEGER) AS seq,
           lag(DESTAIRPORTCODE) OVER w AS prev_dest,
           lag(ARRDELAY) OVER w AS prev_arrdelay
    FROM flight_fact WHERE TAILNUM IS NOT NULL AND TAILNUM <> ''
    WINDOW w AS (PARTITION BY TAILNUM, FLIGHTDATE ORDER BY {", ".join(c + " NULLS LAST" for c in LEG_ORDER_COLUMNS)}))
"""

TAIL_DAILY_UTILIZATION_SQL = f"""
WITH flight_fact AS ({model.FLIGHT_FACT_SQL})
SELECT TAILNUM, FLIGHTDATE, count(*) AS legs, count(*) FILTER (WHERE CANCELLED = 0) AS flown_legs,
       CAST(coalesce(sum(ACTUALELAPSEDTIME), 0) AS BIGINT) AS block_minutes,
       min(DEPTIME) AS first_dep, max(ARRTIME) AS last_arr
FROM flight_fact WHERE TAILNUM IS NOT NULL AND TAILNUM <> '' GROUP BY 1, 2
"""

TAIL_ROTATION_CONTINUITY_SQL = _LEGS + """
SELECT TRANSACTIONID, TAILNUM, FLIGHTDATE, seq, ORIGINAIRPORTCODE, DESTAIRPORTCODE, prev_dest,
       CASE WHEN seq > 1 AND prev_dest IS NOT NULL AND ORIGINAIRPORTCODE IS NOT NULL
            THEN prev_dest = ORIGINAIRPORTCODE END AS continuous
FROM legs
"""

TAIL_DELAY_PROPAGATION_SQL = _LEGS + """
SELECT AIRLINECODE, count(*) AS pairs,
       count(*) FILTER (WHERE prev_arrdelay > 15 AND DEPDELAY > 15) AS late_after_late,
       count(*) FILTER (WHERE prev_arrdelay <= 15 AND DEPDELAY > 15) AS late_after_ontime,
       count(*) FILTER (WHERE prev_arrdelay > 15) AS late_inbound
FROM legs WHERE seq > 1 AND prev_arrdelay IS NOT NULL AND DEPDELAY IS NOT NULL GROUP BY 1
"""
