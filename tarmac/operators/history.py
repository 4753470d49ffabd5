"""What deliveries said about a flight over time: record versions and schedule revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import cleanse as C
from tarmac.operators import model
from tarmac.operators.deliveries import RECEIPT_ORDER
from tarmac.schemas import STAGING_COLUMNS
from tarmac.sources import delivery as D
from tarmac.sources import sinks
from tarmac.sources.tables import read_flight_lines, read_release_lines

HISTORY_TABLE = "FLIGHT_HISTORY"


def received_flights(lines: DataFrame) -> DataFrame:
    """The well-formed lines that name a transaction: their place, time of receipt and staging columns."""
    good = D.well_formed_lines(D.judge_lines(lines), extra=("received_at",))
    return good.filter(F.col("TRANSACTIONID").isNotNull())


def all_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery and release lines as one set."""
    return read_flight_lines(spark, folder).unionByName(read_release_lines(spark, folder))


def flight_history(received: DataFrame) -> DataFrame:
    """One row per version of a transaction's record, with the time from which and until which it held.

    Of lines received at the same time only the last by file and line counts.
    That aggregate runs first, so no transaction brings more rows to the
    windows than there are times of receipt. A line that repeats the record
    before it in all staging columns starts no version.
    """
    record = F.struct(*STAGING_COLUMNS)
    last = F.max(F.struct("file_name", "line_no", record.alias("record")))
    states = received.groupBy("TRANSACTIONID", "received_at").agg(last.alias("last")).select(
        "TRANSACTIONID", F.col("received_at").alias("valid_from"), "last.record")
    in_time = Window.partitionBy("TRANSACTIONID").orderBy("valid_from")
    versions = (states.withColumn("before", F.lag("record").over(in_time))
                .filter(~F.col("record").eqNullSafe(F.col("before"))))
    valid_to = F.lead("valid_from").over(in_time)
    return versions.select(
        F.row_number().over(in_time).alias("version"), "valid_from", valid_to.alias("valid_to"), "record",
    ).select("version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "record.*")


def build_flight_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the history table from all delivered lines, replacing the earlier one."""
    history = flight_history(received_flights(all_delivered_lines(spark, folder)))
    return sinks.replace_named_table(history, sinks.job_root(spark, folder, "history"), HISTORY_TABLE)


def schedule_revisions_of(received: DataFrame) -> DataFrame:
    """Per airline and flight number, how often scheduled departure and block time were revised.

    A revision is a known value that differs from the last known one on the
    same transaction's earlier lines.
    """
    narrow = received.select("TRANSACTIONID", "AIRLINECODE", "FLIGHTNUM", *RECEIPT_ORDER,
                             C.parse_clock("CRSDEPTIME").alias("departure"), F.col("CRSELAPSEDTIME").alias("block"))
    earlier = (Window.partitionBy("TRANSACTIONID").orderBy(*RECEIPT_ORDER)
               .rowsBetween(Window.unboundedPreceding, -1))

    def revised(value: str):
        return F.coalesce(F.col(value) != F.last(value, ignorenulls=True).over(earlier), F.lit(False)).cast("int")

    lines = narrow.withColumns({"departure_changed": revised("departure"), "block_changed": revised("block")})
    # First per transaction, which needs no further shuffle and leaves nothing to count distinctly.
    per_transaction = lines.filter("departure_changed + block_changed > 0").groupBy(
        "TRANSACTIONID", "AIRLINECODE", "FLIGHTNUM").agg(
            F.sum("departure_changed").alias("departure_changes"), F.sum("block_changed").alias("block_changes"),
            F.max("received_at").alias("last_change"))
    return per_transaction.groupBy("AIRLINECODE", "FLIGHTNUM").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("departure_changes").alias("departure_changes"),
        F.sum("block_changes").alias("block_changes"), F.max("last_change").alias("last_change"))


def schedule_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Flight numbers whose schedule changed between deliveries of the same transaction."""
    return schedule_revisions_of(received_flights(all_delivered_lines(spark, folder)))


def figures_as_known(history: DataFrame) -> DataFrame:
    """Per month of flights, its flights and on-time rate as known at the start of every month since.

    A version counts from the first such moment at or after its arrival until
    the first at or after its replacement. So it only adds a gain and a loss to
    its month's figures, and running sums over those few rows give every moment's.
    """
    def moment(time: str) -> Column:
        start = F.date_trunc("month", time).cast("date")
        return F.when(F.col(time) > start.cast("timestamp_ntz"), F.add_months(start, 1)).otherwise(start)

    known, late = F.col("ARRDELAY").isNotNull(), F.coalesce(F.col("ARRDELAY") > C.LATE_MINUTES, F.lit(False))
    held = history.select(F.trunc("FLIGHTDATE", "month").alias("month"), moment("valid_from").alias("start"), moment("valid_to").alias("end"),
                          F.lit(1).alias("flights"), known.cast("int").alias("arrivals_known"), late.cast("int").alias("late_arrivals"))
    figures = ["flights", "arrivals_known", "late_arrivals"]
    last = held.agg(F.max("start")).first()[0]
    signed = held.filter("end is null or end > start").select("month", F.inline(F.array(*[
        F.struct(F.col(at).alias("known_at"), *[(sign * F.col(f)).alias(f) for f in figures]) for at, sign in (("start", 1), ("end", -1))])))
    steps = signed.filter("known_at is not null").groupBy("month", "known_at").agg(*[F.sum(f).alias(f) for f in figures])
    # From a month's first figures to the last moment, every moment has a row.
    filled = steps.groupBy("month").agg(F.min("known_at").alias("first")).select("month", F.explode(
        F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("known_at"), *[F.lit(0).alias(f) for f in figures])
    changes = steps.unionByName(filled).groupBy("month", "known_at").agg(*[F.sum(f).alias(f) for f in figures])
    so_far = Window.partitionBy("month").orderBy("known_at")
    totals = changes.select("known_at", "month", *[F.sum(f).over(so_far).cast("bigint").alias(f) for f in figures], F.col("flights").alias("net_change"))
    return totals.filter("flights > 0").select(
        "known_at", "month", *figures, F.try_divide(F.col("arrivals_known") - F.col("late_arrivals"), F.col("arrivals_known")).alias("ontime_rate"),
        F.col("net_change").cast("bigint"))


def monthly_figures_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's published flights and on-time rate moved as deliveries came in."""
    return figures_as_known(build_flight_history(spark, folder))


# Equivalent SQL (DuckDB), which the tests compare the jobs with.

_ALL_LINES_CTE = D.JUDGED_LINES_CTE.replace(
    "FROM flight_lines", "FROM (SELECT * FROM flight_lines UNION ALL BY NAME SELECT * FROM release_lines)")
_RECORD = f"row({', '.join(STAGING_COLUMNS)})"

BUILD_FLIGHT_HISTORY_SQL = f"""
WITH {_ALL_LINES_CTE},
states AS (SELECT * FROM good_lines WHERE TRANSACTIONID IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY TRANSACTIONID, received_at ORDER BY file_name DESC, line_no DESC) = 1),
versions AS (SELECT * FROM states
             QUALIFY {_RECORD} IS DISTINCT FROM lag({_RECORD}) OVER (PARTITION BY TRANSACTIONID ORDER BY received_at))
SELECT CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       lead(received_at) OVER w IS NULL AS is_current, {', '.join(STAGING_COLUMNS)}
FROM versions WINDOW w AS (PARTITION BY TRANSACTIONID ORDER BY received_at)
"""

SCHEDULE_REVISIONS_SQL = f"""
WITH {_ALL_LINES_CTE},
l AS (SELECT TRANSACTIONID, AIRLINECODE, FLIGHTNUM, received_at, file_name, line_no,
             {model.clock_sql('CRSDEPTIME')} AS departure, CRSELAPSEDTIME AS block
      FROM good_lines WHERE TRANSACTIONID IS NOT NULL),
c AS (SELECT *, coalesce(departure <> last_value(departure IGNORE NULLS) OVER w, false) AS dep_changed,
             coalesce(block <> last_value(block IGNORE NULLS) OVER w, false) AS block_changed
      FROM l WINDOW w AS (PARTITION BY TRANSACTIONID ORDER BY received_at, file_name, line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT AIRLINECODE, FLIGHTNUM, count(DISTINCT TRANSACTIONID) AS transactions,
       count(*) FILTER (WHERE dep_changed) AS departure_changes, count(*) FILTER (WHERE block_changed) AS block_changes,
       max(received_at) AS last_change
FROM c WHERE dep_changed OR block_changed GROUP BY 1, 2
"""

MONTHLY_FIGURES_AS_KNOWN_SQL = f"""
WITH h AS ({BUILD_FLIGHT_HISTORY_SQL}),
ends AS (SELECT CASE WHEN t = date_trunc('month', t) THEN t ELSE date_trunc('month', t) + INTERVAL 1 MONTH END AS moment
         FROM (SELECT min(valid_from) AS t FROM h UNION ALL SELECT max(valid_from) FROM h)),
moments AS (SELECT unnest(generate_series((SELECT min(moment) FROM ends), (SELECT max(moment) FROM ends), INTERVAL 1 MONTH)) AS moment),
f AS (SELECT CAST(moment AS DATE) AS known_at, CAST(date_trunc('month', FLIGHTDATE) AS DATE) AS month, count(*) AS flights,
             count(ARRDELAY) AS arrivals_known, count(*) FILTER (WHERE ARRDELAY > 15) AS late_arrivals
      FROM moments JOIN h ON valid_from <= moment AND (valid_to IS NULL OR valid_to > moment) GROUP BY 1, 2)
SELECT f.known_at, f.month, f.flights, f.arrivals_known, f.late_arrivals,
       (f.arrivals_known - f.late_arrivals) / nullif(f.arrivals_known, 0) AS ontime_rate,
       f.flights - coalesce(e.flights, 0) AS net_change
FROM f LEFT JOIN f e ON e.month IS NOT DISTINCT FROM f.month AND e.known_at = f.known_at - INTERVAL 1 MONTH
"""
