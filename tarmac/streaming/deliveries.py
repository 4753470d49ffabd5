"""Structured Streaming jobs over delivery lines arriving as files.

The input is a stream of delivery-line rows (file_name, line_no, received_at,
txt), one landed file per delivery, read oldest first. Every job parses lines
with the same built-in expressions as the batch loader, so a streamed line and
a bulk-loaded line are judged identically.

Durability follows two patterns:

* Running aggregates and the memory of lines already seen live in Spark's own
  keyed state store, checkpointed with the query, so a batch touches only the
  keys it holds. For state larger than memory, let the session keep it in
  RocksDB (``spark.sql.streaming.stateStore.providerClass``).
* Jobs whose rules need the exact receipt order (the merge, the watermark
  report) run each micro-batch with ``foreachBatch``. What they carry over is
  committed in the same write as their output and stamped with the batch id,
  so a replayed batch after a restart is recognised and never applied twice.

Outputs of append-only jobs are written one folder per batch id and replaced
if that batch is replayed, which makes them exactly-once as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import cleanse as C
from tarmac.operators.deliveries import merge_received, with_provenance
from tarmac.schemas import FLIGHT_LINE_DDL, STAGING_COLUMNS, STAGING_FIELDS
from tarmac.session import cut_lineage
from tarmac.sources import delivery as D
from tarmac.sources import sinks

BATCH_COLUMN = "batch_id"
# Default lateness allowances, in days.
DEFAULT_WATERMARK_DAYS = 30
DEFAULT_ALERT_DAYS = 30


# Sources ---------------------------------------------------------------------------------

# Deliveries can land long after they were received; no file is skipped for its age.
MAX_FILE_AGE = "36500d"
# Bytes of waiting files that enter one micro-batch. Every batch has a fixed cost of seconds, so
# many small deliveries share one; no result depends on how files fall into batches.
BATCH_BYTES = 128 << 20


def _batch_limit(max_files_per_trigger: int | None) -> dict:
    return ({"maxBytesPerTrigger": BATCH_BYTES} if max_files_per_trigger is None
            else {"maxFilesPerTrigger": max_files_per_trigger})


def delivery_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery-line rows from files landing under ``landing``, oldest file first.

    ``landing`` may be a glob. A micro-batch takes files up to ``BATCH_BYTES``,
    or ``max_files_per_trigger`` of them if given, which bounds the work and
    the per-batch state of every job.
    """
    return (spark.readStream.schema(FLIGHT_LINE_DDL)
            .options(**_batch_limit(max_files_per_trigger))
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(landing))


def delivery_text_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery-line rows from raw text (or gzip) delivery files landing under ``landing``.

    Each file is read whole so line numbers are exact; received_at is the
    file's modification time.
    """
    files = (spark.readStream.options(**_batch_limit(max_files_per_trigger))
             .option("maxFileAge", MAX_FILE_AGE).text(landing, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
                     F.regexp_replace("value", r"\n\z", "").alias("value")))
    return files.select("file_name", "received_at", F.posexplode(F.split("value", "\n")).alias("pos", "txt")) \
        .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "received_at", "txt")


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def one_state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams first started within keep their state in no more partitions than the session has cores.

    Every batch loads and commits every partition of the state, with files of its own, even if
    it has no rows. A stream copies the session's settings when it starts and keeps its first
    number of partitions for good, so the setting returns to its old value afterwards.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(configured), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, configured)


def _start(df: DataFrame, checkpoint: str, available_now: bool, fn=None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if fn is not None:
        writer = writer.foreachBatch(fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if mode == "append":
        return writer.start()
    with one_state_partition_per_core(df.sparkSession):
        return writer.start()


# Append-only outputs, one folder per batch ----------------------------------------------

def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as folder ``batch_id=<n>``, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, after: int = -1) -> DataFrame:
    """Rows of the committed batch folders under ``path`` with a batch id above ``after``."""
    fs, hpath, jvm = sinks._fs(spark, path)
    committed = []
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith(BATCH_COLUMN + "=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), sinks.SUCCESS_MARKER)):
                if int(name.split("=", 1)[1]) > after:
                    committed.append(status.getPath().toString())
    if not committed:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*committed)


# Typed staging, exactly once ----------------------------------------------------------------

STAGED_LINE_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{n} {t}" for n, t in STAGING_FIELDS)


def start_stage_flight_lines(lines: DataFrame, root: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Append each batch's well-formed lines to ``root``/staging and malformed ones to ``root``/rejected."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        judged = D.judge_lines(batch)
        write_batch(D.malformed_lines(judged), f"{root}/rejected", batch_id)
        write_batch(D.well_formed_lines(judged), f"{root}/staging", batch_id)

    return _start(lines, checkpoint, available_now, apply)


REJECT_SCHEMA = "file_name string, line_no bigint, txt string, reason string"


def staged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines staged so far: file_name, line_no and the 31 typed columns."""
    return read_batches(spark, f"{root}/staging", STAGED_LINE_SCHEMA)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines set aside so far, with the reason for each."""
    return read_batches(spark, f"{root}/rejected", REJECT_SCHEMA)


# Upsert into staging, exactly once ---------------------------------------------------------

MERGE_STATE = "merge_state"
RECEIVED_SCHEMA = "file_name string, line_no bigint, received_at timestamp_ntz, " + ", ".join(
    f"{n} {t}" for n, t in STAGING_FIELDS)
# Batches appended before staging is written anew.
COMPACT_EVERY = 100


def start_merge_into_staging(lines: DataFrame, seed: DataFrame, root: str, checkpoint: str,
                             available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Upsert each batch into a staging table by TRANSACTIONID; the latest delivery wins.

    A batch only appends its lines; ``merged_staging`` merges them with the
    staging table when it is read. Every ``compact_every`` batches the merged
    rows become the new staging table, so reads never merge more than that
    many batches. Rows carry the receipt position of their line, so neither
    batching nor compaction changes the result.
    """
    spark = lines.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        judged = D.judge_lines(batch)
        write_batch(D.malformed_lines(judged), f"{root}/rejected", batch_id)
        write_batch(D.well_formed_lines(judged, extra=("received_at",)), f"{root}/received", batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_staging(spark, root, seed, batch_id)

    return _start(lines, checkpoint, available_now, apply)


def _staged_and_received(spark: SparkSession, root: str, seed: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """The staging table last written, the batch it goes up to, and the lines of later batches."""
    current = sinks.current_version_path(spark, root, "staging")
    if current:
        base, through = spark.read.parquet(current), sinks.read_sidecar(spark, current, MERGE_STATE).first()[0]
    else:
        base, through = with_provenance(seed), -1
    return base, through, read_batches(spark, f"{root}/received", RECEIVED_SCHEMA, after=through)


def compact_staging(spark: SparkSession, root: str, seed: DataFrame, batch_id: int) -> None:
    """Write staging merged with all batches up to ``batch_id``, unless that was done before."""
    base, through, received = _staged_and_received(spark, root, seed)
    if through < batch_id:
        state = spark.createDataFrame([(batch_id,)], "batch_id bigint")
        sinks.replace_table(merge_received(base, received), root, "staging", sidecars={MERGE_STATE: state})


def merged_staging(spark: SparkSession, root: str, seed: DataFrame) -> DataFrame:
    """Staging with every batch received so far (the seed rows if there was none)."""
    base, _, received = _staged_and_received(spark, root, seed)
    return merge_received(base, received).select(*STAGING_COLUMNS)


# Running aggregates on Spark's state store ------------------------------------------------

def _start_complete(aggregated: DataFrame, root: str, name: str, checkpoint: str,
                    available_now: bool) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.replace_table(batch, root, name)

    return _start(aggregated, checkpoint, available_now, publish, mode="complete")


def start_dest_traffic_counts(lines: DataFrame, root: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Running count of well-formed delivered flights per destination code."""
    good = D.well_formed_lines(D.judge_lines(lines))
    counts = good.groupBy("DESTAIRPORTCODE").agg(F.count(F.lit(1)).alias("flights"))
    return _start_complete(counts, root, "dest_traffic", checkpoint, available_now)


def start_running_airline_counts(lines: DataFrame, root: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Running per-airline totals of delivered, cancelled and late-departing flights."""
    good = D.well_formed_lines(D.judge_lines(lines))
    counts = good.groupBy("AIRLINECODE").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.coalesce(C.is_script_true("CANCELLED"), F.lit(False))).alias("cancelled"),
        F.count_if(F.coalesce(F.col("DEPDELAY") > C.LATE_MINUTES, F.lit(False))).alias("late_departures"),
    )
    return _start_complete(counts, root, "airline_totals", checkpoint, available_now)


def running_result(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    return sinks.read_table(spark, root, name)


# Daily on-time counts behind a watermark ---------------------------------------------------

WATERMARK_STATE = "watermark_state"
DAILY_SCHEMA = "FLIGHTDATE date, flights bigint, late_departures bigint, dropped bigint"


def start_daily_ontime_with_watermark(lines: DataFrame, root: str, checkpoint: str,
                                      delay_days: int = DEFAULT_WATERMARK_DAYS,
                                      available_now: bool = True) -> StreamingQuery:
    """Flights and late departures per flight day, dropping lines behind the watermark.

    A file's watermark is the latest flight date among counted lines of files
    received strictly earlier, minus ``delay_days``; lines dated before it are
    dropped and counted as such. Lines are grouped into daily event-time
    windows. The only state carried between batches is three values: the last
    receipt time seen, and the latest flight date before and through it.
    """
    spark = lines.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = sinks.current_version_path(spark, root, "daily")
        if current:
            state = sinks.read_sidecar(spark, current, WATERMARK_STATE).first()
            if state["batch_id"] >= batch_id:
                return
            last_at, max_before, max_through = state["last_at"], state["max_before"], state["max_through"]
            totals = spark.read.parquet(current)
        else:
            last_at = max_before = max_through = None
            totals = spark.createDataFrame([], DAILY_SCHEMA)
        good = D.well_formed_lines(D.judge_lines(batch), extra=("received_at",))
        # Lines are parsed once: whether one is dropped depends only on its receipt time and flight date.
        counted = cut_lineage(good.filter(F.col("FLIGHTDATE").isNotNull()).groupBy("received_at", "FLIGHTDATE").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("DEPDELAY") > C.LATE_MINUTES).alias("late")))
        # One row per receipt time in this batch: bounded by the files per trigger.
        arrivals = counted.groupBy("received_at").agg(F.max("FLIGHTDATE").alias("latest")) \
            .orderBy("received_at").collect()
        marks = []
        for row in arrivals:
            if last_at is not None and row["received_at"] == last_at:
                base = max_before
            else:
                base = max_through
                max_before = max_through
            marks.append((row["received_at"], base))
            last_at = row["received_at"]
            max_through = row["latest"] if max_through is None else max(max_through, row["latest"])
        wm = spark.createDataFrame(marks, "received_at timestamp_ntz, seen date")
        judged = (counted.join(F.broadcast(wm), "received_at", "left")
                  .withColumn("kept", F.col("seen").isNull()
                              | (F.col("FLIGHTDATE") >= F.date_sub(F.col("seen"), delay_days))))
        day = F.window(F.col("FLIGHTDATE").cast("timestamp_ntz"), "1 day")
        daily = judged.groupBy(day.alias("w")).agg(
            *[F.sum(F.when(taken, F.col(n)).otherwise(0)).alias(name) for name, taken, n in (
                ("flights", F.col("kept"), "n"), ("late_departures", F.col("kept"), "late"), ("dropped", ~F.col("kept"), "n"))],
        ).select(F.col("w.start").cast("date").alias("FLIGHTDATE"), "flights", "late_departures", "dropped")
        merged = totals.unionByName(daily).groupBy("FLIGHTDATE").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("flights", "late_departures", "dropped")])
        state = spark.createDataFrame([(batch_id, last_at, max_before, max_through)],
                                      "batch_id bigint, last_at timestamp_ntz, max_before date, max_through date")
        sinks.replace_table(merged, root, "daily", sidecars={WATERMARK_STATE: state})

    return _start(lines, checkpoint, available_now, apply)


def daily_ontime(spark: SparkSession, root: str) -> DataFrame:
    """Final per-day counts: days with at least one kept line."""
    current = sinks.read_table(spark, root, "daily")
    if current is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return current.filter(F.col("flights") > 0)


# Late-line alerts on the exactly-once file sink ---------------------------------------------

def start_late_line_alerts(lines: DataFrame, root: str, checkpoint: str, limit_days: int = DEFAULT_ALERT_DAYS,
                           available_now: bool = True) -> StreamingQuery:
    """Emit one alert per well-formed line received more than ``limit_days`` after its flight day."""
    good = D.well_formed_lines(D.judge_lines(lines), extra=("received_at",))
    alerts = (good.filter(F.col("FLIGHTDATE").isNotNull())
              .select("file_name", "line_no", "TRANSACTIONID", "FLIGHTDATE", "received_at",
                      F.datediff(F.to_date("received_at"), F.col("FLIGHTDATE")).cast("int").alias("lag_days"))
              .filter(F.col("lag_days") > limit_days))
    writer = (alerts.writeStream.format("parquet").option("path", f"{root}/alerts")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def late_line_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts committed by the file sink (its log lists only committed files)."""
    return spark.read.schema(
        "file_name string, line_no bigint, TRANSACTIONID string, FLIGHTDATE date, "
        "received_at timestamp_ntz, lag_days int").parquet(f"{root}/alerts")


# First copy of every delivery line ----------------------------------------------------------

FIRST_COPY_SCHEMA = "file_name string, line_no bigint, txt string"


def start_dedupe_lines(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass on the first copy of each data line's text, dropping later re-sent copies.

    The state store keeps, per text, its first place and the times of the
    first and last batch that held it. A batch gets back only the texts it
    touched; those whose two times agree are new, and of their copies within
    the batch the one received first counts.
    """
    # In a stream the current time is that of the batch, also when the batch is replayed.
    data = D.judge_lines(lines).filter(F.col("kind") == "data").select(
        "line", F.struct("received_at", "file_name", "line_no").alias("place"), F.current_timestamp().alias("batch_time"))
    seen = data.groupBy("line").agg(F.min("place").alias("first"), F.min("batch_time").alias("since"),
                                    F.max("batch_time").alias("until"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("since") == F.col("until"))
        write_batch(new.select("first.file_name", "first.line_no", F.col("line").alias("txt")),
                    f"{root}/first_copies", batch_id)

    return _start(seen, checkpoint, available_now, apply, mode="update")


def first_copies(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/first_copies", FIRST_COPY_SCHEMA)
