"""Whole batch jobs: snapshot, star-schema refresh and the incremental delivery refresh.

Every table is written as a new committed version (``tarmac.sources.sinks``),
so a rerun replaces and never appends, and a job stopped part way leaves the
previous versions current. A star-schema table's declared rules are audited
by the same pass that writes it; a table with any violation is refused and
keeps its earlier version (or stays absent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import maps, model, quality, rollups
from tarmac.operators.deliveries import (
    QUARANTINE_TABLE,
    accepted_lines,
    merge_received,
    parse_lines,
    rejected_lines,
    with_provenance,
)
from tarmac.operators.joins import broadcast_if_small
from tarmac.session import cut_lineage
from tarmac.sources import sinks
from tarmac.sources.geo import read_airport_geo
from tarmac.sources.tables import read_flight_lines, read_flight_records

SCHEMA_TABLES = ["AIRPORT_DIM", "AIRLINE_DIM", "DATE_DIM", "FLIGHT_FACT"]
STAGING = "STAGING"
MERGED_FILES = "merged_files"


def write_counted(df: DataFrame, root: str, name: str, **kwargs) -> int:
    """Write ``df`` as the next version of ``name`` and return the rows written.

    The count is an observed metric of the write itself, not a second pass.
    """
    obs = Observation(f"rows_{name}")
    sinks.replace_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, name, **kwargs)
    return int(obs.get["rows"])


def snapshot(view: DataFrame, geo: DataFrame, root: str) -> DataFrame:
    """Full, unsampled copies of the view and of the geography in both roles, with rows written."""
    spark = view.sparkSession
    written = [
        ("VW_FLIGHTS", write_counted(view, root, "VW_FLIGHTS")),
        ("ORIG_GEO", write_counted(geo, root, "ORIG_GEO")),
        ("DEST_GEO", write_counted(geo, root, "DEST_GEO")),
    ]
    return spark.createDataFrame(written, "TABLE_NAME string, ROWS_INSERTED bigint")


def extract_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the reporting view and both geography roles into the session warehouse."""
    view = model.build_flight_view(spark, folder)
    return snapshot(view, read_airport_geo(spark, folder), sinks.job_root(spark, folder, "snapshot"))


def write_if_clean(df: DataFrame, root: str, table_name: str) -> tuple:
    """Write a table only if no row breaks its declared rules; returns (rows, written).

    The table is computed and written once, into a pending folder, while the
    write itself observes the row count and the rows breaking any rule. A
    clean table's folder becomes the next version with a rename; otherwise
    the folder this job just wrote is removed and the earlier version stays.
    """
    bad = F.lit(False)
    for _, _, cond in quality.rule_conditions(df, table_name):
        bad = bad | F.coalesce(cond, F.lit(False))
    obs = Observation(f"audit_{table_name}")
    spark = df.sparkSession
    pending = sinks.write_pending(
        df.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad")), root, table_name)
    metrics = obs.get
    if int(metrics["bad"]) == 0:
        sinks.commit_pending(spark, pending, root, table_name)
        return int(metrics["rows"]), True
    sinks.discard_pending(spark, pending)
    return int(metrics["rows"]), False


def refresh_schema(spark: SparkSession, staging: DataFrame, root: str,
                   calendar_end: str | None = model.DEFAULT_CALENDAR_END) -> tuple:
    """Rebuild, audit and write the four tables, then publish VW_FLIGHTS over them.

    Returns (status rows, published view or None). A table with violations is
    not written; the view is published only when all four were written in
    this run, and it reads the written versions.
    """
    airports, airlines, dates, fact = model.star_schema(spark, staging, calendar_end)
    built = {"AIRPORT_DIM": airports, "AIRLINE_DIM": airlines, "DATE_DIM": dates, "FLIGHT_FACT": fact}
    status = []
    written_all = True
    for name in SCHEMA_TABLES:
        rows, written = write_if_clean(built[name], root, name)
        written_all = written_all and written
        status.append((name, rows, written))
    stored = {name: sinks.read_table(spark, root, name) for name in SCHEMA_TABLES} if written_all else built
    weighted = rollups.weighted_fact(stored["FLIGHT_FACT"], stored["AIRLINE_DIM"], stored["AIRPORT_DIM"])
    view_rows = weighted.agg(F.coalesce(F.sum(rollups.WEIGHT), F.lit(0))).first()[0]
    view = None
    if written_all:
        view = sinks.publish(spark, model.flight_view(
            stored["FLIGHT_FACT"], stored["DATE_DIM"], stored["AIRLINE_DIM"], stored["AIRPORT_DIM"],
            size_check=False), model.VIEW_NAME)
        for name in SCHEMA_TABLES:
            sinks.publish(spark, stored[name], name)
    status.append((model.VIEW_NAME, int(view_rows), written_all))
    return status, view


def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema from staged flights, audit, write and publish; one status row per object."""
    status, _ = refresh_schema(spark, read_flight_records(spark, folder), sinks.job_root(spark, folder, "refresh"))
    return spark.createDataFrame(status, "table_name string, row_count bigint, written boolean")


def incremental_refresh(staging_seed: DataFrame, lines: DataFrame, geo: DataFrame, root: str) -> DataFrame:
    """Merge delivery files not merged before, then rebuild the schema, view, maps and snapshot.

    Staging starts from ``staging_seed`` on the first run and from the last
    committed STAGING version afterwards. The names of merged files are stored
    inside each STAGING version, so staging and its ledger commit together and
    a file is never merged twice, even after a stop between two writes. Files
    may land in any order; without a new file, staging stays as it is.
    """
    spark = lines.sparkSession
    current = sinks.current_version_path(spark, root, STAGING)
    if current:
        base = spark.read.parquet(current)
        ledger = sinks.read_sidecar(spark, current, MERGED_FILES)
    else:
        base = with_provenance(staging_seed)
        ledger = spark.createDataFrame([], "file_name string")
    merged_before = broadcast_if_small(ledger)
    fresh = lines.join(merged_before, "file_name", "left_anti")
    new_files = cut_lineage(fresh.select("file_name").distinct())
    if current and new_files.isEmpty():
        staging_rows = base.count()
    else:
        parsed = parse_lines(fresh)
        rejected = rejected_lines(parsed)
        earlier = sinks.read_table(spark, root, QUARANTINE_TABLE)
        if earlier is not None:
            # Rejects of files merged before stay; those of a run that stopped half way are found again.
            rejected = rejected.unionByName(earlier.join(merged_before, "file_name", "left_semi"))
        sinks.replace_table(rejected, root, QUARANTINE_TABLE)
        staging_rows = write_counted(merge_received(base, accepted_lines(parsed)), root, STAGING,
                                     sidecars={MERGED_FILES: ledger.unionByName(new_files)})
    staging = sinks.read_table(spark, root, STAGING)

    status, view = refresh_schema(spark, staging, root)
    objects = [(STAGING, staging_rows, True)] + status
    if view is not None:
        stored = {name: sinks.read_table(spark, root, name) for name in SCHEMA_TABLES}
        weighted = rollups.weigh(stored["FLIGHT_FACT"], stored["AIRLINE_DIM"], stored["AIRPORT_DIM"])
        dest_rows = write_counted(maps.dest_map(weighted, geo), root, "DEST_MAP")
        origin_rows = write_counted(maps.origin_map(weighted, geo), root, "ORIGIN_MAP")
        snap = {r.TABLE_NAME: r.ROWS_INSERTED for r in snapshot(view, geo, root + "/snapshot").collect()}
        objects += [("DEST_MAP", dest_rows, True), ("ORIGIN_MAP", origin_rows, True),
                    ("SNAPSHOT", snap["VW_FLIGHTS"], True)]
    else:
        objects += [("DEST_MAP", None, False), ("ORIGIN_MAP", None, False), ("SNAPSHOT", None, False)]
    return spark.createDataFrame(objects, "object_name string, row_count bigint, written boolean")


def incremental_refresh_from_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The incremental job over the folder's staged flights and delivery lines."""
    return incremental_refresh(read_flight_records(spark, folder), read_flight_lines(spark, folder),
                               read_airport_geo(spark, folder), sinks.job_root(spark, folder, "incremental"))
