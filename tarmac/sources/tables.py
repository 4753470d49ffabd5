"""Readers for the Parquet tables a warehouse folder holds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
FLIGHT_LINES = "flight_lines"
RELEASE_LINES = "release_lines"
AIRPORT_GEO = "airport_geo"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Staged flights: the 31 typed columns as a bulk load produced them."""
    return read_table(spark, folder, FLIGHT_RECORDS)


def read_flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivery lines: file_name, line_no, received_at, txt."""
    return read_table(spark, folder, FLIGHT_LINES)


def read_release_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the quarterly release files, with the columns of the delivery lines."""
    return read_table(spark, folder, RELEASE_LINES)


def read_airport_geo_table(spark: SparkSession, folder: str) -> DataFrame:
    """The airfield list as stored, tag row included."""
    return read_table(spark, folder, AIRPORT_GEO)
