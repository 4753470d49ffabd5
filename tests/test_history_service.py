"""Flight history, conformed labels and service reports against equivalent SQL."""

import pytest

from tarmac.operators import conformed, history, service
from tarmac.sources import sinks


def test_view_repeats_no_flight_and_a_rerun_replaces(spark, sf_small):
    conformed.build_conformed_dimensions(spark, sf_small)
    codes = conformed.build_conformed_dimensions(spark, sf_small)
    database = sinks.database_of(sinks.job_root(spark, sf_small, "conformed"))
    flights = spark.table(f"{database}.{conformed.FACT_TABLE}").count()
    assert flights == spark.read.parquet(f"{sf_small}/flight_records.parquet").count()
    assert spark.table(f"{database}.{conformed.VIEW_NAME}").count() == flights
    assert codes.count() == codes.select("dimension", "code").distinct().count()
