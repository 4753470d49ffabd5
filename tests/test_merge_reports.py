"""Month-wise merge, view changes, stored totals and figures as known, against equivalent SQL."""

import os

import pytest

from tarmac.operators import model, totals
from tarmac.sources import sinks


def test_view_reads_staging_once(spark, sf_small):
    plan = model.build_flight_view(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(os.path.join(sf_small, "flight_records.parquet")) == 1


def test_superseded_versions_are_listed(spark, scratch_dir):
    frame = spark.range(3)
    paths = [sinks.replace_table(frame, scratch_dir, "T") for _ in range(3)]
    listed = sinks.superseded_versions(spark, scratch_dir, "T")
    assert [os.path.basename(p) for p in listed] == [os.path.basename(p) for p in paths[:-1]]
    assert sinks.superseded_versions(spark, scratch_dir, "T", seconds=3600) == []
    assert sinks.superseded_versions(spark, scratch_dir, "none") == []
