"""The skew-aware sequencer gives the plain window's answer when it splits large groups."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import model, tails
from tarmac.operators.sequence import sequence_within_groups
from tarmac.sources.tables import read_flight_records


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder_name", ["sf_small", "odd_dir"])
def test_split_path_matches_window(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    legs = tails.tail_legs(model.flight_fact(read_flight_records(spark, folder)))
    cols = ["TRANSACTIONID", "TAILNUM", "FLIGHTDATE", "seq", "prev_dest", "prev_arrdelay"]
    plain = tails.sequence_legs(legs).select(*cols)
    split = tails.sequence_legs(legs, hot_rows=1).select(*cols)
    assert _rows(plain) == _rows(split)


def test_one_giant_group_spans_tasks(spark):
    # Made-up rows: a single group holding every row, with ties and nulls in the order key.
    rows = [("g", i % 7 if i % 5 else None, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(8)
    order = [F.col("k").asc_nulls_last(), F.col("v").asc()]
    plain = sequence_within_groups(df, ["g"], order, ["v"], hot_rows=10_000_000)
    split = sequence_within_groups(df, ["g"], order, ["v"], hot_rows=10)
    assert _rows(plain) == _rows(split)
    got = sorted(r.seq for r in split.collect())
    assert got == list(range(1, 2001))
