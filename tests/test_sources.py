"""Sources and sinks: delivery text files, the airfield CSV, versioned tables."""

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from tarmac.functions import cleanse as C
from tarmac.schemas import STAGING_COLUMNS
from tarmac.sources import delivery as D
from tarmac.sources import sinks


def test_delivery_text_round_trip(spark, scratch_dir):
    # A made-up delivery file: header, one row with a quoted pipe, one CRLF row, one empty line.
    header = "|".join(STAGING_COLUMNS)
    row1 = ["1", "2024-01-02", "ZA", '"Zed | Air: ZA"'] + [""] * 27
    row2 = ["2", "20240103", "ZA", "Zed Air: ZA"] + [""] * 27
    text = "\n".join([header, "|".join(row1), "|".join(row2) + "\r", ""]) + "\n"
    path = os.path.join(scratch_dir, "inbound")
    os.makedirs(path)
    with gzip.open(os.path.join(path, "flights_000001.psv.gz"), "wt", encoding="utf-8") as f:
        f.write(text)
    assert [r.TXT for r in D.scan_raw_lines(spark, path).collect()] == [header, "|".join(row1), "|".join(row2), ""]
    lines = D.read_delivery_text(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3, 4]
    assert lines[2].txt.endswith("\r") and lines[3].txt == ""
    loaded = D.load_flight_raw(spark, path).orderBy("TRANSACTIONID").collect()
    assert [r.TRANSACTIONID for r in loaded] == ["1", "2"]
    assert loaded[0].AIRLINENAME == "Zed | Air: ZA"
    assert loaded[1].FLIGHTDATE == dt.date(2024, 1, 3)


def test_versioned_table_replaces_and_survives_a_failed_write(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    sinks.replace_table(first, root, "T")
    sinks.replace_table(spark.createDataFrame([(3,)], "x int"), root, "T")
    assert [r.x for r in sinks.read_table(spark, root, "T").collect()] == [3]
    # An interrupted write leaves a folder without a commit marker, which readers skip.
    os.makedirs(os.path.join(root, "T", "_v00000003"))
    assert [r.x for r in sinks.read_table(spark, root, "T").collect()] == [3]
    path = sinks.replace_table(first, root, "T")
    assert path.endswith("_v00000004")
    assert sorted(r.x for r in sinks.read_table(spark, root, "T").collect()) == [1, 2]


def test_checkpoint_dir_comes_from_session(spark):
    from tarmac.session import checkpoint_dir
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_pending_folders_commit_or_vanish(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    pending = sinks.write_pending(spark.createDataFrame([(1,)], "x int"), root, "T")
    assert sinks.read_table(spark, root, "T") is None
    path = sinks.commit_pending(spark, pending, root, "T")
    assert path.endswith("_v00000001") and not os.path.exists(pending)
    assert [r.x for r in sinks.read_table(spark, root, "T").collect()] == [1]
    refused = sinks.write_pending(spark.createDataFrame([(2,)], "x int"), root, "T")
    sinks.discard_pending(spark, refused)
    assert not os.path.exists(refused)
    assert [r.x for r in sinks.read_table(spark, root, "T").collect()] == [1]


def test_header_only_delivery_loads_empty(spark, scratch_dir):
    # A made-up delivery file holding only its header line.
    path = os.path.join(scratch_dir, "empty")
    os.makedirs(path)
    with gzip.open(os.path.join(path, "flights_000009.psv.gz"), "wt", encoding="utf-8") as f:
        f.write("|".join(STAGING_COLUMNS) + "\n")
    loaded = D.load_flight_raw(spark, path)
    assert loaded.count() == 0
    assert loaded.columns == STAGING_COLUMNS
    assert dict(loaded.dtypes)["FLIGHTDATE"] == "date" and dict(loaded.dtypes)["DEPDELAY"] == "bigint"


def test_lines_of_a_large_file_are_numbered_across_blocks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "large")
    os.makedirs(path)
    for name in ("a.psv", "b.psv"):
        with open(os.path.join(path, name), "w", encoding="utf-8") as f:
            f.writelines(f"{i}\n" for i in range(1, 50_001))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    try:
        lines = D.read_delivery_text(spark, path)
        assert lines.rdd.getNumPartitions() > 2
        assert lines.count() == 100_000
        assert lines.filter("line_no != cast(txt as bigint)").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_numbers_end_with_the_text(spark):
    # Texts with a line break at the end, made up for the test.
    row = spark.range(1).select(
        C.whole_number(F.lit("12\n")).alias("a"), C.whole_number(F.lit("12")).alias("b"), C.taxiin_clock(F.lit("12\r")).alias("c"),
        C.distance_miles(F.lit("580\n miles")).alias("d"), C.is_regular_clock(F.lit("0930\n")).alias("e"),
        D.parse_number(F.lit("1.5\r")).alias("f"), D.parse_number(F.lit("1.5")).alias("g"), D.parse_date(F.lit("20240102\n")).alias("h")).first()
    assert tuple(row) == (None, 12, None, None, False, None, 2, None)
