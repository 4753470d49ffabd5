"""Streaming from raw delivery files: whole-file reads give exact line numbers and receipt times."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tarmac.schemas import FLIGHT_LINE_DDL, STAGING_COLUMNS
from tarmac.streaming import deliveries as S


def _delivery(path, rows, stamp):
    # Made-up delivery file: the header and pipe-delimited rows, gzip-compressed.
    text = "\n".join(["|".join(STAGING_COLUMNS)] + ["|".join(r) for r in rows]) + "\n"
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (stamp, stamp))


def _row(txid, dest):
    fields = [""] * 31
    fields[0], fields[STAGING_COLUMNS.index("DESTAIRPORTCODE")] = txid, dest
    return fields


def test_text_stream_counts_destinations(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "inbound")
    os.makedirs(landing)
    _delivery(os.path.join(landing, "flights_000001.psv.gz"), [_row("1", "AAA"), _row("2", "BBB")], 1_700_000_000)
    _delivery(os.path.join(landing, "flights_000002.psv.gz"), [_row("3", "AAA")], 1_700_003_600)
    root, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    query = S.start_dest_traffic_counts(S.delivery_text_stream(spark, landing), root, cp)
    query.awaitTermination()
    got = {r.DESTAIRPORTCODE: r.flights for r in S.running_result(spark, root, "dest_traffic").collect()}
    assert got == {"AAA": 2, "BBB": 1}


def test_text_stream_line_positions(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "inbound")
    os.makedirs(landing)
    _delivery(os.path.join(landing, "flights_000001.psv.gz"), [_row("1", "AAA"), _row("2", "BBB")], 1_700_000_000)
    root, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    query = S.start_stage_flight_lines(S.delivery_text_stream(spark, landing), root, cp)
    query.awaitTermination()
    staged = sorted((r.line_no, r.TRANSACTIONID) for r in S.staged_lines(spark, root).collect())
    assert staged == [(2, "1"), (3, "2")]
    assert S.quarantined_lines(spark, root).count() == 0


def test_small_deliveries_share_a_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "inbound")
    os.makedirs(landing)
    for i in range(5):
        _delivery(os.path.join(landing, f"flights_{i:06}.psv.gz"), [_row(str(i), "AAA")], 1_700_000_000 + i)
    for name, limit, batches in [("shared", None, 1), ("single", 1, 5)]:
        root, cp = os.path.join(scratch_dir, name, "out"), os.path.join(scratch_dir, name, "cp")
        S.start_stage_flight_lines(S.delivery_text_stream(spark, landing, limit), root, cp).awaitTermination()
        assert sorted(r.TRANSACTIONID for r in S.staged_lines(spark, root).collect()) == list("01234")
        assert len([f for f in os.listdir(os.path.join(root, "staging")) if f.startswith("batch_id=")]) == batches


@pytest.mark.parametrize("start", [S.start_dest_traffic_counts, S.start_running_airline_counts, S.start_dedupe_lines])
def test_state_has_at_most_a_partition_per_core(spark, scratch_dir, start):
    landing = os.path.join(scratch_dir, "inbound")
    os.makedirs(landing)
    _delivery(os.path.join(landing, "flights_000001.psv.gz"), [_row("1", "AAA")], 1_700_000_000)
    cp = os.path.join(scratch_dir, "cp")
    configured = spark.conf.get(S.SHUFFLE_PARTITIONS)
    try:
        spark.conf.set(S.SHUFFLE_PARTITIONS, "40")
        start(S.delivery_text_stream(spark, landing), os.path.join(scratch_dir, "out"), cp).awaitTermination()
        assert spark.conf.get(S.SHUFFLE_PARTITIONS) == "40"
    finally:
        spark.conf.set(S.SHUFFLE_PARTITIONS, configured)
    partitions = [p for p in os.listdir(os.path.join(cp, "state", "0")) if p.isdigit()]
    assert len(partitions) == spark.sparkContext.defaultParallelism


def test_daily_report_parses_each_line_once(spark, scratch_dir, monkeypatch):
    # Made-up flights in two deliveries; the second has one line behind the watermark.
    def line(i, day, delay):
        return "|".join([str(i), day, *[""] * 16, delay, *[""] * 12])

    rows = [("a", 2, dt.datetime(2024, 3, 1), line(1, "2024-02-28", "20")), ("a", 3, dt.datetime(2024, 3, 1), line(2, "2024-02-28", "")),
            ("b", 2, dt.datetime(2024, 3, 2), line(3, "2024-02-28", "5")), ("b", 3, dt.datetime(2024, 3, 2), line(4, "2024-01-01", "30"))]
    landing = os.path.join(scratch_dir, "landing")
    spark.createDataFrame(rows, FLIGHT_LINE_DDL).coalesce(1).write.parquet(landing)
    parsed = spark.sparkContext.accumulator(0)

    def seen(txt):
        parsed.add(1)
        return txt

    judge = S.D.judge_lines
    monkeypatch.setattr(S.D, "judge_lines", lambda lines: judge(lines.withColumn("txt", F.udf(seen).asNondeterministic()("txt"))))
    root = os.path.join(scratch_dir, "out")
    S.start_daily_ontime_with_watermark(S.delivery_line_stream(spark, landing), root, os.path.join(scratch_dir, "cp")).awaitTermination()
    assert [tuple(r) for r in S.daily_ontime(spark, root).collect()] == [(dt.date(2024, 2, 28), 3, 1, 0)]
    assert parsed.value == len(rows)
