"""Delivery parsing and delivery jobs: hand-made lines, equivalent SQL and failure cases."""

import datetime as dt

import pytest
from tarmac.schemas import FLIGHT_LINE_DDL, STAGING_COLUMNS
from tarmac.sources import delivery as D
from tarmac.sources.tables import read_flight_lines

HEADER = "|".join(STAGING_COLUMNS)
WHEN = dt.datetime(2024, 3, 1, 8, 0, 0)


def _line(**values):
    fields = [""] * 31
    for k, v in values.items():
        fields[STAGING_COLUMNS.index(k)] = v
    return "|".join(fields)


def _lines(spark, texts):
    rows = [("f1", 1, WHEN, HEADER)] + [("f1", i + 2, WHEN, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FLIGHT_LINE_DDL)


def test_field_decoding(spark):
    # Made-up delivery lines covering quoting, null markers and carriage returns.
    texts = [
        _line(TRANSACTIONID="1", AIRLINENAME='"Zed | Air: ZA"', TAILNUM='"say ""hi"""', FLIGHTNUM="\\N",
              DESTCITYNAME='""', FLIGHTDATE="20020101", DEPDELAY="1.5") + "\r",
        _line(TRANSACTIONID="2", FLIGHTDATE="2002-01-01", DEPDELAY="-2.5", ARRDELAY="+3"),
        "",
        "\r",
    ]
    judged = D.judge_lines(_lines(spark, texts))
    good = {r.TRANSACTIONID: r for r in D.well_formed_lines(judged).collect()}
    assert set(good) == {"1", "2"}
    a = good["1"]
    assert a.AIRLINENAME == "Zed | Air: ZA"
    assert a.TAILNUM == 'say "hi"'
    assert a.FLIGHTNUM is None and a.DESTCITYNAME == "" and a.ORIGINCITYNAME is None
    assert a.FLIGHTDATE == dt.date(2002, 1, 1) and a.DEPDELAY == 2
    assert a.DISTANCE is None
    b = good["2"]
    assert b.FLIGHTDATE == dt.date(2002, 1, 1) and b.DEPDELAY == -3 and b.ARRDELAY == 3
    assert D.malformed_lines(judged).count() == 0


def test_malformed_reasons(spark):
    texts = [
        "|".join(["x"] * 30),
        "|".join(["x"] * 32),
        _line(TRANSACTIONID="3", FLIGHTDATE="31-02-2024"),
        _line(TRANSACTIONID="4", FLIGHTDATE="20240230"),
        _line(TRANSACTIONID="5", DEPDELAY="12m"),
        _line(TRANSACTIONID="6", ACTUALELAPSEDTIME=" 5"),
    ]
    bad = {r.line_no: r.reason for r in D.malformed_lines(D.judge_lines(_lines(spark, texts))).collect()}
    assert bad == {2: "field_count", 3: "field_count", 4: "bad_date", 5: "bad_date", 6: "bad_number", 7: "bad_number"}


def test_strict_load_fails_on_any_malformed_line(spark):
    lines = _lines(spark, [_line(TRANSACTIONID="1"), _line(TRANSACTIONID="2", DEPDELAY="n/a")])
    with pytest.raises(D.MalformedDeliveryError):
        D.load_strict(lines)


def test_strict_load_of_clean_lines(spark, sf_small):
    lines = read_flight_lines(spark, sf_small)
    rejected = D.malformed_lines(D.judge_lines(lines)).select("file_name", "line_no")
    clean = lines.join(rejected, ["file_name", "line_no"], "left_anti")
    loaded = D.load_strict(clean)
    assert loaded.columns == STAGING_COLUMNS
    assert loaded.count() == D.well_formed_lines(D.judge_lines(lines)).count()
    with pytest.raises(D.MalformedDeliveryError):
        D.load_strict(lines)


def test_very_long_quoted_field(spark):
    name = "a|\"\"b" * 20_000
    rows = D.load_strict(_lines(spark, [_line(TRANSACTIONID="1", ORIGAIRPORTNAME=f'"{name}"')])).collect()
    assert rows[0].ORIGAIRPORTNAME == name.replace('""', '"')
