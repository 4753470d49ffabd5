"""Each cleansing rule on hand-worked edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import cleanse as C
from tarmac.operators.model import calendar_attributes
from tarmac.sources.delivery import parse_number


def _apply(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


CASES = [
    (C.clean_airport_name, ["AlbuquerqueNM: Albuquerque International Sunport", "No colon", "X: Field: North", None],
     ["Albuquerque International Sunport", "", "Field", None]),
    (C.clean_airline_name, ["Southwest Airlines Co.: WN", " Plain Air ", None], ["Southwest Airlines Co.", "Plain Air", None]),
    (C.clean_tailnum, ["UNKNOW", "UNKNOWN", "@UNKNOW", "unknow", "@N1-2@", " -N5 ", "@@@", None],
     [None, None, "UNKNOW", "unknow", "N1-2", "N5", "", None]),
    (C.clean_tailnum_documented, ["UNKNOW", "UNKNOWN", "@UNKNOW", "@N1-2@", "@@@", None],
     [None, "UNKNOWN", None, "N12", "", None]),
    (C.parse_clock, ["0", "5", "45", "930", "2359", "2400", "2401", "1260", "75", "abc", "-5", None, "", "12345", "24001"],
     ["00:00:00", "00:05:00", "00:45:00", "09:30:00", "23:59:00", "00:00:00", None, None, None, None, None, None,
      "00:00:00", "12:34:00", None]),
    (C.normalize_flag, ["1", "T", "true", "0", "f", "False", " T", "Y", None], [1, 1, 1, 0, 0, 0, None, None, None]),
    (C.normalize_flag_documented, ["True", "TRUE", "F", None], ["1", "UNKNOWN", "0", "UNKNOWN"]),
    (parse_number, ["95", "95.5", "-2.5", "n/a", None], [95, 96, -3, None, None]),
    (C.taxiin_clock, ["7", "75", None], ["00:00:07", "00:01:15", None]),
    (C.distance_miles, ["580 miles", "300", " 300 miles", "1,200 miles", None], [580, 300, None, None, None]),
    (lambda c: C.distance_group(C.distance_miles(c)),
     ["-5 miles", "0 miles", "100 miles", "101 miles", "200 miles", "201 miles", "4983 miles", "n/a", None],
     ["0-100 miles", "0-100 miles", "0-100 miles", "101-200 miles", "101-200 miles", "201-300 miles",
      "4901-5000 miles", None, None]),
]


@pytest.mark.parametrize("fn,values,expected", CASES, ids=[str(i) for i in range(len(CASES))])
def test_text_rules(spark, fn, values, expected):
    assert _apply(spark, values, fn) == expected


def test_delay_flags(spark):
    assert _apply(spark, [-3, 15, 16, None], C.dep_delay_flag, "bigint") == [0, 0, 1, 0]
    assert _apply(spark, [15, 16, None], C.dep_delay_flag_text, "bigint") == ["FALSE", "TRUE", "FALSE"]


def test_airline_comments(spark):
    rows = [("Zed Air: ZA", "ZA"), ("Zed Air: ZA (merged)", "ZA"), ("Zed Air: ZA (was ZAP)", "ZA"), ("Zed Air: ZA", None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, name string, code string")
    got = [r[0] for r in df.orderBy("i").select(C.airline_comments("name", "code")).collect()]
    assert got == ["", "(merged)", "(was P)", None]


def test_next_day_arrival(spark):
    rows = [(90, "09:30:00", "11:00:00"), (120, "23:00:00", "01:00:00"), (1440, "08:00:00", "09:00:00"),
            (None, "23:00:00", "01:00:00"), (60, "10:00:00", "10:00:00"), (60, "10:00:00", None),
            (45, "10:00:00", "09:45:00"), (60, "00:00:00", "01:00:00")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, e bigint, d string, a string")
    got = [r[0] for r in df.orderBy("i").select(C.next_day_arrival("e", "d", "a")).collect()]
    assert got == [0, 1, 1, 0, 1, 1, 1, 0]


def test_calendar_attributes(spark):
    days = [dt.date(1970, 1, 1), dt.date(2000, 2, 29), dt.date(2005, 1, 1), dt.date(2008, 12, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.orderBy("d").select(*calendar_attributes("d")).collect()]
    assert got == [(1970, 1, "Jan", 1, "Thu", 1, 1), (2000, 2, "Feb", 29, "Tue", 9, 60),
                   (2005, 1, "Jan", 1, "Sat", 53, 1), (2008, 12, "Dec", 29, "Mon", 1, 364)]
    keys = [r[0] for r in df.orderBy("d").select(C.format_date_key("d")).collect()]
    assert keys == ["1970-01-01", "2000-02-29", "2005-01-01", "2008-12-29"]


def test_single_value_rule(spark):
    groups = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "a"), (3, None), (4, None), (4, None)]
    df = spark.createDataFrame(groups, "g int, v string")
    got = {r.g: r.s for r in df.groupBy("g").agg(C.single_value("v").alias("s")).collect()}
    assert got == {1: "a", 2: "*", 3: "*", 4: None}
