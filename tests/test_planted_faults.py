"""Faults planted in small made-up staging rows and how the schema, audits and refresh react."""

import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators import model, quality
from tarmac.plans import refresh
from tarmac.schemas import STAGING_DDL, STAGING_COLUMNS
from tarmac.sources import sinks

DAY = dt.date(2024, 1, 2)


def _row(**values):
    base = {c: None for c in STAGING_COLUMNS}
    base.update(TRANSACTIONID="1", FLIGHTDATE=DAY, AIRLINECODE="ZA", AIRLINENAME="Zed Air: ZA",
                ORIGINAIRPORTCODE="AAA", ORIGAIRPORTNAME="CityA: Alpha Field", ORIGINCITYNAME="CityA",
                DESTAIRPORTCODE="BBB", DESTAIRPORTNAME="CityB: Beta Field", DESTCITYNAME="CityB")
    base.update(values)
    return tuple(base[c] for c in STAGING_COLUMNS)


def _staging(spark, rows):
    return spark.createDataFrame(rows, STAGING_DDL)


def test_second_spelling_and_repeated_id(spark):
    # Made-up rows: id 1 delivered twice, destination BBB with two city spellings.
    raw = _staging(spark, [_row(), _row(DESTCITYNAME="CityB2"), _row(TRANSACTIONID="3", ORIGAIRPORTNAME="Other: Alpha Field")])
    dim = model.airport_dim(raw)
    assert dim.filter("AIRPORTCODE = 'BBB'").count() == 2
    assert dim.filter("AIRPORTCODE = 'AAA'").count() == 1
    origins = model.airports_by_role(raw, "origin").filter("AIRPORTCODE = 'AAA'").collect()
    assert len(origins) == 2 and origins[0] == origins[1]
    assert model.flight_fact(raw).filter("TRANSACTIONID = '1'").count() == 2
    tables = {"AIRPORT_DIM": dim, "AIRLINE_DIM": model.airline_dim(raw), "DATE_DIM": model.date_dim(spark),
              "FLIGHT_FACT": model.flight_fact(raw)}
    repeated = {(r.table_name, r.key_value): r.qty for r in quality.audit_primary_keys_of(tables).collect()}
    assert repeated == {("AIRPORT_DIM", "BBB"): 2, ("FLIGHT_FACT", "1"): 2}
    view = model.flight_view(tables["FLIGHT_FACT"], tables["DATE_DIM"], tables["AIRLINE_DIM"], dim)
    assert view.count() == 6


def test_short_calendar_and_missing_dimension_rows(spark):
    raw = _staging(spark, [_row(), _row(TRANSACTIONID="2", FLIGHTDATE=dt.date(2000, 6, 1))])
    dates = model.date_dim(spark, end="2000-12-31")
    airlines = model.airline_dim(raw).filter(F.lit(False))
    view = model.flight_view(model.flight_fact(raw), dates, airlines, model.airport_dim(raw))
    got = {r.TRANSACTIONID: (r.FLIGHTDATE_DATE, r.AIRLINENAME) for r in view.collect()}
    assert got == {"1": (None, None), "2": (dt.date(2000, 6, 1), None)}
    tables = {"AIRPORT_DIM": model.airport_dim(raw), "AIRLINE_DIM": airlines, "DATE_DIM": dates,
              "FLIGHT_FACT": model.flight_fact(raw)}
    missing = {(r.column_name, r.key_value): r.qty for r in quality.audit_foreign_keys_of(tables).collect()}
    assert missing == {("FLIGHTDATE", "2024-01-02"): 1, ("AIRLINECODE", "ZA"): 2}


def test_rule_violations_refuse_writes(spark, scratch_dir):
    # Made-up rows: a null airline code and a 251-character tail number.
    raw = _staging(spark, [_row(), _row(TRANSACTIONID="2", AIRLINECODE=None), _row(TRANSACTIONID="3", TAILNUM="N" * 251)])
    airports, airlines, dates, fact = model.star_schema(spark, raw)
    rules = {(r.table_name, r.column_name, r.rule_name): r.qty for r in quality.audit_column_rules_of(
        {"AIRPORT_DIM": airports, "AIRLINE_DIM": airlines, "DATE_DIM": dates, "FLIGHT_FACT": fact}).collect()}
    assert rules[("AIRLINE_DIM", "AIRLINECODE", "not_null")] == 1
    assert rules[("FLIGHT_FACT", "AIRLINECODE", "not_null")] == 1
    assert rules[("FLIGHT_FACT", "TAILNUM", "max_length")] == 1
    assert rules[("FLIGHT_FACT", "TRANSACTIONID", "not_null")] == 0
    status, view = refresh.refresh_schema(spark, raw, scratch_dir)
    written = {name: ok for name, _, ok in status}
    assert written == {"AIRPORT_DIM": True, "AIRLINE_DIM": False, "DATE_DIM": True, "FLIGHT_FACT": False,
                       "VW_FLIGHTS": False}
    assert view is None
    assert sinks.read_table(spark, scratch_dir, "FLIGHT_FACT") is None
