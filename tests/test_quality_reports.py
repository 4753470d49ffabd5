"""Audits, variant reports and fact reports against their equivalent SQL."""

import pytest

from tarmac.operators import quality, reports
from tests.oracle import assert_same

CASES = [
    (quality.audit_primary_keys, quality.AUDIT_PRIMARY_KEYS_SQL),
    (quality.audit_foreign_keys, quality.AUDIT_FOREIGN_KEYS_SQL),
    (quality.audit_column_rules, quality.AUDIT_COLUMN_RULES_SQL),
    (quality.airport_code_duplicates, quality.AIRPORT_CODE_DUPLICATES_SQL),
    (quality.airport_name_variants, quality.AIRPORT_NAME_VARIANTS_SQL),
    (quality.airline_name_variants, quality.AIRLINE_NAME_VARIANTS_SQL),
    (quality.duplicate_transactions, quality.DUPLICATE_TRANSACTIONS_SQL),
    (quality.dedupe_flight_records, quality.DEDUPE_FLIGHT_RECORDS_SQL),
    (quality.clean_tailnum_documented, quality.CLEAN_TAILNUM_DOCUMENTED_SQL),
    (quality.normalize_flags_documented, quality.NORMALIZE_FLAGS_DOCUMENTED_SQL),
    (quality.dep_delay_flag_text, quality.DEP_DELAY_FLAG_TEXT_SQL),
    (quality.tailnum_rule_disagreement, quality.TAILNUM_RULE_DISAGREEMENT_SQL),
    (quality.flag_rule_disagreement, quality.FLAG_RULE_DISAGREEMENT_SQL),
    (quality.raw_flag_spellings, quality.RAW_FLAG_SPELLINGS_SQL),
    (quality.clock_value_anomalies, quality.CLOCK_VALUE_ANOMALIES_SQL),
    (reports.airport_peak_hour, reports.AIRPORT_PEAK_HOUR_SQL),
    (reports.cancellation_rate_by_origin, reports.CANCELLATION_RATE_BY_ORIGIN_SQL),
    (reports.diversion_rate_by_dest, reports.DIVERSION_RATE_BY_DEST_SQL),
    (reports.delay_by_distance_group, reports.DELAY_BY_DISTANCE_GROUP_SQL),
    (reports.delay_by_route, reports.DELAY_BY_ROUTE_SQL),
    (reports.next_day_arrivals_by_airline, reports.NEXT_DAY_ARRIVALS_BY_AIRLINE_SQL),
    (reports.elapsed_time_outliers, reports.ELAPSED_TIME_OUTLIERS_SQL),
    (reports.daily_hub_share, reports.DAILY_HUB_SHARE_SQL),
    (reports.ontime_by_airline_month, reports.ONTIME_BY_AIRLINE_MONTH_SQL),
    (reports.restated_ontime_by_airline_month, reports.RESTATED_ONTIME_BY_AIRLINE_MONTH_SQL),
    (reports.busiest_routes_top_k, reports.BUSIEST_ROUTES_TOP_K_SQL),
    (reports.taxi_times_by_airport, reports.TAXI_TIMES_BY_AIRPORT_SQL),
    (reports.airport_connectivity_degree, reports.AIRPORT_CONNECTIVITY_DEGREE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql)


def test_airport_code_duplicates_order(spark, odd_dir):
    rows = quality.airport_code_duplicates(spark, odd_dir).collect()
    keys = [(-r.QTY, r.AIRPORTCODE is None, r.AIRPORTCODE or "") for r in rows]
    assert keys == sorted(keys)
