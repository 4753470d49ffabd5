"""View aggregates and map sheets against equivalent SQL that materialises the view."""

import pytest

from tarmac.operators import maps, rollups
from tests.oracle import assert_same

CASES = [
    (rollups.flights_per_airport, rollups.FLIGHTS_PER_AIRPORT_SQL),
    (rollups.measure_totals_by_airline_date, rollups.MEASURE_TOTALS_BY_AIRLINE_DATE_SQL),
    (rollups.flights_by_hour, rollups.FLIGHTS_BY_HOUR_SQL),
    (rollups.flights_by_year, rollups.FLIGHTS_BY_YEAR_SQL),
    (rollups.flights_by_week, rollups.FLIGHTS_BY_WEEK_SQL),
    (rollups.profile_view_columns, rollups.PROFILE_VIEW_COLUMNS_SQL),
    (maps.dest_airport_map, maps.DEST_AIRPORT_MAP_SQL),
    (maps.origin_airport_map, maps.ORIGIN_AIRPORT_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf_small", "odd_dir"])
def test_rollup_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql)


def test_approx_profile_within_tolerance(spark, odd_dir):
    exact = {r.COLUMN_NAME: r for r in rollups.profile_view_columns(spark, odd_dir).collect()}
    approx = rollups.profile_view_columns_approx(spark, odd_dir).collect()
    assert len(approx) == 33
    for r in approx:
        e = exact[r.COLUMN_NAME]
        assert r.HAS_NULL == e.HAS_NULL
        assert abs(r.APPROX_DISTINCT - e.DISTINCT_COUNT) <= 0.05 * e.DISTINCT_COUNT + 1e-9
