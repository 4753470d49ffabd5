"""Turnaround, delay build-up and route trend analyses against equivalent SQL."""

import pytest

from tarmac.operators import performance
from tests.oracle import assert_same

CASES = [
    (performance.tail_turnaround_times, performance.TAIL_TURNAROUND_TIMES_SQL),
    (performance.airline_delay_buildup, performance.AIRLINE_DELAY_BUILDUP_SQL),
    (performance.route_ontime_trend, performance.ROUTE_ONTIME_TREND_SQL),
    (performance.airport_hourly_congestion, performance.AIRPORT_HOURLY_CONGESTION_SQL),
    (performance.airport_delay_shifts, performance.AIRPORT_DELAY_SHIFTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql)


def test_delays_that_never_change_have_no_shift(spark):
    flights = spark.sql("""select code as ORIGINAIRPORTCODE, date_add(date'2024-01-01', cast(d as int)) as FLIGHTDATE,
        cast(if(code = 'B' and d >= 40, 9, 3) as bigint) as DEPDELAY from range(70) t(d), values ('A'), ('B') c(code)""")
    found = {r["ORIGINAIRPORTCODE"]: r for r in performance.delay_shifts(flights).collect()}
    assert found["A"]["explained"] is None and found["A"]["days_before"] == 28 and found["A"]["level_after"] == 3
    assert found["B"]["explained"] == pytest.approx(1) and str(found["B"]["shift_date"]) == "2024-02-10"
    assert (found["B"]["level_before"], found["B"]["level_after"]) == pytest.approx((3, 9))
    assert performance.delay_shifts(flights.filter("FLIGHTDATE < '2024-02-25'")).count() == 0
