"""Aircraft rotations against equivalent SQL; approximate jobs against exact counts."""

import math
import os

import duckdb
import pytest

from tarmac.operators import approx, tails
from tests.oracle import assert_same

CASES = [
    (tails.tail_daily_utilization, tails.TAIL_DAILY_UTILIZATION_SQL),
    (tails.tail_rotation_continuity, tails.TAIL_ROTATION_CONTINUITY_SQL),
    (tails.tail_delay_propagation, tails.TAIL_DELAY_PROPAGATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf_small", "odd_dir"])
def test_tails_match_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql)


def _records(folder):
    return f"read_parquet('{os.path.join(folder, 'flight_records.parquet')}')"


def test_quantiles_within_rank_error(spark, odd_dir):
    rows = approx.approx_delay_quantiles_by_airline(spark, odd_dir).collect()
    assert rows
    for r in rows:
        cond = "AIRLINECODE IS NULL" if r.AIRLINECODE is None else f"AIRLINECODE = '{r.AIRLINECODE}'"
        delays = [x[0] for x in duckdb.sql(
            f"SELECT DEPDELAY FROM {_records(odd_dir)} WHERE DEPDELAY IS NOT NULL AND {cond}").fetchall()]
        assert r.n == len(delays)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(d <= v for d in delays) >= (q - 0.01) * r.n
            assert sum(d >= v for d in delays) >= (1 - q - 0.01) * r.n


def test_distinct_tails_within_five_percent(spark, odd_dir):
    exact = dict(duckdb.sql(
        f"""SELECT AIRLINECODE, count(DISTINCT t) FROM (
              SELECT AIRLINECODE, CASE WHEN NOT starts_with(TAILNUM, 'UNKNOW') THEN trim(TAILNUM, '@ -') END AS t
              FROM {_records(odd_dir)}) WHERE t IS NOT NULL AND t <> '' GROUP BY 1""").fetchall())
    got = approx.approx_distinct_tails_by_airline(spark, odd_dir).collect()
    assert {r.AIRLINECODE for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_tails - exact[r.AIRLINECODE]) <= 0.05 * exact[r.AIRLINECODE]


def test_top_routes_bounds(spark, odd_dir):
    counts = dict(((o, d), n) for o, d, n in duckdb.sql(
        f"""SELECT ORIGINAIRPORTCODE, DESTAIRPORTCODE, count(*) FROM {_records(odd_dir)}
            WHERE ORIGINAIRPORTCODE IS NOT NULL AND DESTAIRPORTCODE IS NOT NULL GROUP BY 1, 2""").fetchall())
    total = sum(counts.values())
    got = {(r.ORIGINAIRPORTCODE, r.DESTAIRPORTCODE): r.est_flights
           for r in approx.approx_top_routes(spark, odd_dir).collect()}
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * total


def test_sample_is_stratified_sub_multiset(spark, odd_dir):
    from tarmac.sources.tables import read_flight_records
    raw = read_flight_records(spark, odd_dir)
    first = approx.sample_flights_by_airline(spark, odd_dir)
    again = approx.sample_flights_by_airline(spark, odd_dir)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert first.exceptAll(raw).count() == 0
    n_by = {r[0]: r[1] for r in raw.groupBy("AIRLINECODE").count().collect()}
    k_by = {r[0]: r[1] for r in first.groupBy("AIRLINECODE").count().collect()}
    for code, n in n_by.items():
        k = k_by.get(code, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
