"""Physical plans: built-in expressions only, no needless shuffles, pruned and pushed-down scans."""

from pyspark.sql import functions as F

from tarmac.operators import maps, model, quality, reports, rollups, service
from tarmac.operators.joins import without_repeats
from tarmac.sources.tables import read_flight_records

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_use_no_python(spark, sf_small):
    jobs = [model.build_flight_fact, model.build_airport_dim, model.build_airline_dim, maps.dest_airport_map,
            rollups.measure_totals_by_airline_date, quality.audit_foreign_keys, reports.delay_by_route]
    for job in jobs:
        plan = _plan(job(spark, sf_small))
        assert not any(op in plan for op in PYTHON_OPERATORS), job.__name__


def test_fact_is_a_projection(spark, sf_small):
    spread_input = read_flight_records(spark, sf_small).repartition(4).cache()
    spread_input.count()
    plan = _plan(model.flight_fact(spread_input))
    above_input = plan.split("InMemoryTableScan")[0]
    assert "Exchange" not in above_input and "Project" in above_input
    spread_input.unpersist()


def test_view_joins_are_broadcast(spark, sf_small):
    raw = read_flight_records(spark, sf_small)
    view = model.view_from_staging(spark, raw)
    plan = _plan(view)
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_view_cleans_a_flight_before_the_joins_repeat_it(spark, sf_small):
    plan = _plan(model.view_from_staging(spark, read_flight_records(spark, sf_small)))
    assert plan.rindex("BroadcastHashJoin") < plan.index("Generate inline") < plan.index("flight_records.parquet")


def test_scans_read_only_needed_columns(spark, sf_small):
    df = reports.delay_by_route(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "TAILNUM" not in read and "AIRLINENAME" not in read and "DEPDELAY" in read


def test_filters_reach_the_scan(spark, sf_small):
    plan = reports.cancellation_rate_by_origin(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(ORIGINAIRPORTCODE)" in plan


def test_repeats_are_removed_with_nulls_equal(spark):
    # Rows one and two differ, but hash alike, as nulls add nothing to a hash.
    rows = [("a", None, 1), (None, "a", 1), ("b", None, None), ("b", None, None), (None, None, None), (None, None, None), ("c", "c", 2)]
    df = spark.createDataFrame(rows, "x string, y string, n int")
    assert sorted(map(tuple, without_repeats(df).collect()), key=str) == sorted(set(rows), key=str)


def _passes_single_rows_on(df) -> bool:
    """Whether rows without a copy are told apart by a join instead of being grouped with all others."""
    return "LeftAnti" in _plan(df)


def test_dedupe_groups_only_rows_with_copies(spark, sf_small):
    assert _passes_single_rows_on(quality.dedupe_flight_records(spark, sf_small))


def test_flights_aloft_groups_only_rows_with_copies(spark, sf_small):
    assert _passes_single_rows_on(service.peak_flights_aloft(spark, sf_small))


def test_connections_group_only_rows_with_copies(spark, sf_small):
    assert _passes_single_rows_on(service.missed_connections_by_airport(spark, sf_small))
