"""Approximate and sampled queries against exact brute-force answers and their error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from compare import duck
from contrail.plans import dashboard, training

FINITE = "regexp_full_match(arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(arr_delay AS DOUBLE))"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    import os

    from conftest import data_dir

    return os.path.join(data_dir(), request.param)


def test_percentiles_within_rank_error(spark, root):
    exact = {}
    for airport, delay in duck(root).execute(
        f"SELECT dept_airport_iata, TRY_CAST(arr_delay AS DOUBLE) FROM loaded_flights "
        f"WHERE {FINITE} AND dept_airport_iata IS NOT NULL AND dept_airport_iata <> 'None'"
    ).fetchall():
        exact.setdefault(airport, []).append(delay)
    got = {r.dep_airport: r for r in dashboard.delay_percentiles_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for airport, values in exact.items():
        values.sort()
        n = len(values)
        row = got[airport]
        assert row.flights == n
        for p, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n + 1


def test_distinct_aircraft_within_relative_error(spark, root):
    exact = {
        (a, d): (n, k)
        for a, d, n, k in duck(root).execute(
            "SELECT airline.iata, TRY_CAST(flight_date AS DATE), count(*), count(DISTINCT aircraft.registration) "
            "FROM flight_records WHERE aircraft.registration IS NOT NULL AND airline.iata IS NOT NULL "
            "AND regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(flight_date AS DATE) IS NOT NULL "
            "GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r.airline_iata, r.flight_date): (r.records, r.aircraft) for r in dashboard.distinct_aircraft_approx(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k][1] - exact[k][1]) / exact[k][1] for k in exact]
    assert all(got[k][0] == exact[k][0] for k in exact)
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _labelled(root):
    return duck(root).execute(f"SELECT count(*) FROM loaded_flights WHERE {FINITE}").fetchone()[0]


def test_training_sample_is_a_sub_multiset_of_the_right_size(spark, root, work):
    n = _labelled(root)
    sample = training.feature_extraction(spark, root, work_dir=work).collect()
    bound = 4 * math.sqrt(0.015 * 0.985 * n)
    assert abs(len(sample) - 0.015 * n) <= bound
    labelled = Counter(
        tuple(r) for r in duck(root).execute(
            "SELECT flight_date, airline_name, dept_airport_iata, arr_airport_iata, dept_timezone, arr_timezone, "
            "dept_scheduled, dept_estimated, arr_scheduled, dept_airport_delay, arr_delay, month, day "
            f"FROM loaded_flights WHERE {FINITE}"
        ).fetchall()
    )
    drawn = Counter(tuple(r) for r in sample)
    assert all(labelled[k] >= c for k, c in drawn.items())
    again = Counter(tuple(r) for r in training.feature_extraction(spark, root, work_dir=f"{work}/again").collect())
    assert again == drawn


def test_split_keeps_every_row_once(spark, root):
    n = _labelled(root)
    rows = training.train_test_split(spark, root).collect()
    assert len(rows) == n
    train = sum(r.split == "train" for r in rows)
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n)
    cleaned = Counter(tuple(r) for r in training.downsample_large(spark, root).collect())
    assert Counter(tuple(r)[:-1] for r in rows) == cleaned
    assert sum(cleaned.values()) == n


def test_merged_summaries_within_their_bounds(spark, root, work):
    """Against the refreshed gold table: exact counts, delays near their rank, aircraft within a tenth or one."""
    from contrail.plans import ingest, reports

    exact = {}
    for r in ingest.gold_table_refresh(spark, root, f"{work}/gold").collect():
        if r.flight_date and r.dept_airport_iata:
            n, delays, aircraft = exact.setdefault((r.flight_date.replace(day=1), r.dept_airport_iata), ([], [], set()))
            n.append(1), delays.append(r.arr_delay), aircraft.add(r.aircraft_reg)
    got = {(r.month_start, r.dep_airport): r for r in reports.daily_summaries_merged(spark, root, work).collect()}
    assert set(got) == set(exact)
    for key, (n, delays, aircraft) in exact.items():
        row, delays, aircraft = got[key], sorted(d for d in delays if d is not None), len(aircraft - {None})
        assert (row.flights, row.labelled) == (len(n), len(delays))
        assert abs(row.aircraft - aircraft) <= max(1, 0.1 * aircraft)
        for p, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [k + 1 for k, d in enumerate(delays) if d == v]
            assert (not delays and v is None) or min(abs(k - math.ceil(p * len(delays))) for k in ranks) <= 0.02 * len(delays) + 1
