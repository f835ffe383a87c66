"""End-to-end jobs on the smallest data folder: their laws and their saved outputs."""

from __future__ import annotations

import math
import threading

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from contrail.plans import ingest, reports, training
from contrail.schemas import TYPED_FLIGHT


def test_silver_rerun_adds_no_rows(spark, sf0001, work):
    from contrail.plans import ingest

    first = ingest.silver_flatten_history(spark, sf0001, work_dir=work).count()
    second = ingest.silver_flatten_history(spark, sf0001, work_dir=work).count()
    assert first == second > 0
    assert ingest.quarantine_bad_records(spark, sf0001, work_dir=work).count() >= 0


def test_daily_history_load_rerun_appends_nothing(spark, sf0001, work):
    from contrail.plans import ingest

    appended = ingest.daily_history_load(spark, sf0001, work_dir=work)
    n = appended.count()
    assert n > 0
    gold_rows = spark.read.parquet(f"{work}/gold").count()
    assert ingest.daily_history_load(spark, sf0001, work_dir=work).count() == 0
    assert spark.read.parquet(f"{work}/gold").count() == gold_rows


def test_gold_sql_and_preview(spark, sf0001):
    from contrail.plans import dashboard, ingest

    assert ingest.gold_adhoc_sql(spark, sf0001, "SELECT count(*) n FROM gold").first().n > 0
    assert dashboard.gold_preview(spark, sf0001).count() == 10


def test_gold_columns_come_from_the_loaded_flights(spark, sf0001, work):
    from contrail.plans import ingest

    assert [r.col_name for r in ingest.gold_describe(spark, sf0001).collect()] == TYPED_FLIGHT.fieldNames()
    with pytest.raises(AnalysisException):
        ingest.gold_describe(spark, work)


def test_route_delays_know_nothing_later(spark):
    """Each flight's inputs equal a plain loop over flights at least nine days earlier."""
    import datetime as dt
    import random

    from contrail.operators import features

    draw, first = random.Random(1), dt.date(2026, 1, 1)
    flights = [(draw.choice(["A", "B", "None"]), "C", str(first + dt.timedelta(draw.randrange(40))), float(draw.randrange(90))) for _ in range(400)]
    rows = spark.createDataFrame([(k, *f) for k, f in enumerate(flights)], "id int, dep_airport string, arr_airport string, flight_date string, arr_delay double")
    typed = rows.selectExpr("nullif(dep_airport, 'None') AS dept_airport_iata", "arr_airport AS arr_airport_iata", "date(flight_date) AS flight_date", "arr_delay")
    got = {r.id: (r.lag_mean_delay, r.rolling_mean_delay) for r in features.with_route_delays(rows, typed).collect()}
    mean = lambda delays: sum(delays) / len(delays) if delays else None
    for k, (dep, _, day, _) in enumerate(flights):
        age = [((dt.date.fromisoformat(day) - dt.date.fromisoformat(d)).days, delay) for other, _, d, delay in flights if other == dep != "None"]
        last = min((days for days, _ in age if days >= 9), default=None)
        want = mean([x for days, x in age if days == last]), mean([x for days, x in age if 9 <= days <= 15])
        assert got[k] == pytest.approx(want)


def test_sample_moves_only_what_it_may_keep(spark, sf0001):
    """The label filter and the draw come before the exchange that numbers equal rows."""
    plan = training.labelled_sample(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") == 1
    below = plan[plan.index("Window") :]
    assert "least(" in below and "arr_delay" in below[below.index("Filter") :].split("\n")[0]


def test_silver_does_not_hold_whole_records_in_memory(spark, sf0001, work, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda *_: pytest.fail("records were cached"))
    records = spark.read.parquet(f"{sf0001}/flight_records.parquet").count()
    silver = ingest.silver_flatten_history(spark, sf0001, f"{work}/silver").count()
    assert silver + ingest.quarantine_bad_records(spark, sf0001, f"{work}/aside").count() == records


def test_compared_models_are_fitted_at_the_same_time(spark, sf0001, work, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def fit(*_):
        both.wait()
        raise InterruptedError("both have started")

    monkeypatch.setattr(training.model, "fit_delay_model", fit)
    with pytest.raises(InterruptedError):
        training.route_aware_retrain(spark, sf0001, work_dir=work)


def test_published_text_is_small_and_whole(spark, sf0001, work):
    pages = [r.value for r in reports.publish_history_pages(spark, sf0001, work_dir=work).collect()]
    text = f"{work}/history_topic_text"
    assert sorted(r.value for r in spark.read.text(text).collect()) == sorted(pages)
    stored = spark.read.format("binaryFile").load(text).agg(F.sum("length")).first()[0]
    assert stored < sum(map(len, pages)) / 4
