"""The gold table and dated prediction output: appends, refreshes, reruns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.operators.flatten import with_partition_keys
from contrail.schemas import FLAT_COLUMNS, TYPED_FLIGHT, typed_type
from contrail.sources.gold import GoldTable


def typed_rows(spark, dates, status="landed"):
    schema = TYPED_FLIGHT
    rows = []
    for d in dates:
        values = {c: None for c in FLAT_COLUMNS}
        values["flight_date"] = d
        values["flight_status"] = status
        rows.append(values)
    df = spark.createDataFrame(
        [tuple(r[c] for c in FLAT_COLUMNS) for r in rows],
        ", ".join(f"{c} {typed_type(c).simpleString()}" for c in FLAT_COLUMNS),
    )
    return with_partition_keys(df).select(*schema.fieldNames())


def test_append_after_mark_crosses_the_year(spark, work):
    gold = GoldTable(spark, f"{work}/gold", name="gold_year")
    gold.create_if_absent(typed_rows(spark, [dt.date(2025, 12, 30), dt.date(2025, 12, 31)]))
    silver = typed_rows(spark, [dt.date(2025, 12, 31), dt.date(2026, 1, 1), dt.date(2026, 1, 2)])
    assert gold.append_after_mark(silver) == 2
    dates = sorted(r.flight_date for r in gold.read().collect())
    assert dates == [dt.date(2025, 12, 30), dt.date(2025, 12, 31), dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    assert gold.append_after_mark(silver) == 0
    assert gold.read().count() == 4


def test_empty_gold_takes_all_of_silver(spark, work):
    gold = GoldTable(spark, f"{work}/gold", name="gold_empty")
    assert gold.mark() is None
    assert gold.append_after_mark(typed_rows(spark, [dt.date(2026, 1, 1), dt.date(2026, 1, 2)])) == 2
    assert gold.read().count() == 2


def test_create_if_absent_leaves_an_existing_table(spark, work):
    gold = GoldTable(spark, f"{work}/gold", name="gold_once")
    assert gold.create_if_absent(typed_rows(spark, [dt.date(2026, 1, 1)]))
    assert not gold.create_if_absent(typed_rows(spark, [dt.date(2026, 1, 2)] * 5))
    assert gold.read().count() == 1


def test_refresh_replaces_only_touched_dates(spark, work):
    gold = GoldTable(spark, f"{work}/gold", name="gold_refresh")
    gold.create_if_absent(typed_rows(spark, [dt.date(2026, 1, 1)] * 3 + [dt.date(2026, 1, 2)] * 2))
    late = typed_rows(spark, [dt.date(2026, 1, 1)], status="late")
    gold.append_after_mark(late)
    assert gold.read().where(F.col("flight_status") == "late").count() == 0
    gold.refresh(late)
    gold.refresh(late)
    got = sorted((r.flight_date, r.flight_status) for r in gold.read().collect())
    assert got == [(dt.date(2026, 1, 1), "late"), (dt.date(2026, 1, 2), "landed"), (dt.date(2026, 1, 2), "landed")]


def test_describe_and_sql(spark, work):
    gold = GoldTable(spark, f"{work}/gold", name="gold_described")
    gold.create_if_absent(typed_rows(spark, [dt.date(2026, 1, 1)]))
    rows = gold.describe().collect()
    assert [r.col_name for r in rows] == TYPED_FLIGHT.fieldNames()
    assert {r.col_name for r in rows if r.is_partition} == {"year", "month", "day"}
    assert {r.data_type for r in rows} == {"date", "string", "double", "timestamp", "int"}
    assert gold.sql("SELECT count(*) AS n FROM gold_described WHERE year = 2026").first().n == 1


def test_dashboard_over_typed_gold_pushes_the_time_bound(spark, sf001, work):
    from contrail.plans import dashboard
    from contrail.plans.ingest import _gold_from_loaded

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    _gold_from_loaded(spark, sf001, work)
    typed = dashboard.busiest_departure_cities_in_gold(spark, f"{work}/gold")
    text = dashboard.busiest_departure_cities(spark, sf001)
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, text.collect()))
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(dept_scheduled" in plan and "TakeOrderedAndProject" in plan
