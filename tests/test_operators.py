"""DataFrame steps on rows built here: edge cases, round trips and properties."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from contrail.operators import dashboard, flatten, pages, reports
from contrail.schemas import FLIGHT_RECORD, MESSAGE


def messages(spark, values):
    rows = [(i, 0, i, dt.datetime(2026, 1, 22, 2, 0, i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def flight(date="2026-01-21", zone="Asia/Tokyo", scheduled="2026-01-21T10:00:00+00:00", delay=5, **extra):
    record = {
        "flight_date": date,
        "flight_status": "landed",
        "departure": {"airport": "Test Field", "timezone": zone, "iata": "TST", "scheduled": scheduled, "delay": delay},
        "arrival": {"iata": "ARR", "delay": 3, "scheduled": "2026-01-21T12:00:00+00:00"},
        "airline": {"name": "Air Test", "iata": "AT"},
        "flight": {"number": "1", "iata": "AT1", "codeshared": None},
        "aircraft": None,
    }
    record.update(extra)
    return record


def test_history_records_skip_bad_pages(spark):
    good = json.dumps({"pagination": {"limit": 2, "offset": 0, "count": 2, "total": 2}, "data": [flight(), flight(date=None)]})
    # Made up for the test: an envelope cut off mid-way and other broken pages.
    values = [good, '{"data": []}', '{"error": {}}', "[]", good[:50], '{"data": {"a": 1}}', good]
    out = pages.history_records(messages(spark, values)).collect()
    assert sorted((r.msg_id, r.data_pos, r.flight_date) for r in out) == [
        (0, 0, "2026-01-21"), (0, 1, None), (6, 0, "2026-01-21"), (6, 1, None)
    ]
    parsed = json.loads(out[0].record)
    assert parsed["departure"]["delay"] == 5


def test_schedule_records_skip_non_arrays(spark):
    # Made up for the test, including a cut-off array.
    values = ['[{"arrival": {"iataCode": "CBK"}}, {"arrival": null}]', "[]", '{"a": 1}', "[{", '[{"x": 1}]']
    out = pages.schedule_records(messages(spark, values)).collect()
    assert sorted((r.msg_id, r.record_pos, r.arr_iata) for r in out) == [(0, 0, "CBK"), (0, 1, None), (4, 0, None)]


def test_page_audit(spark):
    # Made up for the test, including cut-off text.
    values = ['{"pagination": {"offset": 5, "count": 2, "total": 9}, "data": [{}, {}]}', '{"data": []}', "cut {", '{"error": {}}']
    got = {r.msg_id: (r.page_offset, r.page_count, r.page_total, r.records, r.valid) for r in pages.page_audit(messages(spark, values)).collect()}
    assert got == {0: (5, 2, 9, 2, True), 1: (None, None, None, 0, True), 2: (None,) * 4 + (False,), 3: (None,) * 4 + (False,)}


def test_daily_cap_takes_the_overshooting_page(spark):
    page = lambda n: json.dumps({"pagination": {"count": n}, "data": []})
    df = messages(spark, [page(1000), page(1000), page(1000), "bad"])
    got = {r.msg_id: (r.ingested, r.taken) for r in pages.daily_page_cap(df, cap=1500).collect()}
    assert got == {0: (1000, True), 1: (2000, True), 2: (3000, False), 3: (3000, False)}


def test_page_copies_keep_the_first(spark):
    # Made up for the test: repeated texts and one that is not JSON.
    df = messages(spark, ["a", "b", "a", "a", "not json {"])
    got = {r.msg_id: r.copies for r in pages.page_copies(df).collect()}
    assert got == {0: 3, 1: 1, 4: 1}


def records_df(spark, rows):
    """Bronze rows from JSON records, parsed with the declared record schema."""
    data = [(json.dumps(r), file, pos) for r, file, pos in rows]
    raw = spark.createDataFrame(data, "record string, landed_file string, file_pos int")
    parsed = raw.select(F.from_json("record", FLIGHT_RECORD).alias("r"), "landed_file", "file_pos")
    return parsed.select(*[F.col(f"r.{f.name}").alias(f.name) for f in FLIGHT_RECORD.fields], "landed_file", "file_pos")


def test_history_pages_round_trip(spark):
    rows = []
    for i in range(7):
        rows.append((flight(date="2026-01-02" if i % 3 else None, delay=str(i)), f"f{i % 2}", i))
    df = records_df(spark, rows).repartition(3)
    built = pages.history_pages(df, limit=2).collect()
    by_date = {}
    for r in built:
        doc = json.loads(r.value)
        assert doc["pagination"]["offset"] == r.page_offset and doc["pagination"]["limit"] == 2
        by_date.setdefault(r.flight_date, []).append((r.page_offset, doc))
    for date, items in by_date.items():
        items.sort(key=lambda t: t[0])
        expected = sorted(
            [(file, pos, rec) for rec, file, pos in rows if rec["flight_date"] == date], key=lambda t: (t[0], t[1])
        )
        flat = [rec for _, doc in items for rec in doc["data"]]
        assert [d["departure"]["delay"] for d in flat] == [str(e[2]["departure"]["delay"]) for e in expected]
        assert all(doc["pagination"]["total"] == len(expected) for _, doc in items)
        assert [doc["pagination"]["count"] for _, doc in items] == [min(2, len(expected) - 2 * k) for k in range(len(items))]


def test_flatten_null_objects_and_extra_members(spark):
    rec = flight(departure=None, aircraft={"registration": "N1", "iata": None, "icao": None, "icao24": "x"})
    out = flatten.flatten_flights(records_df(spark, [(rec, "f", 0)])).first()
    assert out.dept_airport is None and out.dept_timezone is None
    assert out.aircraft_reg == "N1" and out.arr_airport_iata == "ARR"
    assert len(out) == 38


def test_codeshare_json(spark):
    cs = {"airline_name": "Ærø Air", "airline_iata": "XX", "airline_icao": None, "flight_number": "9",
          "flight_iata": "XX9", "flight_icao": "XXX9"}
    rows = [(flight(flight={"number": "1", "iata": "A", "icao": "B", "codeshared": cs}), "f", 0),
            (flight(flight=None), "f", 1)]
    got = {r.file_pos: r.codeshared for r in flatten.codeshare_json(records_df(spark, rows)).collect()}
    assert json.loads(got[0]) == {k: v for k, v in cs.items() if v is not None}
    assert got[1] is None


def test_quarantine_reasons(spark):
    rows = [(flight(date=None), "f", 0), (flight(date="2025-02-30"), "f", 1), (flight(date="2025-02-28"), "f", 2),
            (flight(date="None"), "f", 3)]
    got = {r.file_pos: r.reason for r in flatten.quarantined(records_df(spark, rows)).collect()}
    assert got == {0: "missing_flight_date", 1: "invalid_flight_date", 3: "invalid_flight_date"}


def test_typed_partition_keys_cross_the_year(spark):
    rows = [(flight(date="2025-12-31"), "f", 0), (flight(date="2026-01-01"), "f", 1)]
    got = sorted((r.year, r.month, r.day) for r in flatten.typed_from_records(records_df(spark, rows)).collect())
    assert got == [(2025, 12, 31), (2026, 1, 1)]


def test_recent_departures_boundaries(spark):
    base = dict(flight_date="2026-01-19", dept_timezone="America/New_York")
    rows = [
        dict(base, dept_scheduled="2026-01-19T00:00:00+00:00"),
        dict(base, dept_scheduled="2026-01-18T23:59:59+00:00"),
        dict(base, dept_scheduled="2026-03-01T00:00:00+00:00"),
        dict(base, dept_scheduled="None"),
        dict(base, dept_timezone="UTC", dept_scheduled="2026-01-19T05:00:00+00:00"),
    ]
    df = spark.createDataFrame(rows, "flight_date string, dept_timezone string, dept_scheduled string")
    got = [r.dept_scheduled for r in dashboard.recent_departures(df, "2026-01-20T00:00:00+00:00").collect()]
    assert sorted(got) == ["2026-01-19T00:00:00+00:00", "2026-03-01T00:00:00+00:00"]


def test_busiest_cities_tie_break(spark):
    rows = [("b", 2), ("a", 2), ("c", 3), ("d", 1)]
    df = spark.createDataFrame(rows, "city string, flight_count bigint")
    assert [r.city for r in dashboard.busiest_cities(df, 3).collect()] == ["c", "a", "b"]


def test_error_metrics_constant_label(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "label double, prediction double")
    r = reports.error_metrics(df, "label", "prediction").first()
    assert r.n == 2 and r.r2 is None and abs(r.rmse - (5.0 ** 0.5)) < 1e-9 and r.mae == 2.0
    empty = reports.error_metrics(df.where("false"), "label", "prediction").first()
    assert empty.n == 0 and empty.rmse is None and empty.r2 is None


def test_distinct_dates_flag_the_earliest(spark):
    rows = [(flight(date=d), "f", i) for i, d in enumerate(["2026-01-02", "2026-01-01", "2026-01-01", None, "bad"])]
    got = {r.flight_date: (r.records, r.is_earliest) for r in reports.distinct_flight_dates(records_df(spark, rows)).collect()}
    assert got == {dt.date(2026, 1, 1): (2, True), dt.date(2026, 1, 2): (1, False)}


def test_union_keeps_both_copies(spark):
    from contrail.schemas import FLAT_COLUMNS

    rec = flight()
    new = flatten.typed_from_records(records_df(spark, [(rec, "f", 0)]))
    text = flatten.flatten_flights(records_df(spark, [(rec, "f", 0)])).select(*FLAT_COLUMNS)
    old = flatten.typed_from_gold_text(text.withColumn("dept_airport_delay", F.lit("5.0")))
    both = old.unionByName(new)
    assert both.count() == 2 and both.distinct().count() == 1


def test_nested_object_in_a_text_leaf_becomes_json_text(spark):
    rec = flight()
    rec["departure"]["gate"] = {"a": 1}
    value = json.dumps({"data": [rec]})
    nested = pages.nested_records(pages.history_records(messages(spark, [value])), keep=["msg_id"])
    row = flatten.flatten_flights(nested, keys=["msg_id"]).first()
    assert row.dept_airport_gate == '{"a":1}' and row.dept_airport_delay == "5"


def test_schedule_features_with_null_objects(spark):
    from contrail.operators.features import schedule_features

    values = ['[{"departure": null, "arrival": {"iataCode": "CBK", "scheduledTime": "25:40"}, "airline": null, "extra": 1},'
              ' {"departure": {"iataCode": "JFK", "scheduledTime": "0730"}, "airline": {"name": "Air X"}}]']
    rows = schedule_features(pages.schedule_records(messages(spark, values)), "2026-02-01").collect()
    got = {r.record_pos: (r.airline, r.dep_airport, r.arr_airport, r.dep_hour, r.arr_hour, r.month, r.day, r.target_date) for r in rows}
    assert got == {
        0: (None, None, "CBK", None, 25, 2, 9, dt.date(2026, 2, 9)),
        1: ("Air X", "JFK", None, 730, None, 2, 9, dt.date(2026, 2, 9)),
    }


def test_running_total_over_small_chunks_equals_one_window(spark):
    from pyspark.sql import Window

    rows = spark.range(2000).select(
        (F.col("id") % 3).alias("g"), F.col("id").alias("o"), (F.col("id") % 7).alias("v")
    ).withColumn("c", F.floor(F.col("o") / 37))
    chunked = {r.o: r.t for r in pages.running_total(rows, "g", "c", ["o"], "v", "t").collect()}
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = {r.o: r.t for r in rows.withColumn("t", F.sum("v").over(w)).collect()}
    assert chunked == plain and len(plain) == 2000


def test_paginate_a_hot_group_keeps_order_and_every_row(spark):
    n = 3000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hub")).otherwise((F.col("id") % 17).cast("string")).alias("g"),
        (F.col("id") % 53).alias("chunk"),
        F.col("id").alias("o"),
    ).repartition(7)
    paged = pages.paginate(rows, "g", "chunk", "o", F.col("o"), 64).collect()
    by_group = {}
    for r in paged:
        by_group.setdefault(r.g, []).append((r.page_offset, r.items, r.total))
    expected = {}
    for i in range(n):
        g = "hub" if i % 3 == 0 else str(i % 17)
        expected.setdefault(g, []).append((i % 53, i))
    assert set(by_group) == set(expected)
    for g, items in by_group.items():
        items.sort()
        order = [o for _, o in sorted(expected[g])]
        assert [p for p, _, _ in items] == list(range(0, len(order), 64))
        assert [o for _, page, _ in items for o in page] == order
        assert all(t == len(order) for _, _, t in items)


def test_forecast_errors_count_only_known_delays(spark):
    day, later = dt.date(2026, 1, 29), dt.date(2026, 1, 30)
    forecasts = spark.createDataFrame(
        [(day, "1", 10.0), (day, "2", 0.0), (day, "3", 5.0), (later, "1", 7.0)],
        "target_date date, flight_number string, score double",
    )
    outcomes = spark.createDataFrame(
        [(day, "1", 6.0), (day, "2", 2.0), (day, "3", None), (day, "4", 1.0)],
        "flight_date date, flight_number string, arr_delay double",
    )
    got = {r.target_date: tuple(r)[1:] for r in reports.forecast_errors(forecasts, outcomes).collect()}
    assert got == {day: (3, 2, 4.0, 1.0, 3.0, 10.0**0.5), later: (1, 0, None, None, None, None)}
