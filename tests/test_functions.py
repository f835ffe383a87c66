"""Column builders on small rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions.clock import clock_text_hour, utc_clock, utc_hour
from contrail.functions.text import finite_double, flight_date_of, instant_of, missing_as_null
from contrail.functions.zones import INVALID_ZONE_TEXT, with_local_time, zone_city


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_clock_text_hour(spark):
    texts = ["07:30", "7:05", "7", "", "ab:cd", "25:00", "0730", None, "--:--", "25:40", "-3:00"]
    df = one_col(spark, texts).select("v", clock_text_hour("v").alias("h"))
    got = {r.v: r.h for r in df.collect()}
    assert got == {
        "07:30": 7, "7:05": 7, "7": None, "": None, "ab:cd": None, "25:00": 25,
        "0730": 730, None: None, "--:--": None, "25:40": 25, "-3:00": -3,
    }


def test_zone_city(spark):
    zones = ["America/Argentina/Buenos_Aires", "UTC", "Etc/GMT+5", None, "None", "Asia/Tokyo"]
    got = {r.v: r.c for r in one_col(spark, zones).select("v", zone_city("v").alias("c")).collect()}
    assert got == {
        "America/Argentina/Buenos_Aires": "Argentina", "UTC": None, "Etc/GMT+5": "GMT+5",
        None: None, "None": None, "Asia/Tokyo": "Tokyo",
    }


def test_finite_double(spark):
    texts = ["12", "12.0", "-5", "None", "nan", "", None, "Infinity", "12d", "0x1p3", "1e3", " 7"]
    got = {r.v: r.d for r in one_col(spark, texts).select("v", finite_double("v").alias("d")).collect()}
    assert got == {
        "12": 12.0, "12.0": 12.0, "-5": -5.0, "None": None, "nan": None, "": None, None: None,
        "Infinity": None, "12d": None, "0x1p3": None, "1e3": 1000.0, " 7": None,
    }


def test_flight_date_of_is_strict(spark):
    texts = ["2025-10-01", "2025-02-30", "2025-1-05", "2025-10-01 ", None, "None", "2024-02-29"]
    got = {r.v: r.d for r in one_col(spark, texts).select("v", flight_date_of("v").alias("d")).collect()}
    assert got == {
        "2025-10-01": dt.date(2025, 10, 1), "2025-02-30": None, "2025-1-05": None,
        "2025-10-01 ": None, None: None, "None": None, "2024-02-29": dt.date(2024, 2, 29),
    }


def test_instant_hours_and_clock_on_the_utc_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["2025-10-11T23:30:00+02:00", "None", None]).select(
            "v", utc_hour(instant_of("v")).alias("h"), utc_clock(instant_of("v")).alias("c")
        )
        got = {r.v: (r.h, r.c) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {"2025-10-11T23:30:00+02:00": (21, "21:30"), "None": (None, None), None: (None, None)}


def test_missing_markers(spark):
    got = [r.m for r in one_col(spark, ["None", "nan", "", "x", None, "NaN"]).select(missing_as_null("v").alias("m")).collect()]
    assert got == [None, None, None, "x", None, "NaN"]


def test_local_time_marks_bad_zones(spark):
    df = one_col(spark, ["Asia/Tokyo", "Bad/Zone", None, "UTC", "Etc/GMT+5", "asia/tokyo"])
    out = with_local_time(df, "v", "2024-01-01T00:00:00+00:00", "hh:mm a", "t", INVALID_ZONE_TEXT)
    got = {r.v: r.t for r in out.collect()}
    assert got == {
        "Asia/Tokyo": "09:00 AM", "Bad/Zone": INVALID_ZONE_TEXT, None: INVALID_ZONE_TEXT,
        "UTC": "12:00 AM", "Etc/GMT+5": "07:00 PM", "asia/tokyo": INVALID_ZONE_TEXT,
    }


def test_no_python_udf_in_flatten_plan(spark, sf001):
    from contrail.operators.flatten import typed_from_records
    from contrail.sources.catalog import read_table

    df = typed_from_records(read_table(spark, sf001, "flight_records"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_instant_literal_ignores_session_zone(spark):
    from contrail.functions.text import instant_literal

    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        v = spark.range(1).select(F.unix_seconds(instant_literal("2026-01-20T00:00:00+00:00")).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert v == int(dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc).timestamp())
