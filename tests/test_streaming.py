"""Streaming jobs: a restart resumes where it stopped and a rerun adds nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
from contrail.schemas import MESSAGE
from contrail.streaming.landing import (
    replace_batch,
)


def page(zone, scheduled, n=1):
    data = [{"flight_date": "2026-01-30", "departure": {"timezone": zone, "scheduled": scheduled}}] * n
    return json.dumps({"pagination": {"count": n}, "data": data})


def write_messages(spark, folder, start, values):
    rows = [(start + i, 0, start + i, dt.datetime(2026, 1, 30, 2, 0, i), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def updates(spark, folder, start, pages_of):
    """Messages of made-up reports: (status, arrival delay) of flight 7 per message."""
    flight = lambda status, delay: {"flight_date": "2026-01-30", "flight_status": status,
                                    "flight": {"number": "7"}, "arrival": {"delay": delay}}
    write_messages(spark, folder, start, [json.dumps({"data": [flight(*r) for r in reports]}) for reports in pages_of])


def test_a_repeated_batch_replaces_what_it_wrote(spark, work):
    rows = spark.createDataFrame([(1, 5), (2, 5)], "day int, value int")
    for number in (0, 1, 1):
        replace_batch(rows, number, work + "/table", ["day"])
    assert spark.read.parquet(work + "/table").count() == 4
