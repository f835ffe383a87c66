"""Models judged on months they could not know, on mean delays, and flights that gold gets again."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from contrail.operators.corrections import FLIGHT_NAME, newest_flights, reported_flights, unnamed_reports
from contrail.plans import ingest
from contrail.schemas import TYPED_FLIGHT
from contrail.sources.gold import GoldTable


def mean(values):
    return sum(values) / len(values)


def test_a_report_takes_the_place_of_its_flight(spark, work):
    def reports(*flights):
        """Made-up pages of one record each, published one hour after another."""
        page = lambda day, code, status: json.dumps({"data": [
            {"flight_date": day, "flight_status": status, "flight": {"iata": code}, "departure": {"iata": "CDG"}}]})
        sent = [(k, dt.datetime(2026, 1, 30, k), page(*flight)) for k, flight in enumerate(flights)]
        return reported_flights(spark.createDataFrame(sent, "msg_id long, published_at timestamp, value string"))

    def stored():
        return sorted((str(r.flight_date), r.flight_iata or "", r.flight_status or "") for r in gold.read().collect())

    gold = GoldTable(spark, f"{work}/gold", "merged_gold")
    old = reports(("2026-01-01", "A1", "old"), ("2026-01-01", None, "old"), ("2026-01-02", "A1", "old"))
    old = old.select(*TYPED_FLIGHT.fieldNames())
    gold.create_if_absent(old.unionByName(old))
    batch = reports(("2026-01-01", "A1", "active"), ("2026-01-01", "A1", None), ("2026-01-01", "B2", "new"), ("2026-02-30", "C3", "bad"))
    want = [("2026-01-01", "", "old")] * 2 + [("2026-01-01", "A1", ""), ("2026-01-01", "B2", "new")] + [("2026-01-02", "A1", "old")] * 2
    assert gold.merge(newest_flights(batch), FLIGHT_NAME) == (1, 1) and stored() == want
    assert gold.merge(newest_flights(batch), FLIGHT_NAME) == (0, 2) and stored() == want
    assert gold.merge(newest_flights(batch.limit(0)), FLIGHT_NAME) == (0, 0) and stored() == want
    assert [(r.msg_id, r.flight_iata) for r in unnamed_reports(batch).collect()] == [(3, "C3")]


def test_merged_batches_are_reported(spark, sf0001, work):
    rows = ingest.gold_flight_merge(spark, sf0001, work).count()
    merges = spark.read.parquet(f"{work}/merges").collect()
    assert len({r.published_on for r in merges}) == len(merges) > 1
    assert rows <= spark.read.parquet(f"{sf0001}/loaded_flights.parquet").count() + sum(r.added for r in merges)
