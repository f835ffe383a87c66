"""Requests and paging of the flight API, against a function in place of the service."""

from __future__ import annotations

import json
import urllib.request

import pytest

from contrail.sources import api


def service(totals, seen=None):
    """Made-up answers: each record is its own position."""

    def get(path, params):
        key = params.get("flight_date") or params["iataCode"]
        total, offset, limit = totals[key], int(params["offset"]), int(params["limit"])
        if total is None:
            raise OSError("the service is down")
        rows = [{"n": n} for n in range(offset, min(offset + limit, total))]
        return json.dumps({"path": path, "pagination": {"total": total}, "data": rows})

    return get


def test_history_pages_follow_total_and_cap(spark, work):
    get = service({"2026-01-01": 25, "2026-01-02": 0, "2026-01-03": 10})
    got = api.history_pages(spark, get, "2026-01-01", "2026-01-03", f"{work}/a", limit=10).collect()
    assert sorted((r.flight_date, r.page_offset) for r in got) == [
        ("2026-01-01", 0), ("2026-01-01", 10), ("2026-01-01", 20), ("2026-01-02", 0), ("2026-01-03", 0),
    ]
    assert sum(len(json.loads(r.payload)["data"]) for r in got) == 35
    capped = api.history_pages(spark, get, "2026-01-01", "2026-01-01", f"{work}/b", limit=10, daily_cap=15)
    assert sorted(r.page_offset for r in capped.collect()) == [0, 10]


def test_a_failed_page_fails_the_run(spark, work):
    with pytest.raises(Exception, match="the service is down"):
        api.history_pages(spark, service({"2026-01-01": None}), "2026-01-01", "2026-01-01", f"{work}/a")


def test_live_request(monkeypatch):
    import io
    import pickle

    secret = "made-up-test-key-123"  # made up for the test, not a real credential
    monkeypatch.setenv("FLIGHT_API_KEY", secret)
    asked = []
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: asked.append(url) or io.BytesIO(b"{}"))
    live = api.LiveApi("https://api.example.invalid/v1/")
    assert live("flights", {"flight_date": "2026-01-01", "limit": "10", "offset": "0"}) == "{}"
    assert asked == [f"https://api.example.invalid/v1/flights?flight_date=2026-01-01&limit=10&offset=0&access_key={secret}"]
    assert secret.encode() not in pickle.dumps(live)
