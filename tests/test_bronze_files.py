"""Bronze folders of JSON array files, bad files included."""

from __future__ import annotations

import json
import os
from contrail.sources.bronze import read_bronze_files
from contrail.streaming.landing import convert_files_to_silver

RECORDS = [{"flight_date": "2026-01-21", "departure": {"iata": "AAA", "delay": 4}, "extra": 1},
           {"flight_date": None, "arrival": None}]


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_folder_to_silver_converts_no_file_twice(spark, work):
    folder = f"{work}/bronze"
    write(folder, "flights_a.json", json.dumps(RECORDS, indent=2))
    write(folder, "flights_b.json", "[]")
    # Made up for the test: a file cut off mid-way.
    write(folder, "flights_c.json", '[{"flight_date": "2026-01-2')
    write(os.path.join(folder, "nested"), "flights_d.json", json.dumps(RECORDS))
    out = [f"{work}/{name}" for name in ("silver", "quarantine", "unreadable")]

    def counts():
        convert_files_to_silver(read_bronze_files(spark.readStream, folder), *out, f"{work}/checkpoint")
        return [spark.read.parquet(path).count() for path in out]

    assert counts() == [1, 1, 1]
    assert counts() == [1, 1, 1]
    write(folder, "flights_e.json", json.dumps(RECORDS * 3))
    assert counts() == [4, 4, 1]
    assert {r.dept_airport_delay for r in spark.read.parquet(out[0]).collect()} == {4.0}
