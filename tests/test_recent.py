"""Silver files that are merged, and streams that forget what is long past."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contrail.plans import ingest
from contrail.schemas import MESSAGE, TYPED_FLIGHT
from contrail.sources import silver

START = dt.datetime(2026, 1, 30)


def rows_of(df):
    return Counter(map(tuple, df.select(*TYPED_FLIGHT.fieldNames()).collect()))


@pytest.mark.parametrize("target", [silver.TARGET_BYTES, 30_000])
def test_merged_silver_keeps_every_row(spark, sf0001, work, target):
    merged = ingest.silver_compaction(spark, sf0001, target, f"{work}/a").cache()
    assert rows_of(merged) == rows_of(ingest.silver_flatten_history(spark, sf0001, f"{work}/b"))
    assert merged.groupBy("data_file").agg(F.count_distinct("flight_date").alias("n")).where("n != 1").isEmpty()
    before, after = ({r[:3]: r for r in spark.read.parquet(f"{work}/a/files_{when}").collect()} for when in ("before", "after"))
    assert sum(r.files for r in before.values()) > sum(r.files for r in after.values())
    for day, r in before.items():
        assert after[day].files <= (1 if r.bytes <= target else math.ceil(2 * r.bytes / target))
    paths = {r.path for r in silver.silver_files(spark, f"{work}/a/silver").collect()}
    assert silver.merge_small_files(spark, f"{work}/a/silver", target) == 0
    assert {r.path for r in silver.silver_files(spark, f"{work}/a/silver").collect()} == paths


def test_a_silver_batch_reads_only_its_own_landing_day(spark, sf0001, work, monkeypatch, capsys):
    monkeypatch.setattr(ingest, "replace_batch", lambda rows, *_: rows.explain())
    ingest.silver_compaction(spark, sf0001, work_dir=work)
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert len(plans) > 1 and all("PartitionFilters: [isnotnull(landed_on" in plan for plan in plans)


def test_a_merge_that_fails_changes_nothing(spark, sf0001, work, monkeypatch):
    from contrail.operators.flatten import silver_rows
    from contrail.schemas import PARTITION_COLUMNS
    from contrail.streaming.landing import replace_batch

    flights = silver_rows(spark.read.parquet(f"{sf0001}/flight_records.parquet")).limit(200).cache()
    for number in (0, 1):
        replace_batch(flights, number, f"{work}/landed", PARTITION_COLUMNS)
    stored = lambda: rows_of(silver.read_silver_files(spark, silver.silver_files(spark, work)))
    twice = stored()
    with monkeypatch.context() as patch:
        patch.setattr(silver, "read_silver_files", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            silver.merge_small_files(spark, work)
    assert stored() == twice and sum(twice.values()) == 400
    started = silver.read_silver_files(spark, silver.silver_files(spark, work))
    assert silver.merge_small_files(spark, work) > 0
    assert stored() == twice == rows_of(started)
    replace_batch(flights, 2, f"{work}/landed", PARTITION_COLUMNS)
    assert sum(stored().values()) == 600
    assert silver.merge_small_files(spark, work) > 0
    assert sum(stored().values()) == 600 and silver.file_report(silver.silver_files(spark, work)).where("files > 1").isEmpty()


def send(spark, topic, hour, values):
    """Add a file of made-up messages, published at that hour."""
    rows = [(1000 * hour + k, 0, 1000 * hour + k, START + dt.timedelta(hours=hour, seconds=k), v) for k, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(topic)


def flights(*scheduled):
    """A made-up page with a flight from Paris at each hour."""
    text = lambda hour: (START + dt.timedelta(hours=hour)).strftime("%Y-%m-%dT%H:%M:%S+00:00")
    return json.dumps({"data": [{"departure": {"timezone": "Europe/Paris", "scheduled": text(h)}} for h in scheduled]})


def test_every_page_lands(spark, sf0001, work):
    valid = spark.read.parquet(f"{sf0001}/flight_messages.parquet").collect()
    pages = set()
    for r in valid:
        try:
            page = json.loads(r.value)
        except ValueError:
            continue
        if page.get("data"):
            pages.add((r.value, len(page["data"])))
    landed = ingest.stream_landing_without_repeats(spark, sf0001, work)
    assert landed.columns == ["value", "records"] and set(map(tuple, landed.collect())) == pages
