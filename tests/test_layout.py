"""Results do not depend on how many files hold a table."""

from __future__ import annotations

import os

import pytest
from compare import spark_rows
from contrail.plans import ingest, reports, training

TABLES = ["flight_records", "flight_messages", "schedule_messages", "loaded_flights", "flight_updates", "flight_files"]


@pytest.fixture(scope="module")
def split_root(spark, sf0001, tmp_path_factory):
    """The smallest tables, each as a folder of three files."""
    root = str(tmp_path_factory.mktemp("split"))
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize(
    "query",
    [
        ingest.silver_flatten_history,
        ingest.quarantine_bad_records,
        ingest.gold_table_init,
        ingest.stream_history_landing,
        ingest.stream_schedule_records,
        ingest.busiest_cities_stream,
        ingest.daily_history_load,
        ingest.flight_files_to_silver,
        ingest.latest_flight_state,
        ingest.topic_partition_progress,
        training.train_test_split,
        training.feature_extraction,
        lambda spark, root: training.downsample_large(spark, root, threshold=10),
    ],
)
def test_same_rows_from_one_file_and_several(spark, sf0001, split_root, query):
    assert spark_rows(query(spark, sf0001)) == spark_rows(query(spark, split_root))


def test_audit_rerun_adds_no_pages(spark, sf0001, work):
    first = reports.page_audit_log(spark, sf0001, work_dir=work).count()
    assert reports.page_audit_log(spark, sf0001, work_dir=work).count() == first > 0


def test_many_bronze_files_give_few_silver_files(spark, sf0001, work):
    records = spark.read.parquet(f"{sf0001}/flight_records.parquet")
    records.repartition(16).write.parquet(f"{work}/root/flight_records.parquet")
    silver = ingest.silver_flatten_history(spark, f"{work}/root", work_dir=f"{work}/run")
    assert len(silver.inputFiles()) == silver.select("year", "month", "day").distinct().count() > 1
