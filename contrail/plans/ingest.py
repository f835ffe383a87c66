"""Ingest jobs: topic streams to bronze, bronze to silver, silver into the gold table.

The daily history job chains them: land the history topic in bronze, convert
new bronze files to typed silver (quarantining records without a usable
flight date), create gold if absent and append the silver dates after the
gold mark.  Each stream keeps its progress in a checkpoint, so a restart
resumes where it stopped and a rerun adds no rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.corrections import FLIGHT_NAME, newest_flights, reported_flights, unnamed_reports
from contrail.operators.dashboard import busiest_cities
from contrail.operators.flatten import RECORD_KEYS, silver_rows, typed_from_gold_text, typed_from_records
from contrail.operators.pages import utc_date
from contrail.operators.reports import refresh_effect, rows_per_date
from contrail.schemas import PARTITION_COLUMNS, TYPED_FLIGHT
from contrail.session import new_run_dir, use_utc
from contrail.sources.catalog import read_table, table_path
from contrail.sources.gold import GoldTable, write_snapshot
from contrail.sources.silver import TARGET_BYTES, file_report, merge_small_files, read_silver_files, silver_files
from contrail.streaming.landing import (
    bronze_stream,
    city_counts_stream,
    convert_files_to_silver,
    convert_to_silver,
    history_bronze_to_nested,
    land_history_pages,
    land_schedule_records,
    read_bronze,
    replace_batch,
)
from contrail.streaming.recent import busiest_by_hour, count_recent_hours, hourly_counts, land_new_pages
from contrail.streaming.topics import Topic, dataset_pattern, read_topic
from contrail.streaming.updates import keep_flight_state, land_pages, partition_progress, read_flight_state

log = logging.getLogger(__name__)

# The instant the streaming busiest-cities view measures its last day from.
STREAM_AS_OF = "2026-01-31T00:00:00+00:00"
# An analyst's example question, run when no SQL is given.
EXAMPLE_GOLD_SQL = (
    "SELECT year, month, flight_status, count(*) AS flights, avg(arr_delay) AS mean_arr_delay "
    "FROM gold GROUP BY year, month, flight_status"
)


def _topic(root: str, table: str) -> Topic:
    return Topic.table_file(table_path(root, table))


def _table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the data folder as a file stream; each of its files is read once."""
    schema = read_table(spark, root, table).schema
    return spark.readStream.schema(schema).parquet(dataset_pattern(table_path(root, table)))


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(TYPED_FLIGHT).parquet(silver_path).select(*TYPED_FLIGHT.fieldNames())


def _records_to_silver(spark: SparkSession, root: str, run: str) -> tuple[str, str]:
    """Convert bronze ``flight_records`` into silver and quarantine folders under ``run``."""
    silver, quarantine = f"{run}/silver", f"{run}/quarantine"
    convert_to_silver(
        _table_stream(spark, root, "flight_records"),
        list(RECORD_KEYS),
        silver,
        quarantine,
        f"{run}/checkpoints/silver",
    )
    return silver, quarantine


def silver_flatten_history(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Bronze flight records as typed silver rows partitioned by year, month and day."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "silver")
    silver, _ = _records_to_silver(spark, root, run)
    return read_silver(spark, silver)


def quarantine_bad_records(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Bronze records set aside for a missing or invalid flight date, with the reason."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "quarantine")
    _, quarantine = _records_to_silver(spark, root, run)
    rows = spark.read.schema("landed_file string, file_pos int, flight_date string, reason string").parquet(quarantine)
    return rows.select(*RECORD_KEYS, "flight_date", "reason")


def _gold_from_loaded(spark: SparkSession, root: str, run: str) -> GoldTable:
    """The gold table so far: the old all-text table typed, created under ``run`` if absent."""
    gold = GoldTable(spark, f"{run}/gold")
    gold.create_if_absent(typed_from_gold_text(read_table(spark, root, "loaded_flights")))
    return gold


def gold_table_init(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Create gold from all of silver if absent; report rows per (year, month) and in total."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "gold_init")
    silver, _ = _records_to_silver(spark, root, run)
    gold = GoldTable(spark, f"{run}/gold")
    gold.create_if_absent(read_silver(spark, silver))
    for row in gold.describe().collect():
        log.info("gold column %s %s%s", row.col_name, row.data_type, " (partition)" if row.is_partition else "")
    table = gold.read()
    total = table.select(F.count(F.lit(1))).scalar()
    return (
        table.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("rows_per_month"))
        .withColumn("total_rows", total)
        .orderBy("year", "month")
    )


def gold_table_update(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Append the silver dates after the gold mark; return the appended rows."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "gold_update")
    gold = _gold_from_loaded(spark, root, run)
    mark = gold.mark()
    silver = typed_from_records(read_table(spark, root, "flight_records")).where(
        F.col("flight_date").isNotNull()
    )
    added = gold.append_after_mark(silver)
    log.info("gold update added %d partitions", added)
    return gold.rows_after(mark)


def gold_table_refresh(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replace every gold date the silver batch touches; return the whole refreshed table."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "gold_refresh")
    gold = _gold_from_loaded(spark, root, run)
    batch = typed_from_records(read_table(spark, root, "flight_records")).where(
        F.col("flight_date").isNotNull()
    )
    gold.refresh(batch)
    return gold.read()


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Typed old gold rows and a typed new silver batch, matched by name, duplicates kept."""
    use_utc(spark)
    old = typed_from_gold_text(read_table(spark, root, "loaded_flights")).withColumn("batch", F.lit("old"))
    new = typed_from_records(read_table(spark, root, "flight_records")).withColumn("batch", F.lit("new"))
    return old.unionByName(new, allowMissingColumns=True)


def gold_describe(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and partitioning that the loaded flights have as a gold table; writes no flights."""
    use_utc(spark)
    typed = typed_from_gold_text(read_table(spark, root, "loaded_flights"))
    rows = [(f.name, f.dataType.simpleString(), f.name in PARTITION_COLUMNS) for f in typed.schema]
    return spark.createDataFrame(rows, "col_name string, data_type string, is_partition boolean")


def gold_adhoc_sql(spark: SparkSession, root: str, query: str = EXAMPLE_GOLD_SQL) -> DataFrame:
    """Run ad-hoc SQL against a temporary view ``gold`` of the typed gold table."""
    use_utc(spark)
    typed_from_gold_text(read_table(spark, root, "loaded_flights")).createOrReplaceTempView("gold")
    return spark.sql(query)


def stream_history_landing(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Land the history topic's flight records in bronze; return the landed rows."""
    run = work_dir or new_run_dir(spark, "history_landing")
    bronze = f"{run}/bronze/history"
    land_history_pages(spark, _topic(root, "flight_messages"), bronze, f"{run}/checkpoints/landing")
    return read_bronze(spark, bronze).select("msg_id", "data_pos", "flight_date", "record")


def stream_schedule_records(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Land the schedule topic's records in bronze; return the landed rows."""
    run = work_dir or new_run_dir(spark, "schedule_landing")
    bronze = f"{run}/bronze/schedule"
    land_schedule_records(spark, _topic(root, "schedule_messages"), bronze, f"{run}/checkpoints/landing")
    return read_bronze(spark, bronze).select("msg_id", "record_pos", "arr_iata", "record")


def busiest_cities_stream(
    spark: SparkSession, root: str, as_of: str = STREAM_AS_OF, k: int = 10, work_dir: str | None = None
) -> DataFrame:
    """Departure-city counts kept in streaming state over the history topic; the top ``k``."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "city_counts")
    counts = f"{run}/city_counts"
    city_counts_stream(spark, _topic(root, "flight_messages"), as_of, counts, f"{run}/checkpoints/counts")
    return busiest_cities(spark.read.parquet(counts), k)


def daily_history_load(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The daily history job; returns the rows it appended to gold."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "history_load")
    gold = _gold_from_loaded(spark, root, run)
    mark = gold.mark()
    bronze = f"{run}/bronze/history"
    land_history_pages(spark, _topic(root, "flight_messages"), bronze, f"{run}/checkpoints/landing")
    nested = history_bronze_to_nested(bronze_stream(spark, bronze))
    convert_to_silver(
        nested, ["msg_id", "data_pos"], f"{run}/silver", f"{run}/quarantine", f"{run}/checkpoints/silver"
    )
    added = gold.append_after_mark(read_silver(spark, f"{run}/silver"))
    log.info("daily load appended %d partitions after %s", added, mark)
    return gold.rows_after(mark)


def flight_files_to_silver(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Bronze flight files as typed silver rows, each with its file and its place in it."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "flight_files")
    silver, unreadable = f"{run}/silver", f"{run}/unreadable"
    files = _table_stream(spark, root, "flight_files")
    convert_files_to_silver(files, silver, f"{run}/quarantine", unreadable, f"{run}/checkpoints/silver")
    skipped = spark.read.schema("file_name string").parquet(unreadable).count()
    log.warning("%d unreadable flight files, listed in %s", skipped, unreadable)
    keyed = spark.read.schema(f"file_id long, file_pos int, {TYPED_FLIGHT.toDDL()}").parquet(silver)
    return keyed.select("file_id", "file_pos", *TYPED_FLIGHT.fieldNames())


def latest_flight_state(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The newest report of every flight on a topic that reports flights again and again."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "flight_state")
    messages = read_topic(spark, _topic(root, "flight_updates"))
    keep_flight_state(messages, f"{run}/flight_state", f"{run}/checkpoints/state")
    return read_flight_state(spark, f"{run}/flight_state")


def topic_partition_progress(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per topic partition what was landed, which offsets are missing and where to resume."""
    run = work_dir or new_run_dir(spark, "partition_progress")
    land_pages(spark, _topic(root, "flight_updates"), f"{run}/pages", f"{run}/checkpoints/pages")
    return partition_progress(read_bronze(spark, f"{run}/pages"))


def late_rows_refresh_effect(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Gold rows per date before and after a refresh with the late bronze rows alone."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "refresh_effect")
    gold = _gold_from_loaded(spark, root, run)
    late = silver_rows(read_table(spark, root, "flight_records")).where(F.col("flight_date") <= F.lit(gold.mark()))
    before = write_snapshot(rows_per_date(gold.read()), f"{run}/rows_before")
    gold.refresh(late)
    return refresh_effect(before, rows_per_date(gold.read()), late)


def gold_flight_merge(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The gold table after merging repeated and corrected flight reports, one batch per day of publishing."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "flight_merge")
    gold = _gold_from_loaded(spark, root, run)
    messages = read_table(spark, root, "flight_updates").withColumn("published_on", utc_date("published_at"))
    merged = []
    for number, day in enumerate(messages.select("published_on").distinct().orderBy("published_on").collect()):
        reports = reported_flights(messages.where(F.col("published_on") == day.published_on)).persist()
        replace_batch(unnamed_reports(reports), number, f"{run}/quarantine")
        merged.append((day.published_on, *gold.merge(newest_flights(reports), FLIGHT_NAME)))
        log.info("merged reports of %s: %d flights added, %d replaced", *merged[-1])
        reports.unpersist()
    write_snapshot(spark.createDataFrame(merged, "published_on date, added long, replaced long"), f"{run}/merges")
    return gold.read()


def silver_compaction(spark: SparkSession, root: str, target: int = TARGET_BYTES, work_dir: str | None = None) -> DataFrame:
    """Silver rows and the file that holds each, after merging what one batch per landing day has left."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "silver_compaction")
    silver = f"{run}/silver"
    records = read_table(spark, root, "flight_records").withColumn("landed_on", utc_date("landed_at"))
    # Parted by landing day once, so that a batch reads only its own records.
    silver_rows(records, ["landed_on"]).write.partitionBy("landed_on").parquet(f"{run}/by_landing_day")
    landed = spark.read.schema(f"{TYPED_FLIGHT.toDDL()}, landed_on date").parquet(f"{run}/by_landing_day")
    for number, r in enumerate(records.select("landed_on").distinct().orderBy("landed_on").collect()):
        day = landed.where(F.col("landed_on") == r.landed_on).drop("landed_on")
        replace_batch(day, number, f"{silver}/landed", PARTITION_COLUMNS)
    before = write_snapshot(file_report(silver_files(spark, silver)), f"{run}/files_before")
    merge_small_files(spark, silver, target)
    files = silver_files(spark, silver)
    after = write_snapshot(file_report(files), f"{run}/files_after")
    for when, report in (("before", before), ("after", after)):
        log.info("silver files and bytes %s merging: %s", when, report.agg(F.sum("files"), F.sum("bytes")).first())
    return read_silver_files(spark, files)


def busiest_cities_moving_day(spark: SparkSession, root: str, k: int = 10, work_dir: str | None = None) -> DataFrame:
    """For every hour, the busiest departure cities of the 24 hours before it, counted as pages arrive."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "moving_day")
    count_recent_hours(read_topic(spark, _topic(root, "flight_messages")), f"{run}/hourly", f"{run}/checkpoints/hourly")
    return busiest_by_hour(hourly_counts(spark, f"{run}/hourly"), k)


def stream_landing_without_repeats(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """History pages as landed, without those that a retry had sent shortly before."""
    use_utc(spark)
    run = work_dir or new_run_dir(spark, "new_pages")
    messages = read_topic(spark, _topic(root, "flight_messages"))
    land_new_pages(messages, f"{run}/pages", f"{run}/bronze/history", f"{run}/checkpoints/pages")
    return spark.read.schema("value string, records int").parquet(f"{run}/pages").select("value", "records")
