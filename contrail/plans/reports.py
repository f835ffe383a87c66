"""Stage checks, bronze views and page handling over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import codeshares, flatten, pages, reports, rotations, summaries
from contrail.functions.clock import clock_text_hour
from contrail.operators.pages import parse_schedule_record
from contrail.session import new_run_dir, shared_dir, use_utc
from contrail.sources.catalog import read_table


def rows_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Gold row counts per (year, month) of the flight date, ascending."""
    return reports.rows_per_month(read_table(spark, root, "loaded_flights"))


def latest_loaded_partition(spark: SparkSession, root: str) -> DataFrame:
    """The gold table's latest flight date, with its month and day."""
    return reports.latest_partition(read_table(spark, root, "loaded_flights"))


def distinct_flight_dates(spark: SparkSession, root: str) -> DataFrame:
    """The distinct flight dates of the bronze batch with their record counts."""
    return reports.distinct_flight_dates(read_table(spark, root, "flight_records"))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the bronze, silver, gold and labelled stages."""
    return reports.stage_row_counts(
        read_table(spark, root, "flight_records"), read_table(spark, root, "loaded_flights")
    )


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per flight date, bronze records on or before the gold mark."""
    use_utc(spark)
    return reports.late_rows(
        read_table(spark, root, "flight_records"), read_table(spark, root, "loaded_flights")
    )


def delay_minutes_format(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct gold arrival delay formatted as the forecast report shows it."""
    return reports.delay_formats(read_table(spark, root, "loaded_flights"))


def delay_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and R² of departure delay as a naive predictor of arrival delay."""
    return reports.naive_delay_metrics(read_table(spark, root, "loaded_flights"))


def flatten_flights(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze record as the 36 flat text columns of silver, keyed by file and position."""
    return flatten.flatten_flights(read_table(spark, root, "flight_records"))


def codeshare_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze record's codeshare object as JSON text."""
    return flatten.codeshare_json(read_table(spark, root, "flight_records"))


def gold_text_to_typed(spark: SparkSession, root: str) -> DataFrame:
    """The all-text gold table as typed columns, markers read as NULL."""
    use_utc(spark)
    return flatten.typed_from_gold_text(read_table(spark, root, "loaded_flights"))


def page_audit_log(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """One audit record per history page; a rerun appends only pages not logged yet."""
    work_dir = work_dir or new_run_dir(spark, "page_audit")
    audit = pages.page_audit(read_table(spark, root, "flight_messages"))
    path = f"{work_dir}/page_audit"
    audit.limit(0).write.mode("append").parquet(path)
    logged = spark.read.parquet(path).select("msg_id")
    audit.join(logged, "msg_id", "left_anti").select(*audit.columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def daily_page_cap(spark: SparkSession, root: str, cap: int = pages.DEFAULT_DAILY_CAP) -> DataFrame:
    """Which history pages the daily ingest cap takes, in offset order."""
    return pages.daily_page_cap(read_table(spark, root, "flight_messages"), cap)


def refetched_page_dedupe(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The first copy of every republished history page; only kept pages are landed."""
    work_dir = work_dir or new_run_dir(spark, "page_dedupe")
    messages = read_table(spark, root, "flight_messages")
    kept = pages.page_copies(messages)
    kept_path = f"{work_dir}/kept_pages"
    kept.write.mode("overwrite").parquet(kept_path)
    kept = spark.read.parquet(kept_path)
    landed = pages.history_records(messages.join(kept.select("msg_id"), "msg_id", "left_semi"))
    landed.write.mode("overwrite").parquet(f"{work_dir}/bronze")
    return kept


def publish_history_pages(
    spark: SparkSession, root: str, limit: int = pages.DEFAULT_PAGE_LIMIT, work_dir: str | None = None
) -> DataFrame:
    """Bronze records served as history-topic pages, published offline as text files."""
    work_dir = work_dir or new_run_dir(spark, "publish_pages")
    served = pages.history_pages(read_table(spark, root, "flight_records"), limit)
    path = f"{work_dir}/history_topic"
    served.write.mode("overwrite").parquet(path)
    published = spark.read.parquet(path)
    published.select("value").write.mode("overwrite").text(f"{work_dir}/history_topic_text", compression="gzip")
    return published


def clock_string_hour(spark: SparkSession, root: str) -> DataFrame:
    """Departure and arrival clock text of every schedule record with its hour."""
    records = pages.schedule_records(read_table(spark, root, "schedule_messages"))
    r = parse_schedule_record("record")
    dep = r["departure"]["scheduledTime"]
    arr = r["arrival"]["scheduledTime"]
    return records.select(
        "msg_id",
        "record_pos",
        dep.alias("dep_time"),
        clock_text_hour(dep).alias("dep_hour"),
        arr.alias("arr_time"),
        clock_text_hour(arr).alias("arr_hour"),
    )



def operated_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights per day and operating carrier with codeshare copies folded into the operator."""
    return reports.operated_flights(read_table(spark, root, "flight_records"))


def on_time_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per airline and month of gold: labelled flights, mean delay and on-time share."""
    use_utc(spark)
    return reports.on_time_performance(flatten.typed_from_gold_text(read_table(spark, root, "loaded_flights")))


def aircraft_rotations(spark: SparkSession, root: str) -> DataFrame:
    """Every leg that an aircraft flew, with the delay that its previous leg brought along."""
    use_utc(spark)
    landed = ["landed_at", *flatten.RECORD_KEYS]
    typed = flatten.typed_from_records(read_table(spark, root, "flight_records"), landed)
    return rotations.rotations(rotations.aircraft_legs(typed, landed))


def physical_flights(spark: SparkSession, root: str) -> DataFrame:
    """The codes under which each physical flight is sold, with a common id."""
    shared_dir(spark)  # checkpoints need their folder
    return codeshares.physical_flights(read_table(spark, root, "flight_records"))


def daily_summaries_merged(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Delays and aircraft per month and departure airport, from daily summaries that a refresh keeps current."""
    use_utc(spark)
    path = f"{work_dir or new_run_dir(spark, 'daily_summaries')}/summaries"
    summaries.store_summaries(flatten.typed_from_gold_text(read_table(spark, root, "loaded_flights")), path)
    summaries.store_summaries(flatten.silver_rows(read_table(spark, root, "flight_records")), path)
    month = F.trunc("flight_date", "month").alias("month_start")
    return summaries.merged_summaries(summaries.read_summaries(spark, path), month, "dep_airport")
