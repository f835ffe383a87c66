"""Streaming jobs: land topic pages in bronze, convert bronze to silver, keep city counts.

Every job runs with ``trigger(availableNow=True)``: it consumes what the topic
holds, commits progress in its checkpoint and stops, so a scheduled run ends
once no new messages arrive and a rerun on the same checkpoint adds nothing.
File sinks are exactly-once through their metadata log, so a task or
executor lost mid-batch is retried without duplicating rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.text import as_instant, instant_literal, instant_of
from contrail.functions.zones import zone_city
from contrail.operators.files import file_records, unreadable_files
from contrail.operators.flatten import quarantined, silver_rows
from contrail.operators.pages import history_records, nested_records, schedule_records
from contrail.schemas import PARTITION_COLUMNS
from contrail.sources.gold import clustered
from contrail.streaming.topics import Topic, read_topic

log = logging.getLogger(__name__)

INGESTED_AT = "ingested_at"
# The innermost partition of tables that a stream writes batch by batch.
BATCH = "batch"


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; raise if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query


def for_each_batch(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, name: str, mode: str = "append"
) -> StreamingQuery:
    """Hand each batch of a stream and its number to ``write`` until none is left."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    return run_to_end(query)


def replace_batch(rows: DataFrame, number: int, path: str, partitions: Sequence[str] = ()) -> None:
    """Write what a batch gives into its own partitions, in few files for each.

    A batch that is repeated after a failure replaces what it wrote before.
    """
    ordered = clustered(rows, list(partitions)) if partitions else rows
    (
        ordered.withColumn(BATCH, F.lit(number).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, BATCH)
        .parquet(path)
    )


def land(records: DataFrame, bronze_path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Append a stream's rows to bronze, stamped with the time."""
    stamped = records.withColumn(INGESTED_AT, F.current_timestamp())
    query = (
        stamped.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    return run_to_end(query)


def land_history_pages(
    spark: SparkSession, topic: Topic, bronze_path: str, checkpoint: str
) -> StreamingQuery:
    """Land every flight record of the history topic in bronze, unvalidated.

    Bronze rows are ``msg_id, data_pos, flight_date, record, ingested_at``,
    with the record kept as its JSON text.
    """
    return land(history_records(read_topic(spark, topic)), bronze_path, checkpoint, "history_landing")


def land_schedule_records(
    spark: SparkSession, topic: Topic, bronze_path: str, checkpoint: str, run_date: str | None = None
) -> StreamingQuery:
    """Land every schedule record of the schedule topic in bronze, unvalidated.

    Bronze rows are ``msg_id, record_pos, arr_iata, record, run_date,
    ingested_at``.  Schedule records carry no date of their own, so
    ``run_date`` keeps the date of the run that fetched them.
    """
    records = schedule_records(read_topic(spark, topic)).withColumn("run_date", F.lit(run_date).cast("string"))
    return land(records, bronze_path, checkpoint, "schedule_landing")


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze rows as committed by the landing stream."""
    return spark.read.parquet(bronze_path)


def bronze_stream(spark: SparkSession, bronze_path: str, like: DataFrame | None = None) -> DataFrame:
    """Bronze as a stream of newly committed files (each file is converted once)."""
    schema = (like if like is not None else read_bronze(spark, bronze_path)).schema
    return spark.readStream.schema(schema).parquet(bronze_path)


def _write_silver(
    nested: DataFrame, number: int, keys: Sequence[str], silver_path: str, quarantine_path: str, keep: Sequence[str] = ()
) -> None:
    replace_batch(silver_rows(nested, keep), number, silver_path, PARTITION_COLUMNS)
    replace_batch(quarantined(nested, keys), number, quarantine_path)


def convert_to_silver(
    nested: DataFrame, keys: Sequence[str], silver_path: str, quarantine_path: str, checkpoint: str
) -> StreamingQuery:
    """Stream nested records into typed silver and set aside those without a flight date.

    ``nested`` is a streaming DataFrame in the nested flight layout plus
    ``keys``.  Silver is Parquet partitioned by ``year, month, day``; the
    quarantine holds ``keys, flight_date, reason``.  Each record is converted
    once: the checkpoint remembers the bronze files already read.  The
    quarantine reads only the keys and dates again, which takes less than
    holding whole records in memory.
    """

    def write(batch: DataFrame, number: int) -> None:
        _write_silver(batch, number, keys, silver_path, quarantine_path)

    return for_each_batch(nested, write, checkpoint, "silver")


def convert_files_to_silver(
    files: DataFrame, silver_path: str, quarantine_path: str, unreadable_path: str, checkpoint: str
) -> StreamingQuery:
    """``convert_to_silver`` for a stream of bronze files, each the text of a JSON array.

    Rows keep ``file_id`` and ``file_pos``.  Files that cannot be read are
    listed at ``unreadable_path`` and stay where they are.
    """
    keys = ["file_id", "file_pos"]

    def write(batch: DataFrame, number: int) -> None:
        batch.persist()
        replace_batch(unreadable_files(batch), number, unreadable_path)
        _write_silver(nested_records(file_records(batch), keys), number, keys, silver_path, quarantine_path, keys)
        batch.unpersist()

    return for_each_batch(files, write, checkpoint, "files_to_silver")


def history_bronze_to_nested(bronze: DataFrame) -> DataFrame:
    """Bronze history rows (record as JSON text) in the nested flight layout."""
    return nested_records(bronze, keep=["msg_id", "data_pos"])


def city_counts_stream(
    spark: SparkSession,
    topic: Topic,
    as_of: str,
    counts_path: str,
    checkpoint: str,
    lookback_days: int = 1,
) -> StreamingQuery:
    """Keep per-city departure counts of the history topic in checkpointed state.

    A record counts when its departure zone has a ``/`` and its scheduled
    departure is at or after ``as_of`` minus the lookback.  The state holds
    one count per city; after each batch the full counts replace the table at
    ``counts_path``, so a restart resumes from the checkpoint without losing
    or double-counting messages.
    """
    import datetime as dt

    since = instant_literal(as_instant(as_of) - dt.timedelta(days=lookback_days))
    records = history_records(read_topic(spark, topic))
    zone = F.get_json_object("record", "$.departure.timezone")
    scheduled = instant_of(F.get_json_object("record", "$.departure.scheduled"))
    counts = (
        records.where(zone.contains("/") & (scheduled >= since))
        .groupBy(zone_city(zone).alias("city"))
        .agg(F.count(F.lit(1)).alias("flight_count"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .queryName("city_counts")
        .trigger(availableNow=True)
        .start()
    )
    return run_to_end(query)
