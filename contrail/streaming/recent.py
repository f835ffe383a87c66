"""Streams that forget: counts of the last day, and pages that a retry sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.text import instant_of
from contrail.functions.zones import zone_city
from contrail.operators.pages import parsed_page
from contrail.streaming.landing import BATCH, INGESTED_AT, for_each_batch, replace_batch

HOURLY = f"hour timestamp, city string, flight_count long, {BATCH} long"


def count_recent_hours(messages: DataFrame, path: str, checkpoint: str, most_hours: int = 48) -> StreamingQuery:
    """Keep departures per scheduled hour and zone city at ``path`` while pages arrive.

    A record counts if it was scheduled at most ``most_hours`` before its page
    was published, and not after it.  With pages in order of publication, an
    hour further back than that can no longer change, and its state is dropped.
    Each batch writes the counts that it changed; a batch repeated after a
    failure writes them again in the same place.
    """
    records = messages.select("published_at", F.explode(parsed_page()["data"]).alias("record"))
    zone = F.get_json_object("record", "$.departure.timezone")
    flights = records.select(
        "published_at", instant_of(F.get_json_object("record", "$.departure.scheduled")).alias("scheduled"), zone_city(zone).alias("city")
    )
    oldest = F.col("published_at") - F.make_dt_interval(hours=F.lit(most_hours))
    recent = flights.where(F.col("city").isNotNull() & F.col("scheduled").between(oldest, F.col("published_at")))
    counts = (
        recent.withWatermark("scheduled", f"{most_hours} hours")
        .groupBy(F.window("scheduled", "1 hour"), "city")
        .agg(F.count("*").alias("flight_count"))
        .select(F.col("window.start").alias("hour"), "city", "flight_count")
    )
    return for_each_batch(counts, lambda rows, number: replace_batch(rows, number, path), checkpoint, "recent_hours", "update")


def hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The newest count of every hour and city."""
    rows = spark.read.schema(HOURLY).parquet(path)
    return rows.groupBy("hour", "city").agg(F.max_by("flight_count", BATCH).alias("flight_count"))


def busiest_by_hour(hourly: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """For every full hour, the ``k`` cities with most departures in the ``hours`` before it."""
    later = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("later")
    spread = hourly.select("hour", "city", "flight_count", later)
    as_of = F.col("hour") + F.make_dt_interval(hours=F.col("later"))
    moving = spread.groupBy(as_of.alias("as_of"), "city").agg(F.sum("flight_count").alias("flight_count"))
    by_count = Window.partitionBy("as_of").orderBy(F.desc("flight_count"), "city")
    ranked = moving.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= k)
    return ranked.select("as_of", "rank", "city", "flight_count")


def land_new_pages(messages: DataFrame, pages: str, bronze: str, checkpoint: str, delay: str = "2 hours") -> StreamingQuery:
    """Land history pages at ``pages`` and their records at ``bronze``, but no page again that was sent within ``delay``.

    Copies have the same text to the byte.  The state holds a digest for each
    page and forgets it once no copy within the delay can follow, given that
    messages are read in order of publication.  Messages without records are
    passed over.
    """
    page = messages.select("msg_id", "published_at", "value", F.sha2("value", 256).alias("digest"), parsed_page()["data"].alias("data"))
    new = page.where(F.size("data") > 0).withWatermark("published_at", delay).dropDuplicatesWithinWatermark(["digest"])

    def write(batch: DataFrame, number: int) -> None:
        batch.persist()
        replace_batch(batch.select("msg_id", "published_at", "value", F.size("data").alias("records")), number, pages)
        records = batch.select("msg_id", F.posexplode("data").alias("data_pos", "record"), F.current_timestamp().alias(INGESTED_AT))
        replace_batch(records, number, bronze)
        batch.unpersist()

    return for_each_batch(new, write, checkpoint, "new_pages")
