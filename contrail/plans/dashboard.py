"""Dashboard queries: busiest departure cities, previews, delay and fleet panels, clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.zones import INVALID_ZONE_TEXT, with_local_time
from contrail.operators import dashboard, reports
from contrail.session import use_utc
from contrail.sources.catalog import read_table
from contrail.sources.gold import GoldTable
from contrail.sources.legacy import read_country_stats

# The instant the dashboard's "last day" is measured from.
DASHBOARD_AS_OF = "2026-01-20T00:00:00+00:00"
# The instant the clock views show.
CLOCK_AT = "2026-01-31T12:00:00+00:00"


def busiest_departure_cities(
    spark: SparkSession, root: str, as_of: str = DASHBOARD_AS_OF, k: int = 10
) -> DataFrame:
    """The ``k`` departure cities with most departures scheduled from a day before ``as_of`` on."""
    use_utc(spark)
    gold = read_table(spark, root, "loaded_flights")
    return dashboard.busiest_cities(dashboard.departures_by_city(gold, as_of), k)


def busiest_departure_cities_in_gold(
    spark: SparkSession, gold_path: str, as_of: str = DASHBOARD_AS_OF, k: int = 10
) -> DataFrame:
    """The busiest departure cities over the typed gold table at ``gold_path``.

    The departure time is a stored TIMESTAMP there, so the lower bound is
    pushed into the Parquet scan and row groups outside the window are
    skipped by their statistics.
    """
    use_utc(spark)
    gold = GoldTable(spark, gold_path).read()
    by_city = dashboard.departures_by_city(gold, as_of, scheduled=F.col("dept_scheduled"))
    return dashboard.busiest_cities(by_city, k)


def departures_by_city(spark: SparkSession, root: str, as_of: str = DASHBOARD_AS_OF) -> DataFrame:
    """Recent scheduled departures per departure city."""
    use_utc(spark)
    return dashboard.departures_by_city(read_table(spark, root, "loaded_flights"), as_of)


def busiest_cities_daily(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """For every flight day, the ``k`` departure cities with most departures."""
    use_utc(spark)
    return dashboard.busiest_cities_per_day(read_table(spark, root, "loaded_flights"), k)


def timezone_city(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct departure zone name of gold with its city segment."""
    return dashboard.zone_cities(read_table(spark, root, "loaded_flights"))


def gold_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` gold rows with all columns as stored."""
    return dashboard.preview(read_table(spark, root, "loaded_flights"), n)


def top_origin_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The leading origin countries of the legacy per-country table."""
    return dashboard.top_origin_countries(read_country_stats(spark, root), k)


def legacy_country_stats(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Up to ``limit`` unordered rows of the legacy per-country table."""
    return read_country_stats(spark, root).limit(limit)


def delay_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile arrival delay per departure airport."""
    return reports.delay_percentiles(read_table(spark, root, "loaded_flights"))


def distinct_aircraft_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct aircraft per airline and flight day in bronze."""
    return reports.distinct_aircraft(read_table(spark, root, "flight_records"))


def zone_local_time(spark: SparkSession, root: str, at: str = CLOCK_AT) -> DataFrame:
    """``at`` as 12-hour clock text in every departure zone of bronze; bad zones marked."""
    use_utc(spark)
    zones = (
        read_table(spark, root, "flight_records")
        .select(F.col("departure.timezone").alias("zone"))
        .distinct()
    )
    out = with_local_time(zones, "zone", at, "hh:mm a", "local_time", INVALID_ZONE_TEXT)
    return out.select("zone", "local_time")


def city_local_datetime(spark: SparkSession, root: str, at: str = CLOCK_AT) -> DataFrame:
    """``at`` as local date and time in the zone of every city a clock view may ask for."""
    use_utc(spark)
    cities = read_table(spark, root, "clock_cities")
    out = with_local_time(cities, "zone", at, "yyyy-MM-dd HH:mm:ss", "local_datetime")
    return out.select("city", "zone", "local_datetime")
