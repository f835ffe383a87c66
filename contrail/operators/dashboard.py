"""Dashboard queries over the gold table.

"City" is the second segment of the departure zone name (so Boston counts
under ``New_York`` and Buenos Aires under ``Argentina``), the grouping the
busiest-cities view has always used.  Counting is a partial-then-final hash
aggregate, so a hub holding a large share of all rows is combined map-side
before the shuffle; top-k is a ``TakeOrderedAndProject`` with no global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import as_instant, flight_date_of, instant_literal, instant_of
from contrail.functions.zones import zone_city

DEFAULT_LOOKBACK = dt.timedelta(days=1)


def recent_departures(
    gold: DataFrame,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    scheduled: Column | None = None,
) -> DataFrame:
    """Rows with a ``/`` in the departure zone, scheduled at or after ``as_of - lookback``.

    There is no upper bound, so flights scheduled after ``as_of`` count too.
    ``scheduled`` is the departure instant; by default it is read from the
    ISO text of ``dept_scheduled``.
    """
    when = instant_of("dept_scheduled") if scheduled is None else scheduled
    since = instant_literal(as_instant(as_of) - lookback)
    return gold.where(F.col("dept_timezone").contains("/") & (when >= since))


def departures_by_city(
    gold: DataFrame,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    scheduled: Column | None = None,
) -> DataFrame:
    """``city, flight_count``: recent scheduled departures per departure city."""
    recent = recent_departures(gold, as_of, lookback, scheduled)
    return recent.groupBy(zone_city("dept_timezone").alias("city")).agg(
        F.count(F.lit(1)).alias("flight_count")
    )


def busiest_cities(by_city: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most departures, ties broken by city name."""
    return by_city.orderBy(F.desc("flight_count"), F.asc("city")).limit(k)


def busiest_cities_per_day(gold: DataFrame, k: int = 3) -> DataFrame:
    """``flight_date, rank, city, flight_count``: the top ``k`` departure cities of every day.

    The ranking window runs over per-(day, city) counts, so each window
    partition holds one day's cities, however many flights the day has.
    """
    day = flight_date_of("flight_date")
    counts = (
        gold.where(F.col("dept_timezone").contains("/") & day.isNotNull())
        .groupBy(day.alias("flight_date"), zone_city("dept_timezone").alias("city"))
        .agg(F.count(F.lit(1)).alias("flight_count"))
    )
    w = Window.partitionBy("flight_date").orderBy(F.desc("flight_count"), F.asc("city"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("flight_date", "rank", "city", "flight_count")
    )


def zone_cities(gold: DataFrame) -> DataFrame:
    """``zone, city`` for every distinct departure zone name, null included."""
    return (
        gold.select(F.col("dept_timezone").alias("zone"))
        .distinct()
        .select("zone", zone_city("zone").alias("city"))
    )


def preview(table: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows with all columns, for a quick look at a table."""
    return table.limit(n)


def top_origin_countries(country_stats: DataFrame, k: int = 10) -> DataFrame:
    """``country, country_code, departures``: the ``k`` countries with most departures."""
    return (
        country_stats.where(F.col("departures").isNotNull())
        .select("country", "country_code", "departures")
        .orderBy(F.desc("departures"), F.asc("country"))
        .limit(k)
    )
