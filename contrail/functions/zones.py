"""Zone names: the city segment used to group departures, and local clocks.

Spark throws on an unknown zone name, so local times are computed only for
names found in the table of known zones.  That table is the zone database of
the running JVM (the rules Spark converts with), intersected with Python's
IANA database when it is available; it has a few hundred rows, so joining it
by broadcast is always safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text shown instead of a 12-hour clock when the zone is null or unknown.
INVALID_ZONE_TEXT = "Invalid TZ"


def zone_city(c: Column | str) -> Column:
    """Second ``/``-separated segment of a zone name, as given; NULL without a ``/``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.get(F.split(c, "/"), 1)


def known_zone_names(spark: SparkSession) -> list[str]:
    """Zone identifiers that both Spark's JVM and the IANA database know."""
    names: set[str] | None = None
    try:
        names = set(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    except Exception:
        names = None
    try:
        import zoneinfo

        iana = set(zoneinfo.available_timezones())
        names = iana if names is None else names & iana
    except Exception:
        pass
    if not names:
        raise RuntimeError("no zone database available")
    return sorted(names)


def known_zones(spark: SparkSession) -> DataFrame:
    """One row per known zone identifier, column ``known_zone``."""
    schema = T.StructType([T.StructField("known_zone", T.StringType(), False)])
    return spark.createDataFrame([(z,) for z in known_zone_names(spark)], schema)


def with_local_time(
    df: DataFrame,
    zone_col: str,
    at: str,
    pattern: str,
    out_col: str,
    invalid: str | None = None,
) -> DataFrame:
    """Add ``out_col``: the instant ``at`` shown in each row's zone with ``pattern``.

    Rows whose zone is null or unknown get ``invalid``.  The zone is matched
    exactly, so names are case-sensitive.
    """
    spark = df.sparkSession
    zones = F.broadcast(known_zones(spark))
    joined = df.join(zones, df[zone_col] == zones["known_zone"], "left")
    instant = F.lit(at).cast("timestamp")
    local = F.date_format(F.from_utc_timestamp(instant, F.col("known_zone")), pattern)
    value = local if invalid is None else F.coalesce(local, F.lit(invalid))
    return joined.withColumn(out_col, value).drop("known_zone")
