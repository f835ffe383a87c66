"""Aircraft rotations: the legs an aircraft flies one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEG = ["flight_status", "dept_airport_iata", "arr_airport_iata", "arr_scheduled", "arr_delay"]


def aircraft_legs(typed: DataFrame, version: list[str]) -> DataFrame:
    """One row per aircraft and scheduled departure, from the record with the greatest ``version``.

    Codeshares and pages landed twice repeat a leg.  Cancelled legs are left
    out, as are records without an aircraft or a scheduled time.
    """
    known = typed.where("aircraft_reg IS NOT NULL AND dept_scheduled IS NOT NULL AND arr_scheduled IS NOT NULL")
    newest = F.max_by(F.struct(*_LEG), F.struct(*version)).alias("leg")
    legs = known.groupBy("aircraft_reg", "dept_scheduled").agg(newest).select("aircraft_reg", "dept_scheduled", "leg.*")
    return legs.where(~F.lower(F.coalesce("flight_status", F.lit(""))).eqNullSafe("cancelled"))


def rotations(legs: DataFrame, most_hours: int = 24) -> DataFrame:
    """Each leg with its place in the rotation and the delay that the leg before it brought.

    A rotation ends where the next departure is more than ``most_hours`` after
    the scheduled arrival.  Windows hold the legs of one aircraft, of which
    there are a few a day.
    """
    by_time = Window.partitionBy("aircraft_reg").orderBy("dept_scheduled")
    arrived = F.lag("arr_scheduled").over(by_time)
    goes_on = F.col("dept_scheduled") <= arrived + F.make_dt_interval(hours=F.lit(most_hours))
    start = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("dept_scheduled"))
    started = legs.withColumn("before", F.lag("arr_delay").over(by_time)).withColumn("start", start)
    started = started.withColumn("rotation_start", F.last("start", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    within = Window.partitionBy("aircraft_reg", "rotation_start").orderBy("dept_scheduled")
    return started.select(
        "aircraft_reg",
        "dept_scheduled",
        "dept_airport_iata",
        "arr_airport_iata",
        "arr_delay",
        "rotation_start",
        F.row_number().over(within).alias("leg_no"),
        F.when(F.col("start").isNull(), F.col("before")).alias("incoming_delay"),
    )
