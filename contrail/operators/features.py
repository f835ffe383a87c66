"""Model features from gold and from the schedule.

Training stages, each one lazy projection or filter over gold:

1. ``model_columns`` - the 13 model columns; ``labelled`` keeps rows with a label.
2. ``cast_delays`` - both delays as DOUBLE, no rows dropped.
3. ``with_clock_features`` - UTC clock text and hour of the scheduled times.

Forecast inputs come from schedule records with ``schedule_features``.
Route features (``route_lag_delay``, ``route_rolling_delay``) summarise a
route's earlier days; their windows run over per-(route, day) aggregates, so
each window partition holds one route's days however busy the route is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.clock import clock_text_hour, utc_clock, utc_hour
from contrail.functions.text import finite_double, flight_date_of, instant_of, missing_as_null
from contrail.operators.pages import parse_schedule_record
from contrail.schemas import MODEL_SOURCES

DEFAULT_HORIZON_DAYS = 8


def model_columns(gold_text: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 13 model columns of gold, text as stored, renamed for the model."""
    keep = keep or []
    return gold_text.select(*keep, *[F.col(src).alias(name) for name, src in MODEL_SOURCES])


def labelled(rows: DataFrame) -> DataFrame:
    """Rows whose ``arr_delay`` is a finite number (text or DOUBLE)."""
    label = F.col("arr_delay")
    if dict(rows.dtypes)["arr_delay"] == "string":
        return rows.where(finite_double(label).isNotNull())
    return rows.where(label.isNotNull() & ~F.isnan(label))


def cast_delays(rows: DataFrame) -> DataFrame:
    """Both delay columns as DOUBLE; bad text and markers give NULL, no row is dropped."""
    return rows.withColumns(
        {
            "dept_airport_delay": finite_double("dept_airport_delay"),
            "arr_delay": finite_double("arr_delay"),
        }
    )


def with_clock_features(rows: DataFrame) -> DataFrame:
    """Add ``dep_time, arr_time`` (``HH:mm``) and ``dep_hour, arr_hour`` on the UTC clock."""
    dep = instant_of("dept_scheduled")
    arr = instant_of("arr_scheduled")
    return rows.withColumns(
        {
            "dep_time": utc_clock(dep),
            "arr_time": utc_clock(arr),
            "dep_hour": utc_hour(dep),
            "arr_hour": utc_hour(arr),
        }
    )


def flight_inputs(typed: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the seven model inputs of typed flights, as the model learned them from gold."""
    return typed.select(
        *keep,
        F.col("airline_name").alias("airline"),
        F.col("dept_airport_iata").alias("dep_airport"),
        F.col("arr_airport_iata").alias("arr_airport"),
        utc_hour("dept_scheduled").alias("dep_hour"),
        utc_hour("arr_scheduled").alias("arr_hour"),
        "month",
        "day",
    )


def target_date_of(as_of: str | dt.date, horizon_days: int = DEFAULT_HORIZON_DAYS) -> dt.date:
    """The date a forecast run is for: ``as_of`` plus the horizon."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    return as_of + dt.timedelta(days=horizon_days)


def schedule_features(
    records: DataFrame, as_of: str | dt.date, horizon_days: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """The seven model inputs of each schedule record, stamped with its target date.

    ``records`` has ``msg_id, record_pos, record`` (record as JSON text).  The
    hours are read from the clock text as written; the month and day are
    those of the target date, which travels with every row.
    """
    target = target_date_of(as_of, horizon_days)
    r = parse_schedule_record("record")
    td = F.lit(target)
    return records.select(
        "msg_id",
        "record_pos",
        r["airline"]["name"].alias("airline"),
        r["departure"]["iataCode"].alias("dep_airport"),
        r["arrival"]["iataCode"].alias("arr_airport"),
        clock_text_hour(r["departure"]["scheduledTime"]).alias("dep_hour"),
        clock_text_hour(r["arrival"]["scheduledTime"]).alias("arr_hour"),
        F.month(td).alias("month"),
        F.dayofmonth(td).alias("day"),
        td.alias("target_date"),
    )


def route_days(typed_gold: DataFrame) -> DataFrame:
    """Per route and flight day: ``flights``, and the sum and count of non-null delays."""
    dep, arr = F.col("dept_airport_iata"), F.col("arr_airport_iata")
    return (
        typed_gold.where(dep.isNotNull() & arr.isNotNull() & F.col("flight_date").isNotNull())
        .groupBy(dep.alias("dep_airport"), arr.alias("arr_airport"), "flight_date")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("arr_delay").alias("delay_sum"),
            F.count("arr_delay").alias("delay_n"),
        )
        .withColumn("day_no", F.unix_date("flight_date"))
    )


def _route_window() -> Window:
    return Window.partitionBy("dep_airport", "arr_airport").orderBy("day_no")


def route_lag_delay(typed_gold: DataFrame, gap_days: int = 9) -> DataFrame:
    """A route's mean arrival delay on its latest earlier day at least ``gap_days`` back."""
    days = route_days(typed_gold)
    w = _route_window().rangeBetween(Window.unboundedPreceding, -gap_days)
    counted = F.when(
        F.col("delay_n") > 0,
        F.struct(F.col("day_no"), F.col("flight_date"), (F.col("delay_sum") / F.col("delay_n")).alias("mean")),
    )
    lag = F.max(counted).over(w)
    return days.select(
        "dep_airport",
        "arr_airport",
        "flight_date",
        "flights",
        lag["flight_date"].alias("lag_date"),
        lag["mean"].alias("lag_mean_delay"),
    )


def route_rolling_delay(typed_gold: DataFrame, days_back: int = 7, gap_days: int = 9) -> DataFrame:
    """A route's mean arrival delay over ``days_back`` days ending ``gap_days`` earlier.

    Each flight weighs the same: the mean is the window's delay sum over its
    delay count.
    """
    days = route_days(typed_gold)
    w = _route_window().rangeBetween(-(gap_days + days_back - 1), -gap_days)
    n = F.coalesce(F.sum("delay_n").over(w), F.lit(0))
    total = F.sum("delay_sum").over(w)
    return days.select(
        "dep_airport",
        "arr_airport",
        "flight_date",
        "flights",
        n.alias("rolling_flights"),
        F.when(n > 0, total / n).alias("rolling_mean_delay"),
    )


ROUTE_KEYS = ["dep_airport", "arr_airport", "flight_date"]


def route_delay_windows(typed_gold: DataFrame, days_back: int = 7, gap_days: int = 9) -> DataFrame:
    """Per route and day: the lag and the rolling delay features, from one window pass."""
    days = route_days(typed_gold)
    lag_w = _route_window().rangeBetween(Window.unboundedPreceding, -gap_days)
    roll_w = _route_window().rangeBetween(-(gap_days + days_back - 1), -gap_days)
    counted = F.when(
        F.col("delay_n") > 0,
        F.struct(F.col("day_no"), (F.col("delay_sum") / F.col("delay_n")).alias("mean")),
    )
    n = F.coalesce(F.sum("delay_n").over(roll_w), F.lit(0))
    return days.select(
        *ROUTE_KEYS,
        F.max(counted).over(lag_w)["mean"].alias("lag_mean_delay"),
        n.alias("rolling_flights"),
        F.when(n > 0, F.sum("delay_sum").over(roll_w) / n).alias("rolling_mean_delay"),
    )


def route_delay_features(typed_gold: DataFrame, days_back: int = 7, gap_days: int = 9) -> DataFrame:
    """Labelled flights with their route's lag and rolling delay features.

    The features are one row per route and day, so the join matches each
    flight to one row; adaptive execution picks broadcast or sort-merge from
    the measured size and splits a skewed route-day.
    """
    rows = typed_gold.where(
        F.col("arr_delay").isNotNull()
        & F.col("dept_airport_iata").isNotNull()
        & F.col("arr_airport_iata").isNotNull()
        & F.col("flight_date").isNotNull()
    ).select(
        F.col("dept_airport_iata").alias("dep_airport"),
        F.col("arr_airport_iata").alias("arr_airport"),
        "flight_date",
        "flight_number",
        "arr_delay",
    )
    return rows.join(route_delay_windows(typed_gold, days_back, gap_days), ROUTE_KEYS, "left")


ROUTE_DELAYS = ["lag_mean_delay", "rolling_mean_delay"]


def with_route_delays(rows: DataFrame, typed_gold: DataFrame) -> DataFrame:
    """Model rows with their route's lag and rolling delay as of nine days before the flight.

    Every row stays; both delays are null for a row without a route or a date,
    or on a route without earlier flights.
    """
    known = route_delay_windows(typed_gold).select(
        F.col("dep_airport").alias("_dep"), F.col("arr_airport").alias("_arr"), F.col("flight_date").alias("_date"), *ROUTE_DELAYS
    )
    same = (
        (missing_as_null("dep_airport") == F.col("_dep"))
        & (missing_as_null("arr_airport") == F.col("_arr"))
        & (flight_date_of("flight_date") == F.col("_date"))
    )
    return rows.join(known, same, "left").drop("_dep", "_arr", "_date")
