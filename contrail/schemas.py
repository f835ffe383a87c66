"""Declared schemas of the flight data at every boundary.

Nested records are declared with every leaf as STRING so that one bad value
costs one cell, not one record; typing happens later, column by column.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


DEPARTURE = _strings(
    "airport", "timezone", "iata", "icao", "terminal", "gate", "delay",
    "scheduled", "estimated", "actual", "estimated_runway", "actual_runway",
)
ARRIVAL = _strings(
    "airport", "timezone", "iata", "icao", "terminal", "gate", "baggage", "delay",
    "scheduled", "estimated", "actual", "estimated_runway", "actual_runway",
)
AIRLINE = _strings("name", "iata", "icao")
CODESHARED = _strings(
    "airline_name", "airline_iata", "airline_icao", "flight_number", "flight_iata", "flight_icao",
)
FLIGHT = T.StructType(
    [
        T.StructField("number", T.StringType()),
        T.StructField("iata", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("codeshared", CODESHARED),
    ]
)
AIRCRAFT = _strings("registration", "iata", "icao", "icao24")

# The nested flight record as the flight API sends it.
FLIGHT_RECORD = T.StructType(
    [
        T.StructField("flight_date", T.StringType()),
        T.StructField("flight_status", T.StringType()),
        T.StructField("departure", DEPARTURE),
        T.StructField("arrival", ARRIVAL),
        T.StructField("airline", AIRLINE),
        T.StructField("flight", FLIGHT),
        T.StructField("aircraft", AIRCRAFT),
    ]
)

# The seven nested members of a flight record, in API order.
RECORD_MEMBERS = [f.name for f in FLIGHT_RECORD.fields]

# One history-topic message: a page envelope around flight records.  Records
# stay JSON text here; they are parsed with FLIGHT_RECORD where needed.
PAGINATION = T.StructType(
    [
        T.StructField("limit", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)
HISTORY_PAGE = T.StructType(
    [
        T.StructField("pagination", PAGINATION),
        T.StructField("data", T.ArrayType(T.StringType())),
    ]
)

# One schedule record of the upcoming-arrivals topic (a bare JSON array of these).
SCHEDULE_RECORD = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("departure", _strings("iataCode", "icaoCode", "scheduledTime")),
        T.StructField("arrival", _strings("iataCode", "icaoCode", "terminal", "scheduledTime")),
        T.StructField("airline", _strings("name", "iataCode", "icaoCode")),
        T.StructField("flight", _strings("number", "iataNumber", "icaoNumber")),
    ]
)

# Message tables of both topics.
MESSAGE = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Flat flight columns in stored order, each with the nested leaf it comes from.
FLAT_SOURCES: list[tuple[str, str]] = [
    ("flight_date", "flight_date"),
    ("flight_status", "flight_status"),
    ("dept_airport", "departure.airport"),
    ("dept_timezone", "departure.timezone"),
    ("dept_airport_iata", "departure.iata"),
    ("dept_airport_icao", "departure.icao"),
    ("dept_airport_term", "departure.terminal"),
    ("dept_airport_gate", "departure.gate"),
    ("dept_airport_delay", "departure.delay"),
    ("dept_scheduled", "departure.scheduled"),
    ("dept_estimated", "departure.estimated"),
    ("dept_actual", "departure.actual"),
    ("dept_est_runway", "departure.estimated_runway"),
    ("dept_act_runway", "departure.actual_runway"),
    ("arr_airport", "arrival.airport"),
    ("arr_timezone", "arrival.timezone"),
    ("arr_airport_iata", "arrival.iata"),
    ("arr_airport_icao", "arrival.icao"),
    ("arr_airport_term", "arrival.terminal"),
    ("arr_airport_gate", "arrival.gate"),
    ("arr_baggage", "arrival.baggage"),
    ("arr_scheduled", "arrival.scheduled"),
    ("arr_delay", "arrival.delay"),
    ("arr_estimated", "arrival.estimated"),
    ("arr_actual", "arrival.actual"),
    ("arr_est_runway", "arrival.estimated_runway"),
    ("arr_act_runway", "arrival.actual_runway"),
    ("airline_name", "airline.name"),
    ("airline_iata", "airline.iata"),
    ("airline_icao", "airline.icao"),
    ("flight_number", "flight.number"),
    ("flight_iata", "flight.iata"),
    ("flight_icao", "flight.icao"),
    ("aircraft_reg", "aircraft.registration"),
    ("aircraft_iata", "aircraft.iata"),
    ("aircraft_icao", "aircraft.icao"),
]
FLAT_COLUMNS = [name for name, _ in FLAT_SOURCES]

DELAY_COLUMNS = ["dept_airport_delay", "arr_delay"]
TIME_COLUMNS = [
    "dept_scheduled", "dept_estimated", "dept_actual", "dept_est_runway", "dept_act_runway",
    "arr_scheduled", "arr_estimated", "arr_actual", "arr_est_runway", "arr_act_runway",
]
PARTITION_COLUMNS = ["year", "month", "day"]


def typed_type(column: str) -> T.DataType:
    """The stored type of a flat flight column once typed."""
    if column == "flight_date":
        return T.DateType()
    if column in DELAY_COLUMNS:
        return T.DoubleType()
    if column in TIME_COLUMNS:
        return T.TimestampType()
    return T.StringType()


TYPED_FLIGHT = T.StructType(
    [T.StructField(c, typed_type(c)) for c in FLAT_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
)

# The thirteen model columns projected from gold, with their gold sources.
MODEL_SOURCES: list[tuple[str, str]] = [
    ("flight_date", "flight_date"),
    ("airline", "airline_name"),
    ("dep_airport", "dept_airport_iata"),
    ("arr_airport", "arr_airport_iata"),
    ("dept_timezone", "dept_timezone"),
    ("arr_timezone", "arr_timezone"),
    ("dept_scheduled", "dept_scheduled"),
    ("dept_estimated", "dept_estimated"),
    ("arr_scheduled", "arr_scheduled"),
    ("dept_airport_delay", "dept_airport_delay"),
    ("arr_delay", "arr_delay"),
    ("month", "month"),
    ("day", "day"),
]
MODEL_COLUMNS = [name for name, _ in MODEL_SOURCES]
CATEGORY_COLUMNS = ["airline", "dep_airport", "arr_airport"]
NUMERIC_FEATURES = ["month", "day", "dep_hour", "arr_hour"]
SCHEDULE_FEATURES = ["airline", "dep_airport", "arr_airport", "dep_hour", "arr_hour", "month", "day"]
