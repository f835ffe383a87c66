"""Reading typed values out of the text the API and the old loader wrote.

All of these are ``try_``-style: bad text gives NULL instead of failing the
task, so one dirty cell never costs a record or a job under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text the old all-string loader wrote for a missing value.
MISSING_MARKERS = ["None", "nan", ""]

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Calendar dates and ISO-8601 instants as the API writes them.
DATE_FORMAT = "yyyy-MM-dd"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: Column | str) -> Column:
    """The text as given, or NULL for the missing-value markers."""
    c = _col(c)
    return F.when(~c.isin(MISSING_MARKERS), c)


nonmissing_text = missing_as_null


def finite_double(c: Column | str) -> Column:
    """A DOUBLE from plain decimal text; NULL for markers, NaN, infinities and other text."""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(
        c.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))),
        value,
    )


def flight_date_of(c: Column | str) -> Column:
    """A DATE from strict ``yyyy-MM-dd`` text; NULL for anything else, impossible days included."""
    return F.try_to_date(_col(c), DATE_FORMAT)


def instant_of(c: Column | str) -> Column:
    """The TIMESTAMP instant of ISO text with an offset, such as ``2025-10-01T05:05:00+00:00``."""
    return F.try_to_timestamp(_col(c), F.lit(INSTANT_FORMAT))


def as_instant(value: str | dt.datetime) -> dt.datetime:
    """An aware UTC datetime from ISO text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_literal(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal of an instant, independent of the session time zone."""
    return F.lit(as_instant(value).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")).cast("timestamp")


def whole_json(c: Column | str, schema: T.DataType) -> Column:
    """A value parsed from text that is one JSON value and nothing else; NULL for other text.

    ``from_json`` stops after the first value and never sees what follows.
    Inside an object the next member can only be read if nothing does.
    """
    inside = T.StructType([T.StructField("value", schema), T.StructField("whole", T.BooleanType())])
    parsed = F.from_json(F.concat(F.lit('{"value":'), _col(c), F.lit(',"whole":true}')), inside)
    return F.when(parsed["whole"], parsed["value"])
