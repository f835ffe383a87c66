"""Column builders: each returns a Spark ``Column`` evaluated JVM-side."""

from contrail.functions.text import (
    finite_double,
    flight_date_of,
    instant_of,
    missing_as_null,
    nonmissing_text,
)
from contrail.functions.zones import zone_city
from contrail.functions.clock import clock_text_hour, utc_clock, utc_hour

__all__ = [
    "finite_double",
    "flight_date_of",
    "instant_of",
    "missing_as_null",
    "nonmissing_text",
    "zone_city",
    "clock_text_hour",
    "utc_clock",
    "utc_hour",
]
