"""Clock text and hours.

Scheduled instants are shown on the UTC clock.  The arithmetic works on epoch
seconds, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed whole number, the hour part of schedule clock text.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: Column | str) -> Column:
    """Hour 0 to 23 of an instant on the UTC clock, as INT."""
    seconds = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int")


def utc_clock(ts: Column | str) -> Column:
    """``HH:mm`` of an instant on the UTC clock."""
    seconds = F.unix_seconds(_col(ts))
    hour = F.floor(F.pmod(seconds, F.lit(86400)) / 3600)
    minute = F.floor(F.pmod(seconds, F.lit(3600)) / 60)
    return F.concat(
        F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0")
    )


def clock_text_hour(c: Column | str) -> Column:
    """The integer written before the first ``:`` of clock text (the whole text without one).

    NULL for null text, text under two characters, or a part that is not a
    whole number.  There is no range check: ``25:40`` gives 25, ``0730`` 730.
    """
    c = _col(c)
    part = F.substring_index(c, ":", 1)
    return F.when((F.length(c) >= 2) & part.rlike(WHOLE_NUMBER_PATTERN), part.try_cast("int"))
