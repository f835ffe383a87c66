"""From nested bronze records to flat and typed flights.

* ``flatten_flights`` - one nested record to the 36 flat text columns.
* ``codeshare_json`` - the nested codeshare object as JSON text.
* ``type_flights`` - flat text to typed columns; markers and bad text give NULL.
* ``with_partition_keys`` - ``year``, ``month``, ``day`` of the typed date.
* ``typed_from_records`` / ``typed_from_gold_text`` - the two ways typed
  flights are made, from bronze and from the old all-text gold table.
* ``split_by_flight_date`` / ``quarantined`` - records with and without a
  usable flight date.

All of these are single projections or filters: narrow, no shuffle, and
fused into one whole-stage-codegen span with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import finite_double, flight_date_of, instant_of, missing_as_null
from contrail.schemas import (
    DELAY_COLUMNS,
    FLAT_COLUMNS,
    FLAT_SOURCES,
    PARTITION_COLUMNS,
    TIME_COLUMNS,
)

RECORD_KEYS = ("landed_file", "file_pos")

# Why a record was set aside instead of going to silver.
MISSING_DATE_REASON = "missing_flight_date"
INVALID_DATE_REASON = "invalid_flight_date"


def flat_columns(prefix: str | None = None) -> list[Column]:
    """The 36 flat text columns taken from a nested record (optionally under ``prefix``)."""
    base = f"{prefix}." if prefix else ""
    return [F.col(f"{base}{src}").alias(name) for name, src in FLAT_SOURCES]


def flatten_flights(records: DataFrame, keys: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """One row per nested record: ``keys`` then the 36 flat columns, text exactly as given.

    A null sub-object gives nulls in its columns; members not in the flat
    layout (codeshare, icao24, landing columns) are left out.
    """
    return records.select(*[F.col(k) for k in keys], *flat_columns())


def codeshare_json(records: DataFrame, keys: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """``keys`` and ``codeshared``: the codeshare object as JSON text, NULL when absent."""
    return records.select(
        *[F.col(k) for k in keys], F.to_json(F.col("flight.codeshared")).alias("codeshared")
    )


def typed_value(name: str, c: Column | None = None) -> Column:
    """The typed form of flat column ``name`` (text in ``c``, default the column itself)."""
    c = F.col(name) if c is None else c
    if name == "flight_date":
        return flight_date_of(c)
    if name in DELAY_COLUMNS:
        return finite_double(c)
    if name in TIME_COLUMNS:
        return instant_of(c)
    return missing_as_null(c)


def type_flights(flat: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed flat flights: DATE, DOUBLE delays, TIMESTAMP times, the rest STRING.

    ``None``, ``nan``, empty text and unparseable text give NULL.  ``keep``
    names extra columns carried through unchanged, in front.
    """
    return flat.select(*[F.col(k) for k in keep], *[typed_value(n).alias(n) for n in FLAT_COLUMNS])


def with_partition_keys(typed: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` (INT) of the typed ``flight_date``."""
    d = F.col("flight_date")
    return typed.withColumns(
        {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}
    )


def typed_from_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nested bronze records to typed flat flights with partition keys, in one projection."""
    typed = records.select(
        *[F.col(k) for k in keep],
        *[typed_value(name, F.col(src)).alias(name) for name, src in FLAT_SOURCES],
    )
    return with_partition_keys(typed)


def typed_from_gold_text(gold_text: DataFrame) -> DataFrame:
    """The old all-text gold table to typed flights.

    ``year``, ``month`` and ``day`` come from the typed ``flight_date``, not
    the stored month and day, which lack a year.
    """
    return with_partition_keys(type_flights(gold_text.select(*FLAT_COLUMNS)))


def valid_flight_date(c: Column | str = "flight_date") -> Column:
    """True when the text is a real ``yyyy-MM-dd`` calendar date."""
    return flight_date_of(c).isNotNull()


def quarantined(records: DataFrame, keys: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Records that cannot be partitioned: their keys, stored ``flight_date`` and a reason."""
    d = F.col("flight_date")
    reason = F.when(d.isNull(), F.lit(MISSING_DATE_REASON)).otherwise(F.lit(INVALID_DATE_REASON))
    return records.where(~valid_flight_date(d) | d.isNull()).select(
        *[F.col(k) for k in keys], d.alias("flight_date"), reason.alias("reason")
    )


def split_by_flight_date(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(usable, rejected)`` records by whether their flight date parses."""
    ok = valid_flight_date("flight_date")
    return records.where(ok), records.where(~ok | F.col("flight_date").isNull())


def silver_rows(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed flat flights of the records whose flight date parses, with ``keep`` columns in front."""
    return typed_from_records(records, keep).where(F.col("flight_date").isNotNull())


__all__ = [
    "PARTITION_COLUMNS",
    "RECORD_KEYS",
    "flatten_flights",
    "codeshare_json",
    "type_flights",
    "with_partition_keys",
    "typed_from_records",
    "typed_from_gold_text",
    "quarantined",
    "split_by_flight_date",
    "silver_rows",
]
