"""Flights that a topic reports again: the newest report of each, ready to replace what gold holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.flatten import typed_from_records
from contrail.operators.pages import nested_records, parsed_page
from contrail.schemas import TYPED_FLIGHT

# What names a flight in gold: its day, its code and where it leaves.
FLIGHT_NAME = ["flight_date", "flight_iata", "dept_airport_iata"]
# The latest report counts, then the larger message id, then the later place in its page.
REPORT_ORDER = ["published_at", "msg_id", "data_pos"]


def _named():
    return F.concat(*[F.col(c).cast("string") for c in FLIGHT_NAME]).isNotNull()


def reported_flights(messages: DataFrame) -> DataFrame:
    """Every record of every valid page as a typed flight, behind ``published_at, msg_id, data_pos``."""
    records = messages.select("published_at", "msg_id", F.posexplode(parsed_page()["data"]).alias("data_pos", "record"))
    return typed_from_records(nested_records(records, REPORT_ORDER), REPORT_ORDER)


def newest_flights(reports: DataFrame) -> DataFrame:
    """One typed row per named flight, whole from its newest report, nulls included."""
    flight = F.struct(*TYPED_FLIGHT.fieldNames())
    newest = reports.where(_named()).groupBy(*FLIGHT_NAME).agg(F.max_by(flight, F.struct(*REPORT_ORDER)).alias("flight"))
    return newest.select("flight.*")


def unnamed_reports(reports: DataFrame) -> DataFrame:
    """Where the reports are that name no flight, and what they have of a name."""
    return reports.where(~_named()).select(*REPORT_ORDER, *FLIGHT_NAME)
