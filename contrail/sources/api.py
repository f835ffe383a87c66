"""Pages of the flight API, fetched by Spark tasks.

The first page of every question says how many records there are.  From that,
and from the caller's limit if there is one, follow all other offsets, and
separate tasks fetch them, so a busy day does not wait for one task.  Pages
are written as they arrive and read back, because reading them again from the
service would spend its quota twice.  A page that fails raises, so a run never
reports success with part of a day missing.

``get`` is any picklable function of a path and its parameters that returns
the answer's text; ``LiveApi`` asks the real service.
"""

from __future__ import annotations

import os
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Get = Callable[[str, dict[str, str]], str]


@dataclass(frozen=True)
class LiveApi:
    """The service over HTTPS; each executor reads the access key from ``key_env``."""

    base_url: str
    key_env: str = "FLIGHT_API_KEY"
    timeout_s: float = 30.0

    def __call__(self, path: str, params: dict[str, str]) -> str:
        query = urllib.parse.urlencode({**params, "access_key": os.environ[self.key_env]})
        with urllib.request.urlopen(f"{self.base_url.rstrip('/')}/{path}?{query}", timeout=self.timeout_s) as answer:
            return answer.read().decode("utf-8")


def _fetch(questions: DataFrame, get: Get, path: str, limit: int, folder: str) -> DataFrame:
    """Ask for the page at each row's ``page_offset``, one task for each, and keep the answers in ``folder``."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                params = {**dict(row["params"]), "limit": str(limit), "offset": str(row["page_offset"])}
                yield row.to_frame().T.assign(payload=get(path, params))

    schema = "flight_date string, airport string, params map<string,string>, page_offset long, payload string"
    asked = questions.repartition("flight_date", "airport", "page_offset")
    asked.mapInPandas(ask, schema).write.parquet(folder)
    return questions.sparkSession.read.parquet(folder)


def _all_pages(questions: DataFrame, get: Get, path: str, limit: int, most: int | None, folder: str) -> DataFrame:
    first = _fetch(questions.withColumn("page_offset", F.lit(0).cast("long")), get, path, limit, f"{folder}/first")
    total = F.coalesce(F.get_json_object("payload", "$.pagination.total").cast("long"), F.lit(0))
    end = F.least(total, F.lit(most)) if most is not None else total
    later = first.where(end > limit).withColumn("page_offset", F.explode(F.sequence(F.lit(limit), end - 1, F.lit(limit))))
    rest = _fetch(later.drop("payload"), get, path, limit, f"{folder}/rest")
    return first.unionByName(rest)


def history_pages(
    spark: SparkSession, get: Get, start: str, end: str, folder: str, limit: int = 1000, daily_cap: int | None = None
) -> DataFrame:
    """``flight_date, page_offset, payload`` for every date from ``start`` to ``end``.

    With a ``daily_cap``, a page is fetched while the records before it that
    day are under the cap.
    """
    days = F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))).cast("array<string>"))
    questions = spark.range(1).select(days.alias("flight_date"), F.lit(None).cast("string").alias("airport"))
    questions = questions.withColumn("params", F.create_map(F.lit("flight_date"), "flight_date"))
    pages = _all_pages(questions, get, "flights", limit, daily_cap, folder)
    return pages.select("flight_date", "page_offset", "payload")


def schedule_pages(
    airports: DataFrame, get: Get, flight_date: str, folder: str, limit: int = 1000, max_pages: int | None = None
) -> DataFrame:
    """``airport, flight_date, page_offset, payload``: arrivals on one date at each of ``airports`` (``airport``).

    ``payload`` is the bare array of records, as the schedule topic carries it.
    """
    fixed = {"type": "arrival", "date": flight_date}
    params = F.create_map(F.lit("iataCode"), "airport", *[F.lit(x) for pair in fixed.items() for x in pair])
    questions = airports.select(F.lit(flight_date).alias("flight_date"), "airport", params.alias("params"))
    pages = _all_pages(questions, get, "flightsFuture", limit, max_pages and max_pages * limit, folder)
    records = F.get_json_object("payload", "$.data").alias("payload")
    return pages.select("airport", "flight_date", "page_offset", records)
