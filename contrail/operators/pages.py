"""API pages and topic messages.

History messages hold one page envelope ``{"pagination": {...}, "data": [...]}``;
schedule messages hold a bare JSON array of schedule records.  Decoding is
``from_json`` with a declared schema (records kept as JSON text) and
``posexplode``; cut-off text, error envelopes and empty pages simply give no
rows.  The same functions run on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.text import whole_json
from contrail.schemas import FLIGHT_RECORD, HISTORY_PAGE, RECORD_MEMBERS, SCHEDULE_RECORD

DEFAULT_DAILY_CAP = 90000
DEFAULT_PAGE_LIMIT = 1000


def parsed_page(value: Column | str = "value") -> Column:
    """The history envelope parsed from message text (NULL unless the text is one JSON object)."""
    return whole_json(value, HISTORY_PAGE)


def history_records(messages: DataFrame) -> DataFrame:
    """``msg_id, data_pos, flight_date, record`` for every element of every valid page.

    ``record`` is the element as JSON text; ``flight_date`` its date text.
    """
    page = messages.select("msg_id", parsed_page().alias("page"))
    exploded = page.select("msg_id", F.posexplode("page.data").alias("data_pos", "record"))
    return exploded.select(
        "msg_id",
        F.col("data_pos").cast("int").alias("data_pos"),
        F.get_json_object("record", "$.flight_date").alias("flight_date"),
        "record",
    )


def parse_flight_record(record: Column | str = "record") -> Column:
    """A record's JSON text parsed into the nested flight struct (every leaf as text)."""
    record = F.col(record) if isinstance(record, str) else record
    return F.from_json(record, FLIGHT_RECORD)


def nested_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records as JSON text to the nested flight layout, with ``keep`` columns in front."""
    keep = keep or []
    parsed = records.select(*keep, parse_flight_record().alias("r"))
    return parsed.select(*keep, *[F.col(f"r.{m}").alias(m) for m in RECORD_MEMBERS])


def schedule_records(messages: DataFrame) -> DataFrame:
    """``msg_id, record_pos, arr_iata, record`` for every element of every JSON-array message."""
    arr = messages.select(
        "msg_id", whole_json("value", T.ArrayType(T.StringType())).alias("records")
    )
    exploded = arr.select("msg_id", F.posexplode("records").alias("record_pos", "record"))
    return exploded.select(
        "msg_id",
        F.col("record_pos").cast("int").alias("record_pos"),
        F.get_json_object("record", "$.arrival.iataCode").alias("arr_iata"),
        "record",
    )


def parse_schedule_record(record: Column | str = "record") -> Column:
    record = F.col(record) if isinstance(record, str) else record
    return F.from_json(record, SCHEDULE_RECORD)


def page_audit(messages: DataFrame) -> DataFrame:
    """One audit row per message: where the page starts, its size and the reported total."""
    page = parsed_page()
    data = page["data"]
    return messages.select(
        "msg_id",
        "published_at",
        page["pagination"]["offset"].alias("page_offset"),
        page["pagination"]["count"].alias("page_count"),
        page["pagination"]["total"].alias("page_total"),
        F.when(data.isNotNull(), F.size(data)).alias("records"),
        data.isNotNull().alias("valid"),
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def running_total(
    rows: DataFrame, group: str, chunk: str, order: list[str], value: str, out: str
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` within ``group`` in ``order``.

    ``chunk`` must rise with ``order`` and cut a group into bounded pieces
    (an offset range, a file).  Each chunk's start is a running sum over
    per-chunk totals, and each chunk sums its own rows, so no window holds a
    whole group however large it is.
    """
    per_chunk = rows.groupBy(group, chunk).agg(F.sum(value).alias("_chunk_total"))
    by_chunk = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = per_chunk.select(
        F.col(group).alias("_g"),
        F.col(chunk).alias("_c"),
        (F.sum("_chunk_total").over(by_chunk) - F.col("_chunk_total")).alias("_start"),
    )
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumn("_within", F.sum(value).over(within))
    joined = summed.join(
        starts, summed[group].eqNullSafe(starts["_g"]) & summed[chunk].eqNullSafe(starts["_c"])
    )
    return joined.withColumn(out, F.col("_start") + F.col("_within")).drop("_g", "_c", "_start", "_within")


def daily_page_cap(messages: DataFrame, cap: int = DEFAULT_DAILY_CAP, offsets_per_chunk: int = 100000) -> DataFrame:
    """``msg_id, pull_date, ingested, taken``: the daily ingest cap applied in offset order.

    A page is taken while the flights taken before it that day are under
    ``cap``, so the last page taken may overshoot.  The page text is dropped
    before any shuffle, and the running sum is cut into offset ranges so a
    day with a large share of all pages is summed by many tasks.
    """
    count = F.coalesce(parsed_page()["pagination"]["count"], F.lit(0))
    pages = messages.select(
        "msg_id",
        "msg_offset",
        utc_date("published_at").alias("pull_date"),
        count.alias("count"),
        F.floor(F.col("msg_offset") / offsets_per_chunk).alias("chunk"),
    )
    ingested = running_total(pages, "pull_date", "chunk", ["msg_offset", "msg_id"], "count", "ingested")
    return ingested.select(
        "msg_id",
        "pull_date",
        "ingested",
        ((F.col("ingested") - F.col("count")) < cap).alias("taken"),
    )


def page_copies(messages: DataFrame) -> DataFrame:
    """``msg_id, published_at, copies``: the first copy of every distinct page text.

    Copies share identical text; they are grouped by a SHA-256 digest and
    length, so the shuffle moves 40 bytes per message instead of the page.
    The first copy is the smallest ``(msg_offset, msg_id)``.
    """
    keyed = messages.select(
        F.sha2("value", 256).alias("digest"),
        F.length("value").alias("len"),
        F.struct("msg_offset", "msg_id", "published_at").alias("m"),
    )
    first = keyed.groupBy("digest", "len").agg(
        F.min("m").alias("m"), F.count(F.lit(1)).cast("int").alias("copies")
    )
    return first.select(F.col("m.msg_id").alias("msg_id"), F.col("m.published_at"), "copies")


def first_copies(messages: DataFrame) -> DataFrame:
    """The messages themselves, first copy of each page text only."""
    kept = page_copies(messages).select("msg_id")
    return messages.join(kept, "msg_id", "left_semi")


def paginate(
    rows: DataFrame,
    group: str,
    chunk: str,
    order: str,
    item: Column,
    limit: int,
) -> DataFrame:
    """``group, page_offset, total, items``: rows of each group cut into pages of ``limit``.

    Within a group rows are ordered by ``(chunk, order)``; page ``k`` holds
    positions ``k*limit`` to ``k*limit + limit - 1``, and ``items`` is the
    page's ``item`` values in order.  ``chunk`` must split a group into
    bounded pieces (a landed file, a message): a row's position is its
    chunk's start within the group, from a running sum over per-chunk
    counts, plus its rank in the chunk.  So no window ever holds a whole
    group, however large, and only the final grouping collects rows, at most
    ``limit`` per page.  A null group is one group.
    """
    keyed = rows.select(F.col(group).alias("g"), F.col(chunk).alias("c"), F.col(order).alias("o"), item.alias("item"))
    per_chunk = keyed.groupBy("g", "c").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("g").orderBy("c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = per_chunk.select(
        F.col("g").alias("s_g"),
        F.col("c").alias("s_c"),
        (F.sum("n").over(running) - F.col("n")).alias("start"),
        F.sum("n").over(Window.partitionBy("g")).alias("total"),
    )
    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy("g", "c").orderBy("o")) - 1)
    placed = ranked.join(
        starts, ranked["g"].eqNullSafe(starts["s_g"]) & ranked["c"].eqNullSafe(starts["s_c"])
    ).withColumn("pos", F.col("start") + F.col("rank"))
    paged = placed.withColumn("page_offset", (F.floor(F.col("pos") / limit) * limit).cast("bigint"))
    return paged.groupBy(F.col("g").alias(group), "page_offset").agg(
        F.first("total").alias("total"),
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "item"))), lambda it: it["item"]).alias("items"),
    )


def history_pages(records: DataFrame, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """``flight_date, page_offset, value``: bronze records served as history pages.

    Records are grouped by ``flight_date`` text (null is one group) and
    ordered by ``(landed_file, file_pos)``; each page is a JSON envelope with
    pagination and the page's records as nested objects.
    """
    members = F.struct(*[F.col(m) for m in RECORD_MEMBERS])
    pages = paginate(records, "flight_date", "landed_file", "file_pos", members, limit)
    envelope = F.struct(
        F.struct(
            F.lit(limit).cast("bigint").alias("limit"),
            F.col("page_offset").alias("offset"),
            F.size("items").cast("bigint").alias("count"),
            F.col("total").alias("total"),
        ).alias("pagination"),
        F.col("items").alias("data"),
    )
    return pages.select("flight_date", "page_offset", F.to_json(envelope).alias("value"))
