"""Web archives (WARC) compressed with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary, and each
record after it is one frame, so a reader can start at any record.  Spark's own
text writer and binary reader move the bytes, so archives can be in any store
that Spark reaches; the writer's line separator is an empty skippable frame,
which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, problem string"


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = "" if page_id is None else page_id
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, sample: int = 500) -> None:
    """Write a record for every page to archives in a new ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id is stored and the others revisit it; shorter ones are all
    stored.  A null html is an empty payload.  Rows that repeat an id and a
    payload are all stored if theirs is the largest id, and pages without an id
    are stored unless another page has their payload.  Each archive's
    dictionary is trained on its first ``sample`` pages.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    read = pages.select(F.col("page_id").cast("long"), "url", payload.cast("binary").alias("payload"))
    read = read.withColumn("same", F.sha1("payload"))
    stored = read.where(F.octet_length("payload") >= least_bytes).groupBy("same").agg(F.max("page_id").alias("stored"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            rows = zip(*(batch[name] for name in ("page_id", "url", "payload", "stored")))
            if packer is None and len(batch):
                samples = [p.as_py()[:100_000] for p in batch["payload"][:sample]]
                try:
                    dictionary = zstandard.train_dictionary(32_768, samples)
                except zstandard.ZstdError:  # too few or too short pages to learn from
                    dictionary = zstandard.ZstdCompressionDict(b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n")
                content = dictionary.as_bytes()
                packer = zstandard.ZstdCompressor(level=6, dict_data=dictionary, write_checksum=True)
                yield pa.record_batch([pa.array([struct.pack("<II", DICTIONARY_FRAME, len(content)) + content])], ["frame"])
            for row in rows:
                page_id, url, content, first = (v.as_py() for v in row)
                revisit = first is not None and first != page_id
                yield pa.record_batch([pa.array([packer.compress(_record(page_id, url, content, first, revisit, date))])], ["frame"])

    joined = read.join(stored, "same", "left").select("page_id", "url", "payload", "stored")
    written = joined.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
    written.write.option("lineSep", SEPARATOR).text(folder)


def records(archive: bytes) -> Iterator[bytes]:
    """The records of one archive, decoded a frame at a time."""
    at, unpacker = 0, zstandard.ZstdDecompressor()
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at) if at + 8 <= len(archive) else (None, 0)
        if magic in SKIPPABLE:
            if at == 0 and magic == DICTIONARY_FRAME:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8 : 8 + size]))
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the last record is cut off")
            piece = archive[at : at + 65_536]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse(record: bytes) -> dict:
    """The fields of a record, with ``problem`` saying what is wrong with it, if anything."""
    head, _, rest = record.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    if not first.startswith("WARC/") or not size.isdigit():
        return {"problem": "no WARC header or length"}
    block = rest[: int(size)]
    http, _, payload = block.partition(b"\r\n\r\n")
    full = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    ids = [re.search(r"urn:page:(-?\d+)>", fields.get(k, "")) for k in ("warc-record-id", "warc-refers-to")]
    out = {
        "page_id": ids[0] and int(ids[0][1]),
        "url": re.sub("%(25|[01][0-9A-F]|20|7F)", lambda m: chr(int(m[1], 16)), fields["warc-target-uri"]) if "warc-target-uri" in fields else None,
        "record_type": fields.get("warc-type"),
        "refers_to": ids[1] and int(ids[1][1]),
        "payload_bytes": full and int(full[1]),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
        "payload": None if fields.get("warc-type") == "revisit" else payload,
    }
    if len(block) != int(size) or rest[int(size) :] != b"\r\n\r\n":
        out["problem"] = "its length differs from its header"
    elif out["payload"] is not None and (len(payload) != out["payload_bytes"] or digest(payload) != out["payload_digest"]):
        out["problem"] = "its payload differs from its digest or length"
    return out


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``; ``problem`` is null where all is well."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string()]
        for batch in batches:
            for content in batch["content"]:
                for record in records(content.as_py()):
                    found = parse(record)
                    yield pa.record_batch([pa.array([found.get(n)], k) for n, k in zip(names, kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(rows, RECORD)
