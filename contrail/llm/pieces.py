"""Texts as numbers of words, so that work on words is done once for each distinct one.

The documents of a task are cut into pieces of a few megabytes.  A piece lists
its distinct words once, and its texts refer to them by number.  The words of all
pieces then meet by hash, where each distinct one is looked at once, and what is
found goes back to the pieces that have it.  Words travel packed, once a piece
instead of once an occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a piece, unless one text has more, and bytes that are split into words at once.
PIECE_BYTES, STEP = 16 << 20, 1 << 20
_WHITE = re.compile(rb"[\x20\x09-\x0D]")


class _Numbers(dict):
    """Numbers words as they are asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a megabyte at a time; A-Z count as a-z."""
    start = 0
    while start < len(text):
        white = _WHITE.search(text, start + STEP)
        end = white.start() if white else len(text)
        yield text[start:end].lower().split()
        start = end


def _packed(content: bytes) -> pa.Array:
    return pa.array([zstandard.compress(content, 1)])


def _piece(batch: pa.RecordBatch, keep: list[str], ends: bool) -> pa.RecordBatch:
    numbers, lengths, found = _Numbers(), [], [np.empty(0, np.uint32)]
    for text in batch["text"]:
        parts = [np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)) for words in _words(text.as_py())]
        if ends:
            parts.append(np.array([numbers[b""]], np.uint32))
        lengths.append(sum(map(len, parts)))
        found += parts
    rows = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), pa.StructArray.from_arrays([batch[c] for c in keep], keep))
    packed = [np.array(lengths, np.uint32).tobytes(), np.concatenate(found).tobytes(), b" ".join(numbers)]
    return pa.record_batch([rows, *map(_packed, packed)], ["rows", "lengths", "numbers", "words"])


def in_pieces(documents: DataFrame, keep: list[str], ends: bool = False) -> DataFrame:
    """The texts of ``documents`` in pieces, written to the shared folder.

    Columns: ``piece`` (its id), ``rows`` (the columns ``keep`` of its
    documents), ``lengths`` (words of each), ``numbers`` (of all their words,
    one text after the other) and ``words`` (lower-case, by number), the last
    three packed.  With
    ``ends``, an empty word ends each text.  A null text has no words.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(batch):
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + PIECE_BYTES, "right")))
                yield _piece(batch.slice(start, end - start), keep, ends)
                start = end

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    read = documents.select(*keep, text)
    kinds = ", ".join(f"{c}: {read.schema[c].dataType.simpleString()}" for c in keep)
    schema = f"rows array<struct<{kinds}>>, lengths binary, numbers binary, words binary"
    return read.mapInArrow(pieces, schema).withColumn("piece", F.monotonically_increasing_id()).checkpoint()


def numbers_of(value: pa.Scalar) -> np.ndarray:
    """The lengths or numbers of a piece."""
    return np.frombuffer(zstandard.decompress(value.as_py()), np.uint32).astype(np.int64)


def words_of(value: pa.Scalar) -> list[bytes]:
    """The words of a piece by number."""
    return zstandard.decompress(value.as_py()).split(b" ")


def hashed(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, from zero up."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) >> 1 for w in words), np.int64, len(words))


MET = "part int, piece long, at binary, n binary, words binary"


def met_words(pieces: DataFrame, but: str | None = None) -> DataFrame:
    """The words of all pieces, packed by ``part``, a hash of the word: its numbers ``at``, and how often it occurs.

    Texts whose column ``but`` is true do not count.
    """
    parts = pieces.count() // 2 + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, own, lengths, numbers, words in zip(*(batch[c] for c in ("piece", "rows", "lengths", "numbers", "words"))):
                words, numbers = words_of(words), numbers_of(numbers)
                if but:
                    counted = ~np.array(own.values.field(but).to_pylist(), bool)
                    numbers = numbers[np.repeat(counted, numbers_of(lengths))]
                n = np.bincount(numbers, minlength=len(words))
                part = hashed(words) % parts
                order = np.argsort(part, kind="stable")
                for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                    at = np.array(sorted(at, key=words.__getitem__), np.int64)  # words in order pack better
                    packed = (at.astype(np.uint32).tobytes(), n[at].astype(np.uint32).tobytes(), b" ".join([words[k] for k in at]))
                    keys = [pa.array([part[at[0]]], pa.int32()), pa.array([piece.as_py()])]
                    yield pa.record_batch([*keys, *map(_packed, packed)], ["part", "piece", "at", "n", "words"])

    return pieces.mapInArrow(rows, MET)


def distinct_words(table: pa.Table) -> tuple[list[bytes], np.ndarray, list[np.ndarray]]:
    """The distinct words of a part, how often each occurs, and which of them every row holds."""
    numbers = _Numbers()
    held = [np.array([numbers[w] for w in words_of(words)], np.int64) for words in table["words"]]
    n = np.zeros(len(numbers), np.int64)
    for which, times in zip(held, table["n"]):
        n[which] += numbers_of(times)
    return list(numbers), n, held


def with_found(pieces: DataFrame, met: DataFrame, find: Callable[[list[bytes], np.ndarray], list[bytes]]) -> DataFrame:
    """Pieces with ``found``: what ``find`` says of each distinct word and of how often it occurs, one line a word."""

    def look(table: pa.Table) -> pa.Table:
        words, n, held = distinct_words(table)
        lines = find(words, n)
        told = [zstandard.compress(b"\n".join([lines[k] for k in which]), 1) for which in held]
        return pa.table([table["piece"], table["at"], pa.array(told, pa.binary())], ["piece", "at", "lines"])

    told = met.groupBy("part").applyInArrow(look, "piece long, at binary, lines binary")
    return pieces.join(told.groupBy("piece").agg(F.collect_list(F.struct("at", "lines")).alias("found")), "piece")


def found_lines(found: pa.Scalar, n_words: int) -> list[bytes]:
    """What ``with_found`` has for the words of a piece, by number."""
    out = [b""] * n_words
    for part in found.values.to_pylist():
        at = np.frombuffer(zstandard.decompress(part["at"]), np.uint32).tolist()
        for k, line in zip(at, zstandard.decompress(part["lines"]).split(b"\n")):
            out[k] = line
    return out
