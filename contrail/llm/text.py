"""What the operators share: the white space that parts words, and joins by document id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def by_document(documents: DataFrame, decisions: DataFrame, keep_repeats: bool = True) -> DataFrame:
    """Documents that have a decision, with it in the struct column ``_decision``.

    A null id matches a null id, and a repeated id has one decision, so rows
    never multiply.  Unless ``keep_repeats``, one row of each id stays.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    chosen = decisions.select(key.alias("_key"), F.struct(*decisions.columns).alias("_decision")).dropDuplicates(["_key"])
    found = documents.withColumn("_key", key).join(chosen, "_key")
    return (found if keep_repeats else found.dropDuplicates(["_key"])).drop("_key")


def byte_views(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copying; null is empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    for start, end, valid in zip(ends[:-1], ends[1:], column.is_valid().to_pylist()):
        yield content[start:end] if valid else content[:0]


IS_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_DRAWN = np.random.default_rng(7).integers(0, 1 << 63, (2, 1 << 16), np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE, _PLACE = _DRAWN[0][:256].copy(), _DRAWN[1]
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_STEP = 1 << 20


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit sums so that each depends on all."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_edges(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text's bytes starts and ends."""
    edges = np.flatnonzero(np.diff(IS_WHITE[text], prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``fold`` reads A-Z as a-z.

    Each byte's random number is multiplied by one of its place in the word.
    About a megabyte is hashed at a time, so long texts need little memory.
    """
    table = _FOLDED if fold else _BYTE
    lengths = ends - starts
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // _STEP, prepend=0)).tolist()
    out = [np.empty(0, np.uint64)]
    for a, b in zip([0, *cuts], [*cuts, len(starts)]):
        if a == b:
            continue
        n = lengths[a:b]
        first = np.cumsum(n) - n
        place = np.arange(first[-1] + n[-1]) - np.repeat(first, n)
        values = table[text[place + np.repeat(starts[a:b], n)]] * _PLACE[place & 0xFFFF]
        out.append(np.add.reduceat(values, first))
    return mixed_bits(np.concatenate(out))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; of all words, if there are fewer; none without words."""
    size = min(size, len(words))
    if not size:
        return words
    last = len(words) - size + 1
    return mixed_bits(sum(words[k : last + k] * _PLACE[k] for k in range(size)) + np.uint64(size))
