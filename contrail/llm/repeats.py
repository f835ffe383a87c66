"""Removal of passages that earlier documents already hold.

A byte goes if it lies in a 50-byte string that also occurs in a document with
a smaller id.  No task could sort all suffixes of a corpus, so strings first
meet by anchors: of the 31 places at which a 20-byte gram fits into a 50-byte
string, the one whose gram hashes lowest.  Equal strings have equal anchors.
With 30 bytes before its gram and 30 after, an anchor's context holds every
such string.

1. Blocks of documents report their contexts as hashes.  A context that also
   occurs in an earlier document goes whole, without a look at its text.
2. Where one gram occurs in different contexts, as at the ends of a repeated
   passage, the contexts' texts meet.  A suffix array over them and the tree of
   its common-prefix intervals give the groups of equal strings with all their
   occurrences, and each occurrence loses what it shares with an earlier one.
   A phrase that stands everywhere between other words would bring all its
   contexts to one task, so beyond ``BUSY`` they are cut into their 50-byte
   strings, which are dealt by their own hash.
3. Blocks apply what they are told.

The text is dealt out once, by block, and every step uses that exchange again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import _BYTE, byte_views, mixed_bits

LENGTH, GRAM = 50, 20
SIDE = LENGTH - GRAM
CONTEXT = GRAM + 2 * SIDE
#: Bytes of text in a block, about, and contexts of one gram that one task compares.
BLOCK_BYTES, BUSY = 6 << 20, 100_000

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.full(_PIECE + 4 * CONTEXT, _BASE, np.uint64))
_INVERSES = np.multiply.accumulate(np.full(_PIECE + 4 * CONTEXT, pow(_BASE, -1, 1 << 64), np.uint64))
_GRAM_BITS, _CONTEXT_BITS = np.uint64((1 << 48) - 1), np.uint64((1 << 56) - 1)


def _sliding(values: np.ndarray, pick) -> np.ndarray:
    """The least or greatest of every ``SIDE + 1`` neighbouring values."""
    width = 1
    while 2 * width <= SIDE + 1:
        values, width = pick(values[:-width], values[width:]), 2 * width
    rest = SIDE + 1 - width
    return pick(values[:-rest], values[rest:]) if rest else values


def _piece_anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE[text] * _POWERS[: len(text)], out=sums[1:])
    hashes = mixed_bits((sums[GRAM:] - sums[:-GRAM]) * _INVERSES[: len(text) - GRAM + 1])
    lowest = _sliding(hashes, np.minimum)
    ends = np.zeros(SIDE, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([ends, lowest, ends]), np.maximum) == hashes)
    start, end = np.maximum(at - SIDE, 0), np.minimum(at + LENGTH, len(text))
    whole = (sums[end] - sums[start]) * _INVERSES[start] + (at - start).astype(np.uint64) * np.uint64(_BASE)
    return at, hashes[at] & _GRAM_BITS, mixed_bits(whole + (end - at).astype(np.uint64)) & _CONTEXT_BITS


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a text's anchors are, with the hashes of their grams and of their contexts."""
    if len(text) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    if len(text) <= _PIECE:
        return _piece_anchors(text)
    found = []
    for start in range(0, len(text), _PIECE):  # with enough around each piece for whole contexts
        first = max(0, min(start, len(text) - LENGTH) - CONTEXT)
        at, grams, contexts = _piece_anchors(text[first : start + _PIECE + CONTEXT])
        own = (at + first >= start) & (at + first < start + _PIECE)
        found.append((at[own] + first, grams[own], contexts[own]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _pack(values: np.ndarray, size: int) -> bytes:
    """Integers as planes of their lowest ``size`` bytes, which compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def _unpack(column: pa.ChunkedArray, size: int) -> np.ndarray:
    parts = [np.empty(0, np.uint64)]
    for value in column:
        planes = np.frombuffer(value.as_py(), np.uint8).reshape(size, -1)
        wide = np.zeros((planes.shape[1], 8), np.uint8)
        wide[:, :size] = planes.T
        parts.append(wide.view("<u8").ravel())
    return np.concatenate(parts)


def _texts(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for ids, texts in zip(table["place"].chunks, table["text"].chunks):
        yield from zip(ids.to_pylist(), byte_views(texts))


def _block_anchors(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Number of the text, place, gram, context and document of every anchor of a block."""
    found = [(np.full(len(a[0]), k), *a, np.full(len(a[0]), doc)) for k, (doc, a) in enumerate((d, anchors(t)) for d, t in _texts(table))]
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 5


def _first_of_each(contexts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every distinct context, in order, an anchor in the earliest document that has it."""
    order = np.lexsort((docs, contexts))
    return order[np.diff(contexts[order], prepend=~contexts[order[:1]]) != 0]


def _slices(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal sorted keys."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
        if a < b:
            yield int(keys[a]), slice(a, b)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table([pa.array(list(c), kinds[k]) for c, (_, k) in zip(columns, fields)], [name for name, _ in fields])


REPORT = "part int, block int, grams binary, contexts binary, docs binary"
ORDERS = "block int, known binary, known_docs binary, wanted binary, busy binary"
TEXTS = "part int, block int, contexts binary, docs binary, lefts binary, rights binary, bytes binary"
SPANS = "block int, contexts binary, froms binary, untils binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"


def _report(parts: int):
    def report(table: pa.Table) -> pa.Table:
        _, _, grams, contexts, docs = _block_anchors(table)
        first = _first_of_each(contexts, docs)
        part = (grams[first] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        first, part, block = first[order], part[order], table["block"][0].as_py()
        rows = [(p, block, _pack(grams[first[s]], 6), _pack(contexts[first[s]], 7), _pack(docs[first[s]], 8)) for p, s in _slices(part)]
        return _table(rows, REPORT)

    return report


def _blocks_of(table: pa.Table, sizes: Iterator[int]) -> np.ndarray:
    return np.repeat(np.array(table["block"].to_pylist(), np.int64), list(sizes))


def _orders(most: int):
    """Tell each block which of its contexts an earlier document has, and which texts to send.

    Texts around grams with more than ``most`` contexts are to be sent in strings.
    """

    def orders(table: pa.Table) -> pa.Table:
        grams, contexts = _unpack(table["grams"], 6), _unpack(table["contexts"], 7)
        docs = _unpack(table["docs"], 8).view(np.int64)
        blocks = _blocks_of(table, (len(v.as_py()) // 6 for v in table["grams"]))
        order = np.lexsort((docs, contexts, grams))
        grams, contexts, docs, blocks = grams[order], contexts[order], docs[order], blocks[order]
        new_gram = np.diff(grams, prepend=~grams[:1]) != 0
        new_context = new_gram | (np.diff(contexts, prepend=~contexts[:1]) != 0)
        first = np.flatnonzero(new_context)[np.cumsum(new_context) - 1]
        known = docs > docs[first]
        variety = np.add.reduceat(new_context.astype(np.int64), np.flatnonzero(new_gram))
        variety = variety[np.cumsum(new_gram) - 1]
        wanted = new_context & (variety > 1)
        told = np.flatnonzero(known | wanted)
        told = told[np.argsort(blocks[told], kind="stable")]
        rows = []
        for block, s in _slices(blocks[told]):
            k, w = told[s][known[told[s]]], told[s][wanted[told[s]]]
            busy = w[variety[w] > most]
            rows.append((block, _pack(contexts[k], 7), _pack(docs[first[k]], 8), _pack(contexts[w], 7), _pack(contexts[busy], 7)))
        return _table(rows, ORDERS)

    return orders


def _send_texts(parts: int):
    def send(table: pa.Table, orders: pa.Table) -> pa.Table:
        wanted = np.sort(_unpack(orders["wanted"], 7))
        if not table.num_rows or not len(wanted):
            return _table([], TEXTS)
        number, at, grams, contexts, docs = _block_anchors(table)
        first = _first_of_each(contexts, docs)
        first = first[np.isin(contexts[first], wanted, assume_unique=True)]
        first = first[np.argsort(number[first], kind="stable")]
        texts = [text for _, text in _texts(table)]
        out = np.zeros((len(first), CONTEXT), np.uint8)
        lefts = np.minimum(at[first], SIDE)
        rights = np.empty(len(first), np.int64)
        for k, s in _slices(number[first]):
            places = at[first[s], None] + np.arange(-SIDE, LENGTH)
            inside = (places >= 0) & (places < len(texts[k]))
            out[s] = np.where(inside, texts[k][places.clip(0, len(texts[k]) - 1)], 0)
            rights[s] = np.minimum(len(texts[k]) - at[first[s]], LENGTH)
        rows, block = [], table["block"][0].as_py()

        def put(which: np.ndarray, keys: np.ndarray, texts: np.ndarray, lefts: np.ndarray, rights: np.ndarray) -> None:
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            for p, s in _slices(part[order]):
                k = order[s]
                numbers = (_pack(contexts[which[k]], 7), _pack(docs[which[k]], 8), _pack(lefts[k], 1), _pack(rights[k], 1))
                rows.append((p, block, *numbers, texts[k].tobytes()))

        busy = np.isin(contexts[first], _unpack(orders["busy"], 7))
        put(first[~busy], grams[first[~busy]], out[~busy], lefts[~busy], rights[~busy])
        for left in range(SIDE + 1) if busy.any() else ():
            whole = np.flatnonzero(busy & (lefts >= left) & (rights >= LENGTH - left))
            alone = np.zeros((len(whole), CONTEXT), np.uint8)
            alone[:, SIDE - left :][:, :LENGTH] = out[whole, SIDE - left :][:, :LENGTH]
            keys = mixed_bits((_BYTE[alone[:, SIDE - left :][:, :LENGTH]] * _POWERS[:LENGTH]).sum(axis=1))
            put(first[whole], keys, alone, np.full(len(whole), left), np.full(len(whole), LENGTH - left))
        return _table(rows, TEXTS)

    return send


def shared_parts(texts: np.ndarray, lefts: np.ndarray, rights: np.ndarray, docs: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """What contexts share with those of earlier documents: (which contexts, from, until).

    ``texts`` has a context in each row with its gram in the middle, of which
    ``lefts`` bytes before the gram and ``rights`` from it on are text.  The
    array of suffixes that start at the gram is sorted once; stable sorts by
    the byte before give those that start ever further left.  Intervals of
    neighbours with a common prefix of ``LENGTH`` or more are the groups of
    equal strings.  If the byte before is the same throughout an interval, a
    longer string covers it; the others are followed down the tree, to the
    deepest interval that still holds an earlier document.
    """
    order = np.argsort(rights, kind="stable")  # texts that end early come before equal ones with zero bytes
    order = order[np.argsort(np.ascontiguousarray(texts[order, SIDE:]).view(f"S{LENGTH}").ravel(), kind="stable")]
    for start in range(SIDE, -1, -1):
        if start < SIDE:
            order = order[np.argsort(texts[order, start], kind="stable")]
        here = order[lefts[order] >= SIDE - start]
        if len(here) < 2:
            continue
        suffixes = texts[here, start:]
        differ = suffixes[1:] != suffixes[:-1]
        common = np.where(differ.any(axis=1), differ.argmax(axis=1), CONTEXT - start)
        ends = rights[here] + SIDE - start
        common = np.minimum(common, np.minimum(ends[1:], ends[:-1]))
        if start:
            before = np.where(lefts[here] > SIDE - start, texts[here, start - 1].astype(np.int64), -1 - np.arange(len(here)))
            opens = np.concatenate([[True], common < LENGTH])
            heads = np.flatnonzero(opens)
            diverse = np.minimum.reduceat(before, heads) != np.maximum.reduceat(before, heads)
            live = diverse[np.cumsum(opens) - 1]
            common = np.where(live[1:] & live[:-1], common, 0)
        reach = np.zeros(len(here), np.int64)
        for depth in range(LENGTH, CONTEXT - start + 1):
            joined = np.flatnonzero(common >= depth)
            if not len(joined):
                break
            members = np.union1d(joined, joined + 1)
            heads = np.flatnonzero(np.concatenate([[True], common[members[1:] - 1] < depth]))
            sizes = np.diff(np.append(heads, len(members)))
            earliest = np.repeat(np.minimum.reduceat(docs[here[members]], heads), sizes)
            reach[members[docs[here[members]] > earliest]] = depth
        covered = np.flatnonzero(reach)
        yield here[covered], start, start + reach[covered]


def _find_spans(table: pa.Table) -> pa.Table:
    contexts, docs = _unpack(table["contexts"], 7), _unpack(table["docs"], 8).view(np.int64)
    lefts, rights = (_unpack(table[name], 1).view(np.int64) for name in ("lefts", "rights"))
    texts = np.frombuffer(b"".join(v.as_py() for v in table["bytes"]), np.uint8).reshape(-1, CONTEXT)
    blocks = _blocks_of(table, (len(v.as_py()) for v in table["lefts"]))
    found = [(which, np.full(len(which), start), until) for which, start, until in shared_parts(texts, lefts, rights, docs)]
    if not found:
        return _table([], SPANS)
    which, starts, untils = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(blocks[which], kind="stable")
    which, starts, untils = which[order], starts[order], untils[order]
    rows = [(b, _pack(contexts[which[s]], 7), _pack(starts[s], 1), _pack(untils[s], 1)) for b, s in _slices(blocks[which])]
    return _table(rows, SPANS)


def _remove(table: pa.Table, told: pa.Table) -> pa.Table:
    """Cut from each text of a block what an earlier document has."""
    number, at, _, contexts, docs = _block_anchors(table)
    known, known_docs = _unpack(told["known"], 7), _unpack(told["known_docs"], 8).view(np.int64)
    parts, froms, untils = _unpack(told["contexts"], 7), _unpack(told["froms"], 1).view(np.int64), _unpack(told["untils"], 1).view(np.int64)
    first = _first_of_each(contexts, docs)
    keys = np.concatenate([contexts[first], known])
    holders = np.concatenate([docs[first], known_docs])
    chosen = _first_of_each(keys, holders)
    earliest = holders[chosen][np.searchsorted(keys[chosen], contexts)]
    whole = docs > earliest
    # Every anchor with a partly shared context, once for each shared part.
    order = np.argsort(parts, kind="stable")
    low, high = (np.searchsorted(parts[order], contexts, side) for side in ("left", "right"))
    n = np.where(whole, 0, high - low)
    anchor = np.repeat(np.arange(len(at)), n)
    part = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
    text = np.concatenate([number[whole], number[anchor]])
    start = np.concatenate([at[whole] - SIDE, at[anchor] - SIDE + froms[part]])
    end = np.concatenate([at[whole] + LENGTH, at[anchor] - SIDE + untils[part]])
    order = np.argsort(text, kind="stable")
    spans = dict(_slices(text[order]))
    rows = []
    for k, (doc_id, (_, view)) in enumerate(zip(table["doc_id"].to_pylist(), _texts(table))):
        kept, n_spans = view, 0
        if k in spans:
            s = order[spans[k]]
            steps = np.zeros(len(view) + 1, np.int32)
            np.add.at(steps, start[s].clip(0), 1)
            np.add.at(steps, end[s].clip(max=len(view)), -1)
            gone = np.cumsum(steps[:-1]) > 0
            n_spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
            kept = view[~gone]
        content = kept.tobytes()
        digest = hashlib.sha256(content).hexdigest()
        rows.append((doc_id, len(view), len(view) - len(kept), n_spans, digest, content.decode("utf-8", "replace")))
    return _table(rows, RESULT)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the bytes that an earlier one holds in a string of 50.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept_sha256`` (of the bytes left) and ``kept``, those bytes as text, in
    which a character that was cut in two reads as U+FFFD.  One row per input
    row; a null text is empty; a row without an id comes after all others.
    Rows that repeat an id take nothing from each other.  Other columns are
    ignored.
    """
    parts = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).cast("int")
    texts = documents.select(block.alias("block"), F.col("doc_id").cast("long"), place.alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    by_block = texts.groupBy("block")
    orders = by_block.applyInArrow(_report(parts), REPORT).groupBy("part").applyInArrow(_orders(BUSY), ORDERS)
    sent = by_block.cogroup(orders.groupBy("block")).applyInArrow(_send_texts(parts), TEXTS)
    spans = sent.groupBy("part").applyInArrow(_find_spans, SPANS)
    told = orders.drop("wanted", "busy").unionByName(spans, allowMissingColumns=True)
    told = told.select("block", *[F.coalesce(c, F.lit(b"")).alias(c) for c in told.columns[1:]])
    return by_block.cogroup(told.groupBy("block")).applyInArrow(_remove, RESULT)
