"""Removal of repeated passages against a search for every 50-byte string."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from contrail.llm import queries, repeats


def brute_force(rows):
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) by looking up each string of 50 bytes."""
    first: dict = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            key = data[k : k + 50]
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, b"\0" + bytes(gone)))
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removal_matches_all_strings(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, queries.repeated_passages(spark, sf001).collect())) == brute_force(rows)


@pytest.mark.parametrize("busy", [repeats.BUSY, 5, 1])
def test_close_repeats(spark, documents, monkeypatch, busy):
    """Few letters, so strings repeat at any distance, at both ends of texts and within one."""
    draw = random.Random(2)
    passages = ["".join(draw.choices("ab", k=draw.randint(45, 90))) for _ in range(12)] + ["é" * 40, "a" * 200, "\0" * 60]
    rows = [(k, "".join(draw.choices([*passages, "x", "yz", "b"], k=draw.randint(0, 7))), "a") for k in draw.sample(range(10_000), 300)]
    rows += [(20_000, None, "a"), (20_001, "short", "a")]
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(repeats, "BUSY", busy)
    got = repeats.remove_repeats(documents(rows).selectExpr("*", "1 as block", "2 as place")).drop("kept")
    assert sorted(map(tuple, got.collect())) == brute_force([r[:2] for r in rows])


def test_a_phrase_everywhere_spreads_over_all_tasks(spark, documents, monkeypatch):
    """A phrase between ever different words, at times with the same neighbours: its strings are dealt, not its contexts."""
    draw, phrase = random.Random(9), "all rights are reserved by their owners"
    word = lambda: "".join(draw.choices("abcdefghij", k=12))
    near = [word() for _ in range(30)]
    rows = [(k, f"{word()} {draw.choice([word(), *near])} {phrase} {draw.choice([word(), *near])} {word()}", "a") for k in range(900)]
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(repeats, "BUSY", 50)
    got = repeats.remove_repeats(documents(rows)).drop("kept").collect()
    assert sorted(map(tuple, got)) == brute_force([r[:2] for r in rows]) and any(r.n_removed for r in got)


def test_odd_tables(spark, documents, odd):
    assert repeats.remove_repeats(documents([]).limit(0)).count() == 0
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, queries.repeated_passages(spark, odd).collect())) == brute_force(rows)
    twice = documents([(1, "q" * 60, "a"), (1, "q" * 60, "a"), (None, "q" * 60, "a")])
    assert sorted((r.n_removed, r.kept) for r in repeats.remove_repeats(twice).collect()) == [(0, "q" * 60)] * 2 + [(60, "")]


def test_long_texts_have_the_same_anchors_in_pieces(monkeypatch):
    text = np.random.default_rng(1).integers(97, 100, 30_000).astype(np.uint8)
    whole = repeats.anchors(text)
    monkeypatch.setattr(repeats, "_PIECE", 997)
    assert all(np.array_equal(a, b) for a, b in zip(whole, repeats.anchors(text)))
