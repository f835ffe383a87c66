"""Mixing, sharding and exact copies against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.llm import exact, mixing, queries, sharding

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes: dict, weights: list[int], budget=1.5, most=2.0) -> dict:
    """Share by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, full = budget * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: most * sizes[s] for s in rest if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


def check_mix(documents, got):
    rows = documents.select("doc_id", "source", "text").collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += len(WORDS.findall(r.text or ""))
    targets = expected_targets(dict(sizes), [3, 1, 2])
    source = {r.doc_id: r.source for r in rows}
    taken = Counter()
    assert len(got) == len(rows)
    for g in got:
        assert 0 <= g.taken <= 2 * g.size
        assert g.target == pytest.approx(targets[source[g.doc_id]])
        assert g.source_size == sizes[source[g.doc_id]]
        assert all(0 <= p <= 1 for p in g.positions)
        assert (g.taken > 0) == (len(g.positions) > 0)
        taken[source[g.doc_id]] += g.taken
    for s, target in targets.items():
        assert abs(taken[s] - target) < 1.001


def test_mix_meets_targets(spark, documents):
    table = documents([(k, "w " * (k * 7 % 50), [None, "a", "b", "é", "Z"][k % 5 if k < 40 else 1]) for k in range(200)] + [(900, None, "a")])
    got = mixing.mix(table, mixing.weights_in_turn(table, [3, 1, 2]))
    check_mix(table, got.collect())
    assert sorted(got.collect()) == sorted(mixing.mix(table, mixing.weights_in_turn(table, [3, 1, 2])).collect())


def test_mix_over_odd_rows(spark, odd):
    check_mix(spark.read.parquet(f"{odd}/documents.parquet").dropDuplicates(["doc_id"]), queries.mixed_sources(spark, odd).dropDuplicates(["doc_id"]).collect())


def test_position_follows_the_schedule(spark, documents):
    """A source whose weight rises from 0 to 2 has asked for half its words at the root of one half."""
    table = documents([(k, "one two", "a") for k in range(400)])
    rising = spark.createDataFrame([("a", 0.0, 0.0), ("a", 1.0, 2.0)], "source string, progress double, weight double")
    at = sorted(p for r in mixing.mix(table, rising, budget=1.0).collect() for p in r.positions)
    assert at[0] == 0 and at[200] == pytest.approx(0.5**0.5)


def test_training_order_repeats_documents(spark, documents):
    table = documents([(1, "a b c d", "a"), (2, "e f", "a"), (3, None, "b")]).withColumn("positions", F.lit("x"))
    mixed = mixing.mix(table, mixing.weights_in_turn(table, [1]), budget=2.0)
    ordered = mixing.in_training_order(table, mixed)
    assert ordered.columns == table.columns
    assert Counter(r.doc_id for r in ordered.collect()) == {1: 2, 2: 2}


def test_mix_of_nothing(spark, documents):
    table = documents([]).limit(0)
    assert mixing.mix(table, mixing.weights_in_turn(table, [1])).count() == 0


def test_table_is_even_and_stable():
    names = [f"s{k}" for k in range(20)]
    before, after = sharding.fill_table(names, 4099), sharding.fill_table(names[:-1], 4099)
    filled = Counter(before)
    assert max(filled.values()) - min(filled.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.1 * 4099
    with pytest.raises(ValueError):
        sharding.fill_table(names, 4100)


def test_every_row_has_a_shard(spark, odd):
    rows = queries.document_shards(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(r.shard in queries.SHARDS for r in rows)
    twice = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (None, "z")], "k long, shard string")
    placed = sharding.place(twice, F.col("k"), ["a", "b", "c"], 101)
    assert placed.columns == ["k", "shard"]
    assert len({(r.k, r.shard) for r in placed.collect()}) == 2


def expected_copies(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append(r)
    out = []
    for text, same in groups.items():
        keep = min(same, key=lambda r: (-len(r.text or ""), r.doc_id)).doc_id
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(r.doc_id, keep, len(same), r.doc_id == keep, digest) for r in same]
    return sorted(out)


def test_exact_copies(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").collect()
    assert sorted(map(tuple, queries.exact_copies(spark, odd).collect())) == expected_copies(rows)


def test_index_remembers_earlier_batches(spark, documents):
    index = exact.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=4)
    first = documents([(5, "a b", "s"), (3, "ab", "s"), (4, None, "s"), (6, " ", "s")])
    assert {(r.doc_id, r.keep_id, r.kept) for r in index.add(first).collect()} == {(5, 5, True), (3, 5, False), (6, 6, True), (4, 6, False)}
    again = {(r.doc_id, r.keep_id, r.kept) for r in index.add(first).collect()}
    assert again == {(5, 5, True), (3, 5, False), (6, 6, True), (4, 6, False)}
    second = documents([(1, "a  b", "s"), (2, "new", "s")])
    assert {(r.doc_id, r.keep_id, r.kept) for r in index.add(second).collect()} == {(1, 5, False), (2, 2, True)}
    assert index.add(documents([]).limit(0)).count() == 0
    assert spark.table(index.table).count() == 3
    index.drop()


def test_pipeline_goes_on_with_an_index(spark, documents):
    """A second run with old and new documents adds only new digests and keeps no text twice."""
    import corpus_pipeline

    table = f"digests_{uuid.uuid4().hex}"
    spark.conf.set("spark.contrail.digests", table)
    try:
        step = lambda rows: {r.doc_id for r in corpus_pipeline.drop_exact_copies(spark, documents(rows), "").collect()}
        assert step([(1, "a b", "s"), (2, "ab", "s"), (3, "c", "s")]) == {1, 3}
        assert step([(4, "a  b", "s"), (5, "d", "s")]) == {5}
        assert spark.table(table).count() == 3
    finally:
        spark.conf.unset("spark.contrail.digests")
        exact.DigestIndex(spark, table).drop()
