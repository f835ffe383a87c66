"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa

from contrail.llm import near, queries
from contrail.llm.links import components


def brute_force(rows):
    """Expected (doc_id, n_shingles, component_id, kept) from every pair of sets."""
    sets = {}
    for i, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = lower.encode().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, own in sorted(sets.items()):
        met = {}
        for s in own:
            for j in holders.setdefault(s, []):
                met[j] = met.get(j, 0) + 1
            holders[s].append(i)
        for j, both in met.items():
            if 100 * both >= 75 * (len(own) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets.items())


def test_groups_match_all_pairs(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, queries.near_duplicate_groups(spark, sf001).collect())) == brute_force(rows)


def test_large_group_near_the_threshold(spark, documents):
    """600 edits of one text, many pairs of them just under or over the threshold, and its exact copies."""
    draw = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    rows = [(k, " ".join(base), "a") for k in range(900, 950)]
    for k in range(600):
        words = list(base)
        for _ in range(draw.randint(1, 5)):
            words[draw.randrange(120)] = f"x{draw.random()}"
        rows.append((k, " ".join(words).upper() if k % 7 == 0 else " ".join(words), "a"))
    got = near.near_duplicates(documents(rows))
    assert sorted(map(tuple, got.collect())) == brute_force([r[:2] for r in rows])


def test_a_pair_is_taken_in_one_of_its_buckets():
    """1,500 pairs at a similarity of 0.77, each shown in every bucket that it shares."""
    texts = []
    for k in range(1500):
        words = [f"{k}w{n}" for n in range(120)]
        texts.append(" ".join(words))
        words[20] = words[60] = words[100] = "x"
        texts.append(" ".join(words))
    batch = pa.record_batch([pa.array(range(3000)), pa.array(texts)], ["doc_id", "text"])
    bands = [b for found in near._sketches([batch]) for b in found["bands"].to_pylist()]
    sketches = [s for found in near._with_sketch([batch]) for s in found["sketch"].to_pylist()]
    blocks = []
    for a in range(0, 3000, 2):
        members = [{"node": n, "root": n, "side": 0, "sketch": sketches[n]} for n in (a, a + 1)]
        blocks += [{"band": k, "members": members, "within": True} for k in range(near.BANDS) if bands[a][k] == bands[a + 1][k]]
    taken = [(r["a"], r["b"]) for found in near._close_pairs(0.75)([pa.RecordBatch.from_pylist(blocks)]) for r in found.to_pylist()]
    assert sorted(taken) == [(a, a + 1) for a in range(0, 3000, 2)]


def test_odd_rows(spark, documents, odd):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t", "a"), (4, "a b", "a"), (5, "A  B", "b"), (6, "a b c", "a"), (None, "a b", "a")]
    got = near.near_duplicates(documents(rows).selectExpr("*", "1 as node", "2 as bands"))
    kept = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got.collect()}
    assert kept == {(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (6, 1, 6, True), (None, 1, None, True)}
    assert near.near_duplicates(documents([]).limit(0)).count() == 0
    assert queries.near_duplicate_groups(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()


def test_components_of_a_long_chain(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(500, 501), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(k, 0) for k in range(200)} | {(500, 500), (501, 500)}
