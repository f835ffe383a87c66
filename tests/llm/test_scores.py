"""Text scores, source divergence and hard negatives against plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from contrail.llm import audit, language_model, negatives, pieces, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def plain_scores(rows, held_out):
    """(held_out, n_tokens, n_known, train_tokens) and the base score of each (doc_id, text)."""
    words = [[*(text or "").encode().lower().split(), b""] for _, text in rows]
    seen = Counter(w for (i, _), own in zip(rows, words) if not held_out(i) for w in own)
    total = sum(seen.values())
    weight = total + 0.5 * (len(seen) + 1)
    return {
        i: ((held_out(i), len(own), sum(w in seen for w in own), total), sum(math.log10((seen[w] + 0.5) / weight) for w in own))
        for (i, _), own in zip(rows, words)
    }


def test_scores_learn_from_the_rest(spark, root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    want = plain_scores(rows, lambda i: zlib.crc32(str(i).encode()) % 5 == 1)
    got = queries.text_scores(spark, root).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][0]
        assert r.base_score == pytest.approx(want[r.doc_id][1])
    new = [r for r in got if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) + 0.1 * sum(r.n_tokens for r in new)


def test_untrained_model_gives_the_shares_of_the_corpus(spark, documents):
    """Without training the chances are the base's; training on a fixed order of words beats it by far."""
    table = documents([(k, "a b c d " * 9 if k else "new a", "a") for k in range(200)])
    for r in language_model.score_texts(table, "doc_id < 3", language_model.Settings(rounds=0)).collect():
        assert r.score == pytest.approx(r.base_score, rel=1e-4)
    trained = language_model.score_texts(table, "doc_id < 3", language_model.Settings(batch=64)).where("doc_id in (1, 2)").collect()
    assert all(r.score > 0.5 * r.base_score for r in trained)


def test_scores_of_odd_tables(spark, documents):
    table = documents([(1, None, "a"), (1, None, "a"), (None, "A  a\tB", "a"), (3, "b " * 400_000, "a")]).selectExpr("*", "1 as piece", "2 as n")
    got = sorted((r.doc_id or 0, r.held_out, r.n_tokens, r.n_known) for r in language_model.score_texts(table, "doc_id = 3").collect())
    assert got == [(0, False, 4, 4), (1, False, 1, 1), (1, False, 1, 1), (3, True, 400_001, 400_001)]
    assert language_model.score_texts(documents([]).limit(0), "false").count() == 0
    assert [r.base_score for r in language_model.score_texts(documents(["x"]), "true").collect()] == [0.0]


def plain_divergence(rows, least, top):
    """Shares of every term in each source and language, compared term by term."""
    df, n = Counter(), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        n[lang or "", source or ""].update(found)
        df.update((lang or "", t) for t in set(found))
    out = []
    for lang in {lang for lang, _ in n}:
        kept = [t for (own, t), c in df.items() if own == lang and c >= least]
        sources = [s for own, s in n if own == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        usual, own = shares(sum((n[lang, s] for s in sources), Counter())), {s: shares(n[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(own[s][t] - usual[t], t) for t in kept if n[lang, s][t] and own[s][t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)]
    return sorted(out)


def test_divergence_of_all_sources(spark, root):
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert sorted(map(tuple, queries.source_divergence(spark, root).collect())) == plain_divergence(rows, 30, 50)


def test_terms_of_every_character():
    """Chunks made up of all characters up to U+017F, and bytes that are no text."""
    chunks = [f"a{chr(c)}B" for c in range(0x180) if chr(c) not in "\t\n\v\f\r "]
    found = audit._terms([*(c.encode() for c in chunks), b"x\xffy"], None)
    assert [f.decode().split(" ") for f in found[:-1]] == [re.sub(r"[\x00-\x40\x5B-\x60\x7B-\x7F]", " ", c).split(" ") for c in chunks]
    assert found[-1].decode() == "x\ufffdy"


def test_divergence_over_many_pieces(spark, documents, monkeypatch):
    """Words that share chunks, in texts that are cut into small pieces, and sources without words."""
    draw = random.Random(6)
    chunks = ["The", "the,", "(the)", "a-b", "b_a", "É!", "é", "漢x", "x9x", "--", "x y"]
    rows = [(k, " ".join(draw.choices(chunks, k=draw.randint(0, 9))), draw.choice("pqr")) for k in range(200)] + [(300, None, "none"), (301, "12", None)]
    monkeypatch.setattr(pieces, "PIECE_BYTES", 90)
    table = documents(rows).selectExpr("*", "1 as term", "2 as docs")
    got = audit.source_divergence(table, 20, 3)
    assert sorted(map(tuple, got.collect())) == plain_divergence([(t, "en", s) for _, t, s in rows], 20, 3)
    assert {r.value for r in audit.source_divergence(table, 1000).collect()} == {0}
    assert audit.source_divergence(documents([]).limit(0)).count() == 0


@pytest.mark.parametrize("sides", [(100, 64, 77), (33, 65, 129), (1, 64, 5), (64, 1, 64)])
def test_products_are_exact(sides):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-(2**28), 2**28, sides[:2]), draw.integers(-(2**28), 2**28, sides[1:])
    assert np.array_equal(negatives.strassen(a, b), a @ b)
    for shift in (0, 12):
        assert np.array_equal(negatives.products(a >> shift, b >> shift), (a >> shift) @ (b >> shift))


def test_copies_of_tiles_are_not_broadcast(spark, capsys):
    """Two small tables become many copies, which a broadcast would collect on the driver."""
    anchors, others = spark.createDataFrame([(0, 1)], "tile long, id long"), spark.createDataFrame([(0, 1)], "part int, id long")
    met = negatives._met(anchors, others, 3, 4)
    met.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert met.count() == 1


def plain_negatives(rows, every=100, n=5):
    """Compare each anchor with all rows and sort."""
    usable = [r for r in rows if None not in (r[0], r[1], r[2]) and all(x is not None and math.isfinite(x) for x in r[1])]
    table = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label in usable]
    out = []
    for i, label, vector in table:
        if i % every == 0:
            scores = [(-sum(map(int.__mul__, vector, other)), j, own) for j, own, other in table]
            for p, positive, _ in sorted(s for s in scores if s[2] == label and s[1] != i)[:n]:
                within = sorted(s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p)
                out += [(i, positive, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(within[:n])]
    return sorted(out)


def test_negatives_of_all_anchors(spark, root, monkeypatch):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    moved = [(i, v, label if label is None or i % 7 else (label + 1) % 10) for i, v, label in rows]
    assert sorted(map(tuple, queries.hard_negatives(spark, root).collect())) == plain_negatives(moved)


def test_negatives_in_many_tiles(spark, monkeypatch):
    """Many equal vectors and scores, labels with few rows, and rows that take no part."""
    draw = random.Random(8)
    rows = [(k, [draw.choice([0.5, 0.25, -0.1]) for _ in range(3)], draw.choice([1, 1, 2, 3])) for k in range(300)]
    rows += [(400, [0.5] * 3, 9), (500, None, 1), (600, [0.5, None, 1.0], 1), (700, [float("nan")] * 3, 1), (800, [0.5] * 3, None), (None, [0.5] * 3, 1)]
    monkeypatch.setattr(negatives, "TILE", 7)
    monkeypatch.setattr(negatives, "PART", 40)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as id", "2 as tile")
    assert sorted(map(tuple, negatives.hard_negatives(table, "vec_id % 10 = 0").collect())) == plain_negatives(rows, 10)
    assert negatives.hard_negatives(table.union(table), "vec_id % 10 = 0").count() == len(plain_negatives(rows, 10))
    short = spark.createDataFrame([(0, [1.0], 1), (1, [1.0, 2.0], 1), (2, [0.9, 3.0, 4.0], 2), (3, [], 3)], "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in negatives.hard_negatives(short, "vec_id = 0").collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert negatives.hard_negatives(short.limit(0), "true").count() == 0
