"""Hard negatives: rows of another label that score nearly as high as a good match.

Anchors are compared with all rows in tiles of bounded size.  Every tile of
anchors meets every part of the rows once.  Their scores are matrix products in
floating point as long as no sum can lose a digit.  Larger components are
multiplied as whole numbers by Strassen's recursion, which trades an eighth of
the multiplications for additions.  A meeting keeps only the best few rows of
each anchor, and what the meetings keep is merged by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Anchors in a tile and rows in a part, about; anchors scored at once; and the side below which whole numbers are multiplied directly.
TILE, PART, BLOCK, LEAF = 4096, 4096, 512, 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices; odd sides are padded with zeros."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    rows, columns = len(a), b.shape[1]
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    (i, k), j = (n // 2 for n in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1, m2, m3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    m4, m5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    m6, m7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices."""
    largest = [max(abs(int(m.min(initial=0))), int(m.max(initial=0))) for m in (a, b)]
    if a.shape[1] * largest[0] * largest[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return strassen(a, b)


def best(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` highest allowed scores of each row; of equal ones, the first."""
    least = np.iinfo(np.int64).min
    open_scores = np.where(allowed, scores, least)
    if n < scores.shape[1]:
        bound = np.partition(open_scores, -n, axis=1)[:, -n]
        above = open_scores > bound[:, None]
        equal = allowed & (open_scores == bound[:, None])
        room = n - above.sum(axis=1)
        allowed = above | (equal & (np.cumsum(equal, axis=1) <= room[:, None]))
    return np.nonzero(allowed)


def _matrix(vectors: pa.Scalar, width: int) -> np.ndarray:
    return vectors.values.flatten().to_numpy().reshape(-1, width)


def _packed(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row for each ``key``, with a list of each column, ordered by id."""
    packed = rows.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("rows"))
    return packed.select(key, *[F.col("rows")[c].alias(c) for c in columns])


def _met(anchors: DataFrame, others: DataFrame, tiles: int, parts: int) -> DataFrame:
    """Every tile of anchors beside every part of the rows.

    The copies are many times larger than either side, which is all that Spark
    can estimate, so they must not be broadcast.
    """
    left = anchors.select(*[F.col(c).alias(f"anchor_{c}") if c != "tile" else F.col(c) for c in anchors.columns])
    left = left.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return left.hint("merge").join(others.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))), ["tile", "part"])


def hard_negatives(
    vectors: DataFrame, is_anchor: str, n: int = 5, low: int = 80, high: int = 100, scale: int = 256
) -> DataFrame:
    """The ``n`` hardest negatives of every anchor and each of its ``n`` positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is an
    SQL condition.  Scores are inner products of the components' whole parts
    after multiplying by ``scale``.  Positives are the best other rows of the
    anchor's label.  A negative has another label and between ``low`` and
    ``high`` percent of the positive's score, so a positive below zero has none.
    Equal scores are ordered by id.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows with a null id or label, or with a null or non-finite component, take
    no part.  Shorter vectors are filled with zeros.  Of rows that repeat an id,
    the one with the smallest label and vector counts.  Scores must fit 64 bits,
    as they do for components below a million.
    """
    bad = "embedding IS NULL OR exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))"
    whole = f"transform(embedding, x -> cast(floor({scale} * cast(x AS double)) AS long)) AS vector"
    usable = vectors.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND NOT ({bad})")
    usable = usable.selectExpr("cast(vec_id AS long) AS id", "cast(label AS long) AS label", whole, f"({is_anchor}) AS anchor")
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*").checkpoint()
    total, anchors, width = usable.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    tiles, parts, width = anchors // TILE + 1, total // PART + 1, max(1, width or 0)

    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))).alias("vector")
    spread = F.xxhash64("id")
    rows = usable.select("id", "label", filled, "anchor", F.pmod(spread, F.lit(tiles)).alias("tile"), F.pmod(spread, F.lit(parts)).alias("part"))
    others = _packed(rows, "part", ["id", "label", "vector"]).checkpoint()
    asked = rows.where("anchor").select("tile", "id", "label", "vector")

    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a_id, a_label, a, b_id, b_label, b in zip(*(batch[c] for c in MEETING)):
                a_id, a_label, b_id, b_label = (x.values.to_numpy() for x in (a_id, a_label, b_id, b_label))
                a, b = _matrix(a, width), _matrix(b, width).T
                for k in range(0, len(a), BLOCK):
                    ids, labels = a_id[k : k + BLOCK], a_label[k : k + BLOCK]
                    scores = products(a[k : k + BLOCK], b)
                    row, column = best(scores, (labels[:, None] == b_label) & (ids[:, None] != b_id), n)
                    yield pa.record_batch([ids[row], b_id[column], scores[row, column]], ["anchor_id", "positive_id", "positive_score"])

    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a_id, a_label, a, found, b_id, b_label, b in zip(*(batch[c] for c in [*MEETING[:3], "anchor_found", *MEETING[3:]])):
                a_id, a_label, b_id, b_label = (x.values.to_numpy() for x in (a_id, a_label, b_id, b_label))
                a, b = _matrix(a, width), _matrix(b, width).T
                owner = np.repeat(np.arange(len(a)), found.values.value_lengths().to_numpy())
                matches = found.values.flatten()
                for k in range(0, len(owner), BLOCK):
                    own = owner[k : k + BLOCK]
                    p_id, p_score = (matches.field(c).to_numpy()[k : k + BLOCK] for c in ("positive_id", "positive_score"))
                    mine = products(a[own[0] : own[-1] + 1], b)[own - own[0]]
                    within = (low * p_score[:, None] <= 100 * mine) & (100 * mine <= high * p_score[:, None])
                    row, column = best(mine, within & (a_label[own][:, None] != b_label), n)
                    columns = [a_id[own][row], p_id[row], b_id[column], p_score[row], mine[row, column]]
                    yield pa.record_batch(columns, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    MEETING = ["anchor_id", "anchor_label", "anchor_vector", "id", "label", "vector"]
    met = _met(_packed(asked, "tile", ["id", "label", "vector"]), others, tiles, parts).select(*MEETING)
    found = met.mapInArrow(positives, "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n)
    found = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))

    asked = asked.join(found, "id")
    met = _met(_packed(asked, "tile", ["id", "label", "vector", "found"]), others, tiles, parts).select(*MEETING[:3], "anchor_found", *MEETING[3:])
    mined = met.mapInArrow(negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    mined = mined.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
