"""Groups of near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles.  Each random permutation of
the shingles gives two values of a signature, its least and its greatest, so
64 permutations give 128 values.  Bands of four values put documents into
buckets; two sets at the threshold of 0.75 miss each other in all 32 bands
about once in 200,000 times.

Groups of copies can be large, so pairs are found in two steps.  Every bucket
first links its members to one centre.  What the confirmed links have not
joined is then compared by longer signatures, in blocks, and only pairs that
may still reach the threshold go on; by calculation this passes over a pair at
exactly 0.75 about once in 30,000 times, and hardly ever one above 0.77.  Every
link is confirmed on the full sets, and documents with equal sets are compared
as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.links import components
from contrail.llm.text import byte_views, mixed_bits, window_hashes, word_edges, word_hashes

SHINGLE_WORDS = 5
PERMUTATIONS, BAND_VALUES = 64, 4
#: Permutations of the longer signature, the first of which are those of the bands.
LONG = 512
BANDS = 2 * PERMUTATIONS // BAND_VALUES
#: Bucket members compared at once.
BLOCK = 512
#: Standard errors by which a signature may underrate a pair that is then still confirmed.
MARGIN = 4.0

_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, LONG, np.uint64) * np.uint64(2) + np.uint64(1)
_IN_BAND = _FACTORS[:BAND_VALUES]


def shingles(text: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text's bytes as sorted hashes; A-Z count as a-z."""
    found = np.sort(window_hashes(word_hashes(text, *word_edges(text), fold=True), SHINGLE_WORDS))
    return found[np.diff(found, prepend=~found[:1]) != 0]


def signature(found: np.ndarray, permutations: int = PERMUTATIONS) -> np.ndarray:
    """The least value of every permutation, then the greatest of every one."""
    least = np.full(permutations, ~np.uint64(0))
    most = np.zeros(permutations, np.uint64)
    for k in range(0, len(found), 1024):
        values = _FACTORS[:permutations, None] * found[None, k : k + 1024]
        np.minimum(least, values.min(axis=1), out=least)
        np.maximum(most, values.max(axis=1), out=most)
    return np.concatenate([least, most])


def _buckets(values: np.ndarray) -> np.ndarray:
    """The bucket of every band of a signature."""
    return mixed_bits((values.reshape(BANDS, -1) * _IN_BAND).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its set's size and digest, and its buckets."""
    for batch in batches:
        sizes, digests, bands = [], [], []
        for text in byte_views(batch["text"]):
            found = shingles(text)
            sizes.append(len(found))
            if not len(found):
                digests.append(None), bands.append(None)
                continue
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            bands.append(_buckets(signature(found)))
        yield pa.record_batch(
            [
                batch["doc_id"].cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_id", "bands"],
        )


def _with_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the text's buckets and a byte of each value of the longer signature."""
    for batch in batches:
        sketches = []
        for text in byte_views(batch["text"]):
            values = signature(shingles(text), LONG)
            buckets = _buckets(values.reshape(2, LONG)[:, :PERMUTATIONS].ravel())
            sketches.append(buckets.tobytes() + (values >> np.uint64(20)).astype(np.uint8).tobytes())
        yield pa.record_batch([*batch.columns, pa.array(sketches, pa.binary())], ["node", "text", "sketch"])


def _close_pairs(threshold: float):
    """Pairs of a block that are not joined yet and whose signatures may reach the threshold."""
    values = 2 * LONG
    least = values * (threshold - MARGIN * (threshold * (1 - threshold) / values) ** 0.5)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                members = row["members"]
                nodes, roots, sides = (np.array([m[k] for m in members]) for k in ("node", "root", "side"))
                sketches = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint8).reshape(len(members), -1)
                buckets, sketches = np.ascontiguousarray(sketches[:, :-values]).view(np.int64), sketches[:, -values:]
                for k in range(len(members)):
                    others = np.flatnonzero((roots != roots[k]) & (nodes > nodes[k]) & ((sides != sides[k]) | row["within"]))
                    equal = sketches[others] == sketches[k]
                    met = buckets[others] == buckets[k]
                    # A pair that shares several buckets is taken in the first of them.
                    chosen = others[(equal.sum(axis=1) >= least) & (met.argmax(axis=1) == row["band"])]
                    if len(chosen):
                        yield pa.record_batch([np.full(len(chosen), nodes[k]), nodes[chosen]], ["a", "b"])

    return pairs


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            linked = []
            for b, left, right in zip(batch["b"].to_pylist(), byte_views(batch["text_a"]), byte_views(batch["text_b"])):
                if b != last:
                    last, known = b, shingles(right)
                own = shingles(left)
                both = len(np.intersect1d(own, known, assume_unique=True))
                linked.append(both >= threshold * (len(own) + len(known) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    with_a = pairs.join(texts.toDF("a", "text_a"), "a")
    return with_a.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _unjoined_blocks(mates: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Members of buckets that hold several groups, in blocks of bounded size.

    A large bucket is parted by a hash of its members, and each two parts make
    a block, so that every pair of members meets in exactly one.
    """
    placed = mates.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = mixed.where("low < high").select("bucket", F.ceil(F.col("n") / BLOCK).alias("parts"))
    side = F.pmod(F.xxhash64("node"), F.col("parts"))
    members = (
        placed.join(mixed, "bucket")
        .withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .join(texts.select("node", "sketch"), "node")
    )
    return (
        members.groupBy("band", "bucket", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
        .agg(F.collect_list(F.struct("node", "root", "side", "sketch")).alias("members"))
        .select("band", "members", (F.col("low") == F.col("high")).alias("within"))
    )


def near_duplicates(documents: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The group of near duplicates of every document.

    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (whether
    that is its own).  One row per input row; other columns are ignored.  A
    text of fewer than five words is one shingle.  A null or blank text has
    none and is linked with nothing, as is a row without an id.  Rows that
    repeat an id are one document that may have several texts.
    """
    read = documents.select("doc_id", F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, set_id binary, bands array<long>"
    sketched = read.mapInArrow(_sketches, schema).checkpoint()
    nodes = (
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
        .checkpoint()
    )
    buckets = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    centre = F.min_by("node", F.xxhash64("node", "bucket")).alias("centre")
    shared = buckets.groupBy("bucket").agg(centre, F.count("*").alias("n")).where("n > 1").drop("n")
    mates = buckets.join(shared, "bucket").checkpoint()
    texts = read.join(mates.select("node").distinct(), F.col("doc_id") == F.col("node"))
    texts = texts.select("node", "text").mapInArrow(_with_sketch, "node long, text string, sketch binary").checkpoint()

    to_centre = mates.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    roots = components(_confirmed(to_centre, texts.drop("sketch"), threshold))
    close = _unjoined_blocks(mates, roots, texts).mapInArrow(_close_pairs(threshold), "a long, b long")
    rest = _confirmed(close, texts.drop("sketch"), threshold)
    for end in ("a", "b"):
        rest = rest.join(roots, rest[end] == roots["node"], "left").withColumn(end, F.coalesce("root", end)).select("a", "b")
    later = components(rest).toDF("root", "last")

    root = F.coalesce("last", "root", "node", "doc_id")
    return (
        sketched.select("doc_id", "n_shingles", "set_id")
        .join(nodes.select("set_id", "node"), "set_id", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(later, "root", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), root).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
