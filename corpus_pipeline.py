"""From raw documents to token ids in training order.

``STAGES`` lists the steps.  Each takes the documents that the step before it
kept and returns those that it keeps, with the same columns; the last returns
token ids.  ``run`` writes what each step returns to the shared folder and
reads it again, so a lost executor costs at most the current step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import bpe, mixing, near, quality, queries
from contrail.llm.text import by_document
from contrail.session import new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules, judged against the languages of these documents."""
    return quality.accepted(docs, quality.references(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text.

    ``spark.contrail.digests`` may name a table that keeps the digests between
    runs; texts that an earlier run has kept are then left out.
    """
    found = queries.copies_by_index(spark, docs, spark.conf.get("spark.contrail.digests", None))
    return by_document(docs, found.where("kept"), keep_repeats=False).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return by_document(docs, near.near_duplicates(docs).where("kept")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out to meet their source's weight."""
    mixed = mixing.mix(docs, mixing.weights_in_turn(docs, queries.MIX_WEIGHTS))
    return mixing.in_training_order(docs, mixed)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in the order in which training reads them."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS), with_ids=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the ``documents`` of a data folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for k, (_, step) in enumerate(STAGES):
        step(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
