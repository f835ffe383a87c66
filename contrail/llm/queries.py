"""The operators applied to the tables of one data folder, each as ``f(spark, root)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import audit, bpe, exact, language_model, mixing, near, negatives, pages, repeats, sharding, urls, warc
from contrail.session import new_run_dir, shared_dir

MIX_WEIGHTS = [3, 1, 2]
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CRAWLED = "2026-01-31T00:00:00Z"
RANKS = "byte_bpe_50k.tiktoken"
SHARDS = [f"shard-{k:03d}" for k in range(128)]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    shared_dir(spark)  # checkpoints need their folder
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document's share of a run that takes 1.5 times all words, in training order."""
    documents = _table(spark, root, "documents")
    mixed = mixing.mix(documents, mixing.weights_in_turn(documents, MIX_WEIGHTS))
    first = F.try_element_at("positions", F.lit(1))
    return mixed.withColumn("position", first).repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(_table(spark, root, "documents").select("doc_id", "source"), F.col("doc_id"), SHARDS)


def copies_by_index(spark: SparkSession, documents: DataFrame, table: str | None = None) -> DataFrame:
    """Exact copies by the digest index ``table``, which later runs go on with, or by one for this run only."""
    index = exact.DigestIndex(spark, table or f"digests_{uuid.uuid4().hex}")
    found = index.add(documents).checkpoint()
    if not table:
        index.drop()
    return found


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return copies_by_index(spark, _table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document its group of near duplicates and whether it stays for them."""
    return near.near_duplicates(_table(spark, root, "documents"))


def token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids, with a vocabulary of the folder ``tokenizers``."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    return bpe.encode(_table(spark, root, "documents"), ranks)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the rules allow or block the url of every page."""
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in URL_RULES.items()])
    return urls.judge(_table(spark, root, "pages"), spark.range(1).select(F.inline(pairs)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return pages.main_texts(_table(spark, root, "pages"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to compressed archives and say what reading them back gives."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), folder, CRAWLED)
    found = warc.read_archives(spark, folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of what is left."""
    return repeats.remove_repeats(_table(spark, root, "documents")).drop("kept")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every text is, by a model that has not seen a fifth of them."""
    held_out = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 1"
    return language_model.score_texts(_table(spark, root, "documents"), held_out)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart in their words."""
    return audit.source_divergence(_table(spark, root, "documents"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with labels moved on by one where the id is a multiple of seven."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, root, "embeddings").withColumn("label", label)
    return negatives.hard_negatives(vectors, "vec_id % 100 = 0")
