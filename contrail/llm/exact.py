"""Exact copies, found with an index of text digests that outlives a run.

The index is a table bucketed and sorted by digest.  A new batch is reduced to
one row per digest, joined against the index without moving the index, and
what is new is appended.  White space does not count when texts are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import WHITE


class DigestIndex:
    """The digests seen so far and the document kept for each, in table ``table``."""

    def __init__(self, spark: SparkSession, table: str, buckets: int = 256):
        self.spark, self.table, self.buckets = spark, table, buckets

    def _append(self, rows: DataFrame) -> None:
        (
            rows.repartition(self.buckets, "text_sha256")
            .write.bucketBy(self.buckets, "text_sha256")
            .sortBy("text_sha256")
            .mode("append")
            .saveAsTable(self.table)
        )

    def add(self, documents: DataFrame) -> DataFrame:
        """Index a batch and say of each of its rows whether it stays.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of the batch with
        this text), ``kept`` and ``text_sha256``.  Of equal texts in a batch,
        the one with most characters stays, then the smallest id; a text that
        an earlier batch brought is not kept again.  A null text is empty, and
        empty texts are equal; a null id stays only if no other row can.
        Adding the same batch again changes nothing.  Other columns are ignored.
        """
        text = F.coalesce("text", F.lit(""))
        rows = documents.select(
            "doc_id",
            F.length(text).alias("chars"),
            F.sha2(F.regexp_replace(text, WHITE, ""), 256).alias("text_sha256"),
        ).checkpoint()
        best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id")))
        groups = rows.groupBy("text_sha256").agg(best["id"].alias("keep_id"), F.count("*").alias("group_size"))
        if not self.spark.catalog.tableExists(self.table):
            self._append(groups.select("text_sha256", "keep_id").limit(0))
        known = self.spark.table(self.table).hint("merge")
        self._append(groups.select("text_sha256", "keep_id").join(known, "text_sha256", "left_anti"))
        keepers = self.spark.table(self.table).join(groups.drop("keep_id"), "text_sha256")
        return rows.join(keepers, "text_sha256").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )

    def drop(self) -> None:
        """Remove the table, for an index that serves one run only."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")
