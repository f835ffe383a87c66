"""Silver files, and merging the small ones that a stream leaves.

A folder of silver has three parts.  ``landed`` is what batches write.
``merged`` holds larger files that replace small ones, in a folder for each
merge.  ``replaced`` lists, for each finished merge, the files that no longer
count.  A merge counts from the moment its name is listed in ``merges``, which
is its last step: until then every reader sees the small files, afterwards the
large ones, and each row always once.  A merge that fails is never listed, and
the next run does its work again.  No file is removed, so a reader that started
earlier can finish.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.flatten import with_partition_keys
from contrail.schemas import PARTITION_COLUMNS, TYPED_FLIGHT

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20
_STORED = TYPED_FLIGHT.fieldNames()[: -len(PARTITION_COLUMNS)]


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """Path, bytes and day of the Parquet files below ``folder``; their content is not read."""
    spark.createDataFrame([], "nothing int").write.mode("append").parquet(f"{folder}/none")  # so that the folder exists
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folder)
    day = [F.regexp_extract("path", f"/{c}=(\\d+)", 1).try_cast("int").alias(c) for c in PARTITION_COLUMNS]
    return files.where(~F.col("path").contains("/none/")).select("path", F.col("length").alias("bytes"), *day)


def silver_files(spark: SparkSession, silver: str) -> DataFrame:
    """The files that count now: ``path, bytes, year, month, day, merged``."""
    names = spark.createDataFrame([], "merge string")
    names.write.mode("append").parquet(f"{silver}/merges")
    done = spark.read.schema("merge string").parquet(f"{silver}/merges")
    spark.createDataFrame([], "path string, merge string").write.mode("append").partitionBy("merge").parquet(f"{silver}/replaced")
    replaced = spark.read.schema("path string, merge string").parquet(f"{silver}/replaced").join(done, "merge", "left_semi")
    merged = _listed(spark, f"{silver}/merged").withColumn("merge", F.regexp_extract("path", "/merged/([0-9a-f]+)/", 1))
    merged = merged.join(done, "merge", "left_semi").drop("merge").withColumn("merged", F.lit(True))
    every = _listed(spark, f"{silver}/landed").withColumn("merged", F.lit(False)).unionByName(merged)
    return every.join(replaced, "path", "left_anti")


def read_silver_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The rows of listed files as typed flights, with ``data_file``, the file that holds each."""
    paths = [r.path for r in files.select("path").collect()]
    stored = spark.read.schema(",".join(f"{c} {TYPED_FLIGHT[c].dataType.simpleString()}" for c in _STORED))
    rows = stored.parquet(*paths) if paths else spark.createDataFrame([], TYPED_FLIGHT).select(*_STORED)
    named = rows.select(*_STORED, F.col("_metadata.file_path").alias("data_file")) if paths else rows.withColumn("data_file", F.lit(""))
    return with_partition_keys(named).select(*TYPED_FLIGHT.fieldNames(), "data_file")


def files_to_merge(files: DataFrame, target: int = TARGET_BYTES) -> DataFrame:
    """The files that a merge should replace, with the number of ``pieces`` that their day then gets.

    A day of at most ``target`` bytes becomes one file.  On larger days only
    files under half of that, and those over twice of it, are written anew.
    Days without a new file are left as they are, so a second run does nothing.
    """
    days = files.groupBy(*PARTITION_COLUMNS).agg(F.sum("bytes").alias("day_bytes"))
    chosen = files.join(days, PARTITION_COLUMNS).where(
        (F.col("day_bytes") <= target) | (F.col("bytes") < target / 2) | (F.col("bytes") > 2 * target)
    )
    sizes = chosen.groupBy(*PARTITION_COLUMNS).agg(
        F.ceil(F.sum("bytes") / target).cast("int").alias("pieces"),
        F.count("*").alias("n"),
        F.max("bytes").alias("largest"),
        F.min("merged").alias("old"),
    )
    worth = sizes.where(~F.col("old") & ((F.col("n") > 1) | (F.col("largest") > 2 * target)))
    return chosen.join(worth.select(*PARTITION_COLUMNS, "pieces"), PARTITION_COLUMNS).select("path", *PARTITION_COLUMNS, "pieces")


def merge_small_files(spark: SparkSession, silver: str, target: int = TARGET_BYTES) -> int:
    """Merge the small files of every flight day that has new ones; return how many files were replaced."""
    name = uuid.uuid4().hex
    chosen = files_to_merge(silver_files(spark, silver), target)
    chosen.withColumn("merge", F.lit(name)).write.mode("append").partitionBy("merge").parquet(f"{silver}/replaced")
    listed = spark.read.schema("path string, year int, month int, day int, pieces int, merge string").parquet(f"{silver}/replaced")
    chosen = listed.where(F.col("merge") == name).drop("merge")
    n = chosen.count()
    if n:
        pieces = chosen.select(*PARTITION_COLUMNS, "pieces").distinct()
        rows = read_silver_files(spark, chosen).drop("data_file").join(pieces, PARTITION_COLUMNS)
        dealt = rows.withColumn("piece", F.monotonically_increasing_id() % F.col("pieces")).drop("pieces")
        # One task writes each piece of a day, so each becomes one file.
        by_piece = [*PARTITION_COLUMNS, "piece"]
        dealt.repartition(*by_piece).write.partitionBy(*by_piece).parquet(f"{silver}/merged/{name}")
        spark.createDataFrame([(name,)], "merge string").coalesce(1).write.mode("append").parquet(f"{silver}/merges")
    log.info("merged %d silver files", n)
    return n


def file_report(files: DataFrame) -> DataFrame:
    """Files and bytes of every flight day."""
    return files.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
