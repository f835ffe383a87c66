"""Bronze folders of JSON array files, as older landing jobs wrote them.

A file is one row with its name, when it landed and its whole text, so a file
that cannot be parsed is set aside alone and every other one goes on.
``contrail.operators.files`` turns the texts into records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


def read_bronze_files(reader: DataFrameReader | DataStreamReader, folder: str, glob: str = "*.json") -> DataFrame:
    """``file_id, file_name, landed_at, content`` of each file of a folder, not of those below it.

    ``reader`` is ``spark.read``, or ``spark.readStream`` to get each file once.
    """
    files = reader.option("pathGlobFilter", glob).option("recursiveFileLookup", False)
    return files.text(folder, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )
