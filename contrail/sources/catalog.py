"""Tables of a data folder: one Parquet dataset per table, named ``<table>.parquet``.

Scans are plain ``spark.read.parquet`` so Catalyst prunes columns and pushes
filters into the reader.  ``with_row_key`` gives rows an identity for seeded
draws that must not depend on how a table is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_KEY = "row_key"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def content_key(rows: DataFrame) -> Column:
    """A hash of a row's values, equal for equal rows."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns])


def with_row_key(rows: DataFrame, content: str | None = None) -> DataFrame:
    """Add ``number``, a row's number among equal rows, and ``row_key``, a hash of that and its values.

    The keys are the same however the rows are split into files and tasks, and
    equal rows still have keys of their own.  Numbering moves every row, so
    leave out what is not needed first.  ``content`` names a column that already
    holds the ``content_key``, and is dropped.
    """
    hashed = rows.withColumn(ROW_KEY, F.col(content) if content else content_key(rows)).drop(*([content] if content else []))
    number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    return hashed.withColumn("number", number).withColumn(ROW_KEY, F.xxhash64(ROW_KEY, "number"))
