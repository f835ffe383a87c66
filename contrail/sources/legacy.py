"""The legacy per-country table of a retired warehouse.

It is read whole through JDBC when a connection is given (with
``partitionColumn`` bounds to split a large table across tasks), or from the
``country_stats`` table of a data folder otherwise.  Its definitions are not
documented and are not expected to agree with the flight tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.catalog import read_table

COUNTRY_TABLE = "country_stats"


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table through JDBC, split on ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def read_country_stats(
    spark: SparkSession,
    root: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """The per-country table, from JDBC when ``jdbc_url`` is set, else from ``root``."""
    if jdbc_url:
        return read_jdbc_table(spark, jdbc_url, COUNTRY_TABLE, jdbc_properties)
    if root is None:
        raise ValueError("either a data folder or a JDBC URL is needed")
    return read_table(spark, root, COUNTRY_TABLE)
