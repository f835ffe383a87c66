"""The gold table: typed flights partitioned by ``year``, ``month``, ``day``.

The table is a partitioned Parquet dataset at a path, registered in the
session catalog under a name for SQL.  It is created once from silver, then
grows by appending the silver dates after its mark (its latest flight date),
or, in refresh mode, by replacing exactly the dates a batch touches.

Rows are always inserted by column name.  The mark is a full date, so January
follows December.  Filters on the partition columns prune folders, so an
append or a refresh reads only the dates it writes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import PARTITION_COLUMNS, TYPED_FLIGHT

log = logging.getLogger(__name__)

DEFAULT_TABLE = "gold_flights"


@dataclass
class GoldTable:
    spark: SparkSession
    path: str
    name: str = DEFAULT_TABLE

    def exists(self) -> bool:
        """True when the path holds a readable Parquet dataset."""
        try:
            self.spark.read.parquet(self.path).schema
        except AnalysisException:
            return False
        return True

    def read(self) -> DataFrame:
        """The whole table, columns in gold order."""
        df = self.spark.read.schema(TYPED_FLIGHT).option("basePath", self.path).parquet(self.path)
        return df.select(*TYPED_FLIGHT.fieldNames())

    def register(self) -> None:
        """Register the table in the session catalog so SQL and DESCRIBE can reach it."""
        catalog = self.spark.catalog
        if catalog.tableExists(self.name):
            table = catalog.getTable(self.name)
            if table.tableType != "EXTERNAL":
                raise ValueError(f"{self.name} is a managed table, not a gold table")
            location = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where(
                "col_name = 'Location'"
            ).first()
            if location is None or location[1].rstrip("/").split(":", 1)[-1] != self.path.rstrip("/").split(":", 1)[-1]:
                # Only the catalog entry goes; an external table's files stay.
                self.spark.sql(f"DROP TABLE {self.name}")
        if not catalog.tableExists(self.name):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TYPED_FLIGHT)
            self.spark.sql(
                f"CREATE TABLE {self.name} ({columns}) USING parquet "
                f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{self.path}'"
            )
        if self.exists():
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def create_if_absent(self, silver: DataFrame) -> bool:
        """Create the table from all of ``silver`` unless it exists; True when created."""
        if self.exists():
            log.info("gold table at %s exists; left unchanged", self.path)
            self.register()
            return False
        self._write(silver, "errorifexists")
        self.register()
        return True

    def _write(self, rows: DataFrame, mode: str) -> None:
        clustered(rows.select(*TYPED_FLIGHT.fieldNames())).write.mode(mode).partitionBy(
            *PARTITION_COLUMNS
        ).parquet(self.path)

    def mark(self):
        """The latest flight date in the table (None when absent or empty).

        The catalog's list of partitions tells it, so no flight data is read.
        """
        if not self.exists():
            return None
        self.register()
        dates = self.spark.sql(f"SHOW PARTITIONS {self.name}").select(F.str_to_map("partition", F.lit("/"), F.lit("=")).alias("p"))
        return dates.agg(F.max(F.make_date(*[F.expr(f"try_cast(p['{c}'] AS int)") for c in PARTITION_COLUMNS]))).first()[0]

    def rows_after(self, mark) -> DataFrame:
        """Rows dated after ``mark`` (all rows when it is None), pruned by partition."""
        table = self.read()
        if mark is None:
            return table
        return table.where((partition_date() > F.lit(mark)) & (F.col("flight_date") > F.lit(mark)))

    def append_after_mark(self, silver: DataFrame) -> int:
        """Append every silver row dated after the mark; return the partitions added.

        An empty table has no mark, and then all of silver is appended.
        """
        mark = self.mark()
        new = silver if mark is None else silver.where(
            (partition_date() > F.lit(mark)) & (F.col("flight_date") > F.lit(mark))
        )
        self._write(new, "append")
        partitions = self.rows_after(mark).select(*PARTITION_COLUMNS).distinct().count()
        log.info("appended %d partitions after mark %s", partitions, mark)
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return partitions

    def refresh(self, batch: DataFrame) -> None:
        """Replace every date partition the batch touches; leave all others unchanged."""
        ordered = clustered(batch.select(*TYPED_FLIGHT.fieldNames()))
        (
            ordered.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(self.path)
        )
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def merge(self, newest: DataFrame, keys: list[str]) -> tuple[int, int]:
        """Put each row of ``newest`` in the place of all rows with its ``keys``, or add it.

        ``newest`` has one row per key, and ``flight_date`` among the keys.
        Only the dates that it touches are read and rewritten; rows with a
        null key stay.  Returns how many keys were added and how many replaced.
        """
        newest = newest.select(*TYPED_FLIGHT.fieldNames()).persist()
        dates = newest.groupBy("flight_date").agg(F.count(F.lit(1)).alias("n")).collect()
        touched = self.read().where(partition_date().isin([r.flight_date for r in dates]))
        names = newest.select(*keys)
        replaced = names.join(touched, keys, "left_semi").count()
        added = sum(r.n for r in dates) - replaced
        self.refresh(touched.join(names, keys, "left_anti").unionByName(newest))
        newest.unpersist()
        return added, replaced

    def describe(self) -> DataFrame:
        """``col_name, data_type, is_partition`` from the catalog's view of the table."""
        self.register()
        cols = self.spark.catalog.listColumns(self.name)
        schema = T.StructType(
            [
                T.StructField("col_name", T.StringType(), False),
                T.StructField("data_type", T.StringType(), False),
                T.StructField("is_partition", T.BooleanType(), False),
            ]
        )
        order = {n: i for i, n in enumerate(TYPED_FLIGHT.fieldNames())}
        rows = sorted(
            ((c.name, c.dataType, bool(c.isPartition)) for c in cols),
            key=lambda r: order.get(r[0], len(order)),
        )
        return self.spark.createDataFrame(rows, schema)

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run ad-hoc SQL; the table is reachable under its name."""
        self.register()
        return self.spark.sql(query, args=args)


def clustered(rows: DataFrame, columns: list[str] = PARTITION_COLUMNS) -> DataFrame:
    """Group rows of the same partition into few tasks before a partitioned write.

    The rebalance hint shuffles by the partition columns and lets adaptive
    execution split a day that holds a large share of the rows into several
    tasks and merge small days, so files are neither tiny nor one per day.
    """
    return rows.hint("rebalance", *columns)


def partition_date():
    """The date of a row's partition, usable as a partition filter."""
    return F.make_date("year", "month", "day")


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace a stage's whole output at ``path`` and return the rows read back.

    Reading the snapshot back cuts the lineage: later stages start from the
    stored rows instead of recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
