"""Ready-to-run queries and jobs over the tables of one data folder.

Each public function takes ``(spark, root)``, where ``root`` is a folder
holding the flight tables as ``<table>.parquet``, plus keyword parameters
with their usual values, and returns a DataFrame.  Jobs that write keep their
files in a new run folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), or under ``work_dir`` when one is given.
"""


def expected_sql() -> dict[str, str]:
    """Expected SQL of the queries that have one, by query name.

    Each ``<query>.sql`` file beside these modules states in DuckDB SQL, over
    the tables registered as views under their names, what the query returns;
    the tests compare the Spark result with it.
    """
    from importlib import resources

    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
