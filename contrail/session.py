"""Session settings the jobs rely on, and where jobs keep their files.

Timestamps in the flight data are instants; every clock text the jobs derive
is shown in UTC, so the session time zone is pinned to UTC before any cast.

Jobs that write (bronze landing, silver, the gold table, models, stream
checkpoints) keep their files under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own, so a cluster never writes to machine-local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so derived clock text is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    return (_conf(spark, "spark.master") or "").startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder, which becomes the
    context's checkpoint folder: ``DataFrame.checkpoint`` can cut lineage
    there, and later calls find it again.  Any other session without it is an
    error: executors cannot share a machine-local folder.
    """
    configured = _conf(spark, CHECKPOINT_DIR_KEY)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; jobs need a folder every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-"))
    return os.path.dirname(context.getCheckpointDir().rstrip("/"))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/contrail/{job}/{uuid.uuid4().hex}"
