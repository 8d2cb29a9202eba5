"""Spark session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# settings every job expects; all are standard Spark options
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ridepulse", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; on a cluster pass the cluster's master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session that has none gets one under the warehouse folder; on a
    cluster that setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not (spark.sparkContext.master + "[").startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's output or streaming checkpoint under the shared root."""
    return os.path.join(checkpoint_root(spark), "ridepulse", job, run or uuid.uuid4().hex)


def ship_with_functions(module_name: str) -> None:
    """Send a module's code along with the functions it hands to Python workers.

    Functions are normally pickled by reference and re-imported on the
    workers, which then need the package installed; pickling the module's
    functions by value lets a job run where only the driver has it.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
