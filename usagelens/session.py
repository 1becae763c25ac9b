"""Session helpers: recommended settings and the shared work folder.

Intermediate tables and stream checkpoints go to the folder the cluster names
in ``spark.checkpoint.dir``. On a cluster that folder must be shared storage;
a session without the setting uses a new folder below its warehouse, which
executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; AQE re-plans joins and coalesces partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Where neither is set, a new folder under ``spark.sql.warehouse.dir`` becomes
    the context's checkpoint directory.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(named or f"{warehouse}/_checkpoints/{uuid.uuid4().hex}")
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/usagelens/{job}/{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, name: str) -> str:
    """The same folder for every run and session, under the warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_usagelens/{name}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in a new shared folder and read back.

    Later steps reread the files instead of computing ``df`` again, also after
    an executor is lost.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
