"""Spark session settings for the job, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the job relies on; on a cluster they normally come from the submit configuration.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.unionOutputPartitioning": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "promoflow") -> SparkSession:
    """A local session for development and tests (web UI off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g").config("spark.ui.showConsoleProgress", "false")
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach. Only when it is
    unset and the master is local (development and tests) does this set a fresh local one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = tempfile.mkdtemp(prefix="promoflow-")
    spark.sparkContext.setCheckpointDir(path)
    return path
