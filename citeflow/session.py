"""Spark session settings and shared scratch folders.

Jobs that materialize intermediate tables (iterative graph algorithms, run
logs of incremental loads, streaming checkpoints) write them under the
cluster's checkpoint folder, ``spark.checkpoint.dir``, which must be a
shared file system on a cluster. Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution coalesces small
# shuffles and splits skewed join partitions (one cited patent holds about a
# tenth of all citation lines), and timestamps are UTC.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "citeflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with ``SESSION_CONF`` plus ``conf`` (dots written as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the running context (``SparkContext.setCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting. Raises if neither names one, since a
    machine-local fallback would break on a cluster.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    d = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        sc.setCheckpointDir(d)
        return d.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``."""
    return f"{checkpoint_dir(spark)}/citeflow/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str = "table"):
    """Write ``df`` as a Parquet table in a fresh checkpoint sub-folder and read it back.

    Cuts the lineage: later steps (an iterative algorithm's next round, a
    model's repeated passes) read the written table instead of recomputing
    the plan, and a lost executor costs only the rewrite of its part.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
