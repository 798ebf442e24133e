"""Spark splits the rows of a busy key in the joins that meet one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citeflow.operators import graph as G
from citeflow.session import materialize

# Low enough for a small table; the planner may not broadcast the other side instead.
LOW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    "spark.sql.files.maxPartitionBytes": "20k",
    "spark.sql.files.openCostInBytes": "1k",
}


@pytest.fixture()
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in LOW}
    for k, v in LOW.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture()
def busy(spark):
    """Patent 1 is cited by 60,000 patents, and each of those cites one of 3,000 others."""
    n = spark.range(10_000, 70_000, numPartitions=8).select(F.col("id").alias("src"))
    edges = n.withColumn("dst", F.lit(1).cast("long")).union(n.withColumn("dst", F.col("src") % 3000 + 2))
    return materialize(edges.repartition(8), "busy")


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cores_split_a_busy_patent(spark, low_thresholds, busy):
    und = materialize(G.undirected(busy), "und")
    est = materialize(und.groupBy("u").agg(F.count(F.lit(1)).alias("k")), "est")
    found = G._neighbour_estimates(und, materialize(est.select("u"), "todo"), est)
    assert "skew=true" in _final_plan(found)
    assert {(r["e"], r["n"]) for r in found.where("u = 1").collect()} == {(2, 60_000)}
