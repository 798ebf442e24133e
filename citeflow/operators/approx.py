"""Approximate statistics: distinct counts, quantiles, heavy hitters and samples.

Each one trades exactness for bounded state. Distinct counts use
HyperLogLog++ sketches per group, and small groups are counted exactly.
Heavy hitters come from Spark's frequent-items sketch. The
sample is a hash of the patent number, so it is the same in every run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.session import materialize


def approx_distinct(df: DataFrame, key: str, item: str, out: str, rsd: float = 0.01, exact_below: int = 2000) -> DataFrame:
    """Per ``key``, the number of distinct ``item`` values.

    One pass builds a HyperLogLog++ sketch per group (relative standard
    error ``rsd``). Every group whose estimate is below ``exact_below`` is
    then counted exactly, however many such groups there are. The input is
    computed once and written.
    """
    rows = materialize(df.select(key, item), "distinct_input")
    est = materialize(rows.groupBy(key).agg(F.approx_count_distinct(item, rsd).alias("_est")), "distinct_sketch")
    small = est.where(F.col("_est") < exact_below).select(F.col(key).alias("_small"))
    few = rows.join(small, rows[key].eqNullSafe(small["_small"]), "left_semi").distinct()
    exact = few.where(F.col(item).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_exact"))
    return (
        est.join(exact, est[key].eqNullSafe(exact["_key"]), "left")
        .select(est[key].alias(key), F.coalesce("_exact", "_est").cast("bigint").alias(out))
    )


def quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """``(q, value)``: approximate quantiles of ``col``, rank error at most 1 / ``accuracy``."""
    arr = df.agg(F.percentile_approx(col, qs, accuracy).alias("v"))
    return arr.select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
             F.col("value").cast("bigint").alias("value"))


def heavy_hitters(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """``(col, est)``: every value with at least ``support`` of the rows, from a frequent-items sketch.

    ``est`` is at least the true count and at most ``error`` of all rows
    above it, so no value below ``support - error`` is reported. The sketch
    tracks 3.5 / ``error`` items, the size that guarantees this bound.
    """
    tracked = math.ceil(3.5 / error)
    most = min(tracked, math.ceil(2 / support))  # fewer values can reach the support
    top = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("n") * support).select(
        F.col("t.item").alias(col), F.col("t.count").alias("est"))


def approx_heavy_cited(edges: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Cited patents with at least ``support`` of all valid citations, counts at most ``error`` of them too high."""
    return heavy_hitters(edges, "cited", support, error).withColumnRenamed("est", "est_citations")


def hash_sample(df: DataFrame, col: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by ``seed`` and ``col`` alone."""
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(col)), F.lit(scale))
    return df.where(h < F.lit(int(fraction * scale)))
