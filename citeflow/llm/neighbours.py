"""Nearest vectors by inner product, through a forest of random-projection trees.

The trees are fitted on a bounded sample, but every vector is put into a leaf of each tree. A query
walks all trees at once through one priority queue, nearest half-spaces first, until it has seen a
given share of the leaves. The vectors of those leaves are then ranked by their exact inner product.

Vectors get one more component that gives all of them the same length, so that the largest inner
product is also the smallest distance. Equal vectors are searched once, whatever their number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.session import materialize

# The forest is fitted on about this many vectors, until a leaf has LEAF_SAMPLE of them.
SAMPLE = 16_384
LEAF_SAMPLE = 128
TREES = 4
# The share of all leaves that a query looks into.
SHARE = 0.4
# A task compares this many vectors of a leaf with so many queries at once; larger leaves and more queries are divided.
BLOCK = 4096
QUERIES = 32_768


@dataclass
class Forest:
    """Perfect binary trees: ``normals[t, k]`` and ``cuts[t, k]`` split node ``k``, whose children are ``2k + 1`` and ``2k + 2``."""

    normals: np.ndarray
    cuts: np.ndarray
    depth: int

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of every point in every tree, ``(points, trees)``."""
        node = np.zeros((len(points), len(self.normals)), np.int64)
        for t in range(len(self.normals)):
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", points, self.normals[t, node[:, t]]) > self.cuts[t, node[:, t]]
                node[:, t] = 2 * node[:, t] + 1 + right
        return node - (2**self.depth - 1)

    def search(self, point: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The ``leaves`` nearest leaves ``(tree, leaf)``, by the widest gap to a half-space on the way."""
        side = self.normals @ point - self.cuts
        first = 2**self.depth - 1
        queue, found = [(0.0, t, 0) for t in range(len(self.normals))], []
        while queue and len(found) < leaves:
            gap, tree, node = heapq.heappop(queue)
            while node < first:
                d = side[tree, node]
                heapq.heappush(queue, (max(gap, abs(d)), tree, 2 * node + 1 + (d <= 0)))
                node = 2 * node + 1 + (d > 0)
            found.append((tree, node - first))
        return found


def fit_forest(sample: np.ndarray, trees: int = TREES, leaf: int = LEAF_SAMPLE, seed: int = 7) -> Forest:
    """Trees that halve ``sample`` along the line between two random members of each node."""
    rng = np.random.default_rng(seed)
    depth = max(0, int(np.ceil(np.log2(max(1, len(sample)) / leaf))))
    normals, cuts = np.zeros((trees, 2**depth - 1, sample.shape[1])), np.zeros((trees, 2**depth - 1))
    for t in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(2**depth - 1):
            own = members.pop(node)
            line = np.subtract(*sample[rng.choice(own, 2)]) if len(own) else np.zeros(sample.shape[1])
            line = line if line.any() else rng.normal(size=sample.shape[1])
            normals[t, node] = line / np.linalg.norm(line)
            along = sample[own] @ normals[t, node]
            cuts[t, node] = np.median(along) if len(own) else 0
            members[2 * node + 1], members[2 * node + 2] = own[along <= cuts[t, node]], own[along > cuts[t, node]]
    return Forest(normals, cuts, depth)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _level(points: np.ndarray, longest: float) -> np.ndarray:
    """``points`` scaled by the longest length, with the component that makes all lengths 1."""
    points = points / longest
    return np.column_stack([points, np.sqrt(np.maximum(0, 1 - (points**2).sum(1)))])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector, same)`` of all vectors that can be compared; ``same`` is equal for equal vectors.

    Left out: rows without an id, and vectors that are null, empty, zero, or hold a null or a
    component that isn't finite.
    """
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    # Adding 0.0 turns -0.0 into 0.0.
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.transform(F.col(vector_col).cast("array<double>"), lambda x: x + 0.0).alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & good).withColumn("same", F.md5(F.concat_ws(",", F.transform("vector", lambda x: x.cast("string")))))


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = TREES, share: float = SHARE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each row where ``is_query`` holds.

    ``is_query`` is a function of the id column. Nearest is the largest inner product, in double
    precision; ties go to the smaller id, and a row is never its own neighbour. Fewer rows come back
    if there are fewer vectors. Vectors of different lengths are not compared: the commonest length
    is searched. An id that occurs on several rows is a neighbour once for each different vector.
    """
    spark = vectors.sparkSession
    rows = materialize(usable(vectors, id_col, vector_col), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["d"])
    # Of equal vectors only the smallest ids can be among the k nearest, one more as a row skips itself.
    order = Window.partitionBy("same").orderBy("vec_id")
    least = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    least = least.groupBy("same").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = materialize(least, "distinct_vectors")
    count, longest = points.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    longest = float(np.sqrt(longest))
    part = min(1.0, SAMPLE / count)
    picked = points.where(F.pmod(F.xxhash64("same"), F.lit(1 << 20)) < int(part * (1 << 20))).select("vector").limit(2 * SAMPLE).toArrow()
    sample = _matrix(picked.column("vector").combine_chunks()) if len(picked) else np.zeros((0, sizes["d"]))
    forest = spark.sparkContext.broadcast(fit_forest(_level(sample, longest), trees))
    looked = max(1, int(np.ceil(share * trees * 2**forest.value.depth)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = forest.value.leaves(_level(_matrix(batch.column("vector")), longest))
            for t in range(leaf.shape[1]):
                yield pa.record_batch([pa.array(np.full(len(leaf), t)), pa.array(leaf[:, t]), *batch.columns], ["tree", "leaf", *batch.schema.names])

    placed = points.mapInArrow(index, "tree long, leaf long, same string, vector array<double>, ids array<long>")
    placed = materialize(placed, "vector_leaves")
    # One number for each leaf of the forest.
    parts = {(r["tree"], r["leaf"]): -(-r["count"] // BLOCK) for r in placed.groupBy("tree", "leaf").count().collect()}

    asked = rows.where(is_query(F.col("vec_id"))).select(F.col("vec_id").alias("query_id"), F.col("same").alias("query"))
    asked = materialize(asked, "queries")
    wanted = asked.select("query").distinct()
    # A query looks into about this share of the leaves, so a leaf sees this share of the queries.
    turns = max(1, int(np.ceil(wanted.count() * share / QUERIES)))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"))
            level = np.column_stack([points / np.linalg.norm(points, axis=1)[:, None], np.zeros(len(points))])
            for low in range(0, len(points), 256):
                seen = [(q, t, leaf, p) for q in range(low, min(low + 256, len(points)))
                        for t, leaf in forest.value.search(level[q], looked) for p in range(parts.get((t, leaf), 0))]
                q, t, leaf, p = (pa.array(np.array(x, np.int64)) for x in (zip(*seen) if seen else ((),) * 4))
                yield pa.record_batch([t, leaf, p, batch.column("same").take(q), batch.column("vector").take(q)], ["tree", "leaf", "part", "query", "vector"])

    visits = points.join(wanted, points.same == wanted.query, "left_semi").select("same", "vector")
    visits = visits.mapInArrow(walk, "tree long, leaf long, part long, query string, vector array<double>")
    visits = visits.withColumn("turn", F.pmod(F.xxhash64("query"), F.lit(turns)))

    def compare(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = []
        if len(ours) and len(theirs):
            x, q = (_matrix(t.column("vector").combine_chunks()) for t in (ours, theirs))
            ids = ours.column("ids").combine_chunks()
            for low in range(0, len(q), 512):
                scores = q[low : low + 512] @ x.T
                last = min(k + 1, len(x))
                # All that tie with the last one stay in, and those that only rounding may have put behind it.
                least = -np.partition(-scores, last - 1, axis=1)[:, last - 1] - 1e-12 * longest**2
                for i, own in enumerate(scores >= least[:, None]):
                    own = np.flatnonzero(own)
                    # The same sum for the same two vectors in every leaf.
                    exact = np.einsum("ij,j->i", x[own], q[low + i])
                    near = ids.take(pa.array(own))
                    exact, near = np.repeat(exact, np.diff(near.offsets.to_numpy())), near.flatten().to_numpy()
                    first = np.lexsort((near, -exact))[: k + 1]
                    found.append((near[first], exact[first]))
        return pa.table({"query": theirs.column("query"), "ids": pa.array([a for a, _ in found], pa.list_(pa.int64())),
                         "scores": pa.array([b for _, b in found], pa.list_(pa.float64()))}) if found else \
            pa.table({"query": pa.array([], pa.string()), "ids": pa.array([], pa.list_(pa.int64())), "scores": pa.array([], pa.list_(pa.float64()))})

    keys = ["tree", "leaf", "part", "turn"]
    each = spark.createDataFrame([(t, leaf, n) for (t, leaf), n in parts.items()], "t long, l long, n long")
    blocks = placed.join(F.broadcast(each), (placed.tree == each.t) & (placed.leaf == each.l)).withColumn("part", F.expr("pmod(xxhash64(same), n)"))
    blocks = blocks.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))))
    near = blocks.select(*keys, "vector", "ids").groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(
        compare, "query string, ids array<long>, scores array<double>")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                pairs = {(-s, i) for ids, scores in zip(row["ids"], row["scores"]) for i, s in zip(ids, scores)}
                out.append([{"id": i, "score": -s} for s, i in heapq.nsmallest(k + 1, pairs)])
            yield pa.record_batch([batch.column("query"), pa.array(out, pa.list_(pa.struct([("id", pa.int64()), ("score", pa.float64())])))], ["of", "near"])

    # A query has at most one list for each leaf block it looked into.
    merged = near.groupBy("query").agg(F.collect_list("ids").alias("ids"), F.collect_list("scores").alias("scores"))
    merged = materialize(merged.mapInArrow(best, "of string, near array<struct<id: long, score: double>>"), "nearest_vectors")
    answers = asked.join(merged, asked.query == merged.of)
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    answers = answers.select("query_id", F.posexplode(others).alias("at", "found"))
    return answers.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("found.id").alias("vec_id"), F.col("found.score").alias("score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"), lambda i: i % 20 == 0)
