"""Iterative algorithms over the citation graph, as DataFrame joins and aggregations.

The graph: distinct valid ``(citing, cited)`` pairs by value, self-pairs
removed; its nodes are all values on edges. Every algorithm is a loop of
joins and aggregations over edge and node tables. Each round's result is
written as a table in the session's checkpoint folder, which cuts the lineage (so
plans stay small and a lost executor recomputes one round, not all of them)
and lets the loop test convergence on materialized data.

Where a round can be restricted to what changed (PageRank mass still moving,
nodes whose chain just grew), only that frontier is processed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeflow.plans import storage
from citeflow.session import materialize, work_dir


class _Rounds:
    """The round tables of one algorithm run.

    ``keep`` writes a round as a table in the checkpoint folder and reads it
    back. This cuts the lineage, so a round's plan never grows with the
    rounds before it and a lost executor costs one round's recomputation. (A
    written table is used rather than ``DataFrame.checkpoint``, whose reads
    were seen to slow down round after round in long loops.) ``finish``
    writes the result, then removes the round tables this run wrote.
    """

    def __init__(self, spark):
        self.spark = spark
        self.paths: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        return self.spark.read.parquet(self.keep_path(df))

    def keep_path(self, df: DataFrame) -> str:
        """Write a round and return its path, to be read together with others."""
        path = work_dir(self.spark, "round")
        df.write.parquet(path)
        self.paths.append(path)
        return path

    def finish(self, df: DataFrame) -> DataFrame:
        result = materialize(df, "graph_result")
        for path in self.paths:
            storage.remove_own(self.spark, path)
        self.paths = []
        return result


def graph_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs from ``(citing, cited)``, self-pairs removed."""
    return (
        edges.where(F.col("citing") != F.col("cited"))
        .select(F.col("citing").alias("src"), F.col("cited").alias("dst"))
        .distinct()
    )


def graph_nodes(g: DataFrame) -> DataFrame:
    return g.select(F.col("src").alias("node")).union(g.select(F.col("dst").alias("node"))).distinct()


def undirected(g: DataFrame) -> DataFrame:
    """Both directions of every edge, parallel edges merged: ``(u, v)`` with u != v."""
    return g.select(F.col("src").alias("u"), F.col("dst").alias("v")).union(
        g.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    ).distinct()


# PageRank.

def pagerank(g: DataFrame, damping: float = 0.85, tol: float = 1e-7) -> DataFrame:
    """PageRank with dangling mass spread evenly, as ``(patent, rank)`` summing to 1.

    With dangling nodes redistributed like the teleport vector, the rank
    vector is proportional to ``y = sum_k (d P^T)^k 1``, where ``P`` has
    zero rows for dangling nodes. The loop pushes only the newest term
    ``delta_k`` along edges; on the mostly acyclic citation graph the terms
    die out once paths end, so rounds shrink quickly. It stops when the
    newest term bounds every rank's relative error below ``tol``, which
    takes no more rounds on a larger graph.
    """
    rounds = _Rounds(g.sparkSession)
    nodes = rounds.keep(graph_nodes(g))
    outdeg = g.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weights = rounds.keep(g.join(outdeg, "src").select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w")))
    delta = nodes.select("node", F.lit(1.0).alias("y"))
    terms = [delta]
    # ``first`` is at most the node's own first term. If the newest term is nowhere above s times (1 + first), all later
    # terms together are nowhere above 2 s times y, as those that start from 1 and from the first term sum to at most y each.
    while True:
        delta = rounds.keep(
            delta.join(weights, delta.node == weights.src)
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("y") * F.col("w")).alias("y"), F.sum("w").alias("first"))
        )
        share = delta.agg(F.max(F.col("y") / (1 + F.col("first")))).first()[0]
        if not share:
            break
        terms.append(delta.select("node", "y"))
        if 2 * share < tol:
            break
    total = terms[0]
    for t in terms[1:]:
        total = total.unionByName(t)
    y = total.groupBy("node").agg(F.sum("y").alias("y"))
    norm = y.agg(F.sum("y")).first()[0]
    return rounds.finish(y.select(F.col("node").alias("patent"), (F.col("y") / F.lit(norm)).alias("rank")))


# HITS.

def hits(g: DataFrame, tol: float = 1e-10) -> DataFrame:
    """``(patent, hub, authority)``, each score vector summing to 1.

    ``authority(v) = sum of hub(u) over u -> v`` and ``hub(u) = sum of
    authority(v) over u -> v``, iterated from uniform hubs until the L1
    change of the hubs is below ``tol``. Each round writes both raw vectors
    once and takes their sums from what was written.
    """
    rounds = _Rounds(g.sparkSession)
    nodes = rounds.keep(graph_nodes(g))
    edges = rounds.keep(g)
    hub, h_sum, change, auth, a_sum = nodes.select("node", F.lit(1.0).alias("h")), float(max(1, nodes.count())), None, None, 1.0
    while change is None or change >= tol:
        scaled = hub.select("node", (F.col("h") / F.lit(h_sum)).alias("h"))
        auth = rounds.keep(edges.join(scaled, edges.src == scaled.node).groupBy(F.col("dst").alias("node")).agg(F.sum("h").alias("a")))
        a_sum = auth.agg(F.sum("a")).first()[0] or 1.0
        new_hub = rounds.keep(
            edges.join(auth, edges.dst == auth.node).groupBy(F.col("src").alias("node")).agg((F.sum("a") / F.lit(a_sum)).alias("h")))
        new_sum = new_hub.agg(F.sum("h")).first()[0] or 1.0
        old = scaled.withColumnRenamed("h", "old")
        moved = F.abs(F.coalesce(F.col("h") / F.lit(new_sum), F.lit(0.0)) - F.coalesce("old", F.lit(0.0)))
        change = new_hub.join(old, "node", "full_outer").agg(F.sum(moved)).first()[0] or 0.0
        hub, h_sum = new_hub, new_sum
    return rounds.finish(
        nodes.join(hub, "node", "left").join(auth, "node", "left")
        .select(F.col("node").alias("patent"), F.coalesce(F.col("h") / F.lit(h_sum), F.lit(0.0)).alias("hub"),
                F.coalesce(F.col("a") / F.lit(a_sum), F.lit(0.0)).alias("authority")))


# Weakly connected components.

def component_labels(g: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes on edges ``(src, dst)``: the smallest node of each weak component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    every component into a star around its smallest node in O(log^2 n)
    rounds. Edges are kept once, from the greater node ``u`` to the smaller
    ``v``. A round's minima are written before they are joined, so Spark can
    split a hot node's edges.
    """
    rounds = _Rounds(g.sparkSession)
    e = rounds.keep(g.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where("u != v").distinct())
    while True:
        ends = e.select(F.col("u").alias("node"), F.col("v").alias("other")).union(e.select("v", "u"))
        near = rounds.keep(ends.groupBy("node").agg(
            F.least("node", F.min("other")).alias("least"), F.count_if(F.col("other") < F.col("node")).alias("below"), F.count(F.lit(1)).alias("all")))
        # In a star the centre has no smaller neighbour, and every other node has the centre only.
        if near.where((F.col("below") > 0) & (F.col("all") > 1)).isEmpty():
            return rounds.finish(near.select("node", F.col("least").alias("component")))
        # Large star: greater neighbours of a node move to its least neighbour.
        e = rounds.keep(e.join(near, e.v == near.node).select("u", F.col("least").alias("v")))
        # Small star: smaller neighbours of a node, and the node, move to the least of them.
        low = rounds.keep(e.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least")))
        moved = e.join(low, e.u == low.node).where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        e = rounds.keep(moved.union(low).distinct())


def connected_components(g: DataFrame) -> DataFrame:
    """``(patent, component, size)``: weak components labelled by their smallest node."""
    labels = component_labels(g)
    sizes = materialize(labels.groupBy(F.col("component").alias("c")).agg(F.count(F.lit(1)).alias("size")), "component_sizes")
    return labels.join(sizes, labels.component == sizes.c).select(F.col("node").alias("patent"), "component", "size")


# Strongly connected components.

def _trim(g: DataFrame, rounds: _Rounds, check_every: int = 1) -> DataFrame:
    """Repeatedly drop edges touching a node without in-edges or without out-edges.

    Such nodes cannot lie on a cycle. What is left holds every cycle and, on
    citation data, little else.
    """
    e = rounds.keep(g)
    n = e.count()
    while True:
        for _ in range(check_every):
            has_in = e.select(F.col("dst").alias("src")).distinct()
            has_out = e.select(F.col("src").alias("dst")).distinct()
            e = e.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi").select("src", "dst")
        e = rounds.keep(e)
        n2 = e.count()
        if n2 == n:
            break
        n = n2
    return e


def strongly_connected(g: DataFrame) -> DataFrame:
    """``(patent, component, size)`` for nodes in cycles: strong components of two or more nodes.

    After trimming, the forward-backward colouring method: propagate the
    smallest reaching node as a colour, then walk back from each colour's
    root within its colour; what is reached is the root's component. Found
    components are removed and the rest is coloured again.
    """
    rounds = _Rounds(g.sparkSession)
    e = _trim(g, rounds)
    found = []
    while True:
        if e.limit(1).count() == 0:
            break
        nodes = graph_nodes(e)
        colour = nodes.select("node", F.col("node").alias("c"))
        while True:
            pushed = e.join(colour, e.src == colour.node).groupBy(F.col("dst").alias("node")).agg(F.min("c").alias("c2"))
            nxt = rounds.keep(colour.join(pushed, "node", "left").select("node", F.least("c", F.coalesce("c2", "c")).alias("c")))
            changed = nxt.join(colour.withColumnRenamed("c", "old"), "node").where(F.col("c") != F.col("old")).limit(1).count()
            colour = nxt
            if changed == 0:
                break
        # Edges inside one colour, walked backwards from each root.
        ce = (
            e.join(colour.withColumnRenamed("node", "src").withColumnRenamed("c", "cs"), "src")
            .join(colour.withColumnRenamed("node", "dst").withColumnRenamed("c", "cd"), "dst")
            .where(F.col("cs") == F.col("cd"))
            .select("src", "dst", F.col("cs").alias("c"))
        )
        ce = rounds.keep(ce)
        reached = colour.where(F.col("node") == F.col("c"))
        while True:
            back = ce.join(reached.select(F.col("node").alias("dst"), "c"), ["dst", "c"]).select(
                F.col("src").alias("node"), "c"
            )
            nxt = rounds.keep(reached.union(back).distinct())
            grew = nxt.count() != reached.count()
            reached = nxt
            if not grew:
                break
        found.append(reached)
        done = reached.select(F.col("node").alias("x"))
        e = rounds.keep(
            e.join(done.withColumnRenamed("x", "src"), "src", "left_anti")
            .join(done.withColumnRenamed("x", "dst"), "dst", "left_anti")
            .select("src", "dst")
        )
        e = _trim(e, rounds)
    if not found:
        return rounds.finish(g.sparkSession.createDataFrame([], "patent bigint, component bigint, size bigint"))
    members = found[0]
    for f in found[1:]:
        members = members.union(f)
    comp = members.groupBy("c").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size"))
    return rounds.finish((
        members.join(comp, "c").where(F.col("size") >= 2)
        .select(F.col("node").alias("patent"), "component", "size")
    ))


# k-core.

def _neighbour_estimates(und: DataFrame, todo: DataFrame, est: DataFrame) -> DataFrame:
    """``(u, e, n)``: how many neighbours of each node in ``todo`` have estimate ``e``, capped at the node's own.

    All three must be written tables, so that Spark can split the edges of a
    busy node. They are counted before they meet the node's own estimate.
    """
    near = und.join(todo, "u", "left_semi").join(est.select(F.col("u").alias("v"), F.col("k").alias("kv")), "v")
    counts = near.groupBy("u", "kv").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(est, "u").groupBy("u", F.least("kv", "k").alias("e")).agg(F.sum("n").alias("n"))


def core_numbers(g: DataFrame) -> DataFrame:
    """``(patent, core)`` of the undirected simple graph.

    Each node's estimate starts at its degree and is replaced by the
    h-index of its neighbours' estimates (capped at its own) until nothing
    changes (Montresor et al., 2013); the fixed point is the core number.
    Only nodes next to an estimate that changed in the last round are
    recomputed, so rounds shrink as the estimates settle. Neighbour
    estimates are counted per (node, value) before ranking, so a node of
    huge degree contributes only as many rows as distinct values.
    """
    rounds = _Rounds(g.sparkSession)
    und = rounds.keep(undirected(g))
    est = rounds.keep(und.groupBy("u").agg(F.count(F.lit(1)).alias("k")))
    frontier = est.select("u")
    while True:
        todo = rounds.keep(und.join(frontier.select(F.col("u").alias("v")), "v", "left_semi").select("u").distinct())
        nb = _neighbour_estimates(und, todo, est)
        w = Window.partitionBy("u").orderBy(F.desc("e")).rowsBetween(Window.unboundedPreceding, 0)
        h = (
            nb.withColumn("at_least", F.sum("n").over(w))
            .groupBy("u").agg(F.max(F.least("e", "at_least")).alias("k2"))
        )
        changed = rounds.keep(
            h.join(est, "u").where(F.col("k2") < F.col("k")).select("u", F.col("k2").cast("bigint").alias("k"))
        )
        if changed.limit(1).count() == 0:
            break
        est = rounds.keep(
            est.join(changed.withColumnRenamed("k", "k2"), "u", "left")
            .select("u", F.coalesce("k2", "k").alias("k"))
        )
        frontier = changed.select("u")
    return rounds.finish(est.select(F.col("u").alias("patent"), F.col("k").cast("int").alias("core")))


# Sweeps along the edges of a graph without cycles.

# A node is busy from this share of all edges on, so fewer than BUSY_SHARE nodes are; their edges are met in PARTS parts.
BUSY_SHARE, LEAST_BUSY, PARTS = 1000, 10_000, 32
# Steps that are written together. Each one costs two shuffles, and each written table a job of its own.
STEPS = 8
# Periods with about equally many edges, which a sweep settles one after the other.
PERIODS = 16


def _dated(dag: DataFrame) -> DataFrame:
    """``(src, dst, src_day, dst_day)``; without days, all edges fall on the same one."""
    days = [F.col(c) if c in dag.columns else F.lit(0).alias(c) for c in ("src_day", "dst_day")]
    return dag.select("src", "dst", *days)


def _dated_nodes(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("src").alias("node"), F.col("src_day").alias("day"))
    return ends.union(edges.select("dst", "dst_day")).distinct()


class Sweep:
    """Carries values from node to node along ``edges`` without cycles, against their direction if ``backward``.

    No edge leads from an earlier ``src_day`` to a later ``dst_day``. So the days are divided into periods, and a period's
    values are final once it has been swept after those before it. Only edges within a period are met again and
    again; every other edge is met once, however long the chains of edges are.
    """

    def __init__(self, rounds: _Rounds, edges: DataFrame, backward: bool):
        self.rounds, self.key, self.to = rounds, *(("dst", "src") if backward else ("src", "dst"))
        least = max(LEAST_BUSY, edges.count() // BUSY_SHARE)
        self.busy = [r[0] for r in edges.groupBy(self.key).count().where(f"count > {least}").collect()]
        self.cuts = sorted(set(edges.approxQuantile("src_day", [i / PERIODS for i in range(PERIODS)], 0.005)))[1:]
        self.order = range(len(self.cuts) + 1) if backward else range(len(self.cuts), -1, -1)
        part = F.when(F.col(self.key).isin(self.busy), F.pmod(F.xxhash64(self.to), F.lit(PARTS))).otherwise(0)
        edges = edges.withColumns({"part": part.cast("int"), "period": self._period(f"{self.key}_day"), "to_period": self._period(f"{self.to}_day")})
        # In order of period, a reader can skip the others.
        self.edges = rounds.keep(edges.drop("src_day", "dst_day").sortWithinPartitions("period"))

    def _period(self, day: str) -> Column:
        return reduce(Column.__add__, [(F.col(day) >= cut).cast("int") for cut in self.cuts], F.lit(0))

    def _step(self, edges: DataFrame, values: DataFrame, carried: Column, combine) -> DataFrame:
        """What reaches the next nodes from ``values``, combined for each."""
        parts = F.when(F.col("node").isin(self.busy), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
        values = values.select("node", "value", F.explode(parts).alias("for_part"))
        met = edges.join(values, (edges[self.key] == values["node"]) & (edges["part"] == values["for_part"])).drop("node")
        return met.groupBy(F.col(self.to).alias("node"), F.col("to_period").alias("period")).agg(combine(carried).alias("value"))

    def run(self, start: DataFrame, carried: Column, combine) -> DataFrame:
        """``(node, value)``: the values of ``start`` (``node, day, value``) and all that reach a node, combined.

        An edge carries ``carried``, which can use its columns and the ``value`` of the node that it comes from.
        """
        spark, found = self.rounds.spark, []
        waiting = [self.rounds.keep_path(start.select("node", self._period("day").alias("period"), "value").sortWithinPartitions("period"))]
        for period in self.order:
            values = spark.read.parquet(*waiting).where(F.col("period") == period).groupBy("node", "period").agg(combine("value").alias("value"))
            edges = self.edges.where(F.col("period") == period)
            within, k, swept = edges.where(F.col("to_period") == period), 0, []
            steps = [values.withColumn("k", F.lit(k))]
            while True:
                for _ in range(STEPS):
                    values, k = self._step(within, values, carried, combine), k + 1
                    steps.append(values.withColumn("k", F.lit(k)))
                # Spark computes a step once, though all later ones build on it.
                table = self.rounds.keep(reduce(DataFrame.unionByName, steps))
                swept.append(self.rounds.paths[-1])
                values, steps = table.where(F.col("k") == k).drop("k"), []
                if values.isEmpty():
                    break
            found += swept
            if period != self.order[-1]:
                settled = spark.read.parquet(*swept).groupBy("node").agg(combine("value").alias("value"))
                sent = self._step(edges.where(F.col("to_period") != period), settled, carried, combine)
                waiting.append(self.rounds.keep_path(sent.sortWithinPartitions("period")))
        return spark.read.parquet(*found).groupBy("node").agg(combine("value").alias("value"))


# Longest chains.

def chain_depth(dag: DataFrame) -> DataFrame:
    """``(patent, depth)``: length of the longest path of out-edges from each node.

    ``dag`` has no cycles. With the days of its ends, ``src_day`` and an earlier ``dst_day``, long chains take no more work.
    """
    rounds = _Rounds(dag.sparkSession)
    edges = rounds.keep(_dated(dag))
    start = _dated_nodes(edges).withColumn("value", F.lit(0))
    depths = Sweep(rounds, edges, backward=True).run(start, F.col("value") + 1, F.max)
    return rounds.finish(depths.select(F.col("node").alias("patent"), F.col("value").cast("int").alias("depth")))


# Main path.

def main_path(dag: DataFrame) -> DataFrame:
    """``(citing, cited, n_paths, on_main_path)`` for every edge of a graph without cycles.

    A full path runs from a node that no edge leads to, to one that none leaves. An edge lies on as many as there
    are ways to its citing end, times the ways on from its cited end. The main path is a full path with the greatest
    sum of these numbers. Each node on it points to the next, and the nodes that a chain of such pointers passes
    are found with pointers that reach twice as far each time. ``dag`` can have days, as in ``chain_depth``.
    """
    rounds = _Rounds(dag.sparkSession)
    edges = rounds.keep(_dated(dag))

    def ways(this: str, other: str) -> DataFrame:
        """How many ways lead to each node from the ends that are a ``this`` and no ``other``."""
        ends = edges.select(F.col(this).alias("node"), F.col(f"{this}_day").alias("day")).distinct()
        ends = ends.join(edges.select(F.col(other).alias("node")).distinct(), "node", "left_anti").withColumn("value", F.lit(1.0))
        return rounds.keep(Sweep(rounds, edges, backward=this == "dst").run(ends, F.col("value"), F.sum))

    to, on = ways("src", "dst"), ways("dst", "src")
    weighed = edges.join(to.select(F.col("node").alias("src"), F.col("value").alias("to")), "src").join(on.select(F.col("node").alias("dst"), F.col("value").alias("on")), "dst")
    weighed = rounds.keep(weighed.select("src", "dst", "src_day", "dst_day", (F.col("to") * F.col("on")).alias("w")))

    nodes = _dated_nodes(edges).withColumn("value", F.lit(0.0))
    best = rounds.keep(Sweep(rounds, weighed, backward=True).run(nodes, F.col("w") + F.col("value"), F.max).withColumnRenamed("value", "best"))
    ahead = weighed.join(best.select(F.col("node").alias("dst"), F.col("best").alias("rest")), "dst")
    ahead = ahead.groupBy("src").agg(F.max(F.struct(F.col("w") + F.col("rest"), "dst")).alias("next"))
    jump = rounds.keep(ahead.select("src", F.col("next.dst").alias("dst")))
    chosen = jump.select(F.col("src").alias("_src"), F.col("dst").alias("_dst"))
    path = rounds.keep(best.orderBy(F.desc("best"), "node").limit(1).select("node"))
    size, before = path.count(), 0
    while size > before:
        further = path.join(jump, path.node == jump.src).select(F.col("dst").alias("node"))
        path = rounds.keep(path.union(further).distinct())
        size, before = path.count(), size
        far = jump.select(F.col("src").alias("dst"), F.col("dst").alias("far"))
        jump = rounds.keep(jump.join(far, "dst").select("src", F.col("far").alias("dst")))
    marked = path.join(chosen, path.node == chosen["_src"]).select("_src", "_dst", F.lit(True).alias("marked"))
    found = weighed.join(marked, (weighed.src == marked["_src"]) & (weighed.dst == marked["_dst"]), "left")
    return rounds.finish(found.select(F.col("src").alias("citing"), F.col("dst").alias("cited"), F.col("w").alias("n_paths"), F.coalesce("marked", F.lit(False)).alias("on_main_path")))


# Reach within a few citation generations.

def forward_reach(g: DataFrame, generations: int = 3) -> DataFrame:
    """``(patent, direct, reach)``: distinct citers and distinct descendants within ``generations`` hops.

    Reachable pairs are grown one generation at a time and de-duplicated at
    each step, so a pair reached along many paths is carried once.
    """
    rounds = _Rounds(g.sparkSession)
    e = rounds.keep(g)
    hop = e.select(F.col("src").alias("q"), F.col("dst").alias("p"))
    reach = hop
    frontier = hop
    for _ in range(generations - 1):
        nxt = (
            e.join(frontier.select(F.col("q").alias("dst"), "p"), "dst")
            .select(F.col("src").alias("q"), "p")
            .where(F.col("q") != F.col("p"))
            .distinct()
        )
        frontier = rounds.keep(nxt.join(reach, ["q", "p"], "left_anti"))
        reach = rounds.keep(reach.union(frontier))
    direct = hop.groupBy("p").agg(F.count(F.lit(1)).alias("direct"))
    total = reach.where(F.col("q") != F.col("p")).groupBy("p").agg(F.count(F.lit(1)).alias("reach"))
    return rounds.finish((
        total.join(direct, "p", "left")
        .select(F.col("p").alias("patent"), F.coalesce("direct", F.lit(0)).alias("direct"), "reach")
    ))


