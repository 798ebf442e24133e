"""Assignees: name normalization, name conflicts, patent and citation counts, clustering.

``assignee_names`` may hold several rows per assignee number (spelling
variants, exact repeats, missing names or dates). An assignee's name is its
row with a non-NULL name and the latest ``updated_at`` (missing dates
last), ties to the greatest name by bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions import sql
from citeflow.functions.joins import bounded_broadcast
from citeflow.functions.text import cluster_key, norm_name
from citeflow.operators.citations import ranked_rows
from citeflow.operators.graph import connected_components
from citeflow.session import materialize


def normalized_names(names: DataFrame) -> DataFrame:
    """``(assignee, norm_name, n_rows)`` over rows with a name, repeats counted."""
    return (
        names.where(F.col("name").isNotNull())
        .select("assignee", norm_name("name").alias("norm_name"))
        .groupBy("assignee", "norm_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def name_conflicts(names: DataFrame) -> DataFrame:
    """Assignees recorded under two or more normalized names, listed by bytes."""
    distinct = normalized_names(names).select("assignee", "norm_name")
    return (
        distinct.groupBy("assignee")
        .agg(F.count(F.lit(1)).alias("n_names"),
             F.array_join(F.array_sort(F.collect_list("norm_name")), " | ").alias("names"))
        .where(F.col("n_names") >= 2)
    )


def current_names(names: DataFrame) -> DataFrame:
    """``(assignee, name)``: each assignee's chosen name."""
    best = F.max(F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("name"))).alias("_b")
    return (
        names.where(F.col("name").isNotNull())
        .groupBy("assignee").agg(best)
        .select("assignee", F.col("_b.name").alias("name"))
    )


def assignee_patent_counts(attrs: DataFrame, names: DataFrame) -> DataFrame:
    """Patents per assignee of the current records, with the assignee's name."""
    counts = attrs.where(F.col("assignee").isNotNull()).groupBy("assignee").agg(
        F.count(F.lit(1)).alias("n_patents")
    )
    return counts.join(current_names(names), "assignee", "left").select("assignee", "name", "n_patents")


def top_assignees_by_citations(edges: DataFrame, attrs: DataFrame, names: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` assignees whose patents receive the most valid citations.

    Citations are counted per cited patent first, so only one row per cited
    patent meets the assignee lookup.
    """
    per_cited = edges.groupBy(F.col("cited").alias("patent")).agg(F.count(F.lit(1)).alias("m"))
    owners = attrs.where(F.col("assignee").isNotNull()).select("patent", "assignee")
    totals = per_cited.join(owners, "patent").groupBy("assignee").agg(F.sum("m").alias("n_citations"))
    top = totals.orderBy(F.desc("n_citations"), F.asc("assignee")).limit(k)
    named = top.join(current_names(names), "assignee", "left")
    return ranked_rows(named.select("assignee", "name", "n_citations"), ["n_citations", "assignee"], [True, False])


def assignee_self_citation_share(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per citing patent, the share of its citations to patents of the same assignee.

    Only citations whose both ends have a known assignee count.
    """
    # Written first, so that the join on a hot cited patent can be split.
    owners = materialize(attrs.where(F.col("assignee").isNotNull()).select("patent", "assignee"), "patent_owners")
    left = owners.select(F.col("patent").alias("citing"), F.col("assignee").alias("a1"))
    right = owners.select(F.col("patent").alias("cited"), F.col("assignee").alias("a2"))
    pairs = edges.groupBy("citing", "cited").agg(F.count(F.lit(1)).alias("m"))
    joined = pairs.join(left, "citing").join(right, "cited")
    return (
        joined.groupBy("citing")
        .agg(F.sum("m").alias("n_known"),
             F.sum(F.when(F.col("a1") == F.col("a2"), F.col("m")).otherwise(0)).alias("n_same"))
        .withColumn("share", F.col("n_same") / F.col("n_known"))
    )


def assignee_clusters(names: DataFrame, attrs: DataFrame | None = None) -> DataFrame:
    """Group assignee numbers whose recorded names reduce to the same key.

    Each name gives a key (``cluster_key``: normalized, accents, punctuation
    and legal forms dropped). Assignees and keys form a bipartite graph; its
    connected components are the clusters, so assignees chained through
    shared keys land together without pairing every member of a large group.
    ``cluster`` is the smallest assignee number of the cluster; with
    ``attrs``, ``n_patents`` counts the cluster's current patents.
    """
    keys = (
        names.where(F.col("name").isNotNull())
        .select("assignee", cluster_key("name").alias("key"))
        .where(F.col("key") != "")
        .distinct()
    )
    # Keys get negative node ids so they never collide with assignee numbers.
    key_id = -F.pmod(F.xxhash64("key"), F.lit(1 << 62)) - 1
    g = keys.select(F.col("assignee").alias("src"), key_id.alias("dst"))
    comp = connected_components(g).where(F.col("patent") > 0)
    cluster = comp.groupBy("component").agg(F.min("patent").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    labelled = comp.join(cluster, "component").select(F.col("patent").alias("assignee"), "cluster", "cluster_size")
    main_key = keys.groupBy("assignee").agg(F.min("key").alias("key"))
    out = labelled.join(main_key, "assignee")
    if attrs is not None:
        per = attrs.where(F.col("assignee").isNotNull()).groupBy("assignee").agg(F.count(F.lit(1)).alias("n"))
        sizes = out.join(per, "assignee", "left").groupBy("cluster").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_patents"))
        out = out.join(sizes, "cluster")
    return out


# Reference statements.
_NAMES = """
SELECT assignee, arg_max(name, (updated_at IS NOT NULL, updated_at, name)) AS name
FROM assignee_names WHERE name IS NOT NULL GROUP BY assignee
"""

ASSIGNEE_PATENT_COUNTS_SQL = f"""
SELECT c.assignee, n.name, c.n_patents
FROM (SELECT assignee, count(*) AS n_patents FROM ({sql.PATENT_ATTRIBUTES}) WHERE assignee IS NOT NULL GROUP BY 1) c
LEFT JOIN ({_NAMES}) n ON n.assignee = c.assignee
"""

TOP_ASSIGNEES_BY_CITATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t.n_citations DESC, t.assignee) AS INTEGER) AS rank,
       t.assignee, n.name, t.n_citations
FROM (SELECT a.assignee, count(*) AS n_citations FROM ({sql.VALID_EDGES}) e
      JOIN ({sql.PATENT_ATTRIBUTES}) a ON a.patent = e.cited WHERE a.assignee IS NOT NULL
      GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20) t
LEFT JOIN ({_NAMES}) n ON n.assignee = t.assignee
"""

ASSIGNEE_SELF_CITATION_SHARE_SQL = f"""
SELECT e.citing, count(*) AS n_known, sum(CASE WHEN x.assignee = y.assignee THEN 1 ELSE 0 END)::BIGINT AS n_same,
       sum(CASE WHEN x.assignee = y.assignee THEN 1 ELSE 0 END) / count(*) AS share
FROM ({sql.VALID_EDGES}) e JOIN ({sql.PATENT_ATTRIBUTES}) x ON x.patent = e.citing
JOIN ({sql.PATENT_ATTRIBUTES}) y ON y.patent = e.cited
WHERE x.assignee IS NOT NULL AND y.assignee IS NOT NULL GROUP BY e.citing
"""


# What assignees can learn from each other.

def assignee_spillovers(attrs: DataFrame) -> DataFrame:
    """``(assignee, n_patents, spillover_pool)``: all other assignees' patents, weighted by how close their classes are.

    Closeness is the cosine between two assignees' patents per class, so the sum over all pairs can be taken class by
    class: every assignee adds its share of a class times its patents, and each then leaves out its own part. No pairs
    are formed. Assignees that share no class with another have no row.
    """
    held = attrs.where(F.col("assignee").isNotNull() & F.col("nclass").isNotNull()).groupBy("assignee", "nclass").agg(F.count(F.lit(1)).alias("x"))
    held = materialize(held, "patents_by_class")
    sizes = held.groupBy("assignee").agg(F.sum("x").alias("n_patents"), F.sqrt(F.sum(F.col("x") * F.col("x").cast("double"))).alias("length"))
    shares = held.join(sizes, "assignee").withColumn("share", F.col("x") / F.col("length")).withColumn("part", F.col("share") * F.col("n_patents"))
    shares = materialize(shares, "class_shares")
    pools = shares.groupBy("nclass").agg(F.sum("part").alias("pool"), F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("nclass").alias("of_class"), "pool")
    near = shares.join(bounded_broadcast(pools), F.col("nclass") == F.col("of_class"))
    return near.groupBy("assignee").agg(F.first("n_patents").alias("n_patents"), F.sum(F.col("share") * (F.col("pool") - F.col("part"))).alias("spillover_pool"))


ASSIGNEE_SPILLOVERS_SQL = f"""
WITH x AS (SELECT assignee, nclass, CAST(count(*) AS DOUBLE) AS x FROM ({sql.PATENT_ATTRIBUTES})
           WHERE assignee IS NOT NULL AND nclass IS NOT NULL GROUP BY 1, 2),
s AS (SELECT assignee, CAST(sum(x) AS BIGINT) AS n, sum(x * x) AS sq FROM x GROUP BY 1),
near AS (SELECT a.assignee AS i, b.assignee AS j, sum(a.x * b.x) AS dot FROM x a JOIN x b ON a.nclass = b.nclass AND a.assignee <> b.assignee GROUP BY 1, 2)
SELECT i AS assignee, any_value(si.n) AS n_patents, sum(dot / sqrt(si.sq * sj.sq) * sj.n) AS spillover_pool
FROM near JOIN s si ON si.assignee = i JOIN s sj ON sj.assignee = j GROUP BY i
"""
