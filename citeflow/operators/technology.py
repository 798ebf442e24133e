"""Technologies that patents bring together, and organisations that block each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions import sql
from citeflow.functions.joins import bounded_broadcast
from citeflow.session import materialize


def new_technology_combinations(g: DataFrame, attrs: DataFrame) -> DataFrame:
    """``(patent, n_new, n_taken_up)``: pairs of classes that a patent was the first to cite together.

    ``n_taken_up`` adds up how many later patents cite each of these pairs together. Patents granted on one day can
    share a new pair. ``g`` has distinct ``(src, dst)`` pairs.
    """
    # Written, so that the join on a patent that very many cite can be split.
    known = materialize(attrs.where("nclass is not null or grant_day is not null").select("patent", "nclass", "grant_day"), "classes_and_days")
    cited = known.where("nclass is not null").select(F.col("patent").alias("dst"), "nclass")
    sets = g.join(cited, "dst").select("src", "nclass").distinct().groupBy(F.col("src").alias("patent")).agg(F.sort_array(F.collect_set("nclass")).alias("classes"))
    dated = sets.where(F.size("classes") > 1).join(known.where("grant_day is not null").select("patent", "grant_day"), "patent")
    dated = materialize(dated, "classes_cited_together")
    # Classes are a fixed list, so a patent has a limited number of pairs; they are counted where they arise.
    pairs = dated.select("patent", "grant_day", "classes", F.explode("classes").alias("a"))
    pairs = pairs.select("patent", "grant_day", "a", F.explode(F.filter("classes", lambda c: c > F.col("a"))).alias("b"))
    by_day = pairs.groupBy("a", "b", "grant_day").agg(F.count(F.lit(1)).alias("n"))
    first = by_day.groupBy("a", "b").agg(F.min(F.struct("grant_day", "n")).alias("first"), F.sum("n").alias("n"))
    first = materialize(first.select("a", "b", F.col("first.grant_day").alias("grant_day"), (F.col("n") - F.col("first.n")).alias("n_later")), "first_combinations")
    return pairs.join(bounded_broadcast(first), ["a", "b", "grant_day"]).groupBy("patent").agg(F.count(F.lit(1)).alias("n_new"), F.sum("n_later").alias("n_taken_up"))


def patent_thickets(g: DataFrame, attrs: DataFrame) -> DataFrame:
    """``(assignee, n_rivals, n_triads, density)`` of assignees in sets of three that all cite each other's patents.

    Two assignees are rivals if each cites the other. Every pair of rivals points from the one with fewer rivals to
    the other, so that even the busiest assignee points to few, and a triad is found once, along two pointers.
    """
    owners = materialize(attrs.where(F.col("assignee").isNotNull()).select("patent", "assignee"), "patent_owners")
    citing = owners.select(F.col("patent").alias("src"), F.col("assignee").alias("a"))
    cited = owners.select(F.col("patent").alias("dst"), F.col("assignee").alias("b"))
    # One row for each assignee that cites a patent, before a patent that very many cite meets its owner.
    links = g.join(citing, "src").select("a", "dst").distinct().join(cited, "dst").where("a <> b")
    forward = F.col("a") < F.col("b")
    rivals = links.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.bool_or(forward).alias("there"), F.bool_or(~forward).alias("back"))
    rivals = materialize(rivals.where("there and back").select("a", "b"), "rivals")
    degree = rivals.select(F.explode(F.array("a", "b")).alias("assignee")).groupBy("assignee").agg(F.count(F.lit(1)).alias("n_rivals"))
    degree = materialize(degree, "rival_counts")
    side = lambda c: degree.select(F.col("assignee").alias(c), F.struct("n_rivals", "assignee").alias(f"of_{c}"))
    ranked = rivals.join(side("a"), "a").join(side("b"), "b")
    arrows = materialize(ranked.select(F.least("of_a", "of_b")["assignee"].alias("x"), F.greatest("of_a", "of_b")["assignee"].alias("y")), "rival_pointers")
    paths = arrows.join(arrows.select(F.col("x").alias("y"), F.col("y").alias("z")), "y")
    triads = paths.join(arrows.select("x", F.col("y").alias("z")), ["x", "z"], "left_semi")
    found = triads.select(F.explode(F.array("x", "y", "z")).alias("assignee")).groupBy("assignee").agg(F.count(F.lit(1)).alias("n_triads")).join(degree, "assignee")
    return found.select("assignee", "n_rivals", "n_triads", (2 * F.col("n_triads") / (F.col("n_rivals") * (F.col("n_rivals") - 1))).alias("density"))


_E, _A = sql.VALID_EDGES, sql.PATENT_ATTRIBUTES

NEW_TECHNOLOGY_COMBINATIONS_SQL = f"""
WITH a AS MATERIALIZED ({_A}),
c AS MATERIALIZED (SELECT DISTINCT e.citing AS patent, x.grant_day, y.nclass FROM ({_E}) e JOIN a x ON x.patent = e.citing JOIN a y ON y.patent = e.cited
      WHERE e.citing <> e.cited AND x.grant_day IS NOT NULL AND y.nclass IS NOT NULL),
p AS MATERIALIZED (SELECT l.patent, l.grant_day, l.nclass AS a, r.nclass AS b FROM c l JOIN c r ON l.patent = r.patent AND l.nclass < r.nclass),
f AS (SELECT a, b, min(grant_day) AS grant_day FROM p GROUP BY 1, 2),
n AS (SELECT f.a, f.b, f.grant_day, count(*) FILTER (p.grant_day > f.grant_day) AS n_later FROM f JOIN p ON p.a = f.a AND p.b = f.b GROUP BY 1, 2, 3)
SELECT patent, count(*) AS n_new, CAST(sum(n_later) AS BIGINT) AS n_taken_up FROM p JOIN n USING (a, b, grant_day) GROUP BY patent
"""

PATENT_THICKETS_SQL = f"""
WITH a AS MATERIALIZED (SELECT patent, assignee FROM ({_A}) WHERE assignee IS NOT NULL),
l AS MATERIALIZED (SELECT DISTINCT x.assignee AS a, y.assignee AS b FROM ({_E}) e JOIN a x ON x.patent = e.citing JOIN a y ON y.patent = e.cited WHERE x.assignee <> y.assignee),
r AS MATERIALIZED (SELECT l.a, l.b FROM l JOIN l m ON l.a = m.b AND l.b = m.a),
n AS (SELECT a, count(*) AS n_rivals FROM r GROUP BY 1),
t AS (SELECT r.a, count(*) AS n_triads FROM r JOIN r s ON s.a = r.a AND r.b < s.b JOIN r u ON u.a = r.b AND u.b = s.b GROUP BY 1)
SELECT t.a AS assignee, n_rivals, n_triads, 2 * n_triads / (n_rivals * (n_rivals - 1)) AS density FROM t JOIN n ON n.a = t.a
"""
