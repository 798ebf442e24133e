"""Citations joined with the current records of the patents at both ends.

Edges are valid citation lines taken by value (``010`` and ``10`` are one
patent); repeated lines count again. The cited side is heavily skewed: one
patent receives about a tenth of all lines. Jobs therefore aggregate edges
down to ``(small attribute of the citing end, cited)`` before joining the
cited end, which leaves a hot patent with a handful of rows instead of
millions. Joins on the cited patent that must keep finer rows take its
attributes from a written table, since adaptive execution splits a skewed
partition only between two plain shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions import sql
from citeflow.functions.joins import bounded_broadcast
from citeflow.functions.parse import CITATION_PATTERN, citation_ids
from citeflow.session import materialize


def valid_edges(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(citing, cited)`` bigints of every valid citation line, repeats kept.

    One pattern checks the whole line, so that little is left to evaluate twice, for the filter and for the columns.
    """
    citing, cited = citation_ids("value")
    return (
        lines.where(F.col("value").rlike(CITATION_PATTERN)).select(citing.alias("citing"), cited.alias("cited"), *keep)
        .where(F.col("citing").isNotNull() & F.col("cited").isNotNull())
    )


def _n(name: str = "n_citations") -> F.Column:
    return F.count(F.lit(1)).alias(name)


def _side(attrs: DataFrame, col: str, key: str, alias: str) -> DataFrame:
    return attrs.select(F.col("patent").alias(key), F.col(col).alias(alias))


def _written_side(attrs: DataFrame, col: str, key: str, alias: str) -> DataFrame:
    """``_side`` as a written table, so that a join on a hot ``key`` can be split."""
    return materialize(_side(attrs, col, key, alias), "patent_attribute")


def patent_citation_profile(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """Citations made and received by every patent with a current line, zero when none."""
    made = edges.groupBy(F.col("citing").alias("patent")).agg(_n("n_made"))
    received = edges.groupBy(F.col("cited").alias("patent")).agg(_n("n_received"))
    return (
        attrs.select("patent")
        .join(made, "patent", "left")
        .join(received, "patent", "left")
        .select("patent", F.coalesce("n_made", F.lit(0)).alias("n_made"),
                F.coalesce("n_received", F.lit(0)).alias("n_received"))
    )


def _spread(pairs: DataFrame, key: str, cls: str, out: str) -> DataFrame:
    """1 - sum of squared class shares per key, from ``(key, cls, n)`` counts."""
    tot = pairs.groupBy(key).agg(F.sum("n").alias("n_citations"),
                                 F.sum(F.col("n").cast("double") * F.col("n")).alias("_sq"))
    return tot.select(
        F.col(key).alias("patent"), "n_citations",
        (F.lit(1.0) - F.col("_sq") / (F.col("n_citations").cast("double") * F.col("n_citations"))).alias(out),
    )


def patent_generality(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """How widely across classes the patents citing each patent spread."""
    cls = _side(attrs.where(F.col("nclass").isNotNull()), "nclass", "citing", "cls")
    pairs = edges.join(cls, "citing").groupBy("cited", "cls").agg(_n("n"))
    return _spread(pairs, "cited", "cls", "generality")


def patent_originality(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """How widely across classes the patents each patent cites spread.

    Edges are first counted per (citing, cited) so the join on the hot cited
    patent sees one row per distinct citer.
    """
    cls = _written_side(attrs.where(F.col("nclass").isNotNull()), "nclass", "cited", "cls")
    pair_counts = edges.groupBy("citing", "cited").agg(_n("m"))
    pairs = pair_counts.join(cls, "cited").groupBy("citing", "cls").agg(F.sum("m").alias("n"))
    return _spread(pairs, "citing", "cls", "originality")


def backward_citation_lag(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """Mean grant-year age of the patents each patent cites.

    The citing year is the same on all of a patent's edges, so the mean is
    its year minus the mean year of what it cites; the cited years are
    summed per citing patent before its own year is joined.
    """
    years = attrs.where(F.col("year").isNotNull())
    pairs = edges.groupBy("citing", "cited").agg(_n("m"))
    per_citing = (
        pairs.join(_written_side(years, "year", "cited", "cited_year"), "cited")
        .groupBy("citing")
        .agg(F.sum("m").alias("n_citations"), F.sum(F.col("m") * F.col("cited_year")).alias("_s"))
    )
    return per_citing.join(_side(years, "year", "citing", "citing_year"), "citing").select(
        F.col("citing").alias("patent"), "n_citations",
        (F.col("citing_year") - F.col("_s") / F.col("n_citations")).alias("mean_lag"),
    )


def forward_citation_lag(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """Mean grant-year delay until each patent is cited.

    Edges are counted per (citing year, cited) before the cited year is
    joined, so a hot cited patent has one row per citing year.
    """
    years = attrs.where(F.col("year").isNotNull())
    per_year = (
        edges.join(_side(years, "year", "citing", "citing_year"), "citing")
        .groupBy("citing_year", "cited")
        .agg(_n("m"))
    )
    joined = per_year.join(_side(years, "year", "cited", "cited_year"), "cited")
    lag = F.col("citing_year") - F.col("cited_year")
    return joined.groupBy(F.col("cited").alias("patent")).agg(
        F.sum("m").alias("n_citations"),
        (F.sum(lag * F.col("m")) / F.sum("m")).alias("mean_lag"),
    )


def category_of(attrs: DataFrame, classes: DataFrame) -> DataFrame:
    """``(patent, cat)``: the class table's category of each current record's class."""
    lookup = bounded_broadcast(classes.select("nclass", "cat"))
    return attrs.select("patent", "nclass").join(lookup, "nclass", "left").select("patent", "cat")


def _pair_flows(edges: DataFrame, left: DataFrame, right: DataFrame, a: str, b: str, how: str) -> DataFrame:
    """Counts per (attribute of citing, attribute of cited), aggregating before the cited join."""
    per_cited = edges.join(left, "citing", how).groupBy(a, "cited").agg(_n("m"))
    return per_cited.join(right, "cited", how).groupBy(a, b).agg(F.sum("m").alias("n_citations"))


def category_citation_matrix(edges: DataFrame, attrs: DataFrame, classes: DataFrame) -> DataFrame:
    """Citations between technology categories; NULL where a category is unknown."""
    cats = category_of(attrs, classes)
    left = cats.select(F.col("patent").alias("citing"), F.col("cat").alias("citing_cat"))
    right = cats.select(F.col("patent").alias("cited"), F.col("cat").alias("cited_cat"))
    return _pair_flows(edges, left, right, "citing_cat", "cited_cat", "left")


def country_citation_flows(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """Citations between countries of citing and cited patents with current lines."""
    left = _side(attrs, "country", "citing", "citing_country")
    right = _side(attrs, "country", "cited", "cited_country")
    return _pair_flows(edges, left, right, "citing_country", "cited_country", "inner")


def citations_by_citing_year(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """Valid citations and distinct citing patents per grant year of the citing patent."""
    per_citing = edges.groupBy("citing").agg(_n("m"))
    years = _side(attrs, "year", "citing", "citing_year")
    return (
        per_citing.join(years, "citing", "left")
        .groupBy("citing_year")
        .agg(F.sum("m").alias("n_citations"), F.count(F.lit(1)).alias("n_citing"))
    )


def citation_lag_distribution(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """Citations per lag in grant years between citing and cited patent."""
    years = attrs.where(F.col("year").isNotNull())
    left = _side(years, "year", "citing", "citing_year")
    right = _side(years, "year", "cited", "cited_year")
    per_cited = edges.join(left, "citing").groupBy("citing_year", "cited").agg(_n("m"))
    return (
        per_cited.join(right, "cited")
        .groupBy((F.col("citing_year") - F.col("cited_year")).alias("lag_years"))
        .agg(F.sum("m").alias("n_citations"))
    )


def dangling_citations(edges: DataFrame, patent_numbers: DataFrame) -> DataFrame:
    """Cited numbers without any patent line, with citation and citer counts."""
    per_pair = edges.groupBy("cited", "citing").agg(_n("m"))
    per_cited = per_pair.groupBy("cited").agg(
        F.sum("m").alias("n_citations"), F.count(F.lit(1)).alias("n_citing")
    )
    known = patent_numbers.select(F.col("patent").alias("cited")).distinct()
    return per_cited.join(known, "cited", "left_anti")


def self_citations(edges: DataFrame) -> DataFrame:
    """Patents citing themselves, with the number of such lines."""
    return edges.where(F.col("citing") == F.col("cited")).groupBy(F.col("citing").alias("patent")).agg(_n("n_lines"))


def future_citations(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """Citation pairs whose cited patent was granted after the citing one."""
    days = attrs.where(F.col("grant_day").isNotNull())
    left = _side(days, "grant_day", "citing", "citing_day")
    right = _written_side(days, "grant_day", "cited", "cited_day")
    pairs = edges.groupBy("citing", "cited").agg(_n("n_lines"))
    joined = pairs.join(left, "citing").join(right, "cited")
    return (
        joined.where(F.col("cited_day") > F.col("citing_day"))
        .select("citing", "cited", (F.col("cited_day") - F.col("citing_day")).alias("days_later"), "n_lines")
    )


def distinct_citations_made(edges: DataFrame) -> DataFrame:
    """Distinct patents cited and valid lines, per citing patent.

    Reference lists are short, so each is gathered whole. Counting pairs would keep nearly every line in a task's memory.
    """
    lists = edges.groupBy("citing").agg(F.collect_list("cited").alias("cited"))
    return lists.select("citing", F.size(F.array_distinct("cited")).cast("long").alias("n_cited"), F.size("cited").cast("long").alias("n_lines"))


def duplicate_citation_pairs(edges: DataFrame) -> DataFrame:
    """Citation pairs that occur on two or more valid lines."""
    return edges.groupBy("citing", "cited").agg(_n("n_lines")).where(F.col("n_lines") > 1)


def top_cited_per_country(edges: DataFrame, attrs: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` most cited patents of each country.

    Ranking runs in two steps: a top-``k`` per (country, hash bucket), then a
    top-``k`` over those candidates per country, so no task ranks all of the
    US patents at once. The union of per-bucket top-``k`` lists holds the
    country's top ``k``, so the result is exact.
    """
    counts = edges.groupBy("cited").agg(_n())
    ranked = counts.join(_side(attrs, "country", "cited", "country"), "cited")
    order = [F.desc("n_citations"), F.asc("cited")]
    bucket = F.pmod(F.xxhash64("cited"), F.lit(buckets))
    local = Window.partitionBy("country", "_b").orderBy(*order)
    candidates = (
        ranked.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
    )
    final = Window.partitionBy("country").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("country", "rank", "cited", "n_citations")
    )


# Reference statements.
_E = sql.VALID_EDGES
_A = sql.PATENT_ATTRIBUTES

PATENT_CITATION_PROFILE_SQL = f"""
SELECT a.patent, coalesce(m.n, 0) AS n_made, coalesce(r.n, 0) AS n_received
FROM ({_A}) a
LEFT JOIN (SELECT citing, count(*) AS n FROM ({_E}) GROUP BY citing) m ON m.citing = a.patent
LEFT JOIN (SELECT cited, count(*) AS n FROM ({_E}) GROUP BY cited) r ON r.cited = a.patent
"""


def _spread_sql(key: str, other: str, out: str) -> str:
    return f"""
SELECT patent, n_citations, 1 - sq / (n_citations * n_citations) AS {out} FROM (
  SELECT {key} AS patent, sum(n) AS n_citations, sum(n * n) AS sq FROM (
    SELECT e.{key}, a.nclass, count(*) AS n FROM ({_E}) e JOIN ({_A}) a ON a.patent = e.{other}
    WHERE a.nclass IS NOT NULL GROUP BY e.{key}, a.nclass) GROUP BY {key})
"""


PATENT_GENERALITY_SQL = _spread_sql("cited", "citing", "generality")
PATENT_ORIGINALITY_SQL = _spread_sql("citing", "cited", "originality")


def _lag_sql(key: str) -> str:
    return f"""
SELECT e.{key} AS patent, count(*) AS n_citations, avg(x.year - y.year) AS mean_lag
FROM ({_E}) e JOIN ({_A}) x ON x.patent = e.citing JOIN ({_A}) y ON y.patent = e.cited
WHERE x.year IS NOT NULL AND y.year IS NOT NULL GROUP BY e.{key}
"""


BACKWARD_CITATION_LAG_SQL = _lag_sql("citing")
FORWARD_CITATION_LAG_SQL = _lag_sql("cited")

_CAT = f"SELECT a.patent, c.cat FROM ({_A}) a LEFT JOIN patent_classes c ON a.nclass = c.nclass"

CATEGORY_CITATION_MATRIX_SQL = f"""
SELECT x.cat AS citing_cat, y.cat AS cited_cat, count(*) AS n_citations
FROM ({_E}) e LEFT JOIN ({_CAT}) x ON x.patent = e.citing LEFT JOIN ({_CAT}) y ON y.patent = e.cited
GROUP BY 1, 2
"""

COUNTRY_CITATION_FLOWS_SQL = f"""
SELECT x.country AS citing_country, y.country AS cited_country, count(*) AS n_citations
FROM ({_E}) e JOIN ({_A}) x ON x.patent = e.citing JOIN ({_A}) y ON y.patent = e.cited
GROUP BY 1, 2
"""

CITATIONS_BY_CITING_YEAR_SQL = f"""
SELECT x.year AS citing_year, count(*) AS n_citations, count(DISTINCT e.citing) AS n_citing
FROM ({_E}) e LEFT JOIN ({_A}) x ON x.patent = e.citing GROUP BY 1
"""

CITATION_LAG_DISTRIBUTION_SQL = f"""
SELECT x.year - y.year AS lag_years, count(*) AS n_citations
FROM ({_E}) e JOIN ({_A}) x ON x.patent = e.citing JOIN ({_A}) y ON y.patent = e.cited
WHERE x.year IS NOT NULL AND y.year IS NOT NULL GROUP BY 1
"""

DANGLING_CITATIONS_SQL = f"""
SELECT cited, count(*) AS n_citations, count(DISTINCT citing) AS n_citing FROM ({_E}) e
WHERE NOT EXISTS (SELECT 1 FROM patent_lines p WHERE {sql.int32(sql.patent_field(0))} > 0
                  AND {sql.int32(sql.patent_field(0))} = e.cited)
GROUP BY cited
"""

SELF_CITATIONS_SQL = f"SELECT citing AS patent, count(*) AS n_lines FROM ({_E}) WHERE citing = cited GROUP BY 1"

FUTURE_CITATIONS_SQL = f"""
SELECT e.citing, e.cited, y.grant_day - x.grant_day AS days_later, count(*) AS n_lines
FROM ({_E}) e JOIN ({_A}) x ON x.patent = e.citing JOIN ({_A}) y ON y.patent = e.cited
WHERE y.grant_day > x.grant_day GROUP BY 1, 2, 3
"""

DISTINCT_CITATIONS_MADE_SQL = f"""
SELECT citing, count(DISTINCT cited) AS n_cited, count(*) AS n_lines FROM ({_E}) GROUP BY citing
"""

DUPLICATE_CITATION_PAIRS_SQL = f"""
SELECT citing, cited, count(*) AS n_lines FROM ({_E}) GROUP BY 1, 2 HAVING count(*) > 1
"""

TOP_CITED_PER_COUNTRY_SQL = f"""
SELECT country, rank, cited, n_citations FROM (
  SELECT a.country, t.cited, t.n AS n_citations,
         CAST(row_number() OVER (PARTITION BY a.country ORDER BY t.n DESC, t.cited) AS INTEGER) AS rank
  FROM (SELECT cited, count(*) AS n FROM ({_E}) GROUP BY cited) t JOIN ({_A}) a ON a.patent = t.cited
) WHERE rank <= 10
"""
