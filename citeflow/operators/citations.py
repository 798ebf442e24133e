"""Jobs over the citation edge list: inverted index, out-degree and in-degree.

Inputs are ``(citing, cited)`` text columns as ``read_citations`` gives them.
Ids group as the text written, so ``010`` and ``10`` are different keys;
counts are of rows, so repeated lines count again. Every count is a plain
``groupBy().count()``, which Spark pre-aggregates before the shuffle, so a
patent cited by a tenth of all lines costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions import sql
from citeflow.functions.lists import sorted_joined
from citeflow.operators.cleaning import valid_citations, with_valid_citing


def cited_by_raw(citations: DataFrame) -> DataFrame:
    """For each cited text, every citing text of every line, with no validation.

    Headers, blank and malformed lines all count; empty citing texts are left
    out of the list, so a key with only empty citing texts gets ``''``.
    """
    return sorted_joined(citations, "cited", "citing", "citing_patents", drop_empty=True)


def cited_by(citations: DataFrame) -> DataFrame:
    """Inverted index over lines whose citing text is an integer > 0; cited is unchecked."""
    return sorted_joined(with_valid_citing(citations), "cited", "citing", "citing_patents")


def citations_made(citations: DataFrame) -> DataFrame:
    """Out-degree: valid citation lines per citing text."""
    return (
        valid_citations(citations)
        .groupBy("citing")
        .agg(F.count(F.lit(1)).alias("n_citations"))
    )


def times_cited(citations: DataFrame) -> DataFrame:
    """In-degree: valid citation lines per cited text."""
    return (
        valid_citations(citations)
        .groupBy("cited")
        .agg(F.count(F.lit(1)).alias("n_citations"))
    )


def in_degree_distribution(citations: DataFrame) -> DataFrame:
    """How many cited texts have exactly k valid citations, for each k."""
    return (
        times_cited(citations)
        .groupBy("n_citations")
        .agg(F.count(F.lit(1)).alias("n_patents"))
    )


def top_cited_patents(citations: DataFrame, k: int = 10) -> DataFrame:
    """The k most cited texts, ties broken by the cited text ascending.

    Spark plans ``orderBy().limit()`` as a per-task top-k followed by a merge
    of k rows per task, so this never sorts all counts.
    """
    ranked = times_cited(citations).orderBy(F.desc("n_citations"), F.asc("cited")).limit(k)
    return ranked_rows(ranked, ["n_citations", "cited"], [True, False])


def ranked_rows(top: DataFrame, order_cols: list[str], descending: list[bool]) -> DataFrame:
    """Number an already-limited top-k result 1..k in its order."""
    from pyspark.sql import Window

    order = [F.desc(c) if d else F.asc(c) for c, d in zip(order_cols, descending)]
    w = Window.orderBy(*order)
    cols = [c for c in top.columns]
    return top.select(F.row_number().over(w).alias("rank"), *cols)


# Reference statements over the raw ``cite_lines`` table, for checking the
# jobs above against DuckDB.
_PARSED = f"SELECT {sql.CITING} AS citing, {sql.CITED} AS cited FROM cite_lines"

CITED_BY_RAW_SQL = f"""
SELECT cited, coalesce(string_agg(nullif(citing, ''), ',' ORDER BY nullif(citing, '')), '') AS citing_patents
FROM ({_PARSED}) GROUP BY cited
"""

CITED_BY_SQL = f"""
SELECT cited, string_agg(citing, ',' ORDER BY citing) AS citing_patents
FROM ({_PARSED}) WHERE {sql.int32('citing')} > 0 GROUP BY cited
"""

CITATIONS_MADE_SQL = f"""
SELECT citing, count(*) AS n_citations
FROM ({_PARSED}) WHERE {sql.int32('citing')} > 0 AND {sql.int32('cited')} > 0 GROUP BY citing
"""

TIMES_CITED_SQL = f"""
SELECT cited, count(*) AS n_citations
FROM ({_PARSED}) WHERE {sql.int32('citing')} > 0 AND {sql.int32('cited')} > 0 GROUP BY cited
"""

IN_DEGREE_DISTRIBUTION_SQL = f"""
SELECT n_citations, count(*) AS n_patents FROM ({TIMES_CITED_SQL}) GROUP BY n_citations
"""

TOP_CITED_PATENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_citations DESC, cited) AS INTEGER) AS rank, cited, n_citations
FROM ({TIMES_CITED_SQL}) ORDER BY n_citations DESC, cited LIMIT 10
"""
