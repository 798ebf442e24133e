"""Laws that tie the jobs together, on the sf0.01 sample folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from citeflow.plans import queries as Q


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_citation_count_laws(spark, root):
    valid = Q.load_citation_edges(spark, root).count()
    assert _sum(Q.citations_made(spark, root), "n_citations") == valid
    assert _sum(Q.times_cited(spark, root), "n_citations") == valid
    dist = Q.in_degree_distribution(spark, root)
    assert _sum(dist.withColumn("kn", F.col("n_citations") * F.col("n_patents")), "kn") == valid
    quarantined = Q.citation_quarantine(spark, root).count()
    assert valid + quarantined == Q.read_citations(spark, root).count()


def test_patent_count_laws(spark, root):
    by_country = {r["country"]: r["n_patents"] for r in Q.count_by_country(spark, root).collect()}
    lists = {r["country"]: r["patents"] for r in Q.patents_by_country(spark, root).collect()}
    assert {k: len(v.split(",")) for k, v in lists.items()} == by_country
    assert _sum(Q.count_by_state(spark, root), "n_patents") <= by_country.get("US", 0)
    years = {r["grant_year"]: r["n_patents"] for r in Q.count_by_year(spark, root).collect()}
    for r in Q.count_state_by_year(spark, root).collect():
        assert r["n_patents"] <= years[r["grant_year"]]


def test_rollup_subtotals_add_up(spark, root):
    rows = Q.country_year_rollup(spark, root).collect()
    total = [r["n_patents"] for r in rows if r["level"] == "all"]
    assert total == [sum(r["n_patents"] for r in rows if r["level"] == "country")]
    assert total == [sum(r["n_patents"] for r in rows if r["level"] == "country_year")]
