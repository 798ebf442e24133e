"""Approximate statistics within their stated bounds; assignee names against plain Python."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter

import pytest

from citeflow.functions.text import norm_name_text
from citeflow.operators import approx as AP
from citeflow.operators import assignees as AS
from citeflow.operators.citations import times_cited
from citeflow.operators.current import patent_attributes
from citeflow.operators.linked import valid_edges
from citeflow.plans import tables as T
from citeflow.sources.lines import citation_columns


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_counts_exact_for_small_groups_and_close_for_large(spark):
    rows = [(k, i) for k in range(3) for i in range(10 ** (k + 1))] + [(None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "k int, v bigint")
    got = {r["k"]: r["n"] for r in AP.approx_distinct(df, "k", "v", "n", exact_below=200).collect()}
    assert got[0] == 10 and got[1] == 100 and got[None] == 1
    assert abs(got[2] - 1000) <= 30


def test_heavy_hitters_bounds(spark, sf):
    edges = valid_edges(T.cite_lines(spark, sf))
    n = edges.count()
    exact = {r["cited"]: r["c"] for r in edges.groupBy("cited").count().withColumnRenamed("count", "c").collect()}
    got = {r["cited"]: r["est_citations"] for r in AP.approx_heavy_cited(edges).collect()}
    for x, f in exact.items():
        if f >= 0.001 * n:
            assert x in got
    for x, est in got.items():
        assert exact[x] >= 0.0005 * n
        assert abs(est - exact[x]) <= 0.0002 * n


def test_heavy_hitters_with_a_small_sketch(spark):
    truth = Counter([1] * 500 + [2] * 300 + list(range(100, 400)))
    values = [(v,) for v in truth.elements()]
    df = spark.createDataFrame([*values, (None,)], "cited bigint").repartition(4)
    got = {r["cited"]: r["est"] for r in AP.heavy_hitters(df, "cited", support=0.25, error=0.1).collect()}
    assert set(got) == {1, 2}
    assert all(truth[x] <= est <= truth[x] + 0.1 * len(values) for x, est in got.items())
    assert AP.heavy_hitters(df.limit(0), "cited", support=0.25, error=0.1).collect() == []


def test_quantiles_rank_bounds(spark, sf):
    counts = times_cited(citation_columns(T.cite_lines(spark, sf)))
    xs = sorted(r["n_citations"] for r in counts.collect())
    for r in AP.quantiles(counts, "n_citations", [0.5, 0.9, 0.99, 0.999]).collect():
        lo, hi = (r["q"] - 0.005) * len(xs), (r["q"] + 0.005) * len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        assert any(lo <= k <= hi for k in ranks)


def test_sample_is_reproducible_and_sized(spark, sf):
    attrs = patent_attributes(T.patent_lines(spark, sf))
    a = sorted(r["patent"] for r in AP.hash_sample(attrs, "patent", 0.01, 7).collect())
    b = sorted(r["patent"] for r in AP.hash_sample(attrs, "patent", 0.01, 7).collect())
    c = sorted(r["patent"] for r in AP.hash_sample(attrs, "patent", 0.01, 8).collect())
    assert a == b and a != c
    n = attrs.count()
    assert abs(len(a) - 0.01 * n) <= 5 * (0.01 * n) ** 0.5 + 5


def test_norm_name_laws():
    decomposed = unicodedata.normalize("NFD", "Société Générale")
    assert norm_name_text(decomposed) == norm_name_text("SOCIÉTÉ   GÉNÉRALE")
    assert norm_name_text("　Acme \tCorp.  ") == "acme corp."
    assert norm_name_text("   ") == ""
    assert norm_name_text("Straße") == "strasse"


def test_assignee_names(spark):
    # Made-up assignee rows for the test.
    rows = [
        (1, "Acme  Corp.", None), (1, "ACME corp.", None), (1, "Acme Corporation", None),
        (2, "Beta", None), (2, None, None), (3, "Gamma Corp", None),
    ]
    names = spark.createDataFrame(rows, "assignee bigint, name string, updated_at timestamp")
    norm = {(r["assignee"], r["norm_name"]): r["n_rows"] for r in AS.normalized_names(names).collect()}
    assert norm == {(1, "acme corp."): 2, (1, "acme corporation"): 1, (2, "beta"): 1, (3, "gamma corp"): 1}
    conflicts = AS.name_conflicts(names).collect()
    assert [(r["assignee"], r["n_names"], r["names"]) for r in conflicts] == [(1, 2, "acme corp. | acme corporation")]


def test_assignee_clusters_merge_spelling_variants(spark):
    # Made-up assignee rows for the test.
    rows = [(10, "Tekran Tool Corporation", None), (11, "TEKRAN tool corp.", None),
            (12, "Tékran Tool Corp", None), (13, "Other Works", None)]
    names = spark.createDataFrame(rows, "assignee bigint, name string, updated_at timestamp")
    got = {r["assignee"]: r["cluster"] for r in AS.assignee_clusters(names).collect()}
    assert got == {10: 10, 11: 10, 12: 10, 13: 13}
