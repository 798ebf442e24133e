"""Physical plans: export jobs stay in the JVM and read only the line text."""

from __future__ import annotations

import os

import pytest

from citeflow.operators.current import patent_attributes
from citeflow.operators.linked import distinct_citations_made
from citeflow.plans import queries as Q
from citeflow.streaming.jobs import KNOWN_SCHEMA, WAITING_SCHEMA, _with_known_times
from tests.conftest import T0, lines_df

EXPORT_JOBS = ["cited_by_raw", "cited_by", "citations_made", "times_cited", "count_by_country",
               "count_by_state", "count_by_year", "count_state_by_year", "patents_by_country"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", EXPORT_JOBS)
def test_no_python_and_pruned_scan(spark, data_root, name):
    plan = _plan(getattr(Q, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_counts_aggregate_before_the_shuffle(spark, data_root):
    plan = _plan(Q.times_cited(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_count" in plan


def test_known_patents_are_not_broadcast(spark):
    known = spark.createDataFrame([(1, T0), (2, T0)], KNOWN_SCHEMA)
    waiting = spark.createDataFrame([(1, 2, T0), (1, 3, T0)], WAITING_SCHEMA)
    found = _with_known_times(waiting, known)
    assert {(r["cited"], r["citing_known"], r["cited_known"]) for r in found.collect()} == {(2, T0, T0), (3, T0, None)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_patent_lines_are_split_once(spark):
    attrs = patent_attributes(lines_df(spark, ['7,1980,7305,1979,"US","CA",5,2,10,3,1,11', '8,x,7305,1979,"US"']))
    dated = attrs.where("year is not null").select("patent", "year", "grant_day")
    assert [tuple(r) for r in dated.collect()] == [(7, 1980, 7305)]
    assert dated._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_reference_lists_are_shuffled_once(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (4, 2)], "citing long, cited long")
    found = distinct_citations_made(edges)
    assert _plan(found).count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, found.collect())) == [(1, 2, 3), (4, 1, 1)]
