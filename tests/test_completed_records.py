"""Record versions, recovered citations, completed patent lines and disruption. All lines are made up here."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from citeflow.functions.parse import citation_parts
from citeflow.operators import assignees as AS
from citeflow.operators import history as H
from citeflow.operators.current import current_records, patent_attributes
from citeflow.plans import loads as LD
from citeflow.plans import tables as T
from citeflow.sources.lines import LINE_SCHEMA


def _t(day):
    return dt.datetime(1990, 1, day)


def _lines(spark, rows):
    return spark.createDataFrame([("f.txt", _t(day), value) for day, value in rows], LINE_SCHEMA)


def _pat(number, year, assignee="", nclass="", state="CA", app=""):
    return f'{number},{year},11000,{app},"US","{state}",{assignee},2,3,{nclass},1,11,,,,,,,,,,,'


@pytest.mark.parametrize("sep", [",", ";", "|", ".", "\t", "\\", "::"])
def test_any_separator_splits_at_its_first_place(spark, sep):
    rows = spark.createDataFrame([(f"1{sep}2{sep}3",), ("4",), ("",)], "value string").select(*citation_parts("value", sep)).collect()
    assert [tuple(r) for r in rows] == [("1", f"2{sep}3"), ("4", ""), ("", "")]


def test_a_version_begins_where_the_record_changes(spark):
    lines = _lines(spark, [(1, _pat(7, 1990)), (1, _pat(7, 1990, state="AL")), (2, _pat(7, 1990)), (3, _pat(7, 1990) + "\tnote"), (4, _pat(7, 1990, state="NY")),
                           (5, _pat(7, 1990)), (2, "8"), (3, "8"), (4, "8,1990"), (1, "x"), (1, "0,1990")])
    found = H.record_history(lines)
    got = {(r["patent"], r["valid_from"].day): (r["state"], r["valid_to"] and r["valid_to"].day) for r in found.collect()}
    assert got == {(7, 1): ("CA", 4), (7, 4): ("NY", 5), (7, 5): ("CA", None), (8, 2): (None, 4), (8, 4): (None, None)}
    fields = [c for c in found.columns if not c.startswith("valid")]
    for day in range(1, 6):
        then = current_records(lines.where(F.col("loaded_at") <= F.lit(_t(day)))).select(*fields)
        assert sorted(map(tuple, H.records_at(found, _t(day)).collect()), key=repr) == sorted(map(tuple, then.collect()), key=repr)


def test_recovered_lines_join_the_edges_once(spark, scratch_dir):
    rows = [(1, "5,3"), (1, "5,3"), (1, ' "5" , 4'), (2, "5;4"), (2, "5;4"), (2, "６,４"), (2, "7 4"), (2, ",7,,4,"), (3, "D12,4"), (3, "5,4,3"), (3, "5"), (3, ""), (3, "99999999999;4")]
    lines = _lines(spark, rows)
    root = f"{scratch_dir}/repaired"
    assert LD.edge_load_run(spark, lines.where("day(loaded_at) = 1"), root, tables=LD.REPAIRED_TABLES) == 3
    for _ in range(2):
        LD.edge_load_run(spark, lines, root, tables=LD.REPAIRED_TABLES)
    got = sorted((r["citing"], r["cited"], r["value"]) for r in LD.committed_recovered(spark, root).collect())
    assert got == sorted([(5, 4, ' "5" , 4'), (5, 4, "5;4"), (5, 4, "5;4"), (6, 4, "６,４"), (7, 4, "7 4"), (7, 4, ",7,,4,")])
    assert LD.committed_edges(spark, root).count() == 8 and LD.committed_quarantine(spark, root).count() == len(rows) - 8


def test_spillovers_of_a_known_case(spark):
    rows = [(1, 5), (1, 5), (1, 6), (2, 5), (3, 6), (3, 7), (4, 9), (None, 5), (2, None)]
    got = {r["assignee"]: (r["n_patents"], r["spillover_pool"]) for r in AS.assignee_spillovers(spark.createDataFrame(rows, "assignee long, nclass long")).collect()}
    near12, near13 = 2 / 5**0.5, 1 / (5 * 2) ** 0.5
    assert got.keys() == {1, 2, 3} and got[1][0] == 3
    assert [got[k][1] for k in (1, 2, 3)] == pytest.approx([near12 + 2 * near13, 3 * near12, 3 * near13])
