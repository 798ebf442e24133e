"""The nine export jobs on hand-made lines with every kind of malformed input."""

from __future__ import annotations

import os

import pytest

from citeflow.operators import citations as C
from citeflow.operators import patents as P
from citeflow.operators.linked import valid_edges
from citeflow.plans.jobs import compute_job, run_job
from citeflow.sources.lines import citation_columns, patent_columns
from tests.conftest import as_dict, lines_df

CITATION_LINES = [
    '"CITING","CITED"',
    "10,1", "11,1", "11,1", "9,1", "11,2", "12,12",
    "0,2", "-3,2", "13,0", "14,abc", "abc,2",
    "15", "16,2,9", " 17,2", "010,01", "2147483648,2", ",2", "",
]

PATENT_LINES = [
    '"PATENT","GYEAR","GDATE","APPYEAR","COUNTRY","POSTATE"',
    '101,1963,1096,,"US","CA",,1',
    '102,1963,1096,,"US","TX",,1',
    '103,1964,1461,,"US","CA",,1',
    '103,1964,1461,,"US","CA",,1',
    '104,1964,1461,,"BE","",,1',
    '105,1964,1461,,"US","",,1',
    '106,1965,1827,,"JP","CA",,1',
    '107,1965,1827,,"CA","",,1',
    '108,1965,1827,,"","",,1',
    '0,1963,1096,,"US","NY",,1',
    '-7,01963,1096,,"us","ca",,1',
    '109,0,1096,,"US","CA",,1',
    '110,n/a,1096,,"US","CA",,1',
    'D111,1963,1096,,"US","CA",,1',
    '"112","1966",2192,,"KR, South","",,1',
    '113,1966,2192,,"US","WA"\t,junk',
]

SHORT_PATENT_LINES = ["114", "115,1967", '116,1967,2557,,"US"', ",,,"]


@pytest.fixture()
def citations(spark):
    return citation_columns(lines_df(spark, CITATION_LINES))


@pytest.fixture()
def patents(spark):
    return patent_columns(lines_df(spark, PATENT_LINES))


def test_cited_by_raw(citations):
    got = as_dict(C.cited_by_raw(citations), "cited", "citing_patents")
    assert got == {
        "": "15", '"CITED"': '"CITING"', "0": "13", "01": "010", "1": "10,11,11,9",
        "12": "12", "2": " 17,-3,0,11,2147483648,abc", "2,9": "16", "abc": "14",
    }


def test_cited_by(citations):
    got = as_dict(C.cited_by(citations), "cited", "citing_patents")
    assert got == {
        "": "15", "0": "13", "01": "010", "1": "10,11,11,9",
        "12": "12", "2": "11", "2,9": "16", "abc": "14",
    }


def test_cited_by_raw_key_with_only_empty_citing(spark):
    got = as_dict(C.cited_by_raw(citation_columns(lines_df(spark, [",5", ",5", "7,5", ",6"]))), "cited", "citing_patents")
    assert got == {"5": "7", "6": ""}


def test_citations_made(citations):
    got = as_dict(C.citations_made(citations), "citing", "n_citations")
    assert got == {"010": 1, "10": 1, "11": 3, "12": 1, "9": 1}


def test_times_cited(citations):
    got = as_dict(C.times_cited(citations), "cited", "n_citations")
    assert got == {"01": 1, "1": 4, "12": 1, "2": 1}


def test_count_by_country(patents):
    got = as_dict(P.count_by_country(patents), "country", "n_patents")
    assert got == {"": 1, "BE": 1, "CA": 1, "JP": 1, "KR": 1, "US": 9, "us": 1}


def test_count_by_state(patents):
    got = as_dict(P.count_by_state(patents), "state", "n_patents")
    assert got == {"CA": 5, "NY": 1, "TX": 1, "WA": 1}


def test_count_by_year(patents):
    got = as_dict(P.count_by_year(patents), "grant_year", "n_patents")
    assert got == {1963: 4, 1964: 4, 1965: 3, 1966: 2}


def test_count_state_by_year(patents):
    got = as_dict(P.count_state_by_year(patents), "grant_year", "n_patents")
    assert got == {1963: 1, 1964: 2, 1965: 1}


def test_patents_by_country(patents):
    got = as_dict(P.patents_by_country(patents), "country", "patents")
    assert got == {
        "": "108", "BE": "104", "CA": "107", "JP": "106", "KR": "112",
        "US": "0,101,102,103,103,105,109,110,113", "us": "-7",
    }


def test_short_rows(spark):
    pats = patent_columns(lines_df(spark, SHORT_PATENT_LINES))
    assert as_dict(P.count_by_country(pats), "country", "n_patents") == {"US": 1}
    assert as_dict(P.count_by_year(pats), "grant_year", "n_patents") == {1967: 2}
    assert as_dict(P.patents_by_country(pats), "country", "patents") == {"US": "116"}
    assert P.count_by_state(pats).count() == 0
    assert P.count_state_by_year(pats).count() == 0


def test_single_row_cases(spark):
    row = '3070801,1963,1096,,"{c}","{s}",,1,,269,6,69,,1,,0,,,,,,,'
    one = lambda c, s: patent_columns(lines_df(spark, [row.format(c=c, s=s)]))
    assert as_dict(P.count_by_country(one("BE", "")), "country", "n_patents") == {"BE": 1}
    assert as_dict(P.count_by_state(one("US", "TX")), "state", "n_patents") == {"TX": 1}
    assert P.count_by_state(one("BE", "TX")).count() == 0
    assert P.count_by_state(one("US", "")).count() == 0
    assert as_dict(P.count_by_year(one("US", "TX")), "grant_year", "n_patents") == {1963: 1}
    assert as_dict(P.count_state_by_year(one("US", "CA")), "grant_year", "n_patents") == {1963: 1}
    assert P.count_state_by_year(one("US", "TX")).count() == 0
    assert as_dict(P.patents_by_country(one("US", "TX")), "country", "patents") == {"US": "3070801"}
    word = patent_columns(lines_df(spark, [row.format(c="US", s="CA").replace("3070801", "word", 1)]))
    for job in (P.count_by_country, P.count_by_state, P.count_by_year, P.count_state_by_year, P.patents_by_country):
        assert job(word).count() == 0
    cit = citation_columns(lines_df(spark, ["12345,54321"]))
    assert as_dict(C.citations_made(cit), "citing", "n_citations") == {"12345": 1}
    assert as_dict(C.times_cited(cit), "cited", "n_citations") == {"54321": 1}
    for bad in ["word,54321", "12345,word"]:
        c = citation_columns(lines_df(spark, [bad]))
        assert C.citations_made(c).count() == 0 and C.times_cited(c).count() == 0


def test_chunked_lists_rebuild_the_full_list(patents):
    full = as_dict(P.patents_by_country(patents), "country", "patents")
    chunks = P.patents_by_country_chunked(patents, n=4).collect()
    rebuilt = {}
    seen = {}
    for r in chunks:
        assert 0 <= r["bucket"] < 4 and r["patents"] != ""
        for p in r["patents"].split(","):
            assert seen.setdefault((r["country"], p), r["bucket"]) == r["bucket"]
        rebuilt.setdefault(r["country"], []).extend(r["patents"].split(","))
    assert {k: ",".join(sorted(v, key=lambda s: s.encode())) for k, v in rebuilt.items()} == full


def test_export_is_ordered_and_refuses_existing_folder(spark, scratch_dir):
    src = os.path.join(scratch_dir, "cites")
    lines_df(spark, CITATION_LINES).write.parquet(src)
    out = os.path.join(scratch_dir, "out")
    run_job(spark, "times_cited", src, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "01\t1\n1\t4\n12\t1\n2\t1\n"
    with pytest.raises(Exception):
        run_job(spark, "times_cited", src, out)


def test_export_years_numeric_order(spark, scratch_dir):
    src = os.path.join(scratch_dir, "pats")
    lines_df(spark, PATENT_LINES).write.parquet(src)
    out = os.path.join(scratch_dir, "years")
    run_job(spark, "count_by_year", src, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "1963\t4\n1964\t4\n1965\t3\n1966\t2\n"


def test_text_source_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cites.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(CITATION_LINES[:-1]) + "\n")
    out = os.path.join(scratch_dir, "out_text")
    run_job(spark, "citations_made", path, out, fmt="text")
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "010\t1\n10\t1\n11\t3\n12\t1\n9\t1\n"


def test_empty_input_gives_no_rows(spark):
    empty = lines_df(spark, [])
    for name in ["cited_by_raw", "cited_by", "citations_made", "times_cited", "count_by_country",
                 "count_by_state", "count_by_year", "count_state_by_year", "patents_by_country"]:
        assert compute_job(name, empty).count() == 0


def test_each_citation_line_is_checked_once(spark):
    lines = lines_df(spark, ["1,2", "+1,02", "0,2", "1,00", "-1,2", "1,2,3", " 1,2", "1,2147483648", "1", "1,2\n", "１,2"])
    edges = valid_edges(lines)
    assert [tuple(r) for r in edges.collect()] == [(1, 2), (1, 2)]
    assert edges._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
