"""Incremental edge loads survive stops; patent merges keep the newest line."""

from __future__ import annotations

import datetime as dt
import os

from citeflow.plans import loads as LD
from citeflow.plans import storage
from citeflow.sources.lines import LINE_SCHEMA
from citeflow.streaming import jobs as S
from tests.conftest import T0, as_dict, lines_df


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _t(day, hour=0):
    return dt.datetime(1990, 1, day, hour)


CITE_ROWS = [
    ("cites_1990.txt", _t(1), "5,3"),
    ("cites_1990.txt", _t(1), "5,3"),
    ("cites_1990.txt", _t(1), '"CITING","CITED"'),
    ("cites_1990.txt", _t(2), "6,010"),
    ("cites_1990.txt", _t(3), "7,x"),
    (None, _t(3), "8,6"),
    ("cites_fix_1990-02.txt", _t(4), "9,9"),
]


def _sorted(rows):
    return sorted(tuple(r) for r in rows)


def test_incremental_runs_with_a_stop_equal_one_full_load(spark, scratch_dir):
    lines = _lines(spark, CITE_ROWS)
    root = os.path.join(scratch_dir, "inc")
    assert LD.edge_load_run(spark, lines, root, upto="1990-01-01 23:00:00") == 2
    # A run killed after writing but before committing is invisible ...
    LD.edge_load_run(spark, lines, root, upto="1990-01-03 00:00:00", stop_before_commit=True)
    assert LD.committed_edges(spark, root).count() == 2
    # ... and its restart neither loses nor repeats rows.
    assert LD.edge_load_run(spark, lines, root, upto="1990-01-03 00:00:00") == 2
    assert LD.edge_load_run(spark, lines, root) == 1
    assert LD.edge_load_run(spark, lines, root) == 0
    want = LD.typed_edges(lines).collect()
    assert _sorted(LD.committed_edges(spark, root).collect()) == _sorted(want)
    q = LD.committed_quarantine(spark, root).collect()
    assert sorted(r["reason"] for r in q) == ["bad_cited", "bad_citing"]


def _pat(n, state, claims):
    return f'{n},1990,{11000},1988,"US","{state}",100,2,{claims},5,1,11,,,,,,,,,,,'


def test_merge_keeps_newest_line_and_is_idempotent(spark, scratch_dir):
    target = os.path.join(scratch_dir, "pats")
    old = [("pats_1990.txt", _t(1), _pat(101, "CA", 3)), ("pats_1990.txt", _t(1), _pat(102, "TX", 1))]
    new = [("pats_fix_1990-02.txt", _t(5), _pat(101, "NY", 4)),
           ("pats_fix_1990-02.txt", _t(5), _pat(101, "WA", 4)),
           ("pats_fix_1990-02.txt", _t(5), _pat("D7", "WA", 4))]
    LD.merge_patent_lines(spark, _lines(spark, new), target)
    LD.merge_patent_lines(spark, _lines(spark, old), target)  # older lines arrive later
    first = _sorted(LD.current_patents(spark, target).collect())
    LD.merge_patent_lines(spark, _lines(spark, new + old), target)  # rerun on the same input
    again = _sorted(LD.current_patents(spark, target).collect())
    assert first == again
    by_patent = {r["patent"]: r for r in LD.current_patents(spark, target).collect()}
    assert set(by_patent) == {101, 102}
    assert by_patent[101]["state"] == "WA"  # equal load time: greater line text wins
    assert by_patent[101]["claims"] == 4 and by_patent[102]["state"] == "TX"
    assert by_patent[101]["grant_date"] == dt.date(1990, 2, 12)


def test_merge_rewrites_only_the_parts_it_meets(spark, scratch_dir):
    target = os.path.join(scratch_dir, "pats")
    versions = lambda: storage.last_committed(spark, f"{target}/_versions")["parts"]
    LD.merge_patent_lines(spark, _lines(spark, [("p.txt", _t(1), "no patent")]), target)
    assert versions() == {} and LD.current_patents(spark, target).collect() == []
    LD.merge_patent_lines(spark, _lines(spark, [("p.txt", _t(1), _pat(n, "CA", 1)) for n in (-5, 7, 999_999, 1_000_000, 2_147_483_647)]), target)
    before = versions()
    assert set(before) == {"0", "1", "2147"}
    LD.merge_patent_lines(spark, _lines(spark, [("p.txt", _t(2), _pat(7, "NY", 1)), ("p.txt", _t(2), _pat(3_000_000, "TX", 1))]), target)
    after = versions()
    assert set(after) == set(before) | {"3"}
    assert [p for p in before if before[p] != after[p]] == ["0"]
    found = {r["patent"]: r["state"] for r in LD.current_patents(spark, target).collect()}
    assert found == {7: "NY", 999_999: "CA", 1_000_000: "CA", 2_147_483_647: "CA", 3_000_000: "TX"}


def test_audit_counts_repeats_and_rejects(spark):
    cites = _lines(spark, CITE_ROWS)
    pats = _lines(spark, [("p.txt", _t(1), '"PATENT","GYEAR"'), ("p.txt", _t(1), _pat(1, "CA", 1))])
    rows = {(r["source"], r["src_file"]): r for r in LD.file_load_audit(cites, pats).collect()}
    c = rows[("cite_lines", "cites_1990.txt")]
    assert (c["n_lines"], c["n_rejected"], c["n_repeats"]) == (5, 2, 1)
    assert rows[("cite_lines", None)]["n_lines"] == 1
    p = rows[("patent_lines", "p.txt")]
    assert (p["n_lines"], p["n_rejected"], p["n_repeats"]) == (2, 1, 0)
    dups = LD.duplicate_loads(cites, pats).collect()
    assert [(d["value"], d["n_copies"]) for d in dups] == [("5,3", 2)]


def test_commit_log_keeps_one_attempt_per_piece(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    storage.commit(spark, log, "000001", {"folder": "a"})
    storage.commit(spark, log, "000001", {"folder": "b"})  # a retry of the same piece
    storage.commit(spark, log, "000002", {"folder": "c"})
    got = storage.committed(spark, log)
    assert [r["key"] for r in got] == ["000001", "000002"]
    assert got[0]["folder"] in {"a", "b"} and got[1]["folder"] == "c"
    assert storage.last_committed(spark, log) == got[1]
    assert storage.last_committed(spark, log, before="000002") == got[0]
    assert storage.last_committed(spark, log, before="000001") is None


def test_replayed_stream_batch_is_counted_once(spark, scratch_dir):
    from citeflow.streaming import jobs as S

    out = os.path.join(scratch_dir, "counts")
    first = spark.createDataFrame([("1", 2), ("2", 1)], "cited string, n_citations bigint")
    second = spark.createDataFrame([("1", 5)], "cited string, n_citations bigint")
    S._write_epoch(first, out, 0)
    S._write_epoch(second, out, 1)
    S._write_epoch(second, out, 1)  # the same batch written again after a restart
    got = {r["cited"]: r["n_citations"] for r in S.times_cited_table(spark, out).collect()}
    assert got == {"1": 5, "2": 1}


def test_corrected_lines_move_patents_between_assignees(spark, scratch_dir):
    line = lambda patent, assignee: f"{patent},1990,11000,1988,\"US\",\"CA\",{assignee},2"
    day = lambda n: T0 + dt.timedelta(days=n)
    batches = [
        lines_df(spark, [line(1, 7), line(2, 7), line(3, "")], loaded_at=day(1)),
        lines_df(spark, [line(1, 8), line(3, 9)], loaded_at=day(2)),
        # Late: older than what is known of patent 1. Patent 4 is new, and patent 2 comes again.
        lines_df(spark, [line(1, 7), line(4, 8), line(2, 7)], loaded_at=day(1)),
    ]
    counts = []
    for epoch, batch in enumerate(batches):
        # A batch that is run again changes nothing more.
        for _ in range(2):
            S._owner_batch(spark, batch, scratch_dir, epoch)
        counts.append(as_dict(S.assignee_count_table(spark, scratch_dir), "assignee", "n_patents"))
    assert counts == [{7: 2}, {7: 1, 8: 1, 9: 1}, {7: 1, 8: 2, 9: 1}]
