"""The Merkle manifest against a direct computation over small documents made up here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from citeflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, size int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(hashes, arity):
    """The root of a tree and the hashes beside each leaf's way up."""
    ways, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for way, k in zip(ways, at):
            way += [h for n, h in enumerate(hashes) if n // arity == k // arity and n != k]
        hashes = [digest(*hashes[k : k + arity]) for k in range(0, len(hashes), arity)]
        at = [k // arity for k in at]
    return hashes[0], ways


def expected(rows, arity):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[1], []).append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in groups[s]], arity) for s in order]
    root, above = tree([t[0] for t in trees], arity)
    return sorted((leaf(r), t[0], root, "".join(way + up)) for s, t, up in zip(order, trees, above) for r, way in zip(groups[s], t[1]))


def rows_of(sizes):
    """Documents of some sources; ``leaf`` and ``size`` are names that the manifest uses itself."""
    rows = [(n * 1000 + k * 7 % 997, s, "en" if k % 4 else None, k, f"ünïcode {k}\nline" if k % 5 else None, "x", k) for n, (s, size) in enumerate(sizes.items()) for k in range(size)]
    return rows


@pytest.mark.parametrize("arity", [2, 3, 4])
@pytest.mark.parametrize("sizes", [{"b": 40, "a": 1, None: 10, "é": 9, "": 28}, {"a": 1}, {"a": 7}, {f"s{k}": 1 for k in range(11)}])
def test_proofs_equal_direct_hashing(spark, arity, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.select("doc_id", "source", manifest.document_leaf(docs).alias("leaf"))
    found = manifest.merkle_proofs(leaves, arity)
    got = found.select("leaf", "subroot", "root", manifest.proof_text(F.col("path")), manifest.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows, arity)
    assert {r[4] for r in got} == {got[0][2]}


def test_only_changed_documents_fail(spark):
    docs = spark.createDataFrame(rows_of({"a": 30, "b": 4}), SCHEMA)
    found = manifest.document_manifest(docs, text=F.translate("text", "\n", "")).join(docs.select("doc_id", F.col("text").isNull().alias("same")), "doc_id")
    assert found.where("verified != same").count() == 0 and found.where("verified").count() == 7
    assert found.where("verified != (folded_root = root)").count() == 0


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "a", None, 1, "x", "", 0)] * 5 + [(1, "a", None, 2, "y", "", 0), (None, "a", None, None, None, "", 0), (None, None, None, None, None, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.document_manifest(docs)
    assert sorted((r["leaf"], r["subroot"], r["root"]) for r in found.collect()) == [r[:3] for r in expected(rows, 3)]
    assert manifest.document_manifest(docs.limit(0)).count() == 0
