"""A Merkle manifest of a corpus: one hash for all documents, and a proof of its own for each.

Each document is a leaf. The leaves of a source form a tree, ``ARITY`` neighbours to a parent, and the
sources' roots form a tree above them. On every level each node finds the others of its parent by an
equality join with their computed places, and the nodes in the first place emit the parents. Whoever
holds the root can check a document with its proof alone: the hashes beside its way up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.positions import numbered, same_values
from citeflow.session import materialize

ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: binary, after: binary>>"


def text_of(digest: Column) -> Column:
    """A digest, or several strung together, as lower-case hexadecimal."""
    return F.lower(F.hex(digest))


def row_leaf(*fields: Column) -> Column:
    """The SHA-256 of a row, in hexadecimal. A field enters with its length in bytes, so no two rows read alike."""
    parts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the hashes of ``path`` beside it; the manifest's own if the leaf is right."""
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(text_of(s["before"]), h, text_of(s["after"])), 256))


def proof_text(path: Column) -> Column:
    """All hashes of a proof in hexadecimal, from the leaf's neighbours up to the root's children, left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(text_of(s["before"]), text_of(s["after"]))), "")


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` (``tree, i, size, h``) with the hashes ``before`` and ``after`` each among those of its parent."""
    slot = F.pmod("i", F.lit(arity))
    found, ring = nodes, [F.lit(None).cast("binary")]
    for shift in range(1, arity):
        # With two to a parent this is the same as XOR with 1.
        other = nodes.select(F.col("tree").alias("_tree"), F.col("i").alias("_i"), F.col("h").alias(f"h{shift}"))
        at = F.col("i") - slot + F.pmod(slot + shift, F.lit(arity))
        found = found.withColumn("at", at)
        found = found.join(other, found["tree"].eqNullSafe(other["_tree"]) & (found["at"] == other["_i"]), "left").drop("_tree", "_i", "at")
        ring.append(F.col(f"h{shift}"))
    side = lambda wanted: reduce(lambda a, b: F.concat(a, b), [
        F.coalesce(F.when(wanted(F.lit(k)), F.get(F.array(*ring), F.pmod(k - slot, F.lit(arity)).cast("int"))), F.lit(b"")) for k in range(arity)])
    return found.select("tree", "i", "size", "h", side(lambda k: k < slot).alias("before"), side(lambda k: k > slot).alias("after"))


def grow(nodes: DataFrame, arity: int, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``nodes``, lowest first, and the last ``(tree, h)`` of each tree."""
    levels, tops = [], nodes.where("size = 1").select("tree", "h")
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        level = materialize(with_siblings(nodes.where("size > 1"), arity), name)
        levels.append(level)
        parent = F.unhex(F.sha2(F.concat(text_of(F.col("h")), text_of(F.col("after"))), 256))
        nodes = level.where(F.pmod("i", F.lit(arity)) == 0).select("tree", F.floor(F.col("i") / arity).alias("i"), F.ceil(F.col("size") / arity).alias("size"), parent.alias("h"))
        tops = tops.union(nodes.where("size = 1").select("tree", "h"))
        size = -(-size // arity)
    return levels, materialize(tops, f"{name}_tops")


def descend(levels: list[DataFrame], tops: DataFrame, single: DataFrame, arity: int) -> DataFrame:
    """``(tree, i, top, path)`` of every lowest node: the hashes beside its way up, then those of ``tops``.

    ``tops`` has each tree's ``(tree, top, path)``, and ``single`` the trees of one node.
    """
    above = None
    for level in reversed(levels):
        # A tree's highest level with siblings is the one whose nodes all have the same parent.
        highest = level.where(F.col("size") <= arity)
        up = tops.select(F.col("tree").alias("_tree"), "top", "path")
        found = highest.join(up, highest["tree"].eqNullSafe(up["_tree"]))
        if above is not None:
            lower = level.where(F.col("size") > arity).withColumn("at", F.floor(F.col("i") / arity))
            up = above.select(F.col("tree").alias("_tree"), F.col("i").alias("_i"), "top", "path")
            found = found.drop("_tree").unionByName(lower.join(up, lower["tree"].eqNullSafe(up["_tree"]) & (lower["at"] == up["_i"])).drop("_tree", "_i", "at"))
        own = F.array(F.struct("before", "after")).cast(PATH)
        above = found.select("tree", "i", "top", F.concat(own, F.col("path")).alias("path"))
    alone = single.select(F.col("tree").alias("_tree")).join(tops, F.col("_tree").eqNullSafe(tops["tree"])).select("tree", F.lit(0).cast("long").alias("i"), "top", "path")
    return alone if above is None else above.unionByName(alone)


def merkle_proofs(leaves: DataFrame, arity: int = ARITY) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` (hexadecimal) and ``path`` for :func:`folded_root`.

    ``leaves`` has ``source``, ``doc_id`` and ``leaf`` and any other columns. Nulls come first: a null source is one
    of its own. Repeated ids are ordered by their leaves. A source's only document is its subroot, and an only
    source's subroot is the root. An empty table has no root and no rows.
    """
    rows = materialize(numbered(leaves, ["source"], ["doc_id", "leaf"], "manifest"), "manifest_leaves")
    nodes = rows.select(F.col("source").alias("tree"), "i", "size", F.unhex("leaf").alias("h"))
    levels, tops = grow(nodes, arity, "manifest_level")
    sources = materialize(numbered(tops, [], ["tree"], "manifest_sources"), "manifest_sources")
    top_levels, top = grow(sources.select(F.lit(None).cast("string").alias("tree"), "i", "size", "h"), arity, "manifest_top")
    root = top.first()
    start = top.select("tree", F.col("h").alias("top"), F.array().cast(PATH).alias("path"))
    ways = descend(top_levels, start, sources.where("size = 1").select(F.lit(None).cast("string").alias("tree")), arity)
    ways = ways.select(F.col("i").alias("_i"), "path").join(sources, F.col("_i") == sources["i"]).select("tree", F.col("h").alias("top"), "path")
    found = descend(levels, materialize(ways, "manifest_ways"), nodes.where("size = 1"), arity)
    found = found.select(F.col("tree").alias("_source"), F.col("i").alias("_i"), "top", "path")
    out = rows.join(found, same_values(rows, found, ["source", "i"]))
    return out.select(*[rows[c] for c in leaves.columns], text_of(F.col("top")).alias("subroot"),
                      F.lit(root["h"].hex() if root else None).alias("root"), "path")


def document_leaf(docs: DataFrame, **changed: Column) -> Column:
    """The leaf of a document, with other values for the fields in ``changed``."""
    return row_leaf(*[changed.get(f, docs[f]) for f in FIELDS])


def document_manifest(docs: DataFrame, **received: Column) -> DataFrame:
    """``(doc_id, leaf, subroot, root, path)`` of every document, from all its fields.

    With ``received`` fields there is also the ``folded_root`` of the documents as they were received, and whether
    it is ``verified``. They need not be kept: their leaves are computed along with the others.
    """
    leaves = docs.select("doc_id", "source", document_leaf(docs).alias("leaf"), *([document_leaf(docs, **received).alias("received")] if received else []))
    found = merkle_proofs(leaves)
    if not received:
        return found.select("doc_id", "leaf", "subroot", "root", "path")
    found = found.withColumn("folded_root", folded_root(F.col("received"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
