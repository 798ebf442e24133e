"""Near-duplicate documents by SimHash fingerprints that differ in at most three bits.

A fingerprint is cut into two halves. Of up to three differing bits one half has at most one, so
two close fingerprints agree on that half once the right bit is left out. Each half is therefore
indexed once for each of its bits with that bit left out, and close pairs meet by equality. Every
meeting is verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions.joins import bounded_broadcast
from citeflow.llm.batches import documents, forget_values, id_text, pieces, text_buffer
from citeflow.operators.graph import component_labels
from citeflow.session import materialize

# Fingerprints compared pair by pair in one bucket. A larger bucket is divided again, by the bits
# that its members may still differ in; after three divisions at most 2,048 are possible.
BUCKET = 2048


def fingerprint(text: bytes, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, each as often as it occurs; 0 without words.

    Words are separated by ASCII white space and A-Z are lower-cased. A text of fewer than ``words``
    words is one shingle.
    """
    import xxhash

    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words)))) if len(tokens) >= words else iter([b" ".join(tokens)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text, the 64 bits as a long; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_values()
        for batch in pieces(batches):
            raw, at = text_buffer(batch.column("text"))
            raw = raw.tobytes()
            prints = np.array([fingerprint(raw[a:b], words) for a, b in zip(at[:-1].tolist(), at[1:].tolist())], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(prints.view(np.int64))})

    return id_text(docs).mapInArrow(run, "doc_id long, fingerprint long")


def _variants(rows: DataFrame) -> DataFrame:
    """``rows`` (``fp, bucket, low, width``) indexed by each half of the bits ``low`` to ``low + width``.

    Each row appears ``width`` times, once for each bit left out of its half. ``bucket`` becomes the
    value of the rest of that half, ``low`` and ``width`` the other half.
    """
    rows = rows.select("fp", "bucket", "low", F.expr("width div 2").cast("int").alias("half"), F.explode(F.expr("sequence(0, width - 1)")).alias("bit"))
    rows = rows.select("*", F.expr("if(bit < half, low, low + half)").alias("own"), F.expr("if(bit < half, low + half, low)").alias("other"))
    kept = F.expr("shiftrightunsigned(fp, own) & (shiftleft(1L, half) - 1) & ~shiftleft(1L, bit % half)")
    return rows.select("fp", F.xxhash64("bucket", "bit", kept).alias("bucket"), F.col("other").alias("low"), F.col("half").alias("width"))


def _forest(distance: int):
    """Links that join the close fingerprints of each list ``fps``, fewer than it has members."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = [], []
            for members in batch.column("fps"):
                fps = members.values.to_numpy()
                near = np.bitwise_count((fps ^ fps[:, None]).view(np.uint64)) <= distance
                left = np.ones(len(fps), bool)
                for root in range(len(fps)):
                    if not left[root]:
                        continue
                    reached = new = near[root] & left
                    while new.any():
                        left &= ~new
                        new = near[new].any(0) & left
                        reached = reached | new
                    found = fps[reached]
                    ours.append(np.full(len(found), fps[root]))
                    theirs.append(found)
            a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ours, theirs))
            yield pa.record_batch({"src": pa.array(a[a != b]), "dst": pa.array(b[a != b])})

    return run


def close_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct ``prints`` (``fp``) within ``distance`` bits of each other.

    Not every close pair is listed, but each is connected through listed links between close pairs. A
    link may be listed more than once.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two halves find differences of up to three bits")
    level = prints.select("fp", F.lit(0).cast("long").alias("bucket"), F.lit(0).alias("low"), F.lit(64).alias("width"))
    links = None
    while True:
        rows = _variants(level)
        sizes = materialize(rows.groupBy(F.col("bucket").alias("b")).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "simhash_buckets")
        rows = rows.join(bounded_broadcast(sizes), rows.bucket == sizes.b)
        lists = rows.where(F.col("n") <= BUCKET).groupBy("bucket").agg(F.collect_list("fp").alias("fps"))
        found = materialize(lists.select("fps").mapInArrow(_forest(distance), "src long, dst long").distinct(), "simhash_links")
        links = found if links is None else links.union(found)
        if sizes.where(F.col("n") > BUCKET).isEmpty():
            return links
        level = materialize(rows.where(F.col("n") > BUCKET).select("fp", "bucket", "low", "width"), "simhash_large_buckets")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` that links reach, itself included. Texts without words have fingerprint 0
    and are linked like any other. A null ``doc_id`` never names a component unless it has no other.
    """
    rows = materialize(fingerprints(docs, words), "fingerprints")
    prints = materialize(rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    labels = component_labels(close_links(prints, distance))
    known = prints.join(labels, prints.fp == labels.node, "left").select("fp", "first", F.coalesce("component", "fp").alias("root"))
    known = materialize(known, "fingerprint_roots")
    roots = materialize(known.groupBy(F.col("root").alias("r")).agg(F.min("first").alias("component_id")), "fingerprint_components")
    named = materialize(known.join(roots, known.root == roots.r).select("fp", "component_id"), "fingerprint_names")
    return rows.join(named, rows.fingerprint == named.fp).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with the document of smallest ``doc_id`` of each linked group, columns unchanged.

    Rows that share a ``doc_id`` stay or go together, and rows without one stay.
    """
    found = near_duplicates(docs, words, distance)
    gone = materialize(found.where("doc_id != component_id").select(F.col("doc_id").alias("gone_id")).distinct(), "near_duplicates")
    return docs.join(gone, docs["doc_id"] == gone.gone_id, "left_anti")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint of three-word shingles in hexadecimal, and its group within three bits."""
    rows = near_duplicates(documents(spark, root), words=3, distance=3)
    return rows.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
