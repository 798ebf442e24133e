"""Keep one of each group of identical texts, moving only texts that may be repeated.

A first pass marks each text's hash in a Bloom filter that remembers which bits were set twice. A
repeated hash finds all its bits set twice, so a second pass lets every other row through where it
is. The few rows left are shuffled and grouped by their full hash, which makes the result exact.
The filter has a fixed greatest size; beyond it more single rows are shuffled, none is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from citeflow.llm.batches import binary_array, documents, text_buffer
from citeflow.session import materialize

# Bits of the filter for each row, and the most it may have (64 MB, sent to every executor).
BITS_PER_ROW = 16
MAX_BITS = 1 << 29
HASHES = 4
# The filter is put together in slices of so many bits, 8 KB each.
SLICE_BITS = 1 << 16


@F.arrow_udf(BinaryType())
def text_hash(text: pa.Array) -> pa.Array:
    """SHA-256 of each text in UTF-8 after lower-casing A-Z only."""
    raw, at = text_buffer(text)
    low = memoryview(raw.tobytes().lower())
    return pa.array([hashlib.sha256(low[a:b]).digest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary())


def filter_bits(rows: int) -> int:
    """A power of two with ``BITS_PER_ROW`` bits a row, within the bounds."""
    return min(MAX_BITS, max(HASHES * SLICE_BITS, 1 << (rows * BITS_PER_ROW).bit_length()))


def bit_positions(hashes: pa.Array, bits: int) -> np.ndarray:
    """``HASHES`` positions for each hash, each in its own part of the filter."""
    raw, at = text_buffer(hashes)
    words = raw.reshape(-1, 32).view("<u8") if len(at) > 1 else np.zeros((0, 4), "<u8")
    part = bits // HASHES
    return (words % np.uint64(part)).astype(np.int64) + np.arange(HASHES) * part


def repeat_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """The bits that at least two rows of ``hashes`` (``text_sha256``) set, as bytes."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.sort(bit_positions(batch.column("text_sha256"), bits).ravel())
            slices, first = np.unique(at // SLICE_BITS, return_index=True)
            yield pa.record_batch({"slice": pa.array(slices), "bits": binary_array((at % SLICE_BITS).astype("<u2"), np.append(first, len(at)))})

    def merge(group: pa.Table) -> pa.Table:
        twice = np.zeros(SLICE_BITS, np.int64)
        for marks in group.column("bits"):
            twice += np.bincount(np.frombuffer(marks.as_buffer(), "<u2"), minlength=SLICE_BITS)
        return pa.table({"slice": group.column("slice")[:1], "bits": pa.array([np.packbits(twice > 1).tobytes()], pa.binary())})

    marks = hashes.select("text_sha256").mapInArrow(mark, "slice long, bits binary")
    found = np.zeros(bits // 8, np.uint8)
    step = SLICE_BITS // 8
    for row in marks.groupBy("slice").applyInArrow(merge, "slice long, bits binary").collect():
        found[row["slice"] * step : (row["slice"] + 1) * step] = np.frombuffer(row["bits"], np.uint8)
    return found


def may_repeat(hashes: DataFrame):
    """A function of a hash column: false only if no other row of ``hashes`` has that hash."""
    bits = filter_bits(hashes.count())
    shared = hashes.sparkSession.sparkContext.broadcast(repeat_filter(hashes, bits))

    @F.arrow_udf("boolean")
    def test(column: pa.Array) -> pa.Array:
        at = bit_positions(column, bits)
        return pa.array((shared.value[at >> 3] >> (7 - (at & 7)) & 1).all(1))

    return test


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal if they are identical after lower-casing A-Z; null equals empty. ``keep_id`` is
    the largest ``doc_id`` of the group. Rows that repeat that ``doc_id`` too are all marked kept.
    """
    hashes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash(F.coalesce("text", F.lit(""))).alias("text_sha256"))
    hashes = materialize(hashes, "text_hashes")
    test = may_repeat(hashes)
    marked = materialize(hashes.withColumn("again", test("text_sha256")), "marked_hashes")
    single = marked.where(~F.col("again")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    again = marked.where("again")
    groups = again.groupBy(F.col("text_sha256").alias("hash")).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Written first, so that Spark can split the rows of a very large group.
    groups = materialize(groups, "text_groups")
    grouped = again.join(groups, again.text_sha256 == groups.hash).select("doc_id", "keep_id", "group_size", "text_sha256")
    rows = single.unionByName(grouped)
    return rows.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, that with the largest ``doc_id``, columns unchanged.

    Rows that share text and ``doc_id`` also leave one. Only rows that may be repeated are shuffled.
    """
    text = text_hash(F.coalesce(F.col("text"), F.lit("")))
    test = may_repeat(materialize(docs.select(text.alias("text_sha256")), "text_hashes"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), text.alias("hash"))
    rows = rows.withColumn("again", test("hash"))
    order = F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(-(1 << 63)))
    again = rows.where("again").groupBy("hash").agg(F.max_by("doc", order).alias("doc")).select("doc")
    return rows.where(~F.col("again")).select("doc").unionByName(again).select("doc.*")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of its group of identical texts, with the hash in hexadecimal."""
    return exact_duplicates(documents(spark, root)).withColumn("text_sha256", F.lower(F.hex("text_sha256")))
