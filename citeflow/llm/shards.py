"""Write token ids as compact shards in document order, and read them back.

A shard is one row of a Parquet table, so Spark's committer makes writing safe when tasks are
repeated, and any file system works. Its columns:

- ``doc_ids``, ``lengths``: the documents in order and how many ids each has;
- ``ranks``: the distinct ids of the shard by falling frequency, unsigned 32-bit;
- ``control``: two bits for each id, giving how many bytes its rank takes less one, four ids a byte;
- ``data``: the ranks in that many bytes, least significant first. Frequent ids take one byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.functions.joins import bounded_broadcast
from citeflow.llm.batches import binary_array, documents, id_text, pieces
from citeflow.llm.encoding import tokenizer_file, with_end
from citeflow.llm.fragments import fragment_coder
from citeflow.session import work_dir

SHARD_SCHEMA = "doc_ids array<long>, lengths array<long>, ranks binary, control binary, data binary"
# Byte counts of the four values that a control byte describes.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
# About how many ids a shard holds; a longer document has a shard of its own.
SHARD_IDS = 2_000_000


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``(ranks, control, data)`` of vocabulary ids; memory also follows the largest id."""
    counts = np.bincount(ids)
    kinds = np.flatnonzero(counts)
    kinds = kinds[np.argsort(-counts[kinds], kind="stable")]
    rank = np.zeros(len(counts), np.uint32)
    rank[kinds] = np.arange(len(kinds), dtype=np.uint32)
    values = rank[ids]
    width = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = width - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    each = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return kinds.astype("<u4").tobytes(), control.tobytes(), each[np.arange(4) < width[:, None]].tobytes()


def unpack_ids(ranks: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack_ids`` packed."""
    width = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    each = np.zeros((count, 4), np.uint8)
    each[np.arange(4) < width[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranks, "<u4")[each.view("<u4").ravel()]


def _shard(doc_ids: list, lengths: list, ids: list) -> pa.RecordBatch:
    ranks, control, data = pack_ids(np.concatenate(ids))
    return pa.record_batch({
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "lengths": pa.array([lengths], pa.list_(pa.int64())),
        "ranks": pa.array([ranks], pa.binary()), "control": pa.array([control], pa.binary()), "data": pa.array([data], pa.binary())})


def write_shards(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, shard_ids: int = SHARD_IDS) -> None:
    """Encode all documents in ascending ``doc_id`` order into the new folder ``path``.

    Each document ends with ``end_id``; a null or empty text has that id only. Rows without a
    ``doc_id`` come first. Rows that share a ``doc_id`` are all written, in any order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = fragment_coder(tokenizer)
        doc_ids, lengths, held, total = [], [], [], 0
        for batch in pieces(batches):
            ids, at = with_end(*coder.encode(batch.column("text")), end_id)
            doc_ids += batch.column("doc_id").to_pylist()
            lengths += np.diff(at).tolist()
            held.append(ids)
            total += len(ids)
            if total >= shard_ids:
                yield _shard(doc_ids, lengths, held)
                doc_ids, lengths, held, total = [], [], [], 0
        if doc_ids:
            yield _shard(doc_ids, lengths, held)

    # Spark sizes the ranges; each is sorted, spilling to disk if it must.
    id_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SHARD_SCHEMA).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from the files; ``start`` counts the ids of all documents before."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    # A row for each shard, about two million ids, orders the shards.
    order = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first(), "file", "block")
    at = shards.select(
        F.col("doc_ids")[0].alias("first"), F.element_at("doc_ids", -1).alias("last"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("block"), total.alias("n"))
    at = at.select("file", "block", (F.sum("n").over(order) - F.col("n")).alias("before"))
    rows = shards.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                lengths = row["lengths"].values.to_numpy()
                stops = np.cumsum(lengths)
                ids = unpack_ids(row["ranks"].as_py(), row["control"].as_py(), row["data"].as_py(), int(stops[-1]))
                yield pa.record_batch({
                    "doc_id": row["doc_ids"].values, "start": pa.array(row["before"].as_py() + stops - lengths),
                    "n_tokens": pa.array(lengths), "ids": binary_array(ids.astype("<u4"), np.concatenate([[0], stops]))})

    # The shards are large and their places small, so only the places should move.
    return rows.join(bounded_broadcast(at), ["file", "block"]).drop("file", "block").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_shards(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as shards, read them back, and give each one's place, length and checksum."""
    path = work_dir(spark, "token_shards")
    write_shards(documents(spark, root), tokenizer or tokenizer_file("byte_bpe_50k.json"), path)
    return read_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
