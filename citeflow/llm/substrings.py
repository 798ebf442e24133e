"""Remove long strings of bytes that occur more than once, by prefix doubling over a sparse suffix array.

Whether a string of ``length`` bytes starts twice is settled by ranking text positions on ever longer
stretches of what they have in common. Ranking every byte of a corpus costs many times its size, so a
block of neighbouring positions is ranked as one:

- ``inner`` is the text common to all strings that start in the block. A block whose inner text is
  unique holds no repeated string and is done.
- ``outer`` is the text that those strings cover together. If all blocks of a rank agree on it, every
  string in them is repeated, and they are done.
- Other blocks are cut into smaller ones, whose inner text reaches further, and ranked again. At one
  position to a block, inner text and outer text are the whole string.

The first blocks are anchored at the text itself, at the least hash within a window, so equal strings
lie in equal blocks wherever they occur. Text is named by two independent 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.batches import documents, id_text, text_buffer
from citeflow.session import materialize

# Positions that a task hashes at once.
SEGMENT = 1 << 20
# A block is cut into this many.
PARTS = 8
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
BLOCKS = "doc_id long, at long, n int, place int, inner long, outer long, settled boolean"


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:count]


class Rolling:
    """Hashes of any stretch of ``data``: equal bytes give equal values."""

    def __init__(self, data: np.ndarray, which: int):
        room = 1 << max(16, len(data).bit_length())
        table = np.random.default_rng(which).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.back = _powers(pow(BASES[which], -1, 1 << 64), room)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * _powers(BASES[which], room)[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        x = (self.sums[stop] - self.sums[start]) * self.back[start]
        x = (x ^ x >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ x >> np.uint64(32)


def window_size(length: int) -> int:
    """Positions in a first block at most; the hashed runs that anchor it take the rest of the string."""
    return max(1, 4 * length // 5)


def anchored_blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First blocks of documents ``data[offsets[i]:offsets[i + 1]]``: first position, size, place, inner and outer hash.

    ``place`` is where the first position lies among the starts whose string holds the block's anchor.
    """
    window, found = window_size(length), []
    run = length - window + 1
    for low in range(0, len(data), SEGMENT):
        own = data[low : low + SEGMENT + length - 1]
        if len(own) < length:
            break
        names, others = Rolling(own, 0), Rolling(own, 1)
        starts = np.arange(len(own) - run + 1)
        # The position in the low bits makes the leftmost of equal hashes the least.
        bits = np.uint64((1 << (SEGMENT + length).bit_length()) - 1)
        least = names.of(starts, starts + run) & ~bits | starts.astype(np.uint64)
        reach = 1
        while 2 * reach <= window:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if reach < window:
            least = np.minimum(least[: len(least) - window + reach], least[window - reach :])
        at = np.arange(min(SEGMENT, len(least)))
        at = at[low + at + length <= offsets[np.searchsorted(offsets, low + at, "right")]]
        if not len(at):
            continue
        anchor = (least[at] & bits).astype(np.int64)
        new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(at) != 1)))
        first, last, anchor = at[new], at[np.append(new[1:], len(at)) - 1], anchor[new]
        found.append((low + first, last - first + 1, first - anchor + window - 1,
                      names.of(anchor, anchor + run), others.of(first, last + length)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros(0, np.int64) for _ in range(5))


def _frame(doc_id: pa.Array, at, n, place, inner, outer, settled) -> pa.RecordBatch:
    return pa.record_batch({
        "doc_id": doc_id, "at": pa.array(np.asarray(at, np.int64)), "n": pa.array(np.asarray(n, np.int32)), "place": pa.array(np.asarray(place, np.int32)),
        "inner": pa.array(inner.view(np.int64)), "outer": pa.array(outer.view(np.int64)), "settled": pa.array(settled)})


def first_ranks(docs: DataFrame, length: int) -> DataFrame:
    """All first blocks of ``docs`` (``doc_id, text``) with the hashes that rank them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_buffer(batch.column("text"))
            at, n, place, inner, outer = anchored_blocks(raw, offsets, length)
            own = np.searchsorted(offsets, at, "right") - 1
            yield _frame(batch.column("doc_id").take(pa.array(own)), at - offsets[own], n, place, inner.view(np.uint64), outer.view(np.uint64), np.zeros(len(at), bool))

    return docs.mapInArrow(run, BLOCKS)


def next_ranks(blocks: DataFrame, length: int, size: int) -> DataFrame:
    """``blocks`` with their ``text``, cut at multiples of ``size`` places and ranked by their longer inner text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_buffer(batch.column("text"))
            if not len(raw):
                continue
            names, others = Rolling(raw, 0), Rolling(raw, 1)
            n, place = (batch.column(c).to_numpy().astype(np.int64) for c in ("n", "place"))
            cells = (place + n - 1) // size - place // size + 1
            own = np.repeat(np.arange(len(n)), cells)
            cell = place[own] // size + np.arange(len(own)) - np.repeat(np.cumsum(cells) - cells, cells)
            low, high = np.maximum(cell * size, place[own]), np.minimum((cell + 1) * size, (place + n)[own])
            zero = offsets[own] - place[own]  # where place 0 lies in ``raw``
            # What all strings starting in the whole cell have in common, and what those starting here cover.
            inner = names.of(zero + (cell + 1) * size - 1, zero + cell * size + length)
            outer = others.of(zero + low, zero + high - 1 + length)
            out = _frame(batch.column("doc_id").take(pa.array(own)), batch.column("at").to_numpy()[own] + low - place[own], high - low, low, inner, outer,
                         batch.column("settled").take(pa.array(own)))
            text = [raw[a:b].tobytes() for a, b in zip((zero + low).tolist(), (zero + high - 1 + length).tolist())]
            yield out.append_column("text", pa.array(text, pa.binary()))

    return blocks.mapInArrow(run, f"{BLOCKS}, text binary")


def settle(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(repeated, open)``: blocks now known to be repeated, and those that must be cut and ranked again.

    Blocks of a unique rank are in neither. Of open blocks with the same outer text one is left, marked
    ``settled``, for others to be compared with.
    """
    ranks = blocks.groupBy(F.col("inner").alias("rank")).agg(F.count(F.lit(1)).alias("of_rank"), (F.min("outer") != F.max("outer")).alias("mixed"))
    ranks = materialize(ranks.where("of_rank > 1").select("rank", "mixed"), "repeated_ranks")
    known = materialize(blocks.join(ranks, blocks.inner == ranks.rank).drop("rank"), "ranked_blocks")
    mixed = known.where("mixed").drop("mixed")
    # The first block of each outer text speaks for the others.
    least = mixed.groupBy(F.col("inner").alias("i"), F.col("outer").alias("o")).agg(F.count(F.lit(1)).alias("same"), F.min(F.struct("doc_id", "at")).alias("first"))
    least = materialize(least, "outer_texts")
    mixed = mixed.join(least, (mixed.inner == least.i) & (mixed.outer == least.o)).drop("i", "o")
    again = F.col("same") > 1
    spans = known.where("not mixed and not settled").select("doc_id", "at", "n").unionByName(mixed.where(again & ~F.col("settled")).select("doc_id", "at", "n"))
    rest = mixed.where(F.struct("doc_id", "at").eqNullSafe(F.col("first"))).withColumn("settled", F.col("settled") | again).drop("same", "first")
    return spans, rest


def _packed(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, packed)``: texts compressed for the way through a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            raw, at = text_buffer(batch.column("text"))
            rows = [codec.compress(raw[a:b].tobytes(), asbytes=True) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(np.diff(at)), "packed": pa.array(rows, pa.binary())})

    return docs.mapInArrow(run, "doc_id long, n_bytes long, packed binary")


def _unpack(batch: pa.RecordBatch, row: int) -> bytes:
    return pa.decompress(batch.column("packed")[row].as_buffer(), batch.column("n_bytes")[row].as_py(), "zstd", asbytes=True)


def _with_text(blocks: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """``blocks`` with the text that their strings cover, from one pass over the documents."""
    fields = ["at", "n", "place", "settled"]
    lists = blocks.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct(*fields)).alias("blocks"))
    rows = _packed(docs)
    rows = rows.join(lists, rows.doc_id == lists.of).drop("of")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                text, own = _unpack(batch, k), batch.column("blocks")[k].values
                at, n = (own.field(f).to_numpy() for f in ("at", "n"))
                cut = [text[a:b] for a, b in zip(at.tolist(), (at + n - 1 + length).tolist())]
                yield pa.record_batch([pa.repeat(batch.column("doc_id")[k], len(own)), *(own.field(f) for f in fields), pa.array(cut, pa.binary())], ["doc_id", *fields, "text"])

    return rows.mapInArrow(run, "doc_id long, at long, n int, place int, settled boolean, text binary")


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, at, n)``: the ``n`` positions from byte ``at`` on each start a string that also starts elsewhere.

    ``docs`` has a unique ``doc_id`` and a ``text`` that isn't null. Strings never cross documents.
    """
    found, rest = settle(first_ranks(docs, length))
    found = [materialize(found, "repeated_spans")]
    size = window_size(length)
    rest = materialize(_with_text(rest, docs, length), "open_blocks")
    while size > 1:
        size = max(1, size // PARTS)
        ranked = materialize(next_ranks(rest, length, size), "open_ranks")
        spans, rest = settle(ranked)
        found.append(materialize(spans, "repeated_spans"))
        rest = materialize(rest, "open_blocks")
    out = found[0]
    for spans in found[1:]:
        out = out.unionByName(spans)
    return out


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: every text as UTF-8 bytes without its repeated strings.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in the same
    text or another. ``spans`` lists the removed runs ``(start, stop)``; ``kept`` is what is left, as
    binary, since a run may end within a character. A null text is empty. ``doc_id`` must be unique:
    it tells texts apart. Rows without one are returned whole.
    """
    docs = id_text(docs)
    starts = repeated_starts(docs.where("doc_id is not null"), length)
    lists = starts.groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("starts"))
    rows = _packed(docs)
    rows = rows.join(lists, rows.doc_id == lists.of, "left").drop("of")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                spans, kept = [], []
                for k in range(batch.num_rows):
                    text, own, runs = _unpack(batch, k), batch.column("starts")[k], []
                    if own.is_valid:
                        at = own.values.field("at").to_numpy()
                        stop = at + own.values.field("n").to_numpy() - 1 + length
                        new = np.flatnonzero(np.append(True, at[1:] > stop[:-1]))
                        runs = list(zip(at[new].tolist(), stop[np.append(new[1:], len(at)) - 1].tolist()))
                    edges = [0, *(e for r in runs for e in r), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    spans.append([{"start": a, "stop": b} for a, b in runs])
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                                       "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), "kept": pa.array(kept, pa.binary())})

    return rows.mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, root: str, length: int = 200) -> DataFrame:
    """How much of every document repeats strings of 200 bytes, and the checksum of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["stop"] - s["start"])
    return remove_repeats(documents(spark, root), length).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
