"""Pack tokenized documents into as few fixed-length training sequences as possible.

Best-fit decreasing: documents are taken from longest to shortest, and each goes into the open
sequence with the least room that still holds it. Which document of a length goes where makes no
difference to the packing, so the plan is made from the number of pieces of each length. It holds
runs such as "the next 900 pieces of 310 tokens go into sequences 5,000 to 5,899 at offset 1,738",
and its size depends on the sequence length, not on the number of documents. Spark cuts the
documents, numbers the pieces of each length, and looks up each piece's place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.llm.batches import binary_array, documents, id_text, pieces
from citeflow.llm.encoding import tokenizer_file, word_encoder
from citeflow.session import materialize

TOKENIZER = "word_bpe_49k.json"


class RoomTree:
    """A segment tree over remaining capacities; each leaf holds the runs of open sequences with that room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.filled[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that is at least ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node % 2:  # no leaf to the right under this parent
                node //= 2
                if not node:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first piece, pieces, first sequence, offset)``, one piece for each sequence of a run."""
    tree, opened, plan = RoomTree(capacity), 0, []
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                # A new sequence is then the tightest for the next piece of this length, so it fills up.
                each = min(capacity // length, left)
                bins = left // each
                plan += [(length, done + k * bins, bins, opened, k * length) for k in range(each)]
                tree.put(capacity - each * length, opened, bins)
                opened, done, left = opened + bins, done + each * bins, left - each * bins
                continue
            first, count = tree.take(room)
            used = min(count, left)
            plan.append((length, done, used, first, capacity - room))
            tree.put(room, first + used, count - used)
            tree.put(room - length, first, used)
            done, left = done + used, left - used
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's ids with ``end_id`` behind them.

    ``ids`` is binary, little-endian unsigned 32-bit. Only documents over ``capacity`` tokens are cut,
    into pieces of exactly that length and a rest. A null or empty text is one piece of one token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, end_id)
        for batch in pieces(batches):
            ids, at = encoder.encode(batch.column("text"))
            cuts = -(-np.diff(at) // capacity)
            owner = np.repeat(np.arange(len(cuts)), cuts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            low = at[owner] + piece * capacity
            bounds = np.append(low, at[-1])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(owner)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * capacity, pa.int64()), "length": pa.array(np.diff(bounds), pa.int64()),
                "ids": binary_array(ids.astype("<u4"), bounds)})

    return id_text(docs).mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with the task that made each, and its number among that task's pieces of equal length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        task = TaskContext.get().partitionId()
        for batch in batches:
            numbers = np.empty(batch.num_rows, np.int64)
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            kinds, first, count = np.unique(length[order], return_index=True, return_counts=True)
            for kind, low, n in zip(kinds.tolist(), first, count):
                numbers[order[low : low + n]] = seen.get(kind, 0) + np.arange(n)
                seen[kind] = seen.get(kind, 0) + int(n)
            yield batch.append_column("in_task", pa.array(numbers)).append_column("task", pa.array(np.full(batch.num_rows, task, np.int64)))

    return rows.mapInArrow(run, f"{_ddl(rows)}, in_task long, task long")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)


def pack_pieces(rows: DataFrame, capacity: int) -> DataFrame:
    """``rows`` (a ``length`` from 1 to ``capacity`` each, any other columns) with ``sequence_id`` and ``offset``.

    Sequences are filled from offset 0 without gaps. An empty table packs into nothing.
    """
    rows = materialize(_numbered(rows), "packing_pieces")
    by_task = materialize(rows.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "packing_counts")
    # One row for each length, 1 to capacity, however many documents there are.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(plan_packing(counts, capacity), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    before = by_task.select(
        F.col("length").alias("of_length"), F.col("task").alias("of_task"),
        (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    placed = rows.join(materialize(before, "packing_starts"), (rows.length == F.col("of_length")) & (rows.task == F.col("of_task")))
    placed = placed.select(*[rows[c] for c in rows.columns if c not in ("task", "in_task")], (F.col("in_task") + F.col("before")).alias("number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(plan[:, 1].max(initial=0)) + 1
        keys = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * span + np.minimum(number, span - 1), "right") - 1
            out = batch.drop_columns(["number"])
            yield out.append_column("sequence_id", pa.array(plan[at, 3] + number - plan[at, 1])).append_column("offset", pa.array(plan[at, 4]))

    return placed.mapInArrow(run, f"{_ddl(placed.drop('number'))}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every document's pieces with their ids and places: the training sequences."""
    return pack_pieces(token_pieces(docs, tokenizer or tokenizer_file(TOKENIZER), capacity), capacity)


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 2,048 tokens, with a checksum of its ids."""
    rows = token_pieces(documents(spark, root), tokenizer or tokenizer_file(TOKENIZER), capacity)
    return pack_pieces(rows.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)
