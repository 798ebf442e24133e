"""Count the tokens of every text with a SentencePiece model, long texts in overlapping chunks.

A chunk's tokens are only certain away from its ends. Neighbouring chunks overlap, and both report
where their tokens begin. They are joined at a byte where both begin a token and where no token of
the model can reach across: before a space that follows another character, when no entry of the
vocabulary holds a space behind another character. Where an overlap has no such byte it is doubled,
up to the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from citeflow.llm.batches import documents, id_text, pieces, text_buffer
from citeflow.llm.encoding import tokenizer_file

SPACE = "▁"
CHUNK_CHARS = 20_000
OVERLAP_CHARS = 200
SURE_GAP = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


@lru_cache(maxsize=2)
def sentence_model(path: str):
    """``(model, whether words are independent)``, loaded once per worker process."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    entries = (model.id_to_piece(k) for k in range(model.get_piece_size()))
    return model, not any(SPACE in entry.lstrip(SPACE) for entry in entries)


def _begins(model, text: str) -> np.ndarray:
    """Byte offset at which each token of ``text`` begins."""
    return np.fromiter((p.begin for p in model.encode(text, return_type="proto").pieces), np.int64)


def count_long(model, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, encoded ``chunk`` characters at a time."""
    total, low, known = 0, 0, 0  # ``known``: tokens from ``low`` on that are already in ``total``
    while True:
        high, wide, joint = low + chunk, overlap, None
        while not joint:
            if high + wide >= len(text):
                return total + len(model.encode(text[low:])) - known
            joint = _joint(model, text[low : high + wide], text[high : high + 2 * wide], chunk)
            wide *= 2
        total += joint[0] - known
        low, known = high, joint[1]


def _joint(model, left: str, right: str, at: int) -> tuple[int, int] | None:
    """How many tokens ``left`` and ``right`` have before the last certain joint in their overlap.

    ``right`` starts ``at`` characters into ``left``. None if the overlap has no such joint.
    """
    gaps = [m.start() for m in SURE_GAP.finditer(left, at + 1)]
    if not gaps:
        return None
    ours, theirs, base = _begins(model, left), _begins(model, right), len(left[:at].encode())
    for gap in reversed(gaps):
        byte = len(left[at:gap].encode())
        mine, other = int(np.searchsorted(ours, base + byte)), int(np.searchsorted(theirs, byte))
        if base + byte in ours[mine : mine + 1] and byte in theirs[other : other + 1]:
            return mine, other
    return None


def count_tokens(docs: DataFrame, model_path: str, chunk: int = CHUNK_CHARS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row; a null text counts as empty and has no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, apart = sentence_model(model_path)
        for batch in pieces(batches):
            texts = batch.column("text").to_pylist()
            short = [k for k, t in enumerate(texts) if len(t) <= 2 * chunk or not apart]
            counts = np.zeros(len(texts), np.int64)
            counts[short] = [len(ids) for ids in model.encode([texts[k] for k in short], num_threads=1)] if short else []
            for k in set(range(len(texts))) - set(short):
                counts[k] = count_long(model, texts[k], chunk)
            _, at = text_buffer(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(np.diff(at)), "n_tokens": pa.array(counts)})

    return id_text(docs).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over ``limit`` tokens."""
    rows = count_tokens(documents(spark, root), model_path or tokenizer_file("piece_bpe_32k.model"))
    return rows.withColumn("over_limit", rows.n_tokens > limit)
