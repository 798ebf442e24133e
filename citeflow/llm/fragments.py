"""Byte-level BPE ids and back, by encoding small fragments of the texts.

Two neighbouring bytes that stand together in no token of the vocabulary can't end up in one token,
so every text may be cut between them. The fragments are encoded by themselves and their ids strung
together, which equals encoding the whole text. The splitting that comes before the merges looks at
white space and apostrophes around it; places where a cut could change that are left alone, and so
are special strings. Fragments repeat much more than texts, and each worker remembers the common ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from citeflow.llm.batches import documents, id_text, pieces, text_buffer, worker_value
from citeflow.llm.encoding import APOSTROPHE, ASCII_DIGIT, ASCII_LETTER, FragmentMemory, gather, load_tokenizer, special_strings, tokenizer_file, white_space


def byte_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, to that byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class FragmentCoder:
    """Encodes and decodes texts with a byte-level BPE ``tokenizers`` file."""

    def __init__(self, path: str):
        self.library, form = load_tokenizer(path)
        kind = form["pre_tokenizer"] or {}
        if kind.get("type") != "ByteLevel" or not kind.get("use_regex") or kind.get("add_prefix_space") or form["normalizer"]:
            raise ValueError(f"{path} is not a byte-level tokenizer without a normalizer")
        self.special = special_strings(form)
        letters = byte_letters()
        tokens: dict[int, bytes] = {}
        self.apart = np.ones((256, 256), bool)
        for token, k in form["model"]["vocab"].items():
            if all(c in letters for c in token):
                tokens[k] = bytes(letters[c] for c in token)
                pairs = np.frombuffer(tokens[k], np.uint8)
                self.apart[pairs[:-1], pairs[1:]] = False
        tokens |= {t["id"]: t["content"].encode() for t in form["added_tokens"]}
        listed = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
        self.token_sizes = np.array([len(t) for t in listed], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(listed), np.uint8)
        self.apart[:, 0x80:0xC0] = False  # inside a character
        self.apart[~(ASCII_LETTER | ASCII_DIGIT), APOSTROPHE] = False  # the fragment could begin like "'s"
        edge = np.array([t[:1] == b" " for t in listed])
        # Words with their leading space are split from each other without more between them.
        self.memory = FragmentMemory(self.library, lambda word: word[:1] == b" " and word[1:].isalpha(), b"", edge)

    def cuts(self, raw: np.ndarray) -> np.ndarray:
        """Whether ``raw`` may be cut before each byte but the first; texts must be cut from each other besides."""
        data = raw.tobytes()
        space = white_space(raw, data)
        cut = self.apart[raw[:-1], raw[1:]]
        # White space is one run for the splitter, and a longer run gives its last character to the next word.
        inside = space[:-1] & space[1:]
        cut &= ~inside
        cut[1:] &= ~inside[:-1]
        if self.special:
            for m in self.special.finditer(data):
                cut[m.start() : m.end() - 1] = False
        return cut

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column in one array, and where each text starts in it."""
        raw, at = text_buffer(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        begins = np.concatenate([[True], self.cuts(raw)])
        begins[at[:-1][at[:-1] < len(raw)]] = True
        bounds = np.append(np.flatnonzero(begins), len(raw))
        ids, sizes = self.memory.look_up(raw, bounds)
        return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(bounds, at)]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run ``ids[at[k]:at[k + 1]]``; bytes that form no character become U+FFFD."""
        sizes = self.token_sizes[ids]
        stops = np.append(0, np.cumsum(sizes))
        raw = gather(self.token_bytes, self.token_starts[ids], sizes).tobytes()
        texts = [raw[a:b] for a, b in zip(stops[at[:-1]].tolist(), stops[at[1:]].tolist())]
        return [t if t.isascii() else t.decode("utf-8", "replace").encode() for t in texts]


def fragment_coder(path: str) -> FragmentCoder:
    """This worker's coder; later tasks with the same file go on with its memory."""
    return worker_value(("fragments", path), lambda: FragmentCoder(path))


def round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for every row: its ids, and the text decoded from them.

    ``ids_sha256`` is over little-endian unsigned 32-bit ids. A null or empty text has no ids. Special
    strings in a text become their special ids. Rows that share a ``doc_id`` each have a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = fragment_coder(tokenizer)
        for batch in pieces(batches):
            ids, at = coder.encode(batch.column("text"))
            view = memoryview(ids.astype("<u4").view(np.uint8))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(at)),
                "ids_sha256": pa.array([hashlib.sha256(view[4 * a : 4 * b]).hexdigest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in coder.decode(ids, at)], pa.string())})

    return id_text(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document, with checksums of its ids and of the decoded text."""
    return round_trips(documents(spark, root), tokenizer or tokenizer_file("byte_bpe_50k.json"))
