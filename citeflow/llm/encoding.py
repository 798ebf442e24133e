"""Token ids from a tokenizer file, with common text fragments encoded once per Python worker.

Words repeat, and the library spends its time inside words. Texts are therefore cut at places that
the tokenizer itself always splits, and each fragment goes through the library by itself. The ids
equal those of encoding the whole text. Other kinds of tokenizers encode every text whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

from citeflow.llm.batches import text_buffer, worker_value

# What a worker's memory of fragments may take, and the longest fragment worth keeping.
MEMORY_BYTES = 100 << 20
KEPT_BYTES = 64
# Python objects and table rows around each remembered fragment.
ENTRY_BYTES = 220
# White space beyond ASCII, in UTF-8.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
ASCII_DIGIT = np.isin(np.arange(256), range(48, 58))
APOSTROPHE = 39
# Neighbouring ASCII characters that are always split: a digit from anything, a letter from a sign.
SIGN = np.isin(np.arange(256), range(33, 127)) & ~ASCII_LETTER & ~ASCII_DIGIT & (np.arange(256) != APOSTROPHE)
KIND = ASCII_LETTER + 2 * ASCII_DIGIT + 4 * SIGN
ALWAYS_SPLIT = (KIND[:, None] > 0) & (KIND > 0) & ((KIND[:, None] != KIND) | (KIND == 2))


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> tuple[object, dict]:
    """The library's tokenizer without truncation and padding, and its settings."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    library = tokenizers.Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return library, json.loads(library.to_str())


def special_strings(form: dict) -> re.Pattern | None:
    found = [re.escape(t["content"].encode()) for t in form["added_tokens"]]
    return re.compile(b"|".join(found)) if found else None


def white_space(raw: np.ndarray, data: bytes) -> np.ndarray:
    """Which bytes belong to white space."""
    space = ASCII_SPACE[raw]
    for m in WIDE_SPACE.finditer(data):
        space[m.start() : m.end()] = True
    return space


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[starts[k] : starts[k] + sizes[k]]`` for all ``k`` in one array."""
    stops = np.cumsum(sizes)
    return values[np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]


def with_end(ids: np.ndarray, at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts that start ``at`` with ``end_id`` behind each text, and where they start then."""
    return np.insert(ids, at[1:], np.uint32(end_id)), at + np.arange(len(at))


class FragmentMemory:
    """The ids of fragments by a library; those used again are remembered, the least used forgotten when full.

    Plain words can go through the library together, with ``joint`` between them: ``edge`` tells for each id
    whether it is the first or last of a word.
    """

    def __init__(self, library, plain: Callable[[bytes], bool], joint: bytes, edge: np.ndarray, most_bytes: int = MEMORY_BYTES):
        self.library, self.plain, self.joint, self.edge, self.most = library, plain, joint, edge, most_bytes // ENTRY_BYTES
        self.slots: dict[bytes, int] = {}
        self.ids, self.starts, self.sizes, self.uses = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.once = np.zeros(1 << 22, bool)

    def _library_ids(self, texts: list[bytes]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def _encode(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``found`` and how many each has."""
        plain = np.fromiter(map(self.plain, found), bool, len(found))
        words = [found[k] for k in np.flatnonzero(plain).tolist()]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._library_ids([self.joint.join(words[k : k + 500]) for k in range(0, len(words), 500)])])
        edges = np.flatnonzero(self.edge[ids])
        # The first word begins with the first id, and the last one ends with the last.
        stops = edges + 1 if self.joint else np.append(edges[1:], len(ids))[: len(words)]
        others = self._library_ids([found[k] for k in np.flatnonzero(~plain).tolist()])
        sizes = np.empty(len(found), np.int64)
        sizes[plain], sizes[~plain] = np.diff(stops, prepend=0), [len(x) for x in others]
        starts = np.empty(len(found), np.int64)
        starts[plain], starts[~plain] = stops - sizes[plain], len(ids) + np.cumsum(sizes[~plain]) - sizes[~plain]
        return gather(np.concatenate([ids, *others]), starts, sizes), sizes

    def _forget(self) -> None:
        """Keep the more used half."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[: self.most // 2])
        names = list(self.slots)
        self.slots = {names[k]: n for n, k in enumerate(keep.tolist())}
        self.ids = gather(self.ids, self.starts[keep], self.sizes[keep])
        self.sizes, self.uses = self.sizes[keep], self.uses[keep] // 2
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.once[:] = False

    def look_up(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the fragments between ``bounds`` of ``data``, and how many each fragment has."""
        fragments = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
        coded = fragments.dictionary_encode()
        place, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        used = np.bincount(place, minlength=len(names))
        slot = np.fromiter(map(self.slots.get, names, repeat(-1)), np.int64, len(names))
        old, new = slot >= 0, np.flatnonzero(slot < 0)
        found = [names[k] for k in new.tolist()]
        ids, fresh = self._encode(found)
        at = len(self.ids) + np.cumsum(fresh) - fresh
        pool = np.concatenate([self.ids, ids])
        starts, sizes = np.empty(len(names), np.int64), np.empty(len(names), np.int64)
        starts[old], sizes[old], starts[new], sizes[new] = self.starts[slot[old]], self.sizes[slot[old]], at, fresh
        self.uses += np.bincount(slot[old], used[old], len(self.uses)).astype(np.int64)
        self._remember(found, used[new], pool, at, fresh)
        return gather(pool, starts[place], sizes[place]), sizes[place]

    def _remember(self, found: list[bytes], used: np.ndarray, pool: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> None:
        # A fragment met once leaves a mark only; with the second meeting it is worth its place.
        marks = np.fromiter(map(hash, found), np.int64, len(found)) & (len(self.once) - 1)
        keep = (used > 1) | self.once[marks]
        self.once[marks] = True
        keep = [k for k in np.flatnonzero(keep).tolist() if len(found[k]) <= KEPT_BYTES]
        self.slots.update(zip([found[k] for k in keep], range(len(self.slots), len(self.slots) + len(keep))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes[keep]) - sizes[keep]])
        self.ids = np.concatenate([self.ids, gather(pool, at[keep], sizes[keep])])
        self.sizes, self.uses = np.concatenate([self.sizes, sizes[keep]]), np.concatenate([self.uses, used[keep]])
        if len(self.slots) > self.most:
            self._forget()


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file and appends ``end_id`` to each.

    Only files that drop white space and split letters, digits and signs are cut into words.
    """

    def __init__(self, path: str, end_id: int = 0):
        self.library, form = load_tokenizer(path)
        self.end_id, self.special = end_id, special_strings(form)
        steps = (form["pre_tokenizer"] or {}).get("pretokenizers") or []
        names = [n["type"] for n in (form["normalizer"] or {}).get("normalizers", [])]
        self.by_word = len(steps) == 2 and steps[0].get("behavior") == "Removed" and steps[0].get("invert") and "[\\p{N}]|[^\\s\\p{L}\\p{N}]+" in steps[0]["pattern"].get("Regex", "")
        self.lowers = "Lowercase" in names
        ending = form["model"].get("end_of_word_suffix")
        edge = np.zeros(self.library.get_vocab_size(), bool)
        edge[[k for token, k in form["model"]["vocab"].items() if ending and token.endswith(ending)]] = True
        self.memory = FragmentMemory(self.library, bytes.isalpha if self.by_word and ending else lambda word: False, b" ", edge)

    def encode(self, texts: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text starts in it."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        raw, at = text_buffer(texts)
        bounds, first = self._words(raw, at) if self.by_word else (at, np.arange(len(at)))
        if self.by_word:
            raw = self.kept
        ids, sizes = self.memory.look_up(raw, bounds)
        return with_end(ids, np.append(0, np.cumsum(sizes))[first], self.end_id)

    def _words(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of all words in ``kept``, the bytes without white space, and the first word of each text."""
        data = raw.tobytes()
        if self.lowers and not (self.special and self.special.search(data.lower())):
            raw = np.frombuffer(data.lower(), np.uint8)
        space = white_space(raw, data)
        begins = np.ones(len(raw) + 1, bool)
        begins[1:-1] = ALWAYS_SPLIT[raw[:-1], raw[1:]]
        for m in self.special.finditer(data) if self.special else ():
            begins[m.start() + 1 : m.end()] = False
        begins[1:-1] |= space[:-1]
        begins[at] = True
        begins[:-1] &= ~space
        self.kept = raw[~space]
        before = np.append(0, np.cumsum(~space))
        return before[begins], np.append(0, np.cumsum(begins))[at]


def word_encoder(path: str, end_id: int = 0) -> WordEncoder:
    """This worker's encoder; later tasks with the same file go on with its memory."""
    return worker_value(("words", path, end_id), lambda: WordEncoder(path, end_id))
