"""Fragment-wise encoding and decoding against the tokenizer library, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from citeflow.llm import encoding, fragments

SCRAPS = ["a", "s", "re", "ll", "'", "'s", "’", " ", "  ", "\n", "\n\n", "\t", "é", "ß", "漢", "　", " ", "\x85", "\x1c", ".", "!!", "--", "12", "７",
          "²", "<|endoftext|>", "<|", "|>", "Zxq", "\r\n", " ", "😀", "á", "​", "\0"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer):
    import tokenizers

    return tokenizers.Tokenizer.from_file(tokenizer)


@pytest.mark.parametrize("most_bytes", [encoding.MEMORY_BYTES, 40 * encoding.ENTRY_BYTES])
def test_fragments_encode_like_whole_texts(tokenizer, library, most_bytes):
    rnd = random.Random(1)
    coder = fragments.FragmentCoder(tokenizer)
    coder.memory.most = most_bytes // encoding.ENTRY_BYTES
    for _ in range(8):
        texts = ["".join(rnd.choices(SCRAPS, k=rnd.randint(0, 12))) for _ in range(2500)]
        ids, at = coder.encode(pa.array(texts))
        decoded = coder.decode(ids, at)
        for k, text in enumerate(texts):
            own = library.encode(text, add_special_tokens=False).ids
            assert ids[at[k] : at[k + 1]].tolist() == own, text
            assert decoded[k].decode() == library.decode(own, skip_special_tokens=False)
        assert len(coder.memory.slots) <= coder.memory.most


def test_incomplete_characters_decode_like_the_library(tokenizer, library):
    coder = fragments.FragmentCoder(tokenizer)
    ids = np.random.default_rng(5).integers(0, 50257, 3000).astype(np.uint32)
    at = np.arange(0, 3001, 3)
    assert [t.decode() for t in coder.decode(ids, at)] == [library.decode(ids[a : a + 3].tolist(), skip_special_tokens=False) for a in at[:-1]]


def test_document_round_trips(spark, library, scratch_dir):
    texts = [None, "", "   ", "漢字 かな", "it's <|endoftext|> here", "x" * 5000, "word " * 40_000, "two\n\nlines", "two\n\nlines"]
    # ``ids`` and ``n_tokens`` are names that the operator uses itself.
    rows = [(k, t, "en", k % 2, -1) for k, t in enumerate(texts)] + [(8, texts[8], "en", 0, -1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, ids int, n_tokens long").write.parquet(f"{scratch_dir}/documents.parquet")
    got = fragments.document_round_trips(spark, scratch_dir)
    assert got.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    got = sorted(map(tuple, got.collect()))
    assert len(got) == len(rows)
    for (doc, n, ids_hash, text_hash), (_, text, *_) in zip(got, rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert n == len(ids)
        assert ids_hash == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert text_hash == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table_gives_no_rows(spark, tokenizer):
    assert fragments.round_trips(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0
