"""Each job over a folder of odd tables, against independent code: columns, types and values."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from citeflow.llm import exact_dedup, fragments, language, mixing, neighbours, packing, shards, simhash, substrings, token_counts, toxicity
from citeflow.llm.encoding import tokenizer_file


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, root):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] for r in rows}


def result(df, schema, texts):
    """The rows by ``doc_id``, one for each document, after a look at the first columns' names and types."""
    assert ", ".join(f"{n} {t}" for n, t in df.dtypes[: schema.count(",") + 1]) == schema
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(found) == len(texts) and found.keys() == texts.keys()
    return found


def held_out(doc_id, folds, number):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == number


def test_repeated_strings(spark, root, texts):
    found = result(substrings.documents_without_repeats(spark, root), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", texts)
    raw = {k: (t or "").encode() for k, t in texts.items()}
    starts = Counter(hash(r[at : at + 200]) for r in raw.values() for at in range(len(r) - 199))
    for k, r in raw.items():
        edges = np.zeros(len(r) + 1, int)
        for at in range(len(r) - 199):
            if starts[hash(r[at : at + 200])] > 1:
                edges[at] += 1
                edges[at + 200] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(r, np.uint8)[~gone].tobytes()
        assert tuple(found[k])[1:5] == (len(r), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_near_duplicates(spark, root, texts):
    found = result(simhash.near_duplicate_groups(spark, root), "doc_id bigint, fingerprint string, component_id bigint", texts)
    prints = {}
    for k, t in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in t or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        words = [w for w in words if w]
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        bits = np.array([[xxhash.xxh64_intdigest(r.encode(), 42) >> b & 1 for b in range(64)] for r in runs]).reshape(-1, 64)
        prints[k] = sum(1 << b for b in range(64) if 2 * bits[:, b].sum() > len(runs))
        assert found[k]["fingerprint"] == f"{prints[k]:016x}"
    ids = sorted(prints)
    own = {k: k for k in ids}
    near = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 3]
    moved = True
    while moved:
        moved = False
        for a, b in near:
            if own[a] != own[b]:
                own[a] = own[b] = min(own[a], own[b])
                moved = True
    assert {k: r["component_id"] for k, r in found.items()} == own


def test_exact_duplicates(spark, root, texts):
    found = result(exact_dedup.exact_duplicate_groups(spark, root), "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string", texts)
    groups: dict[bytes, list[int]] = {}
    for k, t in texts.items():
        groups.setdefault((t or "").encode().lower(), []).append(k)
    for raw, own in groups.items():
        for k in own:
            assert tuple(found[k])[1:5] == (max(own), len(own), k == max(own), hashlib.sha256(raw).hexdigest())


def test_scores_and_languages(spark, root, texts):
    found = result(toxicity.document_toxicity(spark, root), "doc_id bigint, held_out boolean, score double, predicted int", texts)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) and r["held_out"] == held_out(k, 4, 2) for k, r in found.items())
    found = result(language.document_languages(spark, root), "doc_id bigint, held_out boolean, lang_pred string, score double", texts)
    for k, r in found.items():
        assert r["held_out"] == held_out(k, 3, 1) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[k] or ""))


def test_token_counts_and_round_trips(spark, root, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    found = result(token_counts.document_token_counts(spark, root), "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean", texts)
    for k, t in texts.items():
        n = len(model.encode(t or ""))
        assert tuple(found[k])[1:4] == (len((t or "").encode()), n, n > 4096)
    library = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    encoded = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}
    found = result(fragments.document_round_trips(spark, root), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", texts)
    for k, ids in encoded.items():
        text = library.decode(ids, skip_special_tokens=False)
        assert tuple(found[k])[1:4] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    found = result(shards.token_shards(spark, root), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint", texts)
    start = 0
    for k in sorted(texts):
        ids = np.array(encoded[k] + [0], "<u4")
        assert tuple(found[k])[1:4] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packed_pieces(spark, root, texts):
    df = packing.packed_sequences(spark, root)
    assert df.dtypes[:7] == [("doc_id", "bigint"), ("piece", "int"), ("start", "bigint"), ("length", "bigint"), ("ids_crc32", "bigint"), ("sequence_id", "bigint"), ("offset", "bigint")]
    library = tokenizers.Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = set()
    for k, t in texts.items():
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        want |= {(k, n, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes())) for n, at in enumerate(range(0, len(ids), 2048))}
    rows = df.collect()
    assert len(rows) == len(want) and {tuple(r)[:5] for r in rows} == want
    bins: dict[int, list] = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in bins.values():
        own.sort()
        assert own[0][0] == 0 and sum(own[-1]) <= 2048 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))


def test_mixture(spark, root, texts):
    df = mixing.document_mixture(spark, root)
    found = result(df, "doc_id bigint, source string, lang string, topic string, tokens bigint, weight double, probability double, kept boolean", texts)
    assert all(r["weight"] > 0 and 0 < r["probability"] <= 1 and r["tokens"] == len((texts[k] or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")) -
               (texts[k] or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ").count("") for k, r in found.items())


def test_nearest_vectors(spark, root):
    df = neighbours.nearest_embeddings(spark, root)
    assert df.dtypes[:4] == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    rows = [(r["vec_id"], np.array(r["embedding"], float)) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect() if r["vec_id"] is not None and r["embedding"]]
    rows = [(k, v) for k, v in rows if np.isfinite(v).all() and v.any()]
    found: dict[int, list] = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = wanted = 0
    for q, v in rows:
        if q % 20 == 0:
            best = {k for _, k in sorted((-float(v @ x), k) for k, x in rows if k != q)[:20]}
            hits, wanted = hits + len(best & {k for k, _ in found[q]}), wanted + len(best)
    assert hits >= 0.9 * wanted > 0


def test_corpus_pipeline(spark, root, texts):
    pieces = corpus_pipeline.run(spark, root)
    left = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert left <= texts.keys() and len(left) > len(texts) / 4
    kept = [(texts[k] or "").encode().lower() for k in left]
    assert len(set(kept)) == len(kept)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
