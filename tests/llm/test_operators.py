"""Corpus operators against brute force, round trips and held-out rows, on small texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citeflow.llm import batches, encoding, exact_dedup, language, mixing, neighbours, packing, shards, simhash, substrings, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, again long"


def documents(spark, texts):
    """A documents table with two columns whose names operators use inside."""
    rows = [(k, t, ("en", "fr", None)[k % 3], f"s{k % 4}" if k % 5 else None, len(t or ""), "x", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 8))) for _ in range(60)]
    found = [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(80)]
    odd = [None, "", "   ", "\n\t", "漢字 かな", "one", "TWO words", "a" * 500, "ab " * 3000, "x  y   z ", "<|endoftext|> a", "\x1c\x85 　b"]
    return found + odd + [t.upper() for t in found[:9] if t.isascii()] + found[:12] + [found[0]] * 20


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def lowered(text):
    return (text or "").encode().lower()


def test_exact_duplicates_keep_the_largest_id(docs, texts):
    groups: dict[bytes, list[int]] = {}
    for k, t in enumerate(texts):
        groups.setdefault(lowered(t), []).append(k)
    rows = by_id(exact_dedup.exact_duplicates(docs))
    for k, t in enumerate(texts):
        own = groups[lowered(t)]
        assert (rows[k]["keep_id"], rows[k]["group_size"], rows[k]["kept"]) == (max(own), len(own), k == max(own))
        assert rows[k]["text_sha256"] == hashlib.sha256(lowered(t)).digest()
    left = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(map(max, groups.values()))


def test_repeat_filter_misses_no_repeated_hash(spark):
    rows = spark.range(3000).select(F.unhex(F.sha2((F.col("id") % 2900).cast("string"), 256)).alias("text_sha256"))
    test = exact_dedup.may_repeat(rows)
    found = rows.groupBy("text_sha256").count().withColumn("again", test("text_sha256")).groupBy("count", "again").count().collect()
    found = {(a, b): n for a, b, n in found}
    assert found[2, True] == 100 and (2, False) not in found and found.get((1, True), 0) < 200


@pytest.mark.parametrize("bucket", [2048, 3])
def test_near_duplicate_groups_equal_all_pairs(spark, docs, texts, bucket, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        new = [min(group[j] for j in range(len(texts)) if bin(prints[i] ^ prints[j]).count("1") <= 3) for i in range(len(texts))]
        if new == group:
            break
        group = new
    rows = by_id(simhash.near_duplicates(docs))
    assert [rows[k]["component_id"] for k in range(len(texts))] == group
    assert [rows[k]["fingerprint"] % 2**64 for k in range(len(texts))] == prints
    if bucket == 2048:
        assert sorted(r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(group))


def test_links_at_every_distance(spark):
    rnd = random.Random(8)
    base = [rnd.getrandbits(64) for _ in range(40)]
    other = [b ^ sum(1 << x for x in rnd.sample(range(64), k % 6)) for k, b in enumerate(base)]
    signed = [x - (1 << 64) if x >> 63 else x for x in {*base, *other}]
    links = {frozenset((a % 2**64, b % 2**64)) for a, b in simhash.close_links(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()}
    assert links == {frozenset((a, b)) for k, (a, b) in enumerate(zip(base, other)) if 1 <= k % 6 <= 3}


@pytest.mark.parametrize("length", [30, 7, 1])
def test_repeated_strings_are_removed_exactly(docs, texts, length, monkeypatch):
    monkeypatch.setattr(substrings, "SEGMENT", 256)
    raw = [(t or "").encode()[:900] for t in texts]
    raw = [r.decode(errors="ignore").encode() for r in raw]
    starts = Counter(r[k : k + length] for r in raw for k in range(len(r) - length + 1))
    rows = by_id(substrings.remove_repeats(documents(docs.sparkSession, [r.decode() for r in raw]), length))
    for k, r in enumerate(raw):
        gone = np.zeros(len(r), bool)
        for at in range(len(r) - length + 1):
            if starts[r[at : at + length]] > 1:
                gone[at : at + length] = True
        assert rows[k]["kept"] == np.frombuffer(r, np.uint8)[~gone].tobytes()
        assert sum(s["stop"] - s["start"] for s in rows[k]["spans"]) == gone.sum()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_the_library(texts, name):
    encoder = encoding.WordEncoder(encoding.tokenizer_file(name))
    rnd = random.Random(2)
    bits = ["a", "́", "<|ENDOFTEXT|>", "É", " ", "  ", "\n", "'s", "12", ".", "<|endoftext|>", "\x85", "　", "Σ", "\x1c", "漢", "\0"]
    texts = [t or "" for t in texts] + ["".join(rnd.choices(bits, k=rnd.randint(0, 12))) for _ in range(2000)]
    ids, at = encoder.encode(texts)
    want = [e.ids + [0] for e in encoder.library.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == want


def test_long_texts_count_like_whole_ones(docs, texts):
    model, apart = token_counts.sentence_model(encoding.tokenizer_file("piece_bpe_32k.model"))
    assert apart
    rows = by_id(token_counts.count_tokens(docs, encoding.tokenizer_file("piece_bpe_32k.model"), chunk=60))
    assert [rows[k]["n_tokens"] for k in range(len(texts))] == [len(model.encode(t or "")) for t in texts]
    assert [rows[k]["n_bytes"] for k in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_packing_is_best_fit_decreasing(docs):
    rows = packing.pack_documents(docs, encoding.tokenizer_file("word_bpe_49k.json"), 64).collect()
    free: list[int] = []
    for length in sorted((r["length"] for r in rows), reverse=True):
        fits = [f for f in free if f >= length]
        room = min(fits) if fits else 64
        if fits:
            free.remove(room)
        free.append(room - length)
    bins: dict[int, list] = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert len(bins) == len(free)
    for own in bins.values():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0 and sum(own[-1]) <= 64


def test_shards_read_back_as_written(spark, docs, texts, scratch_dir):
    path = f"{scratch_dir}/shards"
    name = encoding.tokenizer_file("byte_bpe_50k.json")
    shards.write_shards(docs, name, path, shard_ids=500)
    ids, at = encoding.WordEncoder(name).encode([t or "" for t in texts])
    rows = by_id(shards.read_shards(spark, path))
    for k in range(len(texts)):
        assert (rows[k]["start"], rows[k]["n_tokens"]) == (at[k], at[k + 1] - at[k])
        assert np.frombuffer(rows[k]["ids"], "<u4").tolist() == ids[at[k] : at[k + 1]].tolist()


def test_ids_of_every_width():
    ids = np.concatenate([np.arange(70_000), np.arange(300).repeat(5)]).astype(np.uint32)
    assert (shards.unpack_ids(*shards.pack_ids(ids), len(ids)) == ids).all()


def test_mixture_reaches_its_targets(spark):
    rows = [(k, "w " * (k % 7 + 1), "en" if k % 10 else "fr", "big" if k % 3 else f"s{k % 5}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shares = {"source": 0.4, "lang": 0.7, "topic": 1.0}
    found = mixing.mixture(docs, shares)
    total = found.agg(F.sum(F.col("tokens") * F.col("probability"))).first()[0]
    share = lambda m: {r[0]: r[1] / total for r in found.groupBy(m).agg(F.sum(F.col("tokens") * F.col("probability"))).collect()}
    assert abs(share("source")["big"] - 0.4) < 1e-3 and abs(share("lang")["en"] - 0.7) < 1e-3
    kept = found.where("kept").agg(F.sum("tokens")).first()[0]
    assert abs(kept / total - 1) < 0.15
    assert {r["doc_id"] for r in mixing.sample_mixture(docs, shares).collect()} == {r["doc_id"] for r in mixing.sample_mixture(docs.repartition(7), shares).collect()}


def test_mixture_of_given_shares_equals_plain_raking(spark):
    """Made-up texts in three sources and topics; one source is not wanted at all."""
    rows = [(k, "w " * (k % 7 + 1), "en" if k % 10 else None, ("web", "books", "code", "spam")[k % 13 % 4], f"t{k % 3}") for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")
    shares = {"source": {"web": 0.4, "books": 0.3, "spam": 0.0}, "lang": {None: 0.2}, "topic": {"t0": 0.5, "t1": 0.25, "t2": 0.25}}
    found = mixing.mixture(docs, shares=shares).toPandas()
    cells = found.fillna("none").groupby(["source", "lang", "topic"]).tokens.sum()
    cells = cells.reindex(["web", "books", "code", "spam"], level=0).unstack(["lang", "topic"]).to_numpy().reshape(4, 2, 3).astype(float)
    weights = np.ones_like(cells)
    targets = [np.array([0.4, 0.3, 0.3, 0]), np.array([0.8, 0.2]), np.array([0.5, 0.25, 0.25])]
    for _ in range(200):
        for axis, target in enumerate(targets):
            now = (cells * weights).sum(axis=tuple(a for a in range(3) if a != axis))
            weights *= np.expand_dims(np.divide(target * cells.sum(), now, out=np.zeros_like(now), where=now > 0), [a for a in range(3) if a != axis])
    for r in found.drop_duplicates(["source", "lang", "topic"]).itertuples():
        want = weights[["web", "books", "code", "spam"].index(r.source), 0 if r.lang else 1, int(r.topic[1])]
        assert r.weight == pytest.approx(want, abs=2e-3)
    assert not found.kept[found.source == "spam"].any()
    sample = mixing.sample_mixture(docs, shares=shares, weight_col="counts").toPandas()
    tokens = sample.text.str.count("w") * sample.counts
    assert abs(tokens[sample.source == "web"].sum() / tokens.sum() - 0.4) < 0.03
    with pytest.raises(ValueError):
        mixing.mixture(docs, shares={"source": {"web": 0.9, "books": 0.3}})


@pytest.mark.parametrize("rare", [30, 3])
def test_a_few_rare_texts_do_not_displace_the_corpus(spark, rare):
    """Made-up texts, nearly all of them English prose of one source."""
    rows = [(k, "1 | 2" if k % 1000 < rare // 3 else "some words here", "fr" if k % 1000 < rare else "en", f"s{k % 7}" if k % 1000 < 2 * rare else "big") for k in range(4000)]
    found = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).toPandas()
    assert found.tokens[found.kept].sum() > 0.7 * found.tokens.sum()
    assert found.kept[found.lang == "fr"].all()
    counts = found.tokens * found.weight  # what the kept texts stand for, each counted weight / probability times
    assert abs(counts[found.topic == "prose"].sum() / counts.sum() - min(0.98, found.tokens[found.topic == "prose"].sum() / found.tokens.sum())) < 0.01
    assert ((found.weight / found.probability)[found.probability < 1].round(6).nunique()) == 1


def test_nearest_equals_brute_force_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 8)) * rng.uniform(0.5, 2, (300, 1))
    points[50:120] = points[50]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(1000, None), (1020, []), (1040, [0.0] * 8), (1060, [float("nan")] * 8), (1080, [None] * 8), (None, [1.0] * 8), (1100, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(df, lambda i: i % 20 == 0, share=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 300, 20))
    for q, near in found.items():
        scores = np.array([float(np.einsum("i,i->", p, points[q])) for p in points])
        want = [k for k in sorted(range(300), key=lambda k: (-round(scores[k], 9), k)) if k != q][:20]
        assert [k for k, _ in near] == want and np.allclose([s for _, s in near], scores[want])


def test_network_gradients():
    rng = np.random.default_rng(0)
    w, x, real = toxicity.new_weights(), rng.normal(size=(5, 4, toxicity.FEATURES)), np.ones((5, 4))
    real[3:, 0] = real[:, 1] = 0
    x, label = x * real[..., None], np.array([1.0, 0, 1, 0])
    _, g = toxicity.gradients(w, x, real, label)
    for name, value in w.items():
        at = tuple(rng.integers(s) for s in value.shape)
        loss = []
        for step in (1e-5, -2e-5):
            value[at] += step
            loss.append(toxicity.gradients(w, x, real, label)[0])
        value[at] += 1e-5
        assert abs((loss[0] - loss[1]) / 2e-5 - g[name][at]) < 1e-6


def test_a_group_of_insults_counts_wherever_it_stands():
    """Hand-set weights let the score grow with the number of insults read; the words are made up."""
    w = {k: np.zeros_like(v, dtype=np.float32) for k, v in toxicity.new_weights().items()}
    for d in ("f", "b"):
        w[f"in_{d}"][0, 2 * toxicity.HIDDEN :] = 1
        w[f"in_{d}"][0, : toxicity.HIDDEN] = -9
        w[f"bias_{d}"][: toxicity.HIDDEN] = 12
    w["out"][:] = 1
    scorer = toxicity._Scorer(toxicity.ToxicityModel({"zork": 3.0}, {}, w))
    group = ["zork", "a", "a", "a"] * 12
    scores = scorer.score([" ".join(["a"] * k + group + ["a"] * (250 - k)) for k in range(200)])
    odds = np.log(scores / (1 - scores))
    assert odds.min() > 0.7 * odds.max()


def test_windows_read_in_one_pass_equal_the_network():
    rng = np.random.default_rng(2)
    sizes = np.array([0, 5, 64, 65, 0, 300, 1, 0])
    w, x = toxicity.new_weights(), rng.normal(size=(sizes.sum(), toxicity.FEATURES))
    _, first, length = toxicity.text_windows(sizes)
    at, real = toxicity.window_words(first, length)
    want = toxicity.logits(w, toxicity.inputs_to_gates(w, x[at]), real.astype(float))
    for rows in (1024, 3, 1):
        assert np.allclose(toxicity.window_logits(w, x, first, length, rows), want, atol=1e-4)


def test_toxic_and_language_models_on_held_out_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    labels = toxicity.document_labels(spark, root).select(F.col("doc_id").alias("of"), "toxic")
    found = toxicity.document_toxicity(spark, root)
    held = found.join(labels, found.doc_id == labels.of).where("held_out").toPandas()
    hit = ((held.predicted == 1) & (held.toxic == 1)).sum()
    assert hit / (held.toxic == 1).sum() > 0.7 and hit / held.predicted.sum() > 0.8
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").alias("of"), "lang")
    found = language.document_languages(spark, root)
    held = found.join(docs, found.doc_id == docs.of).where("held_out and lang is not null and lang_pred != 'und'").toPandas()
    assert (held.lang == held.lang_pred).mean() > 0.97


def test_ties_of_different_vectors_go_to_the_smaller_ids(spark, monkeypatch):
    """Every vector has the same product with the queries, and leaves and queries are both divided."""
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    monkeypatch.setattr(neighbours, "QUERIES", 4)
    rows = [(k, [1.0, float(k)] if k % 20 else [1.0, 0.0]) for k in range(1, 301)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 20 == 0, k=5, share=1.0)
    near = found.orderBy("query_id", "rank").groupBy("query_id").agg(F.collect_list("vec_id").alias("ids")).collect()
    assert len(near) == 15 and all(r["ids"] == [1, 2, 3, 4, 5] for r in near)


def test_clustered_vectors_are_found_with_few_comparisons():
    """Made-up vectors in forty close groups."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 16)).repeat(100, axis=0) + 0.2 * rng.normal(size=(4000, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    forest = neighbours.fit_forest(points)
    leaves = forest.leaves(points)
    hits = compared = 0
    for q in range(0, 4000, 50):
        seen = np.zeros(len(points), bool)
        for tree, leaf in forest.search(points[q], 8):
            seen |= leaves[:, tree] == leaf
        best = np.argsort(-(points @ points[q]))[:20]
        hits, compared = hits + seen[best].sum(), compared + seen.sum()
    assert hits >= 0.9 * 80 * 20 and compared < 0.3 * 80 * len(points)


def test_texts_without_letters_have_no_language(spark, docs):
    rows = by_id(language.predict_languages(docs, language.fit_languages(docs)))
    assert {rows[k]["lang_pred"] for k in (80, 81, 82, 83)} == {"und"} and rows[84]["lang_pred"] != "und"
    signs = documents(spark, ["½ ² Ⅷ 7", "½ a"])
    assert [by_id(language.predict_languages(signs, language.fit_languages(docs)))[k]["lang_pred"] == "und" for k in (0, 1)] == [True, False]


def test_languages_of_few_texts_with_many_copies_are_learned(spark):
    """Made-up texts: each language has a single one, copied more often than texts are drawn."""
    texts = {f"l{k}": " ".join(chr(97 + k) + c + chr(98 + k) for c in "aeiou") for k in range(8)}
    rows = spark.createDataFrame(list(texts.items()), "lang string, text string").crossJoin(spark.range(50)).select("text", "lang")
    model = language.fit_languages(rows, per_language=5)
    assert sorted(model.languages) == sorted(texts)


def test_empty_tables(spark, scratch_dir):
    none = documents(spark, []).limit(0)
    byte, word, piece = map(encoding.tokenizer_file, ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))
    shards.write_shards(none, byte, f"{scratch_dir}/none")
    results = [exact_dedup.exact_duplicates(none), exact_dedup.drop_exact_duplicates(none), simhash.near_duplicates(none), substrings.remove_repeats(none),
               packing.pack_documents(none, word), token_counts.count_tokens(none, piece), shards.read_shards(spark, f"{scratch_dir}/none"),
               mixing.sample_mixture(none), language.predict_languages(none, language.fit_languages(none)),
               toxicity.drop_toxic(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")),
               neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), lambda i: i % 20 == 0)]
    assert [r.count() for r in results] == [0] * len(results)


def test_rows_without_ids_and_columns_with_clashing_names(spark, docs):
    odd = docs.union(spark.createDataFrame([(None, "no id here", None, None, None, None, None)] * 2, SCHEMA))
    assert simhash.drop_near_duplicates(odd).where("doc_id is null").count() == 2
    assert exact_dedup.drop_exact_duplicates(odd).where("doc_id is null").count() == 1
    assert substrings.remove_repeats(odd, 5).where("doc_id is null").first()["kept"] == b"no id here"
    renamed = docs.withColumnsRenamed({"hash": "topic", "again": "weight"})
    assert mixing.sample_mixture(renamed).columns == renamed.columns


def test_fingerprints_leave_no_memory_of_other_operators(monkeypatch):
    monkeypatch.setattr(simhash, "id_text", lambda docs: SimpleNamespace(mapInArrow=lambda run, schema: run))
    assert batches.worker_value("words", lambda: [1]) == [1]
    found = list(simhash.fingerprints(None)(iter([pa.record_batch({"doc_id": [7], "text": ["one two three"]})])))
    assert found[0].num_rows == 1 and not batches._held
