"""The language of a text, by the nearest of several centroids for each language.

A text is a vector of hashed three-byte runs of letters, weighted by TF-IDF and scaled to length 1.
Each language has a few centroids, since it is written in several styles. The nearest by cosine
decides, and a text farther from it than the centroid's own texts is marked as far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.batches import documents, pieces, text_buffer

BINS = 4096
# Texts counted at once, 16 KB each.
PIECE_ROWS = 1024
CENTROIDS = 4
# Texts that centroids are fitted on, for each language; document frequencies come from all texts.
SAMPLE_PER_LANGUAGE = 600
UNKNOWN = "und"
# A-Z in lower case, other ASCII characters that aren't letters as spaces, and bytes over 127 as they are.
FOLD = np.array([c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint8)


def run_counts(column: pa.Array) -> np.ndarray:
    """How often each hashed three-byte run occurs in each whole text, ``(texts, BINS)``."""
    raw, at = text_buffer(column)
    counts = np.zeros(len(column) * BINS, np.float32)
    owner = np.repeat(np.arange(len(column), dtype=np.int64), np.diff(at))
    for low in range(0, max(0, len(raw) - 2), 1 << 22):
        folded = FOLD[raw[low : low + (1 << 22) + 2]].astype(np.uint32)
        runs = folded[:-2] * 40503 + folded[1:-1] * 9973 + folded[2:] * 257
        runs = (runs ^ runs >> 11) % BINS
        own = owner[low : low + len(runs)]
        inside = own == owner[low + 2 : low + 2 + len(runs)]
        first, last = int(own[0]), int(own[-1]) + 1
        counts[first * BINS : last * BINS] += np.bincount((own[inside] - first) * BINS + runs[inside], minlength=(last - first) * BINS)
    return counts.reshape(len(column), BINS)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 (0 for a text without runs)."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]


def cluster(vectors: np.ndarray, k: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids of length 1 by cosine k-means, and the greatest distance of a member of each."""
    rng = np.random.default_rng(seed)
    centres = vectors[[rng.integers(len(vectors))]]
    while len(centres) < min(k, len(vectors)):  # the text farthest from all centroids so far
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(1))]])
    for _ in range(12):
        own = np.argmax(vectors @ centres.T, 1)
        centres = np.stack([vectors[own == c].sum(0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1), 1e-9)[:, None]
    near = vectors @ centres.T
    own = np.argmax(near, 1)
    return centres, np.array([1 - near[own == c, c].min() if (own == c).any() else 0.0 for c in range(len(centres))])


@dataclass
class LanguageModel:
    idf: np.ndarray
    centres: np.ndarray
    reach: np.ndarray
    languages: list[str]


def fit_languages(texts: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel | None:
    """A model from ``(text, lang)``; rows with a null are skipped. None if no text is left.

    The centroids are fitted on about ``per_language`` different texts of each language at most, and on
    all of them if there are no more.
    """
    texts = texts.where("text is not null and lang is not null").select("text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BINS + 1, np.int64)
        for batch in pieces(batches, rows=PIECE_ROWS):
            found[:BINS] += (run_counts(batch.column("text")) > 0).sum(0)
            found[BINS] += batch.num_rows
        yield pa.record_batch({"bin": pa.array(np.arange(BINS + 1)), "n": pa.array(found)})

    counted = texts.select("text").mapInArrow(frequencies, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    found = np.zeros(BINS + 1)
    for row in counted.collect():
        found[row["bin"]] = row["n"]
    if not found[BINS]:
        return None
    idf = np.log((1 + found[BINS]) / (1 + found[:BINS])) + 0.1
    # Copies share their rank, so each text counts once, however often it occurs.
    ranked = texts.withColumn("hash", F.xxhash64("text")).withColumn("rank", F.pmod("hash", F.lit(1 << 30)))
    sizes = ranked.select(F.col("lang").alias("of_lang"), "hash", "rank").distinct().groupBy("of_lang").agg(F.count(F.lit(1)).alias("count"), F.min("rank").alias("least"))
    # The text of least rank is always drawn, so that no language is left out.
    drawn = (F.col("rank") * F.col("count") < F.lit(per_language * (1 << 30))) | (F.col("rank") == F.col("least"))
    sample = ranked.join(F.broadcast(sizes), F.col("lang") == F.col("of_lang")).where(drawn).select("text", "lang").distinct()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, rows=PIECE_ROWS):
            rows = weighted(run_counts(batch.column("text")), idf).astype(np.float32)
            yield pa.record_batch({"lang": batch.column("lang"), "vector": pa.array([r.tobytes() for r in rows], pa.binary())})

    def centres(group: pa.Table) -> pa.Table:
        points = np.stack([np.frombuffer(v.as_buffer(), np.float32) for v in group.column("vector")])
        found, reach = cluster(points, centroids)
        return pa.table({"lang": pa.array([group.column("lang")[0].as_py()] * len(found)), "reach": pa.array(reach.astype(float)),
                         "centre": pa.array([c.astype(np.float32).tobytes() for c in found], pa.binary())})

    rows = sample.mapInArrow(vectors, "lang string, vector binary").groupBy("lang").applyInArrow(centres, "lang string, reach double, centre binary")
    rows = sorted(rows.collect(), key=lambda r: (r["lang"], bytes(r["centre"])))
    return LanguageModel(idf, np.stack([np.frombuffer(r["centre"], np.float32) for r in rows]), np.array([r["reach"] for r in rows]), [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel | None, slack: float = 0.05) -> DataFrame:
    """``(doc_id, lang_pred, score, far)`` for every row, from its whole text only.

    ``score`` is the cosine to the nearest centroid. ``far`` marks texts more than ``slack`` beyond
    every text that the centroid was fitted on. A null text, one without a letter, and any text
    without a model is ``und`` with score 0 and far.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in pieces(batches, rows=PIECE_ROWS):
            known = np.array([any(map(str.isalpha, t)) for t in batch.column("text").to_pylist()]) & (model is not None)
            names, score, far = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows), np.ones(batch.num_rows, bool)
            if known.any():
                near = weighted(run_counts(batch.column("text")), model.idf) @ model.centres.T
                best = np.argmax(near, 1)
                cosine = np.clip(near[np.arange(len(near)), best], 0, 1)
                names = np.where(known, np.array(model.languages, object)[best], UNKNOWN)
                score, far = np.where(known, cosine, 0), ~known | (1 - cosine > model.reach[best] + slack)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(score, pa.float64()), "far": pa.array(far)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, far boolean")


def fold(doc_id: Column | str, folds: int, number: int) -> Column:
    """Whether a document is in fold ``number`` of ``folds``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == number, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    docs = documents(spark, root)
    found = predict_languages(docs, fit_languages(docs.where(~fold("doc_id", 3, 1))))
    return found.select("doc_id", fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "far")
