"""Score texts for toxicity with a small bidirectional recurrent network, trained here in NumPy.

Each word enters the network as how strongly the word itself, and the character runs in it, point to
toxic texts. Gated recurrent units read every window of 64 words in both directions, attention pools
them, and the most toxic window gives the text's score. Windows overlap and cover the whole text.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.batches import documents, id_text, pieces, worker_value
from citeflow.llm.language import fold

# Words that stand together in WINDOW - STRIDE + 1 words or less are always read together.
WINDOW, STRIDE = 64, 16
FEATURES, HIDDEN = 4, 4
# Labelled texts that the network learns from: so many of each class at most, none over MAX_CHARS.
TOXIC_SAMPLE, CLEAN_SAMPLE, MAX_CHARS = 1500, 4500, 20_000
THRESHOLD = 0.3
# Words whose features a Python worker remembers, about 200 bytes each; twice as many while it forgets the rest.
MAX_WORDS = 250_000


def char_runs(word: str) -> list[str]:
    """The runs of five characters of a word, its ends marked."""
    marked = f"^{word}$"
    return [marked[k : k + 5] for k in range(max(1, len(marked) - 4))]


def evidence(texts: list[list[str]], toxic: np.ndarray, runs: bool) -> dict[str, float]:
    """The log odds that a word (or character run) seen in three texts or more speaks for a toxic one."""
    seen = (Counter(), Counter())
    for words, label in zip(texts, toxic):
        found = set(words)
        seen[int(label)].update(set().union(*map(char_runs, found)) if runs else found)
    size = [1 + int((toxic == c).sum()) for c in (0, 1)]
    return {w: float(np.log((seen[1][w] + 1) / size[1]) - np.log((seen[0][w] + 1) / size[0])) for w in seen[0].keys() | seen[1].keys() if seen[0][w] + seen[1][w] >= 3}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ToxicityModel:
    words: dict[str, float]
    runs: dict[str, float]
    weights: dict[str, np.ndarray]
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def features(self, word: str) -> tuple[float, float, float, float]:
        """A word's own evidence, and the greatest, least and mean evidence of its character runs."""
        found = [self.runs.get(r, 0.0) for r in char_runs(word)]
        return self.words.get(word, 0.0) / 3, max(found) / 3, min(found) / 3, sum(found) / len(found) / 3


def new_weights(seed: int = 11) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"pool": (2 * HIDDEN, HIDDEN), "ask": (HIDDEN,), "out": (2 * HIDDEN,)}
    for d in ("f", "b"):
        shapes |= {f"in_{d}": (FEATURES, 3 * HIDDEN), f"rec_{d}": (HIDDEN, 3 * HIDDEN)}
    weights = {k: rng.normal(0, 0.4, s) for k, s in shapes.items()}
    return weights | {"bias_f": np.zeros(3 * HIDDEN), "bias_b": np.zeros(3 * HIDDEN), "shift": np.zeros(1)}


def _read(w: dict, gates: np.ndarray, real: np.ndarray, way: str, kept: list | None = None) -> np.ndarray:
    """States ``(time, rows, HIDDEN)`` of one direction, from the inputs' part of the gates; padding keeps the state."""
    steps = range(len(gates)) if way == "f" else range(len(gates) - 1, -1, -1)
    h, out = np.zeros((gates.shape[1], HIDDEN), gates.dtype), np.empty((*gates.shape[:2], HIDDEN), gates.dtype)
    for t in steps:
        back = h @ w[f"rec_{way}"]
        zr = sigmoid(gates[t, :, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        n = np.tanh(gates[t, :, 2 * HIDDEN :] + r * back[:, 2 * HIDDEN :])
        m = (1 - z) * real[t][:, None]
        if kept is not None:
            kept.append((t, h, z, r, n, back[:, 2 * HIDDEN :]))
        h = h + m * (n - h)
        out[t] = h
    return out


def logits(w: dict, gates: np.ndarray, real: np.ndarray, kept: dict | None = None) -> np.ndarray:
    """The network's output for windows of ``gates`` ``(time, rows, 6 * HIDDEN)``; ``real`` is 0 at padding."""
    notes = ([], []) if kept is not None else (None, None)
    states = np.concatenate([_read(w, gates[..., : 3 * HIDDEN], real, "f", notes[0]), _read(w, gates[..., 3 * HIDDEN :], real, "b", notes[1])], 2)
    key = np.tanh(states @ w["pool"])
    share = np.exp(key @ w["ask"]) * real
    share = share / np.maximum(share.sum(0), 1e-9)
    pooled = np.einsum("tb,tbh->bh", share, states)
    if kept is not None:
        kept |= {"f": notes[0], "b": notes[1], "states": states, "key": key, "share": share, "pooled": pooled}
    return pooled @ w["out"] + w["shift"][0]


def inputs_to_gates(w: dict, x: np.ndarray) -> np.ndarray:
    return np.concatenate([x @ w["in_f"] + w["bias_f"], x @ w["in_b"] + w["bias_b"]], -1)


def gradients(w: dict, x: np.ndarray, real: np.ndarray, toxic: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy of windows ``x`` ``(time, rows, FEATURES)`` and its gradient for every weight."""
    kept: dict = {}
    p = sigmoid(logits(w, inputs_to_gates(w, x), real, kept))
    loss = -np.mean(np.log(np.where(toxic == 1, p, 1 - p) + 1e-9))
    g = {k: np.zeros_like(v) for k, v in w.items()}
    out = (p - toxic) / len(p)
    g["out"], g["shift"] = kept["pooled"].T @ out, np.array([out.sum()])
    pooled = out[:, None] * w["out"]
    states, key, share = kept["states"], kept["key"], kept["share"]
    by_share = np.einsum("bh,tbh->tb", pooled, states)
    ask = share * (by_share - (share * by_share).sum(0))
    g["ask"] = np.einsum("tb,tbh->h", ask, key)
    inner = ask[..., None] * w["ask"] * (1 - key**2)
    g["pool"] = np.einsum("tbi,tbj->ij", states, inner)
    by_state = share[..., None] * pooled + inner @ w["pool"].T
    for way, own in (("f", by_state[..., :HIDDEN]), ("b", by_state[..., HIDDEN:])):
        later = np.zeros((x.shape[1], HIDDEN))
        for t, h, z, r, n, back in reversed(kept[way]):
            dh = later + own[t]
            m = real[t][:, None]
            dn = dh * (1 - z) * m * (1 - n**2)
            dz = -dh * (n - h) * m * z * (1 - z)
            dr = dn * back * r * (1 - r)
            gate, rec = np.concatenate([dz, dr, dn], 1), np.concatenate([dz, dr, dn * r], 1)
            g[f"in_{way}"] += x[t].T @ gate
            g[f"bias_{way}"] += gate.sum(0)
            g[f"rec_{way}"] += h.T @ rec
            later = dh * (1 - (1 - z) * m) + rec @ w[f"rec_{way}"].T
    return float(loss), g


def text_windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over consecutive texts of so many words: the text of each, its first word's number and its length.

    Windows start every ``STRIDE`` words, and the last one ends with the text.
    """
    count = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(len(sizes)), count)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    first = np.minimum(turn * STRIDE, np.maximum(0, sizes[owner] - WINDOW))
    return owner, first + (np.cumsum(sizes) - sizes)[owner], np.minimum(sizes[owner], WINDOW)


def window_words(first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers ``(WINDOW, rows)`` of windows and which of them are real; padding has number 0."""
    turn = np.arange(WINDOW)[:, None]
    real = turn < length
    return np.where(real, first + turn, 0), real


def window_logits(w: dict, x: np.ndarray, first: np.ndarray, length: np.ndarray, rows: int = 1024) -> np.ndarray:
    """``logits`` of windows over the words' features ``x``, both directions read in one pass.

    Windows must be in the order of their words.
    """
    w = {k: v.astype(np.float32) for k, v in w.items()}
    # Rows are the update, reset and new-state gates, each for both directions.
    back = np.zeros((3, 2, HIDDEN, 2, HIDDEN), np.float32)
    for d, way in enumerate("fb"):
        back[:, d, :, d] = w[f"rec_{way}"].T.reshape(3, HIDDEN, HIDDEN)
    back, both = back.reshape(6 * HIDDEN, 2 * HIDDEN), 2 * HIDDEN
    found = np.empty(len(first), np.float32)
    for k in range(0, len(first), rows):
        start, size = first[k : k + rows], length[k : k + rows]
        n, low = len(start), min(start[0], len(x) - 1)
        gates = inputs_to_gates(w, x[low : max(low + 1, start[-1] + size[-1])].astype(np.float32))
        at, real = window_words(start - low, size)
        real = real.astype(np.float32)
        states, h = np.empty((2, HIDDEN, WINDOW, n), np.float32), np.zeros((both, n), np.float32)
        g, m = np.empty((3, 2, HIDDEN, n), np.float32), np.empty((2, 1, n), np.float32)
        flat = g.reshape(3 * both, n)
        for t in range(WINDOW):
            u = WINDOW - 1 - t
            g[:, 0] = gates[at[t], : 3 * HIDDEN].T.reshape(3, HIDDEN, n)
            g[:, 1] = gates[at[u], 3 * HIDDEN :].T.reshape(3, HIDDEN, n)
            m[0], m[1] = real[t], real[u]
            old = back @ h
            zr = flat[: 2 * both]
            zr += old[: 2 * both]
            zr *= 0.5
            np.tanh(zr, out=zr)
            zr *= 0.5
            zr += 0.5
            new = np.tanh(flat[2 * both :] + zr[both:] * old[2 * both :])
            new -= h
            new *= 1 - zr[:both]
            new.reshape(2, HIDDEN, n)[:] *= m
            h += new
            states[0, :, t], states[1, :, u] = h[:HIDDEN], h[HIDDEN:]
        states = states.reshape(both, WINDOW * n)
        share = np.exp(w["ask"] @ np.tanh(w["pool"].T @ states)).reshape(WINDOW, n) * real
        found[k : k + n] = (share * (w["out"] @ states).reshape(WINDOW, n)).sum(0) / np.maximum(share.sum(0), 1e-9) + w["shift"][0]
    return found


def fit_toxicity(texts: list[str], toxic: np.ndarray, steps: int = 250, seed: int = 3) -> ToxicityModel | None:
    """Learn from labelled texts, half of them for the words' evidence and half for the network.

    Only a text's label is known, not where it is toxic, so every few steps each text is represented
    by its window of highest score so far. None if a class is missing.
    """
    order = np.random.default_rng(seed).permutation(len(texts))
    split = [t.lower().split() for t in texts]
    a, b = order[::2], order[1::2]
    if len(set(toxic[a].tolist())) < 2 or len(set(toxic[b].tolist())) < 2:
        return None
    model = ToxicityModel(evidence([split[k] for k in a], toxic[a], False), evidence([split[k] for k in a], toxic[a], True), new_weights())
    known = {w: model.features(w) for w in set().union(*(split[k] for k in b))}
    sizes = np.array([len(split[k]) for k in b])
    x = np.array([known[w] for k in b for w in split[k]] or [(0.0,) * FEATURES])
    owner, first, length = text_windows(sizes)
    label, w = toxic[b].astype(float), model.weights
    signs = np.append(0, np.cumsum((x[:, 0] + x[:, 1]).clip(0)))
    score = signs[first + length] - signs[first]
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(steps):
        if step % 50 == 0:
            if step:
                score = window_logits(w, x, first, length)
            ranked = np.lexsort((score, owner))
            best = ranked[np.append(np.diff(owner[ranked]) > 0, True)]
        rows = best if len(best) <= 256 else np.random.default_rng(step).choice(best, 256, replace=False)
        at, real = window_words(first[rows], length[rows])
        _, g = gradients(w, x[at] * real[..., None], real, label[owner[rows]])
        for k in w:
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g[k], 0.99 * square[k] + 0.01 * g[k] ** 2
            w[k] = w[k] - 0.02 * (mean[k] / (1 - 0.9 ** (step + 1))) / (np.sqrt(square[k] / (1 - 0.99 ** (step + 1))) + 1e-8)
    model.weights = {k: v.astype(np.float32) for k, v in w.items()}
    return model


class _Features(dict):
    """Word to its row of features; those of an unknown word are worked out once and wait in ``new``."""

    def __init__(self, model: ToxicityModel, before: dict[str, int], table: np.ndarray):
        self.model, self.before, self.table, self.new = model, before, table, []

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        old = self.before.get(word)
        self.new.append(self.model.features(word) if old is None else self.table[old])
        return row


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known, self.table = _Features(model, {}, np.zeros((0, FEATURES), np.float32)), np.zeros((0, FEATURES), np.float32)

    def _forget(self) -> None:
        """Begin a new memory. The full one is still looked into until the next is full, so words in use stay."""
        self.known.before, self.known.table = {}, self.table[:0]
        self.known, self.table = _Features(self.model, self.known, self.table), self.table[:0]

    def score(self, texts: list[str]) -> np.ndarray:
        """The highest window score of each text."""
        if len(self.known) > MAX_WORDS:
            self._forget()
        codes = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in (t.lower().split() for t in texts)]
        if self.known.new:
            self.table = np.concatenate([self.table, np.array(self.known.new, np.float32)])
            self.known.new.clear()
        sizes = np.array([len(c) for c in codes])
        owner, first, length = text_windows(sizes)
        best = np.full(len(texts), -np.inf)
        words = self.table[np.concatenate(codes)] if sizes.any() else np.zeros((1, FEATURES), np.float32)
        np.maximum.at(best, owner, window_logits(self.model.weights, words, first, length))
        return sigmoid(best)


def _scores(model: ToxicityModel | None, texts: pa.Array) -> np.ndarray:
    """Scores by this worker's scorer, which later tasks with the same model reuse."""
    if model is None:
        return np.zeros(len(texts))
    scorer = worker_value(("toxicity", model.key), lambda: _Scorer(model))
    parts = pieces(iter([pa.record_batch({"text": texts})]), limit=1 << 20)
    return np.concatenate([np.zeros(0), *(scorer.score(part.column("text").to_pylist()) for part in parts)])


def score_texts(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``(doc_id, score)`` for every row, from its whole text only.

    A null or empty text gets the network's output without words; every text gets 0 without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(_scores(shared.value, batch.column("text")))})

    return id_text(docs).mapInArrow(run, "doc_id long, score double")


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from a bounded sample of the rows of ``labels`` (``doc_id, toxic``) with a text in ``docs``.

    The sample is drawn from the labels, so no texts are moved but those that are drawn.
    """
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(F.col("toxic") == 1, TOXIC_SAMPLE / max(1, sizes.get(1, 0))).otherwise(CLEAN_SAMPLE / max(1, sizes.get(0, 0)))
    drawn = labels.where("toxic in (0, 1)").where(draw < rate).select(F.col("doc_id").alias("of"), "toxic").limit(2 * (TOXIC_SAMPLE + CLEAN_SAMPLE))
    rows = docs.select("doc_id", "text").where(F.length("text") <= MAX_CHARS).join(F.broadcast(drawn), F.col("doc_id") == F.col("of"))
    found = rows.select("doc_id", "text", "toxic").limit(2 * (TOXIC_SAMPLE + CLEAN_SAMPLE)).toPandas().sort_values(["doc_id", "text"])
    return fit_toxicity(found["text"].tolist(), found["toxic"].to_numpy(np.int64))


def document_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more, columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels))

    @F.arrow_udf("boolean")
    def clean(text: pa.Array) -> pa.Array:
        return pa.array(_scores(shared.value, text) < threshold)

    return docs.where(clean(F.coalesce(docs["text"], F.lit(""))))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; the labels of a quarter of them are held out from learning."""
    docs, labels = documents(spark, root), document_labels(spark, root)
    found = score_texts(docs, learn_toxicity(docs, labels.where(~fold("doc_id", 4, 2))))
    return found.select("doc_id", fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
