"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the bag of its words' character n-grams, hashed to ``2**BUCKET_BITS`` vectors.  The
vectors are averaged and a softmax separates the two labels; vectors and softmax
are trained together.  A misspelt word shares most n-grams with the word it hides,
so it scores alike without having been seen.

Training runs on the driver over a bounded, documented sample of labelled texts
(``PER_LABEL``).  A trained model folds into one number per bucket, so scoring a text
is a table lookup per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.bytegrams import character_grams, chunks, joined, mix, prepare_workers, schema_with, sums_per_text

BUCKET_BITS = 17
GRAMS = (3, 4, 5, 6)
PER_LABEL = {1: 1500, 0: 4500}
CERTAINTY = 6.0  # standard errors by which a bucket's use must differ between the labels
_SHARPNESS = 200.0  # scale of the averaged vector before the softmax


def _buckets(data: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    at, packed = character_grams(data, n)
    return at, (mix(packed + np.uint64(n)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


class Model:
    """One weight per n-gram bucket and a bias: the trained layers multiplied out."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text; texts without n-grams get the bias alone."""
        out = []
        for a, b in chunks(texts, 1 << 19):
            data, offsets = joined(texts.slice(a, b - a), lower=True)
            total, count = np.zeros(b - a), np.zeros(b - a)
            for n in GRAMS:
                at, bucket = _buckets(data, n)
                total += sums_per_text(at, self.weights[bucket], offsets)
                count += np.diff(np.searchsorted(at, offsets))
            out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50))))
        return np.concatenate(out) if out else np.zeros(0)


def _telling(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Buckets whose share of texts differs between the labels by more than chance explains.

    The others would only add noise to short texts; they keep a zero vector.
    """
    sizes, rates = np.bincount(labels, minlength=2), np.zeros((2, 1 << BUCKET_BITS))
    for text, label in zip(texts, labels):
        rates[label, _counted(text)[0]] += 1 / sizes[label]
    both = sizes @ rates / len(texts)
    error = np.sqrt(np.clip(both * (1 - both), 0, None) * (1 / sizes).sum())
    return np.abs(rates[1] - rates[0]) > CERTAINTY * np.maximum(error, 1e-9)


def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and how often each is hit."""
    data, _ = joined(pa.array([text]), lower=True)
    return np.unique(np.concatenate([_buckets(data, n)[1] for n in GRAMS]), return_counts=True)


def train(texts: list[str], labels: np.ndarray, size: int = 8, epochs: int = 6, rate: float = 0.1, seed: int = 3) -> Model:
    """Fit vectors and softmax together by stochastic gradient steps with per-weight rates."""
    rng = np.random.default_rng(seed)
    telling, rows = _telling(texts, labels), []
    for text in texts:
        found, times = _counted(text)
        keep = telling[found]
        rows.append((found[keep], (times[keep] / max(1, times.sum()) * _SHARPNESS).astype(np.float32)))
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, size)).astype(np.float32) * telling[:, None]
    softmax = rng.normal(0, 0.1, (size, 2))
    bias = np.log(np.array([max(1, (labels == k).sum()) for k in (0, 1)], dtype=float) / max(1, len(labels)))
    seen_v, seen_s = np.full(vectors.shape, 1e-6, dtype=np.float32), np.full(softmax.shape, 1e-6)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 32)):
            picked = [rows[i] for i in batch if len(rows[i][0])]
            if not picked:
                continue
            index, share = np.concatenate([r[0] for r in picked]), np.concatenate([r[1] for r in picked])
            sizes = [len(r[0]) for r in picked]
            owner = np.repeat(np.arange(len(picked)), sizes)
            mean = np.add.reduceat(vectors[index] * share[:, None], np.cumsum([0, *sizes[:-1]]), axis=0)
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(picked)), labels[[i for i in batch if len(rows[i][0])]]] -= 1
            back = (error @ softmax.T)[owner] * share[:, None]
            used, place = np.unique(index, return_inverse=True)
            slope = np.stack([np.bincount(place, back[:, k], len(used)) for k in range(size)], axis=1).astype(np.float32) / len(picked)
            slope_s = mean.T @ error / len(picked)
            seen_v[used] += slope**2
            vectors[used] -= rate * slope / np.sqrt(seen_v[used])
            seen_s += slope_s**2
            softmax -= rate * slope_s / np.sqrt(seen_s)
            bias -= rate * 0.1 * error.mean(axis=0)
    return Model(vectors @ (softmax[:, 1] - softmax[:, 0]) * _SHARPNESS, bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, per_label: dict[int, int] | None = None) -> Model:
    """Train on the texts of about the stated number of ``labels`` rows (``doc_id``, ``toxic`` 0 or 1) per label.

    Labels of documents without a text in ``docs`` don't count.  Where all others are clean, or none is left, no
    text is toxic; where all are toxic, every text is.
    The sample is drawn by a hash of doc_id, so reruns agree; its size bounds the join and what reaches the driver.
    """
    per_label = per_label or PER_LABEL
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.join(docs.where("text IS NOT NULL").select("doc_id"), "doc_id", "left_semi")
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, rows in per_label.items():
        share = F.when(F.col("toxic") == label, min(1.0, rows / max(1, counts.get(label, 0)))).otherwise(share)
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20) < share)
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id").toPandas().sort_values(["doc_id", "text"])
    if rows["toxic"].nunique() < 2:  # nothing to tell apart: the label there is decides
        return Model(np.zeros(1 << BUCKET_BITS), 50.0 if counts.get(1) and not counts.get(0) else -50.0)
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of ``docs`` with ``score`` (probability of being toxic) and ``predicted`` (1 from 0.5 on).

    Only ``text`` is read; a null text scores like an empty one.  Columns of the input named
    like a result are replaced, all others stay.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch.column(place)))], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema_with(docs, "score double")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
