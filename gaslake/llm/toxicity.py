"""Toxicity scores from character n-gram embeddings.

A text is a bag of its words' byte n-grams.  Every n-gram has an embedding
(hashed into a table), the embeddings are averaged over the text, and a
linear softmax turns the average into a probability.  Embeddings and softmax
are trained together.  A misspelt insult shares most n-grams with the
spelling that was learned, so it scores like it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaslake.llm.text_bytes import ALNUM, blocks, ngram_buckets

SIZES = (4, 6, 8)
BUCKETS = 1 << 18
DIMENSIONS = 4
# N-grams found in fewer training texts are left out: they would only name single texts.
LEAST_TEXTS = 3
# Toxic words are a few in a hundred, so averages are small; the softmax sees them scaled up.
GAIN = 100.0


@dataclass
class ToxicityModel:
    """Per n-gram bucket, what it adds to the log-odds of "toxic"; and the log-odds of an empty text.

    The softmax is linear in the averaged embedding, so each bucket's
    embedding is folded with the softmax weights into one number.
    """

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; null counts as empty."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for block in blocks(texts):
            data = ALNUM[block.data]
            run = np.zeros(len(data) + 1)
            seen = np.zeros(len(data) + 1)
            for size in SIZES:
                bucket, at = ngram_buckets(data, size, BUCKETS)
                run[at] += self.weights[bucket]
                seen[at] += 1
            np.add.at(total, block.rows, np.add.reduceat(run, block.starts))
            np.add.at(count, block.rows, np.add.reduceat(seen, block.starts))
        logit = GAIN * total / np.maximum(count, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' n-grams as a sparse matrix: row starts, columns, their shares, and each column's bucket."""
    bags, texts_with = [], np.zeros(BUCKETS, np.int32)
    for text in texts:
        data = ALNUM[np.frombuffer(b" " + text.encode() + b" ", np.uint8)]
        found, n = np.unique(np.concatenate([ngram_buckets(data, s, BUCKETS)[0] for s in SIZES]), return_counts=True)
        bags.append((found.astype(np.int32), (n / max(n.sum(), 1)).astype(np.float32)))
        texts_with[found] += 1
    kept = np.flatnonzero(texts_with >= LEAST_TEXTS)
    column = np.full(BUCKETS, -1, np.int32)
    column[kept] = np.arange(len(kept))
    for i, (found, share) in enumerate(bags):
        use = column[found] >= 0
        bags[i] = column[found[use]], share[use]
    starts = np.concatenate(([0], np.cumsum([len(found) for found, _ in bags])))
    return starts, np.concatenate([b for b, _ in bags]), np.concatenate([s for _, s in bags]), kept


def train(texts: list[str], labels: list[int], epochs: int = 12, batch: int = 128, rate: float = 0.3,
          seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax by stochastic gradient steps, scaled per weight by past gradients."""
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 4.0 if 1 in labels else -4.0)
    rng = np.random.default_rng(seed)
    starts, columns, shares, kept = _bags(texts)
    want = np.eye(2, dtype=np.float32)[np.array(labels)]
    vectors = rng.normal(0, 0.05, (len(kept), DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    past, past_softmax, past_bias = np.full((len(kept), 1), 1e-6), np.full((DIMENSIONS, 2), 1e-6), np.full(2, 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for rows in np.array_split(order, -(-len(order) // batch)):
            length = starts[rows + 1] - starts[rows]
            ends = np.cumsum(length)
            entry = np.arange(ends[-1]) + np.repeat(starts[rows] - ends + length, length)
            column, share = columns[entry], shares[entry] * GAIN
            place = np.repeat(np.arange(len(rows)), length)
            mean = np.stack([np.bincount(place, vectors[column, d] * share, len(rows)) for d in range(DIMENSIONS)], 1)
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True) - want[rows]) / len(rows)
            back = error @ softmax.T
            step = np.stack([np.bincount(column, back[place, d] * share, len(kept)) for d in range(DIMENSIONS)], 1)
            past += (step ** 2).mean(1, keepdims=True)
            vectors -= (rate * step / np.sqrt(past)).astype(np.float32)
            step = mean.T @ error
            past_softmax += step ** 2
            softmax -= (rate * step / np.sqrt(past_softmax)).astype(np.float32)
            past_bias += error.sum(0) ** 2
            bias -= (rate * error.sum(0) / np.sqrt(past_bias)).astype(np.float32)
    # An n-gram that was not learned says nothing, so it adds nothing.
    weights = np.zeros(BUCKETS, np.float32)
    weights[kept] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to (doc_id, text).

    Every text is scored whole.  Null and empty texts get the score of a text
    without evidence.  Repeated rows are scored alike; other columns are
    ignored.  The result is (doc_id, score, predicted), a row per input row.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(held.value.score(batch.column(1)), pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
