"""Quality scores from document statistics and gradient-boosted trees.

A text is described by a dozen shares: how much of it is capitals, digits,
punctuation, line ends, repeated words and so on.  Trees of fixed depth are
boosted on histograms of these statistics and kept as flat arrays, so a batch
of texts walks down all trees with a few array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaslake.llm.text_bytes import ALNUM, blocks, word_codes, words

# Byte classes counted per text; a byte may fall in several.
CLASSES = [
    ("upper", bytes(range(65, 91))),
    ("lower", bytes(range(97, 123))),
    ("digit", b"0123456789"),
    ("newline", b"\n"),
    ("sentence_end", b".?"),
    ("exclamation", b"!"),
    ("bar", b"|"),
    ("symbol", b"#$%&*+<=>@\\^_`{}~"),
    ("non_ascii", bytes(range(128, 256))),
]
FEATURES = [name for name, _ in CLASSES] + ["word_length", "repeats_last_word", "distinct_words", "log_words"]
BINS = 32


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; null and empty texts are all zeros.

    The distinct words of a text longer than a block are counted block by block.
    """
    sums = np.zeros((len(texts), len(CLASSES) + 5))
    for block in blocks(texts):
        piece = np.repeat(np.arange(len(block.rows)), np.diff(np.append(block.starts, len(block.data))))
        counts = np.bincount(piece * 256 + block.data, minlength=256 * len(block.rows)).reshape(-1, 256)
        letters = ALNUM[block.data]
        starts, ends = words(letters)
        codes = word_codes(letters, starts, ends).astype(np.uint64)
        owner = piece[starts]
        same = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
        distinct = np.unique((owner.astype(np.uint64) << np.uint64(32)) | codes) >> np.uint64(32)
        n = len(block.rows)
        seen = [counts[:, list(members)].sum(1) for _, members in CLASSES]
        seen += [
            counts.sum(1) - 1,
            np.bincount(owner, minlength=n),
            np.bincount(owner, ends - starts, n),
            np.bincount(owner[1:][same], minlength=n),
            np.bincount(distinct.astype(np.int64), minlength=n),
        ]
        np.add.at(sums, block.rows, np.stack(seen, 1))
    size, count, length, repeats, distinct = sums[:, len(CLASSES):].T
    per_byte = sums[:, :len(CLASSES)] / np.maximum(size, 1)[:, None]
    per_word = np.stack([length, repeats, distinct], 1) / np.maximum(count, 1)[:, None]
    return np.column_stack([per_byte, per_word, np.log1p(count)])


def described(sample: DataFrame) -> DataFrame:
    """(statistics, label) for every row of (text, label), in the same order.

    The texts are read where they lie, so a sample costs the driver a few numbers per text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(statistics(batch.column(0))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], ["statistics", "label"])

    return sample.select("text", F.col("label").cast("double")).mapInArrow(
        run, "statistics array<double>, label double")


@dataclass
class Trees:
    """Complete binary trees of one depth, as arrays.

    Node k of a tree has the children 2k+1 (value up to the threshold) and
    2k+2; a row's path ends in one of the tree's leaves.
    """

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
          penalty: float = 2.0) -> Trees:
    """Boost trees on the log loss; every split is chosen from histograms of BINS quantile bins."""
    inner, n_features = 2 ** depth - 1, rows.shape[1]
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    if not len(labels) or labels.min() == labels.max():
        return model
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(n_features)], 1)
    cell = binned + BINS * np.arange(n_features)
    total = np.full(len(labels), base)
    grown = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            place = ((node - first)[:, None] * (BINS * n_features) + cell).ravel()
            size = width * BINS * n_features
            g, h = (np.bincount(place, np.repeat(x, n_features), size).reshape(width, n_features, BINS).cumsum(2)
                    for x in (slope, curve))
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + penalty) + (whole_g - g) ** 2 / (whole_h - h + penalty)
                    - whole_g ** 2 / (whole_h + penalty))[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            split = gain[np.arange(width), best] > 1e-6
            f, b = best // (BINS - 1), best % (BINS - 1)
            feature[first:first + width] = np.where(split, f, 0)
            threshold[first:first + width] = np.where(split, edges[b, f], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, curve))
        leaf = rate * g / (h + penalty)
        total += leaf[node - inner]
        grown.append((feature, threshold, leaf))
    return Trees(*(np.stack(x) for x in zip(*grown)), base)


def score_quality(docs: DataFrame, model: Trees, threshold: float = 0.7) -> DataFrame:
    """Score (doc_id, text): ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on).

    Every text is scored whole.  Null and empty texts get the score of a text
    whose statistics are all zero.  Repeated rows are scored alike; other
    columns are ignored.  The result has a row per input row.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = held.value.score(statistics(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
