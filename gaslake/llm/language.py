"""Language of a text from a conditional random field over its words.

Every word gets a score per language from its affixes, inner character
n-grams and, for words of the learned lexicon, the word itself.  Learned
transition scores join neighbouring words into a chain, and the
forward-backward algorithm gives each word's chance of each language.  So a
text that switches languages is labelled word by word; a text's language is
the one with most words, by those chances.  A text over a megabyte is labelled
in pieces of that size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaslake.llm.text_bytes import BLOCK_BYTES, LETTERS, SPACE, blocks, mixed, ngram_buckets, word_codes, words

NGRAMS = (3, 4)
BUCKETS = 1 << 15
LEXICON_BUCKETS = 1 << 17
# Words in a chain; longer texts are a row of chains, which pass their state on.
CHAIN = 32
# Chains are labelled again until what their neighbours pass on changes by no more than this.
SETTLED = 1e-5
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    ngrams: np.ndarray  # (sizes, buckets, languages)
    lexicon: np.ndarray  # (buckets, languages), zero for words outside the lexicon
    first: np.ndarray  # (languages,)
    moves: np.ndarray  # (languages, languages), from row to column

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Every word's score per language, before its neighbours are heard."""
        run = np.zeros((len(data), len(self.languages)), np.float32)
        for table, size in zip(self.ngrams, NGRAMS):
            bucket, at = ngram_buckets(data, size, BUCKETS)
            # An n-gram that begins with the space before a word belongs to that word.
            run[at + 1] += table[bucket]
        return np.add.reduceat(run, starts, axis=0) + self.lexicon[
            mixed(word_codes(data, starts, ends), LEXICON_BUCKETS)]

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Share of each text's words in each language; zeros for texts without words."""
        total = np.zeros((len(texts), len(self.languages)))
        # Scores take memory per byte and language, so many languages get smaller blocks.
        for block in blocks(texts, 8 * BLOCK_BYTES // max(8, len(self.languages))):
            data = np.concatenate((np.array([SPACE], np.uint8), LETTERS[block.data]))
            starts, ends = words(data)
            if not len(starts):
                continue
            owner = np.searchsorted(block.starts + 1, starts, "right") - 1
            chance = self.label(self.word_scores(data, starts, ends), owner)
            for k in range(len(self.languages)):
                np.add.at(total[:, k], block.rows, np.bincount(owner, chance[:, k], len(block.rows)))
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)

    def label(self, scores: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Each word's chance of each language, where the words of one owner form one sequence.

        The sequences are cut into chains of CHAIN words, which are labelled
        side by side.  Each then tells its neighbours what it ends and begins
        with, and those that hear something new are labelled again.
        """
        begins = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        place = np.arange(len(owner)) - np.repeat(begins, np.diff(np.append(begins, len(owner))))
        chain = np.cumsum(place % CHAIN == 0) - 1
        grid = np.zeros((chain[-1] + 1, CHAIN, scores.shape[1]), np.float32)
        inside = np.zeros(grid.shape[:2], bool)
        grid[chain, place % CHAIN] = scores
        inside[chain, place % CHAIN] = True
        # Whether a chain goes on from the one before; there is one more at the end, which does not.
        follows = np.append(place[place % CHAIN == 0] > 0, False)
        chance, move = np.empty_like(grid), np.exp(self.moves)
        before = np.tile(_shares(np.exp(self.first)).astype(np.float32), (len(grid), 1))
        after = np.ones_like(before)
        todo = np.arange(len(grid))
        while len(todo):
            ahead, behind, seen = messages(grid[todo], inside[todo], before[todo], move, after[todo])
            chance[todo] = _shares(ahead * behind).transpose(1, 0, 2)
            news = []
            for heard, told, at, says in (
                (before, follows[todo + 1], todo + 1, ahead[-1] @ move),
                (after, follows[todo], todo - 1, (behind[0] * seen[:, 0]) @ move.T),
            ):
                at, says = at[told], _shares(says[told])
                news.append(at[np.abs(heard[at] - says).max(1, initial=0) > SETTLED])
                heard[at] = says
            todo = np.unique(np.concatenate(news))
        return chance[chain, place % CHAIN]


def _shares(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(-1, keepdims=True)


def messages(
    scores: np.ndarray, inside: np.ndarray, before: np.ndarray, move: np.ndarray, after: np.ndarray | float = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the words up to each place, and those behind it, say about its label, and what each word says alone.

    ``before`` and ``after`` weigh the labels of the first and last place by
    what lies outside the chain.  The first two results have places first.
    """
    chains, length, labels = scores.shape
    seen = np.exp(scores - scores.max(2, keepdims=True))
    ahead = np.empty((length, chains, labels), np.float32)
    behind = np.ones((length, chains, labels), np.float32)
    behind[-1] = after
    ahead[0] = _shares(before * seen[:, 0])
    for t in range(1, length):
        ahead[t] = _shares((ahead[t - 1] @ move) * seen[:, t])
    for t in range(length - 2, -1, -1):
        behind[t] = np.where(inside[:, t + 1, None], _shares((behind[t + 1] * seen[:, t + 1]) @ move.T), 1)
    return ahead, behind, seen


def forward_backward(
    scores: np.ndarray, inside: np.ndarray, first: np.ndarray, moves: np.ndarray, count_moves: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Label chances of every place of many chains at once, and on request the summed chances of each move.

    ``inside`` marks the places that hold a word; they come first in a chain.
    """
    length, labels = scores.shape[1:]
    move = np.exp(moves)
    ahead, behind, seen = messages(scores, inside, np.exp(first), move)
    chance = _shares(ahead * behind)
    moved = np.zeros((labels, labels))
    for t in range(1, length if count_moves else 1):
        pair = ahead[t - 1][:, :, None] * move * (behind[t] * seen[:, t])[:, None, :]
        moved += (pair / pair.sum((1, 2), keepdims=True))[inside[:, t]].sum(0)
    return chance.transpose(1, 0, 2), moved


def train(texts: list[str], labels: list[str], epochs: int = 8, rate: float = 0.3, words_per_text: int = 96,
          switch: float = 0.3, seed: int = 5) -> LanguageModel:
    """Fit the field to texts of one language each.

    From each text a run of up to ``words_per_text`` words is drawn.  To learn
    how languages follow each other, a share ``switch`` of the chains is
    finished with the words of another chain.
    """
    languages = sorted(set(labels))
    k, rng = len(languages), np.random.default_rng(seed)
    model = LanguageModel(languages, np.zeros((len(NGRAMS), BUCKETS, k), np.float32),
                          np.zeros((LEXICON_BUCKETS, k), np.float32), np.zeros(k), np.zeros((k, k)))
    grams, gram_words, codes, truth, chain, place = [[] for _ in NGRAMS], [[] for _ in NGRAMS], [], [], [], []
    n_words = n_chains = 0
    for text, label in zip(texts, labels):
        data = LETTERS[np.frombuffer(b" " + text.encode() + b" ", np.uint8)]
        starts, ends = words(data)
        if len(starts) > words_per_text:
            begin = int(rng.integers(len(starts) - words_per_text))
            data = data[starts[begin] - 1:ends[begin + words_per_text - 1] + 1]
            starts, ends = words(data)
        if not len(starts):
            continue
        for i, size in enumerate(NGRAMS):
            bucket, at = ngram_buckets(data, size, BUCKETS)
            grams[i].append(bucket)
            gram_words[i].append(n_words + np.searchsorted(starts, at + 1, "right") - 1)
        codes.append(mixed(word_codes(data, starts, ends), LEXICON_BUCKETS))
        truth.append(np.full(len(starts), languages.index(label)))
        chain.append(n_chains + np.arange(len(starts)) // CHAIN)
        place.append(np.arange(len(starts)) % CHAIN)
        n_words += len(starts)
        n_chains = int(chain[-1][-1]) + 1
    if k < 2 or not n_words:
        return model
    grams, gram_words = [np.concatenate(x) for x in grams], [np.concatenate(x) for x in gram_words]
    codes, truth, chain, place = (np.concatenate(x) for x in (codes, truth, chain, place))
    # The lexicon holds words that were met more than once.
    known = np.bincount(codes, minlength=LEXICON_BUCKETS)[codes] > 1
    # Words behind the cut of a switching chain trade places with those of the next chain in a shuffled order.
    cut = np.where(rng.random(n_chains) < switch, rng.integers(1, CHAIN, n_chains), CHAIN)
    full = np.bincount(chain, minlength=n_chains) == CHAIN
    order = rng.permutation(np.flatnonzero(full))
    other = np.arange(n_chains)
    other[order[:len(order) // 2 * 2:2]], other[order[1::2]] = order[1::2], order[:len(order) // 2 * 2:2]
    cut = np.minimum(cut, cut[other])
    chain = np.where(place >= cut[chain], other[chain], chain)
    inside = np.zeros((n_chains, CHAIN), bool)
    inside[chain, place] = True
    labelled = np.zeros((n_chains, CHAIN), np.int64)
    labelled[chain, place] = truth
    wanted_moves = np.zeros((k, k))
    np.add.at(wanted_moves, (labelled[:, :-1][inside[:, 1:]], labelled[:, 1:][inside[:, 1:]]), 1)
    wanted_first = np.bincount(labelled[:, 0], minlength=k)
    past = [np.full(x.shape, 1e-4) for x in (*model.ngrams, model.lexicon, model.first, model.moves)]
    for _ in range(epochs * 5):
        scores = np.zeros((n_words, k), np.float32)
        for i in range(len(NGRAMS)):
            for label in range(k):
                scores[:, label] += np.bincount(gram_words[i], model.ngrams[i][grams[i], label], n_words)
        scores += model.lexicon[codes]
        grid = np.zeros((n_chains, CHAIN, k), np.float32)
        grid[chain, place] = scores
        chance, moved = forward_backward(grid, inside, model.first, model.moves, count_moves=True)
        error = np.eye(k)[truth] - chance[chain, place]
        slopes = [np.stack([np.bincount(b, error[w, label], BUCKETS) for label in range(k)], 1)
                  for b, w in zip(grams, gram_words)]
        slopes.append(np.stack([np.bincount(codes[known], error[known, label], LEXICON_BUCKETS)
                                for label in range(k)], 1))
        slopes += [wanted_first - chance[:, 0].sum(0), wanted_moves - moved]
        for weight, slope, seen in zip((*model.ngrams, model.lexicon, model.first, model.moves), slopes, past):
            seen += (slope / n_words) ** 2
            weight += (rate * slope / n_words / np.sqrt(seen)).astype(weight.dtype)
    return model


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``lang_pred`` and its ``score`` (the share of the text's words in it) for (doc_id, text).

    Every text is read whole.  A text that is null or has no letter is
    ``und`` with score 0.  A text whose letters form no word the model knows
    gets the language that fits best.  Repeated rows are predicted alike and
    other columns are ignored.  The result has a row per input row.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = held.value.shares(batch.column(1))
            best = shares.argmax(1) if shares.shape[1] else np.zeros(len(shares), np.int64)
            names = np.array(held.value.languages or [UNKNOWN], object)[best]
            score = shares.max(1, initial=0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64()), batch.column(2)],
                ["doc_id", "lang", "share", "lettered"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        run, f"doc_id {kind}, lang string, share double, lettered boolean")
    return found.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.least(F.col("share"), F.lit(1.0))).otherwise(0.0).alias("score"),
    )
