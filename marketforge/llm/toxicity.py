"""Toxicity from subword embeddings and a linear softmax, trained jointly in numpy.

Words are bags of character n-grams with shared vectors, so a misspelling that
was never seen resembles the word it stands for.  A short window of words is
the average of its n-gram vectors; a text is as toxic as its worst window, so
an insult counts the same in a short and in a very long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketforge.llm.text import RollingHash, map_rows, split_words, with_id, word_bounds


@dataclass(frozen=True)
class ToxicityParams:
    """Model size and training; ``max_rows_per_class`` bounds the labelled sample."""

    max_rows_per_class: int = 1000
    buckets: int = 1 << 16
    dims: int = 8
    gram_sizes: tuple[int, ...] = (3, 4, 5)
    window_words: int = 8
    rounds: int = 5
    steps_per_round: int = 20
    rate: float = 0.02
    decay: float = 0.05
    seed: int = 11


def gram_windows(text: bytes | None, params: ToxicityParams) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of a text, and the window each belongs to.

    N-grams may begin or end at a word's edge but don't reach over it.  A word
    said many times in a row counts once, so that it can't fill a window.
    """
    words = split_words(text)
    words = [word for word, before in zip(words, [None, *words]) if word != before]
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    joined, starts, ends = word_bounds(words)
    padded = b" " + joined + b" "
    hashes = RollingHash(padded)
    # Word of each byte, with the space before a word counted as its own.
    word = np.repeat(np.arange(len(words)), ends - starts + 1)
    grams, owners = [], []
    for n in params.gram_sizes:
        at = np.arange(len(padded) - n + 1)
        # The last byte is inside the same word, or is the space that ends it.
        inside = at[at + n - 1 <= ends[word[np.minimum(at, len(word) - 1)]] + 1]
        grams.append((hashes.spans(inside, inside + n) % np.uint64(params.buckets)).astype(np.int64))
        owners.append(word[np.minimum(inside, len(word) - 1)])
    # Windows of nearly equal length; only a text shorter than one has a shorter window.
    count = max(1, len(words) // params.window_words)
    return np.concatenate(grams), np.concatenate(owners) * count // len(words)


class ToxicityModel:
    """Embeddings ``vectors`` and softmax ``weights`` (two columns: clean, toxic) with ``bias``."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray, params: ToxicityParams):
        self.vectors, self.weights, self.bias, self.params = vectors, weights, bias, params
        self.fold()

    def fold(self) -> None:
        """Fold embeddings and softmax into one logit per bucket, for scoring."""
        self.logits = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])

    def window_logits(self, grams: np.ndarray, windows: np.ndarray) -> np.ndarray:
        total = np.bincount(windows, self.logits[grams])
        return total / np.maximum(np.bincount(windows), 1) + (self.bias[1] - self.bias[0])

    def score(self, text: bytes | None) -> float:
        """Probability that the text is toxic; an empty text is scored by the bias alone."""
        grams, windows = gram_windows(text, self.params)
        logit = self.window_logits(grams, windows).max() if len(grams) else self.bias[1] - self.bias[0]
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def train(rows: list[tuple[bytes | None, int]], params: ToxicityParams = ToxicityParams()) -> ToxicityModel:
    """Fit the model to ``(text, label)`` rows.

    Each round picks the window of each text that the model finds worst (at
    first a random one) and takes gradient steps on these windows.
    """
    rng = np.random.default_rng(params.seed)
    model = ToxicityModel(rng.normal(0, 0.1, (params.buckets, params.dims)),
                          rng.normal(0, 0.1, (params.dims, 2)), np.zeros(2), params)
    texts = [(gram_windows(text, params), int(label)) for text, label in rows]
    texts = [(grams, windows, label) for (grams, windows), label in texts if len(grams)]
    if not texts or len({label for *_, label in texts}) < 2:
        return model
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (model.vectors, model.weights, model.bias)]
    step = 0
    for k in range(params.rounds):
        bags, labels = [], []
        for grams, windows, label in texts:
            count = windows.max() + 1
            picks = (rng.permutation(count)[:4] if k == 0
                     else np.argsort(-model.window_logits(grams, windows), kind="stable")[:1 if label else 3])
            for pick in picks:
                bag = grams[windows == pick]
                if len(bag):
                    bags.append(bag)
                    labels.append(label)
        flat, sizes = np.concatenate(bags), np.array([len(bag) for bag in bags])
        owner, wanted = np.repeat(np.arange(len(bags)), sizes), np.eye(2)[labels]
        balance = np.where(np.array(labels) == 1, 0.5 / max(1, np.sum(labels)),
                           0.5 / max(1, len(labels) - np.sum(labels)))[:, None]
        starts = np.cumsum(sizes) - sizes
        for _ in range(params.steps_per_round):
            step += 1
            hidden = np.add.reduceat(model.vectors[flat], starts) / sizes[:, None]
            scores = hidden @ model.weights + model.bias
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (scores / scores.sum(axis=1, keepdims=True) - wanted) * balance
            back = (error @ model.weights.T) / sizes[:, None]
            slopes = [np.stack([np.bincount(flat, back[owner, d], params.buckets)
                                for d in range(params.dims)], axis=1),
                      hidden.T @ error, error.sum(axis=0)]
            for value, slope, (mean, square) in zip((model.vectors, model.weights, model.bias), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                # One scale for the whole table: n-grams seen in many texts move
                # further than those of a single, perhaps mislabelled, text.
                scale = np.sqrt(square.mean() / (1 - 0.99 ** step)) + 1e-12
                value -= params.rate * (mean / (1 - 0.9 ** step) / scale + params.decay * value)
        model.fold()
    return model


def training_rows(docs: DataFrame, labels: DataFrame, params: ToxicityParams) -> list[tuple[bytes | None, int]]:
    """At most ``max_rows_per_class`` labelled texts of each class, chosen by a hash of the id."""
    chosen = []
    for label in (0, 1):
        ids = (labels.where(F.col("toxic") == label).select("doc_id").distinct()
               .orderBy(F.xxhash64(F.lit(params.seed), "doc_id"), "doc_id").limit(params.max_rows_per_class))
        rows = docs.join(F.broadcast(ids), "doc_id", "left_semi")
        chosen += [(None if row.body is None else bytes(row.body), label)
                   for row in with_id(rows).orderBy("doc_id", "body").limit(params.max_rows_per_class).collect()]
    return chosen


def score_toxicity(docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()) -> DataFrame:
    """Train on ``labels`` (``doc_id, toxic``) and score every row of ``docs``: ``doc_id, score, predicted``.

    Null and empty texts get the score of the bias alone.  Without labels of
    both classes the model is untrained and scores lie near one half.
    """
    model = train(training_rows(docs, labels, params), params)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def batches(source):
        for batch in source:
            scores = np.array([sent.value.score(text) for text in batch["body"]])
            yield [batch["doc_id"], scores, (scores >= 0.5).astype(np.int32)]

    return map_rows(with_id(docs), "doc_id long, score double, predicted int", batches)
