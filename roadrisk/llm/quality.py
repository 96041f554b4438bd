"""Quality classifier on supervised subword embeddings.

A text is a bag of words.  Each word contributes one hashed feature for
itself, one for each run of three characters in it, and one for how often the
text repeats it.  Every feature has a learned vector; a text's vector is the
average over all its features, and a softmax over it gives the probability of
each label.  Vectors and softmax weights are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled documents.

For scoring, each feature's vector is folded with the softmax weights into one
number, so a text costs one lookup per distinct word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

BUCKETS = 1 << 16
DIMENSIONS = 8

# Labelled documents the model is trained on, at most.
TRAINING_ROWS = 4_000
EPOCHS = 6
RATE = 2.0

# Every FOLDS-th document by the checksum of its id is held out of training.
FOLDS = 5

# Words whose contribution a worker remembers.
REMEMBERED = 500_000


def word_features(word: bytes) -> list[int]:
    """Buckets of a word and of its runs of three characters."""
    marked = f"<{word.decode()}>"
    runs = {marked, *(marked[i:i + 3] for i in range(len(marked) - 2))}
    return [zlib.crc32(run.encode()) % (BUCKETS - 64) for run in runs]


def repeat_feature(times: int) -> int:
    """Bucket for a word that a text holds ``times`` times (by powers of two)."""
    return BUCKETS - 64 + min(times.bit_length(), 63)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text and their shares, which sum to 1."""
    weights: Counter = Counter()
    for word, times in Counter((text or "").encode().split()).items():
        for feature in word_features(word):
            weights[feature] += times
        weights[repeat_feature(times)] += times
    features = np.fromiter(weights.keys(), np.int64, len(weights))
    shares = np.fromiter(weights.values(), np.float64, len(weights))
    return features, shares / max(shares.sum(), 1)


@dataclass
class QualityModel:
    """What scoring needs: each feature's pull towards label 1, and the bias."""

    pull: np.ndarray
    bias: float

    def score(self, texts: list[str | None], seen: dict[bytes, tuple[float, int]]) -> np.ndarray:
        """Probability of label 1 for each text."""
        sums = np.zeros(len(texts))
        repeats = [float(self.pull[repeat_feature(1 << i)]) for i in range(40)]
        for i, text in enumerate(texts):
            total, n = 0.0, 0
            for word, times in Counter((text or "").encode().split()).items():
                known = seen.get(word)
                if known is None:
                    features = word_features(word)
                    known = seen[word] = (float(self.pull[features].sum()), len(features) + 1)
                total += times * (known[0] + repeats[times.bit_length() - 1])
                n += times * known[1]
            sums[i] = total / max(n, 1)
        if len(seen) > REMEMBERED:
            seen.clear()
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -500, 500)))


def train(texts: list[str | None], labels: list[int], seed: int = 7) -> QualityModel:
    """Fit the model to labels 0 and 1.  Without examples every score is 0.5."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    examples = [text_features(t) for t in texts]
    steps, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            features, shares = examples[i]
            rate = RATE * (1 - done / steps)
            done += 1
            hidden = shares @ vectors[features]
            logits = hidden @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(hidden, error)
            bias -= 0.05 * rate * error
            # Shares are small, so features move by their share times the text's size.
            vectors[features] -= rate * np.outer(shares, back)
    return QualityModel(vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0]))


def held_out(key: Column) -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, label: str = "quality",
             rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``rows`` labelled documents that are not held out,
    taken by a hash of their id, so reruns learn the same model.  Labels other
    than 0 and 1 are ignored."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).cast("int").alias("label")).distinct()
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label", F.xxhash64("text"))
              .limit(rows).collect())
    return train([r["text"] for r in sample], [r["label"] for r in sample])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Double column: the probability that a text has label 1.  Every whole
    text is read; NULL and empty texts get the score of no evidence."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: dict[bytes, tuple[float, int]] = {}
        for batch in texts:
            yield pa.array(model.score(batch.to_pylist(), seen))
    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Train on ``labels`` and score every document: ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from ``threshold`` up)."""
    ship_package(docs.sparkSession)
    model = train_on(docs, labels)
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
