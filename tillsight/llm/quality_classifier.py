"""A supervised subword classifier of documents.

Every word and every run of three bytes has a learned vector, found by hashing. A document is the average of its
vectors, and a softmax layer turns it into class probabilities. Both are trained together by stochastic gradient descent.
Since the layers above the average are linear before the softmax, scoring needs only one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tillsight.llm.tokens import Words, slices

BUCKETS = 1 << 17
SAMPLE = {0: 1000, 1: 2500}  # at most so many labelled documents of each class are used for training
_REPEATED = 0  # the bucket of words that repeat one of the two words before them


def word_buckets(words: Words) -> np.ndarray:
    hashes = words.hashes()
    buckets = (hashes >> np.uint64(47)).astype(np.int64)
    for back in (1, 2):
        buckets[back:][hashes[back:] == hashes[:-back]] = _REPEATED
    return buckets


def character_buckets(data: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes from each position on; the last two positions reach past the end."""
    padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    code = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)
    return (code * np.uint32(2654435761)) >> np.uint32(15)


def _documents(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's buckets and their weights, which add up to 1: words and characters count half each."""
    for _, _, words in slices(texts, lower=False):
        of_words, of_characters = word_buckets(words), character_buckets(words.data)
        text_end = np.append(words.text_start[1:], len(words.data))
        for i, (start, end) in enumerate(zip(words.text_start, text_end, strict=True)):
            weights = np.zeros(BUCKETS, np.float32)
            for found in (of_words[words.first[i]:words.first[i + 1]], of_characters[start:end]):
                if len(found):
                    weights += np.bincount(found, minlength=BUCKETS) * np.float32(0.5 / len(found))
            buckets = np.flatnonzero(weights)
            yield buckets, weights[buckets]


@dataclass
class TextClassifier:
    """``weights`` holds each bucket's pull towards class 1."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of class 1 of each text; an empty or null text has the bias alone."""
        out = np.zeros(len(texts))
        for start, end, words in slices(texts, lower=False):
            text_end = np.append(words.text_start[1:], len(words.data))
            for buckets, first, last in ((word_buckets(words), words.first[:-1], words.first[1:]),
                                         (character_buckets(words.data), words.text_start, text_end)):
                sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
                out[start:end] += 0.5 * (sums[last] - sums[first]) / np.maximum(last - first, 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def train(texts: pa.Array, labels: list[int], dimensions: int = 8, epochs: int = 6, rate: float = 0.5,
          seed: int = 1) -> TextClassifier:
    """Fit bucket vectors and the softmax layer on labelled texts. Without both classes, every score is one half."""
    if len(set(labels)) < 2:
        return TextClassifier(np.zeros(BUCKETS, np.float32), 0.0)
    random = np.random.default_rng(seed)
    documents = list(_documents(texts))
    vectors = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    layer, bias = random.normal(0, 0.5, (dimensions, 2)).astype(np.float32), np.zeros(2, np.float32)
    truth = np.eye(2, dtype=np.float32)[labels]
    steps = epochs * len(documents)
    for step, i in enumerate(np.concatenate([random.permutation(len(documents)) for _ in range(epochs)])):
        buckets, weights = documents[i]
        average = weights @ vectors[buckets]
        logits = average @ layer + bias
        chances = np.exp(logits - logits.max())
        slope = (chances / chances.sum() - truth[i]) * rate * (1 - step / steps)
        # a step moves the average, not each of its thousands of parts, by the rate
        if len(buckets):
            vectors[buckets] -= np.outer(weights / (weights @ weights), layer @ slope)
        layer -= 0.1 * np.outer(average, slope)
        bias -= 0.1 * slope
    return TextClassifier(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score_documents(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """``docs`` with ``score``, the probability of class 1 given the whole text. Other columns stay."""
    docs = docs.drop("score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(names.index("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
