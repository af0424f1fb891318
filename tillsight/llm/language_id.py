"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are cut into windows. One layer reads a window's bytes forwards, another one backwards, and a softmax on both states
labels every byte's position with a language. A document's probabilities are the average over its positions. The network
is trained in numpy by backpropagation through time on windows drawn from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillsight.llm.tokens import text_bytes

HIDDEN = 10  # numbers in the state of each direction
WINDOW = 128  # bytes read from an empty state
TOGETHER = 4096  # windows that step through their bytes at the same time
SAMPLE = 400  # at most so many documents of each language are used for training
WINDOWS_PER_DOCUMENT = 6
UNKNOWN = "und"
_PAD = 0  # stands after the end of a window's text
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _squash(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


class GatedLayer:
    """One direction: update and reset gates and a candidate state, with learned inputs for every byte."""

    def __init__(self, random: np.random.Generator, hidden: int = HIDDEN):
        self.hidden = hidden
        self.inputs = random.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)  # update, reset, candidate
        self.recurrent = random.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)

    def step(self, state: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state of every window, and what its gradient needs."""
        h = self.hidden
        given, carried = self.inputs[data], state @ self.recurrent
        gates = _squash(given[:, :2 * h] + carried[:, :2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        candidate = np.tanh(given[:, 2 * h:] + reset * carried[:, 2 * h:])
        return state + update * (candidate - state), update, reset, candidate, carried[:, 2 * h:]

    def back(self, slope: np.ndarray, state: np.ndarray, data: np.ndarray, kept: tuple, grads: list) -> np.ndarray:
        """Add this step's gradients to ``grads``; returns the slope of the state before it."""
        _, update, reset, candidate, carried = kept
        to_candidate = slope * update * (1 - candidate ** 2)
        to_update = slope * (candidate - state) * update * (1 - update)
        to_reset = to_candidate * carried * reset * (1 - reset)
        to_inputs = np.concatenate([to_update, to_reset, to_candidate], axis=1)
        to_carried = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
        one_hot = np.zeros((len(data), 256), np.float32)
        one_hot[np.arange(len(data)), data] = 1
        grads[0] += one_hot.T @ to_inputs
        grads[1] += state.T @ to_carried
        return slope * (1 - update) + to_carried @ self.recurrent.T


@dataclass
class LanguageNetwork:
    """Both directions and the softmax layer; ``languages`` names its outputs."""

    languages: list[str]
    forwards: GatedLayer
    backwards: GatedLayer
    output: np.ndarray  # both states to languages; the last row is the bias

    def window_sums(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each window's language probabilities summed over its positions. ``data`` has a row per position."""
        h, n = self.forwards.hidden, data.shape[1]
        weights, bias = self.output.T, self.output[-1][:, None]
        ahead = np.empty((len(data), len(self.languages), n), np.float32)
        state = np.zeros((n, h), np.float32)
        for t in range(len(data)):
            state = self.forwards.step(state, data[t])[0]
            ahead[t] = weights[:, :h] @ state.T + bias
        sums, state = np.zeros((len(self.languages), n), np.float32), np.zeros((n, h), np.float32)
        for t in range(len(data) - 1, -1, -1):
            state = self.backwards.step(state, data[t])[0]
            sums += _softmax(ahead[t] + weights[:, h:2 * h] @ state.T, axis=0) * (lengths > t)
        return sums.T

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Language probabilities of whole texts; an empty text gives each language the same."""
        data, at = text_bytes(texts)
        data = _LOWER[data]
        windows = -(-np.diff(at) // WINDOW)
        owner = np.repeat(np.arange(len(windows)), windows)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = at[:-1][owner] + nth * WINDOW
        lengths = np.minimum(at[1:][owner] - start, WINDOW)
        sums = np.zeros((len(windows), len(self.languages)))
        for first in range(0, len(owner), TOGETHER):
            part = slice(first, first + TOGETHER)
            np.add.at(sums, owner[part], self.window_sums(_cut(data, start[part], lengths[part]), lengths[part]))
        total = sums.sum(axis=1, keepdims=True)
        return np.where(total > 0, sums / np.maximum(total, 1e-9), 1 / len(self.languages))


def _cut(data: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Windows as columns, padded after their end."""
    at = start + np.arange(int(lengths.max(initial=1)))[:, None]
    inside = at < start + lengths
    return np.where(inside, data[np.minimum(at, len(data) - 1)], _PAD)


def _softmax(x: np.ndarray, axis: int = 1) -> np.ndarray:
    x = np.exp(x - x.max(axis=axis, keepdims=True))
    return x / x.sum(axis=axis, keepdims=True)


def _gradients(net: LanguageNetwork, data: np.ndarray, lengths: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean position's cross entropy: inputs and recurrence of both layers, then the output."""
    h, (steps, n) = net.forwards.hidden, data.shape
    states, kept = {}, {}
    for name, layer, order in (("f", net.forwards, range(steps)), ("b", net.backwards, range(steps - 1, -1, -1))):
        state = np.zeros((n, h), np.float32)
        for t in order:
            states[name, t] = state
            kept[name, t] = layer.step(state, data[t])
            state = kept[name, t][0]
    to_output, slopes = np.zeros_like(net.output), {}
    share = np.float32(1 / lengths.sum())
    for t in range(steps):
        both = np.concatenate([kept["f", t][0], kept["b", t][0], np.ones((n, 1), np.float32)], axis=1)
        slope = (_softmax(both @ net.output) - truth) * ((lengths > t)[:, None] * share)
        to_output += both.T @ slope
        slopes[t] = slope @ net.output[:2 * h].T
    grads = []
    for name, layer, order, own in (("f", net.forwards, range(steps - 1, -1, -1), slice(0, h)),
                                    ("b", net.backwards, range(steps), slice(h, 2 * h))):
        mine = [np.zeros_like(layer.inputs), np.zeros_like(layer.recurrent)]
        carried = np.zeros((n, h), np.float32)
        for t in order:
            carried = layer.back(carried + slopes[t][:, own], states[name, t], data[t], kept[name, t], mine)
        grads += mine
    return [*grads, to_output]


def train(texts: pa.Array, languages: list[str], epochs: int = 3, batch: int = 128, rate: float = 0.02,
          seed: int = 1) -> LanguageNetwork | None:
    """Fit the network on labelled texts; without any, there is none.

    Up to ``WINDOWS_PER_DOCUMENT`` windows of each text are drawn, a third of them cut short, so that short texts are
    recognised too. Every language has the same weight, however many texts it has.
    """
    names = sorted(set(languages))
    if not names:
        return None
    random = np.random.default_rng(seed)
    data, at = text_bytes(texts)
    data = _LOWER[data]
    sizes = np.diff(at)
    owner = np.repeat(np.flatnonzero(sizes), WINDOWS_PER_DOCUMENT)
    lengths = np.where(random.random(len(owner)) < 1 / 3, random.integers(3, WINDOW, len(owner)), WINDOW)
    lengths = np.minimum(lengths, sizes[owner])
    start = at[:-1][owner] + (random.random(len(owner)) * (sizes[owner] - lengths + 1)).astype(np.int64)
    label = np.searchsorted(names, languages)[owner]
    by_language = [np.flatnonzero(label == i) for i in range(len(names))]
    by_language = [x for x in by_language if len(x)]
    net = LanguageNetwork(names, GatedLayer(random), GatedLayer(random),
                          random.normal(0, 0.3, (2 * HIDDEN + 1, len(names))).astype(np.float32))
    weights = [net.forwards.inputs, net.forwards.recurrent, net.backwards.inputs, net.backwards.recurrent, net.output]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps = epochs * -(-len(owner) // batch)
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(x, -(-batch // len(by_language))) for x in by_language])
        truth = np.eye(len(names), dtype=np.float32)[label[chosen]]
        grads = _gradients(net, _cut(data, start[chosen], lengths[chosen]), lengths[chosen], truth)
        pace = rate * (1 - (step - 1) / steps)
        for w, g, m, s in zip(weights, grads, mean, square, strict=True):  # Adam
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def language_sample(docs: DataFrame, per_language: int = SAMPLE) -> tuple[pa.Array, list[str]]:
    """Texts and languages of at most ``per_language`` documents of each language in ``lang``, collected for training.

    They are drawn by a hash of the text among rows with both values, so every run draws the same ones, and exact copies
    count once. Only hashes are compared to find the last one drawn; texts move once they are chosen.
    """
    hashed = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("draw"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    last = hashed.select("lang", "draw").distinct().withColumn("place", place).where(F.col("place") <= per_language)
    last = last.groupBy("lang").agg(F.max("draw").alias("last"))
    # a row per language, and the network has an output for each of them
    drawn = hashed.join(F.broadcast(last), "lang").where(F.col("draw") <= F.col("last"))
    rows = drawn.groupBy("lang", "draw").agg(F.max("text").alias("text")).orderBy("lang", "draw").toArrow()
    return rows["text"].combine_chunks(), rows["lang"].to_pylist()


def identify(docs: DataFrame, net: LanguageNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of the whole text, and ``score``, its probability.

    A null text or one without any letter gets ``und`` and 0, and so does every text if there was nothing to learn from.
    Repeated rows each get their result. Other columns stay; input columns of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = net.chances(batch.column(names.index("text")))
            found = pa.array([net.languages[i] for i in chances.argmax(axis=1)], pa.string())
            score = pa.array(chances.max(axis=1) if len(chances) else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found, score], names=[*names, "lang_pred", "score"])

    scored = docs.mapInArrow(run, StructType([
        *docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return scored.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
                               "score": F.when(lettered, F.col("score")).otherwise(0.0)})
