"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Tokens are labelled first: a word counts as toxic if it is, or begins
with, something that toxic training documents hold far too often for chance and others don't. A two-state
chain over hashed features of words, their beginnings and how often a text comes back to one is then fitted to those tokens. In scoring, forward and backward passes
give every word its marginal probability; a document scores its highest one, and runs of likely words are its spans.

With two states, the messages of either pass reduce to one ratio per word, computed for many documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tillsight.llm.tokens import Words, mix, slices

BUCKETS = 1 << 18
BEGINNINGS = (4, 5, 6)  # bytes
OFTEN, WITHIN = 3, 150  # words
SAMPLE = {0: 2500, 1: 1200}  # at most so many labelled documents of each class are used for training
WINDOW = 32  # words that training looks at together


def features(words: Words) -> np.ndarray:
    """Hashes of each word and of its beginnings: a row per word. A word shorter than a beginning repeats its own.

    The last one stands for a beginning that at least ``OFTEN`` words of the same text share, and one in ``WITHIN``; it repeats
    the word's own where fewer do. A text may be toxic for coming back to a stem that is harmless once.
    """
    own, text = words.hashes(), words.text_of_word()
    found = [words.hash(words.start, np.minimum(words.start + n, words.end)) for n in BEGINNINGS]
    _, number, count = np.unique(mix(found[-1] + mix(text.astype(np.uint64))), return_inverse=True, return_counts=True)
    often = count[number] >= np.maximum(OFTEN, np.diff(words.first)[text] / WITHIN)
    return np.stack([own, *found, np.where(often, mix(found[-1] + np.uint64(OFTEN)), own)], axis=1)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def telling_features(of_words: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Hashes that explain why the toxic documents are toxic.

    The hash in most toxic documents is taken first, and its documents are explained. The next must be in so many of those
    left that chance wouldn't bring it about among all hashes, given their share of the documents not yet explained. So
    words that merely stand beside toxic ones, in copies too, aren't taken. A hash in a quarter as many toxic documents as the
    first is taken anyway if no other document has it. Hashes with over 2% of their documents not toxic never are.
    """
    hashes, documents = of_words.ravel(), np.repeat(document, of_words.shape[1])
    _, once = np.unique(mix(hashes + mix(documents.astype(np.uint64))), return_index=True)
    hashes, number = np.unique(hashes[once], return_inverse=True)
    documents = documents[once]
    total = np.bincount(number)
    clean = np.bincount(number, ~toxic[documents], minlength=len(total))
    odds_against = np.log(len(hashes)) + 1
    able = (clean <= 0.02 * total) & (total > 2)
    open_pairs = able[number] & toxic[documents]
    number, documents = number[open_pairs], documents[open_pairs]
    in_all = np.bincount(number, minlength=len(hashes))
    taken = [hashes[(in_all >= max(4, in_all.max() / 4)) & (clean == 0)]]
    while len(number):
        left = np.bincount(number)
        best = int(left.argmax())
        unexplained = len(np.unique(documents))
        if left[best] < max(3, odds_against / -np.log(unexplained / (unexplained + (~toxic).sum()))):
            break
        taken.append(hashes[best:best + 1])
        rest = ~np.isin(documents, documents[number == best])
        number, documents = number[rest], documents[rest]
    return np.concatenate(taken)


def chain_ratios(odds: np.ndarray, new: np.ndarray, at_start: float, moves: np.ndarray) -> np.ndarray:
    """The messages of one pass over many sequences laid end to end, as ratios of the toxic state to the other.

    Word after word, ``x = odds * (b + d * x) / (a + c * x)`` for ``moves = [[a, b], [c, d]]``, or ``odds * at_start`` where ``new``
    marks a sequence's first word. The words fill a square by rows, and its columns are walked twice:
    first to learn what each row makes of any message that enters it, then with the messages that do.
    """
    (a, b), (c, d) = moves
    width = int(len(odds) ** 0.5) + 1
    rows = -(-len(odds) // width)
    pad = rows * width - len(odds)
    odds_at = np.pad(odds, (0, pad), constant_values=1.0).reshape(rows, width).T.copy()
    new_at = np.pad(new, (0, pad), constant_values=True).reshape(rows, width).T.copy()
    low, high = np.repeat([[1.0], [0.0]], rows, axis=1), np.repeat([[0.0], [1.0]], rows, axis=1)
    for o, n in zip(odds_at, new_at, strict=True):
        either = low + high
        low, high = np.where(n, either, a * low + c * high), o * np.where(n, at_start * either, b * low + d * high)
        scale = 1 / (low + high).sum(axis=0)
        low, high = low * scale, high * scale
    entering = [0.0]
    for l0, l1, h0, h1 in zip(*low.tolist(), *high.tolist(), strict=True):
        entering.append((h0 + h1 * entering[-1]) / (l0 + l1 * entering[-1]))
    x, out = np.array(entering[:-1]), np.empty_like(odds_at)
    for i, (o, n) in enumerate(zip(odds_at, new_at, strict=True)):
        x = out[i] = o * np.where(n, at_start, (b + d * x) / (a + c * x))
    return out.T.ravel()[:len(odds)]


@dataclass
class ToxicityTagger:
    """``weights`` are the features' pulls towards the toxic state; ``moves[i, j]`` the log weight of going from i to j."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def pull(self, of_words: np.ndarray) -> np.ndarray:
        return np.clip(self.weights[_buckets(of_words)].sum(axis=1) + self.bias, -30, 30)

    def marginals(self, pull: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each word's probability of the toxic state; words ``first[i]:first[i + 1]`` form sequence ``i``."""
        if not len(pull):
            return pull
        odds, moves = np.exp(pull), np.exp(self.moves)
        filled = np.flatnonzero(np.diff(first))
        starts, ends = np.zeros(len(odds), bool), np.zeros(len(odds), bool)
        starts[first[filled]] = ends[first[filled + 1] - 1] = True
        ahead = chain_ratios(odds, starts, moves[0, 1] / moves[0, 0], moves)
        behind = chain_ratios(odds[::-1], ends[::-1], 1.0, moves.T)[::-1]
        joint = ahead * behind / odds  # both passes count the word's own pull
        return joint / (1 + joint)


def train(texts: pa.Array, labels: list[int], epochs: int = 3, rate: float = 0.5, seed: int = 1) -> ToxicityTagger:
    """Label the tokens of labelled documents and fit the chain by stochastic gradient descent.

    Without documents of both classes, or without telling words, no word is ever toxic.
    """
    model = ToxicityTagger(np.zeros(BUCKETS), -6.0, np.zeros((2, 2)))
    parts, documents = [], []
    for start, _, words in slices(texts):
        parts.append(features(words))
        documents.append(words.text_of_word() + start)
    if len(set(labels)) < 2 or not sum(map(len, parts)):
        return model
    of_words, document = np.concatenate(parts), np.concatenate(documents)
    telling = telling_features(of_words, document, np.asarray(labels) == 1)
    truth = np.isin(of_words, telling).any(axis=1).astype(float)
    if not truth.any():
        return model
    random = np.random.default_rng(seed)
    buckets, squares = _buckets(of_words), np.ones(BUCKETS)
    windows = np.arange(-(-len(truth) // WINDOW))  # the last one goes on with the first words
    for epoch in range(epochs):
        for batch in np.array_split(random.permutation(windows), max(1, len(windows) // 512)):
            at = (batch[:, None] * WINDOW + np.arange(WINDOW)).ravel() % len(truth)
            _descend(model, buckets[at], truth[at], rate / (1 + epoch), squares)
    return model


def _descend(model: ToxicityTagger, buckets: np.ndarray, truth: np.ndarray, rate: float, squares: np.ndarray) -> None:
    """One step: expected minus observed counts, for words from the marginals and for moves from the pairs.

    ``squares`` adds up each feature's squared slopes, which shorten its steps, so that a frequent one doesn't overshoot.
    """
    pull = np.clip(model.weights[buckets].sum(axis=1) + model.bias, -30, 30)
    chance = model.marginals(pull, np.arange(0, len(truth) + 1, WINDOW))
    miss = chance - truth
    sums = np.bincount(buckets.ravel(), np.repeat(miss, buckets.shape[1]), minlength=BUCKETS)
    squares += sums ** 2
    model.weights -= 4 * rate * sums / np.sqrt(squares)
    model.bias -= rate * miss.mean()
    p, t = chance.reshape(-1, WINDOW), truth.reshape(-1, WINDOW)
    moves = np.exp(model.moves)
    odds = np.exp(pull).reshape(-1, WINDOW)
    for i in (0, 1):
        for j in (0, 1):
            # given the word before, the next state follows from the moves, the word's pull and what comes after it
            stay = p[:, :-1] if i else 1 - p[:, :-1]
            onward = moves[i, j] * (odds[:, 1:] if j else 1) / (moves[i, 0] + moves[i, 1] * odds[:, 1:])
            seen = (t[:, :-1] == i) & (t[:, 1:] == j)
            model.moves[i, j] -= 0.1 * rate * float((stay * onward - seen).mean())


def score_documents(docs: DataFrame, model: ToxicityTagger, likely: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` and ``toxic_spans`` in place of ``text``.

    The score is the highest marginal of any word of the whole text, 0 without words or text. Spans are runs of words that are
    toxic with at least the probability ``likely``: ``start`` (from 0) and ``length`` in code points. Other
    columns stay; columns named like the added ones are replaced.
    """
    docs = docs.drop("score", "toxic_spans")
    kept = [f for f in docs.schema.fields if f.name != "text"]
    span = StructType([StructField("start", IntegerType()), StructField("length", IntegerType())])
    schema = StructType([*kept, StructField("score", DoubleType()), StructField("toxic_spans", ArrayType(span))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for start, end, words in slices(batch.column(batch.schema.get_field_index("text"))):
                chance = model.marginals(model.pull(features(words)), words.first)
                filled = np.flatnonzero(np.diff(words.first))
                if len(filled):
                    scores[start + filled] = np.maximum.reduceat(chance, words.first[filled])
                for i, found in _spans(words, chance >= likely):
                    spans[start + i].append(found)
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            struct = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores), pa.array(spans, struct)], names=schema.names)

    return docs.mapInArrow(run, schema)


def _spans(words: Words, toxic: np.ndarray) -> Iterator[tuple[int, dict[str, int]]]:
    """Runs of toxic words within a text, each with its text's number."""
    hits = np.flatnonzero(toxic)
    if not len(hits):
        return
    text = np.searchsorted(words.first, hits, "right") - 1
    new = np.append(True, (np.diff(hits) > 1) | (np.diff(text) > 0))
    code_points = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    last = np.append(np.flatnonzero(new)[1:], len(hits)) - 1
    for i, j in zip(np.flatnonzero(new), last, strict=True):
        start, end = code_points[words.start[hits[i]]], code_points[words.end[hits[j]]]
        yield int(text[i]), {"start": int(start - code_points[words.text_start[text[i]]]), "length": int(end - start)}
