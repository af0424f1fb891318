"""The byte network: gradients against differences, and languages of unseen texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tillsight.llm import language_id
from tillsight.llm.language_id import GatedLayer, LanguageNetwork

# made-up languages: each has its own syllables
SYLLABLES = {"xa": ["ka", "lo", "mi", "tu", "é"], "xb": ["str", "ung", "ach", "ß", "el"], "xc": ["ção", "que", "os", "ar", "lo"]}


def text(draw, language, n):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(n))


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    net = LanguageNetwork(["a", "b"], GatedLayer(draw, 4), GatedLayer(draw, 4), draw.normal(0, 0.3, (9, 2)).astype(np.float32))
    data, lengths = draw.integers(0, 256, (7, 5)), np.array([7, 3, 7, 5, 1])
    truth = np.eye(2, dtype=np.float32)[[0, 1, 0, 1, 1]]

    def loss():
        total, ahead, state = 0.0, [], np.zeros((5, 4), np.float32)
        for t in range(7):
            state = net.forwards.step(state, data[t])[0]
            ahead.append(state)
        state = np.zeros((5, 4), np.float32)
        for t in reversed(range(7)):
            state = net.backwards.step(state, data[t])[0]
            scores = np.exp(np.concatenate([ahead[t], state, np.ones((5, 1))], axis=1) @ net.output)
            total -= (np.log((scores * truth).sum(axis=1) / scores.sum(axis=1)) * (lengths > t)).sum()
        return total / lengths.sum()

    weights = [net.forwards.inputs, net.forwards.recurrent, net.backwards.inputs, net.backwards.recurrent, net.output]
    for w, slope in zip(weights, language_id._gradients(net, data, lengths, truth), strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), w.shape)
        start = w[at]
        w[at] = start + 0.01
        above = loss()
        w[at] = start - 0.01
        assert slope[at] == pytest.approx((above - loss()) / 0.02, rel=1e-2)
        w[at] = start


def test_unseen_texts_are_recognised(spark):
    draw = random.Random(2)
    rows = [(i, text(draw, lang, draw.randint(4, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    rows += [(900, None, "xa"), (901, "", "xa"), (902, text(draw, "xa", 9), None), (903, "12 34 !", "xb"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts, languages = language_id.language_sample(docs, 30)
    assert {lang: languages.count(lang) for lang in SYLLABLES} == dict.fromkeys(SYLLABLES, 30)
    net = language_id.train(texts, languages)
    unseen = [(i, text(draw, lang, n), lang, 5) for i, (lang, n) in enumerate((lang, n) for lang in SYLLABLES for n in (6, 50, 3000))]
    odd = [(900, None, "und", 5), (901, "", "und", 5), (902, " 12 -", "und", 5), (0, unseen[0][1], "xa", 5)]
    table = spark.createDataFrame(unseen + odd, "doc_id long, text string, lang string, score int")
    found = language_id.identify(table, net).collect()
    assert len(found) == len(unseen + odd)
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    assert language_id.identify(table.limit(0), net).count() == 0


def test_one_language_and_none(spark):
    table = spark.createDataFrame([(1, "ka lo"), (2, None)], "doc_id long, text string")
    alone = language_id.train(pa.array(["ka lo mi"]), ["xa"])
    assert [r.lang_pred for r in language_id.identify(table, alone).orderBy("doc_id").collect()] == ["xa", "und"]
    nothing = language_id.train(*language_id.language_sample(spark.createDataFrame([], "text string, lang string")))
    assert [r.lang_pred for r in language_id.identify(table, nothing).collect()] == ["und", "und"]
