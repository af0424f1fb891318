"""Runs of repeated words against comparing all words at every distance."""

import random
import re

import numpy as np
import pytest

from tillsight.llm.periodic_runs import SquareCatcher, collapse_runs


def runs_by_comparing(words):
    spans = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(24, 3 * period):
                spans.setdefault((at, end + period), period)  # the smallest period comes first
            at = max(end, at + 1)
    return sorted((start, period, end - start) for (start, end), period in spans.items())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of repeated phrases, some inside each other."""
    draw, out = random.Random(3), []
    for size in [5, 23, 24, 60, 150, 400] * 12:
        words = []
        while len(words) < size:
            phrase = draw.choices(draw.choice(["ab", "abcdé"]), k=draw.choice([1, 2, 3, 7, 8, 9, 16, 17, 40]))
            words += (phrase * draw.randint(1, 12))[:draw.randint(1, 130)]
        out.append(words[:size])
    return out


@pytest.mark.parametrize("most", [1, 7, 1000])
def test_appending_in_pieces_finds_every_run(texts, most):
    draw = random.Random(most)
    for words in texts:
        codes = np.array([ord(w) for w in words], np.uint64)
        catcher, at = SquareCatcher(max(1, len(words) // 3)), 0
        while at < len(words):
            size = draw.randint(1, most)
            catcher.append(codes[at:at + size])
            at += size
        start, end, period = catcher.runs()
        assert list(zip(start, period, end - start)) == runs_by_comparing(words)


def test_only_the_first_period_stays(spark, texts):
    rows = [(i, " \n".join(words) + "\t", "x") for i, words in enumerate(texts)]
    rows += [(900, None, "x"), (901, "", "x"), (902, " \n ", "x"), (903, "no " * 20000, "x"), (None, "a b", "x"), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    expected = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        runs = [(0, 1, 20000)] if i == 903 else runs_by_comparing(words)
        dropped = {k for start, period, length in runs for k in range(start + period, start + length)}
        kept = None if text is None else " ".join(w for k, w in enumerate(words) if k not in dropped)
        expected.append((str(i), kept or "", text is None, [(s, n, p) for s, p, n in runs]))
    assert sorted(expected) == sorted((str(r.doc_id), r.text or "", r.text is None, [tuple(x) for x in r.runs]) for r in found)
    assert collapse_runs(docs.limit(0)).count() == 0
