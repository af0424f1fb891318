"""Operators on texts against plain Python versions of the same rules, on small made-up rows."""

import collections
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillsight.llm import (
    chat, language_model, line_dedup, mixing, packing, quality_classifier, quality_rules, similarity_join, topk, toxicity,
)
from tillsight.llm.graph import components
from tillsight.llm.tokens import slices
from tillsight.llm.vectors import scaled_vectors

SPACE = " \t\n\x0b\f\r"
SHARED = "This made-up line stands in very many of the documents here."
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared lines, odd white space, nulls, repeated rows and ids."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(300)]

    def text(n):
        return " ".join(draw.choices(vocabulary, k=n)).capitalize()

    out = [(i, text(draw.randint(1, 120)), f"s{i % 3}") for i in range(60)]
    base = text(150).split()
    for i in range(60, 90):
        near = list(base)
        for _ in range(draw.randint(0, 4)):
            near[draw.randrange(150)] = "changed"
        out.append((i, " ".join(near), "s1"))
    out += [(100 + i, f"{text(20)}\n  {SHARED.upper() if i % 2 else SHARED}\t\n{text(9)}\n{SHARED}", "s0") for i in range(8)]
    out += [(200, None, None), (201, "", "s2"), (202, " \n\t ", None), (203, "one", "s2"), (204, "One  two", "s2"),
            (205, "É nbsp joins \x1c é", "s2"), (206, "again and again and again and again and", "s2"), (None, "no id here", "s1"),
            (207, text(5000), "s0"), (3, out[3][1], "s0"), (3, "another text with a known id", "s0")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def ordered(found):
    return sorted(found, key=lambda r: tuple((x is not None, x) for x in r))


def test_words_split_like_a_pattern(rows):
    texts = [r[1] for r in rows]
    found = []
    for _, _, cut in slices(pa.array(texts), lower=False):
        data = cut.data.tobytes()
        spans = [data[s:e].decode() for s, e in zip(cut.start, cut.end)]
        found += [spans[a:b] for a, b in zip(cut.first[:-1], cut.first[1:])]
    assert found == [words(t) for t in texts]


def test_shared_lines_stay_in_the_largest_document(docs, no_docs, rows):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = collections.defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(-1 if i is None else i)
    expected = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_shared_lines(docs.withColumn("n_lines", F.lit("clashes"))).select("doc_id", F.coalesce("text", F.lit("")), "n_lines", "n_dropped")
    assert ordered(map(tuple, found.collect())) == ordered(expected)
    assert sum(x[3] for x in expected) == 14
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


def test_texts_are_cut_into_hashes_once(spark, docs):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    # The operator's last step reads the texts again, to drop the lines.
    line_dedup.keep_bitmaps(docs.withColumn("text", F.udf(counted, "string")("text"))).collect()
    assert read.value == docs.count()


def test_measurements_and_policies(docs, no_docs, rows):
    def measured(text):
        w = words(text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = collections.Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)

    ledger = quality_rules.rule_ledger(docs)
    found = ledger.select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert ordered(map(tuple, found.collect())) == ordered((i, *measured(t)) for i, t, _ in rows)
    short = sum(len(words(t)) < 50 for _, t, _ in rows)
    counts = {r.rule: r for r in quality_rules.ablation(ledger, quality_rules.BASE).collect()}
    assert counts["few_words"].n_failed == short
    assert ledger.where(quality_rules.passes(quality_rules.BASE)).count() == len(rows) - short - counts["repeated_phrases"].n_dropped_by_it_alone
    assert quality_rules.rule_ledger(no_docs).count() == 0


def test_similar_documents_form_classes(docs, no_docs, rows):
    sets = []
    for _, text, _ in rows:
        w = words((text or "").translate(LOWER))
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()})
    label = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]) and label[i] != label[j]:
            old, new = label[j], label[i]
            label = [new if x == old else x for x in label]
    smallest = {x: min((r[0] for r, y in zip(rows, label) if x == y and r[0] is not None), default=None) for x in label}
    expected = [(r[0], len(s), smallest[x]) for r, s, x in zip(rows, sets, label)]
    found = similarity_join.similarity_classes(docs, width=3, percent=90)
    assert ordered(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == ordered(expected)
    assert len(set(label)) < len(rows) - 15
    assert similarity_join.without_similar(docs, 3, 90).count() == len(set(label))
    assert similarity_join.similarity_classes(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 100L, 99L"))
    assert {(r.node, r.component) for r in components(chain).collect()} == {(i, 1) for i in range(1, 61)} | {(99, 99), (100, 99)}


def test_mix_meets_targets_and_repeats(docs, no_docs, rows):
    once, again = ([tuple(r) for r in mixing.with_copies(docs).select("doc_id", "source", "size", "target", "copies").collect()] for _ in range(2))
    assert ordered(once) == ordered(again)
    assert all(copies <= 2 for *_, copies in once)
    taken, target = collections.Counter(), {}
    for _, source, size, aim, copies in once:
        taken[source] += size * copies
        target[source] = aim
    total = sum(len(words(t)) for _, t, _ in rows)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - target[s]) <= 0.1 * total for s in target)
    assert mixing.mixed(docs).count() == sum(r[4] for r in once)
    assert mixing.with_copies(no_docs).count() == 0


def test_mix_keeps_columns_named_like_its_own(docs):
    clashing = docs.where("doc_id < 60").selectExpr("*", "'w' AS weight", "'k' AS key", "'r' AS rank", "7 AS `size`", "1 AS row", "2 AS document")
    found = mixing.with_copies(clashing)
    assert found.select("weight", "key", "rank", "row", "document").distinct().collect() == [("w", "k", "r", 1, 2)]
    assert found.columns == ["doc_id", "text", "source", "weight", "key", "rank", "row", "document", "size", "source_size", "target", "copies"]
    assert mixing.mixed(clashing).columns == clashing.columns


def test_copies_go_to_different_sequences(docs):
    placed = packing.pack_documents(docs.where("doc_id < 60").union(docs.where("doc_id < 60")).withColumn("weight", F.lit(1)))
    # two different texts share the id 3
    assert placed.where("doc_id != 3").groupBy("shard", "sequence", "doc_id", "piece").count().where("count > 1").count() == 0


def test_packed_sequences_hold_every_word_once(docs, no_docs, rows):
    placed = packing.pack_documents(docs, (64, 128, 512)).collect()
    assert sum(r.length for r in placed) == sum(len(words(t)) for _, t, _ in rows)
    for _, own in itertools.groupby(sorted(placed, key=lambda r: (r.shard, r.sequence, r.offset)), lambda r: (r.shard, r.sequence)):
        own, at = list(own), 0
        for r in own:
            assert r.offset == at
            at += r.length
        assert at <= own[0].capacity and not any(at <= c < own[0].capacity for c in (64, 128, 512))
    assert packing.pack_documents(no_docs).count() == 0


def test_packed_pieces_make_up_the_texts(spark, docs, rows):
    placed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert all(len(words(r.text)) == r.length for r in placed)
    long = sorted((r for r in placed if r.doc_id == 207), key=lambda r: r.start)
    assert len(long) == 2
    found = ["".join(r.text for r in long), *(r.text for r in placed if r.doc_id != 207)]
    assert sorted(found) == sorted(t for _, t, _ in rows if words(t))


def test_chat_windows_read_back(spark):
    draw = random.Random(2)
    # made-up turns, some imitating the template's control strings
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "\\<|\\", "<\\|im_end|>", "", None, "<", "a\\\\b<\\n"]
    turns = [(c, t, draw.choice(["user", "assistant", "sys\ntem", None]) if t else "system", draw.choice(odd + ["word " * draw.randint(1, 40)]))
             for c in (1, 2, None) for t in range(30)] + [(2, 5, "assistant", "twice")] * 2
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), 80, 20)
    found = collections.defaultdict(lambda: ([], []))
    for r in chat.read_back(windows).orderBy("conv_id", "span").collect():
        found[r.conv_id][0].extend(r.fresh_turns)
        found[r.conv_id][1].extend(r.targets)
    for c in (1, 2, None):
        own = sorted(((t, r or "", x or "") for i, t, r, x in turns if i == c))
        assert found[c] == ([f"{r}\n{x}" for _, r, x in own], [x for _, r, x in own if r == "assistant"])
    assert windows.where("n_repeated > 0").count() > 3
    assert chat.format_conversations(windows.sparkSession.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_top_k_equals_comparing_all(spark):
    draw = random.Random(3)
    vectors = {i: [draw.uniform(-2, 2) for _ in range(5)] for i in range(70)} | {i: [1.0] * 5 for i in range(70, 90)}
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [math.nan] * 5), (203, [math.inf] * 5), (None, [1.0] * 5), (204, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = topk.top_k(scaled_vectors(table, 64), F.col("vec_id") % 10 == 0, 7)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    expected = []
    for q in range(0, 90, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert topk.top_k(scaled_vectors(table.limit(0), 64), F.col("vec_id") == 0).count() == 0


def test_language_model_counts_and_gains_from_context(docs, no_docs, rows):
    trained = [i is not None and i % 5 != 0 for i, *_ in rows]
    counts = collections.Counter(w for (_, t, _), use in zip(rows, trained) if use for w in [*words((t or "").translate(LOWER)), None])
    n = sum(counts.values())
    expected = []
    for i, text, _ in rows:
        tokens = [*words((text or "").translate(LOWER)), None]
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in tokens)
        expected.append((i, len(tokens), sum(counts[w] > 0 for w in tokens), n, round(base, 6)))
    found = language_model.score_documents(docs, F.col("doc_id") % 5 != 0)
    assert ordered((*r[:4], round(r[4], 6)) for r in found.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score").collect()) == ordered(expected)
    total = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]  # near copies and shared lines are likelier with their context
    assert language_model.score_documents(no_docs, F.lit(True)).count() == 0


@pytest.mark.parametrize(("chunk_bytes", "part_tokens"), [(8 << 20, 1 << 18), (2000, 20)])
def test_language_model_has_a_context_for_every_word(docs, rows, monkeypatch, chunk_bytes, part_tokens):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(language_model, "PART_TOKENS", part_tokens)
    texts = [(i, ["<", *words((t or "").translate(LOWER)), ">"]) for i, t, _ in rows]
    trained = [t for i, t in texts if i is not None and i % 5 != 0]
    counts = collections.Counter(w for t in trained for w in t[1:])
    before = collections.Counter(w for t in trained for w in t[:-1])
    pairs = collections.Counter(p for t in trained for p in itertools.pairwise(t))
    followers = collections.Counter(w for w, _ in pairs)
    n = sum(counts.values())

    def chance(last, word):
        root = (counts[word] + 1) / (n + len(counts) + 1)
        if not before[last]:
            return root
        return (max(pairs[last, word] - 0.5, 0) + 0.5 * followers[last] * root) / before[last]

    expected = [(i, round(sum(math.log10(chance(*p)) for p in itertools.pairwise(t)), 6)) for i, t in texts]
    found = language_model.score_documents(docs, F.col("doc_id") % 5 != 0).select("doc_id", "score").collect()
    assert ordered((i, round(score, 6)) for i, score in found) == ordered(expected)


def test_chain_marginals_equal_enumeration():
    draw = np.random.default_rng(0)
    model = toxicity.ToxicityTagger(np.zeros(toxicity.BUCKETS), 0.0, draw.normal(size=(2, 2)))
    lengths = [0, 3, 1, 0, 9, 6]
    first = np.append(0, np.cumsum(lengths))
    pull = draw.normal(size=first[-1]) * 3
    expected = []
    for start, end in zip(first[:-1], first[1:]):
        total, toxic = 0.0, np.zeros(end - start)
        for states in itertools.product((0, 1), repeat=end - start):
            path = zip((0, *states), states)
            weight = math.exp(sum(model.moves[a, b] for a, b in path) + np.dot(states, pull[start:end]))
            total, toxic = total + weight, toxic + weight * np.array(states)
        expected += list(toxic / total)
    assert np.allclose(model.marginals(pull, first), expected)


def test_tiny_training_texts_give_numbers(spark):
    """Made-up texts of fewer words than one training window."""
    tagger = toxicity.train(pa.array(["zorg a", "zorg b", "zorg c", "zorg d", "e f", "g h", "i", "j"]), [1] * 4 + [0] * 4)
    table = spark.createDataFrame([(1, "zorg x"), (2, "e f"), (3, None)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score_documents(table, tagger).collect())


def test_stems_that_a_text_comes_back_to(spark):
    """Made-up texts: a stem is toxic only where several words have it."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    once = [" ".join([*(word() for _ in range(40)), f"plomek{word()}"]) for _ in range(200)]
    often = [" ".join(f"plomek{word()}" if i % 8 == 0 else word() for i in range(40)) for _ in range(200)]
    tagger = toxicity.train(pa.array(once[:150] + often[:150]), [0] * 150 + [1] * 150)
    table = spark.createDataFrame([(i, t) for i, t in enumerate(once[150:] + often[150:])], "doc_id long, text string")
    assert all((r.score >= 0.7) == (r.doc_id >= 50) for r in toxicity.score_documents(table, tagger).collect())


def test_classifiers_separate_unseen_documents(spark):
    """Made-up classes: shouted words are bad, and words that begin with ``zorg`` are toxic."""
    draw = random.Random(4)
    plain = lambda: ["é"] + ["".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(40)]
    good = [" ".join(plain()) for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in plain()) for _ in range(150)]
    model = quality_classifier.train(pa.array(bad[:100] + good[:100]), [0] * 100 + [1] * 100)
    assert (model.scores(pa.array(good[100:])) > 0.7).all() and (model.scores(pa.array(bad[100:])) < 0.3).all()

    toxic = [" ".join([*x.split()[:20], f"zorg{draw.choice('abcd')}x", *x.split()[20:]]) for x in good]
    tagger = toxicity.train(pa.array(toxic[:100] + [" ".join(plain()) for _ in range(200)]), [1] * 100 + [0] * 200)
    table = spark.createDataFrame([(1, toxic[120], "x"), (2, good[120], "x"), (3, None, "x"), (4, "", "x")], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in toxicity.score_documents(table, tagger).collect()}
    assert found[1].score > 0.7 and max(found[i].score for i in (2, 3, 4)) < 0.3
    span = found[1].toxic_spans[0]
    assert toxic[120][span.start:span.start + span.length].startswith("zorg")
    scored = quality_classifier.score_documents(table, model)
    assert scored.count() == 4 and scored.schema["score"].dataType.simpleString() == "double"

