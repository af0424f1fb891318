"""A backoff language model of words, counted over a whole corpus and used where the texts are.

The model is a weighted automaton. Every word is a state, with an arc for each word seen after it. What absolute discounting
takes from the arcs goes to a failure arc, whose backoff weight leads to the root; the root has an arc for every word. A text is
read once from left to right; its log-probability is the sum along its path.

Neither the corpus nor the model fits one machine. Texts are gathered into chunks, and each chunk counts its own states and arcs.
States are dealt into buckets that add up the counts of all chunks, and each chunk gets back the totals of what it asked for, in
the order in which it asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.sql_text import stored
from tillsight.llm.tokens import Words, mix, slices

CHUNK_BYTES = 8 << 20
BUCKET_CHUNKS = 2  # a bucket adds up about as many arcs as so many chunks have
PART_TOKENS = 1 << 18  # a word that occurs more often has its arcs dealt over several buckets
DISCOUNT = 0.5
BEGIN, END = np.uint64(1), np.uint64(2)  # stand for the start and the end of a text among word hashes
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with ``END`` after every text, and how many tokens each text has."""
    return np.insert(words.hashes(), words.first[1:], END), np.diff(words.first) + 1


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in the ascending ``keys``; -1 where missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds ``values[cuts[i]:cuts[i + 1]]``."""
    offsets = (cuts * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())


def _joined(column: pa.ChunkedArray | pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows of a binary column end to end, and the cuts between the rows."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    size = np.dtype(kind).itemsize
    values = np.frombuffer(data, kind, (at[-1] - at[0]) // size, at[0]) if at[-1] > at[0] else np.zeros(0, kind)
    return values, (at - at[0]) // size


@dataclass
class _Chunk:
    """Texts as positions in their own ascending list of word hashes, with the states on their paths.

    A state is a word or one part of a frequent word's arcs; ``word`` is the word it belongs to. States ascend by ``key``.
    ``state`` is the state that each token is read in.
    """

    words: np.ndarray
    tokens: np.ndarray
    rows: pa.Table
    first: np.ndarray
    source: np.ndarray
    key: np.ndarray
    word: np.ndarray
    is_first: np.ndarray
    state: np.ndarray

    def arcs(self) -> np.ndarray:
        """Each token's arc; a number that ascends by state and then by target."""
        arcs = self.state.astype(np.int64)
        arcs *= len(self.words)
        arcs += self.tokens
        return arcs


def _sources(words: np.ndarray, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    begin = np.searchsorted(words, BEGIN)
    source = np.append(begin, tokens[:-1]).astype(np.int32)
    source[first] = begin
    return source


def _opened(words: pa.Buffer, tokens: pa.Buffer, rows: pa.Buffer) -> tuple[np.ndarray, np.ndarray, pa.Table, np.ndarray]:
    table = pa.ipc.open_stream(rows).read_all()
    length = table["n_tokens"].to_numpy()
    places = np.frombuffer(pa.decompress(tokens, 4 * int(length.sum()), "zstd"), np.uint8).reshape(4, -1)
    return np.frombuffer(words, np.uint64), np.ascontiguousarray(places.T).view("<i4")[:, 0], table, np.cumsum(length) - length


def _row(table: pa.RecordBatch | pa.Table, i: int) -> dict:
    """One row; binary values are not copied."""
    return {name: table[name][i].as_py() if name == "chunk" else table[name][i].as_buffer() for name in table.schema.names}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, since each holds a whole chunk."""
    for batch in batches:
        for i in range(len(batch)):
            yield _row(batch, i)


def _chunk(row: dict, parts: tuple[np.ndarray, np.ndarray]) -> _Chunk:
    words, tokens, rows, first = _opened(row["words"], row["tokens"], row["rows"])
    source = _sources(words, tokens, first)
    n_parts, at = np.ones(len(words), np.int64), _find(words, parts[0])
    n_parts[at[at >= 0]] = parts[1][at >= 0]
    word, start = np.repeat(np.arange(len(words)), n_parts), np.cumsum(n_parts) - n_parts
    part = np.arange(len(word)) - start[word]
    key = mix(words[word] + part.astype(np.uint64) * _STEP)
    order = np.argsort(key)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    state = rank[start][source]
    split = np.flatnonzero((n_parts > 1)[source])  # few words have several parts
    state[split] = rank[start[source[split]] + (words[tokens[split]] % n_parts[source[split]].astype(np.uint64)).astype(np.int64)]
    return _Chunk(words, tokens, rows, first, source, key[order], word[order], part[order] == 0, state)


def _chunks(docs: DataFrame) -> DataFrame:
    """``chunk, words, tokens, rows``: about ``CHUNK_BYTES`` of texts in each row, as word hashes, positions and other columns."""
    size = CHUNK_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled = [], 0

        def flush() -> pa.RecordBatch:
            hashes, lengths, rows = zip(*held, strict=True)
            words, tokens = np.unique(np.concatenate([*hashes, [BEGIN]]), return_inverse=True)
            table = pa.Table.from_batches(rows).append_column("n_tokens", pa.array(np.concatenate(lengths).astype(np.int64)))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(table)
            places = tokens[:-1].astype("<i4").view(np.uint8).reshape(-1, 4).T  # the upper bytes are nearly all alike
            return pa.RecordBatch.from_pydict({
                "words": [words.tobytes()], "tokens": [pa.compress(places.tobytes(), "zstd", asbytes=True)],
                "rows": [sink.getvalue().to_pybytes()]})

        for batch in batches:
            others = batch.drop_columns(["text"])
            for row, to, words in slices(batch["text"]):
                held.append((*_tokens(words), others.slice(row, to - row)))
                filled += len(words.data)
                if filled >= size:
                    yield flush()
                    held, filled = [], 0
        if held:
            yield flush()

    found = docs.mapInArrow(run, "words binary, tokens binary, rows binary")
    return stored(found.select(F.monotonically_increasing_id().alias("chunk"), "*"), "language-chunks")


def _parts(chunks: DataFrame, n_chunks: int) -> tuple[np.ndarray, np.ndarray]:
    """Words that occur more than ``PART_TOKENS`` times, and how many parts each has. This only spreads the work."""
    least = PART_TOKENS / n_chunks  # a word that is rarer in every chunk can't reach PART_TOKENS

    def count(row: dict) -> pa.RecordBatch:
        words, tokens, _, first = _opened(**row)
        n = np.bincount(_sources(words, tokens, first), minlength=len(words))
        return pa.RecordBatch.from_pydict({"key": words[n >= least].astype(np.int64), "n": n[n >= least]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(count, _rows(batches))

    counts = chunks.select("words", "tokens", "rows").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > PART_TOKENS).toArrow()
    return found["key"].to_numpy().astype(np.uint64), -(-found["n"].to_numpy() // PART_TOKENS)


def _add_up(asked: pa.Table) -> pa.Table:
    """Totals of one bucket's states and arcs, for each chunk in its own order.

    ``totals`` and ``kinds`` tell how often a state's word was seen and how many arcs leave the state. ``n`` and ``v`` are the
    bucket's tokens and words, in one row.
    """
    (keys, state_cuts), (targets, arc_cuts) = (_joined(asked[c], np.uint64) for c in ("keys", "targets"))
    seen, fan, taken = (_joined(asked[c], np.uint32)[0] for c in ("seen", "fan", "taken"))
    found, state = np.unique(keys, return_inverse=True)
    totals = np.bincount(state, seen, len(found)).astype(np.int64)
    arcs, arc = np.unique(mix(np.repeat(keys, fan) * _STEP + targets), return_inverse=True)
    arc_totals = np.bincount(arc, taken, len(arcs)).astype(np.int64)
    leaves = np.zeros(len(arcs), np.int64)
    leaves[arc] = np.repeat(state, fan)
    kinds = np.bincount(leaves[arc_totals > 0], minlength=len(found))
    counted = totals[found != mix(np.array([BEGIN]))]
    once = np.arange(len(asked)) == 0
    return pa.table({
        "chunk": asked["chunk"], "bucket": asked["bucket"], "totals": _cut(totals[state], state_cuts),
        "kinds": _cut(kinds[state], state_cuts), "arcs": _cut(arc_totals[arc], arc_cuts),
        "n": once * counted.sum(), "v": once * np.count_nonzero(counted)})


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """``docs`` without its ``text``, with the log10 probabilities of each whole text.

    The model learns from the rows where ``training`` holds. Tokens are the words, A-Z lower-cased, and an end.
    Added columns: ``n_tokens``; ``n_known``, those seen in training; ``train_tokens``; ``base_score``, by
    add-one smoothed word counts alone; ``score``, by the automaton. A null or empty text is just an end. Repeated rows count and
    score each. Columns named like the added ones are replaced.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    docs = docs.withColumn("__training", F.coalesce(training, F.lit(False))).drop(*added)
    kept = [f for f in docs.schema.fields if f.name not in ("text", "__training")]
    chunks = _chunks(docs)
    n_chunks = max(1, chunks.count())
    n_buckets = -(-n_chunks // BUCKET_CHUNKS)
    parts = docs.sparkSession.sparkContext.broadcast(_parts(chunks, n_chunks))

    def ask(row: dict) -> pa.RecordBatch:
        c = _chunk(row, parts.value)
        trained = np.repeat(c.rows["__training"].to_numpy(), c.rows["n_tokens"].to_numpy())
        seen = np.bincount(c.tokens, trained, len(c.words))
        seen[np.searchsorted(c.words, BEGIN)] = np.count_nonzero(trained[c.first])
        bucket = ((c.key >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
        buckets, cuts = np.unique(bucket, return_index=True)
        cuts = np.append(cuts, len(bucket))
        arcs = c.arcs()
        arcs *= 2
        arcs += trained
        arcs.sort()  # equal arcs lie together, and the last bit tells which of them are trained on
        new = np.flatnonzero(np.diff(arcs >> 1, prepend=-1))
        taken = np.add.reduceat((arcs & 1).astype(np.uint32), new, dtype=np.uint32)
        arc_state, arc_target = np.divmod(arcs[new] >> 1, len(c.words))
        del arcs, new
        arc_cuts = np.searchsorted(arc_state, cuts)
        return pa.RecordBatch.from_pydict({
            "chunk": np.full(len(buckets), row["chunk"]), "bucket": buckets, "keys": _cut(c.key, cuts),
            "seen": _cut((seen[c.word] * c.is_first).astype(np.uint32), cuts),
            "fan": _cut(np.bincount(arc_state, minlength=len(c.key)).astype(np.uint32), cuts),
            "targets": _cut(c.words[arc_target], arc_cuts),
            "taken": _cut(taken, arc_cuts)})

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(ask, _rows(batches))  # a call of its own frees each chunk before the next is opened

    asked = chunks.mapInArrow(
        ask_all, "chunk long, bucket long, keys binary, seen binary, fan binary, targets binary, taken binary")
    answers = stored(asked.groupBy("bucket").applyInArrow(
        _add_up, "chunk long, bucket long, totals binary, kinds binary, arcs binary, n long, v long"), "language-counts")
    n, v = (x or 0 for x in answers.agg(F.sum("n"), F.sum("v")).first())

    def read(texts: pa.Table, model: pa.Table) -> pa.Table:
        c = _chunk(_row(texts, 0), parts.value)
        model = model.sort_by("bucket")
        totals, kinds, arcs = (_joined(model[x], np.int64)[0] for x in ("totals", "kinds", "arcs"))
        seen, kinds = (np.bincount(c.word, x, len(c.words)) for x in (totals, kinds))
        count, before = seen[c.tokens], seen[c.source]
        root = (count + 1) / (n + v + 1)
        taken = np.maximum(arcs[np.unique(c.arcs(), return_inverse=True)[1]] - DISCOUNT, 0) + DISCOUNT * kinds[c.source] * root
        chance = np.where(before > 0, taken / np.maximum(before, 1), root)
        scores = {"n_known": (count > 0).astype(np.int64), "base_score": np.log10(root), "score": np.log10(chance)}
        out = {name: np.add.reduceat(values, c.first) for name, values in scores.items()}
        out |= {"n_tokens": c.rows["n_tokens"], "train_tokens": np.full(len(c.first), n, np.int64)}
        return pa.table({**{f.name: c.rows[f.name] for f in kept}, **{x: out[x] for x in added}})

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return chunks.groupBy("chunk").cogroup(answers.drop("n", "v").groupBy("chunk")).applyInArrow(
        read, f"{columns}n_tokens long, n_known long, train_tokens long, base_score double, score double")
