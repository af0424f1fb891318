"""Documents whose word shingles overlap almost entirely, and the classes that such links form.

Two sets of Jaccard similarity t share k of their first ``n - ceil(t * n) + k`` shingles in any common order. Rare
shingles come first here, and k is ``COMMON``, so few documents meet that aren't similar. Exact copies collapse into one set, and sets with the same first shingles
and size into one group. Groups meet by shared shingle, and members of groups that meet are compared in full.

A large family of near copies isn't compared pair by pair. Each group first meets a few neighbours; the links found
join most of the family into one class. Only what still stands in another class then meets the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.graph import components
from tillsight.llm.sql_text import stored
from tillsight.llm.tokens import Words, mix, slices

COUNTERS_LOG2 = 20  # counters of shingle frequency; a fixed number, so they can be sent to every task
COMMON = 3  # first shingles that a pair must share; fewer in sets smaller than that
NEIGHBOURS = 8
LEADERS = 4
PARITY_BITS = 512  # buckets whose odd or even counts tell sets apart
CLOSEST = 3  # neighbours that a group of a large family is compared with in full
RUN = 10_000  # sets with one shingle that are ordered together
BROADCAST_ROWS = 1_000_000  # ids of 24 bytes; a longer list is joined by shuffling


def shingles(words: Words, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, ascending; a shorter text is one shingle, none without words."""
    one = words.hashes()
    rolled = mix(one + np.uint64(1))
    for k in range(1, min(width, len(one))):
        rolled = mix(rolled[:-1] + mix(one[k:]))
    out = []
    for start, end in zip(words.first[:-1], words.first[1:], strict=True):
        if end - start >= width:
            out.append(np.unique(rolled[start:end - width + 1]))
        else:
            whole = np.full(min(1, end - start), end - start, np.uint64)
            for k in range(start, end):
                whole = mix(whole + mix(one[k:k + 1]))
            out.append(whole)
    return out


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNTERS_LOG2)).astype(np.int64)


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in all documents, by hash: one counter for many rare shingles or a frequent one."""
    size, part = 1 << COUNTERS_LOG2, 1 << 14

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for _, _, words in slices(batch.column(0)):
                counts += np.bincount(_counter(np.concatenate(shingles(words, width))), minlength=size)
        if counts.any():
            yield pa.RecordBatch.from_pydict({"part": np.arange(size // part),
                                              "counts": [c.astype(np.uint32).tobytes() for c in counts.reshape(-1, part)]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.uint32).astype(np.int64) for c in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    counts = np.zeros(size, np.int64)
    for row in parts:
        counts[row.part * part:(row.part + 1) * part] = np.frombuffer(row.counts, np.int64)
    return counts


def _by_frequency(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Names for shingles whose numeric order puts rare ones first: the count, then 44 bits of the hash."""
    often = np.minimum(counts[_counter(found)], (1 << 19) - 1)
    return often << 44 | (found & np.uint64((1 << 44) - 1)).astype(np.int64)


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``docs``: ``n_shingles``, ``unit`` (names the set; null if empty), ``prefix``, its rarest shingles, and ``parity``.

    ``parity`` has a bit for each of ``PARITY_BITS`` buckets, set where an odd number of the shingles falls.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, units, prefixes, parities = [], [], [], []
            for _, _, words in slices(batch.column(2)):
                for found in shingles(words, width):
                    n = len(found)
                    least = -(-percent * n // 100)  # what a similar set has in common at least
                    ranked = np.sort(_by_frequency(found, frequency.value))
                    sizes.append(n)
                    units.append(int(mix(found + np.uint64(n)).sum().astype(np.int64)) if n else None)
                    prefixes.append(ranked[:n - least + min(COMMON, least)].copy())
                    odd = np.bincount((found % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
                    parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(units, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n_shingles", "unit", "prefix", "parity"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, unit long, prefix array<long>, parity array<long>")


def _shared_postings(groups: DataFrame) -> DataFrame:
    """``token, n_shingles, grp, n_units`` for first shingles that several sets have, and the largest group having each."""
    postings = groups.select(F.explode("prefix").alias("token"), "n_shingles", "grp", "members")
    held = postings.groupBy("token").agg(F.sum("members").alias("n_units"), F.max("members").alias("largest")).where("n_units > 1")
    return postings.join(held, "token").drop("members")


def _near_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of groups worth comparing first.

    The groups with a shingle are ordered by how common their first shingles are. In a family of near copies, those next to
    the original lead; they are similar to most others. Each group meets the leaders and the groups just before it.
    Where few groups have a shingle, all their pairs come up, so a pair that only such shingles join must have ``COMMON`` of
    them. Of the others, a group keeps the ``CLOSEST`` by common first shingles; ``_remaining_pairs`` finds what this misses.
    A very frequent shingle is dealt into several runs, differently for each shingle.
    """
    typical = shared.groupBy("grp").agg(F.sum("n_units").alias("typical"))
    run = F.pmod(F.xxhash64("token", "grp"), F.ceil(F.col("n_units") / RUN))
    order = Window.partitionBy("token", "run").orderBy(F.desc("typical"), "grp")
    before = F.collect_list(F.struct("n_shingles", "grp")).over(order.rowsBetween(-NEIGHBOURS, -1))
    leaders = F.collect_list(F.when(F.col("place") <= LEADERS, F.struct("n_shingles", "grp"))).over(
        order.rowsBetween(Window.unboundedPreceding, -1))
    size, other = F.col("n_shingles"), F.col("other.n_shingles")
    near = shared.join(typical, "grp").withColumn("run", run).withColumn("place", F.row_number().over(order))
    near = near.withColumn("others", F.array_union(before, leaders))
    met = (
        near.select("n_shingles", F.col("grp").alias("b"), (F.col("n_units") > NEIGHBOURS + 1).alias("many"),
                    F.explode("others").alias("other"))
        .where(F.least(size, other) * 100 >= F.greatest(size, other) * percent)
        .groupBy(F.col("other.grp").alias("a"), "b",
                 F.least(F.lit(COMMON), F.ceil(F.least(size, other) * percent / 100)).alias("least"))
        .agg(F.count("*").alias("common"), F.max("many").alias("many"))
        .where("many or common >= least")
    )
    closest = F.row_number().over(Window.partitionBy("b", "many").orderBy(F.desc("common"), "a"))
    return met.withColumn("closest", closest).where(~F.col("many") | (F.col("closest") <= CLOSEST)).select("a", "b")


def _remaining_pairs(shared: DataFrame, units: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets that share a first shingle, may be similar by size and are in different classes so far.

    Where all sets with a shingle have met, or all are in one class, nothing remains. Elsewhere the sets
    outside the shingle's largest class meet the others. A pair comes up at one of its common shingles only, and
    not at all if the parities or the prefixes alone show too many differences.
    """
    open_tokens = shared.where((F.col("n_units") > NEIGHBOURS + 1) | (F.col("largest") > 1)).select("token", "grp")
    of_group = open_tokens.groupBy("grp").agg(F.collect_list("token").alias("open"))
    rows = (
        open_tokens.join(of_group, "grp").join(units.select("grp", "unit", "n_shingles", "prefix", "parity"), "grp")
        .join(classes.withColumnRenamed("node", "unit"), "unit", "left")
        .withColumn("component", F.coalesce("component", "unit"))
    )
    main = (
        rows.groupBy("token", "component").count().groupBy("token")
        .agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("classes"))
        .where("classes > 1").select("token", F.col("top.component").alias("main"))
    )
    rows = rows.join(main, "token").drop("grp")
    x, y = rows.where("component != main").alias("x"), rows.alias("y")
    c = F.col
    return x.join(y, (c("x.token") == c("y.token")) & (c("x.component") != c("y.component"))
                  & ((c("y.component") == c("y.main")) | (c("x.unit") < c("y.unit")))
                  & (100 * F.least(c("x.n_shingles"), c("y.n_shingles")) >= percent * F.greatest(c("x.n_shingles"), c("y.n_shingles")))
                  & _few_differences(_odd_difference("x.parity", "y.parity"), percent)
                  & (F.array_min(F.array_intersect("x.open", "y.open")) == c("x.token"))
                  & _few_differences(_known_difference("x.prefix", "y.prefix"), percent)
                  ).select(c("x.unit").alias("a"), c("y.unit").alias("b"))


def _few_differences(found: Column, percent: int) -> Column:
    """Whether the sets ``x`` and ``y``, which differ by ``found`` shingles at least, may still be similar."""
    return found * (100 + percent) <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent)


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose parities leave room for enough common shingles."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("unit")).distinct()
    known = stored(sets.join(wanted, "unit", "left_semi").select("unit", "n_shingles", "parity"), "similar-met")
    return pairs.join(known.alias("x"), F.col("a") == F.col("x.unit")).join(known.alias("y"), F.col("b") == F.col("y.unit")).where(
        _few_differences(_odd_difference("x.parity", "y.parity"), percent)).select("a", "b")


def _odd_difference(a: str, b: str) -> Column:
    """In how many buckets the counts of two sets differ by an odd number: each takes a shingle that just one set has."""
    return sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(PARITY_BITS // 64))


def _known_difference(a: str, b: str) -> Column:
    """How many shingles just one of two sets has, as far as both prefixes reach."""
    reach = F.least(F.array_max(a), F.array_max(b))
    within = [F.size(F.filter(x, lambda token: token <= reach)) for x in (a, b)]
    return within[0] + within[1] - 2 * F.size(F.array_intersect(a, b))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _full_sets(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``unit, tokens``: all shingles of the sets in ``pairs``, each from a document that has it."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("unit")).distinct()
    source = stored(sets.join(wanted, "unit").select(
        "unit", F.col("source.doc_id").alias("__id"), F.col("source.text_hash").alias("__hash")), "similar-sources")
    if source.count() <= BROADCAST_ROWS:  # else the texts would be shuffled to meet a few ids
        source = F.broadcast(source)
    texts = docs.join(source, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array([s.tobytes() for s in shingles(words, width)], pa.binary())], names=["unit", "tokens"])

    return stored(texts.select("unit", "text").mapInArrow(run, "unit long, tokens binary"), "similar-full-sets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("unit").alias("a"), F.col("tokens").alias("of_a")), "a").join(
        sets.select(F.col("unit").alias("b"), F.col("tokens").alias("of_b")), "b").select("a", "b", "of_a", "of_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                common = int((a[at] == b).sum())
                alike.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def similarity_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, is_first`` for every row of ``docs`` (``doc_id, text``).

    Two documents link if their sets of ``width``-word shingles, A-Z lower-cased, have a Jaccard similarity of ``percent``
    or more; ``component_id`` is the smallest ``doc_id`` that links lead to, and ``is_first`` marks its document. A text shorter than a shingle counts as one
    shingle; null texts and texts without words link with nothing. Null ids are never the smallest unless alone. Repeated rows
    link like copies. Shingles are compared by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(_sketches(docs, width, percent), "similar-sketches")
    sets = sketches.where("unit is not null").groupBy("unit", "n_shingles").agg(
        F.min(_identity()).alias("source"), F.first("prefix").alias("prefix"), F.first("parity").alias("parity"))
    sets = stored(sets.withColumn("group_key", F.xxhash64("prefix")), "similar-sets")
    groups = sets.groupBy("n_shingles", "group_key").agg(F.min("unit").alias("grp"), F.count("*").alias("members"))
    units = sets.join(stored(groups, "similar-groups"), ["n_shingles", "group_key"])
    shared = stored(_shared_postings(units.where("unit = grp")), "similar-postings")

    near = stored(_ordered(_near_pairs(shared, percent).union(
        units.where("unit != grp").select(F.col("grp").alias("a"), F.col("unit").alias("b")))), "similar-pairs")
    close = stored(_possible(near, sets, percent), "similar-pairs")
    links = stored(_verified(close, _full_sets(docs, sets, close, width), percent), "similar-links")
    rest = stored(_ordered(_remaining_pairs(shared, units, components(links), percent)).join(near, ["a", "b"], "left_anti"), "similar-pairs")
    more = stored(_verified(rest, _full_sets(docs, sets, rest, width), percent), "similar-links")

    classes = components(links.union(more)).withColumnRenamed("node", "unit")
    classed = stored(sets.select("unit", "source").join(classes, "unit", "left").select(
        "unit", "source", F.coalesce("component", "unit").alias("component")), "similar-classes")
    first = classed.groupBy("component").agg(F.min("source").alias("first"))
    return sketches.drop("prefix", "parity").join(classed.join(first, "component").select("unit", "first"), "unit", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce(_identity() == F.col("first"), F.lit(True)).alias("is_first"))


def _identity() -> Column:
    """Orders documents by id, null last, and then by text."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")


def without_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class of similar ones, that of the smallest ``doc_id``; all columns stay.

    Documents without words are kept. Of rows that repeat both ``doc_id`` and ``text``, one is kept.
    """
    first = similarity_classes(docs, width, percent).where("is_first").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    kept = docs.withColumn("__text", F.xxhash64("text")).join(
        first, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "__text"]).drop("__text")
