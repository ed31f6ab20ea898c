"""Groups of near-duplicate documents by bottom-k sketches.

A document is its set of word shingles; the ``k`` smallest hashes of the set are its
sketch.  Inverted lists of neighbouring sketch values bring similar documents together, the
sketch of the union estimates their similarity, and the full sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.operators.joins import join_small

from . import bytetext as bt
from .columns import number_others
from .components import connected_components, in_few_parts

WORDS = 5
PERCENT = 80
SKETCH = 32
# Of a sketch of 32 values, two sets with a similarity of 0.8 or more share under 14
# with a probability below one in a million.
LEAST_SHARED = 14
PARITY_WORDS = 8
# Pairs seldom share a list without sharing one of the lists just before it, so this
# many tell nearly always that a pair has come out already.
LISTS_BEFORE = 3
# Members of a list from which on it is split by the size of the sets.
LONG_LIST = 64
SETS_IN_PART = 1_000

_WORD = np.ones(256, bool)
_WORD[9:14] = _WORD[32] = False


def _row_name() -> Column:
    """A 64-bit name for a row's id and text, as ids can be missing or repeated."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each document, ascending; one for all words if there are fewer."""
    lowered = bt.lower_ascii(data)
    starts, ends, first = bt.spans_of(_WORD[lowered], offsets)
    codes = bt.span_hashes(bt.byte_sums(lowered), starts, ends)
    sums = bt.prefix_sums(codes)
    hashes = bt.as_signed(bt.rolling_hashes(sums, words))
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(hashes[a : b - words + 1]))
        elif b > a:
            sets.append(bt.as_signed(bt.span_hashes(sums, np.array([a]), np.array([b]))))
        else:
            sets.append(np.empty(0, np.int64))
    return sets


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(sets) + 1, np.int32)
    np.cumsum([len(s) for s in sets], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*sets, np.empty(0, np.int64)])))


def _set_ids(sets: list[np.ndarray]) -> pa.Array:
    """A 64-bit name for each whole set."""
    sums = np.array([[s.view(np.uint64).sum(dtype=np.uint64), bt.mix(s.view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)] for s in sets], np.uint64).reshape(-1, 2)
    return pa.array(bt.as_signed(bt.mix(bt.mix(sums[:, 0]) + sums[:, 1])))


def _parities(sets: list[np.ndarray]) -> pa.Array:
    """Bits that tell whether an odd number of a set's hashes falls on each; two sets differ in at least as many hashes as bits."""
    bits = 64 * PARITY_WORDS
    odd = np.array([np.bincount(s & (bits - 1), minlength=bits) & 1 for s in sets], np.uint8).reshape(-1, bits)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * PARITY_WORDS), pa.array(np.packbits(odd, axis=1).view(np.int64).ravel()))


def sketches(docs: DataFrame, *, words: int = WORDS, size: int = SKETCH) -> DataFrame:
    """Per document its ``row``, ``n_shingles``, a hash ``set_id`` of its whole set, its ``sketch`` and its ``parity`` bits."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, data, offsets in bt.slices(batches, "text"):
            sets = _shingle_sets(data, offsets, words)
            columns = [
                run.column("doc_id"),
                run.column("row"),
                pa.array([len(s) for s in sets], pa.int64()),
                _set_ids(sets),
                _lists([s[:size] for s in sets]),
                _parities(sets),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_shingles", "set_id", "sketch", "parity"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row_name().alias("row"), "text")
    return rows.mapInArrow(sketch, "doc_id long, row long, n_shingles long, set_id long, sketch array<long>, parity array<long>")


def full_sets(docs: DataFrame, *, words: int = WORDS) -> DataFrame:
    """The whole ``shingles`` of each document whose set has the name ``id``; other documents are left out."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, data, offsets in bt.slices(batches, "text"):
            sets = _shingle_sets(data, offsets, words)
            found = pa.RecordBatch.from_arrays([run.column("id"), _lists(sets)], ["id", "shingles"])
            yield found.filter(pa.compute.equal(run.column("id"), _set_ids(sets)))

    return docs.select("id", "text").mapInArrow(sets_of, "id long, shingles array<long>")


def inverted_lists(classes: DataFrame) -> DataFrame:
    """``id``, its ``keys`` that other classes have too in the order of the sketch, its ``weight`` and what the comparisons need.

    A key stands for two neighbouring values of a sketch.  Unlike documents often
    share a frequent shingle but seldom two in a row, so the lists of keys stay short
    however large the corpus is.  Two sets with a similarity of 0.8 or more share
    each value of the sketch of their union with a probability of 0.8; that no two
    in a row are shared has a probability below one in a hundred million at 32
    values.  If the sketch holds the whole union, it can't happen.  ``weight`` is how
    widely a class's keys are shared.
    """
    neighbours = F.transform(F.slice("sketch", F.lit(1), F.size("sketch") - 1), lambda v, i: F.xxhash64(v, F.get("sketch", i + 1)))
    keys = classes.where(F.size("sketch") > 1).select("id", F.posexplode(neighbours).alias("place", "value"))
    frequent = keys.groupBy("value").agg(F.count("*").alias("classes")).where("classes > 1")
    in_order = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    found = keys.join(frequent, "value").groupBy("id").agg(in_order.alias("keys"), F.sum("classes").alias("weight"))
    # For comparing, the upper halves of the hashes are enough: they keep the order and take half the room.
    halves = F.transform("sketch", lambda v: F.shiftright(v, 32).cast("int"))
    return found.join(classes.select("id", "n_shingles", halves.alias("sketch"), "parity"), "id")


def _central_pairs(lists: DataFrame, size: int, least_shared: int, percent: int) -> DataFrame:
    """Pairs of every class with up to two more central classes that it shares a list with.

    The members with the most widely shared keys stand in the middle of a group of
    near copies, so most of the group links to them directly.  Few pairs a class
    are enough here, as full sets are moved for each.
    """
    postings = lists.select("id", "weight", F.explode("keys").alias("value"))
    central = F.struct("weight", "id")
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    chosen = postings.groupBy("value").agg(F.max(F.when(half, central)).alias("p"), F.max(F.when(~half, central)).alias("q"))
    above = postings.join(chosen, "value").select("id", F.explode(F.filter(F.array("p", "q"), lambda pivot: pivot > central)).alias("pivot")).distinct()
    pairs = above.select(F.col("id").alias("x"), F.col("pivot.id").alias("y"), "pivot")
    best = _hopeful(pairs, lists, size, least_shared, percent).groupBy("x").agg(F.slice(F.sort_array(F.collect_list("pivot"), asc=False), 1, 2).alias("best"))
    return _ordered(best.select("x", F.explode("best.id").alias("y")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _enough(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (size_a + size_b - common)


def _sizes_allow(x: str, y: str, percent: int) -> Column:
    """Whether two sets can be linked by their sizes and parity bits."""
    differing = sum(F.bit_count(F.get(f"parity_{x}", F.lit(i)).bitwiseXOR(F.get(f"parity_{y}", F.lit(i)))) for i in range(PARITY_WORDS))
    small, large = F.least(f"n_shingles_{x}", f"n_shingles_{y}"), F.greatest(f"n_shingles_{x}", f"n_shingles_{y}")
    return (100 * small >= percent * large) & ((100 + percent) * differing <= (100 - percent) * (small + large))


def _hopeful(pairs: DataFrame, lists: DataFrame, size: int, least_shared: int, percent: int) -> DataFrame:
    """The ``pairs`` (``x``, ``y``) that can be linked by what is known of the two sets and the sketch of their union."""
    known = lists.select("id", "n_shingles", "sketch", "parity")
    small, large = F.least("n_shingles_x", "n_shingles_y"), F.greatest("n_shingles_x", "n_shingles_y")
    union = F.array_union("sketch_x", "sketch_y")
    last = F.get(F.sort_array(union), F.lit(size - 1))
    shared = F.size(F.filter(F.array_intersect("sketch_x", "sketch_y"), lambda v: last.isNull() | (v <= last)))
    # All common values are counted only if the sketch holds the whole union, not just both sets.
    whole = (large <= size) & (F.size(union) <= size)
    needed = F.when(whole, F.ceil(large * percent / 100)).otherwise(F.least(F.lit(least_shared), small))
    joined = pairs.join(_side(known, "x"), "x").join(_side(known, "y"), "y")
    return joined.where(_sizes_allow("x", "y", percent) & (shared >= needed)).select(*pairs.columns)


def _side(table: DataFrame, side: str) -> DataFrame:
    return table.select(*(F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in table.columns))


def _linked(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough.

    Few classes are in a pair that is still open.  Only their sets are made, again
    from the text, of one document each.
    """
    pairs = in_few_parts(pairs.checkpoint())
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    examples = classes.select("id", "first.row").join(ids, "id", "left_semi").checkpoint()
    sets = in_few_parts(full_sets(join_small(docs.select(_row_name().alias("row"), "text"), examples, "row"), words=words).checkpoint(), SETS_IN_PART)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    joined = pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
    return joined.where(_enough(common, F.size("shingles_a"), F.size("shingles_b"), percent)).select("a", "b").distinct()


def _open_lists(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the lists with several components: ``id``, ``value``, ``component``, whether it is ``outside`` the list's largest and the number of ``members``."""
    placed = lists.select("id", "keys").join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"), F.explode("keys").alias("value"))
    counts = placed.groupBy("value", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("value").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components"), F.sum("n").alias("members")).where("components > 1")
    return placed.join(largest, "value").select("id", "value", "component", (F.col("component") != F.col("largest")).alias("outside"), "members")


def _toward_largest(lists: DataFrame, labels: DataFrame, size: int, least_shared: int, percent: int) -> DataFrame:
    """Pairs of every class outside a list's largest component with two members of it, other ones in each list.

    A class at the edge of a group is often unlike its centre but like some other
    members.  One link is enough to join it, so few are left to meet all.
    """
    open_lists = _open_lists(lists, labels)
    drawn = F.struct(F.xxhash64("id", "value").alias("draw"), "id")
    members = open_lists.where("not outside").groupBy("value").agg(F.min(drawn).alias("p"), F.max(drawn).alias("q"))
    pairs = open_lists.where("outside").join(members, "value").select(F.col("id").alias("x"), F.explode(F.array("p.id", "q.id")).alias("y")).distinct()
    return _ordered(_hopeful(pairs, lists, size, least_shared, percent))


def _between_components(lists: DataFrame, labels: DataFrame, size: int, least_shared: int, percent: int) -> DataFrame:
    """Candidate pairs of classes that share a list but are not connected yet.

    In every list the members outside its largest component meet all the others,
    which covers each pair of different components.  In long lists only classes of
    about the same size meet.  A pair with many common lists doesn't come out of
    each: a list is passed over if both classes also share one of the
    ``LISTS_BEFORE`` lists before it.  The first list that they share is never
    passed over, so no pair is lost.
    """
    # Linked sets are in the same or in neighbouring steps of size; steps are a little wider than needed, for rounding.
    step = F.floor(F.log("n_shingles") / (1.001 * math.log(100 / percent)))
    # No set has this step: short lists aren't split.
    unsplit = F.lit(-2).cast("long")
    place = F.array_position("keys", F.col("value")).cast("int")
    before = F.slice("keys", F.greatest(place - LISTS_BEFORE, F.lit(1)), F.least(place - 1, F.lit(LISTS_BEFORE)))
    described = (
        _open_lists(lists, labels)
        .join(lists.select("id", "keys", "n_shingles", "parity"), "id")
        .select("id", "value", "component", "outside", "n_shingles", "parity", before.alias("before"), F.when(F.col("members") >= LONG_LIST, step).otherwise(unsplit).alias("step"))
    )
    steps = F.when(F.col("step") == unsplit, F.array("step")).otherwise(F.array(F.col("step") - 1, F.col("step"), F.col("step") + 1))
    x = _side(described.where("outside").withColumn("step", F.explode(steps)), "x")
    y = _side(described, "y")
    meets = (
        (F.col("value_x") == F.col("value_y"))
        & (F.col("step_x") == F.col("step_y"))
        & (F.col("component_x") != F.col("component_y"))
        # Of two outside the largest component, one order is enough.
        & (~F.col("outside_y") | (F.col("x") < F.col("y")))
        & _sizes_allow("x", "y", percent)
        & ~F.arrays_overlap("before_x", "before_y")
    )
    pairs = _ordered(x.join(y, meets).select("x", "y")).select(F.col("a").alias("x"), F.col("b").alias("y"))
    return _ordered(_hopeful(pairs, lists, size, least_shared, percent))


def near_duplicate_groups(docs: DataFrame, *, words: int = WORDS, percent: int = PERCENT, size: int = SKETCH, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Per document ``n_shingles``, the ``component_id`` of its group and whether it is ``kept``.

    Documents are linked if their shingle sets have at least ``percent`` per cent of
    their union in common; a group is what links connect, named by its smallest
    ``doc_id``, which is the one kept.  ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored.  Texts without words are groups of their own.  Rows that
    repeat an id and text get the same result.  Rows with a null id are compared like
    others and kept only if no row of their group has an id; of different texts with
    the same id in one group, one is kept.

    Documents with equal sets form one class, of which only one member is
    compared.  Large groups of similar classes are joined through a few members
    of each list before the rest is compared, so pairs inside a group are not
    listed.  The lists are sure to bring linked documents together from 70 per cent
    up; a lower ``percent`` is refused.
    """
    return _grouped_rows(docs, words, percent, size, least_shared).drop("row")


def _grouped_rows(docs: DataFrame, words: int, percent: int, size: int = SKETCH, least_shared: int = LEAST_SHARED) -> DataFrame:
    """The result of ``near_duplicate_groups`` with the ``row`` that each line is about."""
    if not 70 <= percent < 100:
        raise ValueError("percent must be from 70 to 99")
    found = sketches(docs, words=words, size=size).checkpoint()
    classes = (
        found.where("n_shingles > 0")
        .groupBy(F.col("set_id").alias("id"))
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("parity").alias("parity"))
        .checkpoint()
    )
    lists = inverted_lists(classes).checkpoint()

    links = _linked(_central_pairs(lists, size, least_shared, percent), docs, classes, words, percent).checkpoint()
    labels = connected_components(links)
    for candidates in (_toward_largest, _between_components):
        more = _linked(candidates(lists, labels, size, least_shared, percent), docs, classes, words, percent).checkpoint()
        if not more.isEmpty():
            labels = connected_components(labels.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    placed = classes.select("id", "first").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = placed.groupBy("component").agg(F.min("first").alias("kept"))
    named = placed.join(names, "component").select(F.col("id").alias("set_id"), F.col("kept.doc_id").alias("component_id"), F.col("kept.row").alias("kept_row"))
    results = found.select("doc_id", "row", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(named, "set_id", "left")
    return results.select("doc_id", "row", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce(F.col("row") == F.col("kept_row"), F.lit(True)).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, *, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of every near-duplicate group; the columns stay as they are and can have any name."""
    groups = _grouped_rows(docs, words, percent).select(F.col("row").alias("_row"), "kept").checkpoint()
    dropped = groups.where("not kept").select("_row").distinct()
    plain = number_others(docs, "doc_id", "text")
    rest = plain.withColumn("_row", _row_name()).join(dropped, "_row", "left_anti")
    repeated = groups.where("kept").groupBy("_row").count().where("count > 1").select("_row").checkpoint()
    if repeated.isEmpty():
        return rest.select(plain.columns).toDF(*docs.columns)
    # Of rows that repeat a kept id and text one is enough; only they are gathered.
    once = rest.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return rest.join(repeated, "_row", "left_anti").union(once).select(plain.columns).toDF(*docs.columns)
