"""Exact repeated passages anywhere in a corpus, found by suffix sorting.

A passage counts as repeated if a string of ``LENGTH`` bytes also starts somewhere
else.  Sorting every suffix of a corpus would move each text many times over, so
the suffixes are first dealt out by an anchor: the least hash of a short gram
inside the string, which equal strings share.  Only anchors that occur more than
once go on with their text, and their suffixes are sorted in two stages: shallow, by
splitting on one eight-byte word after the other, and deep, by tries that look at
branching words only.  An anchor that too many different passages share, such as a
footer's, is not sorted in one place: its strings are dealt out by their own digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.operators.joins import join_small
from epipanel.session import new_run_folder

from . import bytetext as bt
from .columns import number_others

LENGTH = 200
GRAM = 80
SHALLOW_WORDS = 3
SORT_SUFFIXES = 1 << 20
REMEMBERED = 1 << 20
# A gram is crowded if it has more segments than CROWD, and more than VARIANTS different ones.
CROWD = 1 << 14
VARIANTS = 1 << 10

_HIGH = np.uint64(0xFFFFFFFF00000000)


def row_key(id_column: str = "doc_id") -> Column:
    """A 64-bit name for a row's id and text; rows that repeat both share it."""
    return F.xxhash64(id_column, "text")


def _segments(data: np.ndarray, offsets: np.ndarray):
    """Runs of string starts with a common anchor: row, start in the row, number of starts, gram and content hash."""
    lengths = np.diff(offsets)
    starts_in = np.maximum(0, lengths - LENGTH + 1)
    total = int(starts_in.sum())
    if total == 0:
        return None
    sums = bt.byte_sums(data)
    grams = bt.rolling_hashes(sums, GRAM)
    # The leftmost least gram: half the hash, then the position, decide.
    least = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
    window, width = LENGTH - GRAM + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    rows = np.repeat(np.arange(len(lengths)), starts_in)
    at = np.arange(total) - np.repeat(np.cumsum(starts_in) - starts_in, starts_in) + offsets[rows]
    anchors = (least[at] & ~_HIGH).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])])
    counts = np.diff(np.r_[first, total])
    begin, rows = at[first], rows[first]
    content = bt.span_hashes(sums, begin, begin + counts - 1 + LENGTH)
    return rows, begin - offsets[rows], counts, grams[anchors[first]], content


def _anchored(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, data, offsets in bt.slices(batches, "text"):
            if (found := _segments(data, offsets)) is not None:
                rows, begin, counts, grams, content = found
                columns = [run.column("key").take(pa.array(rows)), pa.array(begin, pa.int32()), pa.array(counts, pa.int32()), pa.array(bt.as_signed(grams)), pa.array(bt.as_signed(content))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "begin", "starts", "gram", "content"])

    return docs.where(F.octet_length("text") >= LENGTH).select("key", "text").mapInArrow(cut, "key long, begin int, starts int, gram long, content long")


def _packed(docs: DataFrame) -> DataFrame:
    """``key`` and the compressed ``text`` of documents, for the way through a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packer = zstandard.ZstdCompressor(level=1)
        for run, data, offsets in bt.slices(batches, "text"):
            raw = data.tobytes()
            texts = [packer.compress(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([run.column("key"), pa.array(texts, pa.binary())], ["key", "text"])

    return docs.where(F.octet_length("text") >= LENGTH).select("key", "text").mapInArrow(pack, "key long, text binary")


def _texts_of(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """The bytes of each distinct candidate segment by gram; a task sends a text once, and a bare row if it meets it again."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpacker = zstandard.ZstdDecompressor()
        seen: dict[int, bool] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                raw = unpacker.decompress(batch.column("text")[row].as_py())
                begin, starts, grams, content = (part.to_pylist() for part in batch.column("found")[row].values.flatten())
                rows: list[tuple[int, int, bytes | None]] = []
                for a, n, gram, name in zip(begin, starts, grams, content, strict=True):
                    again = seen.get(name)
                    if again:
                        continue
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen[name] = again is not None
                    rows.append((gram, name, raw[a : a + n - 1 + LENGTH] if again is None else None))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["gram", "content", "text"])

    # Sets, because rows that repeat id and text share a key and would each add all their segments.
    by_text = candidates.groupBy("key").agg(F.collect_set(F.struct("begin", "starts", "gram", "content")).alias("found"))
    return _packed(docs).join(by_text, "key").select("text", "found").mapInArrow(extract, "gram long, content long, text binary")


def equal_strings(text: np.ndarray, positions: np.ndarray, groups: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Sort the suffixes at ``positions`` by their first ``length`` bytes within ``groups``.

    Returns a class number for each; equal strings of one group have equal numbers and
    a suffix that equals no other has -1.  ``length`` is a multiple of eight and
    ``text`` reaches ``length`` bytes past every position.
    """
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    depth_words = length // 8
    classes = np.full(len(positions), -1, np.int64)
    active, group = np.arange(len(positions)), groups.astype(np.int64)

    def split(active: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order by the keys and number the runs of equal ones; suffixes alone in theirs are in place."""
        order = np.lexsort(keys[::-1])
        change = np.zeros(len(order), bool)
        change[:1] = True
        for key in keys:
            key = key[order]
            change[1:] |= key[1:] != key[:-1]
        number = np.cumsum(change) - 1
        shared = np.bincount(number)[number] > 1
        return active[order][shared], number[shared]

    # Shallow: multikey quicksort with eight bytes as one character.
    for depth in range(min(SHALLOW_WORDS, depth_words)):
        active, group = split(active, group, words[positions[active] + 8 * depth])
        if not len(active):
            return classes
    # Deep: one path of every group's trie at a time.  The group's first suffix is the
    # path; the others leave it at their first different word and form the subtrees.
    named = 0
    while len(active):
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        path = active[first][np.cumsum(np.r_[False, group[1:] != group[:-1]])]
        leaves = np.full(len(active), depth_words, np.int64)
        branch = np.zeros(len(active), np.uint64)
        along = np.arange(len(active))
        for depth in range(SHALLOW_WORDS, depth_words):
            own = words[positions[active[along]] + 8 * depth]
            off = own != words[positions[path[along]] + 8 * depth]
            leaves[along[off]], branch[along[off]] = depth, own[off]
            along = along[~off]
        ends = np.zeros(int(group[-1]) + 1, np.int64)
        np.add.at(ends, group[along], 1)
        equal = along[ends[group[along]] > 1]
        classes[active[equal]] = named + group[equal]
        named += int(group[-1]) + 1
        rest = leaves < depth_words
        active, group = split(active[rest], group[rest], leaves[rest], branch[rest])
    return classes


def _repeated_starts(grams: np.ndarray, content: np.ndarray, texts: list[bytes | None]) -> list[tuple[int, int, list[dict]]]:
    """For whole gram groups: per distinct segment the ranges of starts whose string occurs again."""
    own: dict[tuple[int, int], list] = {}
    for gram, name, text in zip(grams.tolist(), content.tolist(), texts, strict=True):
        entry = own.setdefault((gram, name), [None, 0])
        entry[0] = entry[0] or text
        entry[1] += 1
    keys = list(own)
    lengths = np.array([len(own[key][0]) for key in keys], np.int64)
    counts = lengths - LENGTH + 1
    copied = np.array([own[key][1] > 1 for key in keys])
    flat = np.frombuffer(b"".join(own[key][0] for key in keys) + bytes(8), np.uint8)
    base = np.cumsum(lengths) - lengths
    groups = np.unique(np.array([key[0] for key in keys], np.int64), return_inverse=True)[1]
    alone = np.bincount(groups)[groups] == 1
    segment = np.repeat(np.arange(len(keys)), counts)
    inner = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
    repeated = copied[segment]
    # A segment that is its group's only one meets just its copies.
    sorted_here = np.flatnonzero(~alone[segment])
    if len(sorted_here):
        part = segment[sorted_here]
        repeated[sorted_here] |= equal_strings(flat, base[part] + inner[sorted_here], groups[part]) >= 0
    flags = np.r_[False, repeated, False]
    breaks = np.r_[True, segment[1:] != segment[:-1], True]
    opens = np.flatnonzero(flags[1:-1] & (~flags[:-2] | breaks[:-1]))
    closes = np.flatnonzero(flags[1:-1] & (~flags[2:] | breaks[1:]))
    ranges: dict[int, list[dict]] = {}
    for a, b in zip(opens.tolist(), closes.tolist(), strict=True):
        ranges.setdefault(int(segment[a]), []).append({"start": int(inner[a]), "end": int(inner[b]) + LENGTH})
    return [(*keys[i], spans) for i, spans in ranges.items()]


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix-sort the gram groups of a partition, some whole groups at a time."""

    def solve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = _repeated_starts(table.column("gram").to_numpy(), table.column("content").to_numpy(), table.column("text").to_pylist())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), _SPANS), strict=True)], ["gram", "content", "spans"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            held.append(part)
            size += part.num_rows
            if size * (LENGTH - GRAM) // 2 < SORT_SUFFIXES:
                continue
            table = pa.Table.from_batches(held)
            grams = table.column("gram").to_numpy()
            end = int(np.searchsorted(grams, grams[-1]))
            if end:
                yield from solve(table.slice(0, end))
                held, size = table.slice(end).to_batches(), len(grams) - end
    if size:
        yield from solve(pa.Table.from_batches(held))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every string start of the segments, with a 128-bit digest of the string."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            texts = part.column("text").to_pylist()
            counts = np.array([len(text) - LENGTH + 1 for text in texts])
            names = b"".join(hashlib.blake2b(text[i : i + LENGTH], digest_size=16).digest() for text, n in zip(texts, counts.tolist(), strict=True) for i in range(n))
            halves = np.frombuffer(names, "<i8").reshape(-1, 2)
            inner = np.arange(len(halves)) - np.repeat(np.cumsum(counts) - counts, counts)
            columns = [np.repeat(part.column(name).to_numpy(), counts) for name in ("gram", "content", "copies")]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(inner, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["gram", "content", "copies", "at", "high", "low"])


def _crowded_spans(texts: DataFrame) -> DataFrame:
    """What ``_sort_groups`` gives, for grams with any number of different segments."""
    segments = texts.groupBy("gram", "content").agg(F.max("text").alias("text"), F.count("*").alias("copies")).checkpoint()
    starts = segments.mapInArrow(_digests, "gram long, content long, copies long, at int, high long, low long")
    again = starts.groupBy("high", "low").agg(F.sum("copies").alias("n")).where("n > 1").select("high", "low")
    found = starts.join(again, ["high", "low"], "left_semi").groupBy("gram", "content").agg(F.sort_array(F.collect_list("at")).alias("at"))
    opens = F.filter("at", lambda a: ~F.array_contains("at", a - 1))
    closes = F.filter("at", lambda a: ~F.array_contains("at", a + 1))
    return found.select("gram", "content", F.zip_with(opens, closes, lambda a, b: F.struct(a.alias("start"), (b + LENGTH).alias("end"))).alias("spans"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key`` (see ``row_key``) and the byte ``spans`` of repeated strings, for documents that have any.

    ``docs`` holds ``key`` and ``text``.  Spans of one document may overlap.
    """
    anchored = _anchored(docs)
    again = anchored.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram", (F.col("n") > CROWD).alias("crowded"))
    candidates = anchored.join(again, "gram").checkpoint()
    variants = candidates.where("crowded").select("gram", "content").distinct().groupBy("gram").agg(F.count("*").alias("n"))
    crowded = variants.where(F.col("n") > VARIANTS).select("gram").checkpoint()
    texts = _texts_of(candidates, docs)
    any_crowded = not crowded.isEmpty()
    if any_crowded:
        # Both ways below read the segments; without this, all documents would move twice.
        folder = new_run_folder(docs.sparkSession, "repeated-segments")
        texts.write.option("compression", "zstd").parquet(folder)
        texts = docs.sparkSession.read.parquet(folder)
    sorted_here = join_small(texts, crowded, "gram", "left_anti") if any_crowded else texts
    repeated = sorted_here.repartition("gram").sortWithinPartitions("gram").mapInArrow(_sort_groups, "gram long, content long, spans array<struct<start: int, end: int>>")
    if any_crowded:
        repeated = repeated.union(_crowded_spans(join_small(texts, crowded, "gram", "left_semi")))
    shifted = F.transform("spans", lambda s: F.struct((s["start"] + F.col("begin")).alias("start"), (s["end"] + F.col("begin")).alias("end")))
    placed = candidates.select("key", "begin", "gram", "content").join(repeated, ["gram", "content"]).select("key", shifted.alias("spans"))
    return placed.groupBy("key").agg(F.flatten(F.collect_set("spans")).alias("spans"))


def merge_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal ranges covered by spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _kept(text: str | None, spans: list[tuple[int, int]]) -> tuple[bytes, bytes]:
    """A text's bytes, and what is left of them."""
    data = (text or "").encode("utf-8", "surrogatepass")
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return data, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` and their ``_spans``, null for documents without a repeated string."""
    keyed = docs.withColumn("_key", row_key())
    spans = repeated_spans(docs.select(row_key().alias("key"), "text"))
    return keyed.join(spans.select(F.col("key").alias("_key"), F.col("spans").alias("_spans")), "_key", "left").drop("_key")


def describe_repeats(docs: DataFrame) -> DataFrame:
    """Per document what removing repeated strings takes away.

    ``n_bytes`` of the text in UTF-8, ``n_removed`` bytes in ``n_spans`` maximal runs,
    ``kept_sha256`` of what is left and the runs as ``removed``.  ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.  Matches never cross
    documents and are judged on the input.  Null texts count as empty; texts
    under ``LENGTH`` bytes keep everything; a row that repeats another loses all
    that is long enough, as the other does.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, _, _ in bt.slices(iter([batch]), "text"):
                rows = []
                for text, found in zip(run.column("text").to_pylist(), run.column("_spans").to_pylist(), strict=True):
                    spans = merge_spans(found)
                    data, kept = _kept(text, spans)
                    rows.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), [{"start": a, "end": b} for a, b in spans]))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), _SPANS)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start: int, end: int>>"
    return _with_spans(docs.select("doc_id", "text")).select("doc_id", "text", "_spans").mapInArrow(describe, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated string cut out of ``text``; the other columns stay as they are.

    Characters that a cut would split go with it.  Rows whose whole text was
    repeated are dropped; null and empty texts stay.  The other columns can have any name.
    """
    plain = number_others(docs, "doc_id", "text")
    names = plain.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, _, _ in bt.slices(iter([batch]), "text"):
                texts = [_kept(text, merge_spans(found))[1].decode("utf-8", "ignore") if found else text for text, found in zip(run.column("text").to_pylist(), run.column("_spans").to_pylist(), strict=True)]
                left = pa.array([bool(text) or not found for text, found in zip(texts, run.column("_spans").to_pylist(), strict=True)])
                columns = [pa.array(texts, pa.string()) if name == "text" else run.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(columns, names).filter(left)

    return _with_spans(plain).select(*names, "_spans").mapInArrow(cut, plain.schema).toDF(*docs.columns)
