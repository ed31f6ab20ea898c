"""Find and remove benchmark passages in training documents.

The benchmark's word windows form a hash set that is broadcast after a check of
its size; every window of every document is looked up in it and hits are
verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import bytetext as bt

WINDOW = 10
BROADCAST_BYTES = 32 << 20

# Word bytes after lower-casing: digits, letters and every non-ASCII byte.
_WORD = np.zeros(256, bool)
_WORD[0x30:0x3A] = _WORD[0x61:0x7B] = _WORD[0x80:] = True
_FILTER_BITS = 22


def _words(data: np.ndarray, offsets: np.ndarray):
    lowered = bt.lower_ascii(data)
    starts, ends, first = bt.spans_of(_WORD[lowered], offsets)
    codes = bt.span_hashes(bt.byte_sums(lowered), starts, ends)
    return lowered, starts, ends, first, codes


class WindowSet:
    """The benchmark's windows by their number of words."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.names = [name for name, _ in items]
        owners: dict[int, dict[bytes, set[int]]] = {}
        hashes: dict[int, list[np.ndarray]] = {}
        for item, (_, text) in enumerate(items):
            data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
            lowered, starts, ends, _, codes = _words(data, np.array([0, len(data)]))
            if len(starts) == 0:
                continue
            size = min(window, len(starts))
            words = [lowered[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
            for i in range(len(words) - size + 1):
                owners.setdefault(size, {}).setdefault(b" ".join(words[i : i + size]), set()).add(item)
            hashes.setdefault(size, []).append(bt.rolling_hashes(bt.prefix_sums(codes), size))
        self.owners = owners
        self.tables = {}
        for size, found in hashes.items():
            keys = np.unique(np.concatenate(found))
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables[size] = (keys, seen)

    def scan(self, data: np.ndarray, offsets: np.ndarray):
        """Per document the number of words, the hit words and the items found.

        Returns (word counts, hit flags by word, word spans, first word by document, items by document).
        """
        lowered, starts, ends, first, codes = _words(data, offsets)
        counts = np.diff(first)
        change = np.zeros(len(starts) + 1, np.int64)
        items: dict[int, set[int]] = {}
        if len(starts) and self.tables:
            sums = bt.prefix_sums(codes)
            doc_of = np.repeat(np.arange(len(counts)), counts)
            for size, (keys, seen) in self.tables.items():
                hashes = bt.rolling_hashes(sums, size)
                at = np.flatnonzero(seen[hashes >> np.uint64(64 - _FILTER_BITS)])
                at = at[doc_of[at] == doc_of[at + size - 1]]
                place = np.minimum(np.searchsorted(keys, hashes[at]), len(keys) - 1)
                for i in at[keys[place] == hashes[at]].tolist():
                    words = b" ".join(lowered[a:b].tobytes() for a, b in zip(starts[i : i + size], ends[i : i + size], strict=True))
                    if owners := self.owners[size].get(words):
                        items.setdefault(int(doc_of[i]), set()).update(owners)
                        change[i] += 1
                        change[i + size] -= 1
        return counts, np.cumsum(change[:-1]) > 0, (starts, ends), first, items


_FOUND = "n_words long, n_hit long, items array<string>, hit_spans array<struct<start: int, end: int>>"


def _scan_with(windows, id_column: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = windows.value
        for run, data, offsets in bt.slices(batches, "text"):
            counts, hit, (starts, ends), first, items = table.scan(data, offsets)
            names, spans = [], []
            for row in range(run.num_rows):
                if row not in items:
                    names.append([])
                    spans.append([])
                    continue
                names.append(sorted({table.names[i] for i in items[row]}))
                words = np.flatnonzero(hit[first[row] : first[row + 1]]) + first[row]
                breaks = np.flatnonzero(np.diff(words) > 1)
                opens = starts[words[np.r_[0, breaks + 1]]] - offsets[row]
                closes = ends[words[np.r_[breaks, len(words) - 1]]] - offsets[row]
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(opens, closes, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [
                    run.column(id_column),
                    pa.array(counts, pa.int64()),
                    pa.array(bt.sums_by_row(hit, first), pa.int64()),
                    pa.array(names, pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                [id_column, "n_words", "n_hit", "items", "hit_spans"],
            )

    return scan


def _window_blocks(benchmark: DataFrame, window: int, broadcast_bytes: int) -> list:
    """Broadcast window sets, each of a part of the items with about ``broadcast_bytes`` of text at most."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null and item_id is not null")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // broadcast_bytes) or 1
    parts = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect() for block in range(blocks))
    return [benchmark.sparkSession.sparkContext.broadcast(WindowSet([(r.item_id, r.text) for r in part], window)) for part in parts]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    window: int = WINDOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Per document its words, the words inside benchmark windows and the items they come from.

    ``docs`` needs ``id_column`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  A window is ``window`` consecutive
    words of an item, or all words of a shorter one.  Null and empty texts have
    no words; repeated rows are reported once each; an item without words is
    never found.  ``hit_spans`` are byte ranges of the text in UTF-8.

    The benchmark is broadcast in blocks of at most ``broadcast_bytes`` of text.
    One block takes a single pass without a shuffle; more take a pass each, and
    their hits are merged per distinct document text.
    """
    windows = _window_blocks(benchmark, window, broadcast_bytes)
    texts = docs.select(id_column, "text")
    kind = texts.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, {_FOUND}"
    if len(windows) == 1:
        return texts.mapInArrow(_scan_with(windows[0], id_column), schema)

    key = F.struct(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash")).alias("key")
    distinct = texts.select(key, "text").distinct()
    found = reduce(DataFrame.unionByName, (distinct.mapInArrow(_scan_with(w, "key"), f"key struct<id: {kind}, text_hash: bigint>, {_FOUND}") for w in windows))
    merged = found.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.flatten(F.collect_list("hit_spans")).alias("hit_spans"),
    )
    keyed = texts.select(id_column, key, "text")
    joined = keyed.join(merged, keyed["key"].eqNullSafe(merged["key"]))
    return joined.select(id_column, "text", "n_words", "items", "hit_spans").mapInArrow(_merge_spans(id_column), schema)


def _merge_spans(id_column: str):
    """Count each hit word once where blocks of the benchmark overlap in a document."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, data, offsets in bt.slices(batches, "text"):
            starts, ends, first = bt.spans_of(_WORD[bt.lower_ascii(data)], offsets)
            hits, merged = [], []
            for row, spans in enumerate(run.column("hit_spans").to_pylist()):
                own = slice(first[row], first[row + 1])
                hit = np.zeros(first[row + 1] - first[row], bool)
                joined: list[dict] = []
                for span in sorted(spans, key=lambda s: s["start"]):
                    hit |= (starts[own] - offsets[row] >= span["start"]) & (ends[own] - offsets[row] <= span["end"])
                    if joined and span["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                    else:
                        joined.append(dict(span))
                hits.append(int(hit.sum()))
                merged.append(joined)
            columns = [run.column(id_column), run.column("n_words"), pa.array(hits, pa.int64()), run.column("items"), pa.array(merged, run.schema.field("hit_spans").type)]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "n_words", "n_hit", "items", "hit_spans"])

    return merge


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``docs`` without the rows whose ``text`` holds a benchmark window.

    All columns stay as they are and no row is shuffled.  A benchmark beyond
    ``broadcast_bytes`` is applied in blocks, one filter after the other.
    """

    def clean(windows):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = windows.value
            for run, data, offsets in bt.slices(batches, "text"):
                found = table.scan(data, offsets)[-1]
                yield run.filter(pa.array([row not in found for row in range(run.num_rows)]))

        return keep

    for windows in _window_blocks(benchmark, window, broadcast_bytes):
        docs = docs.mapInArrow(clean(windows), docs.schema)
    return docs


def item_digest(items: Column) -> Column:
    """Hex SHA-256 of sorted item ids joined by commas."""
    return F.sha2(F.concat_ws(",", items), 256)
