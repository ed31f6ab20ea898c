"""Pack tokenised documents into as few fixed-length sequences as possible.

Bin completion: the longest remaining piece opens a sequence, the fillings of
the room around it that no other filling dominates are tried by least waste,
and a bound on the total waste cuts the search.  Best-fit packings serve as
first solutions and stay unless the search beats them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens

CAPACITY = 2048
SHARD_SEQUENCES = 20_000
SEARCH_STEPS = 200_000


def pieces_of(docs: DataFrame, tokenizer: str, *, capacity: int = CAPACITY, end_id: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Every text's ids cut into pieces of ``capacity``: id, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Null and empty texts are one piece with the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, ids, first in tokens.encoded_runs(batches, tokenizer, end_id):
            sizes = np.diff(first)
            counts = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(sizes[rows] - start, capacity)
            at = (first[rows] + start).tolist()
            checks = [tokens.checksum(ids[a : a + n]) for a, n in zip(at, length.tolist(), strict=True)]
            columns = [run.column(id_column).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(checks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(cut, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: np.ndarray, capacity: int) -> list[list[int]]:
    """Best-fit decreasing over a histogram of lengths: each piece goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms: int = 0  # bit r is set while a bin with room r exists
    for length in range(capacity, 0, -1):
        for _ in range(int(counts[length])):
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    rooms &= ~(1 << room)
                bins[at].append(length)
                room -= length
            else:
                at, room = len(bins), capacity - length
                bins.append([length])
            by_room[room].append(at)
            rooms |= 1 << room
    return bins


def _fillings(counts: np.ndarray, lengths: int, room: int, spare: int, steps: list[int]) -> Iterator[list[int]]:
    """Undominated fillings of ``room`` that waste at most ``spare``, longest pieces first.

    ``lengths`` has a bit for each length still present.  A filling is dominated
    if a remaining piece would still fit, so only full ones come out.
    """
    # Each entry: room left, longest length still allowed, filling so far.
    stack: list[tuple[int, int, tuple[int, ...]]] = [(room, room, ())]
    while stack and steps[0] > 0:
        left, top, chosen = stack.pop()
        steps[0] -= 1
        allowed = lengths & ((1 << (min(left, top) + 1)) - 1)
        used = {n: chosen.count(n) for n in set(chosen)}
        while allowed and counts[allowed.bit_length() - 1] <= used.get(allowed.bit_length() - 1, 0):
            allowed ^= 1 << (allowed.bit_length() - 1)
        if not allowed:
            present = lengths & ((1 << (left + 1)) - 1)
            full = not any(counts[n] > used.get(n, 0) for n in _bits(present))
            if full and left <= spare:
                yield list(chosen)
            continue
        longest = allowed.bit_length() - 1
        stack.append((left, longest - 1, chosen))
        stack.append((left - longest, longest, (*chosen, longest)))


def _bits(mask: int) -> Iterator[int]:
    while mask:
        yield mask.bit_length() - 1
        mask ^= 1 << (mask.bit_length() - 1)


def complete_bins(counts: np.ndarray, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Bins over a histogram of lengths (``counts[n]`` pieces of length ``n``), as few as found.

    The search ends at the bound of total length over capacity, or after
    ``steps`` partial fillings; the best packing so far is the result, so it is
    never worse than best fit.
    """
    incumbent = best_fit(counts, capacity)
    total = int((counts * np.arange(len(counts))).sum())
    least = -(-total // capacity)
    budget = [steps]
    while len(incumbent) > least and budget[0] > 0:
        found = _search(counts.copy(), capacity, (len(incumbent) - 1) * capacity - total, budget)
        if found is None:
            break
        incumbent = found
    return incumbent


def _search(left: np.ndarray, capacity: int, waste: int, budget: list[int]) -> list[list[int]] | None:
    """Depth-first search for a packing that wastes at most ``waste`` in all."""
    lengths = sum(1 << int(n) for n in np.flatnonzero(left))
    path: list[tuple[Iterator[list[int]], list[int], int]] = []

    def take(chosen: list[int], sign: int) -> None:
        nonlocal lengths
        for n in chosen:
            left[n] -= sign
            lengths = lengths | (1 << n) if left[n] else lengths & ~(1 << n)

    def options(room: int, spare: int) -> Iterator[list[int]]:
        """Fillings in batches, least waste first; an exact one ends its batch."""
        batch: list[tuple[int, list[int]]] = []
        for filling in _fillings(left, lengths, room, spare, budget):
            batch.append((room - sum(filling), filling))
            if batch[-1][0] == 0 or len(batch) == 64:
                yield from (chosen for _, chosen in sorted(batch))
                batch = []
        yield from (chosen for _, chosen in sorted(batch))

    while lengths:
        longest = lengths.bit_length() - 1
        take([longest], 1)
        choices = options(capacity - longest, waste)
        while (filling := next(choices, None)) is None or budget[0] <= 0:
            take([longest], -1)
            if not path or budget[0] <= 0:
                return None
            choices, chosen, gap = path.pop()
            take(chosen[1:], -1)
            waste += gap
            longest = chosen[0]
        take(filling, 1)
        gap = capacity - longest - sum(filling)
        waste -= gap
        path.append((choices, [longest, *filling], gap))
    return [chosen for _, chosen, _ in path]


def pack_pieces(pieces: DataFrame, *, capacity: int = CAPACITY, shard_sequences: int = SHARD_SEQUENCES, steps: int = SEARCH_STEPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt at random to shards of about ``shard_sequences`` full
    sequences, which are packed side by side; a shard wastes less than one
    sequence beyond its own bound.  All columns stay, an empty table stays empty.
    ``pieces`` is read twice; pass a stored table if it is costly to make.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    shards = max(1, round(total / (capacity * shard_sequences)))
    names = pieces.columns
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64(*names), F.lit(shards)))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins = complete_bins(np.bincount(lengths, minlength=capacity + 1), capacity, steps)
        sizes = np.fromiter((n for one in bins for n in one), np.int64, len(lengths))
        per_bin = np.fromiter(map(len, bins), np.int64, len(bins))
        ends = np.cumsum(sizes)
        first = np.cumsum(per_bin) - per_bin
        offsets = ends - sizes - np.repeat((ends - sizes)[first], per_bin)
        sequence = np.repeat(np.arange(len(bins)), per_bin) + (int(table.column("_shard")[0].as_py()) << 32)
        # Pieces of one length are interchangeable: match both sides by length.
        rows, places = np.argsort(lengths, kind="stable"), np.argsort(sizes, kind="stable")
        found = np.empty((2, len(lengths)), np.int64)
        found[0, rows], found[1, rows] = sequence[places], offsets[places]
        kept = table.select(names)
        return kept.append_column("sequence_id", pa.array(found[0])).append_column("offset", pa.array(found[1]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_shard").applyInArrow(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, *, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Encode and pack whole documents: one row per piece with its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts are the end id alone, repeated rows are packed each, and an
    empty table gives no rows.
    """
    # The pieces' figures are small next to the texts; storing them avoids encoding twice.
    pieces = pieces_of(docs, tokenizer, capacity=capacity, end_id=end_id).checkpoint()
    return pack_pieces(pieces, capacity=capacity)
