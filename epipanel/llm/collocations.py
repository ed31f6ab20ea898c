"""Phrases whose words occur together far more often than their parts suggest.

Counting goes by length: single words, then pairs, then longer phrases, each time only
phrases whose shorter parts are frequent.  Every task counts the phrases of its
documents and packs them into automata, one per range of their first word's hash; the
automata of a range then meet in one place and their counts add up.  Very common first
words are dealt over several ranges by the word that follows.  What is frequent travels
back to the tasks as a bitmap of fixed size.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.operators.joins import join_small
from epipanel.operators.ranking import top_k_per_group

from . import automata

LONGEST = 5
FREQUENT = 100
# Bits of the map of frequent phrases: 8 MB, however many phrases there are.
MAP_BITS = 26
# Text bytes per range of first words, and words a task holds before it packs them.
RANGE_BYTES = 1 << 22
WORDS_HELD = 1 << 22
# A first word with at least this share of all words is dealt out; there can be no
# more than its inverse of them.
COMMON_SHARE = 1 / 1000
UNKNOWN = "und"

# A-Z become lower case and tabs spaces; signs and line ends that part phrases become a byte no text holds.
_BREAK = b"\xff"
_FOLDED = bytes(_BREAK[0] if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Words of a text in order, with a break between pieces and at the end."""
    return (text.encode().translate(_FOLDED) + _BREAK).replace(_BREAK, b" \xff ").split()


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = zlib.crc32(lang.encode())
    return np.fromiter((zlib.crc32(word, seed) for word in words), np.uint64, len(words)) * _MIX


def _joined_hashes(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of all words but the last, and of the last word."""
    return (first ^ (first >> np.uint64(29))) * _MIX + last


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Places of phrases in the map of frequent ones."""
    return (((hashes ^ (hashes >> np.uint64(32))) * _MIX) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


@dataclass
class _Phrases:
    """The distinct phrases of one length in some text, in ascending order."""

    words: list[np.ndarray]
    counts: np.ndarray
    hashes: np.ndarray
    ranges: np.ndarray


def _ranges(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(31))) * _MIX >> np.uint64(20)).astype(np.int64) % n_ranges


@dataclass
class _Known:
    """What is known of the phrases of up to ``length`` words before longer ones are counted."""

    n_ranges: int
    length: int = 0
    # A bit for the place of every frequent phrase.
    frequent: np.ndarray | None = None
    # Over how many ranges the phrases that start with a very common word are dealt.
    shares: dict[tuple[str, bytes], int] = field(default_factory=dict)


def _count(lang: str, vocabulary: list[bytes], codes: np.ndarray, longest: int, known: _Known) -> Iterator[tuple[int, list[bytes], _Phrases]]:
    """Count phrases of 1 to ``longest`` words in a text of word numbers, where 0 is a break.

    Phrases are counted only if all their parts of up to ``known.length`` words are frequent.
    """
    order = sorted(range(1, len(vocabulary)), key=vocabulary.__getitem__)
    words = [vocabulary[i] for i in order]
    rank = np.full(len(vocabulary), -1, np.int64)
    rank[order] = np.arange(len(order))
    text = rank[codes]
    hashes = _word_hashes(lang, words)
    found = _Phrases([np.arange(len(words))], np.bincount(text[text >= 0], minlength=len(words)), hashes, _ranges(hashes, known.n_ranges))
    shares = np.array([known.shares.get((lang, word), 1) for word in words], np.uint64)
    at = text
    for length in range(1, longest + 1):
        if length > 1:
            both = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0))
            keys, places, counts = np.unique(at[both] * len(words) + text[both + length - 1], return_inverse=True, return_counts=True)
            first, last = np.divmod(keys, max(1, len(words)))
            joined = _joined_hashes(found.hashes[first], hashes[last])
            if length == 2:
                ranges = _ranges(hashes[first] + (hashes[last] >> np.uint64(32)) % shares[first], known.n_ranges)
            else:
                ranges = found.ranges[first]
            found = _Phrases([*(column[first] for column in found.words), last], counts, joined, ranges)
            at = np.full(len(at), -1, np.int64)
            at[both] = places
        yield length, words, found
        if length <= known.length:
            slots = _slots(found.hashes)
            holds = known.frequent[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
            at = np.where((at >= 0) & (holds[at] == 1), at, -1) if len(holds) else at


def _packed(words: list[bytes], found: _Phrases) -> Iterator[tuple[int, bytes]]:
    """One automaton for each range that has phrases."""
    order = np.argsort(found.ranges, kind="stable")
    ranges = found.ranges[order]
    names = np.array([*words, None], object)[:-1]
    columns = [names[column[order]].tolist() for column in found.words]
    counts = found.counts[order].tolist()
    edges = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(order)]
    for start, end in zip(edges, edges[1:]) if len(order) else ():
        phrases = zip(*(column[start:end] for column in columns))
        yield int(ranges[start]), zstandard.compress(automata.build(zip(phrases, counts[start:end])), 1)


def _shard_counts(lengths: range, known: _Known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Automata of the phrases in a task's documents, and its words per language as length 0."""

    def pack(texts: dict[str, list[np.ndarray]], indexes: dict[str, dict[bytes, int]]) -> Iterator[pa.RecordBatch]:
        for lang, parts in texts.items():
            codes = np.concatenate(parts)
            rows = [(0, 0, b"", int(np.count_nonzero(codes)))]
            for length, words, found in _count(lang, list(indexes[lang]), codes, lengths[-1], known):
                if length in lengths:
                    rows += [(length, part, data, 0) for part, data in _packed(words, found)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(rows)), *map(pa.array, zip(*rows))], ["lang", "length", "range", "automaton", "words"]
            ).cast(schema)

    schema = pa.schema([("lang", pa.string()), ("length", pa.int32()), ("range", pa.int64()), ("automaton", pa.binary()), ("words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, indexes, held = defaultdict(list), {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if lang not in indexes:
                    index = indexes[lang] = defaultdict()
                    index.default_factory = index.__len__
                    index[_BREAK]
                words = words_of(text.as_py())
                texts[lang].append(np.fromiter(map(indexes[lang].__getitem__, words), np.int32, len(words)))
                held += len(words)
                if held >= WORDS_HELD:
                    yield from pack(texts, indexes)
                    texts, indexes, held = defaultdict(list), {}, 0
        yield from pack(texts, indexes)

    return run


def _add_up(least: int) -> Callable[[pa.Table], pa.Table]:
    """Add up the automata of one language, length and range; return the frequent phrases."""

    def run(pieces: pa.Table) -> pa.Table:
        lang, length = pieces["lang"][0].as_py(), pieces["length"][0].as_py()
        found = list(automata.union(map(zstandard.decompress, pieces["automaton"].to_pylist()), length, least))
        hashes = [_word_hashes(lang, [phrase[i] for phrase, _ in found]) for i in range(length)]
        return pa.table(
            {
                "lang": pa.array([lang] * len(found), pa.string()),
                "length": pa.array([length] * len(found), pa.int32()),
                "phrase": pa.array([b" ".join(phrase).decode() for phrase, _ in found], pa.string()),
                "count": pa.array([count for _, count in found], pa.int64()),
                "slot": pa.array(_slots(reduce(_joined_hashes, hashes)), pa.int64()),
            }
        )

    return run


def _frequent_map(phrases: DataFrame) -> np.ndarray:
    """A bit for the place of every phrase."""
    place = F.col("slot") + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(max(1, (1 << MAP_BITS) >> 15) << 12, np.uint8)
    for row in parts.collect():
        found[(row.part - 1) << 12 : row.part << 12] = np.frombuffer(row.bits, np.uint8)
    return found


def _common_words(counted: DataFrame, words: DataFrame, n_ranges: int) -> dict[tuple[str, bytes], int]:
    """Very common words with the number of ranges that their share of all words would fill."""
    total = words.agg(F.sum("words")).first()[0] or 0
    common = counted.where(F.col("count") >= max(1, total * COMMON_SHARE)).select("lang", "phrase", "count").collect()
    return {(row.lang, row.phrase.encode()): 1 + row["count"] * n_ranges // total for row in common}


def frequent_phrases(docs: DataFrame, least: int = FREQUENT, *, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to five words that occur ``least`` times or more in a language.

    Returns ``lang``, ``length``, ``phrase`` and ``count``, and apart from them the number of
    all ``words`` per ``lang``.
    """
    rows = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known, levels, words = _Known(1 + size // RANGE_BYTES), [], None
    for lengths in (range(1, 2), range(2, 3), range(3, LONGEST + 1)):
        pieces = rows.mapInArrow(_shard_counts(lengths, known), "lang string, length int, range long, automaton binary, words long")
        if words is None:
            pieces = pieces.checkpoint()
            words = pieces.where("length = 0").groupBy("lang").agg(F.sum("words").alias("words"))
        found = pieces.where("length > 0").groupBy("lang", "length", "range")
        levels.append(found.applyInArrow(_add_up(least), "lang string, length int, phrase string, count long, slot long").checkpoint())
        known.length, known.frequent = lengths[-1], _frequent_map(reduce(DataFrame.union, levels))
        if not known.shares:
            known.shares = _common_words(levels[0], words, known.n_ranges)
    return reduce(DataFrame.union, levels).drop("slot"), words


def collocations(docs: DataFrame, most: int = 2000, least: int = FREQUENT, *, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` strongest collocations of 2 to 5 words per language.

    A phrase that occurs ``a`` times is cut into two parts that occur ``l`` and ``r`` times
    among ``n`` words; its score is ``floor(1000 * a * n / (l * r))`` at the cut where that is
    lowest.  Phrases that only ever occur inside one longer phrase are left out.  Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Each row counts, also if it repeats another.  Null and empty texts have no words; texts
    without a language are counted together as ``und``.  Other columns are ignored, and an
    empty table gives no rows.
    """
    phrases, words = frequent_phrases(docs, least, text=text, lang=lang)
    phrases = phrases.withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    inner = F.explode(F.array(part(1, F.col("length") - 1), part(2, F.col("length") - 1))).alias("phrase")
    longer = phrases.where("length > 2").select("lang", inner, "count").groupBy("lang", "phrase").agg(F.max("count").alias("inside"))
    alone = join_small(phrases.where("length > 1"), longer, ["lang", "phrase"], "left").where("inside IS NULL OR inside < count")

    cuts = alone.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", F.col("count").alias("a"), "cut", part(1, F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("length")).alias("rest"))
    known = phrases.select("lang", "phrase", "count")
    cuts = join_small(cuts, known.toDF("lang", "first", "l"), ["lang", "first"])
    cuts = join_small(cuts, known.toDF("lang", "rest", "r"), ["lang", "rest"])
    cuts = join_small(cuts, words.withColumnRenamed("words", "n"), "lang")
    # Exact: neither product has more than 38 digits.
    score = F.expr("(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(18, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))")
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    ranked = lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    best = top_k_per_group(ranked, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
