"""Token ids of whole documents, encoded once per distinct word.

A corpus repeats its words, so each worker keeps the ids of the words it has
met in a bounded cache and assembles documents from it.  Texts with rare kinds
of white space or with a string that the tokenizer has a token of its own for,
and tokenizers whose splitting rules are not known to follow white space, are
encoded whole.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import bytetext as bt

CACHED_WORDS = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[9:14] = _SPACE[32] = True
# White space beyond ASCII's six characters, and controls that some libraries count as such.
_RARE_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
# A word of Latin letters with closing punctuation: each part is one piece for the tokenizer.
_SIMPLE = re.compile(r"( ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-įĲ-ſ]+)([.,;:!?%&$#*)\-]*)\Z")


def _byte_alphabet() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes batches of texts as the tokenizer of a file does, special token strings in texts included."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.alphabet = _byte_alphabet()
        normalizer, splitter = str(self.whole.normalizer), str(self.whole.pre_tokenizer)
        self.keeps_space = normalizer == "None" and splitter.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in splitter
        self.drops_space = "Lowercase()" in normalizer and "behavior=Removed, invert=True" in splitter and r"[^\s\p{L}\p{N}]+" in splitter
        added = self.whole.get_added_tokens_decoder().values()
        self.added = [token.content.encode() for token in added]
        if any(token.normalized for token in added):
            # Such a token is looked for in the normalized text, so a search in the text can miss it.
            self.keeps_space = self.drops_space = False
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.places = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.pool = array("I")

    def _word(self, word: str) -> list[int] | None:
        simple = _SIMPLE.match(word)
        if not simple:
            return None
        ids = []
        for part in simple.groups():
            if part:
                part = part.lower() if self.drops_space else part
                ids += [t.id for t in self.model.tokenize(part.encode().decode("latin-1").translate(self.alphabet))]
        return ids

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans that the tokenizer never joins, and the index of each row's first one."""
        space = _SPACE[data]
        if self.drops_space:
            return bt.spans_of(~space, offsets)
        n = len(data)
        begins = np.zeros(n + 1, bool)
        begins[offsets] = True
        inner = ~begins[1:n]
        blank = data == 32
        starts = begins[:n].copy()
        # A word starts after white space other than a space, which it takes along.
        starts[1:] |= ~space[1:] & space[:-1] & ~blank[:-1]
        # White space starts after a word, and its last character before a word stands alone or joins it.
        starts[1:] |= space[1:] & ~space[:-1]
        before_word = np.zeros(n, bool)
        before_word[:-1] = space[:-1] & ~space[1:] & inner
        starts |= before_word
        at = np.flatnonzero(starts)
        return at, np.r_[at[1:], n], np.searchsorted(at, offsets)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = [self._word(w) for w in words]
        rest = [i for i, ids in enumerate(found) if ids is None]
        if rest:
            encoded = self.whole.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)
            for i, one in zip(rest, encoded, strict=True):
                found[i] = one.ids
        if len(self.keys) + len(keys) > CACHED_WORDS:
            self._forget()
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        places = len(self.pool) + np.cumsum(lengths) - lengths
        for ids in found:
            self.pool.extend(ids)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, places)
        self.lengths = np.insert(self.lengths, at, lengths)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of texts, and the offsets of each text's ids."""
        text = data.tobytes()
        if len(data) == 0:
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        if not (self.keeps_space or self.drops_space) or any(token in text for token in self.added) or _RARE_SPACE.search(text.decode()):
            texts = [text[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            encoded = [one.ids for one in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
            return flat, np.r_[0, np.cumsum(lengths)]
        starts, ends, first = self._pieces(data, offsets)
        keys, sample, inverse = np.unique(bt.span_hashes(bt.byte_sums(data), starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            if len(self.keys) + int(new.sum()) > CACHED_WORDS:
                self._forget()
                new[:] = True
            chosen = sample[new]
            self._learn(keys[new], [text[a:b].decode() for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)])
            at = np.searchsorted(self.keys, keys)
        places, lengths = self.places[at][inverse], self.lengths[at][inverse]
        done = np.r_[0, np.cumsum(lengths)]
        pool = np.frombuffer(self.pool, np.uint32)
        ids = pool[np.repeat(places - done[:-1], lengths) + np.arange(done[-1])]
        return ids, done[first]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; its cache serves all tasks of the worker."""
    return WordEncoder(path)


def encoded_runs(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with their flat ids, each text closed by ``end_id``, and the id offsets of the rows."""
    words = encoder(tokenizer)
    for run, data, offsets in bt.slices(batches, "text"):
        ids, first = words.encode(data, offsets)
        closed = np.insert(ids, first[1:], end_id).astype("<u4", copy=False)
        yield run, closed, first + np.arange(len(first))


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())


def length_histogram(docs: DataFrame, tokenizer: str, *, end_id: int = 2) -> DataFrame:
    """Exact number of documents by encoded length, the end token included: ``n_tokens``, ``n_docs``.

    Only ``text`` is read.  Null and empty texts have length 1; repeated rows
    count each; an empty table gives an empty histogram.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, first in encoded_runs(batches, tokenizer, end_id):
            found, counts = np.unique(np.diff(first), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["n_tokens", "n_docs"])

    partial = docs.select("text").mapInArrow(lengths, "n_tokens long, n_docs long")
    return partial.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_report(histogram: DataFrame, *, block: int = 1024) -> DataFrame:
    """What every context limit keeps of a corpus, from its length histogram.

    One row per occurring length taken as the limit ``context``: documents and
    tokens in all, documents that are longer, tokens left when each document is
    cut at the limit, and the share of documents that fit (the quantile at
    which the limit stands).  Between two lengths the figures are linear:
    a limit that is ``d`` tokens above ``context`` keeps ``d * docs_longer``
    tokens more.

    Suffix sums run within blocks of lengths and over the blocks' totals, so no
    task holds more than ``block`` lengths or one total per block.
    """
    from pyspark.sql import Window

    lengths = histogram.withColumn("block", F.floor(F.col("n_tokens") / block)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    blocks = lengths.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
    )
    whole = histogram.agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_tokens") * F.col("n_docs")).alias("tokens_in_all"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = (
        lengths.join(totals, "block")
        .withColumn("docs_longer", F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("tokens_longer", F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
    )
    return summed.join(F.broadcast(whole)).select(
        F.col("n_tokens").alias("context"),
        "n_docs",
        "docs",
        F.col("tokens_in_all").alias("tokens"),
        "docs_longer",
        (F.col("tokens_in_all") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_kept"),
        (1 - F.col("docs_longer") / F.col("docs")).alias("share_fitting"),
    )
