"""Language identification by compression.

A text is compressed with one zstandard raw-content dictionary per language; the
language whose sample lets it shrink most is the answer, and how far the runner-up
lies behind says how sure it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCS = 200
SAMPLE_CHARS = 2_000
CHUNK_BYTES = 4096
LEVEL = 3
# Short texts are compressed behind a passage in the language, or they would be
# stored as they are in every language.
SHORT_BYTES = 1024
CARRIER_BYTES = 4096
MIN_SCORE = 0.001
UNKNOWN = "und"

_BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def _words(text: str) -> bytes:
    """The words of a text in lower case, which carry its language."""
    return _BETWEEN_WORDS.sub(" ", text).lower().encode("utf-8", "replace")


def language_samples(labelled: DataFrame, *, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text per language from rows with ``lang`` and ``text``.

    The sample is bounded: up to ``sample_docs`` texts of each language, chosen by
    a hash of the text, with up to ``sample_chars`` characters from the start of each.
    """
    order = Window.partitionBy("lang").orderBy("_order", "text")
    rows = (
        labelled.where("lang is not null and length(text) > 0")
        .select("lang", F.substring("text", 1, sample_chars).alias("text"), F.xxhash64("text").alias("_order"))
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= sample_docs)
        .select("lang", "text")
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: _words(" ".join(sorted(texts))) for lang, texts in sorted(samples.items())}


class Compressors:
    """Compressors of every language, made once per task from the samples."""

    def __init__(self, samples: dict[str, bytes]):
        import zstandard

        self.languages = list(samples)
        self.compressors, self.carriers, self.carried = [], [], []
        for sample in samples.values():
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False))
            # The carrier must not be a mere copy of the dictionary: its words are taken in another order.
            words = sample[: 4 * CARRIER_BYTES].split()
            self.carriers.append(b" ".join(sorted(words, key=lambda word: word[::-1]))[:CARRIER_BYTES] + b" ")
            self.carried.append(len(self.compressors[-1].compress(self.carriers[-1])))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and its lead over the runner-up as a share of the runner-up's size.

        Long texts are compressed in chunks, or their own earlier text would soon
        serve as well as any dictionary.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = _words(text)
        if len(data) <= SHORT_BYTES:
            sizes = [len(c.compress(carrier + data)) - alone for c, carrier, alone in zip(self.compressors, self.carriers, self.carried, strict=True)]
        else:
            chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
            sizes = [sum(len(c.compress(chunk)) for chunk in chunks) for c in self.compressors]
        sizes = sorted(zip(sizes, self.languages, strict=True))
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], min(1.0, (sizes[1][0] - sizes[0][0]) / max(1, sizes[1][0]))


def classify_language(docs: DataFrame, samples: dict[str, bytes], *, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row of ``docs``.

    Only ``text`` is an input.  Null texts and texts without a letter are ``und``
    with score 0; they are rejected, and so is a language whose score is under
    ``min_score``.  Existing columns of these names are replaced.
    """
    added = ("lang_pred", "score", "rejected")
    docs = docs.drop(*added)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(samples)
        for batch in batches:
            found = [compressors.classify(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            rejected = pa.array([lang == UNKNOWN or score < min_score for lang, score in found], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns, rejected], [*batch.schema.names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(classify, f"{fields}, lang_pred string, score double, rejected boolean")


def held_out(id_column: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, by a checksum of its id as text; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))
