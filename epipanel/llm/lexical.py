"""Ranked lexical search over hashed max-sketches of documents.

Each document becomes a small array of cells.  Every term adds its count to two
cells chosen by its hash, and a cell keeps the largest count it got.  A term's
impact on the score grows with its count, so the smaller of its two cells gives an
upper bound of it, and one look at the cells bounds a document's score for a
whole batch of queries.  Texts are read only for documents whose bound reaches
the score that ``k`` other documents are known to have.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.operators.joins import join_small

CELLS_PER_TERM = 12
QUERY_BLOCK = 4096
# Scores that are computed per query to find out how high a bound must be.
FIRST_SCORES = 100
CELLS_AT_ONCE = 1 << 21
TERMS_HELD = 1 << 19

# Terms are runs of digits, ASCII letters and all other letters and signs beyond ASCII.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

# The reciprocal of each cell value; the last value also stands for larger counts.
_RECIPROCAL = np.array([np.inf, *(1 / np.arange(1, 255)), 0], np.float32)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with A-Z in lower case; null has none."""
    return text.encode().translate(_FOLDED).split() if text else []


def _places(terms: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes per term; a document's cells are their remainders."""
    mixed = np.fromiter(map(zlib.crc32, terms), np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(36)).astype(np.int64), (mixed >> np.uint64(8) & np.uint64(0xFFFFFFF)).astype(np.int64)


def sketch(terms: list[bytes]) -> bytes:
    """The largest count that fell into each cell; 255 stands for larger counts, too."""
    if not terms:
        return b""
    counts = Counter(terms)
    cells = np.zeros(1 << (CELLS_PER_TERM * len(counts) - 1).bit_length(), np.uint8)
    most = np.minimum(np.fromiter(counts.values(), np.int64), 255).astype(np.uint8)
    for place in _places(counts):
        np.maximum.at(cells, place & (len(cells) - 1), most)
    return cells.tobytes()


def write_sketches(docs: DataFrame, folder: str, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Store each document's sketch and number of terms beside its id and text, and return them."""
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("text", T.StringType()), T.StructField("n", T.LongType()), T.StructField("cells", T.BinaryType())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [terms_of(value.as_py()) for value in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text"], pa.array(map(len, terms), pa.int64()), pa.array(map(sketch, terms), pa.binary())], ["id", "text", "n", "cells"]
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(build, schema)
    rows.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def document_frequencies(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """In how many documents each term occurs: ``term``, ``df``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch["text"]:
                held.update(set(terms_of(value.as_py())))
                if len(held) > TERMS_HELD:
                    yield _counted(held)
                    held.clear()
        yield _counted(held)

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "term binary, df long").groupBy("term").agg(F.sum("df").alias("df"))


def _counted(held: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["term", "df"])


class Queries:
    """A block of queries: per query its terms with their weights times their repeats."""

    def __init__(self, terms: list[Counter[bytes]], frequency: dict[bytes, int], n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, n_terms
        weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in frequency.items()}
        self.weights = [{term: weight[term] * times for term, times in query.items() if term in weight} for query in terms]
        # Queries without a term in the documents have no results.
        self.asked = np.array([i for i, query in enumerate(self.weights) if query], np.int64)
        parts = [self.weights[i] for i in self.asked]
        self.starts = np.cumsum([0, *map(len, parts)])[:-1]
        self.places = _places(term for part in parts for term in part)
        self.factors = np.array([value for part in parts for value in part.values()], np.float32)

    def norm(self, n: int) -> int:
        """The length norm of a document with ``n`` terms."""
        return 75 + 25 * n * self.n_docs // self.n_terms

    def bounds(self, cells: np.ndarray, n: list[int]) -> np.ndarray:
        """Upper bounds of the scores of documents (rows of ``cells``) for every asked query."""
        first, second = (place & (cells.shape[1] - 1) for place in self.places)
        lengths = np.array([0.012 * self.norm(x) for x in n], np.float32)[:, None]
        impact = self.factors / (1 + lengths * _RECIPROCAL[np.minimum(cells[:, first], cells[:, second])])
        # The margin covers the rounding of single precision.
        return np.ceil(np.add.reduceat(impact, self.starts, axis=1, dtype=np.float64) * 1e6 * (1 + 1e-5)).astype(np.int64)

    def score(self, query: int, counts: Counter[bytes], n: int) -> int:
        """The exact score of a document with these term counts."""
        norm = 12 * self.norm(n)
        found = ((weight, counts[term]) for term, weight in self.weights[query].items() if term in counts)
        return sum(weight * (1_000_000_000 * tf // (1000 * tf + norm)) for weight, tf in found)


def _bounded(queries: Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of documents and the bounds of their scores, some documents at a time."""
    at_once = max(1, CELLS_AT_ONCE // len(queries.factors))
    for batch in batches:
        rows, n, cells = batch["row"].to_numpy(), batch["n"].to_pylist(), batch["cells"].to_pylist()
        by_size: dict[int, list[int]] = {}
        for i, value in enumerate(cells):
            by_size.setdefault(len(value), []).append(i)
        for size, members in by_size.items():
            for at in range(0, len(members) if size else 0, at_once):
                some = members[at : at + at_once]
                matrix = np.frombuffer(b"".join(cells[i] for i in some), np.uint8).reshape(-1, size)
                yield rows[some], queries.bounds(matrix, [n[i] for i in some])


def _highest_bounds(queries: Queries, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task and query, the ``k`` documents with the highest bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((0, len(queries.asked)), np.int64)
        best = np.zeros((0, len(queries.asked)), np.int64)
        for numbers, bounds in _bounded(queries, batches):
            rows = np.concatenate([rows, np.broadcast_to(numbers[:, None], bounds.shape)])
            best = np.concatenate([best, bounds])
            if len(best) > k:
                top = np.argpartition(-best, k - 1, axis=0)[:k]
                rows, best = np.take_along_axis(rows, top, 0), np.take_along_axis(best, top, 0)
        keep = best > 0
        asked = np.broadcast_to(queries.asked, best.shape)
        yield pa.RecordBatch.from_arrays([pa.array(rows[keep]), pa.array(asked[keep]), pa.array(best[keep])], ["row", "query", "bound"])

    return run


def _reaching(queries: Queries, least: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The documents whose bound reaches a query's least score, with these queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, bounds in _bounded(queries, batches):
            reached = bounds >= least
            some = reached.any(axis=1)
            wanted = [queries.asked[row].tolist() for row in reached[some]]
            yield pa.RecordBatch.from_arrays([pa.array(numbers[some]), pa.array(wanted, pa.list_(pa.int64()))], ["row", "queries"])

    return run


def _scores(sketches: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores above 0 of candidates (``row``, ``queries``): ``query``, ``id``, ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, (text, wanted) in enumerate(zip(batch["text"], batch["queries"])):
                terms = terms_of(text.as_py())
                counts = Counter(terms)
                found += [(i, query, queries.score(query, counts, len(terms))) for query in wanted.as_py()]
            at, query, score = (np.array([row[j] for row in found if row[2] > 0], np.int64) for j in range(3))
            yield pa.RecordBatch.from_arrays([pa.array(query), batch["id"].take(pa.array(at)), pa.array(score)], ["query", "id", "score"])

    schema = T.StructType([T.StructField("query", T.LongType()), sketches.schema["id"], T.StructField("score", T.LongType())])
    return join_small(sketches.select("row", "id", "text"), candidates, "row").select("id", "text", "queries").mapInArrow(run, schema)


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    docs: DataFrame, queries: DataFrame, folder: str, k: int = 20, *, id_column: str = "doc_id", query_id: str = "item_id", text: str = "text", query_block: int = QUERY_BLOCK
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query, ties to the smaller id.

    The score is BM25 in integers (k1 = 0.9, b = 0.25 with a length norm in hundredths).
    Returns ``query_id``, ``rank`` from 1, ``id_column`` and ``score``; fewer than ``k``
    rows if fewer documents share a term with the query.  The sketches are written to
    ``folder``.  Other columns are ignored.

    Null and empty texts, of documents or queries, have no terms and take no part.  Each
    row of ``docs`` is a document of its own, also if it repeats another; a null id comes
    last among ties.  Rows of ``queries`` that repeat both id and text are one query.
    Empty tables give no rows.
    """
    spark = docs.sparkSession
    sketches = write_sketches(docs, folder, id_column=id_column, text=text)
    n_docs, n_terms = sketches.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    id_type = queries.schema[query_id].dataType
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(text).alias("text")).where("text IS NOT NULL").distinct().checkpoint()
    frequencies = document_frequencies(docs, text=text).checkpoint() if n_docs else None
    blocks = -(-asked.count() // query_block) if n_docs else 0
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).collect()
        terms = [Counter(terms_of(row.text)) for row in part]
        words = spark.createDataFrame([(word,) for word in sorted(set().union(*terms))], "term binary")
        known = {bytes(row.term): row.df for row in join_small(frequencies, words, "term").collect()}
        these = Queries(terms, known, n_docs, n_terms)
        if not len(these.asked):
            continue
        names = spark.createDataFrame([(i, row.query_id) for i, row in enumerate(part)], T.StructType([T.StructField("query", T.LongType()), T.StructField("query_id", id_type)]))
        found.append(_search_block(sketches, these, k).join(F.broadcast(names), "query"))
    if not found:
        return spark.createDataFrame([], T.StructType([T.StructField(query_id, id_type), T.StructField("rank", T.IntegerType()), T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("score", T.LongType())]))
    return reduce(DataFrame.union, found).select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id_column), "score")


def _search_block(sketches: DataFrame, queries: Queries, k: int) -> DataFrame:
    cells = sketches.select("row", "n", "cells")
    first = max(k, FIRST_SCORES)
    order = Window.partitionBy("query").orderBy(F.desc("bound"), "row")
    highest = cells.mapInArrow(_highest_bounds(queries, first), "row long, query long, bound long")
    highest = highest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    opened = highest.groupBy("row").agg(F.collect_list("query").alias("queries")).checkpoint()
    known = {row.query: row.score for row in _best(_scores(sketches, opened, queries), k).where(F.col("rank") == k).collect()}
    # A query with fewer than k scores so far opens every document with a bound above 0.
    least = np.array([known.get(query, 1) for query in queries.asked.tolist()], np.int64)
    candidates = cells.mapInArrow(_reaching(queries, least), "row long, queries array<long>").checkpoint()
    return _best(_scores(sketches, candidates, queries), k)
