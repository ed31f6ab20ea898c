"""Exact top-k search by inner product with a vector-approximation file.

Vectors are turned into integers once; a compact file keeps only the quantised
cell of each component.  A scan of the cells bounds every score, and exact
vectors are read in the order of their bounds until the k-th score is certain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
CELL_BITS = 4
QUERY_BLOCK = 4096
ROWS_AT_ONCE = 8192


def integer_vectors(vectors: DataFrame, *, id_column: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``floor(scale * x)`` of each component as ``id_column`` and ``vector``.

    Rows with a null or empty vector, a null id, or a null or non-finite
    component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    wide = F.transform(vector, lambda x: x.cast("double"))
    return (
        vectors.where(F.col(id_column).isNotNull() & (F.size(vector) > 0))
        .where(F.forall(wide, finite))
        .select(F.col(id_column).cast("long").alias(id_column), F.transform(wide, lambda x: F.floor(x * scale)).alias("vector"))
    )


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point is used only where it is exact."""
    if not rows.size or not queries.size:
        return np.zeros((len(rows), len(queries)), np.int64)
    largest = int(np.abs(rows).max()) * int(np.abs(queries).max()) * rows.shape[1]
    if largest < 2**53:
        return (rows.astype(np.float64) @ queries.astype(np.float64).T).astype(np.int64)
    return rows @ queries.T


class Cells:
    """The quantisation: equal cells per component."""

    def __init__(self, low: np.ndarray, high: np.ndarray, bits: int = CELL_BITS):
        self.low = low
        self.width = np.maximum(1, -(-(high - low + 1) // (1 << bits)))

    def of(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.low) // self.width).astype(np.uint8)

    def bounds(self, cells: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each row with each query.

        A score is the one of the cells' lower corner plus what the place inside
        the cells adds: between the query's negative and positive parts times the width.
        """
        corner = _products(cells.astype(np.int64) * self.width + self.low, queries)
        inside = (self.width - 1) * queries
        return corner + np.minimum(inside, 0).sum(1), corner + np.maximum(inside, 0).sum(1)


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each column, or the least if there are fewer."""
    at = max(0, len(rows) - k)
    return np.partition(rows, at, axis=0)[at]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, *, id_column: str = "vec_id", bits: int = CELL_BITS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query, ties to the smaller id.

    Both tables hold ``id_column`` and an integer ``vector`` (see ``integer_vectors``);
    a query is never its own answer.  Returns ``query_id``, ``rank`` from 1, the row's
    id and ``score``; fewer than ``k`` rows if there are no more.  Only rows of the
    queries' dimension take part.  An empty table gives no rows.

    Queries are taken in blocks of ``query_block``, each block against all rows: two
    passes without a shuffle of vectors, in which a task sends on at most ``k``
    rows per query.
    """
    spark = vectors.sparkSession
    sizes = {row[0] for row in queries.select(F.size("vector")).distinct().collect()}
    schema = f"query_id long, `{id_column}` long, score long"
    results = []
    for size in sorted(sizes):
        rows = vectors.where(F.size("vector") == size)
        edges = rows.agg(*(f(F.get("vector", F.lit(i))) for i in range(size) for f in (F.min, F.max))).first()
        cells = Cells(np.array(edges[0::2], np.int64), np.array(edges[1::2], np.int64), bits)
        approximation = _approximate(rows, cells, size, id_column).checkpoint()
        asked = queries.where(F.size("vector") == size).select(F.col(id_column).alias("id"), "vector")
        blocks = max(1, -(-asked.count() // query_block))
        for block in range(blocks):
            part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).distinct().collect()
            if part:
                ids = np.array([row.id for row in part], np.int64)
                matrix = np.array([row.vector for row in part], np.int64)
                results.append(_search_block(approximation, cells, ids, matrix, k, id_column, schema))
    if not results:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_column}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    ranked = reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", id_column, "score")


def _approximate(rows: DataFrame, cells: Cells, size: int, id_column: str) -> DataFrame:
    """The approximation file: per chunk of rows their ids, cells and, apart, the exact vectors."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                exact = _matrix(part.column("vector"), size).astype(np.int64)
                ids = part.column(id_column).to_numpy().astype(np.int64)
                packed = [pa.array([values.tobytes()], pa.binary()) for values in (ids, cells.of(exact), exact)]
                yield pa.RecordBatch.from_arrays(packed, ["ids", "cells", "exact"])

    return rows.select(id_column, "vector").mapInArrow(build, "ids binary, cells binary, exact binary")


def _search_block(file: DataFrame, cells: Cells, query_ids: np.ndarray, queries: np.ndarray, k: int, id_column: str, schema: str) -> DataFrame:
    spark = file.sparkSession
    size = queries.shape[1]
    shared = spark.sparkContext.broadcast((query_ids, queries))

    def lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best lower bounds of each query in a partition."""
        own_ids, asked = shared.value
        best = np.full((0, len(asked)), 0, np.int64)
        for batch in batches:
            for ids, packed in zip(*(batch.column(c).to_pylist() for c in ("ids", "cells")), strict=True):
                low, _ = cells.bounds(np.frombuffer(packed, np.uint8).reshape(-1, size), asked)
                low[np.frombuffer(ids, np.int64)[:, None] == own_ids] = np.iinfo(np.int64).min
                best = np.vstack([best, low])
                if len(best) > k:
                    best = np.partition(best, len(best) - k, axis=0)[-k:]
        if len(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(len(asked)), len(best))), pa.array(best.ravel())], ["query", "bound"])

    # The k-th best lower bound over all rows: no row whose upper bound is less can be an answer.
    order = Window.partitionBy("query").orderBy(F.desc("bound"))
    kth = (
        file.select("ids", "cells").mapInArrow(lower_bounds, "query long, bound long")
        .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
        .groupBy("query").agg(F.min("bound").alias("bound"), F.count("*").alias("n")).collect()
    )
    least = np.full(len(queries), np.iinfo(np.int64).min)
    for row in kth:
        if row.n >= k:
            least[row["query"]] = row.bound
    thresholds = spark.sparkContext.broadcast(least)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, asked = shared.value
        certain = thresholds.value.copy()
        kept: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in batches:
            for packed_ids, packed, packed_exact in zip(*(batch.column(c).to_pylist() for c in ("ids", "cells", "exact")), strict=True):
                ids = np.frombuffer(packed_ids, np.int64)
                exact = np.frombuffer(packed_exact, np.int64).reshape(-1, size)
                _, high = cells.bounds(np.frombuffer(packed, np.uint8).reshape(-1, size), asked)
                for query in np.flatnonzero((high >= certain).any(0)).tolist():
                    rows = np.flatnonzero((high[:, query] >= certain[query]) & (ids != own_ids[query]))
                    rows = rows[np.argsort(-high[rows, query], kind="stable")]
                    # Exact vectors in the order of their bounds, some at a time, until the rest can't reach the k-th score.
                    for at in range(0, len(rows), 64):
                        some = rows[at : at + 64]
                        if high[some[0], query] < certain[query]:
                            break
                        scores = exact[some] @ asked[query]
                        kept[query] = sorted([*kept[query], *zip((-scores).tolist(), ids[some].tolist(), strict=True)])[:k]
                        if len(kept[query]) == k:
                            certain[query] = max(certain[query], -kept[query][-1][0])
        found = [(int(own_ids[query]), row, -score) for query, best in enumerate(kept) for score, row in best]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["query_id", id_column, "score"])

    return file.mapInArrow(refine, schema)
