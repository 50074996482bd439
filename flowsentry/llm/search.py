"""Exact top-k search by integer inner product: the threshold algorithm over sorted lists.

Every dimension of a block of rows is sorted once. A query reads all lists from their
favourable end in step and scores each row it meets. No row still unseen can score more than
the values at the current depth add up to; once that is below the k-th best score found,
the query is done with the block. Blocks of one task pass on their best rows, which makes
later blocks stop earlier, and the best of all tasks are merged.
"""
from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from . import tables

#: Rows whose lists are sorted together.
BLOCK = 16_384
#: Queries sent to the executors at once; their number does not grow with the table.
QUERIES = 32_768
FIRST_DEPTH = 8
SCALE = 1024


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of floor(1024 * x); shorter ones end in zeros."""
    flat, size = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = np.floor(flat * SCALE)
    return out


def _exact(a: np.ndarray, b: np.ndarray) -> type:
    """The type in which all inner products of ``a`` and ``b`` are exact: float where they stay below 2**53."""
    return np.float64 if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53 else object


def _as_numbers(x: np.ndarray, kind: type) -> np.ndarray:
    return x if kind is np.float64 else np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)


class Best:
    """The k best (score, id) pairs of one query so far; ties go to smaller ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(self.ids) == self.k:
            likely = scores >= self.scores[-1]
            scores, ids = scores[likely], ids[likely]
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]

    def beats(self, bound) -> bool:
        """No row that scores at most ``bound`` can still enter."""
        return len(self.ids) == self.k and bound < self.scores[-1]


def threshold_search(values: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int, best: Best) -> int:
    """Take the rows of a block that are among the query's best; returns how many rows were scored.

    ``lists`` holds, for each dimension, the rows by ascending value.
    """
    n = len(ids)
    dims = np.flatnonzero(query != 0)
    seen, depth, scored = ids == own, 0, 0
    while depth < n:
        ahead = np.arange(depth, min(n, 2 * depth or FIRST_DEPTH)) if len(dims) else np.arange(n)
        if len(dims):  # a positive weight reads its list from the largest value, a negative one from the least
            met = lists[dims[:, None], np.where(query[dims, None] > 0, n - 1 - ahead, ahead)]
            new = np.zeros(n, bool)
            new[met.ravel()] = True
            new = np.flatnonzero(new & ~seen)
        else:
            new = np.flatnonzero(~seen)
        best.add(values[new] @ query, ids[new])
        seen[new], depth, scored = True, int(ahead[-1]) + 1, scored + len(new)
        if len(dims) and best.beats((values[met[:, -1], dims] * query[dims]).sum()):
            break
    return scored


def _search(queries: pa.Table, width: int, k: int):
    """A task's search: blocks of candidates against all ``queries``."""
    own, asked = queries["id"].to_numpy(), _whole(queries["vector"].combine_chunks(), width)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                held.append(batch.slice(lo, BLOCK))
                rows += held[-1].num_rows
                if rows >= BLOCK:
                    yield pa.Table.from_batches(held)
                    held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in own]
        for block in blocks(batches):
            values, ids = _whole(block["vector"].combine_chunks(), width), block["id"].to_numpy()
            kind = _exact(values, asked)
            lists = np.ascontiguousarray(np.argsort(values, axis=0).T)
            values, weights = _as_numbers(values, kind), _as_numbers(asked, kind)
            for query, vec_id, found in zip(weights, own, best):
                threshold_search(values, ids, lists, query, vec_id, found)
        for lo in range(0, len(own), 1024):
            some = best[lo:lo + 1024]
            scores = [min(max(int(s), -2 ** 63), 2 ** 63 - 1) for b in some for s in b.scores]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own[lo:lo + 1024], [len(b.ids) for b in some])),
                                              pa.array(np.concatenate([b.ids for b in some])), pa.array(scores, pa.int64())],
                                             names=["query_id", "vec_id", "score"])
    return run


def top_matches(vectors: DataFrame, asked: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner products for every row where ``asked`` holds.

    Components count as floor(1024 * x) in double precision. Returns query_id, rank (from 1),
    vec_id and score; ties go to smaller ids, and a query never finds rows with its own id. Vectors that
    are null or hold a null or non-finite component take no part, nor do rows without an id. A shorter
    vector counts as if it ended in zeros. Where an id is repeated, its smallest vector
    is the query, and every copy can be found. Scores beyond 64 bits come out as the nearest 64-bit number.

    Queries go to the executors in sets of about 32,768, and each set meets all rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scratch = tables.Scratch(spark, "search")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & finite).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), asked.alias("asked"))
    queries = scratch.keep(rows.where("asked").groupBy("id").agg(F.min("vector").alias("vector")))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sets = math.ceil(queries.count() / QUERIES)
    found = [scratch.keep(rows.select("id", "vector").mapInArrow(
        _search(queries.where(F.pmod(F.xxhash64("id"), F.lit(sets)) == i).toArrow(), width, k), "query_id long, vec_id long, score long")) for i in range(sets)]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = spark.read.schema(found[0].schema).parquet(*[f.scratch_path for f in found])
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for each row whose id is divisible by 100."""
    return top_matches(tables.read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
