"""Near-duplicate vectors: an exact range join over cells around pivots.

On unit vectors, a cosine of at least ``similarity`` is a Euclidean distance of at most
r = sqrt(2 - 2 * similarity). Every vector has its home in the cell of the nearest pivot.
By the triangle inequality, its partners can only lie in cells whose border is within r,
so it is copied to those; then each cell finds all partners of its home vectors alone.
"""
from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from . import tables
from .groups import components, join_linked

CELL = 8192
PIVOTS = 1024
SIMILARITY = 0.95


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column in double precision; shorter ones end in zeros."""
    flat, size = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = flat
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # squares of very small or large numbers stay in range
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _cells(pivots: np.ndarray, radius: float):
    """Send each vector to its home cell and to the cells whose border is near."""
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            square = np.maximum(2 - 2 * _unit(_matrix(batch.column("vector"), pivots.shape[1])) @ pivots.T, 0)
            home = square.argmin(1)
            nearest = square.min(1)
            # Distance to the plane midway between the home pivot and another one. It is never more
            # than half the difference of the two distances allows by the triangle inequality alone.
            near = square - nearest[:, None] <= 2 * (radius + 1e-6) * between[home]
            near[np.arange(len(home)), home] = True
            row, cell = np.nonzero(near)
            for lo in range(0, len(row), 20_000):
                r, c = row[lo:lo + 20_000], cell[lo:lo + 20_000]
                part = batch.take(pa.array(r))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(c, pa.int32()), pa.array(home[r] == c)],
                                                 names=[*batch.schema.names, "cell", "home"])
    return deal


def _compare(width: int, similarity: float):
    """Match the home vectors of each task with all candidates, which stream by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, homes = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            tasks, query = batch.column("task").to_numpy(), batch.column("query").to_numpy(zero_copy_only=False)
            change = (tasks[1:] != tasks[:-1]) | (query[1:] != query[:-1])
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(tasks)]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if tasks[a] != task:
                    task, held, homes = tasks[a], [], None
                if query[a]:
                    held.append(part)
                    continue
                if homes is None:
                    keys = np.concatenate([p.column("key").to_numpy() for p in held])
                    unit = _unit(np.concatenate([_matrix(p.column("vector"), width) for p in held]))
                    homes, held = (keys, unit, unit.astype(np.float32)), []
                keys, unit, short = homes
                for lo in range(0, part.num_rows, 1024):
                    some = part.slice(lo, 1024)
                    other, x = some.column("key").to_numpy(), _unit(_matrix(some.column("vector"), width))
                    likely = short @ x.astype(np.float32).T >= similarity - 1e-4
                    r, c = np.flatnonzero(likely.any(1)), np.flatnonzero(likely.any(0))
                    near = (unit[r] @ x[c].T >= similarity) & (keys[r][:, None] != other[c][None, :])
                    r, c, near = r[near.any(1)], c[near.any(0)], near[near.any(1)][:, near.any(0)]
                    if not near.size:
                        continue
                    low, high = join_linked(near, keys[r], other[c])
                    n = near @ some.column("copies").to_numpy()[c]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([keys[r], other[c]])), pa.array(np.concatenate([low, high])),
                         pa.array(np.concatenate([n, np.zeros(len(c), np.int64)]))], names=["a", "b", "links"])
    return run


def find_near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                      similarity: float = SIMILARITY) -> DataFrame:
    """Links between vectors whose cosine is at least ``similarity``, in double precision.

    Returns per row: the id, ``n_links`` (other rows linked directly), ``component_id``
    (lowest id reachable by links) and ``kept`` (the row has that id). A vector that is
    null, empty or zero, or has a null or non-finite component, links with nothing. Equal
    vectors are compared once and counted as often as they occur. A shorter vector counts
    as if it ended in zeros. Pivots are at most 1024 vectors drawn by a hash; they decide
    where the work is done, not what is found.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scratch = tables.Scratch(spark, "vectors")
    parts = F.transform(F.col(vector), lambda x: x.cast("double"))
    valid = F.coalesce(F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(parts, lambda x: x != 0), F.lit(False))
    chosen = vectors.select(F.col(vec_id).alias("id"), F.when(valid, F.col(vector)).alias("vector"))
    keyed = chosen.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    items = scratch.keep(keyed.where("key is not null").groupBy("vector", "key").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    size = items.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    if not size["n"]:
        return chosen.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"),
                             F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    drawn = items.orderBy(F.xxhash64("key")).limit(min(PIVOTS, math.ceil(size["n"] / CELL))).select("vector").toArrow()
    pivots = _unit(_matrix(drawn["vector"].combine_chunks(), size["width"]))
    kind = items.schema["vector"].dataType.simpleString()
    radius = math.sqrt(max(2 - 2 * similarity, 0))
    cells = items.select("vector", "key", "copies").repartition(F.col("key")).mapInArrow(
        _cells(pivots, radius), f"vector {kind}, key long, copies long, cell int, home boolean")
    # A crowded cell splits its home vectors; each part meets all of the cell's candidates.
    homes = cells.where("home").groupBy("cell").agg(F.count("*").alias("n")).collect()
    split = F.element_at(F.create_map(*[F.lit(x) for r in homes for x in (r["cell"], math.ceil(r["n"] / CELL))]), F.col("cell"))
    cells = cells.withColumn("parts", split).where("parts is not null")
    queries = cells.where("home").select("vector", "key", "copies", F.xxhash64("cell", F.pmod(F.xxhash64("key"), "parts").cast("int")).alias("task"), F.lit(True).alias("query"))
    others = cells.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "vector", "key", "copies", F.xxhash64("cell", F.col("part").cast("int")).alias("task"), F.lit(False).alias("query"))
    tasks = queries.union(others).repartition("task").sortWithinPartitions("task", F.desc("query"))
    found = scratch.keep(tasks.mapInArrow(_compare(size["width"], similarity), "a long, b long, links long"))
    roots = components(found.select("a", "b"), scratch)
    links = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    joined = items.join(roots, items["key"] == roots["node"], "left").join(links, "key", "left").select(
        "key", "id", F.coalesce("root", "key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    lowest = joined.groupBy("root").agg(F.min("id").alias("component_id"))
    result = joined.join(lowest, "root").select("key", "component_id", "n_links")
    return (keyed.select("id", "key").join(result, "key", "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal vectors in ``embeddings``."""
    return find_near_vectors(tables.read(spark, tables_dir, "embeddings"))
