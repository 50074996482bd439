"""Groups of linked items: connected components on Spark, and blocks of rows that are compared together."""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tables


def components(links: DataFrame, scratch: tables.Scratch) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b), both long: (node, root).

    Large-star and small-star steps alternate until every node hangs on its root. Each
    step works on the links of one node at a time through aggregates and joins, and the
    links never grow in number; each round is written to the shared folder.
    """
    def once(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").distinct()

    edges = scratch.keep(once(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = once(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        after = scratch.keep(once(small.select("a", F.col("m").alias("b")).union(small.select("b", "m"))))
        scratch.drop(edges)
        edges = after


def join_linked(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest label that each row and column can reach through the links ``near[row, column]``."""
    high = np.iinfo(np.int64).max
    while True:
        r = np.minimum(rows, np.where(near, columns, high).min(1, initial=high))
        c = np.minimum(columns, np.where(near, r[:, None], high).min(0, initial=high))
        if (r == rows).all() and (c == columns).all():
            return r, c
        rows, columns = r, c


def by_group(handle: Callable[[pa.Table], pa.RecordBatch], key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Call ``handle`` for each run of equal keys in partitions sorted by ``key``.

    One Python call serves a whole partition of small groups; only the rows of the group
    at hand are held, wherever Arrow cuts the batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(key).to_numpy()
            cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
            for a, b in zip(cuts, cuts[1:]):
                if held and values[a] != last:
                    yield handle(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
                last = values[a]
        if held:
            yield handle(pa.Table.from_batches(held))

    return run


def by_chunk(handle: Callable[[pa.Table], pa.RecordBatch], key: str, least: int = 100_000) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Call ``handle`` for runs of about ``least`` rows that hold whole groups of equal keys, from sorted partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            values = batch.column(key).to_numpy()
            if sum(b.num_rows for b in held) >= least and len(values):
                last = held[-1].column(key)[-1].as_py()
                cut = int(np.argmax(values != last)) if (values != last).any() else len(values)
                held.append(batch.slice(0, cut))
                if cut == len(values):
                    continue
                yield handle(pa.Table.from_batches(held))
                held, batch = [], batch.slice(cut)
            if batch.num_rows:
                held.append(batch)
        if held:
            yield handle(pa.Table.from_batches(held))

    return run


def block_pairs(rows: DataFrame, group: str, item: str, limit: int) -> DataFrame:
    """Deal the rows of each group into tasks of about two blocks of ``limit`` rows.

    Adds ``task``, ``left`` and ``right``. Every pair of rows of a group meets in
    exactly one task with one of them on the left and the other on the right, or both on
    both sides. A group within the limit is one task. Rows are copied once for each block
    of their group, however large it is.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("__n"))
    blocks = F.ceil(F.col("__n") / limit).cast("int")
    own = F.pmod(F.xxhash64(item), F.col("__blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1))
    low, high = F.least("__own", "__other"), F.greatest("__own", "__other")
    return (rows.join(sizes, group).withColumn("__blocks", blocks).withColumn("__own", own).withColumn("__other", other)
            .withColumn("task", F.xxhash64(group, low, high))
            .withColumn("left", F.col("__own") == low).withColumn("right", F.col("__own") == high)
            .drop("__n", "__blocks", "__own", "__other"))
