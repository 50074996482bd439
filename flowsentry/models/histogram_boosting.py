"""Softmax gradient boosting over all training rows, however many there are.

Rows are binned once and lie in blocks over the cluster, each beside its scores so far. A
round grows the trees of all classes level by level. For each level every task sums the
gradients of its rows by node, feature and bin; the sums of a node meet in one task, which
returns the best split. So the driver only ever sees splits, and what is shuffled depends
on the number of tasks, classes, nodes and bins, not on the number of rows.

Gradients are rounded to multiples of 2**-30 and summed as integers, so any partitioning
of the rows gives the same trees.
"""
from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import delete_path, ship_package, work_path
from .boosting import BoostParams, balanced_sample, best_split, bin_edges, drawn_rows, softmax
from .ensemble import Ensemble, Tree, arrow_features

UNIT = 2.0 ** 30
BLOCK_ROWS = 65_536
BLOCKS = "n int, loss double, bins binary, labels binary, draws binary, scores binary"
#: Rounds between two copies of the scores in the shared folder; after a lost executor at most so many are repeated.
ROUNDS_KEPT = 10


def _pack(bins: np.ndarray, labels: np.ndarray, draws: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    probability = softmax(scores.astype(np.float64))[np.arange(len(labels)), labels]
    values = [len(labels), float(-np.log(np.maximum(probability, 1e-300)).sum()), *(x.tobytes() for x in (bins, labels, draws, scores))]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, [pa.int32(), pa.float64(), *[pa.binary()] * 4])],
                                      names=["n", "loss", "bins", "labels", "draws", "scores"])


def _unpack(batches: Iterator[pa.RecordBatch], n_classes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Bins, labels, draws and scores of each block."""
    for batch in batches:
        for block in batch.to_pylist():
            yield (np.frombuffer(block["bins"], np.uint8).reshape(block["n"], -1), np.frombuffer(block["labels"], np.int32),
                   np.frombuffer(block["draws"], np.int64), np.frombuffer(block["scores"], np.float32).reshape(-1, n_classes))


def _to_blocks(edges: list[np.ndarray], n_classes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def block() -> pa.RecordBatch:
            return _pack(*(np.concatenate(x) for x in zip(*held)), np.zeros((rows, n_classes), np.float32))

        for batch in batches:
            if batch.num_rows:
                X = arrow_features(batch)
                bins = np.column_stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, X.T)]).astype(np.uint8)
                held.append((bins, batch.column("label_id").to_numpy().astype(np.int32), batch.column("draw").to_numpy()))
                rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                yield block()
                held, rows = [], 0
        if rows:
            yield block()
    return run


class Grown:
    """A tree in the making: node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, max_depth: int):
        self.feature, self.cut = np.full(2 ** (max_depth + 1), -1), np.full(2 ** (max_depth + 1), -1)
        self.sums: dict[int, tuple] = {}  # gradient, hessian and rows of each node
        self.gain: dict[int, float] = {}

    def split(self, node: int, gain: float, feature: int, cut: int, total: list[float], left: list[float]) -> None:
        self.sums.setdefault(node, tuple(total))
        if gain > 1e-12:
            self.gain[node], self.feature[node], self.cut[node] = gain, feature, cut
            self.sums[2 * node + 1] = tuple(left)
            self.sums[2 * node + 2] = tuple(a - b for a, b in zip(total, left))

    def nodes_of(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """The node of each row, at ``depth`` at most."""
        at = np.zeros(len(bins), np.int64)
        for _ in range(depth):
            live = np.flatnonzero(self.feature[at] >= 0)
            node = at[live]
            at[live] = 2 * node + 1 + (bins[live, self.feature[node]] > self.cut[node])
        return at

    def finish(self, cls: int, edges: list[np.ndarray], p: BoostParams) -> tuple[Tree, np.ndarray]:
        """The tree with its best splits, up to the leaf budget, and the value of each node here.

        A split's gain doesn't depend on other branches, so the splits that growing the best leaf first
        would have made can be picked afterwards.
        """
        columns: dict[str, list] = {k: [] for k in ("feature", "threshold", "left", "right", "cover", "value")}
        values, open_nodes = np.zeros(len(self.feature)), []

        def add(node: int) -> int:
            g, h, n = self.sums[node]
            values[node] = -p.learning_rate * g / (h + p.l2) if h + p.l2 > 0 else 0.0
            for column, v in zip(columns.values(), (-1, 0.0, -1, -1, n, values[node])):
                column.append(v)
            if node in self.gain:
                heapq.heappush(open_nodes, (-self.gain[node], len(columns["feature"]) - 1, node))
            return len(columns["feature"]) - 1

        add(0)
        leaves = 1
        while open_nodes and (p.max_leaves is None or leaves < p.max_leaves):
            _, at, node = heapq.heappop(open_nodes)
            columns["feature"][at], columns["threshold"][at] = self.feature[node], edges[self.feature[node]][self.cut[node]]
            columns["left"][at], columns["right"][at] = add(2 * node + 1), add(2 * node + 2)
            leaves += 1
        for _, _, node in open_nodes:  # over the budget: its rows stay here
            self.feature[node] = -1
        c = {k: np.array(v) for k, v in columns.items()}
        return Tree(cls, c["feature"], c["threshold"], c["left"], c["right"], c["cover"], c["value"][:, None]), values


def _node_sums(trees: list[Grown], depth: int, turn: int, n_bins: int, p: BoostParams):
    """Per task: gradient, hessian and row sums by feature and bin of every node at ``depth``."""
    first = 2 ** depth - 1
    wanted = [np.array([n for n in t.sums if n >= first] if depth else [0]) for t in trees]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for bins, labels, draws, scores in _unpack(batches, len(trees)):
            rows = drawn_rows(draws, turn, p)
            bins, labels, probability = bins[rows], labels[rows], softmax(scores[rows].astype(np.float64))
            cell = bins.astype(np.int64) + np.arange(bins.shape[1]) * n_bins
            size = bins.shape[1] * n_bins
            for c, tree in enumerate(trees):
                slot = np.full(2 ** (depth + 1), -1)
                slot[wanted[c]] = np.arange(len(wanted[c]))
                at = slot[tree.nodes_of(bins, depth)]
                live = np.flatnonzero(at >= 0)
                if not len(live):
                    continue
                keys, prob = (at[live, None] * size + cell[live]).ravel(), probability[live, c]
                parts = [np.round((prob - (labels[live] == c)) * UNIT), np.round(prob * (1 - prob) * UNIT), None]
                found = np.stack([np.bincount(keys, None if v is None else np.repeat(v, bins.shape[1]), len(wanted[c]) * size).astype(np.int64) for v in parts])
                found = found.reshape(3, len(wanted[c]), size)
                sums[c] = sums[c] + found if c in sums else found
        for c, of_class in sums.items():
            for i, node in enumerate(wanted[c].tolist()):
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.int32()), pa.array([node], pa.int32()), pa.array([of_class[:, i].tobytes()])],
                                                 names=["cls", "node", "sums"])
    return run


def _best_splits(n_features: int, p: BoostParams):
    """Add up the sums of each node, whose rows follow each other, and find its best split."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None

        def found() -> pa.RecordBatch:
            hist = total.reshape(3, n_features, -1) / np.array([UNIT, UNIT, 1.0])[:, None, None]
            gain, feature, cut = best_split(hist, n_features, p)
            left = hist[:, feature, :cut + 1].sum(1) if gain else np.zeros(3)
            values = [*key, gain, feature, cut, hist[:, 0].sum(1).tolist(), left.tolist()]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=["cls", "node", "gain", "feature", "cut", "total", "part"])

        for batch in batches:
            for row in batch.to_pylist():
                if (row["cls"], row["node"]) != key:
                    if key is not None:
                        yield found()
                    key, total = (row["cls"], row["node"]), 0
                total = total + np.frombuffer(row["sums"], np.int64)
        if key is not None:
            yield found()
    return run


def _add_scores(trees: list[Grown], values: list[np.ndarray], p: BoostParams):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, labels, draws, scores in _unpack(batches, len(trees)):
            yield _pack(bins, labels, draws, scores + np.stack([v[t.nodes_of(bins, p.max_depth)] for t, v in zip(trees, values)], 1).astype(np.float32))
    return run


def fit_on_all_rows(train: DataFrame, n_classes: int, p: BoostParams, edge_rows_per_class: int = 2_000) -> Ensemble:
    """Fit a softmax booster on every (features array<double>, label_id int) row.

    Only the edges of the bins (255 at most) come from a sample, of at most ``edge_rows_per_class``
    rows of each class; they are where splits may lie.
    """
    spark = train.sparkSession
    ship_package(spark)
    sample = balanced_sample(train, edge_rows_per_class, p.seed).orderBy("label_id", "__draw").select("features").toArrow()
    edges = bin_edges(sample["features"].combine_chunks().flatten().to_numpy().reshape(sample.num_rows, -1), min(p.bins, 255))
    n_bins = max(len(e) for e in edges) + 1
    folder = work_path(spark, "boosting", unique=True)

    def keep(blocks: DataFrame, turn: int) -> DataFrame:
        blocks.write.parquet(f"{folder}/{turn}")
        return spark.read.schema(BLOCKS).parquet(f"{folder}/{turn}")

    draw = F.xxhash64(F.lit(p.seed), "features", "label_id").alias("draw")
    state = keep(train.select("features", F.col("label_id").cast("int"), draw).mapInArrow(_to_blocks(edges, n_classes), BLOCKS), 0)
    kept_at, cached, trees = 0, None, []
    losses = [state.agg(F.sum("loss") / F.sum("n")).first()[0]]
    for turn in range(p.rounds):
        grown = [Grown(p.max_depth) for _ in range(n_classes)]
        for depth in range(p.max_depth):
            sums = state.mapInArrow(_node_sums(grown, depth, turn, n_bins, p), "cls int, node int, sums binary")
            splits = sums.repartition("cls", "node").sortWithinPartitions("cls", "node").mapInArrow(
                _best_splits(len(edges), p), "cls long, node long, gain double, feature long, cut long, total array<double>, part array<double>").collect()
            for s in splits:
                grown[s["cls"]].split(s["node"], s["gain"], s["feature"], s["cut"], s["total"], s["part"])
            if not any(s["gain"] > 1e-12 for s in splits):
                break
        finished = [t.finish(c, edges, p) for c, t in enumerate(grown)]
        trees += [tree for tree, _ in finished]
        state = state.mapInArrow(_add_scores(grown, [v for _, v in finished], p), BLOCKS)
        before, cached = cached, None
        if (turn + 1) % ROUNDS_KEPT == 0:
            state = keep(state, turn + 1)
            delete_path(spark, f"{folder}/{kept_at}")
            kept_at = turn + 1
        else:
            state = cached = state.persist()
        losses.append(state.agg(F.sum("loss") / F.sum("n")).first()[0])
        if before is not None:
            before.unpersist()
    if cached is not None:
        cached.unpersist()
    delete_path(spark, folder)
    return Ensemble("boosted", n_classes, len(edges), trees, np.zeros(n_classes), {**vars(p), "loss_history": losses})
