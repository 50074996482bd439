"""Softmax gradient boosting on a bounded, balanced sample, one tree per class in parallel.
(``histogram_boosting`` fits on all rows instead.)

Within a round the trees of all classes depend only on the margins at its start, so
each is grown by a task of its own and a round is one Spark job. The fit rows are at
most ``rows_per_class`` of each class, drawn by a hash of their values; they are binned
once and sent to the executors once. Scoring covers all rows, whatever was fitted on.

Growth policies:
  depthwise -- every node above the depth limit may split (gain > 0, hessian >= 1 each side), L2 = 1.
  leafwise  -- the leaf with the largest gain splits first, up to the leaf budget; >= 20 rows per leaf, no L2.
"""
from __future__ import annotations

import heapq
import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .ensemble import Ensemble, Tree


@dataclass
class BoostParams:
    rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    l2: float = 1.0
    subsample: float = 0.8
    min_child_weight: float = 1.0
    growth: str = "depthwise"
    max_leaves: int | None = None
    min_child_samples: int = 1
    bins: int = 255
    seed: int = 42
    rows_per_class: int | None = 2_000


DEPTHWISE = dict(l2=1.0, subsample=0.8, min_child_weight=1.0, growth="depthwise")
LEAFWISE = dict(l2=0.0, subsample=1.0, min_child_weight=1e-3, growth="leafwise", max_leaves=63, min_child_samples=20)


def balanced_sample(train: DataFrame, rows_per_class: int | None, seed: int) -> DataFrame:
    """At most ``rows_per_class`` rows of each label_id (None: all), the same ones in any partitioning."""
    draw = F.xxhash64(F.lit(seed), "features", "label_id")
    if rows_per_class is None:
        return train.select("features", "label_id", draw.alias("__draw"))
    first = Window.partitionBy("label_id").orderBy("__draw")
    return (train.select("features", "label_id").withColumn("__draw", draw).withColumn("__n", F.row_number().over(first))
            .where(F.col("__n") <= rows_per_class).drop("__n"))


def softmax(m: np.ndarray) -> np.ndarray:
    e = np.exp(m - m.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def drawn_rows(key: np.ndarray, turn: int, p: BoostParams) -> np.ndarray:
    """The rows of a round's subsample. It depends on a row's values and the round, not on where the row lies."""
    return np.flatnonzero(np.random.default_rng([p.seed, turn]).permutation(1 << 16)[key & 0xFFFF] < p.subsample * (1 << 16))


def _histogram(flat: np.ndarray, rows: np.ndarray, values: list[np.ndarray], size: int) -> np.ndarray:
    """Sums of each value by (feature, bin) over some rows; ``flat`` holds feature * bins + bin."""
    keys, width = flat[rows].ravel(), flat.shape[1]
    return np.stack([np.bincount(keys, np.repeat(v[rows], width), size) for v in values])


def best_split(hist: np.ndarray, n_feat: int, p: BoostParams) -> tuple[float, int, int]:
    """Gain, feature and bin of the best split of a node; gain 0 when none is allowed."""
    g, h, n = hist.reshape(3, n_feat, -1)
    total_g, total_h, total_n = g[0].sum(), h[0].sum(), n[0].sum()
    gl, hl, nl = (np.cumsum(x, 1)[:, :-1] for x in (g, h, n))
    hr, nr = total_h - hl, total_n - nl
    allowed = (np.minimum(hl, hr) >= p.min_child_weight) & (np.minimum(nl, nr) >= max(p.min_child_samples, 1))
    if not allowed.any():
        return 0.0, -1, -1
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = gl ** 2 / (hl + p.l2) + (total_g - gl) ** 2 / (hr + p.l2) - total_g ** 2 / (total_h + p.l2)
    gain = np.where(allowed, gain, 0.0)
    best = int(np.argmax(gain))
    return float(gain.flat[best]), *divmod(best, gain.shape[1])


def grow_tree(bins: np.ndarray, n_bins: int, g: np.ndarray, h: np.ndarray, rows: np.ndarray, p: BoostParams) -> dict:
    """One regression tree on the gradients of ``rows``, as lists by node."""
    n_feat = bins.shape[1]
    flat = bins.astype(np.int32) + np.arange(n_feat, dtype=np.int32) * n_bins
    values, size = [g, h, np.ones(len(g))], n_feat * n_bins
    tree: dict[str, list] = {k: [] for k in ("feature", "bin", "left", "right", "cover", "value")}

    def add(rows: np.ndarray, depth: int, hist: np.ndarray) -> tuple:
        node = len(tree["feature"])
        total_g, total_h = hist[0, :n_bins].sum(), hist[1, :n_bins].sum()
        leaf = -p.learning_rate * total_g / (total_h + p.l2) if total_h + p.l2 > 0 else 0.0
        for key, v in zip(tree, (-1, -1, -1, -1, float(len(rows)), float(leaf))):
            tree[key].append(v)
        gain, feature, cut = best_split(hist, n_feat, p) if depth < p.max_depth else (0.0, -1, -1)
        return -gain, node, rows, depth, hist, feature, cut

    open_nodes = [add(rows, 0, _histogram(flat, rows, values, size))]
    leaves = 1
    while open_nodes and (p.max_leaves is None or leaves < p.max_leaves):
        gain, node, rows, depth, hist, feature, cut = heapq.heappop(open_nodes)
        if gain > -1e-12:
            break
        goes_left = bins[rows, feature] <= cut
        parts = [rows[goes_left], rows[~goes_left]]
        small = int(len(parts[1]) < len(parts[0]))
        of_small = _histogram(flat, parts[small], values, size)
        hists = [of_small, hist - of_small] if small == 0 else [hist - of_small, of_small]
        tree["feature"][node], tree["bin"][node] = feature, cut
        for side, part, own in zip(("left", "right"), parts, hists):
            tree[side][node] = len(tree["feature"])
            heapq.heappush(open_nodes, add(part, depth + 1, own))
        leaves += 1
    return tree


def bin_edges(X: np.ndarray, bins: int) -> list[np.ndarray]:
    """Upper edges of at most ``bins`` quantile bins for each feature."""
    probes = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(x, probes, method="lower")) for x in X.T]


def fit_boosted(train: DataFrame, n_classes: int, params: BoostParams) -> Ensemble:
    """Fit a softmax booster on (features array<double>, label_id int) rows: on at most
    ``rows_per_class`` of each class, or on all of them where that is None."""
    spark, p = train.sparkSession, params
    if p.rows_per_class is None:
        from .histogram_boosting import fit_on_all_rows
        return fit_on_all_rows(train, n_classes, p)
    ship_package(spark)
    rows = balanced_sample(train, p.rows_per_class, p.seed).orderBy("label_id", "__draw").toArrow()
    y, key = rows["label_id"].to_numpy(), rows["__draw"].to_numpy()
    X = rows["features"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
    edges = bin_edges(X, p.bins)
    n_bins = max(len(e) for e in edges) + 1
    bins = np.column_stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, X.T)]).astype(np.uint8 if n_bins <= 256 else np.uint16)
    binned = spark.sparkContext.broadcast(bins)
    margins, losses, trees = np.zeros((len(y), n_classes)), [], []
    truth = np.arange(n_classes) == y[:, None]
    classes = spark.range(0, n_classes, 1, n_classes)
    for turn in range(p.rounds):
        probability = softmax(margins)
        losses.append(float(-np.log(np.maximum(probability[truth], 1e-300)).mean()))
        drawn = drawn_rows(key, turn, p)
        now = spark.sparkContext.broadcast((probability.astype(np.float32), drawn))

        def grow(batches, now=now):
            for batch in batches:
                for c in batch.column("id").to_pylist():
                    probability, drawn = now.value
                    prob = probability[:, c].astype(np.float64)
                    tree = grow_tree(binned.value, n_bins, prob - truth[:, c], np.maximum(prob * (1 - prob), 1e-16), drawn, p)
                    yield pa.RecordBatch.from_arrays([pa.array([c]), pa.array([json.dumps(tree)])], names=["cls", "tree"])

        for row in sorted(classes.mapInArrow(grow, "cls long, tree string").collect()):
            t = {k: np.array(v) for k, v in json.loads(row["tree"]).items()}
            at = np.zeros(len(y), np.int64)
            for _ in range(p.max_depth):
                live = np.flatnonzero(t["feature"][at] >= 0)
                node = at[live]
                at[live] = np.where(bins[live, t["feature"][node]] <= t["bin"][node], t["left"][node], t["right"][node])
            margins[:, row["cls"]] += t["value"][at]
            threshold = np.array([edges[f][b] if f >= 0 else 0.0 for f, b in zip(t["feature"], t["bin"])])
            trees.append(Tree(row["cls"], t["feature"], threshold, t["left"], t["right"], t["cover"], t["value"][:, None]))
        now.destroy()
    losses.append(float(-np.log(np.maximum(softmax(margins)[truth], 1e-300)).mean()))
    binned.destroy()
    return Ensemble("boosted", n_classes, X.shape[1], trees, np.zeros(n_classes), {**vars(p), "loss_history": losses})
