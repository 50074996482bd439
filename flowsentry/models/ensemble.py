"""Tree ensembles as flat node tables, evaluated with NumPy inside Arrow batches.

One representation serves every family: a forest averages per-tree class
distributions; a boosted model sums per-class tree outputs and applies softmax.
Node table columns: tree, cls (class of a boosted tree, -1 for a forest tree),
node, feature (-1 at a leaf), threshold (x <= threshold goes left), left, right,
cover (training rows reaching the node), value (leaf output; one entry per class
for forests, one entry for boosted trees).
"""
from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

NODE_SCHEMA = ("tree int, cls int, node int, feature int, threshold double, left int, right int, "
               "cover double, value array<double>")


@dataclass
class Tree:
    cls: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray  # (n_nodes, n_out)

    def depth(self) -> int:
        d = np.zeros(len(self.feature), dtype=np.int64)
        for i in range(len(self.feature)):
            if self.feature[i] >= 0:
                d[self.left[i]] = d[i] + 1
                d[self.right[i]] = d[i] + 1
        return int(d.max()) if len(d) else 0

    @cached_property
    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """The leaves from left to right, and for each node the bits of those below its left child."""
        order, below, stack = [], np.zeros(len(self.feature), np.uint64), [(0, False)]
        first = [0] * len(self.feature)
        while stack:
            j, seen = stack.pop()
            if self.feature[j] < 0:
                order.append(j)
            elif seen:
                below[j] = (1 << len(order)) - (1 << first[j])
                stack.append((self.right[j], False))
            else:
                first[j] = len(order)
                stack += [(j, True), (self.left[j], False)]
        return np.array(order), below

    def leaf_of_ranks(self, ranks: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
        """The leaf of each row of a tree of at most 64 leaves.

        ``ranks[f]`` counts the ``cuts[f]`` below the row's value; they include all thresholds.
        A node that sends the row to the right rules out the leaves on its left, and the first
        leaf that remains is the row's. All nodes of one feature are looked up at once.
        """
        order, below = self.leaves
        left = np.full(ranks.shape[1], np.uint64(2 ** len(order) - 1))
        inner = np.flatnonzero(self.feature >= 0)
        for f in np.unique(self.feature[inner]):
            nodes = inner[self.feature[inner] == f]
            ruled_out = np.zeros(len(cuts[f]) + 1, np.uint64)
            np.bitwise_or.at(ruled_out, np.searchsorted(cuts[f], self.threshold[nodes]) + 1, below[nodes])
            left &= (~np.bitwise_or.accumulate(ruled_out))[ranks[f]]
        return order[np.bitwise_count((left & (~left + np.uint64(1))) - np.uint64(1))]

    def leaf_index(self, X: np.ndarray) -> np.ndarray:
        idx = np.zeros(X.shape[0], dtype=np.int64)
        for _ in range(self.depth() + 1):
            f = self.feature[idx]
            inner = f >= 0
            if not inner.any():
                break
            rows = np.nonzero(inner)[0]
            go_left = X[rows, f[rows]] <= self.threshold[idx[rows]]
            idx[rows] = np.where(go_left, self.left[idx[rows]], self.right[idx[rows]])
        return idx


@dataclass
class Ensemble:
    kind: str                 # 'forest' or 'boosted'
    n_classes: int
    n_features: int
    trees: list[Tree] = field(default_factory=list)
    base: np.ndarray | None = None   # boosted: initial margin per class
    params: dict = field(default_factory=dict)

    @cached_property
    def cuts(self) -> list[np.ndarray]:
        """All thresholds of the small trees by feature, in order."""
        nodes = [(t.feature, t.threshold) for t in self.trees if len(t.feature) < 128]
        feature, threshold = (np.concatenate(v) for v in zip(*nodes))
        return [np.unique(threshold[feature == f]) for f in range(self.n_features)]

    def ranks(self, X: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """The cuts, and how many of them lie below each value: (features, rows)."""
        return self.cuts, np.stack([np.searchsorted(c, X[:, f]) for f, c in enumerate(self.cuts)])

    def raw(self, X: np.ndarray) -> np.ndarray:
        """Forest: summed class distributions; boosted: summed margins (plus base)."""
        out = np.zeros((X.shape[0], self.n_classes))
        if self.kind == "boosted" and self.base is not None:
            out += self.base[None, :]
        small = [len(t.feature) < 128 for t in self.trees]
        if any(small):
            cuts, ranks = self.ranks(X)
        for t, is_small in zip(self.trees, small):
            leaf = t.leaf_of_ranks(ranks, cuts) if is_small else t.leaf_index(X)
            if self.kind == "forest":
                out += t.value[leaf]
            else:
                out[:, t.cls] += t.value[leaf, 0]
        return out

    def predict_proba(self, X: np.ndarray) -> np.ndarray:
        raw = self.raw(X)
        if self.kind == "forest":
            s = raw.sum(1, keepdims=True)
            s[s == 0] = 1.0
            return raw / s
        z = raw - raw.max(1, keepdims=True)
        e = np.exp(z)
        return e / e.sum(1, keepdims=True)

    # ------------------------------------------------------------------ node table

    def to_rows(self) -> pd.DataFrame:
        parts = []
        for ti, t in enumerate(self.trees):
            n = len(t.feature)
            parts.append(pd.DataFrame({
                "tree": np.full(n, ti, dtype=np.int32), "cls": np.full(n, t.cls, dtype=np.int32),
                "node": np.arange(n, dtype=np.int32), "feature": t.feature.astype(np.int32),
                "threshold": t.threshold.astype(np.float64), "left": t.left.astype(np.int32),
                "right": t.right.astype(np.int32), "cover": t.cover.astype(np.float64),
                "value": list(t.value.astype(np.float64))}))
        if not parts:
            return pd.DataFrame(columns=["tree", "cls", "node", "feature", "threshold", "left", "right", "cover", "value"])
        return pd.concat(parts, ignore_index=True)

    def meta(self) -> dict:
        return {"kind": self.kind, "n_classes": self.n_classes, "n_features": self.n_features,
                "base": None if self.base is None else [float(x) for x in self.base], "params": self.params}

    @staticmethod
    def from_rows(meta: dict, rows: pd.DataFrame) -> "Ensemble":
        ens = Ensemble(meta["kind"], int(meta["n_classes"]), int(meta["n_features"]),
                       base=None if meta.get("base") is None else np.asarray(meta["base"], dtype=np.float64),
                       params=meta.get("params", {}))
        rows = rows.sort_values(["tree", "node"])
        for _, g in rows.groupby("tree", sort=True):
            ens.trees.append(Tree(int(g["cls"].iloc[0]), g["feature"].to_numpy(np.int64),
                                  g["threshold"].to_numpy(np.float64), g["left"].to_numpy(np.int64),
                                  g["right"].to_numpy(np.int64), g["cover"].to_numpy(np.float64),
                                  np.stack(g["value"].to_numpy()).astype(np.float64)))
        return ens

    def dumps(self) -> bytes:
        """Compact bytes for broadcasting to executors."""
        import pickle
        return pickle.dumps(self, protocol=pickle.HIGHEST_PROTOCOL)


def arrow_features(batch: pa.RecordBatch, col: str = "features") -> np.ndarray:
    """A list<double> Arrow column of fixed width as a 2-D float64 array."""
    arr = batch.column(batch.schema.get_field_index(col))
    if len(arr) == 0:
        return np.zeros((0, 0))
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = len(flat) // len(arr)
    return flat.reshape(len(arr), width)


def dumps_meta(ens: Ensemble) -> str:
    return json.dumps(ens.meta())
