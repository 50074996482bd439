"""Path-dependent TreeSHAP values (Lundberg, Erion and Lee, 2018), vectorised across rows.

A feature's Shapley value at a leaf is an integral over t from 0 to 1 of a product with
one factor for each other feature on the way there: t + (1 - t) z if the row's values lead to
the leaf, else (1 - t) z, where z is the share of training rows that go that way. Gauss-Legendre
points integrate this polynomial exactly. Leaves below a branch share its factor, so that
one pass over a tree's branches sums all of them. In shallow trees, few features lead to a
leaf: their values are worked out for each combination of sides, and rows look them up.
"""
from __future__ import annotations

import numpy as np

from .ensemble import Ensemble, Tree

#: Least share of a branch. Where no training row went, a factor of 0 could not be divided out again.
LEAST = 1e-30


def expected_value(tree: Tree, value: np.ndarray) -> float:
    """Mean leaf output over the training rows."""
    leaf = tree.feature < 0
    return float((value[leaf] * tree.cover[leaf]).sum() / (tree.cover[0] if tree.cover[0] > 0 else 1.0))


def points_of(features: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Legendre points and weights from 0 to 1 that are exact for so many features on a path."""
    points, weights = np.polynomial.legendre.leggauss(max((features + 1) // 2, 1))
    return (points + 1) / 2, weights / 2


def leaf_shares(z: np.ndarray, value: np.ndarray) -> np.ndarray:
    """SHAP values (leaves, features, combinations) of leaves with as many features each.

    ``z`` (leaves, features) holds their shares. Bit i of a combination tells that the row's
    value of feature i leads to the leaf.
    """
    d = z.shape[1]
    on = (np.arange(1 << d) >> np.arange(d)[:, None]) & 1
    out = np.zeros((len(z), d, 1 << d))
    for t, weight in zip(*points_of(d)):
        factor = t * on + (1 - t) * z[:, :, None]
        out += weight * factor.prod(1, keepdims=True) / factor
    return out * (on - z[:, :, None]) * value[:, None, None]


def shallow_shap(tree: Tree, X: np.ndarray, value: np.ndarray) -> np.ndarray:
    """SHAP values (rows, features) of a tree of at most eight levels for one output."""
    phi = np.zeros((X.shape[1], len(X)))
    leaves = []

    def visit(j: int, code: np.ndarray, path: dict) -> None:
        f = tree.feature[j]
        if f < 0:
            leaves.append((j, code, path))
            return
        left = X[:, f] <= tree.threshold[j]
        bit = list(path).index(f) if f in path else len(path)
        for child, taken in ((tree.left[j], left), (tree.right[j], ~left)):
            z = path.get(f, 1.0) * tree.cover[child] / (tree.cover[j] if tree.cover[j] > 0 else 1.0)
            side = taken.view(np.uint8) << np.uint8(bit)
            below = code & (side | np.uint8(255 - (1 << bit))) if f in path else code | side
            visit(child, below, {**path, f: max(z, LEAST)})

    visit(0, np.zeros(len(X), np.uint8), {})
    for d in {len(path) for _, _, path in leaves} - {0}:
        chosen = [leaf for leaf in leaves if len(leaf[2]) == d]
        shares = leaf_shares(np.array([list(path.values()) for _, _, path in chosen]), value[[j for j, _, _ in chosen]])
        for (_, code, path), share in zip(chosen, shares):
            code = code.astype(np.intp)
            for f, by_code in zip(path, share):
                phi[f] += by_code[code]
    return phi.T


def deep_shap(tree: Tree, X: np.ndarray, value: np.ndarray) -> np.ndarray:
    """SHAP values (rows, features) of a tree of any depth for one output."""
    phi = np.zeros((X.shape[1], len(X)))
    t, weights = points_of(tree.depth())
    t = t[:, None]

    def factor(on: np.ndarray, z: float) -> np.ndarray:
        return np.where(on, t + (1 - t) * z, (1 - t) * z)

    def share(on: np.ndarray, z: float, total: np.ndarray) -> np.ndarray:
        """What a feature with this factor adds for leaves whose products sum up to ``total``."""
        led, other = np.stack([weights * ((1 - z) / (t + (1 - t) * z))[:, 0], weights * (-1 / (1 - t))[:, 0]]) @ total
        return np.where(on, led, other)

    def visit(j: int, product: np.ndarray, path: dict) -> np.ndarray:
        f = tree.feature[j]
        if f < 0:
            return product * value[j]
        total = 0.0
        before = path.get(f)
        rest = product if before is None else product / factor(*before)
        left = X[:, f] <= tree.threshold[j]
        for child, taken in ((tree.left[j], left), (tree.right[j], ~left)):
            z = tree.cover[child] / (tree.cover[j] if tree.cover[j] > 0 else 1.0)
            on = taken
            if before is not None:
                on, z = taken & before[0], z * before[1]
            z = max(z, LEAST)
            below = visit(child, rest * factor(on, z), {**path, f: (on, z)})
            phi[f] += share(on, z, below)
            if before is not None:
                phi[f] -= share(*before, below)
            total = total + below
        return total

    visit(0, np.ones((len(t), len(X))), {})
    return phi.T


def output_shap(tree: Tree, X: np.ndarray, value: np.ndarray) -> np.ndarray:
    """SHAP values (rows, features) of one tree for one output; ``value`` holds it for each node."""
    return (shallow_shap if tree.depth() <= 8 else deep_shap)(tree, X, value)


def tree_shap(tree: Tree, X: np.ndarray, value_of_leaf) -> tuple[np.ndarray, np.ndarray]:
    """SHAP values (rows, features, outputs) and the expected value (outputs,) of one tree.

    ``value_of_leaf(node)`` gives the leaf output vector used for attribution.
    """
    values = np.array([value_of_leaf(j) for j in range(len(tree.feature))])
    return (np.stack([output_shap(tree, X, v) for v in values.T], axis=2),
            np.array([expected_value(tree, v) for v in values.T]))


def explain(ens: Ensemble, X: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: SHAP vector for its class ``classes[i]`` and the base value.

    Boosted models are explained in raw margin units, forests in probability units.
    """
    shap, base = np.zeros(X.shape), np.zeros(len(X))
    boosted = ens.kind == "boosted"
    for c in np.unique(classes):
        rows = np.flatnonzero(classes == c)
        Xc, total = X[rows], np.zeros((len(rows), X.shape[1]))
        b = float(ens.base[c]) if boosted and ens.base is not None else 0.0
        for t in ens.trees:
            if boosted and t.cls != c:
                continue
            value = t.value[:, 0] if boosted else t.value[:, c] / len(ens.trees)
            total += output_shap(t, Xc, value)
            b += expected_value(t, value)
        shap[rows], base[rows] = total, b
    return shap, base
