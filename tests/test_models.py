"""Tree ensembles: boosting, forest conversion, bundles and TreeSHAP."""
import itertools
import math
import os

import numpy as np
import pyarrow as pa
import pytest

from flowsentry.models.boosting import DEPTHWISE, LEAFWISE, BoostParams, fit_boosted
from flowsentry.models.bundle import ModelBundle, load_bundle, merged, save_bundle, score
from flowsentry.models.ensemble import Ensemble, Tree
from flowsentry.models.forest import fit_forest
from flowsentry.models.shap import deep_shap, explain, shallow_shap, tree_shap
from flowsentry.plans import preparation as PP
from flowsentry.session import work_path


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    folder = work_path(spark, "test-prepared", unique=True)
    PP.prepare(spark, os.path.join(data_root, "sf0.001"), folder, target=60)
    return folder


def _xy(spark, folder, split):
    pdf = PP.read_prepared_dir(spark, folder, split).toPandas()
    return np.stack(pdf["features"].to_numpy()), pdf["label_id"].to_numpy(), pdf


@pytest.mark.parametrize("growth", ["depthwise", "leafwise"])
def test_boosting_learns_and_probabilities_are_valid(spark, prepared, growth):
    classes = PP.label_table(spark, prepared)
    train = PP.read_prepared_dir(spark, prepared, "train").select("features", "label_id")
    extra = DEPTHWISE if growth == "depthwise" else dict(LEAFWISE, min_child_samples=5)
    ens = fit_boosted(train, len(classes), BoostParams(rounds=4, bins=16, **extra))
    hist = ens.params["loss_history"]
    assert hist[-1] < hist[1]
    X, y, _ = _xy(spark, prepared, "test")
    P = ens.predict_proba(X)
    assert np.allclose(P.sum(1), 1.0, atol=1e-9) and (P >= 0).all()
    majority = np.bincount(y).max() / len(y)
    assert (P.argmax(1) == y).mean() >= majority
    if growth == "leafwise":
        assert all((t.feature < 0).sum() <= 63 for t in ens.trees)


def test_forest_matches_mllib_and_roundtrips(spark, prepared):
    classes = PP.label_table(spark, prepared)
    train = PP.read_prepared_dir(spark, prepared, "train").select("features", "label_id")
    ens = fit_forest(train, len(classes), num_trees=5, max_depth=6)
    X, y, pdf = _xy(spark, prepared, "test")
    P = ens.predict_proba(X)
    assert np.allclose(P.sum(1), 1.0, atol=1e-9)
    st = PP.feature_state(spark, prepared).collect()
    bundle = ModelBundle("random_forest", ens, [r["feature"] for r in st], [r["median"] for r in st],
                         [r["mean"] for r in st], [r["scale"] for r in st], classes)
    folder = work_path(spark, "test-model", unique=True)
    save_bundle(spark, bundle, folder)
    again = load_bundle(spark, folder)
    test = PP.read_prepared_dir(spark, prepared, "test")
    a = score(bundle, test, ["flow_id", "label_id"], raw=False).toPandas().sort_values(["flow_id", "label_id"])
    b = score(again, test, ["flow_id", "label_id"], raw=False).toPandas().sort_values(["flow_id", "label_id"])
    assert np.allclose(np.stack(a["probabilities"]), np.stack(b["probabilities"]), atol=1e-12)
    with pytest.raises(FileNotFoundError):
        load_bundle(spark, folder + "-missing")


def test_a_failing_model_can_leave_nulls(spark):
    broken = ModelBundle("random_forest", None, ["x"], [0.0], [0.0], [1.0], ["a"])
    df = spark.createDataFrame([(1, [2.0]), (2, [3.0])], "flow_id long, features array<double>")
    rows = score(broken, df, ["flow_id"], or_null=True).collect()
    assert sorted(tuple(r) for r in rows) == [(1, None, None, None), (2, None, None, None)]
    with pytest.raises(Exception):
        score(broken, df, ["flow_id"]).collect()


def _brute_shap(tree: Tree, x: np.ndarray, out: int) -> np.ndarray:
    n = len(x)

    def cond(j, subset):
        if tree.feature[j] < 0:
            return tree.value[j][out]
        f = tree.feature[j]
        if f in subset:
            return cond(tree.left[j] if x[f] <= tree.threshold[j] else tree.right[j], subset)
        l, r = tree.left[j], tree.right[j]
        return (tree.cover[l] * cond(l, subset) + tree.cover[r] * cond(r, subset)) / tree.cover[j]

    phi = np.zeros(n)
    for i in range(n):
        others = [k for k in range(n) if k != i]
        for size in range(n):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                phi[i] += w * (cond(0, set(s) | {i}) - cond(0, set(s)))
    return phi


def test_tree_shap_equals_brute_force():
    # a hand-written tree of depth 3 that splits feature 0 twice
    feat = np.array([0, 1, 0, -1, -1, 2, -1, -1, -1])
    thr = np.array([0.5, 0.3, 0.8, 0, 0, 0.1, 0, 0, 0])
    left = np.array([1, 3, 5, -1, -1, 7, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, 8, -1, -1, -1])
    cover = np.array([100, 40, 60, 10, 30, 35, 25, 20, 15], dtype=float)
    val = np.array([[0], [0], [0], [1.0], [-2.0], [0], [3.0], [0.5], [-1.5]])
    tree = Tree(0, feat, thr, left, right, cover, val)
    X = np.array([[0.2, 0.1, 0.0], [0.6, 0.9, 0.5], [0.9, 0.2, 0.05], [0.7, 0.4, -1.0]])
    phi, ev = tree_shap(tree, X, lambda j: tree.value[j, :1])
    for r in range(len(X)):
        assert phi[r, :, 0] == pytest.approx(_brute_shap(tree, X[r], 0), abs=1e-12)
        leaf = tree.leaf_index(X[r:r + 1])[0]
        assert ev[0] + phi[r, :, 0].sum() == pytest.approx(tree.value[leaf, 0])


def test_shap_sums_to_model_output(spark, prepared):
    classes = PP.label_table(spark, prepared)
    train = PP.read_prepared_dir(spark, prepared, "train").select("features", "label_id")
    ens = fit_boosted(train, len(classes), BoostParams(rounds=3, bins=16, **DEPTHWISE))
    X, _, _ = _xy(spark, prepared, "test")
    pred = ens.predict_proba(X).argmax(1)
    sv, base = explain(ens, X, pred)
    raw = ens.raw(X)
    assert np.allclose(base + sv.sum(1), raw[np.arange(len(X)), pred], atol=1e-6)
    forest = fit_forest(train, len(classes), num_trees=3, max_depth=5)
    pf = forest.predict_proba(X)
    sv, base = explain(forest, X, pf.argmax(1))
    assert np.allclose(base + sv.sum(1), pf[np.arange(len(X)), pf.argmax(1)], atol=1e-6)


def test_rows_find_the_same_leaves_by_rank_and_by_walking():
    rng = np.random.default_rng(5)
    X = np.round(rng.normal(size=(500, 3)), 1)
    X[0, 0], X[1, 1] = np.nan, np.inf
    node = np.arange(127)
    inner = node < 63
    tree = Tree(0, np.where(inner, node % 3, -1), np.where(inner, np.round(rng.normal(size=127), 1), 0.0), np.where(inner, 2 * node + 1, -1),
                np.where(inner, 2 * node + 2, -1), np.ones(127), rng.normal(size=(127, 1)))
    cuts, ranks = Ensemble("boosted", 1, 3, [tree]).ranks(X)
    assert (tree.leaf_of_ranks(ranks, cuts) == tree.leaf_index(X)).all()


def test_shallow_and_deep_attributions_agree():
    rng = np.random.default_rng(6)
    node = np.arange(31)
    inner = node < 15
    cover = np.ones(31)
    for j in range(14, -1, -1):
        cover[j] = cover[2 * j + 1] + cover[2 * j + 2]
    tree = Tree(0, np.where(inner, node % 4, -1), np.where(inner, rng.normal(size=31), 0.0), np.where(inner, 2 * node + 1, -1),
                np.where(inner, 2 * node + 2, -1), cover, rng.normal(size=(31, 1)))
    X = rng.normal(size=(200, 5))
    assert np.allclose(shallow_shap(tree, X, tree.value[:, 0]), deep_shap(tree, X, tree.value[:, 0]), atol=1e-12)


def test_models_take_small_batches_together():
    batches = [pa.RecordBatch.from_pydict({"x": list(range(k, k + n))}, schema=pa.schema({"x": pa.int64()})) for k, n in ((0, 3), (3, 0), (3, 4), (7, 2))]
    got = [b.column("x").to_pylist() for b in merged(batches, 5)]
    assert got == [[0, 1, 2, 3, 4, 5, 6], [7, 8]]
    assert list(merged([], 5)) == []
