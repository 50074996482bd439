"""Boosting over all rows: the same trees for any partitioning, and those of the in-memory fit."""
from dataclasses import replace

import numpy as np
import pytest

from flowsentry.models import histogram_boosting
from flowsentry.models.boosting import DEPTHWISE, LEAFWISE, BoostParams, fit_boosted

PARAMS = {"depthwise": BoostParams(rounds=3, max_depth=3, bins=32, **DEPTHWISE),
          "leafwise": BoostParams(rounds=2, max_depth=4, bins=32, **{**LEAFWISE, "max_leaves": 6})}


@pytest.fixture(scope="module")
def flows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 4)).round(2)
    y = (x[:, 0] > 0.3).astype(int) + (x[:, 1] + x[:, 2] > 1)
    return x, spark.createDataFrame([(r.tolist(), int(c)) for r, c in zip(x, y)], "features array<double>, label_id int")


@pytest.mark.parametrize("growth", PARAMS)
def test_trees_do_not_depend_on_partitions(spark, flows, growth, monkeypatch):
    monkeypatch.setattr(histogram_boosting, "ROUNDS_KEPT", 2)
    monkeypatch.setattr(histogram_boosting, "BLOCK_ROWS", 100)
    x, table = flows
    p = replace(PARAMS[growth], rows_per_class=None)
    one, seven = (fit_boosted(table.repartition(n), 3, p) for n in (1, 7))
    assert len(one.trees) == 3 * p.rounds
    for a, b in zip(one.trees, seven.trees):
        assert all(np.array_equal(getattr(a, k), getattr(b, k)) for k in ("feature", "threshold", "left", "right", "cover", "value"))
    # The sample of the in-memory fit holds all of these rows, so it grows the same trees but for rounding.
    sampled = fit_boosted(table, 3, PARAMS[growth])
    assert np.allclose(one.predict_proba(x), sampled.predict_proba(x), atol=1e-4)
    assert np.allclose(one.params["loss_history"], sampled.params["loss_history"], atol=1e-4)
    assert one.params["loss_history"][-1] < one.params["loss_history"][1]
    if growth == "leafwise":
        assert max((t.feature < 0).sum() for t in one.trees) == 6
        assert {t.cover[0] for t in one.trees} == {900.0}
