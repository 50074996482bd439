"""Drift statistics against brute force and the library's own laws."""
import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowsentry.plans import drift as DP


def _brute_ks(n, m, d):
    hit = tot = 0
    for pos in itertools.combinations(range(n + m), n):
        s, i, j, mx = set(pos), 0, 0, 0.0
        for k in range(n + m):
            if k in s:
                i += 1
            else:
                j += 1
            mx = max(mx, abs(i / n - j / m))
        tot += 1
        hit += mx >= d - 1e-12
    return hit / tot


def test_approximate_ks_within_bound(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = {r["feature"]: r for r in DP.drift_ks_approx(spark, tables).collect()}
    clean, st = DP.load_clean(spark, tables)
    base = clean.select(st.features).toPandas().to_numpy()
    flows = DP.P.valid_flows(DP.unique_requests(spark, tables)).select("features").toPandas()
    cur = np.stack(flows["features"].to_numpy())
    for j, f in enumerate(st.features):
        b, c = np.sort(base[:, j]), np.sort(cur[:, j])
        grid = np.union1d(b, c)
        d = np.max(np.abs(np.searchsorted(b, grid, "right") / len(b) - np.searchsorted(c, grid, "right") / len(c)))
        assert abs(approx[f]["statistic"] - d) <= 0.01, f
        assert approx[f]["baseline_rows"] == len(b) and approx[f]["current_rows"] == len(c)


def test_bin_edges_are_within_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    edges = DP.feature_bin_edges(spark, tables, bins=16).where(F.col("feature") == "flow_duration").orderBy("i").collect()
    clean, _ = DP.load_clean(spark, tables)
    vals = np.sort(clean.select("flow_duration").toPandas().to_numpy().ravel())
    n = len(vals)
    for r in edges:
        target = r["i"] * n / 16
        lo, hi = np.searchsorted(vals, r["edge"], "left"), np.searchsorted(vals, r["edge"], "right")
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
