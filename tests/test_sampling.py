"""Split quotas, undersampling, exact neighbours, SMOTE and rebalancing."""
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.operators import sampling as S
from flowsentry.plans import preparation as PP
from flowsentry.plans.common import load_clean, load_flows


def test_quotas_follow_largest_remainder():
    # 57 rows at 0.3: 18 go to the test side, 39 stay; exact shares are 27.37, 8.21 and 3.42
    assert S.split_quotas({"web": 40, "mail": 12, "dns": 5}, 0.3) == {"web": 27, "mail": 8, "dns": 4}
    with pytest.raises(ValueError):
        S.split_quotas({"a": 10, "b": 1})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_is_exact_disjoint_and_seeded(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    clean, _ = load_clean(spark, tables)
    counts = S.group_counts(clean, "label")
    quota = S.split_quotas(counts)
    a = S.stratified_split(clean).cache()
    got = {(r["label"], r["split"]): r["count"] for r in a.groupBy("label", "split").count().collect()}
    for c, n in counts.items():
        assert got.get((c, "train"), 0) == quota[c]
        assert got.get((c, "test"), 0) == n - quota[c]
    assert a.count() == clean.count()
    assert a.select("flow_id", "occ").distinct().count() == a.count()
    b = S.stratified_split(clean).select("flow_id", "occ", "split")
    assert a.select("flow_id", "occ", "split").exceptAll(b).count() == 0


def test_rank_in_group_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(S, "BUCKET_TARGET", 7)
    df = spark.range(300).select(F.col("id"), (F.col("id") % 3).cast("string").alias("g"),
                                 ((F.col("id") * 7919) % 1000 / 1000.0).alias("u"))
    out = S.rank_in_group(df, "g", "u", ["id"]).toPandas()
    for g, part in out.groupby("g"):
        expect = part.sort_values(["u", "id"])["id"].tolist()
        assert part.sort_values("idx")["id"].tolist() == expect
        assert sorted(part["idx"]) == list(range(len(part)))


def test_undersample_caps_without_replacement(spark, data_root):
    clean, _ = load_clean(spark, os.path.join(data_root, "sf0.01"))
    rows = S.with_occurrence(clean)
    kept = S.undersample(rows, 100).cache()
    counts = S.group_counts(rows, "label")
    got = S.group_counts(kept, "label")
    assert got == {c: min(n, 100) for c, n in counts.items()}
    assert kept.select("flow_id", "occ").distinct().count() == kept.count()


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = rng.integers(0, 5, size=(60, 3)).astype(float)       # many ties on purpose
    labels = ["a"] * 40 + ["b"] * 18 + ["c"] * 2
    rows = [(i, labels[i], pts[i].tolist()) for i in range(60)]
    pop = spark.createDataFrame(rows, "flow_id long, label string, features array<double>")
    nb = S.class_neighbors(pop, "label", "flow_id").toPandas()
    for i in range(60):
        same = [j for j in range(60) if labels[j] == labels[i] and j != i]
        k = min(5, len(same))
        d = sorted((math.dist(pts[i], pts[j]), j) for j in same)[:k]
        mine = nb[nb.qid == i].sort_values("rank")
        assert mine["nid"].tolist() == [j for _, j in d]
        assert mine["distance"].tolist() == pytest.approx([x for x, _ in d])


def test_neighbours_across_cells_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(S, "CELL_ROWS", 40)
    monkeypatch.setattr(S, "QUERY_BLOCK", 70)
    rng = np.random.default_rng(8)
    centres = rng.integers(-50, 50, size=(12, 4)) * 1e6
    spread = np.concatenate([centres[rng.integers(0, 12, 700)] + rng.integers(0, 6, size=(700, 4)),  # clusters, with many ties
                             np.tile(centres[3], (90, 1)), rng.normal(size=(10, 4)) * 1e9]).astype(float)  # a crowd of equal rows, and outliers
    labels = ["a" if i % 4 else "b" for i in range(len(spread))]
    pop = spark.createDataFrame([(i, label, x.tolist()) for i, (label, x) in enumerate(zip(labels, spread))], "flow_id long, label string, features array<double>")
    got = {(r.qid, r["rank"]): (r.distance, r.nid) for r in S.class_neighbors(pop, "label", "flow_id").collect()}
    for c in "ab":
        own = np.array([i for i, label in enumerate(labels) if label == c])
        d = np.sqrt(((spread[own][:, None] - spread[own][None]) ** 2).sum(2))
        np.fill_diagonal(d, np.inf)
        for i, row in zip(own, d):
            best = np.lexsort((own, row))[:5]
            assert [got[i, rank] for rank in range(1, 6)] == [(row[j], own[j]) for j in best]
    assert len(got) == 5 * len(spread)
    # Rows of a cluster don't visit the cells of others.
    base = pop.select("label", F.col("flow_id").alias("cid"), F.lit(0).alias("cocc"), "features")
    counts = S.group_counts(base, "label")
    homes, pivots, radius = S._cells(base, counts, 42)
    found = S._search_cells(homes, homes, dict.fromkeys("ab", 5))
    everywhere = sum(n * (len(pivots[c]) - 1) for c, n in counts.items())
    assert S.visits(homes, found, pivots, radius, 5).count() < everywhere / 4


def test_smote_draws_once_for_each_row(spark, capsys):
    pop = spark.createDataFrame([("ab"[i % 2], i, [float(i)]) for i in range(8)], "label string, flow_id long, features array<double>")
    syn = S.smote(pop, S.class_neighbors(pop), ["x"], target=9)
    assert syn.groupBy("label").count().orderBy("label").collect() == [("a", 5), ("b", 5)]
    syn.explain()
    assert "NestedLoop" not in capsys.readouterr().out


def test_smote_rows_lie_on_neighbour_segments(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(30, 4))
    rows = [(i, "a" if i < 20 else "b", pts[i].tolist()) for i in range(30)]
    pop = spark.createDataFrame(rows, "flow_id long, label string, features array<double>")
    nb = S.class_neighbors(pop, "label", "flow_id").cache()
    syn = S.smote(pop, nb, ["f0", "f1", "f2", "f3"], target=50).toPandas()
    assert syn.groupby("label").size().to_dict() == {"a": 30, "b": 40}
    pairs = {(r.qid, r.nid) for r in nb.toPandas().itertuples()}
    for r in syn.itertuples():
        v = np.asarray(r.features)
        ok = False
        for q, n in pairs:
            x, y = pts[q], pts[n]
            u = np.dot(v - x, y - x) / max(np.dot(y - x, y - x), 1e-300)
            if 0 <= u < 1 and np.allclose(x + u * (y - x), v, rtol=1e-9, atol=1e-12):
                ok = True
                break
        assert ok


def test_rebalance_gives_exact_class_sizes(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows, st = PP.split_rows(spark, tables)
    train = PP._with_array(rows.where(F.col("split") == "train"), st.features)
    out = PP.rebalance_rows(train, st.features, target=40).cache()
    sizes = S.group_counts(out, "label")
    assert set(sizes.values()) == {40}
    kept = out.where(~F.col("is_synthetic"))
    assert kept.join(train.select("flow_id"), "flow_id", "left_anti").count() == 0
    assert out.where("is_synthetic AND flow_id IS NOT NULL").count() == 0


def test_select_smallest_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(S, "BUCKET_TARGET", 9)
    df = spark.range(500).select(F.col("id"), (F.col("id") % 4).cast("string").alias("g"),
                                 ((F.col("id") * 7919) % 997 / 997.0).alias("u"))
    k_of = {"0": 0, "1": 17, "2": 125, "3": 60}
    out = S.select_smallest(df, "g", "u", ["id"], k_of).toPandas()
    assert len(out) == 500
    for g, part in out.groupby("g"):
        want = set(part.sort_values(["u", "id"])["id"].head(k_of[g]))
        assert set(part[part["selected"]]["id"]) == want


def test_the_smallest_are_marked_without_a_shuffle_of_the_rows(spark):
    df = spark.range(1000).select("id", (F.col("id") % 2).cast("string").alias("g"), (F.col("id") / 1000).alias("u"))
    out = S.select_smallest(df, "g", "u", ["id"], {"0": 10, "1": 500})
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    assert {r["id"] for r in out.where("selected").collect()} == {*range(0, 20, 2), *range(1, 1000, 2)}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from flowsentry.operators import cleaning as C
    tables = os.path.join(data_root, "odd")
    clean, st = load_clean(spark, tables)
    one, seven = clean.repartition(1), clean.repartition(7)
    flows = load_flows(spark, tables)
    m1 = C.exact_medians(C.nonfinite_to_null(flows.repartition(1)), st.features, max_inside=500)
    m7 = C.exact_medians(C.nonfinite_to_null(flows.repartition(7)), st.features, max_inside=500)
    assert m1 == m7
    a = S.stratified_split(one).select("flow_id", "occ", "split")
    b = S.stratified_split(seven).select("flow_id", "occ", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
