"""Sampling and class balancing: exact stratified split, capped undersampling,
exact same-class nearest neighbours and SMOTE oversampling.

Randomness is a seeded hash of the row key, so a retried task or a different
partitioning draws the same rows. Ranking rows inside a class never puts a
whole class in one task: rows are bucketed by their draw, bucket sizes give
offsets, and only rows inside a bucket are sorted (``rank_in_group``).
"""
from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import bounded_broadcast, seeded_uniform
from ..session import ensure_checkpoint_dir, ship_package

BUCKET_TARGET = 200_000
MAX_GROUPS = 10_000


def with_occurrence(df: DataFrame, key: str = "flow_id") -> DataFrame:
    """Number identical repeats of a key 0, 1, ... so every row has a unique (key, occ)."""
    w = Window.partitionBy(key).orderBy(F.lit(1))
    return df.withColumn("occ", (F.row_number().over(w) - 1).cast("int"))


def group_counts(df: DataFrame, group: str, max_groups: int = MAX_GROUPS) -> dict:
    rows = df.groupBy(group).count().limit(max_groups + 1).collect()
    if len(rows) > max_groups:
        raise ValueError(f"more than {max_groups} groups in {group}")
    return {r[0]: int(r[1]) for r in rows}


def rank_in_group(df: DataFrame, group: str, u: str, tiebreak: list[str], counts: dict | None = None) -> DataFrame:
    """0-based rank of each row inside its group, ordered by (u, *tiebreak).

    u is uniform in [0, 1). Rows are split into buckets floor(u·B) sized for about
    BUCKET_TARGET rows; per-(group, bucket) counts give each bucket's offset and
    a window sorts only within one (group, bucket). Adds column ``idx``.
    """
    counts = counts if counts is not None else group_counts(df, group)
    biggest = max(counts.values()) if counts else 1
    buckets = max(1, math.ceil(biggest / BUCKET_TARGET))
    b = df.withColumn("__bucket", F.least(F.floor(F.col(u) * buckets), F.lit(buckets - 1)).cast("int"))
    sizes = b.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offs = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offs = bounded_broadcast(offs.select(group, "__bucket", "__off"), 1_000_000)
    w = Window.partitionBy(group, "__bucket").orderBy(u, *tiebreak)
    return (b.join(offs, [group, "__bucket"])
            .withColumn("idx", (F.col("__off") + F.row_number().over(w) - 1).cast("long"))
            .drop("__bucket", "__off"))


def select_smallest(df: DataFrame, group: str, u: str, tiebreak: list[str], k_of: dict,
                    counts: dict | None = None) -> DataFrame:
    """Adds boolean ``selected``: the k_of[group] rows of each group with the smallest (u, *tiebreak), which no two share.

    The last selected row of each group is found first. Only the draws of one boundary
    bucket per group are ranked for it; then every row is compared with the last one of
    its group, a literal, so that the table itself is read once and never shuffled.
    """
    counts = counts if counts is not None else group_counts(df, group)
    biggest = max(counts.values()) if counts else 1
    buckets = max(1, math.ceil(biggest / BUCKET_TARGET))
    b = df.withColumn("__bucket", F.least(F.floor(F.col(u) * buckets), F.lit(buckets - 1)).cast("int"))
    sizes = b.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    k_df = df.sparkSession.createDataFrame([(g, int(k)) for g, k in k_of.items()], f"{group} string, __k long")
    cum = sizes.join(F.broadcast(k_df), group).withColumn("__cum", F.sum("__n").over(
        Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)))
    edge = (cum.where((F.col("__cum") >= F.col("__k")) & (F.col("__k") > 0))
            .groupBy(group).agg(F.min_by(F.struct("__bucket", (F.col("__k") - F.col("__cum") + F.col("__n"))
                                                  .alias("need")), "__bucket").alias("e"))
            .select(group, "e.__bucket", "e.need").collect())
    bound = {r[group]: (int(r["__bucket"]), int(r["need"])) for r in edge}
    everything = [g for g, k in k_of.items() if k >= counts.get(g, 0)]

    def lit_map(values: dict):
        return F.create_map(*[x for g, v in values.items() for x in (F.lit(g), F.lit(v))])

    everything = F.col(group).isin(everything) if everything else F.lit(False)
    if not bound:
        return df.withColumn("selected", F.coalesce(everything, F.lit(False)))
    order = [u, *tiebreak]
    ranked = (b.where(F.col("__bucket") == F.try_element_at(lit_map({g: v[0] for g, v in bound.items()}), F.col(group)))
              .select(group, *order, F.row_number().over(Window.partitionBy(group).orderBy(*order)).alias("__n")))
    last = ranked.where(F.col("__n") == F.try_element_at(lit_map({g: v[1] for g, v in bound.items()}), F.col(group))).collect()
    kinds = {c: b.schema[c].dataType for c in order}
    ends = F.create_map(*[x for r in last for x in (F.lit(r[group]), F.struct(*[F.lit(r[c]).cast(kinds[c]).alias(c) for c in order]))])
    return df.withColumn("selected", F.coalesce(everything | (F.struct(*order) <= F.try_element_at(ends, F.col(group))), F.lit(False)))


def split_quotas(counts: dict, test_size: float = 0.2) -> dict:
    """Training quota per class: floor shares of n_train plus largest remainders."""
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    k = len(counts)
    for label, c in counts.items():
        if c < 2:
            raise ValueError(f"class {label!r} has a single row; it cannot be split")
    if n_test < k or n_train < k:
        raise ValueError("test or training side would be smaller than the number of classes")
    exact = {c: counts[c] * n_train / n for c in counts}
    quota = {c: math.floor(exact[c]) for c in counts}
    left = n_train - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c.encode("utf-32-be")))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, label: str = "label", test_size: float = 0.2, seed: int = 42,
                     key: str = "flow_id") -> DataFrame:
    """Adds ``split`` ('train'/'test') with exact per-class test counts n_c - q_c.

    Each row is a unit (repeats may fall on different sides). The test rows of a
    class are those with the smallest seeded draw.
    """
    rows = with_occurrence(df, key).withColumn("__u", seeded_uniform(seed, "split", key, "occ"))
    counts = group_counts(df, label)  # numbering the repeats would shuffle the rows
    quota = split_quotas(counts, test_size)
    tests = {c: counts[c] - quota[c] for c in counts}
    chosen = select_smallest(rows, label, "__u", [key, "occ"], tests, counts)
    return (chosen.withColumn("split", F.when(F.col("selected"), "test").otherwise("train"))
            .drop("__u", "selected"))


def undersample(df: DataFrame, cap: int = 100_000, label: str = "label", seed: int = 42,
                key: str = "flow_id") -> DataFrame:
    """Keep at most ``cap`` rows per class, drawn without replacement by seeded hash."""
    rows = df if "occ" in df.columns else with_occurrence(df, key)
    rows = rows.withColumn("__u", seeded_uniform(seed, "undersample", key, "occ"))
    counts = group_counts(rows, label)
    big = [c for c, n in counts.items() if n > cap]
    if not big:
        return rows.drop("__u")
    chosen = select_smallest(rows, label, "__u", [key, "occ"], {c: cap for c in counts}, counts)
    return chosen.where(F.col("selected")).drop("__u", "selected")


# --------------------------------------------------------------------------- nearest neighbours

QUERY_BLOCK = 8192


def _knn_block(k_of: dict, n_feat: int):
    def run(key, queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"qid": pd.Series(dtype="int64"), "qocc": pd.Series(dtype="int32"),
                              "rank": pd.Series(dtype="int32"), "label": pd.Series(dtype="object"),
                              "nid": pd.Series(dtype="int64"), "nocc": pd.Series(dtype="int32"),
                              "distance": pd.Series(dtype="float64")})
        if len(queries) == 0 or len(cands) == 0:
            return empty
        label = key[0]
        k = int(k_of[label])
        Q = np.stack(queries["features"].to_numpy()).astype(np.float64)
        C = np.stack(cands["features"].to_numpy()).astype(np.float64)
        qid = queries["cid"].to_numpy(np.int64)
        qocc = queries["cocc"].to_numpy(np.int64)
        cid = cands["cid"].to_numpy(np.int64)
        cocc = cands["cocc"].to_numpy(np.int64)
        cn = (C * C).sum(1)
        kk = min(k, C.shape[0])
        pos = {(a, b): j for j, (a, b) in enumerate(zip(cid.tolist(), cocc.tolist()))}
        parts = []
        margin = min(kk + 8, C.shape[0])
        for s0 in range(0, Q.shape[0], 256):
            Qs = Q[s0:s0 + 256]
            rows_here = np.arange(s0, s0 + Qs.shape[0])
            qn = (Qs * Qs).sum(1)
            approx = Qs @ C.T
            approx *= -2.0
            approx += cn[None, :]
            approx += qn[:, None]
            own = np.array([pos.get((int(qid[i]), int(qocc[i])), -1) for i in rows_here])
            has = own >= 0
            approx[np.nonzero(has)[0], own[has]] = np.inf
            # The expanded form errs by at most about (2d + 4)·eps·(|q|² + |c|²). A true
            # neighbour can look worse than the k-th value by its own error plus the k-th
            # value's error; the slack covers both (cn.max() bounds every candidate's norm).
            slack = 2e-13 * (2.0 * qn + 2.0 * cn.max())
            near = np.argpartition(approx, margin - 1, axis=1)[:, :margin]
            near_vals = np.take_along_axis(approx, near, axis=1)
            kth = np.partition(near_vals, kk - 1, axis=1)[:, kk - 1]
            edge = near_vals.max(1)
            wide = np.nonzero(edge <= kth + slack)[0]          # rows where ties may reach past the margin
            r_idx = np.repeat(np.arange(Qs.shape[0]), margin)
            c_idx = near.ravel()
            ok = np.isfinite(approx[r_idx, c_idx])
            r_idx, c_idx = r_idx[ok], c_idx[ok]
            if len(wide):
                r_idx = r_idx[~np.isin(r_idx, wide)]
                c_idx = near.ravel()[ok][~np.isin(np.repeat(np.arange(Qs.shape[0]), margin)[ok], wide)]
                wr, wc = np.nonzero((approx[wide] <= (kth[wide] + slack[wide])[:, None]) & np.isfinite(approx[wide]))
                r_idx = np.concatenate([r_idx, wide[wr]])
                c_idx = np.concatenate([c_idx, wc])
            d = np.sqrt(((C[c_idx] - Qs[r_idx]) ** 2).sum(1))
            order = np.lexsort((cocc[c_idx], cid[c_idx], d, r_idx))
            r_sorted = r_idx[order]
            first = np.searchsorted(r_sorted, np.arange(Qs.shape[0]), side="left")
            rank = np.arange(len(order)) - first[r_sorted]
            take = rank < kk
            sel = order[take]
            parts.append(pd.DataFrame({
                "qid": qid[rows_here[r_idx[sel]]], "qocc": qocc[rows_here[r_idx[sel]]].astype("int32"),
                "rank": (rank[take] + 1).astype("int32"), "label": label,
                "nid": cid[c_idx[sel]], "nocc": cocc[c_idx[sel]].astype("int32"), "distance": d[sel]}))
        res = pd.concat(parts, ignore_index=True) if parts else empty
        return res.astype({"qid": "int64", "qocc": "int32", "rank": "int32", "nid": "int64", "nocc": "int32"})
    return run


#: Rows of a class around one pivot, on average, and the most pivots of a class.
CELL_ROWS, MAX_PIVOTS = 2048, 1024


def _to_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each row to each pivot, from plain differences, which keep small distances between large values."""
    return np.stack([np.sqrt(((x - p) ** 2).sum(1)) for p in pivots], 1)


def _into_cells(pivots: dict[str, np.ndarray]):
    """Put each row into the cell of its nearest pivot."""
    def run(batches):
        for rows in batches:
            for label, part in rows.groupby("label"):
                far = _to_pivots(np.stack(part["features"]), pivots[label])
                yield part.assign(cell=far.argmin(1).astype("int32"), away=far.min(1))
    return run


def _cells_in_reach(pivots: dict[str, np.ndarray], radius: dict[str, np.ndarray]):
    """Send each row to the other cells that may hold a row as near as ``reach``, its k-th neighbour so far.

    A cell is out of reach if its whole ball is, or the plane midway between its pivot and the row's own.
    """
    def run(batches):
        for rows in batches:
            for label, part in rows.groupby("label"):
                p, home = pivots[label], part["cell"].to_numpy()
                far, between = _to_pivots(np.stack(part["features"]), p), _to_pivots(p, p)[home]
                own = far[np.arange(len(home)), home][:, None]
                with np.errstate(divide="ignore", invalid="ignore"):
                    # Less what rounding may add.
                    plane = np.where(between > 0, ((far - own) * (far + own) - 1e-14 * far ** 2) / (2 * between), 0.0)
                nearest = np.maximum(plane, far * (1 - 1e-12) - radius[label])
                near = (nearest <= part["reach"].to_numpy()[:, None]) & (radius[label] >= 0)
                near[np.arange(len(home)), home] = False
                row, cell = np.nonzero(near)
                yield part.iloc[row].assign(cell=cell.astype("int32"))[["label", "cid", "cocc", "features", "cell"]]
    return run


def _search_cells(queries: DataFrame, homes: DataFrame, k_of: dict[str, int]) -> DataFrame:
    """The k nearest rows of its cell for each query, in blocks of about QUERY_BLOCK queries."""
    blocks = queries.groupBy("label", "cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("cid", "cocc"), "blocks").alias("block")
    key, values = ["label", "cell", "block"], ["cid", "cocc", "features"]
    asked = queries.join(blocks, ["label", "cell"]).select("label", "cell", block, *values)
    held = homes.join(blocks, ["label", "cell"]).select("label", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), *values)
    held = held.toDF(*held.columns)  # columns of its own, as both sides may be the same table
    schema = "qid long, qocc int, rank int, label string, nid long, nocc int, distance double"
    return asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(_knn_block(k_of, 0), schema)


def _cells(base: DataFrame, counts: dict[str, int], seed: int) -> tuple[DataFrame, dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Rows with their cell, and the pivots and radius of each class's cells (-1: empty)."""
    wanted = {c: min(MAX_PIVOTS, -(-n // CELL_ROWS)) for c, n in counts.items()}
    draw = Window.partitionBy("label").orderBy(seeded_uniform(seed, "pivot", "cid", "cocc"), "cid", "cocc")
    most = max(wanted.values(), default=0)
    drawn = base.select("label", "features", F.row_number().over(draw).alias("n")).where(F.col("n") <= most).collect()
    pivots = {c: np.array([r["features"] for r in drawn if r["label"] == c and r["n"] <= n]) for c, n in wanted.items()}
    kind = "label string, cid long, cocc int, features array<double>, cell int, away double"
    homes = base.mapInPandas(_into_cells(pivots), kind).checkpoint()
    radius = {c: np.full(len(p), -1.0) for c, p in pivots.items()}
    for r in homes.groupBy("label", "cell").agg(F.max("away").alias("away")).collect():
        radius[r["label"]][r["cell"]] = r["away"]
    return homes, pivots, radius


def class_neighbors(pop: DataFrame, label: str = "label", key: str = "flow_id", occ: str | None = None,
                    k: int = 5, seed: int = 42) -> DataFrame:
    """Exact k = min(k, n_c - 1) nearest same-class rows by Euclidean distance.

    ``pop`` has ``label``, a key, an optional occurrence column and ``features``
    (array<double>). Each class is parted into cells around pivots. A row first searches
    its own cell; the k-th distance found there rules out most other cells, and it only visits
    the rest. Equal distances go to the smaller key. Output: qid, qocc, rank, label, nid,
    nocc, distance.
    """
    ship_package(pop.sparkSession)
    ensure_checkpoint_dir(pop.sparkSession)
    base = pop.select(F.col(label).alias("label"), F.col(key).alias("cid"),
                      (F.col(occ) if occ else F.lit(0)).cast("int").alias("cocc"), F.col("features").cast("array<double>").alias("features"))
    counts = group_counts(base, "label")
    k_of = {c: min(k, n - 1) for c, n in counts.items()}
    homes, pivots, radius = _cells(base, counts, seed)
    found = _search_cells(homes, homes, k_of)
    if max(map(len, pivots.values()), default=0) > 1:
        found = found.checkpoint()
        elsewhere = _search_cells(visits(homes, found, pivots, radius, k), homes, k_of)
        best = Window.partitionBy("label", "qid", "qocc").orderBy("distance", "nid", "nocc")
        found = found.union(elsewhere).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found


def visits(homes: DataFrame, found: DataFrame, pivots: dict[str, np.ndarray], radius: dict[str, np.ndarray], k: int) -> DataFrame:
    """Each row once for every other cell that may hold one of its k nearest."""
    reach = found.where(F.col("rank") == k).select("label", F.col("qid").alias("cid"), F.col("qocc").alias("cocc"), F.col("distance").alias("reach"))
    rows = homes.join(reach, ["label", "cid", "cocc"], "left").na.fill(float("inf"), ["reach"])
    return rows.mapInPandas(_cells_in_reach(pivots, radius), "label string, cid long, cocc int, features array<double>, cell int")


# --------------------------------------------------------------------------- SMOTE

#: Synthetic rows that a task draws.
IDS = 50_000


def smote(pop: DataFrame, neighbors: DataFrame, features: list[str], target: int = 100_000, label: str = "label",
          key: str = "flow_id", occ: str | None = None, seed: int = 42) -> DataFrame:
    """T - n_c synthetic rows per class below ``target``: x + u·(y - x) on a listed neighbour pair.

    Synthetic ids come from ``spark.range``; x is the row of rank floor(u1·n_c)
    in the class, y its neighbour of rank 1 + floor(u2·k_c), and one u3 is shared
    by all features of the row. All three draws hash the synthetic id.
    """
    spark = pop.sparkSession
    base = pop.select(F.col(label).alias("label"), F.col(key).alias("cid"),
                      (F.col(occ) if occ else F.lit(0)).cast("int").alias("cocc"), "features")
    counts = group_counts(base, "label")
    for c, n in counts.items():
        if n < 2 and n < target:
            raise ValueError(f"class {c!r} has a single row; it cannot be oversampled")
    deficits = sorted(((c, target - n, n, min(5, n - 1)) for c, n in counts.items() if n < target),
                      key=lambda t: t[0].encode("utf-32-be"))
    if not deficits:
        return spark.createDataFrame([], f"label string, features array<double>")
    offs, start = [], 0
    for c, d, n, k in deficits:
        offs.append((c, start, start + d, n, k))
        start += d
    # A range for each class: a join of the ids with the classes would draw for every pair of them.
    ids = [spark.range(lo, hi, 1, -(-(hi - lo) // IDS)).select(F.lit(c).alias("label"), "id", F.lit(n).cast("long").alias("n"), F.lit(k).alias("k"))
           for c, lo, hi, n, k in offs]
    syn = reduce(DataFrame.union, ids).select("label", "id", "n", "k",
                     F.floor(seeded_uniform(seed, "smote-x", "id") * F.col("n")).cast("long").alias("xi"),
                     (1 + F.floor(seeded_uniform(seed, "smote-y", "id") * F.col("k"))).cast("int").alias("rank"),
                     seeded_uniform(seed, "smote-gap", "id").alias("gap"))
    small = base.where(F.col("label").isin([c for c, *_ in offs])) \
        .withColumn("__u", seeded_uniform(seed, "smote-order", "cid", "cocc"))
    indexed = rank_in_group(small, "label", "__u", ["cid", "cocc"]).drop("__u")
    x = indexed.select("label", F.col("idx").alias("xi"), F.col("cid").alias("qid"),
                       F.col("cocc").alias("qocc"), F.col("features").alias("xf"))
    nb = neighbors.select("qid", "qocc", "rank", "nid", "nocc")
    y = base.select(F.col("cid").alias("nid"), F.col("cocc").alias("nocc"), F.col("features").alias("yf"))
    joined = (syn.join(x, ["label", "xi"]).join(nb, ["qid", "qocc", "rank"]).join(y, ["nid", "nocc"]))
    gen = F.zip_with(F.col("xf"), F.col("yf"), lambda a, b: a + F.col("gap") * (b - a))
    return joined.select("label", gen.alias("features"))
