"""Random forest: trained with MLlib, converted to the shared node table.

MLlib grows the trees (bootstrap, Gini, sqrt(features) candidates per split)
on the executors. The fitted model's node data (children, thresholds, class
counts) is read from its saved form and becomes an ``Ensemble`` whose leaf value
is the class distribution of the leaf, so scoring and TreeSHAP use one format.
"""
from __future__ import annotations

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import delete_path, work_path
from .boosting import balanced_sample
from .ensemble import Ensemble, Tree


def fit_forest(train: DataFrame, n_classes: int, num_trees: int = 100, max_depth: int = 20,
               min_instances_per_node: int = 2, seed: int = 42, max_bins: int = 256,
               rows_per_class: int | None = 2_000) -> Ensemble:
    """Fit on at most ``rows_per_class`` (features array<double>, label_id int) rows of each class (None: all).

    MLlib has no minimum node size for splitting; ``min_instances_per_node=2``
    (each child keeps at least 2 rows, so a node needs at least 4) is the
    nearest setting to "split only nodes of at least 5 rows".
    """
    spark = train.sparkSession
    # MLlib reads its input many times; the written sample also cuts lineage.
    data = balanced_sample(train, rows_per_class, seed).checkpoint()
    data = data.select(array_to_vector("features").alias("fv"), F.col("label_id").cast("double").alias("y"))
    rf = RandomForestClassifier(featuresCol="fv", labelCol="y", numTrees=num_trees, maxDepth=max_depth,
                                minInstancesPerNode=min_instances_per_node, featureSubsetStrategy="sqrt",
                                impurity="gini", seed=seed, maxBins=max_bins, maxMemoryInMB=1024,
                                cacheNodeIds=True, subsamplingRate=1.0, bootstrap=True)
    model = rf.fit(data)
    n_feat = model.numFeatures
    folder = work_path(spark, "forest-export", unique=True)
    model.write().overwrite().save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select(
        "treeID", "nodeData.id", "nodeData.impurityStats", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("featureIndex"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr")).toPandas()
    delete_path(spark, folder)
    ens = Ensemble("forest", n_classes, n_feat,
                   params={"num_trees": num_trees, "max_depth": max_depth,
                           "min_instances_per_node": min_instances_per_node, "seed": seed, "max_bins": max_bins})
    for tid, g in nodes.groupby("treeID", sort=True):
        g = g.sort_values("id")
        ids = g["id"].to_numpy()
        pos = {int(i): k for k, i in enumerate(ids)}
        k = len(ids)
        feat = np.full(k, -1, dtype=np.int64)
        thr = np.zeros(k)
        left = np.full(k, -1, dtype=np.int64)
        right = np.full(k, -1, dtype=np.int64)
        cover = np.zeros(k)
        val = np.zeros((k, n_classes))
        for r in g.itertuples(index=False):
            i = pos[int(r.id)]
            stats = np.zeros(n_classes)
            s = np.asarray(r.impurityStats, dtype=np.float64)
            stats[:len(s)] = s[:n_classes]
            cover[i] = stats.sum()
            if int(r.leftChild) >= 0:
                feat[i] = int(r.featureIndex)
                thr[i] = float(r.thr[0])
                left[i] = pos[int(r.leftChild)]
                right[i] = pos[int(r.rightChild)]
            else:
                val[i] = stats / stats.sum() if stats.sum() > 0 else stats
        ens.trees.append(Tree(-1, feat, thr, left, right, cover, val / 1.0))
    return ens
