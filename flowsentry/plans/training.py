"""Training, evaluation and scoring jobs built on the prepared splits.

Fitted models are saved as bundles under the shared folder, keyed by a
fingerprint of the input table and the parameters, and reloaded by later jobs
(the model registry of this library). ``compare_models`` fits the three
families on one split, scores one holdout and keeps the best by macro F1.
"""
from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.boosting import DEPTHWISE, LEAFWISE, BoostParams, fit_boosted
from ..models.bundle import ModelBundle, load_bundle, save_bundle, saved_bundle, score
from ..models.forest import fit_forest
from ..operators import evaluation as E
from ..operators.registry import FAMILY_ORDER
from ..session import new_version, path_exists, read_text, work_path, write_text
from .preparation import (TARGET, feature_state, label_table, prepared_dir, read_prepared_dir,
                          tables_fingerprint)


#: Rows of each class that models are fitted on by default.
ROWS_PER_CLASS = 2_000


def family_params(family: str) -> dict:
    if family == "random_forest":
        return {"num_trees": 100, "max_depth": 20, "min_instances_per_node": 2, "seed": 42}
    if family == "boosted_depthwise":
        return {"rounds": 100, "max_depth": 6, "learning_rate": 0.1, **DEPTHWISE}
    if family == "boosted_leafwise":
        return {"rounds": 100, "max_depth": 6, "learning_rate": 0.1, **LEAFWISE}
    raise ValueError(f"unknown family {family}")


def models_root(spark: SparkSession, tables_dir: str) -> str:
    return work_path(spark, "models", tables_fingerprint(spark, tables_dir, TARGET))


def fit_family(spark: SparkSession, folder: str, family: str, rows_per_class: int | None = ROWS_PER_CLASS) -> ModelBundle:
    """Fit one family on the prepared training side of ``folder``: on a balanced sample, or on all of it with None."""
    train = read_prepared_dir(spark, folder, "train").select("features", "label_id")
    classes = label_table(spark, folder)
    params = {**family_params(family), "rows_per_class": rows_per_class}
    if family == "random_forest":
        ens = fit_forest(train, len(classes), **params)
    else:
        ens = fit_boosted(train, len(classes), BoostParams(**params))
    st = feature_state(spark, folder).collect()
    return ModelBundle(family, ens, [r["feature"] for r in st], [r["median"] for r in st],
                       [r["mean"] for r in st], [r["scale"] for r in st], classes)


def trained(spark: SparkSession, tables_dir: str, family: str, refit: bool = False,
            rows_per_class: int | None = ROWS_PER_CLASS) -> tuple[ModelBundle, str]:
    """The saved bundle of ``family`` for these tables, fitted and saved when absent or with ``refit``."""
    folder = prepared_dir(spark, tables_dir)
    target = f"{models_root(spark, tables_dir)}/{family}" + ("" if rows_per_class == ROWS_PER_CLASS else f"-of-{rows_per_class or 'all'}-rows")
    if refit or saved_bundle(spark, target) is None:
        bundle = fit_family(spark, folder, family, rows_per_class)
        save_bundle(spark, bundle, target)
    return load_bundle(spark, target), target


def holdout_predictions(spark: SparkSession, tables_dir: str, bundle: ModelBundle) -> DataFrame:
    """Scores of the (scaled) test side: flow_id, label, prediction, probabilities."""
    test = read_prepared_dir(spark, prepared_dir(spark, tables_dir), "test")
    scored = score(bundle, test, ["flow_id", "label", "label_id"], raw=False)
    return scored.select("flow_id", "label", "prediction", "probabilities")


def _train_job(family: str):
    def job(spark: SparkSession, tables_dir: str, rows_per_class: int | None = ROWS_PER_CLASS) -> DataFrame:
        bundle, _ = trained(spark, tables_dir, family, rows_per_class=rows_per_class)
        return holdout_predictions(spark, tables_dir, bundle)
    job.__name__ = f"train_{family}"
    job.__doc__ = f"Fit (or reload) the {family.replace('_', ' ')} model and score the holdout. It is fitted on at most ``rows_per_class`` rows of each class; None takes all rows."
    return job


train_random_forest = _train_job("random_forest")
train_boosted_depthwise = _train_job("boosted_depthwise")
train_boosted_leafwise = _train_job("boosted_leafwise")


def _metrics(pred: DataFrame) -> dict:
    pairs = pred.select(F.lit("m").alias("g"), F.col("label").alias("truth"), "prediction")
    stats = E.per_class_stats(E.confusion_cells(pairs, "g", "truth", "prediction"), "g")
    row = E.summary_metrics(stats, "g").first()
    return {k: float(row[k]) for k in ("accuracy", "f1_macro", "f1_weighted", "precision_macro", "recall_macro")}


def compare(spark: SparkSession, tables_dir: str, refit: bool = False) -> list[dict]:
    """Fit the families that are missing, or all with ``refit``; score one holdout; mark the best by macro F1."""
    root = models_root(spark, tables_dir)
    record = f"{root}/comparison.json"
    if path_exists(spark, record) and not refit:
        return json.loads(read_text(spark, record))
    prepared_dir(spark, tables_dir)
    with ThreadPoolExecutor(max_workers=len(FAMILY_ORDER)) as pool:
        list(pool.map(lambda fam: trained(spark, tables_dir, fam, refit), FAMILY_ORDER))
    rows = []
    for fam in FAMILY_ORDER:
        bundle, _ = trained(spark, tables_dir, fam)
        m = _metrics(holdout_predictions(spark, tables_dir, bundle))
        rows.append({"family": fam, **m, "params": family_params(fam)})
    best = max(range(len(rows)), key=lambda i: (rows[i]["f1_macro"], -i))
    for i, r in enumerate(rows):
        r["best"] = i == best
    write_text(spark, record, json.dumps(rows))
    write_text(spark, f"{root}/metrics.json", json.dumps({"best_model": rows[best]["family"],
                                                          **{k: rows[best][k] for k in _METRIC_KEYS}}))
    return rows


_METRIC_KEYS = ("accuracy", "f1_macro", "f1_weighted", "precision_macro", "recall_macro")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per family with the five holdout metrics and the best flag."""
    rows = compare(spark, tables_dir)
    return spark.createDataFrame([(r["family"], *[r[k] for k in _METRIC_KEYS], r["best"]) for r in rows],
                                 "family string, accuracy double, f1_macro double, f1_weighted double, "
                                 "precision_macro double, recall_macro double, best boolean")


# Scores when no comparison has been made yet: the champion and its challenger.
DEFAULT_FAMILIES = ("boosted_depthwise", "random_forest")


def ranked_families(spark: SparkSession, tables_dir: str) -> list[str]:
    """Families by macro F1 of the saved comparison; the default pair without one."""
    record = f"{models_root(spark, tables_dir)}/comparison.json"
    if not path_exists(spark, record):
        return list(DEFAULT_FAMILIES)
    rows = json.loads(read_text(spark, record))
    order = sorted(range(len(rows)), key=lambda i: (-rows[i]["f1_macro"], i))
    return [rows[i]["family"] for i in order]


def best_bundle(spark: SparkSession, tables_dir: str) -> tuple[ModelBundle, str]:
    """The champion for scoring; fitted on first use, alone."""
    return trained(spark, tables_dir, ranked_families(spark, tables_dir)[0])


def challenger_bundle(spark: SparkSession, tables_dir: str) -> tuple[ModelBundle, str]:
    """The runner-up family, used as the challenger."""
    return trained(spark, tables_dir, ranked_families(spark, tables_dir)[1])


def predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities, first-argmax index and class name of the best model on the holdout."""
    bundle, _ = best_bundle(spark, tables_dir)
    test = read_prepared_dir(spark, prepared_dir(spark, tables_dir), "test")
    return score(bundle, test, ["flow_id"], raw=False).select("flow_id", "probabilities",
                                                              F.col("prediction_id"), "prediction")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved best model from its folder only and score the holdout in raw units."""
    _, folder = best_bundle(spark, tables_dir)
    reloaded = load_bundle(spark, folder)
    test = read_prepared_dir(spark, prepared_dir(spark, tables_dir), "test")
    means = F.array(*[F.lit(m) for m in reloaded.means])
    scales = F.array(*[F.lit(s) for s in reloaded.scales])
    raw = test.withColumn("features", F.zip_with(F.zip_with("features", scales, lambda x, s: x * s), means,
                                                 lambda x, m: x + m))
    return score(reloaded, raw, ["flow_id"], raw=True).select("flow_id", "prediction", "probabilities")


def evaluate_candidate(spark: SparkSession, tables_dir: str, family: str | None = None) -> DataFrame:
    """Accuracy and macro F1 of a candidate (default: the best family) on the holdout."""
    bundle, _ = trained(spark, tables_dir, family) if family else best_bundle(spark, tables_dir)
    pred = holdout_predictions(spark, tables_dir, bundle)
    pairs = pred.select(F.lit(bundle.family).alias("model"), F.col("label").alias("truth"), "prediction")
    stats = E.per_class_stats(E.confusion_cells(pairs, "model", "truth", "prediction"), "model")
    return E.summary_metrics(stats, "model").select("model", "rows", "accuracy", "f1_macro")


def tree_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact path-dependent SHAP values of the best model for each holdout row's predicted class."""
    bundle, _ = best_bundle(spark, tables_dir)
    test = read_prepared_dir(spark, prepared_dir(spark, tables_dir), "test")
    return score(bundle, test, ["flow_id"], raw=False, explain=True) \
        .select("flow_id", "prediction", "base_value", "shap")


def shap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute SHAP value per predicted class and feature over the holdout, ranked per class.

    The global view behind the per-flow top features: which features move the
    champion's decision for each class, and by how much on average.
    """
    bundle, _ = best_bundle(spark, tables_dir)
    return E.summarize_attributions(tree_shap(spark, tables_dir), bundle.features)


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the holdout once with the saved best model; write confusion, ROC and report tables.

    They go to ``out_dir``, which must not hold reports yet, or to a new version beside the model.
    """
    bundle, folder = best_bundle(spark, tables_dir)
    out = out_dir or new_version(f"{folder}-reports")
    scored_path = f"{out}/scored_holdout"
    holdout_predictions(spark, tables_dir, bundle).write.parquet(scored_path)
    scored = spark.read.parquet(scored_path).withColumn("g", F.lit(bundle.family))
    pairs = scored.select("g", F.col("label").alias("truth"), "prediction")
    cells = E.confusion_cells(pairs, "g", "truth", "prediction")
    cells.write.parquet(f"{out}/confusion_matrix")
    E.normalize_rows(cells, "g").write.parquet(f"{out}/confusion_normalized")
    bins = E.binarize(scored.withColumn("row", F.monotonically_increasing_id()), "row", "g", "label",
                      "probabilities", bundle.classes)
    E.roc_points(bins, ["g", "class_index"]).write.parquet(f"{out}/roc_curves")
    E.auc(bins, ["g", "class_index"]).write.parquet(f"{out}/roc_auc")
    report = E.report_rows(E.per_class_stats(cells, "g"), "g")
    report.write.parquet(f"{out}/classification_report")
    return spark.read.parquet(f"{out}/classification_report").select("row_name", "precision", "recall", "f1",
                                                                        "support")
