"""Evaluation jobs over the prediction log: labelled pairs, confusion matrices,
metrics, per-class reports, one-vs-rest indicators, ROC points and AUC.

A logged prediction is labelled when it replays a captured flow: its flow_id
joins flow_records, whose trimmed label is the truth.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ustrip
from ..operators import evaluation as E
from ..sources.tables import read_table
from .common import class_order, sql_strip

GROUP = "model_version"


def unique_log(spark: SparkSession, tables_dir: str, where=None, columns: list[str] | None = None) -> DataFrame:
    """The prediction log with each log_id once (repeats are identical copies).

    Copies are identical, so a row filter and a projection commute with the
    de-duplication; they are applied first, reach the Parquet scan and shrink
    the shuffle on log_id.
    """
    log = read_table(spark, tables_dir, "prediction_log")
    if where is not None:
        log = log.where(where)
    if columns is not None:
        log = log.select(*columns)
    return log.dropDuplicates(["log_id"])


def scored_pairs(spark: SparkSession, tables_dir: str, with_probabilities: bool = False) -> DataFrame:
    """(log_id, model_version, truth, prediction[, probabilities]) for replayed, labelled predictions."""
    cols = ["log_id", GROUP, "flow_id", "prediction"] + (["probabilities"] if with_probabilities else [])
    log = unique_log(spark, tables_dir, F.col("flow_id").isNotNull() & F.col("prediction").isNotNull(), cols)
    truth = (read_table(spark, tables_dir, "flow_records").select("flow_id", ustrip("label").alias("truth"))
             .dropDuplicates(["flow_id"]))
    return log.select(*cols).join(truth, "flow_id")


SQL_PAIRS = f"""pairs AS (
  SELECT p.log_id, p.model_version, p.prediction, p.probabilities, f.truth
  FROM (SELECT DISTINCT ON (log_id) * FROM prediction_log) p
  JOIN (SELECT DISTINCT ON (flow_id) flow_id, {sql_strip('label')} AS truth FROM flow_records) f USING (flow_id)
  WHERE p.flow_id IS NOT NULL AND p.prediction IS NOT NULL),
classes AS (SELECT DISTINCT model_version, truth AS c FROM pairs UNION SELECT DISTINCT model_version, prediction FROM pairs),
cells AS (
  SELECT a.model_version, a.c AS true_label, b.c AS predicted_label,
         (SELECT count(*) FROM pairs p WHERE p.model_version = a.model_version AND p.truth = a.c
            AND p.prediction = b.c)::BIGINT AS count
  FROM classes a JOIN classes b USING (model_version)),
stats AS (
  SELECT model_version, c, support, tp, predicted,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM (SELECT k.model_version, k.c,
          (SELECT count(*) FROM pairs p WHERE p.model_version = k.model_version AND p.truth = k.c)::DOUBLE AS support,
          (SELECT count(*) FROM pairs p WHERE p.model_version = k.model_version AND p.truth = k.c AND p.prediction = k.c)::DOUBLE AS tp,
          (SELECT count(*) FROM pairs p WHERE p.model_version = k.model_version AND p.prediction = k.c)::DOUBLE AS predicted
        FROM classes k)),
stats2 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM stats)"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense confusion counts per model version over the union of true and predicted classes."""
    return E.confusion_cells(scored_pairs(spark, tables_dir), GROUP, "truth", "prediction")


CONFUSION_MATRIX_SQL = f"WITH {SQL_PAIRS} SELECT model_version, true_label, predicted_label, count FROM cells"


def confusion_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion cells divided by their true-class row totals."""
    return E.normalize_rows(confusion_matrix(spark, tables_dir), GROUP)


CONFUSION_NORMALIZED_SQL = f"""WITH {SQL_PAIRS}
SELECT model_version, true_label, predicted_label,
  CASE WHEN sum(count) OVER (PARTITION BY model_version, true_label) = 0 THEN 0.0
       ELSE count / sum(count) OVER (PARTITION BY model_version, true_label) END::DOUBLE AS share
FROM cells"""


def _stats(spark, tables_dir):
    return E.per_class_stats(confusion_matrix(spark, tables_dir), GROUP)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and macro/weighted precision, recall and F1 per model version."""
    return E.summary_metrics(_stats(spark, tables_dir), GROUP)


CLASSIFICATION_METRICS_SQL = f"""WITH {SQL_PAIRS}
SELECT model_version, sum(support)::BIGINT AS rows, (sum(tp) / sum(support))::DOUBLE AS accuracy,
  avg(f1)::DOUBLE AS f1_macro, (sum(f1 * support) / sum(support))::DOUBLE AS f1_weighted,
  avg(precision)::DOUBLE AS precision_macro, avg(recall)::DOUBLE AS recall_macro
FROM stats2 GROUP BY model_version"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and weighted rows."""
    return E.report_rows(_stats(spark, tables_dir), GROUP)


CLASSIFICATION_REPORT_SQL = f"""WITH {SQL_PAIRS}
SELECT model_version, c AS row_name, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1,
       support::BIGINT AS support FROM stats2
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, (sum(tp) / sum(support))::DOUBLE, sum(support)::BIGINT
  FROM stats2 GROUP BY model_version
UNION ALL SELECT model_version, 'macro avg', avg(precision)::DOUBLE, avg(recall)::DOUBLE, avg(f1)::DOUBLE,
  sum(support)::BIGINT FROM stats2 GROUP BY model_version
UNION ALL SELECT model_version, 'weighted avg', (sum(precision * support) / sum(support))::DOUBLE,
  (sum(recall * support) / sum(support))::DOUBLE, (sum(f1 * support) / sum(support))::DOUBLE, sum(support)::BIGINT
  FROM stats2 GROUP BY model_version"""


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest indicator and score of every class for each labelled logged prediction."""
    pairs = scored_pairs(spark, tables_dir, with_probabilities=True).where(F.col("probabilities").isNotNull())
    return E.binarize(pairs, "log_id", GROUP, "truth", "probabilities", class_order(spark, tables_dir))


SQL_BIN = f"""{SQL_PAIRS},
names AS (SELECT class_name, (row_number() OVER (ORDER BY class_name COLLATE "binary") - 1)::INTEGER AS class_index
          FROM class_levels),
bin AS (
  SELECT p.log_id, n.class_index, p.model_version, n.class_name,
         CASE WHEN p.truth = n.class_name THEN 1 ELSE 0 END AS is_true,
         p.probabilities[n.class_index + 1] AS score
  FROM pairs p CROSS JOIN names n WHERE p.probabilities IS NOT NULL AND n.class_index < len(p.probabilities))"""

BINARIZE_LABELS_SQL = f"WITH {SQL_BIN} SELECT * FROM bin"


def _bin(spark, tables_dir):
    return binarize_labels(spark, tables_dir)


def roc_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest ROC points per class and model version."""
    return E.roc_points(_bin(spark, tables_dir), [GROUP, "class_index"])


ROC_CURVES_SQL = f"""WITH {SQL_BIN},
agg AS (SELECT model_version, class_index, score, sum(is_true) AS pos, sum(1 - is_true) AS neg
        FROM bin GROUP BY ALL),
st AS (SELECT *, sum(pos) OVER w AS tps, sum(neg) OVER w AS fps,
         sum(pos) OVER (PARTITION BY model_version, class_index) AS P,
         sum(neg) OVER (PARTITION BY model_version, class_index) AS N
       FROM agg WINDOW w AS (PARTITION BY model_version, class_index ORDER BY score DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
st2 AS (SELECT *, lag(tps) OVER o AS tp0, lead(tps) OVER o AS tp2, lag(fps) OVER o AS fp0, lead(fps) OVER o AS fp2
        FROM st WHERE P > 0 AND N > 0 WINDOW o AS (PARTITION BY model_version, class_index ORDER BY score DESC)),
kept AS (SELECT model_version, class_index, score AS threshold, fps / N AS fpr, tps / P AS tpr, 1 AS o FROM st2
         WHERE NOT (tp0 IS NOT NULL AND tp2 IS NOT NULL AND tp2 - 2 * tps + tp0 = 0 AND fp2 - 2 * fps + fp0 = 0)
         UNION ALL SELECT DISTINCT model_version, class_index, NULL, 0.0, 0.0, 0 FROM st2)
SELECT model_version, class_index,
  (row_number() OVER (PARTITION BY model_version, class_index ORDER BY o, threshold DESC) - 1)::INTEGER AS point,
  threshold::DOUBLE AS threshold, fpr::DOUBLE AS fpr, tpr::DOUBLE AS tpr FROM kept"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact one-vs-rest AUC per class and model version (null without both classes)."""
    return E.auc(_bin(spark, tables_dir), [GROUP, "class_index"])


ROC_AUC_SQL = f"""WITH {SQL_BIN},
pos AS (SELECT model_version, class_index, score FROM bin WHERE is_true = 1),
neg AS (SELECT model_version, class_index, score FROM bin WHERE is_true = 0),
keys AS (SELECT DISTINCT model_version, class_index FROM bin),
cnt AS (SELECT k.model_version, k.class_index,
   (SELECT count(*) FROM pos p WHERE p.model_version = k.model_version AND p.class_index = k.class_index) AS P,
   (SELECT count(*) FROM neg n WHERE n.model_version = k.model_version AND n.class_index = k.class_index) AS N
   FROM keys k),
u AS (SELECT p.model_version, p.class_index,
        sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u
      FROM pos p JOIN neg n USING (model_version, class_index) GROUP BY ALL)
SELECT cnt.model_version, cnt.class_index, P::BIGINT AS positives, N::BIGINT AS negatives,
  CASE WHEN P > 0 AND N > 0 THEN (u.u / (P * N))::DOUBLE END AS auc
FROM cnt LEFT JOIN u USING (model_version, class_index)"""


def ab_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a challenger is really better than the champion on the labelled flows that both judged."""
    log = unique_log(spark, tables_dir, F.col("flow_id").isNotNull() & F.col("prediction").isNotNull(),
                     ["log_id", "flow_id", "role", GROUP, "prediction"])
    truth = (read_table(spark, tables_dir, "flow_records").select("flow_id", ustrip("label").alias("truth"))
             .dropDuplicates(["flow_id"]))
    return E.compare_versions(log.join(truth, "flow_id"))


AB_EVALUATION_SQL = f"""WITH judged AS (
  SELECT p.flow_id, p.role, p.model_version, p.prediction = f.truth AS good
  FROM (SELECT DISTINCT ON (log_id) * FROM prediction_log) p
  JOIN (SELECT DISTINCT ON (flow_id) flow_id, {sql_strip('label')} AS truth FROM flow_records) f USING (flow_id)
  WHERE p.prediction IS NOT NULL),
counts AS (
  SELECT a.model_version AS champion_version, b.model_version AS challenger_version, count(*)::BIGINT AS pairs,
    avg(a.good::INT) AS champion_accuracy, avg(b.good::INT) AS challenger_accuracy,
    count(*) FILTER (WHERE a.good AND NOT b.good)::BIGINT AS champion_only,
    count(*) FILTER (WHERE b.good AND NOT a.good)::BIGINT AS challenger_only
  FROM judged a JOIN judged b ON a.flow_id = b.flow_id AND a.role = 'champion' AND b.role = 'challenger' GROUP BY ALL),
tested AS (
  SELECT *, CASE WHEN champion_only + challenger_only = 0 THEN 0.0::DOUBLE
    ELSE (champion_only - challenger_only)::DOUBLE ** 2 / (champion_only + challenger_only) END AS statistic FROM counts)
SELECT *, CASE WHEN statistic < 3.841459 THEN 'neither' WHEN champion_only > challenger_only THEN 'champion' ELSE 'challenger' END AS better
FROM tested"""
