"""Jobs over the model registry: best model per round, quality gate, promotion."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import registry as R
from ..session import current_version, new_version, work_path
from ..sources.tables import read_table


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning version of each training round by macro F1 (ties to the earliest family)."""
    return R.select_best(read_table(spark, tables_dir, "model_registry"))


SELECT_BEST_MODEL_SQL = """SELECT trained_at, model_version, family, f1_macro FROM (
  SELECT *, row_number() OVER (PARTITION BY trained_at ORDER BY f1_macro DESC,
    CASE family WHEN 'random_forest' THEN 0 WHEN 'boosted_depthwise' THEN 1 WHEN 'boosted_leafwise' THEN 2 ELSE 3 END,
    model_version) AS r
  FROM model_registry WHERE f1_macro IS NOT NULL) WHERE r = 1"""


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate version against the production champion on accuracy."""
    return R.quality_gate(read_table(spark, tables_dir, "model_registry"))


QUALITY_GATE_SQL = """WITH ch AS (SELECT coalesce(accuracy, 0.0) AS a FROM model_registry WHERE alias = 'production'
                   ORDER BY trained_at DESC, model_version LIMIT 1)
SELECT m.model_version, coalesce(m.accuracy, 0.0) AS candidate_accuracy, ch.a AS champion_accuracy,
  coalesce(coalesce(m.accuracy, 0.0) >= ch.a - 0.0, false) AS passed
FROM model_registry m LEFT JOIN ch ON true WHERE m.alias IS NULL OR m.alias <> 'production'"""


def load_registry(spark: SparkSession, tables_dir: str, registry_dir: str | None = None) -> DataFrame:
    """The newest registry that a job has written to ``registry_dir``, or else the table of ``tables_dir``."""
    saved = registry_dir and current_version(spark, registry_dir, "model_registry/_SUCCESS")
    return spark.read.parquet(f"{saved}/model_registry") if saved else read_table(spark, tables_dir, "model_registry")


def registry_version(spark: SparkSession, registry_dir: str | None) -> str:
    """Where a job writes its registry: the next version in ``registry_dir``, or a folder of its own."""
    return new_version(registry_dir) if registry_dir else work_path(spark, "registry", unique=True)


def promotion_decision(spark: SparkSession, tables_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Whether the challenger replaces production: accuracy floor, then the quality gate.

    Records the decision and writes the registry with the production alias moved
    to the candidate when (and only when) it is promoted. Runs that share a
    ``registry_dir`` go on from each other's registry.
    """
    registry = load_registry(spark, tables_dir, registry_dir)
    decision = R.promotion_decision(registry)
    out = registry_version(spark, registry_dir)
    decision.withColumn("decided_at", F.current_timestamp()).write.parquet(f"{out}/decision")
    R.apply_decision(registry, spark.read.parquet(f"{out}/decision")).write.parquet(f"{out}/model_registry")
    return spark.read.parquet(f"{out}/decision").drop("decided_at")


PROMOTION_DECISION_SQL = """WITH ch AS (SELECT model_version AS champion_version, coalesce(accuracy, 0.0) AS champion_accuracy
              FROM model_registry WHERE alias = 'production' ORDER BY trained_at DESC, model_version LIMIT 1),
c AS (SELECT model_version, coalesce(accuracy, 0.0) AS accuracy FROM model_registry WHERE alias = 'challenger'
      ORDER BY trained_at DESC, model_version LIMIT 1),
j AS (SELECT c.model_version, c.accuracy, ch.champion_version, ch.champion_accuracy
      FROM (SELECT 1) one LEFT JOIN c ON true LEFT JOIN ch ON true),
r AS (SELECT *, CASE WHEN model_version IS NULL THEN 'no_candidate' WHEN accuracy < 0.995 THEN 'below_floor'
        WHEN NOT coalesce(accuracy >= champion_accuracy, false) THEN 'gate_failed' ELSE 'promoted' END AS reason FROM j)
SELECT model_version, accuracy, champion_version, champion_accuracy, reason = 'promoted' AS promote, reason FROM r"""
