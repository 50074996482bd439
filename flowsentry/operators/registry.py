"""Model-registry decisions: best model per training round, the accuracy gate
against the production champion, and the promotion decision."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAMILY_ORDER = ["random_forest", "boosted_depthwise", "boosted_leafwise"]
PROMOTION_FLOOR = 0.995


def family_rank(col: str = "family"):
    rank = F.lit(len(FAMILY_ORDER))
    for i, fam in reversed(list(enumerate(FAMILY_ORDER))):
        rank = F.when(F.col(col) == fam, F.lit(i)).otherwise(rank)
    return rank


def select_best(registry: DataFrame, round_col: str = "trained_at") -> DataFrame:
    """Per training round the version with the highest macro F1; ties to the earliest family."""
    ok = registry.where(F.col("f1_macro").isNotNull())
    w = Window.partitionBy(round_col).orderBy(F.desc("f1_macro"), family_rank(), "model_version")
    return (ok.withColumn("__r", F.row_number().over(w)).where("__r = 1")
            .select(round_col, "model_version", "family", "f1_macro"))


def champion(registry: DataFrame) -> DataFrame:
    prod = registry.where(F.col("alias") == "production")
    w = Window.orderBy(F.desc("trained_at"), "model_version")
    return (prod.withColumn("__r", F.row_number().over(w)).where("__r = 1")
            .select(F.col("model_version").alias("champion_version"),
                    F.coalesce(F.col("accuracy"), F.lit(0.0)).alias("champion_accuracy")))


def quality_gate(registry: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Every non-production version against the champion: passes when acc >= champion - tolerance."""
    champ = champion(registry)
    cands = registry.where(F.col("alias").isNull() | (F.col("alias") != "production"))
    j = cands.join(champ, how="left")
    cand_acc = F.coalesce(F.col("accuracy"), F.lit(0.0))
    return j.select("model_version", cand_acc.alias("candidate_accuracy"), "champion_accuracy",
                    F.coalesce(cand_acc >= F.col("champion_accuracy") - F.lit(tolerance), F.lit(False)).alias("passed"))


def promotion_decision(registry: DataFrame, candidate: str | None = None, floor: float = PROMOTION_FLOOR,
                       tolerance: float = 0.0) -> DataFrame:
    """One decision row: floor first, then the gate; names the candidate that was checked."""
    spark = registry.sparkSession
    if candidate is None:
        cand = registry.where(F.col("alias") == "challenger")
    else:
        cand = registry.where(F.col("model_version") == candidate)
    w = Window.orderBy(F.desc("trained_at"), "model_version")
    cand = (cand.withColumn("__r", F.row_number().over(w)).where("__r = 1")
            .select("model_version", F.coalesce("accuracy", F.lit(0.0)).alias("accuracy")))
    slot = spark.range(1).select(F.lit(1).alias("__one"))
    j = slot.join(cand.withColumn("__one", F.lit(1)), "__one", "left") \
            .join(champion(registry).withColumn("__one", F.lit(1)), "__one", "left")
    passed = F.coalesce(F.col("accuracy") >= F.col("champion_accuracy") - F.lit(tolerance), F.lit(False))
    reason = (F.when(F.col("model_version").isNull(), "no_candidate")
              .when(F.col("accuracy") < F.lit(floor), "below_floor")
              .when(~passed, "gate_failed").otherwise("promoted"))
    return j.select("model_version", "accuracy", "champion_version", "champion_accuracy",
                    (reason == "promoted").alias("promote"), reason.alias("reason"))


def apply_decision(registry: DataFrame, decision: DataFrame) -> DataFrame:
    """The registry after a decision: a promoted candidate takes the 'production' alias."""
    d = decision.where("promote").select(F.col("model_version").alias("__promoted"))
    j = registry.join(F.broadcast(d.limit(1)), how="left")
    promoted = F.col("__promoted").isNotNull()
    alias = (F.when(promoted & (F.col("model_version") == F.col("__promoted")), F.lit("production"))
             .when(promoted & (F.col("alias") == "production"), F.lit(None))
             .when(promoted & (F.col("alias") == "challenger") & (F.col("model_version") == F.col("__promoted")),
                   F.lit("production"))
             .otherwise(F.col("alias")))
    return j.withColumn("alias", alias).drop("__promoted")
