"""Operators over logged predictions: counts by class and threat level, the
confidence histogram, per-role counts, top-probability confidence, index
decoding and champion/challenger agreement."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONFIDENCE_BOUNDS = (0.5, 0.7, 0.8, 0.9, 0.95, 0.99, 1.0)


def top_index(probs: Column) -> Column:
    """0-based position of the first largest entry."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def confidence_histogram(served: DataFrame, bounds=CONFIDENCE_BOUNDS) -> DataFrame:
    """Cumulative (<=) counts per bound plus +Inf, with total count and sum on every row."""
    labels = [str(b) for b in bounds] + ["+Inf"]
    aggs = [F.count_if(F.col("confidence") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)]
    one = served.agg(*aggs, F.count(F.lit(1)).alias("observations"), F.sum("confidence").alias("confidence_sum"))
    rows = F.array(*[F.struct(F.lit(lab).alias("le"), F.col(f"b{i}").alias("cumulative_count"))
                     for i, lab in enumerate(labels[:-1])],
                   F.struct(F.lit("+Inf").alias("le"), F.col("observations").alias("cumulative_count")))
    return one.select(F.inline(rows), "observations",
                      F.coalesce("confidence_sum", F.lit(0.0)).alias("confidence_sum"))


def ab_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("role", "model_version").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("served")).alias("served"),
        F.count_if(F.col("prediction").isNull()).alias("failed"))


def flow_key(df: DataFrame) -> Column:
    """A logged flow is its flow_id when set, else its (request_id, flow_index)."""
    return F.when(F.col("flow_id").isNotNull(), F.concat(F.lit("f"), F.col("flow_id").cast("string"))) \
        .otherwise(F.concat(F.lit("r"), F.col("request_id").cast("string"), F.lit(":"),
                            F.col("flow_index").cast("string")))


def agreement(log: DataFrame) -> DataFrame:
    """Champion/challenger agreement per champion prediction, counting all row pairs of a flow.

    Pairs are counted from per-flow class counts (n_champion x n_challenger), so
    no pair is ever materialised.
    """
    rows = log.where(F.col("prediction").isNotNull()).select(flow_key(log).alias("k"), "role", "prediction")
    champ = rows.where(F.col("role") == "champion").groupBy("k", "prediction").agg(F.count(F.lit(1)).alias("nc"))
    chall = rows.where(F.col("role") == "challenger")
    tot = chall.groupBy("k").agg(F.count(F.lit(1)).alias("mt"))
    same = chall.groupBy("k", "prediction").agg(F.count(F.lit(1)).alias("mc"))
    j = champ.join(tot, "k").join(same, ["k", "prediction"], "left")
    out = j.groupBy("prediction").agg(F.sum(F.col("nc") * F.col("mt")).alias("pairs"),
                                      F.sum(F.col("nc") * F.coalesce(F.col("mc"), F.lit(0))).alias("agreements"))
    return out.select("prediction", F.col("pairs").cast("long"), F.col("agreements").cast("long"),
                      (F.col("agreements") / F.col("pairs")).alias("agreement_rate"))


LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def incidents(attacks: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Incidents per ``src_addr``: a flow more than the gap after the one before begins a new one.

    ``attacks`` has a row for each flow and prediction. Flows in one slot as long as the
    gap always belong together, so they are joined first: a host's window then grows with
    its active time, not with its flows.
    """
    levels = F.array(*[F.lit(level) for level in LEVELS])
    slot = F.floor(F.unix_micros("captured_at") / (gap_seconds * 1_000_000))
    slots = (attacks.groupBy("src_addr", "flow_id", "captured_at", "dst_port")
             .agg(F.collect_set("prediction").alias("predictions"), F.max(F.array_position(levels, F.col("threat_level"))).alias("rank"))
             .groupBy("src_addr", slot.alias("slot"))
             .agg(F.min("captured_at").alias("first"), F.max("captured_at").alias("last"), F.count("*").alias("flows"),
                  F.collect_set("dst_port").alias("ports"), F.array_distinct(F.flatten(F.collect_set("predictions"))).alias("predictions"),
                  F.max("rank").alias("rank")))
    in_order = Window.partitionBy("src_addr").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = (slots.withColumn("opens", F.when(pause <= gap_seconds * 1_000_000, 0).otherwise(1))
                .withColumn("incident", F.sum("opens").over(in_order)))
    # Each slot is repeated for its ports; its flows count on the first of them.
    by_port = numbered.select("*", F.posexplode_outer("ports").alias("at", "port"))
    return (by_port.groupBy("src_addr", "incident")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                 F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("flows"))).alias("flows"), F.count_distinct("port").alias("ports"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("predictions")))).alias("predictions"),
                 F.element_at(levels, F.max("rank").cast("int")).alias("threat_level"))
            .drop("incident"))
