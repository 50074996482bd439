"""Drift over time from stored summaries: how far each day's live traffic, and that of the week up to it, lies from the training captures.

A day's values of a feature are kept as a quantile sketch. Sketches can be merged, so any
range of days is answered from them, and a new day only reads its own requests.
"""
from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists, work_path
from ..sources import payloads as P
from ..sources.tables import read_table
from .common import load_clean, tables_fingerprint

#: Size of the sketches: ranks are off by about 0.1 %. Up to this many values are kept as they are.
SKETCH_SIZE = 4096
#: Values taken from each sketch to compare two of them.
POINTS = 500
STORED = "day date, requests bigint, feature string, flows bigint, sketch binary, written timestamp"


def utc_day(ts: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def sketch_features(rows: DataFrame, values: list[Column], features: list[str], *by: str) -> DataFrame:
    """One sketch per group and feature, in a single pass over the rows."""
    each = [F.struct(F.lit(f).alias("feature"), F.kll_sketch_agg_double(v.cast("double"), SKETCH_SIZE).alias("sketch")) for f, v in zip(features, values)]
    return rows.groupBy(*by).agg(F.count("*").alias("flows"), F.array(*each).alias("each")).select(*by, "flows", F.inline("each"))


def sketch_distance(a: str, b: str) -> Column:
    """Largest difference between the distributions of two sketches, from 0 to 1.

    Both give the values at evenly spaced ranks. Going through all of them in order, the
    number passed of each tells both distributions to within half a step.
    """
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])

    def steps(sketch: str, step: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda x: F.struct(x.alias("x"), F.lit(step).alias("step")))

    start = F.struct(F.lit(float("-inf")).alias("x"), F.lit(0).alias("ahead"), F.lit(0).alias("widest"))
    return F.aggregate(F.array_sort(F.concat(steps(a, 1), steps(b, -1))), start, lambda s, p: F.struct(
        p["x"].alias("x"), (s["ahead"] + p["step"]).alias("ahead"),
        F.when(p["x"] > s["x"], F.greatest(s["widest"], F.abs(s["ahead"]))).otherwise(s["widest"]).alias("widest")), lambda s: s["widest"] / F.lit(float(POINTS)))


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """The newest summary of each day and feature; a day without valid flows has one row, without a feature."""
    if not path_exists(spark, f"{store}/days/_SUCCESS"):
        return spark.createDataFrame([], STORED)
    kept = spark.read.schema(STORED).parquet(f"{store}/days")
    return kept.join(kept.groupBy("day").agg(F.max("written").alias("written")), ["day", "written"])


def update_history(requests: DataFrame, features: list[str], store: str) -> list[date]:
    """Summarise the days that are new, or got more requests since; returns them.

    Only the arrival times of all requests are read to find those days.
    """
    spark = requests.sparkSession
    have = {r["day"]: r["requests"] for r in stored_days(spark, store).select("day", "requests").distinct().collect()}
    found = requests.groupBy(utc_day("received_at").alias("day")).agg(F.count("*").alias("requests")).collect()
    new = sorted((r["day"], r["requests"]) for r in found if have.get(r["day"]) != r["requests"])
    if not new:
        return []
    days = [d for d, _ in new]
    first, last = (datetime(d.year, d.month, d.day, tzinfo=timezone.utc) for d in (days[0], days[-1] + timedelta(days=1)))
    # The bounds on the column itself reach the file scan.
    own = requests.where((F.col("received_at") >= F.lit(first)) & (F.col("received_at") < F.lit(last)) & utc_day("received_at").isin(days))
    flows = P.valid_flows(own.dropDuplicates(["request_id"])).withColumn("day", utc_day("received_at"))
    sketches = sketch_features(flows, [F.col("features")[i] for i in range(len(features))], features, "day")
    (spark.createDataFrame(new, "day date, requests bigint").join(sketches, "day", "left").withColumn("written", F.current_timestamp())
     .select("day", "requests", "feature", "flows", "sketch", "written").write.mode("append").parquet(f"{store}/days"))
    return days


def compare_days(days: DataFrame, reference: DataFrame, length: int = 7) -> DataFrame:
    """Distance of each day, and of the ``length`` days ending with it, from ``reference`` (feature, sketch)."""
    each = days.where("feature IS NOT NULL").select("feature", "flows", "sketch", F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("later"), "day")
    own = F.col("later") == 0
    merged = each.groupBy(F.date_add("day", F.col("later")).alias("day"), "feature").agg(
        F.max(F.when(own, F.col("flows"))).alias("day_flows"), F.sum("flows").alias("week_flows"),
        F.any_value(F.when(own, F.col("sketch")), True).alias("of_day"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("of_week"))
    return merged.where("day_flows IS NOT NULL").join(reference.select("feature", F.col("sketch").alias("reference")), "feature").select(
        "day", "feature", "day_flows", "week_flows", sketch_distance("of_day", "reference").alias("day_distance"), sketch_distance("of_week", "reference").alias("week_distance"))


def drift_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Distance of each day's and each week's valid live flows from all cleaned captures, by feature.

    Summaries are kept in ``store``, by default a folder that belongs to these captures; distances
    are within 0.01 of the exact ones.
    """
    store = store or work_path(spark, "drift", "history", tables_fingerprint(spark, tables_dir))
    clean, state = load_clean(spark, tables_dir)
    if not path_exists(spark, f"{store}/reference/_SUCCESS"):
        sketch_features(clean, [F.col(f) for f in state.features], state.features).write.mode("overwrite").parquet(f"{store}/reference")
    update_history(read_table(spark, tables_dir, "flow_requests"), state.features, store)
    return compare_days(stored_days(spark, store), spark.read.parquet(f"{store}/reference"))
