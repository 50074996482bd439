"""Live notifications: access-log and metric rows arriving in any order become grouped notices.

Rows are added up by 30-second slot and instance and stored by day. A batch then evaluates
the days it touches, each from where the alerts and notification timers stood at the end
of the day before, up to the newest row. So late rows correct the notices of
their day and of the days after it, and earlier days are left alone.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import monitoring as M
from ..session import path_exists, work_path
from ..sources.tables import stream_table, table_path
from .jobs import STEP, _batches, _run, _split_events, events_of

DAY = 86_400 * M.MICROS
COUNTS = ["n", "err", *[f"c{i}" for i in range(len(M.LATENCY_BOUNDS) + 1)]]
REQUEST_SLOTS = "instance string, slot bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", day bigint, batch_id bigint"
GAUGE_SLOTS = "instance string, metric string, slot bigint, ts timestamp, value double, day bigint, batch_id bigint"
RUNS = "alertname string, instance string, since bigint"


def _store(slots: DataFrame, folder: str, batch_id: int) -> None:
    """Add a batch's slots to their days; a replayed batch replaces its own."""
    (slots.withColumn("day", F.expr(f"slot div {DAY}")).withColumn("batch_id", F.lit(batch_id)).repartition("day")
     .write.partitionBy("day", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder))


def _slots(spark: SparkSession, folder: str, schema: str, day: int) -> DataFrame:
    """The slots that instants of ``day`` look back on."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(folder).where(F.col("day").isin(day - 1, day))
    return rows.where(F.col("slot") > day * DAY - M.LOOKBACK_SECONDS * M.MICROS)


def _kept(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, f"{folder}/_SUCCESS") else spark.createDataFrame([], schema)


def _evaluate_day(spark: SparkSession, out: str, day: int, horizon: int) -> None:
    """Alerts and notices of one day up to ``horizon``, and where runs and timers stand at its end."""
    first, last = day * DAY, min(day * DAY + DAY - STEP, horizon)
    before, own = f"{out}/days/{day - 1}", f"{out}/days/{day}"
    conditions = M.slot_conditions(_slots(spark, f"{out}/requests", REQUEST_SLOTS, day), _slots(spark, f"{out}/gauges", GAUGE_SLOTS, day), first, last)
    of_alert = Window.partitionBy("alertname", "instance")
    runs = conditions.withColumn("run", F.col("e") - F.row_number().over(of_alert.orderBy("e")).cast("long") * STEP)
    runs = runs.withColumn("start", F.min("e").over(Window.partitionBy("alertname", "instance", "run")))
    earlier = _kept(spark, f"{before}/runs", RUNS).withColumnRenamed("since", "carried")
    since = F.when(F.col("start") == first, F.coalesce("carried", "start")).otherwise(F.col("start"))
    runs = runs.join(earlier, ["alertname", "instance"], "left").withColumn("since", since).persist()
    runs.where(F.col("e") == first + DAY - STEP).select("alertname", "instance", "since").write.mode("overwrite").parquet(f"{own}/runs")
    rules = spark.createDataFrame(M.ALERT_RULES, "alertname string, hold int, severity string")
    firing = runs.join(rules, "alertname").where(F.col("e") - F.col("since") >= F.col("hold") * M.MICROS).select(
        F.timestamp_micros("e").alias("eval_ts"), "alertname", "instance", "severity", F.lit("firing").alias("state"))
    stands = _kept(spark, f"{before}/notices", M.NOTICE_SCHEMA).where("notified_at IS NULL")
    M.notify_groups(M.firing_changes(M.inhibit(firing), last), first, last, stands).write.mode("overwrite").parquet(f"{own}/notices")
    runs.unpersist()


def run_notifications(spark: SparkSession, events: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Read a stream of ``events_of`` rows into the folder ``out``; returns the notices stored so far."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        http, samples = _split_events(batch)
        span = batch.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
        earlier = [i for i in _batches(spark, f"{out}/progress") if i < batch_id]
        done = spark.read.parquet(f"{out}/progress/batch_id={earlier[-1]}").first() if earlier else None
        if span[0] is not None:
            _store(M.request_slots(http), f"{out}/requests", batch_id)
            _store(M.gauge_slots(samples), f"{out}/gauges", batch_id)
            slot = -(-span[0] // STEP) * STEP
            first, start = (slot, slot) if done is None else (min(done["first"], slot), min(done["horizon"], slot))
            horizon = max(span[1] // STEP * STEP, done["horizon"] if done else 0)
            for day in range(start // DAY, horizon // DAY + 1):
                _evaluate_day(spark, out, day, horizon)
            spark.createDataFrame([(first, horizon)], "first bigint, horizon bigint").write.mode("overwrite").parquet(f"{out}/progress/batch_id={batch_id}")
        batch.unpersist()

    _run(events.writeStream.foreachBatch(sink), checkpoint)
    return notices(spark, out)


def notices(spark: SparkSession, out: str) -> DataFrame:
    """All stored notices."""
    days = _batches(spark, f"{out}/progress")
    if not days:
        return spark.createDataFrame([], M.NOTICE_SCHEMA).drop("last", "since")
    return spark.read.schema(M.NOTICE_SCHEMA).parquet(f"{out}/days/*/notices").where("notified_at IS NOT NULL").drop("last", "since")


def stream_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access log and metric samples read as streams; the notices after all rows."""
    root = work_path(spark, "streams", "notifications", unique=True)
    http, samples = (stream_table(spark, table_path(tables_dir, t), t) for t in ("http_requests", "metric_samples"))
    return run_notifications(spark, events_of(http, samples), f"{root}/out", f"{root}/checkpoint")
