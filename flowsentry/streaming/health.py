"""Live service report: traffic, server errors, latency and availability of each instance in five-minute windows.

All figures follow from counts, and counts add up. So each micro-batch is counted by window
and instance and added to the counts of the windows still open. Once the newest event is
``delay`` past a window's end, its counts are published and leave the running state. Rows that come
later still are published as further counts of the same window, which corrects it. The
report sums what was published for a window.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import window_start
from ..operators.monitoring import LATENCY_BOUNDS, LATENCY_HANDLER, MICROS, histogram_quantile
from ..plans.monitoring import SQL_LATENCY_COUNTS, sql_quantile
from ..session import delete_path, work_path
from ..sources.tables import stream_table, table_path
from .jobs import _batches, _read_all, _run, _write

WINDOW_SECONDS = 300
KEY = ["window_start", "instance"]
#: Requests to the scoring handler up to each latency bound, and all of them.
LATENCIES = [f"within_{b}s".replace(".", "_") for b in LATENCY_BOUNDS] + ["scored"]
COUNTS = ["requests", "errors", "probes", "probes_up", *LATENCIES]
SCHEMA = "window_start timestamp, instance string, latest timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS)


def events(http: DataFrame, samples: DataFrame) -> DataFrame:
    """Requests and ``up`` samples as rows of counts: ts, instance and what each row adds."""
    scored = F.col("handler") == LATENCY_HANDLER
    adds = {"requests": F.lit(True), "errors": F.col("status").between(500, 599), "scored": scored,
            **{c: scored & (F.col("duration_s") <= b) for c, b in zip(LATENCIES, LATENCY_BOUNDS)}}
    asked = http.select(F.col("request_ts").alias("ts"), "instance", *[adds.get(c, F.lit(False)).cast("long").alias(c) for c in COUNTS])
    adds = {"probes": F.lit(True), "probes_up": F.col("value") == 1}
    probed = samples.where("metric = 'up'").select(F.col("sampled_at").alias("ts"), "instance", *[adds.get(c, F.lit(False)).cast("long").alias(c) for c in COUNTS])
    return asked.unionByName(probed)


def count_windows(rows: DataFrame) -> DataFrame:
    """The counts of ``events`` by window and instance, and the time of the latest one."""
    return rows.groupBy(window_start("ts", WINDOW_SECONDS).alias("window_start"), "instance").agg(F.max("ts").alias("latest"), *[F.sum(c).alias(c) for c in COUNTS])


def add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*KEY).agg(F.max("latest").alias("latest"), *[F.sum(c).alias(c) for c in COUNTS])


def report(counts: DataFrame) -> DataFrame:
    """One row per window and instance; a ratio without anything to count is null."""
    p95 = histogram_quantile(0.95, [F.col(c) for c in LATENCIES])
    return add_up(counts).select(*KEY, "requests", "errors", F.when(F.col("requests") > 0, F.col("errors") / F.col("requests")).alias("error_ratio"),
                                 F.when(F.col("scored") > 0, p95).alias("p95"), F.when(F.col("probes") > 0, F.col("probes_up") / F.col("probes")).alias("availability"))


def published(spark: SparkSession, out: str) -> DataFrame:
    """The report over completed windows, late rows included."""
    return report(_read_all(spark, f"{out}/published", SCHEMA))


def run_service_health(spark: SparkSession, rows: DataFrame, out: str, checkpoint: str, delay_seconds: int = 600) -> DataFrame:
    """Count a stream of ``events`` into the folder ``out`` and return the report, open windows included.

    A replayed micro-batch starts from the same open windows and overwrites its own
    output, so a restart neither loses nor doubles a row.
    """
    written = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = [i for i in _batches(spark, f"{out}/open") if i < batch_id]
        counts = count_windows(batch)
        if earlier:
            counts = add_up(counts.unionByName(spark.read.schema(SCHEMA).parquet(f"{out}/open/batch_id={earlier[-1]}")))
        counts = counts.persist()
        # The window of the newest event is always open, so the open ones tell how far the stream has come.
        newest = counts.agg(F.unix_micros(F.max("latest"))).first()[0] or 0
        complete = F.unix_micros("window_start") <= F.lit(newest - (delay_seconds + WINDOW_SECONDS) * MICROS)
        _write(counts.where(complete), f"{out}/published", batch_id)
        _write(counts.where(~complete), f"{out}/open", batch_id)
        counts.unpersist()
        written.append(batch_id)
        if len(written) > 2:  # a replay needs the state before the last batch
            delete_path(spark, f"{out}/open/batch_id={written.pop(0)}")

    _run(rows.writeStream.foreachBatch(sink), checkpoint)
    still_open = _batches(spark, f"{out}/open")[-1:]
    return report(_read_all(spark, f"{out}/published", SCHEMA).unionByName(
        spark.read.schema(SCHEMA).parquet(*[f"{out}/open/batch_id={i}" for i in still_open]) if still_open else spark.createDataFrame([], SCHEMA)))


def stream_service_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access log and metric samples read as streams; the report after all rows."""
    root = work_path(spark, "streams", "health", unique=True)
    rows = events(*(stream_table(spark, table_path(tables_dir, t), t) for t in ("http_requests", "metric_samples")))
    return run_service_health(spark, rows, f"{root}/out", f"{root}/checkpoint")


_START = "TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(epoch_us({}) // 300000000 * 300000000) AS window_start"
SERVICE_HEALTH_SQL = f"""WITH h AS (
  SELECT {_START.format("request_ts")}, instance, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS errors,
    {SQL_LATENCY_COUNTS} FROM http_requests GROUP BY ALL),
s AS (SELECT {_START.format("sampled_at")}, instance, avg((value = 1)::INTEGER) AS availability FROM metric_samples WHERE metric = 'up' GROUP BY ALL)
SELECT window_start, instance, coalesce(requests, 0)::BIGINT AS requests, coalesce(errors, 0)::BIGINT AS errors, errors::DOUBLE / requests AS error_ratio,
  CASE WHEN p{len(LATENCY_BOUNDS)} > 0 THEN {sql_quantile(0.95, [f"p{i}" for i in range(len(LATENCIES))])} END::DOUBLE AS p95, availability
FROM h FULL JOIN s USING (window_start, instance)"""
