"""The live service report equals the same report over whole tables, whatever the order and the batches."""
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowsentry.sources.tables import read_table
from flowsentry.streaming import health

from oracle import assert_same


def deal(rows, folder, files, order):
    """Write ``rows`` as ``files`` files in the order of ``order``; each becomes a micro-batch."""
    dealt = rows.withColumn("file", F.ntile(files).over(Window.orderBy(order))).persist()
    for i in range(1, files + 1):
        dealt.where(F.col("file") == i).drop("file").coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def batches(spark, folder, upto="*"):
    schema = spark.read.parquet(f"{folder}/part01").schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{upto}")


@pytest.mark.parametrize("tables,order", [("sf0.001", "time"), ("sf0.001", "shuffled"), ("odd", "shuffled")])
def test_stream_equals_report_over_whole_tables(spark, data_root, tmp_path, tables, order):
    folder = os.path.join(data_root, tables)
    rows = health.events(read_table(spark, folder, "http_requests"), read_table(spark, folder, "metric_samples"))
    by = F.col("ts") if order == "time" else F.xxhash64(*rows.columns)
    deal(rows, str(tmp_path / "in"), 5, by)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    health.run_service_health(spark, batches(spark, tmp_path / "in", "part0[12]"), out, checkpoint)
    health.run_service_health(spark, batches(spark, tmp_path / "in", "part0[12]"), out, checkpoint)  # nothing new after a restart
    got = health.run_service_health(spark, batches(spark, tmp_path / "in"), out, checkpoint)
    assert_same(got, health.SERVICE_HEALTH_SQL, folder)
    assert len(os.listdir(f"{out}/open")) <= 4  # earlier states of open windows are gone


def test_late_rows_correct_a_published_window(spark, tmp_path):
    def requests(*rows):
        http = spark.createDataFrame(rows, "request_ts string, status int, duration_s double").select(
            F.to_timestamp("request_ts").alias("request_ts"), F.lit("api").alias("instance"), F.lit("/predict").alias("handler"), "status", "duration_s")
        return health.events(http, spark.createDataFrame([], "sampled_at timestamp, instance string, metric string, value double"))

    def arrive(name, rows):
        rows.coalesce(1).write.parquet(str(tmp_path / "in" / name))
        health.run_service_health(spark, batches(spark, tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        return [(r.window_start.strftime("%H:%M"), r.requests, r.errors) for r in health.published(spark, str(tmp_path / "out")).orderBy("window_start").collect()]

    assert arrive("part01", requests(("2026-03-02 10:01:00", 200, 0.1), ("2026-03-02 10:14:59", 200, 0.1))) == []
    assert arrive("part02", requests(("2026-03-02 10:15:00", 200, 0.1))) == [("10:00", 1, 0)]
    assert arrive("part03", requests(("2026-03-02 10:04:00", 500, 0.1), ("2026-03-02 09:00:00", 200, 0.1))) == [("09:00", 1, 0), ("10:00", 2, 1)]
    state = spark.read.parquet(str(tmp_path / "out/open/batch_id=2"))
    assert state.count() == 2  # 10:10 and 10:15: completed windows leave the running state


def test_registered_job(spark, small):
    assert_same(health.stream_service_health(spark, small), health.SERVICE_HEALTH_SQL, small)
