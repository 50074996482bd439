"""One saved pipeline from raw flows to verdicts, on tables, on streams and on arriving exports."""
import random

import pytest
from pyspark.ml import Pipeline, PipelineModel

from flowsentry.models.stages import FlowClassifier, FlowPreparation, ThreatGrader
from flowsentry.streaming.captures import run_captures

SCHEMA = "flow_id long, src_addr string, dst_port long, flow_duration double, label string"


def invented_flows(n=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        scan = i % 3 == 0
        duration = rng.choice([None, float("nan"), float("inf")]) if i % 50 == 7 else rng.gauss(1 if scan else 9, 1)
        rows.append((i, f"10.0.0.{i % 9}", rng.randint(5000, 9000) if scan else rng.randint(1, 1000), duration, " Scan" if scan else "BENIGN "))
    return rows


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    flows = spark.createDataFrame(invented_flows(), SCHEMA)
    stages = [FlowPreparation(), FlowClassifier(boosting={"rounds": 5}), ThreatGrader(levels={"BENIGN": "NONE", "Scan": "LOW"})]
    model = Pipeline(stages=stages).fit(flows)
    path = str(tmp_path_factory.mktemp("model") / "flows")
    model.save(path)
    return model, PipelineModel.load(path)


def test_a_reloaded_pipeline_gives_the_same_verdicts(spark, saved, tmp_path):
    fresh = spark.createDataFrame(invented_flows(300, 2), SCHEMA)
    model, loaded = saved
    got = sorted(map(tuple, loaded.transform(fresh.drop("label")).collect()))
    assert got == sorted(map(tuple, model.transform(fresh).drop("label").collect()))
    assert sum(r[2] == f[4].strip() for r, f in zip(got, invented_flows(300, 2))) >= 0.98 * 300
    assert {(r[2], r[4]) for r in got} == {("BENIGN", "NONE"), ("Scan", "LOW")}

    fresh.drop("label").write.parquet(f"{tmp_path}/in")
    stream = loaded.transform(spark.readStream.schema(fresh.drop("label").schema).parquet(f"{tmp_path}/in"))
    stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/c").trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect())) == got


def test_exports_are_read_once_in_any_order_and_across_restarts(spark, saved, tmp_path):
    rows = invented_flows(90, 3)
    columns = {"Flow ID": "flow_id", "Source IP": "src_addr", "Destination Port": "dst_port", "Flow Duration": "flow_duration"}

    def export(folder, name, part, header=(" Flow ID", "Source IP", " Destination Port", "Flow Duration"), order=(0, 1, 2, 3)):
        folder.mkdir(exist_ok=True)
        lines = [",".join(header[k] for k in order)] + [",".join("" if r[k] is None else str(r[k]) for k in order) for r in part]
        (folder / name).write_text("\n".join(lines) + "\n")

    def run(name, size):
        got = run_captures(spark, str(tmp_path / name), saved[1], columns, f"{tmp_path}/{name}-out", f"{tmp_path}/{name}-checkpoint", size)
        return sorted((r.flow_id, r.src_addr, r.prediction, r.confidence, r.threat_level) for r in got.collect())

    a, b = tmp_path / "a", tmp_path / "b"
    export(a, "1.csv", rows[:40])
    first = run("a", 1000)
    export(a, "2.csv", rows[30:70], order=(2, 0, 3, 1))
    export(a, "3.csv", rows[70:], order=(0, 2, 1))  # lacks a feature
    whole = run("a", 1)
    assert [r[0] for r in first] == list(range(40)) and [r[0] for r in whole] == list(range(90))
    assert run("a", 1) == whole

    export(b, "3.csv", rows[70:], order=(0, 2, 1))
    export(b, "2.csv", rows[30:70] + rows[30:35], order=(2, 0, 3, 1))
    export(b, "1.csv", rows[:40])
    assert run("b", 1000) == whole
