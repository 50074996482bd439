"""Distances from stored sketches against exact ones, and which requests a new day reads."""
import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.plans import drift_history as H
from flowsentry.plans.common import load_clean
from flowsentry.plans.drift import unique_requests
from flowsentry.sources import payloads as P
from flowsentry.sources.tables import read_table


def exact(a, b):
    a, b, x = np.sort(a), np.sort(b), np.concatenate([a, b])
    return np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distances_are_close_to_exact_ones(spark, data_root, tmp_path, folder):
    tables = os.path.join(data_root, folder)
    got = {(r.day, r.feature): r for r in H.drift_history(spark, tables, str(tmp_path)).collect()}
    clean, state = load_clean(spark, tables)
    base = clean.select(*[F.col(f).cast("double") for f in state.features]).toPandas().to_numpy().T
    live = P.valid_flows(unique_requests(spark, tables)).select(H.utc_day("received_at").alias("day"), "features").toPandas()
    by_day = {d: np.stack(g["features"].to_numpy()).T for d, g in live.groupby("day")}
    assert set(got) == {(d, f) for d in by_day for f in state.features}
    for day in by_day:
        week = np.concatenate([v for d, v in by_day.items() if timedelta(0) <= day - d < timedelta(7)], 1)
        for i, f in enumerate(state.features):
            row = got[day, f]
            assert (row.day_flows, row.week_flows) == (by_day[day].shape[1], week.shape[1])
            assert abs(row.day_distance - exact(by_day[day][i], base[i])) <= 0.01, (day, f)
            assert abs(row.week_distance - exact(week[i], base[i])) <= 0.01, (day, f)


def test_large_sketches_and_gaps_between_days(spark):
    rng = np.random.default_rng(1)
    values = {0: rng.normal(size=60_000), 5: np.where(rng.random(50_000) < 0.4, 0.0, rng.normal(1, 2, 50_000)), 11: np.full(9, 7.0)}
    rows = spark.createDataFrame([(d, float(x)) for d, v in values.items() for x in v], "d int, x double").withColumn("day", F.date_add(F.lit("2026-03-02").cast("date"), F.col("d")))
    days = H.sketch_features(rows, [F.col("x")], ["x"], "day")
    got = H.compare_days(days, days.where("day = '2026-03-02'")).orderBy("day").collect()
    first = values[0]
    want = [(0, 0), (exact(values[5], first), exact(np.concatenate([first, values[5]]), first)), (exact(values[11], first), exact(np.concatenate([values[5], values[11]]), first))]
    assert [r.week_flows for r in got] == [60_000, 110_000, 50_009]
    assert np.allclose([(r.day_distance, r.week_distance) for r in got], want, atol=0.01)


def test_a_new_day_reads_only_its_own_requests(spark, medium, tmp_path):
    requests, features = read_table(spark, medium, "flow_requests"), [f"f{i}" for i in range(32)]
    arrived = requests.withColumn("received_at", F.col("received_at") + F.expr("make_dt_interval(request_id % 3)"))
    last = arrived.agg(F.max(H.utc_day("received_at"))).first()[0]
    store = str(tmp_path / "store")
    early = H.update_history(arrived.where(H.utc_day("received_at") < F.lit(last)), features, store)
    before = H.stored_days(spark, store).select("day", "feature", "sketch").collect()
    assert early and last not in early and H.update_history(arrived.where(H.utc_day("received_at") < F.lit(last)), features, store) == []
    assert H.update_history(arrived, features, store) == [last]
    after = H.stored_days(spark, store)
    assert sorted(before, key=str) == sorted(after.where(F.col("day") < F.lit(last)).select("day", "feature", "sketch").collect(), key=str)
    total = P.valid_flows(arrived.dropDuplicates(["request_id"])).count()
    assert {r[1] for r in after.where("feature IS NOT NULL").groupBy("feature").agg(F.sum("flows")).collect()} == {total}
