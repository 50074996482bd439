"""Bucketed quantiles and notification timers on rows built here."""
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowsentry.operators import monitoring as M


def test_histogram_quantile_interpolates(spark):
    # 10 requests: 4 in (0, 0.1], 4 in (0.1, 0.5], 2 above 10 s
    d = [0.05] * 4 + [0.1] * 0 + [0.3] * 4 + [20.0] * 2
    t0 = dt.datetime(2026, 3, 2, 0, 0, 1)
    df = spark.createDataFrame([(t0, "i", "/predict", "POST", 200, x, None) for x in d],
                               "request_ts timestamp, instance string, handler string, method string, status int, "
                               "duration_s double, request_id long")
    r = M.latency_quantiles(df).first()
    assert r["p50"] == pytest.approx(0.1 + 0.4 * (5 - 4) / 4)
    assert r["p95"] == 10.0


def test_value_on_bound_counts_in_bucket(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 1)
    df = spark.createDataFrame([(t0, "i", "/h", "GET", 503, 0.5, None)],
                               "request_ts timestamp, instance string, handler string, method string, status int, "
                               "duration_s double, request_id long")
    r = M.request_metrics(df).first()
    assert r["buckets"] == [0, 1, 1, 1, 1, 1, 1] and r["status_class"] == "5xx"


def test_notifications_wait_group_and_resolve(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    for k in range(0, 20):                     # a on from 0:00 to 0:09:30
        rows.append((base + dt.timedelta(seconds=30 * k), "APIDown", "a", "critical"))
    for k in range(4, 20):                     # b joins at 0:02
        rows.append((base + dt.timedelta(seconds=30 * k), "APIDown", "b", "critical"))
    df = spark.createDataFrame(rows, "eval_ts timestamp, alertname string, instance string, severity string")
    out = M.group_notifications(df).orderBy("notified_at").collect()
    assert [(r["firing"], r["resolved"], r["notified_at"]) for r in out] == [
        (["a"], [], base + dt.timedelta(seconds=30)), (["a", "b"], [], base + dt.timedelta(seconds=330)),
        ([], ["a", "b"], base + dt.timedelta(seconds=630))]


def test_gap_resets_hold(spark):
    step = 30 * 1_000_000
    base = 1_772_409_600 * 1_000_000            # 2026-03-02 00:00 UTC in microseconds
    true_at = [0, 1, 2, 4, 5, 6, 7]              # a missing evaluation at instant 3
    rows = [(base + k * step, "APIHighErrorRate", "i") for k in true_at]
    cond = spark.createDataFrame(rows, "e long, alertname string, instance string")
    out = {r["eval_ts"]: r for r in M.alert_states(cond).collect()}
    ts = lambda k: dt.datetime.fromtimestamp((base + k * step) / 1e6, dt.timezone.utc).replace(tzinfo=None)
    assert out[ts(2)]["active_since"] == ts(0) and out[ts(2)]["state"] == "pending"
    assert out[ts(4)]["active_since"] == ts(4)
    assert out[ts(7)]["state"] == "pending" and out[ts(7)]["severity"] == "warning"
    down = spark.createDataFrame([(base + k * step, "APIDown", "i") for k in range(3)],
                                 "e long, alertname string, instance string")
    d = {r["eval_ts"]: r["state"] for r in M.alert_states(down).collect()}
    assert d[ts(1)] == "pending" and d[ts(2)] == "firing"


def test_unchanged_group_repeats_after_twelve_hours(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(base + dt.timedelta(seconds=30 * k), "DataDriftDetected", "a", "warning") for k in range(13 * 120)]
    df = spark.createDataFrame(rows, "eval_ts timestamp, alertname string, instance string, severity string")
    out = M.group_notifications(df).orderBy("notified_at").collect()
    firing = [r["notified_at"] for r in out if r["firing"]]
    assert firing == [base + dt.timedelta(seconds=30), base + dt.timedelta(seconds=30, hours=12)]
    assert out[-1]["resolved"] == ["a"] and len(out) == 3


def test_notices_equal_a_step_by_step_replay(spark):
    rng = random.Random(6)
    base, step = 1_772_409_600, 30
    sets, now = [], set()
    for _ in range(900):
        if rng.random() < 0.06:
            now = now ^ {rng.choice("abcd")}
        sets.append(set(now))
    rows = [(dt.datetime.fromtimestamp(base + k * step, dt.timezone.utc), "APIDown", i, "critical") for k, s in enumerate(sets) for i in s]
    df = spark.createDataFrame(rows + rows[:50], "eval_ts timestamp, alertname string, instance string, severity string")
    got = M.group_notifications(df, base * M.MICROS, (base + 899 * step) * M.MICROS).orderBy("notified_at").collect()
    told, last, since, want = set(), None, None, []
    for k, s in enumerate(sets):
        t = k * step
        if last is None:
            since = None if not s else t if since is None else since
            due = since is not None and t - since >= 30
        else:
            due = t - last >= (300 if s != told else 12 * 3600)
        if due:
            want.append((t, sorted(s), sorted(told - s)))
            told, last, since = s, t if s else None, None
    assert [(round(r.notified_at.replace(tzinfo=dt.timezone.utc).timestamp()) - base, r.firing, r.resolved) for r in got] == want
