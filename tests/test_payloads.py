"""Payload parsing and validation on request bodies written here (made up for the test)."""
import json

from pyspark.sql import functions as F

from flowsentry.sources import payloads as P

GOOD = "[" + ", ".join(["1.5"] * 32) + "]"


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, endpoint string, payload string") \
        .withColumn("received_at", F.current_timestamp())


def test_validation_reasons(spark):
    rows = [
        (1, "/predict", '{"features": ' + GOOD + '}'),
        (2, "/predict", '{"features": [1, 2'),
        (3, "/predict", ""),
        (4, "/predict", '{"feature": ' + GOOD + '}'),
        (5, "/predict", '{"features": [1, 2, 3]}'),
        (6, "/predict", '{"features": ' + GOOD.replace("1.5", '"abc"', 1) + '}'),
        (7, "/predict", '{"features": ' + GOOD.replace("1.5", "null", 1) + '}'),
        (8, "/predict", '{"features": ' + GOOD.replace("1.5", "Infinity", 1) + '}'),
        (9, "/predict/batch", '{"flows": [{"features": ' + GOOD + '}, {"features": ' + GOOD + '}]}'),
        (10, "/predict/batch", '{"flows": [{"features": ' + GOOD + '}, {"features": [1]}]}'),
        (11, "/predict/batch", '{"flows": []}'),
        (12, "/predict/batch", '{"features": ' + GOOD + '}'),
        (13, "/predict", '{"features": ' + GOOD.replace("1.5", "NaN", 1) + '}'),
    ]
    got = {r["request_id"]: (r["valid"], r["reason"], r["n_flows"])
           for r in P.validate_requests(_requests(spark, rows)).collect()}
    assert got[1] == (True, None, 1)
    assert got[2][1] == "malformed_json" and got[3][1] == "malformed_json"
    assert got[4][1] == "missing_features" and got[12][1] == "missing_features"
    assert got[5][1] == "wrong_length"
    assert got[6][1] == "non_numeric" and got[7][1] == "non_numeric"
    assert got[8][1] == "non_finite" and got[13][1] == "non_finite"
    assert got[9] == (True, None, 2)
    assert got[10][1] == "wrong_length"
    assert got[11] == (True, None, 0)


def test_scan_keeps_order_and_positions(spark):
    rows = [(1, "/predict/batch", '{"flows": [{"features": [1, 2]}, {"x": 1}, {"features": [3, "a", Infinity]}]}'),
            (2, "/predict", '{"features": [5, -Infinity, NaN, null]}'), (3, "/predict", "not json")]
    out = {(r["request_id"], r["position"]): r for r in P.scan_flows(_requests(spark, rows)).collect()}
    assert set(out) == {(1, 0), (1, 1), (1, 2), (2, 0)}
    assert out[(1, 0)]["features"] == [1.0, 2.0] and out[(1, 0)]["n_values"] == 2
    assert out[(1, 1)]["features"] is None and out[(1, 1)]["n_values"] is None
    assert out[(1, 2)]["features"][:2] == [3.0, None] and out[(1, 2)]["features"][2] == float("inf")
    f = out[(2, 0)]["features"]
    assert f[0] == 5.0 and f[1] == float("-inf") and f[2] != f[2] and f[3] is None


def _expected(endpoint, payload):
    """Reason and parsed flows for one body, computed with Python's json module."""
    import json
    import math
    try:
        body = json.loads(payload) if payload else None
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return "malformed_json", 0, None
    key = "flows" if endpoint == "/predict/batch" else "features"
    if key not in body or not isinstance(body[key], list):
        return "missing_features", 0, None
    flows = [body["features"]] if key == "features" else [f.get("features") if isinstance(f, dict) else None
                                                        for f in body["flows"]]
    reason = None
    if any(not isinstance(f, list) for f in flows):
        reason = "missing_features"
    elif any(len(f) != P.N_FEATURES for f in flows):
        reason = "wrong_length"
    elif any(not isinstance(x, (int, float)) or isinstance(x, bool) for f in flows for x in f):
        reason = "non_numeric"
    elif any(not math.isfinite(x) for f in flows for x in f):
        reason = "non_finite"
    return reason, len(flows), flows


def test_whole_table_matches_python_json(spark, data_root):
    import os
    from flowsentry.sources.tables import read_table
    for folder in ("sf0.01", "odd"):
        req = read_table(spark, os.path.join(data_root, folder), "flow_requests").dropDuplicates(["request_id"])
        rows = req.select("request_id", "endpoint", "payload").collect()
        got = {r["request_id"]: r for r in P.validate_requests(req).collect()}
        flows = {(r["request_id"], r["position"]): r["features"] for r in P.valid_flows(req).collect()}
        assert len(got) == len(rows)
        n_valid_flows = 0
        for r in rows:
            reason, n, parsed = _expected(r["endpoint"], r["payload"])
            g = got[r["request_id"]]
            assert (g["reason"], g["n_flows"]) == (reason, n), r["payload"][:120]
            if reason is None:
                for i, f in enumerate(parsed):
                    assert flows[(r["request_id"], i)] == [float(x) for x in f]
                    n_valid_flows += 1
        assert n_valid_flows == len(flows)


def test_only_validated_arrays_become_flows(spark):
    # made-up bodies: both keys at once, a quoted number token, and a bare one
    good, short = [float(i) for i in range(32)], [1.0, 2.0]
    bodies = [(1, P.BATCH_ENDPOINT, json.dumps({"features": short, "flows": [{"features": good}]})),
              (2, "/predict", json.dumps({"features": ["NaN", *good[1:]]})), (3, "/predict", json.dumps({"features": [float("nan"), *good[1:]]}))]
    df = spark.createDataFrame(bodies, "request_id long, endpoint string, payload string").withColumn("received_at", F.lit(None).cast("timestamp"))
    assert {r.request_id: r.reason for r in P.validate_requests(df).collect()} == {1: None, 2: "non_numeric", 3: "non_finite"}
    assert [(r.request_id, r.position, r.features) for r in P.valid_flows(df).collect()] == [(1, 0, good)]


def test_no_filter_parses_a_body_again(spark):
    requests = spark.createDataFrame([(1, "/predict", None, "{}")], "request_id long, endpoint string, received_at timestamp, payload string")
    for jobs in (P.valid_flows(requests), P.validate_requests(requests).where("NOT valid"), P.scan_flows(requests)):
        plan = jobs._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert not [line for line in plan if "Filter" in line and ("from_json" in line or "parse_json" in line)]
