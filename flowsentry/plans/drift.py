"""Drift jobs: the fixed training baseline, the recent window of valid live
flows, the per-feature tests, the whole drift check and the whole-table screen."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import drift as D
from ..sources import payloads as P
from ..session import work_path
from ..sources.tables import read_table
from .common import load_clean, sql_clean_cte

BASELINE_ROWS = 1000
RECENT_ROWS = 500


def unique_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests with each request_id once (repeats are identical deliveries)."""
    return read_table(spark, tables_dir, "flow_requests").dropDuplicates(["request_id"])


def drift_baseline(spark: SparkSession, tables_dir: str, n: int = BASELINE_ROWS) -> DataFrame:
    """The n cleaned, unscaled flows with the smallest flow_id."""
    clean, st = load_clean(spark, tables_dir)
    return D.baseline_sample(clean, st.features, n)


DRIFT_BASELINE_SQL = f"WITH {sql_clean_cte()} SELECT DISTINCT ON (flow_id) * EXCLUDE (captured_at, source_file, sensor, src_addr, label) FROM clean ORDER BY flow_id LIMIT 1000"


def recent_flows(spark: SparkSession, tables_dir: str, n: int = RECENT_ROWS) -> DataFrame:
    """The last n valid flows as sent, newest first by arrival, request and position."""
    return D.recent_window(P.valid_flows(unique_requests(spark, tables_dir)), n)


# Valid flows in DuckDB terms: every flow an array of exactly 32 finite JSON numbers.
_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE')"
RECENT_FLOWS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, endpoint, received_at, payload FROM flow_requests),
p AS (SELECT request_id, received_at, CASE WHEN endpoint = '/predict/batch' THEN 'flows' ELSE 'features' END AS k,
             CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM r),
f AS (SELECT request_id, received_at, 0 AS position, json_extract(j, '$.features') AS arr
      FROM p WHERE k = 'features' AND json_type(j, '$.features') = 'ARRAY'
      UNION ALL
      SELECT request_id, received_at, (u.i - 1)::INTEGER AS position, json_extract(j, '$.flows[' || (u.i - 1) || '].features')
      FROM p, LATERAL (SELECT unnest(range(1, json_array_length(j, '$.flows')::BIGINT + 1)) AS i) u
      WHERE k = 'flows' AND json_type(j, '$.flows') = 'ARRAY'),
bad AS (SELECT DISTINCT request_id FROM f
        WHERE arr IS NULL OR json_type(arr) <> 'ARRAY' OR json_array_length(arr) <> 32
           OR EXISTS (SELECT 1 FROM unnest(range(32)) t(e) WHERE json_type(arr, '$[' || e || ']') NOT IN {_NUMERIC}
                      OR NOT isfinite(json_extract(arr, '$[' || e || ']')::DOUBLE))),
good AS (SELECT * FROM f WHERE request_id NOT IN (SELECT request_id FROM bad)
           AND request_id IN (SELECT request_id FROM p WHERE j IS NOT NULL))
SELECT request_id, position, received_at,
       list_transform(range(32), lambda e: json_extract(arr, '$[' || e || ']')::DOUBLE) AS features
FROM good ORDER BY received_at DESC, request_id DESC, position DESC LIMIT 500"""


def samples(spark: SparkSession, tables_dir: str):
    clean, st = load_clean(spark, tables_dir)
    base = D.baseline_sample(clean, st.features, BASELINE_ROWS).cache()
    cur = D.recent_window(P.valid_flows(unique_requests(spark, tables_dir)), RECENT_ROWS).cache()
    return base, cur, st.features


def _long(spark, tables_dir):
    base, cur, feats = samples(spark, tables_dir)
    return D.long_form(base, cur, feats), base, cur, feats


def drift_ks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sample KS statistic, exact p-value and verdict per feature."""
    long, *_ = _long(spark, tables_dir)
    return D.ks_test(long).orderBy("fi").drop("fi")


def drift_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square goodness of fit of current counts to baseline shares per feature."""
    long, *_ = _long(spark, tables_dir)
    return D.chi_square_test(long).orderBy("fi").drop("fi")


def drift_proportion_z(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled two-proportion z test on the largest value per feature."""
    long, *_ = _long(spark, tables_dir)
    return D.proportion_z_test(long).orderBy("fi").drop("fi")


def drift_by_feature(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Per-feature verdict with the test chosen by distinct values, written as a report table."""
    long, *_ = _long(spark, tables_dir)
    out = D.drift_by_feature(long).drop("fi")
    report_path = report_path or work_path(spark, "drift", "reports", unique=True)
    out.write.parquet(report_path)
    return spark.read.parquet(report_path)


def drift_check(spark: SparkSession, tables_dir: str, report_path: str | None = None,
                checks_path: str | None = None) -> DataFrame:
    """Whole drift job: baseline vs recent window, one summary row with a status.

    Writes the per-feature report, and appends the flag and drifted count with
    the check time to a table of drift checks (the gauges a dashboard reads).
    """
    long, base, cur, feats = _long(spark, tables_dir)
    nb, nc = base.count(), cur.count()
    per = None
    if nb > 0 and nc >= D.MIN_CURRENT:
        per = D.drift_by_feature(long)
        report_path = report_path or work_path(spark, "drift", "reports", unique=True)
        per.write.parquet(report_path)
        per = spark.read.parquet(report_path)
    summary = D.drift_summary(per, nb, nc, len(feats))
    checks_path = checks_path or work_path(spark, "drift", "checks")
    summary.withColumn("checked_at", F.current_timestamp()).write.mode("append").parquet(checks_path)
    return summary


def drift_ks_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate KS distance per feature between all cleaned captures and all valid live flows."""
    clean, st = load_clean(spark, tables_dir)
    flows = P.valid_flows(unique_requests(spark, tables_dir))
    # parsed once: the sketch pass and the counting pass both read the current side
    cur = flows.select(*[F.col("features")[i].alias(c) for i, c in enumerate(st.features)]).persist()
    return D.approx_ks(clean.select(st.features), cur, st.features)


def feature_bin_edges(spark: SparkSession, tables_dir: str, bins: int = 256) -> DataFrame:
    """Approximate quantile bin edges of every cleaned feature for histogram training."""
    clean, st = load_clean(spark, tables_dir)
    return D.bin_edges(clean, st.features, bins)


_SQL_BODIES = """r AS (SELECT DISTINCT ON (request_id) request_id, endpoint, received_at, payload FROM flow_requests),
p AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j,
             CASE WHEN endpoint = '/predict/batch' THEN 'flows' ELSE 'features' END AS k FROM r)"""
_SQL_NUMBER = "json_type(arr, '$[' || e || ']') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

JSON_FLOW_SCAN_SQL = f"""WITH {_SQL_BODIES},
f AS (SELECT request_id, 0 AS position, endpoint, received_at, json_extract(j, '$.features') AS arr
      FROM p WHERE j IS NOT NULL AND json_exists(j, '$.features')
      UNION ALL
      SELECT request_id, u.i - 1, endpoint, received_at, json_extract(j, '$.flows[' || (u.i - 1) || '].features')
      FROM p, LATERAL (SELECT unnest(range(1, json_array_length(j, '$.flows')::BIGINT + 1)) AS i) u
      WHERE j IS NOT NULL AND NOT json_exists(j, '$.features') AND json_type(j, '$.flows') = 'ARRAY')
SELECT request_id, position::INTEGER AS position, endpoint, received_at,
  CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr)::INTEGER END AS n_values,
  CASE WHEN json_type(arr) = 'ARRAY' THEN list_transform(range(json_array_length(arr)::BIGINT),
    lambda e: CASE WHEN {_SQL_NUMBER} THEN json_extract(arr, '$[' || e || ']')::DOUBLE END) END AS features
FROM f"""

VALIDATE_FLOWS_SQL = f"""WITH {_SQL_BODIES},
v AS (SELECT request_id, endpoint, j, k, coalesce(json_type(j, '$.' || k) = 'ARRAY', false) AS has_key FROM p),
f AS (SELECT request_id, json_extract(j, '$.features') AS arr FROM v WHERE has_key AND k = 'features'
      UNION ALL
      SELECT request_id, json_extract(j, '$.flows[' || (u.i - 1) || '].features')
      FROM v, LATERAL (SELECT unnest(range(1, json_array_length(j, '$.flows')::BIGINT + 1)) AS i) u
      WHERE has_key AND k = 'flows'),
g AS (SELECT request_id, count(*) AS n,
        bool_or(arr IS NULL OR json_type(arr) <> 'ARRAY') AS missing,
        bool_or(json_type(arr) = 'ARRAY' AND json_array_length(arr) <> 32) AS wrong,
        bool_or(json_type(arr) = 'ARRAY' AND EXISTS (SELECT 1 FROM unnest(range(json_array_length(arr)::BIGINT)) t(e)
                WHERE NOT {_SQL_NUMBER})) AS nonnum,
        bool_or(json_type(arr) = 'ARRAY' AND EXISTS (SELECT 1 FROM unnest(range(json_array_length(arr)::BIGINT)) t(e)
                WHERE {_SQL_NUMBER} AND NOT isfinite(json_extract(arr, '$[' || e || ']')::DOUBLE))) AS nonfin
      FROM f GROUP BY request_id),
x AS (SELECT v.request_id, v.endpoint, v.j, v.has_key, g.n, g.missing, g.wrong, g.nonnum, g.nonfin,
        CASE WHEN v.j IS NULL THEN 'malformed_json' WHEN NOT v.has_key THEN 'missing_features'
             WHEN coalesce(g.missing, false) THEN 'missing_features' WHEN coalesce(g.wrong, false) THEN 'wrong_length'
             WHEN coalesce(g.nonnum, false) THEN 'non_numeric' WHEN coalesce(g.nonfin, false) THEN 'non_finite' END
        AS reason
      FROM v LEFT JOIN g USING (request_id))
SELECT request_id, endpoint, (CASE WHEN j IS NULL OR NOT has_key THEN 0 ELSE coalesce(n, 0) END)::INTEGER AS n_flows,
       reason IS NULL AS valid, reason FROM x"""


def json_flow_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per submitted flow of each request (each request_id once)."""
    return P.scan_flows(unique_requests(spark, tables_dir))


def validate_flows(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Per request: flow count, validity and the first reason; rejected requests go to a side table."""
    out = P.validate_requests(unique_requests(spark, tables_dir))
    rejects_path = rejects_path or work_path(spark, "validation", "rejected", unique=True)
    out.where("NOT valid").write.parquet(rejects_path)
    return out
