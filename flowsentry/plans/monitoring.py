"""Monitoring jobs over the access log and the scraped metric samples."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import monitoring as M
from ..sources.tables import read_table

_B = M.LATENCY_BOUNDS


def _http(spark, tables_dir):
    return read_table(spark, tables_dir, "http_requests")


def _samples(spark, tables_dir):
    return read_table(spark, tables_dir, "metric_samples")


def sql_quantile(q: float, cum: list[str]) -> str:
    """DuckDB form of histogram_quantile over cumulative count columns (total last)."""
    n = cum[-1]
    expr = f"{_B[-1]}"
    for i in range(len(_B) - 1, -1, -1):
        lower = 0.0 if i == 0 else _B[i - 1]
        below = "0" if i == 0 else cum[i - 1]
        val = f"({lower} + {_B[i] - lower} * ({q} * {n} - {below}) / ({cum[i]} - {below}))"
        expr = f"CASE WHEN {cum[i]} >= {q} * {n} THEN {val} ELSE {expr} END"
    return expr


def request_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, duration sum and cumulative duration buckets per instance, handler, method, status class."""
    return M.request_metrics(_http(spark, tables_dir))


REQUEST_METRICS_SQL = ("SELECT instance, handler, method, left(status::VARCHAR, 1) || 'xx' AS status_class, "
                       "count(*)::BIGINT AS requests, sum(duration_s)::DOUBLE AS duration_sum, ["
                       + ", ".join(f"count(*) FILTER (WHERE duration_s <= {b})" for b in _B)
                       + ", count(*)]::BIGINT[] AS buckets FROM http_requests GROUP BY ALL")


def request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per second per series over tumbling one-minute windows."""
    return M.request_rate(_http(spark, tables_dir))


REQUEST_RATE_SQL = """SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(request_ts) // 60000000) * 60000000)) AS window_start, instance, handler,
  method, status, count(*)::BIGINT AS requests, count(*) / 60.0 AS rate FROM http_requests GROUP BY ALL"""


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p50 and p95 latency per instance and handler over 5-minute windows, from buckets."""
    return M.latency_quantiles(_http(spark, tables_dir))


_CUM = [f"c{i}" for i in range(len(_B) + 1)]
LATENCY_QUANTILES_SQL = (
    "WITH a AS (SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(request_ts) // 300000000) * 300000000)) AS window_start, instance, handler, "
    + ", ".join(f"count(*) FILTER (WHERE duration_s <= {b}) AS c{i}" for i, b in enumerate(_B))
    + f", count(*) AS c{len(_B)} FROM http_requests GROUP BY ALL) "
    f"SELECT window_start, instance, handler, c{len(_B)}::BIGINT AS requests, "
    f"({sql_quantile(0.5, _CUM)})::DOUBLE AS p50, ({sql_quantile(0.95, _CUM)})::DOUBLE AS p95 FROM a")


def error_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of 5xx answers per instance over 5-minute windows."""
    return M.error_ratio(_http(spark, tables_dir))


ERROR_RATIO_SQL = """SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(request_ts) // 300000000) * 300000000)) AS window_start, instance,
  count(*)::BIGINT AS requests, count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS errors,
  (count(*) FILTER (WHERE status BETWEEN 500 AND 599))::DOUBLE / count(*) AS ratio FROM http_requests GROUP BY ALL"""


def liveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest probe result per instance and 30-second window."""
    return M.liveness(_samples(spark, tables_dir))


LIVENESS_SQL = """SELECT instance, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(sampled_at) // 30000000) * 30000000)) AS window_start,
  arg_max(value, sampled_at) AS up, arg_max(value, sampled_at) = 0 AS down
FROM metric_samples WHERE metric = 'up' GROUP BY ALL"""


def drift_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest drift flag and drifted-feature count per instance, with dashboard status and colour."""
    return M.drift_status(_samples(spark, tables_dir))


DRIFT_STATUS_SQL = """WITH i AS (SELECT DISTINCT instance FROM metric_samples WHERE metric IN ('drift_detected', 'drifted_features')),
d AS (SELECT instance, arg_max(value, sampled_at) AS v FROM metric_samples WHERE metric = 'drift_detected' GROUP BY ALL),
f AS (SELECT instance, arg_max(value, sampled_at) AS v FROM metric_samples WHERE metric = 'drifted_features' GROUP BY ALL)
SELECT i.instance, d.v AS drift_detected, f.v AS drifted_features,
  CASE WHEN d.v = 1 THEN 'DRIFT' ELSE 'OK' END AS status,
  CASE WHEN f.v >= 35 THEN 'red' WHEN f.v >= 10 THEN 'yellow' ELSE 'green' END AS color
FROM i LEFT JOIN d USING (instance) LEFT JOIN f USING (instance)"""


def alert_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four alert rules evaluated every 30 s per instance with hold times."""
    return M.alert_rules(_http(spark, tables_dir), _samples(spark, tables_dir))


_PCUM = [f"p{i}" for i in range(len(_B) + 1)]
#: Columns p0, p1, ...: scoring requests up to each latency bound, then all of them.
SQL_LATENCY_COUNTS = (", ".join(f"count(*) FILTER (WHERE handler = '/predict' AND duration_s <= {b}) AS p{i}" for i, b in enumerate(_B))
                      + f", count(*) FILTER (WHERE handler = '/predict') AS p{len(_B)}")
SQL_ALERTS = (
    """h AS (SELECT epoch_us(request_ts) AS t, instance, handler, status, duration_s FROM http_requests),
m AS (SELECT epoch_us(sampled_at) AS t, instance, metric, value FROM metric_samples),
rng AS (SELECT (ceil(min(t) / 30000000.0) * 30000000)::BIGINT AS lo, (floor(max(t) / 30000000.0) * 30000000)::BIGINT AS hi
        FROM (SELECT t FROM h UNION ALL SELECT t FROM m)),
ev AS (SELECT unnest(range(lo, hi + 1, 30000000)) AS e FROM rng),
inst AS (SELECT instance FROM h UNION SELECT instance FROM m),
req AS (SELECT ev.e, h.instance, count(*) AS n, count(*) FILTER (WHERE h.status BETWEEN 500 AND 599) AS err, """
    + SQL_LATENCY_COUNTS + f"""
        FROM ev JOIN h ON h.t > ev.e - 300000000 AND h.t <= ev.e GROUP BY ALL),
g AS (SELECT ev.e, m.instance, m.metric, arg_max(m.value, m.t) AS v
      FROM ev JOIN m ON m.t > ev.e - 300000000 AND m.t <= ev.e WHERE m.metric IN ('up', 'drift_detected') GROUP BY ALL),
cond AS (
  SELECT e, instance, 'APIHighErrorRate' AS alertname FROM req WHERE n > 0 AND err > 0.05 * n
  UNION ALL SELECT e, instance, 'HighPredictionLatency' FROM req WHERE p{len(_B)} > 0 AND ({sql_quantile(0.95, _PCUM)}) > 2.0
  UNION ALL SELECT e, instance, 'APIDown' FROM g WHERE metric = 'up' AND v = 0
  UNION ALL SELECT e, instance, 'DataDriftDetected' FROM g WHERE metric = 'drift_detected' AND v = 1),
rules AS (SELECT * FROM (VALUES ('APIDown', 60, 'critical'), ('APIHighErrorRate', 120, 'warning'),
          ('HighPredictionLatency', 300, 'warning'), ('DataDriftDetected', 0, 'warning')) t(alertname, hold, severity)),
isl AS (SELECT *, e // 30000000 - row_number() OVER (PARTITION BY alertname, instance ORDER BY e) AS grp FROM cond),
st AS (SELECT *, min(e) OVER (PARTITION BY alertname, instance, grp) AS since FROM isl),
alerts AS (SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(st.e)) AS eval_ts, st.alertname, st.instance, rules.severity,
  CASE WHEN st.e - st.since >= rules.hold * 1000000 THEN 'firing' ELSE 'pending' END AS state,
  (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(st.since)) AS active_since FROM st JOIN rules USING (alertname))""")

ALERT_RULES_SQL = f"WITH {SQL_ALERTS} SELECT * FROM alerts"


def inhibit_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing alerts, minus error-rate and latency alerts of instances whose APIDown fires."""
    return M.inhibit(alert_rules(spark, tables_dir))


INHIBIT_ALERTS_SQL = f"""WITH {SQL_ALERTS},
f AS (SELECT eval_ts, alertname, instance, severity FROM alerts WHERE state = 'firing')
SELECT * FROM f WHERE alertname NOT IN ('APIHighErrorRate', 'HighPredictionLatency')
   OR NOT EXISTS (SELECT 1 FROM f d WHERE d.alertname = 'APIDown' AND d.eval_ts = f.eval_ts AND d.instance = f.instance)"""


def group_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications per (alertname, severity) group from the firing, non-inhibited alerts."""
    span = M.evaluation_range(_http(spark, tables_dir), _samples(spark, tables_dir))
    return M.group_notifications(inhibit_alerts(spark, tables_dir), *(span or ()))
