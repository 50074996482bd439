"""Time-window operators over the access log and the monitoring samples:
request counters, rates, bucketed latency quantiles, error ratios, liveness,
drift gauges and the alert rules with hold times.

All windows are tumbling and aligned to the epoch in UTC, expressed as a
computed ``window_start`` column so the same expressions serve batch and
streaming plans.
"""
from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import window_start
from ..session import ship_package

LATENCY_BOUNDS = (0.1, 0.5, 1.0, 2.0, 5.0, 10.0)
MICROS = 1_000_000


def status_class(status: Column) -> Column:
    return F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx"))


def cumulative_buckets(value: Column, bounds=LATENCY_BOUNDS) -> list[Column]:
    """count_if(value <= bound) for each bound, then the total (+Inf)."""
    return [F.count_if(value <= F.lit(b)) for b in bounds] + [F.count(F.lit(1))]


def histogram_quantile(q: float, cum: list[Column], bounds=LATENCY_BOUNDS) -> Column:
    """Linear interpolation inside the bucket holding rank q·n of cumulative counts.

    ``cum`` holds one cumulative count per finite bound and the total last. The
    first bucket starts at 0; a rank in the +Inf bucket returns the largest
    finite bound.
    """
    n = cum[-1]
    r = F.lit(q) * n
    expr = F.lit(float(bounds[-1]))
    for i in range(len(bounds) - 1, -1, -1):
        lower = 0.0 if i == 0 else bounds[i - 1]
        below = F.lit(0) if i == 0 else cum[i - 1]
        value = F.lit(lower) + F.lit(bounds[i] - lower) * (r - below) / (cum[i] - below)
        expr = F.when(cum[i] >= r, value).otherwise(expr)
    return expr


def request_metrics(http: DataFrame, bounds=LATENCY_BOUNDS) -> DataFrame:
    counts = cumulative_buckets(F.col("duration_s"), bounds)
    return (http.groupBy("instance", "handler", "method", status_class(F.col("status")).alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("duration_s").alias("duration_sum"),
                 F.array(*counts).alias("buckets")))


def request_rate(http: DataFrame, seconds: int = 60) -> DataFrame:
    return (http.groupBy(window_start("request_ts", seconds).alias("window_start"), "instance", "handler",
                         "method", "status")
            .agg(F.count(F.lit(1)).alias("requests"))
            .withColumn("rate", F.col("requests") / F.lit(float(seconds))))


def latency_quantiles(http: DataFrame, seconds: int = 300, bounds=LATENCY_BOUNDS) -> DataFrame:
    names = [f"c{i}" for i in range(len(bounds) + 1)]
    agg = (http.groupBy(window_start("request_ts", seconds).alias("window_start"), "instance", "handler")
           .agg(*[c.alias(n) for c, n in zip(cumulative_buckets(F.col("duration_s"), bounds), names)]))
    cum = [F.col(n) for n in names]
    return agg.select("window_start", "instance", "handler", F.col(names[-1]).alias("requests"),
                      histogram_quantile(0.5, cum, bounds).alias("p50"),
                      histogram_quantile(0.95, cum, bounds).alias("p95"))


def error_ratio(http: DataFrame, seconds: int = 300) -> DataFrame:
    err = F.col("status").between(500, 599)
    return (http.groupBy(window_start("request_ts", seconds).alias("window_start"), "instance")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(err).alias("errors"))
            .withColumn("ratio", F.col("errors") / F.col("requests")))


def liveness(samples: DataFrame, seconds: int = 30) -> DataFrame:
    up = samples.where(F.col("metric") == "up")
    return (up.groupBy("instance", window_start("sampled_at", seconds).alias("window_start"))
            .agg(F.max_by("value", "sampled_at").alias("up"))
            .withColumn("down", F.col("up") == 0))


def drift_status(samples: DataFrame) -> DataFrame:
    drift = samples.where(F.col("metric").isin("drift_detected", "drifted_features"))
    latest = drift.groupBy("instance").agg(
        F.max_by(F.when(F.col("metric") == "drift_detected", F.col("value")),
                 F.when(F.col("metric") == "drift_detected", F.col("sampled_at"))).alias("drift_detected"),
        F.max_by(F.when(F.col("metric") == "drifted_features", F.col("value")),
                 F.when(F.col("metric") == "drifted_features", F.col("sampled_at"))).alias("drifted_features"))
    return latest.select(
        "instance", "drift_detected", "drifted_features",
        F.when(F.col("drift_detected") == 1, "DRIFT").otherwise("OK").alias("status"),
        F.when(F.col("drifted_features") >= 35, "red").when(F.col("drifted_features") >= 10, "yellow")
        .otherwise("green").alias("color"))


# --------------------------------------------------------------------------- alert rules

ALERT_RULES = [
    # (alertname, hold seconds, severity)
    ("APIDown", 60, "critical"),
    ("APIHighErrorRate", 120, "warning"),
    ("HighPredictionLatency", 300, "warning"),
    ("DataDriftDetected", 0, "warning"),
]
STEP_SECONDS = 30
LOOKBACK_SECONDS = 300
ERROR_RATE_LIMIT = 0.05
LATENCY_LIMIT_S = 2.0
LATENCY_HANDLER = "/predict"


def _ceil_step(ts: Column, step: int = STEP_SECONDS) -> Column:
    m = F.unix_micros(ts)
    return m + F.pmod(-m, F.lit(step * MICROS))


def _expand(slot_rows: DataFrame, step: int = STEP_SECONDS, lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Every slot contributes to the instants whose lookback (e - lookback, e] contains it."""
    k = lookback // step
    fanned = slot_rows.withColumn("__k", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    return fanned.withColumn("e", F.col("slot") + F.col("__k") * F.lit(step * MICROS)).drop("__k")


def request_slots(http: DataFrame, bounds=LATENCY_BOUNDS) -> DataFrame:
    """Requests per instance and 30-second slot, named by the instant that ends it: all, errors, and scoring ones by latency."""
    pred = F.col("handler") == LATENCY_HANDLER
    return (http.withColumn("slot", _ceil_step(F.col("request_ts")))
            .groupBy("instance", "slot")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status").between(500, 599)).alias("err"),
                 *[F.count_if(pred & (F.col("duration_s") <= F.lit(b))).alias(f"c{i}") for i, b in enumerate(bounds)],
                 F.count_if(pred).alias(f"c{len(bounds)}")))


def gauge_slots(samples: DataFrame) -> DataFrame:
    """The latest value of the alerting gauges per instance, metric and slot."""
    return (samples.where(F.col("metric").isin("up", "drift_detected"))
            .withColumn("slot", _ceil_step(F.col("sampled_at")))
            .groupBy("instance", "metric", "slot")
            .agg(F.max("sampled_at").alias("ts"), F.max_by("value", "sampled_at").alias("value")))


def alert_conditions(http: DataFrame, samples: DataFrame, first_e: int, last_e: int,
                     bounds=LATENCY_BOUNDS) -> DataFrame:
    """True alert conditions per (e, alertname, instance), e in [first_e, last_e] (epoch micros).

    Events are pre-aggregated per 30-second slot before being fanned out to the
    ten instants that see them, so the fan-out multiplies slot aggregates, not rows.
    """
    return slot_conditions(request_slots(http, bounds), gauge_slots(samples), first_e, last_e, bounds)


def slot_conditions(req_slots: DataFrame, g_slots: DataFrame, first_e: int, last_e: int, bounds=LATENCY_BOUNDS) -> DataFrame:
    """``alert_conditions`` from slots; a slot may come in several rows."""
    cnames = [f"c{i}" for i in range(len(bounds) + 1)]
    req = (_expand(req_slots).groupBy("instance", "e")
           .agg(F.sum("n").alias("n"), F.sum("err").alias("err"), *[F.sum(c).alias(c) for c in cnames]))
    p95 = histogram_quantile(0.95, [F.col(c) for c in cnames], bounds)
    req_alerts = req.select("e", "instance", F.explode(F.array(
        F.when((F.col("n") > 0) & (F.col("err") > F.lit(ERROR_RATE_LIMIT) * F.col("n")), F.lit("APIHighErrorRate")),
        F.when((F.col(cnames[-1]) > 0) & (p95 > F.lit(LATENCY_LIMIT_S)), F.lit("HighPredictionLatency")))).alias("alertname"))

    g = (_expand(g_slots).groupBy("instance", "metric", "e").agg(F.max_by("value", "ts").alias("value")))
    g_alerts = g.select("e", "instance", F.when((F.col("metric") == "up") & (F.col("value") == 0), F.lit("APIDown"))
                        .when((F.col("metric") == "drift_detected") & (F.col("value") == 1), F.lit("DataDriftDetected"))
                        .alias("alertname"))
    out = req_alerts.unionByName(g_alerts).where(F.col("alertname").isNotNull())
    return out.where((F.col("e") >= F.lit(first_e)) & (F.col("e") <= F.lit(last_e)))


def alert_states(conditions: DataFrame, step: int = STEP_SECONDS) -> DataFrame:
    """Gaps and islands over true instants: active_since and pending/firing state."""
    rules = conditions.sparkSession.createDataFrame(ALERT_RULES, "alertname string, hold int, severity string")
    w = Window.partitionBy("alertname", "instance").orderBy("e")
    isl = conditions.withColumn("grp", F.col("e") / F.lit(step * MICROS) - F.row_number().over(w))
    isl = isl.withColumn("since", F.min("e").over(Window.partitionBy("alertname", "instance", "grp")))
    return (isl.join(F.broadcast(rules), "alertname")
            .select(F.timestamp_micros("e").alias("eval_ts"), "alertname", "instance", "severity",
                    F.when(F.col("e") - F.col("since") >= F.col("hold") * F.lit(MICROS), "firing")
                    .otherwise("pending").alias("state"),
                    F.timestamp_micros("since").alias("active_since")))


def evaluation_range(http: DataFrame, samples: DataFrame, step: int = STEP_SECONDS) -> tuple[int, int] | None:
    """First and last evaluation instants: multiples of ``step`` within the data's time span."""
    a = http.agg(F.min(F.unix_micros("request_ts")), F.max(F.unix_micros("request_ts"))).first()
    b = samples.agg(F.min(F.unix_micros("sampled_at")), F.max(F.unix_micros("sampled_at"))).first()
    lows = [x for x in (a[0], b[0]) if x is not None]
    highs = [x for x in (a[1], b[1]) if x is not None]
    if not lows:
        return None
    s = step * MICROS
    lo, hi = min(lows), max(highs)
    return -((-lo) // s) * s, (hi // s) * s


def alert_rules(http: DataFrame, samples: DataFrame) -> DataFrame:
    rng = evaluation_range(http, samples)
    if rng is None:
        return http.sparkSession.createDataFrame(
            [], "eval_ts timestamp, alertname string, instance string, severity string, state string, active_since timestamp")
    return alert_states(alert_conditions(http, samples, *rng))


def inhibit(alerts: DataFrame) -> DataFrame:
    """Firing alerts without error-rate and latency alerts of an instance whose APIDown fires."""
    firing = alerts.where(F.col("state") == "firing").select("eval_ts", "alertname", "instance", "severity")
    down = firing.where(F.col("alertname") == "APIDown").select("eval_ts", "instance")
    targets = F.col("alertname").isin("APIHighErrorRate", "HighPredictionLatency")
    masked = firing.where(targets).join(down, ["eval_ts", "instance"], "left_anti")
    return firing.where(~targets).unionByName(masked)


# --------------------------------------------------------------------------- notifications

GROUP_WAIT_S = 30
GROUP_INTERVAL_S = 300
REPEAT_INTERVAL_S = 12 * 3600
#: A notice, or (without ``notified_at``) how a group stands at the end: instances last told of, when, and since when it waits.
NOTICE_SCHEMA = ("notified_at timestamp, alertname string, severity string, firing array<string>, resolved array<string>, "
                 "last bigint, since bigint")


def firing_changes(firing: DataFrame, last_e: int | None = None) -> DataFrame:
    """When an instance starts or stops firing (``begins``), by alert name and severity, up to ``last_e``."""
    step = F.lit(STEP_SECONDS * MICROS)
    own = Window.partitionBy("alertname", "severity", "instance").orderBy("e")
    rows = firing.select("alertname", "severity", "instance", F.unix_micros("eval_ts").alias("e")).distinct()
    rows = rows.withColumn("before", F.lag("e").over(own)).withColumn("after", F.lead("e").over(own))
    begins = F.when(F.col("before").isNull() | (F.col("e") - F.col("before") > step), F.struct("e", F.lit(True).alias("begins")))
    ends = F.when(F.col("after").isNull() | (F.col("after") - F.col("e") > step), F.struct((F.col("e") + step).alias("e"), F.lit(False).alias("begins")))
    changes = rows.select("alertname", "severity", "instance", F.explode(F.array_compact(F.array(begins, ends))).alias("c")).select(
        "alertname", "severity", "instance", "c.e", "c.begins")
    return changes if last_e is None else changes.where(F.col("e") <= last_e)


def _notices(first_e: int, last_e: int):
    """The notices of one group from its changes, going from one change or timer to the next."""
    wait, interval, repeat = (s * MICROS for s in (GROUP_WAIT_S, GROUP_INTERVAL_S, REPEAT_INTERVAL_S))

    def run(key, changes: pd.DataFrame, stands: pd.DataFrame) -> pd.DataFrame:
        told, last, since, firing, out = set(), None, None, set(), []
        for row in stands.itertuples():
            told, last, since = set(row.firing), *(None if pd.isna(x) else int(x) for x in (row.last, row.since))
        at = {first_e: []}
        for row in changes.itertuples():
            at.setdefault(row.e, []).append((row.begins, row.instance))
        times = sorted(at)
        for now, until in zip(times, [*times[1:], last_e + 1]):
            for begins, instance in at[now]:
                (firing.add if begins else firing.discard)(instance)
            while firing or last is not None:
                if last is None:
                    since = now if since is None else since
                due = max(now, since + wait if last is None else last + (repeat if firing == told else interval))
                if due >= until:
                    break
                out.append((due, sorted(firing), sorted(told - firing), None, None))
                told, last, since = set(firing), due if firing else None, None
            if not firing and last is None:
                since = None
        out.append((None, sorted(told), [], last, since))
        notices = pd.DataFrame(out, columns=["notified_at", "firing", "resolved", "last", "since"]).astype({"last": "Int64", "since": "Int64"})
        notices["notified_at"] = pd.to_datetime(notices["notified_at"], unit="us", utc=True)
        return notices.assign(alertname=key[0], severity=key[1])[[f.split()[0] for f in NOTICE_SCHEMA.split(", ")]]
    return run


def notify_groups(changes: DataFrame, first_e: int, last_e: int, stands: DataFrame | None = None) -> DataFrame:
    """Notices of each (alertname, severity) at the instants from ``first_e`` to ``last_e``, and how each group stands then.

    ``stands`` continues an earlier range. A group's task only reads changes, not instants.
    """
    ship_package(changes.sparkSession)
    stands = changes.sparkSession.createDataFrame([], NOTICE_SCHEMA) if stands is None else stands
    return changes.groupBy("alertname", "severity").cogroup(stands.groupBy("alertname", "severity")).applyInPandas(_notices(first_e, last_e), NOTICE_SCHEMA)


def group_notifications(firing: DataFrame, first_e: int | None = None, last_e: int | None = None) -> DataFrame:
    """Grouped notifications from firing alerts: the first notice after the group wait, changes at most
    every group interval, repeats after the repeat interval. A notice lists the instances
    that fire, and those that no longer do since the notice before.

    Without a range, groups are followed until all is resolved.
    """
    ends = firing.agg(F.min(F.unix_micros("eval_ts")), F.max(F.unix_micros("eval_ts"))).first()
    if ends[0] is None:
        return firing.sparkSession.createDataFrame([], NOTICE_SCHEMA).drop("last", "since")
    first_e = ends[0] if first_e is None else first_e
    end = ends[1] + (GROUP_INTERVAL_S + STEP_SECONDS) * MICROS if last_e is None else last_e
    return notify_groups(firing_changes(firing, last_e), first_e, end).where("notified_at IS NOT NULL").drop("last", "since")
