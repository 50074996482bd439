"""Jobs over the prediction log of the serving instances."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import window_start
from ..operators import cleaning as C
from ..operators import serving as S
from ..sources.tables import read_table
from ..sources.payloads import N_FEATURES, validate_requests
from .common import class_order, distinct_flows, load_class_levels, with_threat_level
from .drift import VALIDATE_FLOWS_SQL, unique_requests
from .evaluation import unique_log

UNIQUE_LOG_SQL = "(SELECT DISTINCT ON (log_id) * FROM prediction_log)"


def _served(spark, tables_dir):
    return unique_log(spark, tables_dir, F.col("served") & F.col("prediction").isNotNull())


def prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served predictions per class and threat level."""
    counts = _served(spark, tables_dir).groupBy("prediction").agg(F.count(F.lit(1)).alias("predictions"))
    return with_threat_level(counts, load_class_levels(spark, tables_dir), "prediction") \
        .select("prediction", "threat_level", "predictions")


PREDICTION_COUNTS_SQL = f"""SELECT p.prediction, coalesce(c.threat_level, 'HIGH') AS threat_level, count(*)::BIGINT AS predictions
FROM {UNIQUE_LOG_SQL} p LEFT JOIN class_levels c ON c.class_name = p.prediction
WHERE p.served AND p.prediction IS NOT NULL GROUP BY ALL"""


def confidence_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative histogram of served confidence at fixed bounds, with sum and count."""
    served = unique_log(spark, tables_dir, F.col("served") & F.col("confidence").isNotNull())
    return S.confidence_histogram(served)


CONFIDENCE_HISTOGRAM_SQL = f"""WITH s AS (SELECT confidence FROM {UNIQUE_LOG_SQL} WHERE served AND confidence IS NOT NULL),
b AS (SELECT * FROM (VALUES ('0.5', 0.5::DOUBLE), ('0.7', 0.7), ('0.8', 0.8), ('0.9', 0.9), ('0.95', 0.95),
                            ('0.99', 0.99), ('1.0', 1.0), ('+Inf', 'inf'::DOUBLE)) t(le, bound))
SELECT b.le, (SELECT count(*) FROM s WHERE confidence <= b.bound)::BIGINT AS cumulative_count,
       (SELECT count(*) FROM s)::BIGINT AS observations, coalesce((SELECT sum(confidence) FROM s), 0.0)::DOUBLE AS confidence_sum
FROM b"""


def ab_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows scored per role and model version, with served and failed counts."""
    return S.ab_counts(unique_log(spark, tables_dir))


AB_COUNTS_SQL = f"""SELECT role, model_version, count(*)::BIGINT AS flows, count(*) FILTER (WHERE served)::BIGINT AS served,
  count(*) FILTER (WHERE prediction IS NULL)::BIGINT AS failed FROM {UNIQUE_LOG_SQL} GROUP BY ALL"""


def confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top class probability rounded to 4 places and its first index, per logged prediction."""
    log = unique_log(spark, tables_dir, F.col("probabilities").isNotNull(), ["log_id", "probabilities"])
    return log.select("log_id", S.top_index(F.col("probabilities")).alias("predicted_index"),
                      F.round(F.array_max("probabilities"), 4).alias("confidence"))


CONFIDENCE_SQL = f"""SELECT log_id, (list_position(probabilities, list_max(probabilities)) - 1)::INTEGER AS predicted_index,
  round(list_max(probabilities), 4)::DOUBLE AS confidence FROM {UNIQUE_LOG_SQL} WHERE probabilities IS NOT NULL"""


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the first largest probability and its class name in class order."""
    classes = class_order(spark, tables_dir)
    log = unique_log(spark, tables_dir, F.col("probabilities").isNotNull(), ["log_id", "probabilities"])
    idx = S.top_index(F.col("probabilities"))
    return log.select("log_id", idx.alias("predicted_index"), C.decode_column(idx, classes).alias("class_name"))


DECODE_LABELS_SQL = f"""WITH names AS (SELECT class_name, (row_number() OVER (ORDER BY class_name COLLATE "binary") - 1)::INTEGER AS i FROM class_levels),
l AS (SELECT log_id, (list_position(probabilities, list_max(probabilities)) - 1)::INTEGER AS predicted_index
      FROM {UNIQUE_LOG_SQL} WHERE probabilities IS NOT NULL)
SELECT l.log_id, l.predicted_index, n.class_name FROM l LEFT JOIN names n ON n.i = l.predicted_index"""


def threat_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threat level of every logged prediction by exact class-name match; unknown is HIGH."""
    log = unique_log(spark, tables_dir, F.col("prediction").isNotNull(), ["log_id", "prediction"])
    return with_threat_level(log, load_class_levels(spark, tables_dir), "prediction")


THREAT_LEVEL_SQL = f"""SELECT p.log_id, p.prediction, coalesce(c.threat_level, 'HIGH') AS threat_level
FROM {UNIQUE_LOG_SQL} p LEFT JOIN class_levels c ON c.class_name = p.prediction WHERE p.prediction IS NOT NULL"""


def champion_challenger_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the shadow challenger agrees with the champion, per champion prediction."""
    return S.agreement(unique_log(spark, tables_dir))


CHAMPION_CHALLENGER_AGREEMENT_SQL = f"""WITH l AS (SELECT CASE WHEN flow_id IS NOT NULL THEN 'f' || flow_id ELSE 'r' || request_id || ':' || flow_index END AS k,
  role, prediction FROM {UNIQUE_LOG_SQL} WHERE prediction IS NOT NULL)
SELECT a.prediction, count(*)::BIGINT AS pairs, count(*) FILTER (WHERE a.prediction = b.prediction)::BIGINT AS agreements,
  (count(*) FILTER (WHERE a.prediction = b.prediction))::DOUBLE / count(*) AS agreement_rate
FROM l a JOIN l b ON a.k = b.k AND a.role = 'champion' AND b.role = 'challenger' GROUP BY a.prediction"""


def prediction_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served predictions per second by class and threat level over 5-minute windows."""
    served = _served(spark, tables_dir)
    agg = served.groupBy(window_start("scored_at", 300).alias("window_start"), "prediction") \
        .agg(F.count(F.lit(1)).alias("predictions"))
    out = with_threat_level(agg, load_class_levels(spark, tables_dir), "prediction")
    return out.select("window_start", "prediction", "threat_level", "predictions",
                      (F.col("predictions") / 300.0).alias("rate"))


PREDICTION_RATE_SQL = f"""SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(p.scored_at) // 300000000) * 300000000)) AS window_start, p.prediction,
  coalesce(c.threat_level, 'HIGH') AS threat_level, count(*)::BIGINT AS predictions, count(*) / 300.0 AS rate
FROM {UNIQUE_LOG_SQL} p LEFT JOIN class_levels c ON c.class_name = p.prediction
WHERE p.served AND p.prediction IS NOT NULL GROUP BY ALL"""


def attack_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack flows of each source host, gathered into incidents by the time between them.

    An attack flow is a captured flow with a served prediction whose level isn't LOW.
    """
    served = _served(spark, tables_dir).where("flow_id IS NOT NULL").select("flow_id", "prediction").distinct()
    graded = with_threat_level(served, load_class_levels(spark, tables_dir), "prediction").where("threat_level != 'LOW'")
    flows = distinct_flows(read_table(spark, tables_dir, "flow_records").select("flow_id", "captured_at", "src_addr", "dst_port"))
    return S.incidents(graded.join(flows, "flow_id"))


ATTACK_INCIDENTS_SQL = """WITH attacks AS (
  SELECT DISTINCT p.flow_id, p.prediction, list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], coalesce(c.threat_level, 'HIGH')) AS rank
  FROM prediction_log p LEFT JOIN class_levels c ON c.class_name = p.prediction
  WHERE p.served AND p.prediction IS NOT NULL AND coalesce(c.threat_level, 'HIGH') <> 'LOW'),
flows AS (SELECT DISTINCT ON (flow_id) flow_id, src_addr, captured_at, dst_port FROM flow_records WHERE flow_id IN (SELECT flow_id FROM attacks)),
gaps AS (SELECT *, CASE WHEN captured_at - lag(captured_at) OVER (PARTITION BY src_addr ORDER BY captured_at, flow_id) <= INTERVAL 5 MINUTE
                        THEN 0 ELSE 1 END AS opens FROM flows),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY src_addr ORDER BY captured_at, flow_id) AS incident FROM gaps)
SELECT src_addr, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(DISTINCT flow_id)::BIGINT AS flows,
  count(DISTINCT dst_port)::BIGINT AS ports, list_sort(list(DISTINCT prediction)) AS predictions,
  ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][max(rank)] AS threat_level
FROM numbered JOIN attacks USING (flow_id) GROUP BY src_addr, incident"""


def request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose flows were not all answered exactly once: which positions to replay, and surplus answers.

    A rejected request has no flows, so every answer to it is surplus. Requests known
    only from the prediction log are listed too.
    """
    requests = validate_requests(unique_requests(spark, tables_dir), N_FEATURES, "received_at").select(
        "request_id", "endpoint", "received_at", F.when(F.col("valid"), F.col("n_flows")).otherwise(0).alias("flows"))
    complete = F.col("served") & F.col("request_id").isNotNull() & F.col("flow_index").isNotNull() & F.col("prediction").isNotNull()
    answers = (unique_log(spark, tables_dir, complete).groupBy("request_id", "flow_index").agg(F.count("*").alias("n"))
               .groupBy("request_id").agg(F.sum("n").alias("answers"), F.collect_list("flow_index").alias("answered")))
    flows = F.coalesce("flows", F.lit(0))
    none = F.array().cast("array<int>")
    positions = F.when(flows > 0, F.sequence(F.lit(0), flows - 1)).otherwise(none)
    missing = F.array_except(positions, F.coalesce("answered", none))
    surplus = F.coalesce("answers", F.lit(0)) - flows + F.size("missing")
    return (requests.join(answers, "request_id", "full").withColumn("missing", missing)
            .select("request_id", "endpoint", "received_at", flows.alias("flows"), "missing", surplus.cast("long").alias("surplus"))
            .where((F.size("missing") > 0) | (F.col("surplus") > 0)))


REQUEST_AUDIT_SQL = f"""WITH v AS ({VALIDATE_FLOWS_SQL}),
r AS (SELECT v.request_id, v.endpoint, q.received_at, CASE WHEN valid THEN n_flows ELSE 0 END AS flows
      FROM v JOIN (SELECT DISTINCT ON (request_id) request_id, received_at FROM flow_requests) q USING (request_id)),
a AS (SELECT request_id, list(DISTINCT flow_index) AS answered, count(*) AS answers FROM {UNIQUE_LOG_SQL}
      WHERE served AND request_id IS NOT NULL AND flow_index IS NOT NULL AND prediction IS NOT NULL GROUP BY request_id),
j AS (SELECT request_id, endpoint, received_at, coalesce(flows, 0)::INTEGER AS flows, coalesce(answers, 0) AS answers,
             list_filter(range(coalesce(flows, 0)), lambda i: NOT list_contains(coalesce(answered, []), i))::INTEGER[] AS missing
      FROM r FULL JOIN a USING (request_id))
SELECT request_id, endpoint, received_at, flows, missing, (answers - flows + len(missing))::BIGINT AS surplus
FROM j WHERE len(missing) > 0 OR answers - flows + len(missing) > 0"""
