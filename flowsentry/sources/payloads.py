"""Scoring payloads: JSON bodies of single (``{"features": [...]}``) or batched
(``{"flows": [{"features": [...]}, ...]}``) requests, parsed into one row per flow
and validated per request. Parsing stays in the JVM: ``from_json`` for the body
and the number arrays, and the VARIANT type only for arrays that hold a
non-number entry.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FEATURES = 32
BATCH_ENDPOINT = "/predict/batch"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")
_SPECIAL = ("NaN", "Infinity", "-Infinity")


def body_map(payload: Column) -> Column:
    """The top-level object as name -> raw JSON text; null when the body does not parse."""
    # Below, a quoted "NaN" can't be told from the bare token any more, so such entries become null here.
    unquoted = F.regexp_replace(payload, r'(?<=[\[,])\s*"\s*[+-]?(NaN|INF|Infinity)\s*"\s*(?=[,\]])', "null")
    return F.from_json(unquoted, "map<string,string>")


def is_json_array(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("["), F.lit(False))


def number_array(text: Column) -> Column:
    """A JSON array text as array<double>.

    Numbers (including the NaN, Infinity and -Infinity tokens) become doubles; a
    null, string or any other entry becomes null. Non-array text gives null.
    """
    strict = F.from_json(text, "array<double>")
    elems = F.try_parse_json(text).cast("array<variant>")

    def one(e: Column) -> Column:
        kind = F.schema_of_variant(e)
        numeric = F.lit(False)
        for t in _NUMERIC_TYPES:
            numeric = numeric | kind.startswith(t)
        as_text = F.try_variant_get(e, "$", "string")
        return (F.when(numeric, F.try_variant_get(e, "$", "double"))
                .when((kind == "STRING") & as_text.isin(*_SPECIAL), as_text.cast("double")))

    loose = F.transform(elems, one)
    return F.when(~is_json_array(text), F.lit(None).cast("array<double>")).otherwise(F.coalesce(strict, loose))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Per request: kind of body and the list of flow texts.

    Adds ``body`` (map or null), ``flow_texts`` (array of the raw features text of
    each flow, null entries for elements without features), and ``body_key``
    ('features', 'flows' or null).
    """
    body = body_map(F.col("payload"))
    flows_elems = F.from_json(body["flows"], "array<string>")
    feat_of = F.transform(flows_elems, lambda e: F.from_json(e, "map<string,string>")["features"])
    return (requests.withColumn("body", body)
            .withColumn("body_key", F.when(F.map_contains_key(body, "features"), "features")
                        .when(F.map_contains_key(body, "flows"), "flows"))
            .withColumn("flow_texts",
                        F.when(F.col("body_key") == "features", F.array(body["features"]))
                        .when((F.col("body_key") == "flows") & is_json_array(body["flows"]), feat_of)))


def _each(rows: DataFrame, arrays: str, position: str, entry: str, *keep: str) -> DataFrame:
    """One row per entry of ``arrays``.

    An inner explode makes Spark filter out empty arrays first, for which it would parse the bodies once
    more; the outer one doesn't.
    """
    return rows.select(*keep, F.posexplode_outer(arrays).alias(position, entry)).where(F.col(position).isNotNull())


def scan_flows(requests: DataFrame) -> DataFrame:
    """One row per submitted flow: request_id, position, endpoint, received_at, n_values, features."""
    parsed = parse_requests(requests)
    rows = _each(parsed, "flow_texts", "position", "text", "request_id", "endpoint", "received_at")
    feats = number_array(F.col("text"))
    return rows.select("request_id", F.col("position").cast("int"), "endpoint", "received_at",
                       F.when(feats.isNotNull(), F.size(feats)).cast("int").alias("n_values"),
                       feats.alias("features"))


def _checked(requests: DataFrame, n_features: int) -> DataFrame:
    """Each request with the number arrays of the key its endpoint expects, and why it is invalid."""
    parsed = requests.withColumn("body", body_map(F.col("payload")))
    body = F.col("body")
    batch = F.coalesce(F.col("endpoint") == BATCH_ENDPOINT, F.lit(False))
    has_key = F.coalesce(is_json_array(F.when(batch, body["flows"]).otherwise(body["features"])), F.lit(False))
    texts = F.when(~batch, F.array(body["features"])).otherwise(
        F.transform(F.from_json(body["flows"], "array<string>"),
                    lambda e: F.from_json(e, "map<string,string>")["features"]))
    arrays = F.transform(texts, lambda t: F.when(is_json_array(t), number_array(t)))
    v = parsed.select("request_id", "endpoint", "received_at", "body", has_key.alias("has_key"), arrays.alias("arrays"))
    arr = F.col("arrays")
    missing_flow = F.exists(arr, lambda a: a.isNull())
    wrong_len = F.exists(arr, lambda a: F.size(a) != n_features)
    non_numeric = F.exists(arr, lambda a: F.exists(a, lambda x: x.isNull()))
    non_finite = F.exists(arr, lambda a: F.exists(a, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))))
    reason = (F.when(F.col("body").isNull(), "malformed_json")
              .when(~F.col("has_key"), "missing_features")
              .when(missing_flow, "missing_features")
              .when(wrong_len, "wrong_length")
              .when(non_numeric, "non_numeric")
              .when(non_finite, "non_finite"))
    # A filter can't pass a generator, so filters on the reason don't parse the body again below this point.
    return v.withColumn("reason", F.explode_outer(F.array(reason)))


def validate_requests(requests: DataFrame, n_features: int = N_FEATURES, *keep: str) -> DataFrame:
    """One row per request: endpoint, n_flows, valid, reason (null when valid), and ``keep`` (received_at).

    The first reason that applies over the whole request, in this order:
    malformed_json, missing_features, wrong_length, non_numeric, non_finite.
    """
    n_flows = F.when(F.col("body").isNull() | ~F.col("has_key"), 0).otherwise(F.size("arrays"))
    return _checked(requests, n_features).select("request_id", "endpoint", n_flows.cast("int").alias("n_flows"),
                                                 F.col("reason").isNull().alias("valid"), "reason", *keep)


def valid_flows(requests: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Flows of valid requests: request_id, position, endpoint, received_at, features (n numbers).

    The flows are the very arrays that were validated.
    """
    valid = _checked(requests, n_features).where("reason IS NULL")
    return _each(valid, "arrays", "position", "features", "request_id", "endpoint", "received_at").select(
        "request_id", "position", "endpoint", "received_at", "features")
