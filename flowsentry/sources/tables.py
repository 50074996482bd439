"""Readers for the flow, serving and monitoring tables, with explicit schemas.

Each reader names its schema so a scan never infers types and Catalyst can prune
columns and push filters into the Parquet reader.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IDENTITY_COLUMNS = ["flow_id", "captured_at", "source_file", "sensor", "src_addr"]
LABEL_COLUMN = "label"

_BIGINT_FEATURES_1 = ["dst_port", "flow_duration", "total_fwd_packets", "total_bwd_packets",
                      "total_len_fwd_packets", "total_len_bwd_packets", "fwd_packet_length_max"]
_DOUBLE_FEATURES_1 = ["fwd_packet_length_mean", "fwd_packet_length_std", "bwd_packet_length_mean",
                      "flow_bytes_per_s", "flow_packets_per_s", "flow_iat_mean", "flow_iat_std"]
_BIGINT_FEATURES_2 = ["flow_iat_max", "flow_iat_min", "fwd_psh_flags", "fwd_header_length",
                      "bwd_header_length", "fin_flag_count", "syn_flag_count", "rst_flag_count",
                      "psh_flag_count", "ack_flag_count", "urg_flag_count", "cwe_flag_count",
                      "down_up_ratio"]
_DOUBLE_FEATURES_2 = ["average_packet_size"]
_BIGINT_FEATURES_3 = ["fwd_header_length_1", "init_win_bytes_forward", "init_win_bytes_backward"]
_DOUBLE_FEATURES_3 = ["active_mean", "active_std", "idle_mean"]

RAW_FEATURES = (_BIGINT_FEATURES_1 + _DOUBLE_FEATURES_1 + _BIGINT_FEATURES_2
                + _DOUBLE_FEATURES_2 + _BIGINT_FEATURES_3 + _DOUBLE_FEATURES_3)
DOUBLE_FEATURES = set(_DOUBLE_FEATURES_1 + _DOUBLE_FEATURES_2 + _DOUBLE_FEATURES_3)


def _feature_type(name: str) -> T.DataType:
    return T.DoubleType() if name in DOUBLE_FEATURES else T.LongType()


FLOW_RECORDS = T.StructType(
    [T.StructField("flow_id", T.LongType()), T.StructField("captured_at", T.TimestampType()),
     T.StructField("source_file", T.StringType()), T.StructField("sensor", T.StringType()),
     T.StructField("src_addr", T.StringType())]
    + [T.StructField(f, _feature_type(f)) for f in RAW_FEATURES]
    + [T.StructField("label", T.StringType())]
)

FLOW_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("instance", T.StringType()),
    T.StructField("endpoint", T.StringType()), T.StructField("payload", T.StringType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("scored_at", T.TimestampType()),
    T.StructField("instance", T.StringType()), T.StructField("request_id", T.LongType()),
    T.StructField("flow_index", T.IntegerType()), T.StructField("flow_id", T.LongType()),
    T.StructField("model_version", T.StringType()), T.StructField("role", T.StringType()),
    T.StructField("served", T.BooleanType()), T.StructField("prediction", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("probabilities", T.ArrayType(T.DoubleType())),
    T.StructField("latency_ms", T.DoubleType()),
])

HTTP_REQUESTS = T.StructType([
    T.StructField("request_ts", T.TimestampType()), T.StructField("instance", T.StringType()),
    T.StructField("handler", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("duration_s", T.DoubleType()),
    T.StructField("request_id", T.LongType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("sampled_at", T.TimestampType()), T.StructField("instance", T.StringType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("model_version", T.StringType()), T.StructField("family", T.StringType()),
    T.StructField("trained_at", T.TimestampType()), T.StructField("alias", T.StringType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("f1_macro", T.DoubleType()),
    T.StructField("f1_weighted", T.DoubleType()), T.StructField("precision_macro", T.DoubleType()),
    T.StructField("recall_macro", T.DoubleType()), T.StructField("params", T.StringType()),
])

CLASS_LEVELS = T.StructType([
    T.StructField("class_name", T.StringType()), T.StructField("threat_level", T.StringType()),
])

SCHEMAS = {
    "flow_records": FLOW_RECORDS,
    "flow_requests": FLOW_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "http_requests": HTTP_REQUESTS,
    "metric_samples": METRIC_SAMPLES,
    "model_registry": MODEL_REGISTRY,
    "class_levels": CLASS_LEVELS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``name`` rows as a stream with its declared schema.

    ``path`` is a folder that receives Parquet files, or a single table file;
    a file is streamed from its folder with a file-name filter, since a file
    stream source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)
