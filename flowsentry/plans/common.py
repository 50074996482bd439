"""Shared loading steps for the jobs: each job reads the tables it needs from a folder."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import bounded_broadcast
from ..operators import cleaning as C
from ..session import path_exists, read_text, work_path, write_text
from ..sources.tables import RAW_FEATURES, read_table, table_path

# Kept features on the flow tables: the raw features without the never-set
# cwe_flag_count and the mostly-missing active_std. Used only by reference SQL,
# the jobs derive the kept set from the data.
SQL_KEPT_FEATURES = [f for f in RAW_FEATURES if f not in ("cwe_flag_count", "active_std")]

# Characters stripped from labels, as a DuckDB/RE2 pattern (same set as
# flowsentry.functions.columns.WHITESPACE).
SQL_WS = ("[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
          "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_clean_cte(features: list[str] = SQL_KEPT_FEATURES) -> str:
    """DuckDB CTEs ``nf`` (non-finite as null), ``med`` (exact medians) and ``clean``."""
    nf_cols = ",\n  ".join(
        f"CASE WHEN isfinite({f}::DOUBLE) THEN {f}::DOUBLE END AS {f}" for f in features)
    med_cols = ", ".join(f"median({f}) AS {f}" for f in features)
    clean_cols = ", ".join(f"coalesce(nf.{f}, med.{f}) AS {f}" for f in features)
    return f"""nf AS (
  SELECT flow_id, captured_at, source_file, sensor, src_addr,
  {nf_cols},
  {sql_strip('label')} AS label
  FROM flow_records),
med AS (SELECT {med_cols} FROM nf),
clean AS (SELECT nf.flow_id, nf.captured_at, nf.source_file, nf.sensor, nf.src_addr, {clean_cols}, nf.label
          FROM nf CROSS JOIN med)"""


def load_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_label(read_table(spark, tables_dir, "flow_records"))


def tables_fingerprint(spark: SparkSession, tables_dir: str, *extra) -> str:
    """A key for derived artefacts: flow_records' path, size and modification time, and parameters."""
    import hashlib
    import json
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, "flow_records"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(path)
    size = fs.getContentSummary(path).getLength()
    raw = json.dumps([str(fs.makeQualified(path).toString()), int(size), int(st.getModificationTime()), *extra])
    return hashlib.md5(raw.encode()).hexdigest()[:16]


def cleaning_state(spark: SparkSession, tables_dir: str, flows: DataFrame, threshold: float = 0.5) -> C.CleaningState:
    """The fitted cleaning state of these flows, fitted once and kept in the shared folder."""
    import dataclasses
    import json
    target = work_path(spark, "cleaning", tables_fingerprint(spark, tables_dir, threshold), "state.json")
    if path_exists(spark, target):
        return C.CleaningState(**json.loads(read_text(spark, target)))
    state = C.fit_cleaning(flows, threshold)
    write_text(spark, target, json.dumps(dataclasses.asdict(state)))
    return state


def load_clean(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, C.CleaningState]:
    flows = load_flows(spark, tables_dir)
    state = cleaning_state(spark, tables_dir, flows)
    return C.apply_cleaning(flows, state), state


def distinct_flows(df: DataFrame, key: str = "flow_id") -> DataFrame:
    """One row per key; rows equal in the key are identical copies, so any one is kept."""
    return df.dropDuplicates([key])


def load_class_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "class_levels")


def class_order(spark: SparkSession, tables_dir: str) -> list[str]:
    """Class names of ``class_levels`` in code-point order: the order of probability arrays."""
    return C.label_dictionary(load_class_levels(spark, tables_dir).select(F.col("class_name").alias("label")))


def with_threat_level(df: DataFrame, levels: DataFrame, name_col: str, default: str = "HIGH") -> DataFrame:
    """Attach threat_level by exact name match; a name with no entry is ``default``.

    ``levels`` is a dimension of one row per class; it is broadcast only after its
    size is checked.
    """
    dim = levels.select(F.col("class_name").alias("__name"), F.col("threat_level").alias("__level"))
    dim = bounded_broadcast(dim.dropDuplicates(["__name"]), 100_000)
    return (df.join(dim, df[name_col] == dim["__name"], "left")
            .withColumn("threat_level", F.coalesce(F.col("__level"), F.lit(default)))
            .drop("__name", "__level"))

