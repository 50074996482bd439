"""Raw capture exports: CSV files whose header names are padded, repeated and
reordered between files.

``header_table`` reads only the header line of each file (the same read Spark's
own CSV reader makes to name columns) and normalises the names as a Spark job:
trim Unicode white space, then suffix repeats with .1, .2, ... ``scan_csv_folder``
reads every ``*.csv`` of a folder (not recursive), names each file's columns
from its own header and unions the files by name; values are typed in one pass.
"""
from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import ustrip


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [st.getPath().toString() for st in fs.listStatus(path)
             if st.isFile() and st.getPath().getName().endswith(".csv")]
    if not files:
        raise FileNotFoundError(f"no .csv files in {folder}")
    return sorted(files)


def _first_line(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    line = reader.readLine()
    reader.close()
    return (line or "").lstrip("﻿")


def _split_header(line: str) -> list[str]:
    import csv
    return next(csv.reader([line])) if line else []


def _headers(spark: SparkSession, files: list[str]) -> DataFrame:
    with ThreadPoolExecutor(16) as pool:
        lines = list(pool.map(lambda path: _first_line(spark, path), files))
    rows = [(path, i + 1, raw) for path, line in zip(files, lines) for i, raw in enumerate(_split_header(line))]
    df = spark.createDataFrame(rows, "path string, position int, raw_name string")
    trimmed = df.withColumn("trimmed", ustrip("raw_name"))
    k = F.row_number().over(Window.partitionBy("path", "trimmed").orderBy("position")) - 1
    return trimmed.select("path", "position", "raw_name",
                          F.when(k == 0, F.col("trimmed")).otherwise(F.concat("trimmed", F.lit("."), k.cast("string")))
                          .alias("name"))


def header_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (file, position): raw header name and its normalised unique name."""
    return _headers(spark, list_csv_files(spark, folder)).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "position", "raw_name", "name")


def read_exports(spark: SparkSession, files: list[str]) -> DataFrame:
    """The lines of some CSV files as text columns, aligned on normalised header names.

    Files sharing a header are read together with that header's names; the
    groups are unioned by name, a column absent from a file becoming null.
    """
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in _headers(spark, files).collect():
        by_file.setdefault(r["path"], []).append((r["position"], r["name"]))
    groups: dict[tuple, list[str]] = {}
    for path, cols in by_file.items():
        groups.setdefault(tuple(n for _, n in sorted(cols)), []).append(path)
    frames = []
    for cols, paths in groups.items():
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(cols))])
        df = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(paths)
        frames.append(df.toDF(*cols))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files of ``folder`` as one table, aligned on normalised header names.

    Columns whose every non-empty value is a whole number become bigint, those of
    numbers double (``Infinity`` and ``NaN`` included, and columns without values); the
    rest stay strings.
    """
    out = read_exports(spark, list_csv_files(spark, folder))
    values = {c: F.nullif(F.trim(F.col(f"`{c}`")), F.lit("")) for c in out.columns}
    kinds = {"bigint": lambda v: v.rlike("^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull(), "double": lambda v: v.try_cast("double").isNotNull()}
    # Per column and type: whether every value that is there has that type; null without values.
    fits = out.agg(*[F.every(F.when(v.isNotNull(), test(v))).alias(f"{kind}{i}")
                     for i, v in enumerate(values.values()) for kind, test in kinds.items()]).first()
    typed = []
    for i, (c, v) in enumerate(values.items()):
        kind = next((k for k in kinds if fits[f"{k}{i}"]), "double" if fits[f"double{i}"] is None else None)
        typed.append((v.try_cast(kind) if kind else F.col(f"`{c}`")).alias(c))
    return out.select(typed)
