"""A saved model with everything scoring needs: the node table, feature order,
median fill values, scaler means and scales, and the label dictionary.

Scoring runs ``mapInArrow`` over the rows with the ensemble in a broadcast
variable; raw flows are median-filled and scaled inside the same pass.
"""
from __future__ import annotations

import json
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import current_version, new_version, read_text, ship_package, write_text
from .ensemble import Ensemble, arrow_features


@dataclass
class ModelBundle:
    family: str
    ensemble: Ensemble
    features: list[str]
    medians: list[float]
    means: list[float]
    scales: list[float]
    classes: list[str]

    def scale(self, X: np.ndarray) -> np.ndarray:
        return (X - np.asarray(self.means)[None, :]) / np.asarray(self.scales)[None, :]


def save_bundle(spark: SparkSession, bundle: ModelBundle, folder: str) -> None:
    """Write the bundle as the newest version in ``folder``; readers see it once it is whole."""
    version = new_version(folder)
    rows = pa.Table.from_pandas(bundle.ensemble.to_rows(), preserve_index=False)
    schema = T.StructType([T.StructField("tree", T.IntegerType()), T.StructField("cls", T.IntegerType()),
                           T.StructField("node", T.IntegerType()), T.StructField("feature", T.IntegerType()),
                           T.StructField("threshold", T.DoubleType()), T.StructField("left", T.IntegerType()),
                           T.StructField("right", T.IntegerType()), T.StructField("cover", T.DoubleType()),
                           T.StructField("value", T.ArrayType(T.DoubleType()))])
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{version}/nodes")
    state = [(i + 1, f, float(bundle.medians[i]), float(bundle.means[i]), float(bundle.scales[i]))
             for i, f in enumerate(bundle.features)]
    spark.createDataFrame(state, "position int, feature string, median double, mean double, scale double") \
        .coalesce(1).write.parquet(f"{version}/feature_state")
    meta = {"family": bundle.family, "ensemble": bundle.ensemble.meta()}
    write_text(spark, f"{version}/model.json", json.dumps(meta))
    spark.createDataFrame(list(enumerate(bundle.classes)), "label_id int, label string").coalesce(1) \
        .write.parquet(f"{version}/labels")


def saved_bundle(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest whole bundle in ``folder``; None without one."""
    return current_version(spark, folder, "labels/_SUCCESS")


def load_bundle(spark: SparkSession, folder: str) -> ModelBundle:
    """Reload a bundle from its folder alone; a missing folder is an error."""
    version = saved_bundle(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no saved model in {folder}")
    meta = json.loads(read_text(spark, f"{version}/model.json"))
    rows = spark.read.parquet(f"{version}/nodes").toPandas()
    ens = Ensemble.from_rows(meta["ensemble"], rows)
    st = spark.read.parquet(f"{version}/feature_state").orderBy("position").collect()
    labels = [r["label"] for r in spark.read.parquet(f"{version}/labels").orderBy("label_id").collect()]
    return ModelBundle(meta["family"], ens, [r["feature"] for r in st], [r["median"] for r in st],
                       [r["mean"] for r in st], [r["scale"] for r in st], labels)


_BROADCASTS: dict = {}


def _broadcast(spark: SparkSession, bundle: ModelBundle):
    """One broadcast variable per bundle and application, reused by every scoring call."""
    key = (spark.sparkContext.applicationId, id(bundle))
    hit = _BROADCASTS.get(key)
    if hit is None or hit[0] is not bundle:
        hit = (bundle, spark.sparkContext.broadcast(pickle.dumps(bundle, protocol=pickle.HIGHEST_PROTOCOL)))
        _BROADCASTS[key] = hit
    return hit[1]


def _out_schema(df: DataFrame, keep: list[str], extra: list[T.StructField]) -> T.StructType:
    return T.StructType([df.schema[c] for c in keep] + extra)


#: Rows that a model takes together: the work on each tree is then small beside that on the rows.
ROWS = 40_000


def merged(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, but for the last."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.concat_batches(held)
            held, n = [], 0
    if n:
        yield pa.concat_batches(held)


def lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values, np.float64).ravel()))


def score(bundle: ModelBundle, df: DataFrame, keep: list[str], features_col: str = "features",
          raw: bool = True, explain: bool = False, or_null: bool = False) -> DataFrame:
    """Probabilities and first-argmax class per row, optionally with TreeSHAP values.

    ``raw`` rows carry unscaled features (non-finite values become the median
    fill, then they are scaled); otherwise features are already scaled.
    Adds probabilities array<double>, prediction_id int, prediction string and,
    with ``explain``, base_value double and shap array<double> for the predicted class.
    With ``or_null``, a row that the model fails on gets nulls instead of failing the job.
    """
    spark = df.sparkSession
    ship_package(spark)
    payload = _broadcast(spark, bundle)
    extra = [T.StructField("probabilities", T.ArrayType(T.DoubleType())),
             T.StructField("prediction_id", T.IntegerType())]
    if explain:
        extra += [T.StructField("base_value", T.DoubleType()), T.StructField("shap", T.ArrayType(T.DoubleType()))]
    schema = _out_schema(df, keep, extra)

    def run(batches):
        held: list[ModelBundle] = []
        for batch in merged(batches, ROWS):
            if not or_null:
                yield from predict([batch], held)
                continue
            try:
                yield from list(predict([batch], held))
            except Exception:  # whatever a broken model raises, its rows stay
                for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                    yield from predict_or_null(row, held)

    def predict_or_null(row, held):
        try:
            return list(predict([row], held))
        except Exception:
            nulls = [pa.array([None], _arrow_type(f.dataType)) for f in extra]
            return [pa.RecordBatch.from_arrays([*(row.column(c) for c in keep), *nulls], names=schema.names)]

    def predict(batches, held):
        """``held`` keeps the model from one call of a task to the next."""
        from .shap import explain as shap_explain
        if not held:
            held.append(pickle.loads(payload.value))
        b = held[0]
        med = np.asarray(b.medians)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = arrow_features(batch, features_col)
            if raw:
                bad = ~np.isfinite(X)
                X = np.where(bad, med[None, :], X)
                X = b.scale(X)
            P = b.ensemble.predict_proba(X)
            pred = P.argmax(1)
            cols = {c: batch.column(batch.schema.get_field_index(c)) for c in keep}
            cols["probabilities"] = lists(P)
            cols["prediction_id"] = pa.array(pred.astype(np.int32))
            if explain:
                sv, base = shap_explain(b.ensemble, X, pred)
                cols["base_value"] = pa.array(base.astype(np.float64))
                cols["shap"] = lists(sv)
            yield pa.RecordBatch.from_pydict(cols, schema=pa.schema(
                [pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields]))

    out = df.select(*keep, features_col) if features_col not in keep else df.select(*keep)
    scored = out.mapInArrow(run, schema)
    names = F.array(*[F.lit(c) for c in bundle.classes])
    return scored.withColumn("prediction", F.when(F.col("prediction_id").isNotNull(),
                                                  F.element_at(names, F.col("prediction_id") + 1)))


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(),
               T.StringType: pa.string(), T.BooleanType: pa.bool_(), T.ShortType: pa.int16()}
    for k, v in mapping.items():
        if isinstance(dt, k):
            return v
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    raise TypeError(f"unsupported type {dt}")
