"""Preparation, classification and grading of raw flows as Spark ML stages.

``Pipeline([FlowPreparation(), FlowClassifier()]).fit(flows)`` learns from labelled raw
flows; ``verdict_pipeline`` wraps a model that is already trained. Either is saved and
loaded as one unit, and takes tables as well as streams.
"""
from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import cleaning as C
from .boosting import BoostParams, fit_boosted
from .bundle import ModelBundle, load_bundle, save_bundle, score

FEATURES, LABEL = "features", "label"


def _param(name: str, doc: str, convert=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, convert)


class FlowPreparation(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns which features of raw flows to keep, their medians, means and scales; the label takes no part."""
    threshold = _param("threshold", "features with a larger share of missing values are dropped", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, threshold: float = 0.5):
        super().__init__()
        self._setDefault(threshold=0.5)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> FlowPreparationModel:
        state = C.fit_cleaning(dataset, self.getOrDefault("threshold"))
        scaler = C.fit_scaler(C.apply_cleaning(dataset, state), state.features)
        values = ([float(s[f]) for f in state.features] for s in (state.medians, scaler.mean, scaler.scale))
        return FlowPreparationModel(**dict(zip(("medians", "means", "scales"), values)), names=state.features)


class FlowPreparationModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces the raw feature columns by one array of scaled values; other columns stay.

    Values may be numbers or text. What is missing, not finite or not a number becomes the
    median, and so does a column that the flows lack.
    """
    names = _param("names", "features in their order", TypeConverters.toListString)
    medians = _param("medians", "fill value of each feature", TypeConverters.toListFloat)
    means = _param("means", "mean of each feature", TypeConverters.toListFloat)
    scales = _param("scales", "standard deviation of each feature", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, names: list[str] | None = None, medians: list[float] | None = None,
                 means: list[float] | None = None, scales: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names, medians, means, scales = (self.getOrDefault(p) for p in ("names", "medians", "means", "scales"))

        def value(name: str, median: float) -> Column:
            if name not in dataset.columns:
                return F.lit(median)
            x = F.col(f"`{name}`").try_cast("double")
            return F.when(F.abs(x) < float("inf"), x).otherwise(median)  # Spark orders NaN above infinity

        scaled = [(value(n, m) - mean) / scale for n, m, mean, scale in zip(names, medians, means, scales)]
        others = [F.col(f"`{c}`") for c in dataset.columns if c not in names and c != FEATURES]
        return dataset.select(*others, F.array(*scaled).alias(FEATURES))


class FlowClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Boosted trees on prepared flows with a ``label``; ``boosting`` holds fields of ``BoostParams``."""
    boosting = _param("boosting", "settings of the boosted trees that differ from the defaults")

    @keyword_only
    def __init__(self, *, boosting: dict | None = None):
        super().__init__()
        self._setDefault(boosting={})
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> FlowClassifierModel:
        labelled = dataset.select(FEATURES, C.ustrip(LABEL).alias(LABEL)).where(F.col(LABEL).isNotNull())
        classes = C.label_dictionary(labelled)
        train = labelled.select(FEATURES, C.encode_column(F.col(LABEL), classes).alias("label_id"))
        trees = fit_boosted(train, len(classes), BoostParams(**self.getOrDefault("boosting")))
        return FlowClassifierModel(ModelBundle("boosted", trees, [], [], [], [], classes))


class FlowClassifierModel(Model, MLReadable, MLWritable):
    """Adds ``prediction`` and its ``confidence`` (4 places) to prepared flows, in place of their features."""

    def __init__(self, bundle: ModelBundle):
        super().__init__()
        self.bundle = bundle

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = [c for c in dataset.columns if c != FEATURES]
        scored = score(self.bundle, dataset, keep, raw=False)
        return scored.select(*keep, "prediction", F.round(F.array_max("probabilities"), 4).alias("confidence"))

    def write(self) -> MLWriter:
        return _ClassifierWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ClassifierReader()


class _ClassifierWriter(MLWriter):
    def __init__(self, model: FlowClassifierModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        save_bundle(self.sparkSession, self.model.bundle, f"{path}/trees")


class _ClassifierReader(MLReader):
    def load(self, path: str) -> FlowClassifierModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = FlowClassifierModel(load_bundle(self.sparkSession, f"{path}/trees"))
        model._resetUid(metadata["uid"])
        return model


class ThreatGrader(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the ``threat_level`` of each prediction; a class without a level is HIGH."""
    levels = _param("levels", "threat level of each class name")

    @keyword_only
    def __init__(self, *, levels: dict[str, str] | None = None):
        super().__init__()
        self._setDefault(levels={})
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pairs = [F.lit(x) for pair in self.getOrDefault("levels").items() for x in pair]
        known = F.try_element_at(F.create_map(*pairs), F.col("prediction")) if pairs else F.lit(None).cast("string")
        return dataset.withColumn("threat_level", F.coalesce(known, F.lit("HIGH")))


def verdict_pipeline(bundle: ModelBundle, levels: DataFrame) -> PipelineModel:
    """A trained model as one pipeline from raw flows to prediction, confidence and threat level.

    Of ``levels``, only the rows of the model's classes are taken.
    """
    rows = levels.where(F.col("class_name").isin(bundle.classes)).select("class_name", "threat_level").collect()
    return PipelineModel([
        FlowPreparationModel(names=bundle.features, medians=[float(x) for x in bundle.medians],
                             means=[float(x) for x in bundle.means], scales=[float(x) for x in bundle.scales]),
        FlowClassifierModel(bundle), ThreatGrader(levels={r["class_name"]: r["threat_level"] for r in rows})])
