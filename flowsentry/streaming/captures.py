"""Continuous scoring of capture exports: each new CSV file is read once and its flows are graded and stored."""
from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv_files import read_exports
from .jobs import _batches, _read_all, _run, _write

IDENTITY = {"flow_id": "bigint", "captured_at": "timestamp", "src_addr": "string"}
GRADED = ", ".join(f"{c} {t}" for c, t in IDENTITY.items()) + ", prediction string, confidence double, threat_level string"


def run_captures(spark: SparkSession, folder: str, model: PipelineModel, columns: dict[str, str], out: str, checkpoint: str,
                 files_per_batch: int = 1000) -> DataFrame:
    """Grade the flows of all CSV files that ``folder`` has gained; return all graded flows so far.

    ``columns`` maps the header names of the exports to the names that the model and
    ``IDENTITY`` use; a file may lack features. The stream only carries file names, each
    one once; the files' lines are read by Spark. A flow that an earlier file or batch has
    brought is not stored again, and a batch that is repeated after a failure replaces its
    own output. Lines without a flow_id are no flows.
    """
    files = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
             .option("pathGlobFilter", "*.csv").option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d")
             .load(folder).select("path"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = read_exports(spark, [r["path"] for r in batch.collect()])
        flows = lines.select(*[F.nullif(F.trim(F.col(f"`{c}`")), F.lit("")).alias(columns[c]) for c in lines.columns if c in columns])
        for name, kind in IDENTITY.items():
            flows = flows.withColumn(name, F.col(name).try_cast(kind) if name in flows.columns else F.lit(None).cast(kind))
        flows = flows.where("flow_id IS NOT NULL").dropDuplicates(["flow_id"])
        earlier = [f"{out}/batch_id={i}" for i in _batches(spark, out) if i < batch_id]
        if earlier:
            flows = flows.join(spark.read.schema(GRADED).parquet(*earlier).select("flow_id"), "flow_id", "left_anti")
        _write(model.transform(flows).select(*IDENTITY, "prediction", "confidence", "threat_level"), out, batch_id)

    _run(files.writeStream.foreachBatch(sink), checkpoint)
    return _read_all(spark, out, GRADED)
