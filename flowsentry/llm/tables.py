"""Reading the text tables and keeping intermediate results in the shared folder."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import delete_path, work_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Scratch:
    """Intermediate tables of one run, written below ``spark.checkpoint.dir``.

    A written table cuts lineage and survives lost executors. The shuffle files it was
    made from are deleted at once. ``drop`` removes a table of this run once a later one
    holds all that is still needed.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.root, self.count = spark, work_path(spark, "text", purpose, unique=True), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        kept = self.spark.read.schema(df.schema).parquet(path)
        kept.scratch_path = path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            delete_path(self.spark, table.scratch_path)


def text_and_row(docs: DataFrame, text: str) -> DataFrame:
    """The text beside a struct of the other columns, which may then have any name."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(F.col(text).alias("text"), (F.struct(*others) if others else F.lit(0)).alias("row"))


def whole_rows(packed: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` again, from what ``text_and_row`` made of them."""
    return packed.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def fold(doc_id: str, by: int) -> F.Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``by`` (null id: null)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % by
