"""Turns raw documents into packed training sequences.

Five stages run in turn, each over all that the one before it kept: documents without a
clear language go; lines that repeat earlier ones are cut; one document of each
near-duplicate group stays; benchmark passages are cut; and the rest is packed. Every
stage's result is written to the shared folder and read again, so a later stage never
repeats an earlier one.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm import contamination, language, lines, near_duplicates, packing, tables


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text, where the table has that column."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents most of whose words are of one known language."""
    return language.keep_identified(docs, language.train(docs, F.lit(True)))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line; documents left without words go."""
    return with_length(lines.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the ``benchmark`` table; documents that mostly consist of them go."""
    return with_length(contamination.remove_contamination(docs, tables.read(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return packing.pack(docs, packing.word_vocabulary())


STAGES = [
    ("language", identify_language),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the packed pieces."""
    scratch = tables.Scratch(spark, "corpus")
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
