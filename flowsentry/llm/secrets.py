"""Secrets in versioned text, scanned once per content and rule version.

Every text is addressed by its SHA-256 digest (its blob). A ledger in a folder holds
one row for each blob and rule version that was ever scanned, with the spans found. A
run scans only the pairs that the ledger lacks, adds them, and joins the findings back
to every document that carries the blob. A changed rule has another version, so it
alone is scanned again. All of it is column expressions.
"""
from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import path_exists, work_path
from . import tables

LEDGER_SCHEMA = "blob binary, rule string, version string, spans array<struct<start:int,end:int>>"


class Rule(NamedTuple):
    """Leftmost, non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return hashlib.sha256(f"{self.pattern}\n{self.group}\n{self.least}".encode()).hexdigest()[:16]


# In order of precedence among findings that start at the same character.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),  # a run is matched whole, so the length can be part of the pattern
)


def match_pieces(text: Column, rule: Rule) -> Column:
    """The text between matches, and each match that follows it: their lengths in characters, which add up to positions.

    ``kept`` is the length of the rule's group; null without a match.
    """
    pattern = F.lit(rule.pattern)
    return F.when(text.rlike(rule.pattern), F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("kept")))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for blobs (blob, text, seen) and those rules whose version is not in ``seen``.

    Running sums over the pieces of a text give the positions, however many findings it has.
    """
    scans = F.array(*[
        F.when(~F.coalesce(F.array_contains("seen", r.version), F.lit(False)),
               F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"), F.lit(r.least).alias("least"),
                        match_pieces(F.col("text"), r).alias("pieces"))) for r in rules])
    pieces = (blobs.select("blob", F.explode(scans).alias("r")).where("r is not null")
              .select("blob", "r.rule", "r.version", "r.least", F.posexplode_outer("r.pieces").alias("n", "piece")))
    so_far = W.partitionBy("blob", "rule", "version").orderBy("n").rowsBetween(W.unboundedPreceding, 0)
    size = F.coalesce("piece.size", F.lit(0))
    end = F.sum(F.col("piece.gap") + size).over(so_far).cast("int")
    spans = pieces.select("blob", "rule", "version", F.when(
        F.col("piece.kept") >= F.col("least"), F.struct((end - size).alias("start"), end.alias("end"))).alias("span"))
    return spans.groupBy("blob", "rule", "version").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def update_ledger(docs: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the blobs and rule versions that the ledger folder lacks; return the whole ledger."""
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    blobs = docs.select(F.unhex(F.sha2(body, 256)).alias("blob"), body.alias("text")).dropDuplicates(["blob"])
    if path_exists(spark, ledger):
        seen = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("version").isin([r.version for r in rules]))
                .groupBy("blob").agg(F.collect_set("version").alias("seen")))
        blobs = blobs.join(seen, "blob", "left").where(F.coalesce(F.size("seen"), F.lit(0)) < len({r.version for r in rules}))
    else:
        blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
    scan_blobs(blobs, rules).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def scan_secrets(docs: DataFrame, ledger: str, doc_id: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every document: the id and ``findings``, an array of (start, place, end, kind) in text order.

    ``place`` is the rule's place in ``rules``. ``ledger`` is a folder kept from run to
    run. Null and empty texts have no findings. Copies of a text share one scan, and each
    of their rows gets the findings.
    """
    known = update_ledger(docs, ledger, text, rules)
    place = {(r.kind, r.version): i for i, r in enumerate(rules)}
    by_rule = F.coalesce(*[F.when((F.col("rule") == kind) & (F.col("version") == version), F.lit(i))
                           for (kind, version), i in place.items()])
    # Two runs at once may have scanned the same blob; equal rows collapse in the set.
    found = (known.withColumn("place", by_rule).where("place is not null and size(spans) > 0")
             .select("blob", F.explode("spans").alias("s"), "place", "rule")
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
                 F.col("s.start").alias("start"), "place", F.col("s.end").alias("end"), F.col("rule").alias("kind"))))
                 .alias("findings")))
    paths = docs.select(F.col(doc_id), F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("blob"))
    none = F.array().cast(found.schema["findings"].dataType)
    return paths.join(found, "blob", "left").select(doc_id, F.coalesce("findings", none).alias("findings"))


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in ``documents``.

    Without a ``ledger`` folder the run starts an empty one below the shared folder.
    """
    ledger = ledger or work_path(spark, "text", "secret-ledger", unique=True)
    found = scan_secrets(tables.read(spark, tables_dir, "documents"), ledger)
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    kinds = F.col("findings.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
