"""A Merkle manifest: one digest for a whole dataset, and for each row the proof that it belongs to it.

The rows of each group are its leaves, in order. Every run of eight nodes becomes one
parent until one node is left, the group's subroot; the subroots become the root in the
same way. A node lives on in the row of its first leaf. So at each level the siblings of
a node lie a fixed number of rows before and after it, and lag and lead columns fetch
them, masked by the node's slot in its run and by the length of the run. One window
climbs four levels of a block of 4096 leaves, so no task ever holds a whole group.
"""
from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tables

RUN = 8
LEVELS = 4
BLOCK = RUN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"


def encode(value: Column) -> Column:
    """A value's byte count, a colon and the value; ``-`` for null. No two values share a code."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf(*values: Column) -> Column:
    """The digest of a row's values."""
    return F.sha2(F.concat(*[encode(v) for v in values]), 256)


def fold(node: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, node, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def _place(rows: DataFrame, order: list[str], scratch: tables.Scratch) -> DataFrame:
    """Add each row's ``place`` in its ``group`` (from 0) and the group's ``size``.

    Rows are sorted by ranges and written once; a row's place is then its place in its
    range behind the counts of earlier ranges, so a large group is never sorted in one task.
    """
    in_ranges = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    kept = scratch.keep(in_ranges.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)  # the upper bits of the generated id number the range
    of_group = Window.partitionBy("group")
    before = of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = kept.groupBy("group", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "group", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(of_group).alias("size"))
    return (kept.withColumn("part", part).join(parts, ["group", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def _climb(nodes: DataFrame) -> DataFrame:
    """Climb up to four levels from ``nodes`` (group, place, size, node).

    Adds ``block``; ``steps``, the siblings of the row's ancestors from below; and ``top``,
    which is the topmost node of the block in the block's first row.
    """
    block = Window.partitionBy("group", "block").orderBy("place")
    rows = nodes.withColumn("block", F.expr(f"place div {BLOCK}")).withColumn("top", F.col("node"))
    for level in range(LEVELS):
        apart = RUN ** level
        index, count = F.expr(f"place div {apart}"), F.expr(f"(size + {apart - 1}) div {apart}")
        slot = index % RUN
        length = F.least(F.lit(RUN), count - index + slot)
        before = F.concat_ws("", *[F.when(slot >= j, F.lag("top", j * apart).over(block)) for j in range(RUN - 1, 0, -1)])
        after = F.concat_ws("", *[F.when(slot + j < length, F.lead("top", j * apart).over(block)) for j in range(1, RUN)])
        holds_node, holds_parent = (F.col("place") % (apart * n) == 0 for n in (1, RUN))
        rows = rows.withColumn(f"step{level}", F.when(holds_node & (count > 1), F.struct(before.alias("before"), after.alias("after"))))
        parent = F.sha2(F.concat("top", f"step{level}.after"), 256)
        rows = rows.withColumn("top", F.when(holds_parent & (count > 1), parent).otherwise(F.col("top")))
    # All leaves below a node take its siblings from the row of its first leaf.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = F.array_compact(F.array(*[F.last(f"step{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]))
    return rows.withColumn("steps", steps).drop(*[f"step{level}" for level in range(LEVELS)])


def _rise(leaves: DataFrame, scratch: tables.Scratch) -> list[DataFrame]:
    """``leaves`` and the nodes above them, four levels apart, up to one node for each group."""
    levels = [leaves]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        levels.append(scratch.keep(_climb(levels[-1]).where(F.col("place") % BLOCK == 0).select(
            "group", F.col("block").alias("place"), F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), F.col("top").alias("node"))))
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the columns of their group's row in ``tops``, and ``path`` lengthened by the siblings below it."""
    for nodes in reversed(levels[:-1]):
        above = tops.drop("node", "size").withColumnsRenamed({"place": "block", "path": "above"})
        tops = _climb(nodes).join(above, ["group", "block"]).withColumn("path", F.concat("steps", "above")).drop("block", "steps", "above", "top")
    return tops


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Manifest of a table (group, key, leaf, and any columns to carry along).

    Leaves of a group are ordered by ``key`` (nulls first; equal keys by digest), groups by
    name in UTF-8 bytes (null first; null and '' are two groups). Adds ``subroot``, ``root``
    and ``path``: per level from the leaf to the root, the digests before and after the node
    in its run, each as one text. A lone leaf is its own subroot; an empty table gives no rows.
    """
    scratch = tables.Scratch(leaves.sparkSession, "manifest")
    carried = [F.col(f"`{c}`") for c in leaves.columns if c not in ("group", "key", "leaf")]
    # A group's name stands in a struct, which equals another one even where the name is null.
    rows = scratch.keep(leaves.select(F.struct(F.col("group").alias("name")).alias("group"), "key", F.col("leaf").alias("node"),
                                      F.struct(F.lit(0), *carried).alias("row")))
    groups = _rise(_place(rows, ["key", "node"], scratch), scratch)
    names = _rise(_place(groups[-1].select(F.lit(0).alias("group"), F.col("group").alias("name"), "node"), ["name"], scratch), scratch)
    roots = _descend(names, names[-1].withColumn("root", F.col("node")).withColumn("path", F.array().cast(PATH)))
    subroots = roots.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root", "path")
    return _descend(groups, subroots).select("group.name", "key", F.col("node").alias("leaf"), "subroot", "root", "path",
                                             *[F.col(f"row.`{c}`") for c in leaves.columns if c not in ("group", "key", "leaf")]).withColumnRenamed("name", "group")


def document_manifest(spark: SparkSession, tables_dir: str, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Manifest of ``documents`` by language, and a drill that must find every changed text.

    For about a third of the documents (those whose id has a CRC-32 divisible by 3) the
    text's ASCII capitals are put in lower case before ``folded_root`` is computed from the
    leaf and its siblings. ``verified`` says whether it still equals the root.
    """
    docs = tables.read(spark, tables_dir, "documents")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(tables.fold("doc_id", 3) == 0, leaf(*[small if c == "text" else F.col(c) for c in fields]))
    rows = build_manifest(docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf(*[F.col(c) for c in fields]).alias("leaf"),
                                      changed.alias("changed")))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return rows.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                       fold(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
