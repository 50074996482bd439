"""Which sources of a language use words differently, and which words set each source apart.

Every term gives each source of its language a share p, in parts per 10**9, smoothed so that
no share is zero. A source's distance from another is the sum of (p - q)**2 / q over all
kept terms, each rounded down. Most terms are missing from most sources, where p is the
source's base share. So the sum starts as if all terms were missing from both sources and is corrected:
once for each source and share, and, where both sources have a term, once for each pair.
The pairs come from a frequent-pattern tree of the terms: a term is inserted as the list
of its nonzero shares in the order of sources. Terms with equal beginnings share nodes, and a node
corrects its source's pair with each ancestor once, for all terms below it together.
"""
from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from . import tables

WHOLE = 1_000_000_000
#: Terms of a task that are counted before they are passed on.
HELD_TERMS = 500_000
#: ASCII capitals become small letters; whatever is neither a letter nor beyond ASCII becomes a blank.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256))


def _count_terms(limit: int):
    """Occurrences and documents of each term by group. The empty term stands for the group itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, docs = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), of_group in docs.items():
                terms = list(of_group)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array([uses[lang, source][t] for t in terms], pa.int64()), pa.array(of_group.values(), pa.int64())],
                    names=["lang", "source", "term", "uses", "docs"])
            uses.clear()
            docs.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")), batch.column("text").cast(pa.binary())):
                terms = text.as_py().translate(LETTERS).split()
                uses[lang, source].update(terms)
                docs[lang, source].update({b"", *terms})
            if sum(map(len, docs.values())) > limit:
                yield from counted()
        yield from counted()
    return run


def _share(uses: str, size: str) -> Column:
    """1 + floor(10**9 * (uses + 1) / (size + terms)), in decimals, as the product may exceed 64 bits."""
    return F.expr(f"1 + (CAST({uses} + 1 AS DECIMAL(20, 0)) * {WHOLE}) div CAST({size} + terms AS DECIMAL(20, 0))")


def _gap(p: str, q: str) -> Column:
    """floor((p - q)**2 / q) of two columns of shares."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow a tree from sorted rows and correct the pairs of each node with its ancestors.

    Only the branch of the current row is held: a node is complete once a row leaves it.
    """
    sums, branch = defaultdict(int), []

    def gap(p: int, q: int) -> int:
        return (p - q) * (p - q) // q

    def leave(depth: int) -> None:
        while len(branch) > depth:
            (source, share, base), terms = branch.pop()
            if branch:
                branch[-1][1] += terms
            for (other, its_share, its_base), _ in branch:
                sums[lang, source, other] += terms * (gap(share, its_share) - gap(share, its_base) - gap(base, its_share) + gap(base, its_base))
                sums[lang, other, source] += terms * (gap(its_share, share) - gap(its_share, base) - gap(its_base, share) + gap(its_base, base))

    lang = None
    for batch in batches:
        paths = batch.column("path")
        nodes = paths.flatten()
        flat = list(zip(*(nodes.field(i).to_pylist() for i in range(3))))
        start = 0
        for row_lang, size, terms in zip(batch.column("lang").to_pylist(), paths.value_lengths().to_pylist(), batch.column("terms").to_pylist()):
            path, start = flat[start:start + size], start + size
            shared = 0
            if row_lang == lang:
                while shared < min(size, len(branch)) and branch[shared][0] == path[shared]:
                    shared += 1
            leave(shared)
            lang = row_lang
            branch += [[node, 0] for node in path[shared:]]
            branch[-1][1] += terms
    leave(0)
    keys = list(sums)
    yield pa.RecordBatch.from_arrays([*(pa.array([k[i] for k in keys], pa.string()) for i in range(3)),
                                      pa.array([Decimal(sums[k]) for k in keys], pa.decimal128(38, 0))], names=["lang", "source", "item", "value"])


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 3, top: int = 200) -> DataFrame:
    """How far each source of a language is from its other sources, and its ``top`` most overused terms.

    A term is a run of letters or characters beyond ASCII, with ASCII letters in lower case, that occurs in
    ``min_docs`` documents of the language or more. Returns lang, source, part, item, value and rank: part
    ``pair`` has each other source as item, part ``term`` terms whose share is above that in the whole
    language. Ranks go by value, then by the item's UTF-8 bytes. Nulls count as empty
    text, language or source. A source without terms is compared with its base share; in a language without
    kept terms all distances are 0. Repeated rows count as often as they occur; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    scratch = tables.Scratch(docs.sparkSession, "divergence")
    read = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    counted = read.mapInArrow(_count_terms(HELD_TERMS), "lang string, source string, term string, uses long, docs long")
    # Both groupings need no shuffle but this one.
    cells = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    rows = scratch.keep(cells.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("in_lang"), F.collect_list(F.struct("source", "uses")).alias("cells"))
                        .where((F.col("docs") >= min_docs) | (F.col("term") == "")))
    terms = rows.where("term != ''")
    uses = terms.select("lang", "term", "in_lang", F.inline("cells"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_size"))
    groups = rows.where("term = ''").select("lang", F.inline("cells")).drop("uses").join(
        uses.groupBy("lang", "source").agg(F.sum("uses").alias("size")), ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = scratch.keep(groups.withColumn("base", F.when(F.col("terms") > 0, _share("0", "size"))))
    shares = scratch.keep(uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "base", _share("uses", "size").alias("share"), _share("in_lang", "lang_size").alias("lang_share")))

    # The best of 64 parts of each source come first, so that a large source isn't ranked in one task.
    part = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    over = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), _gap("share", "lang_share").alias("value"),
                                                     F.pmod(F.xxhash64("term"), F.lit(64)).alias("part"))
    own_terms = _ranked(over.withColumn("place", F.row_number().over(part)).where(F.col("place") <= top), "term").where(F.col("rank") <= top)

    others = groups.select("lang", F.col("source").alias("item"), F.col("base").alias("its_base"))
    start = groups.join(others, "lang").where("source != item").select(
        "lang", "source", "item", F.coalesce(F.col("terms") * _gap("base", "its_base"), F.lit(0)).cast("decimal(38,0)").alias("value"))
    single = shares.groupBy("lang", "source", "share", "base").agg(F.count("*").cast("decimal(18,0)").alias("n")).join(others, "lang").where("source != item")
    there = single.select("lang", "source", "item", (F.col("n") * (_gap("share", "its_base") - _gap("base", "its_base"))).cast("decimal(38,0)").alias("value"))
    back = single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                         (F.col("n") * (_gap("its_base", "share") - _gap("its_base", "base"))).cast("decimal(38,0)").alias("value"))
    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share", "base"))).alias("path"))
    tree = (paths.groupBy("lang", "path").agg(F.count("*").alias("terms")).sortWithinPartitions("lang", "path")
            .mapInArrow(_pair_corrections, "lang string, source string, item string, value decimal(38,0)"))
    pairs = start.union(there).union(back).union(tree).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(pairs, "pair").union(own_terms)


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources of ``documents``, compared within each language."""
    return audit_sources(tables.read(spark, tables_dir, "documents"))
