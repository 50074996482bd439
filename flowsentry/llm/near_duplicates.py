"""Near-duplicate documents: a chosen-path similarity join on runs of five words.

Documents with the same set of runs are one item. Items are split recursively: each run
of the search puts an item into the bucket of one sampled element of its set (by
min-wise hashing), and buckets that are still large are split again on further sampled
elements. Similar sets keep meeting while others part. Small buckets are compared by
brute force on short sketches, which joins likely partners into candidate groups. The
search is repeated as often as the wanted recall takes. Within a candidate group, every
pair is then checked on the full sets, so all reported links are exact.
"""
from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from . import tables
from .groups import block_pairs, by_group, components, join_linked
from .words import hash_column, mix, shingles, slices

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9999
SKETCH = 64
BUCKET, DEPTH = 512, 4

_FACTORS = (mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = (mix(np.arange(1001, SKETCH + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of five words of each text in ascending order, and where each text's begin."""
    runs, first = shingles(hash_column(column), WORDS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[new], np.searchsorted(text[new], np.arange(len(first)))


def sketches(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text with words, the least of its runs in each of 64 random orders."""
    at = first[:-1][np.diff(first) > 0]
    out = np.zeros((len(at), SKETCH), np.uint32)
    if len(at):
        short = (runs >> np.uint64(32)).astype(np.uint32)
        for k in range(SKETCH):
            out[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _TERMS[k], at)
    return out


def set_keys(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set (0: no words)."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs ^ np.uint64(0x5851F42D4C957F2D)))])
    size = np.diff(first)
    key = mix(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64)) | np.uint64(1)
    return np.where(size > 0, key, np.uint64(0)).view(np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            runs, first = shingle_sets(batch.column("text"))
            some = np.diff(first) > 0
            body = sketches(runs, first).tobytes()
            sketch, k = [], 0
            for has in some.tolist():
                sketch.append(body[k:k + 4 * SKETCH] if has else None)
                k += 4 * SKETCH * has
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(set_keys(runs, first)), pa.array(sketch, pa.binary())],
                                             names=["id", "key", "sketch"])


def _candidates(sketch_share: float):
    """Join the items of a bucket whose sketches agree well enough: (a, b) links to the lowest of each group."""
    def compare(group: pa.Table) -> pa.RecordBatch:
        keys = group["key"].to_numpy()
        s = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint32).reshape(-1, SKETCH)
        left, right = (np.flatnonzero(group[c].to_numpy(zero_copy_only=False)) for c in ("left", "right"))
        near = np.zeros((len(left), len(right)), bool)
        other = np.ascontiguousarray(s[right].T)
        for i, row in enumerate(s[left]):
            near[i] = (other == row[:, None]).sum(0) >= sketch_share * SKETCH
        a, b = join_linked(near, keys[left], keys[right])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([keys[left], keys[right]])), pa.array(np.concatenate([a, b]))],
                                          names=["a", "b"])
    return compare


def second_draws(similarity: float) -> float:
    """How often a split draws a second element, so that a pair of that similarity keeps one shared bucket on average."""
    return min(1 / similarity - 1, 1.0)


def number_of_searches(similarity: float, recall: float, splits: int = DEPTH - 1) -> int:
    """Searches after which a pair of that similarity has met with the wanted recall, though each of its buckets is split ``splits`` times."""
    together, second = 1.0, second_draws(similarity)
    for _ in range(splits):
        apart = 1 - similarity * together
        together = 1 - (1 - second) * apart - second * apart ** 2
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity * together))


def candidate_links(items: DataFrame, scratch: tables.Scratch, similarity: float, recall: float) -> DataFrame:
    """Chosen-path search over items (key, sketch): links within groups of likely partners.

    Items wander through the buckets by key alone; their sketches join them where elements are drawn or compared.
    """
    searches = number_of_searches(similarity, recall)
    # The share of equal sketch entries strays by its standard deviation; four of them are allowed.
    share = similarity - 4 * math.sqrt(similarity * (1 - similarity) / SKETCH)

    def element(n: str) -> F.Column:
        return F.expr(f"substring(sketch, 4 * ({n}) + 1, 4)")

    live = items.select("key", F.explode(F.array(*[F.xxhash64(F.lit(n), element(str(n))) for n in range(searches)])).alias("path"))
    found, steps = None, []
    for depth in range(DEPTH):
        sizes = live.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        live = scratch.keep(live.join(sizes, "path"))
        steps.append(live)
        both = F.lit(True)
        leaves = live.where(F.col("n") <= BUCKET).select(F.col("path").alias("task"), "key", both.alias("left"), both.alias("right"))
        found = leaves if found is None else found.union(leaves)
        live = live.where(F.col("n") > BUCKET)
        if live.isEmpty():
            break
        if depth == DEPTH - 1:
            found = found.union(block_pairs(live.select("path", "key"), "path", "key", 2 * BUCKET).select("task", "key", "left", "right"))
            break
        # A crowded bucket samples its next elements: one, and sometimes a second one.
        second = round(1000 * second_draws(similarity))
        live = live.join(items.select("key", "sketch"), "key").withColumn("draw", F.explode(F.expr(
            f"if(pmod(xxhash64(path, {depth}), 1000) < {second}, array(1, 2), array(1))")))
        live = live.select("key", F.xxhash64(
            "path", "draw", element(f"pmod(xxhash64(path, draw), {SKETCH})")).alias("path"))
    tasks = found.join(items.select("key", "sketch"), "key")
    links = scratch.keep(tasks.repartition("task").sortWithinPartitions("task").mapInArrow(
        by_group(_candidates(share), "task"), "a long, b long").where("a != b").distinct())
    scratch.drop(*steps)
    return links


def _common(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Number of shared elements of each left and right set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    number = np.cumsum(shared) - 1
    keep = shared[element]
    owner, element = owner[keep], number[element[keep]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    out = np.zeros((len(left), len(right)), np.float64)
    for lo in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(element, [lo, lo + columns])
        x = np.zeros((len(sets), columns), np.float32)
        x[owner[a:b], element[a:b] - lo] = 1
        out += x[left] @ x[right].T
    return out


def _verify(similarity: float):
    """Exact links within a task: per item the number of linked documents and the lowest linked item."""
    def compare(group: pa.Table) -> pa.RecordBatch:
        # Rows that repeat an id may come from several tasks, each with the same set.
        group = group.take(np.unique(group["key"].to_numpy(), return_index=True)[1])
        keys, copies = group["key"].to_numpy(), group["copies"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group["runs"].to_pylist()]
        left, right = (np.flatnonzero(group[c].to_numpy(zero_copy_only=False)) for c in ("left", "right"))
        size = np.array([len(s) for s in sets])
        common = _common(sets, left, right)
        near = common >= similarity * (size[left][:, None] + size[right][None, :] - common) - 1e-9
        near &= keys[left][:, None] != keys[right][None, :]
        a, b = join_linked(near, keys[left], keys[right])
        # Both sides of a task are the same rows, or have none in common.
        same = len(left) == len(keys)
        parts = [(keys[left], a, near @ copies[right])] + ([] if same else [(keys[right], b, near.T @ copies[left])])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names=["a", "b", "links"])
    return compare


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each item, once for all rows that repeat its id, and never from another text of that id."""
    told: set[int] = set()
    for whole in batches:
        for batch in slices(whole, "text"):
            runs, first = shingle_sets(batch.column("text"))
            keys = batch.column("key").to_numpy()
            rows = []
            for i in np.flatnonzero(set_keys(runs, first) == keys).tolist():
                if keys[i] not in told:
                    told.add(keys[i])
                    rows.append(i)
            body = [runs[first[i]:first[i + 1]].tobytes() for i in rows]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("root", "key", "copies")),
                                              pa.array(body, pa.binary())], names=["root", "key", "copies", "runs"])


def similarity_classes(docs: DataFrame, scratch: tables.Scratch, doc_id: str, text: str, similarity: float,
                       recall: float) -> tuple[DataFrame, DataFrame]:
    """Keys of all documents (id, key), and of each key its class, links and whether it represents the class."""
    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    sketched = scratch.keep(chosen.mapInArrow(_sketch_batches, f"id {kind}, key long, sketch binary"))
    items = scratch.keep(sketched.where("key != 0").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min("sketch").alias("sketch")))
    keys = scratch.keep(sketched.select("id", "key"))
    scratch.drop(sketched)
    groups = components(candidate_links(items.select("key", "sketch"), scratch, similarity, recall), scratch)
    # One text of each item in a candidate group: any copy of it has the same set.
    members = items.join(groups, items["key"] == groups["node"]).select("id", "key", "copies", "root")
    texts = (chosen.join(members, chosen["id"].eqNullSafe(members["id"])).select("root", "key", "copies", "text")
             .mapInArrow(_set_batches, "root long, key long, copies long, runs binary"))
    return keys, _link(texts, items, scratch, similarity)


def _link(texts: DataFrame, items: DataFrame, scratch: tables.Scratch, similarity: float) -> DataFrame:
    tasks = block_pairs(texts, "root", "key", BUCKET).select("task", "key", "copies", "runs", "left", "right")
    found = scratch.keep(tasks.repartition("task").sortWithinPartitions("task").mapInArrow(
        by_group(_verify(similarity), "task"), "a long, b long, links long"))
    roots = components(found.select("a", "b"), scratch)
    links = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    joined = (items.drop("sketch").join(roots, items["key"] == roots["node"], "left").join(links, "key", "left")
              .select("key", "id", F.coalesce("root", "key").alias("root"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    best = joined.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("best"))
    return joined.join(best, "root").select("key", F.col("best.id").alias("class_id"), "n_links",
                                            (F.col("key") == F.col("best.key")).alias("represents"), "id")


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                         recall: float = RECALL) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked when the Jaccard similarity of their sets of five-word runs
    is at least ``similarity``; a text of fewer words has one run. Returns per row the id,
    ``class_id`` (the lowest id reachable by links) and ``n_links`` (other rows linked
    directly, copies included). Null texts and texts without words link with nothing.
    Repeated rows are copies of each other.
    """
    keys, classes = similarity_classes(docs, tables.Scratch(docs.sparkSession, "near-duplicates"), doc_id, text, similarity, recall)
    return (keys.select("id", "key").join(classes.drop("id"), "key", "left")
            .select(F.col("id").alias(doc_id), F.when(F.col("key") == 0, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                         recall: float = RECALL) -> DataFrame:
    """Keep one document of each class, the one with the lowest id; all columns stay.

    Texts without words are no duplicates of anything and stay.
    """
    scratch = tables.Scratch(docs.sparkSession, "near-duplicates")
    _, classes = similarity_classes(docs, scratch, doc_id, text, similarity, recall)
    best = scratch.keep(classes.where("represents").select("key", F.col("id").alias("best")))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(set_keys(*shingle_sets(batch.column("text"))))],
                                                 names=["text", "row", "key"])

    from pyspark.sql import types as T
    packed = tables.text_and_row(docs, text)
    keyed = packed.mapInArrow(key, T.StructType([*packed.schema.fields, T.StructField("key", T.LongType())]))
    one = (keyed.join(best, "key").where(F.col(f"row.`{doc_id}`").eqNullSafe(F.col("best")))
           .dropDuplicates(["key"]).select("text", "row"))
    return tables.whole_rows(one.union(keyed.where("key = 0").select("text", "row")), docs, text)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``."""
    return find_near_duplicates(tables.read(spark, tables_dir, "documents"))
