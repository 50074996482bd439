"""Repeated lines across documents: an exact set-similarity join on the words of lines.

Lines with the same set of words are one item. The words of every item are ordered from
rare to frequent. Two sets can only reach the similarity if their first few words in
that order share one (prefix filter), if the shared word leaves enough words behind it
(positional filter), and if their sizes are close (length filter). A signature of the words
bounds the overlap of the pairs that remain; the rest are checked on the full sets. A line
is removed when an earlier one is similar.

Each distinct set is stored once, with its first place. Only its first few words are
dealt to the tasks that compare; full sets are joined to the pairs that are left to check.
"""
from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from . import tables
from .groups import by_chunk
from .words import buffers, hash_words, mix, ranges, slices

SIMILARITY = 0.8
MIN_WORDS = 3
#: Words are counted by hash in so many places. A task counts to 255, which only the most frequent words reach.
COUNTS, CHUNK = 1 << 24, 1 << 16
#: Words' groups are compared in so many turns, so that only that share of the dealt words is on disk at once.
TURNS = 4
#: Bits of a set's signature, in 64-bit columns.
SIGNATURE = [f"bits{i}" for i in range(4)]
_HASH = 34  # bits of a word's hash; the six above them hold its frequency class
#: From this class on (some thousand uses), a word's sets are dealt by their size too.
FREQUENT = 36
#: So many pairs are looked at together.
PAIRS = 1 << 19


class Lines:
    """Word sets of the lines of a string column."""

    def __init__(self, column: pa.Array, frequency: np.ndarray, min_words: int):
        data, offsets = buffers(column)
        words = hash_words(data, offsets)
        text = np.repeat(np.arange(len(column)), np.diff(words.first))
        feeds = np.flatnonzero(data == 10)
        before = np.bincount(np.searchsorted(words.starts, feeds), minlength=len(text) + 1)[:len(text)]
        line = np.cumsum(before) - np.searchsorted(feeds, offsets[:-1])[text] + 1
        opens = np.ones(len(text), bool)
        opens[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(opens)
        n = np.diff(np.concatenate([at, [len(text)]]))
        at, n = at[n >= min_words], n[n >= min_words]
        self.text, self.line = text[at], line[at]
        hashes = words.hashes[ranges(at, n)]
        token = (frequency[(hashes >> np.uint64(40)).astype(np.int64)].astype(np.uint64) << np.uint64(_HASH)) | (hashes >> np.uint64(64 - _HASH))
        owner = np.repeat(np.arange(len(n)), n)
        if len(n) < 1 << 24:
            both = np.sort((owner.astype(np.uint64) << np.uint64(40)) | token)
            owner, token = (both >> np.uint64(40)).astype(np.int64), both & np.uint64((1 << 40) - 1)
        else:
            order = np.lexsort((token, owner))
            owner, token = owner[order], token[order]
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
        self.token = token[new]
        self.first = np.searchsorted(owner[new], np.arange(len(n) + 1))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.token))])
        self.key = mix(total[self.first[1:]] - total[self.first[:-1]]).view(np.int64)


def pack_tokens(token: np.ndarray, first: np.ndarray) -> pa.Array:
    """40-bit tokens of each set as five bytes each."""
    body = np.ascontiguousarray(token.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).ravel()
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [
        None, pa.py_buffer((first * 5).astype(np.int64)), pa.py_buffer(body)]).cast(pa.binary())


def unpack_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8)[at[0]:at[-1]].reshape(-1, 5) if len(column) and at[-1] > at[0] else np.zeros((0, 5), np.uint8)
    wide = np.zeros((len(body), 8), np.uint8)
    wide[:, :5] = body
    return wide.view("<u8").ravel(), (at - at[0]) // 5


def word_frequency(texts: DataFrame) -> np.ndarray:
    """Frequency class of each hash place: 0 for no use, 1 for one, and three for each doubling.

    The table's size doesn't depend on the texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTS, np.uint8)
        for batch in batches:
            place, n = np.unique(hash_words(*buffers(batch.column("text"))).hashes >> np.uint64(40), return_counts=True)
            place = place.astype(np.int64)
            total[place] = np.minimum(total[place] + n, 255)
        for k in range(0, COUNTS, CHUNK):
            yield pa.RecordBatch.from_arrays([pa.array([k // CHUNK], pa.int32()), pa.array([total[k:k + CHUNK].tobytes()])], names=["chunk", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, body in zip(batch.column("chunk").to_pylist(), batch.column("n")):
                sums[k] = sums.get(k, 0) + np.frombuffer(body.as_buffer(), np.uint8).astype(np.int64)
        classes = [np.where(n > 0, np.minimum(1 + np.ceil(3 * np.log2(np.maximum(n, 1))), 63), 0).astype(np.uint8).tobytes() for n in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(classes, pa.binary())], names=["chunk", "n"])

    kind = "chunk int, n binary"
    total = np.zeros(COUNTS, np.uint8)
    for row in texts.mapInArrow(count, kind).repartition("chunk").mapInArrow(add, kind).collect():
        total[row["chunk"] * CHUNK:(row["chunk"] + 1) * CHUNK] = np.frombuffer(row["n"], np.uint8)
    return total


class Seen:
    """Tells keys that a task meets for the first time; now and then one is forgotten and told again."""

    def __init__(self, slots: int = 1 << 18):
        self.keys, self.shift = np.zeros(slots, np.int64), np.uint64(64 - slots.bit_length() + 1)

    def new(self, keys: np.ndarray) -> np.ndarray:
        _, first = np.unique(keys, return_index=True)
        slot = (mix(keys[first].view(np.uint64)) >> self.shift).astype(np.int64)
        fresh = self.keys[slot] != keys[first]
        self.keys[slot] = keys[first]
        return np.sort(first[fresh])


def distinct_sets(texts: DataFrame, frequency, min_words: int) -> DataFrame:
    """Each distinct word set once: ``key``, ``tokens``, its first ``place`` (id, line) and its number of ``uses``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Seen()
        for whole in batches:
            for batch in slices(whole, "text"):
                found = Lines(batch.column("text"), frequency.value, min_words)
                # Only the first use in a task carries the words.
                size = np.zeros(len(found.key), np.int64)
                new = seen.new(found.key)
                size[new] = np.diff(found.first)[new]
                tokens = pack_tokens(found.token[ranges(found.first[:-1], size)], np.concatenate([[0], np.cumsum(size)]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(found.text)), pa.array(found.line, pa.int32()), pa.array(found.key), tokens],
                    names=["id", "line", "key", "tokens"])

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(sets, f"id {kind}, line int, key long, tokens binary")
            .groupBy("key").agg(F.min(F.struct("id", "line")).alias("place"), F.count("*").alias("uses"), F.max("tokens").alias("tokens")))


def members(rows: DataFrame, *columns: str) -> np.ndarray:
    """Which places the hashes in some columns take: a filter of fixed size that lets all of them pass, and few others."""
    places = rows.select(F.explode(F.array(*columns)).alias("hash")).select((F.shiftrightunsigned("hash", 40) + 1).alias("place"))
    bits = np.zeros(COUNTS // 8, np.uint8)
    chunks = places.groupBy(F.bitmap_bucket_number("place").alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    for row in chunks.collect():
        bits[(row["chunk"] - 1) * 4096:row["chunk"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def among(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = (hashes.view(np.uint64) >> np.uint64(40)).astype(np.int64)
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0


def signatures(token: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Parities of how many words of each set fall on each of 256 places.

    Two sets differ in at least as many words as their signatures do in bits; parities
    still tell sets of some hundred words apart, where a plain bitmap would be full.
    """
    n = len(first) - 1
    place = (mix(token) >> np.uint64(56)).astype(np.int64) + np.repeat(np.arange(n), np.diff(first)) * 256
    odd = (np.bincount(place, minlength=256 * n) & 1).astype(np.uint8).reshape(n, 256)
    return np.packbits(odd, axis=1).view(">i8").astype(np.int64)


def with_signatures(sets: DataFrame) -> DataFrame:
    """The sets with their signatures, so that no turn has to make them again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = signatures(*unpack_tokens(batch.column("tokens")))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(bits[:, i]) for i in range(len(SIGNATURE)))],
                                             names=[*batch.schema.names, *SIGNATURE])

    return sets.mapInArrow(run, T.StructType([*sets.schema, *(T.StructField(c, T.LongType()) for c in SIGNATURE)]))


def _tasks_of(sets: pa.RecordBatch, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tasks in which sets meet others: set, place of the shared word, task; and the size of every set.

    A set goes to the tasks of its prefix words that occur elsewhere. Frequent words are dealt
    by the size of the set too: a set also visits the band above its own, where sets of
    similar size may lie. A visit has the complement of the place.
    """
    token, first = unpack_tokens(sets.column("tokens"))
    size = np.diff(first)
    prefix = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
    item, at = np.repeat(np.arange(len(size)), prefix), ranges(first[:-1], prefix)
    use = token[at] >> np.uint64(_HASH) > 1
    item, at = item[use], at[use]
    frequent = token[at] >> np.uint64(_HASH) >= FREQUENT
    band = np.where(frequent, np.floor(np.log(size[item]) / -np.log(similarity - 1e-6)).astype(np.int64), 0)
    visit = np.repeat([False, True], [len(item), frequent.sum()])
    item, at, band = (np.concatenate([v, v[frequent]]) for v in (item, at, band))
    task = mix(token[at] + ((band + visit).astype(np.uint64) << np.uint64(40)))
    return item, np.where(visit, ~(at - first[item]), at - first[item]), task, size


def _dealt_to(similarity: float, tasks):
    """The sets that go to some of the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, _, task, _ = _tasks_of(batch, similarity)
            yield batch.take(pa.array(np.unique(item[among(task, tasks.value)])))
    return run


def _postings(similarity: float, turn: int, tasks=None, keys=None):
    """The sets of each task, with what the filters need.

    Each turn deals its share of the tasks. With ``tasks`` and ``keys``, only some tasks are
    dealt, and some sets marked ``open``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, at, task, size = _tasks_of(batch, similarity)
            key = batch.column("key").to_numpy()
            use = task % np.uint64(TURNS) == turn
            if tasks is not None:
                use &= among(task, tasks.value)
            item, at, task = item[use], at[use], task[use]
            marked = among(key, keys.value) if keys is not None else np.ones(len(key), bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(task.view(np.int64)), batch.column("id").take(pa.array(item)), batch.column("line").take(pa.array(item)),
                 pa.array(key[item]), pa.array(size[item], pa.int32()), pa.array(at, pa.int32()), pa.array(marked[item]),
                 *(batch.column(c).take(pa.array(item)) for c in SIGNATURE)],
                names=["task", "id", "line", "key", "size", "at", "open", *SIGNATURE])
    return run


def _pairs(similarity: float, every: bool):
    """Pairs of a later and an earlier set of a task that pass the filters; the sets come in order.

    Each set is paired with the first such one; ``more`` tells that there are others. With
    ``every``, the sets marked ``open`` are paired with all of them.

    Similar sets are found in the task of the first word that they share. All that they share
    stands from there on, which bounds how large a partner may be. The sets of a task are
    therefore sorted by size, and each only meets the larger ones within its bound.
    """
    def compare(groups: pa.Table) -> pa.RecordBatch:
        task, key = groups["task"].to_numpy(), groups["key"].to_numpy()
        size, at = (groups[c].to_numpy().astype(np.int64) for c in ("size", "at"))
        visit, opened = at < 0, groups["open"].to_numpy()
        signature = np.stack([groups[c].to_numpy().view(np.uint64) for c in SIGNATURE], axis=1)  # bits are counted without a sign
        largest = np.floor((size - np.where(visit, ~at, at)) * ((1 + similarity) / similarity) + 1e-6).astype(np.int64) - size
        group = np.cumsum(np.concatenate([[False], task[1:] != task[:-1]])) << 32
        order = np.argsort(group + size, kind="stable")
        end = np.searchsorted((group + size)[order], (group + np.maximum(largest, 0))[order], "right")
        meets = np.maximum(end - np.arange(1, len(task) + 1), 0)
        partner, partners = np.full(len(task), len(task)), np.zeros(len(task), np.int64)
        left, right = [], []
        cuts = np.unique(np.searchsorted(np.cumsum(meets), np.arange(0, meets.sum() + PAIRS, PAIRS)))
        for low, high in zip(cuts, [*cuts[1:], len(task)]):
            small = np.repeat(np.arange(low, high), meets[low:high])
            large = order[ranges(np.arange(low + 1, high + 1), meets[low:high])]
            small = order[small]
            good = (size[small] <= largest[large]) & ~(visit[small] & visit[large])
            small, large = small[good], large[good]
            b, a = np.maximum(small, large), np.minimum(small, large)
            good = opened[b]
            b, a = b[good], a[good]
            total = size[b] + size[a]
            good = total - np.bitwise_count(signature[b] ^ signature[a]).sum(1, dtype=np.int64) >= 2 * np.ceil(total * (similarity / (1 + similarity)) - 1e-9)
            b, a = b[good], a[good]
            if every:
                left.append(b)
                right.append(a)
            else:
                np.minimum.at(partner, b, a)
                np.add.at(partners, b, 1)
        if every:
            later, earlier = (np.concatenate(v) if v else np.zeros(0, np.int64) for v in (left, right))
        else:
            later = np.flatnonzero(partners)
            earlier = partner[later]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in (task[later], key[later], key[earlier], partners[later] > 1)],
                                          names=["task", "key", "other", "more"])
    return compare


def _similar(similarity: float):
    """The candidate pairs that reach the similarity on their full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, first_a), (b, first_b) = (unpack_tokens(batch.column(c)) for c in ("tokens", "others"))
            size_a, size_b = np.diff(first_a), np.diff(first_b)
            pair = np.concatenate([np.repeat(np.arange(len(size_a)), size_a), np.repeat(np.arange(len(size_b)), size_b)])
            order = np.lexsort((np.concatenate([a, b]), pair))
            token, pair = np.concatenate([a, b])[order], pair[order]
            both = np.bincount(pair[1:][(token[1:] == token[:-1]) & (pair[1:] == pair[:-1])], minlength=len(size_a))
            good = pa.array(both >= similarity * (size_a + size_b - both) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("key").filter(good)], names=["key"])
    return run


def similar_to_earlier(sets: DataFrame, scratch: tables.Scratch, similarity: float) -> DataFrame:
    """Keys of the sets that are similar to one with an earlier place.

    Each set is first held against one earlier set for each of its prefix words, which
    settles most members of a large group of variants with few pairs. Only what no such
    pair settles meets all earlier ones.
    """
    context = sets.sparkSession.sparkContext
    kind = sets.schema["place"].dataType["id"].dataType.simpleString()
    # Smaller sets can only be similar to equal ones, which are one item already.
    least = math.ceil((similarity - 1e-9) / (1 - similarity + 1e-9))
    placed = sets.where(F.octet_length("tokens") >= 5 * least).select("key", "place.id", "place.line", "tokens", *SIGNATURE)

    def candidates(placed: DataFrame, tasks=None, keys=None) -> DataFrame:
        def deal(turn: int) -> DataFrame:
            dealt = placed.mapInArrow(_postings(similarity, turn, tasks, keys), f"task long, id {kind}, line int, key long, size int, at int, "
                                      "open boolean, " + ", ".join(f"{c} long" for c in SIGNATURE))
            ordered = dealt.repartition("task").sortWithinPartitions("task", "id", "line", "key").drop("id", "line")
            return scratch.keep(ordered.mapInArrow(by_chunk(_pairs(similarity, keys is not None), "task"), "task long, key long, other long, more boolean"))

        return reduce(DataFrame.union, [deal(turn) for turn in range(TURNS)])

    def later_of(found: DataFrame) -> DataFrame:
        pairs = scratch.keep(found.select("key", "other").distinct())
        bits = context.broadcast(members(pairs, "key", "other"))

        @F.pandas_udf("boolean")
        def wanted(key: pd.Series) -> pd.Series:
            return pd.Series(among(key.to_numpy(), bits.value))

        full = scratch.keep(sets.select("key", "tokens").where(wanted("key")))
        both = pairs.join(full, "key").join(full.select(F.col("key").alias("other"), F.col("tokens").alias("others")), "other")
        return scratch.keep(both.select("key", "tokens", "others").mapInArrow(_similar(similarity), "key long").distinct())

    first = candidates(placed)
    settled = later_of(first)
    left = scratch.keep(first.where("more").join(settled, "key", "left_anti").select("task", "key"))
    if left.isEmpty():
        return settled
    tasks, keys = context.broadcast(members(left, "task")), context.broadcast(members(left, "key"))
    # Few sets meet again; they are picked once, so that the turns don't read all sets.
    again = scratch.keep(placed.mapInArrow(_dealt_to(similarity, tasks), placed.schema))
    return settled.union(later_of(candidates(again, tasks, keys))).distinct()


def find_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                        min_words: int = MIN_WORDS) -> DataFrame:
    """Lines whose set of words is similar to that of an earlier line.

    Earlier means a lower id, or a lower line of the same document; a null id comes
    first. Lines of fewer than ``min_words`` words are left alone. Returns for each
    document the id, ``text_hash``, ``n_lines`` (with enough words) and ``repeated`` (line
    numbers from 1). Rows with the same id and text are one document. A null or empty
    text has no lines.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = tables.Scratch(spark, "lines")
    chosen = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    frequency = spark.sparkContext.broadcast(word_frequency(chosen.select("text")))
    kind = chosen.schema["id"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                found = Lines(batch.column("text"), frequency.value, min_words)
                # Line 0 stands for the document itself and holds its number of lines.
                row = pa.array(np.concatenate([np.arange(batch.num_rows), found.text]))
                n_lines = pa.array(np.bincount(found.text, minlength=batch.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(row), batch.column("text_hash").take(row),
                     pa.array(np.concatenate([np.zeros(batch.num_rows, np.int64), found.line]), pa.int32()),
                     pa.concat_arrays([n_lines, pa.array(found.key)])], names=["id", "text_hash", "line", "key"])

    lines = scratch.keep(chosen.mapInArrow(keys, f"id {kind}, text_hash long, line int, key long"))
    sets = scratch.keep(with_signatures(distinct_sets(chosen.select("id", "text"), frequency, min_words)))
    later = similar_to_earlier(sets, scratch, similarity).withColumn("later", F.lit(True))
    marks = sets.select("key", "place", "uses").join(later, "key", "left").where("later OR uses > 1")
    again = lines.where("line > 0").join(marks, "key").where(F.coalesce("later", F.lit(False)) | (F.col("place") < F.struct("id", "line")))
    documents = lines.where("line = 0").select("id", "text_hash", F.col("key").alias("n_lines"), F.lit(None).cast("int").alias("line"))
    return (documents.union(again.select("id", "text_hash", F.lit(None).cast("long"), "line"))
            .groupBy("id", "text_hash").agg(F.max("n_lines").alias("n_lines"), F.sort_array(F.collect_set("line")).alias("repeated"))
            .withColumnRenamed("id", doc_id))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                        min_words: int = MIN_WORDS) -> DataFrame:
    """Cut repeated lines out of texts; a document that loses every word this way is dropped.

    Lines of fewer than ``min_words`` words stay, since short answers and headings recur in
    good prose. All columns stay. Other documents, also null and empty texts, pass unchanged.
    """
    found = find_repeated_lines(docs, doc_id, text, similarity, min_words).where("size(repeated) > 0")
    found = found.select(F.col(doc_id).alias("id"), "text_hash", "repeated")
    packed = tables.text_and_row(docs, text)
    joined = packed.join(found, F.col(f"row.`{doc_id}`").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash")), "left")
    rest = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, n: ~F.array_contains("repeated", n + 1)), "\n")
    cut = joined.withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(rest))
    return tables.whole_rows(cut.where(F.col("repeated").isNull() | F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")), docs, text)


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of ``documents`` that repeat an earlier line, however short."""
    return find_repeated_lines(tables.read(spark, tables_dir, "documents"), min_words=1).drop("text_hash")
