"""Packing of tokenised documents into sequences of fixed length, filling gaps exactly.

What fits together depends on lengths alone, and there are at most as many lengths as
a sequence has tokens. The plan is therefore made from the counts of each length: a
gap is filled by one, two or three lengths whose sum is exactly the gap while such
pieces are left, and by the largest that fits otherwise. A pattern is used as often as
the counts allow. The pieces themselves stay on the executors, where each takes the
slot that the plan keeps for its rank among the pieces of its length.
"""
from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import ship_package
from . import tables
from .words import CHUNKS, buffers, hash_words, ranges, slices

CAPACITY = 2048
END_OF_TEXT = 0

# Characters whose normal form is the character itself and whose class (letter, digit,
# other) and lower case are the same in every tokenizer library. Anything else goes
# through the tokenizer's own normaliser.
_PLAIN = "\t\n\r\x20-\x7eÀ-ÖØ-öø-ÿ"
_ODD = re.compile(rf"[^{_PLAIN}]|<\|")


class ChunkTokenizer:
    """Token ids of whole columns, with a bounded memory of the chunks met so far.

    No token reaches over white space and chunks between blanks repeat, so each chunk
    is encoded once and its ids are copied wherever it stands again. The ids are the
    ones that the tokenizer gives for the whole text.
    """

    #: Splits lower-case plain text as the vocabulary's own rule does.
    SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
    SLOTS = 1 << 21

    def __init__(self, definition: str, remember: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers
        self.whole = Tokenizer.from_str(definition)
        self.model = self.whole.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = {c: level.pre_tokenize_str(chr(c))[0][0] for c in [*range(0x21, 0x7F), *range(0xDF, 0x100)]}
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        """Start anew: ids of all known chunks in one array, and a table from hash to chunk."""
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.start, self.length, self.chunks = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), 0
        self.slot_hash, self.slot_chunk = np.zeros(self.SLOTS, np.uint64), np.full(self.SLOTS, -1, np.int32)
        self.words: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        """Ids of a text, through the tokenizer's model word by word where the text is plain."""
        if _ODD.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        out: list[int] = []
        for word in self.SPLIT.findall(text.lower()):
            ids = self.words.get(word)
            if ids is None:
                ids = self.words[word] = [t.id for t in self.model.tokenize(word.translate(self.bytes))]
            out += ids
        return out

    def _learn(self, chunks: list[str]) -> np.ndarray:
        encoded = [self.encode(c) for c in chunks]
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.array([i for ids in encoded for i in ids], np.uint32)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.chunks + len(length) > len(self.start):
            self.start, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.length))
        new = np.arange(self.chunks, self.chunks + len(length))
        self.ids[self.used:self.used + len(flat)] = flat
        self.start[new], self.length[new] = self.used + np.cumsum(length) - length, length
        self.used, self.chunks = self.used + len(flat), self.chunks + len(length)
        return new

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a string column, and where each text begins (one entry more)."""
        if self.chunks > self.remember:
            self._forget()
        data, offsets = buffers(column)
        found = hash_words(data, offsets, CHUNKS)
        slot = (found.hashes >> np.uint64(43)).astype(np.int64)
        chunk = self.slot_chunk[slot].astype(np.int64)
        new = np.flatnonzero((chunk < 0) | (self.slot_hash[slot] != found.hashes))
        if len(new):
            _, where, back = np.unique(found.hashes[new], return_index=True, return_inverse=True)
            where = new[where]
            body = data.tobytes()
            learnt = self._learn([body[a:b].decode("utf-8") for a, b in
                                  zip(found.starts[where].tolist(), found.ends[where].tolist())])
            chunk[new] = learnt[back]
            self.slot_hash[slot[where]], self.slot_chunk[slot[where]] = found.hashes[where], learnt
        length = self.length[chunk]
        at = np.concatenate([[0], np.cumsum(length)])[found.first]
        return self.ids[ranges(self.start[chunk], length)], at


class Plan(NamedTuple):
    """Slots by piece length: ranks from ``rank`` on belong to a pattern's bins.

    Each bin takes ``per_bin`` pieces of this length, the first at ``offset``.
    """
    length: np.ndarray
    rank: np.ndarray
    per_bin: np.ndarray
    first_bin: np.ndarray
    offset: np.ndarray
    bins: int


def _fill_exactly(gap: int, left: np.ndarray) -> list[int] | None:
    """One, two or three lengths that sum to ``gap`` and are all available, the largest first."""
    if left[gap]:
        return [gap]
    have = np.flatnonzero(left[:gap])[::-1]
    a = have[have * 2 >= gap]
    b = gap - a
    good = (left[b] > 0) & ((a != b) | (left[a] > 1))
    if good.any():
        k = int(np.argmax(good))
        return [int(a[k]), int(b[k])]
    for a in have[have * 3 >= gap].tolist():
        b = have[(have <= a) & (have * 2 >= gap - a) & (have < gap - a)]
        c = gap - a - b
        uses_a, uses_b = (b == a).astype(int) + (c == a), (c == b)
        good = (left[c] > 0) & (left[a] > uses_a) & (left[b] > uses_b)
        if good.any():
            k = int(np.argmax(good))
            return [a, int(b[k]), int(c[k])]
    return None


def plan_bins(counts: dict[int, int], capacity: int) -> Plan:
    """Assign all pieces, given only how many there are of each length (1 to ``capacity``)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    taken, rows, bins = np.zeros_like(left), [], 0
    while len(have := np.flatnonzero(left)):
        pattern, gap = [int(have[-1])], capacity - int(have[-1])
        left[pattern[0]] -= 1
        while gap:
            if more := _fill_exactly(gap, left):
                gap = 0
            elif len(fits := np.flatnonzero(left[:gap + 1])):
                more = [int(fits[-1])]
                gap -= more[0]
            else:
                break
            for length in more:
                left[length] -= 1
            pattern += more
        lengths, uses = np.unique(pattern, return_counts=True)
        left[lengths] += uses
        times = int((left[lengths] // uses).min())
        offset = 0
        for length, per_bin in zip(lengths.tolist(), uses.tolist()):
            rows.append((length, int(taken[length]), per_bin, bins, offset))
            taken[length] += per_bin * times
            offset += length * per_bin
        left[lengths] -= uses * times
        bins += times
    rows.sort()
    return Plan(*(np.array([r[k] for r in rows], np.int64) for k in range(5)), bins)


def tokenize_pieces(docs: DataFrame, doc_id: str, text: str, definition: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, numbered by length within each task."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkTokenizer(shared.value)
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([END_OF_TEXT], "<u4")
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, at = tokenizer.encode_column(batch.column("text"))
                size = np.diff(at) + 1
                cuts = -(-size // capacity)
                row, piece = np.repeat(np.arange(len(size)), cuts), ranges(np.zeros_like(cuts), cuts)
                start = piece * capacity
                length = np.minimum(size[row] - start, capacity)
                crc = np.zeros(len(row), np.int64)
                for i, (a, n, last) in enumerate(zip((at[row] + start).tolist(), length.tolist(),
                                                     (start + length == size[row]).tolist())):
                    crc[i] = zlib.crc32(end, zlib.crc32(ids[a:a + n - 1])) if last else zlib.crc32(ids[a:a + n])
                order = np.argsort(length, kind="stable")
                lengths, n = np.unique(length, return_counts=True)
                rank = np.empty_like(length)
                rank[order] = ranges(seen[lengths], n)
                seen[lengths] += n
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()),
                     *(pa.array(x, pa.int64()) for x in (start, length, crc, rank))],
                    names=["id", "piece", "start", "length", "ids_crc32", "rank"])

    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    pieces = chosen.mapInArrow(encode, f"id {kind}, piece int, start long, length long, ids_crc32 long, rank long")
    return pieces.withColumn("task", F.spark_partition_id())


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the definition (JSON text) of a word-level BPE vocabulary. A
    document is its ids and a closing 0; only longer documents are cut. Returns per
    piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. A null or empty text is one piece of length 1. Repeated rows and null
    ids are packed like any other row.
    """
    spark = docs.sparkSession
    pieces = tables.Scratch(spark, "packing").keep(tokenize_pieces(docs, doc_id, text, tokenizer, capacity))
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    plan = plan_bins({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = counts.withColumn("before", F.sum("n").over(
        W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1))).drop("n")
    ranked = pieces.join(before, ["task", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.coalesce("before", F.lit(0)) + F.col("rank")).alias("rank"))
    width = int(plan.rank.max(initial=0)) + 1
    keys = plan.length.astype(object) * width + plan.rank  # exact whatever the counts
    keys = keys.astype(np.int64) if capacity * width < 2**62 else keys

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = np.searchsorted(keys, (length * width + np.minimum(rank, width - 1)).astype(keys.dtype), "right") - 1
            nth = rank - plan.rank[slot]
            bins = plan.first_bin[slot] + nth // plan.per_bin[slot]
            offset = plan.offset[slot] + nth % plan.per_bin[slot] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(bins), pa.array(offset)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = ranked.schema["id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long").withColumnRenamed("id", doc_id)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` in sequences of 2048 tokens of the 49k-word BPE vocabulary.

    ``tokenizer_dir`` holds the vocabulary file; by default the folder that the
    environment variable TOKENIZER_DIR names on the driver.
    """
    return pack(tables.read(spark, tables_dir, "documents"), word_vocabulary(tokenizer_dir))


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    import os
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
