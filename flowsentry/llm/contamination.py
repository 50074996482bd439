"""Benchmark passages in training text, found with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items. A document streams
through it word by word; the automaton's state gives, at each word, the longest run
ending there that some item contains. Wherever that run reaches the window length,
the words inside it are hits, and the state names the items that hold the window.

Documents are read once and never shuffled. Stretches of words that no item uses
cannot match and are skipped before the automaton sees them.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from . import tables
from .words import hash_column, hash_words, slices

WINDOW = 10
MAX_WORDS = 250_000


class Automaton:
    """Suffix automaton of several word sequences, with the items that hold each window.

    A window is ``size`` consecutive words of an item; an item with fewer words, but
    at least one, is one window.
    """

    def __init__(self, items: list[tuple[str | None, list[int]]], size: int):
        self.size = size
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        order = sorted(range(len(self.length)), key=self.length.__getitem__)
        # The ancestor that holds the last `size` words of a state's runs.
        self.anchor = [-1] * len(order)
        for v in order:
            if self.length[v] >= size:
                up = self.link[v]
                self.anchor[v] = v if self.length[up] < size else self.anchor[up]
        self.items: dict[int, set[str | None]] = {}
        own: dict[int, list[tuple[int, set[str | None]]]] = {}
        for name, words in items:
            v = 0
            for n, word in enumerate(words, 1):
                v = self.next[v][word]
                if n >= size:
                    self.items.setdefault(self.anchor[v], set()).add(name)
            if 0 < len(words) < size:
                while self.length[self.link[v]] >= len(words):
                    v = self.link[v]
                same = next((s for n, s in own.setdefault(v, []) if n == len(words)), None)
                if same is None:
                    own[v].append((len(words), same := set()))
                same.add(name)
        # Whole short items that end a state's runs, its own and those of its ancestors.
        self.short: dict[int, list[tuple[int, set[str | None]]]] = {}
        for v in order[1:] if own else []:
            if found := own.get(v, []) + self.short.get(self.link[v], []):
                self.short[v] = found
        self.least = min((min(len(words), size) for _, words in items if words), default=size)
        self.vocabulary = np.unique(np.array(list(self.next[0]), np.uint64))

    def _extend(self, last: int, word: int) -> int:
        def split(p: int, q: int) -> int:
            clone = len(self.next)
            self.next.append(dict(self.next[q]))
            self.length.append(self.length[p] + 1)
            self.link.append(self.link[q])
            self.link[q] = clone
            while p != -1 and self.next[p].get(word) == q:
                self.next[p][word] = clone
                p = self.link[p]
            return clone

        q = self.next[last].get(word)
        if q is not None:
            return q if self.length[q] == self.length[last] + 1 else split(last, q)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        p = last
        while p != -1 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p != -1:
            q = self.next[p][word]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else split(p, q)
        return new

    def match(self, words: list[int], base: int, spans: list[list[int]], names: set[str | None]) -> int:
        """Add the spans of hit words (from ``base``) and the items found; return the longest match."""
        v = run = best = 0
        nexts, link, length, size, short = self.next, self.link, self.length, self.size, self.short
        for at, word in enumerate(words, base + 1):
            to = nexts[v].get(word)
            while to is None and v:
                v = link[v]
                run = length[v]
                to = nexts[v].get(word)
            if to is None:
                continue
            v, run = to, run + 1
            hit = 0
            if run >= size:
                hit = size
                names |= self.items[self.anchor[v]]
            if short and v in short:
                for n, found in short[v]:
                    if n <= run:
                        hit = max(hit, n)
                        names |= found
            if hit:
                best = max(best, run)
                start = at - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, at])
        return best


class Matcher:
    """Applies an automaton to the word hashes of many texts."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.known = np.zeros(1 << 20, bool)
        self.known[(automaton.vocabulary >> np.uint64(44)).astype(np.int64)] = True

    def __call__(self, words) -> dict[int, tuple[list[list[int]], set[str | None], int]]:
        """Text number -> (spans of hit words, items, longest match), for texts with hits."""
        known = self.known[(words.hashes >> np.uint64(44)).astype(np.int64)]
        breaks = np.zeros(len(known) + 1, bool)
        breaks[words.first] = True
        opens = np.flatnonzero(known & (breaks[:-1] | ~np.concatenate([[False], known[:-1]])))
        closes = np.flatnonzero(known & (breaks[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        long = closes - opens >= self.automaton.least
        opens, closes = opens[long], closes[long]
        texts = np.searchsorted(words.first, opens, "right") - 1
        out: dict[int, tuple[list[list[int]], set[str | None], int]] = {}
        for text, a, b in zip(texts.tolist(), opens.tolist(), closes.tolist()):
            spans, names, longest = out.get(text, ([], set(), 0))
            best = self.automaton.match(words.hashes[a:b].tolist(), a - int(words.first[text]), spans, names)
            if spans:
                out[text] = spans, names, max(longest, best)
        return out


def item_automata(items: DataFrame, item_id: str, text: str, window: int, max_words: int) -> list[Automaton]:
    """One automaton for every ``max_words`` words of benchmark text.

    Benchmarks are small beside the corpus, but their number is open. Each part is
    collected on its own, so neither the driver nor a task holds more than one part.
    """
    chosen = items.select(F.col(item_id).cast("string").alias("name"), F.col(text).alias("text")).where("text is not null")
    # Every word takes at least two bytes with its separator.
    size = chosen.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    parts = int(size // max_words) + 1
    automata = []
    for part in range(parts):
        rows = chosen.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).toArrow()
        texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
        words = hash_column(texts)
        automata.append(Automaton([(name, words.hashes[a:b].tolist()) for name, a, b in
                                   zip(rows["name"].to_pylist(), words.first, words.first[1:])], window))
    return automata


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       max_words: int = MAX_WORDS) -> DataFrame:
    """Benchmark windows found in each document.

    One row per row of ``docs``: the id, ``n_words``, ``n_hit`` (words inside any
    window), ``item_ids`` (sorted), ``longest`` (longest run shared with an item, 0
    without a hit) and ``spans`` (start and end word of each hit stretch). Null and
    empty texts have no words. Items without words match nothing; an item without an
    id marks words but is not listed. Repeated rows get one result each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    automata = [spark.sparkContext.broadcast(a) for a in item_automata(items, item_id, item_text, window, max_words)]
    id_type = docs.schema[doc_id].dataType
    schema = T.StructType([
        T.StructField(doc_id, id_type), T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("item_ids", T.ArrayType(T.StringType())), T.StructField("longest", T.IntegerType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType())))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [Matcher(a.value) for a in automata]
        for whole in batches:
            for batch in slices(whole, "text"):
                words = hash_column(batch.column("text"))
                found = _merge([m(words) for m in matchers])
                rows = [found.get(i, ([], set(), 0)) for i in range(batch.num_rows)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id"), pa.array(np.diff(words.first), pa.int64()),
                    pa.array([sum(b - a for a, b in spans) for spans, _, _ in rows], pa.int64()),
                    pa.array([sorted(n for n in names if n is not None) for _, names, _ in rows], pa.list_(pa.string())),
                    pa.array([longest for _, _, longest in rows], pa.int32()),
                    pa.array([spans for spans, _, _ in rows], pa.list_(pa.list_(pa.int32())))], names=schema.names)

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(scan, schema)


def _merge(parts: list[dict]) -> dict:
    """Union the findings of several automata over the same texts."""
    out = parts[0]
    for part in parts[1:]:
        for text, (spans, names, longest) in part.items():
            old, others, best = out.get(text, ([], set(), 0))
            joined: list[list[int]] = []
            for a, b in sorted(old + spans):
                if joined and joined[-1][1] >= a:
                    joined[-1][1] = max(joined[-1][1], b)
                else:
                    joined.append([a, b])
            out[text] = joined, others | names, max(best, longest)
    return out


def remove_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                         item_text: str = "text", window: int = WINDOW, max_coverage: float = 0.5,
                         max_words: int = MAX_WORDS) -> DataFrame:
    """Cut benchmark windows out of texts and drop documents that mostly consist of them.

    Every hit span is replaced by a line break, again until none is left, since the
    words around a cut may form a window of their own. A document goes when more than
    ``max_coverage`` of its words were hit. All columns of ``docs`` are kept; null and
    empty texts pass unchanged.
    """
    spark = docs.sparkSession
    ship_package(spark)
    automata = [spark.sparkContext.broadcast(a) for a in item_automata(items, item_id, item_text, window, max_words)]

    def cut(body: bytes, matchers: list[Matcher]) -> str | None:
        total, gone = None, 0
        while True:
            data = np.frombuffer(body, np.uint8)
            words = hash_words(data, np.array([0, len(data)]))
            total = len(words.hashes) if total is None else total
            found = _merge([m(words) for m in matchers])
            if not found:
                return body.decode("utf-8") if gone <= max_coverage * total else None
            pieces, last = [], 0
            for a, b in found[0][0]:
                pieces.append(body[last:int(words.starts[a])])
                last = int(words.ends[b - 1])
                gone += b - a
            body = b"\n".join([*pieces, body[last:]])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [Matcher(a.value) for a in automata]
        for whole in batches:
            for batch in slices(whole, "text"):
                found = _merge([m(hash_column(batch.column("text"))) for m in matchers])
                if not found:
                    yield batch
                    continue
                texts = batch.column("text").to_pylist()
                for i in found:
                    texts[i] = cut(texts[i].encode("utf-8"), matchers)
                keep = np.array([i not in found or texts[i] is not None for i in range(len(texts))])
                yield pa.RecordBatch.from_arrays([pa.array(texts, batch.schema.field("text").type), batch.column("row")],
                                                 schema=batch.schema).filter(pa.array(keep))

    packed = tables.text_and_row(docs, text)
    return tables.whole_rows(packed.mapInArrow(clean, packed.schema), docs, text)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words inside ten-word windows of ``benchmark``, and a digest of the items found."""
    found = find_contamination(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest")
