"""Language of words and texts by a linear-chain conditional random field.

Each word scores every language by its first and last letters, the letter triples
inside it, and itself as an entry of a lexicon. Learned transitions say how likely the
language changes from one word to the next. Forward-backward gives each word's
probabilities, so a text that switches language is labelled word by word; the text's
own language is the one expected for most of its words.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import ship_package
from . import tables
from .words import WORDS, Words, buffers, hash_words, ranges, slices

LEXICON, AFFIXES, TRIPLES = 1 << 18, 1 << 14, 1 << 15
STRETCH = 256
UNKNOWN = "und"


class Evidence(NamedTuple):
    """Feature numbers: one lexicon entry, prefix and suffix per word, and one triple per byte of a word."""
    word: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    triple: np.ndarray
    first: np.ndarray  # the first triple of each word


def evidence(data: np.ndarray, words: Words) -> Evidence:
    value = np.concatenate([WORDS.values[data], np.zeros(2, np.uint64)])
    s, e = words.starts, words.ends
    size = e - s
    three, five = np.uint64(3), np.uint64(5)

    def pick(h: np.ndarray, slots: int) -> np.ndarray:
        return (h >> np.uint64(64 - slots.bit_length() + 1)).astype(np.int64)

    second, third = size > 1, size > 2
    prefix = value[s] + three * np.where(second, value[s + 1], 0) + five * np.where(third, value[s + 2], 0)
    suffix = value[e - 1] + three * np.where(second, value[e - 2], 0) + five * np.where(third, value[e - 3], 0)
    at = ranges(s, size)
    left = np.zeros(len(at), bool)
    before = np.cumsum(size) - size
    left[before] = True
    last = np.zeros(len(at), bool)
    last[np.cumsum(size) - 1] = True
    triple = value[at] + three * np.where(left, np.uint64(1), value[at - 1]) + five * np.where(last, np.uint64(2), value[at + 1])
    return Evidence(pick(words.hashes, LEXICON), pick(prefix, AFFIXES), pick(suffix, AFFIXES), pick(triple, TRIPLES), before)


class Model(NamedTuple):
    languages: list[str]
    word: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    triple: np.ndarray
    change: np.ndarray

    def potentials(self, x: Evidence) -> np.ndarray:
        """exp(score) of each word and language, scaled to at most 1."""
        score = self.word[x.word] + self.prefix[x.prefix] + self.suffix[x.suffix]
        if len(score):
            score = score + np.add.reduceat(self.triple[x.triple], x.first, axis=0)
            score -= score.max(1, keepdims=True)
        return np.exp(np.maximum(score, -30)).astype(np.float32)


def marginals(potential: np.ndarray, change: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's language, and the expected number of changes between languages.

    Sequences are ``size`` consecutive words from ``first``; all of them advance together.
    """
    k = potential.shape[1]
    move = np.exp(change - change.max()).astype(np.float32)
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), "left")  # sequences longer than t
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    a = np.full((len(size), k), 1 / k, np.float32)
    for t in range(longest):
        at = first[:active[t]] + t
        a = potential[at] * (a[:active[t]] @ move if t else a[:active[t]])
        a /= a.sum(1, keepdims=True)
        forward[at] = a
    pairs = np.zeros((k, k))
    for t in range(longest - 2, -1, -1):
        at = first[:active[t + 1]] + t
        coming = potential[at + 1] * backward[at + 1]
        b = coming @ move.T
        pairs += (forward[at] / np.maximum((forward[at] * b).sum(1, keepdims=True), 1e-30)).T @ coming * move
        backward[at] = b / b.sum(1, keepdims=True)
    p = forward * backward
    return p / p.sum(1, keepdims=True), pairs


def fit(texts: list[str], labels: list[str], rounds: int = 40, rate: float = 0.3, seed: int = 11) -> Model:
    """Learn from texts of one language each.

    Pieces of different texts are strung together, so that the training sequences
    switch language and the transitions can be learned.
    """
    languages = sorted(set(labels))
    k = len(languages)
    data, offsets = buffers(pa.array(texts, pa.string()))
    words = hash_words(data, offsets)
    number = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    # Cut the words into pieces of 5 to 60, and shuffle the pieces.
    cuts = np.unique(np.concatenate([words.first, np.cumsum(rng.integers(5, 60, len(words.hashes) // 5 + 1))]))
    cuts = cuts[cuts <= len(words.hashes)]
    pieces = rng.permutation(len(cuts) - 1)
    order = ranges(cuts[pieces], np.diff(cuts)[pieces])
    truth = np.repeat(number, np.diff(words.first))[order]
    words = Words(words.hashes[order], words.starts[order], words.ends[order], words.first)
    x = evidence(data, words)
    n = len(order)
    first = np.arange(0, n, 64)
    size = np.minimum(64, n - first)
    seen = np.zeros((k, k))
    inner = np.flatnonzero(np.arange(1, n) % 64 != 0)
    np.add.at(seen, (truth[inner], truth[inner + 1]), 1)
    model = Model(languages, *(np.zeros((s, k), np.float32) for s in (LEXICON, AFFIXES, AFFIXES, TRIPLES)), np.zeros((k, k), np.float32))
    squares = [np.full(w.shape, 1e-3, np.float32) for w in model[1:]]
    owner = np.repeat(np.arange(n), np.diff(np.concatenate([x.first, [len(x.triple)]])))
    for _ in range(rounds):
        p, pairs = marginals(model.potentials(x), model.change, first, size)
        p[np.arange(n), truth] -= 1
        for i, (weights, at, error) in enumerate(((model.word, x.word, p), (model.prefix, x.prefix, p),
                                                  (model.suffix, x.suffix, p), (model.triple, x.triple, p[owner]))):
            g = np.column_stack([np.bincount(at, error[:, j], len(weights)) for j in range(k)]) + 1e-2 * weights
            squares[i] += g * g
            weights -= rate * g / np.sqrt(squares[i])
        g = pairs - seen + 1e-2 * model.change
        squares[4] += g * g
        model.change[...] -= rate * g / np.sqrt(squares[4])
    return model


def label_words(model: Model, column: pa.Array) -> tuple[Words, np.ndarray]:
    """All words of a column and their language probabilities.

    Long texts are labelled in stretches of 256 words, so that every text advances in
    few steps; no word is left out.
    """
    data, offsets = buffers(column)
    words = hash_words(data, offsets)
    count = np.diff(words.first)
    cuts = -(-count // STRETCH)
    begin = ranges(np.zeros_like(cuts), cuts) * STRETCH
    size = np.minimum(np.repeat(count, cuts) - begin, STRETCH)
    p, _ = marginals(model.potentials(evidence(data, words)), model.change, np.repeat(words.first[:-1], cuts) + begin, size)
    return words, p


def predict(model: Model, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score (its expected share of the words) of each text."""
    words, p = label_words(model, column)
    total = np.concatenate([np.zeros((1, p.shape[1])), np.cumsum(p, axis=0, dtype=np.float64)])
    share = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(np.diff(words.first), 1)[:, None]
    best = share.argmax(1)
    letters = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
    names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), letters.tolist())]
    return names, np.where(letters, np.clip(share[np.arange(len(best)), best], 0, 1), 0.0)


def train(docs: DataFrame, learn: F.Column, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
          per_language: int = 400, characters: int = 1_000_000) -> Model | None:
    """Fit on whole texts of at most ``per_language`` labelled documents of each language, drawn by a hash.

    Of these, as many are taken as have ``characters`` characters together, but one at
    least; a text with over a hundredth of that is only drawn where a language has no
    shorter ones. These bounds hold for fitting only. None if no row has a language and a text.
    """
    draw = F.xxhash64(F.col(doc_id), F.col(text))
    known = (docs.where(learn & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
             .select(F.col(lang).alias("lang"), draw.alias("draw"), F.char_length(text).alias("size"), F.col(text).alias("text"))
             .withColumn("long", F.col("size") > characters // 100))
    counts = known.groupBy("lang", "long").agg(F.count("*").alias("n")).collect()
    if not counts:
        return None
    # A share of the draws holds enough rows of each language; only these few are ranked.
    short = {r["lang"] for r in counts if not r["long"]}
    share = F.coalesce(*[F.when((F.col("lang") == r["lang"]) & (F.col("long") == r["long"]), F.lit(min(1.0, (2 * per_language + 100) / r["n"])))
                         for r in counts if not r["long"] or r["lang"] not in short], F.lit(0.0))
    order = W.partitionBy("lang").orderBy("draw", "text")
    rows = (known.where(F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30))
            .withColumns({"n": F.row_number().over(order), "sum": F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0))})
            .where((F.col("n") <= per_language) & ((F.col("sum") <= characters) | (F.col("n") == 1)))
            .select("lang", "n", "text").orderBy("lang", "n").toArrow())
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``text_and_row`` of the documents with ``lang_pred`` and ``score``.

    A null text, and one without a letter, is ``und`` with score 0; so is every text
    without a model.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    packed = tables.text_and_row(docs, text)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                n = batch.num_rows
                names, score = predict(shared.value, batch.column("text")) if shared.value else ([UNKNOWN] * n, np.zeros(n))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                                 names=["text", "row", "lang_pred", "score"])

    from pyspark.sql import types as T
    schema = T.StructType([*packed.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return packed.mapInArrow(label, schema)


def keep_identified(docs: DataFrame, model: Model | None, text: str = "text", least: float = 0.5) -> DataFrame:
    """Documents with a language that covers at least the share ``least`` of their words; all columns stay.

    Null texts and texts without a letter go. Without a model no language is known, so nothing is rejected.
    """
    if model is None:
        return docs
    found = identify(docs, model, text).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
    return tables.whole_rows(found, docs, text)


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all ``documents``; the model never sees the fifth that is held out."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(tables.fold("doc_id", 5) == 0, F.lit(False))
    found = identify(docs.select("doc_id", "text", held_out.alias("held_out")), train(docs, ~held_out))
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")
