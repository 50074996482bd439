"""Text quality from trusted positives and unlabelled text.

A small network learns from documents known to be good and from text of unknown
quality, without a single negative label. It minimises the unbiased risk of
positive-unlabelled learning with the negative part kept from falling below zero, so a
flexible model can't profit from overfitting. The share of good text among the
unlabelled (the class prior) is estimated from the scores of a first fit: where the
scores are highest, the unlabelled text is purely good, so the ratio of the two tails
there is the prior.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from . import tables
from .words import buffers, hash_words, shingles, slices

FEATURES = ("upper", "digit", "sentence_mark", "other_mark", "space", "line_break", "wide", "word_length",
            "word_length_spread", "log_words", "distinct", "repeat", "repeat_run", "marked_words", "words_per_mark",
            "words_per_line", "other_after_word", "top_word")

_BYTES = np.arange(256)
_KIND = np.select([(_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57),
                   np.isin(_BYTES, list(b".,;:?'\"()-")), np.isin(_BYTES, list(b" \t\r")), _BYTES == 10, _BYTES >= 128],
                  [0, 1, 2, 3, 5, 6, 7], 4).astype(np.uint8)


def describe(column: pa.Array) -> np.ndarray:
    """Shares and lengths that describe the form of each text, in the order of FEATURES."""
    data, offsets = buffers(column)
    n, size = len(column), np.maximum(np.diff(offsets), 1)
    words = hash_words(data, offsets)
    count = np.diff(words.first)
    some = np.maximum(count, 1)
    text = np.repeat(np.arange(n), count)

    def per_text(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return total[words.first[1:]] - total[words.first[:-1]]

    kinds = _KIND[data]
    shares = []
    for k in (0, 2, 3, 4, 5, 6, 7):
        total = np.concatenate([[0], np.cumsum(kinds == k)])
        shares.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
    length = (words.ends - words.starts).astype(np.float64)
    mean = per_text(length) / some
    spread = np.sqrt(np.maximum(per_text(length ** 2) / some - mean ** 2, 0))
    # Words by text: the text's number in the upper bits keeps the sort within texts.
    keyed = np.sort((text.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    new = np.concatenate([[True], keyed[1:] != keyed[:-1]]) if len(keyed) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    uses = np.diff(np.concatenate([at, [len(keyed)]]))
    distinct, top = per_text(new), np.zeros(n)
    np.maximum.at(top, text[at], uses)
    same = np.zeros(len(text), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    pairs, first = shingles(words, 3)
    owner = np.repeat(np.arange(n), np.diff(first))
    unique = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (pairs >> np.uint64(24)))
    runs = np.bincount((unique >> np.uint64(40)).astype(np.int64), minlength=n) / np.maximum(np.diff(first), 1)
    after = kinds[np.minimum(words.ends, len(kinds) - 1)] if len(kinds) else np.zeros(0, np.uint8)
    marks = per_text(after == 3)
    lines = shares[5] * size + 1
    return np.column_stack([
        *shares, mean, spread, np.log1p(count), distinct / np.sqrt(some), per_text(same) / some, runs, marks / some,
        np.log1p(count / (marks + 1)), np.log1p(count / lines), per_text(after == 4) / some, top / some]).astype(np.float32)


class Network(NamedTuple):
    """One hidden layer over standardised features; gives the log-odds of good text."""
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    def prepare(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(self.prepare(x) @ self.w1 + self.b1) @ self.w2 + self.b2[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_network(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, hidden: int = 24,
                epochs: int = 40, batch: int = 512, rate: float = 0.01, seed: int = 7) -> Network:
    """Minimise the non-negative risk for ``prior``; without one, tell positives from unlabelled text."""
    rng = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled])
    net = Network(both.mean(0), both.std(0) + 1e-6, rng.normal(0, 0.3, (both.shape[1], hidden)), np.zeros(hidden),
                  rng.normal(0, 0.3, hidden), np.zeros(1))
    p, u = net.prepare(positive), net.prepare(unlabelled)
    params = [net.w1, net.b1, net.w2, net.b2]
    first, second = [np.zeros_like(w) for w in params], [np.zeros_like(w) for w in params]
    steps = max(1, len(u) // batch)
    for step in range(1, epochs * steps + 1):
        x = np.concatenate([p[rng.integers(0, len(p), batch)], u[rng.integers(0, len(u), batch)]])
        h = np.tanh(x @ net.w1 + net.b1)
        s = _sigmoid(h @ net.w2 + net.b2[0])
        loss_neg = -np.log(np.maximum(1 - s, 1e-12))
        good, rest = np.arange(2 * batch) < batch, np.arange(2 * batch) >= batch
        # Slopes of the logistic loss by the margin: s - 1 for a positive, s for a negative.
        if prior is None:
            slope = np.where(good, s - 1, s) / batch
        elif (loss_neg[rest].mean() - prior * loss_neg[good].mean()) >= 0:
            slope = np.where(good, prior * (s - 1) - prior * s, s) / batch
        else:  # the estimated risk of negatives fell below zero: undo that part alone
            slope = np.where(good, prior * s, -s) / batch
        back = np.outer(slope, net.w2) * (1 - h * h)
        grads = [x.T @ back, back.sum(0), h.T @ slope, np.array([slope.sum()])]
        for w, g, m, v in zip(params, grads, first, second):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, seed: int = 7) -> float:
    """Share of positives among ``unlabelled``: the least ratio of the tails above any score.

    The ratio is taken on rows that the first fit has not seen, with an allowance for
    tails of few rows.
    """
    net = fit_network(positive[::2], unlabelled[::2], None, seed=seed)
    p, u = np.sort(net.margin(positive[1::2])), np.sort(net.margin(unlabelled[1::2]))
    cuts = np.unique(np.concatenate([p, u]))
    tail_p = 1 - np.searchsorted(p, cuts) / len(p)
    tail_u = 1 - np.searchsorted(u, cuts) / len(u)
    slack = np.sqrt(np.log(40) / 2 / len(p)) + np.sqrt(np.log(40) / 2 / len(u))
    usable = tail_p > 0
    best = np.argmin((tail_u[usable] + slack) / tail_p[usable])
    return float(np.clip(tail_u[usable][best] / tail_p[usable][best], 0.02, 0.98))


def score_quality(docs: DataFrame, trusted: DataFrame, learn: F.Column, doc_id: str = "doc_id", text: str = "text",
                  max_fit: int = 20_000, prior: float | None = None) -> DataFrame:
    """Probability that each document is good text.

    ``trusted`` holds ids of good documents. Rows of ``docs`` for which ``learn`` holds
    may be used for fitting: at most ``max_fit`` trusted and ``max_fit`` unlabelled ones,
    drawn by a hash of their features. All rows are scored, whole. Null and empty texts
    are scored by the same network. Without trusted documents there is nothing to learn
    from, and every score is ``prior``, or 0.5. Returns id, ``learn`` and ``score``.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                flat = describe(batch.column("text"))
                lists = pa.ListArray.from_arrays(np.arange(0, flat.size + 1, flat.shape[1], dtype=np.int32), pa.array(flat.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("learn"), lists],
                                                 names=["id", "learn", "features"])

    chosen = docs.select(F.col(doc_id).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    table = tables.Scratch(spark, "quality").keep(chosen.mapInArrow(features, f"id {kind}, learn boolean, features array<float>"))

    def sample(rows: DataFrame) -> np.ndarray:
        drawn = rows.select("features").orderBy(F.xxhash64("features")).limit(max_fit).toArrow()
        flat = drawn["features"].combine_chunks().flatten().to_numpy() if drawn.num_rows else np.zeros(0, np.float32)
        return flat.reshape(-1, len(FEATURES)).astype(np.float64)

    known = table.where("learn")
    good = trusted.select(F.col(trusted.columns[0]).alias("id")).where("id is not null").distinct()
    positive, unlabelled = sample(known.join(good, "id", "left_semi")), sample(known)
    net = None
    if len(positive) >= 4 and len(unlabelled) >= 4:
        prior = estimate_prior(positive, unlabelled) if prior is None else prior
        net = fit_network(positive, unlabelled, prior)
    fixed = 0.5 if prior is None else prior

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES)).astype(np.float64)
            s = _sigmoid(net.margin(x)) if net is not None else np.full(len(x), fixed)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("learn"), pa.array(s)],
                                             names=["id", "learn", "score"])

    return table.mapInArrow(score, f"id {kind}, learn boolean, score double").withColumnRenamed("id", doc_id)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``; those marked 1 in ``labels`` are trusted, and a quarter is held out."""
    docs, labels = tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels")
    held_out = F.coalesce(tables.fold("doc_id", 4) == 2, F.lit(False))
    scored = score_quality(docs, labels.where("quality = 1").select("doc_id"), ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
