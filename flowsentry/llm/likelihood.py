"""Masked pseudo-likelihood of documents under a bidirectional window network.

The network sees the two words before and the two after a place and predicts the word
there, which it never sees. It first predicts the word's class (by its ending), then the
word among all words of its class, by a series of two-way choices: each halves the range
of the hashes that are left, until one word is. Every choice starts from the exact counts
of the words on its two sides and is moved by the context, so the probabilities of all
words of the corpus add up to one at each place. A document's score is the sum of its
words' conditional log-probabilities.

Words are counted exactly, however many there are. Only the network has a fixed size: the
words around a place are hashed into its table of contexts, and the choices between few,
rare words share the rows of a table by hash. It is trained on every part of the corpus
where that part lies: in each round every task improves a copy of the network on its own
documents, and the copies are averaged by the words they have seen.
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from . import tables
from .groups import by_group
from .words import WORDS, buffers, hash_words, mix, ranges, slices

CLASSES, MEMBERS = 128, 512
TOKENS = CLASSES * MEMBERS
LEVELS = 9  # choices that lead to one of the 512 parts of a class; each of these has its own weights
CONTEXT = (-2, -1, 1, 2)
PLACES = 4096  # embeddings by a coarser hash; the last one marks the edge of a text
HIDDEN = 24
SHAPES = ((len(CONTEXT), PLACES + 1, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,), (2 * TOKENS, HIDDEN))
ROUNDS, STEP, RATE = 3, 256, 0.05  # words predicted between two changes of the network
BATCH = 2048
CHUNK = 1 << 16  # weights that are averaged together
BLOCK_BYTES = 4 << 20  # text that shares one list of distinct words
TURNS = 4


class Texts(NamedTuple):
    """Consecutive texts as numbers of their distinct words."""
    ids: np.ndarray
    first: np.ndarray  # where each text begins, and a closing entry
    words: np.ndarray  # hashes of the distinct words, ascending
    kinds: np.ndarray  # their classes


class Choices(NamedTuple):
    """The two-way choices that lead to each word within its class."""
    first: np.ndarray  # where each word's begin, and a closing entry
    node: np.ndarray  # row of the network's weights
    sign: np.ndarray  # the side on which the word lies
    odds: np.ndarray  # log of the uses on the word's side over those on the other


def word_texts(column: pa.Array) -> Texts:
    data, offsets = buffers(column)
    found = hash_words(data, offsets)
    words, at, ids = np.unique(found.hashes, return_index=True, return_inverse=True)
    starts, ends = found.starts[at], found.ends[at]
    last = WORDS.values[data[ends - 1]]
    before = np.where(ends - starts > 1, WORDS.values[data[np.maximum(ends - 2, 0)]], np.uint64(0))
    return Texts(ids.astype(np.int32), found.first, words, ((last * np.uint64(3) + before) >> np.uint64(57)).astype(np.uint8))


def parts_of(words: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """A 16-bit number for each word: its class, then the part of the class by its hash."""
    return kinds.astype(np.uint16) * np.uint16(MEMBERS) + (words >> np.uint64(64 - LEVELS)).astype(np.uint16)


def upper_odds(uses: np.ndarray) -> np.ndarray:
    """Log-odds of the choices that lead to each part of each class, from the uses of all parts."""
    out = np.empty((CLASSES, MEMBERS, LEVELS), np.float32)
    for level in range(LEVELS):
        sides = uses.reshape(CLASSES, 1 << level, 2, -1).sum(3).astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            out[:, :, level] = np.repeat(np.log(sides / sides[:, :, ::-1]).reshape(CLASSES, -1), MEMBERS >> (level + 1), axis=1)
    return out.reshape(TOKENS, LEVELS)


def lower_odds(part: np.ndarray, words: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of the choices that lead to each word within its part, and their number for each word.

    Words come by part and hash. A choice with all words on one side has infinite odds.
    """
    live, depth, owners, odds = np.arange(len(words)), LEVELS, [np.zeros(0, np.int64)], [np.zeros(0)]
    while len(live):
        h, n = words[live], uses[live]
        prefix = h >> np.uint64(64 - depth)
        new = np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (part[live][1:] != part[live][:-1])])
        start, group = np.flatnonzero(new), np.cumsum(new) - 1
        side = (h >> np.uint64(63 - depth)) & np.uint64(1) > 0
        both, right = np.add.reduceat(n, start)[group], np.add.reduceat(n * side, start)[group]
        own = np.where(side, right, both - right)
        more = np.diff(np.concatenate([start, [len(live)]]))[group] > 1
        live, depth = live[more], depth + 1
        owners.append(live)
        with np.errstate(divide="ignore"):
            odds.append(np.log(own[more] / (both - own)[more]))
    owner = np.concatenate(owners)
    return np.concatenate(odds)[np.argsort(owner, kind="stable")].astype(np.float32), np.bincount(owner, minlength=len(words))


def choices(words: np.ndarray, kinds: np.ndarray, upper: np.ndarray, lower: np.ndarray, n_lower: np.ndarray) -> Choices:
    n = LEVELS + n_lower.astype(np.int64)
    depth = ranges(np.zeros(len(n), np.int64), n)
    high = depth < LEVELS
    odds = np.empty(len(depth), np.float32)
    odds[high], odds[~high] = upper[parts_of(words, kinds)].ravel(), lower
    real = np.isfinite(odds)
    owner, depth, high = np.repeat(np.arange(len(n)), n)[real], depth[real].astype(np.uint64), high[real]
    h, kind = words[owner], kinds[owner].astype(np.uint64)
    node = (h >> np.uint64(1) >> (np.uint64(63) - depth)) | (np.uint64(1) << depth)
    node = np.where(high, kind * np.uint64(MEMBERS) + node, np.uint64(TOKENS) + (mix(node * np.uint64(CLASSES) + kind) >> np.uint64(48)))
    side = (h >> (np.uint64(63) - depth)) & np.uint64(1)
    return Choices(np.searchsorted(owner, np.arange(len(n) + 1)), node.astype(np.int32), side.astype(np.float32) * 2 - 1, odds[real])


def initial_network(seed: int = 5) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    return [rng.normal(0, s, shape).astype(np.float32) if s else np.zeros(shape, np.float32) for s, shape in zip((0.1, 0, 0.1, 0, 0), SHAPES)]


def contexts(tokens: np.ndarray, first: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Embedding places of the words around ``at``; beyond the text's ends, the edge."""
    text = np.searchsorted(first, at, "right") - 1
    out = np.empty((len(CONTEXT), len(at)), np.int64)
    for k, step in enumerate(CONTEXT):
        near = at + step
        inside = (near >= first[text]) & (near < first[text + 1])
        # The factor spreads words of one class over the places.
        place = tokens[np.where(inside, near, 0)].astype(np.uint32) * np.uint32(40503) % np.uint32(PLACES)
        out[k] = np.where(inside, place, PLACES)
    return out


def hidden(net: list[np.ndarray], around: np.ndarray) -> np.ndarray:
    h = net[0][0].take(around[0], 0)
    for k in range(1, len(CONTEXT)):
        h += net[0][k].take(around[k], 0)
    h += net[1]
    return np.tanh(h, out=h)


def forward(net: list[np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and log-probabilities of the classes."""
    h = hidden(net, around)
    z = h @ net[2]
    z += net[3]
    z -= z.max(1, keepdims=True)
    z -= np.log(np.exp(z).sum(1, keepdims=True))
    return h, z


def chosen(net: list[np.ndarray], h: np.ndarray, ways: Choices, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The choices that lead to the target words: row of ``h``, place in ``ways``, weights and log-odds."""
    first = ways.first.take(target)
    n = ways.first.take(target + 1) - first
    owner, at = np.repeat(np.arange(len(target)), n), ranges(first, n)
    weights = net[4].take(ways.node.take(at), 0)
    odds = np.einsum("ij,ij->i", h.take(owner, 0), weights)
    odds *= ways.sign.take(at)
    odds += ways.odds.take(at)
    return owner, at, weights, odds


def put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``table[rows] = values``, copying each row as one item."""
    kind = f"V{table.shape[1] * table.itemsize}"
    table.view(kind)[:, 0].put(rows, values.view(kind)[:, 0])


def sum_runs(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The sum of each run of rows; ``values`` is overwritten. Rows are added in pairs, then pairs in pairs, and so on."""
    place = np.arange(len(values)) - np.repeat(start, np.concatenate([start[1:], [len(values)]]) - start)
    step, live = 1, np.flatnonzero(place)
    while len(live):
        second = place.take(live) & step > 0
        add = live[second]
        to = add - step
        put_rows(values, to, values.take(to, 0) + values.take(add, 0))
        live, step = live[~second], step * 2
    return values.take(start, 0)


def add_rows(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of the values of each."""
    if not len(rows):
        return rows, values
    bits = np.uint64(len(rows).bit_length())
    ordered = np.sort(rows.astype(np.uint64) << bits | np.arange(len(rows), dtype=np.uint64))  # numbers sort faster than places
    order, ordered = (ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), (ordered >> bits).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])
    return ordered.take(start), sum_runs(values.take(order, 0), start)


def improve(net: list[np.ndarray], squares: list[np.ndarray], around: np.ndarray, target: np.ndarray, kind: np.ndarray, ways: Choices) -> None:
    """One step of gradient descent with a rate of its own for each weight."""
    h, error = forward(net, around)
    np.exp(error, out=error)
    error[np.arange(len(target)), kind] -= 1
    error /= len(target)
    back = error @ net[2].T
    owner, at, weights, z = chosen(net, h, ways, target)
    miss = (-ways.sign.take(at) / (1 + np.exp(np.minimum(z, 80))) / len(target))[:, None]
    if len(owner):
        start = np.concatenate([[0], np.flatnonzero(owner[1:] != owner[:-1]) + 1])
        weights *= miss
        back[owner[start]] += np.add.reduceat(weights, start, axis=0)
    back *= 1 - h * h
    moves = h.take(owner, 0)
    moves *= miss
    tables_of = [(net[4], squares[4], *add_rows(ways.node.take(at), moves))]
    tables_of += [(net[0][k], squares[0][k], *add_rows(around[k], back)) for k in range(len(CONTEXT))]
    for i, g in ((3, error.sum(0)), (2, h.T @ error), (1, back.sum(0))):
        squares[i] += g * g
        net[i] -= RATE * g / np.sqrt(squares[i])
    for w, square, rows, g in tables_of:
        total = g * g
        total += square.take(rows, 0)
        put_rows(square, rows, total)
        g *= RATE
        g /= np.sqrt(total, out=total)
        put_rows(w, rows, w.take(rows, 0) - g)


def joined(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all rows of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def parted(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Numbers as the rows of a binary column that begin and end at ``cuts``."""
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def read_texts(batch: pa.RecordBatch, upper: np.ndarray) -> Iterator[tuple[Texts, Choices]]:
    for row in range(batch.num_rows):
        ids, first, words, kinds = (np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind in
                                    (("ids", np.int32), ("first", np.int64), ("words", np.uint64), ("kinds", np.uint8)))
        odds = batch.column("odds")[row].values
        lower, n_lower = (joined(odds.field(c), kind) if odds else np.zeros(0, kind) for c, kind in (("lower", np.float32), ("n_lower", np.uint8)))
        yield Texts(ids, first, words, kinds), choices(words, kinds, upper, lower, n_lower)


def targets(n: int, turn: int, rounds: int) -> np.ndarray:
    """Which of ``n`` words a round predicts, in random order; each word has its turn in one round."""
    return np.random.default_rng(n).permutation(np.arange(turn, n, rounds))


def train(texts: DataFrame, upper, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Average the networks that all parts of the corpus give, ``rounds`` times.

    Over all rounds, every word of the corpus is predicted once.
    """
    spark = texts.sparkSession
    net, scratch = initial_network(), tables.Scratch(spark, "network")
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(net)

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn, shared=shared) -> Iterator[pa.RecordBatch]:
            own = [w.copy() for w in shared.value]
            squares = [np.full(w.shape, 1e-6, np.float32) for w in own]
            seen = 0
            for batch in batches:
                for some, ways in read_texts(batch, upper.value):
                    parts = parts_of(some.words, some.kinds)[some.ids]
                    at = targets(len(parts), turn, rounds)
                    for lo in range(0, len(at), STEP):
                        now = at[lo:lo + STEP]
                        improve(own, squares, contexts(parts, some.first, now), some.ids[now], parts[now] // MEMBERS, ways)
                    seen += len(at)
            if seen:
                flat = np.concatenate([w.ravel() for w in own])
                for k in range(0, len(flat), CHUNK):
                    yield pa.RecordBatch.from_arrays([pa.array([k // CHUNK], pa.int32()), pa.array([float(seen)]),
                                                      pa.array([flat[k:k + CHUNK].tobytes()], pa.binary())], names=["part", "seen", "weights"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, tuple[float, np.ndarray]] = {}
            for batch in batches:
                for part, seen, weights in zip(*(batch.column(c) for c in ("part", "seen", "weights"))):
                    n, w = total.get(part.as_py(), (0.0, 0.0))
                    total[part.as_py()] = n + seen.as_py(), w + seen.as_py() * np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64)
            for part, (n, w) in total.items():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([n]), pa.array([(w / n).astype(np.float32).tobytes()], pa.binary())],
                                                 names=["part", "seen", "weights"])

        kind = "part int, seen double, weights binary"
        # Written, so that the copies of all tasks don't stay on disk.
        kept = scratch.keep(texts.mapInArrow(learn, kind).repartition("part").mapInArrow(average, kind))
        rows = kept.collect()
        scratch.drop(kept)
        if rows:
            flat = np.frombuffer(b"".join(r["weights"] for r in sorted(rows, key=lambda r: r["part"])), np.float32)
            ends = np.cumsum([w.size for w in net])
            net = [w.reshape(shape).copy() for w, shape in zip(np.split(flat, ends[:-1]), SHAPES)]
    return net


def deal_words(texts: DataFrame) -> DataFrame:
    """The distinct words of each row of ``texts`` by ranges of their hashes, with their classes and uses.

    All words of one part are in one range.
    """
    bounds = np.arange(1, MEMBERS, dtype=np.uint64) << np.uint64(64 - LEVELS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, words, kinds = (np.frombuffer(batch.column(c)[row].as_buffer(), kind)
                                     for c, kind in (("ids", np.int32), ("words", np.uint64), ("kinds", np.uint8)))
                uses = np.bincount(ids, minlength=len(words)).astype(np.int32)
                cuts = np.concatenate([[0], np.searchsorted(words, bounds), [len(words)]])
                block = pa.array(np.full(MEMBERS, batch.column("block")[row].as_py()))
                yield pa.RecordBatch.from_arrays([block, pa.array(np.arange(MEMBERS), pa.int32()), *(parted(x, cuts) for x in (words, kinds, uses))],
                                                 names=["block", "range", "words", "kinds", "uses"]).filter(pa.array(np.diff(cuts) > 0))

    return texts.select("block", "ids", "words", "kinds").mapInArrow(deal, "block long, range int, words binary, kinds binary, uses binary")


def range_odds(group: pa.Table) -> pa.RecordBatch:
    """Log-odds of the choices between words of the same part, for each row of one range of words.

    Words are counted exactly over all rows. A last row, without a block, has the uses of each class.
    """
    words, kinds, uses = (joined(group[c], kind) for c, kind in (("words", np.uint64), ("kinds", np.uint8), ("uses", np.int32)))
    # The words share their first bits: the class takes the place of these.
    _, at, back = np.unique(kinds.astype(np.uint64) << np.uint64(57) | words << np.uint64(LEVELS) >> np.uint64(7), return_index=True, return_inverse=True)
    total = np.bincount(back, uses).astype(np.int64)
    lower, n = lower_odds(parts_of(words[at], kinds[at]), words[at], total)
    cuts = np.concatenate([[0], np.cumsum([len(x) for x in group["kinds"].to_pylist()])])
    own = n[back]
    lower = lower[ranges((np.cumsum(n) - n)[back], own)]
    by_class = np.bincount(kinds[at], total, CLASSES).astype(np.int64)
    rows = pa.concat_arrays([parted(lower, np.concatenate([[0], np.cumsum(own)])[cuts]), parted(by_class, np.array([0, CLASSES]))])
    return pa.RecordBatch.from_arrays(
        [pa.array(group["block"].to_pylist() + [None], pa.int64()), pa.array(group["range"].to_pylist() + [group["range"][0].as_py()], pa.int32()),
         rows, pa.concat_arrays([parted(own.astype(np.uint8), cuts), pa.array([b""], pa.binary())])], names=["block", "range", "lower", "n_lower"])


def with_odds(texts: DataFrame, scratch: tables.Scratch) -> tuple[DataFrame, np.ndarray]:
    """Join to each row of ``texts`` the log-odds of its words' choices within their parts; also the uses of all parts."""
    # Written, which frees the disk that the shuffle took.
    odds = scratch.keep(deal_words(texts).repartition("range").sortWithinPartitions("range").mapInArrow(
        by_group(range_odds, "range"), "block long, range int, lower binary, n_lower binary"))
    uses = np.zeros((CLASSES, MEMBERS), np.int64)
    for row in odds.where("block IS NULL").select("range", "lower").collect():
        uses[:, row["range"]] = np.frombuffer(row["lower"], np.int64)
    of_block = (odds.where("block IS NOT NULL").groupBy("block")
                .agg(F.sort_array(F.collect_list(F.struct("range", "lower", "n_lower"))).alias("odds")))
    # In turns, so that only a part of the texts is in a shuffle at once.
    turn = F.pmod(F.xxhash64("block"), F.lit(TURNS))
    whole = [scratch.keep(texts.where(turn == k).join(of_block.where(turn == k), "block", "left").drop("block")) for k in range(TURNS)]
    scratch.drop(odds)
    return reduce(DataFrame.union, whole), uses.ravel()


def text_log_probability(net: list[np.ndarray], texts: Texts, ways: Choices) -> np.ndarray:
    """Sum of the words' conditional log-probabilities for each text."""
    parts = parts_of(texts.words, texts.kinds)[texts.ids]
    each = np.zeros(len(parts) + 1)
    for lo in range(0, len(parts), BATCH):  # a batch's values stay in the processor's cache
        at = np.arange(lo, min(lo + BATCH, len(parts)))
        h = hidden(net, contexts(parts, texts.first, at))
        z = h @ net[2]
        z += net[3]
        top, own = z.max(1), z[at - lo, parts[at] // MEMBERS]
        z -= top[:, None]
        owner, _, _, odds = chosen(net, h, ways, texts.ids[at])
        within = np.bincount(owner, np.logaddexp(0, -odds), minlength=len(at))
        each[at + 1] = own - top - np.log(np.exp(z, out=z).sum(1)) - within
    total = np.cumsum(each)
    return total[texts.first[1:]] - total[texts.first[:-1]]


def score_likelihood(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on all texts, then score each of them whole.

    Returns per row: the id, ``n_words``, ``log_probability`` (the sum over its words) and
    ``mean_log_probability``. Null texts and texts without words have 0 words, a sum of 0
    and no mean. Repeated rows are scored alike.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", BLOCK_BYTES):
                names = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id"))
                yield pa.RecordBatch.from_arrays([names, *(pa.array([x.tobytes()], pa.binary()) for x in word_texts(batch.column("text")))],
                                                 names=["names", "ids", "first", "words", "kinds"])

    chosen_columns = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = chosen_columns.schema["id"].dataType.simpleString()
    scratch = tables.Scratch(spark, "likelihood")
    read = scratch.keep(chosen_columns.mapInArrow(tokenize, f"names array<{kind}>, ids binary, first binary, words binary, kinds binary")
                        .withColumn("block", F.monotonically_increasing_id()))
    texts, uses = with_odds(read, scratch)
    upper = spark.sparkContext.broadcast(upper_odds(uses))
    scratch.drop(read)
    shared = spark.sparkContext.broadcast(train(texts.drop("names"), upper))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (some, ways) in enumerate(read_texts(batch, upper.value)):
                yield pa.RecordBatch.from_arrays([batch.column("names")[row].values, pa.array(np.diff(some.first)), pa.array(text_log_probability(shared.value, some, ways))],
                                                 names=["id", "n_words", "log_probability"])

    return (texts.mapInArrow(score, f"id {kind}, n_words long, log_probability double")
            .withColumn("mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")))
            .withColumnRenamed("id", doc_id))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of all ``documents`` under a network trained on them."""
    return score_likelihood(tables.read(spark, tables_dir, "documents"))
