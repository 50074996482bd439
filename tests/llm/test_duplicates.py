"""Near-duplicate documents, repeated lines and near-equal vectors against brute force."""
import math
import random

import numpy as np
import pyarrow as pa
from flowsentry.llm.lines import SIGNATURE, document_repeated_lines, drop_repeated_lines, find_repeated_lines, signatures
from flowsentry.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from flowsentry.llm import lines, near_duplicates, tables, vectors
from flowsentry.llm import words as word_hashes
from flowsentry.llm.words import hash_column
from invented import documents, words
from pyspark.sql import types as T
from test_contamination import split


def classes(near):
    """Lowest index reachable from each row of a symmetric link matrix."""
    root = np.arange(len(near))
    while True:
        new = np.minimum(root, np.where(near, root, len(near)).min(1, initial=len(near)))
        if (new == root).all():
            return root
        root = new


def near_copies(rng, n, variants):
    base = [words(rng, rng.randint(40, 120)) for _ in range(n)]
    out = []
    for b in base:
        for _ in range(rng.choice(variants)):
            c = list(b)
            for _ in range(rng.randint(0, 4)):
                c[rng.randrange(len(c))] = words(rng, 1)[0]
            out.append(" ".join(c))
    return out


def document_rows():
    rng = random.Random(4)
    texts = near_copies(rng, 60, [1, 1, 2, 5]) + near_copies(rng, 1, [40])
    texts += ["", None, "one two", "One, two!", "...", texts[0], texts[0].upper()]
    return [(1000 - i, t) for i, t in enumerate(texts)]


def similar(a, b):
    def runs(t):
        w = split(t)
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    a, b = runs(a), runs(b)
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b)


def test_near_duplicate_classes_and_links(spark, monkeypatch):
    rows = sorted(document_rows())
    near = np.array([[i != j and similar(a, b) for j, (_, b) in enumerate(rows)] for i, (_, a) in enumerate(rows)])
    want = [(d, rows[r][0], int(n)) for (d, _), r, n in zip(rows, classes(near), near.sum(1))]
    docs = documents(spark, rows, extra=("key", "root"))
    assert sorted(tuple(r) for r in find_near_duplicates(docs).collect()) == want
    monkeypatch.setattr(near_duplicates, "BUCKET", 8)  # buckets split, and groups fall into several blocks
    assert sorted(tuple(r) for r in find_near_duplicates(docs).collect()) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c, _ in want})


def test_pairs_in_crowded_buckets_are_found_with_the_wanted_recall(spark, monkeypatch):
    # Invented sketches: all buckets are crowded, and the two of a pair agree on four fifths of their entries.
    rng = np.random.default_rng(13)
    left = rng.integers(0, 4, (1000, near_duplicates.SKETCH)).astype(np.uint32)
    change = np.argsort(rng.random(left.shape), axis=1) < 13
    right = np.where(change, (left + 1) % 4, left).astype(np.uint32)
    rows = [(2 * i + side + 1, bytearray(s[i].tobytes())) for side, s in enumerate((left, right)) for i in range(len(left))]
    monkeypatch.setattr(near_duplicates, "BUCKET", 8)
    links = near_duplicates.candidate_links(spark.createDataFrame(rows, "key long, sketch binary"), tables.Scratch(spark, "test"), 0.8, 0.9).collect()
    assert len({r.a for r in links if r.a == r.b + 1 and r.b % 2}) >= 900


def test_repeated_rows_count_once_as_texts_and_each_as_links(spark):
    text = " ".join(words(random.Random(8), 60))
    rows = [(1, text), (1, text), (2, text + " more"), (3, "quite another text of six words"), (3, text + " more")]
    got = sorted(tuple(r) for r in find_near_duplicates(documents(spark, rows)).collect())
    assert got == [(1, 1, 3), (1, 1, 3), (2, 1, 3), (3, 1, 3), (3, 3, 0)]


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "x"), (1, "x"), (2, None), (2, None)]
    got = sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in find_near_duplicates(documents(spark, rows)).collect())
    assert got == [("1", "1", 1)] * 2 + [("2", "2", 0)] * 2 + [("None", "None", 1)] * 2
    assert drop_near_duplicates(documents(spark, rows)).count() == 4
    assert find_near_duplicates(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_repeated_lines(spark):
    rng = random.Random(5)
    pool = near_copies(rng, 25, [1, 3, 8]) + [" ".join(words(rng, 5)) for _ in range(20)] + ["a b", "a b c", "c b, A!", ""]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 8)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (7, rows[7][1])]
    places = sorted({(d, n, frozenset(split(x))) for d, t in rows for n, x in enumerate((t or "").split("\n"), 1) if len(split(x)) >= 3},
                    key=lambda p: p[:2])
    again = {(d, n) for i, (d, n, s) in enumerate(places) if any(len(s & o) >= 0.8 * len(s | o) for _, _, o in places[:i])}
    docs = documents(spark, rows, extra=("line", "repeated"))
    got = find_repeated_lines(docs).collect()
    assert len(got) == len(set(rows))
    assert {(r.doc_id, n) for r in got for n in r.repeated} == again
    assert sum(r.n_lines for r in got) == len(places)
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    for d, t in rows:
        rest = None if t is None else "\n".join(x for n, x in enumerate(t.split("\n"), 1) if (d, n) not in again)
        assert left.get(d, "gone") == rest or (d not in left and not split(rest))
    assert {60, 61, 62} <= set(left)


def test_words_are_the_same_in_blocks_of_any_size(monkeypatch):
    texts = pa.array(["one two", "three", None, "", "x" * 300 + " four", "five\n\nsix", "seven"])
    whole = hash_column(texts)
    assert np.diff(whole.first).tolist() == [2, 1, 0, 0, 2, 2, 1]
    for size in (1, 7, 64):
        monkeypatch.setattr(word_hashes, "BLOCK_BYTES", size)
        assert all(np.array_equal(a, b) for a, b in zip(hash_column(texts), whole))


def test_signatures_never_differ_more_than_the_sets():
    rng = np.random.default_rng(9)
    sets = [np.unique(rng.integers(0, 1 << 12, n).astype(np.uint64)) for n in (0, 1, 30, 300, 900, 2000)]
    bits = signatures(np.concatenate(sets), np.cumsum([0, *(len(s) for s in sets)])).view(np.uint64)
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_sets_only_meet_at_the_first_word_they_may_share():
    sizes, at = [60, 60, 60, 60, 30, 75], [10, 10, 2, 3, 0, 1]
    rows = {"task": [7] * 6, "key": list(range(6)), "size": sizes, "at": at, "open": [True] * 6, **{c: [0] * 6 for c in SIGNATURE}}
    # 60 words need 54 in common with 60 others, so the shared word is one of the first seven of both.
    found = lines._pairs(0.8, True)(pa.table(rows))
    assert sorted(zip(found["key"].to_pylist(), found["other"].to_pylist())) == [(3, 2)]


def test_only_sets_of_the_chosen_tasks_meet_again():
    token = np.concatenate([np.arange(10) + 100 * i for i in range(5)]).astype(np.uint64) | np.uint64(5 << 34)
    sets = pa.RecordBatch.from_arrays([pa.array(range(5)), lines.pack_tokens(token, np.arange(0, 51, 10))], names=["key", "tokens"])
    item, _, task, _ = lines._tasks_of(sets, 0.8)
    place = (task[item == 3] >> np.uint64(40)).astype(np.int64)
    bits = np.zeros(lines.COUNTS // 8, np.uint8)
    np.bitwise_or.at(bits, place >> 3, (1 << (place & 7)).astype(np.uint8))
    chosen = type("Shared", (), {"value": bits})
    assert [b.column("key").to_pylist() for b in lines._dealt_to(0.8, chosen)([sets])] == [[3]]


def test_short_lines_are_reported(spark, tmp_path):
    rows = [(1, "Read more\nLog in\nHome"), (2, "x\nread more!\nhome sweet"), (3, "Home\nmore read\nlog out\na b c d\n..."), (4, "a b c d e\nLog in")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_lines, r.repeated) for r in document_repeated_lines(spark, str(tmp_path)).collect()}
    assert got == {1: (3, []), 2: (3, [2]), 3: (4, [1, 2]), 4: (2, [1, 2])}


def test_repeated_lines_of_empty_and_odd_tables(spark):
    assert find_repeated_lines(documents(spark, [])).count() == 0
    odd = documents(spark, [(None, "a b c"), (1, "c b a\nq"), (None, None)])
    assert {str(r.doc_id): r.text for r in drop_repeated_lines(odd).where("text is not null").collect()} == {"None": "a b c", "1": "q"}


def vector_table(spark, rows):
    return spark.createDataFrame(rows, T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
                                                     T.StructField("key", T.StringType())]))


def test_near_vectors(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 8))
    x = np.concatenate([c + rng.normal(0, s, (n, 8)) for c, s, n in zip(centres, rng.uniform(0, 0.4, 40), rng.integers(1, 12, 40))]).astype(np.float32)
    x = np.concatenate([x, x[:5], 3 * x[5:8]])
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    want = [(i, int(n), int(r), i == r) for i, (n, r) in enumerate(zip(near.sum(1), classes(near)))]
    odd = [None, [], [0.0] * 8, [math.nan] + [1.0] * 7, [math.inf] * 8, [None] + [1.0] * 7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    want += [(1000 + i, 0, 1000 + i, True) for i in range(len(odd))]
    assert sorted(tuple(r) for r in vectors.find_near_vectors(vector_table(spark, rows)).collect()) == want
    monkeypatch.setattr(vectors, "CELL", 16)  # many pivots, and cells in several parts
    assert sorted(tuple(r) for r in vectors.find_near_vectors(vector_table(spark, rows)).collect()) == want


def test_vectors_of_empty_tables(spark):
    assert vectors.find_near_vectors(vector_table(spark, [])).count() == 0
    assert [tuple(r) for r in vectors.find_near_vectors(vector_table(spark, [(1, None, None)])).collect()] == [(1, 0, 1, True)]
