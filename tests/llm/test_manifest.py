import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from flowsentry.llm import manifest
from invented import documents


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Nodes of (digest, {member: siblings so far}) merged in runs of eight until one is left."""
    while len(nodes) > 1:
        above = []
        for lo in range(0, len(nodes), 8):
            run = nodes[lo:lo + 8]
            members = {m: path + [d for j, (d, _) in enumerate(run) if j != i] for i, (_, kept) in enumerate(run) for m, path in kept.items()}
            above.append((sha(*[d for d, _ in run]), members))
        nodes = above
    return nodes[0]


def by_hand(rows):
    """doc_id -> (leaf, subroot, root, proof) of (doc_id, text, lang, source, n_chars) rows."""
    def code(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    leaves = {r[0]: sha(*[code(r[i]) for i in (0, 3, 2, 4, 1)]) for r in rows}
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    tops = {lang: climb([(leaves[i], {i: []}) for i in sorted(r[0] for r in rows if r[2] == lang)]) for lang in langs}
    root, members = climb([(tops[lang][0], {lang: []}) for lang in langs])
    return {i: (leaves[i], tops[lang][0], root, sha(*path, *members[lang])) for lang in langs for i, path in tops[lang][1].items()}


@pytest.fixture(scope="module")
def corpus():
    rows = [(i, f"Text {i} ÄÖ" if i % 5 else f"no capitals {i}", "aa", f"s{i % 3}", i) for i in range(4170)]
    rows += [(10_000 + i, None if i % 2 else "B" * i, "bb", None, None) for i in range(65)]
    rows += [(20_000, "Alone", None, "s", 5), (20_001, "", "", "s", 0), (20_002, "X" * 2_000_000, "é", "s", 1)]
    return rows + [(30_000 + i, "Z", f"l{i}", "s", 1) for i in range(9)]


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifest"))
    frame = spark.createDataFrame(corpus, "doc_id long, text string, lang string, source string, n_chars long")
    frame.withColumn("root", F.lit("x")).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def test_manifest_equals_a_tree_built_by_hand(spark, folder, corpus):
    got = {r.doc_id: r for r in manifest.document_manifest(spark, folder).collect()}
    want = by_hand(corpus)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    for i, text, *_ in corpus:
        changed = zlib.crc32(str(i).encode()) % 3 == 0 and text is not None and text.encode().lower() != text.encode()
        assert got[i].verified == (not changed) == (got[i].folded_root == got[i].root), i


def test_repeated_and_null_keys_and_carried_columns(spark):
    rows = [(None, "a"), (None, "a"), (3, "b"), (3, "b"), (3, "a")]
    leaves = documents(spark, rows, extra=("place", "node", "row")).select(
        F.lit(None).cast("string").alias("group"), F.col("doc_id").alias("key"), manifest.leaf(F.col("text")).alias("leaf"), "place", "node", "row")
    got = manifest.build_manifest(leaves)
    assert got.columns == ["group", "key", "leaf", "subroot", "root", "path", "place", "node", "row"]
    top = sha(*[sha(f"1:{t}") for t in "aa"], *sorted(sha(f"1:{t}") for t in "abb"))
    assert {(r.subroot, r.root) for r in got.collect()} == {(top, top)}
    assert got.where(manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == len(rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "group string, key long, leaf string")
    assert manifest.build_manifest(empty).count() == 0
