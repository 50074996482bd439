import random
import re

from flowsentry.llm.contamination import find_contamination, remove_contamination
from invented import documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text, items, size=10):
    found, hits = set(), set()
    doc = split(text)
    for name, item in items:
        item = split(item)
        n = min(size, len(item))
        for k in range(len(item) - n + 1) if n else ():
            for at in range(len(doc) - n + 1):
                if doc[at:at + n] == item[k:k + n]:
                    found.add(name)
                    hits.update(range(at, at + n))
    return len(doc), len(hits), sorted(str(x) for x in found if x is not None)


def sample(spark):
    rng = random.Random(3)
    items = [(i, " ".join(rng.choice("abcd") for _ in range(rng.randint(12, 30)))) for i in range(8)]
    items += [(8, "e f g"), (9, ""), (10, None), (11, "Été 9 ß. été-9"), (None, "h " * 12), (8, "e f g"), (12, "g")]
    texts = [" ".join(rng.choice("abcde") for _ in range(60)) for _ in range(25)]
    texts += [items[0][1].upper().replace(" ", ", "), "x e f g x", "x e, F\ng", "ÉTÉ 9 ß été 9", "été 9 ß été 9", "", None, "...",
              "h " * 30, items[1][1] + " x " + items[2][1], " ".join(rng.choice("abcd") for _ in range(30_000)) + " " + items[3][1]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "e f g")]
    return documents(spark, rows), documents(spark, items).withColumnRenamed("doc_id", "item_id"), rows, items


def test_equals_a_search_for_every_window(spark):
    docs, bench, rows, items = sample(spark)
    for limit in (250_000, 40):  # one automaton, and several
        got = sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in find_contamination(docs, bench, max_words=limit).collect())
        short = [(d, t) for d, t in rows if len(t or "") < 10_000]
        want = sorted((str(d), *by_hand(t, items)) for d, t in short)
        assert [g for g in got if g[1] < 10_000] == want


def test_removal_leaves_no_window_and_other_text_as_it_was(spark):
    docs, bench, rows, items = sample(spark)
    clean = remove_contamination(docs.withColumn("row", docs.text), bench, max_coverage=0.9).collect()
    before = dict(rows)
    for r in clean:
        assert by_hand(r.text[-2000:] if r.text else r.text, items)[1] == 0
        if by_hand((before[r.doc_id] or "")[-2000:], items)[1] == 0 and len(r.text or "") < 10_000:
            assert r.text == before[r.doc_id] == r.row


def test_slices_with_and_without_windows_mix(spark):
    long = "z " * 1_100_000  # alone in its slice
    docs = documents(spark, [(1, long), (2, "x a b c"), (3, long), (4, "q")]).coalesce(1)
    items = documents(spark, [(1, "a b c")]).withColumnRenamed("doc_id", "item_id")
    assert {r.doc_id: r.text[:9].split() for r in remove_contamination(docs, items, max_coverage=0.9).collect()} == {
        1: ["z"] * 5, 2: ["x"], 3: ["z"] * 5, 4: ["q"]}


def test_empty_tables(spark):
    docs, bench, rows, _ = sample(spark)
    assert find_contamination(docs.limit(0), bench).count() == 0
    assert all(r.n_hit == 0 for r in find_contamination(docs, bench.limit(0)).collect())
    assert remove_contamination(docs, bench.limit(0)).count() == len(rows)
