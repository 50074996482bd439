import random
import re
from collections import Counter, defaultdict

import pytest

from flowsentry.llm import divergence
from invented import words

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def by_hand(rows, top=200):
    """The audit of (text, lang, source) rows, with a share computed for every kept term and group."""
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(SMALL) for t in TERM.findall(text or "")]
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // size for t in kept}

        p = {s: shares(uses[lang, s]) for s in sources}
        q = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode(), o) for o in sources - {s}]
            own = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            out += [(lang, s, part, item, -value, rank) for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:top]))
                    for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def audited(spark, rows, **how):
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "text string, lang string, source string, term string, value string").repartition(3)
    got = divergence.audit_sources(frame, **how)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    return sorted(tuple(r) for r in got.collect())


def corpus():
    rng = random.Random(3)
    vocabulary = words(rng, 60) + ["Über", "ÉTÉ", "été", "naïve"]
    rows = [(" ".join(rng.choices(vocabulary, range(64, 0, -1), k=rng.randint(0, 40))), rng.choice("ab"), f"s{min(rng.randint(0, 9), 5)}") for _ in range(200)]
    rows += [("Only once it's here", "a", "s9"), ("", "a", "empty"), (None, "a", None), ("12 34", None, None), ("x", None, "s1"),
             ("lone words", "c", "s1"), ("of a", "c", "s2"), ("Word word-word2word_WORD " * 40_000, "b", "s1"), ("word", "b", "s2"), ("word", "b", "é")]
    return rows + rows[:3]


@pytest.mark.parametrize("held", [divergence.HELD_TERMS, 10])
def test_audit_equals_shares_of_every_term(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    rows = corpus()
    assert audited(spark, rows) == by_hand(rows)


def test_only_top_terms_and_empty_table(spark):
    rows = corpus()
    assert audited(spark, rows, top=2) == by_hand(rows, 2)
    assert audited(spark, rows[:1]) == by_hand(rows[:1]) == []
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
