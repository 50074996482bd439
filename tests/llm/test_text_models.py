"""Quality, language and likelihood models on invented text, judged on rows they have not learned from."""
import random

import numpy as np
import pyarrow as pa
from flowsentry.llm import language, likelihood, quality
from invented import documents, words
from pyspark.sql import functions as F


def prose(rng, lang="aa"):
    return "\n".join(". ".join(" ".join(words(rng, rng.randint(4, 14), lang)).capitalize() for _ in range(rng.randint(2, 6))) + "." for _ in range(rng.randint(1, 4)))


def junk(rng):
    w = words(rng, 60)
    return rng.choice([lambda: " ".join(x.upper() + "!!" for x in w), lambda: " ".join(x + "%%%" for x in w),
                       lambda: " ".join(x for x in w[:4] for _ in range(15))])()


def test_quality_learns_from_positives_alone(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng) if i % 10 < 7 else junk(rng)) for i in range(1500)]
    docs = documents(spark, rows + [(2000, None), (2001, "")], extra=("learn", "features"))
    trusted = spark.createDataFrame([(i,) for i in range(1500) if i % 10 < 3], "doc_id long")
    got = quality.score_quality(docs, trusted, F.col("doc_id") % 4 != 2).toPandas().set_index("doc_id")
    assert got.score.between(0, 1).all() and len(got) == 1502
    held = got[~got.learn & (got.index < 1500)]
    assert ((held.score >= 0.7) == (held.index % 10 < 7)).mean() > 0.95


def test_class_prior():
    rng = np.random.default_rng(8)
    good, bad = rng.normal(2, 1, (6000, 3)), rng.normal(-2, 1, (6000, 3))
    for share in (0.3, 0.8):
        n = int(4000 * share)
        mixed = rng.permutation(np.concatenate([good[:n], bad[:4000 - n]]))
        assert abs(quality.estimate_prior(good[4000:], mixed) - share) < 0.08


def test_quality_without_positives_or_rows(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    none = spark.createDataFrame([], "doc_id long")
    assert [r.score for r in quality.score_quality(docs, none, F.lit(True)).collect()] == [0.5, 0.5]
    assert quality.score_quality(docs.limit(0), none, F.lit(True)).count() == 0


def test_language_of_texts_and_switches(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, ("aa", "bb")[i % 2])) for i in range(300)]
    docs = documents(spark, rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    model = language.train(docs, F.col("doc_id") < 200)
    odd = documents(spark, [(1, None), (2, ""), (3, "12 34 ."), (4, "… 5")], extra=("score",)).union(documents(spark, rows[200:], extra=("score",)))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd, model).select("row.doc_id", "lang_pred", "score").collect()}
    assert all(got[i] == ("und", 0.0) for i in (1, 2, 3, 4))
    assert np.mean([got[i][0] == ("aa", "bb")[i % 2] for i in range(200, 300)]) > 0.98
    text = words(rng, 400, "aa") + words(rng, 300, "bb") + words(rng, 100, "aa")
    _, p = language.label_words(model, pa.array([" ".join(text)]))
    truth = np.repeat([0, 1, 0], [400, 300, 100])
    assert (p.argmax(1) == truth).mean() > 0.97
    assert language.keep_identified(odd, model).columns == odd.columns
    assert language.keep_identified(odd, model).count() == 100
    assert language.train(docs.limit(0), F.lit(True)) is None
    assert language.identify(docs, None).where("lang_pred = 'und'").count() == 300


def test_marginals_equal_sums_over_all_paths():
    rng = np.random.default_rng(10)
    potential, change = rng.uniform(0.1, 1, (5, 3)).astype(np.float32), rng.normal(size=(3, 3)).astype(np.float32)
    want, total = np.zeros((5, 3)), 0.0
    for path in np.ndindex(*(3,) * 5):
        weight = np.prod(potential[range(5), path]) * np.exp(sum(change[a, b] for a, b in zip(path, path[1:])))
        want[range(5), path] += weight
        total += weight
    got, pairs = language.marginals(potential, change, np.array([0]), np.array([5]))
    assert np.allclose(got, want / total, atol=1e-4) and abs(pairs.sum() - 4) < 1e-3


def test_likelihood_prefers_text_in_its_order(spark):
    rng = random.Random(11)
    phrases = [words(rng, 6) for _ in range(30)]
    texts = [[w for _ in range(30) for w in rng.choice(phrases)] for _ in range(400)]
    mixed = [rng.sample(t, len(t)) for t in texts[:50]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + mixed)] + [(900, None), (901, "?"), (902, "a"), (None, "a")]
    got = likelihood.score_likelihood(documents(spark, rows, extra=("tokens",))).toPandas().set_index("doc_id")
    assert got.mean_log_probability[range(50)].mean() > got.mean_log_probability[range(400, 450)].mean() + 0.3
    assert got.loc[900].tolist()[:2] == [0, 0] and got.loc[901].n_words == 0 and got.loc[902].n_words == 1
    assert likelihood.score_likelihood(documents(spark, [])).count() == 0


def vocabulary(texts):
    """Invented texts, and the choices that lead to their words."""
    some = likelihood.word_texts(pa.array(texts))
    uses, part = np.bincount(some.ids), likelihood.parts_of(some.words, some.kinds)
    upper = likelihood.upper_odds(np.bincount(part, uses, likelihood.TOKENS))
    order = np.lexsort((some.words, part))
    lower, n = likelihood.lower_odds(part[order], some.words[order], uses[order])
    back = np.argsort(order)
    each = np.split(lower, np.cumsum(n)[:-1])
    lower = np.concatenate([each[i] for i in back])
    return some, uses, likelihood.choices(some.words, some.kinds, upper, lower, n[back])


def test_probabilities_of_a_place_add_up_to_one():
    # Numbers with one ending: a class of more words than it has parts.
    some, uses, ways = vocabulary([" ".join(f"{i}00" for i in range(3000) for _ in range(1 + i % 3)), "one two three"])
    net = likelihood.initial_network()
    around = likelihood.contexts(likelihood.parts_of(some.words, some.kinds)[some.ids], some.first, np.array([5]))
    h, logp = likelihood.forward(net, around)
    every = np.arange(len(some.words))

    def within():
        owner, _, _, odds = likelihood.chosen(net, np.repeat(h, len(every), 0), ways, every)
        return np.exp(-np.bincount(owner, np.logaddexp(0, -odds), len(every)))

    # Before training, a word has its exact share of its class.
    assert np.allclose(within(), uses / np.bincount(some.kinds, uses)[some.kinds], rtol=1e-3)
    net[4][:] = np.random.default_rng(1).normal(0, 1, net[4].shape)
    classes = np.unique(some.kinds)
    assert np.allclose(np.bincount(some.kinds, within())[classes], 1, atol=1e-3)
    assert np.isclose((np.exp(logp[0])[some.kinds] * within()).sum(), np.exp(logp[0])[classes].sum(), atol=1e-3)
    assert np.isclose(np.exp(logp).sum(), 1, atol=1e-5)


def test_score_of_a_text_is_the_sum_over_its_words():
    some, _, ways = vocabulary(["one two three", "four"])
    net = likelihood.initial_network()
    net[4][:] = np.random.default_rng(2).normal(0, 1, net[4].shape)
    h, logp = likelihood.forward(net, likelihood.contexts(likelihood.parts_of(some.words, some.kinds)[some.ids], some.first, np.arange(4)))
    assert np.allclose(np.exp(logp).sum(1), 1, atol=1e-5)
    owner, _, _, odds = likelihood.chosen(net, h, ways, some.ids)
    each = logp[np.arange(4), some.kinds[some.ids]] - np.bincount(owner, np.logaddexp(0, -odds), 4)
    assert np.allclose(likelihood.text_log_probability(net, some, ways), [sum(each[:3]), each[3]], atol=1e-4)


def test_words_of_one_ending_and_frequency_are_told_apart_by_context(spark):
    # Invented: "north" is always followed by one word, "south" by another with the same ending and number of uses.
    rng = random.Random(12)
    pairs = [["north", "bakito"], ["south", "ramito"]]
    texts = [" ".join(w for _ in range(60) for w in rng.choice(pairs) + words(rng, 1)) for _ in range(300)]
    right, wrong = "north bakito south ramito " * 10, "north ramito south bakito " * 10
    got = likelihood.score_likelihood(documents(spark, list(enumerate(texts)) + [(900, right), (901, wrong)])).toPandas().set_index("doc_id")
    assert got.mean_log_probability[900] > got.mean_log_probability[901] + 0.3


def test_every_word_is_predicted_once_in_training():
    rounds = [likelihood.targets(100, turn, likelihood.ROUNDS) for turn in range(likelihood.ROUNDS)]
    assert sorted(np.concatenate(rounds)) == list(range(100))


def test_words_are_counted_over_all_texts_and_dealt_in_few_rows(spark):
    texts = [" ".join(f"{i}00" for i in range(k, 3000, k)) for k in (1, 2, 3)] + [""]
    whole, uses, ways = vocabulary(texts)
    rows = [(i, *(x.tobytes() for x in likelihood.word_texts(pa.array([text])))) for i, text in enumerate(texts)]
    read = spark.createDataFrame([tuple(map(bytearray, r[1:])) + (r[0],) for r in rows], "ids binary, first binary, words binary, kinds binary, block long")
    assert likelihood.deal_words(read).count() <= 3 * likelihood.MEMBERS
    joined, parts = likelihood.with_odds(read, likelihood.tables.Scratch(spark, "test"))
    assert (parts == np.bincount(likelihood.parts_of(whole.words, whole.kinds), uses, likelihood.TOKENS)).all()
    seen = 0
    for batch in joined.toArrow().to_batches():
        for some, own in likelihood.read_texts(batch, likelihood.upper_odds(parts)):
            for word, first, end in zip(some.words, own.first, own.first[1:]):
                at = np.searchsorted(whole.words, word)
                assert np.allclose(own.odds[first:end], ways.odds[ways.first[at]:ways.first[at + 1]])
                seen += 1
    assert seen == sum(len(text.split()) for text in texts)
