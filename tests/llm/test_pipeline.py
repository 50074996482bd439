"""All stages of the corpus pipeline on a small invented corpus."""
import random

from pyspark.sql import functions as F

import corpus_pipeline
from invented import documents, words


def test_stages_reject_cut_and_pack(spark, tmp_path):
    rng = random.Random(21)
    item = " ".join(words(rng, 30))
    repeated = " ".join(words(rng, 12))
    body = {i: " ".join(words(rng, 80, "aa" if i % 2 else "bb")) for i in range(1, 61)}
    texts = {i: t for i, t in body.items()}
    texts[3] = f"{body[3]}\n{repeated}"
    texts[5] = f"{repeated}\n{body[5]}"
    texts[7] = f"{body[7]} {item} {' '.join(words(rng, 40))}"
    texts |= {70: body[9], 71: None, 72: "", 73: "1234 5678"}
    docs = documents(spark, texts.items(), extra=("key", "root")).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    docs = docs.withColumn("n_chars", F.char_length("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [(1, item), (2, None)]).withColumnRenamed("doc_id", "item_id").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, step = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, str(tmp_path)).cache()
        assert step.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in step.collect()}
        assert all(r.n_chars == len(r.text) for r in step.collect())
    assert set(kept["language"]) == set(body) | {70}
    assert kept["repeated lines"][3].endswith(repeated) and kept["repeated lines"][5] == body[5]
    assert set(kept["near duplicates"]) == set(body)
    assert item not in kept["benchmark passages"][7] and kept["benchmark passages"][1] == body[1]

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(body)


def test_without_known_languages_nothing_is_rejected(spark):
    docs = documents(spark, [(1, "one two three"), (2, None)]).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 2
