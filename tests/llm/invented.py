"""Invented texts for the tests; none of the names, lines or credentials in them are real."""
import random

from pyspark.sql import types as T

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "ten", "sol", "var", "ne"], "bb": ["zh", "ix", "quo", "fy", "gw", "ub", "ech", "ow"]}


def words(rng: random.Random, n: int, lang: str = "aa") -> list[str]:
    return ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def documents(spark, rows, extra=()):
    """(doc_id, text) rows as a table, with any further string columns."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           *(T.StructField(c, T.StringType()) for c in extra)])
    return spark.createDataFrame([tuple(r) + ("x",) * len(extra) for r in rows], schema).repartition(3)
