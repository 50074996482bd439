import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.llm import search


def by_hand(rows, asked, k=10):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q in sorted({i for i, _ in whole if asked(i)}):
        query = min(v for i, v in whole if i == q)
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit(1)).withColumn("id", F.lit(2)).repartition(3)


def found(spark, rows, divisor, **how):
    got = search.top_matches(frame(spark, rows), F.col("vec_id") % divisor == 0, **how)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(tuple(r) for r in got.collect())


def test_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 7)
    monkeypatch.setattr(search, "BLOCK", 64)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=6) / 3).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[20][1]) for i in range(40)]  # more ties than places
    rows += [(2000, None), (2001, [None] * 6), (2002, [math.nan] + [0.0] * 5), (2010, [math.inf] * 6), (2020, []), (2030, [0.0] * 6),
             (2040, [0.5, -0.5]), (None, [1.0] * 6), (20, rows[20][1]), (3, rows[3][1])]
    assert found(spark, rows, 10) == by_hand(rows, lambda i: i % 10 == 0)


def test_large_numbers_stay_exact(spark):
    rows = [(i, [float(2 ** 20 + i), float(3 ** 12), -float(i)]) for i in range(30)]
    assert found(spark, rows, 5, k=3) == by_hand(rows, lambda i: i % 5 == 0, 3)
    assert max(r[3] for r in found(spark, [(0, [1e300]), (1, [1e300])], 1)) == 2 ** 63 - 1


def test_few_rows_and_empty_table(spark):
    assert found(spark, [(0, [1.0]), (1, [2.0])], 2) == [(0, 1, 1, 2 * 1024 ** 2)]
    assert found(spark, [(0, [1.0])], 2) == []
    assert found(spark, [(1, [1.0])], 2) == []


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_search_stops_early_where_few_rows_stand_out(spread):
    rng = np.random.default_rng(7)
    values = np.floor(rng.normal(size=(4000, 4)) * 100 * spread)
    values[:20] += 900.0
    best = search.Best(10)
    scored = search.threshold_search(values, np.arange(4000), np.argsort(values, axis=0).T, np.full(4, 500.0), -1, best)
    assert set(best.ids) <= set(range(20)) and scored < 400
