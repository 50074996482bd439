"""Cleaning rules on small frames built here, including the edge cases."""
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.operators import cleaning as C


def test_dirty_frame_is_cleaned_as_specified(spark):
    # made-up readings: a rate with a gap and an overflow, a mostly empty column, and one that never changes
    rate = [10.0, float("-inf"), 30.0, None, 80.0]
    rare = [None, None, 6.5, None, float("nan")]
    rows = [(i, r, s, 9, f"\t{'odd' if i % 2 else 'even'}") for i, (r, s) in enumerate(zip(rate, rare))]
    df = C.normalize_label(spark.createDataFrame(rows, "flow_id long, rate double, rare double, version long, `label ` string"))
    st = C.fit_cleaning(df)
    assert (st.features, st.sparse, st.constant) == (["rate"], ["rare"], ["version"])
    out = {r["flow_id"]: (r["rate"], r["label"]) for r in C.apply_cleaning(df, st).collect()}
    assert out == {0: (10.0, "even"), 1: (30.0, "odd"), 2: (30.0, "even"), 3: (30.0, "odd"), 4: (80.0, "even")}


def test_half_missing_is_kept_and_one_value_is_constant(spark):
    rows = [(i, float(i) if i % 2 else None, 5.0 if i == 0 else None) for i in range(4)]
    df = spark.createDataFrame(rows, "flow_id long, half double, single double").withColumn("label", F.lit("x"))
    st = C.fit_cleaning(df)
    assert "half" in st.features
    assert "single" in st.sparse or "single" in st.constant


def test_label_trim_keeps_inner_text(spark):
    # made-up labels with tab, no-break space and both dash spellings
    rows = [(1, "\tWeb Attack – XSS "), (2, " Web Attack � XSS "), (3, "BENIGN")]
    df = C.normalize_label(spark.createDataFrame(rows, "flow_id long, Label string"))
    got = {r[0]: r[1] for r in df.collect()}
    assert got == {1: "Web Attack – XSS", 2: "Web Attack � XSS", 3: "BENIGN"}


def test_missing_label_column_fails(spark):
    with pytest.raises(ValueError):
        C.normalize_label(spark.createDataFrame([(1, 2.0)], "flow_id long, x double"))


@pytest.mark.parametrize("n", [1, 2, 7, 10])
def test_exact_median_with_narrowing(spark, n):
    rng = np.random.default_rng(n)
    vals = rng.normal(size=400 * n).round(2)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = C.exact_medians(df, ["x"], max_inside=50)["x"]
    assert got == pytest.approx(float(np.median(vals)), abs=0, rel=1e-15)


@pytest.mark.parametrize("guess_rows", [3, 40, 400])
def test_exact_median_from_a_guess_on_few_rows(spark, guess_rows):
    rng = np.random.default_rng(guess_rows)
    table = {"x": rng.normal(size=4001), "rare": np.where(rng.random(4001) < 0.01, rng.random(4001), np.nan),
             "flag": (rng.random(4001) < 0.2).astype(float)}
    df = C.nonfinite_to_null(spark.createDataFrame(list(zip(*(v.tolist() for v in table.values()))), "x double, rare double, flag double"))
    assert C.exact_medians(df, list(table), max_inside=20, guess_rows=guess_rows) == {c: np.nanmedian(v) for c, v in table.items()}


def test_trim_takes_all_white_space_and_nothing_else(spark):
    spaces = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
    rows = [(i, text) for i, text in enumerate([f"{spaces}a{spaces}b{spaces}", spaces, "", None, "\u200bx\ufeff"])]
    got = C.normalize_label(spark.createDataFrame(rows, "flow_id int, label string")).orderBy("flow_id").collect()
    assert [r["label"] for r in got] == [None if text is None else text.strip() for _, text in rows]


@pytest.mark.parametrize("ties", [0.5, 0.8, 1.0])
def test_exact_median_of_a_value_that_most_rows_share(spark, ties):
    vals = [3.0] * int(1000 * ties) + [float(i % 7 + 3) for i in range(1000 - int(1000 * ties))]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert C.exact_medians(df, ["x"], max_inside=10)["x"] == np.median(vals)


def test_label_dictionary_is_code_point_order(spark):
    df = spark.createDataFrame([("DDoS",), ("Bot",), ("BENIGN",), ("Web Attack � XSS",),
                                ("Web Attack – XSS",)], "label string")
    assert C.label_dictionary(df) == ["BENIGN", "Bot", "DDoS", "Web Attack – XSS", "Web Attack � XSS"]


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    st = C.fit_scaler(df, ["x"])
    assert st.scale["x"] == pytest.approx(math.sqrt(1.25))
    const = C.fit_scaler(spark.createDataFrame([(3.0,), (3.0,)], "x double"), ["x"])
    assert const.scale["x"] == 1.0
