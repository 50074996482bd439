"""Cleaning of raw flow tables: non-finite values, sparse and constant features,
exact median fill, label trimming, label encoding, feature assembly and scaling.

``fit_cleaning`` takes every statistic it needs in a few passes for each feature
(a profile and the exact-median selection) and returns a small
``CleaningState``; ``apply_cleaning`` is then a single projection, so it is the
same plan for a batch table and for a stream.
"""
from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import finite_or_null, ustrip
from ..sources.tables import IDENTITY_COLUMNS, LABEL_COLUMN

MAX_CLASSES = 10_000


def feature_columns(df: DataFrame, label_col: str = LABEL_COLUMN) -> list[str]:
    """Every column except the identity columns and the label, in table order."""
    skip = set(IDENTITY_COLUMNS) | {label_col}
    return [c for c in df.columns if c not in skip]


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def nonfinite_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NaN and ±Infinity become null in every floating column; other columns are untouched."""
    cols = columns if columns is not None else df.columns
    targets = {c for c in cols if _is_floating(df, c)}
    return df.select([finite_or_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def find_label_column(df: DataFrame) -> str:
    """The first column whose trimmed, lower-cased name is 'label'."""
    for name in df.columns:
        if name.strip().lower() == "label":
            return name
    raise ValueError("no label column: expected a column named 'label' (any case, any padding)")


def normalize_label(df: DataFrame) -> DataFrame:
    """Rename the label column to ``label`` and trim its values of Unicode white space."""
    name = find_label_column(df)
    out = [ustrip(F.col(f"`{name}`")).alias(LABEL_COLUMN) if c == name else F.col(f"`{c}`")
           for c in df.columns if not (c == LABEL_COLUMN and c != name)]
    return df.select(out)


# --------------------------------------------------------------------------- profile

def profile_features(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One-pass profile of raw feature columns.

    Columns: feature, position, rows, nulls (stored), nonfinite, missing_share,
    min_value, max_value (finite values only). A single aggregate over the scan
    yields a one-row result that is unpivoted; no per-column job.
    """
    feats = features or feature_columns(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(feats):
        col = F.col(c)
        fin = finite_or_null(col) if _is_floating(df, c) else col
        nonfinite = (F.count_if(col.isNotNull() & fin.isNull()) if _is_floating(df, c)
                     else F.lit(0).cast("long"))
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"), nonfinite.alias(f"f{i}"),
                 F.min(fin).cast("double").alias(f"lo{i}"), F.max(fin).cast("double").alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                 F.col(f"n{i}").alias("nulls"), F.col(f"f{i}").alias("nonfinite"),
                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
        for i, c in enumerate(feats)])
    return (one.select(F.col("__rows").alias("rows"), F.inline(rows))
            .select("feature", "position", "rows", "nulls", "nonfinite",
                    F.try_divide(F.col("nulls") + F.col("nonfinite"), F.col("rows")).alias("missing_share"),
                    "min_value", "max_value"))


def distinct_counts(df: DataFrame, features: list[str]) -> DataFrame:
    """Exact count of distinct finite non-null values per feature: (feature, distinct_values).

    The columns are unpivoted to (feature, value) and de-duplicated with a
    partial (map-side) aggregate before the shuffle, so the exchange carries at
    most the distinct pairs of each partition.
    """
    if not features:
        return df.sparkSession.createDataFrame([], "feature string, distinct_values bigint")
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 (finite_or_null(c) if _is_floating(df, c) else F.col(c)).cast("double").alias("value"))
        for c in features])).alias("p")).select("p.feature", "p.value")
    pairs = stacked.where(F.col("value").isNotNull()).distinct()
    counted = pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return (names.join(counted, "feature", "left")
            .select("feature", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")))


#: Aggregates of one pass. Java leaves the longer method of a wider pass uncompiled, and each pass only reads its own columns.
AGGREGATES = 30


def totals(df: DataFrame, aggregates: list[Column]) -> dict:
    """The named aggregates over all rows, a few at a time; those of one column should stand together."""
    return {k: v for i in range(0, len(aggregates), AGGREGATES)
            for k, v in df.agg(*aggregates[i:i + AGGREGATES]).first().asDict().items()}


# --------------------------------------------------------------------------- exact medians

#: The first bracket of a median is guessed from about so many rows, then checked on all of them.
GUESS_ROWS = 500_000


def exact_medians(df: DataFrame, features: list[str], max_inside: int = 2_000_000,
                  accuracy: int = 10_000, guess_rows: int = GUESS_ROWS,
                  n: dict[str, int] | None = None) -> dict[str, float | None]:
    """Exact medians of the non-null values of each column (even count: mean of the middle two).

    Spark's ``median`` keeps every distinct value of a column in one buffer, which
    does not survive a table of billions of rows. Instead each column is narrowed
    to a bracket ``[lo, hi]`` that must contain both middle ranks. ``percentile_approx``
    guesses it, first from ``guess_rows`` rows and then from all that are still inside, and
    exact counts over all rows verify it, until it holds at most ``max_inside`` values or a
    single one, which is the median. What is left is counted by distinct value before it is
    ranked. The result is exact whatever the error of a guess. ``n`` holds the number of
    non-null values of each column, where it is known already.
    """
    if not features:
        return {}
    if n is None:
        n = totals(df, [F.count(c).alias(c) for c in features])
    lo: dict[str, float | None] = {c: None for c in features}
    hi: dict[str, float | None] = {c: None for c in features}
    below = {c: 0 for c in features}
    inside = dict(n)
    active = [c for c in features if n[c] > 0]

    def in_bracket(c: str) -> Column:
        cond = F.col(c).isNotNull()
        if lo[c] is not None:
            cond = cond & (F.col(c) >= F.lit(lo[c]))
        if hi[c] is not None:
            cond = cond & (F.col(c) <= F.lit(hi[c]))
        return cond

    share = min(1.0, guess_rows / max(1, *n.values()))
    for turn in range(9):
        wide = [c for c in active if inside[c] > max_inside and (lo[c] is None or lo[c] != hi[c])]
        if not wide:
            break
        drawn = turn == 0 and share < 1
        probes = []
        for c in wide:
            slack = 2.0 / accuracy + (3.0 / math.sqrt(share * inside[c]) if drawn else 0.0)
            k_lo, k_hi = (n[c] - 1) // 2 - below[c], n[c] // 2 - below[c]
            p_lo = max(0.0, k_lo / inside[c] - slack)
            p_hi = min(1.0, (k_hi + 1) / inside[c] + slack)
            probes.append(F.percentile_approx(F.when(in_bracket(c), F.col(c)),
                                              F.array(F.lit(p_lo), F.lit(p_hi)), accuracy).alias(c))
        guess = (df.sample(share, seed=turn) if drawn else df).agg(*probes).first()
        wide = [c for c in wide if guess[c] is not None]
        if not wide:
            continue
        new_lo = {c: float(guess[c][0]) for c in wide}
        new_hi = {c: float(guess[c][1]) for c in wide}
        check = totals(df, [n_below for i, c in enumerate(wide) for n_below in (
            F.count_if(F.col(c) < F.lit(new_lo[c])).alias(f"b{i}"), F.count_if(F.col(c) <= F.lit(new_hi[c])).alias(f"u{i}"))])
        for i, c in enumerate(wide):
            b, u = int(check[f"b{i}"]), int(check[f"u{i}"])
            ok_lo = b <= (n[c] - 1) // 2
            ok_hi = u >= n[c] // 2 + 1
            if ok_lo:
                lo[c], below[c] = new_lo[c], b
            if ok_hi:
                hi[c] = new_hi[c]
            upto = u if ok_hi else (n[c] if hi[c] is None else None)
            if upto is None:
                upto = int(df.agg(F.count_if(F.col(c) <= F.lit(hi[c]))).first()[0])
            inside[c] = upto - below[c]
            if not (ok_lo and ok_hi or drawn):
                accuracy = min(accuracy * 4, 10_000_000)

    single = {c for c in active if lo[c] is not None and lo[c] == hi[c]}
    result: dict[str, float | None] = {c: lo[c] + 0.0 if c in single else None for c in features}
    active = [c for c in active if c not in single]
    if not active:
        return result
    picked = df.select(F.explode(F.array_compact(F.array(*[
        F.when(in_bracket(c), F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")))
        for c in active]))).alias("p")).select("p.feature", "p.value")
    targets = df.sparkSession.createDataFrame(
        [(c, (n[c] - 1) // 2 - below[c] + 1, n[c] // 2 - below[c] + 1) for c in active],
        "feature string, r_lo long, r_hi long")
    counted = picked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("feature").orderBy("value"))
    chosen = (counted.withColumn("upto", upto).join(F.broadcast(targets), "feature")
              .where((F.col("upto") >= F.col("r_lo")) & (F.col("upto") - F.col("n") < F.col("r_hi")))
              .groupBy("feature").agg(F.min("value").alias("a"), F.max("value").alias("b")))
    for row in chosen.collect():
        result[row["feature"]] = (row["a"] + row["b"]) / 2.0
    return result


# --------------------------------------------------------------------------- fitted cleaning

@dataclass
class CleaningState:
    """Everything ``apply_cleaning`` needs: kept features, their source types and fill values."""
    all_features: list[str]
    features: list[str]
    source_types: dict[str, str]
    medians: dict[str, float]
    missing_share: dict[str, float]
    sparse: list[str] = field(default_factory=list)
    constant: list[str] = field(default_factory=list)
    minimum: dict[str, float | None] = field(default_factory=dict)
    maximum: dict[str, float | None] = field(default_factory=dict)
    threshold: float = 0.5
    rows: int = 0
    non_null: dict[str, int] = field(default_factory=dict)

    def to_rows(self) -> list[tuple]:
        return [(i + 1, f, self.source_types[f], float(self.medians[f])) for i, f in enumerate(self.features)]


def fit_cleaning(df: DataFrame, threshold: float = 0.5, label_col: str = LABEL_COLUMN,
                 max_inside: int = 2_000_000) -> CleaningState:
    """Fit the cleaning rules on ``df`` (raw flows).

    Sparse: missing share after non-finite removal strictly above ``threshold``.
    Constant: at most one distinct non-null value, i.e. min == max. Medians are exact (``exact_medians``).
    """
    feats = feature_columns(df, label_col)
    types = {c: ("double" if _is_floating(df, c) else "bigint") for c in feats}
    clean = nonfinite_to_null(df, feats)
    aggs = []
    for i, c in enumerate(feats):
        aggs += [F.count(c).alias(f"c{i}"), F.min(c).cast("double").alias(f"lo{i}"),
                 F.max(c).cast("double").alias(f"hi{i}")]
    prof = totals(clean, [*aggs, F.count(F.lit(1)).alias("__rows")])
    rows = int(prof["__rows"])
    share, sparse, constant, keep, mins, maxs = {}, [], [], [], {}, {}
    for i, c in enumerate(feats):
        share[c] = (rows - int(prof[f"c{i}"])) / rows if rows else 0.0
        mins[c], maxs[c] = prof[f"lo{i}"], prof[f"hi{i}"]
        if share[c] > threshold:
            sparse.append(c)
        elif prof[f"lo{i}"] is None or prof[f"lo{i}"] == prof[f"hi{i}"]:
            constant.append(c)
        else:
            keep.append(c)
    non_null = {c: int(prof[f"c{i}"]) for i, c in enumerate(feats)}
    medians = exact_medians(clean, keep, max_inside=max_inside, n={c: non_null[c] for c in keep})
    return CleaningState(all_features=feats, features=keep, source_types=types,
                         medians={c: float(medians[c]) for c in keep}, missing_share=share,
                         sparse=sparse, constant=constant, minimum=mins, maximum=maxs,
                         threshold=threshold, rows=rows,
                         non_null=non_null)


def cleaned_feature(c: str, state: CleaningState, whole: bool = False) -> Column:
    """A feature with its fill value; ``whole`` numbers are always finite.

    All features are worked out in one generated method, which Java only compiles while it is short.
    """
    col = F.col(c).cast("double")
    return F.coalesce(col if whole else finite_or_null(col), F.lit(state.medians[c])).alias(c)


def apply_cleaning(df: DataFrame, state: CleaningState, keep_columns: list[str] | None = None,
                   label_col: str = LABEL_COLUMN) -> DataFrame:
    """Project raw flows to cleaned flows: identity columns, kept features as double, trimmed label."""
    passthrough = [c for c in (keep_columns if keep_columns is not None else IDENTITY_COLUMNS) if c in df.columns]
    out = [F.col(c) for c in passthrough] + [
        cleaned_feature(c, state, isinstance(df.schema[c].dataType, T.IntegralType)) for c in state.features]
    if label_col in df.columns:
        out.append(ustrip(label_col).alias(LABEL_COLUMN))
    return df.select(out)


def clean_flows(df: DataFrame, threshold: float = 0.5) -> tuple[DataFrame, CleaningState]:
    """Fit and apply the cleaning rules; returns the cleaned rows and the fitted state."""
    df = normalize_label(df)
    state = fit_cleaning(df, threshold)
    return apply_cleaning(df, state), state


def narrowed_types(state: CleaningState) -> list[tuple[str, str, str]]:
    """(feature, source_type, narrowed_type) for the kept features.

    A bigint feature whose fill value is whole gets the narrowest integer type
    holding its cleaned range; everything else stays double.
    """
    ranges = [("tinyint", -2 ** 7, 2 ** 7 - 1), ("smallint", -2 ** 15, 2 ** 15 - 1),
              ("int", -2 ** 31, 2 ** 31 - 1), ("bigint", -2 ** 63, 2 ** 63 - 1)]
    out = []
    for c in state.features:
        src = state.source_types[c]
        med = state.medians[c]
        narrowed = "double"
        if src == "bigint" and float(med).is_integer():
            lo = min(state.minimum[c], med)
            hi = max(state.maximum[c], med)
            narrowed = next(name for name, a, b in ranges if a <= lo and hi <= b)
        out.append((c, src, narrowed))
    return out


# --------------------------------------------------------------------------- labels

def label_dictionary(df: DataFrame, label_col: str = LABEL_COLUMN, max_classes: int = MAX_CLASSES) -> list[str]:
    """Distinct labels sorted by code point (Spark compares strings by UTF-8 bytes,
    which is code-point order). The dictionary is checked to be small."""
    labels = df.select(label_col).distinct().limit(max_classes + 1).collect()
    if len(labels) > max_classes:
        raise ValueError(f"more than {max_classes} distinct labels")
    names = sorted((r[0] for r in labels if r[0] is not None), key=lambda s: s.encode("utf-32-be"))
    return names


def encode_column(label: Column, classes: list[str]) -> Column:
    """Label name to 0-based id through a literal map (no join)."""
    if not classes:
        return F.lit(None).cast("int")
    mapping = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))])
    return F.try_element_at(mapping, label).cast("int")


def decode_column(index: Column, classes: list[str]) -> Column:
    """0-based id to label name; an index outside the dictionary gives null."""
    arr = F.array(*[F.lit(c) for c in classes]) if classes else F.array().cast("array<string>")
    return F.try_element_at(arr, (index + 1).cast("int"))


# --------------------------------------------------------------------------- scaling

@dataclass
class ScalerState:
    features: list[str]
    mean: dict[str, float]
    scale: dict[str, float]


def fit_scaler(df: DataFrame, features: list[str]) -> ScalerState:
    """Mean and population standard deviation per feature; a zero deviation scales by 1."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).first()
    mean = {c: float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i, c in enumerate(features)}
    scale = {}
    for i, c in enumerate(features):
        s = row[f"s{i}"]
        scale[c] = 1.0 if (s is None or s == 0.0) else float(s)
    return ScalerState(features, mean, scale)


def fit_scaler_array(df: DataFrame, features: list[str], array_col: str = "features") -> ScalerState:
    cols = [F.col(array_col)[i].alias(c) for i, c in enumerate(features)]
    return fit_scaler(df.select(cols), features)


def scale_columns(state: ScalerState) -> list[Column]:
    return [((F.col(c).cast("double") - F.lit(state.mean[c])) / F.lit(state.scale[c])).alias(c)
            for c in state.features]


def scale_array(col: Column, state: ScalerState) -> Column:
    means = F.array(*[F.lit(state.mean[c]) for c in state.features])
    scales = F.array(*[F.lit(state.scale[c]) for c in state.features])
    return F.zip_with(F.zip_with(col, means, lambda x, m: x - m), scales, lambda d, s: d / s)
