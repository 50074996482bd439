"""Preparation jobs: stratified split, undersampling, nearest neighbours, SMOTE,
rebalancing, and the whole prepare-and-persist job with its reload.

The prepared folder holds the scaled splits partitioned by ``split`` plus the
fitted state (feature order, medians, means, scales, label dictionary). Training,
scoring and reporting read it instead of re-running preparation.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as C
from ..operators import sampling as S
from ..session import current_version, delete_path, new_version, work_path
from .common import SQL_KEPT_FEATURES, load_clean, load_flows, sql_strip, tables_fingerprint

TARGET = 100_000
SEED = 42
TEST_SIZE = 0.2


def _with_array(df: DataFrame, features: list[str]) -> DataFrame:
    return df.withColumn("features", F.array(*[F.col(c) for c in features]))


def _expand(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    return df.select(*keep, *[F.col("features")[i].alias(c) for i, c in enumerate(features)],
                     *[c for c in df.columns if c == "is_synthetic" and c not in keep])


def split_rows(spark: SparkSession, tables_dir: str, seed: int = SEED, test_size: float = TEST_SIZE):
    clean, st = load_clean(spark, tables_dir)
    return S.stratified_split(clean, "label", test_size, seed), st


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """flow_id, label and side ('train'/'test') with exact per-class quotas."""
    rows, _ = split_rows(spark, tables_dir)
    return rows.select("flow_id", "label", "split")


def undersample(spark: SparkSession, tables_dir: str, cap: int = TARGET) -> DataFrame:
    """Training rows with every class capped at ``cap`` rows."""
    rows, st = split_rows(spark, tables_dir)
    train = rows.where(F.col("split") == "train").drop("split")
    kept = S.undersample(train, cap, "label", SEED)
    return kept.select("flow_id", "label", *st.features)


def _population(spark: SparkSession, tables_dir: str, target: int, single_is_error: bool = False):
    clean, st = load_clean(spark, tables_dir)
    distinct = clean.dropDuplicates(["flow_id"])
    counts = S.group_counts(distinct, "label")
    if single_is_error and 1 in counts.values():
        raise ValueError(f"no neighbours for classes of one flow: {sorted(c for c, n in counts.items() if n == 1)}")
    eligible = [c for c, n in counts.items() if 2 <= n <= target]
    pop = distinct.where(F.col("label").isin(eligible)) if eligible else distinct.limit(0)
    # bounded by target rows per class; reused by the count, ranking and neighbour jobs
    return _with_array(pop, st.features).persist(), st


def class_neighbors(spark: SparkSession, tables_dir: str, target: int = TARGET) -> DataFrame:
    """Exact nearest same-class neighbours of each distinct flow of classes with 2..target flows."""
    pop, _ = _population(spark, tables_dir, target)
    nb = S.class_neighbors(pop, "label", "flow_id")
    return nb.select(F.col("qid").alias("flow_id"), "rank", "label", F.col("nid").alias("neighbor_id"), "distance")


def smote(spark: SparkSession, tables_dir: str, target: int = TARGET) -> DataFrame:
    """Synthetic flows bringing every class of distinct flows up to ``target``; a class of one flow is an error."""
    pop, st = _population(spark, tables_dir, target, single_is_error=True)
    pop = pop.cache()
    nb = S.class_neighbors(pop, "label", "flow_id")
    syn = S.smote(pop, nb, st.features, target, "label", "flow_id", seed=SEED)
    return _expand(syn, st.features, ["label"]).withColumn("is_synthetic", F.lit(True))


def rebalance_rows(train: DataFrame, features: list[str], target: int = TARGET, seed: int = SEED) -> DataFrame:
    """Undersample to ``target``, then SMOTE the classes below it among their kept rows.

    ``train`` carries flow_id, occ, label and ``features``. Returns flow_id (null
    for synthetic), label, features, is_synthetic.
    """
    kept = S.undersample(train, target, "label", seed).select("flow_id", "occ", "label", "features")
    kept = kept.checkpoint(eager=True)
    # Only classes below the target need neighbours.
    few = kept.where(F.col("label").isin([c for c, n in S.group_counts(kept, "label").items() if n < target]))
    nb = S.class_neighbors(few, "label", "flow_id", "occ")
    syn = S.smote(few, nb, features, target, "label", "flow_id", "occ", seed)
    return (kept.select("flow_id", "label", "features", F.lit(False).alias("is_synthetic"))
            .unionByName(syn.select(F.lit(None).cast("long").alias("flow_id"), "label", "features",
                                    F.lit(True).alias("is_synthetic"))))


def rebalance(spark: SparkSession, tables_dir: str, target: int = TARGET) -> DataFrame:
    """Training side with every class at exactly ``target`` rows (kept plus synthetic)."""
    rows, st = split_rows(spark, tables_dir)
    train = _with_array(rows.where(F.col("split") == "train"), st.features)
    out = rebalance_rows(train, st.features, target)
    return _expand(out, st.features, ["flow_id", "label"]).select(
        "flow_id", "label", *st.features, "is_synthetic")


# --------------------------------------------------------------------------- persisted preparation

def prepare(spark: SparkSession, tables_dir: str, out_dir: str, target: int = TARGET, seed: int = SEED,
            test_size: float = TEST_SIZE) -> str:
    """Clean, encode, split, rebalance the training side, scale, and write a new version in ``out_dir``.

    Readers take the newest whole version, so a rerun replaces the earlier output at
    once and a failed run changes nothing. Returns the version's folder.
    """
    rows, st = split_rows(spark, tables_dir, seed, test_size)
    classes = C.label_dictionary(load_flows(spark, tables_dir))
    # Written as columns: the draws below read all rows, but not their features.
    parted = work_path(spark, "parted-flows", unique=True)
    _with_array(rows, st.features).select("flow_id", "occ", "label", "split", "features").write.parquet(parted)
    rows = spark.read.parquet(parted)
    train = rows.where(F.col("split") == "train")
    balanced = rebalance_rows(train, st.features, target, seed).checkpoint(eager=True)
    scaler = C.fit_scaler_array(balanced, st.features)
    test = rows.where(F.col("split") == "test").select("flow_id", "label", "features",
                                                       F.lit(False).alias("is_synthetic"))
    both = (balanced.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test"))))
    final = both.select("flow_id", "split", C.encode_column(F.col("label"), classes).alias("label_id"), "label",
                        C.scale_array(F.col("features"), scaler).alias("features"), "is_synthetic")
    version = new_version(out_dir)
    final.write.partitionBy("split").parquet(f"{version}/splits")
    delete_path(spark, parted)
    state = [(i + 1, f, float(st.medians[f]), float(scaler.mean[f]), float(scaler.scale[f]), st.source_types[f])
             for i, f in enumerate(st.features)]
    spark.createDataFrame(state, "position int, feature string, median double, mean double, scale double, "
                                 "source_type string").coalesce(1).write.parquet(f"{version}/feature_state")
    spark.createDataFrame(list(enumerate(classes)), "label_id int, label string").coalesce(1) \
        .write.parquet(f"{version}/labels")
    return version


def _whole(spark: SparkSession, folder: str) -> str:
    version = current_version(spark, folder, "labels/_SUCCESS")
    if version is None:
        raise FileNotFoundError(f"no prepared data in {folder}")
    return version


def prepared_dir(spark: SparkSession, tables_dir: str, target: int = TARGET, seed: int = SEED,
                 test_size: float = TEST_SIZE) -> str:
    """The prepared folder for these tables and parameters, building it when absent."""
    key = tables_fingerprint(spark, tables_dir, target, seed, test_size)
    out = work_path(spark, "prepared", key)
    return current_version(spark, out, "labels/_SUCCESS") or prepare(spark, tables_dir, out, target, seed, test_size)


def read_prepared_dir(spark: SparkSession, folder: str, split: str | None = None) -> DataFrame:
    """Rows of the chosen split(s); a split filter prunes to that partition."""
    df = spark.read.parquet(f"{_whole(spark, folder)}/splits")
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select("flow_id", "split", "label_id", "label", "features", "is_synthetic")


def feature_state(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{_whole(spark, folder)}/feature_state").orderBy("position")


def label_table(spark: SparkSession, folder: str) -> list[str]:
    return [r["label"] for r in spark.read.parquet(f"{_whole(spark, folder)}/labels").orderBy("label_id").collect()]


_SQL_QUOTAS = f"""t AS (SELECT {sql_strip('label')} AS label FROM flow_records),
c AS (SELECT label, count(*) AS n_c FROM t GROUP BY label),
tot AS (SELECT sum(n_c) AS n, ceil({TEST_SIZE} * sum(n_c))::BIGINT AS n_test FROM c),
q1 AS (SELECT c.label, c.n_c, c.n_c * (tot.n - tot.n_test) / tot.n AS exact FROM c, tot),
q2 AS (SELECT *, floor(exact) AS fl, row_number() OVER (ORDER BY exact - floor(exact) DESC, label COLLATE "binary") AS r
       FROM q1),
q AS (SELECT label, n_c, (fl + CASE WHEN r <= (SELECT n - n_test FROM tot) - (SELECT sum(fl) FROM q2) THEN 1 ELSE 0 END)::BIGINT
             AS quota FROM q2),
d AS (SELECT label, (row_number() OVER (ORDER BY label COLLATE "binary") - 1)::INTEGER AS label_id FROM c)"""

PREPARE_DATASET_SQL = f"""WITH {_SQL_QUOTAS}
SELECT 'train' AS split, q.label, d.label_id, {TARGET}::BIGINT AS rows,
       ({TARGET} - least(q.quota, {TARGET}))::BIGINT AS synthetic_rows FROM q JOIN d USING (label)
UNION ALL
SELECT 'test', q.label, d.label_id, (q.n_c - q.quota)::BIGINT, 0::BIGINT FROM q JOIN d USING (label)
WHERE q.n_c - q.quota > 0"""

DATASET_SUMMARY_SQL = f"""WITH {_SQL_QUOTAS}
SELECT 'train' AS split, ({TARGET} * count(*))::BIGINT AS rows, {len(SQL_KEPT_FEATURES)} AS features,
       count(*)::INTEGER AS classes FROM q
UNION ALL
SELECT 'test', sum(n_c - quota)::BIGINT, {len(SQL_KEPT_FEATURES)}, (count(*) FILTER (WHERE n_c - quota > 0))::INTEGER FROM q"""


def prepare_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole preparation job; returns rows and synthetic rows per (split, label)."""
    folder = prepared_dir(spark, tables_dir)
    df = read_prepared_dir(spark, folder)
    return df.groupBy("split", "label", "label_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_synthetic").alias("synthetic_rows"))


def write_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the prepared folder (replacing any earlier one) and returns its feature-state table."""
    key = tables_fingerprint(spark, tables_dir, TARGET, SEED, TEST_SIZE)
    return feature_state(spark, prepare(spark, tables_dir, work_path(spark, "prepared", key))).select("position", "feature", "median", "mean", "scale")


def read_prepared(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    """Reloads the prepared splits of these tables: both, or only 'train' / 'test'."""
    return read_prepared_dir(spark, prepared_dir(spark, tables_dir), split)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, feature count and distinct classes per prepared split."""
    folder = prepared_dir(spark, tables_dir)
    n_feat = feature_state(spark, folder).count()
    return read_prepared_dir(spark, folder).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.lit(n_feat).cast("int").alias("features"),
        F.countDistinct("label").cast("int").alias("classes"))
