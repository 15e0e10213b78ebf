"""Cleaning, profiling and splitting jobs over ``flow_records``.

Each function reads the raw flows and the feature catalog from ``data_dir``
and returns one report or table.  The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables; tests compare the
Spark jobs with them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.operators import cleaning, profile, splitting
from flowlane.plans import flow_sql as S
from flowlane.session import scratch_path
from flowlane.sources import catalog as C
from flowlane.sources import files
from flowlane.sources.tables import FEATURE_CATALOG, FLOW_DATASETS, FLOW_RECORDS, read_table

_FEATS = C.DEFAULT_FEATURES
_FEAT_LIST = ", ".join(S.q(f) for f in _FEATS)


def raw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLOW_RECORDS)


_FEATURE_CACHE: dict[tuple, list[str]] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).getModificationTime()


def model_features(spark: SparkSession, data_dir: str) -> list[str]:
    """The catalog's features in model order.

    The catalog is a small fixed table; its feature list is remembered per
    catalog file and modification time, so repeated jobs do not re-read it.
    """
    path = f"{data_dir.rstrip('/')}/{FEATURE_CATALOG}.parquet"
    key = (spark.sparkContext.applicationId, path, _modified(spark, path))
    if key not in _FEATURE_CACHE:
        _FEATURE_CACHE[key] = C.feature_columns(read_table(spark, data_dir, FEATURE_CATALOG))
    return list(_FEATURE_CACHE[key])


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flow table computed from the raw flows of ``data_dir``."""
    return cleaning.clean_flows(raw_flows(spark, data_dir), model_features(spark, data_dir))


# --- projections and conversions -------------------------------------------------

SELECT_FEATURES_SQL = f"SELECT flow_id, dataset, {_FEAT_LIST}, \"Label\" FROM flow_records"


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, the 41 features with raw types and values, then the raw label."""
    return cleaning.select_features(raw_flows(spark, data_dir), model_features(spark, data_dir))


SAFE_CAST_FEATURES_SQL = (
    "SELECT flow_id, dataset, "
    + ", ".join(f"{S.double_expr(f)} AS {S.q(f)}" for f in _FEATS)
    + ', "Label" FROM flow_records'
)


def safe_cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature as double (unparsable text -> NULL); label kept as raw text."""
    return cleaning.cast_features(raw_flows(spark, data_dir), model_features(spark, data_dir))


SAFE_CAST_LABEL_SQL = f'SELECT flow_id, dataset, "Label" AS raw_label, {S.label_expr()} AS "Label" FROM flow_records'


def safe_cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label text and its TINYINT conversion (rounded, NULL when not a small number)."""
    return cleaning.cast_label(raw_flows(spark, data_dir))


FILTER_LABEL_DOMAIN_SQL = (
    f'SELECT flow_id, dataset, "Label" FROM (SELECT flow_id, dataset, {S.label_expr()} AS "Label" '
    'FROM flow_records) WHERE "Label" IN (0, 1)'
)


def filter_label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose converted label is 0 or 1."""
    return cleaning.filter_label_domain(raw_flows(spark, data_dir))


DROP_INCOMPLETE_ROWS_SQL = (
    f"SELECT * FROM ({S.typed_select()}) WHERE "
    + " AND ".join(f"{S.q(c)} IS NOT NULL" for c in [*_FEATS, "Label"])
)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted rows with no NULL feature or label (NaN and Infinity count as present)."""
    return cleaning.drop_incomplete_rows(raw_flows(spark, data_dir), model_features(spark, data_dir))


DROP_NONFINITE_ROWS_SQL = (
    f"SELECT * FROM ({S.typed_select()}) WHERE COALESCE("
    + " AND ".join(f"isfinite({S.q(f)})" for f in _FEATS)
    + ", false)"
)


def drop_nonfinite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted rows whose features are all finite; the label is not filtered."""
    return cleaning.drop_nonfinite_rows(raw_flows(spark, data_dir), model_features(spark, data_dir))


CLEAN_FLOWS_SQL = S.clean_select()


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flow table: keys, 41 finite doubles, label 0 or 1."""
    return clean_table(spark, data_dir)


# --- profiles -------------------------------------------------------------------

_AUDIT_CTE = (
    f"WITH typed AS ({S.typed_select()}), "
    f"audit AS (SELECT dataset, count(*) AS rows_before, "
    f"count(*) FILTER (WHERE {S.clean_predicate()}) AS rows_after, "
    f"count(*) FILTER (WHERE {S.clean_predicate()} AND \"Label\" = 0) AS normal_after, "
    f"count(*) FILTER (WHERE {S.clean_predicate()} AND \"Label\" = 1) AS attack_after "
    f"FROM typed GROUP BY dataset), "
    f"listed AS (SELECT d.dataset, COALESCE(a.rows_before, 0) AS rows_before, "
    f"COALESCE(a.rows_after, 0) AS rows_after, COALESCE(a.normal_after, 0) AS normal_after, "
    f"COALESCE(a.attack_after, 0) AS attack_after FROM flow_datasets d LEFT JOIN audit a USING (dataset)) "
)

COUNT_ROWS_SQL = (
    _AUDIT_CTE
    + "SELECT dataset, 'raw' AS stage, CAST(rows_before AS BIGINT) AS rows FROM listed "
    "UNION ALL SELECT dataset, 'clean' AS stage, CAST(rows_after AS BIGINT) AS rows FROM listed"
)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean row counts per catalogued dataset (zeros for datasets without flows)."""
    return profile.count_rows(
        raw_flows(spark, data_dir), read_table(spark, data_dir, FLOW_DATASETS), model_features(spark, data_dir)
    )


CLEANING_IMPACT_SQL = (
    _AUDIT_CTE
    + "SELECT dataset, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after, "
    "CAST(rows_before - rows_after AS BIGINT) AS rows_removed, "
    "CASE WHEN rows_before = 0 THEN 0.0 ELSE 100.0 * (rows_before - rows_after) / rows_before END AS pct_removed, "
    "CAST(normal_after AS BIGINT) AS normal_after, CAST(attack_after AS BIGINT) AS attack_after FROM listed"
)


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and removed by cleaning per catalogued dataset, with the clean label mix."""
    return profile.cleaning_impact(
        raw_flows(spark, data_dir), read_table(spark, data_dir, FLOW_DATASETS), model_features(spark, data_dir)
    )


LABEL_DISTRIBUTION_SQL = (
    "SELECT dataset, 'raw' AS stage, \"Label\", CAST(count(*) AS BIGINT) AS rows FROM flow_records GROUP BY dataset, \"Label\" "
    f"UNION ALL SELECT dataset, 'clean' AS stage, CAST(\"Label\" AS VARCHAR) AS \"Label\", CAST(count(*) AS BIGINT) AS rows "
    f"FROM ({S.clean_select()}) GROUP BY dataset, \"Label\""
)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dataset and raw label text, and per dataset and clean label."""
    return profile.label_distribution(raw_flows(spark, data_dir), model_features(spark, data_dir))


def _dirt_sql() -> str:
    parts = []
    for f in _FEATS:
        v = S.double_expr(f)
        parts.append(
            f"SELECT dataset, '{f}' AS feature, count(*) AS total_rows, "
            f"count(*) FILTER (WHERE {S.q(f)} IS NULL) AS null_rows, "
            f"count(*) FILTER (WHERE {S.q(f)} IS NOT NULL AND {v} IS NULL) AS unparsable_rows, "
            f"count(*) FILTER (WHERE {v} IS NOT NULL AND NOT isfinite({v})) AS nonfinite_rows "
            f"FROM flow_records GROUP BY dataset"
        )
    body = " UNION ALL ".join(parts)
    return (
        f"SELECT u.dataset, u.feature, CAST(c.position AS INTEGER) AS position, CAST(u.total_rows AS BIGINT) AS total_rows, "
        f"CAST(u.null_rows AS BIGINT) AS null_rows, CAST(u.unparsable_rows AS BIGINT) AS unparsable_rows, "
        f"CAST(u.nonfinite_rows AS BIGINT) AS nonfinite_rows FROM ({body}) u "
        f"LEFT JOIN feature_catalog c ON c.column_name = u.feature"
    )


FEATURE_DIRT_REPORT_SQL = _dirt_sql()


def feature_dirt_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, unparsable and non-finite raw values per dataset and feature."""
    catalog = read_table(spark, data_dir, FEATURE_CATALOG)
    return profile.feature_dirt_report(raw_flows(spark, data_dir), C.feature_positions(catalog), C.feature_columns(catalog))


# --- strata, ranks and splits ----------------------------------------------------

CLASS_SIZES_SQL = (
    f"SELECT flow_id, dataset, \"Label\", CAST(count(*) OVER (PARTITION BY dataset, \"Label\") AS BIGINT) AS class_total "
    f"FROM ({S.clean_select()})"
)


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row's keys and label with the size of its (dataset, label) class."""
    sized = splitting.class_sizes(clean_table(spark, data_dir).select("flow_id", "dataset", "Label"))
    return sized.select("flow_id", "dataset", "Label", F.col("class_total").cast("bigint"))


def rank_within_class(spark: SparkSession, data_dir: str, seed: int = splitting.DEFAULT_SEED) -> DataFrame:
    """Seeded pseudo-random rank 1..n of every clean row within its (dataset, label) class."""
    clean = clean_table(spark, data_dir).select("flow_id", "dataset", "Label")
    ranked = splitting.rank_in_strata(clean, ["dataset", "Label"], ["flow_id", "dataset"], seed)
    return ranked.select("flow_id", "dataset", "Label", "class_rank")


def _cut_sql(train: float = splitting.DEFAULT_TRAIN, val: float = splitting.DEFAULT_VAL) -> str:
    t = S.decimal_text(train)
    tv = str(Decimal(str(train)) + Decimal(str(val)))
    return (
        f"SELECT dataset, \"Label\", CAST(count(*) AS BIGINT) AS class_total, "
        f"CAST(floor(count(*) * CAST({t} AS DECIMAL(18,6))) AS BIGINT) AS train_max, "
        f"CAST(floor(count(*) * CAST({tv} AS DECIMAL(18,6))) AS BIGINT) AS val_max "
        f"FROM ({S.clean_select()}) GROUP BY dataset, \"Label\""
    )


SPLIT_CUT_POINTS_SQL = _cut_sql()


def split_cut_points(
    spark: SparkSession, data_dir: str, train: float = splitting.DEFAULT_TRAIN, val: float = splitting.DEFAULT_VAL
) -> DataFrame:
    """Per (dataset, label): class size and the train / validation rank limits."""
    return splitting.split_cut_points(clean_table(spark, data_dir).select("dataset", "Label"), train, val)


def split_flows(
    spark: SparkSession,
    data_dir: str,
    train: float = splitting.DEFAULT_TRAIN,
    val: float = splitting.DEFAULT_VAL,
    seed: int = splitting.DEFAULT_SEED,
) -> DataFrame:
    """Clean rows with their split assignment (lazy, not written)."""
    return splitting.assign_splits(clean_table(spark, data_dir), train=train, val=val, seed=seed)


def clean_columns(features=None) -> list[str]:
    return ["flow_id", "dataset", *(features or _FEATS), "Label"]


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = splitting.DEFAULT_SEED,
) -> DataFrame:
    """Assign every clean row to train/val/test, write the table by dataset and split, return it."""
    features = model_features(spark, data_dir)
    assigned = split_flows(spark, data_dir, seed=seed)
    out = output_dir or scratch_path(spark, "split")
    files.write_partitioned_parquet(assigned, out, ["dataset", "split"])
    return files.read_partitioned_parquet(spark, out, assigned.schema).select(*clean_columns(features), "split")


def extract_split(
    spark: SparkSession, data_dir: str, dataset: str = "cicids", split: str = "test", seed: int = splitting.DEFAULT_SEED
) -> DataFrame:
    """One dataset's rows of one split, clean columns only."""
    features = model_features(spark, data_dir)
    clean = clean_table(spark, data_dir).where(F.col("dataset") == dataset)
    assigned = splitting.assign_splits(clean, seed=seed)
    return splitting.extract_split(assigned, dataset, split, clean_columns(features))


def _split_audit_sql() -> str:
    cuts = _cut_sql()
    return (
        f"WITH cuts AS ({cuts}), present AS (SELECT DISTINCT dataset FROM flow_records), "
        "cells AS (SELECT p.dataset, s.split, l.lab AS \"Label\" FROM present p, "
        "(VALUES ('train'), ('val'), ('test')) s(split), (VALUES (0), (1)) l(lab)), "
        "counts AS (SELECT c.dataset, c.split, c.\"Label\", COALESCE(CASE c.split "
        "WHEN 'train' THEN k.train_max WHEN 'val' THEN k.val_max - k.train_max "
        "ELSE k.class_total - k.val_max END, 0) AS rows "
        "FROM cells c LEFT JOIN cuts k ON k.dataset = c.dataset AND k.\"Label\" = c.\"Label\") "
        "SELECT dataset, split, CAST(\"Label\" AS TINYINT) AS \"Label\", CAST(rows AS BIGINT) AS rows, "
        "CAST(sum(rows) OVER (PARTITION BY dataset, split) AS BIGINT) AS split_rows FROM counts"
    )


SPLIT_AUDIT_SQL = _split_audit_sql()


def present_datasets(raw: DataFrame) -> DataFrame:
    return raw.select("dataset").distinct()


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dataset, split and label of the stratified split, with split totals."""
    sizes = splitting.split_sizes(split_cut_points(spark, data_dir))
    return splitting.audit_sizes(sizes, present_datasets(raw_flows(spark, data_dir)))


CLASS_WEIGHTS_SQL = (
    f"WITH cuts AS ({SPLIT_CUT_POINTS_SQL}), t AS (SELECT dataset, \"Label\", train_max AS n_c, "
    "sum(train_max) OVER (PARTITION BY dataset) AS n FROM cuts) "
    "SELECT dataset, \"Label\", CAST(n_c AS BIGINT) AS train_rows_class, CAST(n AS BIGINT) AS train_rows, "
    "n / (2.0 * n_c) AS class_weight FROM t"
)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights n / (2 n_c) from each dataset's train split."""
    train = splitting.split_sizes(split_cut_points(spark, data_dir)).where(F.col("split") == "train")
    return splitting.class_weights(train, present_datasets(raw_flows(spark, data_dir)))


def split_leakage_audit(spark: SparkSession, data_dir: str, seed: int = splitting.DEFAULT_SEED) -> DataFrame:
    """Distinct clean vectors present in both train and test, per dataset."""
    features = model_features(spark, data_dir)
    return splitting.split_leakage_audit(
        split_flows(spark, data_dir, seed=seed), present_datasets(raw_flows(spark, data_dir)), features)


def fixed_size_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 40_000,
    seed: int = splitting.DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Exactly min(size, n) raw rows per dataset, written as CSV with a header, one file per dataset."""
    raw = raw_flows(spark, data_dir)
    sample = splitting.fixed_size_sample(raw, size=size, seed=seed)
    out = output_dir or scratch_path(spark, "sample")
    # The bounded sample is stored once as Parquet (exact values, lineage
    # cut); the CSV side file is written from that copy.
    files.write_parquet(sample, f"{out}/table")
    stored = spark.read.schema(raw.schema).parquet(f"{out}/table")
    files.write_csv_per_dataset(stored, f"{out}/csv")
    return stored


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable, unique row_id for every stored raw row (re-sent copies included)."""
    return splitting.assign_row_ids(raw_flows(spark, data_dir)).select("row_id", "flow_id", "dataset")
