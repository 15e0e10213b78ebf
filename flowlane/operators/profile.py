"""Row counts, label mixes and data-quality audits of flow tables.

Audits are conditional aggregates over a single scan, grouped by dataset,
so the raw table is read once no matter how many counts are reported.
Datasets listed in the dataset catalog but without flows report zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlane.functions.casts import is_finite, to_double, to_label
from flowlane.functions.metrics import safe_ratio
from flowlane.operators.cleaning import raw_clean_condition, require_columns
from flowlane.sources.catalog import LABEL


def _dataset_audit(raw: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    clean = raw_clean_condition(raw, features, label)
    lab = to_label(F.col(label), raw.schema[label].dataType)
    return raw.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(clean).alias("rows_after"),
        F.count_if(clean & (lab == 0)).alias("normal_after"),
        F.count_if(clean & (lab == 1)).alias("attack_after"),
    )


def _listed(audit: DataFrame, datasets: DataFrame) -> DataFrame:
    """Restrict to catalogued datasets, adding zero rows for those without flows."""
    listed = datasets.select("dataset").distinct()
    out = listed.join(audit, "dataset", "left")
    return out.fillna(0, subset=["rows_before", "rows_after", "normal_after", "attack_after"])


def cleaning_impact(
    raw: DataFrame, datasets: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Per catalogued dataset: rows before and after cleaning, removed, percent removed, label mix."""
    require_columns(raw, ["dataset", *features, label])
    audit = _listed(_dataset_audit(raw, features, label), datasets)
    removed = F.col("rows_before") - F.col("rows_after")
    return audit.select(
        "dataset",
        F.col("rows_before").cast("bigint").alias("rows_before"),
        F.col("rows_after").cast("bigint").alias("rows_after"),
        removed.cast("bigint").alias("rows_removed"),
        (F.lit(100.0) * safe_ratio(removed, F.col("rows_before"))).alias("pct_removed"),
        F.col("normal_after").cast("bigint").alias("normal_after"),
        F.col("attack_after").cast("bigint").alias("attack_after"),
    )


def count_rows(
    raw: DataFrame, datasets: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Per catalogued dataset, one row for stage 'raw' and one for stage 'clean'."""
    require_columns(raw, ["dataset", *features, label])
    audit = _listed(_dataset_audit(raw, features, label), datasets)
    stages = F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("rows_before").alias("rows")),
        F.struct(F.lit("clean").alias("stage"), F.col("rows_after").alias("rows")),
    )
    return audit.select("dataset", F.inline(stages)).select(
        "dataset", "stage", F.col("rows").cast("bigint").alias("rows")
    )


def label_distribution(raw: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Rows per dataset and label, for the raw label text and for clean labels.

    Stage 'raw' groups the label text exactly as given (NULL is its own
    group); stage 'clean' counts clean rows per converted label 0 or 1.
    One grouped pass over the scan counts (dataset, raw text, clean label);
    each of those few groups then feeds both stages.
    """
    require_columns(raw, ["dataset", *features, label])
    clean = raw_clean_condition(raw, features, label)
    lab = to_label(F.col(label), raw.schema[label].dataType)
    grouped = raw.groupBy(
        "dataset",
        F.col(label).cast("string").alias("_raw"),
        F.when(clean, lab).alias("_clean"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    stages = F.array(
        F.struct(F.lit("raw").alias("stage"), F.lit(True).alias("_keep"), F.col("_raw").alias(label)),
        F.struct(F.lit("clean").alias("stage"), F.col("_clean").isNotNull().alias("_keep"),
                 F.col("_clean").cast("string").alias(label)),
    )
    both = grouped.select("dataset", "_n", F.inline(stages)).where("_keep")
    return both.groupBy("dataset", "stage", label).agg(F.sum("_n").cast("bigint").alias("rows"))


def feature_dirt_report(
    raw: DataFrame, catalog_features: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Per dataset and feature: NULL, unparsable and non-finite raw values.

    ``catalog_features`` holds (feature, position).  The counts come from one
    grouped aggregate with a counter for each fault that a column's type allows (partially
    combined on the map side) and are then unpivoted, so that every
    (dataset, feature) appears, zeros included.  Unpivoting the rows before
    aggregating would multiply the rows by the number of features.
    """
    require_columns(raw, ["dataset", *features])
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    counted = set()
    for i, f in enumerate(features):
        kind = raw.schema[f].dataType
        value = to_double(F.col(f), kind)
        checks = {f"n{i}": F.col(f).isNull()}
        if isinstance(kind, T.StringType):
            checks[f"u{i}"] = F.col(f).isNotNull() & value.isNull()
        if isinstance(kind, (T.StringType, T.FractionalType)):
            checks[f"x{i}"] = value.isNotNull() & ~is_finite(value)
        aggs += [F.count_if(found).alias(name) for name, found in checks.items()]
        counted.update(checks)
    count = lambda name: F.col(name) if name in counted else F.lit(0).cast("bigint")
    wide = raw.groupBy("dataset").agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"n{i}").alias("null_rows"),
            count(f"u{i}").alias("unparsable_rows"),
            count(f"x{i}").alias("nonfinite_rows"),
        )
        for i, f in enumerate(features)
    ])
    long = wide.select("dataset", "total_rows", F.inline(entries))
    return long.join(catalog_features, "feature", "left").select(
        "dataset",
        "feature",
        F.col("position").cast("int").alias("position"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.col("unparsable_rows").cast("bigint").alias("unparsable_rows"),
        F.col("nonfinite_rows").cast("bigint").alias("nonfinite_rows"),
    )
