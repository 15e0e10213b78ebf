"""How differently features are distributed in any two datasets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlane.session import stored
from flowlane.sources.catalog import LABEL


def distribution_distances(clean: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Exact Kolmogorov-Smirnov distance of every feature between all pairs of datasets, by label.

    Rows are reduced to counts of distinct values first.  These are dealt out
    by ranges of (feature, label, value): each task sums counts within its
    range and starts from the totals of the ranges before it, so that no
    feature is sorted in one task.  -0.0 counts as 0.0; datasets without rows
    of a label form no pair for it.  The datasets, a few, are read first.
    """
    names = sorted(r[0] for r in clean.select("dataset").distinct().collect())
    if len(names) < 2:
        return clean.sparkSession.createDataFrame(
            [], f"feature string, `{label}` tinyint, dataset_a string, dataset_b string, rows_a bigint, rows_b bigint, ks_distance double")
    held = [f"_n{i}" for i in range(len(names))]
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), (F.col(f) + F.lit(0.0)).alias("value")) for f in features])
    values = clean.select("dataset", label, F.inline(cells)).groupBy("feature", label, "value").agg(
        *[F.count_if(F.col("dataset") == d).alias(n) for d, n in zip(names, held)])
    values = stored(values.repartitionByRange("feature", label, "value").withColumn("part", F.spark_partition_id()), "feature-values")

    group = Window.partitionBy("feature", label)
    totals = values.groupBy("feature", label, "part").agg(*[F.sum(n).alias(n) for n in held])
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "feature", label, "part", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in held],
        *[F.sum(n).over(group).alias(f"{n}_all") for n in held])
    upto = Window.partitionBy("feature", label, "part").orderBy("value")
    shares = values.join(totals, ["feature", label, "part"]).select(
        "feature", label, *[F.try_divide(F.col(f"{n}_before") + F.sum(n).over(upto), f"{n}_all").alias(n) for n in held],
        *[f"{n}_all" for n in held])
    pairs = list(combinations(range(len(names)), 2))
    found = shares.groupBy("feature", label).agg(
        *[F.max(f"{n}_all").alias(f"{n}_all") for n in held],
        *[F.max(F.abs(F.col(held[a]) - F.col(held[b]))).alias(f"_{a}_{b}") for a, b in pairs])
    rows = F.array(*[F.struct(
        F.lit(names[a]).alias("dataset_a"), F.lit(names[b]).alias("dataset_b"), F.col(f"_n{a}_all").cast("bigint").alias("rows_a"),
        F.col(f"_n{b}_all").cast("bigint").alias("rows_b"), F.col(f"_{a}_{b}").alias("ks_distance")) for a, b in pairs])
    return found.select("feature", label, F.inline(rows)).where("rows_a > 0 AND rows_b > 0")
