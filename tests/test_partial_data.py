"""Datasets without clean rows, changed inputs and reruns."""

import pytest
from pyspark.sql import functions as F
from flowlane.plans import preparation, storage
from flowlane.session import scratch_path

PAIR_COLUMNS = [
    "source", "target", "target_dataset_name", "target_test_file", "test_rows", "accuracy", "precision_attack",
    "recall_attack", "f1_attack", "roc_auc", "tn", "fp", "fn", "tp",
]


@pytest.fixture(scope="module")
def without_clean_unsw(spark, small_dir):
    """The small tables, with labels of one dataset made unusable."""
    root = scratch_path(spark, "partial")
    for name in ("flow_datasets", "feature_catalog", "model_params"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    flows = spark.read.parquet(f"{small_dir}/flow_records.parquet")
    label = F.when(F.col("dataset") == "unsw", F.lit("attack")).otherwise(F.col("Label"))
    flows.withColumn("Label", label).write.parquet(f"{root}/flow_records.parquet")
    return root


def test_reports_cover_a_dataset_without_clean_rows(spark, without_clean_unsw):
    with pytest.raises(ValueError, match="unsw"):
        preparation.class_weights(spark, without_clean_unsw)
    leaks = {r.dataset: r for r in preparation.split_leakage_audit(spark, without_clean_unsw).collect()}
    assert tuple(leaks["unsw"])[1:] == (0, 0, 0) and leaks["bot"].train_rows > 0


def test_csv_files_hold_every_column(spark, small_dir):
    features = preparation.model_features(spark, small_dir)
    out = scratch_path(spark, "csv-header")
    storage.write_flow_csv(spark, small_dir, output_dir=out)
    assert spark.read.text(out).first().value == ",".join(["flow_id", "dataset", *features, "Label"])
    preparation.fixed_size_sample(spark, small_dir, size=5, output_dir=out)
    raw = spark.read.parquet(f"{small_dir}/flow_records.parquet")
    assert spark.read.text(f"{out}/csv").first().value == ",".join(raw.columns)


def test_named_scan_has_clean_columns_only(spark, small_dir):
    assert storage.scan_named_datasets(spark, small_dir).columns == preparation.clean_flows(spark, small_dir).columns


def test_object_store_reports_four_zones(spark, small_dir):
    rows = {(r.zone, r.dataset): r.rows for r in storage.object_store_tables(spark, small_dir).collect()}
    assert {z for z, _ in rows} == {"raw", "converted", "clean", "split"}
    assert rows["raw", "bot"] == rows["converted", "bot"] > rows["clean", "bot"] == rows["split", "bot"]
