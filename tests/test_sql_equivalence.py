"""Every job with an SQL statement of its result gives the same rows as DuckDB running it."""

import pytest

from flowlane.plans import evaluation, history, modeling, preparation
from tests.compare import assert_same

CASES = [
    (preparation, n) for n in (
        "select_features", "safe_cast_features", "safe_cast_label", "filter_label_domain",
        "drop_incomplete_rows", "drop_nonfinite_rows", "clean_flows", "count_rows", "cleaning_impact",
        "label_distribution", "feature_dirt_report", "class_sizes", "split_cut_points", "split_audit",
        "class_weights",
    )
] + [
    (modeling, n) for n in (
        "fit_scaler", "apply_scaler", "align_model_features", "narrow_model_input", "project_pca", "score_flows_mlp",
    )
] + [
    (evaluation, n) for n in (
        "predicted_class", "confusion_matrix", "accuracy_by_group", "precision_recall_f1", "roc_auc_exact",
        "epoch_validation_metrics", "transfer_gap_report", "classification_report",
    )
] + [
    (history, n) for n in ("training_history", "early_stopping_epoch", "run_summary", "best_run_per_dataset")
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql_statement(spark, sf_dir, module, name):
    assert_same(getattr(module, name)(spark, sf_dir), sf_dir, getattr(module, name.upper() + "_SQL"))


ODD_CASES = [
    (preparation, "clean_flows"), (preparation, "cleaning_impact"), (preparation, "label_distribution"),
    (preparation, "feature_dirt_report"), (evaluation, "roc_auc_exact"), (evaluation, "confusion_matrix"),
    (history, "early_stopping_epoch"), (history, "best_run_per_dataset"),
]


@pytest.mark.parametrize("module,name", ODD_CASES, ids=[n for _, n in ODD_CASES])
def test_matches_sql_statement_on_odd_rows(spark, odd_dir, module, name):
    assert_same(getattr(module, name)(spark, odd_dir), odd_dir, getattr(module, name.upper() + "_SQL"))
