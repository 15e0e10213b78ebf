"""Queries without an SQL statement, checked against brute force on the smallest tables."""

import numpy as np
import pandas as pd
import pytest

from flowlane.plans import modeling, preparation, storage


def test_leakage_audit_matches_pandas(spark, small_dir):
    features = preparation.model_features(spark, small_dir)
    split = preparation.split_flows(spark, small_dir).toPandas()
    got = {r.dataset: r for r in preparation.split_leakage_audit(spark, small_dir).collect()}
    for ds, part in split.groupby("dataset"):
        key = [*features, "Label"]
        train = set(map(tuple, part[part.split == "train"][key].to_numpy().tolist()))
        test = set(map(tuple, part[part.split == "test"][key].to_numpy().tolist()))
        r = got[ds]
        assert r.train_rows == (part.split == "train").sum() and r.test_rows == (part.split == "test").sum()
        assert r.shared_vectors == len(train & test)


def test_extract_split_agrees_with_stratified_split(spark, small_dir):
    full = preparation.stratified_split(spark, small_dir)
    one = preparation.extract_split(spark, small_dir, "cicids", "test")
    want = full.where("dataset = 'cicids' AND split = 'test'").drop("split")
    assert sorted(one.collect()) == sorted(want.collect())


def test_named_scan_counts_and_unknown_alias(spark, small_dir):
    audit = {(r.dataset, r.split, r.Label): r.rows for r in preparation.split_audit(spark, small_dir).collect()}
    scanned = storage.scan_named_datasets(spark, small_dir, "all", "val")
    got = {(r.dataset, r.Label): r["count"] for r in scanned.groupBy("dataset", "Label").count().collect()}
    for (ds, sp, lab), n in audit.items():
        if sp == "val" and n:
            assert got[(ds, lab)] == n
    with pytest.raises(ValueError, match="BOT"):
        storage.scan_named_datasets(spark, small_dir, "BOT", "val")


def test_explained_variance_matches_numpy(spark, small_dir):
    features = preparation.model_features(spark, small_dir)
    clean = preparation.clean_flows(spark, small_dir).toPandas()
    got = {r.dataset: r.kept_ratio for r in modeling.pca_explained_variance(spark, small_dir).collect()}
    for ds, part in clean.groupby("dataset"):
        x = part[features].to_numpy(dtype=np.float64)
        sd = x.std(axis=0)
        s = (x - x.mean(axis=0)) / np.where(x.min(axis=0) == x.max(axis=0), 1.0, sd)
        vals = np.sort(np.clip(np.linalg.eigvalsh(np.cov(s, rowvar=False, bias=True)), 0, None))[::-1]
        assert got[ds] == pytest.approx(vals[:20].sum() / vals.sum(), abs=1e-9)
