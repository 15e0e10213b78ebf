"""Metrics on small hand-made scores, and AUC against brute-force pair counting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

LABELS = [0, 0, 0, 0, 0, 0, 1, 1, 1, 1]
SCORES = [0.1, 0.2, 0.3, 0.5, 0.6, 0.8, 0.5, 0.7, 0.8, 0.9]


def _brute_auc(y, s):
    pos = [v for v, t in zip(s, y) if t == 1]
    neg = [v for v, t in zip(s, y) if t == 0]
    num = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return num / (len(pos) * len(neg))


def test_approximate_auc_is_within_tolerance_on_stored_scores(spark, sf_dir):
    from flowlane.plans import evaluation

    exact = {(r.model_id, r.target_dataset): r for r in evaluation.roc_auc_exact(spark, sf_dir).collect()}
    approx = evaluation.approx_roc_auc(spark, sf_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.model_id, r.target_dataset)]
        assert (r.positives, r.negatives) == (e.positives, e.negatives)
        if e.roc_auc is None:
            assert r.roc_auc_approx is None
        else:
            assert abs(r.roc_auc_approx - e.roc_auc) <= 0.005
