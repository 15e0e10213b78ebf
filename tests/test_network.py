"""Frozen-model scoring, bundles, and the trainer's gradients and resumability."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowlane.operators import network as N
from flowlane.plans import modeling, preparation
from flowlane.sources.tables import MODEL_PARAMS, read_table


def test_scores_match_numpy_forward_pass(spark, sf_dir):
    params = read_table(spark, sf_dir, MODEL_PARAMS)
    model = N.load_model(params, "mlp_cicids_r1")
    clean = preparation.clean_table(spark, sf_dir).where("dataset = 'ton'")
    rows = clean.collect()
    x = np.array([[r[f] for f in model.inputs] for r in rows])
    want = model.probabilities(x)[:, 1]
    got = {(r.flow_id): r.prob_attack for r in N.score(spark, clean, model).collect()}
    for r, w in zip(rows, want):
        assert got[r.flow_id] == pytest.approx(w, abs=1e-12)


def test_alignment_ignores_order_and_extras_and_names_missing(spark, sf_dir):
    with pytest.raises(ValueError, match="TCP_WIN_MAX_IN, TCP_WIN_MAX_OUT"):
        modeling.align_model_features(spark, sf_dir, "mlp_legacy_r0")
    model = N.load_model(read_table(spark, sf_dir, MODEL_PARAMS), "mlp_cicids_r1")
    clean = preparation.clean_table(spark, sf_dir).where("dataset = 'unsw'")
    shuffled = clean.select(*reversed(clean.columns)).withColumn("extra", F.lit(1.0))
    assert sorted(N.score(spark, clean, model).collect()) == sorted(N.score(spark, shuffled, model).collect())


def _toy(spark, n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(int)
    rows = [(i, "toy", [float(v) for v in x[i]], int(y[i]), 1.0) for i in range(n)]
    return spark.createDataFrame(rows, "flow_id bigint, dataset string, pc array<double>, Label tinyint, weight double")


def test_unnamed_model_inputs_are_reported(spark, sf_dir):
    params = read_table(spark, sf_dir, MODEL_PARAMS)
    blanked = params.withColumn(
        "feature", F.when((F.col("layer") == "scaler") & (F.col("unit") == 3), F.lit(None)).otherwise(F.col("feature"))
    )
    model = N.load_model(blanked, "mlp_cicids_r1")
    clean = preparation.clean_table(spark, sf_dir)
    with pytest.raises(ValueError, match="unnamed input at unit 3"):
        N.score(spark, clean, model)
