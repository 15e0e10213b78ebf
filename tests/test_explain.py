"""Explaining reports against SQL and against doing the same thing the long way."""

import pytest
from pyspark.sql import functions as F

from flowlane.operators import alerts, shift
from flowlane.operators import network as N
from flowlane.plans import evaluation, explain, preparation
from flowlane.session import scratch_path
from flowlane.sources import files
from flowlane.sources.tables import MODEL_PARAMS, read_table
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["dataset_shift_report", "attack_category_detection"])
def test_matches_sql_statement(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(explain, name)(spark, data_dir), data_dir, getattr(explain, name.upper() + "_SQL"))


def test_distances_of_small_samples(spark):
    rows = [("a", 1, 1.0), ("a", 1, 2.0), ("b", 1, 2.0), ("b", 1, 3.0), ("a", 0, -0.0), ("b", 0, 0.0), ("c", 0, 5.0)]
    df = spark.createDataFrame(rows, "dataset string, Label tinyint, x double")
    got = {(r.Label, r.dataset_a, r.dataset_b): r.ks_distance for r in shift.distribution_distances(df, ["x"]).collect()}
    assert got == {(1, "a", "b"): 0.5, (0, "a", "b"): 0.0, (0, "a", "c"): 1.0, (0, "b", "c"): 1.0}
    assert shift.distribution_distances(df.where("dataset = 'a'"), ["x"]).count() == 0
    assert shift.distribution_distances(df.limit(0), ["x"]).count() == 0


def test_categories_add_up_to_the_confusion_matrix(spark, small_dir):
    found = explain.attack_category_detection(spark, small_dir).groupBy("model_id", "target_dataset", "Label").agg(
        F.sum("rows").alias("n"), F.sum("predicted_attack").alias("p")).collect()
    want = {(r.model_id, r.target_dataset, int(r.actual == "real_attack_1")): (r.pred_normal_0 + r.pred_attack_1, r.pred_attack_1)
            for r in evaluation.confusion_matrix(spark, small_dir).collect()}
    assert {(r.model_id, r.target_dataset, r.Label): (r.n, r.p) for r in found} == {k: v for k, v in want.items() if v[0]}


def test_alerts_by_source(spark, small_dir):
    """Equal to scoring in the other query's way; labels, copies and row order change nothing."""
    out = scratch_path(spark, "alert-test")
    got = {(r.dataset, r.IPV4_SRC_ADDR): r for r in explain.source_alert_report(spark, small_dir, output_dir=out).collect()}
    raw = preparation.raw_flows(spark, small_dir).dropDuplicates(["flow_id"]).select(
        "flow_id", "dataset", "IPV4_SRC_ADDR", "IPV4_DST_ADDR", "FLOW_START_MILLISECONDS").collect()
    features = preparation.model_features(spark, small_dir)
    model = N.load_model(read_table(spark, small_dir, MODEL_PARAMS), explain.EXPLAINED_MODEL)
    unlabelled = preparation.raw_flows(spark, small_dir).withColumn("Label", F.lit("0"))
    verdicts = {r.flow_id: r.prediction for r in N.score(spark, preparation.cleaning.clean_flows(unlabelled, features), model).collect()}
    want = {}
    for r in raw:
        w = want.setdefault((r.dataset, r.IPV4_SRC_ADDR), [0, 0, 0, set(), []])
        w[0] += 1
        w[1] += r.flow_id not in verdicts
        if verdicts.get(r.flow_id) == 1:
            w[2] += 1
            w[3].add(r.IPV4_DST_ADDR)
            w[4].append(r.FLOW_START_MILLISECONDS)
    assert got.keys() == want.keys()
    for key, (flows, unscored, n, targets, starts) in want.items():
        starts, r = [s for s in starts if s is not None], got[key]
        assert (r.flows, r.unscored_flows, r.alerts, r.targets) == (flows, unscored, n, len(targets - {None}))
        assert (r.first_alert_ms, r.last_alert_ms) == (min(starts, default=None), max(starts, default=None))
    assert spark.read.parquet(f"{out}/alerts").count() == sum(v == 1 for v in verdicts.values())
    assert spark.read.parquet(f"{out}/unscored").count() == len(raw) - len(verdicts)


def test_category_names(spark):
    made_up = [" Benign​ ", "BENIGN　", "﻿", None, "DoS  Attack"]
    got = spark.createDataFrame([(x,) for x in made_up], "a string").select(alerts.category_name(F.col("a")))
    assert [r[0] for r in got.collect()] == ["benign", "benign", "", "", "dos  attack"]


def test_texts_with_line_breaks_survive_csv(spark):
    made_up = [(1, 'two\nlines, "quoted"'), (2, "plain"), (3, "a\n\nb")]
    df = spark.createDataFrame(made_up, "id bigint, note string")
    for header in (True, False):
        path = scratch_path(spark, "csv")
        files.write_csv(df, path, ";", header)
        assert sorted(tuple(r) for r in files.read_export_csv(spark, path, df.schema, ";", header).collect()) == made_up
    assert not files.has_line_breaks(spark, _plain(spark, df))


def _plain(spark, df):
    path = scratch_path(spark, "csv")
    files.write_csv(df.where("id = 2"), path)
    return path
