"""Alert thresholds, incidents, refitted scalers and hourly alerts against doing the same thing the long way."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from flowlane.operators import adaptation, alerts, cleaning
from flowlane.operators import network as N
from flowlane.plans import evaluation, explain, modeling, preparation, streams
from flowlane.session import scratch_path
from flowlane.sources.tables import MODEL_PARAMS, read_table
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_thresholds_match_sql_statement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(evaluation.alert_threshold_report(spark, data_dir), data_dir, evaluation.ALERT_THRESHOLD_REPORT_SQL)


def test_incidents_of_small_sources(spark):
    """Gaps decide, not fixed stretches of time; flows without a start or source have defined places."""
    starts = {"a": [0, 10, 21, 21, 31, 60], "b": [-5, 5, 16], None: [7, None]}
    rows = [("d", s, t, t != 10, t in (31, 60)) for s, times in starts.items() for t in times]
    flows = spark.createDataFrame(rows, "dataset string, IPV4_SRC_ADDR string, FLOW_START_MILLISECONDS bigint, scored boolean, alert boolean")
    got = sorted((tuple(r)[1:] for r in alerts.incidents(flows, 10).collect()), key=str)
    assert got == sorted([
        ("a", 0, 10, 2, 1, 0, None), ("a", 21, 31, 3, 0, 1, 10), ("a", 60, 60, 1, 0, 1, 0),
        ("b", -5, 5, 2, 0, 0, None), ("b", 16, 16, 1, 0, 0, None), (None, 7, 7, 1, 0, 0, None)], key=str)
    assert alerts.incidents(flows.limit(0), 10).count() == 0
    assert alerts.incidents(flows.where("IPV4_SRC_ADDR = 'a'"), 0).count() == 5


def test_incident_report_equals_walking_through_the_flows(spark, small_dir):
    raw = preparation.raw_flows(spark, small_dir)
    kinds = preparation.safe_cast_label(spark, small_dir).where("Label = 1").select("flow_id").distinct()
    verdicts = {r.flow_id: r.prediction for r in modeling.score_flows_mlp(spark, small_dir, explain.WATCHING_MODEL).collect()}
    flows = raw.join(kinds, "flow_id").where("FLOW_START_MILLISECONDS IS NOT NULL").dropDuplicates(["flow_id"]).select(
        "dataset", "IPV4_SRC_ADDR", "FLOW_START_MILLISECONDS", "flow_id").collect()
    want, source = [], None
    for dataset, address, start, flow_id in sorted(flows, key=lambda r: (r[0], r[1] or "", r[2], r[3])):
        if source != (dataset, address) or start - want[-1][3] > explain.INCIDENT_GAP_MS:
            source = dataset, address
            want.append([dataset, address, start, start, 0, 0, 0, None])
        incident = want[-1]
        incident[3] = start
        incident[4] += 1
        incident[5] += flow_id not in verdicts
        if verdicts.get(flow_id) == 1:
            incident[6] += 1
            incident[7] = start - incident[2] if incident[7] is None else incident[7]
    got = [list(r) for r in explain.incident_detection_report(spark, small_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_models_that_cannot_be_scored(spark, small_dir):
    features = preparation.model_features(spark, small_dir)
    params = read_table(spark, small_dir, MODEL_PARAMS).where(F.col("model_id") == explain.WATCHING_MODEL)
    broken = params.withColumn("bias", F.when((F.col("layer") != "dense_2") | (F.col("unit") != 3), F.col("bias")))
    assert N.missing_biases(params) == {} and N.missing_biases(broken) == {explain.WATCHING_MODEL: "dense_2 unit 3"}
    with pytest.raises(ValueError, match="dense_2 unit 3"):
        N.load_complete_model(broken, explain.WATCHING_MODEL)
    good = N.load_model(params, explain.WATCHING_MODEL)
    unnamed = replace(good, model_id="unnamed", inputs=[None, *good.inputs[1:]])
    clean = preparation.clean_table(spark, small_dir)
    rows = adaptation.compare_scalers(spark, clean, features, [good, unnamed, replace(good, model_id="faulty")], {"faulty": "no bias"}).collect()
    assert {(r.model_id, r.status, r.message, r.f1_stored is None) for r in rows} == {
        (good.model_id, "ok", None, False), ("faulty", "error", "no bias", True),
        ("unnamed", "error", "model lacks inputs: <unnamed input at unit 0>", True)}
    assert adaptation.compare_scalers(spark, clean.limit(0), features, [good], {}).count() == 0


def test_hourly_alerts_survive_restart_and_late_copies(spark, small_dir):
    """The second run finds new flows and all flows of the first once more."""
    raw = preparation.raw_flows(spark, small_dir)
    arrivals = scratch_path(spark, "arrivals")
    out, cp = f"{arrivals}-out", f"{arrivals}-cp"
    for wave, part in enumerate((raw.where("flow_id % 3 = 0"), raw)):
        part.repartition(2, F.rand(wave)).write.parquet(os.path.join(arrivals, f"wave{wave}"))
        got = streams.stream_hourly_alerts(
            spark, small_dir, output_dir=out, checkpoint_dir=cp, source=f"{arrivals}/wave*/*.parquet", max_files_per_trigger=1)
    unlabelled = raw.withColumn("Label", F.lit("0")).dropDuplicates(["flow_id"])
    features = preparation.model_features(spark, small_dir)
    model = N.load_model(read_table(spark, small_dir, MODEL_PARAMS), "mlp_cicids_r1")
    verdicts = {r.flow_id: r.prediction for r in N.score(spark, cleaning.clean_flows(unlabelled, features), model).collect()}
    want = {}
    for dataset, end, flow_id in unlabelled.select("dataset", "FLOW_END_MILLISECONDS", "flow_id").collect():
        n = want.setdefault((dataset, None if end is None else end // 3_600_000 * 3_600_000), [0, 0, 0])
        n[0] += 1
        n[1] += flow_id not in verdicts
        n[2] += verdicts.get(flow_id) == 1
    assert {(r.dataset, r.hour_start_ms): [r.flows, r.unscored_flows, r.alerts] for r in got.collect()} == want
