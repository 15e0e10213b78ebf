"""Streaming jobs equal the batch jobs, across restarts."""

import os

from pyspark.sql import functions as F

from flowlane.operators import cleaning
from flowlane.operators import network as N
from flowlane.plans import preparation, streams
from flowlane.session import scratch_path
from flowlane.sources.tables import MODEL_PARAMS, read_table
from flowlane.streaming import flows


def test_clean_and_count_streams_survive_restart(spark, sf_dir):
    raw = preparation.raw_flows(spark, sf_dir)
    features = preparation.model_features(spark, sf_dir)
    arrivals = scratch_path(spark, "arrivals")
    # two arrival waves of files, rows in shuffled order
    parts = raw.withColumn("_w", F.pmod(F.xxhash64("flow_id", F.rand(3)), F.lit(4)))
    out, cp = f"{arrivals}-out", f"{arrivals}-cp"
    cnt_out, cnt_cp = f"{arrivals}-counts", f"{arrivals}-counts-cp"
    for wave in (0, 1):
        parts.where(F.col("_w").isin([2 * wave, 2 * wave + 1])).drop("_w").repartition(3).write.parquet(
            os.path.join(arrivals, f"wave{wave}"))
        source = os.path.join(arrivals, "wave*")
        got = streams.stream_clean_flows(spark, sf_dir, out, cp, source=f"{source}/*.parquet", max_files_per_trigger=1)
        counts = streams.stream_label_counts(spark, sf_dir, cnt_out, cnt_cp, source=f"{source}/*.parquet")
    want = cleaning.clean_flows(raw, features)
    assert sorted(got.collect()) == sorted(want.collect())
    batch = {(r.dataset, r.Label): r["count"] for r in want.groupBy("dataset", "Label").count().collect()}
    assert {(r.dataset, r.Label): r.rows for r in counts.collect()} == batch


def test_hourly_alert_stream_keeps_its_state_on_disk(spark, small_dir):
    model = N.load_model(read_table(spark, small_dir, MODEL_PARAMS), "mlp_cicids_r1")
    raw = flows.flow_stream(spark, streams.raw_source(small_dir), read_table(spark, small_dir, "flow_records").schema)
    path, before = scratch_path(spark, "hourly"), [spark.conf.get(key, None) for key in flows.STATE_ON_DISK]
    query = flows.start_hourly_alert_stream(
        spark, raw, preparation.model_features(spark, small_dir), model, f"{path}/output", f"{path}/checkpoint")
    flows.run_to_completion(query)
    state = query.recentProgress[0]["stateOperators"]
    assert len(state) == 2 and all("rocksdbGetCount" in s["customMetrics"] for s in state)
    assert [spark.conf.get(key, None) for key in flows.STATE_ON_DISK] == before
