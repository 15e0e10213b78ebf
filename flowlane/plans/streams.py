"""Streaming jobs run over the raw flow files of a data folder.

Each job processes everything that has arrived (an available-now trigger)
and returns its output table as a batch DataFrame.  Output and checkpoint
default to fresh folders under the session's checkpoint folder; passing the
same folders again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlane.operators import network as N
from flowlane.plans.preparation import CLEAN_FLOWS_SQL, model_features
from flowlane.session import scratch_path
from flowlane.sources import catalog as C
from flowlane.sources.tables import MODEL_PARAMS, read_table
from flowlane.streaming import flows as ST


STREAM_LABEL_COUNTS_SQL = (
    f'SELECT dataset, "Label", CAST(count(*) AS BIGINT) AS rows FROM ({CLEAN_FLOWS_SQL}) GROUP BY dataset, "Label"'
)


def raw_source(data_dir: str) -> str:
    """The arriving raw export files of a data folder (a glob over flow_records files)."""
    return f"{data_dir.rstrip('/')}/flow_records*.parquet"


def _paths(spark: SparkSession, name: str, output_dir: str | None, checkpoint_dir: str | None) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return output_dir or f"{base}/output", checkpoint_dir or f"{base}/checkpoint"


def stream_clean_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean arriving raw flows into an appended clean table; return the table."""
    out, cp = _paths(spark, "stream-clean", output_dir, checkpoint_dir)
    features = model_features(spark, data_dir)
    raw = ST.flow_stream(spark, source or raw_source(data_dir), read_table(spark, data_dir, "flow_records").schema, max_files_per_trigger)
    ST.run_to_completion(ST.start_clean_stream(raw, features, out, cp))
    return spark.read.schema(C.clean_schema(features)).parquet(out)


def stream_score_flows(
    spark: SparkSession, data_dir: str, model_id: str = "mlp_cicids_r1", output_dir: str | None = None,
    checkpoint_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean and score arriving raw flows with a frozen model; return the scored table."""
    out, cp = _paths(spark, "stream-score", output_dir, checkpoint_dir)
    features = model_features(spark, data_dir)
    model = N.load_model(read_table(spark, data_dir, MODEL_PARAMS), model_id)
    raw = ST.flow_stream(spark, source or raw_source(data_dir), read_table(spark, data_dir, "flow_records").schema, max_files_per_trigger)
    ST.run_to_completion(ST.start_score_stream(spark, raw, features, model, out, cp))
    return spark.read.schema(N.SCORE_SCHEMA).parquet(out)


def stream_label_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running clean normal/attack counts per dataset over arriving raw flows; return the counts."""
    out, cp = _paths(spark, "stream-counts", output_dir, checkpoint_dir)
    features = model_features(spark, data_dir)
    raw = ST.flow_stream(spark, source or raw_source(data_dir), read_table(spark, data_dir, "flow_records").schema, max_files_per_trigger)
    ST.run_to_completion(ST.start_label_count_stream(raw, features, out, cp))
    return spark.read.schema("dataset string, Label tinyint, rows bigint").parquet(out)


def stream_hourly_alerts(
    spark: SparkSession, data_dir: str, model_id: str = "mlp_cicids_r1", output_dir: str | None = None,
    checkpoint_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly counts of arriving traffic and of a frozen model's alerts, late and re-sent flows included; return the counts."""
    out, cp = _paths(spark, "stream-hourly", output_dir, checkpoint_dir)
    features = model_features(spark, data_dir)
    model = N.load_complete_model(read_table(spark, data_dir, MODEL_PARAMS), model_id)
    raw = ST.flow_stream(spark, source or raw_source(data_dir), read_table(spark, data_dir, "flow_records").schema, max_files_per_trigger)
    ST.run_to_completion(ST.start_hourly_alert_stream(spark, raw, features, model, out, cp))
    return spark.read.schema("dataset string, hour_start_ms bigint, flows bigint, unscored_flows bigint, alerts bigint").parquet(out)
