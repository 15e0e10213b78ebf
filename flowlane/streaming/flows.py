"""Continuous cleaning, scoring and label counting of arriving flow exports.

Raw exports land as Parquet files in a folder (or match a glob).  Each job
is a Structured Streaming query with a checkpoint folder: the checkpoint
records which files were processed (and, for counts, the aggregation
state), so a restarted query neither loses nor repeats rows.

* cleaning and scoring are stateless row maps appended to a Parquet sink
  (the file sink's commit log makes appends exactly-once);
* label counts are a running aggregate whose complete result is rewritten
  to its table after every micro-batch, which is idempotent on replay.

Arrival order and lateness do not matter for any of them: none depends on
event time, so no watermark is needed and no row is dropped as late.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowlane.operators import cleaning
from flowlane.operators import network as N
from flowlane.sources.catalog import LABEL


def flow_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw flow rows from Parquet files arriving under ``source`` (folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, once: bool, interval: str | None):
    if once:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_clean_stream(
    raw: DataFrame, features: Sequence[str], output_path: str, checkpoint: str,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Append the clean rows of every arriving raw row to a Parquet table."""
    clean = cleaning.clean_flows(raw, features)
    writer = clean.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(output_path)


def start_score_stream(
    spark: SparkSession, raw: DataFrame, features: Sequence[str], model: N.FlowModel, output_path: str,
    checkpoint: str, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Clean and score arriving rows with a frozen model, appending probabilities and predictions."""
    scored = N.score(spark, cleaning.clean_flows(raw, features), model)
    writer = scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(output_path)


def label_counts(raw: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Running count of clean rows per (dataset, label)."""
    clean = cleaning.clean_flows(raw, features)
    return clean.groupBy("dataset", label).agg(F.count(F.lit(1)).alias("rows"))


def start_label_count_stream(
    raw: DataFrame, features: Sequence[str], output_path: str, checkpoint: str,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Keep per-(dataset, label) clean counts; rewrite the count table after every micro-batch."""
    counts = label_counts(raw, features)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.select("dataset", LABEL, F.col("rows").cast("bigint")).coalesce(1).write.mode("overwrite").parquet(output_path)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


HOUR_MS = 3_600_000

#: Keeps a stream's state in files next to the executors, with a fixed amount of it in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk; the session's own settings come back afterwards.

    A stream that resumes from a checkpoint keeps its state where it was.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def hourly_alerts(spark: SparkSession, raw: DataFrame, features: Sequence[str], model: N.FlowModel) -> DataFrame:
    """Per dataset and hour in which flows ended: flows, those that cannot be scored, and those a model flags.

    Labels are not read.  A flow counts once, however late it is sent again,
    so the stream remembers the id of every flow; start it with
    :func:`state_on_disk`, as these outgrow the memory.
    """
    end = F.col("FLOW_END_MILLISECONDS")
    keys = ["flow_id", "dataset", "hour_start_ms", "scored"]
    rows = raw.select(
        "flow_id", "dataset", (end - F.pmod(end, F.lit(HOUR_MS))).alias("hour_start_ms"),
        cleaning.converts_to_finite(raw, features).alias("scored"), *cleaning.feature_values(raw, features),
        F.lit(0).cast("tinyint").alias(LABEL))
    once = N.score(spark, rows, model, keys).select(*keys, "prediction").dropDuplicates(["flow_id"])
    return once.groupBy("dataset", "hour_start_ms").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(~F.col("scored")).alias("unscored_flows"),
        F.count_if(F.col("scored") & (F.col("prediction") == 1)).alias("alerts"))


def start_hourly_alert_stream(
    spark: SparkSession, raw: DataFrame, features: Sequence[str], model: N.FlowModel, output_path: str,
    checkpoint: str, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Keep the counts of :func:`hourly_alerts`; rewrite their table after every micro-batch."""

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output_path)

    counts = hourly_alerts(spark, raw, features, model)
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    with state_on_disk(spark):
        return _trigger(writer, available_now, interval).start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
