"""Training-history analysis: de-duplicated logs, early stopping, run summaries.

Per-epoch logs may hold exact duplicate lines and, for resumed runs, later
re-logs of an epoch.  The latest line per (run, epoch) wins; it is chosen
with ``max_by`` in a grouped aggregate (map-side combined), not by sorting
whole runs.  Early stopping is replayed with running window aggregates over
each run's epochs, which are few per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = [
    "run_id", "epoch", "loss", "accuracy", "val_loss", "val_accuracy",
    "val_f1", "val_precision", "val_recall", "logged_at",
]


def training_history(logs: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the line with the latest ``logged_at``, values unchanged."""
    values = [c for c in HISTORY_COLUMNS if c not in ("run_id", "epoch")]
    latest = logs.groupBy("run_id", "epoch").agg(
        F.max_by(F.struct(*values), F.col("logged_at")).alias("_v")
    )
    return latest.select("run_id", "epoch", *[F.col(f"_v.{c}").alias(c) for c in values])


def early_stopping(history: DataFrame, patience: DataFrame) -> DataFrame:
    """Replay early stopping on validation F1 for every run with logs and a patience.

    ``patience`` holds (run_id, early_stop_patience).  Walking epochs upward, a
    value strictly above the best so far is a new best and resets the wait
    counter; any other non-NULL value adds one; NULL changes nothing.  The run
    stops at the epoch where the wait reaches the patience, else at its last
    epoch.  Returns run_id, stop_epoch, best_epoch, best_val_f1.
    """
    h = history.select("run_id", "epoch", "val_f1").join(patience, "run_id", "inner")
    upto_prev = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    upto_here = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    present = F.col("val_f1").isNotNull()
    comparable = present & ~F.isnan("val_f1")
    h = h.withColumn("_prior_best", F.max(F.when(comparable, F.col("val_f1"))).over(upto_prev))
    h = h.withColumn("_is_best", comparable & (F.col("_prior_best").isNull() | (F.col("val_f1") > F.col("_prior_best"))))
    h = h.withColumn("_seen", F.count(F.when(present, F.lit(1))).over(upto_here))
    h = h.withColumn("_seen_at_best", F.coalesce(F.max(F.when(F.col("_is_best"), F.col("_seen"))).over(upto_here), F.lit(0)))
    h = h.withColumn("_wait", F.col("_seen") - F.col("_seen_at_best"))
    whole = Window.partitionBy("run_id")
    stop = F.coalesce(
        F.min(F.when(F.col("_wait") >= F.col("early_stop_patience"), F.col("epoch"))).over(whole),
        F.max("epoch").over(whole),
    )
    h = h.withColumn("stop_epoch", stop)
    kept = F.when(F.col("_is_best") & (F.col("epoch") <= F.col("stop_epoch")), F.col("epoch"))
    out = h.groupBy("run_id").agg(
        F.first("stop_epoch").alias("stop_epoch"),
        F.max_by(F.struct("epoch", "val_f1"), kept).alias("_b"),
        F.max(kept).alias("_k"),
    )
    return out.select(
        "run_id",
        F.col("stop_epoch").cast("int").alias("stop_epoch"),
        F.when(F.col("_k").isNotNull(), F.col("_b.epoch")).cast("int").alias("best_epoch"),
        F.when(F.col("_k").isNotNull(), F.col("_b.val_f1")).alias("best_val_f1"),
    )


RUN_CONFIG_COLUMNS = [
    "dataset", "status", "pca_components", "nn_batch_size", "epochs_configured",
    "learning_rate", "l2_factor", "dropout_rate", "early_stop_patience",
]


def run_summary(configs: DataFrame, history: DataFrame, stopping: DataFrame) -> DataFrame:
    """Every configured run with epochs trained and the kept epoch's validation F1."""
    epochs = history.groupBy("run_id").agg(F.count_distinct("epoch").alias("epochs_trained"))
    out = configs.join(epochs, "run_id", "left").join(stopping, "run_id", "left")
    return out.select(
        "run_id", *RUN_CONFIG_COLUMNS,
        F.coalesce(F.col("epochs_trained"), F.lit(0)).cast("int").alias("epochs_trained"),
        "best_epoch", "best_val_f1",
    )


def best_run_per_dataset(summary: DataFrame, configs: DataFrame) -> DataFrame:
    """Per training dataset, the run with the highest kept validation F1.

    Ties go to the earliest start, then the smallest run id.  A single
    grouped ``min`` over an ordered struct picks the winner.
    """
    runs = summary.where(F.col("best_val_f1").isNotNull()).join(
        configs.select("run_id", "started_at"), "run_id", "inner"
    )
    key = F.struct(
        (-F.col("best_val_f1")).alias("k0"), F.col("started_at").alias("k1"), F.col("run_id").alias("k2"),
        F.col("best_epoch"), F.col("best_val_f1"), F.col("learning_rate"), F.col("nn_batch_size"), F.col("dropout_rate"),
    )
    best = runs.groupBy("dataset").agg(F.min(key).alias("_w"), F.count(F.lit(1)).alias("runs"))
    return best.select(
        "dataset",
        F.col("_w.k2").alias("run_id"),
        F.col("_w.best_epoch").alias("best_epoch"),
        F.col("_w.best_val_f1").alias("best_val_f1"),
        F.col("_w.learning_rate").alias("learning_rate"),
        F.col("_w.nn_batch_size").alias("nn_batch_size"),
        F.col("_w.dropout_rate").alias("dropout_rate"),
        F.col("runs").cast("bigint").alias("runs"),
    )
