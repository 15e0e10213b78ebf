"""Jobs over training logs (``epoch_logs``) and run settings (``run_configs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlane.operators import history as H
from flowlane.sources.tables import EPOCH_LOGS, RUN_CONFIGS, read_table

TRAINING_HISTORY_SQL = (
    "SELECT run_id, epoch, loss, accuracy, val_loss, val_accuracy, val_f1, val_precision, val_recall, logged_at "
    "FROM epoch_logs QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1"
)

_STOP_SQL = (
    f"WITH h AS ({TRAINING_HISTORY_SQL}), "
    "j AS (SELECT h.run_id, h.epoch, h.val_f1, c.early_stop_patience AS pat FROM h JOIN run_configs c USING (run_id)), "
    "b AS (SELECT *, max(CASE WHEN NOT isnan(val_f1) THEN val_f1 END) OVER (PARTITION BY run_id ORDER BY epoch "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior, "
    "count(val_f1) OVER (PARTITION BY run_id ORDER BY epoch ROWS UNBOUNDED PRECEDING) AS seen FROM j), "
    "c AS (SELECT *, (val_f1 IS NOT NULL AND NOT isnan(val_f1) AND (prior IS NULL OR val_f1 > prior)) AS is_best FROM b), "
    "d AS (SELECT *, seen - COALESCE(max(CASE WHEN is_best THEN seen END) OVER (PARTITION BY run_id ORDER BY epoch "
    "ROWS UNBOUNDED PRECEDING), 0) AS wait FROM c), "
    "s AS (SELECT run_id, COALESCE(min(epoch) FILTER (WHERE wait >= pat), max(epoch)) AS stop_epoch FROM d GROUP BY run_id), "
    "k AS (SELECT d.run_id, arg_max(d.epoch, d.epoch) AS best_epoch, arg_max(d.val_f1, d.epoch) AS best_val_f1 "
    "FROM d JOIN s USING (run_id) WHERE d.is_best AND d.epoch <= s.stop_epoch GROUP BY d.run_id) "
    "SELECT s.run_id, CAST(s.stop_epoch AS INTEGER) AS stop_epoch, CAST(k.best_epoch AS INTEGER) AS best_epoch, "
    "k.best_val_f1 FROM s LEFT JOIN k USING (run_id)"
)
EARLY_STOPPING_EPOCH_SQL = _STOP_SQL

RUN_SUMMARY_SQL = (
    f"WITH s AS ({_STOP_SQL}), h AS ({TRAINING_HISTORY_SQL}), "
    "e AS (SELECT run_id, count(DISTINCT epoch) AS n FROM h GROUP BY run_id) "
    "SELECT c.run_id, c.dataset, c.status, c.pca_components, c.nn_batch_size, c.epochs_configured, c.learning_rate, "
    "c.l2_factor, c.dropout_rate, c.early_stop_patience, CAST(COALESCE(e.n, 0) AS INTEGER) AS epochs_trained, "
    "s.best_epoch, s.best_val_f1 FROM run_configs c LEFT JOIN e USING (run_id) LEFT JOIN s USING (run_id)"
)

BEST_RUN_PER_DATASET_SQL = (
    f"WITH r AS ({RUN_SUMMARY_SQL}), q AS (SELECT r.*, c.started_at FROM r JOIN run_configs c USING (run_id) "
    "WHERE r.best_val_f1 IS NOT NULL) "
    "SELECT dataset, run_id, best_epoch, best_val_f1, learning_rate, nn_batch_size, dropout_rate, "
    "CAST(count(*) OVER (PARTITION BY dataset) AS BIGINT) AS runs FROM q "
    "QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY best_val_f1 DESC, started_at, run_id) = 1"
)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.training_history(read_table(spark, data_dir, EPOCH_LOGS))


def _configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUN_CONFIGS)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history row per run and epoch, latest log line winning."""
    return _history(spark, data_dir)


def early_stopping_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where early stopping on validation F1 stops each run and which epoch it keeps."""
    patience = _configs(spark, data_dir).select("run_id", "early_stop_patience")
    return H.early_stopping(_history(spark, data_dir), patience)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration, epochs trained and kept validation F1 of every run."""
    configs = _configs(spark, data_dir)
    history = _history(spark, data_dir)
    stopping = H.early_stopping(history, configs.select("run_id", "early_stop_patience"))
    return H.run_summary(configs, history, stopping)


def best_run_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best run (highest kept validation F1) of each training dataset."""
    configs = _configs(spark, data_dir)
    return H.best_run_per_dataset(run_summary(spark, data_dir), configs)
