"""Metrics of stored model scores (``flow_scores``).

Test-split rows with an attack probability are measured per (model_id,
target_dataset); validation rows per (model_id, epoch).  Every row counts,
repeats included.  A flow is predicted an attack when its attack
probability is strictly larger than its normal probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.operators import evaluation as E
from flowlane.sources.tables import FLOW_SCORES, MODEL_PARAMS, read_table

GROUP = ["model_id", "target_dataset"]

_PRED_SQL = "(CASE WHEN prob_attack IS NULL THEN NULL WHEN prob_attack > prob_normal THEN 1 ELSE 0 END)"
_TEST_SQL = f"SELECT *, CAST({_PRED_SQL} AS TINYINT) AS prediction FROM flow_scores WHERE split = 'test' AND prob_attack IS NOT NULL"
_COUNTS_SQL = (
    f"SELECT model_id, target_dataset, count(*) AS rows, "
    "count(*) FILTER (WHERE \"Label\" = 0 AND prediction = 0) AS tn, "
    "count(*) FILTER (WHERE \"Label\" = 0 AND prediction = 1) AS fp, "
    "count(*) FILTER (WHERE \"Label\" = 1 AND prediction = 0) AS fn, "
    "count(*) FILTER (WHERE \"Label\" = 1 AND prediction = 1) AS tp "
    f"FROM ({_TEST_SQL}) GROUP BY model_id, target_dataset"
)


def _ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END)"


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLOW_SCORES)


def test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with an attack probability, with prediction and score columns."""
    s = scores(spark, data_dir).where((F.col("split") == "test") & F.col("prob_attack").isNotNull())
    return E.with_prediction(s)


PREDICTED_CLASS_SQL = (
    f"SELECT model_id, flow_id, split, epoch, \"Label\", CAST({_PRED_SQL} AS TINYINT) AS prediction, "
    "prob_attack AS score FROM flow_scores"
)


def predicted_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class and attack score for every stored score row."""
    return E.with_prediction(scores(spark, data_dir)).select(
        "model_id", "flow_id", "split", "epoch", "Label", "prediction", "score"
    )


CONFUSION_MATRIX_SQL = (
    f"WITH c AS ({_COUNTS_SQL}) "
    "SELECT model_id, target_dataset, 'real_normal_0' AS actual, CAST(tn AS BIGINT) AS pred_normal_0, CAST(fp AS BIGINT) AS pred_attack_1 FROM c "
    "UNION ALL SELECT model_id, target_dataset, 'real_attack_1', CAST(fn AS BIGINT), CAST(tp AS BIGINT) FROM c"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full 2x2 confusion matrix per model and target dataset."""
    return E.confusion_matrix(test_scores(spark, data_dir), GROUP)


ACCURACY_BY_GROUP_SQL = (
    f"SELECT model_id, target_dataset, CAST(rows AS BIGINT) AS rows, CAST(tn + tp AS BIGINT) AS correct, "
    f"{_ratio('tn + tp', 'rows')} AS accuracy FROM ({_COUNTS_SQL})"
)


def accuracy_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of stored predictions per model and target dataset."""
    m = E.binary_metrics(E.confusion_counts(test_scores(spark, data_dir), GROUP), GROUP)
    return m.select(*GROUP, "rows", (F.col("tn") + F.col("tp")).cast("bigint").alias("correct"), "accuracy")


PRECISION_RECALL_F1_SQL = (
    "SELECT model_id, target_dataset, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, "
    f"CAST(tp AS BIGINT) AS tp, {_ratio('tp', 'tp + fp')} AS precision, {_ratio('tp', 'tp + fn')} AS recall, "
    f"{_ratio('2 * tp', '2 * tp + fp + fn')} AS f1 FROM ({_COUNTS_SQL})"
)


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack-class precision, recall and F1 with their counts per model and target dataset."""
    m = E.binary_metrics(E.confusion_counts(test_scores(spark, data_dir), GROUP), GROUP)
    return m.select(*GROUP, "tn", "fp", "fn", "tp", "precision", "recall", "f1")


_AUC_SQL = (
    "WITH s AS (SELECT model_id, target_dataset, prob_attack AS score, "
    "count(*) FILTER (WHERE \"Label\" = 1) AS pos, count(*) FILTER (WHERE \"Label\" = 0) AS neg "
    "FROM flow_scores WHERE split = 'test' AND prob_attack IS NOT NULL GROUP BY ALL), "
    "c AS (SELECT *, COALESCE(sum(neg) OVER (PARTITION BY model_id, target_dataset ORDER BY score "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s), "
    "t AS (SELECT model_id, target_dataset, sum(pos) AS p, sum(neg) AS n, sum(pos * (below + 0.5 * neg)) AS num "
    "FROM c GROUP BY ALL) "
    "SELECT model_id, target_dataset, CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives, "
    "CASE WHEN p > 0 AND n > 0 THEN CAST(num AS DOUBLE) / (CAST(p AS DOUBLE) * n) END AS roc_auc FROM t"
)
ROC_AUC_EXACT_SQL = _AUC_SQL


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tie-aware ROC AUC of the attack score per model and target dataset."""
    return E.roc_auc(test_scores(spark, data_dir), GROUP)


def approx_roc_auc(spark: SparkSession, data_dir: str, tolerance: float = 0.005) -> DataFrame:
    """ROC AUC per model and target dataset within ``tolerance`` of the exact value."""
    return E.roc_auc_approx(test_scores(spark, data_dir), GROUP, tolerance=tolerance).select(
        *GROUP, "positives", "negatives", "roc_auc_approx"
    )


EPOCH_VALIDATION_METRICS_SQL = (
    f"WITH v AS (SELECT *, {_PRED_SQL} AS prediction FROM flow_scores WHERE split = 'val' AND prob_attack IS NOT NULL), "
    "c AS (SELECT model_id, epoch, count(*) AS rows, "
    "count(*) FILTER (WHERE \"Label\" = 0 AND prediction = 1) AS fp, "
    "count(*) FILTER (WHERE \"Label\" = 1 AND prediction = 0) AS fn, "
    "count(*) FILTER (WHERE \"Label\" = 1 AND prediction = 1) AS tp FROM v GROUP BY model_id, epoch) "
    f"SELECT model_id, epoch, CAST(rows AS BIGINT) AS rows, {_ratio('tp', 'tp + fp')} AS val_precision, "
    f"{_ratio('tp', 'tp + fn')} AS val_recall, {_ratio('2 * tp', '2 * tp + fp + fn')} AS val_f1 FROM c"
)


def epoch_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation precision, recall and F1 of the attack class per model and epoch."""
    v = E.with_prediction(scores(spark, data_dir).where((F.col("split") == "val") & F.col("prob_attack").isNotNull()))
    m = E.binary_metrics(E.confusion_counts(v, ["model_id", "epoch"]), ["model_id", "epoch"])
    return m.select(
        "model_id", "epoch", "rows",
        F.col("precision").alias("val_precision"), F.col("recall").alias("val_recall"), F.col("f1").alias("val_f1"),
    )


TRANSFER_GAP_REPORT_SQL = (
    f"WITH a AS ({_AUC_SQL}), src AS (SELECT DISTINCT model_id, source_dataset FROM model_params), "
    "m AS (SELECT DISTINCT model_id FROM flow_scores), "
    "j AS (SELECT m.model_id, src.source_dataset, "
    "max(a.roc_auc) FILTER (WHERE a.target_dataset = src.source_dataset) AS in_domain_auc, "
    "avg(a.roc_auc) FILTER (WHERE a.target_dataset IS DISTINCT FROM src.source_dataset AND a.roc_auc IS NOT NULL) AS cross_auc_mean, "
    "count(a.roc_auc) FILTER (WHERE a.target_dataset IS DISTINCT FROM src.source_dataset) AS targets "
    "FROM m LEFT JOIN src USING (model_id) LEFT JOIN a ON a.model_id = m.model_id GROUP BY m.model_id, src.source_dataset) "
    "SELECT model_id, source_dataset, in_domain_auc, cross_auc_mean, CAST(targets AS INTEGER) AS targets, "
    "in_domain_auc - cross_auc_mean AS gap FROM j"
)


def transfer_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's in-domain AUC against its mean AUC on the other datasets."""
    auc = E.roc_auc(test_scores(spark, data_dir), GROUP)
    sources = read_table(spark, data_dir, MODEL_PARAMS).select("model_id", "source_dataset").distinct()
    models = scores(spark, data_dir).select("model_id").distinct()
    joined = models.join(sources, "model_id", "left").join(auc, "model_id", "left")
    same = F.col("target_dataset") == F.col("source_dataset")
    other = ~F.coalesce(same, F.lit(False))
    rep = joined.groupBy("model_id", "source_dataset").agg(
        F.max(F.when(same, F.col("roc_auc"))).alias("in_domain_auc"),
        F.avg(F.when(other, F.col("roc_auc"))).alias("cross_auc_mean"),
        F.count(F.when(other, F.col("roc_auc"))).cast("int").alias("targets"),
    )
    return rep.select(
        "model_id", "source_dataset", "in_domain_auc", "cross_auc_mean", "targets",
        (F.col("in_domain_auc") - F.col("cross_auc_mean")).alias("gap"),
    )


def _report_sql() -> str:
    p1, r1, f1 = _ratio("tp", "tp + fp"), _ratio("tp", "tp + fn"), _ratio("2 * tp", "2 * tp + fp + fn")
    p0, r0, f0 = _ratio("tn", "tn + fn"), _ratio("tn", "tn + fp"), _ratio("2 * tn", "2 * tn + fn + fp")
    acc = _ratio("tp + tn", "rows")
    return (
        f"WITH c AS ({_COUNTS_SQL}), m AS (SELECT *, {p0} AS p0, {r0} AS r0, {f0} AS f0, {p1} AS p1, {r1} AS r1, "
        f"{f1} AS f1, {acc} AS acc, tn + fp AS s0, tp + fn AS s1 FROM c) "
        "SELECT model_id, target_dataset, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support FROM m "
        "UNION ALL SELECT model_id, target_dataset, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM m "
        "UNION ALL SELECT model_id, target_dataset, 'accuracy', acc, acc, acc, CAST(rows AS BIGINT) FROM m "
        "UNION ALL SELECT model_id, target_dataset, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(rows AS BIGINT) FROM m "
        "UNION ALL SELECT model_id, target_dataset, 'weighted avg', (p0 * s0 + p1 * s1) / rows, (r0 * s0 + r1 * s1) / rows, "
        "(f0 * s0 + f1 * s1) / rows, CAST(rows AS BIGINT) FROM m"
    )


CLASSIFICATION_REPORT_SQL = _report_sql()


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, per model and target."""
    counts = E.confusion_counts(test_scores(spark, data_dir), GROUP)
    return E.classification_report(counts, GROUP)


MAX_FALSE_ALARM_RATE = 0.01

ALERT_THRESHOLD_REPORT_SQL = (
    "WITH s AS (SELECT * FROM flow_scores WHERE split = 'test' AND prob_attack IS NOT NULL AND NOT isnan(prob_attack)), "
    "g AS (SELECT model_id, target_dataset, count(*) FILTER (WHERE \"Label\" = 0) AS normal_rows, "
    "count(*) FILTER (WHERE \"Label\" = 1) AS attack_rows FROM s GROUP BY ALL), "
    "c AS (SELECT model_id, target_dataset, prob_attack, "
    "sum(count(*) FILTER (WHERE \"Label\" = 0)) OVER w AS neg, sum(count(*) FILTER (WHERE \"Label\" = 1)) OVER w AS pos "
    "FROM s GROUP BY model_id, target_dataset, prob_attack WINDOW w AS (PARTITION BY model_id, target_dataset ORDER BY prob_attack DESC)), "
    "t AS (SELECT model_id, target_dataset, min(prob_attack) AS threshold, max(neg) AS neg, max(pos) AS pos FROM c JOIN g "
    f"USING (model_id, target_dataset) WHERE normal_rows > 0 AND neg / CAST(normal_rows AS DOUBLE) <= {MAX_FALSE_ALARM_RATE} GROUP BY ALL) "
    "SELECT model_id, target_dataset, normal_rows, attack_rows, threshold, "
    "CASE WHEN normal_rows > 0 THEN coalesce(neg, 0) / CAST(normal_rows AS DOUBLE) END AS false_alarm_rate, "
    "CASE WHEN normal_rows > 0 AND attack_rows > 0 THEN coalesce(pos, 0) / CAST(attack_rows AS DOUBLE) END AS detection_rate "
    "FROM g LEFT JOIN t USING (model_id, target_dataset)"
)


def alert_threshold_report(spark: SparkSession, data_dir: str, max_false_alarm_rate: float = MAX_FALSE_ALARM_RATE) -> DataFrame:
    """The alert threshold that catches most attacks while few normal flows raise an alarm, per model and dataset."""
    usable = test_scores(spark, data_dir).where(~F.isnan("score"))
    return E.alert_thresholds(usable, GROUP, max_false_alarm_rate)
