"""Reports that explain how models behave: shifted features, inputs they rely on, and what they flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.operators import ablation, adaptation, alerts, cleaning, shift
from flowlane.operators import network as N
from flowlane.plans import evaluation
from flowlane.plans import flow_sql as S
from flowlane.plans.preparation import clean_table, model_features, raw_flows
from flowlane.session import scratch_path
from flowlane.sources import files
from flowlane.sources.catalog import DEFAULT_FEATURES, LABEL
from flowlane.sources.tables import MODEL_PARAMS, read_table

EXPLAINED_MODEL = "mlp_bot_r1"
WATCHING_MODEL = "mlp_cicids_r1"
INCIDENT_GAP_MS = 3_600_000

DATASET_SHIFT_REPORT_SQL = (
    f"WITH clean AS ({S.clean_select()}), long AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS feature, \"Label\", dataset, {S.q(f)} + 0.0 AS value FROM clean" for f in DEFAULT_FEATURES)
    + "), n AS (SELECT feature, \"Label\", dataset, count(*) AS rows FROM long GROUP BY ALL), "
    "c AS (SELECT feature, \"Label\", dataset, value, count(*) AS k FROM long GROUP BY ALL), "
    "v AS (SELECT DISTINCT feature, \"Label\", value FROM long), "
    "s AS (SELECT v.feature, v.\"Label\", v.value, n.dataset, n.rows, sum(coalesce(c.k, 0)) OVER "
    "(PARTITION BY v.feature, v.\"Label\", n.dataset ORDER BY v.value) / CAST(n.rows AS DOUBLE) AS share "
    "FROM v JOIN n USING (feature, \"Label\") LEFT JOIN c ON c.feature = v.feature AND c.\"Label\" = v.\"Label\" "
    "AND c.dataset = n.dataset AND c.value = v.value) "
    "SELECT a.feature, a.\"Label\", a.dataset AS dataset_a, b.dataset AS dataset_b, a.rows AS rows_a, b.rows AS rows_b, "
    "max(abs(a.share - b.share)) AS ks_distance FROM s a JOIN s b ON a.feature = b.feature AND a.\"Label\" = b.\"Label\" "
    "AND a.value = b.value AND a.dataset < b.dataset GROUP BY ALL"
)


def dataset_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How differently each feature is distributed in any two datasets, for normal and for attack flows."""
    return shift.distribution_distances(clean_table(spark, data_dir), model_features(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str, model_id: str = EXPLAINED_MODEL) -> DataFrame:
    """F1 that a frozen model loses on each dataset when one of its inputs is held at its training mean."""
    model = N.load_model(read_table(spark, data_dir, MODEL_PARAMS), model_id)
    return ablation.ablate_inputs(spark, clean_table(spark, data_dir), model)


_CATEGORY_SQL = (
    f"lower(regexp_replace(translate(\"Attack\", '{alerts.ZERO_WIDTH}', ''), "
    f"'^{alerts.WHITE_SPACE}+|{alerts.WHITE_SPACE}+$', '', 'g'))"
)
ATTACK_CATEGORY_DETECTION_SQL = (
    f"WITH k AS (SELECT flow_id, max(coalesce({_CATEGORY_SQL}, '')) AS category FROM flow_records GROUP BY flow_id) "
    "SELECT model_id, target_dataset, coalesce(category, '') AS category, \"Label\", count(*) AS rows, "
    "count(*) FILTER (WHERE prob_attack > prob_normal) AS predicted_attack, "
    "count(*) FILTER (WHERE prob_attack > prob_normal) / CAST(count(*) AS DOUBLE) AS attack_share "
    "FROM flow_scores LEFT JOIN k USING (flow_id) WHERE split = 'test' AND prob_attack IS NOT NULL GROUP BY ALL"
)


def attack_category_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of attack that each frozen model detects on each dataset, and the normal traffic it flags."""
    return alerts.detection_by_category(evaluation.test_scores(spark, data_dir), raw_flows(spark, data_dir), evaluation.GROUP)


def source_alert_report(
    spark: SparkSession, data_dir: str, model_id: str = EXPLAINED_MODEL, output_dir: str | None = None
) -> DataFrame:
    """Score all traffic, labelled or not, and report per source address what a frozen model flags.

    Writes the flagged flows with their attack probability, and the flows that
    cannot be scored, under the output folder.
    """
    out = output_dir or scratch_path(spark, "alerts")
    model = N.load_model(read_table(spark, data_dir, MODEL_PARAMS), model_id)
    flows = alerts.score_all_traffic(spark, raw_flows(spark, data_dir), model_features(spark, data_dir), model)
    files.write_parquet(flows, f"{out}/flows")
    flows = spark.read.parquet(f"{out}/flows")
    files.write_parquet(flows.where("alert").drop("scored", "alert"), f"{out}/alerts")
    files.write_parquet(flows.where(~F.col("scored")).drop("scored", "alert", "prob_attack"), f"{out}/unscored")
    return alerts.alerts_by_source(flows)


def incident_detection_report(
    spark: SparkSession, data_dir: str, model_id: str = WATCHING_MODEL, gap_ms: int = INCIDENT_GAP_MS
) -> DataFrame:
    """Attack flows of each source grouped into incidents, and how soon a frozen model notices each of them."""
    model = N.load_complete_model(read_table(spark, data_dir, MODEL_PARAMS), model_id)
    raw = raw_flows(spark, data_dir)
    attacks = raw.where(cleaning.label_value(raw, LABEL) == 1)
    return alerts.incidents(alerts.score_all_traffic(spark, attacks, model_features(spark, data_dir), model), gap_ms)


def scaler_adaptation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether frozen models transfer better to each dataset with a scaler fitted to its traffic, which needs no labels."""
    params = read_table(spark, data_dir, MODEL_PARAMS)
    models = [N.load_model(params, m) for m in N.model_ids(params)]
    faults = {m: f"model lacks a bias: {units}" for m, units in N.missing_biases(params).items()}
    return adaptation.compare_scalers(spark, clean_table(spark, data_dir), model_features(spark, data_dir), models, faults)
