"""Feature fitting and frozen-model jobs over the clean flow table.

Scalers and PCA are fitted per dataset on the clean rows; frozen models are
read from ``model_params`` and applied without refitting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.operators import features as FT
from flowlane.operators import network as N
from flowlane.plans import flow_sql as S
from flowlane.plans.preparation import clean_table, model_features
from flowlane.sources.catalog import DEFAULT_FEATURES
from flowlane.sources.tables import MODEL_PARAMS, read_table

DEFAULT_MODEL = "mlp_cicids_r1"
PCA_COMPONENTS = 20
_CLEAN = S.clean_select()


def _scaler_sql() -> str:
    parts = [
        f"SELECT dataset, '{f}' AS feature, CAST({i} AS INTEGER) AS position, avg({S.q(f)}) AS mean, "
        f"CASE WHEN min({S.q(f)}) = max({S.q(f)}) THEN 1.0 ELSE stddev_pop({S.q(f)}) END AS scale "
        f"FROM clean GROUP BY dataset"
        for i, f in enumerate(DEFAULT_FEATURES)
    ]
    return f"WITH clean AS ({_CLEAN}) " + " UNION ALL ".join(parts)


FIT_SCALER_SQL = _scaler_sql()


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of every feature per dataset (scale 1 for constants)."""
    features = model_features(spark, data_dir)
    return FT.fit_scaler(clean_table(spark, data_dir), features)


def _param(model_id: str, layer: str, feature: str, index: int) -> str:
    return (
        f"(SELECT weights[{index}] FROM model_params WHERE model_id = '{model_id}' "
        f"AND layer = '{layer}' AND feature = '{feature}' LIMIT 1)"
    )


def _scaled_cols(model_id: str, features) -> str:
    return ", ".join(
        f"({S.q(f)} - {_param(model_id, 'scaler', f, 1)}) / {_param(model_id, 'scaler', f, 2)} AS {S.q(f)}"
        for f in features
    )


APPLY_SCALER_SQL = f"SELECT flow_id, dataset, {_scaled_cols(DEFAULT_MODEL, DEFAULT_FEATURES)}, \"Label\" FROM ({_CLEAN})"

ALIGN_MODEL_FEATURES_SQL = (
    "SELECT flow_id, dataset, " + ", ".join(S.q(f) for f in DEFAULT_FEATURES) + f", \"Label\" FROM ({_CLEAN})"
)

NARROW_MODEL_INPUT_SQL = (
    "SELECT flow_id, dataset, " + ", ".join(f"CAST({S.q(f)} AS FLOAT) AS {S.q(f)}" for f in DEFAULT_FEATURES)
    + f", \"Label\" FROM ({_CLEAN}) WHERE dataset = 'cicids'"
)


def _model(spark: SparkSession, data_dir: str, model_id: str) -> N.FlowModel:
    return N.load_model(read_table(spark, data_dir, MODEL_PARAMS), model_id)


def align_model_features(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Clean rows with exactly the model's inputs, in its order; missing inputs fail with one error."""
    model = _model(spark, data_dir, model_id)
    clean = clean_table(spark, data_dir)
    N.require_inputs(clean, model)
    return FT.align_features(clean, model.inputs)


def apply_scaler(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Clean rows standardised with the model's stored means and scales."""
    model = _model(spark, data_dir, model_id)
    clean = clean_table(spark, data_dir)
    N.require_inputs(clean, model)
    clean = FT.align_features(clean, model.inputs)
    return FT.apply_scaler(clean, model.inputs, model.mean, model.scale)


def narrow_model_input(spark: SparkSession, data_dir: str, dataset: str = "cicids") -> DataFrame:
    """One dataset's clean rows as 32-bit floats; fails naming columns that overflow."""
    features = model_features(spark, data_dir)
    clean = clean_table(spark, data_dir).where(F.col("dataset") == dataset)
    return FT.narrow_inputs(clean, features, f"dataset {dataset}")


def fit_pca(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Top principal components of each dataset's standardised clean features (one pass)."""
    features = model_features(spark, data_dir)
    return FT.fit_pca(spark, clean_table(spark, data_dir), features, k)


def pca_explained_variance(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Share of standardised variance kept by the first ``k`` components, per dataset."""
    comps = fit_pca(spark, data_dir, k)
    return comps.groupBy("dataset").agg(F.sum("explained_variance_ratio").alias("kept_ratio"))


def _pc_sql(model_id: str, features) -> str:
    vec = "list_value(" + ", ".join(S.q(f) for f in features) + ")"
    return (
        f"WITH clean AS (SELECT row_number() OVER () AS rid, * FROM ({_CLEAN})), "
        f"sc AS (SELECT rid, flow_id, dataset, \"Label\", {vec} AS v FROM "
        f"(SELECT rid, flow_id, dataset, \"Label\", {_scaled_cols(model_id, features)} FROM clean)), "
        f"pc AS (SELECT sc.rid, any_value(sc.flow_id) AS flow_id, any_value(sc.dataset) AS dataset, "
        f"any_value(sc.\"Label\") AS \"Label\", list(list_dot_product(sc.v, p.weights) + p.bias ORDER BY p.unit) AS h "
        f"FROM sc, model_params p WHERE p.model_id = '{model_id}' AND p.layer = 'pca' GROUP BY sc.rid) "
    )


PROJECT_PCA_SQL = _pc_sql(DEFAULT_MODEL, DEFAULT_FEATURES) + "SELECT flow_id, dataset, \"Label\", h AS pc FROM pc"


def _mlp_sql(model_id: str, features) -> str:
    sql = _pc_sql(model_id, features)
    prev = "pc"
    for i in (1, 2, 3):
        sql += (
            f", l{i} AS (SELECT x.rid, any_value(x.flow_id) AS flow_id, any_value(x.dataset) AS dataset, "
            f"any_value(x.\"Label\") AS \"Label\", list(bn.weights[1] * (greatest(list_dot_product(x.h, d.weights) + d.bias, 0.0) "
            f"- bn.weights[3]) / sqrt(bn.weights[4] + 0.001) + bn.weights[2] ORDER BY d.unit) AS h "
            f"FROM {prev} x, model_params d, model_params bn WHERE d.model_id = '{model_id}' AND d.layer = 'dense_{i}' "
            f"AND bn.model_id = '{model_id}' AND bn.layer = 'batchnorm_{i}' AND bn.unit = d.unit GROUP BY x.rid)"
        )
        prev = f"l{i}"
    sql += (
        f", o AS (SELECT x.flow_id, x.dataset, x.\"Label\", "
        f"max(list_dot_product(x.h, d.weights) + d.bias) FILTER (WHERE d.unit = 0) AS o0, "
        f"max(list_dot_product(x.h, d.weights) + d.bias) FILTER (WHERE d.unit = 1) AS o1 "
        f"FROM l3 x, model_params d WHERE d.model_id = '{model_id}' AND d.layer = 'output' GROUP BY x.rid, x.flow_id, x.dataset, x.\"Label\") "
        "SELECT flow_id, dataset, \"Label\", 1.0 / (1.0 + exp(o1 - o0)) AS prob_normal, 1.0 / (1.0 + exp(o0 - o1)) AS prob_attack, "
        "CAST(CASE WHEN 1.0 / (1.0 + exp(o0 - o1)) > 1.0 / (1.0 + exp(o1 - o0)) THEN 1 ELSE 0 END AS TINYINT) AS prediction FROM o"
    )
    return sql


SCORE_FLOWS_MLP_SQL = _mlp_sql(DEFAULT_MODEL, DEFAULT_FEATURES)


def project_pca(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Clean rows projected onto the model's 20 components after its standardiser."""
    model = _model(spark, data_dir, model_id)
    return N.project(spark, clean_table(spark, data_dir), model)


def score_flows_mlp(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Normal and attack probabilities of every clean row under a frozen network."""
    model = _model(spark, data_dir, model_id)
    return N.score(spark, clean_table(spark, data_dir), model)
