"""Frozen flow classifiers: parameters, forward pass and distributed scoring.

A model is a standardiser, a PCA projection and a small network
(three Dense -> ReLU -> BatchNorm blocks, then Dense(2) and softmax).  Its
parameters are model-sized (a few thousand numbers), held in a
:class:`FlowModel` on the driver and shipped to executors with a broadcast.
Scoring maps Arrow batches through NumPy (``mapInPandas``): no shuffle, one
vectorised pass per batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlane.operators.cleaning import require_columns
from flowlane.session import ship_package
from flowlane.sources.catalog import LABEL

BN_EPSILON = 1e-3
HIDDEN_LAYERS = ("dense_1", "dense_2", "dense_3")
NORM_LAYERS = ("batchnorm_1", "batchnorm_2", "batchnorm_3")
LAYER_ORDER = ("scaler", "pca", "dense_1", "batchnorm_1", "dense_2", "batchnorm_2", "dense_3", "batchnorm_3", "output")


@dataclass
class FlowModel:
    """Parameters of one classifier, as NumPy arrays."""

    model_id: str
    source_dataset: str | None
    inputs: list[str]
    mean: np.ndarray
    scale: np.ndarray
    pca: np.ndarray  # k x d loadings
    pca_bias: np.ndarray
    dense: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # (units x in, units)
    norms: list[np.ndarray] = field(default_factory=list)  # units x 4: gamma, beta, mean, var
    output: tuple[np.ndarray, np.ndarray] | None = None

    def standardise(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.standardise(x) @ self.pca.T + self.pca_bias

    def hidden(self, z: np.ndarray) -> np.ndarray:
        h = z
        for (w, b), bn in zip(self.dense, self.norms):
            a = np.maximum(h @ w.T + b, 0.0)
            h = bn[:, 0] * (a - bn[:, 2]) / np.sqrt(bn[:, 3] + BN_EPSILON) + bn[:, 1]
        return h

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """n x 2 class probabilities of raw (unscaled) inputs."""
        h = self.hidden(self.project(x))
        w, b = self.output
        logits = h @ w.T + b
        logits = logits - logits.max(axis=1, keepdims=True)
        e = np.exp(logits)
        return e / e.sum(axis=1, keepdims=True)

    def to_rows(self) -> list[tuple]:
        """model_params-shaped rows: (model_id, source_dataset, layer, unit, feature, weights, bias)."""
        rows = []
        for j, f in enumerate(self.inputs):
            rows.append((self.model_id, self.source_dataset, "scaler", j, f, [float(self.mean[j]), float(self.scale[j])], None))
        for k in range(self.pca.shape[0]):
            rows.append((self.model_id, self.source_dataset, "pca", k, None, [float(v) for v in self.pca[k]], float(self.pca_bias[k])))
        for name, (w, b), bn_name, bn in zip(HIDDEN_LAYERS, self.dense, NORM_LAYERS, self.norms):
            for u in range(w.shape[0]):
                rows.append((self.model_id, self.source_dataset, name, u, None, [float(v) for v in w[u]], float(b[u])))
            for u in range(bn.shape[0]):
                rows.append((self.model_id, self.source_dataset, bn_name, u, None, [float(v) for v in bn[u]], None))
        w, b = self.output
        for u in range(w.shape[0]):
            rows.append((self.model_id, self.source_dataset, "output", u, None, [float(v) for v in w[u]], float(b[u])))
        return rows


PARAM_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("source_dataset", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
])


def model_from_rows(rows: Sequence) -> FlowModel:
    """Assemble a FlowModel from one model's parameter rows (any order, copies allowed)."""
    layers: dict[str, dict[int, tuple]] = {}
    model_id = source = None
    for r in rows:
        model_id, source = r["model_id"], r["source_dataset"]
        layers.setdefault(r["layer"], {})[int(r["unit"])] = (r["feature"], list(r["weights"]), r["bias"])
    if model_id is None:
        raise ValueError("no parameter rows for model")

    def ordered(name):
        units = layers.get(name)
        if not units:
            raise ValueError(f"model {model_id} has no {name} layer")
        return [units[u] for u in sorted(units)]

    scaler = ordered("scaler")
    pca = ordered("pca")

    def dense(name):
        units = ordered(name)
        return np.array([u[1] for u in units], dtype=np.float64), np.array([u[2] or 0.0 for u in units], dtype=np.float64)

    return FlowModel(
        model_id=model_id,
        source_dataset=source,
        inputs=[u[0] for u in scaler],
        mean=np.array([u[1][0] for u in scaler]),
        scale=np.array([u[1][1] for u in scaler]),
        pca=np.array([u[1] for u in pca], dtype=np.float64),
        pca_bias=np.array([u[2] or 0.0 for u in pca], dtype=np.float64),
        dense=[dense(n) for n in HIDDEN_LAYERS],
        norms=[np.array([u[1] for u in ordered(n)], dtype=np.float64) for n in NORM_LAYERS],
        output=dense("output"),
    )


def missing_inputs(model: FlowModel, columns) -> list[str]:
    """The model's inputs absent from ``columns``; unnamed inputs are named by unit."""
    present = set(columns)
    out = []
    for unit, name in enumerate(model.inputs):
        if name is None:
            out.append(f"<unnamed input at unit {unit}>")
        elif name not in present:
            out.append(name)
    return out


def require_inputs(df: DataFrame, model: FlowModel) -> None:
    """Fail with one error naming every model input the table lacks."""
    missing = missing_inputs(model, df.columns)
    if missing:
        raise ValueError(f"model {model.model_id} input lacks required columns: {', '.join(missing)}")


def load_model(params: DataFrame, model_id: str) -> FlowModel:
    """Read one model's parameters (a few hundred rows) to the driver."""
    rows = params.where(F.col("model_id") == model_id).collect()
    if not rows:
        raise ValueError(f"unknown model: {model_id}")
    return model_from_rows(rows)


def missing_biases(params: DataFrame) -> dict[str, str]:
    """The units without the bias they need, as text, of every model that has such units."""
    needs = F.col("layer").isin("pca", *HIDDEN_LAYERS, "output") & F.col("bias").isNull()
    unit = F.concat_ws(" unit ", "layer", F.col("unit").cast("string"))
    units = F.array_join(F.array_sort(F.collect_set(unit)), ", ")
    return {r["model_id"]: r["units"] for r in params.where(needs).groupBy("model_id").agg(units.alias("units")).collect()}


def load_complete_model(params: DataFrame, model_id: str) -> FlowModel:
    """Like :func:`load_model`, but a missing bias is an error rather than zero."""
    missing = missing_biases(params.where(F.col("model_id") == model_id))
    if missing:
        raise ValueError(f"model {model_id} lacks a bias: {missing[model_id]}")
    return load_model(params, model_id)


def model_ids(params: DataFrame) -> list[str]:
    return [r["model_id"] for r in params.select("model_id").distinct().orderBy("model_id").collect()]


SCORE_SCHEMA = T.StructType([
    T.StructField("flow_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField(LABEL, T.ByteType()),
    T.StructField("prob_normal", T.DoubleType()),
    T.StructField("prob_attack", T.DoubleType()),
    T.StructField("prediction", T.ByteType()),
])


def _scorer(model_bc, inputs: list[str], keys: list[str], label: str):
    def run(batches):
        model = model_bc.value
        for pdf in batches:
            x = pdf[inputs].to_numpy(dtype=np.float64)
            p = model.probabilities(x) if len(pdf) else np.zeros((0, 2))
            out = pdf[keys].copy()
            out[label] = pdf[label].astype("int8")
            out["prob_normal"] = p[:, 0]
            out["prob_attack"] = p[:, 1]
            out["prediction"] = (p[:, 1] > p[:, 0]).astype("int8")
            yield out

    return run


def score(
    spark: SparkSession, df: DataFrame, model: FlowModel,
    keys: Sequence[str] = ("flow_id", "dataset"), label: str = LABEL,
) -> DataFrame:
    """Class probabilities and prediction for every row of ``df`` (raw clean features).

    Inputs are matched by exact name; a missing input is one error naming all.
    """
    require_inputs(df, model)
    require_columns(df, [*keys, label])
    keys = list(keys)
    schema = T.StructType([df.schema[k] for k in keys] + list(SCORE_SCHEMA.fields[2:]))
    ship_package(spark)
    bc = spark.sparkContext.broadcast(model)
    cols = [*keys, *[F.col(f).cast("double").alias(f) for f in model.inputs], F.col(label)]
    return df.select(*cols).mapInPandas(_scorer(bc, model.inputs, keys, label), schema)


def _projector(model_bc, inputs: list[str], keep: list[str]):
    def run(batches):
        model = model_bc.value
        for pdf in batches:
            x = pdf[inputs].to_numpy(dtype=np.float64)
            z = model.project(x) if len(pdf) else np.zeros((0, model.pca.shape[0]))
            out = pdf[keep].copy()
            out["pc"] = list(z)
            yield out

    return run


def project(
    spark: SparkSession, df: DataFrame, model: FlowModel, keep: Sequence[str] = ("flow_id", "dataset", LABEL)
) -> DataFrame:
    """Standardise with the model's scaler and project onto its components: ``pc`` array."""
    require_inputs(df, model)
    keep = list(keep)
    schema = T.StructType([df.schema[k] for k in keep] + [T.StructField("pc", T.ArrayType(T.DoubleType()))])
    ship_package(spark)
    bc = spark.sparkContext.broadcast(model)
    cols = [*keep, *[F.col(f).cast("double").alias(f) for f in model.inputs]]
    return df.select(*cols).mapInPandas(_projector(bc, model.inputs, keep), schema)
