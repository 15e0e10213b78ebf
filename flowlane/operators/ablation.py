"""How much a frozen model relies on each of its inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.functions import metrics as M
from flowlane.operators.network import BN_EPSILON, FlowModel, require_inputs
from flowlane.session import ship_package
from flowlane.sources.catalog import LABEL

_COUNTS = ["tp", "fp", "fn", "tp_without", "fp_without", "fn_without", "changed"]
#: Rows scored at once in a task.
BLOCK_ROWS = 4096


def predictions_without_inputs(model: FlowModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attack predictions for rows ``x``, and for every input (first axis) held at its training mean.

    Holding an input shifts the first layer's sums by its standardised value
    times one fixed vector, so the rows are projected only once.
    """
    scaled = model.standardise(x)
    w, b = model.dense[0]
    sums = (scaled @ model.pca.T + model.pca_bias) @ w.T + b
    shifts = w @ model.pca  # first layer's units x inputs

    def predict(sums: np.ndarray) -> np.ndarray:
        for i, bn in enumerate(model.norms):
            h = bn[:, 0] * (np.maximum(sums, 0.0) - bn[:, 2]) / np.sqrt(bn[:, 3] + BN_EPSILON) + bn[:, 1]
            w, b = model.dense[i + 1] if i + 1 < len(model.dense) else model.output
            sums = h @ w.T + b
        return sums[:, 1] > sums[:, 0]

    return predict(sums), np.array([predict(sums - scaled[:, [j]] * shifts[:, j]) for j in range(x.shape[1])])


def ablate_inputs(spark: SparkSession, clean: DataFrame, model: FlowModel) -> DataFrame:
    """Per dataset and model input: F1 of the attack class as it is and with the input held at its training mean.

    One pass over the rows; each task sends only counts.  ``changed_rows``
    counts rows whose prediction changes.
    """
    require_inputs(clean, model)
    ship_package(spark)
    held = spark.sparkContext.broadcast(model)

    def run(batches):
        model = held.value
        for pdf in batches:
            for dataset, rows in pdf.groupby("dataset", sort=False):
                for start in range(0, len(rows), BLOCK_ROWS):
                    part = rows.iloc[start : start + BLOCK_ROWS]
                    attack = part[LABEL].to_numpy() == 1
                    now, without = predictions_without_inputs(model, part[model.inputs].to_numpy(dtype=np.float64))
                    yield pd.DataFrame({
                        "dataset": dataset, "feature": model.inputs,
                        "tp": (now & attack).sum(), "fp": (now & ~attack).sum(), "fn": (~now & attack).sum(),
                        "tp_without": (without & attack).sum(1), "fp_without": (without & ~attack).sum(1), "fn_without": (~without & attack).sum(1),
                        "changed": (without != now).sum(1),
                    })

    schema = "dataset string, feature string, " + ", ".join(f"{c} bigint" for c in _COUNTS)
    columns = ["dataset", LABEL, *[F.col(f).cast("double").alias(f) for f in model.inputs]]
    counts = clean.select(*columns).mapInPandas(run, schema).groupBy("dataset", "feature").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    f1 = M.f1(F.col("tp"), F.col("fp"), F.col("fn"))
    f1_without = M.f1(F.col("tp_without"), F.col("fp_without"), F.col("fn_without"))
    return counts.select(
        "dataset", "feature", f1.alias("f1"), f1_without.alias("f1_without"), (f1 - f1_without).alias("f1_drop"),
        F.col("changed").alias("changed_rows"))
