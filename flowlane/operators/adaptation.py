"""Whether frozen models do better on a dataset when their scaler is fitted to its traffic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.functions import metrics as M
from flowlane.operators.features import feature_moments, standardised_covariance
from flowlane.operators.network import FlowModel, missing_inputs
from flowlane.session import ship_package
from flowlane.sources.catalog import LABEL

_COUNTS = ["rows", "tp", "fp", "fn", "tp_adapted", "fp_adapted", "fn_adapted", "changed"]
RESULT = (
    "model_id string, dataset string, rows bigint, f1_stored double, f1_adapted double, changed_rows bigint, "
    "status string, message string"
)


def _attacks(model: FlowModel, x: np.ndarray) -> np.ndarray:
    p = model.probabilities(x)
    return p[:, 1] > p[:, 0]


def compare_scalers(
    spark: SparkSession, clean: DataFrame, features: Sequence[str], models: Sequence[FlowModel], faults: dict[str, str]
) -> DataFrame:
    """Per model and dataset: F1 of the attack class with the model's own scaler and with one fitted to the dataset.

    Fitting takes one pass over the rows and scoring with all models another;
    tasks send only moments and counts.  Labels are used for F1 alone.  Models
    in ``faults`` (model id to what is wrong), and those with inputs that are
    no features, get rows with status 'error' instead of results.
    """
    features = list(features)
    moments = feature_moments(clean, features)
    scalers = {dataset: standardised_covariance(state)[:2] for dataset, state in moments.items()}
    lacking = {m.model_id: f"model lacks inputs: {', '.join(names)}" for m in models if (names := missing_inputs(m, features))}
    faults = {**faults, **lacking}
    failed = [(m.model_id, dataset, state[0], None, None, None, "error", faults[m.model_id])
              for m in models if m.model_id in faults for dataset, state in moments.items()]
    errors = spark.createDataFrame(failed, RESULT)
    usable = [(m, [features.index(f) for f in m.inputs]) for m in models if m.model_id not in faults]
    if not usable:
        return errors
    ship_package(spark)
    held = spark.sparkContext.broadcast((usable, scalers))

    def run(batches):
        usable, scalers = held.value
        for pdf in batches:
            for dataset, rows in pdf.groupby("dataset", sort=False):
                x, attack = rows[features].to_numpy(dtype=np.float64), rows[LABEL].to_numpy() == 1
                mean, scale = scalers[dataset]
                found = []
                for model, at in usable:
                    stored = _attacks(model, x[:, at])
                    adapted = _attacks(replace(model, mean=mean[at], scale=scale[at]), x[:, at])
                    counts = [n for p in (stored, adapted) for n in ((p & attack).sum(), (p & ~attack).sum(), (~p & attack).sum())]
                    found.append((model.model_id, dataset, len(rows), *counts, (stored != adapted).sum()))
                yield pd.DataFrame(found, columns=["model_id", "dataset", *_COUNTS])

    schema = "model_id string, dataset string, " + ", ".join(f"{c} bigint" for c in _COUNTS)
    columns = ["dataset", LABEL, *[F.col(f).cast("double").alias(f) for f in features]]
    counts = clean.select(*columns).mapInPandas(run, schema).groupBy("model_id", "dataset").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    results = counts.select(
        "model_id", "dataset", "rows", M.f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1_stored"),
        M.f1(F.col("tp_adapted"), F.col("fp_adapted"), F.col("fn_adapted")).alias("f1_adapted"),
        F.col("changed").alias("changed_rows"), F.lit("ok").alias("status"), F.lit(None).cast("string").alias("message"))
    return results.unionByName(errors)
