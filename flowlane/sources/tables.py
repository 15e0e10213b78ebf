"""Parquet tables of a data folder.

Every table lives at ``{root}/{name}.parquet``.  Scans stay lazy and
distributed so Catalyst can prune columns and push filters to the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLOW_RECORDS = "flow_records"
FLOW_DATASETS = "flow_datasets"
FEATURE_CATALOG = "feature_catalog"
MODEL_PARAMS = "model_params"
RUN_CONFIGS = "run_configs"
EPOCH_LOGS = "epoch_logs"
FLOW_SCORES = "flow_scores"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))
