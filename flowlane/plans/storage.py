"""Reading and writing the workflow's tables: raw, converted, clean, split, bundles.

Writers replace their targets; readers take explicit schemas.  Output
folders default to fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlane.operators import splitting
from flowlane.plans.preparation import clean_table, model_features, raw_flows, split_flows
from flowlane.session import scratch_path
from flowlane.sources import bundles, files
from flowlane.sources import catalog as C
from flowlane.sources.object_store import Zones
from flowlane.sources.tables import FLOW_DATASETS, MODEL_PARAMS, read_table

READ_FLOW_PARQUET_SQL = "SELECT * FROM flow_records"


def read_flow_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw flow table as it is: every row, column, type and value."""
    return raw_flows(spark, data_dir)


def _clean_out(spark: SparkSession, data_dir: str):
    features = model_features(spark, data_dir)
    return clean_table(spark, data_dir), C.clean_schema(features)


def write_flow_parquet(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean table as Snappy Parquet, one folder per dataset; return it read back."""
    clean, schema = _clean_out(spark, data_dir)
    out = output_dir or scratch_path(spark, "clean-parquet")
    files.write_partitioned_parquet(clean, out, ["dataset"])
    return files.read_partitioned_parquet(spark, out, schema)


def write_flow_csv(
    spark: SparkSession, data_dir: str, delimiter: str = ",", output_dir: str | None = None
) -> DataFrame:
    """Write the clean table as CSV with a header, one folder per dataset; return it read back."""
    clean, schema = _clean_out(spark, data_dir)
    out = output_dir or scratch_path(spark, "clean-csv")
    files.write_csv(clean.select(*schema.fieldNames()), out, delimiter, True, partition_by=["dataset"])
    return files.read_csv_dataset_folders(spark, out, schema, delimiter, True)


def read_flow_csv_exports(spark: SparkSession, raw_root: str, datasets: DataFrame) -> DataFrame:
    """Read every catalogued dataset's CSV export (its delimiter and header flag) with the raw schema."""
    schema = C.raw_schema()
    parts = []
    for info in C.dataset_infos(datasets):
        parts.append(files.read_export_csv(spark, f"{raw_root.rstrip('/')}/{info.raw_path}", schema, info.csv_delimiter, info.has_header))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def convert_csv_exports(spark: SparkSession, raw_root: str, datasets: DataFrame, output_dir: str) -> DataFrame:
    """Convert each dataset's CSV export to a Snappy Parquet copy (all rows and columns); return the copies."""
    schema = C.raw_schema()
    zones = Zones.under(output_dir)
    copies = []
    for info in C.dataset_infos(datasets):
        df = files.read_export_csv(spark, f"{raw_root.rstrip('/')}/{info.raw_path}", schema, info.csv_delimiter, info.has_header)
        files.write_parquet(df, zones.converted(info.dataset))
        copies.append(spark.read.schema(schema).parquet(zones.converted(info.dataset)))
    out = copies[0]
    for c in copies[1:]:
        out = out.unionByName(c)
    return out


def write_split_table(spark: SparkSession, data_dir: str, output_dir: str, seed: int = splitting.DEFAULT_SEED) -> None:
    """Write the stratified split partitioned by dataset and split."""
    files.write_partitioned_parquet(split_flows(spark, data_dir, seed=seed), output_dir, ["dataset", "split"])


def scan_split_table(
    spark: SparkSession, split_dir: str, alias: str, split: str, known: list[str], features=None
) -> DataFrame:
    """Rows of one split for a dataset alias ('all' or a key), pruning other folders."""
    if alias != "all" and alias not in known:
        raise ValueError(f"unknown dataset alias: {alias!r}")
    if split not in splitting.SPLITS:
        raise ValueError(f"unknown split: {split!r}")
    schema = C.clean_schema(features)
    full = T.StructType([*schema.fields, T.StructField("split", T.StringType())])
    df = spark.read.schema(full).parquet(split_dir).where(F.col("split") == split)
    if alias != "all":
        df = df.where(F.col("dataset") == alias)
    return df.select(*schema.fieldNames())


def scan_named_datasets(
    spark: SparkSession, data_dir: str, alias: str = "all", split: str = "test", split_dir: str | None = None
) -> DataFrame:
    """Split rows for a dataset alias or 'all' and one split (writes the split table first if not given)."""
    features = model_features(spark, data_dir)
    known = [i.dataset for i in C.dataset_infos(read_table(spark, data_dir, FLOW_DATASETS))]
    if alias != "all" and alias not in known:
        raise ValueError(f"unknown dataset alias: {alias!r}")
    if split_dir is None:
        split_dir = scratch_path(spark, "split")
        write_split_table(spark, data_dir, split_dir)
    return scan_split_table(spark, split_dir, alias, split, known, features)


def save_model_bundle(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save every model of ``model_params`` as a bundle; report features, layers and parameter counts."""
    params = read_table(spark, data_dir, MODEL_PARAMS)
    out = output_dir or scratch_path(spark, "bundles")
    bundles.save_bundles(params, out)
    return bundles.bundle_report(bundles.load_bundles(spark, out))


LOAD_MODEL_BUNDLE_SQL = "SELECT model_id, source_dataset, layer, unit, feature, weights, bias FROM model_params"


def load_model_bundle(
    spark: SparkSession, data_dir: str, model_id: str | None = None, bundle_dir: str | None = None
) -> DataFrame:
    """Load saved bundles (saving ``model_params`` first when no folder is given)."""
    if bundle_dir is None:
        bundle_dir = scratch_path(spark, "bundles")
        bundles.save_bundles(read_table(spark, data_dir, MODEL_PARAMS), bundle_dir)
    return bundles.load_bundles(spark, bundle_dir, model_id)


def object_store_tables(spark: SparkSession, data_dir: str, base_uri: str | None = None) -> DataFrame:
    """Write and re-read every zone (raw, converted, clean, split) under one base URI.

    ``base_uri`` may be ``s3a://bucket/prefix`` once :func:`configure_s3a`
    has been applied; by default a fresh folder of the checkpoint location is
    used.  Returns rows per (zone, dataset) as read back from storage.
    """
    zones = Zones.under(base_uri or scratch_path(spark, "zones"))
    raw = raw_flows(spark, data_dir)
    features = model_features(spark, data_dir)
    files.write_csv(raw, f"{zones.raw}/csv", partition_by=["dataset"])
    exported = files.read_csv_dataset_folders(spark, f"{zones.raw}/csv", raw.schema)
    files.write_partitioned_parquet(exported, f"{zones.raw}/parquet", ["dataset"])
    files.write_partitioned_parquet(clean_table(spark, data_dir), zones.clean, ["dataset"])
    write_split_table(spark, data_dir, zones.split)
    reads = [
        ("raw", exported),
        ("converted", spark.read.schema(raw.schema).parquet(f"{zones.raw}/parquet")),
        ("clean", files.read_partitioned_parquet(spark, zones.clean, C.clean_schema(features))),
        ("split", spark.read.parquet(zones.split)),
    ]
    out = None
    for zone, df in reads:
        counted = df.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(zone).alias("zone"), "dataset", "rows")
        out = counted if out is None else out.unionByName(counted)
    return out
