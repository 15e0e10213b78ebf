"""Parquet and CSV sinks and scans for flow tables.

Writers always replace their target (``mode('overwrite')``), so a rerun
never appends.  Partitioned layouts (``dataset=.../split=...``) let readers
prune whole folders; the readers take an explicit schema so partition
values are never re-inferred as numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on rows per written file, so large folders split into many files.
MAX_RECORDS_PER_FILE = 5_000_000

# Doubles are written with Java's shortest round-trip text; NaN and
# +-Infinity use these spellings.
CSV_NAN = "NaN"
CSV_POS_INF = "Infinity"
CSV_NEG_INF = "-Infinity"


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def write_partitioned_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str], compression: str = "snappy",
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Write ``df`` under ``path`` partitioned by the given columns.

    Rows are not shuffled by the partition columns first: that would send a
    whole folder (say, the training rows of the largest dataset) through one
    task.  Each task writes its own files into the folders its rows belong
    to, and files are cut at ``max_records_per_file`` rows.
    """
    (
        df.write.mode("overwrite")
        .option("compression", compression)
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with the given full schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def csv_options(delimiter: str = ",", header: bool = True, multiline: bool = True) -> dict[str, str]:
    return {
        "sep": delimiter,
        "header": str(bool(header)).lower(),
        "nanValue": CSV_NAN,
        "positiveInf": CSV_POS_INF,
        "negativeInf": CSV_NEG_INF,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "escape": '"',
        "multiLine": str(bool(multiline)).lower(),
        "mode": "FAILFAST",
    }


def write_csv(df: DataFrame, path: str, delimiter: str = ",", header: bool = True, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files; folders ``by_{column}=...`` divide them, and the column stays in the files."""
    folders = {f"by_{c}": F.col(c) for c in partition_by}
    writer = df.withColumns(folders).write.mode("overwrite").options(**csv_options(delimiter, header))
    if folders:
        writer = writer.partitionBy(*folders)
    writer.csv(path)


def write_csv_per_dataset(df: DataFrame, path: str, delimiter: str = ",", header: bool = True) -> None:
    """One CSV file per dataset folder (for bounded outputs such as samples and reports)."""
    clustered = df.repartition(F.col("dataset"))
    write_csv(clustered, path, delimiter, header, partition_by=["dataset"])


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of a CSV file holds a line break: it leaves lines with an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_dataset_folders(
    spark: SparkSession, path: str, schema: T.StructType, delimiter: str = ",", header: bool = True
) -> DataFrame:
    """Read a CSV table written by :func:`write_csv_per_dataset` or :func:`write_csv` by dataset.

    Large files are read in parts unless their texts hold line breaks.
    """
    data_schema = T.StructType([*schema.fields, T.StructField("by_dataset", T.StringType())])
    opts = csv_options(delimiter, header, multiline=has_line_breaks(spark, path))
    df = spark.read.options(**opts).schema(data_schema).csv(path)
    return df.select(*schema.fieldNames())


def blank_text_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every text column (CSV cannot tell them apart)."""
    cols = [
        F.when(F.col(f.name) == "", F.lit(None).cast("string")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_export_csv(
    spark: SparkSession, path: str, schema: T.StructType, delimiter: str = ",", header: bool = True,
    multiline: bool | None = None,
) -> DataFrame:
    """Read one raw CSV export into ``schema``.

    With a header, columns are matched by the names in the header (file
    order does not matter) and converted to the schema's types; without one,
    columns are taken in schema order.  Empty fields read as NULL.  Files
    are read in parts, unless a text in them holds a line break: then each
    file is a single task.  ``multiline`` tells which; by default a scan of
    the lines finds out.
    """
    opts = csv_options(delimiter, header, has_line_breaks(spark, path) if multiline is None else multiline)
    if header:
        text = spark.read.options(**opts).option("inferSchema", "false").csv(path)
        missing = [f.name for f in schema.fields if f.name not in text.columns]
        if missing:
            raise ValueError(f"CSV {path} lacks columns: {', '.join(missing)}")
        typed = text.select(*[
            F.col(f.name).cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields
        ])
    else:
        typed = spark.read.options(**opts).schema(schema).csv(path)
    return blank_text_to_null(typed)
