"""The small descriptive catalogs: feature roles and capture datasets.

Both catalogs are configuration tables (tens of rows), so reading them to the
driver is bounded by design: the feature catalog has one row per raw column
and the dataset catalog one row per capture.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 41 model features of the flow classifier, in model order; the label
# column comes after them.  Used when no feature catalog is supplied.
DEFAULT_FEATURES = [
    "PROTOCOL", "L7_PROTO",
    "IN_BYTES", "OUT_BYTES", "IN_PKTS", "OUT_PKTS",
    "FLOW_DURATION_MILLISECONDS", "DURATION_IN", "DURATION_OUT",
    "TCP_FLAGS", "CLIENT_TCP_FLAGS", "SERVER_TCP_FLAGS",
    "MIN_TTL", "MAX_TTL",
    "LONGEST_FLOW_PKT", "SHORTEST_FLOW_PKT", "MIN_IP_PKT_LEN", "MAX_IP_PKT_LEN",
    "SRC_TO_DST_SECOND_BYTES", "DST_TO_SRC_SECOND_BYTES",
    "SRC_TO_DST_AVG_THROUGHPUT", "DST_TO_SRC_AVG_THROUGHPUT",
    "RETRANSMITTED_IN_BYTES", "RETRANSMITTED_IN_PKTS",
    "RETRANSMITTED_OUT_BYTES", "RETRANSMITTED_OUT_PKTS",
    "NUM_PKTS_UP_TO_128_BYTES", "NUM_PKTS_128_TO_256_BYTES", "NUM_PKTS_256_TO_512_BYTES",
    "NUM_PKTS_512_TO_1024_BYTES", "NUM_PKTS_1024_TO_1514_BYTES",
    "SRC_TO_DST_IAT_MIN", "SRC_TO_DST_IAT_MAX", "SRC_TO_DST_IAT_AVG", "SRC_TO_DST_IAT_STDDEV",
    "DST_TO_SRC_IAT_MIN", "DST_TO_SRC_IAT_MAX", "DST_TO_SRC_IAT_AVG", "DST_TO_SRC_IAT_STDDEV",
    "ICMP_TYPE", "ICMP_IPV4_TYPE",
]
LABEL = "Label"
KEYS = ["flow_id", "dataset"]

# Raw export columns in file order (57 with flow_id and dataset).
RAW_COLUMNS = [
    "flow_id", "dataset",
    "IPV4_SRC_ADDR", "L4_SRC_PORT", "IPV4_DST_ADDR", "L4_DST_PORT",
    "PROTOCOL", "L7_PROTO", "IN_BYTES", "IN_PKTS", "OUT_BYTES", "OUT_PKTS",
    "TCP_FLAGS", "CLIENT_TCP_FLAGS", "SERVER_TCP_FLAGS",
    "FLOW_DURATION_MILLISECONDS", "DURATION_IN", "DURATION_OUT",
    "MIN_TTL", "MAX_TTL", "LONGEST_FLOW_PKT", "SHORTEST_FLOW_PKT",
    "MIN_IP_PKT_LEN", "MAX_IP_PKT_LEN",
    "SRC_TO_DST_SECOND_BYTES", "DST_TO_SRC_SECOND_BYTES",
    "RETRANSMITTED_IN_BYTES", "RETRANSMITTED_IN_PKTS",
    "RETRANSMITTED_OUT_BYTES", "RETRANSMITTED_OUT_PKTS",
    "SRC_TO_DST_AVG_THROUGHPUT", "DST_TO_SRC_AVG_THROUGHPUT",
    "NUM_PKTS_UP_TO_128_BYTES", "NUM_PKTS_128_TO_256_BYTES", "NUM_PKTS_256_TO_512_BYTES",
    "NUM_PKTS_512_TO_1024_BYTES", "NUM_PKTS_1024_TO_1514_BYTES",
    "TCP_WIN_MAX_IN", "TCP_WIN_MAX_OUT", "ICMP_TYPE", "ICMP_IPV4_TYPE",
    "DNS_QUERY_ID", "DNS_QUERY_TYPE", "DNS_TTL_ANSWER", "FTP_COMMAND_RET_CODE",
    "FLOW_START_MILLISECONDS", "FLOW_END_MILLISECONDS",
    "SRC_TO_DST_IAT_MIN", "SRC_TO_DST_IAT_MAX", "SRC_TO_DST_IAT_AVG", "SRC_TO_DST_IAT_STDDEV",
    "DST_TO_SRC_IAT_MIN", "DST_TO_SRC_IAT_MAX", "DST_TO_SRC_IAT_AVG", "DST_TO_SRC_IAT_STDDEV",
    "Label", "Attack",
]


def feature_columns(catalog: DataFrame) -> list[str]:
    """Names of the catalog's feature columns, in model position order."""
    rows = (
        catalog.where(F.col("role") == "feature")
        .select("column_name", "position")
        .orderBy("position")
        .collect()
    )
    return [r["column_name"] for r in rows]


def feature_positions(catalog: DataFrame) -> DataFrame:
    """(feature, position) for the catalog's features."""
    return catalog.where(F.col("role") == "feature").select(
        F.col("column_name").alias("feature"), F.col("position").cast("int").alias("position")
    )


@dataclass(frozen=True)
class DatasetInfo:
    dataset: str
    dataset_name: str
    raw_path: str
    csv_delimiter: str
    has_header: bool


def dataset_infos(datasets: DataFrame) -> list[DatasetInfo]:
    """The capture datasets of the dataset catalog, ordered by key."""
    rows = datasets.select(
        "dataset", "dataset_name", "raw_path", "csv_delimiter", "has_header"
    ).orderBy("dataset").collect()
    return [DatasetInfo(*r) for r in rows]


# Raw export columns holding text or fractional numbers; the rest are integers.
RAW_TEXT_COLUMNS = ["dataset", "IPV4_SRC_ADDR", "IPV4_DST_ADDR", "L7_PROTO", "Label", "Attack"]
RAW_DOUBLE_COLUMNS = [
    "SRC_TO_DST_SECOND_BYTES", "DST_TO_SRC_SECOND_BYTES",
    "SRC_TO_DST_IAT_AVG", "SRC_TO_DST_IAT_STDDEV", "DST_TO_SRC_IAT_AVG", "DST_TO_SRC_IAT_STDDEV",
]


def raw_schema():
    """The raw export schema (57 columns) in file order."""
    from pyspark.sql import types as T

    def kind(name):
        if name in RAW_TEXT_COLUMNS:
            return T.StringType()
        if name in RAW_DOUBLE_COLUMNS:
            return T.DoubleType()
        return T.LongType()

    return T.StructType([T.StructField(c, kind(c)) for c in RAW_COLUMNS])


def clean_schema(features=None, label: str = LABEL):
    """flow_id, dataset, the features as DOUBLE, then the label as TINYINT."""
    from pyspark.sql import types as T

    return T.StructType(
        [T.StructField("flow_id", T.LongType()), T.StructField("dataset", T.StringType())]
        + [T.StructField(f, T.DoubleType()) for f in (features or DEFAULT_FEATURES)]
        + [T.StructField(label, T.ByteType())]
    )
