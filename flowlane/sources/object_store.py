"""Tables on S3-compatible object storage, and the zone layout of the workflow.

Spark reads and writes ``s3a://bucket/key`` paths through the Hadoop S3A
connector.  A custom endpoint (any S3-compatible service), path-style
addressing and a key pair are Hadoop settings on the session; with them in
place every reader and writer of this package works unchanged on object
storage.  Credentials are best left to S3A's provider chain (environment,
instance profile); passing a key pair here is for services that need one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


def s3a_settings(
    endpoint: str, access_key: str | None = None, secret_key: str | None = None,
    path_style: bool = True, ssl: bool = True,
) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible endpoint."""
    conf = {
        "fs.s3a.endpoint": endpoint,
        "fs.s3a.path.style.access": str(bool(path_style)).lower(),
        "fs.s3a.connection.ssl.enabled": str(bool(ssl)).lower(),
        "fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if access_key and secret_key:
        conf["fs.s3a.access.key"] = access_key
        conf["fs.s3a.secret.key"] = secret_key
        conf["fs.s3a.aws.credentials.provider"] = "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
    elif access_key or secret_key:
        raise ValueError("an S3 key pair needs both the access key and the secret key")
    return conf


def configure_s3a(spark: SparkSession, endpoint: str, access_key: str | None = None,
                  secret_key: str | None = None, path_style: bool = True, ssl: bool = True) -> None:
    """Apply :func:`s3a_settings` to the session's Hadoop configuration."""
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in s3a_settings(endpoint, access_key, secret_key, path_style, ssl).items():
        hconf.set(key, value)


def builder_settings(endpoint: str, **kwargs) -> dict[str, str]:
    """The same settings prefixed for ``SparkSession.builder.config`` (``spark.hadoop.*``)."""
    return {f"spark.hadoop.{k}": v for k, v in s3a_settings(endpoint, **kwargs).items()}


@dataclass(frozen=True)
class Zones:
    """Folder layout of the workflow's tables under one base URI (local, HDFS or s3a)."""

    raw: str
    processed: str

    @classmethod
    def under(cls, base: str) -> "Zones":
        base = base.rstrip("/")
        return cls(raw=f"{base}/raw", processed=f"{base}/processed")

    def raw_csv(self, raw_path: str) -> str:
        return f"{self.raw}/{raw_path.lstrip('/')}"

    def converted(self, dataset: str) -> str:
        return f"{self.raw}/parquet/{dataset}.parquet"

    def sample(self, dataset: str) -> str:
        return f"{self.raw}/samples/{dataset}_sample.csv"

    @property
    def clean(self) -> str:
        return f"{self.processed}/clean"

    @property
    def split(self) -> str:
        return f"{self.processed}/split"
