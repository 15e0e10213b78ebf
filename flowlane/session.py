"""Session helpers: settings the jobs rely on and a shared scratch folder.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors.  Only when the setting is absent (a local run or a test) do we
create a folder of our own and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


TARGET_PARTITION_BYTES = 256 << 20


def scale_conf(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` (compressed Parquet on storage).

    Shuffle partitions are chosen so each holds about ``target_partition_bytes``
    of the largest shuffle (the clean rows, about the size of the input), so
    sorts for windows and writes fit executor memory and spill rarely.
    Adaptive execution then coalesces small partitions and splits skewed
    join partitions at run time.
    """
    partitions = max(8, -(-int(input_bytes) // int(target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def build_session(master: str | None = None, app_name: str = "flowlane", **conf: str) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="flowlane-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The folder does not exist yet; each call gives a new one, so a job never
    overwrites or deletes anything it did not create itself.
    """
    root = checkpoint_root(spark)
    path = f"{root}/flowlane/{name}-{uuid.uuid4().hex[:12]}"
    parent = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getParent()
    parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(parent)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it as read from there.

    This cuts its lineage: what reads it does not compute it again, also after
    an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``flowlane`` importable in Python workers (once per Spark application).

    Python-side operators (Arrow batch mappers) run code from this package on
    executors.  A zip of the package is written to the shared checkpoint
    folder through Hadoop's FileSystem API and added with ``addPyFile``,
    Spark's standard way to ship Python code.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import io
    import zipfile

    import flowlane

    pkg_dir = os.path.dirname(os.path.abspath(flowlane.__file__))
    base = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, names in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    target = f"{scratch_path(spark, 'pyfiles')}/flowlane.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
