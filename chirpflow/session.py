"""Session and storage helpers shared by every job.

Jobs that write files (splits, feature exports, stream logs, saved models)
put them under the cluster's shared checkpoint folder, which the session
names in ``spark.checkpoint.dir``.  A folder of our own is only created
when the session has none, as in local runs and tests.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "chirpflow", cores: int = 8) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts.

    Reads ``spark.checkpoint.dir`` from the session.  Where it is unset, a
    local run gets a fresh folder, also registered for
    ``DataFrame.checkpoint``; on a cluster the job fails, since executors do
    not share the local folders of one machine.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        jsc = spark.sparkContext._jsc
        current = jsc.sc().getCheckpointDir()
        if current.isDefined():
            configured = current.get()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_for_cpu(df):
    """Spread CPU-heavy row work over every core when input splits are few.

    A small file of one row group scans as one task; regex-heavy text work
    on it would use one core.  Large inputs already scan as many splits as
    there are cores, and are returned unchanged with no shuffle; so are
    frames that come out of a shuffle.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    if re.search(r"(?<!Broadcast)Exchange ", plan):
        # Rows come out of a shuffle, whose partitions Spark already sizes;
        # asking an adaptive plan for its RDD would run its shuffles twice.
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Arrow-batched steps (scoring, training) run library code in executor
    Python processes.  When the package is not installed there, a zip of
    it is added with ``addPyFile``, which distributes it to every executor.
    """
    if spark.sparkContext.applicationId in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="chirpflow-py-")
    archive = os.path.join(folder, "chirpflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(spark.sparkContext.applicationId)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the path names."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a pattern."""
    fs, jpath = _fs(spark, pattern)
    return bool(fs.globStatus(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file rather than a folder or pattern."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())
