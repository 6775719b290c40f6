"""Spark session settings and the shared working folder.

Intermediate tables, stream checkpoints and job outputs that have no path of
their own go under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`). Only when a session has none, as in a local run, is a
fresh private folder made and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session time, AQE with skew-join splitting,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Starting point for a large cluster: many shuffle partitions that AQE
# coalesces to ~256 MB, skewed partitions split at 5x the median, 256 MB file
# splits, and RocksDB for the streaming join state. Stream state partitions
# are fixed when a checkpoint is created (see EnforcementJob).
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "velocam", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults, overridable by `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads `spark.checkpoint.dir` (or the folder set on the context); when
    neither is set, makes a private folder and registers it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="velocam-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_paths(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds; nothing if there is no such folder."""
    fs, hpath = _fs_and_path(spark, path)
    return [str(x.getPath()) for x in fs.listStatus(hpath)] if fs.exists(hpath) else []


def file_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Make a file that appears whole, in one step; False if there is one."""
    fs, hpath = _fs_and_path(spark, path)
    _, draft = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    return not fs.exists(hpath) and bool(fs.rename(draft, hpath))


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table `<tables_dir>/<name>.parquet`.

    All times in the tables are UTC and zone-less text is read as UTC, so the
    session time zone is pinned to UTC for the jobs that read them.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Set this to deal the rows of fact tables over so many partitions before they
# are parsed. It helps where a few files with one large row group each feed many
# cores, and costs a shuffle of the raw rows.
INPUT_PARTITIONS = "spark.velocam.inputPartitions"


def read_fact_table(spark: SparkSession, tables_dir: str, name: str):
    """Read a table of records or lines, dealt anew if INPUT_PARTITIONS is set."""
    rows = read_table(spark, tables_dir, name)
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return rows.repartition(int(partitions)) if partitions else rows
