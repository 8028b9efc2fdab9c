"""Session settings and the shared work folder.

Jobs never create their own session; callers pass one in.  ``build_session``
is a convenience for scripts and tests with settings that suit this
workload: adaptive query execution (partition coalescing and skew-join
splitting), UTC session time, Arrow batches for the few Pandas steps.

Tables a job writes, model folders and streaming checkpoints go below the
folder the cluster names in ``spark.checkpoint.dir``; on a cluster that is
a shared file system or object store, so a lost executor never takes job
output with it.
"""

from __future__ import annotations

import io
import logging
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

log = logging.getLogger("basketlens")

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = 8, app_name: str = "basketlens", **extra: str) -> SparkSession:
    """Return a session with the recommended settings applied.

    ``shuffle_partitions=None`` leaves the count to ``size_shuffles``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when none is set.

    The cluster's setting always wins.  A machine-local temporary folder is
    used only in local mode (tests, single-machine runs); on a cluster an
    unset folder is an error, because work written to one node's disk does
    not survive the loss of that node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    folder = tempfile.mkdtemp(prefix="basketlens-checkpoints-")
    sc.setCheckpointDir(folder)
    log.warning("spark.checkpoint.dir was unset; using local folder %s", folder)
    return folder


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder path below the checkpoint folder that every job run finds under this name."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "basketlens", name)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one job run below the checkpoint folder."""
    return lasting_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs with Pandas steps run package code on executors.  When the package
    is not installed there, it is zipped in memory once per application,
    written to the shared work folder and registered with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import basketlens

    package_dir = os.path.dirname(os.path.abspath(basketlens.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = os.path.join(work_dir(spark, "code"), "basketlens.zip")
    write_bytes(spark, archive, buffer.getvalue())
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file on whatever file system the path names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hadoop_path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process made with ``work_dir``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes below a folder, read from the file system's metadata."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def shuffle_partitions_for(input_bytes: int, bytes_per_partition: int = 256 << 20, floor: int = 8) -> int:
    """Shuffle partitions for an input size: about 256 MB of input per partition.

    Adaptive execution coalesces small partitions afterwards, so erring high
    costs little, while too few partitions spill at scale.
    """
    return max(floor, -(-input_bytes // bytes_per_partition))


def size_shuffles(spark: SparkSession, tables_dir: str) -> int:
    """Set the session's shuffle partitions from the size of the input tables.

    Leaves an explicit ``spark.sql.shuffle.partitions`` given at submit time
    alone; returns the number in effect.
    """
    submitted = spark.sparkContext.getConf().get("spark.sql.shuffle.partitions", None)
    if submitted:
        return int(submitted)
    n = shuffle_partitions_for(folder_bytes(spark, tables_dir))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(n))
    log.info("shuffle partitions sized to %d for %s", n, tables_dir)
    return n
