"""Spark session settings and the shared working folder.

Jobs that write tables (ingested copies, the model bundle, streaming sinks and
their checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so lineage cut
there survives the loss of any executor. Only a local-mode session without the
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def cluster_settings(feed_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized to the purchase feed for a cluster run.

    Shuffle partitions start at about one per ``target_partition_bytes`` of feed
    (never fewer than twice the cores); adaptive execution then coalesces small
    ones and splits skewed ones, so a course holding a third of the feed is cut
    into pieces of the advisory size instead of landing in one task.
    """
    partitions = max(2 * cores, int(feed_bytes // target_partition_bytes) + 1)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        # stream state (course totals, daily category revenue) in RocksDB, off the JVM heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "coursecast",
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_FOLDERS: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets one
    new temporary folder for its lifetime; a cluster session without it is an
    error, since a machine-local folder would not survive the loss of an executor.
    The folder is also given to the SparkContext so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        folder = configured
    else:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster; jobs keep their "
                "tables, bundles and stream checkpoints there"
            )
        if id(sc) not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[id(sc)] = tempfile.mkdtemp(prefix="coursecast-")
        folder = _LOCAL_FOLDERS[id(sc)]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "coursecast", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder, for one run of a job."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def data_key(spark: SparkSession, data_dir: str) -> str:
    """A short stable name for a table folder, whichever way its path is written."""
    path, fs = _hadoop_path(spark, data_dir)
    return hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:16]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on the cluster's default or any other Hadoop file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a directory, on any Hadoop file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (none when it does not exist), on any Hadoop file system."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def file_states(spark: SparkSession, path: str) -> set[str]:
    """Name, size and change time of the data files at a path, on any Hadoop file system."""
    hpath, fs = _hadoop_path(spark, path)
    files, states = fs.listFiles(hpath, True), set()
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith((".", "_")):
            states.add(f"{status.getPath()}\t{status.getLen()}\t{status.getModificationTime()}")
    return states


def write_lines(spark: SparkSession, path: str, lines: set[str]) -> None:
    """Store lines as a text file, on any Hadoop file system."""
    hpath, fs = _hadoop_path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray("\n".join(sorted(lines)).encode()))
    out.close()


def read_lines(spark: SparkSession, path: str) -> set[str]:
    """The lines of a text file, on any Hadoop file system."""
    hpath, fs = _hadoop_path(spark, path)
    file = fs.open(hpath)
    try:
        return set(bytes(file.readAllBytes()).decode().split("\n"))
    finally:
        file.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (its parent folders too), on any Hadoop file system."""
    hpath, fs = _hadoop_path(spark, path)
    fs.create(hpath, True).close()
