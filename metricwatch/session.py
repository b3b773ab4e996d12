"""Session helpers: a UTC session for scripts and tests, and shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "metricwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create (or reuse) a session pinned to UTC with adaptive execution on.

    On a cluster leave ``master`` unset so spark-submit decides; pass
    ``shuffle_partitions`` sized to the data (roughly shuffled bytes / 128 MB).
    ``rocksdb_state`` keeps streaming state in RocksDB instead of executor
    memory, for window monitors over many hosts; choose it before a query's
    first run, since a checkpoint keeps its state format.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = \
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, staged files and lineage cuts live under it, so they
    survive the loss of any executor.  On a cluster it must be set.  Only a
    single-machine ``local`` session without one gets a new temporary folder,
    which is then set on the session, because there every task shares that
    machine's disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path and spark.sparkContext.master.startswith("local"):
        import tempfile

        path = tempfile.mkdtemp(prefix="metricwatch-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder every executor can reach")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def file_uri(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme, as Spark itself resolves it, for file access from tasks."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    uri = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri()
    return f"file://{uri.getPath()}" if uri.getScheme() == "file" else str(uri)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
