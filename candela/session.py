"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_local_folders: dict[str, str] = {}   # by application id; a running session takes no new setting


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "candela") -> SparkSession:
    """A local session for development and tests.

    ANSI mode stays on (the Spark 4 default); every division by data in the
    library goes through ``try_divide`` so zero denominators give NULL.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Only a local
    session without that setting gets a fresh folder of its own, kept for as
    long as the application runs; checkpoints go there too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if sc.applicationId not in _local_folders:
        folder = tempfile.mkdtemp(prefix="candela-")
        sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _local_folders[sc.applicationId] = folder
    return _local_folders[sc.applicationId]


def shuffle_tasks(spark: SparkSession) -> int:
    """Tasks that the session gives a shuffle.

    Named in ``repartition``, the number stays as it is; otherwise Spark joins
    small partitions into few tasks, which is slow where little data takes much work.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work dir for one run's output."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Stable location of a named output table under the work dir.

    ``source`` (the input root) keeps tables built from different inputs
    apart, so a rerun on the same input replaces or merges into its own table.
    """
    base = f"{work_dir(spark)}/tables/{name}"
    if source is None:
        return base
    return f"{base}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder, to key results derived from it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    status = fs.getFileStatus(p)
    return f"{fs.getContentSummary(p).getLength()}-{status.getModificationTime()}"


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(conf).exists(marker)
